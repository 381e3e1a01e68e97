"""Text that repeats across documents, found with a distributed sparse suffix array.

Only suffixes at anchors are sorted: of every string of the searched length,
the 12-byte piece with the smallest hash is its anchor, so equal strings have
their anchor at the same place and about one position in twenty is one. A
suffix carries the bytes around its anchor that strings with this anchor can
cover. Splitters sampled from the corpus range-partition suffixes by their
leading 12 bytes; each bucket is sorted by multikey quicksort and neighbours
are compared. Suffixes with equal leading bytes never lie in different
buckets, so neighbours across a boundary share less than an anchor and no
match is lost there.

Copies cost little: of equal suffixes in the documents a task reads together,
only those of the smallest ``doc_id`` are sent on, as the others are known to repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LENGTH = 50
_ANCHOR = 12
# Bytes of text whose suffixes are prepared together, bytes whose anchors are, and rows whose bytes are copied together.
_CHUNK, _PART, _ROWS = 6 << 20, 1 << 20, 1 << 15
# Bytes of text a bucket stands for.
BUCKET_BYTES = 6 << 20
# Documents that splitters are drawn from, and suffixes taken of each.
_SAMPLED, _PER_SAMPLED = 2000, 64
# Compression of shuffled suffixes; higher levels cost much time and save little more.
_LEVEL = 6
_SPAN = "doc_id long, version int, start long, stop long"


def _words(data: np.ndarray, n: int) -> np.ndarray:
    """Eight bytes from each of the first ``n`` positions as one number."""
    return np.ndarray((n,), dtype="<u8", buffer=data, strides=(1,))


def anchored_runs(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of positions whose string of ``length`` bytes has the same anchor: (first, count, anchor).

    ``data`` holds texts one after another and 16 spare bytes; strings lie within one text.
    """
    n = len(data) - _ANCHOR
    width = length - _ANCHOR + 1
    inside = np.zeros(n + 1, dtype=np.int8)
    some = sizes >= length
    inside[starts[some]] += 1
    np.add.at(inside, (starts + sizes - length + 1)[some], np.int8(-1))
    inside = np.cumsum(inside, dtype=np.int8)[:n] > 0
    ahead = np.zeros(n, dtype=np.uint8)
    for lo in range(0, n - width + 1, _PART):
        ahead_here = _anchors_ahead(data[lo : lo + _PART + length + _ANCHOR], width)[:_PART]
        ahead[lo : lo + len(ahead_here)] = ahead_here
    new = inside.copy()
    new[1:] &= ~inside[:-1] | (ahead[1:] + np.uint8(1) != ahead[:-1])
    last = inside.copy()
    last[:-1] &= ~inside[1:] | new[1:]
    first = np.flatnonzero(new)
    return first, np.flatnonzero(last) - first + 1, first + ahead[first]


def _anchors_ahead(data: np.ndarray, width: int) -> np.ndarray:
    """How far ahead of each position the anchor lies among the next ``width`` places."""
    n = len(data) - _ANCHOR
    h = _words(data, n) * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(32)
    h += _words(data[_ANCHOR - 8 :], n) * np.uint64(0xC2B2AE3D27D4EB4F)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    places = np.arange(n, dtype=np.uint64)
    least = (h >> np.uint64(24) << np.uint64(24)) | places  # the first of equal hashes counts
    have = 1
    while have < width:
        step = min(have, width - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    return ((least & np.uint64((1 << 24) - 1)) - places[: len(least)]).astype(np.uint8)


def multikey_order(keys: list[np.ndarray]) -> np.ndarray:
    """Order of rows by several words: sort by the first, then only the runs of ties by the next, and so on."""
    order = np.argsort(keys[0], kind="stable")
    group = np.cumsum(np.r_[False, keys[0][order][1:] != keys[0][order][:-1]]) if len(order) else order
    for key in keys[1:]:
        tied = np.zeros(len(order), dtype=bool)
        tied[1:] = group[1:] == group[:-1]
        tied[:-1] |= tied[1:]
        at = np.flatnonzero(tied)
        if not len(at):
            break
        rows = order[at]
        again = np.lexsort((key[rows], group[at]))
        order[at] = rows = rows[again]
        k = key[rows]
        apart = np.zeros(len(order), dtype=bool)
        apart[at[1:]] = (k[1:] != k[:-1]) & (group[at[1:]] == group[at[:-1]])
        group = group + np.cumsum(apart)
    return order


def _sorted(texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows of a byte matrix, and how many leading bytes each shares with the one before."""
    words = np.ascontiguousarray(texts).view(">u8").astype(np.uint64)
    order = multikey_order(list(words.T))
    shared = np.zeros(len(order), dtype=np.int64)
    for at in range(1, len(order), 1 << 18):
        to = min(len(order), at + (1 << 18))
        differ = texts[order[at:to]] != texts[order[at - 1 : to - 1]]
        shared[at:to] = np.where(differ.any(axis=1), differ.argmax(axis=1), texts.shape[1])
    return order, shared


def _labels(order: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Numbers of groups of neighbours, by row."""
    out = np.empty(len(order), dtype=np.int64)
    out[order] = np.cumsum(new)
    return out


def _taken(around: np.ndarray, origin: np.ndarray, steps: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Bytes of each row at ``steps`` from its origin; zero outside the row's first ``size``."""
    out = np.empty((len(around), len(steps)), dtype=np.uint8)
    for lo in range(0, len(around), _ROWS):
        hi = lo + _ROWS
        at = origin[lo:hi, None] + steps
        inside = (at >= 0) & (at < size[lo:hi, None])
        out[lo:hi] = np.take_along_axis(around[lo:hi], np.where(inside, at, 0), 1) * inside
    return out


def repeated_strings(around: np.ndarray, before: np.ndarray, count: np.ndarray, doc: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Which strings also start in a document with a smaller id: (row, first, stop) ranges of the row's strings.

    Row i has ``count`` strings; the first begins ``before`` bytes ahead of the
    anchor, and ``around`` holds the bytes from there to the end of the last.
    """
    room = length - _ANCHOR
    after = _taken(around, before, np.arange(-(-length // 8) * 8), count - 1 + length)
    order, shared = _sorted(after)
    near = np.zeros(len(order), dtype=bool)
    near[1:] = shared[1:] >= _ANCHOR
    near[:-1] |= near[1:]
    rows = order[near]
    if not len(rows):
        return (np.empty(0, np.int64),) * 3
    rows.sort()
    after, before, count, doc = after[rows], before[rows], count[rows], doc[rows]
    behind = _taken(around[rows], before, -1 - np.arange(-(-room // 8) * 8), before)
    (order, shared), (order_b, shared_b) = _sorted(after), _sorted(behind)

    # Equal suffixes: all but those of the smallest document repeat whole, one stands for the rest.
    same = _labels(order, shared < after.shape[1]) * (len(rows) + 1) + _labels(order_b, shared_b < behind.shape[1])
    same = (same * (room + 2) + before) * (room + 2) + count if len(rows) < 1 << 25 else pd.factorize(pd.MultiIndex.from_arrays([same, before, count]))[0]
    by = np.lexsort((doc, same))
    new = np.r_[True, same[by][1:] != same[by][:-1]]
    lead = by[new]
    of = np.empty(len(rows), dtype=np.int64)
    of[by] = np.cumsum(new) - 1
    again = np.zeros((len(lead), room + 1), dtype=bool)
    for offset in range(room + 1):  # bytes of the string before the anchor
        has = np.flatnonzero((before[lead] >= offset) & (offset > before[lead] - count[lead]))
        if len(has) < 2:
            continue
        right = _labels(order, shared < length - offset)[lead[has]]
        left = _labels(order_b, shared_b < offset)[lead[has]]
        key = right * (len(rows) + 1) + left
        sort = np.lexsort((doc[lead[has]], key))
        first = np.r_[True, key[sort][1:] != key[sort][:-1]]
        least = doc[lead[has]][sort][first][np.cumsum(first) - 1]
        hit = has[sort[least < doc[lead[has]][sort]]]
        again[hit, before[lead[hit]] - offset] = True
    flags = again[of]
    flags[doc > doc[lead][of]] = True
    flags &= np.arange(room + 1) < count[:, None]
    edge = np.diff(np.pad(flags.astype(np.int8), ((0, 0), (1, 1))), axis=1)
    at, first = np.nonzero(edge == 1)
    return rows[at], first, np.nonzero(edge == -1)[1]


def _merged(frame: pd.DataFrame) -> pd.DataFrame:
    """Spans of a document that touch or overlap, joined."""
    if not len(frame):
        return frame
    frame = frame.sort_values(["doc_id", "version", "start"], ignore_index=True)
    other = (frame["doc_id"].diff().ne(0) | frame["version"].diff().ne(0)).to_numpy()
    part = np.cumsum(other)
    far = frame["stop"].groupby(part).cummax().shift(fill_value=-1).to_numpy()
    run = np.cumsum(other | (frame["start"].to_numpy() > far))
    return frame.groupby(run).agg({"doc_id": "first", "version": "first", "start": "first", "stop": "max"})


def _version() -> Column:
    """Two bytes of a hash of the text, which tell rows apart that share an id."""
    return F.hash("text").bitwiseAND(0xFFFF)


def repeated_spans(docs: DataFrame, length: int = LENGTH, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Byte ranges that a string of ``length`` bytes covers which also starts in a document with a smaller id.

    ``docs`` needs ``doc_id`` and ``text``. Returns ``doc_id``, ``version`` (a
    hash that tells texts with the same id apart), ``start`` and ``stop``;
    ranges of a document may touch or overlap. Rows without an id have no order and take no part.
    """
    if not _ANCHOR < length <= 128:
        raise ValueError(f"length must be over {_ANCHOR} and at most 128 bytes")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _version().alias("version"), "text").where(
        "doc_id IS NOT NULL AND text IS NOT NULL"
    )
    n_docs, total = rows.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    n_buckets = max(1, (total or 0) // bucket_bytes)
    most = 2 * length - _ANCHOR

    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, ...]]:
        """Texts one after another, a bounded number of bytes at a time; longer texts in overlapping parts."""
        held: list[tuple[int, int, int, bytes]] = []
        size = 0
        for batch in batches:
            for doc_id, version, text in zip(batch["doc_id"], batch["version"], batch["text"], strict=True):
                data = text.encode("utf-8", "surrogatepass")
                for at in range(0, max(1, len(data) - length + 1), _CHUNK):
                    held.append((doc_id, version, at, data[at : at + _CHUNK + length - 1]))
                    size += len(held[-1][3])
                    if size >= _CHUNK:
                        yield _laid_out(held)
                        held, size = [], 0
        if held:
            yield _laid_out(held)

    def heads(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for data, starts, sizes, *_ in chunks(batches):
            _, _, anchor = anchored_runs(data, starts, sizes, length)
            step = max(1, len(anchor) // (_PER_SAMPLED * len(starts)))
            yield pd.DataFrame({"head": [data[a : a + _ANCHOR].tobytes() for a in anchor[::step]]})

    drawn = rows.sample(min(1.0, _SAMPLED / max(1, n_docs)), 1).mapInPandas(heads, "head binary") if n_buckets > 1 else None
    sample = np.array(sorted(bytes(r.head) for r in drawn.collect()) if drawn else [], dtype=f"S{_ANCHOR}")
    splitters = np.unique(sample[np.arange(1, n_buckets) * len(sample) // n_buckets]) if len(sample) else sample

    def suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pack = zstandard.ZstdCompressor(_LEVEL)
        for data, starts, sizes, ids, versions, froms in chunks(batches):
            first, count, anchor = anchored_runs(data, starts, sizes, length)
            if not len(first):
                continue
            text = np.searchsorted(starts, first, side="right") - 1
            reach = (count - 1 + length).astype(np.int64)
            known = _seen_here(data, first, reach, anchor - first, ids[text])
            spans = pd.DataFrame({"doc_id": ids[text], "version": versions[text], "start": first - starts[text] + froms[text]})[known]
            spans["stop"] = spans["start"] + reach[known]
            spans = _merged(spans)
            keep = ~known
            first, count, anchor, text, reach = first[keep], count[keep], anchor[keep], text[keep], reach[keep]
            head = np.ndarray((len(data) - _ANCHOR,), dtype=f"S{_ANCHOR}", buffer=data, strides=(1,))[anchor]
            bucket = np.searchsorted(splitters, head, side="right")
            order = np.lexsort((_words(data, len(data) - _ANCHOR)[anchor].byteswap(), bucket))
            edges = np.flatnonzero(np.r_[True, np.diff(bucket[order]) != 0, True])
            out = []
            for lo, hi in zip(edges[:-1], edges[1:], strict=True):
                at = order[lo:hi]
                used, own = np.unique(text[at], return_inverse=True)
                inner = np.repeat(first[at] - np.r_[0, np.cumsum(reach[at])[:-1]], reach[at]) + np.arange(reach[at].sum())
                parts = (
                    np.array([len(at), len(used)], "<i8"), np.diff(ids[used], prepend=0).astype("<i8"), versions[used].astype("<u2"),
                    own.astype("<u4"), (first[at] - starts[text[at]] + froms[text[at]]).astype("<i8"),
                    count[at].astype("u1"), (anchor[at] - first[at]).astype("u1"), data[inner],
                )
                out.append((int(bucket[at[0]]), pack.compress(b"".join(p.tobytes() for p in parts)), None))
            if len(spans):
                known_rows = spans.to_numpy("int64")
                out.append((int(known_rows[0, 0] % n_buckets), None, pack.compress(known_rows.tobytes())))
            yield pd.DataFrame(out, columns=["bucket", "suffixes", "known"])

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        found = [np.empty((0, 4), dtype=np.int64)]
        around, before, count, doc, version, start = [], [], [], [], [], []
        for blob in group["suffixes"].dropna():
            raw = zstandard.ZstdDecompressor().decompress(blob)
            n, m = np.frombuffer(raw, "<i8", 2)
            at = 16

            def take(kind: str, size: int) -> np.ndarray:
                nonlocal at
                out = np.frombuffer(raw, kind, size, at)
                at += out.nbytes
                return out

            ids, versions, own, starts = np.cumsum(take("<i8", m)), take("<u2", m).astype(np.int64), take("<u4", n), take("<i8", n)
            c, b = take("u1", n).astype(np.int64), take("u1", n).astype(np.int64)
            reach = c - 1 + length
            texts = np.zeros((n, most), dtype=np.uint8)
            texts[np.arange(most) < reach[:, None]] = np.frombuffer(raw, np.uint8, offset=at)
            for to, what in zip((around, before, count, doc, version, start), (texts, b, c, ids[own], versions[own], starts), strict=True):
                to.append(what)
        if around:
            around, before, count, doc, version, start = map(np.concatenate, (around, before, count, doc, version, start))
            row, lo, hi = repeated_strings(around, before, count, doc, length)
            found.append(np.stack([doc[row], version[row], start[row] + lo, start[row] + hi - 1 + length], axis=1))
        found += [np.frombuffer(zstandard.ZstdDecompressor().decompress(x), "<i8").reshape(-1, 4) for x in group["known"].dropna()]
        return _merged(pd.DataFrame(np.concatenate(found), columns=["doc_id", "version", "start", "stop"]))

    packed = rows.mapInPandas(suffixes, "bucket long, suffixes binary, known binary")
    return packed.repartition(int(n_buckets), "bucket").groupBy("bucket").applyInPandas(compare, _SPAN)


def _laid_out(held: list[tuple[int, int, int, bytes]]) -> tuple[np.ndarray, ...]:
    ids, versions, froms, texts = zip(*held, strict=True)
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    data = np.frombuffer(b"".join([*texts, bytes(_ANCHOR)]), dtype=np.uint8)
    return data, np.cumsum(sizes) - sizes, sizes, np.array(ids, np.int64), np.array(versions, np.int64), np.array(froms, np.int64)


def _seen_here(data: np.ndarray, first: np.ndarray, reach: np.ndarray, before: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Rows whose bytes and anchor equal those of a row of a smaller document in the same chunk."""
    mixed = before.astype(np.uint64) << np.uint64(8) | reach.astype(np.uint64)
    n = len(data) - 8
    eights = _words(data, n)
    for at in range(0, int(reach.max()), 8):
        word = eights[np.minimum(first + np.minimum(at, np.maximum(reach - 8, 0)), n - 1)]
        mixed = (mixed ^ word) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(31)
    order = np.lexsort((doc, mixed))
    new = np.r_[True, mixed[order][1:] != mixed[order][:-1]]
    lead = order[new][np.cumsum(new) - 1]
    later = (doc[order] > doc[lead]) & (reach[order] == reach[lead]) & (before[order] == before[lead])
    rows, leads = order[later], lead[later]
    equal = np.ones(len(rows), dtype=bool)
    for at in range(int(reach.max())):
        inside = at < reach[rows]
        equal &= ~inside | (data[np.minimum(first[rows] + at, len(data) - 1)] == data[np.minimum(first[leads] + at, len(data) - 1)])
    known = np.zeros(len(first), dtype=bool)
    known[rows[equal]] = True
    return known


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row per document: ``doc_id``, ``rest`` (its remaining bytes), ``n_bytes`` and the removed ``spans``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A byte
    goes if it lies in a string of ``length`` bytes that also starts in a
    document with a smaller ``doc_id``; strings are judged on the input. Text
    is cut by bytes, so the rest may break a character at a cut. NULL and
    empty texts have no bytes; rows without an id stay whole; repeated rows are cut alike.
    """
    found = repeated_spans(docs, length).groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "stop")).alias("s"))
    found = found.withColumnsRenamed({"doc_id": "d", "version": "v"})

    @F.pandas_udf("binary")
    def small(texts: pd.Series) -> pd.Series:
        pack = zstandard.ZstdCompressor(3)
        return texts.map(lambda t: pack.compress(t.encode("utf-8", "surrogatepass") if t else b""))

    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), _version().alias("version"), small("text").alias("text")
    )
    matched = rows.join(found, (F.col("doc_id") == F.col("d")) & (F.col("version") == F.col("v")), "left")

    @F.pandas_udf("rest binary, n_bytes long, spans array<struct<start: long, stop: long>>")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out, unpack = [], zstandard.ZstdDecompressor()
        for text, own in zip(texts, spans, strict=True):
            data = unpack.decompress(text)
            joined: list[list[int]] = []
            for a, b in sorted((s["start"], s["stop"]) for s in own) if own is not None else ():
                if joined and a <= joined[-1][1]:
                    joined[-1][1] = max(b, joined[-1][1])
                else:
                    joined.append([a, b])
            edges = [0, *(x for span in joined for x in span), len(data)]
            rest = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            out.append((rest, len(data), [tuple(span) for span in joined]))
        return pd.DataFrame(out, columns=["rest", "n_bytes", "spans"])

    return matched.select("doc_id", cut("text", "s").alias("c")).select("doc_id", "c.*")
