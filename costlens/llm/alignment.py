"""How the tokens of two vocabularies line up over the same text, weighed by how often they meet in a corpus.

Two tokens are linked where their bytes overlap. How often a pair of ids is
linked in the whole corpus tells which token of one vocabulary stands for which
of the other, so documents can be scored, and embeddings carried over, by it.

Every pair of a document is a record, and records far outnumber documents, so
they are counted by external sorting. Tasks encode documents in chunks of
bounded size and deal each chunk's records by the second side's id into
buckets, each a sorted, compressed run. Runs of a bucket are merged by a heap,
some at a time, until one run holds the count of every pair; as pairs lie in
the order of the second side's ids, its greatest counts fall out on the way.
The counts then meet the chunks' runs again, and what each document's pairs add
up to streams back to it. No step holds more than a fixed number of chunks, so
a pair found in every document makes no task large.
"""

from __future__ import annotations

import heapq
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm.storage import checkpointed
from costlens.llm.tokens import load_encoder, load_pieces, token_bytes

BUCKETS = 32
# Text encoded together; a longer document is a chunk of its own. A task needs about 70 times as much memory.
CHUNK_BYTES = 2 << 20
CHUNK_DOCS = 1 << 16
# Runs merged at once, and pairs in a block of a run.
FAN_IN = 256
BLOCK_PAIRS = 1 << 14
# A record is one number: bucket, rest of the second id, first id, document within the chunk.
_ID_BITS, _DOC_BITS = 21, 16
_PAIR_BITS = 2 * _ID_BITS

_FACTS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string"
_CHUNKS = f"chunk long, bucket int, totals binary, places binary, doc int, {_FACTS}"
_RESULT = _FACTS.replace(", groups string", ", n_best long, count_sum long, groups string")


def _pack(*arrays: np.ndarray) -> bytes:
    """Arrays of whole numbers from 0 up as one compressed block, each in its narrowest type."""
    head, body = [], []
    for values in arrays:
        narrow = values.astype(np.min_scalar_type(int(values.max(initial=0))))
        head.append(struct.pack("<BI", narrow.itemsize, len(narrow)))
        body.append(narrow.tobytes())
    return zstandard.compress(b"".join(head + body), 3)


def _unpack(block: bytes, n: int) -> list[np.ndarray]:
    data, at, out = zstandard.decompress(block), 5 * n, []
    for k in range(n):
        width, length = struct.unpack_from("<BI", data, 5 * k)
        out.append(np.frombuffer(data, f"<u{width}", length, at).astype(np.int64))
        at += width * length
    return out


def _write_run(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """A sorted run of (pair, count) as blocks that can be read one at a time."""
    out = []
    for at in range(0, len(keys), BLOCK_PAIRS):
        part = keys[at : at + BLOCK_PAIRS]
        block = _pack(np.diff(part, prepend=0), counts[at : at + BLOCK_PAIRS])
        out += [struct.pack("<I", len(block)), block]
    return b"".join(out)


def _read_run(run: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    at = 0
    while at < len(run):
        (size,) = struct.unpack_from("<I", run, at)
        steps, counts = _unpack(run[at + 4 : at + 4 + size], 2)
        yield np.cumsum(steps), counts
        at += 4 + size


def _sum_equal(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(counts, first)


def merge_runs(runs: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The sum of sorted runs as sorted blocks; one block of each run is in memory at a time.

    The heap names the run whose block ends first: up to that pair, everything is at hand.
    """
    readers = [_read_run(run) for run in runs if run]
    blocks = [next(reader) for reader in readers]
    ends = [(int(keys[-1]), i) for i, (keys, _) in enumerate(blocks)]
    heapq.heapify(ends)
    while ends:
        last, done = ends[0]
        taken = []
        for _, i in ends:
            keys, counts = blocks[i]
            cut = int(np.searchsorted(keys, last, "right"))
            taken.append((keys[:cut], counts[:cut]))
            blocks[i] = keys[cut:], counts[cut:]
        yield _sum_equal(*(np.concatenate(side) for side in zip(*taken, strict=True)))
        while ends and not len(blocks[ends[0][1]][0]):  # several blocks may end at the same pair
            done = ends[0][1]
            fresh = next(readers[done], None)
            if fresh is None:
                heapq.heappop(ends)
            else:
                blocks[done] = fresh
                heapq.heapreplace(ends, (int(fresh[0][-1]), done))


def _joined(runs: list[bytes]) -> bytes:
    return b"".join(_write_run(keys, counts) for keys, counts in merge_runs(runs))


class _Texts:
    """Texts of a chunk as ids of both vocabularies."""

    def __init__(self, first: str, second: str) -> None:
        self.encode_a, self.bytes_a = load_encoder(first, plain=True), token_bytes(first)
        self.model_b, self.bytes_b = load_pieces(second)
        self.length_a, self.length_b = (np.array([len(t) for t in side]) for side in (self.bytes_a, self.bytes_b))
        # Decimal ids with what follows them: another id of the side, or the end of the side's part of a group.
        self.names = [f"{i}{sign}" for i in range(len(self.bytes_a)) for sign in ",|"]
        self.names += [f"{i}{sign}" for i in range(len(self.bytes_b)) for sign in ",;"]

    def ids(self, text: str | None) -> tuple[int, np.ndarray, np.ndarray]:
        """The text's size in bytes with a leading space, and its ids; all empty where an encoder changes the text."""
        if text:
            spaced = f" {text}".encode()
            a, b = self.encode_a(f" {text}"), self.model_b.encode(text, num_threads=1)
            if spaced == b"".join(map(self.bytes_a.__getitem__, a)) == b"".join(map(self.bytes_b.__getitem__, b)):
                return len(spaced), np.array(a, np.int64), np.array(b, np.int64)
        return 0, np.zeros(0, np.int64), np.zeros(0, np.int64)


def _align(chunk: int, doc_ids: list, encoded: list, side: _Texts, describe: Callable[[str], str]) -> pd.DataFrame:
    """One row per document of a chunk, and one per bucket with the chunk's pairs."""
    n_docs = len(encoded)
    stops = np.cumsum([size for size, _, _ in encoded])
    n_a, n_b = (np.array([len(e[k]) for e in encoded]) for k in (1, 2))
    a, b = (np.concatenate([e[k] for e in encoded]) for k in (1, 2))
    ends_a, ends_b = np.cumsum(side.length_a[a]), np.cumsum(side.length_b[b])

    # Bytes where a token ends, on one side (1, 2) or both (3), cut the text into links.
    marks = np.zeros(int(stops[-1]) + 1, np.uint8)
    marks[ends_a] |= 1
    marks[ends_b] |= 2
    cuts = np.flatnonzero(marks)
    ended_a, ended_b = (marks[cuts] & 1).astype(np.int64), (marks[cuts] >> 1).astype(np.int64)
    link_a, link_b = a[np.cumsum(ended_a) - ended_a], b[np.cumsum(ended_b) - ended_b]
    n_links = np.diff(np.searchsorted(cuts, stops, "right"), prepend=0)
    shared = cuts[marks[cuts] == 3]
    n_groups = np.diff(np.searchsorted(shared, stops, "right"), prepend=0)

    # Written groups: a token comes after its own side's earlier tokens and those of the other side's earlier parts.
    group_a, group_b = np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b)
    upto_a, upto_b = np.searchsorted(ends_a, shared, "right"), np.searchsorted(ends_b, shared, "right")
    written = np.empty(len(a) + len(b), np.int64)
    before_b = np.concatenate([[0], upto_b])
    written[np.arange(len(a)) + before_b[group_a]] = 2 * a + (marks[ends_a] == 3)
    written[np.arange(len(b)) + upto_a[group_b]] = 2 * (len(side.bytes_a) + b) + (marks[ends_b] == 3)
    spans = np.concatenate([[0], np.cumsum(n_a + n_b)])
    name = side.names.__getitem__
    groups = [
        describe("".join(map(name, written[s:e].tolist()))[:-1]) if e > s else "" for s, e in zip(spans[:-1], spans[1:])
    ]
    facts = pd.DataFrame(
        {"chunk": chunk, "bucket": -1, "totals": None, "places": None, "doc": range(n_docs), "doc_id": doc_ids,
         "n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links, "groups": groups}
    )

    doc = np.repeat(np.arange(n_docs), n_links)
    pair = (link_b // BUCKETS) << _ID_BITS | link_a
    records, n = np.unique((link_b % BUCKETS) << (_PAIR_BITS + _DOC_BITS) | pair << _DOC_BITS | doc, return_counts=True)
    bounds = np.searchsorted(records >> (_PAIR_BITS + _DOC_BITS), np.arange(BUCKETS + 1))
    runs = []
    for bucket, (s, e) in enumerate(zip(bounds[:-1], bounds[1:])):
        if e > s:
            pairs, docs = records[s:e] >> _DOC_BITS & (1 << _PAIR_BITS) - 1, records[s:e] & (1 << _DOC_BITS) - 1
            first = np.flatnonzero(np.diff(pairs, prepend=-1))
            run = _write_run(pairs[first], np.add.reduceat(n[s:e], first))
            runs.append((chunk, bucket, run, _pack(np.diff(first, append=e - s), docs, n[s:e])))
    return pd.concat([facts, pd.DataFrame(runs, columns=["chunk", "bucket", "totals", "places"])])


def _contributions(runs: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
    """What the pairs of a bucket add to the documents of each chunk."""
    if runs.empty:
        return pd.DataFrame(columns=["chunk", "sums"])
    blocks = list(_read_run(counts["totals"].iloc[0]))
    pairs, total = (np.concatenate(side) for side in zip(*blocks, strict=True))
    first = np.flatnonzero(np.diff(pairs >> _ID_BITS, prepend=-1))
    most = np.repeat(np.maximum.reduceat(total, first), np.diff(first, append=len(pairs)))
    rows = []
    for chunk, run, places in zip(runs["chunk"], runs["totals"], runs["places"], strict=True):
        own = np.concatenate([keys for keys, _ in _read_run(run)])
        per_pair, docs, n = _unpack(places, 3)
        at = np.repeat(np.searchsorted(pairs, own), per_pair)
        order = np.argsort(docs, kind="stable")
        docs, n, at = docs[order], n[order], at[order]
        start = np.flatnonzero(np.diff(docs, prepend=-1))
        best = np.add.reduceat(np.where(total[at] == most[at], n, 0), start)
        rows.append((chunk, _pack(docs[start], best, np.add.reduceat(n * total[at], start))))
    return pd.DataFrame(rows, columns=["chunk", "sums"])


def _completed(facts: pd.DataFrame, added: pd.DataFrame) -> pd.DataFrame:
    """The documents of a chunk with the sums of all buckets."""
    best, total = np.zeros(len(facts), np.int64), np.zeros(len(facts), np.int64)
    for sums in added["sums"]:
        docs, b, t = _unpack(sums, 3)
        best[docs] += b
        total[docs] += t
    return facts.assign(n_best=best[facts["doc"]], count_sum=total[facts["doc"]])[[c.split()[0] for c in _RESULT.split(", ")]]


def align_vocabularies(
    docs: DataFrame, first: str, second: str, describe: Callable[[str], str] = str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Every document's alignment between a byte-level vocabulary file and a ``sentencepiece`` model.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Texts
    are encoded with a leading space and without special tokens. Returns per
    row of ``docs``: ``n_a`` and ``n_b`` tokens; ``n_groups`` parts that begin
    and end with tokens of both sides; ``n_links`` overlapping token pairs;
    ``n_best`` links whose pair is the most frequent of its second id in the
    corpus, ties included; ``count_sum``, the corpus counts of all links; and
    ``groups`` (``a1,a2|b1;a3|b2,b3``: ids in order) passed through
    ``describe``, which may shorten it. Rows with NULL or empty texts, or
    texts that a vocabulary cannot give back byte by byte, have zeros and ''.
    Repeated rows count and return each by itself; no rows give no rows.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        side = _Texts(first, second)
        chunk, size, ids, encoded = TaskContext.get().partitionId() << 32, 0, [], []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"], strict=True):
                ids.append(doc_id)
                encoded.append(side.ids(text))
                size += encoded[-1][0]
                if size >= chunk_bytes or len(ids) == CHUNK_DOCS:
                    yield _typed(_align(chunk, ids, encoded, side, describe))
                    chunk, size, ids, encoded = chunk + 1, 0, [], []
        if ids:
            yield _typed(_align(chunk, ids, encoded, side, describe))

    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    stored = checkpointed(narrow.mapInPandas(encode, _CHUNKS))
    n_parts = -(-stored.select("chunk").distinct().count() // FAN_IN) or 1
    runs = stored.where("bucket >= 0").select(
        "bucket", F.pmod(F.xxhash64("chunk"), F.lit(n_parts)).alias("part"), "chunk", "totals", "places"
    )

    def merge(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(*key, _joined(list(group["totals"])))], columns=["bucket", "part", "totals"])

    counts, left = runs.select("bucket", "part", "totals"), n_parts
    while True:
        counts = counts.groupBy("bucket", "part").applyInPandas(merge, "bucket int, part long, totals binary")
        if left == 1:
            break
        left = -(-left // FAN_IN)
        counts = counts.withColumn("part", F.pmod("part", F.lit(left)))
    all_parts = F.explode(F.expr(f"sequence(0L, {n_parts - 1}L)"))
    every = counts.select("bucket", all_parts.alias("part"), "totals")
    sums = runs.groupBy("bucket", "part").cogroup(every.groupBy("bucket", "part")).applyInPandas(
        _contributions, "chunk long, sums binary"
    )
    facts = stored.where("bucket < 0").select("chunk", "doc", *[c.split()[0] for c in _FACTS.split(", ")])
    return facts.groupBy("chunk").cogroup(sums.groupBy("chunk")).applyInPandas(_completed, _RESULT)


def _typed(rows: pd.DataFrame) -> pd.DataFrame:
    """Whole numbers that may be missing keep their type."""
    whole = [c.split()[0] for c in _CHUNKS.split(", ") if c.endswith(("long", "int"))]
    return rows.astype(dict.fromkeys(whole, "Int64"))
