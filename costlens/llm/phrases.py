"""Phrases of two or three words that belong together, per language.

A phrase scores high where its parts seldom occur without each other. Only
phrases found often enough count. The documents are dealt into a few shards,
and each shard's phrases are counted completely, by hash: first word pairs, then
triples whose two pairs are frequent. A phrase that reaches the support in the
corpus reaches its share of it in at least one shard, so those frequent in some
shard hold all that matter. Their union is kept in bitmaps of fixed size. A last
pass counts every word and every phrase in a bitmap exactly, by its text.
Phrases that share a bit with a frequent one are counted too and then dropped.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.llm.storage import checkpointed, shuffles_removed

MIN_COUNT = 10
TOP = 2000
# A phrase goes where a longer one makes up this many hundredths of its occurrences.
ABSORBED_PERCENT = 50
SCORE_SCALE = 1_000_000
UNKNOWN_LANGUAGE = "und"
SHARDS = 4
# Words counted together in a task before their counts are passed on.
CHUNK_WORDS = 1 << 22
_CHUNK_VOCABULARY = 1 << 20
# Bits of a mined phrase's hash, and of a bitmap, which is built in slices. More phrases than fit cost work, not accuracy.
_HASH_BITS, _BITMAP_BITS, _SLICE_BITS = 40, 27, 20

# Words are parted by spaces and tabs, pieces by these signs; \xff is in no text.
_BREAK = b"\xff"
_SIGNS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", _BREAK * 10 + b" ")
_ROWS = 1 << 16


class _Chunk:
    """Word numbers of the texts of each language; 0 ends a piece."""

    def __init__(self) -> None:
        numbers = count()
        self.number = defaultdict(numbers.__next__)
        self.number[_BREAK]
        self.parts: dict[str, list[np.ndarray]] = defaultdict(list)
        self.size = 0

    def add(self, lang: str, text: bytes) -> None:
        words = text.lower().translate(_SIGNS).replace(_BREAK, b" \xff ").split()
        words.append(_BREAK)
        self.parts[lang].append(np.fromiter(map(self.number.__getitem__, words), np.int64, len(words)))
        self.size += len(words)

    def hashes(self) -> np.ndarray:
        return np.array([xxhash.xxh64_intdigest(w) for w in self.number], np.uint64)


def _chunks(batches: Iterator[pa.RecordBatch], chunk_words: int) -> Iterator[_Chunk]:
    chunk = _Chunk()
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast("binary").to_pylist(), strict=True):
            chunk.add(lang, text)
            if chunk.size >= chunk_words or len(chunk.number) >= _CHUNK_VOCABULARY:
                yield chunk
                chunk = _Chunk()
    if chunk.size:
        yield chunk


def _mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One hash for two, in order."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + second * np.uint64(0xC2B2AE3D27D4EB4F)
    return mixed ^ mixed >> np.uint64(29)


def _in(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bits = hashes >> np.uint64(64 - _BITMAP_BITS)
    return (bitmap[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


class _Phrases:
    """The distinct pairs of a language in a chunk, and the word triples whose two pairs are in a bitmap."""

    def __init__(self, lang: str, parts: list[np.ndarray], hashes: np.ndarray) -> None:
        self.words, self.hashes = np.concatenate(parts), hashes
        real = self.words > 0
        self.at = np.flatnonzero(real[:-1] & real[1:])
        keys = self.words[self.at] << 32 | self.words[self.at + 1]
        self.pairs, self.which, self.n_pairs = np.unique(keys, return_inverse=True, return_counts=True)
        seed = np.array([xxhash.xxh64_intdigest(lang)], np.uint64)
        self.pair_hashes = _mixed(_mixed(hashes[self.pairs >> 32], hashes[self.pairs & 0xFFFFFFFF]), seed)

    def triples(self, bitmap: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """First pair (its place in ``pairs``), third word, count and hash of each distinct triple."""
        known = np.flatnonzero(_in(bitmap, self.pair_hashes)[self.which])
        first = known[:-1][(np.diff(known) == 1) & (np.diff(self.at[known]) == 1)]
        keys, n = np.unique(self.which[first] << 32 | self.words[self.at[first] + 2], return_counts=True)
        pair, third = keys >> 32, keys & 0xFFFFFFFF
        return pair, third, n, _mixed(self.pair_hashes[pair], self.hashes[third])


def _mine(docs: DataFrame, chunk_words: int, pairs: Broadcast | None = None) -> DataFrame:
    """(``shard``, ``h``, ``n``): how often each word pair occurs, or with a bitmap of pairs each triple of them.

    The counts of a shard are in parts, to be added up. ``h`` is the upper part of a hash, which takes less room.
    """

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % SHARDS
        for chunk in _chunks(batches, chunk_words):
            hashes = chunk.hashes()
            for lang, parts in chunk.parts.items():
                found = _Phrases(lang, parts, hashes)
                n, h = (found.n_pairs, found.pair_hashes) if pairs is None else found.triples(pairs.value)[2:]
                table = pa.table({"shard": np.full(len(h), shard, np.int32), "h": (h >> np.uint64(64 - _HASH_BITS)).view(np.int64), "n": n})
                yield from table.to_batches(max_chunksize=_ROWS)

    return docs.mapInArrow(mine, "shard int, h long, n long")


def _frequent(mined: DataFrame, min_count: int) -> DataFrame:
    """Hashes that are frequent in some shard and, by all shards' counts, may be so in the corpus."""
    local = [F.sum(F.when(F.col("shard") == s, F.col("n")).otherwise(0)) for s in range(SHARDS)]
    counts = mined.repartition("h").groupBy("h").agg(F.greatest(*local).alias("most"), F.sum("n").alias("n"))
    return counts.where((F.col("most") >= -(-min_count // SHARDS)) & (F.col("n") >= min_count)).select("h")


def _bitmap(hashes: DataFrame) -> Broadcast:
    """A bit for each hash's highest bits, built in slices; of the same size for any number of rows."""
    within = _SLICE_BITS - 3

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices: dict[int, np.ndarray] = {}
        for batch in batches:
            bits = batch.column("h").to_numpy() >> (_HASH_BITS - _BITMAP_BITS)
            for k in np.unique(bits >> _SLICE_BITS):
                own = bits[bits >> _SLICE_BITS == k] & (1 << _SLICE_BITS) - 1
                part = slices.setdefault(int(k), np.zeros(1 << within, np.uint8))
                np.bitwise_or.at(part, own >> 3, np.left_shift(1, own & 7).astype(np.uint8))
        columns = {"k": pa.array(slices, pa.int32()), "bits": pa.array([s.tobytes() for s in slices.values()], pa.binary())}
        yield pa.RecordBatch.from_pydict(columns)

    with shuffles_removed(hashes.sparkSession):
        dealt = hashes.repartition(F.shiftright("h", _HASH_BITS - _BITMAP_BITS + _SLICE_BITS))
        slices = dealt.mapInArrow(fill, "k int, bits binary").collect()  # at most 2 ** 7
    whole = np.zeros(1 << (_BITMAP_BITS - 3), np.uint8)
    for k, bits in slices:
        whole[k << within : (k + 1) << within] |= np.frombuffer(bits, np.uint8)
    return hashes.sparkSession.sparkContext.broadcast(whole)


def _count_phrases(docs: DataFrame, pairs: Broadcast, triples: Broadcast, chunk_words: int) -> DataFrame:
    """(``lang``, ``words``, ``phrase``, ``n``) to be added up; ``words`` 0 is the number of all words."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches, chunk_words):
            hashes, texts = chunk.hashes(), pa.array(list(chunk.number), pa.binary())

            def text(*numbers: np.ndarray) -> pa.Array:
                return pc.binary_join_element_wise(*[texts.take(pa.array(k)) for k in numbers], b" ")

            for lang, parts in chunk.parts.items():
                found = _Phrases(lang, parts, hashes)
                words, n = np.unique(found.words[found.words > 0], return_counts=True)
                two = _in(pairs.value, found.pair_hashes)
                pair, third, n_triples, triple_hashes = found.triples(pairs.value)
                three = _in(triples.value, triple_hashes)
                first = found.pairs[pair[three]]
                counted = [
                    (0, pa.array([b""]), np.array([n.sum()])),
                    (1, texts.take(pa.array(words)), n),
                    (2, text(found.pairs[two] >> 32, found.pairs[two] & 0xFFFFFFFF), found.n_pairs[two]),
                    (3, text(first >> 32, first & 0xFFFFFFFF, third[three]), n_triples[three]),
                ]
                for k, phrases, n in counted:
                    same = {"lang": pa.repeat(lang, len(n)), "words": np.full(len(n), k, np.int32)}
                    yield from pa.table(same | {"phrase": phrases.cast("string"), "n": n}).to_batches(max_chunksize=_ROWS)

    return docs.mapInArrow(tally, "lang string, words int, phrase string, n long")


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """(``lang``, ``words``, ``phrase``, ``a``): words, and phrases of two and three, found ``min_count`` times or more.

    ``words`` is how many the phrase has; 0 stands for all words of the language together.
    """
    narrow = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col("text").cast("string").alias("text")
    ).where(F.length("text") > 0)
    pairs = _bitmap(_frequent(_mine(narrow, chunk_words), min_count))
    triples = _bitmap(_frequent(_mine(narrow, chunk_words, pairs), min_count))
    counted = _count_phrases(narrow, pairs, triples, chunk_words).groupBy("lang", "words", "phrase").agg(F.sum("n").alias("a"))
    return counted.where((F.col("a") >= min_count) | (F.col("words") == 0))


def cut_score(a: str, left: str, right: str) -> Column:
    """a * a / (left * right) in millionths, rounded down; exact for counts whose products pass 64 bits."""
    whole, one, other = (F.col(c).cast("decimal(19,0)") for c in (a, left, right))
    return F.call_function("div", whole * whole * F.lit(SCORE_SCALE), one * other).cast("long")


def collocations(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    top: int = TOP,
    absorbed_percent: int = ABSORBED_PERCENT,
    chunk_words: int = CHUNK_WORDS,
) -> DataFrame:
    """The ``top`` phrases of every language by how firmly their words belong together.

    ``docs`` needs ``text`` and ``lang``; other columns are ignored. Letters A
    to Z are lower-cased; phrases don't cross punctuation or line ends. For a
    phrase found ``a`` times, cut into parts found ``l`` and ``r`` times, the
    score is a * a / (l * r) in millionths, rounded down, at its weakest cut.
    A phrase found mostly inside one longer phrase is left out. Returns
    ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the
    language) and ``score``. Texts without a language form the language
    ``und``, NULL and empty texts have no words, repeated rows count again,
    and no rows give no phrases.
    """
    counted = checkpointed(frequent_phrases(docs, min_count, chunk_words))
    total = counted.where("words = 0").select("lang", F.col("a").alias("n"))
    part = counted.where("words IN (1, 2)").select("lang", F.col("phrase").alias("part"), F.col("a").alias("found"))
    candidates = counted.where("words > 1").withColumn("w", F.split("phrase", " "))

    def joined(start: int, length: Column | int) -> Column:
        return F.array_join(F.slice("w", start, length), " ")

    cuts = F.explode(
        F.transform(
            F.sequence(F.lit(1), F.col("words") - 1),
            lambda k: F.struct(k.alias("k"), joined(1, k).alias("first"), joined(k + 1, F.col("words") - k).alias("rest")),
        )
    )
    cut = candidates.select("lang", "words", "phrase", "a", cuts.alias("cut")).select("lang", "words", "phrase", "a", "cut.*")
    cut = cut.join(part.withColumnsRenamed({"part": "first", "found": "l"}), ["lang", "first"])
    cut = cut.join(part.withColumnsRenamed({"part": "rest", "found": "r"}), ["lang", "rest"])
    weakest = F.min(F.struct(cut_score("a", "l", "r").alias("score"), "k", "l", "r")).alias("weakest")
    scored = cut.groupBy("lang", "words", "phrase", "a").agg(weakest)

    inner = F.explode(F.array(joined(1, 2), joined(2, 2)))
    longer = candidates.where("words = 3").select("lang", inner.alias("phrase"), F.col("a").alias("longer"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    left = scored.join(longer, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("longer") < absorbed_percent * F.col("a"), F.lit(True))
    )
    best_first = Window.partitionBy("lang").orderBy(F.desc("weakest.score"), F.desc("a"), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(best_first).cast("long")).where(F.col("rank") <= top)
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")
