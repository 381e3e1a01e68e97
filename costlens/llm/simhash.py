"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.llm.components import connected_components
from costlens.llm.storage import checkpointed

SHINGLE_WORDS = 3
MAX_BITS = 3
_SEED = 42
# Shingle hashes whose bits are counted at once, which bounds memory for very long texts.
_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit fingerprint: a bit is set if over half the shingle hashes have it set."""
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, _BLOCK):
        hashes = np.array(
            [
                xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), _SEED)
                for i in range(at, min(n, at + _BLOCK))
            ],
            dtype=">u8",
        )
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big")


def fingerprint_of(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a (signed) long."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        values = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
        return pd.Series(values.view(np.int64))

    return fingerprints(text)


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (``a``, ``b``) of distinct fingerprints in ``f`` that differ in at most ``max_bits`` (up to 3) bits.

    Of two fingerprints that close, one half differs in at most one bit. Each
    half is looked up in a table of halves, as it is and with each of its zero
    bits set: of two halves one bit apart, exactly one reaches the other that
    way. Matches are verified on all 64 bits.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves with balls of radius 1 find distances of up to 3 bits")
    halves = F.array(*[F.struct(F.lit(i).alias("half"), h.alias("part")) for i, h in enumerate((
        F.shiftrightunsigned("f", 32), F.col("f").bitwiseAND((1 << 32) - 1),
    ))])
    table = prints.select(F.col("f"), F.inline(halves))
    flips = F.transform(F.sequence(F.lit(0), F.lit(31)), lambda b: F.pow(F.lit(2.0), b).cast("long"))
    ball = F.concat(F.array(F.lit(0).cast("long")), F.filter(flips, lambda x: F.col("part").bitwiseAND(x) == 0))
    probes = table.select("half", "f", F.col("part"), F.explode(ball).alias("flip")).select(
        "half", F.col("part").bitwiseOR(F.col("flip")).alias("part"), F.col("f").alias("a"), "flip"
    )
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("f")))
    found = probes.join(table, ["half", "part"]).where(
        (apart <= max_bits) & ((F.col("flip") != 0) | (F.col("a") < F.col("f")))
    )
    return found.select(F.least("a", "f").alias("a"), F.greatest("a", "f").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: its fingerprint and the group of documents it is linked with.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``text_hash``, ``fingerprint`` (hexadecimal), ``component_id``
    (the smallest ``doc_id`` that can be reached over links) and ``root`` (a
    key of the group). Texts without words have fingerprint zero and are linked like any
    other. Repeated rows stay repeated; a NULL ``doc_id`` never names a group
    unless no member has an id. Documents with equal fingerprints are one node
    of the graph, so groups of copies cost no pairs.
    """
    marked = checkpointed(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.xxhash64("text").alias("text_hash"),
            fingerprint_of(F.col("text"), shingle_words).alias("f"),
        )
    )
    nodes = marked.groupBy("f").agg(F.min("doc_id").alias("least"))
    roots = connected_components(close_pairs(nodes.select("f"), max_bits))
    grouped = nodes.join(roots, nodes["f"] == roots["node"], "left").select(
        "f", "least", F.coalesce("root", "f").alias("root")
    )
    named = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = grouped.join(named, "root").select("f", "root", "component_id")
    return marked.join(groups, "f").select(
        "doc_id",
        "text_hash",
        F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"),
        "component_id",
        "root",
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest ``doc_id``.

    Rows that share that id are told apart by a hash of their text, and exact
    repeats of the row that stays are dropped too. Columns are those of ``docs``.
    """
    found = near_duplicates(docs, shingle_words, max_bits)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_hash"))
    stay = found.groupBy("root").agg(first.alias("k")).select(
        F.col("k.doc_id").alias("id"), F.col("k.text_hash").alias("hash")
    )
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id0"), F.xxhash64("text").alias("hash0"))
    match = rows["id0"].eqNullSafe(stay["id"]) & (rows["hash0"] == stay["hash"])
    one = rows.join(stay, match, "left_semi").dropDuplicates(["id0", "hash0"])
    return one.select("row.*")
