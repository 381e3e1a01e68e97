"""Token sequences in training order, as shards of fixed stride.

Documents are encoded and cut into sequences of equal length. A keyed Feistel
network with cycle-walking permutes the numbers 0..N-1 of the sequences, so
every sequence has one global slot and no slot is free. Slots are
range-partitioned into shards: records of equal size one after another, so the
record of any slot is found by arithmetic and reading resumes anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.llm.storage import checkpointed
from costlens.llm.tokens import load_encoder

SEQUENCE_TOKENS = 1024
SEQUENCES_PER_SHARD = 512
END_OF_DOCUMENT = 0
_ROUNDS = 6

PIECES = "array<struct<slot: long, offset: int, doc_id: long, start: long, length: int>>"


def permute(numbers: np.ndarray, n: int, key: int) -> np.ndarray:
    """A keyed permutation of 0..n-1 applied to ``numbers``; different keys give different orders."""
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    out = numbers.astype(np.uint64)
    walking = np.ones(len(out), dtype=bool)
    while walking.any():
        left, right = out[walking] >> half, out[walking] & mask
        for r in range(_ROUNDS):
            salt = np.uint64((key * 0x9E3779B97F4A7C15 + r * 0xD1B54A32D192ED03) & (2**64 - 1))
            mixed = (right ^ salt) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ mixed >> np.uint64(31)) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ (mixed >> np.uint64(29) & mask)
        out[walking] = left << half | right
        walking = out >= np.uint64(n)
    return out.astype(np.int64)


def token_sequences(docs: DataFrame, vocabulary: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Documents joined end to end in each task and cut into sequences of equal length.

    A document is its ids followed by id 0. Only the last sequence of a task is
    padded, with id 0. Returns ``task`` and ``nth`` (which name the sequence),
    ``tokens`` (unsigned 16-bit little-endian) and ``pieces`` (which tokens of
    which document lie where).
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, task, nth = load_encoder(vocabulary), TaskContext.get().partitionId(), 0
        buffer, pieces, held = np.empty(sequence_tokens, dtype="<u2"), [], 0
        rows: list[tuple] = []

        def done() -> None:
            nonlocal pieces, held, nth
            buffer[held:] = END_OF_DOCUMENT
            rows.append((task, nth, buffer.tobytes(), pieces))
            pieces, held, nth = [], 0, nth + 1

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.array([*encode(text), END_OF_DOCUMENT] if text else [END_OF_DOCUMENT])
                if ids.max() > 0xFFFF:
                    raise ValueError("token ids over 65535 do not fit a record")
                at = 0
                while at < len(ids):
                    take = min(sequence_tokens - held, len(ids) - at)
                    buffer[held : held + take] = ids[at : at + take]
                    pieces.append((held, None if pd.isna(doc_id) else int(doc_id), at, take))
                    held, at = held + take, at + take
                    if held == sequence_tokens:
                        done()
                if len(rows) >= 2048:
                    yield pd.DataFrame(rows, columns=["task", "nth", "tokens", "pieces"])
                    rows = []
        if held:
            done()
        if rows:
            yield pd.DataFrame(rows, columns=["task", "nth", "tokens", "pieces"])

    schema = "task int, nth long, tokens binary, pieces array<struct<offset: int, doc_id: long, start: long, length: int>>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(run, schema)


def training_shards(
    docs: DataFrame,
    vocabulary: str,
    key: int = 1,
    sequence_tokens: int = SEQUENCE_TOKENS,
    sequences_per_shard: int = SEQUENCES_PER_SHARD,
) -> DataFrame:
    """One row per shard: ``shard_id``, ``first_slot``, ``n_sequences``, ``sequence_tokens``, ``data``, ``pieces``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``data``
    holds the records of consecutive slots, ``2 * sequence_tokens`` bytes each;
    all shards but the last have ``sequences_per_shard`` of them. NULL and empty texts
    are one token, repeated rows are kept, an empty table has no shards.
    Sequences are stored once before they are numbered, so a lost executor
    cannot change their slots.
    """
    cut = checkpointed(token_sequences(docs, vocabulary, sequence_tokens))
    counts = cut.groupBy("task").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("task", F.coalesce(before, F.lit(0)).alias("before"))  # a row for each task
    total = counts.agg(F.sum("n")).first()[0] or 0

    @F.pandas_udf("long")
    def slot_of(number: pd.Series) -> pd.Series:
        return pd.Series(permute(number.to_numpy(), total, key))

    slotted = cut.join(F.broadcast(offsets), "task").select(
        slot_of(F.col("before") + F.col("nth")).alias("slot"), "tokens", "pieces"
    )
    shards = -(-total // sequences_per_shard)
    width = max(1, min(shards, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    ordered = (
        slotted.withColumn("shard_id", F.floor(F.col("slot") / sequences_per_shard))
        .repartitionByRange(width, "shard_id")
        .sortWithinPartitions("slot")
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, slots, data, pieces = None, [], [], []

        def row() -> pd.DataFrame:
            found = (shard, slots[0], len(slots), sequence_tokens, b"".join(data), pieces)
            return pd.DataFrame([found], columns=["shard_id", "first_slot", "n_sequences", "sequence_tokens", "data", "pieces"])

        for batch in batches:
            for at, slot, tokens, own in zip(batch["shard_id"], batch["slot"], batch["tokens"], batch["pieces"], strict=True):
                if at != shard:
                    if slots:
                        yield row()
                    shard, slots, data, pieces = at, [], [], []
                slots.append(slot)
                data.append(tokens)
                pieces.extend((slot, p["offset"], p["doc_id"], p["start"], p["length"]) for p in own)
        if slots:
            yield row()

    return ordered.mapInPandas(
        write,
        f"shard_id long, first_slot long, n_sequences int, sequence_tokens int, data binary, pieces {PIECES}",
    )


def read_from(shards: DataFrame, slot: int) -> DataFrame:
    """(``slot``, ``tokens``) from ``slot`` on, which is how training resumes; earlier shards are not read."""
    stride = F.col("sequence_tokens") * 2
    rest = shards.where(F.col("first_slot") + F.col("n_sequences") > slot)
    numbered = rest.select("first_slot", "data", stride.alias("stride"), F.explode(F.sequence(F.lit(0), F.col("n_sequences") - 1)).alias("k"))
    record = F.substring(F.col("data"), F.col("k") * F.col("stride") + 1, F.col("stride"))
    return numbered.select((F.col("first_slot") + F.col("k")).alias("slot"), record.alias("tokens")).where(F.col("slot") >= slot)
