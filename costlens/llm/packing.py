"""Packing documents into training sequences of equal length and balanced cost.

Tokens are packed in the task that encodes them, one window of documents at a
time, so nothing is shuffled and no task holds more than a window. Within a
window, whole stretches of a long document fill sequences of their own. The
remaining pieces are taken longest first and each goes to the sequence whose
estimated cost (linear in tokens plus quadratic in piece length, as attention
is) is lowest among those that still have room for it; a piece that fits
nowhere whole is cut. The capacities of a window add up to its token count:
full sequences, then lengths that are powers of two, which need no padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm.tokens import load_encoder

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0
# Tokens packed together; bounds the memory of a task and the unevenness of a window.
WINDOW_TOKENS = 1 << 20
# Model width, which sets the weight of the quadratic attention term.
MODEL_WIDTH = 1024

_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
    "ids array<int>"
)


def assign(lengths: np.ndarray, capacity: int, width: int) -> list[tuple[int, int, int, int, int]]:
    """Place pieces shorter than ``capacity`` into sequences that they fill exactly.

    Returns (piece, start in piece, length, sequence, offset) rows. Longer
    pieces come first, ties in input order.
    """
    total = int(lengths.sum())
    rest = total % capacity
    sizes = [capacity] * (total // capacity) + [1 << b for b in range(rest.bit_length())[::-1] if rest >> b & 1]
    size = np.array(sizes, dtype=np.int64)
    room, cost = size.copy(), np.zeros(len(size))
    placed = []
    for piece in np.argsort(-lengths, kind="stable"):
        start, left = 0, int(lengths[piece])
        while left:
            fits = room >= left
            open_to = fits if fits.any() else room > 0
            at = int(np.where(open_to, cost, np.inf).argmin())
            take = min(left, int(room[at]))
            placed.append((int(piece), start, take, at, int(size[at] - room[at])))
            room[at] -= take
            cost[at] += take + take * take / (6 * width)
            start, left = start + take, left - take
    return placed


def _pack_window(docs: list[tuple[object, np.ndarray]], first: int, capacity: int, width: int, with_ids: bool):
    """Rows of the pieces of one window and the number of sequences used."""
    rows = []

    def put(doc: int, start: int, length: int, sequence: int, offset: int) -> None:
        doc_id, ids = docs[doc]
        piece = ids[start : start + length]
        crc = zlib.crc32(piece.astype("<u4").tobytes())
        rows.append((doc_id, start, length, crc, len(ids), first + sequence, offset, piece if with_ids else None))

    used, tails = 0, []
    for doc, (_, ids) in enumerate(docs):
        whole = len(ids) // capacity
        for k in range(whole):
            put(doc, k * capacity, capacity, used, 0)
            used += 1
        if len(ids) % capacity:
            tails.append((doc, whole * capacity))
    lengths = np.array([len(docs[d][1]) - at for d, at in tails], dtype=np.int64)
    most = -1
    for piece, start, length, sequence, offset in assign(lengths, capacity, width):
        doc, at = tails[piece]
        put(doc, at + start, length, used + sequence, offset)
        most = max(most, sequence)
    return rows, used + most + 1


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    window_tokens: int = WINDOW_TOKENS,
    model_width: int = MODEL_WIDTH,
    with_ids: bool = True,
) -> DataFrame:
    """One row per piece of a document: where its tokens lie in which sequence.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A
    document is its token ids followed by id 0, so a NULL or empty text is one
    token. Each row is packed by itself: repeated rows and NULL ids are kept.
    An empty table gives no rows. ``sequence_id`` is unique and, for the same
    partitions, the same on every run; ``ids`` holds the tokens unless
    ``with_ids`` is off.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = load_encoder(vocabulary)
        window, held, sequence = [], 0, TaskContext.get().partitionId() << 40

        def flush() -> pd.DataFrame:
            nonlocal window, held, sequence
            rows, used = _pack_window(window, sequence, sequence_tokens, model_width, with_ids)
            sequence, window, held = sequence + used, [], 0
            out = pd.DataFrame(rows, columns=[c.split()[0] for c in _SCHEMA.split(", ")])
            return out.astype({"doc_id": "Int64"})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.array([*encode(text), END_OF_DOCUMENT] if text else [END_OF_DOCUMENT], dtype=np.int32)
                window.append((None if pd.isna(doc_id) else int(doc_id), ids))
                held += len(ids)
                if held >= window_tokens:
                    yield flush()
        if window:
            yield flush()

    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    out = narrow.mapInPandas(run, _SCHEMA)
    return out if with_ids else out.drop("ids")
