"""Interleaving sources to target weights by proportionate-fair scheduling.

Every source's documents form a queue of blocks of equal size. In a cycle of Q
slots a source with q of them owns q blocks; its k-th block (from 0) is
released at slot floor(k * Q / q) and due by slot ceil((k + 1) * Q / q). Each
slot goes to the released block that is due first. At any slot every source is
then less than one block away from its exact share. The schedule of one cycle
repeats, so a block's slot follows from its number by a join with Q rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bytes of text in a block.
BLOCK_BYTES = 1 << 18
# Slots of a cycle, roughly: weights are rounded to multiples of one over this.
RESOLUTION = 1000
# Without target weights a source weighs its size to this power, which lifts small sources.
SIZE_POWER = 0.7
# Documents of a source that are put in order together; larger sources are split.
_ROWS_IN_ORDER = 4096


def _shares(sizes: DataFrame, weights: Mapping[str | None, float] | None, resolution: int, power: float) -> DataFrame:
    """(``source``, ``q``): slots of a cycle for each source in ``sizes`` that weighs anything, at least one."""
    if weights is None:
        weight: Column = F.pow(F.greatest(F.col("bytes"), F.lit(1)).cast("double"), F.lit(power))
    else:
        weight = F.lit(0.0)
        for name, value in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(value))).otherwise(weight)
    weighed = sizes.select("source", weight.alias("w")).where("w > 0")
    total = weighed.agg(F.sum("w").alias("total"))
    part = F.col("w") / F.col("total")
    return weighed.join(F.broadcast(total)).select("source", F.greatest(F.lit(1), F.round(part * resolution)).cast("int").alias("q"))


def cycle(shares: DataFrame) -> DataFrame:
    """(``source``, ``k``, ``slot``, ``q``, ``slots``): the slot of each source's k-th block in one cycle.

    ``shares`` has one row per source; the schedule is one row until it is
    exploded, as long as the cycle.
    """
    listed = shares.agg(F.sort_array(F.collect_list(F.struct("source", "q"))).alias("s"), F.sum("q").cast("int").alias("slots"))
    pick = F.expr(
        """
        aggregate(
          sequence(1, slots),
          struct(transform(s, x -> 0) AS done, cast(array() AS array<int>) AS picked),
          (acc, t) -> transform(array(array_min(transform(acc.done, (k, i) ->
              if(k < s[i].q AND floor(cast(k AS long) * slots / s[i].q) <= t - 1,
                 struct(cast(ceil((k + 1L) * slots / s[i].q) AS long) AS due, i AS i), NULL)))),
            p -> struct(transform(acc.done, (k, i) -> if(i = p.i, k + 1, k)) AS done,
                        concat(acc.picked, array(p.i)) AS picked))[0],
          acc -> acc.picked)
        """
    )
    slots = listed.select("s", "slots", pick.alias("picked")).select("s", "slots", F.posexplode("picked").alias("slot", "i"))
    k = F.row_number().over(Window.partitionBy("i").orderBy("slot")) - 1
    return slots.select(F.expr("s[i].source").alias("source"), k.alias("k"), "slot", F.expr("s[i].q").alias("q"), "slots")


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    block_bytes: int = BLOCK_BYTES,
    resolution: int = RESOLUTION,
    size_power: float = SIZE_POWER,
    keep: bool = False,
) -> DataFrame:
    """Every document's place in the mixed order: ``slot`` and, within it, ``position``.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. Returns ``doc_id``,
    ``source``, ``n_bytes``, ``block`` (of its source), ``slot`` and
    ``position`` (bytes of the source before the document), and with ``keep``
    the whole input row as the struct ``row``. No document is
    dropped or repeated. A source that runs out leaves its slots empty, which
    keeps the proportions of the others. Documents of a source follow a
    pseudo-random order fixed by their id; one longer than a block takes up the
    following blocks too. NULL sources form a source of their own. A source
    missing from ``weights``, or weighing zero, gets no turn: its documents have a
    NULL slot and come after all others. NULL and empty texts take no room.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    columns = [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        size.alias("n_bytes"),
        F.xxhash64("doc_id").alias("h"),
    ]
    if keep:
        columns.append(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    n_split = max(1, docs.count() // _ROWS_IN_ORDER)
    keyed = docs.select(*columns).withColumn("piece", F.floor(F.shiftrightunsigned("h", 32) * F.lit(n_split) / F.lit(1 << 32)))

    pieces = keyed.groupBy("source", "piece").agg(F.sum("n_bytes").alias("bytes"))
    earlier = Window.partitionBy("source").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select(
        F.col("source").alias("s0"), F.col("piece").alias("p0"), F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("before")
    )
    within = Window.partitionBy("source", "piece").orderBy("h", "doc_id", "n_bytes").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        keyed.withColumn("inside", F.coalesce(F.sum("n_bytes").over(within), F.lit(0)))
        .join(offsets, F.col("source").eqNullSafe(F.col("s0")) & (F.col("piece") == F.col("p0")))
        .withColumn("position", F.col("before") + F.col("inside"))
        .withColumn("block", F.floor(F.col("position") / block_bytes))
    )
    sizes = pieces.groupBy("source").agg(F.sum("bytes").alias("bytes"))
    plan = cycle(_shares(sizes, weights, resolution, size_power))
    owned = plan.groupBy("source", "q", "slots").agg(F.sort_array(F.collect_list(F.struct("k", "slot"))).alias("own"))
    owned = owned.withColumnRenamed("source", "s1")
    turn = F.floor(F.col("block") / F.col("q"))
    slot = turn * F.col("slots") + F.expr("own[cast(block % q AS int)].slot")
    out = placed.join(F.broadcast(owned), F.col("source").eqNullSafe(F.col("s1")), "left").withColumn("slot", slot.cast("long"))
    return out.select("doc_id", "source", "n_bytes", "block", "slot", "position", *(["row"] if keep else []))


def in_mixed_order(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` sorted by :func:`mix_sources`, with its own columns only; files written from it hold that order."""
    placed = mix_sources(docs, keep=True, **settings)
    return placed.orderBy(F.col("slot").asc_nulls_last(), "source", "position", "doc_id").select("row.*")
