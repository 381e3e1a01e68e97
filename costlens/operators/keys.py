"""Generic keyed building blocks: null-safe joins, top row per key, rows at a
key's maximum, and dense global numbering.

They are written so that one hot key (a resource, a day, a group of copies
holding a large share of all rows) never has to be sorted or held by a single
task: maxima are partial aggregates, top-1 selection runs a map-side group
limit before the shuffle, and numbering range-partitions the keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.session import cut_lineage


def join_null_safe(
    left: DataFrame, right: DataFrame, columns: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``columns`` with NULL equal to NULL, keeping the left copy of each key.

    Right-side key columns are renamed first so the result has one column per name.
    """
    renamed = right.withColumnsRenamed({c: f"__r_{c}" for c in columns})
    cond = None
    for c in columns:
        term = left[c].eqNullSafe(renamed[f"__r_{c}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    return joined.drop(*[f"__r_{c}" for c in columns])


def rows_at_key_max(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Rows whose ``value`` equals the greatest ``value`` of their key; ties all stay.

    The maximum is a partial aggregate and the rows are matched back on
    (key, value), so the probe side is spread by value even for a hot key.
    NULL keys form a key of their own; NULL values never match.
    """
    maxima = df.groupBy(*keys).agg(F.max(value).alias("__max"))
    cond = None
    for k in keys:
        term = df[k].eqNullSafe(maxima[k])
        cond = term if cond is None else cond & term
    cond = cond & (df[value] == maxima["__max"])
    return df.join(maxima, cond, "left_semi")


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Exactly one row per key: the first under ``order``.

    ``row_number() = 1`` is planned with a partial group limit before the
    shuffle, so each map task sends at most one row per key.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def dense_ordinal(
    df: DataFrame, order: Sequence[Column], name: str, partitions: int | None = None
) -> DataFrame:
    """Number the rows of ``df`` 1..N without gaps in ``order``.

    A window without a partition would sort every row in one task. Instead the
    rows are range-partitioned on the order and sorted within each range;
    ``monotonically_increasing_id`` then holds (range, position) with no further
    shuffle, and each row is shifted by the row count of all earlier ranges.
    The offset table has one row per range, so its size is bounded by the
    partition count. ``order`` must be total for the numbering to be
    deterministic.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("__part"), F.monotonically_increasing_id().alias("__mono"))
    )
    ranged = cut_lineage(ranged)
    sizes = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__size"))
    offsets = sizes.select(
        "__part",
        (
            F.sum("__size").over(
                Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            - F.col("__size")
        ).alias("__offset"),
    )
    position = F.col("__mono") - F.shiftleft(F.col("__part").cast("long"), 33) + 1
    return (
        ranged.join(F.broadcast(offsets), "__part")
        .withColumn(name, (F.col("__offset") + position).cast("long"))
        .drop("__part", "__mono", "__offset")
    )


def previous_in_order(
    df: DataFrame, key: Sequence[str], order: Sequence[Column], value: str, partitions: int | None = None
) -> DataFrame:
    """Add ``__prev``: ``value`` of the previous row of the same key under ``order``.

    The rows are range-partitioned on (key, order) and sorted within each
    range, so a hot key is split across ranges of balanced size instead of
    landing in one task. The previous row is taken within each range; the
    first row of a range takes the last row of the preceding non-empty range
    when it has the same key, from a table with one row per range (bounded by
    the partition count, so it is broadcast to every row). ``order`` must be total over the
    rows (collapse identical rows first), and NULL keys form a key of their own.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    full_order = [F.col(k).asc_nulls_first() for k in key] + list(order)
    ranged = (
        df.repartitionByRange(n, *full_order)
        .sortWithinPartitions(*full_order)
        .select("*", F.spark_partition_id().alias("__part"), F.monotonically_increasing_id().alias("__mono"))
    )
    ranged = cut_lineage(ranged)
    in_range = Window.partitionBy("__part").orderBy("__mono")
    same_key = None
    for k in key:
        term = F.col(k).eqNullSafe(F.lag(k).over(in_range))
        same_key = term if same_key is None else same_key & term
    stepped = ranged.withColumns(
        {
            "__prev": F.when(same_key, F.lag(value).over(in_range)),
            "__first": F.col("__mono") == F.shiftleft(F.col("__part").cast("long"), 33),
        }
    )
    last = F.max_by(F.struct(*[F.col(k) for k in key], F.col(value)), F.col("__mono"))
    boundaries = ranged.groupBy("__part").agg(last.alias("__last"))
    carried = boundaries.select(
        "__part", F.lag("__last").over(Window.orderBy("__part")).alias("__before")
    )
    linked = stepped.join(F.broadcast(carried), "__part", "left")
    carried_same = None
    for k in key:
        term = F.col(k).eqNullSafe(F.col(f"__before.{k}"))
        carried_same = term if carried_same is None else carried_same & term
    carried_value = F.when(carried_same, F.col(f"__before.{value}"))
    previous = F.when(F.col("__first"), carried_value).otherwise(F.col("__prev"))
    return linked.withColumn("__prev", previous).drop("__part", "__mono", "__first", "__before")


# Largest number of copies one expanded row may stand for before it is split
# into chunks that are expanded in different tasks.
COPY_CHUNK = 4096


def expand_copies(df: DataFrame, count: str, index: str) -> DataFrame:
    """Turn each row with ``count`` copies into that many rows numbered 0..count-1 in ``index``.

    Rows standing for more than ``COPY_CHUNK`` copies are first split into
    chunks that are spread over the cluster before they are expanded, so a
    group of copies holding a large share of all rows is not regenerated by
    one task; all other rows expand in place without a shuffle.
    """
    few = df.where(F.col(count) <= COPY_CHUNK).withColumn(
        index, F.explode(F.sequence(F.lit(0), (F.col(count) - 1).cast("int")))
    )
    chunks = F.sequence(F.lit(0), F.floor((F.col(count) - 1) / COPY_CHUNK).cast("int"))
    spread = df.where(F.col(count) > COPY_CHUNK).withColumn("__chunk", F.explode(chunks)).repartition("__chunk")
    first = F.col("__chunk") * COPY_CHUNK
    last = F.least(F.col(count).cast("int"), first + COPY_CHUNK) - 1
    many = spread.withColumn(index, F.explode(F.sequence(first.cast("int"), last.cast("int")))).drop("__chunk")
    return few.unionByName(many)


_COMBINE = {"sum": F.sum, "min": F.min, "max": F.max}


def _merge(kind: str, a: Column, b: Column) -> Column:
    if kind == "min":
        return F.least(a, b)
    if kind == "max":
        return F.greatest(a, b)
    both_missing = a.isNull() & b.isNull()
    return F.when(both_missing, F.lit(None)).otherwise(F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))


def prefix_in_order(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column],
    measures: dict[str, tuple[str, Column]],
    partitions: int | None = None,
) -> DataFrame:
    """Add ``__p_<name>``: each measure aggregated over the earlier rows of the same key.

    ``measures`` maps a name to (``"sum"`` | ``"min"`` | ``"max"``, column). As
    in :func:`previous_in_order`, rows are scanned in (key, order) over
    balanced ranges: a window per (range, key) aggregates the earlier rows of
    the range, and the rows of a key that continues from earlier ranges add
    what it accumulated there. That carry is computed on a table with one row
    per range (the range's last key and its totals), so it stays bounded by
    the partition count. ``order`` must be total over the rows.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    full_order = [F.col(k).asc_nulls_first() for k in key] + list(order)
    base = df.select("*", *[expr.alias(f"__m_{name}") for name, (_, expr) in measures.items()])
    ranged = (
        base.repartitionByRange(n, *full_order)
        .sortWithinPartitions(*full_order)
        .select("*", F.spark_partition_id().alias("__part"), F.monotonically_increasing_id().alias("__mono"))
    )
    ranged = cut_lineage(ranged)

    earlier = Window.partitionBy("__part", *key).orderBy("__mono").rowsBetween(Window.unboundedPreceding, -1)
    within = ranged.select(
        "*",
        *[_COMBINE[kind](f"__m_{name}").over(earlier).alias(f"__w_{name}") for name, (kind, _) in measures.items()],
    )

    per_key = ranged.groupBy("__part", *key).agg(
        *[_COMBINE[kind](f"__m_{name}").alias(f"__t_{name}") for name, (kind, _) in measures.items()],
        F.min("__mono").alias("__lo"),
        F.max("__mono").alias("__hi"),
    )
    key_struct = F.struct(*[F.col(k) for k in key])
    last_struct = F.struct(key_struct.alias("k"), *[F.col(f"__t_{name}") for name in measures])
    ranges = per_key.groupBy("__part").agg(
        F.max_by(last_struct, F.col("__hi")).alias("__last"),
        F.min_by(key_struct, F.col("__lo")).alias("__first_key"),
        F.count(F.lit(1)).alias("__keys"),
    )
    by_range = Window.orderBy("__part")
    same_as_before = F.lag("__last.k").over(by_range).eqNullSafe(F.col("__last.k"))
    continues_run = (F.col("__keys") == 1) & F.coalesce(same_as_before, F.lit(False))
    run_start = F.when(F.col("__continues"), 0).otherwise(1)
    flagged = ranges.withColumn("__continues", continues_run).withColumn(
        "__run", F.sum(run_start).over(by_range.rowsBetween(Window.unboundedPreceding, 0))
    )
    run_so_far = Window.partitionBy("__run").orderBy("__part").rowsBetween(Window.unboundedPreceding, 0)
    accumulated = flagged.select(
        "__part",
        "__first_key",
        "__last",
        *[
            _COMBINE[kind](f"__last.__t_{name}").over(run_so_far).alias(f"__r_{name}")
            for name, (kind, _) in measures.items()
        ],
    )
    carry = accumulated.select(
        "__part",
        "__first_key",
        F.lag("__last.k").over(by_range).alias("__prev_key"),
        *[F.lag(f"__r_{name}").over(by_range).alias(f"__c_{name}") for name in measures],
    ).where(F.col("__prev_key").eqNullSafe(F.col("__first_key")))

    joined = within.join(F.broadcast(carry), "__part", "left")
    continues = None
    for k in key:
        term = F.col(k).eqNullSafe(F.col(f"__first_key.{k}"))
        continues = term if continues is None else continues & term
    out = joined.select(
        *df.columns,
        *[
            _merge(kind, F.when(continues, F.col(f"__c_{name}")), F.col(f"__w_{name}")).alias(f"__p_{name}")
            for name, (kind, _) in measures.items()
        ],
    )
    return out
