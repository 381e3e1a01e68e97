"""Silver-stage operators: typing, id parsing, activity, closing rows and change.

A resource's rows form a time series keyed by ``ResourceName`` (the key may be
widened to the full triple with ``key=``). Status, closing rows and percent
change are computed on that key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlens import schemas
from costlens.functions import columns as C
from costlens.operators.keys import expand_copies, join_null_safe, previous_in_order, rows_at_key_max

NAME = ["ResourceName"]

# Columns that break ties after time and cost when a series is ordered.
SILVER_TIE_BREAK = ["SubscriptionId", "ResourceGroup", "Provider", "Currency", "data_ref"]


def high_water_marks(bronze: DataFrame) -> DataFrame:
    """One row: the greatest ingest date text and the greatest parseable poll time."""
    return bronze.agg(
        F.max("data_ref").alias("max_data_ref"),
        F.max(C.parse_minute("UsageDate")).alias("max_usage_date"),
    )


def latest_partition(df: DataFrame, column: str = "data_ref") -> DataFrame:
    """Rows whose ``column`` equals its greatest value (one scalar subquery)."""
    return df.where(F.col(column) == df.select(F.max(column)).scalar())


def one_per_message(bronze: DataFrame, *kept: str) -> DataFrame:
    """Each distinct message once, with the greatest ingest date it was stored under.

    ``kept`` names further columns to keep, which must be the same for all copies.

    The date is compared as a date (a fixed-width value, so the aggregate is
    hash-based) and returned as ``yyyy-MM-dd`` text like the stored column.
    """
    latest = F.max(F.col("data_ref").try_cast("date"))
    return bronze.groupBy(*schemas.MESSAGE_COLUMNS, *kept).agg(
        F.date_format(latest, "yyyy-MM-dd").alias("data_ref")
    )


def cast_types(df: DataFrame) -> DataFrame:
    """Cost as double, poll minute as timestamp, ingest date as date; bad values become NULL."""
    cost = F.col("PreTaxCost")
    if df.schema["PreTaxCost"].dataType == T.DoubleType():
        finite = ~F.isnan(cost) & (F.abs(cost) != float("inf"))
        typed = F.when(finite, cost)
    else:
        typed = C.lenient_double(cost)
    return df.withColumns(
        {
            "PreTaxCost": typed,
            "UsageDate": C.parse_minute("UsageDate"),
            "data_ref": F.col("data_ref").try_cast("date"),
        }
    )


def parse_resource_id(df: DataFrame, keep_id: bool = False) -> DataFrame:
    """Add SubscriptionId, Provider and ResourceName parsed from ResourceId."""
    out = df.withColumns(
        {
            "SubscriptionId": C.subscription_id("ResourceId"),
            "Provider": C.provider("ResourceId"),
            "ResourceName": C.resource_name("ResourceId"),
        }
    )
    return out if keep_id else out.drop("ResourceId")


def typed_observations(rows: DataFrame) -> DataFrame:
    """Bronze rows typed and parsed into the silver columns (no status or change yet)."""
    return parse_resource_id(cast_types(rows)).select(
        "SubscriptionId",
        "ResourceGroup",
        "Provider",
        "ResourceName",
        "PreTaxCost",
        "Currency",
        "UsageDate",
        "data_ref",
    )


def activity(obs: DataFrame, key: Sequence[str] = NAME) -> DataFrame:
    """One row per key: its last poll time and whether it is active.

    A key is active when it has a row at the greatest poll time overall, which
    is exactly when its own last poll equals that time; so one partial
    aggregate serves activity, closing rows and status alike.
    """
    last = obs.groupBy(*key).agg(F.max("UsageDate").alias("__last"))
    latest = last.select(F.max("__last")).scalar()
    return last.withColumn("__active", F.coalesce(F.col("__last") == latest, F.lit(False)))


def active_resources(obs: DataFrame, key: Sequence[str] = NAME) -> DataFrame:
    """Distinct keys with a row at the greatest poll time of ``obs``."""
    return activity(obs, key).where(F.col("__active")).select(*key)


def last_observation(obs: DataFrame, key: Sequence[str] = NAME) -> DataFrame:
    """Rows at each key's own greatest poll time; ties and copies stay."""
    return rows_at_key_max(obs, key, "UsageDate")


def obsolete_resources(obs: DataFrame, summary: DataFrame, key: Sequence[str] = NAME) -> DataFrame:
    """Last rows of the keys that are not active (``summary`` from :func:`activity`)."""
    closed = summary.where(~F.col("__active"))
    cond = None
    for k in key:
        term = obs[k].eqNullSafe(closed[k])
        cond = term if cond is None else cond & term
    return obs.join(closed, cond & (obs["UsageDate"] == closed["__last"]), "left_semi")


def tombstones(obsolete: DataFrame) -> DataFrame:
    """A zero-cost copy of each closing row, at the midnight that starts the next day."""
    return obsolete.withColumns(
        {
            "PreTaxCost": F.lit(0.0),
            "UsageDate": C.next_midnight("UsageDate"),
            "data_ref": F.date_add(F.to_date("UsageDate"), 1),
        }
    )


def with_tombstones(obs: DataFrame, summary: DataFrame, key: Sequence[str] = NAME) -> DataFrame:
    """Observations plus the closing rows of inactive keys; duplicates kept."""
    return obs.unionByName(tombstones(obsolete_resources(obs, summary, key)))


def status_label(active: str) -> Column:
    """``Ativo`` where the column ``active`` holds, otherwise ``Inativo``."""
    return F.when(F.col(active), F.lit(schemas.ACTIVE)).otherwise(F.lit(schemas.INACTIVE))


def resource_status(df: DataFrame, summary: DataFrame, key: Sequence[str] = NAME) -> DataFrame:
    """``Ativo`` on every row of an active key, otherwise ``Inativo``."""
    flags = summary.select(*key, "__active")
    labelled = join_null_safe(df, flags, key, "left").withColumn("StatusRecourse", status_label("__active"))
    return labelled.drop("__active")


def series_order(tie_break: Sequence[str]) -> list[Column]:
    """Series order: time, then cost, then the tie-break columns, NULLs first."""
    return [F.col(c).asc_nulls_first() for c in ["UsageDate", "PreTaxCost", *tie_break]]


def pct_change(
    df: DataFrame,
    key: Sequence[str] = NAME,
    tie_break: Sequence[str] = SILVER_TIE_BREAK,
    collapse_copies: bool = True,
) -> DataFrame:
    """Add ``Pct_Change`` against the previous row of the key's series.

    The series runs across day boundaries, so a daily reset shows as a fall.
    Identical rows are first collapsed into one row with a copy count (a
    map-side partial aggregate), which makes the series order total; the
    previous row is then found by a scan in that order over balanced ranges
    (:func:`costlens.operators.keys.previous_in_order`), so neither a hot
    resource, nor a hot day, nor a hot group of copies is held by one task.
    Copies after the first have their twin as the previous row.

    ``collapse_copies=False`` skips the collapse (and its shuffle) for inputs
    already free of repeated rows, such as messages kept once each.
    """
    columns = df.columns
    if collapse_copies:
        counted = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("__copies"))
    else:
        counted = df.withColumn("__copies", F.lit(1))
    linked = previous_in_order(counted, key, series_order(tie_break), "PreTaxCost")
    first_change = C.pct_change_expr("PreTaxCost", "__prev")
    twin_change = C.pct_change_expr("PreTaxCost", "PreTaxCost")
    if not collapse_copies:
        return linked.select(*columns, first_change.alias("Pct_Change"))
    expanded = expand_copies(linked.select(*columns, "__prev", "__copies"), "__copies", "__copy")
    change = F.when(F.col("__copy") == 0, first_change).otherwise(twin_change)
    return expanded.select(*columns, change.alias("Pct_Change"))


def last_seen(df: DataFrame, key: str = "Id") -> DataFrame:
    """Latest poll time and row count per key."""
    return df.groupBy(key).agg(
        F.max("UsageDate").alias("last_usage"), F.count(F.lit(1)).alias("n_rows")
    )


def row_counts(df: DataFrame, *keys: str) -> DataFrame:
    """Rows per key (or overall without keys)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))


def order_by_time(df: DataFrame, descending: bool = True) -> DataFrame:
    """Presentation order by poll time; never used before a write."""
    return df.orderBy(F.col("UsageDate").desc_nulls_last() if descending else F.col("UsageDate").asc_nulls_first())
