"""Bronze-stage operators: stamping, deduplication and incremental merge."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens import schemas
from costlens.functions import columns as C
from costlens.operators.keys import join_null_safe


def ingest_day(on: str | dt.date | None = None) -> Column:
    """The ingest date as ``yyyy-MM-dd`` text: ``on``, or today when not given (a constant either way)."""
    if on is None:
        return F.date_format(F.current_date(), "yyyy-MM-dd")
    return F.lit(on.isoformat() if isinstance(on, dt.date) else str(on))


def stamp_ingest_date(df: DataFrame, on: str | dt.date | None = None) -> DataFrame:
    """Add ``data_ref``, the ingest date as ``yyyy-MM-dd`` text (today when not given)."""
    return df.withColumn("data_ref", ingest_day(on))


def dedupe_exact(df: DataFrame) -> DataFrame:
    """Drop rows equal on every column, ``data_ref`` included (NULL equal to NULL)."""
    return df.dropDuplicates()


def new_bronze_rows(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct batch rows that bronze does not hold yet; a rerun of the batch yields nothing.

    Only stored rows with an ingest date present in the batch can match, so the
    comparison reads those partitions alone (one date per hourly batch). Both
    sides are deduplicated first, map-side, so a message stored many times is
    shuffled once rather than once per copy.
    """
    rows = batch.select(*schemas.BRONZE_COLUMNS).distinct()
    dates = rows.select("data_ref").distinct()
    candidates = stored.select(*schemas.BRONZE_COLUMNS).join(dates, "data_ref", "left_semi").distinct()
    return join_null_safe(rows, candidates, schemas.BRONZE_COLUMNS, "left_anti")


def merge_bronze(new: DataFrame, old: DataFrame) -> DataFrame:
    """Distinct union by column name of a batch and stored bronze."""
    return new.unionByName(old).dropDuplicates()


def dedupe_landing(df: DataFrame, order_col: str = "offset", key: str = "landing_key") -> DataFrame:
    """Last write wins: per landing key, the row with the greatest ``order_col``.

    A later message with the same object name replaces the earlier object, so
    only the latest survives. The choice is one partial aggregate, so a key
    written many times is reduced map-side.
    """
    payload = F.struct(*[F.col(c) for c in df.columns if c != key])
    return df.groupBy(key).agg(F.max_by(payload, F.col(order_col)).alias("__kept")).select(key, "__kept.*")


def latest_per_landing_key(decoded: DataFrame) -> DataFrame:
    """The landed state of decoded topic records: per landing key, the greatest offset's message."""
    return dedupe_landing(decoded.select("landing_key", "offset", *schemas.MESSAGE_COLUMNS), "offset")


def poll_period(now: dt.datetime) -> tuple[dt.datetime, dt.datetime]:
    """The period a poll at ``now`` asks for: two minutes back at :00 to this minute at :59."""
    start = (now - dt.timedelta(minutes=2)).replace(second=0, microsecond=0)
    end = now.replace(second=59, microsecond=0)
    return start, end


def daily_cost_query(
    usage: DataFrame, start: str | dt.datetime | None = None, end: str | dt.datetime | None = None
) -> DataFrame:
    """The producer's cost query on a usage export: daily cost per group, resource and currency.

    Daily granularity widens the period to whole days; a re-delivered line
    (same ``line_id``) counts once.
    """
    lines = usage.select("line_id", "usage_start", "ResourceGroup", "ResourceId", "Currency", "PreTaxCost")
    # Bounds on the stored column itself reach the scan.
    if start is not None:
        lines = lines.where(F.col("usage_start") >= F.date_trunc("day", F.lit(str(start)).cast("timestamp")))
    if end is not None:
        lines = lines.where(F.col("usage_start") < C.next_midnight(F.lit(str(end)).cast("timestamp")))
    return lines.distinct().withColumn("__day", C.utc_day("usage_start")).groupBy(
        F.date_format("__day", "yyyyMMdd").cast("bigint").alias("UsageDate"),
        "ResourceGroup",
        "ResourceId",
        "Currency",
    ).agg(F.sum("PreTaxCost").alias("PreTaxCost"))
