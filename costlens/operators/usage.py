"""Aggregates over the metered usage export (one row per usage line and hour)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.functions import columns as C

# Relative standard deviation of the distinct-count sketch; at 1% the
# estimates fall well inside a 5% error band.
DISTINCT_RSD = 0.01


def unique_lines(usage: DataFrame, *columns: str) -> DataFrame:
    """One row per ``line_id`` with ``columns``.

    A re-delivered line is an identical copy, so a distinct over the line id
    and the needed columns keeps exactly one row per line; it is a hash
    aggregate with map-side combining, so a heavily repeated line is
    collapsed before the shuffle.
    """
    return usage.select("line_id", *columns).distinct()


def cost_by_group_day(usage: DataFrame) -> DataFrame:
    """Daily cost, line count and resource count per resource group (credits included)."""
    return (
        unique_lines(usage, "usage_start", "ResourceGroup", "ResourceId", "PreTaxCost")
        .groupBy(C.utc_day("usage_start").alias("usage_day"), "ResourceGroup")
        .agg(
            F.sum("PreTaxCost").alias("total_cost"),
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct("ResourceId").alias("n_resources"),
        )
    )


def approx_distinct_resources_by_day(usage: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct resources billed per day, from a mergeable HyperLogLog++ sketch.

    Copies need no deduplication: they do not change a distinct count.
    """
    return usage.groupBy(C.utc_day("usage_start").alias("usage_day")).agg(
        F.approx_count_distinct("ResourceId", rsd).cast("double").alias("resources_est")
    )


def late_lines(usage: DataFrame, delay: str = "1 day") -> DataFrame:
    """Usage lines that arrived more than ``delay`` after their usage hour, once per line.

    These restate days that reports may already have closed.
    """
    lines = unique_lines(usage, "usage_start", "ingested_at", "ResourceGroup", "ResourceId", "PreTaxCost")
    late = lines.where(F.col("ingested_at") > F.col("usage_start") + F.expr(f"INTERVAL {delay}"))
    hours = (F.unix_micros("ingested_at") - F.unix_micros("usage_start")) / 3.6e9
    return late.select(
        "line_id", "usage_start", "ingested_at", "ResourceGroup", "ResourceId", "PreTaxCost", hours.alias("delay_hours")
    )
