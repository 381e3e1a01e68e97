"""End to end on a feed derived from the shared events table, against an independent answer.

Each user is a resource polled every six hours (minute :55) that reports its
day-to-date cost. Closing snapshots per day, summed per group, must equal the
plain sum of event values per ``user_id % 5``.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from costlens.operators import reports
from costlens.plans import stages
from tests.conftest import data_root


def events_feed(spark, data_dir):
    events = spark.read.parquet(os.path.join(data_dir, "events.parquet"))
    bucketed = events.groupBy(
        "user_id",
        F.to_date("ts").alias("d"),
        (F.floor(F.hour("ts") / 6).cast("int") * 6 + 5).alias("h"),
    ).agg(F.sum(F.round(F.col("value") * 100).cast("long")).alias("cents"))
    running = F.sum("cents").over(Window.partitionBy("user_id", "d").orderBy("h"))
    uid = F.col("user_id").cast("string")
    return bucketed.select(
        (running.cast("double") / 100).alias("PreTaxCost"),
        F.concat(F.col("d").cast("string"), F.lit("T"), F.lpad(F.col("h").cast("string"), 2, "0"), F.lit(":55")).alias("UsageDate"),
        F.concat(F.lit("rg-"), (F.col("user_id") % 5).cast("string")).alias("ResourceGroup"),
        F.concat(
            F.lit("/subscriptions/sub-"), (F.col("user_id") % 2).cast("string"),
            F.lit("/resourcegroups/rg-"), (F.col("user_id") % 5).cast("string"),
            F.lit("/providers/vendor.p"), (F.col("user_id") % 3).cast("string"),
            F.lit("/items/res-"), uid,
        ).alias("ResourceId"),
        F.lit("BRL").alias("Currency"),
        F.col("d").cast("string").alias("data_ref"),
    )


# Group totals of the feed: event values summed per group, rounded to cents per poll bucket.
FEED_TOTALS = {
    "sf0.001": {"rg-0": 9878.34, "rg-1": 8297.61, "rg-2": 10554.59, "rg-3": 10228.49, "rg-4": 11091.16},
    "sf0.01": {"rg-0": 99798.42, "rg-1": 96792.04, "rg-2": 98221.48, "rg-3": 102738.65, "rg-4": 98755.98},
    "sf0.1": {"rg-0": 996144.84, "rg-1": 1005139.18, "rg-2": 985771.13, "rg-3": 1003461.11, "rg-4": 996314.57},
}


@pytest.mark.parametrize("scale, rows", [("sf0.001", 773), ("sf0.01", 7677), ("sf0.1", 76658)])
def test_group_totals_equal_event_sums(spark, scale, rows):
    data_dir = os.path.join(data_root(), scale)
    feed = events_feed(spark, data_dir)
    assert feed.count() == rows
    gold = stages.gold(stages.silver(feed, scope="all"))
    dim, fact = stages.star_schema(gold)
    got = {r.resourcegroup: r.total_pretaxcost for r in reports.resource_group_totals(dim, fact).collect()}
    events = spark.read.parquet(os.path.join(data_dir, "events.parquet"))
    expected = {
        f"rg-{r.g}": r.total
        for r in events.groupBy((F.col("user_id") % 5).alias("g")).agg(F.sum("value").alias("total")).collect()
    }
    assert got.keys() == expected.keys()
    for group, total in expected.items():
        assert got[group] == pytest.approx(total, abs=0.01 * 60)
        assert got[group] == pytest.approx(FEED_TOTALS[scale][group], abs=0.005)


# Feed figures: rows in the latest ingest date, names in it, active names,
# silver rows over the latest date and over all dates.
FEED_COUNTS = {
    "sf0.001": (30, 14, 5, 39, 783),
    "sf0.01": (258, 133, 64, 327, 7763),
    "sf0.1": (2572, 1344, 639, 3277, 77519),
}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_silver_counts_on_the_feed(spark, scale):
    from costlens.operators import series

    feed = events_feed(spark, os.path.join(data_root(), scale))
    latest = series.latest_partition(feed)
    obs = series.typed_observations(latest)
    counts = (
        latest.count(),
        obs.select("ResourceName").distinct().count(),
        series.active_resources(obs).count(),
        stages.silver(feed, scope="latest").count(),
        stages.silver(feed, scope="all").count(),
    )
    assert counts == FEED_COUNTS[scale]
