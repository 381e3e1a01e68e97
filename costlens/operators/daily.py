"""Cost within and between days, from raw day-to-date snapshots.

A resource has one cost a day, that of its newest snapshot. The reports here
take bronze rows and sum before they shuffle: no task holds more of a resource
than its hours of one day, its ingest dates of one day, or two neighbouring days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions import columns as C
from costlens.operators.keys import first_per_key

_SERIES = ["ResourceId", "ResourceGroup"]


def dated_snapshots(bronze: DataFrame) -> DataFrame:
    """Bronze rows that name a resource and a valid poll minute, with ``last_poll`` and its ``usage_day``."""
    polled = bronze.withColumn("last_poll", C.parse_minute("UsageDate"))
    known = polled.where(F.col("ResourceId").isNotNull() & F.col("last_poll").isNotNull())
    return known.withColumn("usage_day", C.utc_day("last_poll"))


def resource_cost_per_day(bronze: DataFrame) -> DataFrame:
    """Each resource's newest snapshot of every day; of several for one minute, the dearest."""
    order = [
        F.col("last_poll").desc(),
        F.col("PreTaxCost").desc_nulls_last(),
        F.col("ResourceGroup").asc_nulls_last(),
        F.col("Currency").asc_nulls_last(),
    ]
    return first_per_key(dated_snapshots(bronze), ["ResourceId", "usage_day"], order).select(
        "ResourceId", "usage_day", "ResourceGroup", "Currency", "PreTaxCost", "last_poll"
    )


def hourly_group_spend(bronze: DataFrame) -> DataFrame:
    """``ResourceGroup, hour, spend``: what each group spent in every hour with a poll.

    A snapshot is a running total of its day, so the spend of an hour is the
    last cost in it less the last one of an earlier hour of that day. A total
    that falls gives negative spend.
    """
    costs = dated_snapshots(bronze).where(F.col("PreTaxCost").isNotNull())
    hour = F.date_trunc("hour", "last_poll").alias("hour")
    last = F.max(F.struct("last_poll", "PreTaxCost"))["PreTaxCost"].alias("cost")
    hours = costs.groupBy(*_SERIES, "usage_day", hour).agg(last)
    before = F.lag("cost", 1, 0.0).over(Window.partitionBy(*_SERIES, "usage_day").orderBy("hour"))
    spent = hours.select("ResourceGroup", "hour", (F.col("cost") - before).alias("spend"))
    return spent.groupBy("ResourceGroup", "hour").agg(F.round(F.sum("spend"), 6).alias("spend"))


def cost_change_drivers(bronze: DataFrame) -> DataFrame:
    """Each group's change in cost from the day before, split into new, stopped and continuing resources.

    The first day has no day before it and the latest is unfinished; neither is
    reported. A resource that moves to another group stops in one and is new in
    the other.
    """
    days = dated_snapshots(bronze)
    first, latest = (days.select(pick("usage_day")).scalar() for pick in (F.min, F.max))
    daily = resource_cost_per_day(bronze).withColumn("cost", F.coalesce("PreTaxCost", F.lit(0.0)))
    # Every cost counts for its own day and as the earlier cost of the next one.
    sides = F.explode(F.array(
        F.struct(F.col("usage_day").alias("day"), F.col("cost").alias("now"), F.lit(None).cast("double").alias("before")),
        F.struct(F.date_add("usage_day", 1).alias("day"), F.lit(None).cast("double").alias("now"), F.col("cost").alias("before")),
    ))
    paired = (
        daily.select(*_SERIES, sides.alias("s"))
        .groupBy(*_SERIES, F.col("s.day").alias("usage_day"))
        .agg(F.max("s.now").alias("now"), F.max("s.before").alias("before"))
        .where((F.col("usage_day") > first) & (F.col("usage_day") < latest))
    )
    now, before = F.col("now"), F.col("before")
    parts = {
        "cost": now,
        "previous_cost": before,
        "new_cost": F.when(before.isNull(), now),
        "stopped_cost": F.when(now.isNull(), -before),
        "changed_cost": now - before,
    }
    return paired.groupBy("usage_day", "ResourceGroup").agg(
        *[F.round(F.coalesce(F.sum(part), F.lit(0.0)), 6).alias(name) for name, part in parts.items()]
    )


def daily_cost_restatements(bronze: DataFrame) -> DataFrame:
    """``usage_day, data_ref, known_cost, change``: what a day was known to cost as of every ingest date.

    An ingest date changes a day by those resources for which it brought a
    newer snapshot. Only these differences are summed, so no ingest date reads
    the rows of earlier ones again.
    """
    newest = F.max(F.struct("last_poll", "PreTaxCost")).alias("newest")
    brought = dated_snapshots(bronze).groupBy("ResourceId", "usage_day", "data_ref").agg(newest)
    so_far = Window.partitionBy("ResourceId", "usage_day").orderBy("data_ref")
    cost = lambda rows: F.coalesce(F.max("newest").over(rows)["PreTaxCost"], F.lit(0.0))
    step = cost(so_far.rowsBetween(Window.unboundedPreceding, 0)) - cost(so_far.rowsBetween(Window.unboundedPreceding, -1))
    steps = brought.select("usage_day", "data_ref", step.alias("step")).groupBy("usage_day", "data_ref").agg(F.sum("step").alias("step"))
    by_date = Window.partitionBy("usage_day").orderBy("data_ref")
    return steps.select(
        "usage_day",
        "data_ref",
        F.round(F.sum("step").over(by_date), 6).alias("known_cost"),
        F.when(F.row_number().over(by_date) > 1, F.round("step", 6)).alias("change"),
    )


def day_end_outlook(bronze: DataFrame) -> DataFrame:
    """What each group will have cost by midnight, from the share that earlier days had reached by this time.

    Today and the time of day are those of the latest poll. ``usual_share`` is
    NULL for a group without cost on earlier days, and there is no forecast
    where it is NULL or zero.
    """
    rows = dated_snapshots(bronze)
    latest = rows.select(F.max("last_poll")).scalar()
    today = C.utc_day(latest)
    seconds = lambda t: F.unix_seconds(t) % 86400

    # The least of these is the newest snapshot, then the dearest, then the first group by name.
    rank = F.struct(
        (-F.unix_seconds("last_poll")).alias("age"),
        F.col("PreTaxCost").isNull().alias("unknown"),
        (-F.col("PreTaxCost")).alias("credit"),
        F.col("ResourceGroup").isNull().alias("ungrouped"),
        F.col("ResourceGroup").alias("ResourceGroup"),
    )
    days = rows.groupBy("ResourceId", "usage_day").agg(
        F.min(rank).alias("whole"), F.min(F.when(seconds(F.col("last_poll")) <= seconds(latest), rank)).alias("part")
    )

    def counted(side: str) -> Column:
        return F.struct(F.lit(side).alias("side"), F.col(f"{side}.ResourceGroup").alias("ResourceGroup"),
                        F.when(F.col(side).isNotNull(), F.coalesce(-F.col(f"{side}.credit"), F.lit(0.0))).alias("cost"))

    costs = days.select("usage_day", F.inline(F.array(counted("whole"), counted("part"))))
    is_today, whole = F.col("usage_day") == today, F.col("side") == "whole"
    sums = costs.groupBy("ResourceGroup").agg(
        F.sum(F.when(is_today & whole, F.col("cost"))).alias("cost_so_far"),
        F.sum(F.when(~is_today & whole, F.col("cost"))).alias("all_day"),
        F.coalesce(F.sum(F.when(~is_today & ~whole, F.col("cost"))), F.lit(0.0)).alias("by_now"),
    )
    share = F.when(F.col("all_day") != 0, F.col("by_now") / F.col("all_day"))
    shared = sums.where(F.col("cost_so_far").isNotNull()).select("ResourceGroup", "cost_so_far", share.alias("usual_share"))
    forecast = F.when(F.col("usual_share") != 0, F.col("cost_so_far") / F.col("usual_share"))
    return shared.withColumn("forecast_cost", forecast)
