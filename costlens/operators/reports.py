"""Report operators over the star schema (resource dimension and cost fact).

Reports sum *closing* snapshots, because a snapshot is a day-to-date cost:
summing every poll would count the same spend many times. Two closing rules
exist and give different totals on purpose: the daily view takes the day's
last poll across all resources, the per-group and per-name views take each
resource's own last poll of the day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions import columns as C
from costlens.operators.keys import dense_ordinal, first_per_key, rows_at_key_max

FACT_COLUMNS = ["Id", "PreTaxCost", "Pct_Change", "PrevisaoProxima", "UsageDate"]
DIM_LABELS = [
    "ResourceName",
    "SubscriptionId",
    "ResourceGroup",
    "Provider",
    "StatusRecourse",
    "Currency",
    "TendenciaCusto",
]


def latest_cost_rows(fact: DataFrame) -> DataFrame:
    """Each Id's rows at its greatest poll time; ties and repeats stay."""
    return rows_at_key_max(fact, ["Id"], "UsageDate")


def closing_snapshot(fact: DataFrame) -> DataFrame:
    """Rows at each calendar day's last poll across all resources.

    The per-day maxima hold one row per day; matching on the poll time alone
    lets adaptive execution broadcast them once their real size is known.
    """
    closes = fact.groupBy(C.utc_day("UsageDate").alias("__day")).agg(F.max("UsageDate").alias("__close"))
    return fact.join(closes, fact["UsageDate"] == closes["__close"], "left_semi")


def cost_by_date(fact: DataFrame) -> DataFrame:
    """``usagedate, pretaxcost_sum``: the sum of each day's closing snapshot."""
    return (
        closing_snapshot(fact)
        .groupBy(C.utc_day("UsageDate").alias("usagedate"))
        .agg(F.sum("PreTaxCost").alias("pretaxcost_sum"))
    )


def last_per_day(fact: DataFrame) -> DataFrame:
    """Exactly one newest fact per Id and calendar day (NULL times form their own day)."""
    order = [F.col(c).desc_nulls_last() for c in ["UsageDate", "PreTaxCost", "Pct_Change", "PrevisaoProxima"]]
    dated = fact.withColumn("usage_day", C.utc_day("UsageDate"))
    return first_per_key(dated, ["Id", "usage_day"], order).select(
        "Id", "usage_day", "PreTaxCost", "Pct_Change", "PrevisaoProxima", "UsageDate"
    )


def label_costs(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Every fact with its dimension labels; a fact without a dimension row keeps NULL labels."""
    return fact.join(dim.select("Id", *DIM_LABELS), "Id", "left").select(*FACT_COLUMNS, *DIM_LABELS)


def _closing_totals(dim: DataFrame, fact: DataFrame, label: str, alias: str) -> DataFrame:
    chosen = last_per_day(fact).select("Id", "PreTaxCost")
    # Pre-aggregate per Id before the dimension lookup so the join carries one row per resource.
    per_id = chosen.groupBy("Id").agg(F.sum("PreTaxCost").alias("__cost"))
    return (
        per_id.join(dim.select("Id", label), "Id", "left")
        .groupBy(F.col(label).alias(alias))
        .agg(F.sum("__cost").alias("total_pretaxcost"))
    )


def resource_group_totals(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """``resourcegroup, total_pretaxcost``: each resource's last snapshot per day, summed by group."""
    return _closing_totals(dim, fact, "ResourceGroup", "resourcegroup")


def resource_name_totals(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """``resourcename, total_pretaxcost``: each resource's last snapshot per day, summed by name."""
    return _closing_totals(dim, fact, "ResourceName", "resourcename")


def resource_group_share(totals: DataFrame) -> DataFrame:
    """Each group's fraction of the grand total (the pie chart's data)."""
    grand = totals.select(F.sum("total_pretaxcost")).scalar()
    share = F.when(grand != 0, F.try_divide(F.col("total_pretaxcost"), grand))
    return totals.withColumn("share", share)


def resource_ranking(totals: DataFrame) -> DataFrame:
    """Name totals with ``position``: 1 for the largest, NULL totals last, ties by name."""
    order = [F.col("total_pretaxcost").desc_nulls_last(), F.col("resourcename").asc_nulls_last()]
    ranked = dense_ordinal(totals, order, "position")
    return ranked.select("resourcename", "total_pretaxcost", F.col("position").cast("int"))


def resource_information(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Every resource with its status, trend and the change and forecast of its latest facts."""
    latest = latest_cost_rows(fact).select("Id", "Pct_Change", "PrevisaoProxima")
    return dim.join(latest, "Id", "left").select(
        F.col("ResourceName").alias("resourcename"),
        F.col("StatusRecourse").alias("statusrecourse"),
        F.col("Pct_Change").alias("pct_change"),
        F.col("TendenciaCusto").alias("tendenciacusto"),
        F.col("PrevisaoProxima").alias("previsaoproxima"),
    )


def resource_costs(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Every resource with all its cost rows side by side (the downloadable table)."""
    return dim.join(fact, "Id", "left").select(
        "Id", *DIM_LABELS, "PreTaxCost", "Pct_Change", "PrevisaoProxima", "UsageDate"
    )


def cost_trend_labels(fact: DataFrame) -> DataFrame:
    """Every fact with its trend label."""
    return fact.select(*FACT_COLUMNS, C.cost_trend("Pct_Change").alias("TendenciaCusto"))


def orphan_fact_ids(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact ids without a dimension row, with their row count and last poll time."""
    per_id = fact.groupBy("Id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("UsageDate").alias("last_usage")
    )
    return per_id.join(dim.select("Id"), "Id", "left_anti").select("Id", "n_rows", "last_usage")


def subscription_daily_cost(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Closing cost per subscription and day, for chargeback.

    Each resource's last snapshot of the day counts under the subscription of
    its dimension row (NULL when it has none).
    """
    chosen = last_per_day(fact).where(F.col("usage_day").isNotNull())
    return (
        chosen.join(dim.select("Id", "SubscriptionId"), "Id", "left")
        .groupBy("SubscriptionId", "usage_day")
        .agg(F.sum("PreTaxCost").alias("total_cost"), F.count_distinct("Id").alias("n_resources"))
    )


def cost_spike_alerts(fact: DataFrame, factor: float = 2.0) -> DataFrame:
    """Days on which a resource's closing cost reached ``factor`` times its previous reported day.

    The series has one row per resource and day, so its window stays small
    however many snapshots a resource has.
    """
    daily = last_per_day(fact).where(F.col("usage_day").isNotNull())
    w = Window.partitionBy("Id").orderBy("usage_day")
    stepped = daily.select(
        "Id",
        "usage_day",
        "PreTaxCost",
        F.lag("usage_day").over(w).alias("previous_day"),
        F.lag("PreTaxCost").over(w).alias("previous_cost"),
    )
    ratio = F.when(F.col("previous_cost") > 0, F.col("PreTaxCost") / F.col("previous_cost"))
    return stepped.withColumn("ratio", ratio).where(F.col("ratio") >= factor)


def provider_daily_cost(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Closing cost per provider namespace and day, to see which services drive spend."""
    chosen = last_per_day(fact).where(F.col("usage_day").isNotNull())
    return (
        chosen.join(dim.select("Id", "Provider"), "Id", "left")
        .groupBy("Provider", "usage_day")
        .agg(F.sum("PreTaxCost").alias("total_cost"), F.count_distinct("Id").alias("n_resources"))
    )


def resource_lifespans(fact: DataFrame) -> DataFrame:
    """First and last poll, days with a snapshot and current activity of every id.

    An id is active when its last poll is the latest poll of the whole fact.
    """
    spans = fact.groupBy("Id").agg(
        F.min("UsageDate").alias("first_poll"),
        F.max("UsageDate").alias("last_poll"),
        F.count_distinct(C.utc_day("UsageDate")).alias("active_days"),
    )
    latest = fact.select(F.max("UsageDate")).scalar()
    return spans.withColumn("is_active", F.coalesce(F.col("last_poll") == latest, F.lit(False)))


def budget_outlook(dim: DataFrame, fact: DataFrame, days: int = 30) -> DataFrame:
    """``resourcegroup, total_cost, forecast_cost``: what each group will cost over the next ``days`` days.

    A straight line through a group's daily closing costs is carried on after
    the last complete day; the latest day in the facts counts as unfinished.
    Days without cost are zero: they add nothing to the sums that the line
    follows from, so no rows are made for them. One complete day gives no forecast.
    """
    dated = fact.where(F.col("UsageDate").isNotNull())
    first, latest = (C.utc_day(dated.select(pick("UsageDate")).scalar()) for pick in (F.min, F.max))
    per_id = (
        last_per_day(dated)
        .where(F.col("usage_day") < latest)
        .withColumn("__x", F.date_diff("usage_day", first).cast("double"))
        .groupBy("Id")
        .agg(F.sum("PreTaxCost").alias("__y"), F.sum(F.col("__x") * F.col("PreTaxCost")).alias("__xy"))
    )
    sums = (
        per_id.join(dim.select("Id", "ResourceGroup"), "Id", "left")
        .groupBy(F.col("ResourceGroup").alias("resourcegroup"))
        .agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("__y", "__xy")])
        .withColumn("__n", F.date_diff(latest, first).cast("double"))
    )
    n, total = F.col("__n"), F.col("__y")
    slope = (F.col("__xy") - (n - 1) / 2 * total) / (n * (n * n - 1) / 12)
    # From the middle of the complete days to the middle of the coming ones.
    ahead = (n + days) / 2
    return sums.select(
        "resourcegroup", total.alias("total_cost"), F.when(n >= 2, days * (total / n + slope * ahead)).alias("forecast_cost")
    )
