"""Named jobs over a data folder of stored tables.

Each function takes a ``SparkSession`` and the folder holding the tables
(``bronze_store``, ``cost_fact``, ``resource_dim``, ``usage_lines``,
``api_responses``, ``topic_messages``, ``landing_objects``,
``archive_lines``) and returns a DataFrame. Most are lazy; those that scan rows
in order or reuse a stage store it first, which runs Spark jobs at the call. Jobs that end in a write (an append, an overwrite, a publish)
return the rows they would write and have a separate sink function in
``costlens.plans.jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlens import schemas
from costlens.functions import columns as C
from costlens.operators import daily, ingest, reports, series, star, usage
from costlens.operators.keys import first_per_key
from costlens.plans import config, stages
from costlens.session import cut_lineage, use_utc
from costlens.sources import archive, messages
from costlens.sources.tables import read_table


def _bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "bronze_store").select(*schemas.BRONZE_COLUMNS)


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "cost_fact")


def _dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "resource_dim")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name)


# ---------------------------------------------------------------- bronze layer


def ingest_bronze_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the hourly bronze job appends: decoded top-level landing objects not yet in bronze."""
    landed = read_landing_folder(spark, data_dir).where(F.col("parsed"))
    return stages.bronze(landed, _bronze(spark, data_dir), config.ingest_date(spark))


def read_landing_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level landing objects decoded with the message schema; ``parsed`` flags bad bodies."""
    objects = _table(spark, data_dir, "landing_objects")
    return messages.read_landing_objects(objects, config.landing_folder(spark))


def compact_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze without exact duplicate rows (the content a compaction rewrites)."""
    return ingest.dedupe_exact(_bronze(spark, data_dir))


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greatest ingest date and poll time in bronze."""
    return series.high_water_marks(_bronze(spark, data_dir))


def parse_resource_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct resource id split into subscription, provider and name."""
    ids = _bronze(spark, data_dir).select("ResourceId").where(F.col("ResourceId").isNotNull()).distinct()
    return series.parse_resource_id(ids, keep_id=True).select(
        "ResourceId", "SubscriptionId", "Provider", "ResourceName"
    )


# ---------------------------------------------------------------- silver layer


def _observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.typed_observations(_bronze(spark, data_dir))


def active_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names with a row at the greatest poll time in bronze."""
    obs = _observations(spark, data_dir)
    return series.active_resources(obs).where(F.col("ResourceName").isNotNull())


def resource_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active or inactive status of every resource name."""
    obs = _observations(spark, data_dir)
    return series.activity(obs).where(F.col("ResourceName").isNotNull()).select(
        "ResourceName",
        F.when(F.col("__active"), F.lit(schemas.ACTIVE)).otherwise(F.lit(schemas.INACTIVE)).alias("StatusRecourse"),
    )


def last_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each name's rows at its own greatest poll time."""
    obs = _observations(spark, data_dir)
    return series.last_observation(obs).select(
        "ResourceName", "SubscriptionId", "ResourceGroup", "Provider", "PreTaxCost", "Currency", "UsageDate", "data_ref"
    )


def tombstone_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-cost closing rows of the names that stopped reporting."""
    obs = _observations(spark, data_dir)
    closing = series.tombstones(series.obsolete_resources(obs, series.activity(obs)))
    return closing.select(
        "ResourceName", "SubscriptionId", "ResourceGroup", "Provider", "PreTaxCost", "Currency", "UsageDate", "data_ref"
    )


def cost_pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent change of every bronze row against its name's previous row.

    Rows tied on time and cost are ordered by the remaining bronze columns in
    table order: ResourceGroup, ResourceId, Currency, data_ref.
    """
    rows = series.parse_resource_id(series.cast_types(_bronze(spark, data_dir)), keep_id=True).select(
        "ResourceName", "ResourceGroup", "ResourceId", "Currency", "UsageDate", "data_ref", "PreTaxCost"
    )
    changed = series.pct_change(rows, tie_break=["ResourceGroup", "ResourceId", "Currency", "data_ref"])
    return changed.select(
        "ResourceName", "ResourceGroup", "UsageDate", F.col("data_ref").cast("string").alias("data_ref"),
        "PreTaxCost", "Pct_Change",
    )


def refine_silver_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver over bronze's latest ingest date."""
    return stages.silver(_bronze(spark, data_dir), scope="latest")


def refine_silver_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver over every ingest date, one observation per message."""
    return stages.silver(_bronze(spark, data_dir), scope="all")


def daily_closing_cost_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cost at the global closing poll, built from bronze through silver.

    Silver is stored once because the
    report reads it twice: for each day's closing time and for its rows.
    """
    return reports.cost_by_date(cut_lineage(refine_silver_all(spark, data_dir)))


def daily_resource_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each resource's newest snapshot of every day."""
    return daily.resource_cost_per_day(_bronze(spark, data_dir))


def hourly_group_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each resource group spent hour by hour, to see when cost arises."""
    return daily.hourly_group_spend(_bronze(spark, data_dir))


def cost_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each group's daily change in cost by new, stopped and continuing resources, to show where to save."""
    return daily.cost_change_drivers(_bronze(spark, data_dir))


def daily_cost_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each day was known to cost as of every ingest date, to explain changed reports."""
    return daily.daily_cost_restatements(_bronze(spark, data_dir))


def day_end_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each resource group will have cost by midnight, judged by earlier days."""
    return daily.day_end_outlook(_bronze(spark, data_dir))


def group_totals_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each resource group cost over all days, from raw bronze rows.

    Each (name, subscription, group) triple contributes its last snapshot of
    every day; a name's cost counts under the group of its newest triple and
    the cost of its other triples under NULL, as the star schema keeps one
    dimension row per name.
    """
    rows = (
        _bronze(spark, data_dir)
        .withColumn("UsageDate", C.parse_minute("UsageDate"))
        .where(F.col("UsageDate").isNotNull() & F.col("ResourceId").isNotNull())
        .select(
            C.resource_name("ResourceId").alias("ResourceName"),
            C.subscription_id("ResourceId").alias("SubscriptionId"),
            "ResourceGroup",
            "PreTaxCost",
            "UsageDate",
        )
    )
    daily = first_per_key(
        rows.withColumn("__day", C.utc_day("UsageDate")),
        [*star.TRIPLE, "__day"],
        [F.col("UsageDate").desc(), F.col("PreTaxCost").desc_nulls_last()],
    )
    # A triple's newest row is among its daily ones, so bronze is read once.
    per_triple = daily.groupBy(*star.TRIPLE).agg(
        F.sum("PreTaxCost").alias("__cost"), F.max(F.struct("UsageDate", "PreTaxCost")).alias("__last")
    )
    newest_first = Window.partitionBy("ResourceName").orderBy(
        F.col("__last").desc(), F.col("SubscriptionId").asc_nulls_first(), F.col("ResourceGroup").asc_nulls_first()
    )
    labelled = per_triple.withColumn("__rank", F.row_number().over(newest_first))
    group = F.when(F.col("__rank") == 1, F.col("ResourceGroup"))
    return labelled.groupBy(group.alias("resourcegroup")).agg(F.sum("__cost").alias("total_pretaxcost"))


# ---------------------------------------------------------------- gold and star


def enrich_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold over all of silver: trend, epoch seconds and forecast per name.

    Silver is stored once: gold reads it for the forecasts and for the rows they are attached to.
    """
    return stages.gold(cut_lineage(refine_silver_all(spark, data_dir)), scope="all")


def enrich_gold_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold over silver's latest ingest date only (silver materialised once)."""
    return stages.gold(cut_lineage(refine_silver_latest(spark, data_dir)), scope="latest")


def surrogate_resource_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense ids of the distinct (name, subscription, group) triples of bronze."""
    rows = _bronze(spark, data_dir).where(F.col("ResourceId").isNotNull())
    parsed = series.parse_resource_id(rows)
    return star.surrogate_ids(parsed)


def resource_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One dimension row per resource name from gold."""
    return star.resource_dimension(cut_lineage(enrich_gold(spark, data_dir)))


def cost_fact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cost fact per gold row (gold is stored once)."""
    return star.cost_fact(cut_lineage(enrich_gold(spark, data_dir)))


def _published_after_merge(spark: SparkSession, data_dir: str, gold: DataFrame) -> DataFrame:
    dim, fact = _dim(spark, data_dir), _fact(spark, data_dir)
    return star.merge_dimension(dim, star.latest_per_resource(gold), star.greatest_id(dim, fact))


def merge_resource_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published dimension with what bronze tells by now: known resources keep their id, new ones are added."""
    return _published_after_merge(spark, data_dir, cut_lineage(enrich_gold(spark, data_dir)))


def merge_cost_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published cost fact with gold in place of its own period, under the lasting ids of the merged dimension."""
    gold = cut_lineage(enrich_gold(spark, data_dir))
    return star.merge_fact(_fact(spark, data_dir), cut_lineage(_published_after_merge(spark, data_dir, gold)), gold)[0]


# ---------------------------------------------------------------- reports


def cost_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cost at the global closing poll."""
    return reports.cost_by_date(_fact(spark, data_dir))


def closing_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows at each day's last poll."""
    return reports.closing_snapshot(_fact(spark, data_dir))


def last_snapshot_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """One newest fact per id and day."""
    return reports.last_per_day(_fact(spark, data_dir))


def latest_cost_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each id's facts at its latest poll."""
    return reports.latest_cost_rows(_fact(spark, data_dir))


def resource_group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total cost per resource group."""
    return reports.resource_group_totals(_dim(spark, data_dir), _fact(spark, data_dir))


def resource_name_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total cost per resource name."""
    return reports.resource_name_totals(_dim(spark, data_dir), _fact(spark, data_dir))


def resource_group_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each group's fraction of the total."""
    return reports.resource_group_share(resource_group_totals(spark, data_dir))


def budget_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each resource group will cost over the next 30 days."""
    return reports.budget_outlook(_dim(spark, data_dir), _fact(spark, data_dir))


def resource_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resource names ranked by total cost."""
    return reports.resource_ranking(resource_name_totals(spark, data_dir))


def resource_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every resource with status, trend, and its latest change and forecast."""
    return reports.resource_information(_dim(spark, data_dir), _fact(spark, data_dir))


def resource_costs_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every resource with all its cost snapshots."""
    return reports.resource_costs(_dim(spark, data_dir), _fact(spark, data_dir))


def label_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact with its dimension labels."""
    return reports.label_costs(_fact(spark, data_dir), _dim(spark, data_dir))


def cost_trend_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact with its trend label."""
    return reports.cost_trend_labels(_fact(spark, data_dir))


def resource_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest poll time and row count per id."""
    return series.last_seen(_fact(spark, data_dir), "Id")


def subscription_daily_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing cost per subscription and day."""
    return reports.subscription_daily_cost(_dim(spark, data_dir), _fact(spark, data_dir))


def cost_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resource days whose closing cost jumped against the previous reported day."""
    return reports.cost_spike_alerts(_fact(spark, data_dir), config.spike_factor(spark))


def provider_daily_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing cost per provider and day."""
    return reports.provider_daily_cost(_dim(spark, data_dir), _fact(spark, data_dir))


def resource_lifespans(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last poll, days with a snapshot and activity per published id."""
    return reports.resource_lifespans(_fact(spark, data_dir))


def orphan_fact_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact ids without a dimension row."""
    return reports.orphan_fact_ids(_fact(spark, data_dir), _dim(spark, data_dir))


# ---------------------------------------------------------------- usage export


def usage_cost_by_group_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cost, lines and resources per group from the usage export."""
    return usage.cost_by_group_day(_table(spark, data_dir, "usage_lines"))


def late_usage_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage lines that arrived more than a day after their usage hour."""
    return usage.late_lines(_table(spark, data_dir, "usage_lines"))


def approx_distinct_resources_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct resources billed per day."""
    return usage.approx_distinct_resources_by_day(_table(spark, data_dir, "usage_lines"))


def daily_cost_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The producer's daily cost query over the whole usage export."""
    return ingest.daily_cost_query(_table(spark, data_dir, "usage_lines"))


# ---------------------------------------------------------------- API responses


# ---------------------------------------------------------------- topic


def decode_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic record decoded, with a validity flag."""
    return messages.decode_topic(_table(spark, data_dir, "topic_messages"))


# ---------------------------------------------------------------- archive


def load_archive_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines as cost messages."""
    return archive.archive_messages(_table(spark, data_dir, "archive_lines"))


def archive_date_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines whose day differs from their file's day."""
    return archive.file_day_mismatches(_table(spark, data_dir, "archive_lines"))


def archive_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cost per group from the exports."""
    return archive.daily_group_totals(_table(spark, data_dir, "archive_lines"))


def backfill_archive_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows a backfill from the exports appends to bronze."""
    lines = archive.archive_messages(_table(spark, data_dir, "archive_lines"))
    return stages.bronze(lines, _bronze(spark, data_dir), config.backfill_date(spark))


# ---------------------------------------------------------------- landing cleanup
