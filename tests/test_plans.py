"""Plan shape: no Python in the hot path, pruned scans, map-side limits, runtime partition pruning."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from costlens import schemas
from costlens.operators import keys, series
from costlens.plans import queries
from tests.builders import golden_bronze
from tests.conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "refine_silver_all",
        "enrich_gold",
        "resource_dimension",
        "cost_by_date",
        "decode_topic_messages",
        "ingest_bronze_batch",
        "usage_cost_by_group_day",
    ],
)
def test_no_python_in_plans(spark, name):
    plan = plan_of(getattr(queries, name)(spark, os.path.join(data_root(), "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_top_row_per_key_limits_before_the_shuffle(spark):
    df = spark.range(1000).selectExpr("id % 3 AS k", "id AS v")
    plan = plan_of(keys.first_per_key(df, ["k"], [df.v.desc()]))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_percent_change_scans_balanced_ranges(spark):
    obs = series.typed_observations(golden_bronze(spark))
    plan = plan_of(series.pct_change(obs))
    assert "Exchange hashpartitioning(ResourceName" not in plan
    assert "BroadcastExchange" in plan


def test_sized_conf_scales_widths_with_input():
    from costlens.session import sized_conf

    small, large = sized_conf(10**6), sized_conf(100 * 2**40)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert large["spark.sql.shuffle.partitions"] == str(100 * 2**40 // (128 << 20))
    assert int(sized_conf(50 * 2**30)["spark.sql.shuffle.partitions"]) == 400


def test_published_files_follow_the_size_of_the_data_even_for_one_resource(spark, scratch_dir):
    import datetime as dt

    from costlens.sources import serving

    serving.ensure_serving_tables(spark, "layout_test", os.path.join(scratch_dir, "db"))
    time = dt.datetime(2025, 7, 11)
    rows = spark.range(200000, numPartitions=6).selectExpr("1L AS Id", "rand(1) AS PreTaxCost", "rand(2) AS Pct_Change", "rand(3) AS PrevisaoProxima")
    rows = schemas.conform(rows.withColumn("UsageDate", F.lit(time)), "costresources")
    serving.publish_table(rows.limit(100), "layout_test.costresources")
    assert len(spark.table("layout_test.costresources").inputFiles()) == 1
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1MB")
    try:
        serving.publish_table(rows, "layout_test.costresources")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert 2 <= len(spark.table("layout_test.costresources").inputFiles()) <= 16
    assert spark.table("layout_test.costresources").count() == 200000


def test_report_views_outlive_the_session_and_equal_the_reports(spark, scratch_dir):
    from costlens.operators import reports
    from costlens.plans import stages
    from costlens.sources import serving
    from tests.compare import diff_rows

    dim, fact = stages.star_schema(stages.gold(stages.silver(golden_bronze(spark), "all")))
    serving.publish_star(spark, dim, fact, "views_test", os.path.join(scratch_dir, "db"))
    other = spark.newSession()
    dim, fact = other.table("views_test.resources"), other.table("views_test.costresources")
    expected = {
        "vw_cost_by_date": reports.cost_by_date(fact),
        "vw_resourcegroup_totais": reports.resource_group_totals(dim, fact),
        "vw_resourcename_totais": reports.resource_name_totals(dim, fact),
        "vw_resource_information": reports.resource_information(dim, fact),
    }
    for name, report in expected.items():
        view = other.table(f"views_test.{name}")
        assert view.columns == report.columns and view.count() > 0
        assert not diff_rows(view.collect(), report.collect())


def test_period_of_the_cost_query_reaches_the_scan(spark, scratch_dir):
    from costlens.operators import ingest

    path = os.path.join(scratch_dir, "usage")
    columns = "line_id long, usage_start timestamp, ResourceGroup string, ResourceId string, PreTaxCost double, Currency string"
    spark.createDataFrame([], columns).write.parquet(path)
    plan = plan_of(ingest.daily_cost_query(spark.read.parquet(path), "2025-07-11 10:00:00", "2025-07-12 10:00:00"))
    pushed = plan.split("PushedFilters: [")[1].split("\n")[0]
    assert "GreaterThanOrEqual(usage_start" in pushed and "LessThan(usage_st" in pushed  # plans cut long lists short


def test_group_totals_scan_bronze_once(spark):
    plan = plan_of(queries.group_totals_from_bronze(spark, os.path.join(data_root(), "sf0.001")))
    assert plan.count("FileScan") + plan.count("Scan parquet") in (1, 2) and plan.count("ReadSchema") == 1
