"""One case per semantic decision: duplicates, scopes, change, forecast, ids, parsing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from costlens.functions import columns as C
from costlens.operators import reports, series, star
from costlens.plans import stages
from tests.builders import bronze, dim, fact, message, resource_id, ts


def silver_rows(spark, rows, scope="all"):
    return stages.silver(bronze(spark, rows), scope=scope).orderBy("ResourceName", "UsageDate").collect()


def test_one_message_under_two_ingest_dates_is_one_observation(spark):
    rows = [message(1.0, "2025-07-11T23:05", "vm-a", "rg-1", d) for d in ("2025-07-11", "2025-07-12")]
    out = silver_rows(spark, rows, "all")
    assert [(r.PreTaxCost, r.data_ref) for r in out] == [(1.0, dt.date(2025, 7, 12))]


def test_default_scope_keeps_the_latest_ingest_date(spark):
    rows = [
        message(1.0, "2025-07-10T10:05", "vm-a", "rg-1", "2025-07-10"),
        message(2.0, "2025-07-11T10:05", "vm-a", "rg-1", "2025-07-11"),
        message(3.0, "2025-07-11T10:05", "db-b", "rg-1", "2025-07-11"),
        message(4.0, "2025-07-11T09:05", "ip-c", "rg-1", "2025-07-11"),
    ]
    out = silver_rows(spark, rows, "latest")
    assert {(r.ResourceName, r.PreTaxCost) for r in out} == {("vm-a", 2.0), ("db-b", 3.0), ("ip-c", 4.0), ("ip-c", 0.0)}


def test_midnight_reset_shows_as_a_fall(spark):
    rows = [
        message(10.0, "2025-07-11T23:55", "vm-a", "rg-1", "2025-07-11"),
        message(1.0, "2025-07-12T00:05", "vm-a", "rg-1", "2025-07-12"),
    ]
    gold = stages.gold(stages.silver(bronze(spark, rows), "all")).orderBy("UsageDate").collect()
    assert [(r.Pct_Change, r.TendenciaCusto) for r in gold] == [(0.0, "Estável"), (-90.0, "Descendo")]


def test_tiny_change_rounds_to_stable(spark):
    rows = [
        message(100000.0, "2025-07-11T10:00", "vm-a", "rg-1", "2025-07-11"),
        message(100001.0, "2025-07-11T10:05", "vm-a", "rg-1", "2025-07-11"),
    ]
    gold = stages.gold(stages.silver(bronze(spark, rows), "all")).orderBy("UsageDate").collect()
    assert [(r.Pct_Change, r.TendenciaCusto) for r in gold] == [(0.0, "Estável"), (0.0, "Estável")]


def test_change_from_zero_or_null_previous_is_zero_and_null_cost_is_null(spark):
    rows = [
        message(0.0, "2025-07-11T10:00", "vm-a", "rg-1", "2025-07-11"),
        message(5.0, "2025-07-11T10:05", "vm-a", "rg-1", "2025-07-11"),
        message(None, "2025-07-11T10:10", "vm-a", "rg-1", "2025-07-11"),
        message(7.0, "2025-07-11T10:15", "vm-a", "rg-1", "2025-07-11"),
    ]
    obs = series.typed_observations(bronze(spark, rows))
    out = series.pct_change(obs).orderBy("UsageDate").collect()
    assert [r.Pct_Change for r in out] == [0.0, 0.0, None, 0.0]


def test_change_rounds_half_away_from_zero(spark):
    rows = [
        message(100.0, "2025-07-11T10:00", "vm-a", "rg-1", "2025-07-11"),
        message(100.125, "2025-07-11T10:05", "vm-a", "rg-1", "2025-07-11"),
        message(50.0625, "2025-07-11T10:10", "vm-a", "rg-1", "2025-07-11"),
    ]
    out = series.pct_change(series.typed_observations(bronze(spark, rows))).orderBy("UsageDate").collect()
    assert [r.Pct_Change for r in out] == [0.0, 0.13, -50.0]


def test_copies_follow_their_twin(spark):
    first = message(2.0, "2025-07-11T10:00", "vm-a", "rg-1", "2025-07-11")
    copy = message(4.0, "2025-07-11T10:05", "vm-a", "rg-1", "2025-07-11")
    out = series.pct_change(series.typed_observations(bronze(spark, [first, copy, copy, copy]))).collect()
    assert sorted(r.Pct_Change for r in out) == [0.0, 0.0, 0.0, 100.0]


def test_one_name_in_two_groups(spark):
    rows = [
        message(1.0, "2025-07-11T10:00", "vm-a", "rg-1", "2025-07-11"),
        message(2.0, "2025-07-11T10:05", "vm-a", "rg-2", "2025-07-11"),
    ]
    gold = stages.gold(stages.silver(bronze(spark, rows), "all"))
    d, f = stages.star_schema(gold)
    assert d.count() == 1
    assert f.select("Id").distinct().count() == 2
    groups = {r.resourcegroup: r.total_pretaxcost for r in reports.resource_group_totals(d, f).collect()}
    assert groups == {"rg-2": 2.0, None: 1.0}


def test_colliding_joined_text_keeps_distinct_ids(spark):
    rows = spark.createDataFrame(
        [("a_b", "c", "g", 1.0), ("a", "b_c", "g", 2.0)], "ResourceName string, SubscriptionId string, ResourceGroup string, PreTaxCost double"
    )
    ids = star.surrogate_ids(rows).collect()
    assert sorted(r.Id for r in ids) == [1, 2]
    joined = star.attach_ids(rows, star.surrogate_ids(rows))
    assert joined.count() == 2 and joined.where(F.col("Id").isNull()).count() == 0


def test_new_resource_that_sorts_first_shifts_ids(spark):
    schema = "ResourceName string, SubscriptionId string, ResourceGroup string"
    before = {r.ResourceName: r.Id for r in star.surrogate_ids(spark.createDataFrame([("m", "s", "g"), ("z", "s", "g")], schema)).collect()}
    after = {r.ResourceName: r.Id for r in star.surrogate_ids(spark.createDataFrame([("a", "s", "g"), ("m", "s", "g"), ("z", "s", "g")], schema)).collect()}
    assert before == {"m": 1, "z": 2} and after == {"a": 1, "m": 2, "z": 3}


def test_ties_at_latest_time(spark):
    when = ts("2025-07-11 10:05:00")
    f = fact(spark, [(1, 2.0, 5.0, None, when), (1, 3.0, 7.0, None, when), (1, 1.0, 0.0, None, ts("2025-07-11 10:00:00"))])
    d = dim(spark, [(1, "vm-a", "s", "g", "p", "Ativo", "BRL", "Subindo")])
    assert reports.resource_information(d, f).count() == 2
    one = reports.last_per_day(f).collect()
    assert len(one) == 1 and one[0].PreTaxCost == 3.0


def test_other_time_forms_parse_to_null(spark):
    df = spark.createDataFrame([("20250101",), ("2025-01-01T10:05:33",), ("2025-01-01 10:05",), ("2025-01-01T10:05",)], "s string")
    out = [r.t for r in df.select(C.parse_minute("s").alias("t")).collect()]
    assert out == [None, None, None, dt.datetime(2025, 1, 1, 10, 5)]


def test_resource_id_parsing(spark):
    ids = [
        "/subscriptions/s1/resourceGroups/rg/providers/p.a/t/n1",
        "/subscriptions/s1/resourcegroups/rg/providers/p.a/t/db/providers/p.b/x/n2",
        "/subscriptions/s1/resourcegroups/rg/providers/p.a/t/n3/",
        "no-slash",
    ]
    df = spark.createDataFrame([(i,) for i in ids], "ResourceId string")
    out = series.parse_resource_id(df, keep_id=True).collect()
    got = [(r.SubscriptionId, r.Provider, r.ResourceName) for r in out]
    assert got == [("", "p.a", "n1"), ("s1", "p.a", "n2"), ("s1", "p.a", ""), ("", "", "")]


def test_two_currencies_in_one_group_sum_together(spark):
    f = fact(spark, [(1, 2.0, 0.0, None, ts("2025-07-11 10:00:00")), (2, 3.0, 0.0, None, ts("2025-07-11 10:00:00"))])
    d = dim(spark, [(1, "a", "s", "g", "p", "Ativo", "BRL", "Estável"), (2, "b", "s", "g", "p", "Ativo", "USD", "Estável")])
    assert [(r.resourcegroup, r.total_pretaxcost) for r in reports.resource_group_totals(d, f).collect()] == [("g", 5.0)]


def test_daily_view_and_group_view_differ_when_a_resource_stops_early(spark):
    f = fact(spark, [(1, 4.0, 0.0, None, ts("2025-07-11 10:00:00")), (2, 1.0, 0.0, None, ts("2025-07-11 11:00:00"))])
    d = dim(spark, [(1, "a", "s", "g", "p", "Ativo", "BRL", "Estável"), (2, "b", "s", "g", "p", "Ativo", "BRL", "Estável")])
    assert reports.cost_by_date(f).collect()[0].pretaxcost_sum == 1.0
    assert reports.resource_group_totals(d, f).collect()[0].total_pretaxcost == 5.0


def test_empty_input_gives_empty_output_with_schema(spark):
    empty = bronze(spark, [])
    silver = stages.silver(empty, "all")
    assert silver.count() == 0 and silver.columns[:3] == ["SubscriptionId", "ResourceGroup", "Provider"]
    gold = stages.gold(silver)
    assert gold.count() == 0 and gold.columns[-1] == "PrevisaoProxima"


def test_null_resource_id_forms_its_own_series(spark):
    rows = [(1.0, "2025-07-11T10:00", "rg", None, "BRL", "2025-07-11"), message(2.0, "2025-07-11T10:05", "vm", "rg", "2025-07-11")]
    out = silver_rows(spark, rows)
    named = {r.ResourceName: r.StatusRecourse for r in out}
    assert named == {None: "Inativo", "vm": "Ativo"}
    assert resource_id("x", "g").endswith("/x")


def test_poll_period_widens_to_the_days_it_touches(spark):
    from costlens.operators import ingest

    start, end = ingest.poll_period(dt.datetime(2025, 7, 12, 0, 1, 30))
    assert (start, end) == (dt.datetime(2025, 7, 11, 23, 59), dt.datetime(2025, 7, 12, 0, 1, 59))
    usage = spark.createDataFrame(
        [
            (1, dt.datetime(2025, 7, 10, 10), "g", "/x/a", 1.0, "BRL"),
            (2, dt.datetime(2025, 7, 11, 10), "g", "/x/a", 2.0, "BRL"),
            (2, dt.datetime(2025, 7, 11, 10), "g", "/x/a", 2.0, "BRL"),
            (3, dt.datetime(2025, 7, 12, 0), "g", "/x/a", 4.0, "BRL"),
        ],
        "line_id long, usage_start timestamp, ResourceGroup string, ResourceId string, PreTaxCost double, Currency string",
    )
    out = {r.UsageDate: r.PreTaxCost for r in ingest.daily_cost_query(usage, start, end).collect()}
    assert out == {20250711: 2.0, 20250712: 4.0}


def test_triple_key_keeps_reused_names_apart(spark):
    rows = [
        message(1.0, "2025-07-11T10:00", "vm-a", "rg-1", "2025-07-11"),
        message(4.0, "2025-07-11T10:05", "vm-a", "rg-2", "2025-07-11"),
        message(2.0, "2025-07-11T10:05", "vm-a", "rg-1", "2025-07-11"),
    ]
    triple = ["ResourceName", "SubscriptionId", "ResourceGroup"]
    by_name = stages.silver(bronze(spark, rows), "all").orderBy("UsageDate", "PreTaxCost").collect()
    by_triple = stages.silver(bronze(spark, rows), "all", key=triple).orderBy("ResourceGroup", "UsageDate").collect()
    assert [r.Pct_Change for r in by_name] == [0.0, 100.0, 100.0]
    assert [(r.ResourceGroup, r.Pct_Change) for r in by_triple] == [("rg-1", 0.0), ("rg-1", 100.0), ("rg-2", 0.0)]
    gold = stages.gold(stages.silver(bronze(spark, rows), "all", key=triple), key=triple).collect()
    assert {r.ResourceGroup: r.PrevisaoProxima for r in gold}["rg-2"] is None
