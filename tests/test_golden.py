"""The nine-snapshot golden case followed through silver, gold, the star schema and reports."""

from __future__ import annotations

import datetime as dt

import pytest

from costlens.operators import reports
from costlens.plans import stages
from tests.builders import golden_bronze


@pytest.fixture(scope="module")
def layers(spark):
    bronze = golden_bronze(spark)
    silver = stages.silver(bronze, scope="latest")
    gold = stages.gold(silver, scope="all")
    dim, fact = stages.star_schema(gold)
    return {"bronze": bronze, "silver": silver, "gold": gold, "dim": dim, "fact": fact}


def test_silver_rows_status_and_change(layers):
    rows = layers["silver"].orderBy("ResourceName", "UsageDate").collect()
    assert len(rows) == 10
    by_name = {}
    for r in rows:
        by_name.setdefault(r.ResourceName, []).append(r)
    assert [r.Pct_Change for r in by_name["db-c"]] == [0.0, 0.0, 0.0]
    assert [r.Pct_Change for r in by_name["disk-b"]] == [0.0, -80.0, -100.0]
    assert [r.Pct_Change for r in by_name["ip-d"]] == [0.0]
    assert [r.Pct_Change for r in by_name["vm-a"]] == [0.0, 100.0, 100.0]
    status = {name: {r.StatusRecourse for r in rs} for name, rs in by_name.items()}
    assert status == {"db-c": {"Ativo"}, "disk-b": {"Inativo"}, "ip-d": {"Ativo"}, "vm-a": {"Ativo"}}
    tomb = by_name["disk-b"][-1]
    assert (tomb.PreTaxCost, tomb.UsageDate, tomb.data_ref) == (0.0, dt.datetime(2025, 7, 12), dt.date(2025, 7, 12))
    assert {r.SubscriptionId for r in rows} == {"sub-0"} and {r.Provider for r in rows} == {"vendor.p0"}


def test_gold_trend_and_forecast(layers):
    gold = layers["gold"].collect()
    forecast = {r.ResourceName: r.PrevisaoProxima for r in gold}
    assert forecast["db-c"] == pytest.approx(6.5)
    assert forecast["disk-b"] == pytest.approx(-0.047920, abs=1e-6)
    assert forecast["ip-d"] is None
    assert forecast["vm-a"] == pytest.approx(6.833333, abs=1e-6)
    latest = {}
    for r in gold:
        if r.ResourceName not in latest or r.UsageDate > latest[r.ResourceName].UsageDate:
            latest[r.ResourceName] = r
    trend = {n: r.TendenciaCusto for n, r in latest.items()}
    assert trend == {"db-c": "Estável", "disk-b": "Descendo", "ip-d": "Estável", "vm-a": "Subindo"}
    assert all(r.UsageDate_num == int(r.UsageDate.replace(tzinfo=dt.timezone.utc).timestamp()) for r in gold)


def test_star_ids_and_reports(layers):
    dim, fact = layers["dim"], layers["fact"]
    ids = {r.ResourceName: r.Id for r in dim.collect()}
    assert ids == {"db-c": 1, "disk-b": 2, "ip-d": 3, "vm-a": 4}
    assert fact.count() == layers["gold"].count() == 10
    names = {r.resourcename: r.total_pretaxcost for r in reports.resource_name_totals(dim, fact).collect()}
    assert names == pytest.approx({"db-c": 3.0, "disk-b": 1.0, "ip-d": 0.5, "vm-a": 4.0})
    groups = {r.resourcegroup: r.total_pretaxcost for r in reports.resource_group_totals(dim, fact).collect()}
    assert groups == pytest.approx({"rg-1": 5.0, "rg-2": 3.5})
    daily = {r.usagedate: r.pretaxcost_sum for r in reports.cost_by_date(fact).collect()}
    assert daily == pytest.approx({dt.date(2025, 7, 11): 7.5, dt.date(2025, 7, 12): 0.0})
    shares = {r.resourcegroup: r.share for r in reports.resource_group_share(reports.resource_group_totals(dim, fact)).collect()}
    assert shares == pytest.approx({"rg-1": 5.0 / 8.5, "rg-2": 3.5 / 8.5})
    ranking = [r.resourcename for r in reports.resource_ranking(reports.resource_name_totals(dim, fact)).orderBy("position").collect()]
    assert ranking == ["vm-a", "db-c", "disk-b", "ip-d"]


def test_gold_latest_scope_keeps_only_the_closing_row(layers):
    rows = stages.gold(layers["silver"], scope="latest").collect()
    assert len(rows) == 1
    assert rows[0].ResourceName == "disk-b" and rows[0].PreTaxCost == 0.0 and rows[0].PrevisaoProxima is None
