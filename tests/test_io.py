"""Round trips of the file sources and sinks, and the small stage helpers."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from costlens import schemas
from costlens.operators import ingest, series
from costlens.sources import archive, serving
from costlens.sources import landing as inbound_folder
from tests.builders import bronze, golden_bronze, message


def test_archive_files_read_with_their_file_name(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "exports")
    os.makedirs(folder)
    # Made-up export lines: object id, cost, integer day, group, id, currency.
    lines = [
        {"_id": {"$oid": "65a1" + "0" * 20}, "PreTaxCost": 1.5e-3, "UsageDate": 20250711, "ResourceGroup": "g", "ResourceId": "/x/n", "Currency": "BRL"},
        {"_id": {"$oid": "65a2" + "0" * 20}, "PreTaxCost": 2.0, "UsageDate": 20250710, "ResourceGroup": "g", "ResourceId": "/x/m", "Currency": "BRL"},
    ]
    with open(os.path.join(folder, "2025-07-11.json"), "w") as out:
        out.write("\n".join(json.dumps(line) for line in lines))
    read = archive.read_archive(spark, folder)
    assert sorted(r.file_name for r in read.collect()) == ["2025-07-11.json"] * 2
    assert [r.UsageDate for r in archive.file_day_mismatches(read).collect()] == [20250710]
    msgs = {r.oid[:4]: r.UsageDate for r in archive.archive_messages(read).collect()}
    assert msgs == {"65a1": "2025-07-11T00:00", "65a2": "2025-07-10T00:00"}


def test_landed_messages_round_trip(spark, scratch_dir):
    path = os.path.join(scratch_dir, "landing")
    rows = bronze(spark, [message(1.0, "2025-07-11T10:05", "vm", "g", "2025-07-11")]).drop("data_ref")
    keyed = rows.withColumn("landing_key", F.lit("inbound/vm_2025_07_11_10_05.json"))
    inbound_folder.land_messages(keyed.withColumn("offset", F.lit(7)), path, "a")
    assert [r.asDict() for r in inbound_folder.read_inbound(spark, path).select(*rows.columns).collect()] == [r.asDict() for r in rows.collect()]
    written = spark.read.text(os.path.join(path, "batch-a.json")).collect()
    assert [set(json.loads(r.value)) for r in written] == [set(schemas.MESSAGE_COLUMNS)]


def test_merge_and_counts_and_order(spark):
    new = bronze(spark, [message(1.0, "2025-07-11T10:05", "vm", "g", "2025-07-11")])
    merged = ingest.merge_bronze(new, new.unionByName(new))
    assert merged.count() == 1
    obs = series.typed_observations(golden_bronze(spark))
    counts = {r.ResourceName: r.n_rows for r in series.row_counts(obs, "ResourceName").collect()}
    assert counts == {"db-c": 3, "disk-b": 2, "ip-d": 1, "vm-a": 3}
    assert series.row_counts(obs).first().n_rows == 9
    times = [r.UsageDate for r in series.order_by_time(obs).collect()]
    assert times == sorted(times, reverse=True)


def test_conform_orders_and_casts_columns(spark):
    df = spark.createDataFrame([(1, 2.5, None, None, None)], "Id int, PreTaxCost double, Pct_Change double, PrevisaoProxima double, UsageDate string")
    out = schemas.conform(df.select("UsageDate", "Id", "PreTaxCost", "Pct_Change", "PrevisaoProxima"), "costresources")
    assert out.schema == schemas.COSTRESOURCES


def test_serving_views_are_queryable(spark):
    dim = spark.createDataFrame([(1, "vm", "s", "g", "p", "Ativo", "BRL", "Estável")], schemas.RESOURCES)
    fact = spark.createDataFrame([], schemas.COSTRESOURCES)
    names = serving.register_views(dim, fact)
    assert set(names) >= {"vw_cost_by_date", "vw_resourcegroup_totais", "vw_resourcename_totais", "vw_resource_information"}
    assert serving.read_serving(spark, "vw_resource_information").count() == 1


def test_command_line_hourly_run(spark, scratch_dir, capsys):
    from costlens.__main__ import main

    inbound = os.path.join(scratch_dir, "inbound")
    os.makedirs(inbound)
    body = {"PreTaxCost": 1.5, "UsageDate": "2025-07-11T10:05", "ResourceGroup": "g", "ResourceId": "/s/x/vm", "Currency": "BRL"}
    with open(os.path.join(inbound, "vm_2025_07_11_10_05.json"), "w") as out:
        json.dump(body, out)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS cli_test LOCATION '{os.path.join(scratch_dir, 'db')}'")
    main(["hourly", "--landing", inbound, "--root", os.path.join(scratch_dir, "lake"), "--database", "cli_test",
          "--date", "2025-07-11", "--now", "2025-07-11 12:00:00"])
    shown = capsys.readouterr().out
    assert "bronze_appended" in shown and "published_costresources" in shown
    assert spark.table("cli_test.costresources").count() == 1
