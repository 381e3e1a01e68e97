"""Write jobs: bronze appends are idempotent, rewrites keep partitions, publishing replaces rows."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from costlens.plans import jobs
from costlens.sources import landing as inbound_folder
from tests.builders import bronze, golden_bronze, message


def landed(spark, rows, parsed=True):
    df = bronze(spark, rows).drop("data_ref")
    return df.withColumn("parsed", F.lit(parsed))


def test_unparsed_rows_go_to_quarantine(spark, scratch_dir):
    path, bad = os.path.join(scratch_dir, "bronze"), os.path.join(scratch_dir, "quarantine")
    batch = landed(spark, [message(None, None, "vm", "g", None)], parsed=False)
    assert jobs.ingest_bronze(spark, batch, path, "2025-07-11", bad).count() == 0
    assert spark.read.json(bad).count() == 1


def test_read_inbound_reads_top_level_json_objects(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "inbound")
    os.makedirs(os.path.join(folder, "retry"))
    body = '{"PreTaxCost": "2.5", "UsageDate": "2025-07-11T10:05", "ResourceGroup": "g", "ResourceId": "/x/n", "Currency": "BRL"}'
    # c.json is a made-up corrupted object.
    for name, text in {"a.json": body, "retry/b.json": body, "c.json": "{bad", "d.txt": body}.items():
        with open(os.path.join(folder, name), "w") as out:
            out.write(text)
    rows = {os.path.basename(r.path): (r.parsed, r.PreTaxCost) for r in inbound_folder.read_inbound(spark, folder).collect()}
    assert rows == {"a.json": (True, 2.5), "c.json": (False, None)}


def test_hourly_run_end_to_end(spark, scratch_dir):
    root = os.path.join(scratch_dir, "lake")
    landed = golden_bronze(spark).drop("data_ref").withColumn("parsed", F.lit(True))
    objects = spark.createDataFrame(
        [("s3a://bucket/inbound/a.json", dt.datetime(2025, 7, 11, 8, 0)), ("s3a://bucket/inbound/b.json", dt.datetime(2025, 7, 11, 10, 30))],
        "path string, modified_at timestamp",
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS hourly_test LOCATION '{os.path.join(scratch_dir, 'db')}'")
    summary = {r.step: r.n_rows for r in jobs.hourly_batch_run(spark, landed, root, "hourly_test", "2025-07-11", objects, "2025-07-11 10:00:00").collect()}
    assert summary == {
        "bronze_appended": 9,
        "silver_rows": 10,
        "gold_rows": 10,
        "published_resources": 4,
        "published_costresources": 10,
        "expired_files": 1,
    }
    again = {r.step: r.n_rows for r in jobs.hourly_batch_run(spark, landed, root, "hourly_test", "2025-07-11", objects, "2025-07-11 10:00:00").collect()}
    assert again["bronze_appended"] == 0 and again["published_costresources"] == 10
    assert spark.sql("SELECT count(*) AS n FROM vw_cost_by_date").first().n == 2
