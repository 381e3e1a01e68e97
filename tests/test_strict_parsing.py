"""Input that is almost right: text after an object, numbers of programming languages, days of wrong length."""

from __future__ import annotations

import base64

from pyspark.sql import functions as F

from costlens.functions import columns as C
from costlens.sources import landing as inbound_folder
from costlens.sources.messages import decode_object
from costlens.streaming import landing, topic

GOOD = '{"PreTaxCost":1,"UsageDate":"2025-07-31T10:05","ResourceGroup":"g","ResourceId":"/a/b","Currency":"BRL"}'


def test_only_one_object_and_nothing_more_is_valid(spark):
    texts = [GOOD, f" {GOOD}\n", f"{GOOD} junk", f"{GOOD}{GOOD}", f"{GOOD},{GOOD}", "[1]", "1", "", "{", f'{GOOD},"end"]']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = rows.select("i", decode_object(F.col("t"))["valid"].alias("v")).orderBy("i").collect()
    assert [r.v for r in got] == [True, True] + [False] * 8


def test_numbers_and_days_are_strict(spark):
    rows = spark.createDataFrame([(x,) for x in ("1d", "0x1p3", "NaN", "Infinity", "1.5e-3", "-2", ".5", "x", None)], "t string")
    assert [r[0] for r in rows.select(C.lenient_double("t")).collect()] == [None] * 4 + [0.0015, -2.0, 0.5, None, None]
    days = spark.createDataFrame([(x,) for x in (20250711, 202507111, 250711, 20250732)], "d long")
    assert [str(r[0]) for r in days.select(C.yyyymmdd_to_date("d")).collect()] == ["2025-07-11", "None", "None", "None"]
    quoted = spark.createDataFrame([('{"PreTaxCost":"1d"}',), ('{"PreTaxCost":"2.5"}',)], "t string")
    assert [r[0] for r in quoted.select(decode_object(F.col("t"))["PreTaxCost"]).collect()] == [None, 2.5]


def test_every_drained_record_reaches_bronze_or_quarantine(spark, scratch_dir):
    values = [GOOD.replace("/a/b", f"/a/r{i}") for i in range(50)] + ['{"PreTaxCost":7}', "{broken"]
    records = spark.createDataFrame(
        [(i, 0, "t", None, v.encode()) for i, v in enumerate(values)], "offset long, partition int, topic string, timestamp timestamp, value binary"
    )
    inbound, bronze = f"{scratch_dir}/inbound", f"{scratch_dir}/bronze"
    topic.land_batch(records.coalesce(1), inbound, f"{scratch_dir}/bad")
    lost = {base64.b64decode(r.value_base64).decode() for r in spark.read.json(f"{scratch_dir}/bad").collect()}
    assert lost == set(values[50:])
    spark.createDataFrame([("{half",)], "value string").write.mode("append").text(f"{scratch_dir}/x")
    landing.stream_bronze(spark, inbound, bronze, f"{scratch_dir}/c", "2025-07-31", f"{scratch_dir}/q")
    assert spark.read.parquet(bronze).count() == 50
    assert inbound_folder.read_inbound(spark, inbound).where("parsed").count() == 50
