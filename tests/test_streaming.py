"""Streaming consumers equal their batch counterparts and resume from checkpoints."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from costlens import schemas
from costlens.operators.ingest import latest_per_landing_key
from costlens.plans import jobs
from costlens.sources import messages
from costlens.sources import landing as inbound_folder
from costlens.streaming import landing, topic
from tests.builders import bronze
from tests.compare import diff_rows, parsing_filters

BODY = '{{"PreTaxCost": {cost}, "UsageDate": "2025-07-11T10:{minute:02d}", "ResourceGroup": "g", "ResourceId": "/s/x/{name}", "Currency": "BRL"}}'


def topic_records(spark, first, last):
    rows = []
    for offset in range(first, last):
        name = f"vm{offset % 7}"
        body = BODY.format(cost=offset, minute=offset % 3, name=name).encode()
        if offset % 11 == 0:
            body = b'{"PreTaxCost": 1'  # made-up truncated record
        rows.append((None, body, "cost-snapshots", 0, offset, dt.datetime(2025, 7, 11, 10, 0)))
    return spark.createDataFrame(rows, topic.TOPIC_RECORD)


def test_drain_equals_batch_across_a_restart(spark, scratch_dir):
    segments, land, cp = (os.path.join(scratch_dir, n) for n in ("topic", "landing", "cp"))
    topic_records(spark, 0, 40).coalesce(1).write.mode("append").parquet(segments)
    topic.drain_to_landing(topic.read_topic_segments(spark, segments, 1), land, cp, os.path.join(scratch_dir, "q"))
    topic_records(spark, 40, 90).coalesce(1).write.mode("append").parquet(segments)
    topic.drain_to_landing(topic.read_topic_segments(spark, segments, 1), land, cp, os.path.join(scratch_dir, "q"))
    got = topic.read_landed(spark, land)
    decoded = messages.with_landing_key(messages.decode_topic(topic_records(spark, 0, 90)))
    expected = latest_per_landing_key(decoded).select(*got.columns)
    assert not diff_rows(got.collect(), expected.collect())
    assert spark.read.json(os.path.join(scratch_dir, "q")).count() == len([o for o in range(90) if o % 11 == 0])


def test_archive_resumes_without_repeats_or_gaps(spark, scratch_dir):
    segments, out, cp = (os.path.join(scratch_dir, n) for n in ("topic", "archive", "cp"))
    topic_records(spark, 0, 25).coalesce(1).write.mode("append").parquet(segments)
    topic.archive_topic(topic.read_topic_segments(spark, segments), out, cp, run=1)
    topic_records(spark, 25, 60).coalesce(1).write.mode("append").parquet(segments)
    topic.archive_topic(topic.read_topic_segments(spark, segments), out, cp, run=2)
    rows = spark.read.parquet(out).collect()
    assert sorted(r.offset for r in rows) == list(range(60))
    assert all(r.run == (1 if r.offset < 25 else 2) for r in rows)


def test_replayed_drain_batch_leaves_the_landing_state_unchanged(spark, scratch_dir):
    segments, land, cp = (os.path.join(scratch_dir, n) for n in ("topic", "landing", "cp"))
    topic_records(spark, 0, 30).coalesce(1).write.mode("append").parquet(segments)
    topic.drain_to_landing(topic.read_topic_segments(spark, segments, 1), land, cp)
    before = topic.read_landed(spark, land).collect()
    # Simulate a crash after the last batch was landed but before it was committed.
    last = max((n for n in os.listdir(os.path.join(cp, "commits")) if n.isdigit()), key=int)
    os.remove(os.path.join(cp, "commits", last))
    sidecar = os.path.join(cp, "commits", f".{last}.crc")
    if os.path.exists(sidecar):
        os.remove(sidecar)
    topic.drain_to_landing(topic.read_topic_segments(spark, segments, 1), land, cp)
    assert os.path.exists(os.path.join(cp, "commits", last))
    assert not diff_rows(topic.read_landed(spark, land).collect(), before)


SPREAD_OUT = '{\n  "PreTaxCost": 4.5,\n  "UsageDate": "2025-07-11T10:07",\n  "Tags": {\n    "a": 1\n  },\n  "ResourceId": "/s/x/wide"\n}\n'


def test_replaced_messages_never_reach_bronze(spark, scratch_dir):
    """Batches of one segment each, a stop in between, and names that would be no good as file names."""
    spark.sparkContext.setCheckpointDir(f"{scratch_dir}/checkpoints")
    segments, land, cp, stored, bad = (os.path.join(scratch_dir, n) for n in ("topic", "landing", "cp", "bronze", "bad"))
    odd_name = topic_records(spark, 0, 1).withColumn("offset", F.lit(1000)).withColumn("value", F.lit(BODY.format(cost=9, minute=0, name="ü * %2F?:")).cast("binary"))

    def hand_over():
        return jobs.topic_to_bronze(spark, topic.read_topic_segments(spark, segments, 1), land, stored, cp, "2025-07-11", bad).collect()

    topic_records(spark, 0, 30).coalesce(1).write.mode("append").parquet(segments)
    topic.drain_to_landing(topic.read_topic_segments(spark, segments, 1), land, cp, f"{bad}/topic")
    topic_records(spark, 30, 90).repartition(3).write.mode("append").parquet(segments)
    odd_name.coalesce(1).write.mode("append").parquet(segments)
    appended = hand_over()
    every = topic_records(spark, 0, 90).unionByName(odd_name)
    expected = latest_per_landing_key(messages.with_landing_key(messages.decode_topic(every)))
    assert not diff_rows([r[:5] for r in appended], expected.select(*schemas.MESSAGE_COLUMNS).collect())
    assert hand_over() == []
    # A bronze stream over the same folder takes the same messages.
    landing.stream_bronze(spark, land, f"{scratch_dir}/streamed", f"{scratch_dir}/cp2", "2025-07-11")
    assert not diff_rows(spark.read.parquet(f"{scratch_dir}/streamed").select(*schemas.MESSAGE_COLUMNS).collect(), [r[:5] for r in appended])


def test_replayed_drain_batch_replaces_its_own_files(spark, scratch_dir):
    rows = topic_records(spark, 0, 30).coalesce(1)
    topic.land_batch(rows, f"{scratch_dir}/land", f"{scratch_dir}/bad", "q-0")
    before = {root: len(names) for root, _, names in os.walk(scratch_dir)}
    topic.land_batch(rows, f"{scratch_dir}/land", f"{scratch_dir}/bad", "q-0")
    assert {root: len(names) for root, _, names in os.walk(scratch_dir)} == before


def test_a_repeated_key_has_its_last_value(spark):
    row = spark.createDataFrame([('{"PreTaxCost":1,"PreTaxCost":2}',)], "t string").select(messages.decode_object(F.col("t"))["PreTaxCost"])
    assert row.first()[0] == 2.0


def test_messages_land_and_are_read_without_parsing_them_again(spark):
    records = spark.createDataFrame([(None, b"{}", "t", 0, 0, None)], topic.TOPIC_RECORD)
    assert not parsing_filters(messages.with_landing_key(messages.decode_topic(records)))
    files = spark.createDataFrame([("a.json", "{}")], "path string, body string")
    assert not parsing_filters(inbound_folder.messages_in_files(files).where("parsed and ResourceId is not null"))
