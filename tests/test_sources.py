"""Decoding of API responses, topic records, landing objects and archive lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlens.sources import archive, messages

RESPONSE = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField(
            "properties",
            T.StructType(
                [
                    T.StructField("nextLink", T.StringType()),
                    T.StructField(
                        "columns",
                        T.ArrayType(T.StructType([T.StructField("name", T.StringType()), T.StructField("type", T.StringType())])),
                    ),
                    T.StructField("rows", T.ArrayType(T.ArrayType(T.StringType()))),
                ]
            ),
        ),
    ]
)

AT = dt.datetime(2025, 7, 11, 10, 5, 42)


def _cols(*names):
    return [(n, "String") for n in names]


def test_topic_decoding_is_order_and_escape_insensitive(spark):
    # Made-up message bodies, including malformed ones.
    bodies = [
        b'{"PreTaxCost": 1.5, "UsageDate": "2025-07-11T10:05", "ResourceGroup": "rg-finan\\u00e7as", "ResourceId": "/a/b", "Currency": "BRL"}',
        '{"Currency": "BRL", "ResourceId": "/a/b", "ResourceGroup": "rg-finanças", "UsageDate": "2025-07-11T10:05", "PreTaxCost": "1.5", "Tags": {"k": 1}}'.encode(),
        b'{"PreTaxCost": 1.5, "UsageDate": "2025-07-11T10',
        b"[1, 2]",
        b"\xc3\x28",
        b'{"PreTaxCost": true, "UsageDate": 20250711}',
    ]
    records = spark.createDataFrame([(i, AT, b) for i, b in enumerate(bodies)], "offset long, timestamp timestamp, value binary")
    out = messages.decode_topic(records).orderBy("offset").collect()
    assert tuple(out[0])[2:] == tuple(out[1])[2:] == (True, 1.5, "2025-07-11T10:05", "rg-finanças", "/a/b", "BRL")
    assert [r.valid for r in out[2:]] == [False, False, False, True]
    assert (out[5].PreTaxCost, out[5].UsageDate) == (None, None)
    assert messages.quarantine_topic(records).count() == 3


def test_latest_message_wins_per_landing_key(spark):
    from costlens.operators.ingest import latest_per_landing_key

    body = '{{"PreTaxCost": {c}, "UsageDate": "2025-07-11T10:05", "ResourceGroup": "g", "ResourceId": "/s/x/vm", "Currency": "BRL"}}'
    records = spark.createDataFrame([(o, AT, body.format(c=o).encode()) for o in (3, 9, 5)], "offset long, timestamp timestamp, value binary")
    kept = latest_per_landing_key(messages.with_landing_key(messages.decode_topic(records))).collect()
    assert [(r.landing_key, r.offset, r.PreTaxCost) for r in kept] == [("inbound/vm_2025_07_11_10_05.json", 9, 9.0)]


def test_landing_folder_reads_only_top_level_json(spark):
    prefix = "s3a://bucket/inbound/"
    body = '{"PreTaxCost": 1, "UsageDate": "2025-07-11T10:05", "ResourceGroup": "g", "ResourceId": "/x/n", "Currency": "BRL"}'
    objects = spark.createDataFrame(
        [
            (prefix + "n_2025_07_11_10_05.json", body),
            (prefix + "retry/n_2025_07_11_10_05.json", body),
            (prefix + "n.json.tmp", body),
            (prefix + "note.txt", body),
            (prefix + "empty.json", ""),
            (prefix + "bad.json", "{oops"),  # made-up corrupted body
        ],
        "path string, body string",
    )
    out = {r.path.removeprefix(prefix): r.parsed for r in messages.read_landing_objects(objects, prefix).collect()}
    assert out == {"n_2025_07_11_10_05.json": True, "bad.json": False}


def test_archive_lines_become_messages(spark):
    schema = "_id struct<`$oid`: string>, PreTaxCost double, UsageDate bigint, ResourceGroup string, ResourceId string, Currency string, file_name string"
    lines = spark.createDataFrame(
        [(("a" * 24,), 1.0, 20250711, "g", "/x/n", "BRL", "2025-07-11.json"), (("b" * 24,), 2.0, 20250230, "g", "/x/n", "BRL", "2025-07-12.json")],
        schema,
    )
    out = archive.archive_messages(lines).orderBy("oid").collect()
    assert [(r.oid[:1], r.UsageDate) for r in out] == [("a", "2025-07-11T00:00"), ("b", None)]
    assert [r.oid[:1] for r in archive.file_day_mismatches(lines).collect()] == ["b"]


def test_encoded_messages_round_trip(spark):
    rows = spark.createDataFrame([(1.25, "2025-07-11T10:05", "rg-ç", "/x/n", None)], "PreTaxCost double, UsageDate string, ResourceGroup string, ResourceId string, Currency string")
    encoded = messages.encode_messages(rows).withColumn("offset", F.lit(0).cast("long")).withColumn("timestamp", F.current_timestamp())
    back = messages.decode_topic(encoded).collect()[0]
    assert tuple(back)[2:] == (True, 1.25, "2025-07-11T10:05", "rg-ç", "/x/n", None)
