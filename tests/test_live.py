"""Live costs are the same for every order, batch size and restart, and equal a plain calculation."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from costlens.streaming import live, topic
from tests.compare import diff_rows, parsing_filters


def message(cost, minute, name, group, **other):
    return json.dumps({"PreTaxCost": cost, "UsageDate": minute, "ResourceGroup": group, "ResourceId": f"/s/{name}", "Currency": "BRL", **other})


# Made-up messages: a late one, a resent minute with another cost, a move to another group, and unusable ones.
VALUES = [
    message(1.0, "2025-07-11T10:05", "a", "g"), message(5.0, "2025-07-11T12:05", "a", "g"), message(3.0, "2025-07-11T11:05", "a", "g"),
    message(7.0, "2025-07-11T12:05", "a", "g"), message(2.0, "2025-07-11T10:05", "b", "g"), message(2.5, "2025-07-11T13:05", "b", "h"),
    message(0.5, "2025-07-12T00:05", "a", "g"), message(4.0, "2025-07-11T23:59", "c", None), message(4.0, "2025-07-11T23:59", "c", None),
    message(None, "2025-07-11T23:59", "a", "g"), message(9.0, "2025-07-11 23:59", "a", "g"), message(1, "2025-07-11T09:00", "B", "G"), "{broken",
]
EXPECTED = [
    (dt.date(2025, 7, 11), "g", 7.0, 1, dt.datetime(2025, 7, 11, 12, 5)),
    (dt.date(2025, 7, 11), "h", 2.5, 1, dt.datetime(2025, 7, 11, 13, 5)),
    (dt.date(2025, 7, 11), "G", 1.0, 1, dt.datetime(2025, 7, 11, 9, 0)),
    (dt.date(2025, 7, 11), None, 4.0, 1, dt.datetime(2025, 7, 11, 23, 59)),
    (dt.date(2025, 7, 12), "g", 0.5, 1, dt.datetime(2025, 7, 12, 0, 5)),
]


@pytest.mark.parametrize(("seed", "batches"), [(None, 1), (1, 4), (2, 13)])
def test_totals_do_not_depend_on_order_batches_and_stops(spark, scratch_dir, seed, batches):
    rows = [(None, v.encode(), "t", 0, i, dt.datetime(2025, 7, 11)) for i, v in enumerate(VALUES)]
    if seed is not None:
        random.Random(seed).shuffle(rows)
    segments, folder = f"{scratch_dir}/topic", f"{scratch_dir}/live"
    for stop in range(2):
        for part in range(stop, batches, 2):
            spark.createDataFrame(rows[part::batches], topic.TOPIC_RECORD).coalesce(1).write.mode("append").parquet(segments)
        if part >= 0 and (stop == 0 or batches > 1):
            live.follow_group_costs(topic.read_topic_segments(spark, segments, 1), folder, f"{scratch_dir}/cp")
    assert not diff_rows(live.read_totals(spark, folder).collect(), EXPECTED)


def test_a_repeated_batch_and_an_empty_topic_change_nothing(spark, scratch_dir):
    rows = spark.createDataFrame([(None, v.encode(), "t", 0, i, None) for i, v in enumerate(VALUES)], topic.TOPIC_RECORD)
    assert live.read_totals(spark, scratch_dir).count() == 0
    for batch in (rows.limit(0), rows, rows, rows.where("offset < 3"), rows.limit(0)):
        live.update_totals(batch, scratch_dir)
    assert not diff_rows(live.read_totals(spark, scratch_dir).collect(), EXPECTED)


def test_costs_are_chosen_without_parsing_messages_again(spark):
    rows = spark.createDataFrame([(None, v.encode(), "t", 0, i, None) for i, v in enumerate(VALUES)], topic.TOPIC_RECORD)
    assert not parsing_filters(live.newest_of_day(rows))
