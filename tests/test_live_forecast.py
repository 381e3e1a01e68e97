"""Live forecasts equal a plain least-squares fit for every order, batch size and restart."""

from __future__ import annotations

import datetime as dt
import json
import random

import numpy as np
import pytest

from costlens.sources.messages import decode_topic
from costlens.streaming import outlook, topic
from tests.compare import diff_rows, parsing_filters


def message(cost, at, name):
    minute = at if isinstance(at, str) else at.strftime("%Y-%m-%dT%H:%M")
    return json.dumps({"PreTaxCost": cost, "UsageDate": minute, "ResourceGroup": "g", "ResourceId": name, "Currency": "BRL"})


# Made-up messages: three days of one resource with corrected and resent minutes, short series, and unusable ones.
START = dt.datetime(2025, 7, 11, 22, 0)
DRAWN = random.Random(5)
VALUES = [message(DRAWN.uniform(0, 9), START + dt.timedelta(minutes=DRAWN.randrange(200) * 15), "long") for _ in range(150)]
VALUES += [message(c, f"2025-07-11T10:{m}", "three") for c, m in ((1.0, "00"), (9.0, "10"), (2.0, "05"), (4.0, "10"), (2.0, "05"))]
VALUES += [message(3.0, "2025-07-12T10:00", "one"), message(3.0, "2025-07-12T10:00", "one"), "{broken", message(1.0, "soon", "none")]


def fitted(values):
    """The expected rows: the last message of every minute, then a plain fit around the mean time."""
    series = {}
    for value in values:
        if value.startswith("{broken") or "soon" in value:
            continue
        v = json.loads(value)
        series.setdefault(v["ResourceId"], {})[dt.datetime.fromisoformat(v["UsageDate"])] = v["PreTaxCost"]
    for name, points in series.items():
        last = max(points)
        x = np.array([(t - last).total_seconds() for t in points])
        y = np.array(list(points.values()))
        line = None
        if len(x) > 1:
            slope = ((x - x.mean()) * (y - y.mean())).sum() / ((x - x.mean()) ** 2).sum()
            line = float(y.mean() + slope * (600 - x.mean()))
        yield name, len(x), last, line


def test_the_plain_fit_gives_the_expected_line():
    assert dict((r[0], r[3]) for r in fitted(VALUES))["three"] == pytest.approx(6.833333, abs=1e-6)


@pytest.mark.parametrize(("seed", "batches"), [(None, 1), (1, 4)])
def test_forecasts_do_not_depend_on_order_batches_and_stops(spark, scratch_dir, seed, batches):
    rows = [(None, v.encode(), "t", 0, i, None) for i, v in enumerate(VALUES)]
    if seed is not None:
        random.Random(seed).shuffle(rows)
    for stop in range(min(2, batches)):
        for part in range(stop, batches, 2):
            spark.createDataFrame(rows[part::batches], topic.TOPIC_RECORD).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/topic")
        outlook.follow_forecasts(topic.read_topic_segments(spark, f"{scratch_dir}/topic", 1), f"{scratch_dir}/live", f"{scratch_dir}/cp")
    assert not diff_rows(outlook.read_forecasts(spark, f"{scratch_dir}/live").collect(), list(fitted(VALUES)))


def test_a_repeated_batch_and_an_empty_one_change_nothing(spark, scratch_dir):
    rows = spark.createDataFrame([(None, v.encode(), "t", 0, i, None) for i, v in enumerate(VALUES)], topic.TOPIC_RECORD)
    assert outlook.read_forecasts(spark, scratch_dir).count() == 0
    for batch in (rows.limit(0), rows, rows.where("offset < 3"), rows.limit(0)):
        outlook.update_forecasts(batch, scratch_dir)
    assert not diff_rows(outlook.read_forecasts(spark, scratch_dir).collect(), list(fitted(VALUES)))


def test_points_are_chosen_without_parsing_messages_again(spark):
    rows = spark.createDataFrame([(None, v.encode(), "t", 0, i, None) for i, v in enumerate(VALUES)], topic.TOPIC_RECORD)
    assert not parsing_filters(outlook.last_sent(rows))


def test_messages_are_parsed_at_one_place_of_the_plan(spark):
    rows = spark.createDataFrame([], topic.TOPIC_RECORD)
    plan = decode_topic(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().replace("_", "").count("parsejson") == 1
