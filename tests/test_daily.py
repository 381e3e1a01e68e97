"""Hand-worked examples of the reports on cost within and between days."""

from __future__ import annotations

import datetime as dt

from costlens.operators import daily
from tests.builders import bronze, message
from tests.compare import diff_rows

DAY = [dt.date(2025, 7, n) for n in range(11, 15)]


def polls(spark, *rows):
    """Rows of (day of July 2025, time, cost, name, group), taken in on their own day unless told otherwise."""
    return bronze(spark, [message(c, f"2025-07-{d}T{at}", name, g, ref[0] if ref else f"2025-07-{d}") for d, at, c, name, g, *ref in rows])


def test_a_quarter_of_the_usual_cost_by_now_makes_four_times_as_much_by_midnight(spark):
    rows = polls(spark, (11, "10:00", 2.0, "a", "g"), (11, "23:00", 8.0, "a", "g"), (12, "10:30", 3.0, "a", "g"), (12, "09:00", 1.0, "b", "new"))
    assert not diff_rows(daily.day_end_outlook(rows).collect(), [("g", 3.0, 0.25, 12.0), ("new", 1.0, None, None)])


def test_hours_add_up_to_the_last_cost_and_falls_are_negative(spark):
    rows = polls(spark, (11, "10:05", 1.0, "a", "g"), (11, "10:35", 4.0, "a", "g"), (11, "13:05", 3.0, "a", "g"), (12, "00:05", 0.5, "a", "g"))
    at = lambda day, hour: dt.datetime(2025, 7, day, hour)
    assert not diff_rows(daily.hourly_group_spend(rows).collect(), [("g", at(11, 10), 4.0), ("g", at(11, 13), -1.0), ("g", at(12, 0), 0.5)])


def test_a_change_is_split_into_new_stopped_and_continuing_resources(spark):
    rows = polls(
        spark, (11, "10:00", 5.0, "a", "g"), (11, "10:00", 2.0, "b", "g"), (12, "10:00", 6.0, "a", "g"), (12, "10:00", 4.0, "c", "g"),
        (12, "10:00", None, "d", None), (14, "10:00", 1.0, "a", "g"),
    )
    expected = [
        (DAY[1], "g", 10.0, 7.0, 4.0, -2.0, 1.0), (DAY[1], None, 0.0, 0.0, 0.0, 0.0, 0.0),
        (DAY[2], "g", 0.0, 10.0, 0.0, -10.0, 0.0), (DAY[2], None, 0.0, 0.0, 0.0, 0.0, 0.0),
    ]
    assert not diff_rows(daily.cost_change_drivers(rows).collect(), expected)


def test_late_snapshots_restate_a_day(spark):
    rows = polls(
        spark, (11, "10:00", 5.0, "a", "g"), (11, "10:00", 2.0, "b", "g"), (11, "10:00", 5.0, "a", "g", "2025-07-12"),
        (11, "23:00", 9.0, "a", "g", "2025-07-13"), (11, "09:00", 1.0, "a", "g", "2025-07-14"),
    )
    expected = [(DAY[0], f"2025-07-{n}", cost, change) for n, cost, change in ((11, 7.0, None), (12, 7.0, 0.0), (13, 11.0, 4.0), (14, 11.0, 0.0))]
    assert not diff_rows(daily.daily_cost_restatements(rows).collect(), expected)


def test_no_rows_give_no_reports(spark):
    for report in (daily.day_end_outlook, daily.hourly_group_spend, daily.cost_change_drivers, daily.daily_cost_restatements):
        assert report(bronze(spark, [])).count() == 0
