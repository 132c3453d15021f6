"""Periods of activity of single leads, on hand-made touches."""

from __future__ import annotations

import datetime as dt

from revlens.operators.leads import lead_engagement_periods
from tests.conftest import rows

SCHEMA = "ContactEmail string, TouchpointDate timestamp_ntz, ActionType string"
FIRST = dt.datetime(2025, 3, 6, 0, 10)
WEEK = dt.timedelta(days=7)
SECOND = dt.timedelta(seconds=1)


def _periods(spark, touches, *gap):
    return rows(lead_engagement_periods(spark.createDataFrame(touches, SCHEMA), *gap))


def test_repeated_null_and_very_old_touches(spark):
    old = dt.datetime(1969, 12, 30)
    touches = [
        ("a", FIRST, "Demo Requested"), ("a", FIRST, "Demo Requested"), ("a", FIRST + WEEK - SECOND, None), ("a", FIRST + 2 * WEEK - SECOND, "Email Opened"),
        ("A", FIRST, None), ("", FIRST, None), (None, FIRST, None), ("a", None, "Demo Requested"), ("old", old, None), ("old", old + WEEK - SECOND, None),
    ]
    assert _periods(spark, touches) == [
        ("", FIRST, FIRST, 1, 0), ("A", FIRST, FIRST, 1, 0), ("a", FIRST, FIRST + WEEK - SECOND, 3, 2),
        ("a", FIRST + 2 * WEEK - SECOND, FIRST + 2 * WEEK - SECOND, 1, 0), ("old", old, old + WEEK - SECOND, 2, 0),
    ]
    assert len(_periods(spark, touches, 2 * SECOND)) == 7
    assert _periods(spark, []) == []


def test_only_the_columns_of_a_period_are_moved_between_leads(spark):
    touches = spark.createDataFrame([("a", FIRST, None)], SCHEMA)
    plan = lead_engagement_periods(touches)._jdf.queryExecution().optimizedPlan().toString()
    assert "Stretch" not in plan
