"""Column expressions against plain-Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revlens.functions import (
    cost_per_click,
    extract_opportunity_id,
    parse_count,
    parse_day_strict,
    parse_number,
    parse_touch_time,
    quarter_end,
    quarter_label,
    round_cents,
    round_ratio,
)
from revlens.functions.rules import DEFAULT_PLAN, DEFAULT_SCORING, alias_campaign


def _one_column(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_round_cents_matches_python_round_on_commission_products(spark):
    rng = random.Random(7)
    cents = [rng.randint(1, 300_000) / 100 for _ in range(20_000)]
    rates = [0.05 + 0.02, 0.05 - 0.02, 0.05, 0.01, 0.02]
    values = [c * r for c in cents for r in rates] + [2.675, 0.125, 0.375, 1.005, -2.675, 1e-9, 0.0]
    got = _one_column(spark, values, "double").select(round_cents("x")).collect()
    bad = [(v, g[0]) for v, g in zip(values, got, strict=True) if g[0] != round(v, 2)]
    assert bad == []


@settings(max_examples=60, deadline=None)
@given(st.lists(st.floats(min_value=-1e12, max_value=1e12, allow_nan=False), min_size=1, max_size=40))
def test_round_cents_property(spark, values):
    got = _one_column(spark, values, "double").select(round_cents("x")).collect()
    assert [g[0] for g in got] == [round(v, 2) for v in values]


def test_round_cents_keeps_one_rule_for_large_amounts(spark):
    rng = random.Random(3)
    values = [rng.choice((-1, 1)) * rng.random() * 2.0**e for e in range(40, 80) for _ in range(200)]
    values += [2.0**46, 2.0**46 - 2.0**-7, 45e12 + 0.0078125, 1e25, 1e300]
    got = _one_column(spark, values, "double").select(round_cents("x")).collect()
    assert [g[0] for g in got] == [round(v, 2) for v in values]


def test_round_cents_passes_non_finite_and_null(spark):
    got = _one_column(spark, [float("inf"), float("-inf"), None], "double").select(round_cents("x")).collect()
    assert got[0][0] == math.inf and got[1][0] == -math.inf and got[2][0] is None


def test_round_ratio_scales_then_rounds_half_even(spark):
    got = _one_column(spark, [2.675, 0.125, 0.135, 60.5594], "double").select(round_ratio("x")).collect()
    assert [g[0] for g in got] == [2.68, 0.12, 0.14, 60.56]


def test_parse_number_accepts_only_plain_numbers(spark):
    texts = [" 12.5 ", "1e3", "-4", "+.5", "12.", "12d", "1,250.00", "$900.00", "nan", "N/A", "", "TBD", "-", None, "1f"]
    got = [r[0] for r in _one_column(spark, texts, "string").select(parse_number("x")).collect()]
    assert got == [12.5, 1000.0, -4.0, None, 12.0] + [None] * 10  # a number starts with a digit


def test_parse_count_truncates_toward_zero(spark):
    got = [r[0] for r in _one_column(spark, ["123.0", "7.9", "-7.9", "x", None], "string").select(parse_count("x")).collect()]
    assert got == [123, 7, -7, None, None]


def test_parse_day_strict(spark):
    got = _one_column(spark, ["2025-08-15", None], "string").select(parse_day_strict("x", "Day")).collect()
    assert got[0][0] == dt.datetime(2025, 8, 15) and got[1][0] is None


def test_parse_day_strict_fails_on_malformed_text(spark):
    import pytest

    df = _one_column(spark, ["2025-08-15", "15/08/2025"], "string").select(parse_day_strict("x", "Day"))
    with pytest.raises(Exception, match="malformed Day"):
        df.collect()


def test_parse_touch_time_is_lenient(spark):
    texts = ["2025-07-01 10:11:12", "2025-02-30 10:00:00", "not a date", "31/12/2025 09:15",
             "2025-07-01 24:00:00", "2025-07-01 10:00:60", "2025-07-01", None]
    got = [r[0] for r in _one_column(spark, texts, "string").select(parse_touch_time("x")).collect()]
    assert got == [dt.datetime(2025, 7, 1, 10, 11, 12)] + [None] * 7


def test_extract_opportunity_id_is_leftmost_and_greedy(spark):
    texts = [
        "Payment for OppID 006AAAAAAAAAAAA",
        "Pymt 2 (Opp 006AAAAAAAAAAAA)",
        "Payment for OppID 006AAAAAAAAAAAAZ",
        "Payment for OppID 006GGGGGGGGGGGGxyzQQ",
        "Cedar Pymt Ref:CCCCCCCCCC",
        "x006BBBBBBBBBBBB then 006CCCCCCCCCCCC",
        "006short",
        None,
    ]
    got = [r[0] for r in _one_column(spark, texts, "string").select(extract_opportunity_id("x")).collect()]
    assert got == [
        "006AAAAAAAAAAAA", "006AAAAAAAAAAAA", "006AAAAAAAAAAAAZ", "006GGGGGGGGGGGGxyz",
        None, "006BBBBBBBBBBBB", None, None,
    ]


def test_quarters(spark):
    ts = [dt.datetime(2025, 8, 15), dt.datetime(2025, 10, 1), dt.datetime(2025, 12, 31, 23, 59), dt.datetime(2024, 2, 29)]
    got = _one_column(spark, ts, "timestamp_ntz").select(quarter_end("x"), quarter_label("x")).collect()
    assert [tuple(r) for r in got] == [
        (dt.date(2025, 9, 30), "2025Q3"), (dt.date(2025, 12, 31), "2025Q4"),
        (dt.date(2025, 12, 31), "2025Q4"), (dt.date(2024, 3, 31), "2024Q1"),
    ]


def test_cost_per_click_zero_denominators(spark):
    df = spark.createDataFrame([(5556.80, 9024), (40.0, 0), (0.0, 0), (-3.0, 0), (50.0, 400)], "s double, c bigint")
    got = [r[0] for r in df.select(cost_per_click("s", "c")).collect()]
    assert got == [0.62, math.inf, 0.0, -math.inf, 0.12]


def test_tier_bonus_and_final_commission_vectors(spark):
    df = _one_column(spark, [48492.36, 69967.27, 112276.17, 50000.0, 100000.0, 120000.0], "double")
    got = [r[0] for r in df.select(DEFAULT_PLAN.tier_bonus("x")).collect()]
    assert got == [0.0, 199.67, 745.52, 0.0, 500.0, 900.0]


def test_tier_bonus_never_falls_as_pay_rises(spark):
    rng = random.Random(3)
    paid = sorted(rng.uniform(0, 300_000) for _ in range(2000))
    got = [r[0] for r in _one_column(spark, paid, "double").select(DEFAULT_PLAN.tier_bonus("x")).collect()]
    assert all(a <= b for a, b in zip(got, got[1:]))


def test_commission_rate_is_base_plus_modifier(spark):
    df = spark.createDataFrame([(100.50, "Hardware"), (100.0, "SaaS License"), (100.0, None), (100.0, "hardware")], "a double, p string")
    got = [r[0] for r in df.select(DEFAULT_PLAN.base_commission("a", "p")).collect()]
    assert got == [3.02, 7.0, 5.0, 5.0]


def test_alias_campaign_and_weights(spark):
    df = _one_column(spark, ["Google Ads", "Facebook Ads", "LinkedIn Ads", "google ads", "Referral", None], "string")
    got = [r[0] for r in df.select(alias_campaign(F.col("x"))).collect()]
    assert got == ["Google Search - Core Keywords", "Facebook - Retargeting Q4", "LinkedIn Ads - Prospecting", None, None, None]
    acts = _one_column(spark, ["Demo Requested", "demo requested", "Form Submitted", None, "Webinar Attended"], "string")
    assert [r[0] for r in acts.select(DEFAULT_SCORING.weight(F.col("x"))).collect()] == [50, 0, 0, 0, 10]


def test_custom_commission_plan(spark):
    from revlens.functions.rules import CommissionPlan

    plan = CommissionPlan(
        base_rate=0.06, product_modifiers=(("Hardware", 0.01),),
        tier1_threshold=10000.0, tier1_rate=0.02, tier2_threshold=20000.0, tier2_rate=0.05,
    )
    df = spark.createDataFrame([(100.0, "Hardware"), (100.0, "SaaS License"), (15000.0, None), (30000.0, None)], "a double, p string")
    got = [tuple(r) for r in df.select(plan.base_commission("a", "p"), plan.tier_bonus("a")).collect()]
    assert got == [(7.0, 0.0), (6.0, 0.0), (900.0, 100.0), (1800.0, 700.0)]
