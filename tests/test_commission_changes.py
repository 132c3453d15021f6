"""Payouts, dated rates and subtotals on made-up exports, worked out by hand or day by day."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from revlens.functions.rules import DEFAULT_PLAN, DatedCommissionPlan, DatedRate
from revlens.operators import cleaning, commissions, reconciliation
from revlens.plans import tables as T
from tests.conftest import rows
from tests.test_plan_and_exposure import DEALS, PAYMENTS, _deal

ONE, TWO = (f"006{n:012d}" for n in (1, 2))
Q1, Q2, Q3 = dt.date(2025, 3, 31), dt.date(2025, 6, 30), dt.date(2025, 9, 30)


def _exports(spark, payments, deals):
    return cleaning.clean_payments(spark.createDataFrame(payments, PAYMENTS)), cleaning.clean_deals(spark.createDataFrame(deals, DEALS))


def test_a_late_refund_is_taken_from_the_next_payout(spark):
    made_up = [
        ("a", "1000", "2025-02-01", f"Pay {ONE}", "succeeded"),  # hardware: 30.00
        ("b", "2000", "2025-05-01", f"Pay {ONE}", "succeeded"),  # 60.00, in the quarter of the refund
        ("c", "100", "2025-06-30", f"REFUND Pay {ONE}", "refunded"),
        ("d", "400", "2025-05-01", f"Pay {TWO}", "succeeded"),  # 12.00
        ("e", "400", "2025-09-30", f"REFUND Pay {TWO}", "refunded"),
    ]
    got = rows(commissions.commission_payouts(*_exports(spark, made_up, [_deal(1), _deal(2)])))
    assert got == [("Ann", Q1, 30.0, 0.0, 30.0), ("Ann", Q2, 12.0, -30.0, -18.0), ("Ann", Q3, 0.0, -12.0, -12.0)]


def test_payouts_add_up_to_the_statement_of_every_quarter(spark, sf0001):
    payments, deals = T.payments(spark, sf0001).cache(), T.deals(spark, sf0001).cache()
    payouts = commissions.commission_payouts(payments, deals).collect()
    for cutoff in (dt.date(2024, 6, 30), dt.date(2025, 3, 31), dt.date(2025, 12, 31)):
        statement = {r.OwnerName: r.FinalCommission for r in commissions.commission_by_rep(commissions.commission_as_of(payments, deals, cutoff)).collect()}
        paid: dict = {}
        for r in payouts:
            if r.PayoutDate <= cutoff:
                paid[r.OwnerName] = paid.get(r.OwnerName, 0) + r.Payout
        assert {k: v for k, v in paid.items() if abs(v) > 0.004} == {k: pytest.approx(v, abs=0.005) for k, v in statement.items() if abs(v) > 0.004}
    # Other tests look at how the same exports are read from their files.
    payments.unpersist()
    deals.unpersist()


def test_each_payment_earns_the_rate_of_its_day(spark):
    rng = random.Random(9)
    rates = [("Hardware", None, 0.03), ("Hardware", dt.date(2025, 2, 10), 0.05), ("Hardware", dt.date(2025, 2, 20), 0.01), (None, dt.date(2025, 3, 1), 0.07), (None, None, 0.02)]
    products = {1: "Hardware", 2: "hardware", 3: None}
    made_up = [(str(i), str(rng.randint(1, 900)), f"2025-{rng.randint(2, 3):02d}-{rng.randint(1, 28):02d}", f"Pay 006{rng.randint(1, 3):012d}", "succeeded") for i in range(200)]
    exports = _exports(spark, made_up, [_deal(n, ProductType=p) for n, p in products.items()])
    cents = 0
    for _, amount, day, text, _ in made_up:
        product = products[int(text[-2:])]
        key = product if product == "Hardware" else None
        in_force = max((since or dt.date.min, rate) for p, since, rate in rates if p == key and (since is None or since <= dt.date.fromisoformat(day)))[1]
        cents += round(round(int(amount) * in_force, 2) * 100)
    for order in (rates, rates[::-1]):
        plan = DatedCommissionPlan(dated_rates=tuple(DatedRate(*r) for r in order))
        row = commissions.commission_report(*exports, plan).first()
        assert round(row.TotalBaseCommission * 100) == cents
        by_payment = reconciliation.matched_payments(*exports).select(plan.base_commission("Amount_payment", "ProductType").alias("b"))
        assert round(sum(r.b for r in by_payment.collect()) * 100) == cents


def test_unchanging_rates_give_the_usual_statement(spark, sf0001):
    always = DatedCommissionPlan(dated_rates=(DatedRate(None, None, DEFAULT_PLAN.base_rate), *(DatedRate(p, None, r) for p, r in DEFAULT_PLAN.rates().items())))
    exports = T.payments(spark, sf0001), T.deals(spark, sf0001)
    assert rows(commissions.commission_report(*exports, always)) == rows(commissions.commission_report(*exports))


def test_rates_must_reach_back_to_the_beginning():
    with pytest.raises(ValueError, match="beginning of time for Hardware"):
        DatedCommissionPlan(dated_rates=(DatedRate(None, None, 0.05), DatedRate("Hardware", Q1, 0.02)))
    with pytest.raises(ValueError, match="two rates"):
        DatedCommissionPlan(dated_rates=(DatedRate(None, None, 0.05), DatedRate(None, None, 0.02)))


def test_sums_keep_eight_decimals(spark):
    exports = _exports(spark, [("a", "0.12345678", "2025-02-01", f"Pay {ONE}", "succeeded")], [_deal(1)])
    assert reconciliation.payments_per_deal(*exports).first().TotalPaid == 0.12345678
    assert reconciliation.reconciliation_by_quarter(*exports).first().MatchedAmount == 0.12345678
