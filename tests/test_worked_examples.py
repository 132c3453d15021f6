"""Per-deal and per-refund views of made-up exports, against rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from revlens.operators import cleaning, commissions, reconciliation
from revlens.operators.validation import key_conflicts
from tests.test_plan_and_exposure import DEALS, PAYMENTS, _deal

ONE, TWO, THREE = (f"006{n:012d}" for n in (1, 2, 3))
ROWS = [
    ("a", "100", "2025-03-31", f"Pay {ONE}", "succeeded"),
    ("a", "100", "2025-03-31", f"Pay {ONE}", "succeeded"),  # a replay
    ("a", "100", "2025-04-02", f"Pay {ONE}", "failed"),
    ("b", "50", None, f"Pay {ONE}", "succeeded"),
    ("c", "100", "2025-04-10", f"REFUND Pay {ONE}", "refunded"),
    ("d", "100", "2025-04-20", f"REFUND REFUND Pay {ONE}", "refunded"),  # refunds a refund
    ("e", "100", "2025-03-30", f"REFUND Pay {ONE}", "refunded"),  # before any payment
    ("f", "100", None, f"REFUND Pay {ONE}", "refunded"),
    ("g", "70", "2025-12-31", f"Pay {TWO}", "succeeded"),
    ("h", "5", "2025-12-31", f"Pay {THREE}", "succeeded"),
    ("i", "7", "2025-12-31", None, "refunded"),
]


@pytest.fixture(scope="module")
def raw(spark):
    deals = [_deal(1), _deal(1, OwnerName="Abe", Amount="901"), _deal(2, OwnerName=None), _deal(3, "Closed Lost")]
    return spark.createDataFrame(ROWS, PAYMENTS), spark.createDataFrame(deals, DEALS)


@pytest.fixture(scope="module")
def exports(raw):
    return cleaning.clean_payments(raw[0]), cleaning.clean_deals(raw[1])


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_refund_payment_links(exports):
    got = {r.PaymentID: (r.Candidates, r.Depth) for r in reconciliation.refund_payment_links(exports[0]).collect()}
    # d finds the refunds c and e; f has no date and i no text.
    assert got == {"c": (3, 1), "d": (2, 2), "e": (0, 1), "f": (0, 1), "i": (0, 0)}


def test_payments_per_deal(exports):
    # Deal one stands twice in the CRM export, so each of its payments counts twice.
    assert _rows(reconciliation.payments_per_deal(*exports)) == [
        (ONE, 500.0, "Abe", "2025Q1,2025Q1,2025Q1,2025Q1"), (TWO, 70.0, None, "2025Q4"),
    ]


def test_clawback_detail(exports):
    # Hardware earns 3%: 3 + 3 + 1.50 for each of two deal rows; refunds are counted once.
    assert _rows(commissions.clawback_detail(*exports)) == [
        (ONE, 6, 15.0, 4, 400.0, dt.datetime(2025, 3, 30), dt.datetime(2025, 4, 20)),
    ]


def test_deal_collection_status(exports):
    assert _rows(reconciliation.deal_collection_status(*exports)) == [
        (ONE, "Abe", 901.0, 250.0, 400.0, 3), (ONE, "Ann", 900.0, 250.0, 400.0, 3), (TWO, None, 900.0, 70.0, 0.0, 1),
    ]


def test_id_conflicts(raw):
    assert _rows(key_conflicts(raw[0], "PaymentID", "Status", "Statuses")) == [("a", 3, 2, "failed|succeeded")]
    assert _rows(key_conflicts(raw[1], "OpportunityID", "StageName", "Stages")) == [(ONE, 2, 2, "Closed Won")]
