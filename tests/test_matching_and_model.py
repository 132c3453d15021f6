"""Fuzzy payment matching against a brute-force matcher, and the learned lead
score against held-out outcomes."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from revlens.operators.matching import fuzzy_payment_matches
from revlens.operators.modeling import (
    fit_lead_model,
    learned_lead_scores,
    opportunity_training_set,
    win_probability,
)
from revlens.plans import tables as T

DEALS = "OpportunityID string, AccountName string, Amount double, CloseDate timestamp_ntz, OwnerName string, StageName string, ProductType string, LeadSource string"
PAYMENTS = "PaymentID string, Amount double, PaymentDate timestamp_ntz, Description string, Status string, ExtractedOppID string"


def _brute_force(payments, deals):
    """Every unmatched payment compared with every won deal, in plain Python."""
    won_rows = [d for d in deals if d[5] == "Closed Won"]
    won_ids = {d[0] for d in won_rows}

    def order(d):
        # Latest close date, then largest amount, account and owner; nulls lowest.
        return tuple((v is not None, v) for v in (d[3], d[2], d[1], d[4]))

    won = [max((d for d in won_rows if d[0] == oid), key=order) for oid in sorted(won_ids)]
    out = {}
    for p in payments:
        pid, amount, pdate, desc, status, ext = p
        if status != "succeeded" or (ext is not None and ext in won_ids):
            continue
        key = (pid, amount, pdate, desc)
        m = re.search(r"(?i)\bref:?\s*([A-Za-z0-9]{10})\b", desc or "")
        best = None
        if m:
            for d in won:
                if d[0][-10:] != m.group(1):
                    continue
                days = (pdate - d[3]).days if pdate and d[3] else None
                score = 4 + (2 if d[1] is not None and desc.startswith(d[1] + " ") else 0)
                score += 1 if days is not None and 0 <= days <= 90 else 0
                score += 1 if amount <= d[2] * 1.05 else 0
                cand = (score, d[0], d[1], d[4])
                best = cand if best is None or cand > best else best
        if best:
            out[key] = (best[1], "reference", best[0])
            continue
        if not desc or not pdate:
            continue
        options = []
        for acct in {d[1] for d in won if d[1] is not None and d[3] is not None}:
            if not desc.startswith(acct + " "):
                continue
            in_window = [d for d in won if d[1] == acct and d[3] is not None and 0 <= (pdate - d[3]).days <= 90 and amount <= d[2] * 1.05]
            if len(in_window) == 1:
                options.append((len(acct), acct, in_window[0][0]))
        if options:
            out[key] = (max(options)[2], "account_window", 3)
    return out


def test_fuzzy_matching_equals_brute_force(spark):
    # Made-up deals and payments, including ambiguous accounts and odd rows.
    rng = random.Random(4)
    accounts = ["Acme", "Acme Labs", "Birch Co", "Cedar  Group", "Solo", None]
    deals = []
    for i in range(60):
        close = dt.datetime(2025, 1, 1) + dt.timedelta(days=rng.randint(0, 300))
        oid = f"006{rng.randint(0, 10**12):012d}"
        deals.append((oid, rng.choice(accounts), float(rng.randint(1000, 9000)), close,
                      rng.choice(["Rep A", "Rep B", None]), rng.choice(["Closed Won", "Closed Won", "Closed Lost"]),
                      "Hardware", "Referral"))
    deals.append(deals[0])
    deals.append(deals[1][:4] + ("Rep Z",) + deals[1][5:])
    payments = []
    for j in range(200):
        d = rng.choice(deals)
        when = d[3] + dt.timedelta(days=rng.randint(-10, 120))
        kind = rng.randint(0, 4)
        acct = d[1] or "Nobody"
        desc = [f"{acct} remittance ref {d[0][-10:]}", f"{acct} retainer fee 2025-P1",
                f"Card charge ref {d[0][-10:].lower()}", f"{acct} misc", None][kind]
        payments.append((f"py_{j}", float(rng.randint(100, 9000)), when if j % 17 else None, desc,
                         "succeeded" if j % 13 else "failed", None))
    payments.append(payments[3])
    pdf, ddf = spark.createDataFrame(payments, PAYMENTS), spark.createDataFrame(deals, DEALS)
    got = {
        (r.PaymentID, r.Amount, r.PaymentDate, r.Description): (r.OpportunityID, r.MatchMethod, r.Score)
        for r in fuzzy_payment_matches(pdf, ddf).collect()
    }
    assert got == _brute_force(payments, deals)
    assert any(v[1] == "reference" for v in got.values()) and any(v[1] == "account_window" for v in got.values())


def test_learned_score_separates_a_planted_signal(spark):
    # Made-up touches: won opportunities ask for demos, lost ones only open emails.
    rng = random.Random(9)
    deals, touches = [], []
    for i in range(400):
        oid = f"006{i:012d}"
        won = i % 2 == 0
        deals.append((oid, "A", 1.0, None, "R", "Closed Won" if won else "Closed Lost", None, None))
        for k in range(rng.randint(1, 5)):
            action = "Demo Requested" if won and rng.random() < 0.8 else "Email Opened"
            touches.append((f"c{i}_{k % 2}@example.com", None, "Referral", action, oid))
    tdf = spark.createDataFrame(touches, "ContactEmail string, TouchpointDate timestamp_ntz, CampaignSource string, ActionType string, AssociatedOpportunityID string")
    ddf = spark.createDataFrame(deals, DEALS)
    data = opportunity_training_set(tdf, ddf)
    bucket = F.abs(F.hash("AssociatedOpportunityID")) % 4
    model = fit_lead_model(data.filter(bucket != 0))
    held_out = win_probability(model, data.filter(bucket == 0)).withColumn(
        "rawPrediction", F.col("WinProbability")
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(held_out)
    assert auc > 0.85


def test_learned_score_on_export_data(spark, sf0001):
    touches, deals = T.touches(spark, sf0001), T.deals(spark, sf0001)
    scores = learned_lead_scores(touches, deals)
    leads = touches.filter(F.col("ContactEmail").isNotNull()).select("ContactEmail").distinct()
    assert scores.count() == leads.count()
    stats = scores.agg(F.min("LearnedScore"), F.max("LearnedScore")).first()
    assert 0 <= stats[0] <= stats[1] <= 100
    assert scores.filter(F.col("WinProbability").isNull()).count() == 0


def test_only_names_of_accounts_are_asked_for_their_days(spark, capsys):
    # Made-up descriptions: every payment has a few first words, hardly any of them an account.
    when = dt.datetime(2025, 3, 1)
    deals = [("006A", "Acme Works", 900.0, when, "R", "Closed Won", None, None)]
    payments = [(f"p{i}", 100.0, when, f"{'Acme' if i == 7 else f'x{i}'} Works fee", "succeeded", None) for i in range(40)]
    found = fuzzy_payment_matches(spark.createDataFrame(payments, PAYMENTS), spark.createDataFrame(deals, DEALS))
    found.explain()
    assert "LeftSemi" in capsys.readouterr().out
    assert [(r.PaymentID, r.OpportunityID) for r in found.collect()] == [("p7", "006A")]
