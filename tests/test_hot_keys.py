"""Every query with reference SQL on exports with deliberately hot keys.

The exports are made up for the test: one deal named by a third of all
payments and repeated across many CRM rows, one lead inbox holding a third of
all touches, one campaign holding a third of all ad rows, plus nulls and junk.
"""

from __future__ import annotations

import random

import duckdb
import pandas as pd
import pytest

from tests.test_reference_sql import SQL, TABLES, _sorted, assert_same, query_function

HOT_DEAL = "006HOTHOTHOTHOT"


def _exports(seed: int = 21) -> dict[str, pd.DataFrame]:
    rng = random.Random(seed)
    reps = ["Rep A", "Rep B", "Rep C", None]
    products = ["SaaS License", "Hardware", "Consulting Hours", None, "hardware"]
    sources = ["Google Ads", "Facebook Ads", "LinkedIn Ads", "Referral", "Hot Campaign", "Display", None]
    deals = []
    for i in range(300):
        oid = f"006{i:012d}"
        deals.append([oid, f"Acct {i % 40}", f"{rng.randint(1000, 90000)}.{rng.randint(0, 99):02d}",
                      f"2025-{rng.randint(1, 12):02d}-{rng.randint(1, 28):02d}", rng.choice(reps),
                      rng.choice(["Closed Won", "Closed Won", "Closed Lost", "closed won"]),
                      rng.choice(products), rng.choice(sources)])
    for k in range(60):
        deals.append([HOT_DEAL, "Hot Acct", rng.choice(["50000", "oops", "12.5"]), "2025-03-01",
                      rng.choice(reps), rng.choice(["Closed Won", "Closed Won", "Closed Lost"]),
                      rng.choice(products), "Hot Campaign"])
    payments = []
    for j in range(3000):
        r = rng.random()
        if r < 0.34:
            target = HOT_DEAL
        elif r < 0.7:
            target = deals[rng.randint(0, 299)][0]
        else:
            target = None
        desc = rng.choice([f"Payment for OppID {target}", f"Acme Pymt (Opp {target})"]) if target else rng.choice(
            ["Card charge INV-1", None, "Misc receipt"])
        status = rng.choice(["succeeded"] * 8 + ["refunded", "failed", "Succeeded"])
        if status == "refunded" and desc:
            desc = "REFUND " + desc
        amount = rng.choice([f"{rng.randint(10, 60000)}.{rng.randint(0, 99):02d}"] * 9 + ["N/A", None, "12d"])
        date = rng.choice([f"202{rng.randint(4, 6)}-{rng.randint(1, 12):02d}-{rng.randint(1, 28):02d}"] * 12 + [None])
        payments.append([f"py_{j % 2900}", amount, date, desc, status])
    touches = []
    actions = ["Demo Requested", "Trial Started", "Contact Us Form Submitted", "Pricing Page Viewed",
               "Case Study Downloaded", "Webinar Attended", "Website Visit", "demo requested", None]
    for t in range(3000):
        email = "inbox@shared.example.com" if t % 3 == 0 else rng.choice([f"lead{t % 200}@example.com", None])
        when = rng.choice(["2025-01-02 03:04:05", "not a date", "2025-02-30 10:00:00", None])
        opp = rng.choice([HOT_DEAL, deals[rng.randint(0, 299)][0], "006UNKNOWN00000", None])
        touches.append([email, when, rng.choice(sources), rng.choice(actions), opp])
    ads = []
    for a in range(900):
        name = "Hot Campaign" if a % 3 == 0 else rng.choice(["Google Search - Core Keywords", "Display", "Display ", "Quiet"])
        ads.append([f"C{a % 7}", name, rng.choice(["2025-01-01", "2025-06-15", None]),
                    rng.choice([f"{rng.randint(0, 300)}.{rng.randint(0, 99):02d}", "0", "N/A"]), "Google Ads",
                    rng.choice([str(rng.randint(0, 9000)), "x"]), rng.choice([str(rng.randint(0, 300)), "0", "12.0"])])
    cols = {
        "crm_deals": ["OpportunityID", "AccountName", "Amount", "CloseDate", "OwnerName", "StageName", "ProductType", "LeadSource"],
        "finance_payments": ["PaymentID", "Amount", "PaymentDate", "Description", "Status"],
        "marketing_touches": ["ContactEmail", "TouchpointDate", "CampaignSource", "ActionType", "AssociatedOpportunityID"],
        "ad_spend": ["CampaignID", "CampaignName", "Date", "Spend", "SourcePlatform", "Impressions", "Clicks"],
        "lost_deal_touches": ["ContactEmail", "TouchpointDate", "CampaignSource", "ActionType", "AssociatedOpportunityID"],
    }
    data = {"crm_deals": deals, "finance_payments": payments, "marketing_touches": touches, "ad_spend": ads, "lost_deal_touches": touches[:50]}
    return {t: pd.DataFrame(data[t], columns=cols[t], dtype="string") for t in TABLES}


@pytest.fixture(scope="module")
def hot_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("hot")
    for table, frame in _exports().items():
        frame.to_parquet(folder / f"{table}.parquet", index=False)
    return str(folder)


@pytest.fixture(scope="module")
def hot_duck(hot_folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{hot_folder}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(SQL))
def test_hot_key_exports_match_reference_sql(spark, hot_duck, hot_folder, name):
    result = hot_duck.execute(SQL[name])
    expected = _sorted(result.fetchall())
    got = _sorted(query_function(name)(spark, hot_folder).collect())
    assert_same(name, got, expected)
