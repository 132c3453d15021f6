"""Every query with reference SQL returns exactly the rows DuckDB computes.

The reference SQL states each result row by row over the raw exports; the
Spark plans aggregate before joining and split keyless rows off, so this
checks the distributed plans against an independent formulation.
"""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from revlens.plans import commission, ingest, leads, marketing, receivables, reports, streaming
from revlens.plans.reference_sql import reference_queries

TABLES = ["crm_deals", "finance_payments", "marketing_touches", "ad_spend", "lost_deal_touches"]
PLAN_MODULES = [ingest, commission, marketing, leads, receivables, reports, streaming]
SQL = reference_queries()
#: Queries that add up or multiply quotients, which have no exact result.
SHARED_OUT = {"multi_touch_campaign_roi", "time_to_first_payment"}


def query_function(name):
    for module in PLAN_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return v


def _sorted(rows):
    return sorted(
        (tuple(_norm(v) for v in r) for r in rows),
        key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t),
    )


def assert_same(name, got, expected):
    assert len(got) == len(expected)
    if name in SHARED_OUT:
        expected = [tuple(pytest.approx(v, rel=1e-9, abs=1e-6) if isinstance(v, float) else v for v in row) for row in expected]
    assert got == expected


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = data_root / request.param
    if not (path / "crm_deals.parquet").exists():
        pytest.skip(f"no exports in {path}")
    return str(path)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, duck, folder, name):
    result = duck.execute(SQL[name])
    expected_cols = [d[0] for d in result.description]
    expected = _sorted(result.fetchall())
    df = query_function(name)(spark, folder)
    assert df.columns == expected_cols
    got = _sorted(df.collect())
    assert_same(name, got, expected)
