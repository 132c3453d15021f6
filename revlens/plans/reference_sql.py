"""Reference SQL for the queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file states one query the simple, row-level way
(DuckDB dialect) over the raw exports registered as views ``crm_deals``,
``finance_payments``, ``marketing_touches`` and ``ad_spend``. The shared
``sql/_cleaned_exports.sql`` defines the cleaned tables and the
reconciliation as common table expressions. The Spark plans are built
differently (aggregating before joining), so agreement between the two is a
real check of the distributed plans.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PRELUDE = "_cleaned_exports.sql"
PAYMENTS_FILTER = "/* payments filter */ TRUE"

# Queries whose SQL runs over payments dated on or before a cutoff day.
CUTOFF_QUERIES = {"commission_as_of": "2025-09-30"}


def compose(body: str, prelude: str | None = None) -> str:
    """A complete statement from a query that uses the cleaned exports."""
    prelude = (SQL_DIR / PRELUDE).read_text() if prelude is None else prelude
    return f"WITH\n{prelude.strip()}\n{body.strip()}\n"


def query_sql(name: str) -> str:
    """Complete DuckDB statement for one query."""
    prelude = (SQL_DIR / PRELUDE).read_text()
    if name in CUTOFF_QUERIES:
        cutoff = CUTOFF_QUERIES[name]
        prelude = prelude.replace(
            PAYMENTS_FILTER,
            f"(PaymentDate IS NULL OR CAST(strptime(PaymentDate, '%Y-%m-%d') AS DATE) <= DATE '{cutoff}')",
        )
    return compose((SQL_DIR / f"{name}.sql").read_text(), prelude)


def reference_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL, for every query that has reference SQL."""
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.name.startswith("_"))
    return {name: query_sql(name) for name in names}
