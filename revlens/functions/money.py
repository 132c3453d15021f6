"""Money arithmetic that gives the same cents on every cluster layout.

Two roundings are in use and neither is Spark's ``round`` or ``bround``:

* :func:`round_cents` is Python's ``round(x, 2)``: the nearest cent to the
  exact binary value of ``x``, exact ties to even. ``2.675`` is stored as
  2.67499999..., so it gives 2.67.
* :func:`round_ratio` scales first, ``rint(100 * x) / 100``, which gives 2.68.

Sums of money go through ``decimal`` so that they do not depend on how rows
are split across partitions. They hold amounts and totals below 1e30 and eight
decimals; a larger amount fails the query instead of dropping out of a total.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,8)"

# Veltkamp splitter for doubles, 2^27 + 1.
_SPLITTER = 134217729.0
# 2^46: from here on doubles lie further apart than a cent, so each one is the
# nearest double to its own value in cents.
_WIDER_THAN_CENTS = 70368744177664.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def double_sql(value: float) -> str:
    """SQL for a double literal that equals ``value`` bit for bit."""
    return f"CAST('{value!r}' AS DOUBLE)"


def cents_sql(x: str) -> str:
    """SQL text of Python's ``round(x, 2)`` for the SQL expression ``x``, in
    whole cents (an integer-valued double): :func:`round_cents` times 100."""
    x = f"({x})"
    y = f"({x} * 100D)"
    c = f"({x} * {_SPLITTER!r}D)"
    x_hi = f"({c} - ({c} - {x}))"
    x_lo = f"({x} - {x_hi})"
    err = f"(({x_hi} * 100D - {y}) + {x_lo} * 100D)"
    on_half = f"({y} - floor({y}) = 0.5D)"
    return (
        f"CASE WHEN abs({x}) >= {_WIDER_THAN_CENTS!r}D THEN {y} "
        f"WHEN {on_half} AND {err} > 0D THEN floor({y}) + 1D "
        f"WHEN {on_half} AND {err} < 0D THEN floor({y}) "
        f"ELSE rint({y}) END"
    )


def round_cents_sql(x: str) -> str:
    """SQL text of :func:`round_cents` for the SQL expression ``x``."""
    return f"(CASE WHEN abs({x}) >= {_WIDER_THAN_CENTS!r}D THEN {x} ELSE ({cents_sql(x)}) / 100D END)"


def cents_value(x: str) -> Column:
    """Python's ``round(x, 2)`` as a whole number of cents, held in a double.

    Money that is already rounded to cents is summed this way: exactly up to
    2^53 cents, without decimal arithmetic, and without overflow beyond.
    """
    return F.expr(cents_sql(x))


def cents_to_money(cents: Column | str) -> Column:
    """A whole number of cents as the exact money decimal."""
    return to_money(_col(cents) / F.lit(100.0))


def round_cents(x: str) -> Column:
    """Python's ``round(x, 2)`` for doubles, in pure double arithmetic.

    ``x`` is a SQL expression of type double (a column name is one).
    ``y = x * 100`` is rounded; Dekker's two-product gives the exact error
    ``e`` with ``x * 100 == y + e``. Only when ``y`` lands exactly on a half
    does the sign of ``e`` decide the direction; an exact tie goes to even,
    as ``rint`` does. Doubles of 2^46 and more lie wider apart than cents and
    are their own rounding; NaN and infinities pass through, too. Built from SQL
    text: one parse instead of dozens of column operations.
    """
    return F.expr(round_cents_sql(x))


def round_ratio(x: Column | str) -> Column:
    """Round half to even after scaling: ``rint(100 * x) / 100``."""
    return F.rint(_col(x) * F.lit(100.0)) / F.lit(100.0)


def to_money(x: Column | str) -> Column:
    """Double to the exact decimal used for sums."""
    return _col(x).cast(MONEY_TYPE)


def money_times(amount: Column, copies: Column) -> Column:
    """A money decimal times a count, with all eight decimals.

    Spark's own product of so wide a decimal keeps only six. Whole units and the
    fraction are therefore multiplied apart. A product of 1e29 or more fails the query.
    """
    n = copies.cast("decimal(9,0)")
    fraction = F.pmod(amount, F.lit(1).cast("decimal(1,0)"))
    return (F.floor(amount) * n).cast("decimal(29,0)") + fraction * n


def money_sum(x: Column | str) -> Column:
    """Order-independent sum of money, returned as double."""
    return F.sum(to_money(x)).cast("double")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``round_ratio(numerator / denominator)`` when the denominator is positive, else 0."""
    return F.when(denominator > 0, round_ratio(numerator / denominator)).otherwise(
        F.lit(0.0)
    )


def cost_per_click(spend: Column | str, clicks: Column | str) -> Column:
    """Spend per click, rounded half to even to cents.

    Without clicks it is 0 when spend is 0 and an infinity of spend's sign
    otherwise, the value a plain floating-point division gives.
    """
    spend, clicks = _col(spend), _col(clicks)
    return (
        F.when(clicks != 0, round_ratio(spend / clicks))
        .when(spend == 0, F.lit(0.0))
        .otherwise(F.signum(spend) * F.lit(float("inf")))
    )
