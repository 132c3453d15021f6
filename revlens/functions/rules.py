"""Business rules of the commission plan, ad attribution and lead scoring.

The defaults are the rules the reports are defined by; pass another instance
to price a different plan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from revlens.functions.money import double_sql, round_cents, round_cents_sql


def _string_sql(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


@dataclass(frozen=True)
class CommissionPlan:
    """Per-payment commission rates and the quarterly tier bonus.

    The rate of a payment is ``base_rate`` plus the modifier of its deal's
    product type, added in doubles (so Hardware is 0.030000000000000002,
    which makes 100.50 earn 3.02). The bonus is marginal: ``tier1_rate`` on the
    part of a rep-quarter's cash between the thresholds and ``tier2_rate`` on
    the part above the upper one.
    """

    base_rate: float = 0.05
    # Product type -> rate modifier; any other product (or none) adds 0.
    product_modifiers: tuple[tuple[str, float], ...] = (
        ("SaaS License", 0.02),
        ("Hardware", -0.02),
    )
    # Product type -> full rate, for plans that state rates instead of modifiers.
    product_rates: tuple[tuple[str, float], ...] = ()
    tier1_threshold: float = 50000.0
    tier1_rate: float = 0.01
    tier2_threshold: float = 100000.0
    tier2_rate: float = 0.02

    def rates(self) -> dict[str, float]:
        """Product type -> full rate: as stated, else base plus modifier."""
        return dict(self.product_rates) or {product: self.base_rate + mod for product, mod in self.product_modifiers}

    def price_list(self) -> list[tuple[str, tuple[str, ...]]]:
        """Every rate a payment can earn, as SQL over the payment's own columns, with
        the product types that earn it; the last entry also prices all other products.
        """
        rates = self.rates()
        distinct = sorted(set(rates.values()) - {self.base_rate}) + [self.base_rate]
        return [(double_sql(r), tuple(p for p, rate in rates.items() if rate == r)) for r in distinct]

    def rate_sql(self, product_type: str) -> str:
        """SQL text of the rate a payment earns, given the SQL expression ``product_type``."""
        *listed, (other, _) = self.price_list()
        branches = " ".join(f"WHEN ({product_type}) IN ({', '.join(map(_string_sql, names))}) THEN {rate}" for rate, names in listed)
        return f"CASE {branches} ELSE {other} END" if listed else other

    def base_commission(self, amount: str, product_type: str) -> Column:
        """Commission of one payment: ``round_cents(amount * rate)``.

        Both arguments are SQL expressions (column names are).
        """
        return round_cents(f"({amount}) * ({self.rate_sql(product_type)})")

    def tier_bonus(self, total_paid: str) -> Column:
        """Marginal bonus on a rep-quarter's cash, rounded to cents.

        ``total_paid`` is a SQL expression of type double. Exactly the lower
        threshold earns 0; exactly the upper earns the whole first band.
        """
        band1 = (self.tier2_threshold - self.tier1_threshold) * self.tier1_rate
        t = f"({total_paid})"
        t1, t2 = double_sql(self.tier1_threshold), double_sql(self.tier2_threshold)
        bonus = (
            f"CASE WHEN {t} > {t2} THEN ({t} - {t2}) * {double_sql(self.tier2_rate)} + {double_sql(band1)} "
            f"WHEN {t} > {t1} THEN ({t} - {t1}) * {double_sql(self.tier1_rate)} "
            f"ELSE 0D END"
        )
        return F.expr(round_cents_sql(bonus))


@dataclass(frozen=True)
class DatedRate:
    """A commission rate that holds from its first day, until the product's next rate.

    ``product`` None stands for every product type that no entry names; ``since`` None
    is the beginning of time.
    """

    product: str | None
    since: dt.date | None
    rate: float


@dataclass(frozen=True)
class DatedCommissionPlan(CommissionPlan):
    """A plan whose rates change over time: a payment earns the rate in force on its day.

    Every product named, and None, needs a rate from the beginning of time. The order of
    the list does not matter. The tier bonus is that of the undated plan.
    """

    dated_rates: tuple[DatedRate, ...] = ()

    def __post_init__(self):
        listed = [(r.product, r.since) for r in self.dated_rates]
        if len(set(listed)) < len(listed):
            raise ValueError("a product has two rates from the same day")
        for product in {None, *(p for p, _ in listed)}:
            if (product, None) not in listed:
                raise ValueError(f"no rate from the beginning of time for {product or 'other products'}")

    def _in_force(self, product: str | None) -> str:
        """SQL of the product's rate on the day in column PaymentDate."""
        mine = [r for r in self.dated_rates if r.product == product]
        first = next(r.rate for r in mine if r.since is None)
        later = sorted((r for r in mine if r.since is not None), key=lambda r: r.since, reverse=True)
        branches = " ".join(f"WHEN PaymentDate >= DATE'{r.since:%Y-%m-%d}' THEN {double_sql(r.rate)}" for r in later)
        return f"CASE {branches} ELSE {double_sql(first)} END" if later else double_sql(first)

    def price_list(self) -> list[tuple[str, tuple[str, ...]]]:
        named = sorted({r.product for r in self.dated_rates} - {None})
        return [*((self._in_force(p), (p,)) for p in named), (self._in_force(None), ())]


DEFAULT_PLAN = CommissionPlan()
#: The default rates, then a higher one for software from 2025 and a lower one for hardware from July 2025.
DATED_PLAN = DatedCommissionPlan(
    dated_rates=(
        DatedRate(None, None, DEFAULT_PLAN.base_rate),
        *(DatedRate(product, None, rate) for product, rate in DEFAULT_PLAN.rates().items()),
        DatedRate("SaaS License", dt.date(2025, 1, 1), 0.08),
        DatedRate("Hardware", dt.date(2025, 7, 1), 0.02),
    )
)
PROPOSED_PLAN = CommissionPlan(
    product_rates=(("SaaS License", 0.08), ("Hardware", 0.02)), tier1_threshold=40000.0, tier2_threshold=120000.0
)

# Generic ad-channel lead sources and the campaign each is credited to.
CAMPAIGN_ALIASES: dict[str, str] = {
    "Google Ads": "Google Search - Core Keywords",
    "Facebook Ads": "Facebook - Retargeting Q4",
    "LinkedIn Ads": "LinkedIn Ads - Prospecting",
}


def alias_campaign(lead_source: Column, aliases: dict[str, str] | None = None) -> Column:
    """Campaign a generic lead source is credited to; null for other sources."""
    aliases = CAMPAIGN_ALIASES if aliases is None else aliases
    pairs = [F.lit(x) for kv in aliases.items() for x in kv]
    return F.try_element_at(F.create_map(*pairs), lead_source)


@dataclass(frozen=True)
class LeadScoring:
    """Rule-based lead score: each scored action pays its weight once per lead,
    every touch adds ``per_touch``, and the total is capped."""

    # (ActionType, flag column, weight), in the order the score lists them.
    actions: tuple[tuple[str, str, int], ...] = (
        ("Demo Requested", "DemoRequested", 50),
        ("Trial Started", "TrialStarted", 40),
        ("Contact Us Form Submitted", "ContactUsFormSubmitted", 30),
        ("Pricing Page Viewed", "PricingPageViewed", 20),
        ("Case Study Downloaded", "CaseStudyDownloaded", 10),
        ("Webinar Attended", "WebinarAttended", 10),
    )
    per_touch: int = 1
    cap: int = 100

    @property
    def flag_columns(self) -> list[str]:
        return [flag for _, flag, _ in self.actions]

    def weight(self, action_type: Column) -> Column:
        """Weight of one ActionType value; 0 for any other value or null."""
        expr = F.lit(0)
        for action, _, weight in reversed(self.actions):
            expr = F.when(action_type == F.lit(action), F.lit(weight)).otherwise(expr)
        return expr

    def score(self, touches: Column, flags: list[Column]) -> Column:
        """``min(cap, per_touch * touches + sum(weight * flag))`` as bigint."""
        total = touches.cast("long") * F.lit(self.per_touch)
        for (_, _, weight), flag in zip(self.actions, flags, strict=True):
            total = total + flag.cast("long") * F.lit(weight)
        return F.least(F.lit(self.cap).cast("long"), total)


DEFAULT_SCORING = LeadScoring()
