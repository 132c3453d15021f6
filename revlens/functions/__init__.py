"""Column expressions: parsing, money rounding, dates, IDs and business rules."""

from revlens.functions.dates import quarter_end, quarter_label
from revlens.functions.ids import OPPORTUNITY_ID_PATTERN, extract_opportunity_id
from revlens.functions.money import (
    cost_per_click,
    money_sum,
    round_cents,
    round_ratio,
    safe_ratio,
    to_money,
)
from revlens.functions.parsing import (
    parse_count,
    parse_day_strict,
    parse_number,
    parse_touch_time,
)

__all__ = [
    "OPPORTUNITY_ID_PATTERN",
    "cost_per_click",
    "extract_opportunity_id",
    "money_sum",
    "parse_count",
    "parse_day_strict",
    "parse_number",
    "parse_touch_time",
    "quarter_end",
    "quarter_label",
    "round_cents",
    "round_ratio",
    "safe_ratio",
    "to_money",
]
