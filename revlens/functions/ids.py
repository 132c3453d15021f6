"""Deal IDs inside payment descriptions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# CRM opportunity IDs: '006' followed by 12 to 15 ASCII letters or digits
# (15- and 18-character IDs). Unanchored and greedy: the leftmost match wins
# and takes as many characters as it can, up to 15 after the prefix.
OPPORTUNITY_ID_PATTERN = "006[a-zA-Z0-9]{12,15}"


def extract_opportunity_id(description: Column | str) -> Column:
    """Leftmost opportunity ID in the text, case kept; null when there is none."""
    c = F.col(description) if isinstance(description, str) else description
    return F.regexp_substr(c, F.lit(OPPORTUNITY_ID_PATTERN))
