"""Matching payments that carry no usable deal ID to won deals.

Two kinds of evidence, each found with an equi-join on a blocking key so no
payment is compared with all deals:

* **Reference**: a 10-character ``ref`` token in the description equal to
  the last 10 characters of a won deal's OpportunityID. The deal's account
  name, close date and amount then grade the candidate; the best-graded
  candidate wins.
* **Account window**: the description starts with a won deal's AccountName
  and exactly one won deal of that account, closing in the 90 days before the
  payment, is large enough for it. Only the two largest deals of each account
  and day are kept: if the second largest in a payment's window is too small,
  the largest is the match. No payment is paired with all deals of a large
  account. With several deals that are large enough there is no match.

A reference match is preferred to an account-window match. Repeated CRM
rows of a deal are first collapsed to one row per OpportunityID (the row
with the latest close date, then the largest amount, account and owner), so
a deal counts once however often the export repeats it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators.reconciliation import unmatched_payments, won_deals

REF_PATTERN = r"(?i)\bref:?\s*([A-Za-z0-9]{10})\b"
REF_LENGTH = 10
WINDOW_DAYS = 90
AMOUNT_SLACK = 1.05

MATCH_COLUMNS = [
    "PaymentID", "Amount", "PaymentDate", "Description",
    "OpportunityID", "AccountName", "OwnerName", "MatchMethod", "Score",
]


def one_row_per_deal(won: DataFrame) -> DataFrame:
    """Won deals collapsed to one row per OpportunityID; combined map-side."""
    best = F.max(F.struct("CloseDate", "Amount", "AccountName", "OwnerName"))
    return won.groupBy("OpportunityID").agg(best.alias("d")).select(
        "OpportunityID",
        F.col("d.AccountName").alias("AccountName"),
        F.col("d.Amount").alias("Amount"),
        F.col("d.CloseDate").alias("CloseDate"),
        F.col("d.OwnerName").alias("OwnerName"),
    )


def reference_token(description) -> F.Column:
    """The 10-character reference after ``ref`` in a description, or null."""
    token = F.regexp_extract(description, REF_PATTERN, 1)
    return F.when(token != "", token)


def reference_matches(payments: DataFrame, won: DataFrame) -> DataFrame:
    """Best reference-token candidate per payment row key, graded by account, date and amount."""
    refs = payments.withColumn("Ref", reference_token(F.col("Description"))).filter(
        F.col("Ref").isNotNull()
    )
    deals = won.select(
        "OpportunityID", "AccountName", "OwnerName", "CloseDate",
        F.col("Amount").alias("DealAmount"),
        F.substring(F.col("OpportunityID"), -REF_LENGTH, REF_LENGTH).alias("Ref"),
    )
    cand = refs.join(deals, "Ref", "inner")
    days = F.datediff(F.col("PaymentDate"), F.col("CloseDate"))
    score = (
        F.lit(4)
        + F.when(F.col("Description").startswith(F.concat(F.col("AccountName"), F.lit(" "))), 2).otherwise(0)
        + F.when((days >= 0) & (days <= WINDOW_DAYS), 1).otherwise(0)
        + F.when(F.col("Amount") <= F.col("DealAmount") * AMOUNT_SLACK, 1).otherwise(0)
    )
    best = F.max(F.struct(score.alias("Score"), "OpportunityID", "AccountName", "OwnerName"))
    return cand.groupBy("Row").agg(best.alias("b")).select(
        "Row",
        F.col("b.OpportunityID"), F.col("b.AccountName"), F.col("b.OwnerName"),
        F.lit("reference").alias("MatchMethod"), F.col("b.Score"),
    )


def _day_number(ts) -> F.Column:
    return F.datediff(ts, F.lit("1970-01-01").cast("date"))


def account_window_matches(payments: DataFrame, won: DataFrame, max_words: int) -> DataFrame:
    """Payments for which exactly one won deal of their account, closing in the window before them, is large enough.

    ``max_words`` bounds the description prefixes tried as account names: the
    longest account name in words. Each payment is shuffled as its row key and
    day, once per candidate account name; the description stays behind.
    """
    words = F.split(F.col("Description"), " ")
    n = F.least(F.size(words) - 1, F.lit(max_words))
    prefixes = F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda k: F.array_join(F.slice(words, 1, k), " "))
    named = payments.filter(F.col("PaymentDate").isNotNull() & (F.size(words) > 1)).select(
        "Row", "Amount", _day_number(F.col("PaymentDate")).alias("Day"), F.explode(F.array_distinct(prefixes)).alias("AccountName")
    )
    largest_first = Window.partitionBy("AccountName", "Day").orderBy(F.desc("Amount"), "OpportunityID")
    closed = (
        won.filter(F.col("AccountName").isNotNull() & F.col("CloseDate").isNotNull())
        .withColumn("Day", _day_number(F.col("CloseDate")))
        .withColumn("Place", F.row_number().over(largest_first)).filter("Place <= 2")
        .select("AccountName", "Day", F.struct("Amount", "OpportunityID", "OwnerName").alias("Deal"), F.lit(False).alias("Asked"))
    )
    # Most prefixes are no account's name; they leave before their days are spread out again.
    asked = named.groupBy("AccountName").agg(F.collect_set("Day").alias("Days")).join(closed.select("AccountName"), "AccountName", "left_semi")
    asked = asked.select("AccountName", F.explode("Days").alias("Day")).select("AccountName", "Day", F.lit(None).cast(closed.schema["Deal"].dataType).alias("Deal"), F.lit(True).alias("Asked"))
    # The two largest deals of every day in the window hold the two largest of all; nulls are not collected.
    window = Window.partitionBy("AccountName").orderBy("Day").rangeBetween(-WINDOW_DAYS, 0)
    largest = F.slice(F.sort_array(F.collect_list("Deal").over(window), asc=False), 1, 2)
    offered = closed.unionByName(asked).select("AccountName", "Day", largest.alias("Deals"), "Asked").filter("Asked AND size(Deals) > 0")
    covered = [F.col("Amount") <= F.get("Deals", F.lit(i))["Amount"] * AMOUNT_SLACK for i in (0, 1)]
    single = named.join(offered, ["AccountName", "Day"]).filter(covered[0] & ~F.coalesce(covered[1], F.lit(False)))
    single = single.withColumn("one", F.get("Deals", F.lit(0)))
    longest = F.max(F.struct(F.length("AccountName").alias("len"), "AccountName", "one"))
    return single.groupBy("Row").agg(longest.alias("b")).select(
        "Row",
        F.col("b.one.OpportunityID").alias("OpportunityID"),
        F.col("b.AccountName").alias("AccountName"),
        F.col("b.one.OwnerName").alias("OwnerName"),
        F.lit("account_window").alias("MatchMethod"),
        F.lit(3).alias("Score"),
    )


def fuzzy_payment_matches(payments: DataFrame, deals: DataFrame) -> DataFrame:
    """Succeeded payments that no won deal claims by ID, matched by reference or account.

    One row per unmatched payment row that found a deal, repeated rows included;
    ``MatchMethod`` says which evidence matched and ``Score`` grades it
    (reference matches 4 to 8, account-window matches 3).
    """
    won = one_row_per_deal(won_deals(deals))
    columns = ["PaymentID", "Amount", "PaymentDate", "Description"]
    # Equal rows share a key, match alike and are all returned.
    eligible = unmatched_payments(payments, deals).select(F.unhex(F.sha1(F.to_json(F.struct(*columns)))).alias("Row"), *columns)
    max_words = (
        won.agg(F.max(F.size(F.split(F.col("AccountName"), " ")))).first()[0] or 1
    )
    by_ref = reference_matches(eligible, won)
    by_account = account_window_matches(eligible, won, int(max_words))
    matches = by_ref.unionByName(by_account.join(by_ref.select("Row"), "Row", "left_anti"))
    return eligible.join(matches, "Row").select(MATCH_COLUMNS)
