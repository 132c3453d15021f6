"""What customers still owe, and how long won deals wait for their money."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.dates import quarter_end
from revlens.functions.money import to_money
from revlens.operators.reconciliation import succeeded_payments, with_spread_key, won_deals

STATEMENT_DATE = dt.date(2025, 12, 31)


def _by(day: Column, last: dt.date) -> Column:
    return F.to_date(day) <= F.lit(last)


def time_to_first_payment(payments: DataFrame, deals: DataFrame, statement_date: dt.date = STATEMENT_DATE) -> DataFrame:
    """Share of won deals still unpaid after each number of days, per quarter of close.

    Deals without a payment count as unpaid for as long as they have been watched, up to
    the statement date (a Kaplan-Meier estimate), so recent quarters do not look faster
    than they are. An opportunity closes on its earliest won close date and is paid on
    its first succeeded payment; one paid before it closed waited 0 days. Deals are
    counted per quarter and day first, so the running counts see one row for each day.
    """
    closed = (
        won_deals(deals).filter(F.col("CloseDate").isNotNull())
        .groupBy("OpportunityID").agg(F.min("CloseDate").alias("Closed"))
        .filter(_by("Closed", statement_date))
    )
    paid = (
        succeeded_payments(payments).filter(F.col("ExtractedOppID").isNotNull() & _by("PaymentDate", statement_date))
        .groupBy(F.col("ExtractedOppID").alias("OpportunityID")).agg(F.min("PaymentDate").alias("PaidOn"))
    )
    waits = closed.join(paid, "OpportunityID", "left").select(
        quarter_end("Closed").alias("CloseQuarter"),
        F.greatest(F.datediff(F.coalesce("PaidOn", F.lit(statement_date)), "Closed"), F.lit(0)).alias("Days"),
        "PaidOn",
    )
    daily = waits.groupBy("CloseQuarter", "Days").agg(F.count("*").alias("Deals"), F.count("PaidOn").alias("Paid"))
    quarter = Window.partitionBy("CloseQuarter")
    at_risk = F.sum("Deals").over(quarter.orderBy(F.desc("Days")))
    still_unpaid = F.product(1 - F.col("Paid") / F.col("AtRisk")).over(quarter.orderBy("Days"))
    return (
        daily.withColumn("AtRisk", at_risk).filter("Paid > 0").withColumn("UnpaidShare", still_unpaid)
        .select("CloseQuarter", "Days", "AtRisk", "Paid", "UnpaidShare")
    )


#: Age bands of a debt, oldest first, each with the most days since the close that fall into it.
AGE_BANDS = {"OwedOlder": None, "Owed90": 90, "Owed60": 60, "Owed30": 30}
#: Sums that can be added and subtracted without losing decimals.
_SUM = "decimal(34,8)"


def _first_word(text: str) -> Column:
    return F.substring_index(text, " ", 1)


def paid_by_name(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Money per customer from payments whose text begins with the customer's name and a space.

    The longest such name counts. A description is only cut at lengths that names with
    its first word have, and each cut is looked up by an equality join, so no payment is
    compared with all customers.
    """
    texts = (
        payments.filter(F.contains("Description", F.lit(" ")))
        .groupBy("Description").agg(F.sum(to_money("Amount")).alias("Amount"))
        .withColumns({"Text": F.sha2("Description", 256), "Word": _first_word("Description")})
    )
    lengths = accounts.groupBy(_first_word("AccountName").alias("Word")).agg(F.collect_set(F.length("AccountName")).alias("Lengths"))
    cuts = texts.join(lengths, "Word").withColumn("n", F.explode("Lengths")).filter("substring(Description, n + 1, 1) = ' '")
    cuts = cuts.select("Text", "Amount", "n", F.expr("substring(Description, 1, n)").alias("AccountName"))
    longest = cuts.join(accounts, "AccountName").groupBy("Text").agg(F.max(F.struct("n", "AccountName", "Amount")).alias("found"))
    return longest.select("found.AccountName", "found.Amount")


def receivables_aging(payments: DataFrame, deals: DataFrame, statement_date: dt.date = STATEMENT_DATE) -> DataFrame:
    """Booked, received and still owed per customer, the debt split by age.

    Won deals and succeeded payments dated by the statement date count, with positive
    amounts, repeated rows once; refunds are ignored. A payment belongs to the customer of
    the deal it names, else to the longest account name that begins its description.
    Money received pays the oldest deals first. It therefore fills whole age bands in turn,
    so deals are summed per band, and no customer's deals are ever sorted in one task.
    """
    won = won_deals(deals).filter((F.col("Amount") > 0) & _by("CloseDate", statement_date) & F.col("AccountName").rlike(r"\S")).distinct()
    paid = succeeded_payments(payments).filter((F.col("Amount") > 0) & _by("PaymentDate", statement_date)).distinct()

    owners = won.groupBy("OpportunityID").agg(F.min("AccountName").alias("AccountName"))
    owned = with_spread_key(paid, "ExtractedOppID").join(
        owners, (F.col("ExtractedOppID") == F.col("OpportunityID")) & (F.col("_spread") == F.xxhash64("OpportunityID")), "left"
    )
    by_deal = owned.filter("AccountName IS NOT NULL").groupBy("AccountName").agg(F.sum(to_money("Amount")).alias("Amount"))
    by_name = paid_by_name(owned.filter("AccountName IS NULL").drop("AccountName"), won.select("AccountName").distinct())
    received = by_deal.unionByName(by_name).groupBy("AccountName").agg(F.sum("Amount").cast(_SUM).alias("Received"))

    age, band = F.datediff(F.lit(statement_date), "CloseDate"), F.lit("OwedOlder")
    for name, most in AGE_BANDS.items():
        band = band if most is None else F.when(age <= most, name).otherwise(band)
    zero = F.lit(0).cast(_SUM)
    booked = won.groupBy("AccountName").agg(
        F.sum(to_money("Amount")).cast(_SUM).alias("Booked"),
        *[F.coalesce(F.sum(F.when(band == name, to_money("Amount"))).cast(_SUM), zero).alias(name) for name in AGE_BANDS],
    )
    both = booked.join(received, "AccountName", "left").withColumn("Received", F.coalesce("Received", zero))
    owed, so_far = {}, zero
    for name in AGE_BANDS:
        so_far = (so_far + F.col(name)).cast(_SUM)
        owed[name] = F.greatest(zero, F.least(F.col(name), (so_far - F.col("Received")).cast(_SUM)))
    amounts = {"Booked": F.col("Booked"), "Received": F.col("Received"), **dict(reversed(owed.items()))}
    return both.select("AccountName", *[F.round(c, 2).cast("double").alias(name) for name, c in amounts.items()])
