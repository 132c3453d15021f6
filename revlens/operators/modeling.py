"""A learned alternative to the rule-based lead score.

A logistic regression learns, from opportunities that marketing touched,
how their touch mix relates to closing won. Each lead is then scored with the
same features computed over the lead's own touches. Features and training are
distributed: features are conditional counts from one ``groupBy``, and Spark
ML fits the model with tree aggregation over the feature rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.cleaning import MISSING_OPPORTUNITY
from revlens.operators.reconciliation import WON_STAGE

# Action values counted as features, in a fixed order; anything else counts as "other".
FEATURE_ACTIONS = (
    "Website Visit",
    "Email Opened",
    "Form Submitted",
    "Webinar Attended",
    "Case Study Downloaded",
    "Pricing Page Viewed",
    "Demo Requested",
    "Trial Started",
    "Contact Us Form Submitted",
)


def _feature_name(action: str) -> str:
    return "n_" + "".join(ch for ch in action.title() if ch.isalnum())


FEATURES = [_feature_name(a) for a in FEATURE_ACTIONS] + ["n_Other", "n_Touches"]


def touch_features(touches: DataFrame, key: str) -> DataFrame:
    """Per ``key``: log-scaled counts of each action, other actions and touches."""
    known = F.col("ActionType").isin(*FEATURE_ACTIONS)
    counts = [
        F.count_if(F.col("ActionType") == F.lit(a)).alias(_feature_name(a)) for a in FEATURE_ACTIONS
    ] + [
        F.count_if(~F.coalesce(known, F.lit(False))).alias("n_Other"),
        F.count(F.lit(1)).alias("n_Touches"),
    ]
    agg = touches.groupBy(key).agg(*counts)
    return agg.select(key, *[F.log1p(F.col(c).cast("double")).alias(c) for c in FEATURES])


def opportunity_training_set(touches: DataFrame, deals: DataFrame) -> DataFrame:
    """Touched opportunities with their features and ``label`` (1.0 when any CRM row is won)."""
    outcome = deals.groupBy("OpportunityID").agg(
        F.max((F.col("StageName") == F.lit(WON_STAGE)).cast("double")).alias("label")
    )
    linked = touches.filter(F.col("AssociatedOpportunityID") != F.lit(MISSING_OPPORTUNITY))
    feats = touch_features(linked, "AssociatedOpportunityID")
    return feats.join(outcome, feats["AssociatedOpportunityID"] == outcome["OpportunityID"], "inner").drop(
        "OpportunityID"
    )


def _assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=FEATURES, outputCol="features")


def fit_lead_model(training: DataFrame, reg_param: float = 0.01) -> LogisticRegressionModel:
    """Fit a class-weighted logistic regression on an opportunity training set.

    Won and lost opportunities are weighted to equal total weight, so a
    rare outcome still shapes the model. The training set is kept (memory,
    then disk) while the base rate is measured and the model iterates, so
    the touches are aggregated once; a lost executor recomputes its part.
    """
    kept = training.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rate = kept.agg(F.avg("label")).first()[0] or 0.0
        rate = min(max(rate, 1e-6), 1 - 1e-6)
        weighted = kept.withColumn(
            "weight",
            F.when(F.col("label") == 1.0, F.lit(0.5 / rate)).otherwise(F.lit(0.5 / (1 - rate))),
        )
        lr = LogisticRegression(
            featuresCol="features", labelCol="label", weightCol="weight",
            regParam=reg_param, maxIter=100, standardization=True,
        )
        return lr.fit(_assembler().transform(weighted))
    finally:
        kept.unpersist()


def win_probability(model: LogisticRegressionModel, features: DataFrame) -> DataFrame:
    """Adds ``WinProbability``, the model's probability of the won class."""
    scored = model.transform(_assembler().transform(features))
    return scored.withColumn("WinProbability", vector_to_array("probability")[1]).drop(
        "features", "rawPrediction", "probability", "prediction"
    )


def learned_lead_scores(
    touches: DataFrame, deals: DataFrame, reg_param: float = 0.01, history: DataFrame | None = None
) -> DataFrame:
    """Every lead scored by a model trained on touched opportunities' outcomes.

    ``history`` holds the touches to learn from (default: ``touches``).

    Returns ``ContactEmail, WinProbability, LearnedScore`` where LearnedScore
    is the probability on a 0 to 100 scale, rounded.
    """
    model = fit_lead_model(opportunity_training_set(touches if history is None else history, deals), reg_param)
    leads = touch_features(touches.filter(F.col("ContactEmail").isNotNull()), "ContactEmail")
    scored = win_probability(model, leads)
    return scored.select(
        "ContactEmail",
        "WinProbability",
        F.round(F.col("WinProbability") * 100).cast("int").alias("LearnedScore"),
    )
