"""From raw documents to packed training sequences.

Each stage works on what the one before it kept: bad documents go, then exact copies,
then near copies; sources are repeated or thinned to their target weights; and the
result is packed. Between two stages the documents lie in the shared work folder, so
a stage never repeats the work of an earlier one.

Every stage but the last returns the columns of its input. Null and empty texts are
documents like any other, rows without a doc_id are left out from the first stage on,
and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.exact_dedup import exact_duplicates
from revlens.llm.mixture_packing import pack_mixture
from revlens.llm.quality import score_quality
from revlens.llm.queries import QUALITY_CUTOFF, training_labels, vocabulary_file
from revlens.llm.simhash import near_duplicates
from revlens.llm.source_mixing import mix_sources
from revlens.llm.tables import materialize


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """One row for each document whose id is listed."""
    return docs.join(ids.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject; repeated rows stay."""
    docs = docs.where("doc_id is not null")
    score = "_".join(["score", *docs.columns])  # clashes with none of them
    return score_quality(docs, training_labels(spark, sf_dir), into=score).where(F.col(score) >= QUALITY_CUTOFF).drop(score)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of exact copies, once."""
    return _only(docs, exact_duplicates(docs).where("kept"))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, once."""
    return _only(docs, near_duplicates(docs, shingle_words=4, radius=4).where("doc_id = component_id"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every row as often as the mix of sources takes its document."""
    drawn = mix_sources(docs, weights=(5, 2, 1), share=1.5, most=2.0).where("copies > 0")
    drawn = drawn.groupBy("doc_id").agg(F.max("copies").alias("copies"))  # repeated rows are drawn alike
    copies = drawn.select("doc_id", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc_id")
    return docs.join(copies, "doc_id").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of the documents lies in the training sequences."""
    return pack_mixture(docs, vocabulary_file(), end_id=1, window=2048)


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", without_copies),
    ("SimHash near-dedup", without_near_copies),
    ("mixing sources to target weights", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "pipeline")
    return docs
