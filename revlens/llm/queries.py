"""Jobs over a folder of corpus tables, each ``f(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.embedding_links import linked_embeddings
from revlens.llm.exact_dedup import exact_duplicates
from revlens.llm.fill_in_middle import fill_in_middle, restore_documents
from revlens.llm.mixture_packing import pack_mixture
from revlens.llm.permutation_index import nearest_vectors
from revlens.llm.quality import score_quality
from revlens.llm.repeated_passages import remove_repeated_passages
from revlens.llm.simhash import near_duplicates
from revlens.llm.source_mixing import mix_sources
from revlens.llm.spelling_variants import spelling_variants
from revlens.llm.token_counts import TokenTotals, count_tokens, signed_changes
from revlens.llm.token_matrices import packed_matrices
from revlens.llm.web_archive import archive_pages
from revlens.plans.workspace import new_work_dir

#: Documents with a lower quality score are predicted to be bad.
QUALITY_CUTOFF = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _held_out() -> Column:
    """A fifth of the documents, whose labels only measure the quality classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labels that the quality classifier may learn from."""
    return _table(spark, data_dir, "labels").where(~_held_out())


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(_table(spark, data_dir, "documents"), shingle_words=4, radius=4)


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy group of every document, with the one that stays."""
    return exact_duplicates(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words each document gives to a mix of one and a half times the corpus."""
    mix = mix_sources(_table(spark, data_dir, "documents"), weights=(5, 2, 1), share=1.5, most=2.0)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte passages that occur elsewhere."""
    cut = remove_repeated_passages(_table(spark, data_dir, "documents"), length=400)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["stop"] - run["start"])
    return cut.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed rows of 2048 token ids, ready for training."""
    return packed_matrices(_table(spark, data_dir, "documents"), vocabulary_file(), end_id=50256, width=2048, pad_id=50256)


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals by source, language and tokenizer version, loaded as the first batch of a new table."""
    counts = count_tokens(_table(spark, data_dir, "documents"), vocabulary_file(), "byte_bpe_50k")
    table = TokenTotals(spark, new_work_dir(spark, "token_totals"))
    table.commit(0, signed_changes(None, counts))
    return table.totals()


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens that keep the corpus's mixture."""
    packed = pack_mixture(_table(spark, data_dir, "documents"), vocabulary_file(), end_id=1, window=2048)
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "source")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out to measure it."""
    scored = score_quality(_table(spark, data_dir, "documents").select("doc_id", "text"), training_labels(spark, data_dir))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= QUALITY_CUTOFF).cast("int").alias("predicted"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return linked_embeddings(_table(spark, data_dir, "embeddings"), least=0.98)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's record as read back from the archives through the capture index."""
    records = archive_pages(spark, _table(spark, data_dir, "pages"), min_revisit_bytes=0)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings to every twentieth one, searched among all."""
    rows = _table(spark, data_dir, "embeddings")
    return nearest_vectors(rows, rows.where("vec_id % 20 = 0"), k=20)


def fill_in_middle_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle text, with a proof that it can be restored."""
    turned = restore_documents(fill_in_middle(_table(spark, data_dir, "documents")))
    digests = [F.sha2(c, 256).alias(f"{c}_sha256") for c in ("output", "restored")]
    return turned.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def word_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent words with their probable correct spelling; one distinct word in 199 of each document is misspelt on purpose."""
    return spelling_variants(_table(spark, data_dir, "documents"), least=5, letters=6, ratio=5, noise=199)
