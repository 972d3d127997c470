"""Cleans a corpus in stages and encodes what is left.

Each stage reads what its predecessor kept, written as Parquet in between, and
returns the columns of ``documents``; the last returns token ids and a digest
of the text that they decode to.

    from corpus_pipeline import run
    run(spark, "/data/tables").write.parquet("/data/tokens")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.config import bounded_broadcast
from starforge.llm import bpe, decontamination, exact_dedup, jaccard_join, jobs, toxicity
from starforge.llm.components import store


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is not in ``dropped``; one without a ``doc_id`` stays."""
    gone = store(dropped.select("doc_id").distinct(), docs.sparkSession, "dropped")
    return docs.join(bounded_broadcast(gone), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the toxicity model rejects."""
    scores = toxicity.score_toxicity(docs, jobs.toxicity_model(spark, docs, tables_dir))
    return without(docs, scores.where(F.col("score") >= jobs.TOXIC_SCORE))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one row of each group of equal texts, also of rows that share a ``doc_id`` or have none."""
    spark = docs.sparkSession
    groups = exact_dedup.exact_duplicates(docs).groupBy("doc_id", "text_sha256").agg(F.max("kept").alias("kept"), F.count("*").alias("n"))
    judged = store(groups.where("n > 1 or not kept"), spark, "copies")
    named = bounded_broadcast(judged.select(F.col("doc_id").alias("id"), "text_sha256", "kept"))
    digest = F.sha2(F.translate(F.coalesce("text", F.lit("")), " \t\n\v\f\r", ""), 256)
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("id")) & (digest == F.col("text_sha256"))
    # Rows that share both the id and the text of the one that stays: the longest of them is it.
    repeated = (docs.join(named.where("kept"), same).groupBy("id", "text_sha256")
                .agg(F.max_by(F.struct(*docs.columns), F.coalesce(F.length("text"), F.lit(-1))).alias("row")).select("row.*"))
    return docs.join(named, same, "left_anti").select(docs.columns).union(repeated)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the first document of each group linked by similar word shingles."""
    return without(docs, jaccard_join.near_duplicate_groups(docs).where("doc_id <> component_id"))


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return without(docs, decontamination.find_leaks(docs, jobs.table(spark, tables_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document left, and the SHA-256 of what they decode to."""
    encoded = bpe.encode_documents(docs, jobs.tokenizer_definition())
    return encoded.select("doc_id", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark leaks", drop_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared work folder and read again."""
    docs = jobs.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), spark, name.replace(" ", "-"))
    return docs
