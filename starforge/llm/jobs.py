"""Jobs over a folder of tables: each applies one operator to a whole table.

Every job takes the session and the folder that holds the Parquet tables.
Columns that hold digests are derived from the operator's own output.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.config import new_work_dir
from starforge.llm import (bpe, decontamination, exact_dedup, jaccard_join, secrets, surrogates, toxicity, training_order,
                           url_rules, warc)

# Hosts and paths that are judged by hand.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

# Words in the host names of sites that a corpus is better without; their URLs are the examples that rules are mined from.
JUNK_WORDS = ("ads", "adult", "bet", "bets", "bonus", "casino", "cheap", "coupon", "dating", "escort", "free", "gambling", "jackpot", "loan", "loans",
              "lottery", "pills", "poker", "porn", "replica", "sex", "slots", "spam", "viagra", "warez", "win", "xxx")

# Score from which a document counts as toxic.
TOXIC_SCORE = 0.7

SURROGATE_KEY = "surrogates"
ORDER_KEY = 20240607
SEQUENCE_TOKENS = 512
SHARD_SLOTS = 16_384
END_OF_TEXT = 50256


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_definition() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def held_out() -> Column:
    """Marks the third of the documents whose labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def toxicity_model(spark: SparkSession, documents: DataFrame, tables_dir: str) -> toxicity.ToxicityModel:
    """A model of the labelled documents that are not held out."""
    labels = table(spark, tables_dir, "labels").where(~held_out())
    return toxicity.train_toxicity_model(toxicity.labelled_sample(documents, labels))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of them."""
    documents = table(spark, tables_dir, "documents")
    scored = toxicity.score_toxicity(documents, toxicity_model(spark, documents, tables_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by known format, a digest of those, and all spans."""
    documents = table(spark, tables_dir, "documents")
    model = secrets.train_randomness_model(secrets.labelled_samples(documents))
    found = secrets.scan_secrets(documents, model)
    written = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(written(known), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of every document under links of 85 percent similarity in four-word shingles."""
    return jaccard_join.near_duplicate_groups(table(spark, tables_dir, "documents"), size=4, percent=85)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the document of its group of equal texts that stays."""
    return exact_dedup.exact_duplicates(table(spark, tables_dir, "documents"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and a digest of what they decode to."""
    encoded = bpe.encode_documents(table(spark, tables_dir, "documents"), tokenizer_definition())
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives every page and reads the archives back: size, digest and kind of each record."""
    folder = new_work_dir(spark, "archives")
    warc.archive_pages(table(spark, tables_dir, "pages"), folder)
    page = lambda column: F.substring_index(column, ":", -1).cast("long")
    response = F.col("record_type") == "response"
    return spark.read.format("warc").load(folder).select(
        page(F.col("record_id")).alias("page_id"),
        F.when(response, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(response, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", page(F.col("refers_to")).alias("refers_to"))


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced by surrogates."""
    return surrogates.replace_personal_data(table(spark, tables_dir, "documents"), SURROGATE_KEY)


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the items."""
    return decontamination.find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def labelled_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URLs of all pages; those whose host name holds a word of junk sites are to be blocked."""
    words = "|".join(JUNK_WORDS)
    return (table(spark, tables_dir, "pages").select("url", url_rules.host_of(F.col("url")).alias("host"))
            .select("url", F.col("host").rlike(rf"(^|[.-])({words})([.-]|$)").alias("blocked")))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to keep every page, by curated rules and by rules mined from labels."""
    mined = url_rules.mine_rules(labelled_urls(spark, tables_dir))
    return url_rules.judge_urls(table(spark, tables_dir, "pages"), URL_RULES, mined)


def training_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as token sequences in training order and returns each sequence's place."""
    sequences = training_order.token_sequences(table(spark, tables_dir, "documents"), tokenizer_definition(),
                                               SEQUENCE_TOKENS, END_OF_TEXT)
    return training_order.write_training_order(sequences, new_work_dir(spark, "training-order"), ORDER_KEY,
                                               SEQUENCE_TOKENS, END_OF_TEXT, SHARD_SLOTS)
