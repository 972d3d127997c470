"""Exact duplicates by recipes of content-defined chunks.

Each normalised text is cut into chunks at places that depend on its content.
Only the chunks' hashes travel: equal chunks get one verified identifier, and
two texts are equal when their ordered lists of identifiers are. Long texts
are read once and never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm import arrow_text
from starforge.llm.components import store

# Mean and least size of a chunk in bytes.
CHUNK_BYTES = 2048
LEAST_CHUNK_BYTES = 512


def chunk_recipes(documents: DataFrame) -> DataFrame:
    """Per row: length in code points, SHA-256 of the text without blanks, and its chunks in order.

    A chunk has a short hash, by which it is looked up, and a digest, by which
    the match is verified.
    """
    chunk = pa.struct([("hash", pa.int64()), ("digest", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chars, digests, recipes = [], [], []
            for text in arrow_text.utf8_rows(batch.column(1)):
                chars.append(int(np.count_nonzero((text & 0xC0) != 0x80)))
                held = text[~arrow_text.BLANK[text]]
                digests.append(hashlib.sha256(held).hexdigest())
                recipe, start = [], 0
                for end in arrow_text.content_cuts(held, CHUNK_BYTES, LEAST_CHUNK_BYTES).tolist():
                    digest = hashlib.sha256(held[start:end]).digest()
                    recipe.append({"hash": int.from_bytes(digest[:8], "little", signed=True), "digest": digest[8:]})
                    start = end
                recipes.append(recipe)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(chars, pa.int64()), pa.array(digests, pa.string()),
                 pa.array(recipes, pa.list_(chunk))], ["doc_id", "n_chars", "text_sha256", "chunks"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, n_chars long, text_sha256 string, chunks array<struct<hash: long, digest: binary>>")


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """For every row, the row of its group of equal texts that stays.

    Takes ``doc_id`` and ``text`` and ignores other columns. Texts are equal
    if they are identical without spaces and the characters U+0009 to U+000D;
    a null text counts as empty, and empty texts are equal. The longest text
    stays, of those the one with the smallest ``doc_id``, of repeated rows one.
    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``; an empty table gives an empty result.
    """
    spark = documents.sparkSession
    rows = store(chunk_recipes(documents).withColumn("row", F.monotonically_increasing_id()), spark, "recipes")
    chunks = rows.select("row", F.posexplode("chunks").alias("at", "chunk")).select("row", "at", "chunk.*")
    # Chunks that share a hash but differ get different numbers.
    numbered = (chunks.select("hash", "digest").distinct()
                .withColumn("nth", F.row_number().over(Window.partitionBy("hash").orderBy("digest"))))
    recipes = (chunks.join(numbered, ["hash", "digest"])
               .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("at", "hash", "nth"))).alias("recipe")))
    keyed = store(rows.drop("chunks").join(recipes, "row", "left")
                  .withColumn("recipe", F.coalesce("recipe", F.array().cast("array<struct<at: int, hash: long, nth: int>>"))),
                  spark, "recipe-lists")
    groups = keyed.groupBy("recipe").agg(
        F.count("*").alias("group_size"),
        F.min(F.struct((-F.col("n_chars")).alias("less"), F.col("doc_id").alias("keep_id"), F.col("row").alias("keep_row"))).alias("keep"))
    return (keyed.join(groups, "recipe")
            .select("doc_id", "keep.keep_id", "group_size", (F.col("row") == F.col("keep.keep_row")).alias("kept"), "text_sha256"))
