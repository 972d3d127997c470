"""Near-duplicate groups by the exact Jaccard similarity of word n-grams.

The n-grams of all documents stand in one global order, rarest first. Two
texts can only be similar if they share one of their first n-grams in that
order, so these alone are joined to find candidates. The order is cut into
vertical fragments; the overlap of a candidate pair is counted in each
fragment separately and summed.

Texts with equal n-gram sets are one node from the start, and only links that
can still connect two groups are checked, so a group of copies costs a number
of checks in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.config import bounded_broadcast
from starforge.llm import arrow_text
from starforge.llm.bpe import by_size
from starforge.llm.components import connected_components, store

# Most frequent n-grams whose counts refine the global order. Any order gives
# the same links; a longer table only saves comparisons.
ORDER_SIZE = 500_000

# Vertical fragments of the global order.
FRAGMENTS = 8

# Bits of the signature that rules out pairs before their overlap is counted.
SIGNATURE_BITS = 4096

# Partners by which each text is first tied to a group.
FIRST_PARTNERS = 4


# Bytes of text whose shingles a task holds at a time, or those of one text.
HELD_BYTES = 8_000_000


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from by_size(batch, HELD_BYTES)


def _shingles(text: np.ndarray, size: int) -> np.ndarray:
    return arrow_text.distinct(arrow_text.shingle_hashes(arrow_text.words_of(text), size))


def frequent_shingles(documents: DataFrame, size: int, most: int = ORDER_SIZE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the most frequent shingles in ascending order, and how many documents hold each.

    Shingles are counted first within each slice of the rows; those seen once
    there are left out, as they are most of the shingles and none is frequent.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            found, n = arrow_text.repeated([_shingles(text, size) for text in arrow_text.utf8_rows(batch.column(1))])
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n.astype(np.int64))], ["shingle", "n"])

    counts = (documents.select("doc_id", "text").mapInArrow(count, "shingle long, n long")
              .groupBy("shingle").agg(F.sum("n").alias("n"))
              .orderBy(F.desc("n"), "shingle").limit(most).toArrow())
    hashes = counts.column("shingle").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], counts.column("n").to_numpy()[order]


def shingle_sets(documents: DataFrame, size: int, percent: int,
                 frequent: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Per document: set size, a 128-bit hash of the set and its first shingles in the global order."""
    spark = documents.sparkSession
    order = spark.sparkContext.broadcast(frequent)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = order.value
        for batch in _slices(batches):
            rows = []
            for text in arrow_text.utf8_rows(batch.column(1)):
                held = _shingles(text, size)
                n = len(held)
                if n == 0:
                    rows.append((0, 0, 0, held.view(np.int64)))
                    continue
                seen = np.zeros(n, dtype=np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, held), len(known) - 1)
                    seen = np.where(known[at] == held, counts[at], 0)
                first = held[np.argsort(seen, kind="stable")[:n - (n * percent + 99) // 100 + 1]]
                marks = arrow_text.mix(held)
                rows.append((n, int(marks.sum().view(np.int64)),
                             int(arrow_text.mix(marks + arrow_text.U64(n)).sum().view(np.int64)), first.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([r[k] for r in rows], pa.int64()) for k in range(3)),
                 pa.array([r[3] for r in rows], pa.list_(pa.int64()))], ["id", "n", "set_a", "set_b", "first"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        describe, "id long, n long, set_a long, set_b long, first array<long>")


def _may_link(percent: int) -> Column:
    """Size and position filter for a pair (a, b) that meets in one shingle.

    What stands before the first common shingle is in one of the two sets only,
    so what is left from there on has to hold the whole overlap that a link
    needs. A text with many shingles of its own has those first and is ruled
    out here, whatever the size of the group it resembles.
    """
    needed = (F.col("a_n") + F.col("b_n")) * percent
    return ((F.greatest("a_n", "b_n") * percent <= F.least("a_n", "b_n") * 100)
            & ((F.col("a_n") - F.col("a_at")) * (100 + percent) >= needed)
            & ((F.col("b_n") - F.col("b_at")) * (100 + percent) >= needed))


def signatures(documents: DataFrame, size: int) -> DataFrame:
    """Per document its set size and, for each hash value of ``SIGNATURE_BITS``, whether an odd number of shingles has it."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            sizes, odd = [], []
            for text in arrow_text.utf8_rows(batch.column(1)):
                held = _shingles(text, size)
                at = (arrow_text.mix(held) % arrow_text.U64(SIGNATURE_BITS)).astype(np.int64)
                sizes.append(len(held))
                odd.append(np.packbits(np.bincount(at, minlength=SIGNATURE_BITS) % 2 == 1).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(odd, pa.list_(pa.int64()))], ["id", "n", "odd"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, "id long, n long, odd array<long>")


def _of_documents(documents: DataFrame, ids: DataFrame) -> DataFrame:
    named = bounded_broadcast(ids.toDF("id").distinct())
    return documents.join(named, documents["doc_id"] == named["id"], "left_semi")


def possible_pairs(pairs: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose signatures don't rule out a link.

    Each bit in which two signatures differ stands for at least one shingle
    that only one of the sets has, so no link is lost.
    """
    spark = documents.sparkSession
    signed = store(signatures(_of_documents(documents, pairs.select(F.explode(F.array("a", "b")))), size), spark, "signatures")
    side = lambda end: signed.select(F.col("id").alias(end), F.col("n").alias(f"{end}_n"), F.col("odd").alias(f"{end}_odd"))
    differing = F.aggregate(F.zip_with("a_odd", "b_odd", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    return (pairs.join(side("b"), "b").join(side("a"), "a")
            .where(differing * (100 + percent) <= (F.col("a_n") + F.col("b_n")) * (100 - percent)).select("a", "b").distinct())


def linked_pairs(pairs: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose overlap, summed over the fragments, reaches the similarity.

    Only the documents of pairs that their signatures leave are cut into fragments.
    """
    spark = documents.sparkSession
    pairs = store(pairs.select("a", "b"), spark, "pairs")
    pairs = store(possible_pairs(pairs, documents, size, percent), spark, "possible-pairs")

    def side(end: str) -> DataFrame:
        return _fragments(_of_documents(documents, pairs.select(end)), size).select(
            F.col("id").alias(end), F.col("n").alias(f"{end}_n"), "fragment", F.col("held").alias(f"{end}_held"))

    left, right = side("a"), side("b")
    return (left.join(bounded_broadcast(pairs), "a").join(right, ["b", "fragment"])
            .select("a", "b", "a_n", "b_n", "fragment", F.size(F.array_intersect("a_held", "b_held")).alias("common"))
            .groupBy("a", "b", "a_n", "b_n", "fragment").agg(F.max("common").alias("common"))  # a repeated row counts once
            .groupBy("a", "b", "a_n", "b_n").agg(F.sum("common").alias("common"))
            .where(F.col("common") * 100 >= (F.col("a_n") + F.col("b_n") - F.col("common")) * percent)
            .select("a", "b"))


def near_duplicate_groups(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` / 100.

    Takes the columns ``doc_id`` (unique) and ``text`` and ignores others.
    Words are what stands between blanks, A-Z lower-cased; a document's set
    holds its distinct ``size``-word shingles. Returns ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable by
    links. Null, empty and blank texts have no shingle and stay alone; a text
    of fewer words is one shingle; a repeated row is returned as often as it
    comes. An empty table gives an empty result.
    """
    spark = documents.sparkSession
    sets = store(shingle_sets(documents, size, percent, frequent_shingles(documents, size)), spark, "shingle-sets")
    own = F.when(F.col("n") == 0, F.col("id"))  # an empty set equals no other
    keyed = sets.select("id", "n", "set_a", F.coalesce(own, "set_b").alias("set_b"))
    nodes = keyed.groupBy("n", "set_a", "set_b").agg(F.min("id").alias("node"))
    members = store(keyed.join(nodes, ["n", "set_a", "set_b"]).select("id", "n", "node"), spark, "set-members")

    # Shingles at which two nodes meet, each node with its place in the order.
    # The node with the fewest own shingles before it is the partner of the others.
    copies = members.where("id <> node").select("id")
    meeting = Window.partitionBy("shingle").orderBy(F.col("at") / F.col("n"), "id")
    met = store(sets.where("n > 0").join(bounded_broadcast(copies), "id", "left_anti").select("id", "n", F.posexplode("first").alias("at", "shingle"))
                .select("*", F.first(F.struct("id", "n", "at")).over(meeting).alias("best"),
                        F.lead("id").over(meeting).alias("next"))
                .where("next is not null or best.id <> id").drop("next"), spark, "shared-shingles")
    several = (met.where("best.id <> id")
               .select(F.col("id").alias("a"), F.col("n").alias("a_n"), F.col("at").alias("a_at"),
                       F.col("best.id").alias("b"), F.col("best.n").alias("b_n"), F.col("best.at").alias("b_at"))
               .where(_may_link(percent)).groupBy("a", "b").agg(F.count("*").alias("shared")))
    nearest = Window.partitionBy("a").orderBy(F.desc("shared"), "b")
    first = several.select("a", "b", F.row_number().over(nearest).alias("k")).where(F.col("k") <= FIRST_PARTNERS)

    first_links = store(linked_pairs(first, documents, size, percent), spark, "near-links")
    groups = connected_components(spark, first_links)

    # Every other pair that could connect two groups.
    grouped = (met.drop("best").join(groups.withColumnRenamed("node", "id"), "id", "left")
               .withColumn("component", F.coalesce("component", "id")))
    mixed = grouped.groupBy("shingle").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
    apart = store(grouped.join(mixed.select("shingle"), "shingle"), spark, "apart")
    side = lambda name: apart.select("shingle", *(F.col(c).alias(f"{name}_{c}") for c in ("id", "n", "at", "component")))
    rest = (side("a").join(side("b"), "shingle").where("a_component < b_component").where(_may_link(percent))
            .select(F.col("a_id").alias("a"), F.col("b_id").alias("b")).distinct())
    links = first_links.union(linked_pairs(rest, documents, size, percent))
    components = connected_components(spark, links)
    return (members.join(components, "node", "left")
            .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "node").alias("component_id")))


def _fragments(documents: DataFrame, size: int) -> DataFrame:
    """The shingles of each document, one row for each vertical fragment that has any."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            rows = []
            for key, text in zip(batch.column(0).to_pylist(), arrow_text.utf8_rows(batch.column(1)), strict=True):
                held = _shingles(text, size)
                bounds = np.searchsorted(held >> arrow_text.U64(32), np.arange(FRAGMENTS + 1) * (2**32 // FRAGMENTS))
                rows += [(key, len(held), k, held[bounds[k]:bounds[k + 1]].view(np.int64))
                         for k in range(FRAGMENTS) if bounds[k] < bounds[k + 1]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
                 pa.array([r[2] for r in rows], pa.int32()), pa.array([r[3] for r in rows], pa.list_(pa.int64()))],
                ["id", "n", "fragment", "held"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "id long, n long, fragment int, held array<long>")
