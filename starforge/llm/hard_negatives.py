"""Mines hard negatives: vectors of another label that score nearly as high as a positive.

Anchors are taken in blocks and compared with all vectors. In each batch of
vectors an index holds only the leading components, up to where the norm of the
rest can no longer reach the threshold on its own. Partial scores of these are
added up; a pair goes on only if they and the remaining norms together can reach
the anchor's threshold, and is then completed. Thresholds start high and are
lowered for the anchors whose windows are not yet full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.config import new_work_dir
from starforge.llm.components import store

# Anchors that pass through Spark's driver together, and those compared at once in a task.
BLOCK_ANCHORS = 4096
SLICE_ANCHORS = 256

# Components after which a batch of vectors may end its index.
INDEX_STEP = 8

# Thresholds for positives as parts of the anchor's score with itself. No
# negative fits a positive that scores below 0, so the last finds all that count.
POSITIVE_STEPS = [0.4, 0.2, 0.0]


def reaching(rows: np.ndarray, anchors: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, anchor and inner product of every pair that reaches the anchor's threshold ``least``."""
    size = rows.shape[1]
    cuts = np.array([*range(0, size, INDEX_STEP), size])
    left = [np.sqrt(np.cumsum((x * x)[:, ::-1], axis=1)[:, ::-1]) for x in (rows, anchors)]
    rest_rows, rest_anchors = (np.column_stack([norms, np.zeros(len(norms))])[:, cuts] for norms in left)
    slack = 1e-9 * (1 + np.abs(least) + rest_anchors[:, 0] * rest_rows[:, 0].max(initial=0))
    # Indexed part of each row: what follows can't reach any threshold by itself.
    idle = rest_rows * rest_anchors.max(axis=0, initial=0) < (least - slack).min(initial=np.inf)
    indexed = np.where(idle.any(axis=1), idle.argmax(axis=1), len(cuts) - 1)
    found = []
    for k in np.unique(indexed):
        own = np.flatnonzero(indexed == k)
        if k == 0:
            continue  # too short to reach any threshold
        cut = cuts[k]
        partial = rows[own, :cut] @ anchors[:, :cut].T
        row, anchor = np.nonzero(partial + np.outer(rest_rows[own, k], rest_anchors[:, k]) >= least - slack)
        score = partial[row, anchor] + np.einsum("ij,ij->i", rows[own[row], cut:], anchors[anchor, cut:])
        reached = score >= least[anchor]
        found.append((own[row[reached]], anchor[reached], score[reached]))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def _first(group: np.ndarray, score: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores of each group, smaller ids first on a tie."""
    order = np.lexsort((ids, -score, group))
    held = group[order]
    start = np.flatnonzero(np.r_[True, held[1:] != held[:-1]]) if len(held) else np.empty(0, np.int64)
    place = np.arange(len(held)) - np.repeat(start, np.diff(np.r_[start, len(held)]))
    return order[place < most]


class _Block:
    """A block of anchors and the search of all vectors for them."""

    def __init__(self, vectors: DataFrame, anchors: pa.Table, size: int):
        self.vectors, self.size = vectors, size
        self.ids, self.labels = (anchors.column(c).to_numpy() for c in ("vec_id", "label"))
        self.values = _matrix(anchors.column("vector").combine_chunks(), size)
        # Components that weigh most come first, so that short indexes suffice.
        self.order = np.argsort(-(self.values ** 2).sum(axis=0), kind="stable")
        self.values = self.values[:, self.order]

    def search(self, wanted: np.ndarray, least: np.ndarray, choose: Callable, schema: str) -> DataFrame:
        """Applies ``choose`` to what reaches the thresholds of the ``wanted`` anchors in each batch of vectors.

        ``choose`` takes the anchors' places in the block, the ids and labels of the
        vectors and the scores, and returns the columns of ``schema``.
        """
        ranked = np.argsort(-least, kind="stable")  # anchors of like thresholds share an index
        wanted, least = wanted[ranked], least[ranked]
        held = self.vectors.sparkSession.sparkContext.broadcast((self.values[wanted], wanted, least))
        size, order, names = self.size, self.order, [field.split()[0] for field in schema.split(", ")]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            anchors, places, thresholds = held.value
            for batch in batches:
                rows = _matrix(batch.column("vector"), size)[:, order]
                ids, labels = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
                for k in range(0, len(anchors), SLICE_ANCHORS):
                    row, anchor, score = reaching(rows, anchors[k:k + SLICE_ANCHORS], thresholds[k:k + SLICE_ANCHORS])
                    columns = choose(places[k + anchor], ids[row], labels[row], score)
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

        return self.vectors.select("vec_id", "label", "vector").mapInArrow(run, schema)


def _matrix(column: pa.ListArray, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size)


def _positives(block: _Block, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place of the anchor, id and score of each anchor's first ``most`` rows of its label that don't score below 0."""
    own = (block.values ** 2).sum(axis=1)
    wanted, kept = np.arange(len(own)), []
    ids, labels = block.ids, block.labels

    def choose(anchor, row, label, score):
        fits = np.flatnonzero((label == labels[anchor]) & (row != ids[anchor]))
        fits = fits[_first(anchor[fits], score[fits], row[fits], most)]
        return anchor[fits], row[fits], score[fits]

    for step in POSITIVE_STEPS:
        found = block.search(wanted, step * own[wanted], choose, "anchor long, id long, score double")
        best = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
        found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= most).toArrow()
        anchor, row, score = (found.column(c).to_numpy() for c in ("anchor", "id", "score"))
        full = (np.bincount(anchor, minlength=len(own)) == most) | (step == 0)
        kept.append([part[full[anchor]] for part in (anchor, row, score)])
        wanted = wanted[~full[wanted]]
        if len(wanted) == 0:
            break
    return tuple(np.concatenate(part) for part in zip(*kept, strict=True))


def _negatives(block: _Block, most: int, low: int, high: int, positives: tuple, folder: str) -> None:
    """Writes the first ``most`` fitting rows of another label for each anchor and positive, and maybe more."""
    anchor, positive, score = positives
    ids, labels = block.ids, block.labels
    open_windows = np.arange(len(anchor))
    for part in ((low + high) / 200, low / 100):
        # The windows of each anchor still open, side by side.
        order = open_windows[np.argsort(anchor[open_windows], kind="stable")]
        starts = np.searchsorted(anchor[order], np.arange(len(ids) + 1))
        wanted = np.flatnonzero(np.diff(starts))
        least = np.minimum.reduceat(part * score[order], starts[wanted]) if len(wanted) else np.empty(0)

        def choose(place, row, label, found, order=order, starts=starts, part=part):
            other = np.flatnonzero(label != labels[place])
            place, row, found = place[other], row[other], found[other]
            picked = []
            for k in range(int(np.diff(starts).max(initial=0))):
                has = np.flatnonzero(starts[place] + k < starts[place + 1])
                window = order[starts[place[has]] + k]
                fits = (100 * found[has] <= high * score[window]) & (100 * found[has] >= low * score[window]) & (found[has] >= part * score[window])
                has, window = has[fits], window[fits]
                first = _first(window, found[has], row[has], most)
                picked.append((window[first], has[first]))
            window, has = (np.concatenate([np.empty(0, np.int64), *(p[k] for p in picked)]) for k in (0, 1))
            return ids[anchor[window]], positive[window], row[has], score[window], found[has], window

        fields = "anchor_id long, positive_id long, negative_id long, positive_score double, negative_score double, window long"
        best = Window.partitionBy("window").orderBy(F.desc("negative_score"), "negative_id")
        found = store(block.search(wanted, least, choose, fields).withColumn("place", F.row_number().over(best))
                      .where(F.col("place") <= most), block.vectors.sparkSession, "negatives")
        found.drop("window", "place").write.mode("append").parquet(folder)
        full = found.where(F.col("place") == most).select("window").toArrow().column("window").to_numpy()
        open_windows = np.setdiff1d(open_windows, full)
        if len(open_windows) == 0:
            break


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 3,
                        low: int = 50, high: int = 95) -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives that are not too hard.

    Takes ``vec_id``, ``label`` and ``vector`` (numbers) and ignores other
    columns. The score of a row is its inner product with the anchor; higher
    ones come first, on a tie the smaller ``vec_id``. Positives are the first
    ``n_positives`` other rows of the anchor's label. Negatives are the first
    ``n_negatives`` rows of other labels that score from ``low`` to ``high``
    percent of the positive. Scores of whole numbers are exact.

    Rows without an id, label or vector, or with a component that is null or
    not finite, take no part. Missing components at the end count as 0. Of rows
    with the same id one takes part, that with the smallest label and vector.
    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``; nothing for an empty table.
    """
    spark = vectors.sparkSession
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = (vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>"), is_anchor.alias("is_anchor"))
             .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", finite)))
    held = store(whole.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("vec_id", "row.*"), spark, "vectors")
    size = held.agg(F.max(F.size("vector"))).first()[0] or 1
    held = held.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), size - F.size("vector"))))

    folder = new_work_dir(spark, "hard-negatives")
    fields = "anchor_id long, positive_id long, negative_id long, positive_score double, negative_score double"
    spark.createDataFrame([], fields).write.parquet(folder)
    blocks = -(-held.where("is_anchor").count() // BLOCK_ANCHORS)
    for k in range(blocks):
        anchors = held.where(F.col("is_anchor") & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == k)).toArrow()
        if len(anchors):
            block = _Block(held, anchors, size)
            _negatives(block, n_negatives, low, high, _positives(block, n_positives), folder)
    ranked = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (spark.read.schema(fields).parquet(folder).distinct().withColumn("rank", F.row_number().over(ranked))
            .where(F.col("rank") <= n_negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
