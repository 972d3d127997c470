"""Groups spelling variants: words that differ by one letter and lead to a more frequent form.

Words are arranged in a trie by how often they hold the letters of each group
in ``LETTER_GROUPS``, one level a group. Two words that differ by one inserted,
deleted or replaced letter have at most one letter too many and one too few, so
a depth-first search with a budget of one surplus and one deficit reaches every
near word and few others; those are compared letter by letter.

The upper part of the trie, whose branches hold too many words for one task, is
searched first. It tells which of the remaining branches a word has to visit;
Spark brings them together there, and each branch is searched on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.components import store

# Letters of a word.
WORD = r"[A-Za-zÀ-ÿ]+"

# Levels of the trie. Letters in no group share a last level.
LETTER_GROUPS = ["e", "n", "t", "i", "a", "r", "s", "o", "h", "l", "du", "cm", "gp", "bfvw", "jkqxyz"]
LEVELS = len(LETTER_GROUPS) + 1

# A branch of more words than this is split, and so is one of more than the
# given part of all words, which bounds the number of split branches.
BRANCH_WORDS = 2_000
BRANCH_PART = 20_000

# Words of one branch that are compared at once, and pairs of words.
LEAF_WORDS = 8
COMPARED_PAIRS = 100_000

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def small_letters(word: Column) -> Column:
    """The word with A-Z lower-cased and other letters, such as capital accents, left alone."""
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(F.translate(word, _CAPITALS, _SMALL))


def word_counts(documents: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """``word`` and its number of occurrences ``n`` over all texts, A-Z lower-cased; a null text has no words."""
    runs = documents.select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("run"))
    # Counted as written first, so that only distinct words are lower-cased.
    written = runs.where(F.length("run") >= least_length).groupBy("run").agg(F.count("*").alias("n"))
    return (written.groupBy(small_letters(F.col("run")).alias("word")).agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least_count))


def _path(word: Column) -> Column:
    """One character for each level: how many letters of the group the word has, 70 at most."""
    letters = lambda group: F.length(word) - F.length(F.translate(word, group, ""))
    counts = [*map(letters, LETTER_GROUPS), F.length(F.translate(word, "".join(LETTER_GROUPS), ""))]
    return F.concat(*(F.char(F.least(n, F.lit(70)) + 48) for n in counts))


def _upper_branches(words: DataFrame) -> dict[str, bool]:
    """Every branch below the root or a split one, and whether it is split itself."""
    most = max(BRANCH_WORDS, words.count() // BRANCH_PART)
    upper, level = {"": True}, words.groupBy(F.lit("").alias("branch")).agg(F.count("*").alias("n"))
    if not level.where(F.col("n") > most).count():
        return {"": False}
    sizes = store(words.select(F.explode(F.sequence(F.lit(1), F.lit(LEVELS))).alias("depth"), "path")
                  .groupBy("depth", F.expr("substring(path, 1, depth)").alias("branch")).agg(F.count("*").alias("n")),
                  words.sparkSession, "branches")
    split = sizes.where((F.col("n") > most) & (F.col("depth") < LEVELS)).select("branch")
    parent = F.expr("substring(branch, 1, depth - 1)")
    below = sizes.join(F.broadcast(split.withColumnRenamed("branch", "parent")), parent == F.col("parent"), "left_semi")
    for r in sizes.where("depth = 1").union(below).select("branch", ((F.col("n") > most) & (F.col("depth") < LEVELS)).alias("split")).collect():
        upper[r.branch] = r.split
    return upper


def _reached(path: str, upper: dict[str, bool]) -> Iterator[str]:
    """The unsplit branches that hold words within one surplus and then one deficit of ``path``."""
    waiting = [("", 0)]
    while waiting:
        branch, spent = waiting.pop()
        if not upper[branch]:
            yield branch
            continue
        own = ord(path[len(branch)])
        steps = [(0, spent), (1, 1)] if spent == 0 else [(0, spent), (-1, 2)] if spent == 1 else [(0, spent)]
        for step, then in steps:
            if (child := branch + chr(own + step)) in upper:
                waiting.append((child, then))


def _search(held: np.ndarray, asked: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of rows of ``asked`` and ``held`` whose paths are within the budget, and whether they are equal.

    ``held`` is sorted. Visits its branches depth first, each with all rows of
    ``asked`` that can still afford it. A row has to spend its surplus before
    its deficit, so that a pair of words is met in one direction only.
    """
    waiting = [(0, len(held), 0, np.arange(len(asked)), np.zeros(len(asked), np.int8))]
    while waiting:
        low, high, level, rows, spent = waiting.pop()
        if len(rows) == 0:
            continue
        if high - low <= LEAF_WORDS or level == LEVELS:
            for first in range(low, high, LEAF_WORDS):
                apart = held[first:min(first + LEAF_WORDS, high), None, level:] - asked[None, rows, level:]
                size, total, lead = np.abs(apart).sum(2), apart.sum(2), apart @ np.arange(LEVELS - level, 0, -1, dtype=np.int16)
                fits = np.where(spent == 0, (lead >= 0) & (size <= 2) & (total >= 0) & (total <= 1) & (size - total <= 2),
                                np.where(spent == 1, (size == 0) | (size == 1) & (total == -1), size == 0))
                leaf, row = np.nonzero(fits)
                yield rows[row], first + leaf, (spent[row] == 0) & (size[leaf, row] == 0)
            continue
        column = held[low:high, level]
        edges = np.flatnonzero(np.diff(column)) + 1
        for first, last in zip([0, *edges], [*edges, high - low], strict=True):
            apart = column[first] - asked[rows, level]
            fits = (apart == 0) | (apart == 1) & (spent == 0) | (apart == -1) & (spent == 1)
            waiting.append((low + first, low + last, level + 1, rows[fits], (spent + np.abs(apart))[fits].astype(np.int8)))


def differ_by_one(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each row, whether one inserted or replaced letter turns the word in ``a`` into that in ``b``.

    Words are rows of letters, filled up with at least one zero.
    """
    apart = a != b
    replaced = apart.sum(1) == 1
    # Inserted: equal up to some place, and from there on equal when moved by one.
    moved = a[:, :-1] != b[:, 1:]
    first = np.where(apart.any(1), apart.argmax(1), a.shape[1])
    last = np.where(moved.any(1), moved.shape[1] - 1 - moved[:, ::-1].argmax(1), -1)
    same_length = (a != 0).sum(1) == (b != 0).sum(1)
    return np.where(same_length, replaced, apart.any(1) & (last < first))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words that differ by exactly one inserted, deleted or replaced code point.

    Takes distinct ``word`` and its count ``n`` and returns ``word``, ``near``
    and ``near_n`` for both directions of every pair. An empty table gives an
    empty result.
    """
    spark = words.sparkSession
    words = store(words.select("word", F.col("n").cast("long")).withColumn("path", _path(F.col("word"))), spark, "words")
    upper = spark.sparkContext.broadcast(_upper_branches(words))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column("path").to_pylist()
            sent = [(row, branch) for row, path in enumerate(paths) for branch in _reached(path, upper.value)]
            taken = batch.take(pa.array([row for row, _ in sent], pa.int32()))
            yield pa.RecordBatch.from_arrays([pa.array([b for _, b in sent], pa.string()), *taken.columns],
                                             ["branch", *taken.schema.names])

    def compare(rows: pa.Table) -> pa.Table:
        branch, paths = rows.column("branch")[0].as_py(), rows.column("path").to_pylist()
        asked = np.frombuffer("".join(paths).encode("ascii"), np.uint8).reshape(len(paths), LEVELS).astype(np.int16)
        own = np.array([k for k, path in enumerate(paths) if path.startswith(branch)], np.int64)
        own = own[np.lexsort(asked[own].T[::-1])]
        words = [word.encode("latin-1") for word in rows.column("word").to_pylist()]
        found = [(row, own[leaf]) for row, leaf in _verified(words, [words[k] for k in own], _search(asked[own], asked), own)]
        ends = [np.concatenate([np.empty(0, np.int64), *(pair[k] for pair in found)]) for k in (0, 1)]
        one, other = (pa.array(np.concatenate(order)) for order in (ends, ends[::-1]))
        return pa.table({"word": rows.column("word").take(one), "near": rows.column("word").take(other),
                         "near_n": rows.column("n").take(other)})

    return (words.mapInArrow(send, "branch string, word string, n long, path string")
            .groupBy("branch").applyInArrow(compare, "word string, near string, near_n long"))


def _verified(asked: list[bytes], held: list[bytes], pairs: Iterator, own: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The pairs of ``_search`` that are near, each once. Compares words in groups of similar length."""
    lengths = np.array([len(word) for word in asked])
    width = int(np.percentile(lengths, 99)) + 2
    letters = np.array([word[:width] for word in asked], dtype=f"S{width}").view(np.uint8).reshape(len(asked), width)
    waiting, n = [], 0

    def judged() -> tuple[np.ndarray, np.ndarray]:
        row, leaf, same = (np.concatenate(parts) for parts in zip(*waiting, strict=True))
        other = own[leaf]
        once = ~same | (row < other)
        row, leaf, other = row[once], leaf[once], other[once]
        near = differ_by_one(letters[row], letters[other])
        for k in np.flatnonzero(np.maximum(lengths[row], lengths[other]) >= width):
            size = len(held[leaf[k]]) + 1
            pair = np.array([asked[row[k]], held[leaf[k]]], dtype=f"S{size}").view(np.uint8).reshape(2, size)
            near[k] = differ_by_one(pair[:1], pair[1:])[0]
        return row[near], leaf[near]

    for found in pairs:
        waiting.append(found)
        n += len(found[0])
        if n >= COMPARED_PAIRS:
            yield judged()
            waiting, n = [], 0
    if waiting:
        yield judged()


def spelling_variants(documents: DataFrame, least_length: int = 5, least_count: int = 3, times: int = 2) -> DataFrame:
    """The more frequent form of every word that has one, and the last form that it leads to.

    Takes the column ``text`` and ignores others; repeated rows count each time.
    Words are runs of letters, A-Z lower-cased, of at least ``least_length``
    letters and ``least_count`` occurrences. Returns ``word``, its ``form`` (the
    most frequent near word, on a tie the first in code-point order, if at least
    ``times`` as frequent; else null), its ``root`` (the end of the chain of
    forms), ``n``, ``n_near`` and ``form_n``. An empty table gives an empty result.
    """
    spark = documents.sparkSession
    words = store(word_counts(documents, least_length, least_count), spark, "word-counts")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    likelier = -F.col("best.less") >= times * F.col("n")
    formed = store(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(likelier, F.col("best.near")).alias("form"),
        F.when(likelier, -F.col("best.less")).alias("form_n")), spark, "forms")

    # Each round doubles the number of forms that are followed at once.
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = store(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                 F.col("next").isNotNull().alias("moved")), spark, "roots")
        if roots.where("moved").isEmpty():
            break
    return formed.join(roots.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
