"""Finds secrets in texts: known formats, and strings that look random.

Two character Markov models, one of random strings and one of ordinary
identifiers, are trained from labelled samples. A string counts as a secret
if the first model makes it far more likely than the second.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Known formats, and the least length of a match or, for the first, of its value.
FORMATS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),  # shorter runs never pass
}
KINDS = [*FORMATS, "random"]

# A string that may be random: long, with a digit and a letter.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}", re.ASCII)
_LETTER, _DIGIT = re.compile(r"[A-Za-z]"), re.compile(r"[0-9]")

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_CODES = np.full(128, len(ALPHABET), dtype=np.int64)
_CODES[[ord(c) for c in ALPHABET]] = np.arange(len(ALPHABET))
_STATES = len(ALPHABET) + 1

# Ordinary samples that set the threshold, at most, and about how many texts samples are made from.
SAMPLE_ROWS = 40_000
SAMPLE_TEXTS = 4_000

_HASHES = 2**31


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratio of every character pair, and the least mean ratio of a secret."""

    ratios: np.ndarray
    threshold: float

    def score(self, text: str) -> float:
        """Mean log-likelihood ratio per character pair; positive if random is likelier."""
        codes = _CODES[np.frombuffer(text.encode("ascii", "replace"), dtype=np.uint8) & 127]
        return float(self.ratios[codes[:-1], codes[1:]].mean()) if len(codes) > 1 else -math.inf


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fits both models to ``value`` and ``is_random`` and puts the threshold between the classes.

    Character pairs are counted by Spark; rows with a null are left out. The
    threshold is the larger of zero and the score that one of a thousand
    ordinary samples reaches. Without samples of both classes, nothing is
    flagged.
    """
    known = samples.where("value is not null and is_random is not null").select("value", "is_random")
    pairs = (known.select("is_random", F.explode(F.sequence(F.lit(1), F.length("value") - 1)).alias("at"), "value")
             .where("at < length(value)").groupBy("is_random", F.expr("substring(value, at, 2)").alias("pair")).count())
    counts = np.full((2, _STATES, _STATES), 0.1)
    for label, pair, n in pairs.toLocalIterator():
        a, b = _CODES[[min(ord(c), 127) for c in pair]]
        counts[int(label), a, b] += n
    logs = np.log(counts / counts.sum(axis=2, keepdims=True))
    model = RandomnessModel(logs[1] - logs[0], 0.0)
    ordinary = [model.score(r.value) for r in
                known.where("not is_random").orderBy(F.xxhash64("value"), "value").limit(SAMPLE_ROWS).toLocalIterator()]
    if not ordinary or counts[1].sum() < _STATES**2 * 0.1 + 1:
        return RandomnessModel(model.ratios, math.inf)
    return RandomnessModel(model.ratios, max(0.0, float(np.quantile(ordinary, 0.999))))


def labelled_samples(documents: DataFrame, most: int = SAMPLE_TEXTS) -> DataFrame:
    """Training samples from about ``most`` whole texts of a corpus without labels.

    A hash of the text chooses them, so the choice does not depend on how the
    corpus is partitioned; a smaller corpus is taken whole. Digests of the
    texts in three usual encodings stand for random strings, since a good key
    can't be told from one. The texts' own long words, joined as identifiers
    are, stand for ordinary strings.
    """
    long = documents.where("length(text) > 40").select("text")
    share = min(1.0, most / max(1, long.count()))
    texts = (long.where(F.pmod(F.xxhash64("text"), F.lit(_HASHES)) < int(share * _HASHES)).distinct()
             .select(F.sha2("text", 256).alias("digest"), "text"))
    digest = F.col("digest")
    drawn = texts.select(F.explode(F.transform(F.sequence(F.lit(1), F.lit(4)), lambda k: F.sha2(
        F.concat("digest", k.cast("string")), 256))).alias("digest"))
    random = drawn.select(F.explode(F.array(
        F.regexp_replace(F.base64(F.unhex(digest)), "=", ""), F.substring(digest, 1, 40),
        F.upper(F.substring(F.regexp_replace(F.base64(F.unhex(digest)), "[^A-Za-z0-9]", ""), 1, 24)))).alias("value"))
    # Columns of their own: an expression that a lambda refers to is computed for every element.
    words = (texts.select(F.regexp_extract_all("text", F.lit("([A-Za-z]{3,})"), F.lit(1)).alias("words"))
             .select(F.posexplode(F.arrays_zip("words", F.slice("words", F.lit(2), F.size("words")).alias("next"))).alias("i", "pair"))
             .select("i", F.col("pair.words").alias("word"), F.coalesce("pair.next", F.lit("name")).alias("next")))
    i = F.col("i")
    ordinary = words.select(F.concat("word", F.when(i % 3 == 0, "_").when(i % 3 == 1, "-").otherwise(""), "next",
                                     F.when(i % 2 == 0, "").otherwise((i * 37 % 100).cast("string"))).alias("value")).distinct()
    return (random.withColumn("is_random", F.lit(True))
            .union(ordinary.withColumn("is_random", F.lit(False))))


def find_secrets(text: str, model: RandomnessModel) -> list[tuple[int, str, int]]:
    """Start, kind and end of every secret, by start and then kind in the order of ``KINDS``.

    Matches of a known format are kept even where they overlap. A random
    string is added only where no format matched.
    """
    found = []
    for kind, (pattern, group, least) in FORMATS.items():
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if len(m[group]) >= least]
    known = iter(sorted((a, b) for a, _, b in found))
    start, end = next(known, (math.inf, math.inf))
    for m in CANDIDATE.finditer(text):
        while end <= m.start():
            start, end = next(known, (math.inf, math.inf))
        if m.end() <= start and _LETTER.search(m[0]) and _DIGIT.search(m[0]) and model.score(m[0]) > model.threshold:
            found.append((m.start(), "random", m.end()))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1])))


def scan_secrets(documents: DataFrame, model: RandomnessModel) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of (kind, start, end), for every row.

    Positions are code points, ends exclusive; a span covers the whole match.
    Null and empty texts have none. Columns other than ``doc_id`` and ``text``
    are ignored.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[{"kind": kind, "start": a, "end": b} for a, kind, b in find_secrets(text.as_py() or "", model)]
                    for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(span))], ["doc_id", "secrets"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, secrets array<struct<kind: string, start: int, end: int>>")
