"""Toxicity scores from a weighted lexicon.

The lexicon holds word starts with weights learned from labelled texts. Texts
are folded first, so that look-alike letters and digits in place of letters
make no difference, and matched in one pass by an Aho-Corasick automaton. The
score follows the weight found, in total and by length of the text. Exception
phrases cancel the matches inside them.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm import arrow_text
from starforge.llm.components import store

# Letters, digits and signs written in place of a Latin letter.
LOOKALIKES = {
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "l": "i",
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t",
    "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d",
    "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "ı": "i", "ø": "o", "ß": "s", "æ": "a", "œ": "o", "đ": "d", "ł": "i",
}

# Phrases in which a lexicon word is harmless.
EXCEPTIONS = ("trash can", "trash bin", "sore loser board", "class clown fish", "clown fish", "loser bracket")

# Labelled rows read at most for training, and lexicon terms kept at most.
SAMPLE_ROWS = 20_000
MOST_TERMS = 5_000

# Lengths of word starts in the lexicon.
LEAST_LETTERS, MOST_LETTERS = 3, 12

# Least G statistic of a term: how surely its documents are toxic more often than others.
LEAST_EVIDENCE = 30.0


class _Folding(dict):
    """Maps each character to its plain letter, marks and invisible characters to nothing, others to a space."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        if unicodedata.category(char) in ("Mn", "Cf"):
            plain = ""
        else:
            plain = unicodedata.normalize("NFKD", char)[0].lower()[0]
            plain = LOOKALIKES.get(plain, plain)
            plain = plain if plain.isalpha() else " "
        self[code] = plain
        return plain


_FOLDING = _Folding()


def fold(text: str) -> str:
    """The text in plain lower-case letters, led by a space, with one space for anything else."""
    return f" {text.translate(_FOLDING)}"


def _word_starts(text: str) -> set[str]:
    return {word[:n] for word in set(fold(text).split()) for n in range(LEAST_LETTERS, min(len(word), MOST_LETTERS) + 1)}


@dataclass(frozen=True)
class ToxicityModel:
    """Word starts with weights, exception phrases, and the coefficients of the score."""

    terms: dict[str, float]
    exceptions: tuple[str, ...]
    coefficients: tuple[float, float, float] = (-3.0, 1.0, 1.0)

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.terms.items():
            found.add_word(f" {term}", (len(term), weight))
        for phrase in self.exceptions:
            found.add_word(fold(phrase), (len(phrase), 0.0))
        if len(found):
            found.make_automaton()
        return found

    def score(self, features: np.ndarray) -> np.ndarray:
        a, b, c = self.coefficients
        return 1 / (1 + np.exp(-(a + b * features[:, 0] + c * features[:, 1])))


def _features(automaton: ahocorasick.Automaton, text: str) -> tuple[float, float]:
    """Logarithms of the weight found in a text, and of that weight per thousand characters."""
    if not len(automaton) or not text:
        return 0.0, 0.0
    words: dict[int, float] = {}
    excepted: list[tuple[int, int]] = []
    for end, (length, weight) in automaton.iter(fold(text)):
        start = end - length
        if weight:
            words[start] = max(weight, words.get(start, 0.0))
        else:
            excepted.append((start, end))
    for start, end in excepted:
        for word in [w for w in words if start <= w <= end]:
            del words[word]
    total = sum(words.values())
    return float(np.log1p(total)), float(np.log1p(1000 * total / max(len(text), 100)))


def _terms(sample: DataFrame) -> dict[str, float]:
    """Word starts that mark toxic texts, with the logarithm of how many times likelier they are there."""
    totals = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return {}

    def count(only: set[str] | None):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held: Counter[str] = Counter()
            for batch in batches:
                for text in batch.column(0).to_pylist():
                    held.update(_word_starts(text) if only is None else _word_starts(text) & only)
            yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())],
                                             ["term", "n"])
        return run

    def counts(label: int, least: int, only: set[str] | None) -> dict[str, int]:
        rows = (sample.where(F.col("toxic") == label).select("text").mapInArrow(count(only), "term string, n long")
                .groupBy("term").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
        return {r.term: r.n for r in rows.toLocalIterator()}

    in_toxic = counts(1, max(4, toxic // 100), None)
    in_clean = counts(0, 1, set(in_toxic))
    share = toxic / (toxic + clean)
    terms = {}
    for term, t in in_toxic.items():
        c = in_clean.get(term, 0)
        evidence = 2 * (t * np.log(t / ((t + c) * share)) + (c * np.log(c / ((t + c) * (1 - share))) if c else 0))
        weight = float(np.log((t + 0.5) / (toxic + 1)) - np.log((c + 0.5) / (clean + 1)))
        if weight > np.log(4) and evidence >= LEAST_EVIDENCE:
            terms[term] = weight
    # Of word starts that nearly the same toxic texts hold, the longest says most.
    longer: dict[str, int] = {}
    for term in terms:
        longer[term[:-1]] = max(longer.get(term[:-1], 0), in_toxic[term])
    kept = {term: w for term, w in terms.items() if longer.get(term, 0) < 0.9 * in_toxic[term]}
    return dict(sorted(kept.items(), key=lambda x: (-in_toxic[x[0]] * x[1], x[0]))[:MOST_TERMS])


def _fit(features: np.ndarray, labels: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton's method with a small ridge."""
    x = np.column_stack([np.ones(len(features)), features])
    w = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        pull = x.T @ (labels - p) - 0.1 * w
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), pull)
    return tuple(map(float, w))


def train_toxicity_model(labelled: DataFrame, exceptions: tuple[str, ...] = EXCEPTIONS) -> ToxicityModel:
    """Learns from ``text`` and ``toxic`` (0 or 1); rows with a null in either are left out.

    Reads ``SAMPLE_ROWS`` rows at most, chosen by a hash of the text. Of copies
    and near copies one counts, or the words of a text copied often would look
    toxic. Without labels of both kinds the model finds nothing.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            least = [int(found.min().view(np.int64)) if len(found) else 0 for text in arrow_text.utf8_rows(batch.column(0))
                     for found in [arrow_text.shingle_hashes(arrow_text.words_of(text), 4)]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(least, pa.int64())], ["text", "toxic", "sketch"])

    known = labelled.where("text is not null and toxic in (0, 1)").select("text", F.col("toxic").cast("int"))
    sample = store(known.mapInArrow(sketch, "text string, toxic int, sketch long").dropDuplicates(["sketch", "toxic"]),
                   labelled.sparkSession, "toxicity-sample")
    model = ToxicityModel(_terms(sample), exceptions)
    if not model.terms:
        return model

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for batch in batches:
            found = [_features(automaton, text) for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.float64()),
                                              pa.array([f[1] for f in found], pa.float64()), batch.column(1)],
                                             ["total", "density", "toxic"])

    rows = sample.select("text", "toxic").mapInArrow(measure, "total double, density double, toxic int").toArrow()
    features = np.column_stack([rows.column("total").to_numpy(), rows.column("density").to_numpy()])
    return ToxicityModel(model.terms, exceptions, _fit(features, rows.column("toxic").to_numpy().astype(float)))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` from 0 to 1 for every row; only the text decides.

    Null and empty texts get the score of a text without any match. Columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for batch in batches:
            found = np.array([_features(automaton, text.as_py() or "") for text in batch.column(1)]).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(found))], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def labelled_sample(documents: DataFrame, labels: DataFrame, most: int = SAMPLE_ROWS) -> DataFrame:
    """Texts of at most ``most`` labelled documents, chosen by a hash of ``doc_id``."""
    chosen = (labels.where("toxic is not null").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
