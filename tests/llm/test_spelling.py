"""Spelling variants compared with all pairs of a small vocabulary that the tests make up."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from starforge.llm import spelling

LONG = "abcde" * 4000


def made_up_texts() -> list[str | None]:
    """Texts of invented words, many a letter apart, with chains of ever more frequent forms."""
    rng = random.Random(11)
    words = ["".join(rng.choices("aaeinrstoué", k=rng.randint(4, 9))) for _ in range(150)]
    words += [w[:k] + rng.choice(["", "x", "é", w[k:k + 1] * 2]) + w[k + 1:] for w in words for k in (1, len(w) - 1)]
    texts: list[str | None] = [" ".join(rng.choices(words, weights=range(1, len(words) + 1), k=400)) for _ in range(20)]
    chain = ["house"] * 48 + ["hause"] * 24 + ["hausé"] * 12 + ["hauxé"] * 3 + ["house-house1house"]
    ties = ["lamps"] * 8 + ["lampe"] * 8 + ["lampo"] * 4 + ["lamp"] * 50 + ["Lampe ÉTÉÉS étéés Étéés ÉTÉÉS ÉTÉÉS"]
    return [*texts, " ".join(chain), " ".join(ties), f"{LONG} {LONG}x {LONG} {LONG}x,{LONG} {LONG}x", None, "", "  1 2", texts[0], texts[0]]


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def expected(texts) -> dict:
    lower = lambda run: re.sub("[A-Z]", lambda m: m[0].lower(), run)
    counts = Counter(lower(run) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    n = {w: c for w, c in counts.items() if len(w) >= 5 and c >= 3}
    close = {w: [x for x in n if abs(len(x) - len(w)) < 2 and near(w, x)] for w in n}
    best = {w: min(close[w], key=lambda x: (-n[x], x), default=None) for w in n}
    form = {w: b if b and n[b] >= 2 * n[w] else None for w, b in best.items()}
    root = {}
    for w in n:
        root[w] = w
        while form[root[w]]:
            root[w] = form[root[w]]
    return {w: (form[w], root[w], n[w], len(close[w]), n.get(form[w])) for w in n}


@pytest.mark.parametrize("branch_words", [2000, 7])
def test_variants_equal_all_pairs(spark, monkeypatch, branch_words):
    monkeypatch.setattr(spelling, "BRANCH_WORDS", branch_words)
    texts = made_up_texts()
    rows = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(3)
    found = spelling.spelling_variants(rows).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == expected(texts)
    assert len(found) == len({r.word for r in found})


def test_a_chain_of_forms_ends_at_the_most_frequent(spark):
    found = {r.word: r for r in spelling.spelling_variants(spark.createDataFrame([(t,) for t in made_up_texts()[20:22]], "text string")).collect()}
    assert (found["hauxé"].form, found["hauxé"].root, found["house"].form) == ("hausé", "house", None)
    assert found["lampo"].form == "lampe"  # as frequent as "lamps", but first


def test_empty_table_and_texts_without_words(spark):
    for rows in ([], [(None,), ("",), ("12 ab",)]):
        assert spelling.spelling_variants(spark.createDataFrame(rows, "text string")).count() == 0


def test_letter_by_letter_comparison_equals_a_plain_one():
    rng = random.Random(5)
    words = ["".join(rng.choices("ab", k=rng.randint(1, 6))) for _ in range(80)]
    letters = np.array([w.encode() for w in words], dtype="S8").view(np.uint8).reshape(len(words), 8)
    for k, word in enumerate(words):
        for other, said in zip(words, spelling.differ_by_one(np.repeat(letters[k:k + 1], len(words), 0), letters), strict=True):
            if len(word) <= len(other):
                assert said == near(word, other)
