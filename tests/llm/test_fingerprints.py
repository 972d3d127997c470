"""Fingerprints compared with plain Python sets of shingle hashes."""

from __future__ import annotations

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from starforge.llm import fingerprints as fp


def hashes(text: str | None, size: int = 5) -> set[int]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    found = set()
    for at in range(max(1, len(words) - size + 1)) if words else ():
        h = 42
        for word in words[at:at + size]:
            h = xxhash.xxh64_intdigest(word.encode(), seed=h)
        found.add(h >> 24)
    return found


def kept(held: set[int]) -> list[int]:
    return [h for k, h in enumerate(sorted(held)) if k < fp.LEAST or h < fp.KEPT_BELOW]


def text_of(words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randint(0, 10**6)}" for _ in range(words))


TEXTS = [None, "", " \t\n", "one", "Two words", "a b c d e", "a b c d e f", text_of(60, 1), text_of(68, 2), text_of(69, 3), text_of(700, 4),
         text_of(4000, 5), "la la la " * 500, "x" * 200_000, text_of(60_000, 6), "Größe ÉTÉ à  la mer demain"]


@pytest.fixture(scope="module")
def marked(spark):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "id int, text string")
    return rows.select("id", fp.fingerprint("text").alias("held")).cache()


def test_fingerprint_keeps_the_hashes_of_a_plain_loop(marked):
    found = {r.id: r.held for r in marked.collect()}
    assert found == {i: kept(hashes(text)) for i, text in enumerate(TEXTS)}


def test_merged_fingerprints_are_those_of_all_shingles(marked):
    pairs = marked.crossJoin(marked.toDF("other_id", "other"))
    for r in pairs.select("id", "other_id", fp.merged("held", "other").alias("held")).collect():
        assert r.held == kept(hashes(TEXTS[r.id]) | hashes(TEXTS[r.other_id]))


def test_a_passage_is_found_in_a_much_longer_text(spark):
    long, own = text_of(50_000, 7), text_of(1500, 8)
    half = " ".join(long.split()[20_000:21_500])
    rows = spark.createDataFrame([(own, long), (half, long), (f"{half} {own}", long), (own, own), ("", None), ("one", ""), ("", "one")],
                                 "part string, whole string")
    shares = [r[0] for r in rows.select(fp.contained(fp.fingerprint("part"), fp.fingerprint("whole"))).collect()]
    assert shares[0] == 0 and shares[1] == 1 and abs(shares[2] - 0.5) < 0.1 and shares[3:] == [1, 1, 0, 0]


def test_short_texts_are_compared_by_all_their_shingles(spark):
    for seed in range(5):
        a = text_of(50, seed)
        b = " ".join([*a.split()[:30], *text_of(20, seed + 50).split()])
        found = spark.createDataFrame([(a, b)], "a string, b string").select(fp.contained(fp.fingerprint("a"), fp.fingerprint("b"))).first()[0]
        assert found == len(hashes(a) & hashes(b)) / len(hashes(a))


def test_written_form_and_empty_table(spark, marked):
    texts = {r.id: r.text for r in marked.select("id", fp.written("held").alias("text")).collect()}
    assert texts[0] == "" and texts[3] == f"{hashes('one').pop():010x}" and len(texts[10]) % 10 == 0
    nothing = spark.createDataFrame([], "text string, held string")
    assert nothing.select(fp.fingerprint("text"), F.col("held")).count() == 0
