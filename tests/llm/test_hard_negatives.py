"""Hard negatives compared with all scores of small tables that the tests make up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.llm import hard_negatives
from starforge.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, vector array<double>, rank string, score int"


def made_up_vectors(seed: int, n: int = 300, size: int = 20) -> list[tuple]:
    """Whole-number vectors in loose groups, with ties, zeros, opposite and very short ones, and rows that can't take part."""
    rng = np.random.default_rng(seed)
    centres = rng.integers(-40, 40, (6, size))
    rows = []
    for k in range(n):
        vector = centres[rng.integers(6)] + rng.integers(-25, 25, size)
        vector = {0: vector * 0, 1: -vector, 2: vector // 30}.get(k % 23, vector)
        rows.append((k, int(rng.integers(4)), [float(x) for x in vector], "x", k))
    rows += [(n + k, r[1], r[2], "x", k) for k, r in enumerate(rows[:20])]  # ties
    vector = rows[5][2]
    return [*rows, (9000, None, vector, "x", 1), (9010, 1, None, "x", 1), (9020, 1, [*vector[:-1], None], "x", 1),
            (9030, 1, [*vector[:-1], float("nan")], "x", 1), (9040, 1, [*vector[:-1], float("inf")], "x", 1),
            (None, 1, vector, "x", 1), (9050, 77, vector, "x", 1), (9060, 1, vector[:5], "x", 1), rows[10], rows[10]]


def expected(rows: list[tuple], size: int = 20) -> set:
    valid = {r[0]: (r[1], np.array(r[2] + [0.0] * (size - len(r[2])))) for r in rows
             if None not in r[:3] and all(x is not None and np.isfinite(x) for x in r[2])}
    found = set()
    for anchor in (i for i in valid if i % 10 == 0):
        scores = {i: float(v @ valid[anchor][1]) for i, (_, v) in valid.items()}
        order = sorted(valid, key=lambda i: (-scores[i], i))
        own = [i for i in order if i != anchor and valid[i][0] == valid[anchor][0]][:5]
        for positive in own:
            p = scores[positive]
            fits = [i for i in order if valid[i][0] != valid[anchor][0] and 50 * p <= 100 * scores[i] <= 95 * p][:3]
            found |= {(anchor, positive, k + 1, i, p, scores[i]) for k, i in enumerate(fits)}
    return found


@pytest.mark.parametrize("seed,anchors", [(1, 4096), (2, 9)])
def test_negatives_equal_those_of_all_scores(spark, monkeypatch, seed, anchors):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", anchors)
    rows = made_up_vectors(seed)
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == expected(rows)


def test_tables_without_anchors_or_rows(spark):
    rows = made_up_vectors(3, 20)
    assert mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.lit(False)).count() == 0
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_index_leaves_out_what_cannot_reach_the_threshold():
    rng = np.random.default_rng(4)
    rows, anchors = rng.normal(size=(500, 37)) * rng.exponential(size=(500, 1)), rng.normal(size=(40, 37))
    scores = rows @ anchors.T
    for least in (np.full(40, 12.0), rng.uniform(0, 30, 40), np.zeros(40), np.full(40, 1e9)):
        row, anchor, score = hard_negatives.reaching(rows, anchors, least)
        assert set(zip(row.tolist(), anchor.tolist(), strict=True)) == set(zip(*map(np.ndarray.tolist, np.nonzero(scores >= least)), strict=True))
        assert np.allclose(score, scores[row, anchor])
