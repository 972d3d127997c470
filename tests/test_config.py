"""Session-level helpers."""

from __future__ import annotations

import threading

import pytest
from pyspark.sql import functions as F

from starforge.config import run_together, stored_once


def test_actions_run_at_the_same_time(spark):
    met = threading.Barrier(3, timeout=30)
    run_together(spark, met.wait, met.wait, met.wait)
    assert not met.broken


def test_an_error_is_raised_after_all_actions_ended(spark):
    ended = []
    with pytest.raises(ZeroDivisionError):
        run_together(spark, lambda: 1 / 0, lambda: ended.append(spark.range(3).count()))
    assert ended == [3]


def test_stored_rows_are_worked_out_once(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(n):
        seen.add(1)
        return n

    rows = stored_once(spark.range(5).select(counted("id").alias("n")), "counted")
    assert [rows.agg(F.sum("n")).first()[0] for _ in range(2)] == [10, 10]
    assert seen.value == 5
