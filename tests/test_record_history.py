"""Stored record histories and current records, merged file by file and at once."""

from __future__ import annotations

import random
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from starforge import schemas
from starforge.operators import versions
from starforge.operators.versions import current_records
from starforge.plans import record_history as rh
from starforge.plans.demographic_reports import state_name_conflicts_of


def row(file: int, cicid, visa, **extra) -> tuple:
    values = {"cicid": cicid, "visatype": visa, "src_file": f"f{file}", "landed_at": datetime(2016, file, 1), **extra}
    return tuple(values.get(c) for c in schemas.ARRIVALS_SCHEMA.fieldNames())


def new_folder() -> str:
    return tempfile.mkdtemp(prefix="records-") + "/t"


def periods(table) -> list:
    return sorted((r.cicid, r.version_no, r.visatype, r.src_file, r.valid_from.month, r.valid_to and r.valid_to.month) for r in table.read().collect())


def test_periods_of_a_record_leave_no_gap(spark):
    rows = [row(1, 1.0, "B2"), row(2, 1.0, "B2"), row(3, 1.0, "F1"), row(3, 1.0, "E2"), row(4, 1.0, "B2"), row(5, 1.0, "B2", admnum=float("nan")),
            row(2, 2.0, None), row(4, 2.0, "A1"), row(3, 5e6, "WT"), row(3, None, "WT"), row(3, float("nan"), "WT")]
    expected = [(1.0, 1, "B2", "f1", 1, 3), (1.0, 2, "E2", "f3", 3, 4), (1.0, 3, "B2", "f4", 4, None),
                (2.0, 1, None, "f2", 2, 4), (2.0, 2, "A1", "f4", 4, None), (5e6, 1, "WT", "f3", 3, None)]
    arrivals = spark.createDataFrame(rows, schemas.ARRIVALS_SCHEMA)
    for steps in ([[1, 2, 3, 4, 5]], [[1, 2], [3, 4], [5], [2], [5]]):
        table = rh.history_table(spark, new_folder())
        for files in steps:
            rh.merge_history(table, arrivals.where(F.col("src_file").isin([f"f{k}" for k in files])))
        assert periods(table) == expected
    assert table.parts() == ["0", "5"]


def test_history_moves_only_records_with_several_rows(spark, monkeypatch):
    arrivals = spark.createDataFrame([row(1, 1.0, "B2"), row(2, 1.0, "F1"), row(2, 2.0, "WT"), row(3, 1.0, "F1"), row(3, 3.0, "B2")], schemas.ARRIVALS_SCHEMA)
    moved = []

    def split(rows, key):
        found = versions.split_repeated(rows, key)
        moved.append(None if found is None else sorted(r.cicid for r in found[1].collect()))
        return found

    monkeypatch.setattr(rh, "split_repeated", split)
    for limit, expected in ((versions.REPEATED_KEY_LIMIT, [[1.0, 1.0], [1.0, 1.0]]), (0, [None, None])):
        monkeypatch.setattr(versions, "REPEATED_KEY_LIMIT", limit)
        moved.clear()
        table = rh.history_table(spark, new_folder())
        rh.merge_history(table, arrivals.where("src_file <> 'f3'"))
        rh.merge_history(table, arrivals.where("src_file = 'f3'"))
        assert periods(table) == [(1.0, 1, "B2", "f1", 1, 2), (1.0, 2, "F1", "f2", 2, None), (2.0, 1, "WT", "f2", 2, None), (3.0, 1, "B2", "f3", 3, None)]
        assert moved == expected


def test_records_delivered_once_stay_where_they_are(spark, monkeypatch):
    arrivals = spark.createDataFrame([row(1, 1.0, "B2"), row(2, 1.0, "F1"), row(2, 2.0, "WT"), row(3, None, "B2")], schemas.ARRIVALS_SCHEMA)
    once, repeated = versions.split_repeated(arrivals.where("cicid is not null"), "cicid")
    assert "hashpartitioning" not in once._jdf.queryExecution().executedPlan().toString()
    assert ([r.cicid for r in once.collect()], [r.cicid for r in repeated.collect()]) == ([2.0], [1.0, 1.0])
    for limit in (versions.REPEATED_KEY_LIMIT, 0):
        monkeypatch.setattr(versions, "REPEATED_KEY_LIMIT", limit)
        assert sorted((r.cicid, r.visatype) for r in current_records(arrivals).collect()) == [(1.0, "F1"), (2.0, "WT")]


def test_current_records_merged_in_steps(spark):
    rng = random.Random(3)
    rows = [row(rng.randint(1, 4), float(rng.randint(1, 12) * 400_000), rng.choice(["B2", "F1", None])) for _ in range(120)]
    arrivals = spark.createDataFrame(rows, schemas.ARRIVALS_SCHEMA)
    table = rh.current_table(spark, new_folder())
    for k in (1, 2, 3, 4, 4, 2):
        rh.merge_current(table, arrivals.where(F.col("src_file") == f"f{k}"))
    order = lambda df: sorted(map(str, df.select(*schemas.ARRIVALS_SCHEMA.fieldNames()).collect()))
    assert order(table.read()) == order(current_records(arrivals))


@pytest.mark.parametrize("scale", ["odd"])
def test_open_periods_are_the_current_records(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    history = rh.arrival_version_history(spark, tables)
    current = current_records(spark.read.schema(schemas.ARRIVALS_SCHEMA).parquet(f"{tables}/arrivals.parquet"))
    same = history.where("valid_to is null").select(*schemas.RAW_COLUMNS)
    assert same.exceptAll(current.select(*schemas.RAW_COLUMNS)).count() == 0
    assert same.count() == current.count()


def test_state_without_a_name_in_some_row_has_no_chosen_name(spark):
    rows = [("CA", "B"), ("CA", "A"), ("NY", "N"), ("NY", "M"), ("NY", None), ("TX", "T"), ("TX", None), (None, "X"), (None, "Y")]
    found = state_name_conflicts_of(spark.createDataFrame(rows, "state_code string, state string")).collect()
    assert sorted(map(tuple, found)) == [("CA", ["A", "B"], "A", 2), ("NY", ["M", "N"], None, 3)]
