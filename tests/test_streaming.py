"""Streaming jobs over small extract files that the tests make up, stopped and resumed."""

from __future__ import annotations

import datetime
import pathlib
import threading

from pyspark.sql import functions as F

from starforge import schemas
from starforge.operators.versions import first_of_each


def land(spark, folder: pathlib.Path, name: str, rows: list[tuple]) -> None:
    """Lands one made-up extract; a row is a record number, an arrival day and a port."""
    landed = datetime.datetime(2016, 2, 1)
    values = [{"cicid": cicid, "arrdate": day, "i94port": port, "src_file": name, "landed_at": landed} for cicid, day, port in rows]
    full = [tuple(v.get(c) for c in schemas.ARRIVALS_SCHEMA.fieldNames()) for v in values]
    spark.createDataFrame(full, schemas.ARRIVALS_SCHEMA).coalesce(1).write.mode("append").parquet(f"file://{folder}")


def tables(root: pathlib.Path) -> list[str]:
    return sorted(p.name for p in root.iterdir() if p.name != "_checkpoint")


EXTRACTS = {"a": [(1.0, 20454.0, "NYC"), (1.0, 20454.0, "NYC"), (2.0, 20455.0, "NYC"), (None, 20454.0, "LAX"), (9.0, None, "LAX")],
            "b": [(1.0, 20454.0, "BOS"), (3.0, 20454.0, "BOS")],
            "c": [(2.0, 20454.0, "MIA"), (float("nan"), 20455.0, "MIA"), (4.0, 20456.0, "MIA")]}


def test_records_are_sorted_only_after_they_moved(spark):
    rows = spark.createDataFrame([(1.0, "b"), (1.0, "a"), (2.0, None)], "cicid double, fltno string")
    first = first_of_each(rows, "cicid", [F.col("fltno")])
    assert first._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1
    assert sorted(map(tuple, first.collect())) == [(1.0, "a"), (2.0, None)]
