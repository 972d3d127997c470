"""Day-partitioned layout, file listing and the bucketed fact."""

from __future__ import annotations

import contextlib
import io
import os
import tempfile

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from starforge.config import OPEN_FILES
from starforge.sources import landing
from starforge.sources.versions import PartedTable


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_file_manifest_lists_every_data_file(spark):
    path = tempfile.mkdtemp(prefix="manifest-") + "/archive"
    spark.range(0, 1000).repartition(4).write.parquet(path)
    spark.range(0, 10).write.mode("append").parquet(path)
    listed = {r.path.removeprefix("file:"): r.length for r in landing.file_manifest(spark, path).collect()}
    on_disk = {}
    for d, _, files in os.walk(path):
        for f in files:
            if not f.startswith((".", "_")):
                on_disk[os.path.join(d, f)] = os.path.getsize(os.path.join(d, f))
    assert listed == on_disk


def test_parts_are_written_without_sorting_all_rows(spark, tmp_path, monkeypatch):
    setting, used = "spark.sql.maxConcurrentOutputFileWriters", []
    before, write = spark.conf.get(setting), DataFrameWriter.parquet

    def noted(self, path, *args, **kw):
        used.append(spark.conf.get(setting))
        return write(self, path, *args, **kw)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    rows = spark.createDataFrame([(k, f"part {k % 3}") for k in range(9)], "n long, name string")
    table = PartedTable(spark, f"file://{tmp_path}/t", rows.schema)
    table.replace(rows, F.col("name"), ["part 0", "part 1", "part 2"])
    assert used[0] == str(OPEN_FILES) and spark.conf.get(setting) == before
    assert sorted(r.n for r in table.read(["part 1"]).collect()) == [1, 4, 7]
