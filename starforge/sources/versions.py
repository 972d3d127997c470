"""Tables that can be corrected although Parquet files can't be changed in place.

A new version is written to a folder of its own. It becomes current when the
version log names it, in one small file that appears whole or not at all, so a
stop at any moment leaves either the old state or the new one. Superseded
folders stay where they are for readers that still use them.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.config import files_side_by_side

LOG_SCHEMA = "version long, part string, folder string"


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet rows under ``path``; a folder that was never written reads as empty."""
    return _read(spark, path, schema) or spark.createDataFrame([], schema)


def _read(spark: SparkSession, path: str, schema) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return None


class VersionLog:
    """Names the folder that holds the current version of each part of a table or star.

    The log has one small row for each change of a part and is read whole.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _rows(self) -> list[Row]:
        log = _read(self.spark, self.path, LOG_SCHEMA)
        return sorted(log.collect(), key=lambda r: r.version) if log is not None else []

    def current(self) -> dict[str, str]:
        """The folder of every part that has one."""
        latest = {r.part: r.folder for r in self._rows()}
        return {part: folder for part, folder in latest.items() if folder is not None}

    def switch(self, folders: dict[str, str | None]) -> None:
        """Makes the given folders current, all at once; a part without a folder is gone."""
        version = 1 + max((r.version for r in self._rows()), default=0)
        rows = [(version, part, folder) for part, folder in folders.items()]
        self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)


class PartedTable:
    """A Parquet table in named parts, such as delivered files or ranges of keys, each replaced as a whole."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.log = VersionLog(spark, f"{self.root}_versions")

    def parts(self) -> list[str]:
        return sorted(self.log.current())

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """The rows of the given parts, or of all; other parts are not opened."""
        current = self.log.current()
        folders = [current[p] for p in (current if parts is None else parts) if p in current]
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def drop(self, parts: Iterable[str]) -> None:
        """Leaves out the given parts from now on; parts that are not there are passed over."""
        gone = set(parts) & set(self.log.current())
        if gone:
            self.log.switch(dict.fromkeys(sorted(gone)))

    def replace(self, rows: DataFrame, part: Column, parts: Iterable[str]) -> None:
        """Replaces the named ``parts`` by ``rows``, where ``part`` tells to which part a row goes.

        A named part without rows is gone. ``rows`` may be read from this table.
        """
        folder, names = f"{self.root}/{uuid.uuid4().hex}", list(dict.fromkeys(parts))
        if not names:
            return
        numbers = F.broadcast(self.spark.createDataFrame(list(enumerate(names)), "part int, _name string"))
        fields = self.schema.fieldNames()
        numbered = rows.withColumn("_part", part).join(numbers, F.col("_part") == F.col("_name"))
        with files_side_by_side(self.spark):
            numbered.select(*(F.col(c).cast(self.schema[c].dataType) for c in fields), "part").write.partitionBy("part").parquet(folder)
        written = {int(found[1]) for file in self.spark.read.schema(self.schema).parquet(folder).inputFiles()
                   if (found := re.search(r"/part=(\d+)/[^/]*$", file))}
        self.log.switch({name: f"{folder}/part={k}" if k in written else None for k, name in enumerate(names)})
