"""Stored tables of arrival records that take one or more extract files at a time.

Both tables are kept in parts of neighbouring record numbers. A merge reads and
writes only the parts that it touches; record numbers rise over time, so these
are mostly the latest ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge import schemas
from starforge.config import new_work_dir
from starforge.functions.codes import nan_to_null
from starforge.operators.versions import current_records, split_repeated
from starforge.sources.tables import read_inputs
from starforge.sources.versions import PartedTable

# Record numbers of one part.
PART_RECORDS = 1_000_000

HISTORY_SCHEMA = T.StructType([
    T.StructField("cicid", T.DoubleType()), T.StructField("version_no", T.IntegerType()), *schemas.RAW_SCHEMA.fields[1:],
    T.StructField("src_file", T.StringType()), T.StructField("valid_from", T.TimestampNTZType()), T.StructField("valid_to", T.TimestampNTZType())])


def _part(cicid: str = "cicid") -> Column:
    return F.floor(F.col(cicid) / PART_RECORDS).cast("string")


def _parts_of(rows: DataFrame) -> list[str]:
    return [r.part for r in rows.select(_part().alias("part")).distinct().collect()]


def current_table(spark: SparkSession, root: str) -> PartedTable:
    """The latest version of every record, with the file that it came from."""
    return PartedTable(spark, root, schemas.ARRIVALS_SCHEMA)


def merge_current(table: PartedTable, arrivals: DataFrame) -> None:
    """Merge extract files into the table; later versions replace earlier ones, and merging again changes nothing."""
    known = arrivals.where(F.col("cicid").isNotNull() & ~F.isnan("cicid"))
    parts = _parts_of(known)
    table.replace(current_records(table.read(parts).unionByName(known.select(*schemas.ARRIVALS_SCHEMA.fieldNames()))), _part(), parts)


def history_table(spark: SparkSession, root: str) -> PartedTable:
    """Every version of every record with the period in which it was current."""
    return PartedTable(spark, root, HISTORY_SCHEMA)


def merge_history(table: PartedTable, arrivals: DataFrame) -> None:
    """Merge extract files, in landing order, into the history of record versions.

    A version that differs from the current one closes its period and opens a
    new one; an equal one changes nothing. Of several versions in one file the
    smallest counts (column by column, NULL first). Files that landed before
    the current version of a record leave that record alone, so that merging a
    file again changes nothing.
    """
    raw = schemas.RAW_COLUMNS
    known = nan_to_null(arrivals.select(*raw, "src_file", "landed_at")).where(F.col("cicid").isNotNull())
    parts = _parts_of(known)
    held = table.read(parts)
    # The open period of each record and the versions delivered since, side by side.
    delivered = known.select("cicid", F.col("landed_at").alias("valid_from"), "src_file", F.struct(*raw).alias("version"),
                             F.lit(None).cast("int").alias("version_no"))
    open_now = held.where(F.col("valid_to").isNull()).select("cicid", "valid_from", "src_file", F.struct(*raw).alias("version"), "version_no")
    # A record with a single row has one period, which opens or stays as it is; only the others have to meet.
    rows = open_now.unionByName(delivered)
    alone, several = split_repeated(rows, "cicid") or (rows.limit(0), rows)
    opened = F.col("version_no").isNotNull()
    smallest = several.where(~opened).groupBy("cicid", "valid_from", "src_file", "version_no").agg(F.min("version").alias("version"))
    record = Window.partitionBy("cicid")
    in_order = record.orderBy("valid_from", "src_file", F.col("version_no").isNull())
    since = F.max(F.when(opened, F.struct("valid_from", "src_file"))).over(record)
    steps = (several.where(opened).unionByName(smallest).withColumn("since", since)
             .where(opened | F.col("since").isNull() | (F.struct("valid_from", "src_file") > F.col("since")))
             .withColumn("before", F.lag("version").over(in_order))
             .where(F.col("before").isNull() | ~F.col("version").eqNullSafe(F.col("before"))))
    first = F.coalesce(F.max("version_no").over(record), F.lit(1))
    columns = [*(F.col(f"version.{c}").alias(c) for c in raw[1:]), "src_file", "valid_from"]
    periods = steps.select("cicid", (first + F.row_number().over(in_order) - 1).alias("version_no"), *columns,
                           F.lead("valid_from").over(in_order).alias("valid_to"))
    single = alone.select("cicid", F.coalesce("version_no", F.lit(1)).alias("version_no"), *columns,
                          F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    table.replace(held.where(F.col("valid_to").isNotNull()).unionByName(periods).unionByName(single), _part(), parts)


# ---------------------------------------------------------------- jobs over a tables folder

def arrival_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered version of each record: the archive merged at once, then the latest file as a new delivery."""
    arrivals = read_inputs(spark, tables_dir).arrivals
    table = history_table(spark, new_work_dir(spark, "record-history") + "/records")
    latest = arrivals.agg(F.max(F.struct("landed_at", "src_file")).alias("last")).first()["last"]
    if latest is not None:
        is_latest = F.col("src_file") == latest.src_file
        merge_history(table, arrivals.where(~is_latest))
        merge_history(table, arrivals.where(is_latest))
    return table.read()
