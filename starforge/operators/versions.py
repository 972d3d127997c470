"""Record versions across extract files: current versions, exact repeats and conflicts.

Every operator here groups by record number (``cicid``). Rows are hash
partitioned on ``cicid`` once; the per-version and per-record aggregates,
and the joins between them, all reuse that partitioning, so the raw rows
cross the network a single time. Current versions only move the rows of
records that were delivered more than once. ``cicid`` values repeat only
rarely, so no key is hot; NULL record numbers are filtered out before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge import schemas
from starforge.config import stored_once
from starforge.functions.codes import nan_to_null

# Most repeated keys that are sent to every executor (one number each).
REPEATED_KEY_LIMIT = 5_000_000


def landing_order() -> list:
    """Extract files merge in ascending ``landed_at``, then ``src_file``."""
    return [F.col("landed_at"), F.col("src_file")]


def first_of_each(rows: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """The first row of every ``key`` in the given order.

    Most keys have one row, so rows are sorted once, after they moved. A filter
    on ``row_number`` would sort them before as well, to drop next to nothing.
    """
    earlier = F.lag(F.lit(1)).over(Window.partitionBy(key).orderBy(*order))
    return rows.withColumn("_earlier", earlier).where(F.col("_earlier").isNull()).drop("_earlier")


def split_repeated(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame] | None:
    """(rows whose ``key`` occurs once, all other rows), or None when too many keys repeat.

    Only the keys are shuffled to count them. The repeated ones are stored in
    the work folder and sent to every executor, so that rows that are alone
    can stay where they are. Keys are compared by hash: at worst, some rows
    that are alone are among the others. NULL keys count as a key.
    """
    hashed = F.xxhash64(key)
    repeated = stored_once(rows.groupBy(hashed.alias("_repeated")).agg(F.count(F.lit(1)).alias("n"))
                           .where(F.col("n") > 1).select("_repeated"), "repeated-keys")
    if repeated.count() > REPEATED_KEY_LIMIT:
        return None
    return (rows.join(F.broadcast(repeated), hashed == F.col("_repeated"), "left_anti"),
            rows.join(F.broadcast(repeated), hashed == F.col("_repeated"), "left_semi"))


def current_records(arrivals: DataFrame) -> DataFrame:
    """The latest version of every record, as if files merged by cicid in landing order.

    One row per non-NULL ``cicid``: the row from its latest file (largest
    ``landed_at``, then ``src_file``). When that file holds several versions,
    the smallest by the 28 raw columns in order, NULL first. NaN is NULL.
    Merging a file twice changes nothing, since a file's rows are compared
    with themselves.
    """
    rows = nan_to_null(arrivals.select(*schemas.RAW_COLUMNS, "src_file", "landed_at")).where(F.col("cicid").isNotNull())
    order = [F.col("landed_at").desc(), F.col("src_file").desc()] + [F.col(c).asc_nulls_first() for c in schemas.RAW_COLUMNS]
    split = split_repeated(rows, "cicid")
    if split is None:
        return first_of_each(rows, "cicid", order)
    once, repeated = split
    return once.unionByName(first_of_each(repeated, "cicid", order))


def _by_record(arrivals: DataFrame, *extra: str) -> DataFrame:
    return (arrivals.select(*schemas.RAW_COLUMNS, *extra)
            .where(F.col("cicid").isNotNull())
            .repartition("cicid"))


def exact_duplicates(arrivals: DataFrame) -> DataFrame:
    """Record numbers delivered more than once with identical content.

    ``extra_copies`` = rows minus distinct 28-column versions (NULL equals
    NULL, NaN equals NaN); ``files`` = distinct extract files of its rows.
    """
    rows = _by_record(arrivals, "src_file")
    per_version = rows.groupBy(*schemas.RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_record = (per_version.groupBy("cicid")
                  .agg((F.sum("n") - F.count(F.lit(1))).alias("extra_copies"))
                  .where(F.col("extra_copies") > 0))
    files = rows.groupBy("cicid").agg(F.count_distinct("src_file").alias("files"))
    return per_record.join(files, "cicid").select("cicid", "extra_copies", "files")


def conflicting_records(arrivals: DataFrame) -> DataFrame:
    """Record numbers delivered with two or more distinct 28-column versions."""
    rows = _by_record(arrivals, "landed_at")
    per_version = rows.groupBy(*schemas.RAW_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"), F.min("landed_at").alias("lo"), F.max("landed_at").alias("hi"))
    return (per_version.groupBy("cicid")
            .agg(F.count(F.lit(1)).alias("versions"), F.sum("n").alias("copies"),
                 F.min("lo").alias("first_landed_at"), F.max("hi").alias("last_landed_at"))
            .where(F.col("versions") >= 2))


def first_seen_records(arrivals: DataFrame) -> DataFrame:
    """The first delivered version of every record: its earliest file, smallest version there."""
    rows = nan_to_null(arrivals.select(*schemas.RAW_COLUMNS, "src_file", "landed_at")).where(F.col("cicid").isNotNull())
    order = [F.col("landed_at").asc(), F.col("src_file").asc()] + [F.col(c).asc_nulls_first() for c in schemas.RAW_COLUMNS]
    w = Window.partitionBy("cicid").orderBy(*order)
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
