"""Count-min sketch as DataFrame operations.

A sketch is a small table of ``(row, bucket, count)`` cells: ``depth`` hash
rows of ``width`` buckets. Building one is a map-side partially aggregated
group-by on the cell, so it never holds more than ``depth * width`` rows
whatever the input size, and two sketches of the same shape merge by
summing cell counts. An estimate is the minimum of a key's ``depth`` cells:
never below the true count, and above it by more than ``e / width`` of all
rows with probability at most ``exp(-depth)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _cells(df: DataFrame, keys: list[str], width: int, depth: int) -> DataFrame:
    """One (row, bucket) cell per hash row for every input row, keys kept."""
    cells = F.array(*[
        F.struct(F.lit(i).alias("row"),
                 F.pmod(F.xxhash64(F.lit(1_000_003 * (i + 1)), *[F.col(k) for k in keys]), F.lit(width)).alias("bucket"))
        for i in range(depth)])
    return df.select(*keys, F.explode(cells).alias("_cell")).select(*keys, "_cell.row", "_cell.bucket")


def count_min_sketch(df: DataFrame, keys: list[str], width: int, depth: int) -> DataFrame:
    """The sketch of ``df`` over ``keys``: non-empty cells with their row counts."""
    return (_cells(df.select(*keys), keys, width, depth)
            .groupBy("row", "bucket").agg(F.count(F.lit(1)).alias("count")))


def sketch_estimates(sketch: DataFrame, keys_df: DataFrame, keys: list[str], width: int, depth: int,
                     out: str = "estimate") -> DataFrame:
    """Estimated counts for each distinct key of ``keys_df``: the minimum over its cells."""
    probes = _cells(keys_df.select(*keys).distinct(), keys, width, depth)
    return (probes.join(sketch, ["row", "bucket"], "left")
            .groupBy(*keys).agg(F.min(F.coalesce(F.col("count"), F.lit(0))).alias(out)))
