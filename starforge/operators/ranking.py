"""Grouped counting, ranking and top-k with ties."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def group_count(df: DataFrame, keys: list[str], out: str = "arrivals") -> DataFrame:
    """Rows per key combination; NULL keys form their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def rank_in_group(df: DataFrame, partition: list[str], order: str, out: str = "rnk") -> DataFrame:
    """Rank rows within each partition by ``order`` descending; ties share a rank, gaps follow."""
    w = Window.partitionBy(*partition).orderBy(F.col(order).desc())
    return df.withColumn(out, F.rank().over(w))


def top_per_group(df: DataFrame, partition: list[str], order: str, k: int, out: str = "rnk") -> DataFrame:
    """Rows ranked ``k`` or better within their partition, every tie at the cut kept.

    Filtering directly on the rank lets Spark insert a per-partition group
    limit before the window's shuffle.
    """
    return rank_in_group(df, partition, order, out).where(F.col(out) <= k)


def share_of_group(df: DataFrame, partition: list[str], value: str, out: str = "share") -> DataFrame:
    """``value`` divided by its partition's total."""
    w = Window.partitionBy(*partition)
    return df.withColumn(out, F.col(value) / F.sum(value).over(w))
