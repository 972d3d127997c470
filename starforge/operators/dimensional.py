"""Insert-only dimension and fact loading with stable surrogate keys.

A dimension is described by a ``DimensionSpec``: its natural key, its
attributes and, unless the key itself is the id, the id column. Loading
never changes a stored row: new natural keys get ids after the largest
stored one, consecutive in natural-key order within the batch.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def new_rows(incoming: DataFrame, existing: DataFrame, key: str,
             existing_key: str | None = None, null_aware: bool = False) -> DataFrame:
    """Rows of ``incoming`` whose ``key`` is not stored in ``existing``.

    Default (``left_anti``): a NULL key is never equal to anything, so it is
    kept. ``null_aware=True`` follows SQL ``NOT IN``: a NULL among the stored
    keys keeps nothing, and a NULL incoming key is dropped unless nothing is
    stored. The stored keys are never broadcast unchecked: the anti join is
    planned by size, and the NULL rules use two scalar subqueries.
    """
    existing_key = existing_key or key
    stored = existing.select(F.col(existing_key).alias("_stored_key"))
    kept = incoming.join(stored, F.col(key) == F.col("_stored_key"), "left_anti")
    if not null_aware:
        return kept
    n_stored = stored.select(F.count(F.lit(1))).scalar()
    n_null = stored.select(F.count_if(F.col("_stored_key").isNull())).scalar()
    return kept.where((n_stored == 0) | ((n_null == 0) & F.col(key).isNotNull()))


def surrogate_keys(new: DataFrame, order_by: list[str], id_col: str, start: Column | int,
                   partitioned: bool = False) -> DataFrame:
    """Give each row of ``new`` a consecutive integer id after ``start``, in ``order_by`` order.

    By default one ordered window numbers the rows: right for the new keys
    of a dimension over a bounded domain (visa types, days, codes), which
    stay in the thousands however many arrivals a batch holds. With
    ``partitioned=True`` rows are range partitioned on the order columns;
    each partition counts its rows, the counts become running offsets (one
    small row per partition) and every row gets ``start + offset +
    position``, so no single task holds all rows.
    """
    start_col = start if isinstance(start, Column) else F.lit(start)
    if not partitioned:
        position = F.row_number().over(Window.orderBy(*order_by))
        return new.withColumn(id_col, (start_col + position).cast("int"))
    ranged = new.repartitionByRange(*order_by).withColumn("_part", F.spark_partition_id())
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    position = F.row_number().over(Window.partitionBy("_part").orderBy(*order_by))
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(id_col, (start_col + F.col("_before") + position).cast("int"))
            .drop("_part", "_before"))


def max_id(existing: DataFrame, id_col: str) -> Column:
    """The largest stored id, or 0 for an empty table, as a scalar subquery."""
    return F.coalesce(existing.select(F.max(id_col)).scalar(), F.lit(0))


def one_per_key(rows: DataFrame, key: str, attrs: list[str], landed: tuple[str, ...] = ()) -> DataFrame:
    """One row per non-NULL key; when attributes conflict, the smallest tuple wins.

    With ``landed``, columns that order the rows' batches, that is the smallest
    tuple of the first batch with the key, and the columns are returned too.

    Tuples compare attribute by attribute, NULL before any value, strings by
    Unicode code point. Partial aggregation runs before the shuffle.
    """
    attrs = [*landed, *attrs]
    if not attrs:
        return rows.select(key).where(F.col(key).isNotNull()).distinct()
    best = F.min(F.struct(*[F.col(a) for a in attrs])).alias("_best")
    return (rows.where(F.col(key).isNotNull()).groupBy(key).agg(best)
            .select(key, *[F.col(f"_best.{a}").alias(a) for a in attrs]))


@dataclass(frozen=True)
class DimensionSpec:
    """How a staged column set maps onto one dimension table."""

    table: str
    key: str                      # natural key column in the dimension
    attrs: list[str] = field(default_factory=list)
    id_col: str | None = None     # None when the natural key is the id
    columns: list[str] = field(default_factory=list)   # stored column order
    default: dict | None = None   # member added once, on the first load, after the batch's keys
    large: bool = False           # number new keys with range-partitioned offsets


def load_dimension(spec: DimensionSpec, candidates: DataFrame, existing: DataFrame,
                   landed: tuple[str, ...] = ()) -> DataFrame:
    """New rows for one dimension: unseen keys only, ids after the stored ones.

    ``candidates`` holds the key and attribute columns under the dimension's
    names, repeats allowed. NULL keys are never stored. A default member is
    added only while the stored dimension is empty and takes the id after
    the batch's own new keys. With ``landed``, columns that order several
    batches, keys get the ids that loading one batch after the other gives.
    """
    per_key = one_per_key(candidates, spec.key, spec.attrs, landed).withColumn("_default", F.lit(False))
    if spec.default is not None:
        first_load = existing.select(F.count(F.lit(1))).scalar() == 0
        member = per_key.sparkSession.createDataFrame(
            [tuple(spec.default[c] for c in [spec.key, *spec.attrs])], [spec.key, *spec.attrs])
        member = (member.where(first_load).withColumn("_default", F.lit(True))
                  .join(per_key.select(spec.key), spec.key, "left_anti"))
        per_key = per_key.unionByName(member)
    fresh = new_rows(per_key, existing, spec.key)
    if spec.id_col is not None:
        fresh = surrogate_keys(fresh, ["_default", *landed, spec.key], spec.id_col, max_id(existing, spec.id_col),
                               partitioned=spec.large)
    return fresh.select(*spec.columns)
