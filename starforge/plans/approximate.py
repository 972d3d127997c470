"""Approximate reports: distinct counts, quantiles, heavy hitters and sketch-based counts.

All of them aggregate with bounded per-group state (HyperLogLog++ registers,
quantile summaries or a count-min sketch), so a hot group does not grow the
state of the task that owns it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.operators.sketches import count_min_sketch, sketch_estimates
from starforge.plans.arrival_reports import stays
from starforge.plans.common import cleaned_arrivals, current_cleaned, inputs


def approx_distinct_admissions_by_port_of(arrivals: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct admission numbers per port (HyperLogLog++, relative sd ``rsd``)."""
    return (arrivals.where(F.col("admnum").isNotNull())
            .groupBy("i94port")
            .agg(F.approx_count_distinct("admnum", rsd).cast("long").alias("admissions")))


def approx_distinct_admissions_by_port(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_admissions_by_port_of(inputs(spark, tables_dir).arrivals)


def approx_stay_quantiles_of(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """50th, 90th and 99th percentile of stay length per visa type, rank error 1/accuracy."""
    q = F.percentile_approx("stay", [0.5, 0.9, 0.99], accuracy)
    return (stays(current).groupBy("visatype").agg(q.alias("_q"))
            .select("visatype", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_stay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_stay_quantiles_of(current_cleaned(spark, tables_dir))


def approx_top_ports_of(arrivals: DataFrame, share: float = 0.02) -> DataFrame:
    """Ports of entry carrying at least ``share`` of all rows.

    Port cardinality is small, so a partially aggregated count per port is
    as cheap as any sketch and its counts are exact, which meets any error
    bound; the total comes from the same aggregate.
    """
    counts = (arrivals.groupBy("i94port").agg(F.count(F.lit(1)).alias("arrivals"))
              .withColumn("_n", F.sum("arrivals").over(Window.partitionBy())))
    return (counts.where(F.col("i94port").isNotNull() & (F.col("arrivals") >= F.lit(share) * F.col("_n")))
            .select("i94port", "arrivals"))


def approx_top_ports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_ports_of(inputs(spark, tables_dir).arrivals)


STATE_VISA_KEYS = ["usa_states", "visatype"]


def approx_state_visa_counts_of(cleaned: DataFrame, width: int = 8192, depth: int = 8) -> DataFrame:
    """Arrivals per (cleaned state, visa type) estimated from a count-min sketch.

    Counts are never under-estimated. A pair is over-counted by more than
    ``t * n`` with probability at most ``(1 / (t * width)) ** depth``; with
    the defaults and t = 0.001 that is below 1e-7 per pair. Only pairs
    present in the input are reported.
    """
    keyed = cleaned.select(*STATE_VISA_KEYS)
    sketch = count_min_sketch(keyed, STATE_VISA_KEYS, width, depth)
    return sketch_estimates(sketch, keyed, STATE_VISA_KEYS, width, depth, "arrivals")


def approx_state_visa_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_state_visa_counts_of(cleaned_arrivals(spark, tables_dir))
