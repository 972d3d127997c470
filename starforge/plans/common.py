"""Shared inputs of the job plans: cleaned arrivals, current records and the star.

Each function takes the folder holding the input tables and returns lazy
DataFrames; the only eager step is writing the staged batch to the shared
work folder, which cuts lineage before the dimensions and the fact read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.config import new_work_dir
from starforge.operators import star as star_ops
from starforge.operators.cleaning import clean_arrivals
from starforge.operators.versions import current_records
from starforge.sources.tables import Inputs, read_inputs


def inputs(spark: SparkSession, tables_dir: str) -> Inputs:
    return read_inputs(spark, tables_dir)


def cleaned_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw arrival row, cleaned (37 columns)."""
    t = inputs(spark, tables_dir)
    return clean_arrivals(t.arrivals, t.state_codes, t.country_codes)


def current_cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest version of every record (by cicid), cleaned."""
    t = inputs(spark, tables_dir)
    return clean_arrivals(current_records(t.arrivals), t.state_codes, t.country_codes)


def star_from_empty(spark: SparkSession, tables_dir: str) -> star_ops.Star:
    """The star one load of all arrivals builds from empty, read back from storage.

    Runs the same staging rules, dimension loads and fact load as
    ``run_star_load`` into a fresh folder under the shared work root (the
    landing copies are skipped), then returns the stored tables.
    """
    from starforge.plans.star_load import Zones, load_dimensions, load_fact
    from starforge.sources.star_store import StarStore

    t = inputs(spark, tables_dir)
    zones = Zones(new_work_dir(spark, "star"))
    store = StarStore(spark, zones.star)
    staged, _ = star_ops.split_staging(clean_arrivals(t.arrivals, t.state_codes, t.country_codes))
    store.overwrite("immigration_staging", staged)
    store.overwrite("usa_demographic_staging", t.demographics)
    load_dimensions(store)
    load_fact(store, zones, "all")
    return store.star()
