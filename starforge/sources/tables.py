"""Readers for the input tables: raw arrivals, demographics and the two lookups.

Every reader applies the declared schema, so a scan reads only the declared
columns and Catalyst can push filters and prune columns into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starforge import schemas


def _path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_arrivals(spark: SparkSession, path: str) -> DataFrame:
    """Raw arrival extracts: the 28 declared columns plus ``src_file`` and ``landed_at``."""
    return spark.read.schema(schemas.ARRIVALS_SCHEMA).parquet(path)


def read_demographics(spark: SparkSession, path: str) -> DataFrame:
    """City demographics with the twelve typed columns."""
    return spark.read.schema(schemas.DEMOGRAPHICS_SCHEMA).parquet(path)


def read_state_codes(spark: SparkSession, path: str) -> DataFrame:
    """The allowlist of state codes and their names."""
    return spark.read.schema(schemas.STATE_CODES_SCHEMA).parquet(path)


def read_country_codes(spark: SparkSession, path: str) -> DataFrame:
    """Residence and citizenship country codes and their names."""
    return spark.read.schema(schemas.COUNTRY_CODES_SCHEMA).parquet(path)


@dataclass(frozen=True)
class Inputs:
    """The four input tables of the arrivals star."""

    arrivals: DataFrame
    demographics: DataFrame
    state_codes: DataFrame
    country_codes: DataFrame


def read_inputs(spark: SparkSession, tables_dir: str) -> Inputs:
    """Read ``arrivals``, ``demographics``, ``state_codes`` and ``country_codes`` from a folder."""
    return Inputs(
        arrivals=read_arrivals(spark, _path(tables_dir, "arrivals")),
        demographics=read_demographics(spark, _path(tables_dir, "demographics")),
        state_codes=read_state_codes(spark, _path(tables_dir, "state_codes")),
        country_codes=read_country_codes(spark, _path(tables_dir, "country_codes")),
    )
