"""Cleaning of raw arrivals: state allowlist, country decode, dates and codes.

All of it is one narrow stage: two broadcast lookups (size-checked) and
column expressions, with no shuffle of the arrivals themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge import schemas
from starforge.config import bounded_broadcast
from starforge.functions.codes import double_to_long, nan_to_null
from starforge.functions.dates import date_to_string, sas_days_to_timestamp

OTHER = "Other"


def allowlist_join(df: DataFrame, col: str, allowed: DataFrame, allowed_col: str,
                   out: str, default: str = OTHER) -> DataFrame:
    """Add ``out`` = ``col`` when it exactly equals a value of ``allowed_col``, else ``default``.

    Case and blanks count; NULL becomes ``default``. The allowlist must hold
    each value once; it is joined as a size-checked broadcast.
    """
    keys = allowed.select(F.col(allowed_col).alias("_allowed_key")).where(F.col("_allowed_key").isNotNull())
    joined = df.join(bounded_broadcast(keys), F.col(col) == F.col("_allowed_key"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_allowed_key"), F.lit(default))).drop("_allowed_key")


def code_decode(df: DataFrame, col: str, lookup: DataFrame, code_col: str, name_col: str,
                out: str, default: str = OTHER) -> DataFrame:
    """Add ``out`` = the name whose code numerically equals ``col``, else ``default``.

    Codes compare as numbers: 101.0 matches 101 and 101.5 matches nothing.
    Lookup codes must be unique, which keeps one output row per input row.
    """
    names = lookup.select(F.col(code_col).cast("double").alias("_code"), F.col(name_col).alias("_name"))
    joined = df.join(bounded_broadcast(names), F.col(col) == F.col("_code"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_name"), F.lit(default))).drop("_code", "_name")


def clean_arrivals(raw: DataFrame, state_codes: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Clean arrival rows, keeping every row and input column.

    NaN becomes NULL in number columns. Added, in order: ``usa_states``
    (allowlisted ``i94addr`` or ``Other``), ``country`` (decoded ``i94res`` or
    ``Other``), ``converted_date`` (1960-01-01 plus ``arrdate`` days, no time
    zone), ``string_date`` (its ``yyyy-MM-dd``), ``year`` and ``month``
    (``i94yr``/``i94mon`` truncated) and ``country_code`` (``i94res`` truncated,
    -1 when missing).
    """
    in_cols = raw.columns
    df = nan_to_null(raw)
    df = allowlist_join(df, "i94addr", state_codes, "state_code", "usa_states")
    df = code_decode(df, "i94res", country_codes, "country_code", "country_name", "country")
    df = df.withColumn("converted_date", sas_days_to_timestamp("arrdate"))
    df = df.withColumns({
        "string_date": date_to_string("converted_date"),
        "year": double_to_long("i94yr"),
        "month": double_to_long("i94mon"),
        "country_code": F.coalesce(double_to_long("i94res"), F.lit(-1).cast("long")),
    })
    return df.select(*in_cols, *schemas.CLEAN_COLUMNS)


def _raw_select_sql() -> str:
    cols = []
    for name in schemas.RAW_COLUMNS + ["src_file", "landed_at"]:
        if name in schemas.DOUBLE_COLUMNS:
            cols.append(f'CASE WHEN isnan("{name}") THEN NULL ELSE "{name}" END AS "{name}"')
        else:
            cols.append(f'"{name}"')
    return ",\n         ".join(cols)


def _clean_sql(source: str) -> str:
    return f"""
  SELECT r.*,
         COALESCE(s.state_code, 'Other') AS usa_states,
         COALESCE(c.country_name, 'Other') AS country,
         TIMESTAMP '1960-01-01' + to_microseconds(CAST(round(r.arrdate * 86400000000) AS BIGINT)) AS converted_date,
         strftime(TIMESTAMP '1960-01-01' + to_microseconds(CAST(round(r.arrdate * 86400000000) AS BIGINT)), '%Y-%m-%d') AS string_date,
         CAST(trunc(r.i94yr) AS BIGINT) AS year,
         CAST(trunc(r.i94mon) AS BIGINT) AS month,
         COALESCE(CAST(trunc(r.i94res) AS BIGINT), -1) AS country_code
  FROM {source} r
  LEFT JOIN state_codes s ON r.i94addr = s.state_code
  LEFT JOIN country_codes c ON r.i94res = CAST(c.country_code AS DOUBLE)"""


# Reference SQL (DuckDB, over views named after the input tables): raw rows
# with NaN as NULL, the latest version of every record, and both cleaned.
# Each is a list of WITH-clause entries that report queries build on.
RAW_ROWS_SQL = f"raw_rows AS (\n  SELECT {_raw_select_sql()}\n  FROM arrivals)"
CURRENT_ROWS_SQL = (
    "current_rows AS (\n  SELECT * EXCLUDE (_rn) FROM (\n    SELECT *, row_number() OVER (PARTITION BY cicid ORDER BY "
    "landed_at DESC, src_file DESC, "
    + ", ".join(f'"{c}" ASC NULLS FIRST' for c in schemas.RAW_COLUMNS)
    + ") AS _rn\n    FROM raw_rows WHERE cicid IS NOT NULL) WHERE _rn = 1)")
CLEANED_ROWS_SQL = f"cleaned_rows AS ({_clean_sql('raw_rows')})"
CURRENT_CLEANED_SQL = f"current_cleaned AS ({_clean_sql('current_rows')})"
CLEANING_CTES_SQL = "WITH " + ",\n".join([RAW_ROWS_SQL, CURRENT_ROWS_SQL, CLEANED_ROWS_SQL, CURRENT_CLEANED_SQL])
