"""Declared schemas of the raw extracts, the cleaned batch, staging and the star."""

from __future__ import annotations

from pyspark.sql import types as T

D = T.DoubleType()
S = T.StringType()

# The 28 columns of a raw arrival extract, in file order.
RAW_FIELDS: list[tuple[str, T.DataType]] = [
    ("cicid", D), ("i94yr", D), ("i94mon", D), ("i94cit", D), ("i94res", D),
    ("i94port", S), ("arrdate", D), ("i94mode", D), ("i94addr", S), ("depdate", D),
    ("i94bir", D), ("i94visa", D), ("count", D), ("dtadfile", S), ("visapost", S),
    ("occup", S), ("entdepa", S), ("entdepd", S), ("entdepu", S), ("matflag", S),
    ("biryear", D), ("dtaddto", S), ("gender", S), ("insnum", S), ("airline", S),
    ("admnum", D), ("fltno", S), ("visatype", S),
]
RAW_COLUMNS = [name for name, _ in RAW_FIELDS]
DOUBLE_COLUMNS = [name for name, t in RAW_FIELDS if t == D]
TEXT_COLUMNS = [name for name, t in RAW_FIELDS if t == S]

# Where each landed row came from: the extract file and when it landed.
LINEAGE_FIELDS: list[tuple[str, T.DataType]] = [
    ("src_file", S), ("landed_at", T.TimestampNTZType()),
]

# Columns added by cleaning, in order.
CLEAN_FIELDS: list[tuple[str, T.DataType]] = [
    ("usa_states", S), ("country", S), ("converted_date", T.TimestampNTZType()),
    ("string_date", S), ("year", T.LongType()), ("month", T.LongType()),
    ("country_code", T.LongType()),
]
CLEAN_COLUMNS = [name for name, _ in CLEAN_FIELDS]


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMA = _struct(RAW_FIELDS)
ARRIVALS_SCHEMA = _struct(RAW_FIELDS + LINEAGE_FIELDS)
CLEANED_SCHEMA = _struct(RAW_FIELDS + LINEAGE_FIELDS + CLEAN_FIELDS)
STAGING_SCHEMA = _struct(RAW_FIELDS + CLEAN_FIELDS)
STAGING_COLUMNS = RAW_COLUMNS + CLEAN_COLUMNS

# Declared text widths of the staging table: every text column is
# varchar(254) except gender, which is varchar(1).
TEXT_LIMIT = 254
TEXT_LIMITS = {c: (1 if c == "gender" else TEXT_LIMIT) for c in TEXT_COLUMNS + ["usa_states", "country", "string_date"]}

DEMOGRAPHICS_FIELDS: list[tuple[str, T.DataType]] = [
    ("city", S), ("state", S), ("median_age", D), ("male_population", D),
    ("female_population", D), ("total_population", T.IntegerType()),
    ("number_of_veterans", D), ("foreign_born", D), ("average_household_size", D),
    ("state_code", S), ("race", S), ("count", T.IntegerType()),
]
DEMOGRAPHICS_SCHEMA = _struct(DEMOGRAPHICS_FIELDS)
DEMOGRAPHICS_COLUMNS = [n for n, _ in DEMOGRAPHICS_FIELDS]

STATE_CODES_SCHEMA = _struct([("state_code", S), ("state_name", S)])
COUNTRY_CODES_SCHEMA = _struct([("country_code", T.LongType()), ("country_name", S)])

I = T.IntegerType()
DIM_VISA_SCHEMA = _struct([("visa_id", I), ("visa_type", S)])
DIM_DATE_SCHEMA = _struct([("date_id", I), ("immigration_date", S), ("month", D), ("year", D)])
DIM_USA_STATE_SCHEMA = _struct([("usa_state_id", I), ("state_code", S), ("state", S)])
DIM_COUNTRY_SCHEMA = _struct([("country_id", I), ("country", S)])
FACT_SCHEMA = _struct([("cicid", D), ("country_id", I), ("usa_state_id", I), ("date_id", I), ("visa_id", I)])

# Facts are stored together with the batch that each came from.
STORED_FACT_SCHEMA = _struct([*((f.name, f.dataType) for f in FACT_SCHEMA.fields), ("first_loaded_file", S)])

STAR_SCHEMAS = {
    "dim_visa": DIM_VISA_SCHEMA,
    "dim_date": DIM_DATE_SCHEMA,
    "dim_usa_state": DIM_USA_STATE_SCHEMA,
    "dim_country": DIM_COUNTRY_SCHEMA,
    "fact_immigration": FACT_SCHEMA,
}
