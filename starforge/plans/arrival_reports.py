"""Reports over raw arrival extracts and over the current version of every record.

"Current records" are the latest version of each record number after the
extract files merge in landing order (``current_records``), cleaned as in
landing. Each report is a handful of narrow projections and one or two
partially aggregated shuffles; none joins large tables to each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.config import bounded_broadcast
from starforge.functions.codes import number_text
from starforge.functions.dates import date_to_string, not_nan, parse_mmddyyyy, sas_whole_day
from starforge.operators import quality, versions
from starforge.operators.cleaning import CLEANING_CTES_SQL, clean_arrivals
from starforge.operators.dimensional import new_rows
from starforge.operators.ranking import group_count, share_of_group, top_per_group
from starforge.plans.common import cleaned_arrivals, current_cleaned, inputs
from starforge import schemas


# ---------------------------------------------------------------- raw extracts

def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values (NULL, or NaN in number columns) per raw arrivals column."""
    return quality.null_profile(inputs(spark, tables_dir).arrivals)


def type_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position and type of every raw arrivals column, as stored in the files."""
    return quality.type_profile(spark.read.parquet(f"{tables_dir.rstrip('/')}/arrivals.parquet"))


def primary_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record numbers held by several raw rows, and the count of rows without one."""
    return quality.primary_key_check(inputs(spark, tables_dir).arrivals.select("cicid"), "cicid")


def validate_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows breaking each record rule."""
    return quality.validate_arrivals(inputs(spark, tables_dir).arrivals)


def exact_duplicate_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records delivered more than once with identical content."""
    return versions.exact_duplicates(inputs(spark, tables_dir).arrivals)


def conflicting_arrival_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records delivered with differing content, with version counts and landing span."""
    return versions.conflicting_records(inputs(spark, tables_dir).arrivals)


def repeat_admission_numbers_of(arrivals: DataFrame) -> DataFrame:
    """Admission numbers shared by two or more distinct record numbers."""
    pairs = (arrivals.select(not_nan("admnum").alias("admnum"), not_nan("cicid").alias("cicid"))
             .where(F.col("admnum").isNotNull() & F.col("cicid").isNotNull()).distinct())
    return (pairs.groupBy("admnum")
            .agg(F.count(F.lit(1)).alias("records"), F.min("cicid").alias("first_cicid"),
                 F.max("cicid").alias("last_cicid"))
            .where(F.col("records") >= 2))


def repeat_admission_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeat_admission_numbers_of(inputs(spark, tables_dir).arrivals)


def first_seen_visa_types_of(arrivals: DataFrame) -> DataFrame:
    """When each exact visa type value first appeared, by arrival day and by landing."""
    return (arrivals.where(F.col("visatype").isNotNull())
            .groupBy("visatype")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.date_format(F.min(sas_whole_day("arrdate")), "yyyy-MM-dd").alias("first_arrival"),
                 F.min("landed_at").alias("first_landed_at")))


def first_seen_visa_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_seen_visa_types_of(inputs(spark, tables_dir).arrivals)


def extract_inventory_of(arrivals: DataFrame, late_after_days: int = 40) -> DataFrame:
    """One summary row per landed extract file."""
    day = sas_whole_day("arrdate")
    late = F.date_diff(F.to_date("landed_at"), day) > late_after_days
    return (arrivals.groupBy("src_file")
            .agg(F.min("landed_at").alias("landed_at"),
                 F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("cicid").alias("distinct_cicid"),
                 F.count_if(F.col("cicid").isNull()).alias("null_cicid_rows"),
                 F.date_format(F.min(day), "yyyy-MM-dd").alias("first_arrival"),
                 F.date_format(F.max(day), "yyyy-MM-dd").alias("last_arrival"),
                 F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows")))


def extract_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_inventory_of(inputs(spark, tables_dir).arrivals)


def unmapped_codes_of(arrivals: DataFrame, state_codes: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Raw state and country codes that cleaning turns into ``Other``, with row counts."""
    states = (arrivals.select("i94addr")
              .join(bounded_broadcast(state_codes.select(F.col("state_code").alias("i94addr"))), "i94addr", "left_anti")
              .groupBy(F.col("i94addr").alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit("state").alias("code_type"), "raw_value", "rows"))
    codes = country_codes.select(F.col("country_code").cast("double").alias("_code"))
    res = arrivals.select(not_nan("i94res").alias("i94res"))
    countries = (res.join(bounded_broadcast(codes), F.col("i94res") == F.col("_code"), "left_anti")
                 .groupBy(number_text("i94res").alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))
                 .select(F.lit("country").alias("code_type"), "raw_value", "rows"))
    return states.unionByName(countries)


def unmapped_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = inputs(spark, tables_dir)
    return unmapped_codes_of(t.arrivals, t.state_codes, t.country_codes)


def new_arrival_keys_of(arrivals: DataFrame, cut: str = "2017-01-01", null_aware: bool = False) -> DataFrame:
    """Rows landed on or after ``cut`` whose record number was not stored before it."""
    landed = F.col("landed_at") >= F.lit(cut).cast("timestamp_ntz")
    incoming = arrivals.where(landed)
    existing = arrivals.where(~landed).select("cicid")
    return new_rows(incoming, existing, "cicid", null_aware=null_aware).select(
        *schemas.RAW_COLUMNS, "src_file", "landed_at")


def new_arrival_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return new_arrival_keys_of(inputs(spark, tables_dir).arrivals)


# ---------------------------------------------------------------- current records

def upsert_current_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest version of each record, merged file by file in landing order."""
    return versions.current_records(inputs(spark, tables_dir).arrivals)


def daily_arrivals_by_port_of(current: DataFrame) -> DataFrame:
    """Records per port of entry and arrival day (NULL port its own group)."""
    return group_count(current.where(F.col("string_date").isNotNull()), ["i94port", "string_date"])


def daily_arrivals_by_port(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_arrivals_by_port_of(current_cleaned(spark, tables_dir))


def _day_number(col: str) -> F.Column:
    return F.unix_date(F.to_date(col))


def rolling_7day_by_port_of(daily: DataFrame) -> DataFrame:
    """Seven-calendar-day moving total per port, for each day the port had arrivals.

    A range frame over the day number counts missing days as zero without
    filling the calendar.
    """
    w = (Window.partitionBy("i94port").orderBy(_day_number("string_date"))
         .rangeBetween(-6, 0))
    return daily.withColumn("arrivals_7d", F.sum("arrivals").over(w))


def rolling_7day_by_port(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling_7day_by_port_of(daily_arrivals_by_port_of(current_cleaned(spark, tables_dir)))


def volume_anomalies_of(daily: DataFrame, lookback: int = 28, min_mean: float = 5.0, k: float = 3.0) -> DataFrame:
    """Port-days far above the port's level over the preceding ``lookback`` days.

    Days without arrivals count 0 from the port's first arrival day on: the
    window sums counts and squares over a range frame, and divides by the
    number of calendar days, so no calendar rows are generated.
    """
    d = daily.where(F.col("i94port").isNotNull()).withColumn("_day", _day_number("string_date"))
    port = Window.partitionBy("i94port")
    frame = port.orderBy("_day").rangeBetween(-lookback, -1)
    stats = (d.withColumn("_first", F.min("_day").over(port))
             .withColumn("_s", F.coalesce(F.sum("arrivals").over(frame), F.lit(0)).cast("double"))
             .withColumn("_s2", F.coalesce(F.sum(F.col("arrivals") * F.col("arrivals")).over(frame), F.lit(0)).cast("double")))
    mean = F.col("_s") / lookback
    var = F.greatest(F.col("_s2") / lookback - mean * mean, F.lit(0.0))
    out = (stats.where(F.col("_day") - F.col("_first") >= lookback)
           .withColumn("mean", mean).withColumn("sd", F.sqrt(var)))
    return (out.where((F.col("mean") >= min_mean) & (F.col("arrivals") > F.col("mean") + k * F.col("sd")))
            .select("i94port", "string_date", "arrivals", "mean", "sd"))


def volume_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return volume_anomalies_of(daily_arrivals_by_port_of(current_cleaned(spark, tables_dir)))


def port_to_state_flows_of(current: DataFrame) -> DataFrame:
    """Records per (port, cleaned state) with the port's share."""
    counts = group_count(current, ["i94port", "usa_states"])
    return share_of_group(counts, ["i94port"], "arrivals", "port_share")


def port_to_state_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return port_to_state_flows_of(current_cleaned(spark, tables_dir))


def city_figures(demographics: DataFrame, figures: list[str]) -> DataFrame:
    """One row per distinct (city, state_code) with a non-NULL code; each figure the
    largest non-NULL value among the city's rows."""
    return (demographics.where(F.col("state_code").isNotNull())
            .groupBy("city", "state_code").agg(*[F.max(f).alias(f) for f in figures]))


def arrivals_per_capita_by_state_of(current: DataFrame, demographics: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Records residing in each state per thousand city residents."""
    population = (city_figures(demographics, ["total_population"])
                  .groupBy("state_code").agg(F.sum("total_population").cast("long").alias("population")))
    arrivals = group_count(current, ["usa_states"]).withColumnRenamed("usa_states", "state_code")
    states = state_codes.select("state_code").join(population, "state_code")
    out = states.join(arrivals, "state_code", "left").fillna(0, ["arrivals"])
    per = F.when(F.col("population") > 0, F.lit(1000.0) * F.col("arrivals") / F.col("population"))
    return out.select("state_code", F.col("arrivals").cast("long"), "population", per.alias("per_1000"))


def arrivals_per_capita_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = inputs(spark, tables_dir)
    return arrivals_per_capita_by_state_of(current_cleaned(spark, tables_dir), t.demographics, t.state_codes)


def stays(current: DataFrame) -> DataFrame:
    """Departed records with ``stay`` = depdate - arrdate days (non-negative)."""
    s = F.col("depdate") - F.col("arrdate")
    return (current.where(F.col("depdate").isNotNull() & F.col("arrdate").isNotNull()
                          & (F.col("depdate") >= F.col("arrdate")))
            .withColumn("stay", s))


def stay_length_by_visa_of(current: DataFrame) -> DataFrame:
    """Stays per visa type: count, mean, interpolated median and longest."""
    return (stays(current).groupBy("visatype")
            .agg(F.count(F.lit(1)).alias("stays"), F.avg("stay").alias("mean_days"),
                 F.median("stay").alias("median_days"), F.max("stay").alias("max_days")))


def stay_length_by_visa(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stay_length_by_visa_of(current_cleaned(spark, tables_dir))


def overstays_of(current: DataFrame) -> DataFrame:
    """Records that departed after their admitted-until date, with days over."""
    until = parse_mmddyyyy("dtaddto")
    dep = sas_whole_day("depdate")
    return (current.where(until.isNotNull() & dep.isNotNull() & (dep > until))
            .select("cicid", "visatype", date_to_string(until).alias("admitted_until"),
                    F.date_diff(dep, until).cast("int").alias("days_over")))


def overstays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overstays_of(current_cleaned(spark, tables_dir))


def visitors_present_by_day_of(current: DataFrame, first: str = "2016-01-01", last: str = "2017-12-31") -> DataFrame:
    """Visitors in the country per state of residence and day, arrival and departure day included.

    Without a departure day a visitor stays to the end of the period. Records
    without an arrival day, or that leave before they arrive, are left out.
    Arrivals and departures are counted per day first, so what is summed in
    order holds a state's days and not its visitors.
    """
    start, end = F.lit(first).cast("date"), F.lit(last).cast("date")
    known = lambda name: F.when(~F.isnan(name), F.col(name))
    stays = (current.withColumns({"arrdate": known("arrdate"), "depdate": known("depdate")})
             .select("usa_states", sas_whole_day("arrdate").alias("came"), sas_whole_day("depdate").alias("left"))
             .where("came is not null and (left is null or left >= came)")
             .where((F.col("came") <= end) & F.coalesce(F.col("left") >= start, F.lit(True))))
    gone = F.date_add(F.least("left", end), 1)
    changes = (stays.select("usa_states", F.explode(F.array(
                   F.struct(F.greatest("came", start).alias("day"), F.lit(1).alias("n")),
                   F.struct(gone.alias("day"), F.lit(-1).alias("n")))).alias("change"))
               .groupBy("usa_states", "change.day").agg(F.sum("change.n").alias("n")))
    days = Window.partitionBy("usa_states").orderBy("day")
    return (changes.select("usa_states", "day", F.sum("n").over(days).alias("present"), F.lead("day").over(days).alias("next"))
            .where("present > 0")
            .select("usa_states", F.explode(F.sequence("day", F.date_sub("next", 1))).alias("day"), "present"))


def visitors_present_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitors_present_by_day_of(current_cleaned(spark, tables_dir))


def open_stays_by_visa_of(current: DataFrame, cutoff: str = "2018-01-01") -> DataFrame:
    """Records with no departure whose admission expired before ``cutoff``, per visa type."""
    until = parse_mmddyyyy("dtaddto")
    return (current.where(F.col("depdate").isNull() & (until < F.lit(cutoff).cast("date")))
            .groupBy("visatype")
            .agg(F.count(F.lit(1)).alias("open_stays"), date_to_string(F.min(until)).alias("oldest_until")))


def open_stays_by_visa(spark: SparkSession, tables_dir: str) -> DataFrame:
    return open_stays_by_visa_of(current_cleaned(spark, tables_dir))


def age_band(age: F.Column) -> F.Column:
    """Ten-year band of an age: '0-9' ... '80-89', '90+', 'unknown' for NULL or negative."""
    lo = (F.floor(age / 10) * 10).cast("int")
    return (F.when(age.isNull() | (age < 0), F.lit("unknown"))
            .when(age >= 90, F.lit("90+"))
            .otherwise(F.concat(lo.cast("string"), F.lit("-"), (lo + 9).cast("string"))))


def age_bands_by_country_of(current: DataFrame) -> DataFrame:
    return group_count(current.withColumn("band", age_band(F.col("i94bir"))), ["country_code", "band"])


def age_bands_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return age_bands_by_country_of(current_cleaned(spark, tables_dir))


def gender_mix_by_visa_of(current: DataFrame) -> DataFrame:
    counts = group_count(current, ["visatype", "gender"])
    return share_of_group(counts, ["visatype"], "arrivals")


def gender_mix_by_visa(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gender_mix_by_visa_of(current_cleaned(spark, tables_dir))


def airline_share_by_port_of(current: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` carriers with most records per port, ties kept, with their share."""
    counts = group_count(current.where(F.col("airline").isNotNull() & F.col("i94port").isNotNull()),
                         ["i94port", "airline"])
    shared = share_of_group(counts, ["i94port"], "arrivals")
    return (top_per_group(shared, ["i94port"], "arrivals", k)
            .select("i94port", "airline", "arrivals", F.col("rnk").cast("int"), "share"))


def airline_share_by_port(spark: SparkSession, tables_dir: str) -> DataFrame:
    return airline_share_by_port_of(current_cleaned(spark, tables_dir))


def citizenship_residence_mismatch_of(current: DataFrame) -> DataFrame:
    both = current.where(F.col("i94cit").isNotNull() & F.col("i94res").isNotNull()
                         & (F.col("i94cit") != F.col("i94res")))
    return group_count(both, ["i94cit", "i94res"])


def citizenship_residence_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return citizenship_residence_mismatch_of(current_cleaned(spark, tables_dir))


def weekday_profile_by_visa_of(current: DataFrame) -> DataFrame:
    """Records per visa type and ISO weekday (1 Monday ... 7 Sunday) of arrival."""
    weekday = (((F.dayofweek("converted_date") + 5) % 7) + 1).cast("int")
    return group_count(current.where(F.col("converted_date").isNotNull()).withColumn("weekday", weekday),
                       ["visatype", "weekday"])


def weekday_profile_by_visa(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekday_profile_by_visa_of(current_cleaned(spark, tables_dir))


# ---------------------------------------------------------------- cleaned rows

def sample_by_stratum(df: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A reproducible Bernoulli sample of every row at rate ``fraction``.

    Each row's fate is a hash of its content and the seed, so the sample does
    not depend on partitioning or task order and every stratum is sampled at
    the same rate; identical rows share their fate.
    """
    scale = 1_000_000
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns]), F.lit(scale))
    return df.where(h < F.lit(int(round(fraction * scale))))


def sample_arrivals_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About one percent of cleaned rows in every state, reproducibly."""
    return sample_by_stratum(cleaned_arrivals(spark, tables_dir))


def land_arrivals_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All arrivals cleaned (the rows landing writes), without writing them."""
    t = inputs(spark, tables_dir)
    return clean_arrivals(t.arrivals, t.state_codes, t.country_codes)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_RAW = ", ".join(f'"{c}"' for c in schemas.RAW_COLUMNS)
_CTES = CLEANING_CTES_SQL

PRIMARY_KEY_CHECK_SQL = """
SELECT cicid, count(*) AS n FROM arrivals GROUP BY cicid HAVING count(*) > 1 OR cicid IS NULL"""

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL"
    + (f" OR isnan(\"{c}\")" if c in schemas.DOUBLE_COLUMNS else "") + ") AS null_count FROM arrivals"
    for c in schemas.RAW_COLUMNS + ["src_file", "landed_at"])

EXACT_DUPLICATE_ARRIVALS_SQL = f"""
WITH versions AS (
  SELECT {_RAW}, count(*) AS n FROM arrivals WHERE cicid IS NOT NULL GROUP BY ALL),
per_record AS (
  SELECT cicid, sum(n) - count(*) AS extra_copies FROM versions GROUP BY cicid)
SELECT p.cicid, p.extra_copies, f.files
FROM per_record p
JOIN (SELECT cicid, count(DISTINCT src_file) AS files FROM arrivals WHERE cicid IS NOT NULL GROUP BY cicid) f
  USING (cicid)
WHERE p.extra_copies > 0"""

CONFLICTING_ARRIVAL_RECORDS_SQL = f"""
WITH versions AS (
  SELECT {_RAW}, count(*) AS n, min(landed_at) AS lo, max(landed_at) AS hi
  FROM arrivals WHERE cicid IS NOT NULL GROUP BY ALL)
SELECT cicid, count(*) AS versions, sum(n) AS copies, min(lo) AS first_landed_at, max(hi) AS last_landed_at
FROM versions GROUP BY cicid HAVING count(*) >= 2"""

REPEAT_ADMISSION_NUMBERS_SQL = """
WITH pairs AS (
  SELECT DISTINCT admnum, cicid FROM arrivals
  WHERE admnum IS NOT NULL AND NOT isnan(admnum) AND cicid IS NOT NULL AND NOT isnan(cicid))
SELECT admnum, count(*) AS records, min(cicid) AS first_cicid, max(cicid) AS last_cicid
FROM pairs GROUP BY admnum HAVING count(*) >= 2"""

FIRST_SEEN_VISA_TYPES_SQL = """
SELECT visatype, count(*) AS rows,
       strftime(min(DATE '1960-01-01' + CAST(floor(CASE WHEN isnan(arrdate) THEN NULL ELSE arrdate END) AS INTEGER)), '%Y-%m-%d') AS first_arrival,
       min(landed_at) AS first_landed_at
FROM arrivals WHERE visatype IS NOT NULL GROUP BY visatype"""

EXTRACT_INVENTORY_SQL = """
WITH d AS (
  SELECT *, DATE '1960-01-01' + CAST(floor(CASE WHEN isnan(arrdate) THEN NULL ELSE arrdate END) AS INTEGER) AS day
  FROM arrivals)
SELECT src_file, min(landed_at) AS landed_at, count(*) AS rows, count(DISTINCT cicid) AS distinct_cicid,
       count(*) FILTER (WHERE cicid IS NULL) AS null_cicid_rows,
       strftime(min(day), '%Y-%m-%d') AS first_arrival, strftime(max(day), '%Y-%m-%d') AS last_arrival,
       count(*) FILTER (WHERE CAST(landed_at AS DATE) - day > 40) AS late_rows
FROM d GROUP BY src_file"""

UPSERT_CURRENT_ARRIVALS_SQL = f"{_CTES}\nSELECT {_RAW}, src_file, landed_at FROM current_rows"

DAILY_ARRIVALS_BY_PORT_SQL = f"""{_CTES}
SELECT i94port, string_date, count(*) AS arrivals FROM current_cleaned
WHERE string_date IS NOT NULL GROUP BY ALL"""

ROLLING_7DAY_BY_PORT_SQL = f"""{_CTES},
daily AS (SELECT i94port, string_date, count(*) AS arrivals FROM current_cleaned
          WHERE string_date IS NOT NULL GROUP BY ALL)
SELECT a.i94port, a.string_date, a.arrivals, sum(b.arrivals) AS arrivals_7d
FROM daily a JOIN daily b
  ON a.i94port IS NOT DISTINCT FROM b.i94port
 AND CAST(b.string_date AS DATE) BETWEEN CAST(a.string_date AS DATE) - 6 AND CAST(a.string_date AS DATE)
GROUP BY a.i94port, a.string_date, a.arrivals"""

PORT_TO_STATE_FLOWS_SQL = f"""{_CTES}
SELECT i94port, usa_states, count(*) AS arrivals,
       count(*) / sum(count(*)) OVER (PARTITION BY i94port) AS port_share
FROM current_cleaned GROUP BY i94port, usa_states"""

GENDER_MIX_BY_VISA_SQL = f"""{_CTES}
SELECT visatype, gender, count(*) AS arrivals,
       count(*) / sum(count(*)) OVER (PARTITION BY visatype) AS share
FROM current_cleaned GROUP BY visatype, gender"""

WEEKDAY_PROFILE_BY_VISA_SQL = f"""{_CTES}
SELECT visatype, CAST(isodow(converted_date) AS INTEGER) AS weekday, count(*) AS arrivals
FROM current_cleaned WHERE converted_date IS NOT NULL GROUP BY ALL"""

AGE_BANDS_BY_COUNTRY_SQL = f"""{_CTES}
SELECT country_code,
       CASE WHEN i94bir IS NULL OR i94bir < 0 THEN 'unknown'
            WHEN i94bir >= 90 THEN '90+'
            ELSE CAST(CAST(floor(i94bir / 10) * 10 AS INTEGER) AS VARCHAR) || '-'
                 || CAST(CAST(floor(i94bir / 10) * 10 + 9 AS INTEGER) AS VARCHAR) END AS band,
       count(*) AS arrivals
FROM current_cleaned GROUP BY ALL"""

CITIZENSHIP_RESIDENCE_MISMATCH_SQL = f"""{_CTES}
SELECT i94cit, i94res, count(*) AS arrivals FROM current_cleaned
WHERE i94cit IS NOT NULL AND i94res IS NOT NULL AND i94cit <> i94res GROUP BY ALL"""

STAY_LENGTH_BY_VISA_SQL = f"""{_CTES}
SELECT visatype, count(*) AS stays, avg(depdate - arrdate) AS mean_days,
       quantile_cont(depdate - arrdate, 0.5) AS median_days, max(depdate - arrdate) AS max_days
FROM current_cleaned
WHERE depdate IS NOT NULL AND arrdate IS NOT NULL AND depdate >= arrdate GROUP BY visatype"""

_UNTIL = ("CASE WHEN regexp_full_match(dtaddto, '[0-9]{8}') "
          "THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END")

OVERSTAYS_SQL = f"""{_CTES},
d AS (SELECT cicid, visatype, {_UNTIL} AS until,
             DATE '1960-01-01' + CAST(floor(depdate) AS INTEGER) AS dep FROM current_cleaned)
SELECT cicid, visatype, strftime(until, '%Y-%m-%d') AS admitted_until, CAST(dep - until AS INTEGER) AS days_over
FROM d WHERE until IS NOT NULL AND dep IS NOT NULL AND dep > until"""

OPEN_STAYS_BY_VISA_SQL = f"""{_CTES},
d AS (SELECT visatype, depdate, {_UNTIL} AS until FROM current_cleaned)
SELECT visatype, count(*) AS open_stays, strftime(min(until), '%Y-%m-%d') AS oldest_until
FROM d WHERE depdate IS NULL AND until < DATE '2018-01-01' GROUP BY visatype"""

ARRIVALS_PER_CAPITA_BY_STATE_SQL = f"""{_CTES},
cities AS (SELECT city, state_code, max(total_population) AS total_population
           FROM demographics WHERE state_code IS NOT NULL GROUP BY ALL),
pop AS (SELECT state_code, CAST(sum(total_population) AS BIGINT) AS population FROM cities GROUP BY ALL),
arr AS (SELECT usa_states AS state_code, count(*) AS arrivals FROM current_cleaned GROUP BY ALL)
SELECT s.state_code, COALESCE(a.arrivals, 0) AS arrivals, p.population,
       CASE WHEN p.population > 0 THEN 1000.0 * COALESCE(a.arrivals, 0) / p.population END AS per_1000
FROM state_codes s JOIN pop p USING (state_code) LEFT JOIN arr a USING (state_code)"""

UNMAPPED_CODES_SQL = """
SELECT 'state' AS code_type, i94addr AS raw_value, count(*) AS rows FROM arrivals
WHERE i94addr IS NULL OR i94addr NOT IN (SELECT state_code FROM state_codes) GROUP BY ALL
UNION ALL
SELECT 'country', CASE WHEN r = floor(r) THEN CAST(CAST(r AS BIGINT) AS VARCHAR) ELSE CAST(r AS VARCHAR) END, count(*)
FROM (SELECT CASE WHEN isnan(i94res) THEN NULL ELSE i94res END AS r FROM arrivals)
WHERE r IS NULL OR r NOT IN (SELECT CAST(country_code AS DOUBLE) FROM country_codes) GROUP BY ALL"""
