"""Analytical reports over the loaded star.

Every report starts from the fact aggregated on its integer ids (partial
aggregation before any shuffle), and only then joins the small,
size-checked dimensions to turn ids into names. The fact is never joined
row by row to a dimension it does not need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge import schemas
from starforge.config import bounded_broadcast
from starforge.operators.cleaning import CLEANING_CTES_SQL
from starforge.operators.ranking import rank_in_group, share_of_group, top_per_group
from starforge.operators.star import Star
from starforge.plans.common import star_from_empty


def _counts(fact: DataFrame, keys: list[str], out: str) -> DataFrame:
    return fact.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def _name(df: DataFrame, dim: DataFrame, id_col: str, cols: list[str], how: str = "inner") -> DataFrame:
    return df.join(bounded_broadcast(dim.select(id_col, *cols)), id_col, how)


# ---------------------------------------------------------------- visa by state

def visa_state_counts_of(star: Star) -> DataFrame:
    """Facts per (visa_type, state name); codes sharing a name count together."""
    by_ids = _counts(star.fact_immigration, ["visa_id", "usa_state_id"], "n")
    named = _name(_name(by_ids, star.dim_visa, "visa_id", ["visa_type"]),
                  star.dim_usa_state, "usa_state_id", ["state"])
    return named.groupBy("visa_type", "state").agg(F.sum("n").alias("agg_tot"))


def top_visa_by_state_of(star: Star) -> DataFrame:
    """The most common visa type per state name, every type tied for first kept."""
    ranked = rank_in_group(visa_state_counts_of(star), ["state"], "agg_tot", "agg_values")
    return ranked.where(F.col("agg_values") == 1).select("state", "visa_type")


def visa_rank_by_state_of(star: Star) -> DataFrame:
    """Every (state, visa_type) with its count and rank (ties share, gaps follow)."""
    ranked = rank_in_group(visa_state_counts_of(star), ["state"], "agg_tot", "agg_values")
    return ranked.select("state", "visa_type", "agg_tot", F.col("agg_values").cast("int"))


def visa_state_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored arrivals per visa type and state name."""
    return visa_state_counts_of(star_from_empty(spark, tables_dir)).select("visa_type", "state", "agg_tot")


def top_visa_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: the most common visa type per state, ties kept."""
    return top_visa_by_state_of(star_from_empty(spark, tables_dir))


def visa_rank_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank of every visa type within each state."""
    return visa_rank_by_state_of(star_from_empty(spark, tables_dir))


# ---------------------------------------------------------------- wide view

def star_wide_view_of(star: Star) -> DataFrame:
    """One denormalised row per fact with all four dimensions."""
    f = star.fact_immigration
    f = _name(f, star.dim_visa, "visa_id", ["visa_type"])
    f = _name(f, star.dim_usa_state, "usa_state_id", ["state_code", "state"])
    f = _name(f, star.dim_date, "date_id", ["immigration_date", "year", "month"])
    f = _name(f, star.dim_country, "country_id", ["country"])
    return f.select("cicid", "visa_type", "state_code", "state", "immigration_date",
                    "year", "month", "country_id", "country")


def star_wide_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Denormalised fact for analysts."""
    return star_wide_view_of(star_from_empty(spark, tables_dir))


# ---------------------------------------------------------------- countries

def top_countries_by_state_of(star: Star, k: int = 5) -> DataFrame:
    """The ``k`` residence countries sending the most facts to each state code, ties at the cut kept."""
    by_ids = _counts(star.fact_immigration, ["usa_state_id", "country_id"], "arrivals")
    named = _name(by_ids, star.dim_usa_state, "usa_state_id", ["state_code"])
    top = top_per_group(named, ["state_code"], "arrivals", k)
    return (_name(top, star.dim_country, "country_id", ["country"], "left")
            .select("state_code", "country_id", "country", "arrivals", F.col("rnk").cast("int")))


def top_countries_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_countries_by_state_of(star_from_empty(spark, tables_dir))


def visa_mix_by_country_of(star: Star) -> DataFrame:
    """Share of each visa type among each residence country's facts."""
    by_ids = _counts(star.fact_immigration, ["country_id", "visa_id"], "n")
    named = (_name(by_ids, star.dim_visa, "visa_id", ["visa_type"])
             .groupBy("country_id", "visa_type").agg(F.sum("n").alias("arrivals")))
    return share_of_group(named, ["country_id"], "arrivals").select("country_id", "visa_type", "arrivals", "share")


def visa_mix_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visa_mix_by_country_of(star_from_empty(spark, tables_dir))


def month_over_month_by_country_of(star: Star) -> DataFrame:
    """Facts per (country, arrival month) against the preceding calendar month."""
    by_ids = _counts(star.fact_immigration, ["country_id", "date_id"], "n")
    monthly = (_name(by_ids, star.dim_date, "date_id", ["immigration_date"])
               .groupBy("country_id", F.substring("immigration_date", 1, 7).alias("arrival_month"))
               .agg(F.sum("n").alias("arrivals")))
    month_start = F.to_date(F.concat(F.col("arrival_month"), F.lit("-01")))
    prev = monthly.select("country_id",
                          F.date_format(F.add_months(month_start, 1), "yyyy-MM").alias("arrival_month"),
                          F.col("arrivals").alias("prev_arrivals"))
    out = monthly.join(prev, ["country_id", "arrival_month"], "left").fillna(0, ["prev_arrivals"])
    change = F.when(F.col("prev_arrivals") != 0,
                    F.lit(100.0) * (F.col("arrivals") - F.col("prev_arrivals")) / F.col("prev_arrivals"))
    return out.select("country_id", "arrival_month", "arrivals",
                      F.col("prev_arrivals").cast("long"), change.alias("change_pct"))


def month_over_month_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return month_over_month_by_country_of(star_from_empty(spark, tables_dir))


# ---------------------------------------------------------------- states over time

def _state_day_counts(star: Star) -> DataFrame:
    by_ids = _counts(star.fact_immigration, ["usa_state_id", "date_id"], "n")
    named = _name(_name(by_ids, star.dim_usa_state, "usa_state_id", ["state_code"]),
                  star.dim_date, "date_id", ["immigration_date"])
    return named.groupBy("state_code", "immigration_date").agg(F.sum("n").alias("arrivals"))


def monthly_arrivals_by_state_of(star: Star) -> DataFrame:
    """Facts per state code and calendar month of arrival (yyyy-MM of the day)."""
    return (_state_day_counts(star)
            .groupBy("state_code", F.substring("immigration_date", 1, 7).alias("arrival_month"))
            .agg(F.sum("arrivals").alias("arrivals")))


def running_arrivals_by_state_of(star: Star) -> DataFrame:
    """Daily facts per state code with the running total since its first day."""
    w = Window.partitionBy("state_code").orderBy("immigration_date").rowsBetween(Window.unboundedPreceding, 0)
    return _state_day_counts(star).withColumn("running_total", F.sum("arrivals").over(w))


def busiest_day_per_state_of(star: Star) -> DataFrame:
    """The day or days with the most facts in each state code."""
    return (top_per_group(_state_day_counts(star), ["state_code"], "arrivals", 1)
            .select("state_code", "immigration_date", "arrivals"))


def monthly_arrivals_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_arrivals_by_state_of(star_from_empty(spark, tables_dir))


def running_arrivals_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running_arrivals_by_state_of(star_from_empty(spark, tables_dir))


def busiest_day_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return busiest_day_per_state_of(star_from_empty(spark, tables_dir))


# ---------------------------------------------------------------- cube

def arrivals_cube_of(star: Star) -> DataFrame:
    """Fact counts over every grouping set of (state, visa_type, arrival_month)."""
    by_ids = _counts(star.fact_immigration, ["usa_state_id", "visa_id", "date_id"], "n")
    named = _name(_name(_name(by_ids, star.dim_usa_state, "usa_state_id", ["state"]),
                        star.dim_visa, "visa_id", ["visa_type"]),
                  star.dim_date, "date_id", ["immigration_date"])
    finest = (named.groupBy("state", "visa_type",
                            F.substring("immigration_date", 1, 7).alias("arrival_month"))
              .agg(F.sum("n").alias("n")))
    return (finest.cube("state", "visa_type", "arrival_month")
            .agg(F.grouping_id().cast("int").alias("gid"), F.sum("n").cast("long").alias("arrivals"))
            .select("state", "visa_type", "arrival_month", "gid", "arrivals"))


def arrivals_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arrivals_cube_of(star_from_empty(spark, tables_dir))


# ---------------------------------------------------------------- integrity

def foreign_key_check_of(star: Star) -> DataFrame:
    """Fact rows per reference whose id is NULL or has no dimension row."""
    refs = [("country_id", star.dim_country), ("usa_state_id", star.dim_usa_state),
            ("date_id", star.dim_date), ("visa_id", star.dim_visa)]
    fact = star.fact_immigration
    out = None
    for key, dim in refs:
        known = dim.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
        orphans = (fact.select(key).join(bounded_broadcast(known), F.col(key) == F.col("_k"), "left_anti")
                   .agg(F.count(F.lit(1)).alias("orphans"))
                   .select(F.lit(key).alias("foreign_key"), "orphans"))
        out = orphans if out is None else out.unionByName(orphans)
    return out


def foreign_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return foreign_key_check_of(star_from_empty(spark, tables_dir))



# ---------------------------------------------------------------- reference SQL (DuckDB)

def _too_long_sql() -> str:
    return " OR ".join(f'COALESCE(length("{c}") > {n}, false)' for c, n in schemas.TEXT_LIMITS.items())


# The star a first load from empty builds, stated over natural values: ids
# are consecutive in natural-key order on a first load, so the smallest id
# tuple of a record is its smallest (country code, state code with Other
# last, day, visa type) tuple.
STAR_CTES_SQL = f"""{CLEANING_CTES_SQL},
staged_rows AS (SELECT * FROM cleaned_rows WHERE NOT ({_too_long_sql()})),
dim_states AS (
  SELECT state_code, CASE WHEN count(*) FILTER (WHERE state IS NULL) > 0 THEN NULL ELSE min(state) END AS state
  FROM demographics WHERE state_code IS NOT NULL GROUP BY state_code
  UNION ALL SELECT 'Other', 'Other'),
dim_countries AS (SELECT country_code AS country_id, min(country) AS country FROM staged_rows GROUP BY ALL),
dim_dates AS (
  SELECT string_date AS immigration_date, CAST(year AS DOUBLE) AS year, CAST(month AS DOUBLE) AS month FROM (
    SELECT string_date, year, month,
           row_number() OVER (PARTITION BY string_date ORDER BY year ASC NULLS FIRST, month ASC NULLS FIRST) AS _rn
    FROM staged_rows WHERE string_date IS NOT NULL) WHERE _rn = 1),
star_facts AS (
  SELECT cicid, CAST(country_code AS INTEGER) AS country_id, usa_states AS state_code,
         string_date AS immigration_date, visatype AS visa_type FROM (
    SELECT *, row_number() OVER (PARTITION BY cicid ORDER BY country_code, (usa_states = 'Other'), usa_states,
                                 string_date, visatype) AS _rn
    FROM staged_rows
    WHERE cicid IS NOT NULL AND visatype IS NOT NULL AND string_date IS NOT NULL
      AND usa_states IN (SELECT state_code FROM dim_states)) WHERE _rn = 1)"""

VISA_STATE_COUNTS_SQL = f"""{STAR_CTES_SQL}
SELECT f.visa_type, d.state, count(*) AS agg_tot
FROM star_facts f JOIN dim_states d USING (state_code) GROUP BY ALL"""

TOP_VISA_BY_STATE_SQL = f"""{STAR_CTES_SQL},
counts AS (SELECT f.visa_type, d.state, count(*) AS agg_tot
           FROM star_facts f JOIN dim_states d USING (state_code) GROUP BY ALL)
SELECT state, visa_type FROM (
  SELECT *, rank() OVER (PARTITION BY state ORDER BY agg_tot DESC) AS r FROM counts) WHERE r = 1"""

VISA_RANK_BY_STATE_SQL = f"""{STAR_CTES_SQL},
counts AS (SELECT f.visa_type, d.state, count(*) AS agg_tot
           FROM star_facts f JOIN dim_states d USING (state_code) GROUP BY ALL)
SELECT state, visa_type, agg_tot,
       CAST(rank() OVER (PARTITION BY state ORDER BY agg_tot DESC) AS INTEGER) AS agg_values
FROM counts"""

MONTHLY_ARRIVALS_BY_STATE_SQL = f"""{STAR_CTES_SQL}
SELECT state_code, substr(immigration_date, 1, 7) AS arrival_month, count(*) AS arrivals
FROM star_facts GROUP BY ALL"""

RUNNING_ARRIVALS_BY_STATE_SQL = f"""{STAR_CTES_SQL},
daily AS (SELECT state_code, immigration_date, count(*) AS arrivals FROM star_facts GROUP BY ALL)
SELECT state_code, immigration_date, arrivals,
       CAST(sum(arrivals) OVER (PARTITION BY state_code ORDER BY immigration_date
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total
FROM daily"""

BUSIEST_DAY_PER_STATE_SQL = f"""{STAR_CTES_SQL},
daily AS (SELECT state_code, immigration_date, count(*) AS arrivals FROM star_facts GROUP BY ALL)
SELECT state_code, immigration_date, arrivals FROM (
  SELECT *, max(arrivals) OVER (PARTITION BY state_code) AS top FROM daily) WHERE arrivals = top"""

TOP_COUNTRIES_BY_STATE_SQL = f"""{STAR_CTES_SQL},
counts AS (SELECT state_code, country_id, count(*) AS arrivals FROM star_facts GROUP BY ALL)
SELECT state_code, country_id, c.country, arrivals, rnk FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY state_code ORDER BY arrivals DESC) AS INTEGER) AS rnk FROM counts)
LEFT JOIN dim_countries c USING (country_id)
WHERE rnk <= 5"""

VISA_MIX_BY_COUNTRY_SQL = f"""{STAR_CTES_SQL}
SELECT country_id, visa_type, count(*) AS arrivals,
       count(*) / sum(count(*)) OVER (PARTITION BY country_id) AS share
FROM star_facts GROUP BY country_id, visa_type"""

STAR_WIDE_VIEW_SQL = f"""{STAR_CTES_SQL}
SELECT f.cicid, f.visa_type, f.state_code, s.state, f.immigration_date, d.year, d.month, f.country_id, c.country
FROM star_facts f
JOIN dim_states s USING (state_code)
JOIN dim_dates d USING (immigration_date)
JOIN dim_countries c USING (country_id)"""

MONTH_OVER_MONTH_BY_COUNTRY_SQL = f"""{STAR_CTES_SQL},
monthly AS (SELECT country_id, substr(immigration_date, 1, 7) AS arrival_month, count(*) AS arrivals
            FROM star_facts GROUP BY ALL)
SELECT m.country_id, m.arrival_month, m.arrivals, COALESCE(p.arrivals, 0) AS prev_arrivals,
       CASE WHEN COALESCE(p.arrivals, 0) <> 0 THEN 100.0 * (m.arrivals - p.arrivals) / p.arrivals END AS change_pct
FROM monthly m LEFT JOIN monthly p
  ON p.country_id = m.country_id
 AND p.arrival_month = strftime(CAST(m.arrival_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')"""

ARRIVALS_CUBE_SQL = f"""{STAR_CTES_SQL}
SELECT s.state, f.visa_type, substr(f.immigration_date, 1, 7) AS arrival_month,
       CAST(GROUPING(s.state, f.visa_type, substr(f.immigration_date, 1, 7)) AS INTEGER) AS gid,
       count(*) AS arrivals
FROM star_facts f JOIN dim_states s USING (state_code)
GROUP BY CUBE (s.state, f.visa_type, substr(f.immigration_date, 1, 7))"""
