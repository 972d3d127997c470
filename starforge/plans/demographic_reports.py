"""Reports over the city demographics file.

A city is a distinct (city, state_code) pair with a non-NULL code; its
figures repeat on every population-group row, so each city is reduced to
one row (largest non-NULL value per figure) before anything is summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators import quality
from starforge.plans.arrival_reports import city_figures
from starforge.plans.common import inputs


def race_population_by_state_of(demographics: DataFrame) -> DataFrame:
    """Population of each group per state code, and its share of the state's city population."""
    rows = demographics.distinct()
    groups = (rows.where(F.col("state_code").isNotNull() & F.col("race").isNotNull())
              .groupBy("state_code", "race", "city").agg(F.max("count").alias("n"))
              .groupBy("state_code", "race")
              .agg(F.sum("n").cast("long").alias("group_population"), F.count(F.lit(1)).alias("cities")))
    totals = (city_figures(rows, ["total_population"]).groupBy("state_code")
              .agg(F.sum("total_population").alias("_state_pop")))
    return (groups.join(totals, "state_code", "left")
            .withColumn("share", F.try_divide("group_population", "_state_pop"))
            .select("state_code", "race", "group_population", "cities", "share"))


def race_population_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return race_population_by_state_of(inputs(spark, tables_dir).demographics)


def state_demographic_profile_of(demographics: DataFrame) -> DataFrame:
    """Population-weighted profile of each state code's cities."""
    cities = city_figures(demographics, ["total_population", "median_age", "average_household_size",
                                         "number_of_veterans"])
    pop = F.col("total_population")
    age_ok = pop.isNotNull() & F.col("median_age").isNotNull()
    hh_ok = pop.isNotNull() & F.col("average_household_size").isNotNull()
    return (cities.groupBy("state_code")
            .agg(F.count(F.lit(1)).alias("cities"),
                 F.sum(pop).cast("long").alias("population"),
                 F.try_divide(F.sum(F.when(age_ok, pop * F.col("median_age"))),
                              F.sum(F.when(age_ok, pop))).alias("weighted_median_age"),
                 F.try_divide(F.sum(F.when(hh_ok, pop * F.col("average_household_size"))),
                              F.sum(F.when(hh_ok, pop))).alias("weighted_household_size"),
                 F.sum("number_of_veterans").alias("veterans")))


def state_demographic_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state_demographic_profile_of(inputs(spark, tables_dir).demographics)


def foreign_born_share_by_state_of(demographics: DataFrame) -> DataFrame:
    """Foreign-born share of the population of each state code's cities."""
    cities = (city_figures(demographics, ["foreign_born", "total_population"])
              .where(F.col("foreign_born").isNotNull() & F.col("total_population").isNotNull()))
    return (cities.groupBy("state_code")
            .agg(F.count(F.lit(1)).alias("cities"), F.sum("foreign_born").alias("foreign_born"),
                 F.sum("total_population").cast("long").alias("population"))
            .withColumn("share", F.try_divide("foreign_born", "population")))


def foreign_born_share_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return foreign_born_share_by_state_of(inputs(spark, tables_dir).demographics)


def state_name_conflicts_of(demographics: DataFrame) -> DataFrame:
    """State codes named in more than one way.

    ``chosen`` is the name the dimension stores: none if a row of the code has
    none, else the first in code-point order.
    """
    names = (demographics.where(F.col("state_code").isNotNull())
             .groupBy("state_code")
             .agg(F.array_sort(F.collect_set("state")).alias("names"), F.count(F.lit(1)).alias("rows"),
                  F.count("state").alias("named")))
    return (names.where(F.size("names") >= 2)
            .select("state_code", "names", F.when(F.col("named") == F.col("rows"), F.col("names")[0]).alias("chosen"), "rows"))


def state_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state_name_conflicts_of(inputs(spark, tables_dir).demographics)


def validate_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.validate_demographics(inputs(spark, tables_dir).demographics)


# ---------------------------------------------------------------- reference SQL (DuckDB)

FOREIGN_BORN_SHARE_BY_STATE_SQL = """
WITH cities AS (
  SELECT city, state_code, max(foreign_born) AS foreign_born, max(total_population) AS total_population
  FROM demographics WHERE state_code IS NOT NULL GROUP BY ALL)
SELECT state_code, count(*) AS cities, sum(foreign_born) AS foreign_born,
       CAST(sum(total_population) AS BIGINT) AS population,
       sum(foreign_born) / sum(total_population) AS share
FROM cities WHERE foreign_born IS NOT NULL AND total_population IS NOT NULL GROUP BY state_code"""

STATE_DEMOGRAPHIC_PROFILE_SQL = """
WITH cities AS (
  SELECT city, state_code, max(total_population) AS p, max(median_age) AS age,
         max(average_household_size) AS hh, max(number_of_veterans) AS vets
  FROM demographics WHERE state_code IS NOT NULL GROUP BY ALL)
SELECT state_code, count(*) AS cities, CAST(sum(p) AS BIGINT) AS population,
       sum(p * age) FILTER (WHERE p IS NOT NULL AND age IS NOT NULL)
         / sum(p) FILTER (WHERE p IS NOT NULL AND age IS NOT NULL) AS weighted_median_age,
       sum(p * hh) FILTER (WHERE p IS NOT NULL AND hh IS NOT NULL)
         / sum(p) FILTER (WHERE p IS NOT NULL AND hh IS NOT NULL) AS weighted_household_size,
       sum(vets) AS veterans
FROM cities GROUP BY state_code"""

RACE_POPULATION_BY_STATE_SQL = """
WITH rows_once AS (SELECT DISTINCT * FROM demographics),
groups AS (
  SELECT state_code, race, CAST(sum(n) AS BIGINT) AS group_population, count(*) AS cities FROM (
    SELECT state_code, race, city, max("count") AS n FROM rows_once
    WHERE state_code IS NOT NULL AND race IS NOT NULL GROUP BY ALL) GROUP BY ALL),
totals AS (
  SELECT state_code, sum(p) AS state_pop FROM (
    SELECT city, state_code, max(total_population) AS p FROM rows_once
    WHERE state_code IS NOT NULL GROUP BY ALL) GROUP BY ALL)
SELECT g.state_code, g.race, g.group_population, g.cities, g.group_population / t.state_pop AS share
FROM groups g LEFT JOIN totals t USING (state_code)"""
