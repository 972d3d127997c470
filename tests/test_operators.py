"""Edge cases of the scalar functions, joins, keys and sketches, on small invented rows."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
import tempfile

from pyspark.sql import functions as F

from starforge import schemas
from starforge.functions.codes import double_to_long, number_text
from starforge.functions.dates import date_to_string, parse_mmddyyyy, sas_days_to_timestamp
from starforge.operators.cleaning import clean_arrivals
from starforge.operators.dimensional import new_rows, surrogate_keys
from starforge.operators.sketches import count_min_sketch, sketch_estimates
from starforge.operators.star import split_staging
from starforge.plans.arrival_reports import sample_by_stratum
from starforge.plans.demographic_reports import race_population_by_state_of


def test_sas_days_to_timestamp_and_string(spark):
    df = spark.createDataFrame([(0.0,), (-1.0,), (3653.0,), (20454.0,), (20513.0,), (20454.5,),
                                (None,), (float("nan"),)], "d double")
    rows = df.select(sas_days_to_timestamp("d").alias("ts"),
                     date_to_string(sas_days_to_timestamp("d")).alias("s")).collect()
    assert [r.s for r in rows] == ["1960-01-01", "1959-12-31", "1970-01-01", "2016-01-01",
                                   "2016-02-29", "2016-01-01", None, None]
    assert rows[5].ts == dt.datetime(2016, 1, 1, 12, 0)


def test_very_large_day_number_gives_a_date(spark):
    df = spark.createDataFrame([(99999999.0,)], "d double")
    assert df.select(sas_days_to_timestamp("d").isNotNull()).first()[0]


def test_state_without_population_has_no_share(spark):
    rows = spark.createDataFrame([("A", "XA", "g", 0, 5, 1.0)],
                                 "city string, state_code string, race string, total_population int, count int, foreign_born double")
    assert race_population_by_state_of(rows).first().share is None


def test_timestamp_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(20454.25,)], "d double")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        ts = df.select(sas_days_to_timestamp("d").alias("ts")).first().ts
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert ts == dt.datetime(2016, 1, 1, 6, 0)


def test_double_to_long_truncates(spark):
    df = spark.createDataFrame([(2.9,), (-2.9,), (float("nan"),), (None,)], "x double")
    assert [r[0] for r in df.select(double_to_long("x")).collect()] == [2, -2, None, None]


def test_number_text(spark):
    df = spark.createDataFrame([(999.0,), (101.5,), (-3.0,)], "x double")
    assert [r[0] for r in df.select(number_text("x")).collect()] == ["999", "101.5", "-3"]


def test_parse_mmddyyyy(spark):
    df = spark.createDataFrame([("12292016",), ("02302017",), ("D/S",), ("99999999",), (None,), ("1229201",)], "s string")
    got = [r[0] for r in df.select(parse_mmddyyyy("s")).collect()]
    assert got == [dt.date(2016, 12, 29), None, None, None, None, None]


def _keys(spark, values):
    return spark.createDataFrame([(v,) for v in values], "k string")


def test_new_rows_plain_and_null_aware(spark):
    incoming = _keys(spark, ["a", "b", None])
    cases = [([], {"a", "b", None}, {"a", "b", None}),
             (["a"], {"b", None}, {"b"}),
             (["a", None], {"b", None}, set())]
    for stored, plain, strict in cases:
        existing = spark.createDataFrame([(v,) for v in stored], "k string")
        assert {r.k for r in new_rows(incoming, existing, "k").collect()} == plain
        assert {r.k for r in new_rows(incoming, existing, "k", null_aware=True).collect()} == strict


def test_surrogate_keys_partitioned_matches_window(spark):
    keys = spark.range(0, 5000).select(F.format_string("k%05d", (F.col("id") * 7919) % 5000).alias("k"))
    one = {r.k: r.id for r in surrogate_keys(keys, ["k"], "id", 10).collect()}
    many = {r.k: r.id for r in surrogate_keys(keys.repartition(7), ["k"], "id", 10, partitioned=True).collect()}
    assert one == many
    assert sorted(one.values()) == list(range(11, 5011))
    assert one["k00000"] == 11


def test_count_min_sketch_bounds(spark):
    rng = random.Random(3)
    rows = [(f"s{rng.randint(0, 30)}", rng.choice(["B2", "WT", None, "F1"])) for _ in range(20000)]
    df = spark.createDataFrame(rows, "a string, b string")
    sketch = count_min_sketch(df, ["a", "b"], 2048, 6)
    est = {(r.a, r.b): r.estimate for r in sketch_estimates(sketch, df, ["a", "b"], 2048, 6).collect()}
    exact = {}
    for r in rows:
        exact[r] = exact.get(r, 0) + 1
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert n <= est[k] <= n + 0.001 * len(rows)


def test_sample_is_reproducible_and_near_rate(spark):
    df = spark.range(0, 200000).select(F.col("id"), (F.col("id") % 3).alias("stratum"))
    a = sample_by_stratum(df, 0.01, seed=5)
    b = sample_by_stratum(df.repartition(5), 0.01, seed=5)
    assert sorted(r.id for r in a.collect()) == sorted(r.id for r in b.collect())
    for row in a.groupBy("stratum").count().collect():
        n = 200000 / 3
        assert abs(row["count"] - 0.01 * n) <= max(3, 4 * math.sqrt(0.01 * n))


def test_visitors_are_present_from_arrival_through_departure(spark):
    from starforge.plans.arrival_reports import visitors_present_by_day_of

    nan = float("nan")
    # 20454 is 2016-01-01.
    rows = [("TX", 20454.0, 20455.5), ("TX", 20455.0, None), ("TX", 20400.0, 20454.0), ("TX", 20456.0, 20455.0),
            ("TX", None, 20455.0), ("TX", nan, 20455.0), ("NY", 20456.0, nan), ("NY", 20400.0, 20453.0), ("NY", 20457.0, None)]
    current = spark.createDataFrame(rows, "usa_states string, arrdate double, depdate double")
    found = {(r.usa_states, str(r.day), r.present) for r in visitors_present_by_day_of(current, last="2016-01-03").collect()}
    assert found == {("TX", "2016-01-01", 2), ("TX", "2016-01-02", 2), ("TX", "2016-01-03", 1), ("NY", "2016-01-03", 1)}


def test_days_as_text_at_the_ends_of_the_calendar(spark):
    days = spark.createDataFrame([(-99_999_999.0,), (-800_000.0,), (-0.25,), (20454.75,), (3_000_000.0,), (99_999_999.0,)], "d double")
    ts = days.select(sas_days_to_timestamp("d").alias("ts"))
    assert [r[0] for r in ts.select(date_to_string("ts")).collect()] == [r[0] for r in ts.select(F.date_format("ts", "yyyy-MM-dd")).collect()]


def test_cleaned_rows_are_staged_by_code_that_the_jvm_compiles(spark, capsys):
    """The JVM only interprets methods of 8,000 bytes or more."""
    empty = [spark.createDataFrame([], s) for s in (schemas.ARRIVALS_SCHEMA, schemas.STATE_CODES_SCHEMA, schemas.COUNTRY_CODES_SCHEMA)]
    folder = tempfile.mkdtemp(prefix="arrivals-") + "/t"
    empty[0].write.parquet(folder)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        staged, _ = split_staging(clean_arrivals(spark.read.schema(schemas.ARRIVALS_SCHEMA).parquet(folder), *(F.broadcast(e) for e in empty[1:])))
        staged.explain("codegen")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000, sizes
