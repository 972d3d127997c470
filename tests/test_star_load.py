"""Loading a small hand-made batch into the star: ids, rejects, reloads and restarts."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import Row

from starforge import schemas
from starforge.plans import star_load
from starforge.plans.star_load import LoadInterrupted, StarStore, Zones, facts_with_origin, rejected_rows, run_star_load
from starforge.sources import landing

LANDED = dt.datetime(2016, 2, 5, 8, 0)


def _arrival(cicid, res, arrdate, addr, visa, yr=2016.0, mon=1.0, gender="F", src="arr_a"):
    values = {c: None for c in schemas.RAW_COLUMNS}
    values.update(cicid=cicid, i94yr=yr, i94mon=mon, i94res=res, arrdate=arrdate, i94addr=addr,
                  visatype=visa, gender=gender, i94port="NYC")
    return tuple(values[c] for c in schemas.RAW_COLUMNS) + (src, LANDED)


@pytest.fixture()
def tables(spark):
    # Made-up lookups, arrivals and demographics for the test.
    states = spark.createDataFrame([("CA", "California"), ("NY", "New York"), ("TX", "Texas")],
                                   schemas.STATE_CODES_SCHEMA)
    countries = spark.createDataFrame([(101, "ALBANIA"), (209, "JAPAN"), (213, "INDIA"), (687, "ARGENTINA ")],
                                      schemas.COUNTRY_CODES_SCHEMA)
    demo_rows = [("Los Angeles", "California", "CA"), ("Fresno", "California", "CA"), ("New York", "New York", "NY")]
    demographics = spark.createDataFrame(
        [(c, s, 35.0, 1.0, 1.0, 2, 1.0, 1.0, 2.5, code, "Asian", 1) for c, s, code in demo_rows],
        schemas.DEMOGRAPHICS_SCHEMA)
    batch1 = [
        _arrival(1.0, 101.0, 20454.0, "CA", "B2"), _arrival(1.0, 101.0, 20454.0, "CA", "B2"),
        _arrival(2.0, 101.0, 20454.0, "CA", "B2"), _arrival(3.0, 687.0, 20455.0, "CA", "F1"),
        _arrival(4.0, 213.0, 20455.0, "NY", "B2"), _arrival(5.0, 213.0, 20484.0, "NY", "F1"),
        _arrival(6.0, 998.0, 20484.0, None, "WT"), _arrival(7.0, 999.0, 20484.0, "VT", "WT"),
        _arrival(8.0, 101.0, 20454.0, "ca", "B2"), _arrival(9.0, 101.0, 20454.0, "TX", "B2"),
        _arrival(10.0, 101.0, 20454.0, "CA", None),
    ]
    batch2 = [
        _arrival(2.0, 101.0, 20454.0, "CA", "B2", src="arr_b"),
        _arrival(11.0, 209.0, 20485.0, "NY", "E2", mon=2.0, src="arr_b"),
        _arrival(12.0, 101.0, 20485.0, None, "B2", mon=2.0, src="arr_b"),
    ]
    def frame(rows):
        return spark.createDataFrame(rows, schemas.ARRIVALS_SCHEMA)

    return frame(batch1), frame(batch2), demographics, states, countries


def _load(tables, root, batch_index, **kw):
    b1, b2, demo, states, countries = tables
    batch = b1 if batch_index == 1 else b2
    return run_star_load(batch, demo, states, countries, root, batch_label=f"b{batch_index}", **kw).first()


def _ids(store, table, key, id_col):
    return {r[key]: r[id_col] for r in store.read(table).collect()}


def test_two_batches(spark, tables):
    root = tempfile.mkdtemp(prefix="star-")
    store = StarStore(spark, Zones(root).star)
    r1 = _load(tables, root, 1)
    assert (r1.rejected_rows, r1.duplicate_rows, r1.already_loaded_rows, r1.inserted_rows) == (2, 1, 0, 8)
    assert _ids(store, "dim_visa", "visa_type", "visa_id") == {"B2": 1, "F1": 2, "WT": 3}
    assert _ids(store, "dim_usa_state", "state_code", "usa_state_id") == {"CA": 1, "NY": 2, "Other": 3}
    assert store.read("dim_country").count() == 5
    assert store.read("dim_date").count() == 3
    r2 = _load(tables, root, 2)
    assert (r2.rejected_rows, r2.duplicate_rows, r2.already_loaded_rows, r2.inserted_rows) == (0, 0, 1, 2)
    assert _ids(store, "dim_visa", "visa_type", "visa_id") == {"B2": 1, "F1": 2, "WT": 3, "E2": 4}
    assert store.read("dim_usa_state").count() == 3
    assert r2.fact_rows == 10
    countries = {r.country_id: r.country for r in store.read("dim_country").collect()}
    assert countries[687] == "ARGENTINA " and countries[998] == "Other" and countries[999] == "Other"
    reasons = {r.cicid: r.reason for r in rejected_rows(spark, Zones(root)).read().collect()}
    assert reasons == {9.0: "unknown_state", 10.0: "null_visatype"}


def test_reload_adds_nothing(spark, tables):
    root = tempfile.mkdtemp(prefix="star-")
    first = _load(tables, root, 1)
    again = _load(tables, root, 1)
    assert again.inserted_rows == 0
    assert again.already_loaded_rows == 8
    assert (again.visa_rows, again.date_rows, again.country_rows, again.state_rows, again.fact_rows) == (
        first.visa_rows, first.date_rows, first.country_rows, first.state_rows, first.fact_rows)


@pytest.mark.parametrize("step", ["landing", "staging", "dimensions", "rejects", "fact"])
def test_restart_converges(spark, tables, step):
    clean_root = tempfile.mkdtemp(prefix="star-")
    _load(tables, clean_root, 1)
    root = tempfile.mkdtemp(prefix="star-")
    with pytest.raises(LoadInterrupted):
        _load(tables, root, 1, stop_after=step)
    _load(tables, root, 1)
    _load(tables, root, 1)
    a, b = StarStore(spark, Zones(clean_root).star), StarStore(spark, Zones(root).star)
    for table in schemas.STAR_SCHEMAS:
        assert sorted(a.read(table).collect()) == sorted(b.read(table).collect()), table
    assert sorted(facts_with_origin(clean_root, spark).collect()) == sorted(facts_with_origin(root, spark).collect())
    rejects = [sorted(rejected_rows(spark, Zones(r)).read().select("cicid", "reason", "batch").collect(), key=str) for r in (clean_root, root)]
    assert rejects[0] == rejects[1]


def test_quarantine_long_gender(spark, tables):
    b1, _, demo, states, countries = tables
    bad = spark.createDataFrame([_arrival(50.0, 101.0, 20454.0, "CA", "B2", gender="FM")], schemas.ARRIVALS_SCHEMA)
    root = tempfile.mkdtemp(prefix="star-")
    report = run_star_load(b1.unionByName(bad), demo, states, countries, root).first()
    assert report.quarantined_rows == 1
    assert report.staged_rows == 11


def test_csv_landing_round_trip(spark):
    # Made-up city rows with commas, quotes, accents, blanks and NULLs.
    rows = [("Saint-Étienne, Nord", 'The "Big" One', 1.5, None, 2.0, 3, None, 4.0, 2.1, "CA", "  padded ", 7),
            (None, None, None, None, None, None, None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, schemas.DEMOGRAPHICS_SCHEMA)
    path = tempfile.mkdtemp(prefix="csv-") + "/landed"
    landing.csv_land(df, path)
    landing.csv_land(df, path)
    back = landing.read_csv_typed(spark, path, schemas.DEMOGRAPHICS_SCHEMA)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_csv_with_header_fails_and_keeps_staging(spark, tables):
    _, _, demo, _, _ = tables
    root = tempfile.mkdtemp(prefix="star-")
    store = StarStore(spark, Zones(root).star)
    good = Zones(root).demographics_csv
    landing.csv_land(demo, good)
    star_load.stage_demographics_file(spark, good, store)
    bad = f"{root}/bad_csv"
    header = spark.createDataFrame([Row(**{c: c for c in schemas.DEMOGRAPHICS_COLUMNS})])
    landing.csv_land(header.unionByName(demo.select([demo[c].cast("string") for c in schemas.DEMOGRAPHICS_COLUMNS])), bad)
    with pytest.raises(Exception):
        star_load.stage_demographics_file(spark, bad, store)
    assert store.read("usa_demographic_staging").count() == 3
