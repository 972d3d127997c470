"""Corrections, withdrawals, retries and rebuilds of a star, on hand-worked extract files that the test makes up."""

from __future__ import annotations

import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from starforge import schemas
from starforge.operators.cleaning import clean_arrivals
from starforge.operators.versions import current_records
from starforge.plans import star_changes, star_load
from starforge.plans.star_changes import (add_states, correct_facts, file_reports, load_archive, rebuild_star,
                                          withdraw_file)
from starforge.plans.star_load import StarStore, Zones, named_facts, rejected_rows
from starforge.sources import landing
from starforge.sources.tables import Inputs
from starforge.sources.versions import PartedTable, VersionLog


def arrival(file: int, cicid, state, visa, day=20454.0, res=101.0, **extra) -> tuple:
    values = {"cicid": cicid, "i94res": res, "arrdate": day, "i94addr": state, "visatype": visa, "i94yr": 2016.0, "i94mon": float(file),
              "src_file": f"file {file}: é", "landed_at": datetime(2016, file, 5), **extra}
    return tuple(values.get(c) for c in schemas.ARRIVALS_SCHEMA.fieldNames())


ROWS = [
    arrival(1, 1.0, "CA", "B2"), arrival(1, 1.0, "CA", "B2"), arrival(1, 2.0, "NY", "WT"), arrival(1, 3.0, "TX", "B2"),
    arrival(1, 4.0, "CA", None), arrival(1, 5.0, "CA", "F1"), arrival(1, 5.0, "CA", "B2"),
    arrival(2, 1.0, "NY", "B2"), arrival(2, 3.0, "CA", "E2"), arrival(2, 4.0, "NY", "A1"), arrival(2, 6.0, "CA", "B2", res=999.0),
    arrival(2, 7.0, "CA", "B2", gender="FM"), arrival(2, 2.0, "NY", "WT", fltno="9"),
    arrival(3, 1.0, "TX", "WT"), arrival(3, 2.0, "NY", "WT", day=20460.0), arrival(3, 6.0, "CA", "B2", res=101.0), arrival(3, None, "CA", "B2"),
]


@pytest.fixture(scope="module")
def inputs(spark) -> Inputs:
    """Three files; Texas is an accepted state that no city has, so its arrivals are rejected."""
    cities = [tuple({"city": "x", "state": s, "state_code": c}.get(f) for f in schemas.DEMOGRAPHICS_COLUMNS)
              for c, s in (("CA", "California"), ("NY", "New York"), ("RE", "Remote"))]
    return Inputs(spark.createDataFrame(ROWS, schemas.ARRIVALS_SCHEMA), spark.createDataFrame(cities, schemas.DEMOGRAPHICS_SCHEMA),
                  spark.createDataFrame([("CA", "California"), ("NY", "New York"), ("TX", "Texas")], schemas.STATE_CODES_SCHEMA),
                  spark.createDataFrame([(101, "ALBANIA")], schemas.COUNTRY_CODES_SCHEMA))


@pytest.fixture
def history(spark, inputs):
    zones = Zones(tempfile.mkdtemp(prefix="star-"))
    store = StarStore(spark, zones.star)
    landing.archive_files(clean_arrivals(inputs.arrivals, inputs.state_codes, inputs.country_codes), zones.archive)
    store.overwrite("usa_demographic_staging", inputs.demographics)
    star_load.load_states(store)
    load_archive(store, zones)
    return store, zones


def facts(store) -> dict:
    return {r.cicid: (r.state_code, r.visa_type, int(r.first_loaded_file[5])) for r in named_facts(store).collect()}


LOADED = {1: ("CA", "B2", 1), 2: ("NY", "WT", 1), 3: ("CA", "E2", 2), 4: ("NY", "A1", 2), 5: ("CA", "B2", 1), 6: ("CA", "B2", 2)}


def test_archive_loaded_at_once_equals_file_after_file(spark, inputs, history):
    store, zones = history
    assert facts(store) == LOADED
    root = tempfile.mkdtemp(prefix="star-")
    replayed = star_load.replay_files(inputs, root)
    other = StarStore(spark, Zones(root).star)
    for table in schemas.STAR_SCHEMAS:
        assert sorted(map(str, store.read(table).collect())) == sorted(map(str, other.read(table).collect())), table
    assert facts(other) == LOADED
    listed = [sorted(map(str, rejected_rows(spark, z).read().collect())) for z in (zones, Zones(root))]
    assert listed[0] == listed[1] and len(listed[0]) == 4
    expected = [(b.src_file, b.landed_at, r.staged_rows, r.quarantined_rows, r.rejected_rows, r.duplicate_rows, r.already_loaded_rows, r.inserted_rows,
                 *(grew[t] for t in ("dim_visa", "dim_date", "dim_country", "dim_usa_state", "fact_immigration"))) for b, r, grew in replayed]
    assert sorted(map(tuple, file_reports(store, zones).collect())) == sorted(expected)


def test_corrections_reach_the_facts_once(inputs, history):
    store, _ = history
    current = clean_arrivals(current_records(inputs.arrivals), inputs.state_codes, inputs.country_codes)
    changes = {r.cicid: r for r in correct_facts(store, current).collect()}
    # Record 1 is now in Texas, which the star rejects, so its fact stays.
    assert set(changes) == {2.0, 6.0}
    assert (changes[2.0].old_immigration_date, changes[2.0].new_immigration_date) == ("2016-01-01", "2016-01-07")
    assert (changes[6.0].old_country_id, changes[6.0].new_country_id, changes[6.0].corrected_by) == (999, 101, "file 3: é")
    assert facts(store) == LOADED
    assert correct_facts(store, current).count() == 0


def test_current_versions_are_worked_out_once_for_a_correction(spark, inputs, history):
    store, _ = history
    seen = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(visa):
        seen.add(1)
        return visa

    current = clean_arrivals(current_records(inputs.arrivals), inputs.state_codes, inputs.country_codes).localCheckpoint()
    correct_facts(store, current.withColumn("visatype", counted.asNondeterministic()("visatype"))).collect()
    assert seen.value == current.count()


def test_withdrawn_file_gives_way_to_the_others(spark, history):
    store, zones = history
    for _ in range(2):
        withdraw_file(store, zones, "file 1: é")
        assert facts(store) == {1: ("NY", "B2", 2), 2: ("NY", "WT", 2), **{k: LOADED[k] for k in (3, 4, 6)}}
    assert landing.archive(spark, zones.archive).parts() == ["file 2: é", "file 3: é"]
    assert {r.batch for r in rejected_rows(spark, zones).read().collect()} == {"file 3: é"}


def test_rejected_arrivals_load_once_their_state_is_known(spark, inputs, history):
    store, zones = history
    withdraw_file(store, zones, "file 2: é")
    assert 3 not in facts(store)
    add_states(store, inputs.state_codes)
    assert {r.cicid for r in load_archive(store, zones).collect()} == {3.0}
    after = facts(store)
    assert after[3] == ("TX", "B2", 1) and after[1] == LOADED[1]
    assert sorted(str(r.reason) for r in rejected_rows(spark, zones).read().collect()) == ["null_cicid", "null_visatype"]
    assert load_archive(store, zones).count() == 0 and facts(store) == after


def test_a_reload_keeps_the_origin_of_facts_and_clears_loaded_rejects(spark, inputs):
    root = tempfile.mkdtemp(prefix="star-")
    batch = inputs.arrivals.where(F.col("src_file") == "file 1: é")
    load = lambda label, **kw: star_load.run_star_load(batch, inputs.demographics, inputs.state_codes, inputs.country_codes, root, batch_label=label, **kw)
    load("first")
    store = StarStore(spark, Zones(root).star)
    add_states(store, inputs.state_codes)
    load("first")
    load("second")
    assert {r.cicid: r.first_loaded_file for r in named_facts(store).collect()} == dict.fromkeys([1.0, 2.0, 3.0, 5.0], "first")
    assert [r.reason for r in rejected_rows(spark, Zones(root)).read(["first"]).collect()] == ["null_visatype"]


def test_rebuilt_star_is_switched_in_when_complete(spark, inputs, monkeypatch):
    root = tempfile.mkdtemp(prefix="star-")
    star_load.run_inputs(inputs, root)
    before = facts_of = lambda: {r.cicid: r.state_code for r in named_facts(StarStore(spark, Zones(root).star)).collect()}
    old = before()
    accepted = inputs.state_codes.where("state_code <> 'NY'")

    def stopped(*args, **kw):
        star_load.run_star_load(*args, **kw, stop_after="dimensions")

    monkeypatch.setattr(star_changes, "run_star_load", stopped)
    with pytest.raises(star_load.LoadInterrupted):
        rebuild_star(spark, root, inputs.demographics, accepted, inputs.country_codes)
    assert facts_of() == old
    monkeypatch.undo()
    rebuild_star(spark, root, inputs.demographics, accepted, inputs.country_codes)
    assert facts_of() == {k: "Other" if v == "NY" else v for k, v in old.items()}


def test_parts_are_replaced_alone_and_together(spark):
    schema = schemas.STATE_CODES_SCHEMA
    table = PartedTable(spark, tempfile.mkdtemp(prefix="parts-") + "/t", schema)
    rows = lambda *codes: spark.createDataFrame([(c, c[0]) for c in codes], schema)
    part = F.col("state_name")
    assert table.read().count() == 0 and table.parts() == []
    table.replace(rows("a1", "a2", "A1", "b/=%1"), part, ["a", "A", "b", "c"])
    table.replace(rows("a3", "b9"), part, ["a", "A"])  # rows of parts that aren't named are left out
    found = lambda *names: sorted(r.state_code for r in table.read(names or None).collect())
    assert found() == ["a3", "b/=%1"] and found("b") == ["b/=%1"] and found("A", "x") == [] and table.parts() == ["a", "b"]
    table.replace(table.read(["a"]).unionByName(rows("a4")), part, ["a"])
    table.drop(["b", "x"])
    assert found() == ["a3", "a4"]
    assert VersionLog(spark, table.root + "_nothing").current() == {}
