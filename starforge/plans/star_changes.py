"""Changes to a loaded star: load an archive at once, correct, withdraw, retry and rebuild.

Facts and dimensions are only ever appended by a load. What changes stored
facts is here; each job writes the changed tables anew and then switches to
them, so that a stop leaves the old star and a second run changes nothing more.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge import schemas
from starforge.config import bounded_broadcast, new_work_dir, stored_once
from starforge.operators import star as star_ops
from starforge.operators.cleaning import clean_arrivals
from starforge.operators.dimensional import load_dimension, new_rows, one_per_key
from starforge.operators.versions import current_records
from starforge.plans.star_load import StarStore, Zones, load_states, named_facts, rejected_rows, run_star_load
from starforge.sources import landing
from starforge.sources.tables import Inputs, read_inputs

IDS = ["country_id", "usa_state_id", "date_id", "visa_id"]
# What dimensions and facts take from a record's current version.
CORRECTING = ["cicid", "visatype", "usa_states", "country", "string_date", "year", "month", "country_code", "src_file"]


def _add_dimension_rows(store: StarStore, staged: DataFrame, landed: tuple[str, ...] = ()) -> None:
    star = store.star()
    store.append("dim_visa", star_ops.new_visa_rows(staged, star.dim_visa, landed))
    store.append("dim_date", star_ops.new_date_rows(staged, star.dim_date, landed))
    store.append("dim_country", star_ops.new_country_rows(staged, star.dim_country, landed))


def load_archive(store: StarStore, zones: Zones) -> DataFrame:
    """Load all archived extract files at once, with the result of loading them one by one in landing order.

    Keys get the same ids, each new fact comes from the first file that can
    store it, and stored facts stay. The reject list then holds exactly what
    still can't be loaded. Returns the added facts.
    """
    spark, archive = store.spark, landing.archive(store.spark, zones.archive)
    archived = archive.read()
    staged = archived.where(~star_ops.too_long(archived))
    _add_dimension_rows(store, staged, star_ops.LANDED)
    star = store.star()
    added = new_work_dir(spark, "added-facts")
    new_rows(star_ops.first_facts(archived, star), star.fact_immigration, "cicid").write.parquet(added)
    added = spark.read.schema(schemas.STORED_FACT_SCHEMA).parquet(added)
    store.append("fact_immigration", added)
    rejected = (star_ops.classify(staged, star.dim_usa_state).where(F.col("reason").isNotNull())
                .withColumn("batch", F.coalesce("src_file", F.lit(""))))
    listed = rejected_rows(spark, zones)
    listed.replace(rejected, F.col("batch"), [*archive.parts(), *listed.parts()])
    return added


def file_reports(store: StarStore, zones: Zones) -> DataFrame:
    """How the rows of each archived file were handled and what each table gained by it.

    For a star that ``load_archive`` built from empty. Returns ``src_file``,
    ``landed_at``, the row classes of a load report and the new rows by table.
    """
    archived, star = landing.archive(store.spark, zones.archive).read(), store.star()
    long = star_ops.too_long(archived)
    staged = star_ops.classify(archived.where(~long), star.dim_usa_state)
    reports = [
        archived.groupBy(*star_ops.LANDED).agg(F.count_if(~long).alias("staged_rows"), F.count_if(long).alias("quarantined_rows")),
        staged.groupBy("src_file").agg(F.count_if(F.col("reason").isNotNull()).alias("rejected_rows")),
        staged.where("reason is null").groupBy("src_file", "cicid").agg(F.count("*").alias("n"))
        .groupBy("src_file").agg(F.count("*").alias("records"), F.sum("n").alias("accepted_rows")),
        store.facts().groupBy(F.col("first_loaded_file").alias("src_file")).agg(F.count("*").alias("inserted_rows")),
    ]
    for table, key in (("visa", "visatype"), ("date", "string_date"), ("country", "country_code")):
        first = one_per_key(staged, key, [], star_ops.LANDED)
        reports.append(first.groupBy("src_file").agg(F.count("*").alias(f"new_{table}_rows")))
    report = reports[0]
    for part in reports[1:]:
        report = report.join(bounded_broadcast(part), "src_file", "left")
    report = report.fillna(0)
    first_file = F.row_number().over(Window.orderBy(*star_ops.LANDED)) == 1  # it brings the states
    return report.select(
        *reversed(star_ops.LANDED), "staged_rows", "quarantined_rows", "rejected_rows",
        (F.col("accepted_rows") - F.col("records")).alias("duplicate_rows"),
        (F.col("records") - F.col("inserted_rows")).alias("already_loaded_rows"), "inserted_rows",
        "new_visa_rows", "new_date_rows", "new_country_rows",
        F.when(first_file, star.dim_usa_state.select(F.count("*")).scalar()).otherwise(0).alias("new_state_rows"),
        F.col("inserted_rows").alias("new_fact_rows"))


def correct_facts(store: StarStore, current: DataFrame) -> DataFrame:
    """Give every stored fact the values of its record's current version; return what changed.

    ``current`` holds one cleaned row per ``cicid`` with its ``src_file``. A
    record that a load would set aside or reject leaves its fact as it is. No
    fact is added or removed. Returns one row per changed fact with its values
    before and after and the file that corrected it.
    """
    spark = store.spark
    usable = stored_once(current.where(~star_ops.too_long(current)).select(*CORRECTING), "usable-versions")
    _add_dimension_rows(store, usable)
    star = store.star()
    accepted = star_ops.classify(usable, star.dim_usa_state).where(F.col("reason").isNull())
    now = star_ops.resolve_ids(accepted, star.dim_visa, star.dim_date, ("src_file",)).select(
        "cicid", F.struct(*IDS).alias("now"), F.col("src_file").alias("corrected_by"))
    before = F.struct(*IDS)
    path = new_work_dir(spark, "corrected-facts")
    # A fact without a usable version has no "now" and stays.
    (store.facts().join(now, "cicid", "left").withColumn("changed", F.col("now").isNotNull() & ~before.eqNullSafe(F.col("now")))
     .write.parquet(path))
    facts = spark.read.parquet(path)
    changes = facts.where("changed")
    if not changes.isEmpty():
        ids = [F.when(F.col("changed"), F.col(f"now.{c}")).otherwise(F.col(c)).alias(c) for c in IDS]
        store.replace({"fact_immigration": facts.select("cicid", *ids, "first_loaded_file")})

    def named(rows: DataFrame, side: str, ids: str) -> DataFrame:
        for table, key, value, name in ((star.dim_usa_state, "usa_state_id", "state_code", "state_code"),
                                        (star.dim_date, "date_id", "immigration_date", "immigration_date"),
                                        (star.dim_visa, "visa_id", "visa_type", "visa_type")):
            dim = table.select(F.col(key).alias("_id"), F.col(value).alias(f"{side}_{name}"))
            rows = rows.join(bounded_broadcast(dim), F.col(ids + key) == F.col("_id")).drop("_id")
        return rows.withColumn(f"{side}_country_id", F.col(ids + "country_id"))

    values = ["country_id", "state_code", "immigration_date", "visa_type"]
    return named(named(changes, "old", ""), "new", "now.").select(
        "cicid", *(f"{side}_{v}" for side in ("old", "new") for v in values), "corrected_by")


def withdraw_file(store: StarStore, zones: Zones, src_file: str) -> None:
    """Take out one extract file: its facts, its archived rows and its rejects.

    A record that another archived file can store comes back from the first
    such file in landing order. Other facts and all dimension rows stay.
    """
    landing.archive(store.spark, zones.archive).drop([src_file])
    rejected_rows(store.spark, zones).drop([src_file])
    facts = store.facts()
    own = F.col("first_loaded_file").eqNullSafe(src_file)
    withdrawn = facts.where(own).select("cicid")
    if withdrawn.isEmpty():
        return
    others = landing.archive(store.spark, zones.archive).read().join(withdrawn, "cicid", "left_semi")
    store.replace({"fact_immigration": facts.where(~own).unionByName(star_ops.first_facts(others, store.star()))})


def add_states(store: StarStore, state_codes: DataFrame) -> None:
    """Add the accepted states that the state dimension lacks, with ids after the largest in code order."""
    states = state_codes.select("state_code", F.col("state_name").alias("state"))
    store.append("dim_usa_state", load_dimension(star_ops.STATE, states, store.read("dim_usa_state")))


def rebuild_star(spark: SparkSession, root: str, demographics: DataFrame, state_codes: DataFrame, country_codes: DataFrame) -> None:
    """Clean the archived arrivals again under other lookups, build a star from them and switch to it.

    The new star and archive are built in a folder of their own. Until they are
    complete, readers see the old ones.
    """
    zones, aside = Zones(root), Zones(f"{root}/rebuilt-{uuid.uuid4().hex}")
    archive = landing.archive(spark, zones.archive)
    raw = archive.read().select(*schemas.ARRIVALS_SCHEMA.fieldNames())
    run_star_load(raw, demographics, state_codes, country_codes, aside.root)
    archive.log.switch(landing.archive(spark, aside.archive).log.current())
    StarStore(spark, zones.star).adopt(StarStore(spark, aside.star))


# ---------------------------------------------------------------- jobs over a tables folder

def _history(spark: SparkSession, tables_dir: str) -> tuple[Inputs, StarStore, Zones]:
    """A star that holds every extract file of the folder, loaded in landing order."""
    t, zones = read_inputs(spark, tables_dir), Zones(new_work_dir(spark, "star-history"))
    store = StarStore(spark, zones.star)
    landing.archive_files(clean_arrivals(t.arrivals, t.state_codes, t.country_codes), zones.archive)
    store.overwrite("usa_demographic_staging", t.demographics)
    load_states(store)
    load_archive(store, zones)
    return t, store, zones


def replay_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts of a star that took every extract file in landing order, each with the file that stored it."""
    return named_facts(_history(spark, tables_dir)[1])


def replay_batch_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One load report for each extract file of a star that took them in landing order."""
    _, store, zones = _history(spark, tables_dir)
    return file_reports(store, zones)


def correct_star_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts that later deliveries corrected, after bringing the stored ones up to date."""
    t, store, _ = _history(spark, tables_dir)
    return correct_facts(store, clean_arrivals(current_records(t.arrivals), t.state_codes, t.country_codes))


def withdraw_extract_file(spark: SparkSession, tables_dir: str, src_file: str | None = None) -> DataFrame:
    """The star's facts after one extract file was withdrawn, by default the one that stored most of them."""
    _, store, zones = _history(spark, tables_dir)
    if src_file is None:
        stored = store.facts().groupBy("first_loaded_file").agg(F.count("*").alias("n"))
        largest = stored.orderBy(F.desc("n"), "first_loaded_file").first()
        src_file = largest.first_loaded_file if largest else ""
    withdraw_file(store, zones, src_file)
    return named_facts(store)


def retry_rejected_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The star's facts after all accepted states were added and the archive loaded again."""
    t, store, zones = _history(spark, tables_dir)
    add_states(store, t.state_codes)
    added = load_archive(store, zones).select("cicid", F.lit(True).alias("added"))
    return named_facts(store).join(added, "cicid", "left").withColumn("added", F.coalesce("added", F.lit(False)))


def reload_with_new_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts whose state changes once every well-formed state of the demographics is accepted."""
    t, root = read_inputs(spark, tables_dir), new_work_dir(spark, "star-reload")
    run_star_load(t.arrivals, t.demographics, t.state_codes, t.country_codes, root)
    store = StarStore(spark, Zones(root).star)
    before = named_facts(store).select("cicid", F.col("state_code").alias("old_state_code"))
    further = (t.demographics.where(F.col("state_code").rlike("^[A-Z]{2}$") & (F.length("state_code") == 2))
               .select("state_code", F.lit(None).cast("string").alias("state_name")).distinct())
    accepted = t.state_codes.unionByName(further.join(t.state_codes, "state_code", "left_anti"))
    rebuild_star(spark, root, t.demographics, accepted, t.country_codes)
    store = StarStore(spark, Zones(root).star)
    names = store.read("dim_usa_state").select(F.col("state_code").alias("new_state_code"), F.col("state").alias("new_state"))
    after = named_facts(store).select("cicid", F.col("state_code").alias("new_state_code"))
    return (after.join(before, "cicid").where("old_state_code <> new_state_code")
            .join(bounded_broadcast(names), "new_state_code").select("cicid", "old_state_code", "new_state_code", "new_state"))
