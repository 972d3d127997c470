"""Batch loading of the arrivals star: land, stage, load dimensions, load the fact, report.

``run_star_load`` is the entry point for one batch. It is safe to rerun: the
archive replaces the batch's files, and every loader only appends keys it has
not stored, so a rerun after a stop at any step converges to the star an
uninterrupted run builds. ``replay_files`` runs it once per extract
file in landing order; ``star_changes.load_archive`` gives the same star in one
pass over the archive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge import schemas
from starforge.config import bounded_broadcast, new_work_dir, run_together
from starforge.operators import star as star_ops
from starforge.operators.cleaning import clean_arrivals
from starforge.sources import landing
from starforge.sources.star_store import TABLE_ORDER, StarStore
from starforge.sources.tables import Inputs, read_inputs
from starforge.sources.versions import PartedTable

STEPS = ["landing", "staging", "dimensions", "fact"]

REPORT_SCHEMA = T.StructType([T.StructField(n, T.LongType()) for n in [
    "staged_rows", "quarantined_rows", "rejected_rows", "duplicate_rows", "already_loaded_rows",
    "inserted_rows", "visa_rows", "date_rows", "country_rows", "state_rows", "fact_rows"]])

# Staged rows that could not be loaded, with the reason and their batch.
REJECT_SCHEMA = T.StructType([*schemas.STAGING_SCHEMA.fields, T.StructField("reason", T.StringType()),
                              T.StructField("batch", T.StringType())])


class LoadInterrupted(RuntimeError):
    """Raised when a load is asked to stop after a step (used to exercise restarts)."""


@dataclass(frozen=True)
class Zones:
    """Folders of one deployment: landing zones, the star and its side outputs."""

    root: str

    @property
    def archive(self) -> str:
        return f"{self.root}/landing/archive"

    @property
    def latest(self) -> str:
        return f"{self.root}/landing/latest"

    @property
    def demographics_csv(self) -> str:
        return f"{self.root}/landing/demographics"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def star(self) -> str:
        return f"{self.root}/star"


def land_arrivals_batch(batch: DataFrame, state_codes: DataFrame, country_codes: DataFrame,
                        zones: Zones) -> DataFrame:
    """Clean a raw batch, replace the latest-batch folder with it and put its files in the archive.

    The batch is read from its own source, then written once to the
    latest-batch folder; the archive copy is read back from there, so the
    raw input is decoded a single time.
    """
    spark = batch.sparkSession
    cleaned = clean_arrivals(batch, state_codes, country_codes)
    landing.delta_replace(cleaned, zones.latest)
    latest = landing.read_landed(spark, zones.latest)
    landing.archive_files(latest, zones.archive)
    return latest


def stage_arrivals_batch(spark: SparkSession, zones: Zones, store: StarStore) -> DataFrame:
    """Overwrite arrivals staging with the latest batch; quarantine rows over declared widths."""
    staged, quarantine = star_ops.split_staging(landing.read_landed(spark, zones.latest))
    run_together(spark, lambda: store.overwrite("immigration_staging", staged),
                 lambda: quarantine.write.mode("overwrite").parquet(zones.quarantine))
    return spark.read.parquet(zones.quarantine)


def stage_demographics_file(spark: SparkSession, csv_path: str, store: StarStore) -> DataFrame:
    """Parse the landed CSV strictly, then replace demographics staging.

    Every one of the twelve columns is parsed (FAILFAST) into a scratch copy
    first; staging is only overwritten once the whole file parsed cleanly.
    """
    parsed = landing.read_csv_typed(spark, csv_path, schemas.DEMOGRAPHICS_SCHEMA)
    scratch = new_work_dir(spark, "demographics-parse")
    parsed.write.parquet(scratch)
    store.overwrite("usa_demographic_staging", spark.read.schema(schemas.DEMOGRAPHICS_SCHEMA).parquet(scratch))
    return store.read("usa_demographic_staging")


def _size(store: StarStore, table: str) -> int:
    return store.read(table).count()


def load_dimensions(store: StarStore) -> None:
    """Append unseen keys of the staged batch to all four dimensions."""
    staged = store.read("immigration_staging")
    star = store.star()
    run_together(
        store.spark,
        lambda: store.append("dim_visa", star_ops.new_visa_rows(staged, star.dim_visa)),
        lambda: store.append("dim_date", star_ops.new_date_rows(staged, star.dim_date)),
        lambda: store.append("dim_country", star_ops.new_country_rows(staged, star.dim_country)),
        lambda: load_states(store))


def load_states(store: StarStore) -> None:
    """Append unseen states of the staged demographics to their dimension."""
    demographics = store.read("usa_demographic_staging")
    store.append("dim_usa_state", star_ops.new_state_rows(demographics, store.read("dim_usa_state")))


def load_fact(store: StarStore, zones: Zones, batch: str, stop_after: str | None = None) -> Row:
    """Append one fact per unseen loadable cicid; write rejects; return the row classes.

    Each fact is stored together with its ``batch``, so a load that is stopped
    anywhere and run again, or a batch that is loaded again later, never
    changes where an earlier fact came from. The rejects of the batch replace
    those of its last load. Nothing is appended unless every staged row is
    accounted for.

    Per-record candidates are written to the work folder first, so the
    classes are counted from the same frozen rows the append uses, and the
    counts cannot see the appended facts.
    """
    spark = store.spark
    staged = store.read("immigration_staging")
    star = store.star()
    classified, per_record, rejects = star_ops.fact_candidates(staged, star)
    frozen = new_work_dir(spark, "fact-candidates")
    star_ops.flag_stored(per_record, star.fact_immigration).write.parquet(frozen)
    flagged = spark.read.parquet(frozen)
    report = star_ops.load_report(classified, flagged).first()
    total = report.rejected_rows + report.duplicate_rows + report.already_loaded_rows + report.inserted_rows
    if total != report.staged_rows:
        raise RuntimeError(f"row classes add up to {total}, staged rows are {report.staged_rows}")
    rejected_rows(spark, zones).replace(rejects.withColumn("batch", F.lit(batch)), F.lit(batch), [batch])
    _maybe_stop(stop_after, "rejects")
    new_facts = flagged.where(~F.col("stored")).withColumn("first_loaded_file", F.lit(batch))
    store.append("fact_immigration", new_facts.select(*schemas.STORED_FACT_SCHEMA.fieldNames()))
    return report


def rejected_rows(spark: SparkSession, zones: Zones) -> PartedTable:
    """The rows that could not be loaded, one part for each batch."""
    return PartedTable(spark, zones.rejects, REJECT_SCHEMA)


def run_star_load(batch: DataFrame, demographics: DataFrame, state_codes: DataFrame,
                  country_codes: DataFrame, root: str, batch_label: str | None = None,
                  stop_after: str | None = None) -> DataFrame:
    """Clean, land, stage and load one batch into the star under ``root``; return its report.

    Steps, in order: land the batch (latest folder, archive) and the
    demographics CSV; stage both; load the four dimensions; load the fact.
    The report classes every staged row as rejected, duplicate, already
    loaded or inserted and the run fails if they do not add up. With
    ``stop_after`` set to a step name the run stops there (a simulated crash).
    ``batch_label`` names the batch and has to be its own; by default it is
    made of the batch's file names and row count.
    """
    spark = batch.sparkSession
    zones = Zones(root.rstrip("/"))
    store = StarStore(spark, zones.star)

    run_together(spark, lambda: land_arrivals_batch(batch, state_codes, country_codes, zones),
                 lambda: landing.csv_land(demographics, zones.demographics_csv))
    _maybe_stop(stop_after, "landing")

    store.path("immigration_staging")  # looks the current versions up once for both
    run_together(spark, lambda: stage_arrivals_batch(spark, zones, store),
                 lambda: stage_demographics_file(spark, zones.demographics_csv, store))
    _maybe_stop(stop_after, "staging")

    load_dimensions(store)
    _maybe_stop(stop_after, "dimensions")

    if batch_label is None:
        files = batch.agg(F.min("src_file"), F.max("src_file"), F.count("*")).first()
        batch_label = " ".join(map(str, files))
    classes = load_fact(store, zones, batch_label, stop_after)
    _maybe_stop(stop_after, "fact")

    counted = {"quarantined_rows": spark.read.parquet(zones.quarantine), "visa_rows": store.read("dim_visa"),
               "date_rows": store.read("dim_date"), "country_rows": store.read("dim_country"),
               "state_rows": store.read("dim_usa_state"), "fact_rows": store.read("fact_immigration")}
    sizes = [rows.select(F.count(F.lit(1))).scalar().alias(name) for name, rows in counted.items()]
    report = {**classes.asDict(), **spark.range(1).select(*sizes).first().asDict()}
    return spark.createDataFrame([tuple(report[f] for f in REPORT_SCHEMA.fieldNames())], REPORT_SCHEMA)


def _maybe_stop(stop_after: str | None, step: str) -> None:
    if stop_after == step:
        raise LoadInterrupted(f"stopped after {step}")


def run_inputs(inputs: Inputs, root: str, **kw) -> DataFrame:
    return run_star_load(inputs.arrivals, inputs.demographics, inputs.state_codes,
                         inputs.country_codes, root, **kw)


def landing_batches(arrivals: DataFrame) -> list[Row]:
    """The extract files of ``arrivals`` in landing order: one small row per file."""
    return (arrivals.select("src_file", "landed_at").distinct()
            .orderBy("landed_at", "src_file").collect())


def replay_files(inputs: Inputs, root: str) -> list[tuple[Row, DataFrame, dict]]:
    """Load every extract file as its own batch, strictly in landing order, into one star.

    Returns, per file, its (src_file, landed_at), its load report and the
    rows each table gained.
    """
    spark = inputs.arrivals.sparkSession
    store = StarStore(spark, Zones(root).star)
    out = []
    for b in landing_batches(inputs.arrivals):
        before = {t: _size(store, t) for t in schemas.STAR_SCHEMAS}
        report = run_star_load(inputs.arrivals.where(F.col("src_file") == b.src_file), inputs.demographics,
                               inputs.state_codes, inputs.country_codes, root, batch_label=b.src_file).first()
        grew = {t: _size(store, t) - before[t] for t in schemas.STAR_SCHEMAS}
        out.append((b, report, grew))
    return out


def facts_with_origin(root: str, spark: SparkSession) -> DataFrame:
    """Stored facts with natural values and the batch that stored each one."""
    return named_facts(StarStore(spark, Zones(root).star))


def named_facts(store: StarStore) -> DataFrame:
    """Stored facts with the values of their dimension rows and the batch that stored each."""
    star, f = store.star(), store.facts()
    f = f.join(bounded_broadcast(star.dim_usa_state.select("usa_state_id", "state_code")), "usa_state_id")
    f = f.join(bounded_broadcast(star.dim_visa.select("visa_id", "visa_type")), "visa_id")
    f = f.join(bounded_broadcast(star.dim_date.select("date_id", "immigration_date")), "date_id")
    return f.select("cicid", "country_id", "state_code", "immigration_date", "visa_type", "first_loaded_file")


# ---------------------------------------------------------------- jobs over a tables folder

def run_star_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all arrivals as one batch into an empty star; return the load report."""
    return run_inputs(read_inputs(spark, tables_dir), new_work_dir(spark, "star-load"))


def star_row_counts_of(store: StarStore) -> DataFrame:
    """Rows of each staging, dimension and fact table."""
    out = None
    for t in TABLE_ORDER:
        c = store.read(t).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
        out = c if out is None else out.unionByName(c)
    return out


def reconcile_counts_of(store: StarStore) -> DataFrame:
    """Arrivals staging rows against fact rows, and whether they agree."""
    staging = store.read("immigration_staging").select(F.count(F.lit(1))).scalar()
    fact = store.read("fact_immigration").select(F.count(F.lit(1))).scalar()
    return (store.spark.range(1)
            .select(staging.alias("staging_count"), fact.alias("fact_count"))
            .withColumn("is_equal", F.col("staging_count") == F.col("fact_count")))


def _loaded_store(spark: SparkSession, tables_dir: str) -> StarStore:
    root = new_work_dir(spark, "star-load")
    run_inputs(read_inputs(spark, tables_dir), root).collect()
    return StarStore(spark, Zones(root).star)


def star_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star_row_counts_of(_loaded_store(spark, tables_dir))


def reconcile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile_counts_of(_loaded_store(spark, tables_dir))


def resume_star_load(spark: SparkSession, tables_dir: str, stop_after: str = "dimensions") -> DataFrame:
    """Stop a load after ``stop_after``, rerun it from the start, then once more; return the fact."""
    inputs = read_inputs(spark, tables_dir)
    root = new_work_dir(spark, "star-resume")
    try:
        run_inputs(inputs, root, stop_after=stop_after)
    except LoadInterrupted:
        pass
    run_inputs(inputs, root).collect()
    run_inputs(inputs, root).collect()
    return StarStore(spark, Zones(root).star).read("fact_immigration")
