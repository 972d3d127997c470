"""The arrivals star: staging rules, the four dimension loads and the fact load.

Pure DataFrame functions; persistence lives in ``starforge.plans.star_load``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge import schemas
from starforge.config import bounded_broadcast
from starforge.operators.dimensional import DimensionSpec, load_dimension

VISA = DimensionSpec("dim_visa", key="visa_type", id_col="visa_id",
                     columns=["visa_id", "visa_type"])
DATE = DimensionSpec("dim_date", key="immigration_date", attrs=["year", "month"], id_col="date_id",
                     columns=["date_id", "immigration_date", "month", "year"])
COUNTRY = DimensionSpec("dim_country", key="country_id", attrs=["country"],
                        columns=["country_id", "country"])
OTHER_STATE = {"state_code": "Other", "state": "Other"}
STATE = DimensionSpec("dim_usa_state", key="state_code", attrs=["state"], id_col="usa_state_id",
                      columns=["usa_state_id", "state_code", "state"], default=OTHER_STATE)

REJECT_REASONS = ["null_cicid", "null_visatype", "null_date", "unknown_state"]


@dataclass(frozen=True)
class Star:
    """The four dimensions and the fact."""

    dim_visa: DataFrame
    dim_date: DataFrame
    dim_usa_state: DataFrame
    dim_country: DataFrame
    fact_immigration: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def too_long(df: DataFrame) -> F.Column:
    """True when a text column exceeds its declared width (in characters)."""
    checks = [F.coalesce(F.char_length(c) > n, F.lit(False)) for c, n in schemas.TEXT_LIMITS.items() if c in df.columns]
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return out


def split_staging(cleaned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a cleaned batch into rows fit for staging and a ``too_long`` quarantine."""
    flagged = cleaned.withColumn("_too_long", too_long(cleaned))
    staged = flagged.where(~F.col("_too_long")).select(*schemas.STAGING_COLUMNS)
    quarantine = (flagged.where(F.col("_too_long")).drop("_too_long")
                  .withColumn("reason", F.lit("too_long")))
    return staged, quarantine


# Columns that put the extract files of an archive in landing order.
LANDED = ("landed_at", "src_file")


def new_visa_rows(staged: DataFrame, dim_visa: DataFrame, landed: tuple[str, ...] = ()) -> DataFrame:
    """Unseen visa types (exact text), ids in code-point order after the stored ones."""
    return load_dimension(VISA, staged.select(F.col("visatype").alias("visa_type"), *landed), dim_visa, landed)


def new_date_rows(staged: DataFrame, dim_date: DataFrame, landed: tuple[str, ...] = ()) -> DataFrame:
    """Unseen arrival days with their filed year and month (the smallest pair per day)."""
    cands = staged.select(F.col("string_date").alias("immigration_date"),
                          F.col("year").cast("double").alias("year"),
                          F.col("month").cast("double").alias("month"), *landed)
    return load_dimension(DATE, cands, dim_date, landed)


def new_country_rows(staged: DataFrame, dim_country: DataFrame, landed: tuple[str, ...] = ()) -> DataFrame:
    """Unseen country codes, keyed by the code itself, with the smallest staged name."""
    cands = staged.select(F.col("country_code").try_cast("int").alias("country_id"), "country", *landed)
    return load_dimension(COUNTRY, cands, dim_country, landed)


def new_state_rows(demographics: DataFrame, dim_state: DataFrame) -> DataFrame:
    """Unseen demographics state codes, then the ``Other`` member on the first load."""
    return load_dimension(STATE, demographics.select("state_code", "state"), dim_state)


def classify(staged: DataFrame, dim_state: DataFrame) -> DataFrame:
    """Staged rows with ``usa_state_id`` and ``reason``: the first reject reason, or NULL."""
    states = bounded_broadcast(dim_state.select(F.col("state_code").alias("_sc"), "usa_state_id"))
    df = staged.join(states, F.col("usa_states") == F.col("_sc"), "left").drop("_sc")
    reason = (F.when(F.col("cicid").isNull(), "null_cicid")
              .when(F.col("visatype").isNull(), "null_visatype")
              .when(F.col("string_date").isNull(), "null_date")
              .when(F.col("usa_state_id").isNull(), "unknown_state"))
    return df.withColumn("reason", reason)


def resolve_ids(accepted: DataFrame, dim_visa: DataFrame, dim_date: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Swap natural values for dimension ids (size-checked broadcast joins), keeping the columns ``keep``."""
    visas = bounded_broadcast(dim_visa.select(F.col("visa_type").alias("_vt"), "visa_id"))
    dates = bounded_broadcast(dim_date.select(F.col("immigration_date").alias("_d"), "date_id"))
    return (accepted
            .join(visas, F.col("visatype") == F.col("_vt"))
            .join(dates, F.col("string_date") == F.col("_d"))
            .select("cicid", F.col("country_code").try_cast("int").alias("country_id"),
                    "usa_state_id", "date_id", "visa_id", *keep))


def first_facts(cleaned: DataFrame, star: Star) -> DataFrame:
    """The fact that loading several extract files in landing order stores for each ``cicid``.

    It comes from the first file with a row that is neither too long nor
    rejected; conflicting rows of that file resolve to the smallest ids.
    """
    accepted = classify(cleaned.where(~too_long(cleaned)), star.dim_usa_state).where(F.col("reason").isNull())
    first = F.min(F.struct(*LANDED, "country_id", "usa_state_id", "date_id", "visa_id")).alias("first")
    return (resolve_ids(accepted, star.dim_visa, star.dim_date, LANDED).groupBy("cicid").agg(first)
            .select("cicid", "first.*").drop("landed_at").withColumnRenamed("src_file", "first_loaded_file"))


def fact_candidates(staged: DataFrame, star: Star) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(classified rows, per-record candidates, rejects) for a staged batch.

    Candidates hold one row per accepted ``cicid`` with ``n`` = its accepted
    rows and the smallest id tuple (country, state, date, visa).
    """
    classified = classify(staged, star.dim_usa_state)
    rejects = classified.where(F.col("reason").isNotNull()).drop("usa_state_id")
    ids = resolve_ids(classified.where(F.col("reason").isNull()), star.dim_visa, star.dim_date)
    best = F.min(F.struct("country_id", "usa_state_id", "date_id", "visa_id")).alias("_ids")
    per_record = (ids.groupBy("cicid").agg(F.count(F.lit(1)).alias("n"), best)
                  .select("cicid", "n", "_ids.*"))
    return classified, per_record, rejects


def flag_stored(per_record: DataFrame, fact: DataFrame) -> DataFrame:
    """Per-record candidates with ``stored`` = whether the fact already holds the cicid."""
    stored = fact.select("cicid").distinct().withColumn("stored", F.lit(True))
    return (per_record.join(stored, "cicid", "left")
            .withColumn("stored", F.coalesce(F.col("stored"), F.lit(False))))


def load_report(classified: DataFrame, flagged: DataFrame) -> DataFrame:
    """One row classing every staged row: rejected, duplicate, already loaded or inserted.

    ``classified`` is the staged batch with its reject reasons; ``flagged``
    the per-record candidates with their ``stored`` flag.
    """
    staged = classified.agg(F.count(F.lit(1)).alias("staged_rows"),
                            F.count_if(F.col("reason").isNotNull()).alias("rejected_rows"))
    counts = flagged.agg(
        (F.coalesce(F.sum("n"), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("duplicate_rows"),
        F.count_if(F.col("stored")).alias("already_loaded_rows"),
        F.count_if(~F.col("stored")).alias("inserted_rows"))
    return staged.unionByName(counts, allowMissingColumns=True).agg(
        *[F.max(c).alias(c) for c in ["staged_rows", "rejected_rows", "duplicate_rows",
                                       "already_loaded_rows", "inserted_rows"]])
