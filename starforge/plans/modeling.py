"""Learned estimates: weekly arrival forecasts per state, and visa purpose where it is missing.

Both models are small tables learned with group-bys (weekly counts per
state; per-feature class counts), so training and scoring are ordinary
partially aggregated Spark jobs whatever the number of records.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.config import bounded_broadcast, stored_once
from starforge.plans.arrival_reports import age_band
from starforge.plans.common import current_cleaned

FORECAST_CUT = dt.date(2017, 11, 6)
FORECAST_WEEKS = 8


def weekly_counts(current: DataFrame, key: str = "usa_states") -> DataFrame:
    """Records per key and Monday-start week of arrival."""
    week = F.to_date(F.date_trunc("week", F.col("converted_date")))
    return (current.where(F.col("converted_date").isNotNull())
            .groupBy(key, week.alias("week_start")).agg(F.count(F.lit(1)).alias("n")))


def seasonal_forecast(weekly: DataFrame, cut: dt.date = FORECAST_CUT, horizon: int = FORECAST_WEEKS,
                      key: str = "usa_states", recent: int = 8) -> DataFrame:
    """Forecast ``horizon`` weeks from ``cut`` per key, using only weeks before ``cut``.

    Seasonal naive with a level correction: the same week one year (52
    weeks) earlier, smoothed with its neighbours (1/4, 1/2, 1/4), times the
    ratio of the last ``recent`` training weeks to the same weeks a year
    before. Keys without last year's weeks fall back to their recent mean.
    """
    cut_col = F.lit(cut)
    train = weekly.where(F.col("week_start") < cut_col)
    keys = train.select(key).distinct()
    targets = keys.select(key, F.explode(F.sequence(cut_col, F.date_add(cut_col, 7 * (horizon - 1)),
                                                      F.expr("INTERVAL 7 DAYS"))).alias("week_start"))

    def shifted(days: int, name: str) -> DataFrame:
        return train.select(key, F.date_add("week_start", days).alias("week_start"), F.col("n").alias(name))

    recent_lo = F.date_sub(cut_col, 7 * recent)
    level = (train.groupBy(key).agg(
        F.sum(F.when(F.col("week_start") >= recent_lo, F.col("n"))).alias("_now"),
        F.sum(F.when((F.col("week_start") >= F.date_sub(recent_lo, 364))
                     & (F.col("week_start") < F.date_sub(cut_col, 364)), F.col("n"))).alias("_then")))
    t = (targets
         .join(shifted(364, "_ly"), [key, "week_start"], "left")
         .join(shifted(357, "_ly_prev"), [key, "week_start"], "left")
         .join(shifted(371, "_ly_next"), [key, "week_start"], "left")
         .join(level, key, "left"))
    smooth = (F.lit(0.5) * F.coalesce("_ly", F.lit(0)) + F.lit(0.25) * F.coalesce("_ly_prev", F.lit(0))
              + F.lit(0.25) * F.coalesce("_ly_next", F.lit(0)))
    ratio = F.when(F.col("_then") > 0, F.col("_now") / F.col("_then"))
    fallback = F.coalesce(F.col("_now"), F.lit(0)) / F.lit(float(recent))
    predicted = F.when(F.col("_ly").isNotNull() & ratio.isNotNull(), smooth * ratio).otherwise(fallback)
    return t.select(key, "week_start", predicted.cast("double").alias("predicted"))


def forecast_state_arrivals_of(current: DataFrame) -> DataFrame:
    return seasonal_forecast(weekly_counts(current))


def forecast_state_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly arrivals per cleaned state for the eight weeks from 2017-11-06."""
    return forecast_state_arrivals_of(current_cleaned(spark, tables_dir))


# ---------------------------------------------------------------- visa purpose

# Columns that the features below are made of.
PURPOSE_COLUMNS = ["i94port", "country_code", "i94mode", "i94bir", "gender", "visapost", "airline", "dtaddto", "occup"]


def purpose_features(df: DataFrame) -> DataFrame:
    """Categorical features of a record that bear on its visa purpose, one row per feature."""
    stay_kind = (F.when(F.col("dtaddto").isNull(), "none")
                 .when(F.col("dtaddto") == "D/S", "duration_of_status").otherwise("dated"))
    feats = F.array(*[
        F.struct(F.lit(name).alias("feature"), F.coalesce(value.cast("string"), F.lit("<null>")).alias("value"))
        for name, value in [
            ("i94port", F.col("i94port")),
            ("country_code", F.col("country_code")),
            ("i94mode", F.col("i94mode")),
            ("age_band", age_band(F.col("i94bir"))),
            ("gender", F.col("gender")),
            ("has_visapost", F.col("visapost").isNotNull()),
            ("airline", F.col("airline")),
            ("stay_kind", stay_kind),
            ("has_occup", F.col("occup").isNotNull()),
        ]])
    return df.select("cicid", "i94visa", F.explode(feats).alias("_f")).select("cicid", "i94visa", "_f.*")


def train_purpose_model(labeled: DataFrame, alpha: float = 1.0) -> tuple[list, DataFrame, DataFrame]:
    """Naive Bayes over categorical features, learned with group-by counts.

    Returns (class labels, base score per class, delta per feature value and
    class). A record's score for a class is its base score (log prior plus
    the Laplace-smoothed log likelihood of an unseen value for every
    feature) plus the deltas of the feature values it matches. The tables
    hold classes times distinct feature values rows, independent of the
    number of records; the labels are a handful of values.
    """
    priors = labeled.groupBy("i94visa").agg(F.count(F.lit(1)).alias("_c"))
    classes = sorted(r[0] for r in priors.select("i94visa").collect())
    per_class = F.explode(F.array(*[F.lit(c) for c in classes])).alias("i94visa")
    total = priors.select(F.sum("_c")).scalar()
    feats = purpose_features(labeled)
    cardinality = feats.groupBy("feature").agg(F.count_distinct("value").alias("_k"))
    unseen = (cardinality.select("feature", "_k", per_class).join(priors, "i94visa")
              .withColumn("unseen", F.log(F.lit(alpha) / (F.col("_c") + alpha * F.col("_k")))))
    base = (unseen.groupBy("i94visa").agg(F.sum("unseen").alias("_u"))
            .join(priors, "i94visa")
            .select("i94visa", (F.log(F.col("_c") / total) + F.col("_u")).alias("base")))
    counts = feats.groupBy("feature", "value", "i94visa").agg(F.count(F.lit(1)).alias("_n"))
    delta = (counts.join(unseen, ["feature", "i94visa"])
             .select("feature", "value", "i94visa",
                     (F.log((F.col("_n") + alpha) / (F.col("_c") + alpha * F.col("_k"))) - F.col("unseen"))
                     .alias("delta")))
    return classes, base, delta


def predict_purpose(unlabeled: DataFrame, classes: list, base: DataFrame, delta: DataFrame) -> DataFrame:
    """Most probable visa purpose per record (``cicid``), with its posterior probability."""
    per_class = F.explode(F.array(*[F.lit(c) for c in classes])).alias("i94visa")
    rows = unlabeled.select("cicid", per_class).join(bounded_broadcast(base), "i94visa")
    feats = purpose_features(unlabeled.withColumn("i94visa", F.lit(None).cast("double"))).drop("i94visa")
    matched = (feats.join(bounded_broadcast(delta), ["feature", "value"])
               .groupBy("cicid", "i94visa").agg(F.sum("delta").alias("_d")))
    scored = (rows.join(matched, ["cicid", "i94visa"], "left")
              .withColumn("score", F.col("base") + F.coalesce(F.col("_d"), F.lit(0.0))))
    best = scored.groupBy("cicid").agg(
        F.max_by("i94visa", "score").alias("predicted_i94visa"),
        F.max("score").alias("_top"),
        F.collect_list("score").alias("_scores"))
    norm = F.aggregate("_scores", F.lit(0.0), lambda acc, s: acc + F.exp(s - F.col("_top")))
    return best.select("cicid", "predicted_i94visa", (F.lit(1.0) / norm).alias("confidence"))


def impute_visa_purpose_of(current: DataFrame) -> DataFrame:
    """Visa purpose predicted for records without a visa type, learned from those with one."""
    labeled = current.where(F.col("visatype").isNotNull() & F.col("i94visa").isNotNull())
    unlabeled = current.where(F.col("visatype").isNull())
    classes, base, delta = train_purpose_model(labeled)
    return predict_purpose(unlabeled, classes, base, delta)


def impute_visa_purpose(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = current_cleaned(spark, tables_dir).select("cicid", "visatype", "i94visa", *PURPOSE_COLUMNS)
    return impute_visa_purpose_of(stored_once(current, "purpose-records"))
