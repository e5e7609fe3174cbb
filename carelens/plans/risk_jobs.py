"""Uses of the per-stratum ridge models: risks of discharges whose outcome is not known yet, what
area deprivation would add to the models, and alerts when a provider's deaths exceed expectation."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.operators import cohort as C
from carelens.operators import features as FE
from carelens.operators import linear as L
from carelens.operators import metrics as M
from carelens.operators import patterns as P
from carelens.plans import model_jobs as MJ
from carelens.plans.cohort_jobs import table_location
from carelens.plans.feature_jobs import feature_frame
from carelens.sources.tables import Tables, publish, read_published

DECILES = 10
# Level at which built-up evidence for doubled odds of death raises an alert.
ALERT_LEVEL = 5.0


def keep_risk_models(spark: SparkSession, data_dir: str, target: str | None = None) -> str:
    """Fit a ridge model per stratum on the whole cohort and write the models as a table.

    Each row holds a stratum, the names of the model inputs and the weights: the intercept, then
    one for each input.  Returns the table's location.
    """
    t = Tables(spark, data_dir)
    space = FE.feature_space("charlson", t.code_sets, t.code_map)
    rows = FE.design(feature_frame(spark, data_dir, "charlson"), space).where("stratum is not null")
    data = L.compress(rows, ["stratum"])
    fits = L.fit_logistic(spark, data, ["stratum"], len(space.names) + 1, L.Penalty("l2"))
    target = target or table_location(spark, "risk_models", data_dir)
    publish(fits.select("stratum", F.lit(space.names).alias("inputs"), "w"), target)
    return target


def score_recent_discharges(spark: SparkSession, data_dir: str, models: str | None = None) -> DataFrame:
    """Risk of death of every episode discharged after the reporting period.

    ``models`` is the location of models kept by ``keep_risk_models``; without it they are fitted
    and kept first.  Episodes of a stratum without a model, or of none, have no probability.
    """
    t = Tables(spark, data_dir)
    space = FE.feature_space("charlson", t.code_sets, t.code_map)
    kept = read_published(spark, models or keep_risk_models(spark, data_dir))
    if kept.where(F.col("inputs") != F.lit(space.names)).limit(1).count():
        raise ValueError("the kept models were fitted on other conditions than the code sets hold now; fit them again")
    recent = C.discharged_since_period(t.episodes, t.episode_supplement, t.code_map, t.excluded_providers)
    shown = ("provider", "discharge_date")
    rows = FE.design(FE.with_conditions(recent, t.code_sets, "charlson", extra=shown), space, extra=shown)
    return MJ.with_probability(rows, kept, ["stratum"], how="left").select("episode_id", *shown, "stratum", "probability")


def deprivation_gains(spark: SparkSession, rows: DataFrame, n_features: int) -> DataFrame:
    """Held-out scores of each stratum's ridge model without and with area deprivation.

    ``rows`` are design rows with ``imd_decile``; each decile from 1 to 10 is one more input.  Both
    models of all strata are fitted together, on counted patterns.
    """
    dead = F.col("label") == 1
    counts = P.stored(
        rows.groupBy("stratum", "split", "active_idx", "imd_decile").agg(F.count_if(dead).alias("pos"), F.count_if(~dead).alias("neg")),
        "deprivation-patterns",
    )
    decile = F.when(F.col("imd_decile").between(1, DECILES), F.array(F.col("imd_decile") + (n_features - 1)))
    inputs = {"base": F.col("active_idx"), "imd": F.concat("active_idx", F.coalesce(decile, F.array().cast("array<int>")))}
    versions = F.array(*[F.struct(F.lit(name).alias("model"), idx.alias("active_idx")) for name, idx in inputs.items()])
    both = counts.select("stratum", "split", "pos", "neg", F.inline(versions))
    keys = ["stratum", "model"]
    fits = MJ.fit_patterns(spark, both.where("split = 'train'"), keys, n_features + DECILES + 1, L.Penalty("l2"))
    pred = MJ.with_probability(both.where("split = 'test'"), fits, keys)
    # Probabilities this close are equal but for rounding in the fits.
    tied = P.labelled(pred.select(*keys, F.round("probability", 9).alias("probability"), "pos", "neg"))
    scores = M.ranking_scores(tied, keys, rows="rows")
    wide = scores.groupBy("stratum").agg(
        F.max("rows").cast("bigint").alias("test_rows"),
        F.max("P").cast("bigint").alias("test_deaths"),
        *[F.max(F.when(F.col("model") == name, F.col(m))).alias(f"{name}_{m}") for m in ("average_precision", "roc_auc") for name in inputs],
    )
    return wide.withColumn("gain", F.col("imd_average_precision") - F.col("base_average_precision"))


def compare_deprivation_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """What area deprivation adds to the ridge model of every stratum, on the held-out year."""
    t = Tables(spark, data_dir)
    space = FE.feature_space("charlson", t.code_sets, t.code_map)
    extra = ("imd_decile",)
    features = FE.with_conditions(C.build_cohort_from(t, extra), t.code_sets, "charlson", extra=extra)
    rows = FE.design(features, space, extra=extra).where("stratum is not null")
    return deprivation_gains(spark, rows, len(space.names))


def excess_levels(risks: DataFrame, threshold: float = ALERT_LEVEL) -> DataFrame:
    """Evidence, day by day, that a provider's odds of death are twice those the model expects.

    Each row (provider, discharge_date, label, probability) weighs its log-likelihood ratio.  The
    level adds up the days' weights and never falls below 0, so good months do not hide a later
    excess; it goes on after an alert.  Rows are summed by day first, so a provider's window holds
    one row for each day, however many episodes it has.
    """
    weight = F.col("label") * math.log(2) - F.log1p("probability")
    days = risks.groupBy("provider", "discharge_date").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.sum("label").cast("bigint").alias("deaths"),
        F.sum("probability").alias("expected"),
        F.sum(weight).alias("weight"),
    )
    so_far = Window.partitionBy("provider").orderBy("discharge_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = days.withColumn("sum", F.sum("weight").over(so_far))
    # The level is how far the sum stands above its lowest point, or above its start at 0.
    level = F.col("sum") - F.least(F.min("sum").over(so_far), F.lit(0.0))
    return summed.withColumn("level", level).select(
        "provider", "discharge_date", "episodes", "deaths", "expected", "level", (F.col("level") >= threshold).alias("alert")
    )


def monitor_provider_mortality(spark: SparkSession, data_dir: str, threshold: float = ALERT_LEVEL) -> DataFrame:
    """Each provider's deaths against expectation through the held-out year, with alerts."""
    return excess_levels(MJ.provider_risks(spark, data_dir), threshold)


RECENT_DISCHARGES_SQL = """
WITH latest AS (
  SELECT * FROM episodes QUALIFY row_number() OVER (PARTITION BY episode_id ORDER BY extract_ts DESC) = 1
)
SELECT episode_id, provider, discharge_date, stratum
FROM latest LEFT JOIN code_map ON code = primary_code
WHERE discharge_date > DATE '2020-04-30' AND episode_status = 3 AND admit_date > DATE '1935-01-01'
  AND provider NOT IN (SELECT provider FROM excluded_providers) AND NOT contains(codes, 'U071')
  AND episode_id IN (SELECT episode_id FROM episode_supplement)
"""
