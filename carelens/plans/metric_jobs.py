"""Metric jobs over the cohort with a stand-in risk score.

The metric operators are the ones the experiments use on model
probabilities; these jobs run them on scores derived from the cohort (the
age band, or a near-continuous hash of the episode key) so every metric can
be checked against plain SQL over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators import metrics as M
from carelens.operators import splits as S
from carelens.plans.cohort_jobs import COHORT_CTE, cohort_frame

BY = ["stratum"]
HASH_MODULUS = 1000003


def age_band_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cohort row with probability age_band / 21 and its label."""
    c = cohort_frame(spark, data_dir)
    return c.select("stratum", (F.col("age_band") / 21.0).alias("probability"), F.col("died").alias("label"))


def hashed_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cohort row with a near-continuous score from the episode key."""
    c = cohort_frame(spark, data_dir)
    p = (F.pmod(F.col("episode_id"), F.lit(HASH_MODULUS)) / float(HASH_MODULUS)).alias("probability")
    return c.select("stratum", p, F.col("died").alias("label"))


def precision_recall_curve_by_stratum(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.precision_recall_curve(age_band_predictions(spark, data_dir), BY)


def average_precision_by_stratum(spark: SparkSession, data_dir: str) -> DataFrame:
    r = M.ranking_scores(age_band_predictions(spark, data_dir), BY)
    return r.select("stratum", "rows", "average_precision")


def roc_auc_by_stratum(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.ranking_scores(age_band_predictions(spark, data_dir), BY).select("stratum", "roc_auc")


def class_scores_by_stratum(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.class_scores(age_band_predictions(spark, data_dir), BY)


def macro_scores_by_stratum(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.macro_scores(age_band_predictions(spark, data_dir), BY)


def score_report_by_stratum(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.score_report(age_band_predictions(spark, data_dir), BY)


def calibration_curve_by_stratum(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.calibration_curve(age_band_predictions(spark, data_dir), BY)


def calibration_record_by_stratum(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.calibration_record(age_band_predictions(spark, data_dir), BY)


# Histogram resolution of the approximate ranking metrics: 64 sub-bins in each
# of 1,000 equal-width bins, so same-bin pairs are a subset of the 1,000-bin
# ones and the ROC error stays within half their share.
HISTOGRAM_BINS = 64_000


def approx_roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of a near-continuous score from score histograms."""
    r = M.binned_ranking_scores(hashed_predictions(spark, data_dir), BY, bins=HISTOGRAM_BINS)
    return r.select("stratum", "rows", "roc_auc")


def approx_average_precision_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision of a near-continuous score from score histograms."""
    r = M.binned_ranking_scores(hashed_predictions(spark, data_dir), BY, bins=HISTOGRAM_BINS)
    return r.select("stratum", "rows", "deaths", "average_precision")


# HLL sketch size (log2 of buckets): about 0.8% standard error.
HLL_LG_K = 14


def approx_distinct_patients_by_stratum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and estimated distinct patients per stratum.

    A mergeable HLL sketch per stratum: exact while a stratum has few
    patients (the sketch keeps its hashed keys as a list or set), and within
    a few percent beyond.  Sketches merge map-side, so no stratum's patients
    gather in one task.
    """
    c = cohort_frame(spark, data_dir)
    return c.groupBy("stratum").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("patient_id", HLL_LG_K)).alias("patients"),
    )


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    c = cohort_frame(spark, data_dir)
    return c.where(~S.is_test(F.col("year_index")))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows of every mapped stratum with their fold (0-4)."""
    rows = training_rows(spark, data_dir).where(F.col("stratum").isNotNull()).select("episode_id", "stratum", "died")
    return S.stratified_folds(rows, ["stratum"], "died", "episode_id")


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = training_rows(spark, data_dir).select("stratum", "died")
    return S.balanced_class_weights(rows, ["stratum"], "died")


def stratified_baseline_by_stratum(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Chance baseline: each test row is predicted dead with probability equal
    to its stratum's training death rate, drawn from a hash of the row."""
    c = cohort_frame(spark, data_dir)
    test = S.is_test(F.col("year_index"))
    rates = c.where(~test).groupBy("stratum").agg(F.avg("died").alias("train_rate"))
    draws = c.where(test).select(
        "stratum",
        "died",
        # One uniform draw per test row; repeated rows draw separately.
        F.rand(seed).alias("_u"),
    )
    joined = M.null_safe_join(draws, rates, ["stratum"], "left")
    return joined.groupBy("stratum").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(F.col("died") == 1).alias("test_deaths"),
        F.first("train_rate").alias("train_rate"),
        F.count_if(F.col("_u") < F.col("train_rate")).alias("predicted_deaths"),
    )


# ---------------------------------------------------------------- SQL statements of the same results

_PRED = "WITH " + COHORT_CTE + """
, pred AS (SELECT stratum, age_band / 21.0 AS p, died AS y FROM cohort)
, sc AS (SELECT stratum, p, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y <> 1) AS neg FROM pred GROUP BY stratum, p)
, cum AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
         sum(pos) OVER (PARTITION BY stratum) AS tot_pos, sum(neg) OVER (PARTITION BY stratum) AS tot_neg
  FROM sc WINDOW w AS (PARTITION BY stratum ORDER BY p DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
, conf AS (
  SELECT stratum,
    count(*) FILTER (WHERE p > 0.5 AND y = 1) AS TP, count(*) FILTER (WHERE p > 0.5 AND y <> 1) AS FP,
    count(*) FILTER (WHERE p <= 0.5 AND y = 1) AS FN, count(*) FILTER (WHERE p <= 0.5 AND y <> 1) AS TN
  FROM pred GROUP BY stratum
)
, cls AS (
  SELECT stratum, TP, FP, FN, TN,
    CASE WHEN TP + FP = 0 THEN 0 ELSE TP / (TP + FP) END AS pd,
    CASE WHEN TP + FN = 0 THEN 0 ELSE TP / (TP + FN) END AS rd,
    CASE WHEN TN + FN = 0 THEN 0 ELSE TN / (TN + FN) END AS pl,
    CASE WHEN TN + FP = 0 THEN 0 ELSE TN / (TN + FP) END AS rl
  FROM conf
)
, ranks AS (
  SELECT stratum, any_value(tot_pos) AS tot_pos, any_value(tot_neg) AS tot_neg,
    CASE WHEN any_value(tot_pos) > 0 THEN sum(pos * tp / (tp + fp)) / any_value(tot_pos) END AS ap,
    CASE WHEN any_value(tot_pos) > 0 AND any_value(tot_neg) > 0
         THEN sum(neg * (tp - pos / 2.0)) / (any_value(tot_pos) * any_value(tot_neg)) END AS auc
  FROM cum GROUP BY stratum
)
"""

PR_CURVE_SQL = _PRED + """
SELECT stratum, p AS threshold, tp, fp, tp / (tp + fp) AS precision, CASE WHEN tot_pos > 0 THEN tp / tot_pos END AS recall FROM cum
UNION ALL
SELECT DISTINCT stratum, NULL::DOUBLE, 0, 0, 1.0, 0.0 FROM pred
"""

AVERAGE_PRECISION_SQL = _PRED + "SELECT stratum, tot_pos + tot_neg AS rows, ap AS average_precision FROM ranks"
ROC_AUC_SQL = _PRED + "SELECT stratum, auc AS roc_auc FROM ranks"

_F = "CASE WHEN {p} + {r} = 0 THEN 0 ELSE 2 * {p} * {r} / ({p} + {r}) END"

CLASS_SCORES_SQL = _PRED + f"""
SELECT stratum, {_F.format(p='pl', r='rl')} AS f_score_live, {_F.format(p='pd', r='rd')} AS f_score_dead,
  pl AS precision_live, pd AS precision_dead, rl AS recall_live, rd AS recall_dead,
  TN + FP AS support_live, TP + FN AS support_dead
FROM cls
"""

MACRO_SCORES_SQL = _PRED + "SELECT stratum, (pl + pd) / 2 AS macro_precision, (rl + rd) / 2 AS macro_recall FROM cls"


def _r3(x: str) -> str:
    return f"round_even(({x}) * 1000, 0) / 1000"


SCORE_REPORT_SQL = _PRED + f"""
SELECT r.stratum, CASE WHEN r.tot_pos = 0 OR r.tot_neg = 0 THEN 'one_class' ELSE 'ok' END AS status,
  CASE WHEN r.tot_pos > 0 AND r.tot_neg > 0 THEN {_r3('r.ap')} END AS pr_auc_score,
  CASE WHEN r.tot_pos > 0 AND r.tot_neg > 0 THEN {_r3('r.auc')} END AS roc_auc_score,
  {_r3(_F.format(p='pl', r='rl'))} AS f_score_live, {_r3(_F.format(p='pd', r='rd'))} AS f_score_dead,
  {_r3('pl')} AS precision_live, {_r3('pd')} AS precision_dead, {_r3('rl')} AS recall_live, {_r3('rd')} AS recall_dead,
  TN + FP AS support_live, TP + FN AS support_dead
FROM ranks r JOIN cls c ON r.stratum IS NOT DISTINCT FROM c.stratum
"""

_BIN = "(" + " + ".join(f"CASE WHEN p > {e} THEN 1 ELSE 0 END" for e in M.CALIBRATION_EDGES) + ")"

CALIBRATION_CURVE_SQL = _PRED + f"""
SELECT stratum, {_BIN} AS bin, count(*) AS rows, avg(CASE WHEN y = 1 THEN 1.0 ELSE 0.0 END) AS fraction_of_positives,
  avg(p) AS mean_predicted_value
FROM pred GROUP BY stratum, {_BIN}
"""

CALIBRATION_RECORD_SQL = _PRED + f"""
, curve AS (
  SELECT stratum, {_BIN} AS bin, avg(CASE WHEN y = 1 THEN 1.0 ELSE 0.0 END) AS f, avg(p) AS m
  FROM pred GROUP BY stratum, {_BIN}
)
, arrays AS (SELECT stratum, list(f ORDER BY bin) AS fraction_of_positives, list(m ORDER BY bin) AS mean_predicted_value
             FROM curve GROUP BY stratum)
SELECT a.stratum, a.fraction_of_positives, a.mean_predicted_value, {_r3('r.ap')} AS pr_auc_score
FROM arrays a JOIN ranks r ON a.stratum IS NOT DISTINCT FROM r.stratum
"""

HOLDOUT_TRAIN = "WITH " + COHORT_CTE + ", train AS (SELECT * FROM cohort WHERE coalesce(year_index, 0) <> 1)"

STRATIFIED_FOLDS_SQL = HOLDOUT_TRAIN + """
, ranked AS (
  SELECT episode_id, stratum, died,
    row_number() OVER (PARTITION BY stratum, died ORDER BY episode_id) - 1 AS r,
    count(*) OVER (PARTITION BY stratum, died) AS n
  FROM train WHERE stratum IS NOT NULL
)
SELECT episode_id, stratum, died,
  CAST(CASE WHEN r < (n % 5) * (n // 5 + 1) THEN r // (n // 5 + 1)
       ELSE (n % 5) + (r - (n % 5) * (n // 5 + 1)) // greatest(n // 5, 1) END AS INTEGER) AS fold
FROM ranked
"""

CLASS_WEIGHTS_SQL = HOLDOUT_TRAIN + """
, c AS (SELECT stratum, died, count(*) AS rows FROM train GROUP BY stratum, died)
, g AS (SELECT stratum, sum(rows) AS n, count(*) AS k FROM c GROUP BY stratum)
SELECT c.stratum, c.died, c.rows, g.n / (g.k * c.rows) AS weight
FROM c JOIN g ON c.stratum IS NOT DISTINCT FROM g.stratum
"""
