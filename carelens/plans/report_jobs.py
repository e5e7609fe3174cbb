"""Report jobs over the logged holdout scores and calibration curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.curves import display_name, parse_number_array, shortest_decimal
from carelens.operators import reports as R
from carelens.sources.tables import Tables


def report_best_scores(spark: SparkSession, data_dir: str, source: str = "ccs_scores", strata=None, models=None, prefix: str = "") -> DataFrame:
    return R.best_scores(Tables(spark, data_dir).score_log, source, strata, models, prefix)


def report_best_calibration(spark: SparkSession, data_dir: str, strata=None, models=None, prefix: str = "") -> DataFrame:
    return R.best_calibration(Tables(spark, data_dir).calibration_log, strata, models, prefix)


def compare_calibration_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curve points of the best run of every model in every stratum."""
    log = Tables(spark, data_dir).calibration_log
    order = [F.col("pr_auc_score").desc(), F.col("date_run").desc_nulls_last(), *R.text_order()]
    chosen = R.pick_one(log, ["diag_group", "model"], order)
    pts = R.curve_points(chosen, ["diag_group", "model", "pr_auc_score"])
    return pts.select("diag_group", "model", "point", "fraction_of_positives", "mean_predicted_value", "pr_auc_score")


def compare_calibration_reruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curve points of every rerun with a distinct PR AUC, labelled model_PR_score."""
    log = Tables(spark, data_dir).calibration_log
    order = [F.col("date_run").desc_nulls_last(), *R.text_order()]
    chosen = R.pick_one(log, ["diag_group", "model", "pr_auc_score"], order)
    labelled = chosen.withColumn(
        "label", F.concat(F.col("model"), F.lit("_PR_"), shortest_decimal(F.col("pr_auc_score")))
    )
    pts = R.curve_points(labelled, ["diag_group", "label"])
    return pts.select("diag_group", "label", "point", "fraction_of_positives", "mean_predicted_value")


def lookup_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """One calibration record per model and stratum, curves as arrays."""
    log = Tables(spark, data_dir).calibration_log
    order = [F.col("date_run").desc_nulls_last(), F.col("pr_auc_score").desc(), *R.text_order()]
    chosen = R.pick_one(log, ["model", "diag_group"], order)
    return chosen.select(
        "model",
        "diag_group",
        parse_number_array(F.col("fraction_of_positives")).alias("fraction_of_positives"),
        parse_number_array(F.col("mean_predicted_value")).alias("mean_predicted_value"),
        "pr_auc_score",
        "date_run",
    )


def rename_model_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    names = t.score_log.select(F.col("model_name").alias("model")).union(t.calibration_log.select("model")).distinct()
    return names.select("model", display_name(F.col("model")).alias("display"))


def calibration_points(spark: SparkSession, data_dir: str) -> DataFrame:
    log = Tables(spark, data_dir).calibration_log
    pts = R.curve_points(log, ["model", "diag_group", "date_run", "pr_auc_score"])
    return pts.select("model", "diag_group", "date_run", "pr_auc_score", "point", "fraction_of_positives", "mean_predicted_value")


def distinct_models_per_stratum(spark: SparkSession, data_dir: str) -> DataFrame:
    log = Tables(spark, data_dir).score_log
    return log.groupBy("diag_group").agg(F.array_sort(F.collect_set("model_name")).alias("models")).withColumn(
        "n_models", F.size("models")
    )


def best_model_per_stratum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-scoring (encoding, model) of every stratum over dated runs; ties kept."""
    log = Tables(spark, data_dir).score_log.where(F.col("date_run").isNotNull())
    best = R.top_rank(log, ["diag_group"], "pr_auc_score")
    return best.groupBy("diag_group", "source_table", "model_name").agg(
        F.first("pr_auc_score").alias("best_pr_auc"), F.count(F.lit(1)).alias("runs")
    )


# ---------------------------------------------------------------- SQL statements of the same results

BEST_SCORES_SQL = """
WITH ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY model_name, diag_group ORDER BY pr_auc_score DESC) AS rank
  FROM score_log WHERE source_table = 'ccs_scores'
), kept AS (
  SELECT *, row_number() OVER (PARTITION BY model_name, diag_group ORDER BY date_run DESC, roc_auc_score DESC,
      f_score_dead DESC, precision_dead DESC, recall_dead DESC, support_live DESC, support_dead DESC) AS pick
  FROM ranked WHERE rank = 1 AND date_run IS NOT NULL
)
SELECT model_name AS model, diag_group, pr_auc_score, roc_auc_score, f_score_dead, precision_dead, recall_dead,
  support_live, support_dead, date_run, CAST(rank AS INTEGER) AS rank
FROM kept WHERE pick = 1
"""

BEST_CALIBRATION_SQL = """
SELECT model, diag_group, fraction_of_positives, mean_predicted_value, pr_auc_score, date_run, CAST(rank AS INTEGER) AS rank
FROM (SELECT *, dense_rank() OVER (PARTITION BY model, diag_group ORDER BY pr_auc_score DESC) AS rank FROM calibration_log)
WHERE rank = 1
"""

_PARSE = "list_transform(list_filter(regexp_split_to_array(trim(regexp_replace({c}, '[\\[\\]\\s]+', ' ', 'g')), ' '), lambda x: length(x) > 0), lambda x: CAST(x AS DOUBLE))"

_POINTS = """
, parsed AS (SELECT *, {f} AS fa, {m} AS ma FROM chosen)
SELECT {keys}, CAST(i - 1 AS INTEGER) AS point, fa[i] AS fraction_of_positives, ma[i] AS mean_predicted_value{extra}
FROM parsed, range(1, len(fa) + 1) AS r(i)
"""

COMPARE_BEST_SQL = """
WITH chosen AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY diag_group, model ORDER BY pr_auc_score DESC,
      date_run DESC NULLS LAST, fraction_of_positives, mean_predicted_value) AS pick FROM calibration_log) WHERE pick = 1
)""" + _POINTS.format(
    f=_PARSE.format(c="fraction_of_positives"), m=_PARSE.format(c="mean_predicted_value"), keys="diag_group, model", extra=", pr_auc_score"
)

COMPARE_RERUNS_SQL = """
WITH chosen AS (
  SELECT *, model || '_PR_' || CAST(pr_auc_score AS VARCHAR) AS label FROM (
    SELECT *, row_number() OVER (PARTITION BY diag_group, model, pr_auc_score ORDER BY
      date_run DESC NULLS LAST, fraction_of_positives, mean_predicted_value) AS pick FROM calibration_log) WHERE pick = 1
)""" + _POINTS.format(
    f=_PARSE.format(c="fraction_of_positives"), m=_PARSE.format(c="mean_predicted_value"), keys="diag_group, label", extra=""
)

CALIBRATION_POINTS_SQL = "WITH chosen AS (SELECT * FROM calibration_log)" + _POINTS.format(
    f=_PARSE.format(c="fraction_of_positives"),
    m=_PARSE.format(c="mean_predicted_value"),
    keys="model, diag_group, date_run, pr_auc_score",
    extra="",
)

LOOKUP_CALIBRATION_SQL = f"""
SELECT model, diag_group, {_PARSE.format(c="fraction_of_positives")} AS fraction_of_positives,
  {_PARSE.format(c="mean_predicted_value")} AS mean_predicted_value, pr_auc_score, date_run
FROM (SELECT *, row_number() OVER (PARTITION BY model, diag_group ORDER BY date_run DESC NULLS LAST,
      pr_auc_score DESC, fraction_of_positives, mean_predicted_value) AS pick FROM calibration_log)
WHERE pick = 1
"""

RENAME_LABELS_SQL = """
SELECT model, replace(replace(replace(replace(replace(model, 'Calib_XGBoost_default', 'XGB'),
  'Calib_LogisticRegression_l1', 'Lasso Regression'), 'Calib_LogisticRegression_sag', 'Ridge Regression'),
  'Charl', 'CG'), 'Calib_Dummy', 'DummyClassifier') AS display
FROM (SELECT model_name AS model FROM score_log UNION SELECT model FROM calibration_log)
"""

DISTINCT_MODELS_SQL = """
SELECT diag_group, list_sort(list(DISTINCT model_name)) AS models, CAST(count(DISTINCT model_name) AS INTEGER) AS n_models
FROM score_log GROUP BY diag_group
"""

BEST_MODEL_SQL = """
WITH dated AS (SELECT * FROM score_log WHERE date_run IS NOT NULL),
best AS (SELECT diag_group, max(pr_auc_score) AS m FROM dated GROUP BY diag_group)
SELECT d.diag_group, d.source_table, d.model_name, any_value(d.pr_auc_score) AS best_pr_auc, count(*) AS runs
FROM dated d JOIN best b ON d.diag_group = b.diag_group AND d.pr_auc_score = b.m
GROUP BY d.diag_group, d.source_table, d.model_name
"""
