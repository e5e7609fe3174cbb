import pytest
from pyspark.sql import functions as F

from carelens.functions.curves import display_name, parse_number_array
from carelens.plans import quality_jobs as Q
from carelens.plans import report_jobs as R
from support import assert_same, duck


def test_report_jobs_match_sql(spark, small_dir):
    con = duck(small_dir)
    assert_same(R.report_best_scores(spark, small_dir), con, R.BEST_SCORES_SQL)
    assert_same(R.report_best_calibration(spark, small_dir), con, R.BEST_CALIBRATION_SQL)
    assert_same(R.compare_calibration_best(spark, small_dir), con, R.COMPARE_BEST_SQL)
    assert_same(R.compare_calibration_reruns(spark, small_dir), con, R.COMPARE_RERUNS_SQL)
    assert_same(R.lookup_calibration(spark, small_dir), con, R.LOOKUP_CALIBRATION_SQL)
    assert_same(R.rename_model_labels(spark, small_dir), con, R.RENAME_LABELS_SQL)
    assert_same(R.calibration_points(spark, small_dir), con, R.CALIBRATION_POINTS_SQL)
    assert_same(R.distinct_models_per_stratum(spark, small_dir), con, R.DISTINCT_MODELS_SQL)
    assert_same(R.best_model_per_stratum(spark, small_dir), con, R.BEST_MODEL_SQL)


def test_curve_text_and_names(spark):
    df = spark.createDataFrame(
        [("[0.  0.5 1. ]", "Charl_Calib_XGBoost_default"), ("[2.06e-05 4.1e-01\n 9.7e-01]", "Calib_LogisticRegression_l1_saga")],
        "t string, m string",
    )
    out = df.select(parse_number_array(F.col("t")).alias("a"), display_name(F.col("m")).alias("d")).collect()
    assert out[0]["a"] == [0.0, 0.5, 1.0] and out[0]["d"] == "CG_XGB"
    assert out[1]["a"] == [2.06e-05, 0.41, 0.97] and out[1]["d"] == "Lasso Regression_saga"


def test_best_runs_ties_and_undated(spark):
    # Made-up log rows: reruns scoring 0.4, 0.6, 0.6, and a stratum whose only best run is undated.
    from carelens.operators import reports as OR
    import datetime as dt

    d = dt.date(2022, 1, 1)
    cal = spark.createDataFrame(
        [("m", 1, "[0.]", "[0.]", 0.4, d), ("m", 1, "[0.]", "[0.]", 0.6, d), ("m", 1, "[1.]", "[1.]", 0.6, None)],
        "model string, diag_group int, fraction_of_positives string, mean_predicted_value string, pr_auc_score double, date_run date",
    )
    assert OR.best_calibration(cal).count() == 2
    cols = "model_name string, pr_auc_score double, roc_auc_score double, f_score_live double, f_score_dead double, precision_live double, precision_dead double, recall_live double, recall_dead double, support_live long, support_dead long, diag_group int, date_run date, source_table string"
    scores = spark.createDataFrame(
        [
            ("m", 0.4, 0.5, 0.1, 0.1, 0.1, 0.1, 0.1, 0.1, 1, 1, 1, d, "ccs_scores"),
            ("m", 0.6, 0.5, 0.1, 0.1, 0.1, 0.1, 0.1, 0.1, 1, 1, 1, d, "ccs_scores"),
            ("m", 0.6, 0.7, 0.1, 0.1, 0.1, 0.1, 0.1, 0.1, 1, 1, 1, d, "ccs_scores"),
            ("m", 0.9, 0.5, 0.1, 0.1, 0.1, 0.1, 0.1, 0.1, 1, 1, 2, None, "ccs_scores"),
            ("m", 0.2, 0.5, 0.1, 0.1, 0.1, 0.1, 0.1, 0.1, 1, 1, 2, d, "ccs_scores"),
        ],
        cols,
    )
    out = OR.best_scores(scores).collect()
    assert [(r["diag_group"], r["roc_auc_score"]) for r in out] == [(1, 0.7)]


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_quality_jobs_match_sql(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    con = duck(data_dir)
    assert_same(Q.unmapped_primary_codes(spark, data_dir), con, Q.UNMAPPED_CODES_SQL)
    assert_same(Q.malformed_diagnosis_codes(spark, data_dir), con, Q.MALFORMED_CODES_SQL)
    assert_same(Q.supplement_coverage(spark, data_dir), con, Q.SUPPLEMENT_COVERAGE_SQL)
    assert_same(Q.death_record_conflicts(spark, data_dir), con, Q.DEATH_CONFLICTS_SQL)


def test_episode_duplicates(spark, medium_dir):
    dup = Q.episode_duplicates(spark, medium_dir)
    rows = dup.collect()
    assert rows
    for r in rows:
        assert r["deliveries"] >= 2 and 1 <= r["versions"] <= r["deliveries"]
        assert (r["versions"] == 1) == (r["changed_columns"] == [])
    # Re-deliveries with an appended code change codes and the load time.
    assert any(r["changed_columns"] == ["codes", "extract_ts"] for r in rows)
