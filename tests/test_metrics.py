import math

import pytest
from pyspark.sql import functions as F

from carelens.operators import metrics as M
from carelens.operators import splits as S
from carelens.plans import metric_jobs as J
from carelens.plans.cohort_jobs import cohort_frame
from support import assert_same, duck

# The worked example: eight predictions and their labels.
EXAMPLE = [(0.9, 1), (0.8, 0), (0.8, 1), (0.5, 1), (0.4, 0), (0.2, 0), (0.1, 0), (0.0, 0)]


@pytest.fixture()
def example(spark):
    return spark.createDataFrame([("g", p, y) for p, y in EXAMPLE], "g string, probability double, label int")


def test_worked_example(example):
    r = M.ranking_scores(example, ["g"]).first()
    assert math.isclose(r["average_precision"], 29 / 36)
    assert math.isclose(r["roc_auc"], 0.9)
    cs = M.class_scores(example, ["g"]).first()
    for k in ("precision_dead", "recall_dead", "f_score_dead"):
        assert math.isclose(cs[k], 2 / 3)
    for k in ("precision_live", "recall_live", "f_score_live"):
        assert math.isclose(cs[k], 0.8)
    assert (cs["support_live"], cs["support_dead"]) == (5, 3)
    ms = M.macro_scores(example, ["g"]).first()
    assert math.isclose(ms["macro_precision"], 11 / 15) and math.isclose(ms["macro_recall"], 11 / 15)
    curve = sorted((r["bin"], r["fraction_of_positives"], r["mean_predicted_value"]) for r in M.calibration_curve(example, ["g"]).collect())
    want = [(0, 0, 0.05), (1, 0, 0.2), (3, 0, 0.4), (4, 1, 0.5), (7, 0.5, 0.8), (8, 1, 0.9)]
    assert [(b, round(f, 9), round(m, 9)) for b, f, m in curve] == want


def test_ranking_is_exact_across_buckets(spark):
    # Scores spread over many buckets: compare with a brute-force pair count.
    rows = [("g", ((i * 7919) % 1000) / 1000.0, int((i * 31) % 7 == 0)) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, probability double, label int")
    r = M.ranking_scores(df, ["g"]).first()
    pos = [p for _, p, y in rows if y == 1]
    neg = [p for _, p, y in rows if y == 0]
    auc = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
    assert math.isclose(r["roc_auc"], auc, rel_tol=1e-12)
    srt = sorted(set(p for _, p, _ in rows), reverse=True)
    ap, prev = 0.0, 0.0
    for t in srt:
        tp = sum(1 for _, p, y in rows if p >= t and y == 1)
        fp = sum(1 for _, p, y in rows if p >= t and y == 0)
        rec = tp / len(pos)
        ap += (rec - prev) * tp / (tp + fp)
        prev = rec
    assert math.isclose(r["average_precision"], ap, rel_tol=1e-12)


def test_metric_jobs_match_sql(spark, small_dir):
    con = duck(small_dir)
    assert_same(J.precision_recall_curve_by_stratum(spark, small_dir), con, J.PR_CURVE_SQL)
    assert_same(J.average_precision_by_stratum(spark, small_dir), con, J.AVERAGE_PRECISION_SQL)
    assert_same(J.roc_auc_by_stratum(spark, small_dir), con, J.ROC_AUC_SQL)
    assert_same(J.class_scores_by_stratum(spark, small_dir), con, J.CLASS_SCORES_SQL)
    assert_same(J.macro_scores_by_stratum(spark, small_dir), con, J.MACRO_SCORES_SQL)
    assert_same(J.score_report_by_stratum(spark, small_dir), con, J.SCORE_REPORT_SQL)
    assert_same(J.calibration_curve_by_stratum(spark, small_dir), con, J.CALIBRATION_CURVE_SQL)
    assert_same(J.calibration_record_by_stratum(spark, small_dir), con, J.CALIBRATION_RECORD_SQL)


def test_folds_and_weights_match_sql(spark, medium_dir):
    con = duck(medium_dir)
    assert_same(J.stratified_folds(spark, medium_dir), con, J.STRATIFIED_FOLDS_SQL)
    assert_same(J.balanced_class_weights(spark, medium_dir), con, J.CLASS_WEIGHTS_SQL)


def test_folds_span_key_blocks(spark):
    # Keys far apart fall in different ranking blocks; folds must equal a plain rank.
    rows = [(i % 2, int(i % 3 == 0), i * 40_000 + (i % 7)) for i in range(157)]
    a = spark.createDataFrame(rows, "stratum int, died int, episode_id long")
    got = {(r["stratum"], r["died"], r["episode_id"]): r["fold"] for r in S.stratified_folds(a, ["stratum"], "died", "episode_id").collect()}
    for key in {(s, d) for s, d, _ in rows}:
        ids = sorted(e for s, d, e in rows if (s, d) == key)
        n = len(ids)
        q, rem = divmod(n, 5)
        sizes = [q + 1] * rem + [q] * (5 - rem)
        expected, start = {}, 0
        for f, size in enumerate(sizes):
            for e in ids[start : start + size]:
                expected[e] = f
            start += size
        assert all(got[(key[0], key[1], e)] == expected[e] for e in ids)


def test_folds_do_not_depend_on_partitioning(spark):
    rows = [(i % 3, int(i % 4 == 0), 1000 - i) for i in range(203)]
    a = spark.createDataFrame(rows, "stratum int, died int, episode_id long")
    f1 = S.stratified_folds(a, ["stratum"], "died", "episode_id")
    f2 = S.stratified_folds(a.repartition(7), ["stratum"], "died", "episode_id")
    assert sorted(f1.collect()) == sorted(f2.collect())
    sizes = f1.groupBy("stratum", "died", "fold").count().groupBy("stratum", "died").agg(
        (F.max("count") - F.min("count")).alias("spread")
    )
    assert sizes.where("spread > 1").count() == 0


def test_approximations_within_bounds(spark, medium_dir):
    exact = M.ranking_scores(J.hashed_predictions(spark, medium_dir), ["stratum"])
    approx = J.approx_roc_auc_binned(spark, medium_dir).join(
        J.approx_average_precision_binned(spark, medium_dir).select("stratum", "deaths", "average_precision"), "stratum"
    )
    pred = J.hashed_predictions(spark, medium_dir).withColumn("b", F.floor(F.col("probability") * 1000))
    same = (
        pred.groupBy("stratum", "b")
        .agg(F.count_if(F.col("label") == 1).alias("p"), F.count_if(F.col("label") == 0).alias("n"))
        .groupBy("stratum")
        .agg(F.sum(F.col("p") * F.col("n")).alias("pairs"), F.sum("p").alias("P"), F.sum("n").alias("N"))
        .select("stratum", (F.try_divide(F.col("pairs"), F.col("P") * F.col("N")) / 2 + 1e-9).alias("bound"))
    )
    renamed = approx.withColumnRenamed("roc_auc", "a_auc").withColumnRenamed("average_precision", "a_ap")
    rows = exact.join(renamed, "stratum").join(same, "stratum").collect()
    assert rows
    for r in rows:
        if r["roc_auc"] is not None:
            assert abs(r["roc_auc"] - r["a_auc"]) <= r["bound"]
        if r["average_precision"] is not None and r["deaths"] >= 20:
            assert abs(r["average_precision"] - r["a_ap"]) < 0.01


def test_baseline_within_allowed_error(spark, medium_dir):
    for r in J.stratified_baseline_by_stratum(spark, medium_dir).collect():
        if r["train_rate"] is None:
            continue
        n, p = r["test_rows"], r["train_rate"]
        assert abs(r["predicted_deaths"] - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1


def test_distinct_patients_estimate(spark, medium_dir):
    est = {r["stratum"]: (r["rows"], r["patients"]) for r in J.approx_distinct_patients_by_stratum(spark, medium_dir).collect()}
    exact = {
        r["stratum"]: (r["rows"], r["n"])
        for r in cohort_frame(spark, medium_dir).groupBy("stratum").agg(F.count("*").alias("rows"), F.countDistinct("patient_id").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    for s, (rows, n) in exact.items():
        assert est[s][0] == rows
        if n < 100:
            assert est[s][1] == n
        else:
            assert abs(est[s][1] - n) <= 0.05 * n
