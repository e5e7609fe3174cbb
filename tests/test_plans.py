"""Physical plans of the table jobs: JVM-side, no pair explosions, pruned scans."""

import pytest
from pyspark.sql import functions as F

from carelens.plans import cohort_jobs as CJ
from carelens.plans import feature_jobs as FJ
from carelens.plans import metric_jobs as MJ
from carelens.plans import model_jobs
from carelens.plans import quality_jobs as QJ

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        CJ.cohort_mortality_by_stratum_year,
        CJ.cohort_row_counts,
        FJ.condition_prevalence_by_stratum,
        FJ.ccs_category_prevalence,
        MJ.score_report_by_stratum,
        MJ.approx_roc_auc_binned,
        QJ.episode_duplicates,
        QJ.malformed_diagnosis_codes,
    ],
    ids=lambda f: f.__name__,
)
def test_table_jobs_stay_in_the_jvm(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert not [x for x in FORBIDDEN if x in plan]


def test_code_map_is_broadcast_and_scan_pruned(spark, medium_dir):
    df = CJ.cohort_frame(spark, medium_dir)
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan
    # The episode scan reads only the columns the cohort needs (no procedures).
    scans = [line for line in plan.splitlines() if "episodes.parquet" in line or "ReadSchema" in line]
    assert scans and not any("procedures" in line for line in scans)


def test_latest_delivery_is_limited_before_the_shuffle(spark, small_dir):
    plan = _plan(CJ.cohort_frame(spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_designs_build_the_cohort_once(spark, small_dir):
    rows = CJ.cohort_frame(spark, small_dir).count()
    seen = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def counted(band):
        seen.add(1)
        return band

    model_jobs.design_with_folds(spark, small_dir, "charlson", CJ.cohort_frame(spark, small_dir).withColumn("age_band", counted("age_band")))
    assert 0 < seen.value <= rows


def test_coefficients_of_all_encodings_share_one_cohort(spark, small_dir, monkeypatch):
    built, make = [], CJ.cohort_frame
    for module in (model_jobs, FJ):
        monkeypatch.setattr(module, "cohort_frame", lambda *args: built.append(1) or make(*args))
    monkeypatch.setattr(model_jobs, "mean_fold_coefficients", lambda spark, counts, *_: counts)
    model_jobs.experiment_coefficients(spark, small_dir, ("charlson", "elixhauser"))
    assert len(built) == 1
