"""The SQL-checkable jobs on the small tables with nulls, repeated rows and keys."""

import os

import pytest

from carelens.plans import cohort_jobs as CJ
from carelens.plans import feature_jobs as FJ
from carelens.plans import metric_jobs as MJ
from carelens.plans import quality_jobs as QJ
from carelens.plans import report_jobs as RJ
from support import assert_same, data_root, duck

CASES = [
    (CJ.cohort_frame, CJ.COHORT_SQL),
    (CJ.cohort_row_counts, CJ.STAGE_COUNTS_SQL),
    (CJ.cohort_mortality_by_stratum_year, CJ.COHORT_MORTALITY_SQL),
    (CJ.top_primary_codes, CJ.TOP_PRIMARY_CODES_SQL),
    (FJ.condition_prevalence_by_stratum, FJ.CHARLSON_PREVALENCE_SQL),
    (FJ.mortality_by_charlson_condition, FJ.CHARLSON_CONDITION_MORTALITY_SQL),
    (MJ.score_report_by_stratum, MJ.SCORE_REPORT_SQL),
    (MJ.stratified_folds, MJ.STRATIFIED_FOLDS_SQL),
    (QJ.unmapped_primary_codes, QJ.UNMAPPED_CODES_SQL),
    (QJ.malformed_diagnosis_codes, QJ.MALFORMED_CODES_SQL),
    (QJ.supplement_coverage, QJ.SUPPLEMENT_COVERAGE_SQL),
    (QJ.death_record_conflicts, QJ.DEATH_CONFLICTS_SQL),
    (RJ.report_best_scores, RJ.BEST_SCORES_SQL),
    (RJ.compare_calibration_best, RJ.COMPARE_BEST_SQL),
    (RJ.lookup_calibration, RJ.LOOKUP_CALIBRATION_SQL),
]


@pytest.fixture(scope="module")
def odd_dir():
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables_match_sql(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)
