from pyspark.sql import functions as F

from carelens.operators.features import with_matches
from carelens.plans import feature_jobs as J
from support import assert_same, duck


def test_charlson_features_match_sql(spark, medium_dir):
    assert_same(J.feature_frame(spark, medium_dir, "charlson"), duck(medium_dir), J.CHARLSON_FEATURES_SQL)


def test_elixhauser_features_match_sql(spark, medium_dir):
    assert_same(J.feature_frame(spark, medium_dir, "elixhauser"), duck(medium_dir), J.ELIXHAUSER_FEATURES_SQL)


def test_ccs_features_match_sql(spark, small_dir):
    assert_same(J.feature_frame(spark, small_dir, "ccs"), duck(small_dir), J.CCS_FEATURES_SQL)


def test_prevalence_queries_match_sql(spark, small_dir):
    con = duck(small_dir)
    assert_same(J.condition_prevalence_by_stratum(spark, small_dir), con, J.CHARLSON_PREVALENCE_SQL)
    assert_same(J.elixhauser_condition_prevalence(spark, small_dir), con, J.ELIXHAUSER_PREVALENCE_SQL)
    assert_same(J.ccs_category_prevalence(spark, small_dir), con, J.CCS_PREVALENCE_SQL)
    assert_same(J.mortality_by_charlson_condition(spark, small_dir), con, J.CHARLSON_CONDITION_MORTALITY_SQL)


def test_code_dimension_lists(spark, small_dir):
    con = duck(small_dir)
    assert_same(J.category_code_sets(spark, small_dir), con, J.CATEGORY_CODE_SETS_SQL)
    assert_same(J.stratum_code_lists(spark, small_dir), con, J.STRATUM_CODE_LISTS_SQL)


def test_design_rows_start_with_base_features(spark, small_dir):
    dm = J.design_matrix(spark, small_dir, "charlson")
    bad = dm.where(~((F.col("active")[0] == "age_band") & (F.col("active")[1] == "birthweight_band"))).count()
    assert bad == 0
    poly = J.polynomial_expansion(spark, small_dir)
    a = F.size(F.col("active"))
    joined = poly.join(dm.select("episode_id", "active"), "episode_id").where(
        F.col("n_terms") != 2 * a + a * (a - 1) / 2
    )
    assert joined.count() == 0


def test_matches_are_those_of_substrings(spark):
    values = {"A00": {3}, "A001": {1, 2}, "B12X": {5}, "12X": {4}}
    texts = ["A001,B120", "a001", "A00", " A00.1", "B12X", "A0", "", None, "XA00", "éB12Xé", "A00,1", "B1,2X"]
    df = with_matches(spark.createDataFrame([(t,) for t in texts], "codes string"), values, "found")
    for row in df.collect():
        assert row.found == sorted({v for k, found in values.items() if k in (row.codes or "") for v in found}), row.codes


def test_features_are_built_in_one_scan(spark, small_dir):
    for scheme in ("charlson", "ccs"):
        plan = J.feature_frame(spark, small_dir, scheme)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("/episodes.parquet") == 1 and "hashpartitioning(codes" not in plan


def test_prevalence_reads_the_episodes_once(spark, small_dir):
    for job in (J.condition_prevalence_by_stratum, J.ccs_category_prevalence):
        assert job(spark, small_dir)._jdf.queryExecution().executedPlan().toString().count("/episodes.parquet") == 1


def test_only_places_that_start_a_code_are_looked_up(spark):
    texts = ["A0", "01", None, "A00", "A0A001", "xA001"]
    df = with_matches(spark.createDataFrame([(t,) for t in texts], "codes string"), {"A00": {7}, "A001": {2, 9}}, "found")
    assert [r.found for r in df.collect()] == [[], [], [], [7], [2, 7, 9], [2, 7, 9]]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "regexp_extract_all(codes" in plan and "split(codes" not in plan
