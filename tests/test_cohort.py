from carelens.plans import cohort_jobs as J
from support import assert_same, duck


def test_flagship_matches_sql(spark, small_dir):
    df = J.cohort_mortality_by_stratum_year(spark, small_dir)
    assert_same(df, duck(small_dir), J.COHORT_MORTALITY_SQL)


def test_cohort_rows_match_sql(spark, medium_dir):
    df = J.cohort_frame(spark, medium_dir)
    assert_same(df, duck(medium_dir), J.COHORT_SQL)


def test_stage_counts_match_sql(spark, medium_dir):
    df = J.cohort_row_counts(spark, medium_dir)
    assert_same(df, duck(medium_dir), J.STAGE_COUNTS_SQL)
    rows = dict((r["stage"], r["rows"]) for r in df.collect())
    order = ["delivered", "latest", "valid", "providers", "diagnoses", "period"]
    assert all(rows[a] >= rows[b] for a, b in zip(order, order[1:]))


def test_band_mortality_and_holdout(spark, medium_dir):
    con = duck(medium_dir)
    assert_same(J.mortality_by_band(spark, medium_dir), con, J.BAND_MORTALITY_SQL)
    assert_same(J.temporal_holdout(spark, medium_dir), con, J.HOLDOUT_SIZES_SQL)
    assert_same(J.top_primary_codes(spark, medium_dir), con, J.TOP_PRIMARY_CODES_SQL)


def test_a_stay_is_its_first_episode(spark):
    from carelens.operators.cohort import first_of_stays

    rows = [(1, 9, 2, 0), (2, 9, 1, 0), (2, 9, 1, 1), (3, None, 1, 0), (4, None, None, 0), (5, 8, None, 0), (6, 8, 3, 1)]
    cohort = spark.createDataFrame(rows, "episode_id long, spell_id long, episode_order int, died int").selectExpr(
        "*", "cast(null as date) death_date", "cast(null as int) birth_weight"
    )
    got = {(r["episode_id"], r["died"]) for r in first_of_stays(cohort.unionByName(cohort)).collect()}
    assert got == {(2, 1), (3, 0), (4, 0), (6, 1)}
