"""Upkeep of stored tables: emptied partitions, partial logs and typed partitions."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from carelens import schemas
from carelens.operators import cohort as C
from carelens.plans import cohort_jobs, maintenance
from carelens.session import workspace
from carelens.sources.tables import Tables


def _with_episodes(small_dir, folder, episodes):
    """A data folder like ``small_dir`` with other episodes."""
    for name in os.listdir(small_dir):
        if name != "episodes.parquet":
            os.symlink(os.path.join(small_dir, name), os.path.join(folder, name))
    episodes.select(*schemas.EPISODES.fieldNames()).write.parquet(f"{folder}/episodes.parquet")
    return str(folder)


def test_redelivery_that_excludes_an_episode_empties_its_partition(spark, small_dir, tmp_path):
    t = Tables(spark, small_dir)
    chosen = cohort_jobs.cohort_frame(spark, small_dir).where("fiscal_year = '1920'").select("episode_id").first()[0]
    first = t.episodes.where((F.col("episode_id") == chosen) & (F.col("fiscal_year") == "1920")).limit(1)
    # Made up for the test: the same episode comes again a year later with a code that excludes it.
    again = first.withColumns(
        {"fiscal_year": F.lit("2021"), "codes": F.concat("codes", F.lit(",U071")), "extract_ts": F.expr("extract_ts + interval 300 days")}
    )
    data_dir = _with_episodes(small_dir, tmp_path, first.unionByName(again))
    path = workspace(spark, "upkeep")
    before = C.build_cohort(first, t.episode_supplement, t.maternity, t.code_map, t.excluded_providers, t.deaths)
    maintenance.store_cohort(before, path)
    assert maintenance.read_cohort(spark, path).count() > 0
    for _ in range(2):
        assert maintenance.upsert_year(spark, data_dir, path, "2021").count() == cohort_jobs.cohort_frame(spark, data_dir).count() == 0


def test_faulty_late_delivery_hides_no_episode(spark, small_dir, tmp_path):
    t = Tables(spark, small_dir)
    cohort = cohort_jobs.cohort_frame(spark, small_dir).join(t.deaths.select("patient_id", "registered_date"), "patient_id")
    chosen = cohort.select("episode_id", "registered_date").first()
    good = t.episodes.where(F.col("episode_id") == chosen["episode_id"])
    # Made up for the test: a later delivery of the episode whose year cannot be read.
    bad = good.withColumns({"fiscal_year": F.lit("1819\n"), "extract_ts": F.expr("extract_ts + interval 900 days")})
    data_dir = _with_episodes(small_dir, tmp_path, good.unionByName(bad))
    path = workspace(spark, "late-deaths")
    maintenance.store_cohort(cohort_jobs.cohort_frame(spark, data_dir).where("false"), path)
    before = F.date_sub(F.lit(chosen["registered_date"]), 1)
    after = maintenance.apply_late_deaths(spark, data_dir, path, spark.range(1).select(before).first()[0])
    assert after.count() == cohort_jobs.cohort_frame(spark, data_dir).count() > 0
    counts = {r["stage"]: r["rows"] for r in cohort_jobs.cohort_row_counts(spark, data_dir).collect()}
    assert counts["delivered"] == 2 * good.count() and counts["latest"] == 1


def test_fiscal_year_keeps_its_leading_zero(spark, small_dir, tmp_path):
    episodes = Tables(spark, small_dir).episodes.limit(5).withColumn("fiscal_year", F.lit("0910"))
    loaded = cohort_jobs.load_episode_years(spark, _with_episodes(small_dir, tmp_path, episodes))
    assert {r.fiscal_year for r in loaded.collect()} == {"0910"}
