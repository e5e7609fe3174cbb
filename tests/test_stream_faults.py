"""What the episode stream does with faulty rows and a faulty store."""

import pytest
from pyspark.sql import functions as F

from carelens.plans.cohort_jobs import cohort_frame
from carelens.session import workspace
from carelens.sources.tables import Tables
from carelens.streaming import ingest as S


def test_rows_without_usable_key_are_kept_aside(spark, small_dir):
    store, landing = workspace(spark, "reject-store"), workspace(spark, "reject-landing")
    good = Tables(spark, small_dir).episodes.orderBy("episode_id", "extract_ts").limit(5)
    # Made-up faults in copies of good rows.
    bad = good.withColumn("episode_id", F.lit(None).cast("long")).unionByName(good.withColumn("fiscal_year", F.lit("1820")))
    good.unionByName(bad).write.parquet(landing)
    S.run_episode_ingest(spark, landing, store, workspace(spark, "reject-stream"), files_per_batch=100)
    reasons = {r["reject_reason"]: r["count"] for r in S.rejected_deliveries(spark, store).groupBy("reject_reason").count().collect()}
    assert reasons == {"episode_id is null": 5, "fiscal_year is not a year pair": 5}
    assert S.episode_store(spark, store).count() == good.select("episode_id").distinct().count()


def test_counts_are_gone_with_their_last_episode(spark, small_dir):
    store, landing, progress = (workspace(spark, f"last-{n}") for n in ("store", "landing", "stream"))
    chosen = cohort_frame(spark, small_dir).select("episode_id").first()[0]
    first = Tables(spark, small_dir).episodes.where(F.col("episode_id") == chosen).orderBy(F.desc("extract_ts")).limit(1)
    # Made up for the test: the episode comes again with a code that excludes it.
    again = first.withColumns({"codes": F.lit("U071"), "extract_ts": F.expr("extract_ts + interval 9 days")})
    for number, (delivery, left) in enumerate(((first, True), (again, False), (again, False))):
        delivery.write.parquet(f"{landing}/part={number}")
        S.run_cohort_counts(spark, small_dir, landing, store, progress)
        assert (S.current_counts(spark, store).count() > 0) == left


def test_only_repeated_episodes_are_read_again(spark, small_dir):
    store = workspace(spark, "again-store")
    rows = Tables(spark, small_dir).episodes.dropDuplicates(["episode_id"]).orderBy("episode_id").limit(6)
    later = rows.withColumn("extract_ts", F.expr("extract_ts + interval 9 days"))
    for epoch, delivery in enumerate((rows, later)):
        delivery.write.parquet(f"{store}/changes/epoch={epoch}")
    batch = rows.limit(2)
    assert S.delivered_before(spark, store, batch, 0).count() == 0
    found = S.delivered_before(spark, store, batch, 2)
    assert sorted(found.collect()) == sorted(later.join(batch, "episode_id", "left_semi").select(found.columns).collect())


def test_unreadable_store_is_no_empty_store(spark):
    assert S.episode_store(spark, workspace(spark, "never-written")).count() == 0
    with pytest.raises(Exception, match="nosuchstore"):
        S.episode_store(spark, "nosuchstore://bucket/episodes")
