"""Structured Streaming jobs over episode deliveries and death registrations.

Each job reads new parquet files of a landing folder as a stream and applies
every micro-batch with ``foreachBatch``.  A batch writes its output under
``epoch=<batch id>`` with overwrite, computed only from epochs before it, so
a batch replayed after a restart rewrites the same rows: the stream's
checkpoint records progress, and no batch is lost or counted twice.  No
watermark is set: deliveries arriving 18 months late are kept.

The episode store is merge-on-read: every batch appends its deliveries (the
latest per episode within the batch), and readers take the latest delivery
per episode over all epochs; ``compact_episodes`` rewrites that as one table.
Deliveries without a usable key go to the store's ``rejects`` with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens import schemas
from carelens.functions import bands
from carelens.operators import cohort as C
from carelens.operators.joins import bounded_broadcast
from carelens.operators.patterns import stored
from carelens.sources.tables import Tables, read_if_written

REJECT_SCHEMA = T.StructType([*schemas.EPISODES.fields, T.StructField("reject_reason", T.StringType())])


def _epochs(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    full = T.StructType(list(schema.fields) + [T.StructField("epoch", T.LongType())])
    df = read_if_written(spark, path, full)
    if df is None:
        return spark.createDataFrame([], full)
    return df if before is None else df.where(F.col("epoch") < before)


def _write_epoch(df: DataFrame, path: str, epoch: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/epoch={epoch}")


def episode_store(spark: SparkSession, store: str, before: int | None = None) -> DataFrame:
    """Latest delivery per episode over the store's epochs (before ``before``)."""
    rows = _epochs(spark, f"{store}/changes", schemas.EPISODES, before).drop("epoch")
    return C.latest_deliveries(rows)


def delivered_before(spark: SparkSession, store: str, batch: DataFrame, epoch: int) -> DataFrame:
    """Latest earlier delivery of each episode that comes again in ``batch``.

    Few do: only ids are compared to find them, so that a batch does not sort all earlier deliveries.
    """
    earlier = _epochs(spark, f"{store}/changes", schemas.EPISODES, before=epoch).drop("epoch")
    again = batch.select("episode_id").join(earlier.select("episode_id"), "episode_id", "left_semi").distinct()
    again = bounded_broadcast(stored(again, "episodes-again"))
    return stored(C.latest_deliveries(earlier.join(again, "episode_id", "left_semi")), "earlier-deliveries")


def rejected_deliveries(spark: SparkSession, store: str) -> DataFrame:
    """Delivered rows that the store could not take, with ``reject_reason``."""
    return _epochs(spark, f"{store}/rejects", REJECT_SCHEMA).drop("epoch")


def _accept(batch: DataFrame, store: str, epoch: int) -> DataFrame:
    """The batch's usable rows; the others are kept in a side table."""
    accepted, rejected = C.schema_violations(batch)
    _write_epoch(rejected, f"{store}/rejects", epoch)
    return accepted


def _start(stream: DataFrame, handler, checkpoint: str, name: str):
    return (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )


def _read_landing(spark: SparkSession, landing: str, schema: T.StructType, files_per_batch: int) -> DataFrame:
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    # Keep only the declared columns (a partitioned landing folder adds its own).
    return stream.select(*[f.name for f in schema.fields])


def run_episode_ingest(spark: SparkSession, landing: str, store: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Upsert every new delivery file of ``landing`` into the episode store."""

    def handle(batch: DataFrame, epoch: int) -> None:
        accepted = _accept(batch, store, epoch)
        _write_epoch(C.latest_deliveries(accepted), f"{store}/changes", epoch)

    q = _start(_read_landing(spark, landing, schemas.EPISODES, files_per_batch), handle, checkpoint, "episode_ingest")
    q.awaitTermination()


def compact_episodes(spark: SparkSession, store: str, target: str) -> DataFrame:
    """Write the store's latest deliveries as one table partitioned by fiscal year."""
    episode_store(spark, store).write.mode("overwrite").partitionBy("fiscal_year").parquet(target)
    return spark.read.schema(schemas.EPISODES).parquet(target).select(*[f.name for f in schemas.EPISODES.fields])


COUNT_SCHEMA = T.StructType(
    [
        T.StructField("stratum", T.IntegerType()),
        T.StructField("year_index", T.IntegerType()),
        T.StructField("episodes", T.LongType()),
        T.StructField("deaths", T.LongType()),
    ]
)


def run_cohort_counts(spark: SparkSession, data_dir: str, landing: str, store: str, checkpoint: str,
                      files_per_batch: int = 1) -> None:
    """Keep cohort counts by (stratum, year index) current as deliveries arrive.

    A batch finds the episodes it touches, rebuilds their cohort rows before
    and after the batch, and adds the difference to the previous counts; a
    superseded delivery's contribution is retracted, including when the new
    delivery drops the episode from the cohort.
    """
    t = Tables(spark, data_dir)

    def cohort_counts(episodes: DataFrame) -> DataFrame:
        rows = C.build_cohort(episodes, t.episode_supplement, t.maternity, t.code_map, t.excluded_providers, t.deaths)
        return rows.groupBy("stratum", "year_index").agg(
            F.count(F.lit(1)).alias("episodes"), F.sum("died").cast("bigint").alias("deaths")
        )

    def handle(batch: DataFrame, epoch: int) -> None:
        accepted = _accept(batch, store, epoch)
        before = delivered_before(spark, store, accepted, epoch)
        after = C.latest_deliveries(before.unionByName(accepted))
        old = cohort_counts(before).select("stratum", "year_index", (-F.col("episodes")).alias("episodes"), (-F.col("deaths")).alias("deaths"))
        new = cohort_counts(after)
        prior = _epochs(spark, f"{store}/counts", COUNT_SCHEMA).where(F.col("epoch") == epoch - 1).drop("epoch")
        total = prior.unionByName(old).unionByName(new).groupBy("stratum", "year_index").agg(
            F.sum("episodes").cast("bigint").alias("episodes"), F.sum("deaths").cast("bigint").alias("deaths")
        ).where(F.col("episodes") > 0)
        # A marker without episodes tells a batch that left no counts from one that never ran.
        marker = spark.createDataFrame([(None, None, 0, 0)], COUNT_SCHEMA)
        _write_epoch(total.unionByName(marker), f"{store}/counts", epoch)
        _write_epoch(C.latest_deliveries(accepted), f"{store}/changes", epoch)

    q = _start(_read_landing(spark, landing, schemas.EPISODES, files_per_batch), handle, checkpoint, "cohort_counts")
    q.awaitTermination()


def current_counts(spark: SparkSession, store: str) -> DataFrame:
    """Counts of the latest epoch, with mortality."""
    counts = _epochs(spark, f"{store}/counts", COUNT_SCHEMA)
    last = counts.agg(F.max("epoch").alias("epoch"))
    latest = counts.join(last, "epoch").drop("epoch").where(F.col("episodes") > 0)
    return latest.withColumn("mortality", F.col("deaths") / F.col("episodes"))


LABEL_COLUMNS = ["episode_id", "patient_id", "admit_date", "discharge_date", "death_date", "died"]
LABEL_SCHEMA = T.StructType([schemas.COHORT[c] for c in LABEL_COLUMNS])


def run_death_linkage(spark: SparkSession, data_dir: str, landing: str, store: str, checkpoint: str,
                      files_per_batch: int = 1) -> None:
    """Link death registrations to the cohort as they arrive.

    The store holds the cohort without deaths (``base``), every death record
    seen (``deaths/epoch=``) and, per batch, the relabelled rows of the
    patients that batch touched (``patches/epoch=``).
    """
    t = Tables(spark, data_dir)
    empty_deaths = spark.createDataFrame([], schemas.DEATHS)
    base_path = f"{store}/base"
    if read_if_written(spark, base_path) is None:
        base = C.build_cohort(t.episodes, t.episode_supplement, t.maternity, t.code_map, t.excluded_providers, empty_deaths)
        base.write.mode("overwrite").parquet(base_path)

    def handle(batch: DataFrame, epoch: int) -> None:
        patients = batch.select("patient_id").distinct()
        seen = _epochs(spark, f"{store}/deaths", schemas.DEATHS, before=epoch).drop("epoch").unionByName(batch)
        records = seen.join(patients, "patient_id", "left_semi").select("patient_id", "death_date")
        rows = spark.read.schema(schemas.COHORT).parquet(base_path).join(patients, "patient_id", "left_semi").drop(
            "death_date", "died"
        )
        patched = rows.join(records, "patient_id", "left").withColumn(
            "died", bands.death_label(F.col("admit_date"), F.col("discharge_date"), F.col("death_date"))
        )
        _write_epoch(patched.select(*LABEL_COLUMNS), f"{store}/patches", epoch)
        _write_epoch(batch, f"{store}/deaths", epoch)

    q = _start(_read_landing(spark, landing, schemas.DEATHS, files_per_batch), handle, checkpoint, "death_linkage")
    q.awaitTermination()


def linked_labels(spark: SparkSession, store: str) -> DataFrame:
    """Current labels: each patient's rows from the latest patch touching it,
    and the base rows of patients no registration has reached."""
    base = spark.read.schema(schemas.COHORT).parquet(f"{store}/base").select(*LABEL_COLUMNS)
    patches = _epochs(spark, f"{store}/patches", LABEL_SCHEMA)
    last = patches.groupBy("patient_id").agg(F.max("epoch").alias("epoch"))
    current = patches.join(last, ["patient_id", "epoch"]).drop("epoch")
    untouched = base.join(last.select("patient_id"), "patient_id", "left_anti")
    return current.select(*LABEL_COLUMNS).unionByName(untouched.select(*LABEL_COLUMNS))
