"""Incremental maintenance of a stored cohort.

The stored cohort is partitioned by ``fiscal_year`` and by a patient bucket.
Merging a new fiscal year rewrites only the partitions that hold affected
episodes; applying late death registrations rewrites only the buckets of
affected patients.  Both write the new partition contents to a staging
folder first and then replace those partitions with dynamic partition
overwrite, so a failed run leaves the table as it was and a repeated run
changes nothing.  A replaced partition always gets a marker row without
episode, because dynamic overwrite would leave a partition that lost its last
row as it was; readers skip the markers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens import schemas
from carelens.operators import cohort as C
from carelens.session import workspace
from carelens.sources.tables import Tables

PATIENT_BUCKETS = 64
LAYOUT = ["fiscal_year", "patient_bucket"]


def patient_bucket(patient_id) -> F.Column:
    return F.pmod(F.xxhash64(patient_id), F.lit(PATIENT_BUCKETS)).cast("int")


def store_cohort(cohort: DataFrame, path: str) -> None:
    """Write a cohort in the maintenance layout (replacing the table)."""
    cohort.withColumn("patient_bucket", patient_bucket(F.col("patient_id"))).write.mode("overwrite").partitionBy(
        *LAYOUT
    ).parquet(path)


STORED_SCHEMA = T.StructType(list(schemas.COHORT.fields) + [T.StructField("patient_bucket", T.IntegerType())])


def read_cohort(spark: SparkSession, path: str) -> DataFrame:
    return _read_stored(spark, path).select(*schemas.COHORT_COLUMNS)


def _read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The stored table with its declared types (partition values are not inferred)."""
    return spark.read.schema(STORED_SCHEMA).parquet(path).where(F.col("episode_id").isNotNull())


def _replace_partitions(spark: SparkSession, path: str, content: DataFrame, touched: DataFrame) -> None:
    content = content.unionByName(touched, allowMissingColumns=True)
    staging = workspace(spark, "staging")
    content.write.mode("overwrite").parquet(staging)
    staged = spark.read.schema(STORED_SCHEMA).parquet(staging)
    staged.write.option("partitionOverwriteMode", "dynamic").mode("overwrite").partitionBy(*LAYOUT).parquet(path)


def _cohort_of(tables: Tables, episodes: DataFrame, deaths: DataFrame) -> DataFrame:
    return C.build_cohort(
        episodes, tables.episode_supplement, tables.maternity, tables.code_map, tables.excluded_providers, deaths
    )


def upsert_year(spark: SparkSession, data_dir: str, path: str, fiscal_year: str) -> DataFrame:
    """Merge the deliveries of ``fiscal_year`` into the cohort stored at ``path``.

    Affected episodes are those with a delivery in the year; each is rebuilt
    from all its deliveries (the latest wins, wherever it lies).  Only the
    partitions holding stored or new rows of affected episodes are rewritten.
    """
    t = Tables(spark, data_dir)
    episodes = t.episodes
    affected = episodes.where(F.col("fiscal_year") == fiscal_year).select("episode_id").distinct()
    fresh = _cohort_of(t, episodes.join(affected, "episode_id", "left_semi"), t.deaths)
    fresh = fresh.withColumn("patient_bucket", patient_bucket(F.col("patient_id")))
    stored = _read_stored(spark, path)
    touched = (
        stored.join(affected, "episode_id", "left_semi").select(*LAYOUT).union(fresh.select(*LAYOUT)).distinct()
    )
    kept = stored.join(F.broadcast(touched), LAYOUT, "left_semi").join(affected, "episode_id", "left_anti")
    content = kept.select(*schemas.COHORT_COLUMNS, "patient_bucket").unionByName(fresh.select(*schemas.COHORT_COLUMNS, "patient_bucket"))
    _replace_partitions(spark, path, content, touched)
    return read_cohort(spark, path)


def apply_late_deaths(spark: SparkSession, data_dir: str, path: str, registered_after) -> DataFrame:
    """Update the stored cohort with deaths registered after ``registered_after``.

    The rows of each affected patient are rebuilt from the episode tables
    with all of the patient's death records; other patients' rows, even in
    rewritten partitions, are copied unchanged.
    """
    t = Tables(spark, data_dir)
    late = t.deaths.where(F.col("registered_date") > F.lit(registered_after))
    patients = late.select("patient_id").distinct()
    # The latest usable delivery may name another patient than earlier ones, so it is chosen first.
    accepted, _ = C.schema_violations(t.episodes)
    episodes = C.latest_deliveries(accepted).join(patients, "patient_id", "left_semi")
    fresh = _cohort_of(t, episodes, t.deaths.join(patients, "patient_id", "left_semi"))
    fresh = fresh.withColumn("patient_bucket", patient_bucket(F.col("patient_id")))
    stored = _read_stored(spark, path)
    touched = (
        stored.join(patients, "patient_id", "left_semi").select(*LAYOUT).union(fresh.select(*LAYOUT)).distinct()
    )
    kept = stored.join(F.broadcast(touched), LAYOUT, "left_semi").join(patients, "patient_id", "left_anti")
    content = kept.select(*schemas.COHORT_COLUMNS, "patient_bucket").unionByName(fresh.select(*schemas.COHORT_COLUMNS, "patient_bucket"))
    _replace_partitions(spark, path, content, touched)
    return read_cohort(spark, path)
