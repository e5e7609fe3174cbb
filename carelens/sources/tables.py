"""Reading the input tables under declared schemas, and the table sinks."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of one input table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema.

    Declaring the schema skips inference and keeps types stable; parquet
    column pruning and filter pushdown still apply to the scan.
    """
    schema = schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)


def overwrite_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a stored table with the rows of ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


VERSIONS = "number long, folder string"


def publish(df: DataFrame, path: str, partition_by: list[str] | None = None, schema: T.StructType | None = None) -> DataFrame:
    """Make the rows of ``df`` the current version of the table at ``path`` and return the stored rows.

    Each version has a folder of its own, and enters the list of versions only when it is written
    whole.  A failed write therefore changes nothing, readers of an earlier version keep its files, and no
    file is ever deleted.
    """
    spark = df.sparkSession
    folder = f"{path}/data/{uuid.uuid4().hex}"
    overwrite_parquet(df, folder, partition_by)
    known = read_if_written(spark, f"{path}/versions")
    last = 0 if known is None else known.agg(F.max("number")).first()[0]
    spark.createDataFrame([(last + 1, folder)], VERSIONS).coalesce(1).write.mode("append").parquet(f"{path}/versions")
    return read_published(spark, path, schema or df.schema)


def read_published(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The current version of a published table."""
    versions = spark.read.schema(VERSIONS).parquet(f"{path}/versions")
    folder = versions.orderBy(F.desc("number"), "folder").first()["folder"]
    reader = spark.read if schema is None else spark.read.schema(schema)
    stored = reader.parquet(folder)
    return stored if schema is None else stored.select(*schema.fieldNames())


def read_if_written(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """A stored table, or None if nothing was ever written there.  Any other fault of the storage
    is raised, so that it never passes for an empty table."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def read_fiscal_year(spark: SparkSession, episode_table: str, fiscal_year: str) -> DataFrame:
    """One fiscal year of a published episode table; the filter prunes the other years' folders."""
    episodes = read_published(spark, episode_table, schemas.EPISODES)
    return episodes.where(F.col("fiscal_year") == fiscal_year)
