"""Running token totals by source, language and tokenizer version.

Changes come in batches: inserted texts count up, deleted ones count down, and a revised text
is a deletion of its old count and an insertion of its new one. A batch is summed up, written,
and only then entered in the list of commits; totals add up one write of each batch in that
list. A batch that is sent again, or that stopped halfway, therefore never counts twice.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.packing import token_ids
from carelens.llm.text import pieces, text_of

KEY = ("source", "lang", "tokenizer")

_COMMITS = "batch string, written string"
_CHANGES = "source string, lang string, tokenizer string, documents long, tokens long"


def token_counts(docs: DataFrame, vocabulary: bytes, tokenizer: str, text_column: str = "text") -> DataFrame:
    """``source``, ``lang``, ``tokenizer`` and the ``tokens`` of every whole text; null counts as empty."""

    def count(batches):
        ids_of = token_ids(vocabulary)
        for batch in pieces(batches):
            counts = [len(ids_of(t.as_py())) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(counts, pa.int64())], [*KEY, "tokens"])

    texts = docs.select(
        F.col("source").cast("string"), F.col("lang").cast("string"), F.lit(tokenizer).alias("tokenizer"), text_of(text_column).alias("text")
    )
    return texts.mapInArrow(count, "source string, lang string, tokenizer string, tokens long")


def inserted(counts: DataFrame) -> DataFrame:
    """Changes that add documents with these counts."""
    return counts.select(*KEY, F.lit(1).alias("documents"), "tokens")


def deleted(counts: DataFrame) -> DataFrame:
    """Changes that take documents with these counts away."""
    return counts.select(*KEY, F.lit(-1).alias("documents"), (-F.col("tokens")).alias("tokens"))


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes that replace the counts ``before`` by those ``after``."""
    return deleted(before).unionByName(inserted(after))


def _commits(spark: SparkSession, path: str) -> dict[str, str]:
    """The write that counts for each committed batch."""
    try:
        rows = spark.read.schema(_COMMITS).parquet(f"{path}/commits").groupBy("batch").agg(F.min("written")).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    return dict(map(tuple, rows))


def commit_batch(path: str, batch: str, changes: DataFrame) -> bool:
    """Add a batch of changes to the ledger in ``path``; False if it had been committed before."""
    spark = changes.sparkSession
    if batch in _commits(spark, path):
        return False
    written = uuid.uuid4().hex
    sums = changes.groupBy(*KEY).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    sums.write.parquet(f"{path}/changes/{written}")
    spark.createDataFrame([(batch, written)], _COMMITS).coalesce(1).write.mode("append").parquet(f"{path}/commits")
    return True


def totals(spark: SparkSession, path: str) -> DataFrame:
    """Documents and tokens of all committed batches by source, language and tokenizer.

    Rows without source or language have totals of their own. Totals that came down to no
    documents and no tokens are left out; a ledger without batches is empty.
    """
    written = list(_commits(spark, path).values())
    changes = spark.read.schema(_CHANGES).parquet(*(f"{path}/changes/{w}" for w in written)) if written else spark.createDataFrame([], _CHANGES)
    sums = changes.groupBy(*KEY).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return sums.where("documents != 0 or tokens != 0")
