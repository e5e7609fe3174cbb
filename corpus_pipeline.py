"""From raw documents to packed training sequences, in stages.

Each stage takes the documents that the one before kept, as rows with the columns of
``documents``. The source mix adds each document's slot; the last stage returns the pieces of
the packed sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.exact_dedup import find_copies
from carelens.llm.mixing import mix
from carelens.llm.packing import pack_mixed, read_vocabulary
from carelens.llm.quality_model import quality_of
from carelens.llm.queries import QUALITY_THRESHOLD, quality_model
from carelens.llm.simhash import near_duplicates
from carelens.llm.text import stored, with_row_key
from carelens.operators.joins import bounded_broadcast
from carelens.sources.tables import read_table

#: Column that tells the rows of a stage apart.
ROW_KEY = "corpus row key"


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the line model does not take for low quality."""
    return docs.where(quality_of(F.col("text"), quality_model(docs, data_dir)) >= QUALITY_THRESHOLD)


def _one_of_each(docs: DataFrame, grouped: Callable[[DataFrame, str], DataFrame], stays: str) -> DataFrame:
    """``docs`` without the rows that ``grouped`` finds to be copies, those whose ``stays`` is another row.

    Rows are told apart by a key of their own, as ids can be missing or repeat: of each group exactly
    one row stays, also if the same row was delivered twice.
    """
    rows = with_row_key(docs, ROW_KEY)
    dropped = grouped(rows, ROW_KEY).where(F.col(ROW_KEY) != F.col(stays)).select(F.col(ROW_KEY).alias("dropped row"))
    dropped = bounded_broadcast(stored(dropped, "dropped-documents"))
    return rows.join(dropped, rows[ROW_KEY] == dropped["dropped row"], "left_anti").drop(ROW_KEY)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group with equal texts; rows without text are such a group."""
    return _one_of_each(docs, find_copies, "keep_id")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group with linked fingerprints."""
    return _one_of_each(docs, near_duplicates, "component_id")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, each with its slot in an order that keeps every source close to its weight."""
    return mix(docs, slot_column="mixed_slot")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens in sequences of one window at most, numbered in the order of the mix."""
    return pack_mixed(docs, read_vocabulary(), "mixed_slot")


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
