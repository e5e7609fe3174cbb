"""Jobs over the corpus tables of one data folder; each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.byte_pairs import decoded, with_ids
from carelens.llm.exact_dedup import find_copies
from carelens.llm.licenses import license_report, scan_licenses
from carelens.llm.lm_scoring import score_against
from carelens.llm.merkle import build_manifest, digest_of, folded
from carelens.llm.mixing import mixing_plan
from carelens.llm.packing import pack, read_vocabulary
from carelens.llm.quality_model import LineModel, fit_on, quality_of
from carelens.llm.quality_rules import judge_quality
from carelens.llm.simhash import near_duplicates
from carelens.llm.warc import read_pages, write_archives
from carelens.llm.whitening import whitened
from carelens.session import workspace
from carelens.sources.tables import read_table

#: Documents that score below are taken for low quality.
QUALITY_THRESHOLD = 0.3


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License names, notices and passages in every document."""
    return license_report(scan_licenses(read_table(spark, data_dir, "documents")))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with equal texts, and which of them stays."""
    return find_copies(read_table(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with nearly the same word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def held_out() -> Column:
    """A fifth of the documents, by a checksum of the id: no model learns from their labels."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def quality_model(docs: DataFrame, data_dir: str) -> LineModel | None:
    """The line model fitted on the quality labels of documents that are not held out."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_on(docs, labels.where(~held_out()), "quality")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    docs = read_table(spark, data_dir, "documents")
    scored = docs.select("doc_id", quality_of(F.col("text"), quality_model(docs, data_dir)).alias("score"))
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether the rules, weighed by their accuracy, keep it."""
    judged = judge_quality(read_table(spark, data_dir, "documents"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select(
        "doc_id",
        *(F.col(c).cast("long").alias(c) for c in counts),
        failed.alias("base_failed"),
        (~failed & (F.col("quality") >= 0.5)).alias("kept"),
        "quality",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mix of all sources."""
    return mixing_plan(read_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token sequences of one window at most."""
    return pack(read_table(spark, data_dir, "documents"), read_vocabulary())


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every document reads like those labelled good and not toxic."""
    good = read_table(spark, data_dir, "labels").where("quality = 1 and toxic = 0")
    return score_against(read_table(spark, data_dir, "documents"), good.select("doc_id"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages, written as WARC archives and read back."""
    path = workspace(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    return read_pages(spark, path).drop("payload")


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents' place in a Merkle manifest, a tree for each language, and whether changed rows are found out.

    Every seventh document, by a checksum of its id, is checked with a wrong length.
    """
    docs = read_table(spark, data_dir, "documents")
    row = lambda length: digest_of(F.col("doc_id"), F.col("source"), F.col("lang"), length, F.col("text"))
    leaf, wrong = row(F.col("n_chars")), row(F.col("n_chars") + 1)
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, wrong).otherwise(leaf)
    checked = folded(build_manifest(docs, leaf, F.col("lang"), F.col("doc_id"), changed))
    return checked.withColumnRenamed("id", "doc_id").withColumn("verified", F.col("folded_root") == F.col("root"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the four leading axes of their spread, at unit variance."""
    return whitened(read_table(spark, data_dir, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation as long)"))


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    ranks = read_vocabulary("byte_bpe_multi_50k.tiktoken")
    ids = with_ids(read_table(spark, data_dir, "documents"), ranks)
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(decoded("ids", ranks), 256).alias("decoded_sha256"),
    )
