"""Every operator gives a defined result on odd rows and on empty tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from carelens.llm.exact_dedup import find_copies
from carelens.llm.licenses import license_report, scan_licenses
from carelens.llm.lm_scoring import score_against
from carelens.llm.mixing import mix, mixing_plan
from carelens.llm.packing import pack, read_vocabulary
from carelens.llm.quality_model import fit_on, quality_of
from carelens.llm.quality_rules import judge_quality
from carelens.llm.simhash import near_duplicates
from carelens.llm.token_ledger import commit_batch, inserted, token_counts, totals
from carelens.llm.warc import read_pages, write_archives
from carelens.session import workspace
from rows import odd_documents


def _quality(docs):
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    return docs.select("doc_id", quality_of(F.col("text"), fit_on(docs, labels, "quality")).alias("quality"))


def _archived(docs):
    path = workspace(docs.sparkSession, "archives")
    write_archives(docs, path, "doc_id", "source", "text")
    return read_pages(docs.sparkSession, path).withColumnRenamed("page_id", "doc_id")


OPERATORS = {
    "archives": _archived,
    "licenses": lambda docs: license_report(scan_licenses(docs)),
    "copies": find_copies,
    "rules": judge_quality,
    "likeness": lambda docs: score_against(docs, docs.where("doc_id < 5").select("doc_id")),
    "mixing": mixing_plan,
    "mixed": mix,
    "near copies": near_duplicates,
    "quality": _quality,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_for_each_row(spark, name):
    docs = odd_documents(spark)
    ids = Counter(r.doc_id for r in docs.select("doc_id").collect())
    assert Counter(r.doc_id for r in OPERATORS[name](docs).collect()) == ids


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(spark, name):
    assert OPERATORS[name](odd_documents(spark).where("false")).collect() == []


def test_packing_of_odd_rows(spark):
    docs = odd_documents(spark)
    packed = pack(docs, read_vocabulary())
    ends = packed.where("start + length = doc_tokens")
    assert Counter(r.doc_id for r in ends.collect()) == Counter(r.doc_id for r in docs.collect())
    assert packed.where("doc_id = 30").select("start", "length", "doc_tokens").collect() == [(0, 1, 1)]
    assert pack(docs.where("false"), read_vocabulary()).collect() == []


def test_token_totals_of_odd_rows(spark):
    docs, vocabulary = odd_documents(spark), read_vocabulary()
    for rows in (docs, docs.where("false")):
        path = workspace(spark, "ledger")
        assert commit_batch(path, "all", inserted(token_counts(rows, vocabulary, "v1")))
        assert sum(r[3] for r in totals(spark, path).collect()) == rows.count()
