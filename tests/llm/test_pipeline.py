"""Stages of the corpus pipeline on rows that repeat, lack ids or share them, and on very long white space."""

from __future__ import annotations

import os
from collections import Counter

import corpus_pipeline
import pytest
from tokenizers import Tokenizer

from carelens.llm.packing import pack, read_vocabulary
from carelens.llm.token_ledger import token_counts
from rows import odd_documents, prose


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies])
def test_one_row_of_each_group_stays(spark, stage):
    a, b, c, d = (prose(k, 400) for k in range(4))
    rows = [(1, a), (1, a), (2, a), (None, b), (None, b), (5, c), (5, a), (6, d), (6, b), (7, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = stage(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter(r.text or "" for r in kept.collect()) == Counter([a, b, c, d, ""])


def test_all_stages_take_odd_rows(spark, tmp_path):
    docs = odd_documents(spark).withColumnRenamed("slot", "mixed_slot")
    docs.selectExpr("doc_id", "int(doc_id % 2) quality", "0 toxic").write.parquet(f"{tmp_path}/labels.parquet")
    texts = {r.text or "" for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[1:4]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.count() == len(texts) if name == "exact copies" else 30 < docs.count() <= len(texts)
    packed = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path)).collect()
    assert Counter(r.doc_id for r in packed if r.start == 0) == Counter(r.doc_id for r in docs.collect())
    good = corpus_pipeline.keep_good(spark, odd_documents(spark), str(tmp_path))
    assert 0 < good.count() <= odd_documents(spark).count()
    for _, stage in corpus_pipeline.STAGES[1:]:
        empty = odd_documents(spark).where("false").selectExpr("*", "1L mixed_slot")
        assert stage(spark, empty, str(tmp_path)).count() == 0


def test_very_long_white_space(spark):
    texts = [" " * 2_000_000 + "a<|endoftext|> b", "x" + "\n" * 2_000_000]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    wanted = [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    docs = spark.createDataFrame([(k, t, "en", "s") for k, t in enumerate(texts)], "doc_id int, text string, lang string, source string")
    assert sorted(r.tokens for r in token_counts(docs, read_vocabulary(), "v").collect()) == sorted(wanted)
    packed = pack(docs, read_vocabulary()).where("start = 0").collect()
    assert {r.doc_id: r.doc_tokens - 1 for r in packed} == dict(enumerate(wanted))
