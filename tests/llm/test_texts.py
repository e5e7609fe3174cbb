"""Licenses, quality and language-model scores of small texts."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from carelens.llm import lm_scoring, quality_model, queries
from carelens.llm.licenses import PASSAGES, license_report, scan_licenses
from carelens.llm.lm_scoring import score_against
from carelens.llm.quality_rules import judge_quality, measure
from carelens.llm.text import ASCII_SIGNS, words_of
from rows import prose
from support import data_root


def test_words_of_mixed_texts():
    texts = ["Ab-c  É1", None, "", "x", "y z q"]
    words = words_of(pa.array(texts), ASCII_SIGNS, lower=True)
    found = [bytes(words.data[a:b]).decode() for a, b in zip(words.start, words.end)]
    assert found == ["ab", "c", "É1", "x", "y", "z q"]
    assert words.counts.tolist() == [3, 0, 0, 1, 2]
    assert len(set(words.hashes().tolist())) == 6


def test_license_places(spark):
    passage = PASSAGES["bsd"].split()
    changed = " ".join([*passage[:8], "any", *passage[8:15], *passage[16:]])
    rows = [
        (1, "MIT License, mit-license; the Apache\nLicense"),
        (2, "general public. License public license"),
        (3, "one two " + changed),
        (4, "summit license, mitlicense"),
        (5, " ".join([*passage[:9], "page 3 of 12 printed on a monday", *passage[9:]])),
        (6, " ".join([*passage[:9], prose(1, 400), *passage[9:]])),
        (7, " ".join([*passage[:9], *passage[:9], *passage[:9]])),
    ]
    found = {r.doc_id: r for r in license_report(scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"))).collect()}
    assert found[1][1:8] == (7, 3, 0, 5, "apache,mit", "apache,mit", 1.0)
    assert found[2][1:7] == (5, 1, 0, 0, "gpl", "gpl")
    assert found[3].n_base == 0 and found[3].labels == "bsd" and 0.7 <= found[3].score < 1
    assert found[4][1:8] == (3, 0, None, None, "", "", 0.0)
    assert [found[k].labels for k in (5, 6, 7)] == ["bsd", "", ""]


def test_measures_of_repeated_windows(spark):
    texts = [prose(1, 50), prose(2, 9) + " " + prose(2, 9), "a " * 30, "a " * 8, "a " * 9, prose(3, 12) + "\n" + prose(4, 5) + "\n" + prose(3, 12), ""]
    found = dict(measure(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).select("id", "n_repeat_words").collect())
    for k, text in enumerate(texts):
        words = text.split()
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        assert found[k] == len({i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}), text


def test_rules_drop_symbol_noise_only(spark):
    rows = [(k, prose(k, 80) if k % 8 else re.sub(r"(\w+)", r"\1&&&", prose(k, 80))) for k in range(200)]
    judged = judge_quality(spark.createDataFrame(rows, "doc_id int, text string")).select("doc_id", "quality").collect()
    assert all((quality < 0.5) == (k % 8 == 0) for k, quality in judged)


def test_marginals_equal_sums_over_all_labellings():
    pick = np.random.default_rng(0)
    sizes, stay = np.array([3, 1, 5]), np.array([0.7, 1.1])
    odds = pick.normal(size=sizes.sum())
    chance, pairs, log_sum = quality_model._marginals(odds, stay, sizes)
    for begin, n, total in zip(np.cumsum(sizes) - sizes, sizes, np.add.reduceat(log_sum, np.cumsum(sizes) - sizes)):
        weights, good, both = 0.0, np.zeros(n), np.zeros((n, 2))
        for labels in product((0, 1), repeat=int(n)):
            same = [(k, a) for k, (a, b) in enumerate(zip(labels, labels[1:])) if a == b]
            weight = math.exp(sum(odds[begin + k] for k, y in enumerate(labels) if y) + sum(stay[a] for _, a in same))
            weights += weight
            good += weight * np.array(labels)
            for k, a in same:
                both[k, a] += weight
        assert np.allclose(chance[begin : begin + n], good / weights)
        assert np.allclose(pairs[begin : begin + n], both / weights)


def test_quality_of_texts_not_seen(spark):
    text = lambda k: prose(k, 40) + "\n" + (prose(k + 1000, 40) if k % 2 else "buy now " * 30)
    docs = spark.createDataFrame([(k, text(k)) for k in range(300)], "doc_id int, text string")
    labels = docs.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    model = quality_model.fit_on(docs, labels, "quality")
    scored = docs.where("doc_id >= 200").select("doc_id", quality_model.quality_of(F.col("text"), model)).collect()
    assert all((score > 0.5) == (k % 2 == 1) for k, score in scored)


def test_scores_of_held_out_documents(spark):
    data_dir = f"{data_root()}/sf0.001"
    found = queries.document_quality(spark, data_dir).collect()
    assert len(found) == spark.read.parquet(f"{data_dir}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and r.predicted == int(r.score >= 0.3) and 0 <= r.score <= 1 for r in found)
    labels = dict(spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality").collect())
    unseen = [r.predicted == labels[r.doc_id] for r in found if r.held_out and labels.get(r.doc_id) is not None]
    assert sum(unseen) >= 0.9 * len(unseen) > 0


def test_losses_tell_target_from_rest(spark):
    rows = [(k, prose(k, 100) if k % 2 else prose(k, 100).replace("1", "7")) for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    scored = score_against(docs, docs.where("doc_id % 2 = 1 and doc_id < 40").select("doc_id")).collect()
    assert max(r.difference for r in scored if r.doc_id % 2) < min(r.difference for r in scored if r.doc_id % 2 == 0)
    alike = score_against(docs, docs.select("doc_id")).collect()
    assert all(abs(r.difference) < 1e-9 for r in alike)


@pytest.mark.parametrize("fan_bits", [9, 2])  # one step of exchange, and two
def test_losses_use_every_word_and_pair(spark, monkeypatch, fan_bits):
    monkeypatch.setattr(lm_scoring, "CHUNK_BYTES", 20_000)  # several chunks
    monkeypatch.setattr(lm_scoring, "FAN_BITS", fan_bits)
    texts = [prose(k, 300) for k in range(60)]
    # Two words, and a pair of them, that only two texts in the target and two others have.
    texts[0] += " rareone raretwo"
    texts[1] += " rareone raretwo"
    texts[2] += " oddone oddtwo"
    texts[3] += " oddone oddtwo"
    target = {k for k in range(60) if k % 3 == 0 or k == 1}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    scored = {r.doc_id: r for r in score_against(docs, docs.where(F.col("doc_id").isin(*target)).select("doc_id")).collect()}
    words = [re.sub(r"[^a-z0-9 ]", "", t).split() for t in texts]
    singles, pairs = [Counter(w) for w in words], [Counter(zip(w, w[1:])) for w in words]
    distinct = len(set().union(*words))
    for k in (0, 1, 2, 3, 40):
        total = [0.0, 0.0]
        others = [[j for j in range(60) if j != k and (j in target or not only)] for only in (True, False)]
        single = [sum((singles[j] for j in own), Counter()) for own in others]
        pair = [sum((pairs[j] for j in own), Counter()) for own in others]
        for before, word in zip([None, *words[k]], words[k]):
            shared = (single[1][word] + 1) / (single[1].total() + distinct)
            seen = [s[word] / s.total() for s in single]
            if before:
                follows = [p[before, word] / max(s[before], 1) for s, p in zip(single, pair)]
                seen = [0.6 * f + 0.4 * x for f, x in zip(follows, seen)]
                shared = 0.6 * follows[1] + 0.4 * shared
            total = [t - math.log2(0.6 * x + 0.4 * shared) for t, x in zip(total, seen)]
        assert np.allclose([scored[k].target_loss, scored[k].corpus_loss], np.array(total) / len(words[k]))


def test_rows_of_counts_grow_with_the_chunks():
    texts = pa.table({"id": [1], "text": [prose(1, 20_000)], "target": pa.array([1], pa.int32()), "chunk": pa.array([700_001], pa.int64())})
    sent = lm_scoring._count(7)(texts)  # 21 bits of chunks in three steps
    assert sent.num_rows <= 128 and set(sent.column("source").to_pylist()) == {700_001}
    merged = lm_scoring._pass_on(14)(sent.slice(0, 1))
    assert merged.num_rows <= 128
    first = sent.column("node")[0].as_py()
    assert {n >> 14 for n in merged.column("node").to_pylist()} == {700_001 >> 14}
    assert {n >> 7 & 127 for n in merged.column("node").to_pylist()} == {first & 127}
