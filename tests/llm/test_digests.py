"""Manifests, token ids and whitened vectors against plain computations over all rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from carelens.llm.byte_pairs import decoded, encode, vocabulary_of, with_ids
from carelens.llm.merkle import build_manifest, digest_of, folded
from carelens.llm.packing import SPLIT_PATTERN, read_vocabulary
from carelens.llm.whitening import above, leading, whitened
from rows import odd_documents, prose

sha = lambda *parts: hashlib.sha256("".join(parts).encode()).hexdigest()


def _root(nodes, fanout):
    while len(nodes) > 1:
        nodes = [sha(*nodes[k : k + fanout]) for k in range(0, len(nodes), fanout)]
    return nodes[0]


def _siblings(nodes, place, fanout):
    found = []
    while len(nodes) > 1:
        first = place - place % fanout
        found += nodes[first:place] + nodes[place + 1 : first + fanout]
        nodes, place = [sha(*nodes[k : k + fanout]) for k in range(0, len(nodes), fanout)], place // fanout
    return found


@pytest.mark.parametrize("fanout, block", [(2, 4), (3, 9), (2, 2048)])
def test_folding_equals_building_the_tree_again(spark, fanout, block):
    pick = random.Random(fanout)
    rows = [(k, f"t{k}", pick.choice(["a", "b", "Z", "é", None]) if k % 3 else "a") for k in range(150)] + [(None, None, "lone")]
    docs = spark.createDataFrame(rows, "k int, text string, tree string").repartition(5)
    leaf, changed = digest_of(F.col("k"), F.col("text")), digest_of(F.col("k") + 1, F.col("text"))
    field = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    digest = lambda k, text: sha(field(k), field(text))
    trees = {}
    for k, text, tree in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        trees.setdefault(tree, []).append((k, text))
    names = sorted(trees, key=lambda t: (t is not None, (t or "").encode()))
    leaves = {t: [digest(*r) for r in trees[t]] for t in trees}
    subroots = [_root(leaves[t], fanout) for t in names]
    found = {r.id: r for r in folded(build_manifest(docs, leaf, F.col("tree"), F.col("k"), changed, fanout, block)).collect()}
    assert len(found) == len(rows)
    for number, tree in enumerate(names):
        for place, (k, text) in enumerate(trees[tree]):
            other = [*leaves[tree]]
            other[place] = digest(k if k is None else k + 1, text)
            roots = [*subroots]
            roots[number] = _root(other, fanout)
            proof = _siblings(leaves[tree], place, fanout) + _siblings(subroots, number, fanout)
            assert tuple(found[k]) == (k, leaves[tree][place], subroots[number], _root(subroots, fanout), sha(*proof), _root(roots, fanout))


def test_manifest_of_odd_rows(spark):
    docs = odd_documents(spark)
    build = lambda rows: folded(build_manifest(rows, digest_of(F.col("doc_id"), F.col("text")), F.col("lang"), F.col("doc_id")))
    found = build(docs).collect()
    assert len(found) == docs.count() and all(r.folded_root == r.root for r in found) and len({r.root for r in found}) == 1
    assert build(docs.where("false")).collect() == []
    alone = build(docs.where("doc_id = 1")).collect()[0]
    assert alone.leaf == alone.root and alone.proof_sha256 == sha("")


@pytest.fixture(scope="module")
def ranks():
    return read_vocabulary("byte_bpe_multi_50k.tiktoken")


def _library(ranks):
    merges = {token: k for k, token in enumerate(vocabulary_of(ranks).tokens)}
    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})


def test_ids_are_those_of_the_library(ranks):
    pick = random.Random(3)
    signs = ["'", "s", "t", "re", "ll", "d", " ", "  ", "\n", "\t", "a", "é", "中", "1", "½", "!", "…", "\x1c", " ", "🙂", "the", "\x85", "v", "e", "\0"]
    texts = ["".join(pick.choice(signs) for _ in range(pick.randrange(40))) for _ in range(5000)]
    texts += ["a" * 3001, "ab" * 2000, " " * 50_000, "aaaab" * 999, "\n" * 3001, "🙂" * 500, "", "<|endoftext|>", prose(1, 500)]
    library = _library(ranks)
    assert encode(pa.array(texts), vocabulary_of(ranks)).to_pylist() == [library.encode_ordinary(t) for t in texts]


def test_every_token_is_what_its_bytes_merge_to():
    for name in ("byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"):
        vocabulary = vocabulary_of(read_vocabulary(name))
        alone = [(k, t.decode()) for k, t in enumerate(vocabulary.tokens) if t.decode(errors="ignore").encode() == t]
        assert vocabulary.merge(pa.array([t for _, t in alone])).to_pylist() == [[k] for k, _ in alone]


def test_decoding_gives_the_texts_back(spark, ranks):
    docs = odd_documents(spark).unionByName(spark.createDataFrame([(99, " " * 2_000_000 + "\n" * 2_000_000)], "doc_id long, text string"), True)
    rows = with_ids(docs, ranks).select("doc_id", "ids", decoded("ids", ranks).alias("text")).collect()
    texts = sorted((r.doc_id or -1, (r.text or "").encode()) for r in docs.collect())
    assert sorted((r.doc_id or -1, bytes(r.text)) for r in rows) == texts
    assert {r.doc_id: r.ids for r in rows}[30] == []
    assert with_ids(docs.where("false"), ranks).collect() == []


def test_counts_and_eigenvectors():
    pick = np.random.default_rng(1)
    for case in range(24):
        n = int(pick.integers(2, 40))
        axes, _ = np.linalg.qr(pick.normal(size=(n, n)))
        values = np.sort(pick.exponential(size=n) * 10 ** pick.uniform(-3, 5))[::-1].copy()
        if case % 3 == 1:
            values[:2] = values[0]  # an eigenvalue of two dimensions
        if case % 3 == 2:
            values[n // 2 :] = 0
        matrix = (axes * values) @ axes.T
        matrix = (matrix + matrix.T) / 2
        for shift in (-1.0, values.mean(), values[0] * 1.001):
            assert above(matrix, shift) == (values > shift).sum()
        found, vectors = leading(matrix)
        wanted = values[: min(4, (values > 0).sum())]
        assert np.allclose(found, wanted) and np.allclose(vectors.T @ vectors, np.eye(len(wanted)), atol=1e-9)
        assert np.abs(matrix @ vectors - vectors * found).max() < 1e-10 * values[0]


def test_whitened_vectors(spark):
    pick = np.random.default_rng(2)
    data = (pick.normal(size=(300, 6)) * [9, 5, 3, 2, 1, 0.5]).astype(np.float32)
    rows = [(k, v.tolist(), 1) for k, v in enumerate(data)] + [(1000 + k, data[0].tolist(), 1) for k in range(200)]
    odd = [(-1, None, 1), (-2, [1.0, None, 0.0], 1), (-3, [float("nan")] * 6, 1), (-4, [float("inf")] * 6, 1), (-5, [1.0], 1), (-6, [], 1)]
    vectors = spark.createDataFrame(rows + odd + [(None, data[1].tolist(), 1)], "vec_id long, embedding array<float>, component int")
    found = whitened(vectors).collect()
    x = np.floor(data.astype(float) * 256).astype(np.int64)
    n, sums = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    wanted = (x - sums / n) @ axes / np.sqrt(values)
    got = {(r.vec_id, r.component): r for r in found}
    assert len(found) == 4 * (len(rows) + 1)
    for c in range(4):
        own = np.array([got[k, c + 1].whitened for k in range(n)])
        assert np.allclose(own * np.sign(own @ wanted[:, c]), wanted[:, c], atol=1e-9)
        assert np.isclose(got[0, c + 1].explained, values[c] / np.cov(x.T, bias=True).trace())
    assert all(got[k, 1].deviation == sum(int(d) ** 2 for d in n * x[k] - sums) and got[k, 1].n == n for k in range(n))
    assert got[1003, 2].whitened == got[0, 2].whitened and found[0].identity_error < 1e-9
    assert whitened(vectors.where("false")).collect() == [] and whitened(vectors.where("vec_id >= 1000")).collect() == []
