"""Exact and near copies against comparisons of all pairs."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import xxhash

from carelens.llm.components import components, roots
from carelens.llm.exact_dedup import QuotientFilter, find_copies, merged
from carelens.llm.simhash import fingerprint, near_duplicates, near_links, near_pairs
from rows import prose


def test_filters_merge_without_loss():
    pick = np.random.default_rng(1)
    values = np.concatenate((pick.integers(0, 1 << 63, 5000, dtype=np.uint64), np.full(700, (1 << 64) - 1, np.uint64), np.zeros(3, np.uint64)))
    pick.shuffle(values)
    parts = [np.unique(p, return_counts=True) for p in np.array_split(values, 7)]
    found, counts = merged([QuotientFilter.of(*p) for p in parts]).items()
    wanted, wanted_counts = np.unique(values, return_counts=True)
    assert np.array_equal(found, wanted) and np.array_equal(counts, wanted_counts)


def test_smallest_id_of_equal_texts_stays(spark):
    rows = [(5, "a  b"), (3, "a\tb"), (9, "a b "), (7, "a b"), (8, None), (2, ""), (1, "A b")]
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in find_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {5: (3, 3, False), 3: (3, 3, True), 7: (3, 3, False), 9: (9, 1, True), 8: (2, 2, False), 2: (2, 2, True), 1: (1, 1, True)}


def test_copies_match_a_comparison_of_all_texts(spark):
    pick = random.Random(6)
    gaps = [" ", "  ", "\t", "\n ", "\x0b", "\r\n", "\u00a0", "\x1f"]
    texts = {k: "".join(pick.choice(["a", "b", "é"]) + pick.choice(gaps) for _ in range(pick.randrange(4))) for k in range(400)}
    groups = defaultdict(list)
    for k, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text)].append(k)
    wanted = {
        k: (min(members), len(members), k == min(members), hashlib.sha256(text.encode()).hexdigest()) for text, members in groups.items() for k in members
    }
    found = find_copies(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found} == wanted


def test_fingerprint_counts_the_bits_of_all_shingles():
    texts = [prose(1, 700), "A b\tC\nd É", "one two", "X", "a a a a a a", prose(2, 40) + "\u00a0x"]
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))]
        hashes = [xxhash.xxh64_intdigest(x.encode(), seed=42) for x in shingles]
        assert fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _near(prints):
    distance = np.bitwise_count(prints[:, None] ^ prints[None])
    return {(i, j) for i, j in zip(*np.nonzero(distance <= 3)) if i < j}


def _cluster(n, seed=0):
    """Fingerprints around a few centres, so that many are near each other."""
    pick = random.Random(seed)
    centres = [pick.getrandbits(64) for _ in range(4)] + [0, (1 << 64) - 1]
    flip = lambda: sum(1 << b for b in pick.sample(range(64), pick.randrange(5)))
    return np.unique(np.array([pick.choice(centres) ^ flip() for _ in range(n)], np.uint64))


def test_bit_sliced_pairs():
    prints = _cluster(700)
    halves = np.array([len(prints) - 70, 1, 69])
    wanted = {p for p in _near(prints) if p[1] < halves[0] or p[0] > halves[0]}
    assert {(i, j) for a, b in near_pairs(prints, halves) for i, j in zip(a.tolist(), b.tolist())} == wanted


def test_links_connect_all_near_fingerprints(spark):
    prints = _cluster(600, seed=3)
    pairs = np.array(sorted(_near(prints)))
    wanted = prints[roots(len(prints), pairs[:, 0], pairs[:, 1])]
    table = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fingerprint long")
    place = {int(p): k for k, p in enumerate(prints.view(np.int64))}
    for crowded_from in (4096, 5):  # the second splits nearly all keys, down to the finest
        links = np.array([(place[r.a], place[r.b]) for r in near_links(table, crowded_from).collect()])
        assert np.array_equal(prints[roots(len(prints), links[:, 0], links[:, 1])], wanted)


def test_components_of_a_long_chain(spark):
    chain = [(k, k + 1) for k in range(40)] + [(100, 101), (103, 101), (7, 7)]
    found = dict(map(tuple, components(spark.createDataFrame(chain, "a long, b long")).collect()))
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100, 103: 100}


def test_near_copies_share_a_group(spark):
    text = prose(1, 9000)
    changed = text.replace("time1 ", "time2 ", 1)
    rows = [(4, text), (2, changed), (6, prose(2, 800)), (8, ""), (7, None), (9, text.upper())]
    found = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: r.component_id for i, r in found.items()} == {4: 2, 2: 2, 9: 2, 6: 6, 7: 7, 8: 7}
    assert found[4].fingerprint == f"{fingerprint(text):016x}" and found[8].fingerprint == "0" * 16
