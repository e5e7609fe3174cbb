"""Mixing, packing, archives and token totals: exact round trips and schedules."""

from __future__ import annotations

import base64
import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from carelens.llm import mixing, packing
from carelens.llm.mixing import mixing_plan, schedule
from carelens.llm.packing import encoding, pack, plan_windows, read_vocabulary
from carelens.llm.token_ledger import commit_batch, deleted, inserted, revised, token_counts, totals
from carelens.llm.warc import MAGIC, read_archives, read_pages, write_archives
from carelens.session import workspace
from rows import prose


def test_schedule_stays_within_a_block():
    for shares in ([5, 3, 2], [1], [7, 7, 1, 85], [1] * 9 + [41]):
        cycle, done = sum(shares), [0] * len(shares)
        for source, block, release, deadline, slot in schedule(shares):
            assert release <= slot < deadline and block == done[source]
            done[source] += 1
            assert all(abs(n - share * (slot + 1) / cycle) < 1 for n, share in zip(done, shares))
        assert done == shares


def test_mix_keeps_all_rows_in_blocks(spark):
    rows = [(k, "z" * 40_000, "big" if k % 4 else None) for k in range(400)]
    plan = mixing_plan(spark.createDataFrame(rows, "doc_id int, text string, source string"), {"big": 3, None: 1}).collect()
    assert sorted(r.doc_id for r in plan) == list(range(400))
    slots = {(r.source, r.block): r.slot for r in plan}
    assert len(set(slots.values())) == len(slots)
    for source, share in (("big", 3), (None, 1)):
        own = sorted(slot for (s, _), slot in slots.items() if s == source)
        assert all(abs(k + 1 - share * (slot + 1) / 4) < 1 for k, slot in enumerate(own))


def test_plan_places_every_length_once():
    pick = np.random.default_rng(5)
    histogram = {int(x): int(n) for x, n in zip(range(1, 1025), pick.integers(0, 400, 1024))}
    left = defaultdict(int, histogram)
    plan = plan_windows(histogram)
    for lengths, n in plan:
        assert sum(lengths) <= 1024
        for length in lengths:
            left[length] -= n
    assert not any(left.values())
    # Two pieces of over half a window never share one.
    fewest = max(sum(n for x, n in histogram.items() if x > 512), sum(x * n for x, n in histogram.items()) / 1024)
    assert sum(n for _, n in plan) < 1.02 * fewest


def test_ids_are_those_of_the_tokenizer():
    own = encoding(read_vocabulary())
    other = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in ("", " a b  \n\n c", "it's <|endoftext|> 12½ 中文 🙂﻿​ x\x00y\x85z", "\r\n\t  tab", prose(1), "é" * 99 + "́ ǅ ١٢"):
        assert own.encode(text, allowed_special="all") == other.encode(text, add_special_tokens=False).ids


def test_packed_pieces_give_the_texts_back(spark):
    texts = {k: prose(k, 17 * k) for k in range(40)}
    packed = pack(spark.createDataFrame(list(texts.items()), "doc_id int, text string"), read_vocabulary(), window=256).collect()
    sequences = defaultdict(list)
    for r in packed:
        ids = [*encoding(read_vocabulary()).encode(texts[r.doc_id]), 0]
        assert r.doc_tokens == len(ids)
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes())
        sequences[r.sequence_id].append((r.offset, r.length))
    assert sum(r.length for r in packed) == sum(r.doc_tokens for r in packed if r.start == 0)
    for places in sequences.values():
        ends = np.cumsum([0, *(length for _, length in sorted(places))])
        assert [offset for offset, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 256


def test_archives_with_records_inside_payloads(spark):
    inner = f"{MAGIC}WARC-Type: response\r\nContent-Length: 4\r\n\r\nfake\r\n\r\n"
    html = {1: "<p>é</p>", 2: f"a{inner}b", 3: inner * 3, 4: "", 5: None, 6: f"a{inner}b", 7: MAGIC, 8: "<p>é</p>", 9: "x\r\n\r\n"}
    pages = spark.createDataFrame([(k, f"http://a/{k}\r\nX: 1", h) for k, h in html.items()], "page_id long, url string, html string")
    split = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(split)
    for compression, size in (("gzip", before), ("none", "700")):
        path = workspace(spark, "archives")
        write_archives(pages.coalesce(2), path, compression=compression)
        spark.conf.set(split, size)
        found = {r.page_id: r for r in read_pages(spark, path).collect()}
        spark.conf.set(split, before)
        assert {k: r.refers_to for k, r in found.items()} == {1: 8, 2: 6, 3: None, 4: 5, 5: None, 6: None, 7: None, 8: None, 9: None}
        assert all(r.payload == (html[k] or "").encode() for k, r in found.items() if r.record_type == "response")
        assert all(r.payload_bytes == len((html[k] or "").encode()) for k, r in found.items())
        digest = lambda text: base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()
        assert {k: r.payload_digest for k, r in found.items()} == {k: digest(h) for k, h in html.items()}


def _record(k, payload, version="1.1", length=None, url="http://a/"):
    block = f"HTTP/1.1 200 OK\r\n\r\n{payload}".encode()
    head = f"WARC/{version}\r\nWARC-Type: response\r\nWARC-Target-URI: {url}\r\nWARC-Record-ID: <urn:page:{k}>\r\nContent-Length: {length or len(block)}\r\n\r\n"
    return head.encode() + block + b"\r\n\r\n"


def test_archives_of_other_writers(spark, tmp_path):
    """Archives made up for this test, some with wrong lengths."""
    payload = lambda k: f"page {k} WARC/1.0 WARC/1.1\r\nContent-Length: many\r\n\r\n"
    sound = [_record(k, payload(k), url="http://a/WARC/1.1/b") for k in range(5)]
    files = {
        "newer": b"".join(sound),
        "mixed": _record(10, "a", "1.0") + _record(11, "b"),
        "broken": _record(20, "a") + _record(21, "lost", length=7) + _record(22, "c") + _record(23, "lost", length=900) + _record(24, "e"),
        "torn": _record(30, "a") + _record(31, "lost" * 50)[:-60],
        "first": _record(40, "lost", length=3) + _record(41, "b"),
        "trimmed": b"lost" + _record(50, "a") + _record(51, "b")[:-4],
    }
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    found = {r.page_id: r.payload.decode() for r in read_pages(spark, str(tmp_path)).collect()}
    assert found == {**{k: payload(k) for k in range(5)}, 10: "a", 11: "b", 20: "a", 22: "c", 24: "e", 30: "a", 41: "b", 50: "a", 51: "b"}
    lost = read_archives(spark, str(tmp_path)).where("header is null").collect()
    assert sorted(r.file.rsplit("/", 1)[1] for r in lost) == ["broken", "broken", "first", "torn", "trimmed"]
    assert all(b"lost" in r.block for r in lost)


def test_totals_follow_changes_once(spark):
    rows = [(k, prose(k), "en" if k % 2 else None, "a") for k in range(20)]
    docs, vocabulary = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string"), read_vocabulary()
    counts = lambda frame: token_counts(frame, vocabulary, "v1")
    path = workspace(spark, "ledger")
    assert totals(spark, path).collect() == []
    cut = docs.where("doc_id = 3").selectExpr("doc_id", "'one' text", "lang", "source")
    batches = {"1": inserted(counts(docs)), "2": revised(counts(docs.where("doc_id = 3")), counts(cut)), "3": deleted(counts(docs.where("doc_id % 2 = 0")))}
    assert [commit_batch(path, name, batches[name]) for name in ("1", "2", "3", "2", "1")] == [True, True, True, False, False]
    # A write without commit, as a job leaves that was stopped, does not count.
    counts(docs).groupBy("source", "lang", "tokenizer").count().write.parquet(f"{path}/changes/stopped")
    left = docs.where("doc_id % 2 = 1 and doc_id != 3").unionByName(cut)
    tokens = sum(r.tokens for r in counts(left).collect())
    assert [tuple(r) for r in totals(spark, path).collect()] == [("a", "en", "v1", 10, tokens)]


def test_packed_sequences_keep_the_source_mix(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(packing, "SLOTS_PER_RANGE", 10)
    # As much text from long documents as from short ones.
    rows = [(k, prose(k, 6000), "long") for k in range(40)] + [(k, prose(k, 150), "short") for k in range(40, 1640)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string").repartition(4)
    mixed = corpus_pipeline.mix_sources(spark, docs, "").repartition(3)  # read again in any order
    packed = corpus_pipeline.pack_sequences(spark, mixed, "").collect()
    assert sum(r.length for r in packed) == sum(r.doc_tokens for r in packed if r.start == 0)
    ends, last = defaultdict(int), max(r.sequence_id for r in packed)
    for r in packed:
        ends[r.sequence_id] += r.length
    assert sorted(ends) == list(range(last + 1)) and max(ends.values()) <= 1024
    shares = np.zeros((5, 2))
    for r in packed:
        shares[r.sequence_id * 5 // (last + 1), int(r.doc_id < 40)] += r.length
    assert np.all(np.abs(shares[:, 1] / shares.sum(axis=1) - 0.5) < 0.15), shares
