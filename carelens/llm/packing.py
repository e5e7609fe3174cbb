"""Pack token sequences of documents into windows of equal length.

Documents are cut into whole windows and one rest each. How the rests share windows is
planned on the histogram of their lengths: all pairs and triples of lengths that fill a
window are enumerated, non-negative least squares finds how often to repeat each, the
repeats are rounded, and what remains is packed greedily. The plan is as large as there are
lengths, whatever the number of documents; each piece then looks up its place by its length
and its rank among the pieces of that length.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carelens.llm import byte_pairs
from carelens.llm.text import pieces, stored, text_of
from carelens.operators.joins import bounded_broadcast

WINDOW_TOKENS = 1024

#: Ends each document.
END_TOKEN = 0

#: Slots of a mix whose texts are packed together.
SLOTS_PER_RANGE = 256

#: Rounds of the least-squares fit.
ROUNDS = 8

#: A length weighs in the fit as this power of itself: long pieces have few partners.
WEIGHT_POWER = 2

#: How byte-level vocabularies split a text before they merge its bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SPECIAL_TOKENS = {"<|endoftext|>": 50256}


def read_vocabulary(name: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> bytes:
    """A file of byte-level ranks from the tokenizer folder (``TOKENIZER_DIR`` unless given)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@lru_cache(2)
def encoding(vocabulary: bytes) -> tiktoken.Encoding:
    """The tokenizer of a vocabulary; a Python worker builds it once."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("text", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


def token_ids(vocabulary: bytes) -> Callable[[str], np.ndarray]:
    """A function that gives the token ids of any text.

    The fast tokenizer refuses texts with about a million white-space characters in a row; those
    are encoded by ``byte_pairs``, which gives the same ids.
    """
    fast = encoding(vocabulary)

    def slow(text: str) -> list[int]:
        if text in SPECIAL_TOKENS:
            return [SPECIAL_TOKENS[text]]
        return byte_pairs.encode(pa.array([text]), byte_pairs.vocabulary_of(vocabulary))[0].as_py()

    def ids(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            parts = re.split("(" + "|".join(map(re.escape, SPECIAL_TOKENS)) + ")", text)
            return np.array([i for part in parts for i in slow(part)], np.uint32)

    return ids


def fitted(histogram: dict[int, int], window: int) -> list[tuple[tuple[int, ...], float]]:
    """How often to repeat each pair and triple of lengths that fills a window.

    Non-negative least squares by coordinate descent: each combination in turn takes the
    repeats that leave the smallest squares of lengths not covered.
    """
    lengths = sorted(length for length, n in histogram.items() if n and length < window)
    known = set(lengths)
    combinations = [(a, window - a) for a in lengths if 2 * a <= window and window - a in known]
    combinations += [
        (a, b, window - a - b) for k, a in enumerate(lengths) for b in lengths[k:] if a + 2 * b <= window and window - a - b in known
    ]
    combinations.sort(key=max, reverse=True)
    columns = [tuple((x, u, u * x**WEIGHT_POWER) for x, u in Counter(c).items()) for c in combinations]
    left, repeats = defaultdict(float, histogram), [0.0] * len(columns)
    for _ in range(ROUNDS):
        for k, uses in enumerate(columns):
            better = max(0.0, repeats[k] + sum(w * left[x] for x, _, w in uses) / sum(w * u for _, u, w in uses))
            if (step := better - repeats[k]) != 0:
                repeats[k] = better
                for x, u, _ in uses:
                    left[x] -= u * step
    return [(c, n) for c, n in zip(combinations, repeats) if n > 0]


def plan_windows(histogram: dict[int, int], window: int = WINDOW_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """Lengths that share a window, and how many windows they share so; every piece has its place."""
    left = Counter({length: n for length, n in histogram.items() if n > 0})
    plan = []

    def take(lengths: tuple[int, ...], most: float) -> None:
        uses = Counter(lengths)
        if n := int(min(most, *(left[x] // u for x, u in uses.items()))):
            plan.append((lengths, n))
            left.subtract({x: u * n for x, u in uses.items()})

    for lengths, repeats in sorted(fitted(histogram, window), key=lambda item: (-max(item[0]), -item[1])):
        take(lengths, round(repeats))
    while rest := sorted(x for x, n in left.items() if n > 0):
        lengths, space, used = [], window, Counter()
        while (k := bisect_right(rest, space)) and (fits := next((x for x in reversed(rest[:k]) if left[x] > used[x]), 0)):
            lengths.append(fits)
            used[fits] += 1
            space -= fits
        take(tuple(lengths), float("inf"))
    return plan


def _cut(vocabulary: bytes, window: int):
    def cut(batches):
        ids_of, task, ranks = token_ids(vocabulary), TaskContext.get().partitionId(), [0] * (window + 1)
        for batch in pieces(batches):
            rows = []
            for k, text in enumerate(batch.column("text")):
                ids = np.append(ids_of(text.as_py()), END_TOKEN).astype("<u4")
                for start in range(0, len(ids), window):
                    part = ids[start : start + window]
                    rows.append((k, start, len(part), zlib.crc32(part.tobytes()), len(ids), ranks[len(part)]))
                    ranks[len(part)] += 1
            row, *columns = (pa.array(c, pa.int64()) for c in np.array(rows, np.int64).reshape(-1, 6).T)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(row), *columns, pa.array(np.full(len(rows), task))],
                ["id", "start", "length", "ids_crc32", "doc_tokens", "rank", "task"],
            )

    return cut


def pack(
    docs: DataFrame, vocabulary: bytes, window: int = WINDOW_TOKENS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Place the tokens of all texts, each text followed by an end token, in sequences of one window at most.

    Returns a row per piece: the id, ``start`` (tokens of its text before it), ``length``,
    ``ids_crc32`` (of its ids as little-endian 32-bit numbers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence; pieces leave no gap.

    A null or empty text is its end token alone. Rows and ids may repeat; each row's pieces are
    placed. Other columns are not read. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_column).alias("id"), text_of(text_column).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, rank long, task long"
    cut = stored(texts.mapInArrow(_cut(vocabulary, window), schema), "token-pieces")
    counts = stored(cut.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")), "piece-lengths")
    histogram = dict(map(tuple, counts.groupBy("length").agg(F.sum("n")).collect()))  # a row for each length
    places, ranks, sequence = defaultdict(list), Counter(), 0
    for lengths, n in plan_windows(histogram, window):
        offset = 0
        for length in lengths:  # the next n pieces of this length go to the plan's n sequences
            places[length].append((ranks[length], sequence, offset))
            ranks[length] += n
            offset += length
        sequence += n
    table = {length: np.array(rows, np.int64).T for length, rows in places.items()}

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        lengths, ranks = length.to_numpy(), rank.to_numpy()
        found = np.zeros((2, len(lengths)), np.int64)
        for value in np.unique(lengths):
            first, sequences, offsets = table[int(value)]
            rows = np.flatnonzero(lengths == value)
            k = np.searchsorted(first, ranks[rows], "right") - 1
            found[:, rows] = sequences[k] + ranks[rows] - first[k], offsets[k]
        return pa.StructArray.from_arrays([pa.array(x) for x in found], ["sequence_id", "offset"])

    tasks_before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "task", F.coalesce(F.sum("n").over(tasks_before), F.lit(0)).alias("before"))
    placed = cut.join(bounded_broadcast(before), ["length", "task"]).withColumn("place", place("length", F.col("before") + F.col("rank")))
    return placed.select(F.col("id").alias(id_column), "start", "length", "ids_crc32", "doc_tokens", "place.*")


def _pack_range(window: int):
    def packed(rows: pa.Table) -> pa.Table:
        length, slot = rows.column("length").to_numpy(), rows.column("slot").to_numpy()
        order = np.lexsort((slot, length))
        values, first = np.unique(length[order], return_index=True)
        free = dict(zip(values.tolist(), first.tolist()))
        sequence, offsets, leads, done = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64), [], 0
        for lengths, n in plan_windows(Counter(length.tolist()), window):
            offset = 0
            for x in lengths:
                own = order[free[x] : free[x] + n]
                free[x] += n
                sequence[own], offsets[own] = np.arange(done, done + n), offset
                offset += x
                if x == max(lengths):
                    lead = slot[own]
            leads.append(lead)
            done += n
        number = np.empty(done, np.int64)
        number[np.argsort(np.concatenate(leads), kind="stable")] = np.arange(done)  # by the slot of the longest piece
        return rows.drop_columns("slot").append_column("sequence", pa.array(number[sequence])).append_column("offset", pa.array(offsets))

    return packed


def pack_mixed(
    docs: DataFrame, vocabulary: bytes, slot_column: str, window: int = WINDOW_TOKENS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Like ``pack``, with sequences numbered in the order of a mix.

    ``slot_column`` has each text's slot. Texts of a range of slots are packed together, so
    every run of sequences has its sources in the proportions of the mix.
    """
    texts = docs.select(F.struct(F.col(id_column).alias("id"), F.col(slot_column).cast("long").alias("slot")).alias("id"), text_of(text_column).alias("text"))
    id_type = docs.schema[id_column].dataType.simpleString()
    pieces_of = "start long, length long, ids_crc32 long, doc_tokens long"
    cut = texts.mapInArrow(_cut(vocabulary, window), f"id struct<id: {id_type}, slot: long>, {pieces_of}, rank long, task long")
    ranged = cut.select("id.*", "start", "length", "ids_crc32", "doc_tokens", F.expr(f"id.slot div {SLOTS_PER_RANGE}").alias("range"))
    packed = ranged.groupBy("range").applyInArrow(
        _pack_range(window), f"id {id_type}, {pieces_of}, range long, sequence long, offset long"
    )
    packed = stored(packed, "packed-ranges")
    sizes = packed.groupBy("range").agg((F.max("sequence") + 1).alias("n"))  # a row for each range
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = bounded_broadcast(sizes.select("range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    return packed.join(before, "range").select(
        F.col("id").alias(id_column), "start", "length", "ids_crc32", "doc_tokens", (F.col("before") + F.col("sequence")).alias("sequence_id"), "offset"
    )
