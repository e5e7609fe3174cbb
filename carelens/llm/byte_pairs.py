"""Byte-level BPE encoding and decoding of whole texts.

Texts are cut into words by their kinds of characters. The bytes of a word form a linked list,
and every neighbouring pair that the vocabulary can merge waits in a queue: a bucket for each
merge rank holds the places of its pairs, and two levels of bitmaps tell which buckets are in
use. The first set bit is the next rank, so no step looks at the whole word, and a word of
millions of bytes takes time in proportion to its length. Pairs that an earlier merge broke up
stay in their buckets and are skipped there.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.llm.text import pieces, text_of

#: Texts are encoded in pieces of about this many bytes: the larger, the fewer words repeat.
TEXT_BYTES = 6 << 20

#: Ranks that one bitmap covers.
BITS = 256

#: Rank of pairs that do not merge, and the token of places that hold none.
UNRANKED, GAP = 1 << 40, 1 << 30

_LETTER, _NUMBER, _SPACE, _OTHER = 1, 2, 3, 4


class RankQueue:
    """Places by merge rank; the lowest rank comes first."""

    def __init__(self):
        self.places = defaultdict(list)
        self.used = defaultdict(int)  #: a bit for each rank with places, in groups of ``BITS``
        self.groups = 0  #: a bit for each group that is not zero

    def push(self, ranks: np.ndarray, places: np.ndarray) -> None:
        """Add places, each to the bucket of its rank; places without a rank are left out."""
        known = ranks != UNRANKED
        ranks, places = ranks[known], places[known]
        if not len(ranks):
            return
        order = np.argsort(ranks, kind="stable")
        ranks, places = ranks[order], places[order]
        edges = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        begins = [0, *edges.tolist()]
        for rank, a, b in zip(ranks[begins].tolist(), begins, [*begins[1:], len(ranks)]):
            bucket = self.places[rank]
            if not bucket:
                group, bit = divmod(rank, BITS)
                self.used[group] |= 1 << bit
                self.groups |= 1 << group
            bucket.append(places[a:b])

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest rank and its places, from left to right."""
        group = (self.groups & -self.groups).bit_length() - 1
        used = self.used[group]
        lowest = used & -used
        self.used[group] = used ^ lowest
        if used == lowest:
            self.groups ^= 1 << group
        rank = group * BITS + lowest.bit_length() - 1
        found = self.places.pop(rank)
        return rank, np.unique(np.concatenate(found)) if len(found) > 1 else found[0]


class Vocabulary:
    """Merge ranks of byte strings. Each token of several bytes is what its bytes merge to, as training leaves it."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = np.full(max(ranks.values()) + 1, None, object)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        parts = sorted(
            (ranks[token[:k]] << 32 | ranks[token[k:]], rank)
            for token, rank in ranks.items() for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks
        )
        self.pairs, self.merged = np.array(parts + [((1 << 63) - 1, UNRANKED)], np.int64).T.copy()

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank at which two neighbouring tokens merge."""
        pair = left << 32 | right
        place = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[place] == pair, self.merged[place], UNRANKED)

    def merge(self, words: pa.StringArray) -> pa.ListArray:
        """The ids of each word: the pair of lowest rank merges first, and the leftmost of equal ones.

        All words stand in one linked list, with a gap between them that merges with nothing, and
        share one queue. Merging a rank at all its places at once is the same as one by one, as a
        new pair always ranks behind the merge that made it.
        """
        offsets, data = _parts(words)
        number = np.repeat(np.arange(len(words)), np.diff(offsets))
        n = len(data) + len(words) + 1
        token = np.full(n, GAP, np.int64)
        token[np.arange(len(data)) + number + 1] = self.single[data]
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        waiting = np.append(self.rank_of(token[:-1], token[1:]), UNRANKED)  # rank of the pair that starts here
        queue = RankQueue()
        queue.push(waiting, np.arange(n))
        while queue.groups:
            rank, left = queue.pop()
            left = left[waiting[left] == rank]  # earlier merges took parts of the others
            if not len(left):
                continue
            right = after[left]
            if len(left) > 1 and (shared := left[1:] == right[:-1]).any():  # of pairs that overlap, every second one
                place = np.arange(len(left))
                left = left[(place - np.maximum.accumulate(np.where(np.append(False, shared), 0, place))) % 2 == 0]
                right = after[left]
            end = after[right]
            token[left], token[right] = rank, GAP
            after[left], before[end] = end, left
            waiting[right] = UNRANKED
            changed = np.concatenate((left, before[left]))
            waiting[changed] = ranks = self.rank_of(token[changed], token[after[changed]])
            queue.push(ranks, changed)
        used = token != GAP
        ends = np.cumsum(used)[offsets + np.arange(len(offsets))]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(token[used], pa.int32()))


@lru_cache(2)
def vocabulary_of(ranks: bytes) -> Vocabulary:
    """The vocabulary of a rank file (a line each: token in base64, rank); a Python worker reads it once."""
    return Vocabulary({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())})


@lru_cache(1)
def _kinds() -> np.ndarray:
    """The kind of every character, by the Unicode tables of the tokenizer library."""
    single_bytes = {bytes([b]): b for b in range(256)}
    every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    kinds = np.full(0x110000, _OTHER, np.uint8)
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\s+")):
        matcher = tiktoken.Encoding("kinds", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={})
        found = matcher.decode_bytes(matcher.encode_ordinary(every)).decode()
        kinds[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    return kinds


def _parts(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Where each string starts, and at last the end, in the bytes of all."""
    offsets = np.frombuffer(strings.buffers()[1], np.int32)[strings.offset : strings.offset + len(strings) + 1].astype(np.int64)
    data = np.frombuffer(strings.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return offsets - offsets[0], data


def words_of(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Cut texts into words; returns all words, and the number of each text's first one and at last of all.

    A word is a run of letters, of numbers or of other signs, with one space before it if there
    is one; the English endings 's 't 're 've 'm 'll 'd are words of their own. White space that
    is left over is a word without its last character, which starts the next one.
    """
    offsets, data = _parts(texts)
    letters = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    n = len(letters)
    width = sum((letters > limit).view(np.int8) for limit in (0x7F, 0x7FF, 0xFFFF)) + np.int8(1)
    place = np.concatenate((np.zeros(1, np.int32), np.cumsum(width, dtype=np.int32)))  # in the bytes
    first = np.zeros(n + 4, bool)
    first[np.searchsorted(place, offsets)] = True
    first[n:] = True
    kind = _kinds()[letters]
    start = first[:n].copy()
    start[1:] |= kind[1:] != kind[:-1]
    after_space = 1 + np.flatnonzero(start[1:] & ~first[1:n] & (kind[:-1] == _SPACE))
    start[after_space - 1] = True
    start[after_space[letters[after_space - 1] == ord(" ")]] = False
    quote = np.flatnonzero(start & (letters == ord("'")))
    second, third = (np.append(letters, np.zeros(3, np.uint32))[quote + k] for k in (1, 2))
    short = np.isin(second, [ord(c) for c in "stmd"]) & ~first[quote + 1]
    long = np.isin(second << np.uint32(8) | third, [ord(a) << 8 | ord(b) for a, b in ("re", "ve", "ll")]) & ~first[quote + 1] & ~first[quote + 2]
    start[quote[short | long] + 1] = False
    ends = np.concatenate((quote[short] + 2, quote[long] + 3))
    start[ends[ends < n]] = True
    bounds = place[np.append(np.flatnonzero(start), n)]
    words = pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data))
    return words, np.searchsorted(bounds, offsets)


def encode(texts: pa.StringArray, vocabulary: Vocabulary) -> pa.ListArray:
    """The token ids of each text; every distinct word is merged once."""
    words, first = words_of(texts)
    distinct = words.dictionary_encode()
    ids = vocabulary.merge(distinct.dictionary).take(distinct.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(pa.array(first)), ids.flatten())


def with_ids(docs: DataFrame, ranks: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and the token ``ids`` of every whole text, by the merge ranks of a rank file.

    A null or empty text has no ids. Rows may repeat, and null ids stay. Strings that other
    tokenizers take for special tokens are ordinary text. Other columns are not read; an empty
    table gives an empty result.
    """

    def encoded(batches):
        vocabulary = vocabulary_of(ranks)
        for batch in pieces(batches, TEXT_BYTES):
            yield pa.RecordBatch.from_arrays([batch.column("id"), encode(batch.column("text"), vocabulary)], ["id", "ids"])

    texts = docs.select(F.col(id_column).alias("id"), text_of(text_column).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(encoded, f"id {id_type}, ids array<int>").withColumnRenamed("id", id_column)


def decoded(ids: Column | str, ranks: bytes) -> Column:
    """The bytes that token ids stand for; null for null ids."""

    @F.arrow_udf("binary")
    def decode(column: pa.Array) -> pa.Array:
        tokens = pa.array(vocabulary_of(ranks).tokens, pa.binary())
        bytes_of = tokens.take(column.flatten())
        lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(lengths))), pa.int32()), bytes_of)
        joined = pc.binary_join(lists, b"")
        return pc.if_else(column.is_valid(), joined, pa.scalar(None, pa.binary()))

    return decode(ids)
