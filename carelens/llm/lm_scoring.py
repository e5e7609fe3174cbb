"""Score documents by cross-entropy difference.

Two word-pair models, one of a target corpus and one of the whole corpus, are counted over all
texts. Every word and every pair of words that occurs is kept. Both models rest on one smoothed
model of all texts, so a document's mean loss under the one less that under the other tells how
much it reads like the target, and not how rare its words are. A document's own words are taken
out of the counts before it is scored; else it would be the only evidence of its rare pairs.

No task sees all counts. Texts are dealt into chunks of equal size. A chunk cuts the counts of its
distinct words and pairs into ranges of hashes and sends each range to a node; a node adds up what
a group of chunks sent for one range, and sends finer ranges on to nodes of larger groups. After the
last step a node has the whole corpus' counts of a narrow range. Sums go back the same way, and each
chunk scores its texts with them. A node sends 512 rows at most and holds about as much as a
chunk, so the exchange grows with the input, and only the number of steps with its logarithm.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.text import ASCII_SIGNS, pieces, runs_of, stored, text_of, words_of
from carelens.operators.joins import bounded_broadcast

#: Bytes of text in a chunk, about.
CHUNK_BYTES = 6 << 20

#: A chunk or node sends up to two to this power rows.
FAN_BITS = 9

#: Weight of pairs against single words, and of a model's own counts against the shared model.
SEEN_WEIGHT = 0.6


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers with their first bytes first, then their second ones: small or sorted numbers compress well."""
    return numbers.astype("<i8").view("u1").reshape(-1, 8).T.tobytes()


def _unpacked(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(x, "u1").reshape(8, -1).T.copy().view("<i8").ravel() for x in column.to_pylist()]


def _keys(texts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all words (even) and then of all pairs (odd), the words of each text, and where each pair's second word stands."""
    words, pairs, counts, second, done = [], [], [], [], 0
    for batch in pieces(texts.select(["text"]).to_batches()):
        found = words_of(batch.column("text"), ASCII_SIGNS, lower=True)
        hashes = found.hashes()
        runs, first = runs_of(hashes, found.first, 2)
        words.append(hashes & ~np.uint64(1))
        pairs.append(runs | np.uint64(1))
        counts.append(found.counts)
        second.append(first + done + 1)
        done += len(hashes)
    return np.concatenate(words + pairs), np.concatenate(counts), np.concatenate(second)


_SENT = "source long, node long, keys binary, everywhere binary, target binary"
_SUMS = "source long, node long, everywhere binary, target binary"


def _table(rows: list[tuple], schema: str) -> pa.Table:
    """Rows of numbers and bytes as an Arrow table; ``schema`` lists names and types."""
    fields = [field.split() for field in schema.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(fields)
    return pa.table({name: pa.array(c, pa.int64() if kind == "long" else pa.binary()) for c, (name, kind) in zip(columns, fields)})


def _sent(source: int, keys: np.ndarray, counts: list[np.ndarray], bits: int) -> pa.Table:
    """Counts of sorted keys, a row for each range of keys with equal first ``bits``.

    A node is numbered like the chunks of its group, with the range in place of the last ``bits``.
    """
    first = (keys >> np.uint64(64 - bits)).astype(np.int64)
    edges = np.flatnonzero(np.diff(first, prepend=-1, append=-1))
    group = source >> bits << bits
    rows = [(source, group | int(first[a]), *(_packed(x[a:b]) for x in (keys.view(np.int64), *counts))) for a, b in zip(edges, edges[1:])]
    return _table(rows, _SENT)


def _count(bits: int):
    """Counts of a chunk's distinct keys."""

    def count(texts: pa.Table) -> pa.Table:
        keys, n, second = _keys(texts)
        target = np.repeat(texts.column("target").to_numpy(), n)
        found, place = np.unique(keys, return_inverse=True)
        counts = [np.bincount(place, minlength=len(found)), np.bincount(place, np.concatenate((target, target[second])), len(found))]
        return _sent(texts.column("chunk")[0].as_py(), found, counts, bits)

    return count


def _gathered(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys that a node was sent, the place of each row's keys among them, and where each row's end."""
    keys = _unpacked(rows.column("keys"))
    found, place = np.unique(np.concatenate(keys).view(np.uint64), return_inverse=True)
    return found, place, np.cumsum([len(k) for k in keys])


def _added(rows: pa.Table, place: np.ndarray) -> list[np.ndarray]:
    return [np.bincount(place, np.concatenate(_unpacked(rows.column(c)))).astype(np.int64) for c in ("everywhere", "target")]


def _answers(rows: pa.Table, place: np.ndarray, ends: np.ndarray, sums: list[np.ndarray]) -> pa.Table:
    """For each row that a node was sent, the sums for its keys in their order."""
    parts = ([_packed(x[part]) for part in np.split(place, ends[:-1])] for x in sums)
    return _table(list(zip(rows.column("source").to_pylist(), rows.column("node").to_pylist(), *parts)), _SUMS)


def _pass_on(bits: int):
    """Add up what a node was sent, and send it on in finer ranges."""

    def pass_on(rows: pa.Table) -> pa.Table:
        found, place, _ = _gathered(rows)
        return _sent(rows.column("node")[0].as_py(), found, _added(rows, place), bits)

    return pass_on


def _total(rows: pa.Table) -> pa.Table:
    """Sums over the corpus for the keys of each row; the first row also has the numbers of the node's words."""
    found, place, ends = _gathered(rows)
    sums = _added(rows, place)
    word = found & np.uint64(1) == 0
    answers = _answers(rows, place, ends, sums)
    for name, x in zip(("distinct", "words", "target_words"), (word.sum(), *(s[word].sum() for s in sums))):
        answers = answers.append_column(name, pa.array([int(x)] + [0] * (len(ends) - 1), pa.int64()))
    return answers


def _hand_back(rows: pa.Table, sums: pa.Table) -> pa.Table:
    """Answer the rows that a node was sent from the answers to those that it sent on."""
    _, place, ends = _gathered(rows)
    return _answers(rows, place, ends, _in_order(sums))


def _in_order(sums: pa.Table) -> list[np.ndarray]:
    """The answers to one chunk or node in the order of its keys: nodes are numbered by ranges of keys."""
    sums = sums.sort_by("node")
    return [np.concatenate([np.zeros(0, np.int64), *_unpacked(sums.column(c))]) for c in ("everywhere", "target")]


def _exchange(dealt: DataFrame, chunks: int) -> tuple[DataFrame, list[int]]:
    """Corpus-wide sums for the keys of every chunk (``source``), and the numbers of distinct words, of words and of target words."""
    bits = max(3, chunks.bit_length())
    steps = -(-bits // FAN_BITS)
    each = -(-bits // steps)
    sent = [dealt.groupBy("chunk").applyInArrow(_count(each), _SENT)]
    for step in range(2, steps + 1):
        sent[-1] = stored(sent[-1], "word-counts")
        sent.append(sent[-1].groupBy("node").applyInArrow(_pass_on(step * each), _SENT))
    sums = stored(sent.pop().groupBy("node").applyInArrow(_total, f"{_SUMS}, distinct long, words long, target_words long"), "word-sums")
    of_all = [n or 0 for n in sums.agg(F.sum("distinct"), F.sum("words"), F.sum("target_words")).first()]
    sums = sums.drop("distinct", "words", "target_words")
    while sent:
        sums = stored(sent.pop().groupBy("node").cogroup(sums.groupBy("source")).applyInArrow(_hand_back, _SUMS), "word-sums")
    return sums, of_all


def _score(distinct: int, total: int, total_target: int):
    """Losses of a chunk's texts by the sums for its keys."""

    def score(texts: pa.Table, sums: pa.Table) -> pa.Table:
        keys, n, second = _keys(texts)
        text = np.repeat(np.arange(len(n)), n)
        marked = texts.column("target").to_numpy()
        place = np.unique(keys, return_inverse=True)[1]
        _, same, times = np.unique((np.concatenate((text, text[second])) << 32) | place, return_inverse=True, return_counts=True)
        own = times[same]  # how often the text itself has the word or pair
        shared, losses = None, []
        for of_keys, whole, held in zip(_in_order(sums), (total, total_target), (np.ones_like(marked), marked)):
            counted = of_keys[place]
            counted[: len(text)] -= own[: len(text)] * held[text]
            counted[len(text) :] -= own[len(text) :] * held[text[second]]
            single, pair = counted[: len(text)], counted[len(text) :]
            others = (whole - n * held)[text]
            seen = single / np.maximum(others, 1)
            follows = SEEN_WEIGHT * pair / np.maximum(single[second - 1], 1)
            if shared is None:  # of all texts, with one more of each word
                shared = (single + 1) / (others + distinct)
                shared[second] = follows + (1 - SEEN_WEIGHT) * shared[second]
            seen[second] = follows + (1 - SEEN_WEIGHT) * seen[second]
            loss = -np.log2(SEEN_WEIGHT * seen + (1 - SEEN_WEIGHT) * shared)
            losses.append(np.bincount(text, loss, len(n)) / np.maximum(n, 1))
        corpus, target = losses
        return pa.table(
            [texts.column("id"), pa.array(n, pa.int64()), *(pa.array(x, mask=n == 0) for x in (target, corpus, target - corpus))],
            ["id", "n_words", "target_loss", "corpus_loss", "difference"],
        )

    return score


def score_against(docs: DataFrame, target_ids: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Mean loss a word of every text under a target model and a model of all texts, in bits.

    ``target_ids`` has the ids of the target texts. Returns the id, ``n_words``,
    ``target_loss``, ``corpus_loss`` and ``difference`` (target less corpus: the lower, the
    more like the target). All texts are counted and scored whole.

    A null or empty text has no words and null losses. Repeated rows count each time, repeated
    target ids once. Without any target text the target model is the shared one alone. Other
    columns are not read.
    """
    texts = docs.select(F.col(id_column).alias("id"), text_of(text_column).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = size // CHUNK_BYTES + 1
    chosen = stored(target_ids.select(F.col(id_column).alias("id")).where("id is not null").distinct(), "target-ids")
    dealt = texts.join(bounded_broadcast(chosen).withColumn("target", F.lit(1)), "id", "left").select(
        "id", "text", F.coalesce("target", F.lit(0)).alias("target"), F.pmod(F.xxhash64("id", "text"), F.lit(chunks)).alias("chunk")
    )
    sums, of_all = _exchange(dealt, chunks)
    id_type = texts.schema["id"].dataType.simpleString()
    scored = dealt.groupBy("chunk").cogroup(sums.groupBy("source")).applyInArrow(
        _score(*of_all), f"id {id_type}, n_words long, target_loss double, corpus_loss double, difference double"
    )
    return scored.withColumnRenamed("id", id_column)
