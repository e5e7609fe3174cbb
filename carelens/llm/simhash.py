"""Near-duplicate texts by SimHash with bit-sliced comparison.

A text's fingerprint has a bit set if more than half of its shingles' hashes have it.
Fingerprints within the radius agree on at least one choice of bit blocks, so only those
that share such a key are compared. A comparison takes 64 fingerprints at a time: bit
``b`` of all of them lies in one machine word, and bitwise counters with carry add up the
64 distances at once. Groups of which every distance is over the radius are dropped on
the way.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.components import components, roots
from carelens.llm.text import pieces, stored, text_of
from carelens.operators.joins import bounded_broadcast

#: Words in a shingle, and bits in which linked fingerprints differ at most.
SHINGLE_WORDS, MAX_DISTANCE = 3, 3

#: Keys that more fingerprints share are split by further bits.
CROWDED = 4096

#: Splits of the bits that are not in a key yet: blocks to cut them into.
SPLITS = (4, 6, 6)

_SEED = 42


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, repeats included; 0 for a text without words."""
    words = text.encode().lower().split()  # of bytes, both know ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    last = ends[min(shingle_words, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], _SEED) for a, b in zip(starts.tolist(), last)], "<u8")
    counts = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        octets = hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def near_pairs(prints: np.ndarray, sizes: np.ndarray, distance: int = MAX_DISTANCE):
    """Pairs of rows of one group whose 64-bit ``prints`` differ in at most ``distance`` bits.

    ``sizes`` gives the rows of each group, in order. Yields arrays of row numbers.
    """
    n, one = len(prints), np.uint64(1)
    within = np.arange(n) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    slot = (within % 64).astype(np.uint64)
    begins = np.flatnonzero(slot == 0)  # 64 rows of a group make a column of the planes
    column = np.cumsum(slot == 0) - 1
    planes = [np.bitwise_or.reduceat(((prints >> np.uint64(b)) & one) << slot, begins) for b in range(64)]
    filled = np.bitwise_or.reduceat(one << slot, begins)
    columns = np.repeat(-(-sizes // 64), sizes) - within // 64  # that a row is compared with: its own and later ones
    upto = np.cumsum(columns)
    counters = distance.bit_length()
    start = (1 << counters) - 1 - distance  # so that one bit too many runs over
    low = 0
    while low < n:
        high = max(low + 1, int(np.searchsorted(upto, upto[low] - columns[low] + (1 << 16), "right")))
        number = columns[low:high]
        row = np.repeat(np.arange(low, high), number)
        against = column[row] + np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)
        later = np.where(against == column[row], ~((one << slot[row]) | ((one << slot[row]) - one)), ~np.uint64(0))
        near = filled[against] & later
        sums = [np.full(len(row), ~np.uint64(0) if start >> k & 1 else 0, np.uint64) for k in range(counters)]
        for b in range(64):
            carry = planes[b][against] ^ (np.uint64(0) - ((prints[row] >> np.uint64(b)) & one))
            for k in range(counters):
                sums[k], carry = sums[k] ^ carry, sums[k] & carry
            near &= ~carry
            if b % 8 == 7 and not (alive := near != 0).all():
                row, against, near, *sums = (x[alive] for x in (row, against, near, *sums))
                if not len(row):
                    break
        if len(row):
            pair, bit = np.nonzero(np.unpackbits(near.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            yield row[pair], begins[against[pair]] + bit
        low = high


def _links(batches):
    """Link the fingerprints of each key; rows come sorted by key, and a group may span batches."""

    def linked(keys, prints):
        change = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        sizes = np.diff(np.concatenate(([0], change, [len(keys)])))
        several = np.repeat(sizes, sizes) > 1
        prints, sizes = prints[several], sizes[sizes > 1]
        a = b = np.zeros(0, np.int64)
        for x, y in near_pairs(prints, sizes) if len(prints) else ():
            root = roots(len(prints), np.append(a, x), np.append(b, y))
            a = np.flatnonzero(root != np.arange(len(prints)))  # a link for each row at most
            b = root[a]
        return pa.RecordBatch.from_arrays([pa.array(prints[a].view(np.int64)), pa.array(prints[b].view(np.int64))], ["a", "b"])

    keys, prints = np.zeros((0, 2), np.int64), np.zeros(0, np.uint64)
    for batch in batches:
        mask, value, new = (batch.column(i).to_numpy() for i in range(3))
        keys, prints = np.concatenate((keys, np.stack((mask, value), 1))), np.append(prints, new.view(np.uint64))
        others = np.flatnonzero((keys != keys[-1:]).any(axis=1))  # rows before the last group
        if len(others):
            whole = int(others[-1]) + 1
            yield linked(keys[:whole], prints[:whole])
            keys, prints = keys[whole:], prints[whole:]
    if len(prints):
        yield linked(keys, prints)


def _finer(mask: int, blocks: int, distance: int) -> list[int]:
    """Masks that add to ``mask`` all but ``distance`` of the blocks that its free bits are cut into."""
    free = [b for b in range(64) if not mask >> b & 1]
    cut = [sum(1 << b for b in free[len(free) * i // blocks : len(free) * (i + 1) // blocks]) for i in range(blocks)]
    return [mask | sum(kept) for kept in combinations(cut, blocks - distance)]


def near_links(prints: DataFrame, crowded_from: int = CROWDED) -> DataFrame:
    """Links ``a``-``b`` that connect all distinct ``fingerprint`` values within the radius.

    Fingerprints that differ in three bits at most agree on one of four blocks, and of the
    bits outside it on three of six blocks, and so on. A key that too many fingerprints share
    is replaced by finer ones; the finest leave 12 bits free, so no group is over 4,096.
    """
    spark = prints.sparkSession
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    members = prints.select(F.lit(0).cast("long").alias("mask"), "fingerprint")
    masks, found = [0], None
    for level, blocks in enumerate(SPLITS):
        finer = [(signed(m), signed(f)) for m in masks for f in _finer(m, blocks, MAX_DISTANCE)]
        masks = [f for m in masks for f in _finer(m, blocks, MAX_DISTANCE)]
        table = F.broadcast(spark.createDataFrame(finer, "mask long, finer long"))
        members = members.join(table, "mask").select(
            F.col("finer").alias("mask"), F.col("finer").bitwiseAND(F.col("fingerprint")).alias("value"), "fingerprint"
        )
        last = level == len(SPLITS) - 1
        crowded = None
        if not last:
            crowded = stored(members.groupBy("mask", "value").count().where(F.col("count") > crowded_from), "crowded-keys")
            last = crowded.isEmpty()
        fine = members if last else members.join(bounded_broadcast(crowded), ["mask", "value"], "left_anti")
        found = fine if found is None else found.unionByName(fine)
        if last:
            break
        members = members.join(bounded_broadcast(crowded), ["mask", "value"], "left_semi").select("mask", "fingerprint")
    return found.repartition("mask", "value").sortWithinPartitions("mask", "value").mapInArrow(_links, "a long, b long")


def _fingerprints(batches):
    for batch in pieces(batches):
        prints = np.array([fingerprint(t.as_py()) for t in batch.column("text")], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(prints.view(np.int64))], ["id", "fingerprint"])


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group texts whose SimHash fingerprints are linked, directly or through others.

    Returns a row per row of ``docs``: the id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id of its group.

    Null and empty texts have fingerprint zero and are linked like any other. A null id is
    never a group's id if the group has another. Rows may repeat. Other columns are not read.
    """
    texts = docs.select(F.col(id_column).alias("id"), text_of(text_column).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    marks = stored(texts.mapInArrow(_fingerprints, f"id {id_type}, fingerprint long"), "fingerprints")
    prints = stored(marks.groupBy("fingerprint").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("rows")), "distinct-fingerprints")
    groups = components(near_links(prints.select("fingerprint"))).withColumnRenamed("node", "fingerprint")
    linked = stored(prints.join(groups, "fingerprint", "left").where("component is not null or rows > 1"), "linked-fingerprints")
    # A fingerprint without links forms a group of its own.
    own = F.coalesce("component", "fingerprint")
    least = linked.groupBy(own.alias("component")).agg(F.min("least").alias("component_id"))
    labels = linked.select("fingerprint", own.alias("component")).join(least, "component").drop("component")
    joined = marks.join(bounded_broadcast(stored(labels, "group-labels")).withColumn("grouped", F.lit(True)), "fingerprint", "left")
    return joined.select(
        F.col("id").alias(id_column),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.when(F.col("grouped"), F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
    )
