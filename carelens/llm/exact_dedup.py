"""Exact deduplication with counting quotient filters.

Each task sums up the fingerprints of its rows in counting quotient filters, one for
each range of fingerprints. A filter splits a fingerprint into a quotient, kept only as
the place of a run, and a remainder, kept in sorted order, with a counter where it
repeats. Nothing is lost: filters of one range merge into the filter of all their rows.
Fingerprints counted once belong to texts without a copy; only rows with other
fingerprints go on to have their texts compared.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.text import stored, text_of
from carelens.operators.joins import bounded_broadcast

#: Rows whose fingerprints one merged filter holds, about.
ROWS_PER_FILTER = 500_000

#: Classes of equal texts that are broadcast at most (about 100 bytes each); more are joined by shuffle.
BROADCAST_CLASSES = 300_000


class QuotientFilter(NamedTuple):
    """Counted 64-bit fingerprints in sorted order."""

    quotient_bits: int
    occupied: bytes  #: a bit for each quotient: whether it has a run
    run_ends: bytes  #: a bit for each remainder: whether it is the last of its run
    remainders: bytes
    repeated: bytes  #: places of the remainders counted more than once
    counts: bytes  #: and their counts

    @classmethod
    def of(cls, fingerprints: np.ndarray, counts: np.ndarray) -> QuotientFilter:
        """From distinct sorted fingerprints and their counts."""
        bits = max(1, int(len(fingerprints)).bit_length())
        quotient = fingerprints >> np.uint64(64 - bits)
        occupied = np.zeros(1 << bits, bool)
        occupied[quotient.astype(np.int64)] = True
        run_ends = np.append(quotient[1:] != quotient[:-1], True)[: len(quotient)]
        more = np.flatnonzero(counts > 1)
        remainder = fingerprints & np.uint64((1 << (64 - bits)) - 1)
        packed = remainder.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : -(-(64 - bits) // 8)]
        return cls(
            bits,
            np.packbits(occupied).tobytes(),
            np.packbits(run_ends).tobytes(),
            packed.tobytes(),
            more.astype(np.uint32).tobytes(),
            counts[more].astype(np.int64).tobytes(),
        )

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """The sorted fingerprints and their counts."""
        width = -(-(64 - self.quotient_bits) // 8)
        packed = np.frombuffer(self.remainders, np.uint8).reshape(-1, width)
        remainder = np.zeros((len(packed), 8), np.uint8)
        remainder[:, :width] = packed
        run_ends = np.unpackbits(np.frombuffer(self.run_ends, np.uint8), count=len(packed))
        run = np.cumsum(run_ends) - run_ends
        quotient = np.flatnonzero(np.unpackbits(np.frombuffer(self.occupied, np.uint8)))[run].astype(np.uint64)
        counts = np.ones(len(packed), np.int64)
        counts[np.frombuffer(self.repeated, np.uint32)] = np.frombuffer(self.counts, np.int64)
        return remainder.view("<u8").ravel() | (quotient << np.uint64(64 - self.quotient_bits)), counts


def merged(filters: list[QuotientFilter]) -> QuotientFilter:
    """The filter of all fingerprints that went into ``filters``; counts add up."""
    fingerprints, counts = (np.concatenate(x) for x in zip(*(f.items() for f in filters), strict=True))
    order = np.argsort(fingerprints, kind="stable")  # merges the sorted parts
    fingerprints, counts = fingerprints[order], counts[order]
    first = np.flatnonzero(np.append(True, fingerprints[1:] != fingerprints[:-1]))
    return QuotientFilter.of(fingerprints[first], np.add.reduceat(counts, first))


_FIELDS = "quotient_bits int, occupied binary, run_ends binary, remainders binary, repeated binary, counts binary"


def repeated_fingerprints(marks: DataFrame, column: str = "fingerprint") -> DataFrame:
    """The values of a long column that more than one row has."""
    ranges = max(1, marks.count() // ROWS_PER_FILTER)

    def build(batches):
        values = [b.column(0).drop_null().to_numpy(zero_copy_only=False) for b in batches]
        if not values or not sum(map(len, values)):
            return
        found, counts = np.unique(np.concatenate(values).view(np.uint64), return_counts=True)
        number = (found >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
        parts, start = np.unique(number, return_index=True)
        for part, a, b in zip(parts.tolist(), start, np.append(start[1:], len(found)), strict=True):
            row = {"range": part, **QuotientFilter.of(found[a:b], counts[a:b])._asdict()}
            yield pa.RecordBatch.from_pylist([row], SCHEMA)

    def merge(table: pa.Table) -> pa.Table:
        rows = table.drop_columns("range").to_pylist()
        found, counts = merged([QuotientFilter(**row) for row in rows]).items()
        return pa.table({column: found[counts > 1].view(np.int64)})

    filters = marks.select(column).mapInArrow(build, f"range long, {_FIELDS}")
    return filters.groupBy("range").applyInArrow(merge, f"{column} long")


SCHEMA = pa.schema(
    [("range", pa.int64()), ("quotient_bits", pa.int32())]
    + [(name, pa.binary()) for name in ("occupied", "run_ends", "remainders", "repeated", "counts")]
)


def find_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find rows with equal texts; the one with the smallest id stays.

    Texts are equal if they are the same, byte for byte, once each run of white space is
    one space. Returns a row per row of ``docs``: the id, ``keep_id`` (id of the row that
    stays), ``group_size``, ``kept`` and ``text_sha256``.

    A null text counts as empty, and empty texts are copies of each other. A null id stays
    only in a group without other ids. Of rows that repeat an id, all with the smallest id
    are marked as kept. Other columns are not read.
    """
    text = F.regexp_replace(text_of(text_column), r"[\x20\x09-\x0D]+", " ")
    texts = docs.select(F.col(id_column).alias("id"), text.alias("text")).withColumn("fingerprint", F.xxhash64("text"))
    marks = stored(texts.select("id", "fingerprint", F.sha2("text", 256).alias("text_sha256")), "text-marks")
    repeated = stored(repeated_fingerprints(marks), "repeated-fingerprints")
    # Grouping by the text itself compares the bytes, and leaves one row of each text and task before the shuffle.
    classes = (
        texts.join(bounded_broadcast(repeated), "fingerprint", "left_semi")
        .groupBy("fingerprint", "text")
        .agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
        .select("fingerprint", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    classes = bounded_broadcast(stored(classes, "text-classes"), BROADCAST_CLASSES)
    keep_id = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return marks.join(classes, ["fingerprint", "text_sha256"], "left").select(
        F.col("id").alias(id_column),
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        keep_id.eqNullSafe(F.col("id")).alias("kept"),
        "text_sha256",
    )
