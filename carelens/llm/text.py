"""Helpers shared by the text operators: stored steps, Arrow batches and words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.session import workspace

#: An Arrow batch is worked on in pieces of about this many bytes.
PIECE_BYTES = 4 << 20

#: Every ASCII sign but digits and letters.
ASCII_SIGNS = bytes(b for b in range(128) if not chr(b).isalnum())

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def text_of(name: str) -> Column:
    """The text column ``name``; null counts as empty."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs its running tasks and never the steps before.
    """
    path = workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_key(df: DataFrame, name: str) -> DataFrame:
    """Add a key that no two rows share and that stays when ``df`` is read again.

    Rows of Parquet files are known by a hash of their file's path and their place in it; any other table
    is stored first.
    """
    key = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    try:
        return df.withColumn(name, key)
    except AnalysisException:  # not the rows of files as they are
        return stored(df, "rows").withColumn(name, key)


def pieces(batches: Iterable[pa.RecordBatch], limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that few are over ``limit`` bytes; each keeps one row at least."""
    for batch in batches:
        step = max(1, int(batch.num_rows * limit / max(batch.nbytes, 1)))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


class Words(NamedTuple):
    """The words of a column of texts, one after another."""

    data: np.ndarray  #: bytes of all texts, A-Z in lower case if asked for
    start: np.ndarray  #: where each word starts in ``data``
    end: np.ndarray  #: and ends
    first: np.ndarray  #: number of each text's first word, and at last the number of words

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        if not len(self.start):
            return np.zeros(0, np.uint64)
        lengths = self.end - self.start
        begins = np.cumsum(lengths) - lengths
        within = np.arange(lengths.sum()) - np.repeat(begins, lengths)
        powers = np.cumprod(np.full(int(lengths.max()), _FACTOR, np.uint64))
        letters = self.data[np.repeat(self.start, lengths) + within].astype(np.uint64) + np.uint64(1)
        return mixed(np.add.reduceat(letters * powers[within], begins))


def words_of(texts: pa.Array, separators: bytes, lower: bool = False) -> Words:
    """Split UTF-8 texts into words at ASCII ``separators``; ``lower`` turns A-Z, and no other letter, to a-z."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[bounds[0] : bounds[-1]] if raw else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    if lower:
        data = np.frombuffer(bytes(range(256)).lower(), np.uint8)[data]
    kind = np.ones(256, bool)
    kind[list(separators)] = False
    letter = np.concatenate(([False], kind[data], [False]))
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    start = np.flatnonzero(letter[1:-1] & (cut[:-1] | ~letter[:-2]))
    end = np.flatnonzero(letter[1:-1] & (cut[1:] | ~letter[2:])) + 1
    return Words(data, start, end, np.searchsorted(start, bounds))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def runs_of(hashes: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``length`` consecutive words that lies within one text.

    Returns the hashes and the number of the word that each run starts with.
    """
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = (total + hashes[k : k + n]) * _FACTOR
    ends = np.repeat(first[1:], np.diff(first))
    inside = np.flatnonzero(np.arange(n) + length <= ends[:n])
    return mixed(total[inside] + np.uint64(length)), inside
