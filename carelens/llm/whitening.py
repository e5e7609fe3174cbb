"""Whiten embeddings along the leading axes of their spread.

The covariance is summed up over all distinct vectors by Spark; what is left is a matrix with a
row for each dimension. Its leading eigenvalues are found by slicing the spectrum: in the
factors L D L' of the matrix less a shift, D has as many positive entries as there are
eigenvalues above the shift. Halving an interval by such counts isolates one eigenvalue at a time,
Rayleigh quotient iteration then finds it and its vector in a few steps, and the counts on both
sides of the value found certify its number.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.text import stored

#: Components that vectors are projected on.
COMPONENTS = 4

#: Vectors are rounded down to multiples of one in so many.
GRID = 256


def above(matrix: np.ndarray, shift: float) -> int:
    """Eigenvalues of a symmetric matrix above ``shift``: positive entries of D in L D L' of the shifted matrix.

    Rows are taken by the largest entry left on the diagonal, or in pairs where an entry beside it is much larger.
    """
    rest, positive = matrix - shift * np.eye(len(matrix)), 0
    tiny = np.finfo(float).eps * (np.abs(matrix).max(initial=0) + abs(shift)) or np.finfo(float).tiny
    while n := len(rest):
        k = int(np.argmax(np.abs(rest.diagonal())))
        i, j = np.unravel_index(np.argmax(np.abs(rest)), rest.shape)
        if abs(rest[k, k]) >= 0.64 * abs(rest[i, j]):  # (1 + sqrt(17)) / 8 keeps the entries from growing
            pivot = rest[k, k] if abs(rest[k, k]) > tiny else tiny
            positive += pivot > tiny
            others = np.arange(n) != k
            column = rest[others, k]
            rest = rest[np.ix_(others, others)] - np.outer(column, column / pivot)
        else:  # a pair of rows has one eigenvalue of each sign
            positive += 1
            others = ~np.isin(np.arange(n), (i, j))
            columns = rest[np.ix_(others, [i, j])]
            rest = rest[np.ix_(others, others)] - columns @ np.linalg.solve(rest[np.ix_([i, j], [i, j])], columns.T)
    return positive


def leading(matrix: np.ndarray, components: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance matrix, falling, and their unit vectors as columns.

    Values that rounding cannot tell from 0 are left out. Equal values get vectors at right angles.
    """
    size = np.abs(matrix).sum(axis=1).max(initial=0)  # no eigenvalue is larger
    error = 8 * len(matrix) * np.finfo(float).eps * size
    values, vectors = [], np.zeros((len(matrix), 0))
    for number in range(1, min(components, above(matrix, error) if size else 0) + 1):
        low, high = error, min([size + error, *(v + error for v in values[-1:])])
        while True:
            while high - low > error:  # until no other eigenvalue is as near
                middle = (low + high) / 2
                found = above(matrix, middle)
                low, high = (middle, high) if found >= number else (low, middle)
                if found in (number - 1, number) and above(matrix, low) == number and above(matrix, high) == number - 1:
                    break
            value, vector = _refined(matrix, (low + high) / 2, vectors)
            certain = above(matrix, value + error) < number <= above(matrix, value - error)
            if certain or high - low <= error:
                break
            middle = (low + high) / 2
            low, high = (middle, high) if above(matrix, middle) >= number else (low, middle)
        values.append(value)
        vectors = np.column_stack((vectors, vector))
    return np.array(values), vectors


def _refined(matrix: np.ndarray, shift: float, found: np.ndarray) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from a shift, at right angles to the vectors ``found``."""
    size, eye = np.abs(matrix).max(), np.eye(len(matrix))
    vector = np.random.default_rng(0).normal(size=len(matrix))
    for step in range(50):
        vector = vector - found @ (found.T @ vector)
        vector /= np.linalg.norm(vector)
        if step > 1:  # two steps with the first shift turn the vector towards the eigenvalue next to it
            value = vector @ matrix @ vector
            if np.abs(matrix @ vector - value * vector).max() <= 4 * len(matrix) * np.finfo(float).eps * size and step > 3:
                break
            shift = value
        try:
            vector = np.linalg.solve(matrix - shift * eye, vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(matrix - (shift + 8 * np.finfo(float).eps * (size + abs(shift))) * eye, vector)
    vector = vector * np.sign(vector[np.argmax(np.abs(vector))])
    return float(vector @ matrix @ vector), vector


def _sums(fit: DataFrame, size: int) -> tuple[int, np.ndarray]:
    """Number of vectors and the exact sum of each of their entries."""
    sums = fit.agg(F.count(F.lit(1)), *(F.sum(F.col("x")[k].cast("decimal(38, 0)")) for k in range(size))).first()
    return sums[0], np.array([int(s or 0) for s in sums[1:]], object)


def _covariance(fit: DataFrame, project, size: int, n: int) -> np.ndarray:
    """Covariance of ``project``-ed vectors, whose mean is 0; each task sends one row for each row of the matrix."""

    def products(batches):
        total = np.zeros((size, size))
        for batch in batches:
            centred = project(_vectors(batch.column("x")))
            total += centred.T @ centred
        row, column = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(column), pa.array(total.ravel())], ["row", "column", "product"])

    sums = fit.select("x").mapInArrow(products, "row long, column long, product double").groupBy("row", "column").agg(F.sum("product"))
    found = np.zeros((size, size))
    for row, column, product in sums.collect():  # as many as the matrix has entries
        found[row, column] = product / n
    return (found + found.T) / 2


def _vectors(column: pa.Array) -> np.ndarray:
    """A column of arrays of equal length as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def whitened(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = COMPONENTS, grid: int = GRID) -> DataFrame:
    """Project vectors on the leading eigenvectors of their covariance, at unit variance.

    Entries are rounded down to whole multiples of one in ``grid``. Mean and covariance are those of the
    distinct vectors. Returns a row for each vector and component: the id, ``component`` (from 1, by falling
    variance), ``n`` (distinct vectors), ``deviation`` (sum of the squares of n * x - S over all entries, S being
    their sums, exact while these stay below 2**50), ``whitened``, ``explained`` (share of the whole variance) and ``identity_error`` (how far
    the covariance of the whitened distinct vectors is from the identity, at most).

    Vectors that are null, or that have null or non-finite entries, are left out, and so are those of another length
    than most have (the greatest such length). Components without variance are left out, so a single distinct
    vector has no rows. Ids may repeat or be null. Other columns are not read.
    """
    entry = lambda c: F.floor(c.cast("double") * grid).cast("long")
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    valid = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("x")).where(F.col("x").isNotNull() & F.forall("x", finite))
    valid = valid.withColumn("x", F.transform("x", entry))
    distinct = stored(valid.groupBy("x").agg(F.count(F.lit(1)).alias("rows")), "distinct-vectors")
    lengths = distinct.groupBy(F.size("x").alias("size")).agg(F.sum("rows").alias("rows")).orderBy(F.desc("rows"), F.desc("size"))
    size = (lengths.first() or [0])[0]
    fit = distinct.where(F.size("x") == size)
    n, sums = _sums(fit, size)
    mean = np.array([s / n for s in sums], float) if size else np.zeros(0)
    covariance = _covariance(fit, lambda x: x - mean, size, n)
    values, axes = leading(covariance, components)
    projection = axes / np.sqrt(values)
    k = len(values)
    identity_error = float(np.abs(_covariance(fit, lambda x: (x - mean) @ projection, k, n) - np.eye(k)).max(initial=0))
    explained = values / covariance.trace()

    def project(batches):
        for batch in batches:
            x = _vectors(batch.column("x"))
            rows = np.repeat(np.arange(len(x)), k)
            number = np.tile(np.arange(k), len(x))
            apart = n * x - sums.astype(np.int64)
            high, low = apart >> 24, apart & ((1 << 24) - 1)  # their products add up without overflow
            parts = ((high * high).sum(axis=1), (high * low).sum(axis=1), (low * low).sum(axis=1))
            deviation = [str((a << 48) + (b << 25) + c) for a, b, c in zip(*(p.tolist() for p in parts))]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(rows)),
                    pa.array(number + 1, pa.int32()),
                    pa.array(np.full(len(rows), n, np.int64)),
                    pa.array(deviation, pa.string()).take(pa.array(rows)),
                    pa.array(((x - mean) @ projection).ravel()),
                    pa.array(explained[number]),
                    pa.array(np.full(len(rows), identity_error)),
                ],
                ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    id_type = valid.schema["id"].dataType.simpleString()
    found = valid.where(F.size("x") == size).mapInArrow(
        project, f"id {id_type}, component int, n long, deviation string, whitened double, explained double, identity_error double"
    )
    return found.withColumn("deviation", F.col("deviation").cast("decimal(38, 0)")).withColumnRenamed("id", id_column)
