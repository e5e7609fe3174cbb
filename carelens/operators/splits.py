"""Holdout split, stratified folds and class weights, per stratum."""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens.operators.joins import bounded_broadcast
from carelens.operators.metrics import null_safe_join
from carelens.session import stored

N_FOLDS = 5


def is_test(year_index: Column) -> Column:
    """Held-out rows: year index 1; every other value, null included, trains."""
    return F.coalesce(year_index, F.lit(0)) == 1


# Rows are ranked within (group, class) in two levels: blocks of consecutive
# keys (key >> ORDER_BLOCK_BITS), then rows inside a block, so no task sorts a
# whole class of a large stratum.
ORDER_BLOCK_BITS = 16


def stratified_folds(rows: DataFrame, by: list[str], label: str, order: str, k: int = N_FOLDS,
                     inner: bool = False) -> DataFrame:
    """Unshuffled class-stratified folds: within each (group, class), rows in
    ``order`` are cut into ``k`` consecutive folds, larger folds first.

    Fold sizes come from the class count alone, so the fold of a row follows
    from its 0-based rank r by arithmetic.  The rank is exact: a block's
    offset (rows of the class in earlier blocks) plus the row's position in
    its block.  Equal ``order`` values are interchangeable rows, so the
    result does not depend on partitioning.

    With ``inner``, the array ``inner_folds`` gives for each fold o the row's fold when the
    rows outside o are cut again by the same rule, and null for the rows of o.  Rows are then
    stored, and only those near the first rows of folds are ranked (``fold_limits``).
    """
    keys = [*by, label]
    if inner:
        # Numbers tell rows of equal order apart, so that a limit may fall between them.
        rows = stored(rows.withColumn("_place", F.monotonically_increasing_id()), "rows-to-fold")
        limits = bounded_broadcast(fold_limits(rows, keys, order, k))
        own = F.struct(F.col(order).alias("order"), F.col("_place").alias("place"))
        passed = F.size(F.filter("_limits", lambda limit: limit <= own))
        folded = null_safe_join(rows, limits, keys).withColumn("_part", F.get("_parts", passed - 1))
        return folded.select(*[c for c in rows.columns if c != "_place"], "_part.fold", "_part.inner_folds")
    blocked = rows.withColumn("_block", F.shiftright(F.col(order), ORDER_BLOCK_BITS))
    inside = Window.partitionBy(*keys, "_block").orderBy(order)
    ranked = blocked.withColumn("_r0", F.row_number().over(inside) - 1)
    ranked = null_safe_join(ranked, _blocks(blocked, keys), [*keys, "_block"]).withColumn("_r", F.col("_off") + F.col("_r0"))
    return ranked.withColumn("fold", fold_of(F.col("_r"), F.col("_n"), k)).drop("_block", "_r0", "_off", "_bn", "_r", "_n")


def _blocks(blocked: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of each block (``_bn``), those of the class in earlier blocks (``_off``) and in all (``_n``)."""
    blocks = blocked.groupBy(*keys, "_block").agg(F.count(F.lit(1)).alias("_bn"))
    cls = Window.partitionBy(*keys)
    before = F.sum("_bn").over(cls.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
    return blocks.select(*keys, "_block", "_bn", F.coalesce(before, F.lit(0)).alias("_off"), F.sum("_bn").over(cls).alias("_n"))


def fold_of(rank: Column, rows: Column, k: int) -> Column:
    """Fold of the row at ``rank`` (from 0) when ``rows`` are cut into ``k`` consecutive folds."""
    size, larger = F.floor(rows / k), rows % k
    in_larger = larger * (size + 1)
    return F.when(rank < in_larger, F.floor(rank / (size + 1))).otherwise(
        larger + F.floor((rank - in_larger) / F.greatest(size, F.lit(1)))
    ).cast("int")


def fold_parts(rows: int, k: int = N_FOLDS) -> list[tuple[int, int, list[int | None]]]:
    """Parts of ``rows`` ranked rows that share their folds: first rank, fold and inner folds of each."""

    def starts(n: int) -> list[int]:
        return [i * (n // k) + min(i, n % k) for i in range(k + 1)]

    outer = starts(rows)
    sizes = [end - start for start, end in zip(outer, outer[1:])]
    rest = [starts(rows - size)[:k] for size in sizes]
    firsts = set(outer) | {s if s < outer[o] else s + sizes[o] for o in range(k) for s in rest[o]}
    parts = []
    for rank in sorted(r for r in firsts if r < rows):
        fold = bisect_right(outer, rank) - 1
        inner = [None if o == fold else bisect_right(rest[o], rank - (sizes[o] if fold > o else 0)) - 1 for o in range(k)]
        parts.append((rank, fold, inner))
    return parts


def fold_limits(rows: DataFrame, keys: list[str], order: str, k: int = N_FOLDS) -> DataFrame:
    """The first row (``order`` and ``_place``) of every part of a class whose rows share their folds.

    One row for each class: ``_limits``, ascending, and ``_parts``, what ``fold_parts`` says of each.
    Only blocks that hold a limit are ranked, so the work beyond a count does not grow with the rows.
    """
    blocked = rows.select(*keys, order, "_place", F.shiftright(F.col(order), ORDER_BLOCK_BITS).alias("_block"))
    blocks = stored(_blocks(blocked, keys), "fold-blocks")
    # A few parts for each class, as many as there are classes.
    sizes = blocks.select(*keys, "_n").distinct().collect()
    part = T.StructType.fromDDL("_rank long, _part struct<fold: int, inner_folds: array<int>>")
    schema = T.StructType([rows.schema[c] for c in keys] + part.fields)
    parts = rows.sparkSession.createDataFrame(
        [(*size[:-1], rank, (fold, inner)) for size in sizes for rank, fold, inner in fold_parts(size["_n"], k)], schema
    )
    within = (F.col("_rank") >= F.col("_off")) & (F.col("_rank") < F.col("_off") + F.col("_bn"))
    wanted = null_safe_join(blocks, F.broadcast(parts), keys).where(within)
    wanted = wanted.groupBy(*keys, "_block").agg(
        F.map_from_entries(F.collect_list(F.struct((F.col("_rank") - F.col("_off")).alias("at"), "_part"))).alias("_wanted")
    )
    near = null_safe_join(blocked, bounded_broadcast(stored(wanted, "fold-parts")), [*keys, "_block"])
    inside = Window.partitionBy(*keys, "_block").orderBy(order, "_place")
    found = near.withColumn("_part", F.col("_wanted")[(F.row_number().over(inside) - 1).cast("long")]).where("_part is not null")
    limit = F.struct(F.struct(F.col(order).alias("order"), F.col("_place").alias("place")).alias("limit"), "_part")
    limits = found.groupBy(*keys).agg(F.array_sort(F.collect_list(limit)).alias("_found"))
    return stored(limits.select(*keys, F.col("_found.limit").alias("_limits"), F.col("_found._part").alias("_parts")), "fold-limits")


def balanced_class_weights(rows: DataFrame, by: list[str], label: str) -> DataFrame:
    """Per (group, class): the class count and weight n / (k * n_c)."""
    counts = rows.groupBy(*by, label).agg(F.count(F.lit(1)).alias("rows"))
    per_group = counts.groupBy(*by).agg(F.sum("rows").alias("_n"), F.count(F.lit(1)).alias("_k"))
    joined = null_safe_join(counts, per_group, by)
    return joined.select(*by, label, "rows", (F.col("_n") / (F.col("_k") * F.col("rows"))).alias("weight"))
