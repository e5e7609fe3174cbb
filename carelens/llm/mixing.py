"""Mix sources to target weights by proportionate-fair scheduling.

The rows of a source are cut into blocks of about equal text volume. With ``share`` blocks
in a cycle of ``cycle`` slots, block ``k`` of a source is released at slot
``floor(k * cycle / share)`` and due by ``ceil((k + 1) * cycle / share)``. The earliest
deadline among released blocks goes first, which keeps every source within one block of its
weight at any slot while all sources last. The order repeats after a cycle, so only one cycle
is scheduled and all blocks look up their slot in it.
"""

from __future__ import annotations

from heapq import heappop, heappush

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carelens.llm.text import stored, text_of
from carelens.operators.joins import bounded_broadcast

#: Bytes of text in a block, about; a block ends with the text that fills it.
BLOCK_BYTES = 1 << 18

#: Rows of a source that are put in order together, about.
ROWS_PER_PART = 20_000

#: Slots of a cycle where shares follow from the volumes.
CYCLE = 1000


def schedule(shares: list[int]) -> list[tuple[int, int, int, int, int]]:
    """One cycle: (source, block in the cycle, release, deadline, slot) for each block."""
    cycle, slots, waiting = sum(shares), [], []
    released = sorted(
        (k * cycle // share, -(-(k + 1) * cycle // share), source, k) for source, share in enumerate(shares) for k in range(share)
    )
    following = iter([*released, (cycle, 0, 0, 0)])
    block = next(following)
    for slot in range(cycle):
        while block[0] <= slot:
            release, deadline, source, k = block
            heappush(waiting, (deadline, source, k, release))
            block = next(following)
        deadline, source, k, release = heappop(waiting)
        slots.append((source, k, release, deadline, slot))
    return slots


def root_shares(volumes: list[int], cycle: int = CYCLE) -> list[int]:
    """Slots in proportion to the square root of each volume, one at least: small sources count for more."""
    roots = [max(v, 1) ** 0.5 for v in volumes]
    return [max(1, round(cycle * r / sum(roots))) for r in roots]


def _slotted(docs: DataFrame, shares: dict[str | None, int] | None, source: Column, order: Column, size: Column) -> DataFrame:
    """Add ``block``, ``release``, ``deadline`` and ``slot`` to ``docs``, which has no such columns."""
    parts = max(1, docs.count() // ROWS_PER_PART)
    rows = docs.withColumns({"mixed_source": source.cast("string"), "mixed_order": order, "mixed_size": size})
    rows = rows.withColumn("mixed_part", F.pmod("mixed_order", F.lit(parts)))
    key = ["mixed_source", "mixed_part"]
    volumes = stored(rows.groupBy(*key).agg(F.sum("mixed_size").alias("volume")), "source-volumes")
    totals = volumes.groupBy("mixed_source").agg(F.sum("volume")).orderBy("mixed_source").collect()  # a row for each source
    found = [r[0] for r in totals]
    given = [shares.get(s, 1) for s in found] if shares else root_shares([r[1] for r in totals])
    spark = docs.sparkSession
    slots = spark.createDataFrame(schedule(given), "number int, turn long, release long, deadline long, slot long")
    numbers = spark.createDataFrame([(s, n, share, sum(given)) for n, (s, share) in enumerate(zip(found, given))], "name string, number int, share long, cycle long")
    earlier = Window.partitionBy("mixed_source").orderBy("mixed_part").rowsBetween(Window.unboundedPreceding, -1)
    before = volumes.join(F.broadcast(numbers), volumes["mixed_source"].eqNullSafe(numbers["name"])).select(
        F.col("mixed_source").alias("name"), F.col("mixed_part").alias("part"), "number", "share", "cycle",
        F.coalesce(F.sum("volume").over(earlier), F.lit(0)).alias("before"),
    )
    before = bounded_broadcast(before)
    within = Window.partitionBy(*key).orderBy("mixed_order").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("before") + F.coalesce(F.sum("mixed_size").over(within), F.lit(0))
    placed = (
        rows.join(before, rows["mixed_source"].eqNullSafe(before["name"]) & (rows["mixed_part"] == before["part"]))
        .withColumn("block", F.floor(start / BLOCK_BYTES))
        .withColumn("turn", F.col("block") % F.col("share"))
        .join(F.broadcast(slots), ["number", "turn"])
    )
    whole_cycles = F.expr("block div share") * F.col("cycle")
    return placed.withColumns({c: F.col(c) + whole_cycles for c in ("release", "deadline", "slot")})


def mixing_plan(
    docs: DataFrame, shares: dict[str | None, int] | None = None,
    id_column: str = "doc_id", source_column: str = "source", text_column: str = "text",
) -> DataFrame:
    """The block and slot of every row of ``docs``: id, source, block, release, deadline, slot.

    ``shares`` gives blocks in a cycle by source; a source that it lacks gets one, and without
    it shares follow from the square roots of the sources' volumes. Rows without a source form
    a source of their own. Rows of a source are in the order of a hash of their ids; null and
    empty texts take one byte. A text longer than a block takes the time of as many blocks.
    No row is left out or repeated.
    """
    rows = docs.select(
        F.col(id_column).alias("id"), F.col(source_column).alias("source"), F.greatest(F.octet_length(text_of(text_column)), F.lit(1)).alias("size")
    )
    slotted = _slotted(rows, shares, F.col("source"), F.xxhash64("id"), F.col("size"))
    return slotted.select(F.col("id").alias(id_column), F.col("source").alias(source_column), "block", "release", "deadline", "slot")


def mix(
    docs: DataFrame, shares: dict[str | None, int] | None = None,
    id_column: str = "doc_id", source_column: str = "source", text_column: str = "text", slot_column: str | None = None,
) -> DataFrame:
    """``docs`` with the same rows and columns in the order of ``mixing_plan``.

    Readers of written files may take them in another order. With ``slot_column`` the rows stay
    unsorted, and a column of that name has each row's slot; it replaces one that ``docs`` has.
    """
    if slot_column:
        docs = docs.drop(slot_column)
    size = F.greatest(F.octet_length(text_of(text_column)), F.lit(1))
    keys = docs.select(F.col(source_column).alias("source"), F.xxhash64(id_column).alias("key"), size.alias("size"), F.struct("*").alias("row"))
    slotted = _slotted(keys, shares, F.col("source"), F.col("key"), F.col("size"))
    if slot_column:
        return slotted.select("row.*", F.col("slot").alias(slot_column))
    return slotted.orderBy("slot", "key").select("row.*")
