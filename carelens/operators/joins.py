"""Join helpers: size-checked broadcast and null-key spreading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dimension tables up to this many rows are broadcast; larger ones are
# joined by shuffle.  The code map (about 12,600 codes) is far below it.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it under ``max_rows``.

    The count runs on the small side only.  Past the bound the frame is
    returned unmarked, and the planner (with adaptive execution) chooses a
    shuffle join instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread_null_key(key: Column, tiebreak: Column) -> Column:
    """A join key that never matches when ``key`` is null and spreads such rows.

    Rows with a null key would all hash to one shuffle partition.  Replacing
    the null by a per-row value outside the key's domain (a control character
    prefix) lets them spread over all partitions without ever matching.
    """
    return F.coalesce(key, F.concat(F.lit("\u0000"), tiebreak.cast("string")))
