"""Join helpers.

A side is broadcast only after its size has been measured: ``bounded_broadcast``
counts at most ``max_rows + 1`` rows of the (small, derived) side and hints a
broadcast only when the count fits.  Otherwise the join is left to Spark, which
plans a shuffle join and, with adaptive execution, splits skewed partitions.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound on rows of a dimension hinted for broadcast.  Rows of the sides
# broadcast here are narrow (a key, a date and a few decimals or strings), so
# a million rows stays well below the default broadcast size limits.
DEFAULT_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``.

    The side is cached while it is counted, so the broadcast reuses the rows
    the count computed instead of deriving them again.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    rows = cached.limit(max_rows + 1).count()
    if rows <= max_rows:
        return F.broadcast(cached)
    cached.unpersist()
    return df
