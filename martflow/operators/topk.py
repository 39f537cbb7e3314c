"""Top-k rows per group.

``row_number() <= k`` over a window lets Spark insert a partial group limit
before the shuffle (``WindowGroupLimit``): each task forwards at most ``k``
rows per group, so a group with millions of candidates still reaches its
final task as ``k`` rows per upstream task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "Rank"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1 in ``rank_col``."""
    window = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(window))
    return ranked.where(F.col(rank_col) <= k).withColumn(rank_col, F.col(rank_col).cast("int"))
