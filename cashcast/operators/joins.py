"""Join helpers that keep broadcast sides bounded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashcast.config import DEFAULTS


def join_small(big: DataFrame, small: DataFrame, on, how: str = "left", max_rows: int = DEFAULTS.broadcast_max_rows) -> DataFrame:
    """Join ``big`` to an aggregated ``small`` side, broadcasting it only when it is proven small.

    The size check counts at most ``max_rows + 1`` rows of ``small``; beyond
    that the join falls back to a shuffle join, where adaptive execution
    splits skewed keys.
    """
    n = small.limit(max_rows + 1).count()
    side = F.broadcast(small) if n <= max_rows else small
    return big.join(side, on, how)


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a global (ungrouped) aggregate, which has exactly one row.

    The single row is broadcast and matched on a constant key, so each task
    reads it locally and no row pairs are formed.
    """
    key = "_scalar_key"
    side = F.broadcast(one_row.withColumn(key, F.lit(0)))
    return df.withColumn(key, F.lit(0)).join(side, key, "inner").drop(key)
