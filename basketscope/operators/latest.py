"""Keep the latest row per key.

The winner is the first row of its key in descending order.  Spark keeps
only the first row of each key in every task before the shuffle, so copies
of a key collapse early and even a key holding a large share of all rows
costs one row per task on the wire.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` columns are largest.

    ``order`` columns are compared left to right; remaining columns ride
    along and break any further tie, so rows equal in ``order`` must be
    identical for the result to be unambiguous.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    newest = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order + rest])
    ranked = df.withColumn("_place", F.row_number().over(newest))
    return ranked.where(F.col("_place") == 1).select(*keys, *order, *rest)
