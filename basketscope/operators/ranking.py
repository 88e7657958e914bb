"""Ranking with ties, top-k per group, and distributed row numbering.

``rank_top_k`` keeps every row whose rank is at most k, where rank is
1 + the number of rows of the group with a strictly larger value, so all
ties are kept.  It is a ``rank()`` window followed by a filter; Spark
turns that into a partial ``WindowGroupLimit`` before the shuffle and a
final one after it, so each map task ships at most the top rows of each
group.  A group that holds a third of all rows therefore never reaches
one task whole.

``number_rows`` numbers a whole DataFrame 1, 2, ... in a total order
without a single-partition window: a range-partitioned sort, per-
partition counts, and offsets added back from a table with one row per
partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Totals that are compared, ranked or tested for equality are rounded to
# this many decimals first, so floating-point noise from summation order
# never decides a rank or a tie.
COMPARE_DECIMALS = 6


def rounded(col: Column | str, decimals: int = COMPARE_DECIMALS) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, decimals)


def rank_top_k(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    k: int,
    rank_col: str = "rank",
    round_decimals: int | None = None,
    dense: bool = False,
) -> DataFrame:
    """Rows of ``df`` ranked by ``value`` descending within ``group``, rank <= k.

    NULL values never rank.  With ``round_decimals`` the comparison uses
    the rounded value; the output keeps the value as it was.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    order = rounded(value, round_decimals) if round_decimals is not None else F.col(value)
    w = Window.partitionBy(*group).orderBy(order.desc())
    fn = F.dense_rank() if dense else F.rank()
    ranked = df.where(F.col(value).isNotNull()).withColumn(rank_col, fn.over(w).cast("int"))
    return ranked.where(F.col(rank_col) <= k)


def number_rows(df: DataFrame, order: Sequence[Column], position_col: str = "position", partitions: int | None = None) -> DataFrame:
    """Number all rows 1, 2, ... in the total order ``order``.

    The sort is range-partitioned, so it spreads over the cluster; the
    only data that meets in one place is one count per partition.  The
    sorted rows are checkpointed first: range boundaries come from a
    sample, and the counts and the rows must see the same partitions.
    ``order`` must be a total order (end it with a unique column).
    """
    n = partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    sorted_rows = (
        df.repartitionByRange(int(n), *order)
        .sortWithinPartitions(*order)
        .withColumn("_rowid", F.monotonically_increasing_id())
    )
    from basketscope.sources.workspace import checkpoint_root

    checkpoint_root(df.sparkSession)
    sorted_rows = sorted_rows.checkpoint(eager=True)
    # monotonically_increasing_id puts the partition index in the upper 31
    # bits and the record number within the partition in the lower 33.
    with_parts = sorted_rows.withColumn("_part", F.shiftright("_rowid", 33)).withColumn(
        "_local", F.col("_rowid").bitwiseAND(F.lit((1 << 33) - 1))
    )
    counts = with_parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, safe to broadcast.
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    joined = with_parts.join(F.broadcast(offsets), "_part")
    return joined.withColumn(position_col, (F.col("_offset") + F.col("_local") + 1).cast("long")).drop(
        "_rowid", "_part", "_local", "_offset"
    )
