"""Numbering rows in a total order, and joining small per-key results back.

``row_number()`` over a window with no partition moves every row into one task.
That is fine after a top-k, which bounds the rows, and wrong for an unbounded
result, so :func:`ordered_positions` numbers rows the distributed way instead:
range-partition and sort by the order, take each row's index inside its
partition, and add the row counts of the partitions before it (one small
aggregate with one row per partition).

:func:`broadcast_if_small` materialises a per-key aggregate once in the shared
checkpoint folder, counts it, and marks it for broadcast only when the count is
within a bound; beyond it, the join stays a shuffle join, which adaptive
execution splits where a key is skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ferrylane.session import shared_checkpoint_dir

# Largest number of rows a side may have to be broadcast to every task.
BROADCAST_ROW_LIMIT = 1_000_000

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def top_k_positions(df: DataFrame, order: Sequence[Column], k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered from 1.

    ``orderBy(...).limit(k)`` plans as a per-task top-k merged on one task, so at
    most ``k`` rows per task move; the numbering window then sees only ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))


def ordered_positions(
    df: DataFrame,
    order: Sequence[Column],
    position: str = "position",
    num_partitions: int | None = None,
    kind: str = "int",
) -> DataFrame:
    """Every row of ``df`` numbered from 1 in ``order``, without a single-task window.

    The range-partitioned, sorted rows are checkpointed once so that the per-partition
    counts and the row indexes come from the same materialised partitions. Tables of
    over two billion rows need the ``kind`` of number ``bigint``.
    """
    spark = df.sparkSession
    shared_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_row_id"), _LOCAL_BITS)
    local = F.col("_row_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    # One row per partition: bounded by the partition count, so it is broadcast.
    numbered = ranged.withColumn("_part", part).withColumn("_local", local).join(F.broadcast(offsets), "_part")
    out = numbered.withColumn(position, (F.col("_offset") + F.col("_local") + F.lit(1)).cast(kind))
    return out.drop("_row_id", "_part", "_local", "_offset")


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` materialised once, with a broadcast hint only if it has at most ``max_rows`` rows."""
    shared_checkpoint_dir(df.sparkSession)
    materialised = df.checkpoint(eager=True)
    if materialised.count() <= max_rows:
        return F.broadcast(materialised)
    return materialised
