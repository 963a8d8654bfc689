"""Bringing a target in line with its source by applying only the differences.

Source and target are compared key by key: :func:`row_changes` lists keys to insert, to
update and to delete. :func:`sync_target` applies them to a partitioned target. Only
partitions with a change are written, and they are replaced together by
:mod:`ferrylane.operators.partitions`, so a failed run leaves the target as it was, or
in a state that the next run completes. A second run finds no difference.

:func:`upsert_newer` does the same for a batch of new versions, and deletes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrylane.operators.catalog import partition_columns
from ferrylane.operators.ordering import broadcast_if_small
from ferrylane.operators.partitions import finish_replacement, partition_name
from ferrylane.operators.writes import insert_into
from ferrylane.session import shared_checkpoint_dir


def latest_rows(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row for each ``key``: the greatest by the columns ``order``, nulls lowest, and then by all others."""
    rest = [c for c in df.columns if c != key and c not in order]
    greatest = df.groupBy(key).agg(F.max(F.struct(*order, *rest)).alias("row"))
    return greatest.select(*[F.col(key) if c == key else F.col("row")[c].alias(c) for c in df.columns])


def row_changes(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """``key, action`` and the new values of each key that differs; ``source`` has one row for each key, never null.

    ``insert`` if the target lacks the key, ``delete`` if the source does, and ``update``
    if the target holds it more than once or with other values. Nulls are equal, texts
    equal only if identical. A ``delete`` has no values.
    """
    values = [c for c in source.columns if c != key]
    held = target.groupBy(key).agg(F.count("*").alias("copies"), F.max(F.struct(*values)).alias("old"))
    new = source.select(key, F.struct(*values).alias("new"))
    same = (F.col("copies") == 1) & F.col("old").eqNullSafe(F.col("new"))
    action = F.when(F.col("new").isNull(), "delete").when(F.col("old").isNull(), "insert").when(~same, "update")
    changed = new.join(held, key, "full").withColumn("action", action).where("action IS NOT NULL")
    return changed.select(key, "action", *[F.col("new")[c].alias(c) for c in values])


def _same(columns: Sequence[str], prefix: str) -> Column:
    return reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"{prefix}{c}")) for c in columns))


def newer_rows(batch: DataFrame, target: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """The :func:`row_changes` that bring ``target`` to the latest version of each ``key`` of ``batch``.

    Versions are ordered as by :func:`latest_rows`. One that is no later than what the
    target holds changes nothing, so batches may come late, again, or in any order.
    """
    version = [*order, *[c for c in batch.columns if c != key and c not in order]]
    new = latest_rows(batch, key, order).select(key, F.struct(*version).alias("new"))
    held = target.groupBy(key).agg(F.count("*").alias("copies"), F.max(F.struct(*version)).alias("old"))
    changed = new.join(held, key, "left").where("old IS NULL OR copies > 1 OR new > old")
    action = F.when(F.col("old").isNull(), "insert").otherwise("update").alias("action")
    latest = F.greatest("new", "old")
    return changed.select(key, action, *[latest[c].alias(c) for c in batch.columns if c != key])


def apply_changes(changes: DataFrame, target: str, key: str) -> None:
    """Apply stored :func:`row_changes` to the partitioned ``target``; only partitions with a change are written."""
    spark = changes.sparkSession
    columns, parts = [c for c in changes.columns if c != "action"], partition_columns(spark, target)
    current, keys = spark.table(target).select(*columns), changes.select(F.col(key).alias("changed_key"))
    old = current.join(keys, F.col(key).eqNullSafe(F.col("changed_key")), "left_semi").select(*parts)
    touched = old.union(changes.where("action <> 'delete'").select(*parts)).distinct().checkpoint()
    if touched.isEmpty():
        return
    marked = broadcast_if_small(touched.select(*[F.col(p).alias(f"touched_{p}") for p in parts]))
    kept = current.join(marked, _same(parts, "touched_"), "left_semi").join(keys, F.col(key).eqNullSafe(F.col("changed_key")), "left_anti")
    rows = kept.union(changes.where("action <> 'delete'").select(*columns))
    names = [partition_name(parts, row) for row in touched.collect()]  # no more than the table has, or gets
    insert_into(rows, target, overwrite=True, emptied=names)


def sync_target(source: DataFrame, target: str, key: str) -> DataFrame:
    """Make ``target`` hold exactly the rows of ``source``, which has one for each ``key``; returns the changes.

    The target is partitioned and has the columns of ``source``. Its rows without a key
    go. See :func:`row_changes` for the result.
    """
    spark = source.sparkSession
    shared_checkpoint_dir(spark)
    finish_replacement(spark, target)
    changes = row_changes(source, spark.table(target).select(*source.columns), key).checkpoint()
    apply_changes(changes, target, key)
    return changes


def upsert_newer(batch: DataFrame, target: str, key: str, order: Sequence[str]) -> DataFrame:
    """Bring the partitioned ``target`` to the latest version of each ``key`` of ``batch``, never null; returns the changes.

    A version in another partition than the one before moves the row there. The target is
    searched only between the batch's least and greatest key, which spares most of its
    row groups where keys grow with time. See :func:`newer_rows`.
    """
    spark = batch.sparkSession
    shared_checkpoint_dir(spark)
    finish_replacement(spark, target)
    low, high = batch.agg(F.min(key), F.max(key)).first()
    current = spark.table(target).where(F.col(key).between(F.lit(low), F.lit(high))).select(*batch.columns)
    changes = newer_rows(batch, current, key, order).checkpoint()
    apply_changes(changes, target, key)
    return changes
