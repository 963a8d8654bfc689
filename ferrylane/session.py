"""Session-level helpers: reading a folder of tables, scratch databases, settings.

Nothing here creates a session; every function takes the caller's.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def unique_name(prefix: str) -> str:
    """A catalog-safe name that no other run uses."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def create_database(spark: SparkSession, name: str) -> str:
    """Create a database if absent, at the catalog's default location."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")
    return name


def scratch_database(spark: SparkSession, prefix: str = "ferrylane") -> str:
    """Create a fresh, uniquely named database for one run's tables."""
    return create_database(spark, unique_name(prefix))


def shared_checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    When the session names none (a local test session), one is set beneath the
    warehouse, which is shared storage, never a machine-local temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{warehouse.rstrip('/')}/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused path under the shared checkpoint folder."""
    return f"{shared_checkpoint_dir(spark).rstrip('/')}/{unique_name(prefix)}"


@contextlib.contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings for the duration of a block and restore the previous values."""
    previous = {}
    for key, value in settings.items():
        previous[key] = spark.conf.get(key, None)
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def case_sensitive(spark: SparkSession) -> bool:
    return spark.conf.get("spark.sql.caseSensitive", "false").lower() == "true"


def sibling_session(spark: SparkSession) -> SparkSession:
    """A session with the same catalog, current database and settings, whose own settings can then change alone."""
    other = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            other.conf.set(key, value)
    other.catalog.setCurrentDatabase(spark.catalog.currentDatabase())
    return other
