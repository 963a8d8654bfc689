"""Replacing partitions so that a run stopped at any moment loses no row.

Overwriting partitions in place deletes the old files before the new ones take their
place; a run that stops in between loses both. :func:`replace_partitions` never
deletes. The new rows go to new folders, beneath the table's own, and only when all of
them are complete is each partition pointed to its new folder, by one change in the
catalog. Until then the table is as it was.

The new folders belong to a helper table, named after the target, that is marked once
it is complete. A run that stops while it switches partitions leaves that table behind:
every row is still there, old or new, and :func:`finish_replacement` (or the next
replacement) switches the rest. An incomplete helper table is dropped from the catalog.

Old folders stay on disk, so queries that still read them go on undisturbed;
:func:`unused_folders` lists them for whoever cleans up the storage. A table has one
writer at a time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrylane.operators.catalog import (
    quote_table,
    set_table_property,
    split_table,
    table_location,
    table_properties,
    table_property,
)
from ferrylane.session import unique_name

COMPLETE = "ferrylane.replacement.complete"
_CARRIED = "ferrylane.carried:"
SWITCHED = "ferrylane.partitions.switched"
_NULL = "__HIVE_DEFAULT_PARTITION__"
#: Characters, besides control characters, that the catalog writes as a percent sign and their code.
_ESCAPED = "\"#%'*/:=?\\\x7f{[]^"


def partition_names(spark: SparkSession, table: str) -> list[str]:
    """The partitions of ``table`` as the catalog writes them, such as ``day=2024-01-01/region=B``."""
    return [r[0] for r in spark.sql(f"SHOW PARTITIONS {quote_table(table)}").collect()]


def partition_clause(name: str) -> str:
    """``PARTITION (...)`` for a partition's name."""
    values = []
    for part in name.split("/"):
        column, value = part.split("=", 1)
        text = unquote(value).replace("\\", "\\\\").replace("'", "\\'")
        values.append(f"`{unquote(column)}` = " + ("null" if value == _NULL else f"'{text}'"))
    return f"PARTITION ({', '.join(values)})"


def _pending(spark: SparkSession, table: str) -> list[str]:
    """Helper tables that a stopped run left."""
    database, name = split_table(table)
    within = f" IN {quote_table(database)}" if database else ""
    found = spark.sql(f"SHOW TABLES{within} LIKE '{name}__next_*'").where("NOT isTemporary").collect()
    return [f"{database}.{r['tableName']}" if database else r["tableName"] for r in found]


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _switch(spark: SparkSession, table: str, helper: str) -> None:
    """Point each partition of ``table`` that ``helper`` has to the helper's folder; doing it twice changes nothing."""
    folder, known = table_location(spark, helper), set(partition_names(spark, table))
    names = partition_names(spark, helper)
    set_table_property(spark, table, SWITCHED, "true")
    new = [n for n in names if n not in known]
    for k in range(0, len(new), 100):
        added = " ".join(f"{partition_clause(n)} LOCATION {_literal(f'{folder}/{n}')}" for n in new[k : k + 100])
        spark.sql(f"ALTER TABLE {quote_table(table)} ADD IF NOT EXISTS {added}")

    def move(name: str) -> None:
        spark.sql(f"ALTER TABLE {quote_table(table)} {partition_clause(name)} SET LOCATION {_literal(f'{folder}/{name}')}")

    with ThreadPoolExecutor(8) as pool:  # each is a short call to the catalog
        list(pool.map(move, [n for n in names if n in known]))
    spark.catalog.refreshTable(table)


def finish_replacement(spark: SparkSession, table: str) -> int:
    """Complete what a stopped run left; returns how many replacements were completed.

    Without a complete replacement the table stays as it is.
    """
    finished = 0
    for helper in _pending(spark, table):
        properties = table_properties(spark, helper)
        if COMPLETE in properties:
            _switch(spark, table, helper)
            for key, value in properties.items():
                if key.startswith(_CARRIED):
                    set_table_property(spark, table, key.removeprefix(_CARRIED), value)
            finished += 1
        spark.sql(f"DROP TABLE {quote_table(helper)}")  # an external table: its files stay
    return finished


def partition_name(columns: Sequence[str], values: Sequence) -> str:
    """How the catalog writes the partition of these values."""
    parts = []
    for column, value in zip(columns, values, strict=True):
        text = "".join(f"%{ord(c):02X}" if c in _ESCAPED or ord(c) < 32 else c for c in str(value))
        parts.append(f"{column}={_NULL if value is None or value == '' else text}")
    return "/".join(parts)


def replace_partitions(df: DataFrame, table: str, emptied: Sequence[str] = (), properties: Mapping[str, str] | None = None) -> None:
    """Replace the partitions of ``table`` that ``df`` has rows for; ``df`` has the table's columns in order.

    ``df`` may read the partitions that it replaces. ``emptied`` names further partitions,
    as :func:`partition_names` does, that lose all rows. ``properties`` of the table are set
    when its partitions have been switched, also if that takes another run.
    """
    spark = df.sparkSession
    finish_replacement(spark, table)
    helper = unique_name(f"{table}__next")
    folder = f"{table_location(spark, table)}/_versions/{split_table(helper)[1]}"
    spark.sql(f"CREATE TABLE {quote_table(helper)} LIKE {quote_table(table)} LOCATION {_literal(folder)}")
    df.write.insertInto(helper)
    for name in set(emptied) - set(partition_names(spark, helper)):
        spark.sql(f"ALTER TABLE {quote_table(helper)} ADD IF NOT EXISTS {partition_clause(name)}")
    for key, value in (properties or {}).items():
        set_table_property(spark, helper, _CARRIED + key, value)
    set_table_property(spark, helper, COMPLETE, "true")
    finish_replacement(spark, table)


def unused_folders(spark: SparkSession, table: str) -> DataFrame:
    """``folder, files, bytes`` of the folders beneath ``table`` whose files it no longer uses."""
    root = table_location(spark, table)
    roots = [root, f"{root}/_versions/*"] if table_property(spark, table, SWITCHED) else [root]
    folder = F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("folder")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(roots)
    held = files.select(folder, F.col("_metadata.file_size").alias("size"))
    used = spark.table(table).select(folder).distinct()
    return held.join(used, "folder", "left_anti").groupBy("folder").agg(F.count("*").alias("files"), F.sum("size").alias("bytes"))
