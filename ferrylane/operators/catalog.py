"""Names and descriptions of catalog tables."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def quote_table(name: str) -> str:
    """Back-quote each part of ``table`` or ``database.table``."""
    return ".".join(f"`{part.strip('`')}`" for part in name.split("."))


def split_table(name: str) -> tuple[str | None, str]:
    parts = name.split(".")
    if len(parts) == 1:
        return None, parts[0]
    return ".".join(parts[:-1]), parts[-1]


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def table_detail(spark: SparkSession, table: str, name: str) -> str:
    """One entry, such as ``Location`` or ``Provider``, of a table's description."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {quote_table(table)}").where(F.col("col_name") == name).collect()[-1][1]


def table_location(spark: SparkSession, table: str) -> str:
    return table_detail(spark, table, "Location")


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def table_properties(spark: SparkSession, table: str) -> dict[str, str]:
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {quote_table(table)}").collect()}


def table_property(spark: SparkSession, table: str, key: str) -> str | None:
    return table_properties(spark, table).get(key)


def set_table_property(spark: SparkSession, table: str, key: str, value: str) -> None:
    spark.sql(f"ALTER TABLE {quote_table(table)} SET TBLPROPERTIES ('{key}' = '{value}')")
