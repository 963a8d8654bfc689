"""Projection, filtering, counting and key bounds of a source.

These are the operators applied to every source read: the filter runs first, so it
may use columns that are not kept, then the column list is applied. Given a file
or catalog source, Catalyst pushes both into the scan (``PushedFilters`` and a
pruned ``ReadSchema``); for JDBC sources :mod:`ferrylane.sources.jdbc` sends them
to the database in the read's own query.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrylane.session import read_table
from ferrylane.spec import clean_filter, is_all_columns

# The documented regional transfer: REGION_B transactions since 2024, five columns.
REGION_B_FILTER = "region = 'REGION_B' AND transaction_date >= '2024-01-01'"
REGION_B_COLUMNS = ("customer_id", "transaction_id", "amount", "transaction_date", "region")
TRANSACTIONS = "customer_transactions"

_PLAIN_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def is_plain_name(text: str) -> bool:
    return bool(_PLAIN_NAME.match(text.strip()))


def select_columns(df: DataFrame, columns: Sequence[str] | None) -> DataFrame:
    """Keep the listed columns in the listed order.

    An empty list, or ``*`` anywhere in it, keeps every column in table order and
    discards the other entries. Entries that are not plain names are treated as
    SQL expressions (see :func:`select_expressions`).
    """
    if is_all_columns(columns):
        return df
    cols = [c.strip() for c in columns]
    if all(is_plain_name(c) for c in cols):
        return df.select(*cols)
    return select_expressions(df, cols)


def select_expressions(df: DataFrame, expressions: Sequence[str]) -> DataFrame:
    """Compute or rename columns from Spark SQL expressions such as ``year(d) AS y``."""
    return df.selectExpr(*[e.strip() for e in expressions])


def filter_rows(df: DataFrame, condition: str | None) -> DataFrame:
    """Keep rows where the SQL predicate is true; a null, empty or blank predicate keeps all."""
    cond = clean_filter(condition)
    return df if cond is None else df.where(cond)


def read_slice(df: DataFrame, columns: Sequence[str] | None, condition: str | None) -> DataFrame:
    """Filter, then project: the filter may use columns that are not kept."""
    return select_columns(filter_rows(df, condition), columns)


def source_row_count(df: DataFrame, condition: str | None = None) -> DataFrame:
    """One row, ``cnt``: rows passing the filter, counted without moving them.

    Spark answers this from a partial count per task plus a one-row final merge.
    """
    return filter_rows(df, condition).agg(F.count(F.lit(1)).cast("bigint").alias("cnt"))


def key_bounds(df: DataFrame, key: str, condition: str | None = None) -> DataFrame:
    """One row: least and greatest ``key`` over the filtered source, ignoring nulls."""
    return filter_rows(df, condition).agg(F.min(key).alias("min_val"), F.max(key).alias("max_val"))


# Entry points over a folder of tables -------------------------------------------------


def region_b_slice(spark: SparkSession, folder: str) -> DataFrame:
    return read_slice(read_table(spark, folder, TRANSACTIONS), REGION_B_COLUMNS, REGION_B_FILTER)


def select_columns_at(spark: SparkSession, folder: str) -> DataFrame:
    return select_columns(read_table(spark, folder, TRANSACTIONS), list(REGION_B_COLUMNS))


# Expressions computing a year and a normalised region code from the raw columns.
NORMALISING_EXPRESSIONS = (
    "transaction_id",
    "customer_id",
    "amount",
    "year(transaction_date) AS txn_year",
    "upper(trim(region)) AS region_norm",
)


def select_expressions_at(spark: SparkSession, folder: str) -> DataFrame:
    return select_expressions(read_table(spark, folder, TRANSACTIONS), NORMALISING_EXPRESSIONS)


def filter_rows_at(spark: SparkSession, folder: str) -> DataFrame:
    return read_slice(
        read_table(spark, folder, TRANSACTIONS), ["transaction_id", "customer_id", "amount"], REGION_B_FILTER
    )


def source_row_count_at(spark: SparkSession, folder: str) -> DataFrame:
    return source_row_count(read_table(spark, folder, TRANSACTIONS), REGION_B_FILTER)


def key_bounds_at(spark: SparkSession, folder: str) -> DataFrame:
    return key_bounds(read_table(spark, folder, TRANSACTIONS), "transaction_id", REGION_B_FILTER)


REGION_B_SLICE_SQL = """
SELECT customer_id, transaction_id, amount, transaction_date, region
FROM customer_transactions
WHERE region = 'REGION_B' AND transaction_date >= DATE '2024-01-01'
"""

SELECT_COLUMNS_SQL = """
SELECT customer_id, transaction_id, amount, transaction_date, region FROM customer_transactions
"""

SELECT_EXPRESSIONS_SQL = """
SELECT transaction_id, customer_id, amount,
       CAST(year(transaction_date) AS INTEGER) AS txn_year,
       upper(trim(region)) AS region_norm
FROM customer_transactions
"""

FILTER_ROWS_SQL = """
SELECT transaction_id, customer_id, amount
FROM customer_transactions
WHERE region = 'REGION_B' AND transaction_date >= DATE '2024-01-01'
"""

SOURCE_ROW_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS cnt
FROM customer_transactions
WHERE region = 'REGION_B' AND transaction_date >= DATE '2024-01-01'
"""

KEY_BOUNDS_SQL = """
SELECT min(transaction_id) AS min_val, max(transaction_id) AS max_val
FROM customer_transactions
WHERE region = 'REGION_B' AND transaction_date >= DATE '2024-01-01'
"""
