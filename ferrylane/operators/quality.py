"""Pre-load checks on a source table: repeated rows, conflicting keys, late
arrivals, hot keys and null counts.

Each check is one or two hash aggregates. Grouping by whole rows or by a
near-unique key spreads evenly across tasks; where a key can be very hot
(a house account holding a large share of rows), the partial aggregate of each
task collapses it before the shuffle, so no task receives the hot key's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrylane.operators.ordering import top_k_positions
from ferrylane.session import read_table
from ferrylane.sources.slices import REGION_B_FILTER, TRANSACTIONS, filter_rows


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Rows present more than once (all columns equal, null equal to null), with ``copies``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).cast("bigint").alias("copies")).where(F.col("copies") >= 2)


def conflicting_keys(df: DataFrame, key: str, latest: str) -> DataFrame:
    """Keys that appear with differing row contents.

    ``versions`` counts distinct rows of the key, ``total_rows`` all its rows and
    ``latest_<latest>`` the greatest ``latest`` among them. The first aggregate
    collapses exact repeats; the second groups the (far fewer) distinct rows by key.
    """
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        distinct_rows.groupBy(key)
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("versions"),
            F.sum("_n").cast("bigint").alias("total_rows"),
            F.max(latest).alias(f"latest_{latest}"),
        )
        .where(F.col("versions") >= 2)
    )


def late_rows(df: DataFrame, business_date: str, arrived_at: str, lateness_days: int = 2) -> DataFrame:
    """Per business date: rows, rows arriving at or after midnight UTC ``lateness_days``
    after it, and the latest arrival."""
    day_start_seconds = F.unix_date(F.date_add(F.col(business_date), lateness_days)).cast("bigint") * F.lit(86_400)
    cutoff = F.timestamp_seconds(day_start_seconds)
    return (
        df.where(F.col(business_date).isNotNull())
        .groupBy(business_date)
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("total_rows"),
            F.count_if(F.col(arrived_at) >= cutoff).cast("bigint").alias("late_rows"),
            F.max(arrived_at).alias(f"max_{arrived_at}"),
        )
    )


def hot_keys(df: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The ``k`` keys holding most rows, ranked, with their share of all rows (null keys included).

    The total is an uncorrelated scalar subquery, computed once; the ranking is a
    top-k over the per-key counts, so only ``k`` rows per task reach the final merge.
    """
    total = df.select(F.count(F.lit(1)).cast("double")).scalar()
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    order = [F.col("row_count").desc(), F.col(key).asc()]
    top = top_k_positions(counts, order, k, position="rank")
    return top.select("rank", key, "row_count", (F.col("row_count") / total).alias("share"))


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: its null count and the row count, from a single aggregate."""
    cols = list(columns or df.columns)
    agg = df.agg(
        F.count(F.lit(1)).cast("bigint").alias("_rows"),
        *[F.count_if(F.col(c).isNull()).cast("bigint").alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    return agg.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"), F.col("_rows").alias("row_count"))
                    for i, c in enumerate(cols)
                ]
            )
        ).alias("x")
    ).select("x.*")


# Entry points over a folder of tables -------------------------------------------------


def duplicate_source_rows_at(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_rows(read_table(spark, folder, TRANSACTIONS))


def conflicting_transaction_ids_at(spark: SparkSession, folder: str) -> DataFrame:
    return conflicting_keys(read_table(spark, folder, TRANSACTIONS), "transaction_id", "loaded_at")


def late_row_report_at(spark: SparkSession, folder: str) -> DataFrame:
    return late_rows(read_table(spark, folder, TRANSACTIONS), "transaction_date", "loaded_at", 2)


def hot_key_report_at(spark: SparkSession, folder: str) -> DataFrame:
    return hot_keys(read_table(spark, folder, TRANSACTIONS), "customer_id", 10)


def slice_null_profile_at(spark: SparkSession, folder: str) -> DataFrame:
    return null_profile(filter_rows(read_table(spark, folder, TRANSACTIONS), REGION_B_FILTER))


# Reference SQL (DuckDB) ------------------------------------------------------------------

_ALL = "transaction_id, customer_id, amount, transaction_date, region, status, channel, note, loaded_at"

DUPLICATE_SOURCE_ROWS_SQL = f"""
SELECT {_ALL}, CAST(count(*) AS BIGINT) AS copies FROM customer_transactions GROUP BY ALL HAVING count(*) >= 2
"""

CONFLICTING_TRANSACTION_IDS_SQL = f"""
WITH d AS (SELECT {_ALL}, count(*) AS n FROM customer_transactions GROUP BY ALL)
SELECT transaction_id, CAST(count(*) AS BIGINT) AS versions, CAST(sum(n) AS BIGINT) AS total_rows,
       max(loaded_at) AS latest_loaded_at
FROM d GROUP BY transaction_id HAVING count(*) >= 2
"""

LATE_ROW_REPORT_SQL = """
SELECT transaction_date, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE loaded_at >= timezone('UTC', CAST(transaction_date + 2 AS TIMESTAMP))) AS BIGINT)
         AS late_rows,
       max(loaded_at) AS max_loaded_at
FROM customer_transactions WHERE transaction_date IS NOT NULL GROUP BY transaction_date
"""

HOT_KEY_REPORT_SQL = """
WITH c AS (SELECT customer_id, count(*) AS row_count FROM customer_transactions
           WHERE customer_id IS NOT NULL GROUP BY customer_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY row_count DESC, customer_id ASC) AS INTEGER) AS rank,
             customer_id, CAST(row_count AS BIGINT) AS row_count FROM c)
SELECT rank, customer_id, row_count, row_count / (SELECT count(*) FROM customer_transactions) AS share
FROM r WHERE rank <= 10
"""

SLICE_NULL_PROFILE_SQL = """
WITH s AS (SELECT * FROM customer_transactions
           WHERE region = 'REGION_B' AND transaction_date >= DATE '2024-01-01')
SELECT column_name, CAST(null_count AS BIGINT) AS null_count, CAST((SELECT count(*) FROM s) AS BIGINT) AS row_count
FROM (
  SELECT 'transaction_id' AS column_name, count(*) FILTER (WHERE transaction_id IS NULL) AS null_count FROM s
  UNION ALL SELECT 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM s
  UNION ALL SELECT 'amount', count(*) FILTER (WHERE amount IS NULL) FROM s
  UNION ALL SELECT 'transaction_date', count(*) FILTER (WHERE transaction_date IS NULL) FROM s
  UNION ALL SELECT 'region', count(*) FILTER (WHERE region IS NULL) FROM s
  UNION ALL SELECT 'status', count(*) FILTER (WHERE status IS NULL) FROM s
  UNION ALL SELECT 'channel', count(*) FILTER (WHERE channel IS NULL) FROM s
  UNION ALL SELECT 'note', count(*) FILTER (WHERE note IS NULL) FROM s
  UNION ALL SELECT 'loaded_at', count(*) FILTER (WHERE loaded_at IS NULL) FROM s
)
"""
