"""Comparing a source slice with its target after a load, partition by partition.

Both sides are tagged and unioned, then aggregated once, so there is no join
between the two large inputs: row counts per partition are one aggregate, and
the per-partition multiset difference is an aggregate by whole row (how many
copies each side holds) followed by an aggregate by partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrylane.session import read_table
from ferrylane.sources.slices import REGION_B_COLUMNS, REGION_B_FILTER, TRANSACTIONS, filter_rows, read_slice


def _tagged(source: DataFrame, target: DataFrame) -> DataFrame:
    cols = source.columns
    s = source.select(*cols, F.lit(1).alias("_s"), F.lit(0).alias("_t"))
    t = target.select(*cols, F.lit(0).alias("_s"), F.lit(1).alias("_t"))
    return s.unionByName(t)


def partition_row_counts(df: DataFrame, partition: str) -> DataFrame:
    """Rows per value of ``partition``."""
    return df.groupBy(partition).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))


def row_count_reconciliation(source: DataFrame, target: DataFrame, partition: str) -> DataFrame:
    """Per partition value present on either side: source rows, target rows and their difference."""
    agg = _tagged(source.select(partition), target.select(partition)).groupBy(partition).agg(
        F.sum("_s").cast("bigint").alias("source_rows"), F.sum("_t").cast("bigint").alias("target_rows")
    )
    return agg.withColumn("difference", F.col("source_rows") - F.col("target_rows"))


def partition_reconciliation(source: DataFrame, target: DataFrame, partition: str) -> DataFrame:
    """Per partition: rows only the source has and rows only the target has, as multisets.

    Rows compare on all columns with null equal to null; a row held twice by the
    source and once by the target counts once on the source side.
    """
    per_row = _tagged(source, target).groupBy(*source.columns).agg(
        F.sum("_s").alias("_sn"), F.sum("_t").alias("_tn")
    )
    agg = per_row.groupBy(partition).agg(
        F.sum(F.greatest(F.col("_sn") - F.col("_tn"), F.lit(0))).cast("bigint").alias("source_only_rows"),
        F.sum(F.greatest(F.col("_tn") - F.col("_sn"), F.lit(0))).cast("bigint").alias("target_only_rows"),
    )
    return agg.withColumn("matches", (F.col("source_only_rows") == 0) & (F.col("target_only_rows") == 0))


def unmatched_customers(moved: DataFrame, profiles: DataFrame, profile_filter: str) -> DataFrame:
    """Customers with ``moved`` transactions but no profile that passes ``profile_filter``.

    Both sides shrink to one row per customer before they meet, so profile versions never
    multiply counts. ``has_other_profile`` tells whether the filter alone hides the profile.
    """
    totals = moved.where("customer_id IS NOT NULL").groupBy("customer_id")
    totals = totals.agg(F.count("*").alias("transaction_count"), F.sum("amount").alias("total_amount"))
    passes = F.max(F.coalesce(F.expr(profile_filter), F.lit(False))).alias("passes")
    joined = totals.join(profiles.groupBy("customer_id").agg(passes), "customer_id", "left")
    found = joined.where(~F.coalesce("passes", F.lit(False)))
    return found.select("customer_id", "transaction_count", "total_amount", F.col("passes").isNotNull().alias("has_other_profile"))


# Entry points over a folder of tables -------------------------------------------------


def _slices(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    source = read_slice(read_table(spark, folder, TRANSACTIONS), REGION_B_COLUMNS, REGION_B_FILTER)
    target = read_slice(read_table(spark, folder, "target_transactions"), REGION_B_COLUMNS, REGION_B_FILTER)
    return source, target


def partition_row_counts_at(spark: SparkSession, folder: str) -> DataFrame:
    source, _ = _slices(spark, folder)
    return partition_row_counts(source, "transaction_date")


def row_count_reconciliation_at(spark: SparkSession, folder: str) -> DataFrame:
    return row_count_reconciliation(*_slices(spark, folder), "transaction_date")


def partition_reconciliation_at(spark: SparkSession, folder: str) -> DataFrame:
    return partition_reconciliation(*_slices(spark, folder), "transaction_date")


# Reference SQL (DuckDB) ------------------------------------------------------------------

_S = """SELECT customer_id, transaction_id, amount, transaction_date, region FROM customer_transactions
        WHERE region = 'REGION_B' AND transaction_date >= DATE '2024-01-01'"""
_T = """SELECT customer_id, transaction_id, amount, transaction_date, region FROM target_transactions
        WHERE region = 'REGION_B' AND transaction_date >= DATE '2024-01-01'"""

PARTITION_ROW_COUNTS_SQL = f"""
SELECT transaction_date, CAST(count(*) AS BIGINT) AS row_count FROM ({_S}) GROUP BY transaction_date
"""

ROW_COUNT_RECONCILIATION_SQL = f"""
WITH s AS (SELECT transaction_date, count(*) AS n FROM ({_S}) GROUP BY 1),
t AS (SELECT transaction_date, count(*) AS n FROM ({_T}) GROUP BY 1)
SELECT coalesce(s.transaction_date, t.transaction_date) AS transaction_date,
       CAST(coalesce(s.n, 0) AS BIGINT) AS source_rows, CAST(coalesce(t.n, 0) AS BIGINT) AS target_rows,
       CAST(coalesce(s.n, 0) - coalesce(t.n, 0) AS BIGINT) AS difference
FROM s FULL OUTER JOIN t ON s.transaction_date IS NOT DISTINCT FROM t.transaction_date
"""

PARTITION_RECONCILIATION_SQL = f"""
WITH s AS (SELECT *, count(*) AS n FROM ({_S}) GROUP BY ALL),
t AS (SELECT *, count(*) AS n FROM ({_T}) GROUP BY ALL),
j AS (
  SELECT coalesce(s.transaction_date, t.transaction_date) AS transaction_date,
         coalesce(s.n, 0) AS sn, coalesce(t.n, 0) AS tn
  FROM s FULL OUTER JOIN t
    ON s.customer_id IS NOT DISTINCT FROM t.customer_id AND s.transaction_id IS NOT DISTINCT FROM t.transaction_id
   AND s.amount IS NOT DISTINCT FROM t.amount AND s.transaction_date IS NOT DISTINCT FROM t.transaction_date
   AND s.region IS NOT DISTINCT FROM t.region
)
SELECT transaction_date, CAST(sum(greatest(sn - tn, 0)) AS BIGINT) AS source_only_rows,
       CAST(sum(greatest(tn - sn, 0)) AS BIGINT) AS target_only_rows,
       sum(greatest(sn - tn, 0)) = 0 AND sum(greatest(tn - sn, 0)) = 0 AS matches
FROM j GROUP BY transaction_date
"""


def unmatched_customers_at(spark: SparkSession, folder: str) -> DataFrame:
    """Customers of the regional transfer whose profile the profile transfer leaves behind."""
    moved = filter_rows(read_table(spark, folder, TRANSACTIONS), REGION_B_FILTER)
    return unmatched_customers(moved, read_table(spark, folder, "customer_profiles"), "region = 'REGION_B'")


UNMATCHED_CUSTOMERS_SQL = """
SELECT customer_id, count(*) AS transaction_count, sum(amount) AS total_amount,
       customer_id IN (SELECT customer_id FROM customer_profiles) AS has_other_profile
FROM customer_transactions
WHERE region = 'REGION_B' AND transaction_date >= DATE '2024-01-01' AND customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM customer_profiles WHERE region = 'REGION_B')
GROUP BY customer_id
"""
