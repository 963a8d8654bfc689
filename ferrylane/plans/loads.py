"""Loads beyond a plain copy: validated file loads, partition refreshes, upserts and histories.

* :func:`validated_load` reads files with a declared schema, refuses files whose
  schema differs, sends rows with every required value to the target and the
  others, with the reason, to a quarantine table.
* :func:`refresh_partitions` rewrites only the target date partitions touched
  by rows that arrived since a cutoff, through dynamic partition overwrite, so
  every other partition is left as it was and each replaced one is swapped whole.
* :func:`upsert_latest` keeps one row per key, the latest version, in a target
  partitioned by a hash bucket of the key: a batch rewrites only the buckets its
  keys fall in, so the cost of a merge follows the batch, not the target.
* :func:`merge_history` keeps every version, with its time span, in such a target.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, StringType, StructField, StructType, TimestampType

from ferrylane.functions.columns import utc_midnight
from ferrylane.operators.ordering import broadcast_if_small
from ferrylane.operators.catalog import quote_table, table_exists
from ferrylane.operators.partitions import finish_replacement
from ferrylane.operators.writes import insert_into, write_table
from ferrylane.session import read_table, scratch_database, table_path
from ferrylane.sources.slices import TRANSACTIONS

# The declared layout of transaction files.
TRANSACTION_FILE_SCHEMA = StructType(
    [
        StructField("transaction_id", LongType()),
        StructField("customer_id", LongType()),
        StructField("amount", DecimalType(18, 2)),
        StructField("transaction_date", DateType()),
        StructField("region", StringType()),
        StructField("status", StringType()),
        StructField("channel", StringType()),
        StructField("note", StringType()),
        StructField("loaded_at", TimestampType()),
    ]
)
# Columns a transaction needs before it may be loaded, in reporting order.
REQUIRED_TRANSACTION_COLUMNS = ("transaction_id", "customer_id", "amount", "transaction_date")


#: Table property that holds the number of buckets of a keyed target.
BUCKETS_PROPERTY = "ferrylane.upsert.buckets"


class FileSchemaError(ValueError):
    """Files whose schema differs from the declared one."""


def check_file_schema(spark: SparkSession, path: str, declared: StructType) -> None:
    """Refuse ``path`` unless each of its files has exactly the declared names and types.

    Spark reads the files' footers in small jobs, several at a time.
    """
    want = [(f.name, f.dataType) for f in declared.fields]
    files = [unquote(f) for f in spark.read.schema(declared).parquet(path).inputFiles()]
    with ThreadPoolExecutor(16) as pool:
        for file, actual in zip(files, pool.map(lambda f: spark.read.parquet(f).schema, files), strict=True):
            if want != [(f.name, f.dataType) for f in actual.fields]:
                raise FileSchemaError(f"schema of {file}, {actual.simpleString()}, differs from {declared.simpleString()}")


def with_rejection_reason(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Adds ``reason`` (the null required columns, comma-separated, or null) and ``accepted``."""
    reasons = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in required])
    reason = F.when(reasons == F.lit(""), F.lit(None).cast("string")).otherwise(reasons)
    return df.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def validated_load(
    spark: SparkSession,
    path: str,
    declared: StructType,
    required: Sequence[str],
    target: str,
    quarantine: str,
    partition_by: Sequence[str] = (),
) -> tuple[str, str]:
    """Load files into ``target`` (partitioned by ``partition_by``) and reject incomplete rows.

    Rejected rows keep every column plus ``reason`` in ``quarantine``. Values are
    neither trimmed nor re-cased. Returns the two table names.
    """
    check_file_schema(spark, path, declared)
    rows = spark.read.schema(declared).parquet(path)
    # plain null checks, which the scan can use to skip row groups
    complete = reduce(Column.__and__, (F.col(c).isNotNull() for c in required), F.lit(True))
    write_table(rows.where(complete), target, "overwrite", partition_by)
    write_table(with_rejection_reason(rows.where(~complete), required).drop("accepted"), quarantine, "overwrite")
    return target, quarantine


def refresh_partitions(source: DataFrame, target: str, date_column: str, arrived_column: str, since) -> None:
    """Rewrite the target partitions of dates that have rows arriving at or after ``since``.

    The changed dates are one small aggregate (at most one row per date),
    materialised and broadcast after a size check; the rows of those dates are
    then inserted with dynamic partition overwrite, which replaces exactly those
    partitions and keeps the table definition.
    """
    spark = source.sparkSession
    changed = source.where(F.col(arrived_column) >= F.lit(since)).select(date_column).distinct()
    changed = broadcast_if_small(changed.where(F.col(date_column).isNotNull()))
    rows = source.join(changed, date_column, "left_semi")
    target_cols = spark.table(target).columns
    insert_into(rows.select(*target_cols), target, overwrite=True)


def _bucket(key: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def create_upsert_target(df: DataFrame, target: str, key: str, buckets: int = 64) -> None:
    """An empty target with ``df``'s columns plus ``_bucket``, partitioned by it."""
    if table_exists(df.sparkSession, target):
        return
    empty = df.limit(0).withColumn("_bucket", _bucket(key, buckets))
    empty.write.format("parquet").partitionBy("_bucket").saveAsTable(target)
    df.sparkSession.sql(f"ALTER TABLE {quote_table(target)} SET TBLPROPERTIES ('{BUCKETS_PROPERTY}' = '{buckets}')")


def bucket_count(spark: SparkSession, target: str) -> int:
    """The bucket count a keyed target was created with."""
    found = spark.sql(f"SHOW TBLPROPERTIES {quote_table(target)}").where(F.col("key") == BUCKETS_PROPERTY).first()
    if found is None:
        raise ValueError(f"{target} was not made by create_upsert_target: it has no property {BUCKETS_PROPERTY}")
    return int(found["value"])


def _merge_buckets(batch: DataFrame, target: str, key: str, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Replace the buckets that ``batch`` touches by ``combine(batch, their rows so far)``.

    The combined rows are written once, into new folders; until they are complete the
    target is as it was.
    """
    spark = batch.sparkSession
    finish_replacement(spark, target)
    incoming = batch.withColumn("_bucket", _bucket(key, bucket_count(spark, target)))
    touched = [r["_bucket"] for r in incoming.select("_bucket").distinct().collect()]  # at most one per bucket
    if touched:
        current = spark.table(target).where(F.col("_bucket").isin(touched))
        insert_into(combine(incoming, current), target, overwrite=True)


def upsert_latest(batch: DataFrame, target: str, key: str, version: str) -> None:
    """Merge ``batch`` into ``target`` so it holds each key's row with the greatest ``version``.

    Exact repeats collapse; among differing rows with the same greatest version
    the greatest whole row wins, so the result does not depend on batching and a
    rerun changes nothing. Only the buckets the batch touches are read and rewritten.
    """
    cols = [c for c in batch.sparkSession.table(target).columns if c != "_bucket"]
    others = [c for c in cols if c not in (key, version)]

    def latest(incoming: DataFrame, current: DataFrame) -> DataFrame:
        greatest = F.max(F.struct(version, *others)).alias("_row")
        rows = incoming.unionByName(current).groupBy("_bucket", key).agg(greatest)
        return rows.select(key, *[F.col(f"_row.{c}").alias(c) for c in (version, *others)], "_bucket")

    _merge_buckets(batch.select(*cols), target, key, latest)


def upsert_bucket_report(spark: SparkSession, target: str) -> DataFrame:
    """``bucket, row_count, share`` for each bucket of a keyed target, empty ones included.

    Uneven shares call for another key; large counts throughout for more buckets.
    """
    counts = spark.table(target).groupBy("_bucket").agg(F.count("*").alias("rows"))
    every = spark.range(bucket_count(spark, target)).select(F.col("id").cast("int").alias("bucket"))
    rows = F.coalesce("rows", F.lit(0))
    total = F.sum("rows").over(Window.partitionBy())  # one row per bucket
    joined = every.join(counts, F.col("bucket") == F.col("_bucket"), "left")
    return joined.select("bucket", rows.alias("row_count"), F.coalesce(rows / total, F.lit(0.0)).alias("share"))


def version_spans(versions: DataFrame, key: str, version: str) -> DataFrame:
    """Each distinct row with the time span in which it was valid.

    ``version`` becomes ``valid_from``. ``valid_to`` is the key's next later version
    time, null for the last, which ``is_current`` marks. Rows of a key that share a time
    share the span. Only keys and times are ordered, not whole rows.
    """
    rows = versions.distinct().withColumnRenamed(version, "valid_from")
    following = F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from"))
    spans = rows.select(key, "valid_from").distinct().withColumn("valid_to", following)
    return rows.join(spans, [key, "valid_from"]).withColumn("is_current", F.col("valid_to").isNull())


def merge_history(batch: DataFrame, target: str, key: str, version: str) -> None:
    """Add ``batch`` to the history table ``target``, made by :func:`create_history_target`.

    Late versions get their own span and shorten the one before; known rows change
    nothing. ``key`` and ``version`` are never null. Only touched buckets are rewritten.
    """

    def combine(incoming: DataFrame, current: DataFrame) -> DataFrame:
        known = current.drop("valid_to", "is_current").withColumnRenamed("valid_from", version)
        return version_spans(incoming.unionByName(known), key, version)

    _merge_buckets(batch, target, key, combine)


def create_history_target(df: DataFrame, target: str, key: str, version: str, buckets: int = 64) -> None:
    """An empty history table for rows like those of ``df``."""
    create_upsert_target(version_spans(df.limit(0), key, version), target, key, buckets)


# Entry points over a folder of tables -------------------------------------------------


def validated_file_load_at(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction files loaded by date with incomplete rows quarantined; one row per input row."""
    db = scratch_database(spark, "validated")
    target, quarantine = validated_load(
        spark,
        table_path(folder, TRANSACTIONS),
        TRANSACTION_FILE_SCHEMA,
        REQUIRED_TRANSACTION_COLUMNS,
        f"{db}.transactions",
        f"{db}.transactions_quarantine",
        ["transaction_date"],
    )
    out = ["transaction_id", "customer_id", "transaction_date", "loaded_at"]
    accepted = spark.table(target).select(*out, F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reason"))
    rejected = spark.table(quarantine).select(*out, F.lit(False).alias("accepted"), "reason")
    return accepted.unionByName(rejected)


def profile_upsert_job_at(spark: SparkSession, folder: str) -> DataFrame:
    """Customer profiles merged twice into a new keyed target; the rerun changes nothing."""
    db = scratch_database(spark, "profiles")
    target = f"{db}.customer_profiles"
    profiles = read_table(spark, folder, "customer_profiles")
    create_upsert_target(profiles, target, "customer_id")
    upsert_latest(profiles, target, "customer_id", "updated_at")
    upsert_latest(profiles, target, "customer_id", "updated_at")
    return spark.table(target).drop("_bucket")


def upsert_bucket_report_at(spark: SparkSession, folder: str) -> DataFrame:
    """How customer profiles spread over the buckets of a keyed target."""
    target = f"{scratch_database(spark, 'buckets')}.customer_profiles"
    profiles = read_table(spark, folder, "customer_profiles")
    create_upsert_target(profiles, target, "customer_id")
    upsert_latest(profiles, target, "customer_id", "updated_at")
    return upsert_bucket_report(spark, target)


def profile_history_job_at(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each customer profile, merged in two batches, the later versions first."""
    target = f"{scratch_database(spark, 'history')}.customer_profiles"
    profiles = read_table(spark, folder, "customer_profiles")
    create_history_target(profiles, target, "customer_id", "updated_at")
    early = F.col("updated_at") < utc_midnight("2024-05-01")
    merge_history(profiles.where(~early), target, "customer_id", "updated_at")
    merge_history(profiles.where(early), target, "customer_id", "updated_at")
    out = ["customer_id", "full_name", "email", "region", "created_date", "status", "valid_from", "valid_to", "is_current"]
    return spark.table(target).select(*out)


PROFILE_HISTORY_JOB_SQL = """
WITH v AS (SELECT DISTINCT customer_id, full_name, email, region, created_date, status, updated_at FROM customer_profiles),
t AS (SELECT customer_id, updated_at, lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to
      FROM (SELECT DISTINCT customer_id, updated_at FROM v))
SELECT v.customer_id, full_name, email, region, created_date, status, v.updated_at AS valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM v JOIN t ON t.customer_id = v.customer_id AND t.updated_at = v.updated_at
"""

VALIDATED_FILE_LOAD_SQL = """
WITH r AS (
  SELECT *, nullif(concat_ws(',',
      CASE WHEN transaction_id IS NULL THEN 'transaction_id' END,
      CASE WHEN customer_id IS NULL THEN 'customer_id' END,
      CASE WHEN amount IS NULL THEN 'amount' END,
      CASE WHEN transaction_date IS NULL THEN 'transaction_date' END), '') AS reason
  FROM customer_transactions
)
SELECT transaction_id, customer_id, transaction_date, loaded_at, reason IS NULL AS accepted, reason FROM r
"""

PROFILE_UPSERT_JOB_SQL = """
SELECT customer_id, full_name, email, region, created_date, status, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, full_name DESC, email DESC,
                                 region DESC, created_date DESC, status DESC) AS rn
  FROM customer_profiles
) WHERE rn = 1
"""
