"""Continuous transfers and statistics with Structured Streaming.

* :func:`incremental_transfer` appends newly arrived source rows that pass a
  filter to a date-partitioned Parquet target. The file sink records each
  committed batch in the target's ``_spark_metadata`` log and the checkpoint
  records the files already read, so stopping and restarting at any point gives
  the same final rows: none lost, none written twice.
* :func:`upsert_stream` keeps a partitioned catalog table at the latest version of every
  key while new rows, repeats and corrections arrive. A version that is no later than the
  one held changes nothing, so a batch that runs again after a failure is harmless.
* :func:`running_audit_stats` keeps per-table statistics of an audit stream in
  the checkpointed state store and rewrites a small result table per batch.
* :func:`daily_counts_with_lateness` counts rows per business day in event-time
  windows and emits a day once the watermark (the latest day seen minus the
  lateness allowance) has passed it; rows later than that are dropped by design.

All are ``readStream -> transformations -> writeStream`` with a
checkpoint in shared storage; ``run_until_drained`` processes everything that
is available and stops, for batch-style scheduling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import MapType, StructType

from ferrylane.functions.columns import utc_date
from ferrylane.plans.sync import upsert_newer
from ferrylane.session import read_table, scratch_path, session_settings, shared_checkpoint_dir
from ferrylane.sources.slices import REGION_B_FILTER, TRANSACTIONS, read_slice

#: Tasks that share the rows of one partition value in a batch.
WRITERS = 2


def run_until_drained(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def file_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files arriving in ``source_dir`` (optionally only names matching ``file_pattern``)."""
    reader = spark.readStream.schema(schema)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def incremental_transfer(
    spark: SparkSession,
    source: DataFrame,
    target_path: str,
    checkpoint: str,
    condition: str | None,
    columns: Sequence[str] | None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append filtered, projected new source rows to a Parquet target, exactly once.

    The rows of a partition value are gathered in at most ``WRITERS`` tasks, so each
    batch adds few files to it, and a value that many rows share is still divided.
    """
    rows = read_slice(source, columns, condition)
    if partition_by:
        plain = [f.name for f in rows.schema if not isinstance(f.dataType, MapType)]  # maps have no hash
        rows = rows.repartition(*partition_by, F.pmod(F.xxhash64(*plain), F.lit(WRITERS)))
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.trigger(availableNow=True).start(target_path)


def upsert_stream(source: DataFrame, target: str, checkpoint: str, key: str, order: Sequence[str]) -> StreamingQuery:
    """Keep the partitioned table ``target`` at the latest version of each ``key`` of a stream.

    The table exists and has the stream's columns; the greatest by ``order`` is the latest
    (:func:`~ferrylane.plans.sync.upsert_newer`).
    """

    def merge(batch: DataFrame, _batch_id: int) -> None:
        # streams switch adaptive execution off, but each merge is a batch job, and needs it to size its files
        with session_settings(batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            shared_checkpoint_dir(batch.sparkSession)
            upsert_newer(batch.checkpoint(), target, key, order)

    writer = source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return writer.trigger(availableNow=True).start()


def running_audit_stats(source: DataFrame, output_path: str, checkpoint: str) -> StreamingQuery:
    """Per-table attempts, successes, rows and last transfer time, updated per batch.

    The aggregate state lives in the checkpoint, so a restart resumes from the
    last committed batch; each batch overwrites the (one row per table) result,
    which makes a replayed batch harmless.
    """
    stats = (
        source.groupBy("table_name")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("attempts"),
            F.count_if(F.col("success")).cast("bigint").alias("successes"),
            F.sum("rows_transferred").cast("bigint").alias("rows_transferred"),
            F.max("transfer_timestamp").alias("last_transfer_at"),
        )
    )

    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output_path)

    return (
        stats.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )


def daily_counts_with_lateness(
    source: DataFrame, day_column: str, output_path: str, checkpoint: str, lateness_days: int = 2
) -> StreamingQuery:
    """Rows per business day, each day emitted once when the watermark closes it."""
    rows = source.where(F.col(day_column).isNotNull())
    event = F.timestamp_seconds(F.unix_date(F.col(day_column)).cast("bigint") * F.lit(86_400))
    counts = (
        rows.withColumn("_event", event)
        .withWatermark("_event", f"{lateness_days} days")
        .groupBy(F.window("_event", "1 day"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .select(utc_date("window.start").alias(day_column), "row_count")
    )
    return (
        counts.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(output_path)
    )


# Entry points over a folder of tables -------------------------------------------------

def _table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The stored table ``name`` of ``folder``, one file or a folder of files, read as a stream."""
    schema = read_table(spark, folder, name).schema
    return file_stream(spark, f"{folder.rstrip('/')}/{{{name}.parquet}}", schema)  # as a pattern, the path may be a file


STREAMED_COLUMNS = ("customer_id", "transaction_id", "amount", "transaction_date", "region", "loaded_at")


def streaming_incremental_transfer_at(spark: SparkSession, folder: str) -> DataFrame:
    """The regional slice streamed from the transaction files into a date-partitioned target."""
    source = _table_stream(spark, folder, TRANSACTIONS)
    target, checkpoint = scratch_path(spark, "stream_target"), scratch_path(spark, "stream_checkpoint")
    run_until_drained(
        incremental_transfer(spark, source, target, checkpoint, REGION_B_FILTER, STREAMED_COLUMNS, ["transaction_date"])
    )
    return spark.read.parquet(target).select(*STREAMED_COLUMNS)


def streaming_audit_stats_at(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-table statistics after the whole audit log has streamed."""
    source = _table_stream(spark, folder, "transfer_audit_log")
    out, checkpoint = scratch_path(spark, "audit_stats"), scratch_path(spark, "audit_stats_checkpoint")
    run_until_drained(running_audit_stats(source, out, checkpoint))
    return spark.read.parquet(out)


def streaming_late_window_counts_at(spark: SparkSession, folder: str) -> DataFrame:
    """Daily transaction counts closed after two days of lateness, from the transaction stream."""
    source = _table_stream(spark, folder, TRANSACTIONS)
    out, checkpoint = scratch_path(spark, "daily_counts"), scratch_path(spark, "daily_counts_checkpoint")
    run_until_drained(daily_counts_with_lateness(source, "transaction_date", out, checkpoint, 2))
    return spark.read.parquet(out)


STREAMING_INCREMENTAL_TRANSFER_SQL = """
SELECT customer_id, transaction_id, amount, transaction_date, region, loaded_at FROM customer_transactions
WHERE region = 'REGION_B' AND transaction_date >= DATE '2024-01-01'
"""

STREAMING_AUDIT_STATS_SQL = """
SELECT table_name, CAST(count(*) AS BIGINT) AS attempts, CAST(count(*) FILTER (WHERE success) AS BIGINT) AS successes,
       CAST(sum(rows_transferred) AS BIGINT) AS rows_transferred, max(transfer_timestamp) AS last_transfer_at
FROM transfer_audit_log GROUP BY table_name
"""
