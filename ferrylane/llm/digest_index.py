"""Exact de-duplication against a persistent index of text digests.

The index is a catalog table with one row per distinct text, bucketed and sorted
by digest. A new batch is reduced to one row per text, joined with the index by
a sort-merge anti-join that leaves the index where it lies, and what is new is
appended. Only built-in DataFrame functions are used.

Two texts are equal when they are identical after lower-casing A-Z; a null text
counts as empty. Of equal texts in a batch the one with the largest ``doc_id``
stays, unless an earlier batch already holds the text: then none does. Rows that
repeat both text and ``doc_id`` (or both lack a ``doc_id``) are one document and
stay or go together. ``group_size`` counts the copies in the batch that brought the text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrylane.llm.text import ascii_lower, stored
from ferrylane.session import read_table, scratch_path, unique_name

DIGEST = "text_digest"


@dataclass(frozen=True)
class DigestIndex:
    """Where an index lies: its table name, the folder of its files, and its bucket count."""

    table: str
    path: str
    buckets: int


def create_index(spark: SparkSession, table: str, path: str, buckets: int | None = None) -> DigestIndex:
    """Create an empty index; by default it has as many buckets as the session has shuffle partitions."""
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(
        f"CREATE TABLE {table} ({DIGEST} BINARY, keep_id BIGINT, group_size BIGINT) USING parquet "
        f"CLUSTERED BY ({DIGEST}) SORTED BY ({DIGEST}) INTO {buckets} BUCKETS LOCATION '{path}'"
    )
    return DigestIndex(table, path, buckets)


def scratch_index(spark: SparkSession) -> DigestIndex:
    """A new empty index in the shared scratch folder, for a corpus that has none yet."""
    return create_index(spark, unique_name("text_digests"), scratch_path(spark, "text_digests"))


def text_digest(text: Column) -> Column:
    return F.unhex(F.sha2(ascii_lower(F.coalesce(text, F.lit(""))), 256))


def document_digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the digest of its text, a few bytes per document."""
    return stored(docs.select("doc_id", text_digest(F.col("text")).alias(DIGEST)))


def append_unseen(index: DigestIndex, digests: DataFrame) -> None:
    """Append to the index the texts of a batch that it does not hold.

    Copies collapse before the shuffle, so a group of any size costs one row per task.
    The texts are stored before they meet the index; else Spark would join first, and
    send all copies of a text to one task.
    """
    texts = stored(digests.groupBy(DIGEST).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    seen = digests.sparkSession.table(index.table).select(DIGEST)
    unseen = texts.join(seen.hint("merge"), DIGEST, "left_anti")
    (
        unseen.write.format("parquet")
        .bucketBy(index.buckets, DIGEST)
        .sortBy(DIGEST)
        .option("path", index.path)
        .mode("append")
        .saveAsTable(index.table)
    )


def index_rows(index: DigestIndex, spark: SparkSession) -> DataFrame:
    """The index's rows read as plain files.

    Without buckets both sides of a later join are shuffled, and adaptive
    execution can then split the partition of a text with very many copies.
    """
    return spark.read.schema(spark.table(index.table).schema).parquet(index.path)


def copy_groups(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add a batch to the index and say of each of its documents which one stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row per input row.
    """
    digests = document_digests(docs)
    append_unseen(index, digests)
    return digests.join(index_rows(index, docs.sparkSession), DIGEST).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex(DIGEST)).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add a batch to the index and return its documents that stay, with all their columns."""
    digests = document_digests(docs)
    append_unseen(index, digests)
    kept = index_rows(index, docs.sparkSession).select(F.col(DIGEST).alias("_digest"), F.col("keep_id").alias("_keep"))
    same = (text_digest(docs["text"]) == kept["_digest"]) & docs["doc_id"].eqNullSafe(kept["_keep"])
    return docs.join(kept, same, "left_semi")


def copy_groups_at(spark: SparkSession, folder: str) -> DataFrame:
    """Copies among all documents of ``folder``, loaded into a new index."""
    return copy_groups(read_table(spark, folder, "documents"), scratch_index(spark))
