"""Dropping lines that many documents share.

Lines are compared by a key: white space at both ends is stripped and A-Z
lower-cased. A key of at least ``min_chars`` characters that occurs in at least
``min_docs`` documents is boilerplate: its lines go from every document except the
one with the largest ``doc_id``. Only a digest of each long line is shuffled to
count documents; texts move once, to meet the positions of the lines they lose.

A null or empty text is one empty line. Rows that repeat a ``doc_id`` are one
document for counting, and so are all rows without one, which is the smallest. What a
row loses depends on its own text alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrylane.llm.text import ascii_lower, stored
from ferrylane.session import read_table, unique_name

_WHITE = " \t\n\x0b\f\r"


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``doc_id, text_hash, position`` of each line to drop; positions count from 0.

    The hash of the text tells rows apart that share a ``doc_id`` or have none.
    """
    line = F.trim(F.col("line"), F.lit(_WHITE))
    found = (
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(lines_of(F.col("text"))).alias("position", "line"))
        .where(F.char_length("line") >= min_chars)
        .withColumn("line", line)
        .where(F.char_length("line") >= min_chars)
        .select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc"), "doc_id", "text_hash", "position", F.unhex(F.md5(ascii_lower(F.col("line")))).alias("key"))
    )
    in_docs = found.groupBy("key", "doc").agg(F.lit(1).alias("one"))
    common = in_docs.groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc").alias("last")).where(F.col("n_docs") >= min_docs)
    return found.join(stored(common), "key").where("doc <> last").select("doc_id", "text_hash", "position")


def drop_shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``docs`` with such lines cut from ``text``, and two more columns: ``n_lines`` before and ``n_dropped``."""
    found = shared_lines(docs, min_chars, min_docs).groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_set("position")).alias("drop"))
    key, text_hash, cut, split = (unique_name(x) for x in ("key", "hash", "cut", "split"))  # names that no column of docs has
    positions = found.select(F.col("doc_id").alias(key), F.col("text_hash").alias(text_hash), F.col("drop").alias(cut))
    drop = F.coalesce(cut, F.array().cast("array<int>"))
    # what stays are the runs of lines between one dropped position and the next
    starts = F.concat(F.array(F.lit(0)), F.transform(drop, lambda p: p + 1))
    ends = F.concat(drop, F.array(F.size(split)))
    runs = F.zip_with(starts, ends, lambda a, b: F.slice(split, a + 1, b - a))
    return (
        docs.join(positions, docs["doc_id"].eqNullSafe(positions[key]) & (F.xxhash64(docs["text"]) == positions[text_hash]), "left")
        .withColumn(split, lines_of(F.col("text")))
        .withColumn("n_lines", F.size(split).cast("long"))
        .withColumn("n_dropped", F.size(drop).cast("long"))
        .withColumn("text", F.when(F.col(cut).isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(F.flatten(runs), "\n")))
        .drop(key, text_hash, cut, split)
    )


def line_report_at(spark: SparkSession, folder: str) -> DataFrame:
    """Lines before, lines dropped and the digest of what is left, for all documents of ``folder``."""
    cut = drop_shared_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
