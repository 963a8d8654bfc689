"""From raw documents to packed training sequences.

Each stage takes the session, the documents that its predecessor kept and the folder
of tables, and returns the documents that it keeps; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ferrylane.llm import digest_index, language, mixing, packing, simhash
from ferrylane.llm.words import read_vocabulary
from ferrylane.session import read_table, scratch_path


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters and those whose language is a guess."""
    return language.drop_unknown(docs, language.train(docs))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return digest_index.drop_copies(docs, digest_index.scratch_index(spark)).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.one_of_each(docs).select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Thin out poor and toxic texts to their share of the mix."""
    return mixing.draw_mix(docs, mixing.label_domains(read_table(spark, folder, "labels"))).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the texts into training sequences."""
    return packing.pack(docs, read_vocabulary())


STAGES = [
    ("language ID", known_language),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the table ``documents``, each on what the one before has written."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
