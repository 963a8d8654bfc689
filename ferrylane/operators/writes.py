"""Writing a DataFrame into a catalog table in one of four modes.

* ``overwrite`` replaces the table, rows and schema. When the table exists, the
  new rows are first written to a staging table beside it, and only once that
  write has committed does it take the old table's place, so a failed read, write
  or rename leaves the old table as it was.
* ``append`` adds rows, matching columns by name, and creates an absent table.
* ``ignore`` writes only when the table is absent; otherwise nothing is read.
* ``errorifexists`` (alias ``error``) writes only when the table is absent;
  otherwise it raises :class:`TargetExistsError` and nothing is read.

Partitioned writes are clustered by their partition columns first (a
``rebalance`` hint, which adaptive execution splits when one value is large), so
each task writes few partition directories instead of every task writing every
partition. Partition columns must be a proper subset of the written columns and
are checked before any I/O.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from ferrylane.operators.catalog import partition_columns, quote_table, split_table, table_detail, table_exists, table_property
from ferrylane.operators.partitions import SWITCHED, finish_replacement, replace_partitions
from ferrylane.session import case_sensitive, read_table, scratch_database
from ferrylane.sources.slices import region_b_slice
from ferrylane.spec import SpecError, check_mode


class TargetExistsError(RuntimeError):
    """Raised when mode errorifexists meets an existing target."""


@dataclass(frozen=True)
class WriteOutcome:
    table: str
    mode: str
    skipped: bool
    created: bool


def ensure_database(spark: SparkSession, table: str) -> None:
    db, _ = split_table(table)
    if db:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")


def check_partition_columns(df: DataFrame, partition_by: Sequence[str], case_sens: bool = False) -> list[str]:
    """Trimmed partition names, refused unless they are a proper subset of the columns."""
    parts = [p.strip() for p in partition_by]
    if not parts:
        return []
    fold = (lambda s: s) if case_sens else str.lower
    by_key = {fold(c): c for c in df.columns}
    missing = [p for p in parts if fold(p) not in by_key]
    if missing:
        raise SpecError(f"partition columns not among the written columns: {', '.join(missing)}")
    resolved = [by_key[fold(p)] for p in parts]
    if len(set(resolved)) >= len(df.columns):
        raise SpecError("partition columns cover every written column; at least one data column must remain")
    return resolved


def _writer(df: DataFrame, partition_by: Sequence[str], fmt: str, compression: str | None, cluster: bool, written=None):
    data = df.hint("rebalance", *partition_by) if (partition_by and cluster) else df
    if written is not None:
        data = data.observe(written, F.count(F.lit(1)).alias("rows"))
    w = data.write.format(fmt)
    if compression:
        w = w.option("compression", compression)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w


def write_table(
    df: DataFrame,
    table: str,
    mode: str | None = "overwrite",
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
    compression: str | None = "snappy",
    *,
    create_database: bool = True,
    cluster_partitions: bool = True,
    written: Observation | None = None,
) -> WriteOutcome:
    """Write ``df`` to catalog table ``table`` in ``mode`` (any case; see module doc).

    ``written`` counts, as ``rows``, what reaches the writer after any shuffle.
    """
    spark = df.sparkSession
    m = check_mode(mode)
    parts = check_partition_columns(df, partition_by, case_sensitive(spark))
    if create_database:
        ensure_database(spark, table)
    exists = table_exists(spark, table)

    if exists and m == "ignore":
        return WriteOutcome(table, m, skipped=True, created=False)
    if exists and m == "errorifexists":
        raise TargetExistsError(f"target table {table} already exists")

    if not exists:
        _writer(df, parts, fmt, compression, cluster_partitions, written).mode("errorifexists").saveAsTable(table)
        return WriteOutcome(table, m, skipped=False, created=True)

    if m == "append":
        aligned = align_by_name(df, spark.table(table).schema, case_sensitive(spark))
        target_parts = partition_columns(spark, table)
        if target_parts:
            finish_replacement(spark, table)
        fmt = table_detail(spark, table, "Provider")
        _writer(aligned, target_parts, fmt, compression, cluster_partitions, written).mode("append").saveAsTable(table)
        return WriteOutcome(table, m, skipped=False, created=False)

    replace_table(df, table, parts, fmt, compression, cluster_partitions, written)
    return WriteOutcome(table, m, skipped=False, created=False)


def replace_table(
    df: DataFrame,
    table: str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
    compression: str | None = "snappy",
    cluster_partitions: bool = True,
    written: Observation | None = None,
) -> None:
    """Replace an existing table through a staging table and a rename.

    All reading and writing happens into the staging table, so a failing source leaves
    the old table untouched. It is renamed aside, dropped only when the new one is in
    its place, and put back if that fails.
    """
    spark = df.sparkSession
    db, name = split_table(table)
    staging = f"{db + '.' if db else ''}{name}__staging_{uuid.uuid4().hex[:10]}"
    try:
        _writer(df, partition_by, fmt, compression, cluster_partitions, written).mode("errorifexists").saveAsTable(staging)
    except Exception:
        if table_exists(spark, staging):
            spark.sql(f"DROP TABLE {quote_table(staging)}")
        raise
    if partition_columns(spark, table):
        finish_replacement(spark, table)
    replaced = f"{table}__replaced_{uuid.uuid4().hex[:10]}"
    _rename(spark, table, replaced)
    try:
        rename_table(spark, staging, table)
    except Exception:
        _rename(spark, replaced, table)  # its partitions lie where they did before
        spark.sql(f"DROP TABLE {quote_table(staging)}")
        raise
    if partition_columns(spark, replaced):
        spark.catalog.recoverPartitions(replaced)  # else dropping it might delete by the old paths
    spark.sql(f"DROP TABLE {quote_table(replaced)}")


def _rename(spark: SparkSession, old: str, new: str) -> None:
    spark.sql(f"ALTER TABLE {quote_table(old)} RENAME TO {quote_table(new)}")
    spark.catalog.refreshTable(new)


def rename_table(spark: SparkSession, old: str, new: str) -> None:
    """Rename a table and point its partitions to where the files went."""
    _rename(spark, old, new)
    if partition_columns(spark, new):
        spark.catalog.recoverPartitions(new)
    spark.catalog.refreshTable(new)


def _by_name(names: Sequence[str], target: Sequence[str], case_sens: bool, what: str) -> list[str]:
    """``names`` in the order of ``target``'s, refused unless both hold the same ones."""
    fold = (lambda s: s) if case_sens else str.lower
    by_key = {fold(c): c for c in names}
    missing = [c for c in target if fold(c) not in by_key]
    extra = sorted(set(by_key) - {fold(c) for c in target})
    if missing or extra:
        raise SpecError(
            f"{what} names differ from the target's"
            + (f"; missing: {', '.join(missing)}" if missing else "")
            + (f"; not in target: {', '.join(by_key[e] for e in extra)}" if extra else "")
        )
    return [by_key[fold(c)] for c in target]


def match_fields(value: Column, have: DataType, want: DataType, case_sens: bool = False, what: str = "") -> Column:
    """``value`` with the fields of its structs, however deep, in the order of those of the same name in ``want``."""
    if isinstance(have, StructType) and isinstance(want, StructType):
        order = _by_name(have.names, want.names, case_sens, f"{what} field".strip())
        fields = [match_fields(value[n], have[n].dataType, f.dataType, case_sens, f"{what}.{n}").alias(f.name) for n, f in zip(order, want.fields, strict=True)]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(have, ArrayType) and isinstance(want, ArrayType) and _has_fields(have):
        return F.transform(value, lambda x: match_fields(x, have.elementType, want.elementType, case_sens, what))
    if isinstance(have, MapType) and isinstance(want, MapType) and _has_fields(have):
        keys = F.transform_keys(value, lambda k, _: match_fields(k, have.keyType, want.keyType, case_sens, what)) if _has_fields(have.keyType) else value
        return F.transform_values(keys, lambda _, v: match_fields(v, have.valueType, want.valueType, case_sens, what))
    return value


def _has_fields(kind: DataType) -> bool:
    return "struct<" in kind.simpleString()


def align_by_name(df: DataFrame, target: StructType, case_sens: bool = False) -> DataFrame:
    """Select ``df``'s columns in the target's order, matching names (case per session), and nested fields likewise."""
    order = _by_name(df.columns, target.names, case_sens, "column")
    return df.select(*[match_fields(df[n], df.schema[n].dataType, f.dataType, case_sens, n).alias(f.name) for n, f in zip(order, target.fields, strict=True)])


def insert_into(
    df: DataFrame,
    table: str,
    overwrite: bool = False,
    *,
    by_position: bool = False,
    emptied: Sequence[str] = (),
    properties: Mapping[str, str] | None = None,
) -> None:
    """Insert rows into an existing table, keeping its definition.

    Columns and nested fields are aligned by name when the name sets match; a
    positional insert is done only when ``by_position`` is set. With ``overwrite`` only
    the partitions present in the input are replaced, by
    :func:`~ferrylane.operators.partitions.replace_partitions`, or all rows if the table
    is unpartitioned. ``emptied`` and ``properties`` are passed on to it.
    """
    spark = df.sparkSession
    if not table_exists(spark, table):
        raise SpecError(f"insert target {table} does not exist")
    target = spark.table(table).schema
    data = df if by_position else align_by_name(df, target, case_sensitive(spark))
    if parts := partition_columns(spark, table):
        # Cluster rows by partition value so each task writes few partition directories.
        data = data.hint("rebalance", *[data.columns[target.names.index(p)] for p in parts])
        if overwrite:
            replace_partitions(data, table, emptied, properties)
            return
        finish_replacement(spark, table)
    data.write.insertInto(table, overwrite=overwrite)
    spark.catalog.refreshTable(table)


def create_empty_target(
    df: DataFrame, table: str, partition_by: Sequence[str] = (), fmt: str = "parquet"
) -> bool:
    """Create an empty table with ``df``'s schema; a no-op when it exists.

    The database is not created. ``limit(0)`` is folded to an empty relation by the
    optimizer, so no source rows are read. Returns whether a table was created.
    """
    spark = df.sparkSession
    if table_exists(spark, table):
        return False
    parts = check_partition_columns(df, partition_by, case_sensitive(spark))
    w = df.limit(0).write.format(fmt).mode("errorifexists")
    if parts:
        w = w.partitionBy(*parts)
    w.saveAsTable(table)
    return True


def recover_partitions(spark: SparkSession, table: str) -> None:
    """Register partition directories the catalog lacks, so their rows become visible.

    Spark's own in-memory catalog would also point replaced partitions back to their old
    folders, so there such tables are refused.
    """
    in_memory = spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    if in_memory and table_property(spark, table, SWITCHED):
        raise SpecError(f"{table} has replaced partitions, which the in-memory catalog can't keep while it recovers others")
    spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)


def partition_files(spark: SparkSession, table: str) -> DataFrame:
    """The partition columns of ``table`` with ``row_count``, ``files`` and ``bytes`` of each partition.

    Reads file footers only.
    """
    parts = partition_columns(spark, table)
    file = [F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_size").alias("_size")]
    per_file = spark.table(table).select(*parts, *file).groupBy(*parts, "_path", "_size").agg(F.count("*").alias("_rows"))
    totals = [F.sum("_rows").alias("row_count"), F.count("*").alias("files"), F.sum("_size").alias("bytes")]
    return per_file.groupBy(*parts).agg(*totals)


def compact_partitions(spark: SparkSession, table: str, file_bytes: int = 128 << 20) -> None:
    """Merge the files of each partition of ``table`` into as few as ``file_bytes`` allows.

    Partitions that have no file to spare are left unwritten. The others are replaced
    when all new files are complete, so a failed job neither loses nor repeats a row. Rows
    of a large partition are dealt over its files by their hash.
    """
    columns = spark.table(table).columns
    parts = partition_columns(spark, table)
    if not parts:
        raise SpecError(f"{table} has no partitions to compact")
    wanted = F.ceil(F.col("bytes") / file_bytes).cast("int")
    crowded = partition_files(spark, table).where(F.col("files") > wanted)
    crowded = crowded.select(*[F.col(p).alias(f"_{p}") for p in parts], wanted.alias("_wanted"))
    if crowded.isEmpty():
        return
    same = reduce(Column.__and__, (F.col(p).eqNullSafe(F.col(f"_{p}")) for p in parts))
    plain = [f.name for f in spark.table(table).schema if not isinstance(f.dataType, MapType)]  # maps have no hash
    rows = spark.table(table).join(crowded, same).withColumn("_file", F.pmod(F.xxhash64(*plain), F.col("_wanted")))
    replace_partitions(rows.repartition(*parts, "_file").select(*columns), table)


# Entry points over a folder of tables -------------------------------------------------


def write_partitioned_at(spark: SparkSession, folder: str) -> DataFrame:
    """The regional slice written to a new table partitioned by date, read back."""
    db = scratch_database(spark, "partitioned")
    write_table(region_b_slice(spark, folder), f"{db}.transactions", "overwrite", ["transaction_date"])
    return spark.table(f"{db}.transactions")


def write_format_at(spark: SparkSession, folder: str) -> DataFrame:
    """The whole product catalog stored as Snappy-compressed ORC, read back."""
    db = scratch_database(spark, "orc")
    write_table(read_table(spark, folder, "product_catalog"), f"{db}.product_catalog", "overwrite", fmt="orc")
    return spark.table(f"{db}.product_catalog")


def create_empty_target_at(spark: SparkSession, folder: str) -> DataFrame:
    """An empty date-partitioned target with the regional slice's schema, read back."""
    db = scratch_database(spark, "empty")
    create_empty_target(region_b_slice(spark, folder), f"{db}.transactions", ["transaction_date"])
    return spark.table(f"{db}.transactions")


_SLICE_WHERE = "WHERE region = 'REGION_B' AND transaction_date >= DATE '2024-01-01'"

WRITE_PARTITIONED_SQL = f"""
SELECT customer_id, transaction_id, amount, region, transaction_date FROM customer_transactions {_SLICE_WHERE}
"""

WRITE_FORMAT_SQL = "SELECT * FROM product_catalog"

CREATE_EMPTY_TARGET_SQL = """
SELECT customer_id, transaction_id, amount, region, transaction_date FROM customer_transactions WHERE false
"""
