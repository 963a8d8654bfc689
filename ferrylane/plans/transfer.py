"""Moving tables: one spec, a job of specs, or an ad hoc transfer.

Each table spec becomes one Spark plan, ``read -> filter -> select -> observe ->
write``, run by a single write action: the source is scanned once, and its rows are
counted as they are written, with an :class:`Observation`, rather than by a separate
``count()``. Before anything is read, the spec is validated
and the target's schema is checked; an ``ignore`` or ``errorifexists`` spec that
meets an existing target reads nothing.

A job runs its specs in ``seq`` order, or several at once where none depends on another's
tables. A failing spec becomes a result row with
``success = false``, zero rows and the error message, and the job goes on with
the next spec. Every attempt can be recorded in an audit table; audit writes are
best effort and reported through ``audited``.
"""

from __future__ import annotations

import contextlib
import logging
import traceback
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor, wait
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ferrylane.functions.columns import WRITE_MODES, normalize_mode
from ferrylane.operators.catalog import table_exists
from ferrylane.operators.schema import compare_columns
from ferrylane.operators.writes import TargetExistsError, write_table
from ferrylane.plans.audit import audit_append, audit_init, audit_rows
from ferrylane.session import case_sensitive, read_table, scratch_database, session_settings, sibling_session
from ferrylane.sources.jdbc import JdbcSource, auto_split_scan
from ferrylane.sources.slices import REGION_B_COLUMNS, REGION_B_FILTER, TRANSACTIONS, read_slice
from ferrylane.spec import Endpoint, SpecError, TableSpec, check_mode, clean_filter, is_all_columns, parse_column_list, specs_from_rows

log = logging.getLogger(__name__)

RESULT_SCHEMA = StructType(
    [
        StructField("job_id", StringType()),
        StructField("seq", IntegerType()),
        StructField("table_name", StringType()),
        StructField("target_table", StringType()),
        StructField("success", BooleanType()),
        StructField("skipped", BooleanType()),
        StructField("audited", BooleanType()),
        StructField("rows_read", LongType()),
        StructField("rows_transferred", LongType()),
        StructField("started_at", TimestampType()),
        StructField("ended_at", TimestampType()),
        StructField("duration_ms", LongType()),
        StructField("error_message", StringType()),
    ]
)

SPEC_TABLE_SCHEMA = (
    "spec_id bigint, job_id string, seq int, source_endpoint string, target_endpoint string, "
    "source_table string, target_table string, columns array<string>, filter_condition string, "
    "partition_by array<string>, write_mode string, split_column string, parallelism int, "
    "batch_size int, enable_audit boolean"
)


class SourceMissingError(RuntimeError):
    """The source table cannot be found at its endpoint."""


class SchemaGateError(RuntimeError):
    """The target's columns do not accept the selected source columns."""


def _now() -> datetime:
    return datetime.now(timezone.utc)


# Reading sources -------------------------------------------------------------------------


def jdbc_source(endpoint: Endpoint, batch_size: int | None = None) -> JdbcSource:
    """The endpoint's database, with its Kerberos login if it has one."""
    props = dict(endpoint.options)
    if endpoint.kerberos_enabled:
        props |= {k: v for k, v in (("principal", endpoint.principal), ("keytab", endpoint.keytab)) if v}
    return JdbcSource(endpoint.url, props, batch_size or 10_000, endpoint.hive_dialect_ready)


def source_name(endpoint: Endpoint, table: str) -> str:
    return f"{endpoint.database}.{table}" if endpoint.database else table


def read_source(
    spark: SparkSession,
    endpoint: Endpoint,
    table: str,
    columns: Sequence[str] | None = None,
    condition: str | None = None,
    parallelism: int = 1,
    split_column: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """The filtered, projected source table at an endpoint; raises SourceMissingError if absent.

    File and catalog sources push the filter and column list into the scan; JDBC
    sources run them in the database and split the read by key when
    ``parallelism`` is above 1.
    """
    if endpoint.kind == "jdbc":
        source, full = jdbc_source(endpoint, batch_size), source_name(endpoint, table)
        try:
            return auto_split_scan(spark, source, full, columns, condition, parallelism, split_column)
        except SpecError:
            raise
        except Exception as e:
            first = str(e).strip().splitlines()[0] if str(e).strip() else type(e).__name__
            raise SourceMissingError(f"source {full} not readable at {endpoint.name}: {first}") from e
    if endpoint.kind == "files":
        try:
            base = read_table(spark, endpoint.path, table)
        except AnalysisException as e:
            raise SourceMissingError(f"source {table} not found at {endpoint.name}") from e
    else:
        name = f"{endpoint.database}.{table}" if endpoint.database else table
        if not spark.catalog.tableExists(name):
            raise SourceMissingError(f"source {name} not found at {endpoint.name}")
        base = spark.table(name)
    return read_slice(base, columns, condition)


def source_schema(spark: SparkSession, endpoint: Endpoint, table: str):
    """Schema of a source table, or None when it cannot be found (no rows are read)."""
    try:
        return read_source(spark, endpoint, table).schema
    except Exception as e:
        log.warning("no schema for source %s at %s: %s", table, endpoint.name, e)
        return None


def specs_frame(spark: SparkSession, job_id: str, specs: Sequence[TableSpec]) -> DataFrame:
    """Specs held in memory as rows of a spec table, for the plans of :mod:`ferrylane.plans.recovery`."""
    rows = [
        (
            s.spec_id if s.spec_id is not None else i,
            job_id,
            s.seq,
            s.source_endpoint,
            s.target_endpoint,
            s.source_table,
            s.target_table,
            list(s.columns),
            s.filter_condition,
            list(s.partition_by),
            s.write_mode,
            s.split_column,
            s.parallelism,
            s.batch_size,
            s.enable_audit,
        )
        for i, s in enumerate(specs)
    ]
    return spark.createDataFrame(rows, SPEC_TABLE_SCHEMA)


# One table -----------------------------------------------------------------------------------


@dataclass
class Attempt:
    spec: TableSpec
    job_id: str
    started_at: datetime
    ended_at: datetime | None = None
    success: bool = False
    skipped: bool = False
    rows_read: int = 0
    rows_transferred: int = 0
    error: str | None = None
    audited: bool = False

    def row(self) -> tuple:
        ms = None
        if self.ended_at is not None:
            ms = (self.ended_at - self.started_at) // timedelta(milliseconds=1)
        return (
            self.job_id,
            self.spec.seq,
            self.spec.source_table,
            self.spec.target_table,
            self.success,
            self.skipped,
            self.audited,
            self.rows_read,
            self.rows_transferred,
            self.started_at,
            self.ended_at,
            ms,
            self.error,
        )


def load_counted(
    df: DataFrame,
    target: str,
    mode: str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
) -> tuple[int, int, bool]:
    """Write ``df`` to ``target`` and count its rows on the way.

    Returns ``(rows_read, rows_transferred, skipped)``. Every row read is written, so the
    two are one number, taken from the tasks that write: Spark counts each of those once,
    but may count tasks before a shuffle again when an executor is lost. A skipped
    ``ignore`` load reads nothing and reports zero rows; the observation is only read
    after a write has run, since reading it before would wait forever.
    """
    written = Observation(f"written_{uuid.uuid4().hex[:8]}")
    if write_table(df, target, mode, partition_by, fmt, written=written).skipped:
        return 0, 0, True
    rows = int(written.get["rows"])
    return rows, rows, False


def run_spec(
    spark: SparkSession,
    job_id: str,
    spec: TableSpec,
    endpoints: Mapping[str, Endpoint],
    problems: Sequence[str] = (),
    time_zone: str | None = "UTC",
) -> Attempt:
    """Run one table spec: gate checks, then one observed write. Never raises."""
    attempt = Attempt(spec=spec, job_id=job_id, started_at=_now())
    try:
        if problems:
            raise SpecError("invalid spec: " + ", ".join(problems))
        clean = spec.normalized()
        src_ep = endpoints[clean.source_endpoint]
        tgt_ep = endpoints[clean.target_endpoint]
        target = f"{tgt_ep.database}.{clean.target_table}" if tgt_ep.database else clean.target_table
        exists = table_exists(spark, target)
        # what will be skipped or refused needs no split, and so no query for the key's bounds
        idle = exists and clean.write_mode in ("ignore", "errorifexists")
        settings = {"spark.sql.session.timeZone": time_zone} if time_zone else {}
        with session_settings(spark, settings):
            df = read_source(
                spark,
                src_ep,
                clean.source_table,
                None if clean.all_columns else clean.columns,
                clean.filter_condition,
                1 if idle else clean.parallelism,
                clean.split_column,
                clean.batch_size,
            )
        gate = compare_columns(
            df.columns, spark.table(target).columns if exists else None, clean.write_mode, case_sensitive(spark)
        )
        if not gate.passed:
            raise SchemaGateError(gate.message(target))
        rows_read, rows_written, skipped = load_counted(df, target, clean.write_mode, clean.partition_by)
        attempt.success, attempt.skipped = True, skipped
        attempt.rows_read, attempt.rows_transferred = rows_read, rows_written
    except (SpecError, SourceMissingError, SchemaGateError, TargetExistsError) as e:
        attempt.error = str(e)
    except Exception as e:
        attempt.error = "".join(traceback.format_exception_only(type(e), e)).strip()
    attempt.ended_at = _now()
    if not attempt.success:
        attempt.rows_read = attempt.rows_transferred = 0
    return attempt


def record_attempt(spark: SparkSession, attempt: Attempt, audit_table: str) -> bool:
    """Append the attempt's audit row; False when the audit write failed."""
    s = attempt.spec
    results = spark.createDataFrame([attempt.row()], RESULT_SCHEMA)
    spec_df = spark.createDataFrame(
        [(attempt.job_id, s.seq, s.source_endpoint, s.target_endpoint, s.filter_condition, list(s.columns))],
        "job_id string, seq int, source_endpoint string, target_endpoint string, "
        "filter_condition string, columns array<string>",
    )
    return audit_append(audit_rows(results, spec_df), audit_table)


@contextlib.contextmanager
def audited(spark: SparkSession, job_id: str, spec: TableSpec, audit_table: str | None) -> Iterator[Attempt]:
    """An attempt that leaves one row in ``audit_table``, if given, also when the block fails; the error is raised on."""
    attempt = Attempt(spec=spec, job_id=job_id, started_at=_now())
    try:
        yield attempt
        attempt.success = True
    except Exception as e:
        log.exception("%s could not be moved to %s", spec.source_table, spec.target_table)
        attempt.error = "".join(traceback.format_exception_only(type(e), e)).strip()
        raise
    finally:
        attempt.ended_at = _now()
        if audit_table:
            audit_init(spark, audit_table)
            record_attempt(spark, attempt, audit_table)


# A job -----------------------------------------------------------------------------------------


def spec_problems(spec: TableSpec, endpoints: Mapping[str, Endpoint], source_columns: Sequence[str] | None) -> list[str]:
    """The codes of :func:`~ferrylane.plans.specs.spec_validation` for one spec, found without a Spark job.

    ``source_columns`` is None for a source that cannot be found; the run itself reports that.
    """
    used = [endpoints.get(name) for name in (spec.source_endpoint, spec.target_endpoint)]
    found = {
        "unknown_write_mode": normalize_mode(spec.write_mode) not in WRITE_MODES,
        "unknown_endpoint": None in used,
        "kerberos_without_principal": any(e is not None and e.kerberos_misconfigured for e in used),
    }
    if source_columns is not None:
        selected = {c.strip().lower() for c in (source_columns if spec.all_columns else spec.columns)}
        parts = {p.strip().lower() for p in spec.partition_by}
        found["partition_not_selected"] = not parts <= selected
        found["partition_covers_all_columns"] = bool(parts) and selected <= parts
    return sorted(code for code, holds in found.items() if holds)


def validate_specs(spark: SparkSession, specs: Sequence[TableSpec], endpoints: Mapping[str, Endpoint]) -> list[list[str]]:
    """The problems of each spec; sources are asked for their columns only, once each."""
    schemas = {}
    for s in specs:
        if s.source_endpoint in endpoints and (s.source_endpoint, s.source_table) not in schemas:
            schemas[s.source_endpoint, s.source_table] = source_schema(spark, endpoints[s.source_endpoint], s.source_table)
    known = [schemas.get((s.source_endpoint, s.source_table)) for s in specs]
    return [spec_problems(s, endpoints, schema.names if schema else None) for s, schema in zip(specs, known, strict=True)]


def _waits_for(spark: SparkSession, specs: Sequence[TableSpec], endpoints: Mapping[str, Endpoint]) -> list[list[int]]:
    """For each spec the places of earlier ones that write a table it uses, or read the one it writes."""
    here, used = spark.catalog.currentDatabase(), []
    for s in specs:
        names = []
        for end, table in ((endpoints.get(s.source_endpoint), s.source_table), (endpoints.get(s.target_endpoint), s.target_table)):
            full = source_name(end, table) if end is not None and end.kind == "catalog" else None
            names.append(full and (full if "." in full else f"{here}.{full}").lower())
        used.append(names)
    return [
        [j for j in range(i) if (used[j][1] and used[j][1] in used[i]) or (used[i][1] and used[i][1] == used[j][0])]
        for i in range(len(specs))
    ]


def _attempts(spark: SparkSession, run: Callable[[SparkSession, int], Attempt], waits: list[list[int]], at_once: int) -> Iterator[Attempt]:
    """The attempts in order, each started when those it waits for are over, ``at_once`` at most."""
    runs: list[Future] = []

    def start(i: int) -> Attempt:
        wait([runs[j] for j in waits[i]])
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", f"transfer-{i}")  # a fair share, if the scheduler is fair
        return run(sibling_session(spark), i)

    with ThreadPoolExecutor(at_once) as pool:
        for i in range(len(waits)):
            runs.append(pool.submit(inheritable_thread_target(spark)(start), i))
        for one in runs:
            yield one.result()


def transfer_job(
    spark: SparkSession,
    job_id: str,
    specs: Sequence[TableSpec],
    endpoints: Mapping[str, Endpoint],
    audit_table: str | None = None,
    time_zone: str | None = "UTC",
    on_attempt: Callable[[Attempt], None] | None = None,
    at_once: int = 1,
) -> DataFrame:
    """Run a job's specs in seq order and return one result row per spec.

    With ``at_once`` above 1, that many specs run side by side. One that shares a catalog
    table with an earlier spec, where either writes it, waits for that spec. Results and
    audit rows keep their order. Temporary views can't be sources then.

    A failing spec does not stop the job. When ``audit_table`` is given, each
    spec with auditing enabled leaves one audit row, and ``audited`` tells
    whether that write succeeded. The job failed if any row has ``success = false``.
    """
    ordered = sorted(specs, key=lambda s: s.seq)
    problems = validate_specs(spark, ordered, endpoints)
    if audit_table and any(s.enable_audit for s in ordered):
        try:
            audit_init(spark, audit_table)
        except Exception:
            log.exception("audit table %s cannot be prepared; the job runs without it", audit_table)
            audit_table = None

    def run(session: SparkSession, i: int) -> Attempt:
        return run_spec(session, job_id, ordered[i], endpoints, problems[i], time_zone)

    if at_once > 1:
        attempts = _attempts(spark, run, _waits_for(spark, ordered, endpoints), at_once)
    else:
        attempts = (run(spark, i) for i in range(len(ordered)))
    rows = []
    for spec, attempt in zip(ordered, attempts, strict=True):
        if audit_table and spec.enable_audit:
            attempt.audited = record_attempt(spark, attempt, audit_table)
        if on_attempt is not None:
            on_attempt(attempt)
        rows.append(attempt.row())
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def job_failed(results: DataFrame) -> bool:
    """True when any spec of the job failed (the job's exit code is then 1)."""
    return results.where(~F.col("success")).limit(1).count() > 0


# Ad hoc ------------------------------------------------------------------------------------------


def transfer_adhoc(
    spark: SparkSession,
    source: Endpoint,
    source_table: str,
    target_table: str,
    columns: str | None = "*",
    condition: str | None = None,
    partition_by: str | None = None,
    mode: str | None = "overwrite",
    parallelism: int = 1,
) -> int:
    """Move one table from plain arguments and return the number of rows written.

    Columns and partition names are comma-separated and trimmed; ``*`` anywhere
    means all columns. The mode is checked before any read; errors propagate.
    There is no schema gate and no audit row.
    """
    m = check_mode(mode)
    cols = parse_column_list(columns)
    parts = parse_column_list(partition_by)
    df = read_source(spark, source, source_table, None if is_all_columns(cols) else cols,
                     clean_filter(condition), parallelism)
    _, written, _ = load_counted(df, target_table, m, parts)
    return written


# Entry points over a folder of tables -------------------------------------------------

def folder_endpoint(name: str, folder: str) -> Endpoint:
    """An endpoint serving the Parquet tables of a folder."""
    return Endpoint(name=name, kind="files", path=folder)


def transfer_adhoc_at(spark: SparkSession, folder: str) -> DataFrame:
    """Copy REGION_B profiles, four columns, into a new table; one row with the count."""
    db = scratch_database(spark, "adhoc")
    n = transfer_adhoc(
        spark,
        folder_endpoint("source", folder),
        "customer_profiles",
        f"{db}.customer_data",
        columns="customer_id,full_name,email,region",
        condition="region = 'REGION_B'",
        partition_by=None,
        mode="overwrite",
        parallelism=1,
    )
    return spark.createDataFrame([(n,)], "rows_transferred bigint")


def full_catalog_transfer_at(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the whole product catalog, nested columns included, into a new table, as its spec says."""
    db = scratch_database(spark, "catalog")
    (row,) = read_table(spark, folder, "transfer_specs").where("spec_id = 1003").collect()
    (spec,) = specs_from_rows([row.asDict()])
    endpoints = {
        spec.source_endpoint: folder_endpoint(spec.source_endpoint, folder),
        spec.target_endpoint: Endpoint(spec.target_endpoint, "catalog", database=db),
    }
    results = transfer_job(spark, row["job_id"], [spec], endpoints, audit_table=f"{db}.transfer_audit_log")
    if job_failed(results):
        raise RuntimeError(results.first()["error_message"])
    return spark.table(f"{db}.{spec.target_table}")


def transfer_row_counts_at(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read and written by one overwrite of the regional slice into a new table."""
    db = scratch_database(spark, "counted")
    df = read_slice(read_table(spark, folder, TRANSACTIONS), REGION_B_COLUMNS, REGION_B_FILTER)
    rows_read, rows_written, _ = load_counted(df, f"{db}.transactions", "overwrite")
    return spark.createDataFrame([(rows_read, rows_written)], "rows_read bigint, rows_transferred bigint")


TRANSFER_ADHOC_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows_transferred FROM customer_profiles WHERE region = 'REGION_B'
"""

FULL_CATALOG_TRANSFER_SQL = "SELECT * FROM product_catalog"

TRANSFER_ROW_COUNTS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) AS BIGINT) AS rows_transferred
FROM customer_transactions WHERE region = 'REGION_B' AND transaction_date >= DATE '2024-01-01'
"""
