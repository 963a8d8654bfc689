"""What a job would do, found without changing anything.

Each spec goes through the checks of :func:`~ferrylane.plans.transfer.run_spec`, in the
same order and as if the specs before it had run. Rows are counted where they lie: by
the database for a JDBC source, and otherwise by one scan for each source table, which
counts for all of its specs at once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrylane.operators.catalog import table_exists
from ferrylane.operators.schema import compare_columns
from ferrylane.plans.transfer import SourceMissingError, jdbc_source, read_source, source_name, validate_specs
from ferrylane.session import case_sensitive, session_settings
from ferrylane.sources.jdbc import jdbc_row_count
from ferrylane.spec import Endpoint, SpecError, TableSpec

PLAN_SCHEMA = "spec_id bigint, job_id string, seq int, action string, problem string, source_rows bigint"


def _step(spark: SparkSession, spec: TableSpec, endpoints: Mapping[str, Endpoint], known: dict[str, Sequence[str] | None]) -> tuple[str, str | None]:
    """The action and the problem of a valid spec; ``known`` holds the columns of targets and is brought up to date."""
    target = source_name(endpoints[spec.target_endpoint], spec.target_table)
    at = target if case_sensitive(spark) else target.lower()
    if at not in known:
        known[at] = spark.table(target).columns if table_exists(spark, target) else None
    try:
        read = read_source(spark, endpoints[spec.source_endpoint], spec.source_table, None if spec.all_columns else spec.columns, spec.filter_condition)
    except SourceMissingError:
        return "fail", "missing_source"
    except (AnalysisException, SpecError):
        return "fail", "invalid_spec"
    if not compare_columns(read.columns, known[at], spec.write_mode, case_sensitive(spark)).passed:
        return "fail", "schema_mismatch"
    if known[at] is None:
        known[at] = read.columns
        return "create", None
    if spec.write_mode == "errorifexists":
        return "fail", "target_exists"
    if spec.write_mode == "overwrite":
        known[at] = read.columns
    return {"ignore": "skip", "overwrite": "replace", "append": "append"}[spec.write_mode], None


def _count(spark: SparkSession, endpoint: Endpoint, table: str, filters: Sequence[str | None]) -> dict[str | None, int]:
    """Rows of a source that pass each filter."""
    if endpoint.kind == "jdbc":
        return {f: jdbc_row_count(spark, jdbc_source(endpoint), source_name(endpoint, table), f) for f in filters}
    passing = [F.count_if(F.expr(f) if f else F.lit(True)) for f in filters]
    return dict(zip(filters, read_source(spark, endpoint, table).agg(*passing).first(), strict=True))


def dry_run(
    spark: SparkSession,
    job_id: str,
    specs: Sequence[TableSpec],
    endpoints: Mapping[str, Endpoint],
    problems: Mapping[int, Sequence[str]] | None = None,
    time_zone: str = "UTC",
) -> DataFrame:
    """``spec_id, job_id, seq, action, problem, source_rows`` for each spec of a job, in seq order.

    ``action`` is ``create``, ``replace``, ``append``, ``skip`` or ``fail``, and ``problem``
    the first reason to fail: ``invalid_spec``, ``missing_source``, ``schema_mismatch`` or
    ``target_exists``. ``source_rows`` counts what would move: 0 for a skip, null for a
    failure. ``problems`` gives what another check has found, by ``spec_id``; by default
    specs are checked as the job itself does. A table that only the job creates can't be
    read as a source yet.
    """
    ordered = sorted(specs, key=lambda s: s.seq)
    found = validate_specs(spark, ordered, endpoints) if problems is None else [problems.get(s.spec_id, ()) for s in ordered]
    known, plan, wanted = {}, [], {}
    with session_settings(spark, {"spark.sql.session.timeZone": time_zone}):
        for spec, wrong in zip(ordered, found, strict=True):
            if wrong:
                plan.append((spec, "fail", "invalid_spec"))
                continue
            clean = spec.normalized()
            action, problem = _step(spark, clean, endpoints, known)
            plan.append((clean, action, problem))
            if action not in ("fail", "skip"):
                wanted.setdefault((clean.source_endpoint, clean.source_table), {})[clean.filter_condition] = None
        counts = {at: _count(spark, endpoints[at[0]], at[1], list(filters)) for at, filters in wanted.items()}
    rows = []
    for spec, action, problem in plan:
        moved = {"fail": None, "skip": 0}
        count = moved[action] if action in moved else counts[spec.source_endpoint, spec.source_table][spec.filter_condition]
        rows.append((spec.spec_id, job_id, spec.seq, action, problem, count))
    return spark.createDataFrame(rows, PLAN_SCHEMA)
