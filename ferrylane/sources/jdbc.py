"""Reading a table from a JDBC database, on one connection or split across tasks.

The filter goes into the database's own query, and Spark asks that query only for
the columns it needs: the selected ones and those that the filter uses. A column list
may hold expressions in the database's SQL, such as ``amount * 2 AS twice``, which the
database computes. Five ways to read it:

* :func:`jdbc_scan`: one connection, one task.
* :func:`jdbc_range_scan`: one task per range of a numeric key. The bounds only
  set the stride: the first and last ranges are open, and null keys go to the
  first, so no row is lost or read twice whatever the bounds.
* :func:`jdbc_predicate_scan`: one task per caller-given predicate; rows matching
  two predicates are read twice and rows matching none are lost.
* :func:`jdbc_balanced_scan`: one task per range of a skewed key, with nearly equal
  row counts.
* :func:`jdbc_hot_key_scan`: the same, where single values of the key hold so many rows
  that they are cut again by a second key.

:func:`auto_split_scan` picks a key by name among the integral selected columns,
asks the database for its bounds, and splits on it.

Filters are trusted SQL in the database's dialect. Some databases compare strings
with PAD SPACE semantics (``'B ' = 'B'``); a filter that also parses as Spark SQL is
applied again on the Spark side, so that the result follows Spark's exact string
comparison whatever columns are selected.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ByteType, IntegerType, LongType, ShortType, StructType

from ferrylane.operators.splits import balanced_cuts, even_width_cuts, pair_cuts, pair_predicates, range_predicates
from ferrylane.sources.slices import is_plain_name
from ferrylane.spec import SpecError, clean_filter, is_all_columns

log = logging.getLogger(__name__)

INTEGRAL_TYPES = (ByteType, ShortType, IntegerType, LongType)


@dataclass(frozen=True)
class JdbcSource:
    """A JDBC database: URL plus connection properties (driver, user, ...).

    HiveServer2 URLs (``jdbc:hive2:``) are refused unless ``hive_dialect_ready``
    is set: Spark has no dialect for them and quotes identifiers in a way a stock
    server reads as string literals, so a deployment must supply one.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict)
    fetch_size: int | None = 10_000
    hive_dialect_ready: bool = False

    def connection_properties(self) -> dict[str, str]:
        url = self.url.strip()
        if url.lower().startswith("jdbc:hive2:") and not self.hive_dialect_ready:
            raise SpecError(
                "jdbc:hive2: sources need a Hive JDBC dialect on the classpath; "
                "set hive_dialect_ready=True once the deployment provides one"
            )
        props = dict(self.properties)
        if self.fetch_size and "fetchsize" not in props:
            props["fetchsize"] = str(self.fetch_size)
        return props


def _expressions(columns: Sequence[str] | None) -> dict[str, tuple[str, str]]:
    """For each entry that is not a plain name: what the query calls it, its SQL, and what it is called in the result."""
    found = {}
    if not is_all_columns(columns):
        for n, entry in enumerate(c.strip() for c in columns):
            if not is_plain_name(entry):
                named = re.fullmatch(r"(.*\S)\s+AS\s+([A-Za-z_]\w*)", entry, re.IGNORECASE | re.DOTALL)
                found[f"computed_{n}"] = (named[1], named[2]) if named else (entry, entry)
    return found


def source_query(table: str, condition: str | None, columns: Sequence[str] | None = None) -> str:
    """The derived table the database runs: the filtered rows, with the expressions among ``columns``.

    Every column of the table is there too, for filters and splits; Spark asks only for
    those in use.
    """
    cond = clean_filter(condition)
    where = f" WHERE {cond}" if cond else ""
    computed = "".join(f"{sql} AS {name}, " for name, (sql, _) in _expressions(columns).items())
    return f"(SELECT {computed}src_t.* FROM {table} src_t{where}) src_q"


def _finish(df: DataFrame, columns: Sequence[str] | None, condition: str | None, exact: bool) -> DataFrame:
    """Apply the filter again by Spark's rules, then keep ``columns``, named as the caller listed them."""
    df = df.toDF(*[c.lower() if c.isupper() else c for c in df.columns])  # databases may upper-case labels
    cond = clean_filter(condition)
    if exact and cond:
        try:
            df = df.where(cond)
        except AnalysisException:
            log.warning("the filter %r is not Spark SQL; only the database applies it", cond)
    if is_all_columns(columns):
        return df
    by_key = {c.lower(): c for c in df.columns}
    computed = _expressions(columns)
    names = [f"computed_{n}" if f"computed_{n}" in computed else c.strip() for n, c in enumerate(columns)]
    if missing := [c for c in names if c.lower() not in by_key]:
        raise SpecError(f"columns not in the source: {', '.join(missing)}")
    return df.select(*[df[by_key[c.lower()]].alias(computed[c][1] if c in computed else c) for c in names])


def _read(
    spark: SparkSession,
    source: JdbcSource,
    query: str,
    exact_filter: bool = False,
    predicates: Sequence[str] = (),
    **options,
) -> DataFrame:
    props = source.connection_properties()
    if exact_filter:
        # Keep the Spark-side recheck in Spark: a pushed-down copy would run with
        # the database's comparison rules again.
        props["pushDownPredicate"] = "false"
    if predicates:
        return spark.read.jdbc(source.url.strip(), query, predicates=list(predicates), properties=props)
    return spark.read.format("jdbc").options(**props, **options).options(url=source.url.strip(), dbtable=query).load()


def jdbc_scan(
    spark: SparkSession,
    source: JdbcSource,
    table: str,
    columns: Sequence[str] | None = None,
    condition: str | None = None,
    *,
    exact_filter: bool = True,
) -> DataFrame:
    """Read the filtered, projected table on a single connection (one task)."""
    df = _read(spark, source, source_query(table, condition, columns), exact_filter)
    return _finish(df, columns, condition, exact_filter)


def _bound(value: int | date) -> str:
    return str(value) if isinstance(value, date) else str(int(value))


def jdbc_range_scan(
    spark: SparkSession,
    source: JdbcSource,
    table: str,
    columns: Sequence[str] | None,
    condition: str | None,
    split_column: str,
    lower_bound: int | date,
    upper_bound: int | date,
    num_partitions: int,
    *,
    exact_filter: bool = True,
) -> DataFrame:
    """Read in parallel, one task per range of ``split_column``, a number, date or timestamp.

    The key need not be among ``columns``.
    Lower bound above upper bound is an error; equal bounds give one split.
    """
    if lower_bound > upper_bound:
        raise ValueError(f"lower bound {lower_bound} exceeds upper bound {upper_bound}")
    df = _read(
        spark,
        source,
        source_query(table, condition, columns),
        exact_filter,
        partitionColumn=split_column,
        lowerBound=_bound(lower_bound),
        upperBound=_bound(upper_bound),
        numPartitions=max(int(num_partitions), 1),
    )
    return _finish(df, columns, condition, exact_filter)


def jdbc_predicate_scan(
    spark: SparkSession,
    source: JdbcSource,
    table: str,
    columns: Sequence[str] | None,
    condition: str | None,
    predicates: Sequence[str],
    *,
    exact_filter: bool = True,
) -> DataFrame:
    """Read in parallel, one task per predicate, each on top of the base filter.

    Predicates may use any column of the table. They are not checked for overlap or
    coverage (see :func:`ferrylane.operators.splits.predicate_split_coverage`).
    """
    if not predicates:
        raise ValueError("a predicate split needs at least one predicate")
    df = _read(spark, source, source_query(table, condition, columns), exact_filter, predicates)
    return _finish(df, columns, condition, exact_filter)


def jdbc_key_bounds(
    spark: SparkSession, source: JdbcSource, table: str, key: str, condition: str | None, as_text: bool = False
) -> tuple:
    """Least and greatest key over the filtered table, computed by the database; ``as_text`` as it writes them."""
    cond = clean_filter(condition)
    where = f" WHERE {cond}" if cond else ""
    least, greatest = (f"CAST({x} AS CHAR(40))" if as_text else x for x in (f"MIN({key})", f"MAX({key})"))
    query = f"(SELECT {least} AS min_val, {greatest} AS max_val FROM {table}{where}) bounds_q"
    row = _read(spark, source, query).first()
    found = (row[0], row[1]) if row is not None else (None, None)
    return tuple(v.strip() if isinstance(v, str) else v for v in found)


def jdbc_row_count(spark: SparkSession, source: JdbcSource, table: str, condition: str | None = None) -> int:
    """Rows that pass the filter, counted by the database with its own rules of comparison."""
    cond = clean_filter(condition)
    where = f" WHERE {cond}" if cond else ""
    return int(_read(spark, source, f"(SELECT COUNT(*) AS row_count FROM {table}{where}) count_q").first()[0])


def jdbc_balanced_scan(
    spark: SparkSession,
    source: JdbcSource,
    table: str,
    columns: Sequence[str] | None,
    condition: str | None,
    split_column: str,
    num_splits: int,
    *,
    exact_filter: bool = True,
) -> DataFrame:
    """Read in parallel, one task per range of a skewed whole-number key, with nearly equal row counts.

    The ranges come from a first read of the key, in parallel by equal widths. The key
    and the filter's columns need not be among ``columns``.
    """
    lower, upper = jdbc_key_bounds(spark, source, table, split_column, condition)
    if lower is None:
        return jdbc_scan(spark, source, table, columns, condition, exact_filter=exact_filter)
    even = range_predicates(split_column, even_width_cuts(int(lower), int(upper), num_splits))
    keys = jdbc_predicate_scan(spark, source, table, [split_column], condition, even, exact_filter=exact_filter)
    cuts = balanced_cuts(keys, split_column, num_splits)
    ranges = range_predicates(split_column, cuts)
    return jdbc_predicate_scan(spark, source, table, columns, condition, ranges, exact_filter=exact_filter)


def jdbc_hot_key_scan(
    spark: SparkSession,
    source: JdbcSource,
    table: str,
    columns: Sequence[str] | None,
    condition: str | None,
    split_column: str,
    second_column: str,
    num_splits: int,
    *,
    exact_filter: bool = True,
) -> DataFrame:
    """Read in parallel, one task per range of a whole-number key whose single values may hold a large share of the rows.

    The ranges follow the order of ``split_column`` and then ``second_column``, also a
    whole number, so a hot value is divided by the latter. They come from a first read of
    the two. No task reads more than its equal share, but for the sketches' small error
    and the rows that share both values.
    """
    lower, upper = jdbc_key_bounds(spark, source, table, second_column, condition)
    if lower is None:
        return jdbc_scan(spark, source, table, columns, condition, exact_filter=exact_filter)
    even = range_predicates(second_column, even_width_cuts(int(lower), int(upper), num_splits))
    keys = jdbc_predicate_scan(spark, source, table, [split_column, second_column], condition, even, exact_filter=exact_filter)
    ranges = pair_predicates(split_column, second_column, pair_cuts(keys, split_column, second_column, num_splits))
    return jdbc_predicate_scan(spark, source, table, columns, condition, ranges, exact_filter=exact_filter)


def choose_split_column(fields: Sequence[tuple[str, str]]) -> str | None:
    """Pick a split key from ``(name, type)`` pairs of integral columns, in order.

    The first named exactly ``id`` (any case), else the first ending in ``_id``,
    else the first containing ``key``; None when nothing qualifies.
    """
    names = [n for n, _ in fields]
    for rule in (
        lambda n: n.lower() == "id",
        lambda n: n.lower().endswith("_id"),
        lambda n: "key" in n.lower(),
    ):
        for n in names:
            if rule(n):
                return n
    return None


def integral_fields(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields if isinstance(f.dataType, INTEGRAL_TYPES)]


def auto_split_scan(
    spark: SparkSession,
    source: JdbcSource,
    table: str,
    columns: Sequence[str] | None,
    condition: str | None,
    parallelism: int,
    split_column: str | None = None,
    *,
    exact_filter: bool = True,
) -> DataFrame:
    """Read in parallel without a given key when one can be found.

    With ``parallelism`` above 1, the key is ``split_column`` or the one
    :func:`choose_split_column` picks among the integral selected columns, computed
    ones aside, of the query's schema (a zero-row probe). Its bounds come from one aggregate query at
    the source; with no key, no rows or null bounds the read uses one connection.
    """
    if parallelism <= 1:
        return jdbc_scan(spark, source, table, columns, condition, exact_filter=exact_filter)
    key = (split_column or "").strip() or None
    if key is None:
        plain = columns if is_all_columns(columns) else [c for c in columns if is_plain_name(c)]
        if plain or is_all_columns(columns):
            probe = _finish(_read(spark, source, source_query(table, condition)), plain, None, False)
            key = choose_split_column(integral_fields(probe.schema))
    if key is None:
        return jdbc_scan(spark, source, table, columns, condition, exact_filter=exact_filter)
    lo, hi = jdbc_key_bounds(spark, source, table, key, condition)
    if lo is None or hi is None:
        return jdbc_scan(spark, source, table, columns, condition, exact_filter=exact_filter)
    return jdbc_range_scan(
        spark, source, table, columns, condition, key, lo, hi, parallelism, exact_filter=exact_filter
    )
