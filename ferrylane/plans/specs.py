"""Checks and reports over job configuration: specs, endpoints and catalog listings.

Inputs are DataFrames shaped like the configuration tables:

* specs: ``spec_id, job_id, seq, source_endpoint, target_endpoint, source_table,
  target_table, columns array<string>, filter_condition, partition_by
  array<string>, write_mode, split_column, parallelism, batch_size, enable_audit``
* endpoints: ``endpoint_name, jdbc_url, database_name, kerberos_enabled,
  principal, keytab_path``
* catalog: ``catalog ('source' | 'target'), database_name, table_name,
  column_name, data_type, ordinal_position, is_partition, is_nullable``

Everything is a DataFrame join or aggregate, so one job validates any number of
specs. Tables are matched by name within a catalog side.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ferrylane.functions.columns import WRITE_MODES, blank_to_null, normalized_mode
from ferrylane.session import read_table, session_settings
from ferrylane.spec import SpecError, clean_filter

INTEGRAL_TYPE_NAMES = ("tinyint", "smallint", "int", "integer", "bigint", "byte", "short", "long")


def _catalog_side(catalog: DataFrame, side: str) -> DataFrame:
    return (
        catalog.where(F.col("catalog") == F.lit(side))
        .select("table_name", "column_name", "data_type", "ordinal_position", "is_partition")
        .dropDuplicates(["table_name", "column_name"])
    )


def _is_star(columns_col: str = "columns"):
    return (F.size(F.col(columns_col)) == 0) | F.exists(F.col(columns_col), lambda c: F.trim(c) == F.lit("*"))


def selected_columns(specs: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per selected column of each spec whose source is in the source catalog.

    Columns: ``spec_id, position, spec_name`` (as written, or the source's name for
    ``*``), ``column_name`` (the source's spelling when it matches
    case-insensitively, else as written) and ``data_type`` (null when the source
    has no such column). With ``*`` anywhere, every source column in ordinal order.
    """
    src = _catalog_side(catalog, "source")
    known = specs.join(src.select(F.col("table_name").alias("source_table")).distinct(), "source_table", "left_semi")
    star = known.where(_is_star())
    explicit = known.where(~_is_star())

    listed = explicit.select(
        "spec_id", "source_table", F.posexplode("columns").alias("pos0", "raw_name")
    ).select("spec_id", "source_table", (F.col("pos0") + 1).cast("int").alias("position"),
             F.trim("raw_name").alias("spec_name"))
    s = src.alias("s")
    resolved = listed.alias("l").join(
        s,
        (F.col("l.source_table") == F.col("s.table_name")) & (F.lower("l.spec_name") == F.lower("s.column_name")),
        "left",
    ).select(
        "l.spec_id",
        "l.position",
        "l.spec_name",
        F.coalesce(F.col("s.column_name"), F.col("l.spec_name")).alias("column_name"),
        F.col("s.data_type").alias("data_type"),
    )

    w = Window.partitionBy("spec_id").orderBy("ordinal_position", "column_name")
    expanded = star.select("spec_id", "source_table").join(
        src.withColumnRenamed("table_name", "source_table"), "source_table"
    ).select(
        "spec_id",
        F.row_number().over(w).cast("int").alias("position"),
        F.col("column_name").alias("spec_name"),
        "column_name",
        "data_type",
    )
    return resolved.unionByName(expanded)


def resolve_spec_columns(specs: DataFrame, catalog: DataFrame) -> DataFrame:
    """The ordered columns and types each spec will move (spec_id, position, column_name, data_type)."""
    return selected_columns(specs, catalog).select("spec_id", "position", "column_name", "data_type")


def split_key_detection(specs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each spec's parallel-read key: the given one, else the first integral column named like an id.

    Rule order: exactly ``id``, then ending in ``_id``, then containing ``key``
    (any case), each in selection order; null when parallelism <= 1 or none fits.
    """
    sel = selected_columns(specs, catalog)
    low = F.lower("column_name")
    rule = (
        F.when(low == F.lit("id"), F.lit(1))
        .when(low.endswith("_id"), F.lit(2))
        .when(low.contains("key"), F.lit(3))
    )
    candidates = (
        sel.where(F.lower("data_type").isin(*INTEGRAL_TYPE_NAMES))
        .withColumn("rule", rule)
        .where(F.col("rule").isNotNull())
        .groupBy("spec_id")
        .agg(F.min(F.struct("rule", "position", "column_name")).alias("best"))
        .select("spec_id", F.col("best.column_name").alias("detected"))
    )
    src = _catalog_side(catalog, "source").select(F.col("table_name").alias("source_table")).distinct()
    given = blank_to_null(F.trim("split_column"))
    return (
        specs.join(src, "source_table", "left_semi")
        .join(candidates, "spec_id", "left")
        .select(
            "spec_id",
            F.when(given.isNotNull(), given)
            .when(F.coalesce(F.col("parallelism"), F.lit(1)) <= 1, F.lit(None).cast("string"))
            .otherwise(F.col("detected"))
            .alias("split_column"),
        )
    )


def schema_check_report(specs: DataFrame, catalog: DataFrame, case_sensitive: bool = False) -> DataFrame:
    """The load gate per spec, from catalog listings: passed, missing and extra columns.

    Passed when the target is absent, or no selected column is missing from it and,
    for an append, the target has no column outside the selection. Arrays are
    sorted ascending; types are not compared.
    """
    fold = (lambda c: c) if case_sensitive else F.lower
    sel = selected_columns(specs, catalog).select("spec_id", "spec_name")
    tgt = _catalog_side(catalog, "target").select(
        F.col("table_name").alias("target_table"), F.col("column_name").alias("target_name")
    )
    spec_targets = specs.join(
        _catalog_side(catalog, "source").select(F.col("table_name").alias("source_table")).distinct(),
        "source_table",
        "left_semi",
    ).select("spec_id", "target_table", normalized_mode("write_mode").alias("mode"))
    exists = spec_targets.join(tgt.select("target_table").distinct().withColumn("target_exists", F.lit(True)),
                               "target_table", "left").fillna(False, ["target_exists"])

    target_cols = exists.where("target_exists").join(tgt, "target_table").select("spec_id", "target_name")
    missing = (
        sel.join(exists.where("target_exists").select("spec_id"), "spec_id", "left_semi").alias("s")
        .join(target_cols.alias("t"),
              (F.col("s.spec_id") == F.col("t.spec_id")) & (fold(F.col("s.spec_name")) == fold(F.col("t.target_name"))),
              "left_anti")
        .groupBy("spec_id").agg(F.array_sort(F.collect_list("spec_name")).alias("missing_columns"))
    )
    extra = (
        target_cols.alias("t")
        .join(sel.alias("s"),
              (F.col("s.spec_id") == F.col("t.spec_id")) & (fold(F.col("s.spec_name")) == fold(F.col("t.target_name"))),
              "left_anti")
        .groupBy("spec_id").agg(F.array_sort(F.collect_list("target_name")).alias("extra_columns"))
    )
    empty = F.array().cast("array<string>")
    out = (
        exists.join(missing, "spec_id", "left").join(extra, "spec_id", "left")
        .select(
            "spec_id",
            "target_exists",
            "mode",
            F.coalesce("missing_columns", empty).alias("missing_columns"),
            F.coalesce("extra_columns", empty).alias("extra_columns"),
        )
    )
    passed = (~F.col("target_exists")) | (
        (F.size("missing_columns") == 0) & ((F.col("mode") != F.lit("append")) | (F.size("extra_columns") == 0))
    )
    return out.select("spec_id", "target_exists", passed.alias("passed"), "missing_columns", "extra_columns")


def spec_validation(specs: DataFrame, endpoints: DataFrame, catalog: DataFrame) -> DataFrame:
    """Normalise every spec and list its problems before any I/O.

    Problem codes: unknown_write_mode, unknown_source_table, unknown_endpoint,
    kerberos_without_principal, partition_not_selected, partition_covers_all_columns.
    Partition checks are skipped for unknown sources.
    """
    src_tables = _catalog_side(catalog, "source").select(F.col("table_name").alias("source_table")).distinct()
    sel = (
        selected_columns(specs, catalog)
        .groupBy("spec_id")
        .agg(F.collect_set(F.lower("spec_name")).alias("selected"))
    )
    ep = endpoints.select(
        F.col("endpoint_name"),
        (F.coalesce(F.col("kerberos_enabled"), F.lit(False)) & blank_to_null(F.col("principal")).isNull()).alias(
            "kerberos_bad"
        ),
    )
    s_ep = ep.select(F.col("endpoint_name").alias("source_endpoint"), F.col("kerberos_bad").alias("src_bad"),
                     F.lit(True).alias("src_known"))
    t_ep = ep.select(F.col("endpoint_name").alias("target_endpoint"), F.col("kerberos_bad").alias("tgt_bad"),
                     F.lit(True).alias("tgt_known"))
    base = (
        specs.join(src_tables.withColumn("source_known", F.lit(True)), "source_table", "left")
        .join(s_ep, "source_endpoint", "left")
        .join(t_ep, "target_endpoint", "left")
        .join(sel, "spec_id", "left")
        .withColumn("mode_n", normalized_mode("write_mode"))
        .withColumn("parts", F.transform(F.coalesce("partition_by", F.array().cast("array<string>")), lambda x: F.trim(x)))
    )
    parts_low = F.transform("parts", lambda x: F.lower(x))
    known_src = F.coalesce(F.col("source_known"), F.lit(False))
    selected = F.coalesce(F.col("selected"), F.array().cast("array<string>"))
    codes = F.array(
        F.when(~F.col("mode_n").isin(*WRITE_MODES), F.lit("unknown_write_mode")),
        F.when(~known_src, F.lit("unknown_source_table")),
        F.when(F.col("src_known").isNull() | F.col("tgt_known").isNull(), F.lit("unknown_endpoint")),
        F.when(F.coalesce(F.col("src_bad"), F.lit(False)) | F.coalesce(F.col("tgt_bad"), F.lit(False)),
               F.lit("kerberos_without_principal")),
        F.when(known_src & F.exists(parts_low, lambda p: ~F.array_contains(selected, p)),
               F.lit("partition_not_selected")),
        F.when(known_src & (F.size("parts") > 0) & F.forall(selected, lambda s: F.array_contains(parts_low, s)),
               F.lit("partition_covers_all_columns")),
    )
    problems = F.array_sort(F.array_distinct(F.filter(codes, lambda c: c.isNotNull())))
    return base.select(
        "spec_id",
        F.col("mode_n").alias("write_mode"),
        blank_to_null("filter_condition").alias("filter_condition"),
        F.col("parts").alias("partition_by"),
        (F.size(problems) == 0).alias("valid"),
        problems.alias("problems"),
    )


def schema_drift_report(specs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per spec and column, how the target's schema differs from the source's.

    Status: missing_in_target, extra_in_target, retyped (types differ ignoring
    case), recased (same type, name differs in case) or same.
    """
    src = _catalog_side(catalog, "source").select(
        F.col("table_name").alias("source_table"), F.col("column_name").alias("s_name"), F.col("data_type").alias("s_type")
    )
    tgt = _catalog_side(catalog, "target").select(
        F.col("table_name").alias("target_table"), F.col("column_name").alias("t_name"), F.col("data_type").alias("t_type")
    )
    pairs = (
        specs.select("spec_id", "source_table", "target_table")
        .join(src.select("source_table").distinct(), "source_table", "left_semi")
        .join(tgt.select("target_table").distinct(), "target_table", "left_semi")
    )
    s_cols = pairs.join(src, "source_table").select("spec_id", "s_name", "s_type", F.lower("s_name").alias("k"))
    t_cols = pairs.join(tgt, "target_table").select("spec_id", "t_name", "t_type", F.lower("t_name").alias("k"))
    joined = s_cols.join(t_cols, ["spec_id", "k"], "full_outer")
    status = (
        F.when(F.col("t_name").isNull(), F.lit("missing_in_target"))
        .when(F.col("s_name").isNull(), F.lit("extra_in_target"))
        .when(F.lower("s_type") != F.lower("t_type"), F.lit("retyped"))
        .when(F.col("s_name") != F.col("t_name"), F.lit("recased"))
        .otherwise(F.lit("same"))
    )
    return joined.select(
        "spec_id",
        F.coalesce("s_name", "t_name").alias("column_name"),
        F.col("s_type").alias("source_type"),
        F.col("t_type").alias("target_type"),
        status.alias("status"),
    )


def partition_column_cardinality(spark: SparkSession, specs: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """Partitions each partition column would create over each spec's filtered source.

    ``sources`` maps source table names to DataFrames. Filters are Spark SQL,
    analysed in a UTC session. One aggregate per spec over its filtered source:
    distinct values (null counted as one) and rows in the null partition.
    Specs are configuration, so they are read to the driver to plan the jobs.
    """
    plans = []
    rows = specs.select("spec_id", "source_table", "filter_condition", "partition_by").collect()
    with session_settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        for r in rows:
            df = sources.get(r["source_table"])
            if df is None or not r["partition_by"]:
                continue
            by_key = {c.lower(): c for c in df.columns}
            parts = [p.strip() for p in r["partition_by"] if p.strip().lower() in by_key]
            if not parts:
                continue
            cond = clean_filter(r["filter_condition"])
            try:
                filtered = df if cond is None else df.where(cond)
            except AnalysisException as e:
                raise SpecError(f"spec {r['spec_id']}: the filter {cond!r} does not fit {r['source_table']}") from e
            aggs = []
            for p in dict.fromkeys(parts):
                c = F.col(by_key[p.lower()])
                aggs += [
                    (F.count_distinct(c) + F.max(F.when(c.isNull(), 1).otherwise(0))).alias(f"d_{len(aggs)}"),
                    F.count_if(c.isNull()).alias(f"n_{len(aggs)}"),
                ]
            agg = filtered.agg(*aggs)
            names = list(dict.fromkeys(parts))
            stacked = agg.select(
                F.explode(
                    F.array(
                        *[
                            F.struct(
                                F.lit(n).alias("partition_column"),
                                F.coalesce(F.col(f"d_{2 * i}"), F.lit(0)).cast("bigint").alias("distinct_values"),
                                F.col(f"n_{2 * i}").cast("bigint").alias("null_rows"),
                            )
                            for i, n in enumerate(names)
                        ]
                    )
                ).alias("x")
            ).select(F.lit(r["spec_id"]).cast("bigint").alias("spec_id"), "x.*")
            plans.append(stacked)
    if not plans:
        return spark.createDataFrame([], "spec_id bigint, partition_column string, distinct_values bigint, null_rows bigint")
    out = plans[0]
    for p in plans[1:]:
        out = out.unionByName(p)
    return out


# Entry points over a folder of tables -------------------------------------------------

SOURCE_TABLES = ("customer_transactions", "customer_profiles", "product_catalog")


def _config(spark: SparkSession, folder: str):
    return (
        read_table(spark, folder, "transfer_specs"),
        read_table(spark, folder, "endpoints"),
        read_table(spark, folder, "catalog_columns"),
    )


def spec_validation_at(spark: SparkSession, folder: str) -> DataFrame:
    specs, endpoints, catalog = _config(spark, folder)
    return spec_validation(specs, endpoints, catalog)


def resolve_spec_columns_at(spark: SparkSession, folder: str) -> DataFrame:
    specs, _, catalog = _config(spark, folder)
    return resolve_spec_columns(specs, catalog)


def split_key_detection_at(spark: SparkSession, folder: str) -> DataFrame:
    specs, _, catalog = _config(spark, folder)
    return split_key_detection(specs, catalog)


def schema_check_at(spark: SparkSession, folder: str) -> DataFrame:
    specs, _, catalog = _config(spark, folder)
    return schema_check_report(specs, catalog)


def schema_drift_report_at(spark: SparkSession, folder: str) -> DataFrame:
    specs, _, catalog = _config(spark, folder)
    return schema_drift_report(specs, catalog)


def partition_column_cardinality_at(spark: SparkSession, folder: str) -> DataFrame:
    specs = read_table(spark, folder, "transfer_specs")
    sources = {t: read_table(spark, folder, t) for t in SOURCE_TABLES}
    return partition_column_cardinality(spark, specs, sources)


# Reference SQL (DuckDB) ------------------------------------------------------------------

_STAR = "(len(columns) = 0 OR list_contains(list_transform(columns, lambda x: trim(x)), '*'))"
_MODE = (
    "coalesce(CASE lower(trim(write_mode)) WHEN 'error' THEN 'errorifexists' "
    "ELSE lower(trim(write_mode)) END, 'overwrite')"
)

_SELECTED_SQL = f"""
src AS (
  SELECT DISTINCT table_name, column_name, data_type, ordinal_position FROM catalog_columns WHERE catalog = 'source'
),
known AS (SELECT * FROM transfer_specs WHERE source_table IN (SELECT table_name FROM src)),
listed AS (
  SELECT spec_id, source_table, position, trim(columns[position]) AS spec_name FROM (
    SELECT spec_id, source_table, columns, unnest(range(1, len(columns) + 1)) AS position
    FROM known WHERE NOT {_STAR})
),
sel AS (
  SELECT l.spec_id, CAST(l.position AS INTEGER) AS position, l.spec_name,
         coalesce(s.column_name, l.spec_name) AS column_name, s.data_type
  FROM listed l LEFT JOIN src s ON s.table_name = l.source_table AND lower(s.column_name) = lower(l.spec_name)
  UNION ALL
  SELECT k.spec_id, CAST(row_number() OVER (PARTITION BY k.spec_id ORDER BY s.ordinal_position, s.column_name) AS INTEGER),
         s.column_name, s.column_name, s.data_type
  FROM known k JOIN src s ON s.table_name = k.source_table WHERE {_STAR.replace('columns', 'k.columns')}
)"""

RESOLVE_SPEC_COLUMNS_SQL = f"""
WITH {_SELECTED_SQL}
SELECT spec_id, position, column_name, data_type FROM sel
"""

SPLIT_KEY_DETECTION_SQL = f"""
WITH {_SELECTED_SQL},
cand AS (
  SELECT spec_id, column_name, position,
         CASE WHEN lower(column_name) = 'id' THEN 1
              WHEN ends_with(lower(column_name), '_id') THEN 2
              WHEN contains(lower(column_name), 'key') THEN 3 END AS rule
  FROM sel WHERE lower(data_type) IN ('tinyint', 'smallint', 'int', 'integer', 'bigint', 'byte', 'short', 'long')
),
best AS (
  SELECT spec_id, arg_min(column_name, rule * 1000000 + position) AS detected
  FROM cand WHERE rule IS NOT NULL GROUP BY spec_id
)
SELECT k.spec_id,
       CASE WHEN k.split_column IS NOT NULL AND trim(k.split_column) <> '' THEN trim(k.split_column)
            WHEN coalesce(k.parallelism, 1) <= 1 THEN NULL
            ELSE b.detected END AS split_column
FROM known k LEFT JOIN best b USING (spec_id)
"""

SCHEMA_CHECK_SQL = f"""
WITH {_SELECTED_SQL},
tgt AS (SELECT DISTINCT table_name, column_name FROM catalog_columns WHERE catalog = 'target'),
te AS (
  SELECT spec_id, target_table, target_table IN (SELECT table_name FROM tgt) AS target_exists, {_MODE} AS mode
  FROM known
),
miss AS (
  SELECT te.spec_id, list_sort(list(sel.spec_name)) AS m
  FROM te JOIN sel USING (spec_id)
  WHERE te.target_exists AND NOT EXISTS (
    SELECT 1 FROM tgt WHERE tgt.table_name = te.target_table AND lower(tgt.column_name) = lower(sel.spec_name))
  GROUP BY te.spec_id
),
extra AS (
  SELECT te.spec_id, list_sort(list(tgt.column_name)) AS e
  FROM te JOIN tgt ON tgt.table_name = te.target_table
  WHERE NOT EXISTS (SELECT 1 FROM sel WHERE sel.spec_id = te.spec_id AND lower(sel.spec_name) = lower(tgt.column_name))
  GROUP BY te.spec_id
)
SELECT te.spec_id, te.target_exists,
       NOT te.target_exists OR (len(coalesce(m, [])) = 0 AND (te.mode <> 'append' OR len(coalesce(e, [])) = 0)) AS passed,
       coalesce(m, []::VARCHAR[]) AS missing_columns, coalesce(e, []::VARCHAR[]) AS extra_columns
FROM te LEFT JOIN miss USING (spec_id) LEFT JOIN extra USING (spec_id)
"""

SPEC_VALIDATION_SQL = f"""
WITH {_SELECTED_SQL},
chosen AS (SELECT spec_id, list(DISTINCT lower(spec_name)) AS selected FROM sel GROUP BY spec_id),
ep AS (
  SELECT endpoint_name, coalesce(kerberos_enabled, false) AND (principal IS NULL OR trim(principal) = '') AS bad
  FROM endpoints
),
p AS (
  SELECT s.spec_id, {_MODE} AS mode_n, s.filter_condition,
         list_transform(s.partition_by, lambda x: trim(x)) AS parts,
         s.source_table IN (SELECT table_name FROM src) AS known_src,
         se.endpoint_name IS NOT NULL AS sk, te.endpoint_name IS NOT NULL AS tk,
         coalesce(se.bad, false) OR coalesce(te.bad, false) AS kb,
         coalesce(c.selected, []::VARCHAR[]) AS selected
  FROM transfer_specs s
  LEFT JOIN ep se ON se.endpoint_name = s.source_endpoint
  LEFT JOIN ep te ON te.endpoint_name = s.target_endpoint
  LEFT JOIN chosen c USING (spec_id)
),
q AS (
  SELECT *, list_sort(list_filter([
    CASE WHEN mode_n NOT IN ('overwrite', 'append', 'ignore', 'errorifexists') THEN 'unknown_write_mode' END,
    CASE WHEN NOT known_src THEN 'unknown_source_table' END,
    CASE WHEN NOT sk OR NOT tk THEN 'unknown_endpoint' END,
    CASE WHEN kb THEN 'kerberos_without_principal' END,
    CASE WHEN known_src AND len(list_filter(parts, lambda x: NOT list_contains(selected, lower(x)))) > 0
         THEN 'partition_not_selected' END,
    CASE WHEN known_src AND len(parts) > 0
          AND len(list_filter(selected, lambda x: NOT list_contains(list_transform(parts, lambda y: lower(y)), x))) = 0
         THEN 'partition_covers_all_columns' END
  ], lambda x: x IS NOT NULL)) AS problems
  FROM p
)
SELECT spec_id, mode_n AS write_mode,
       CASE WHEN filter_condition IS NULL OR trim(filter_condition) = '' THEN NULL ELSE filter_condition END
         AS filter_condition,
       parts AS partition_by, len(problems) = 0 AS valid, problems
FROM q
"""

SCHEMA_DRIFT_REPORT_SQL = """
WITH src AS (SELECT DISTINCT table_name, column_name, data_type FROM catalog_columns WHERE catalog = 'source'),
tgt AS (SELECT DISTINCT table_name, column_name, data_type FROM catalog_columns WHERE catalog = 'target'),
p AS (
  SELECT spec_id, source_table, target_table FROM transfer_specs
  WHERE source_table IN (SELECT table_name FROM src) AND target_table IN (SELECT table_name FROM tgt)
),
sc AS (SELECT p.spec_id, s.column_name AS s_name, s.data_type AS s_type, lower(s.column_name) AS k
       FROM p JOIN src s ON s.table_name = p.source_table),
tc AS (SELECT p.spec_id, t.column_name AS t_name, t.data_type AS t_type, lower(t.column_name) AS k
       FROM p JOIN tgt t ON t.table_name = p.target_table)
SELECT coalesce(sc.spec_id, tc.spec_id) AS spec_id, coalesce(s_name, t_name) AS column_name,
       s_type AS source_type, t_type AS target_type,
       CASE WHEN t_name IS NULL THEN 'missing_in_target' WHEN s_name IS NULL THEN 'extra_in_target'
            WHEN lower(s_type) <> lower(t_type) THEN 'retyped' WHEN s_name <> t_name THEN 'recased'
            ELSE 'same' END AS status
FROM sc FULL OUTER JOIN tc ON sc.spec_id = tc.spec_id AND sc.k = tc.k
"""

# The partitioned specs of the stored configuration over the three source tables:
# (spec id, source table, partition column, filter in DuckDB syntax).
_PARTITIONED_SPECS = (
    (1001, "customer_transactions", "transaction_date",
     "region = 'REGION_B' AND transaction_date >= DATE '2024-01-01'"),
    (1004, "customer_transactions", "transaction_date", "transaction_date >= DATE '2024-01-01' AND region = 'B'"),
    (1005, "customer_transactions", "region", "TRUE"),
    (1008, "customer_transactions", "transaction_date", "loaded_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00'"),
    (1009, "customer_transactions", "transaction_date", "loaded_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00'"),
    (1010, "customer_profiles", "region", "TRUE"),
    (1011, "customer_profiles", "customer_id", "TRUE"),
    (1011, "customer_profiles", "email", "TRUE"),
    (1019, "product_catalog", "category", "is_active = true"),
    (1020, "product_catalog", "category", "is_active = false"),
)

PARTITION_COLUMN_CARDINALITY_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({sid} AS BIGINT) AS spec_id, '{col}' AS partition_column, "
    f"CAST(count(DISTINCT {col}) + coalesce(max(CASE WHEN {col} IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) "
    f"AS distinct_values, CAST(count(*) FILTER (WHERE {col} IS NULL) AS BIGINT) AS null_rows "
    f"FROM {table} WHERE {cond}"
    for sid, table, col, cond in _PARTITIONED_SPECS
)
