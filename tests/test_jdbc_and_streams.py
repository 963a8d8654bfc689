"""JDBC split reads against an in-process Derby database, and stream restarts."""

from __future__ import annotations

import uuid

import pytest
from ferrylane.session import scratch_path
from ferrylane.sources import jdbc
from ferrylane.spec import SpecError
from ferrylane.streaming import streams

DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


@pytest.fixture(scope="module")
def derby(spark):
    """A Derby database in this JVM with table T(K bigint, V varchar, P varchar)."""
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]}"
    data = [(None, "null key", "a"), (-5, "negative", "a"), (1, "one", "b"), (2, "two", "b"), (2, "two", "b"),
            (1000, "sparse", "c"), (7, "pad ", "c ")]
    conn = spark.sparkContext._jvm.java.sql.DriverManager.getConnection(f"{url};create=true")
    try:
        st = conn.createStatement()
        st.execute("CREATE TABLE T (K BIGINT, V VARCHAR(40), P VARCHAR(10))")
        for k, v, p in data:
            key = "NULL" if k is None else str(k)
            st.execute(f"INSERT INTO T VALUES ({key}, '{v}', '{p}')")
    finally:
        conn.close()
    return jdbc.JdbcSource(url, {"driver": DRIVER}), data


def as_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_single_connection_read_projects_and_filters_at_source(spark, derby):
    src, data = derby
    df = jdbc.jdbc_scan(spark, src, "T", ["k", "v"], "p = 'b'")
    assert df.rdd.getNumPartitions() == 1 and df.columns == ["k", "v"]
    assert as_rows(df) == [(1, "one"), (2, "two"), (2, "two")]


def test_exact_string_comparison_survives_pad_space_databases(spark, derby):
    src, _ = derby
    # Derby's VARCHAR comparison ignores trailing blanks; the Spark-side recheck keeps 'c ' out.
    assert as_rows(jdbc.jdbc_scan(spark, src, "T", ["k", "p"], "p = 'c'")) == [(1000, "c")]


def test_expressions_are_computed_by_the_source_in_every_read(spark, derby):
    src, data = derby
    columns = ["k * 2 AS twice", "UPPER(p) AS v", "v AS p", "CAST(k AS INTEGER)"]
    reads = [
        jdbc.jdbc_scan(spark, src, "T", columns, "p = 'c' OR k = 2"),
        jdbc.jdbc_range_scan(spark, src, "T", columns, "p = 'c' OR k = 2", "k", 0, 1000, 3),
        jdbc.jdbc_predicate_scan(spark, src, "T", columns, "p = 'c' OR k = 2", ["k < 500", "k >= 500"]),
        jdbc.auto_split_scan(spark, src, "T", columns, "p = 'c' OR k = 2", 3, "k"),
        jdbc.auto_split_scan(spark, src, "T", columns, "p = 'c' OR k = 2", 3),
        jdbc.jdbc_balanced_scan(spark, src, "T", columns, "p = 'c' OR k = 2", "k", 3),
    ]
    for df in reads:
        assert df.columns == ["twice", "v", "p", "CAST(k AS INTEGER)"]
        assert as_rows(df) == sorted([(4, "B", "two", 2)] * 2 + [(2000, "C", "sparse", 1000)], key=repr)


def test_a_filter_returns_the_same_rows_whatever_is_selected(spark, derby):
    src, _ = derby
    reads = [
        jdbc.jdbc_scan(spark, src, "T", ["v"], "p = 'c'"),
        jdbc.jdbc_range_scan(spark, src, "T", ["v"], "p = 'c'", "k", 0, 1000, 3),
        jdbc.jdbc_predicate_scan(spark, src, "T", ["v"], "p = 'c'", ["k < 500", "k >= 500"]),
        jdbc.auto_split_scan(spark, src, "T", ["v"], "p = 'c'", 3, "k"),
        jdbc.jdbc_balanced_scan(spark, src, "T", ["v"], "p = 'c'", "k", 3),
    ]
    assert [as_rows(df) for df in reads] == [[("sparse",)]] * 5


def test_a_balanced_read_returns_every_row_once_in_one_task_per_range(spark, derby):
    src, data = derby
    df = jdbc.jdbc_balanced_scan(spark, src, "T", ["k", "v"], None, "k", 3)
    assert df.rdd.getNumPartitions() == 3
    assert as_rows(df) == sorted(((k, v) for k, v, _ in data), key=repr)
    assert jdbc.jdbc_balanced_scan(spark, src, "T", ["v"], "p = 'none'", "k", 3).count() == 0
    assert jdbc.jdbc_row_count(spark, src, "T", "k > 1") == 4


def test_reads_split_on_dates_and_timestamps(spark):
    url = f"jdbc:derby:memory:d{uuid.uuid4().hex[:8]}"
    conn = spark.sparkContext._jvm.java.sql.DriverManager.getConnection(f"{url};create=true")
    try:
        st = conn.createStatement()
        st.execute("CREATE TABLE D (N INT, DAY_ DATE, AT_ TIMESTAMP)")
        for n in range(1, 10):
            st.execute(f"INSERT INTO D VALUES ({n}, '2024-01-0{n}', '2024-01-0{n} 12:00:00')")
    finally:
        conn.close()
    src = jdbc.JdbcSource(url, {"driver": DRIVER})
    for key in ("day_", "at_"):
        df = jdbc.auto_split_scan(spark, src, "D", ["n"], None, 3, key)
        assert df.rdd.getNumPartitions() == 3 and as_rows(df) == [(n,) for n in range(1, 10)]


@pytest.mark.parametrize("bounds,splits", [((1, 2), 4), ((-100, 5000), 3), ((3, 3), 5), ((0, 1000), 20)])
def test_range_splits_equal_the_single_read_whatever_the_bounds(spark, derby, bounds, splits):
    src, _ = derby
    single = as_rows(jdbc.jdbc_scan(spark, src, "T", ["k", "v"], None))
    ranged = jdbc.jdbc_range_scan(spark, src, "T", ["k", "v"], None, "k", bounds[0], bounds[1], splits)
    assert as_rows(ranged) == single


def test_range_split_rejects_inverted_bounds(spark, derby):
    src, _ = derby
    with pytest.raises(ValueError):
        jdbc.jdbc_range_scan(spark, src, "T", ["k"], None, "k", 5, 1, 2)


def test_predicate_splits_repeat_overlaps_and_lose_gaps(spark, derby):
    src, _ = derby
    df = jdbc.jdbc_predicate_scan(spark, src, "T", ["k"], None, ["k < 2", "k >= 1 AND k < 100"])
    assert df.rdd.getNumPartitions() == 2
    assert as_rows(df) == [(-5,), (1,), (1,), (2,), (2,), (7,)]
    with pytest.raises(ValueError):
        jdbc.jdbc_predicate_scan(spark, src, "T", ["k"], None, [])


def test_auto_split_picks_a_key_and_falls_back_without_rows(spark, derby):
    src, _ = derby
    df = jdbc.auto_split_scan(spark, src, "T", ["k", "v"], None, parallelism=4, split_column=" k ")
    assert df.rdd.getNumPartitions() == 4 and df.count() == 7
    empty = jdbc.auto_split_scan(spark, src, "T", ["k", "v"], "k > 99999", parallelism=4, split_column="k")
    assert empty.rdd.getNumPartitions() == 1 and empty.count() == 0
    # No column is named like an id or key, so the read stays on one connection.
    no_key = jdbc.auto_split_scan(spark, src, "T", ["k", "v", "p"], None, parallelism=4)
    assert no_key.rdd.getNumPartitions() == 1 and no_key.count() == 7


def test_hive2_urls_are_refused_before_connecting(spark):
    # A made-up host for the test; nothing is contacted.
    src = jdbc.JdbcSource("jdbc:hive2://warehouse.invalid:10000/default")
    with pytest.raises(SpecError):
        jdbc.jdbc_scan(spark, src, "t", ["a"], None)


def test_incremental_stream_restarts_without_loss_or_repeats(spark):
    source_dir = scratch_path(spark, "arrivals")
    target, checkpoint = scratch_path(spark, "landed"), scratch_path(spark, "progress")
    schema = "id bigint, region string, day date"

    def arrive(rows, name):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{source_dir}/{name}")

    def run():
        src = streams.file_stream(spark, f"{source_dir}/*", spark.createDataFrame([], schema).schema)
        q = streams.incremental_transfer(spark, src, target, checkpoint, "region = 'B'", ["id", "day"], ["day"])
        streams.run_until_drained(q)

    import datetime as dt

    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    arrive([(1, "B", d1), (2, "A", d1), (1, "B", d1)], "batch1")
    run()
    run()
    arrive([(3, "B", d2), (4, "B ", d2)], "batch2")
    run()
    got = sorted(tuple(r) for r in spark.read.parquet(target).select("id", "day").collect())
    assert got == [(1, d1), (1, d1), (3, d2)]


def test_daily_counts_close_days_after_the_lateness_allowance(spark):
    import datetime as dt

    source_dir = scratch_path(spark, "days")
    out, checkpoint = scratch_path(spark, "counts"), scratch_path(spark, "counts_cp")
    schema = "id bigint, day date"
    rows = [(i, dt.date(2024, 1, 1) + dt.timedelta(days=i % 10)) for i in range(100)]
    spark.createDataFrame(rows, schema).write.parquet(f"{source_dir}/one")
    src = streams.file_stream(spark, f"{source_dir}/*", spark.createDataFrame([], schema).schema)
    streams.run_until_drained(streams.daily_counts_with_lateness(src, "day", out, checkpoint, 2))
    got = {r.day: r.row_count for r in spark.read.parquet(out).collect()}
    # The latest day seen is Jan 10, so days up to Jan 7 are closed and emitted.
    assert got and all(v == 10 for v in got.values()) and max(got) <= dt.date(2024, 1, 8)


def test_a_stored_table_streams_alike_as_one_file_and_as_a_folder(spark, small_dir):
    from ferrylane.session import read_table

    folder = scratch_path(spark, "tables")
    read_table(spark, small_dir, "transfer_audit_log").repartition(3).write.parquet(f"{folder}/transfer_audit_log.parquet")
    read_table(spark, small_dir, "customer_transactions").repartition(3).write.parquet(f"{folder}/customer_transactions.parquet")
    for query in (streams.streaming_audit_stats_at, streams.streaming_incremental_transfer_at, streams.streaming_late_window_counts_at):
        one, several = as_rows(query(spark, small_dir)), as_rows(query(spark, folder))
        assert one and one == several


def test_day_counts_do_not_depend_on_the_session_time_zone(spark, small_dir):
    from ferrylane.session import session_settings

    here = as_rows(streams.streaming_late_window_counts_at(spark, small_dir))
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert as_rows(streams.streaming_late_window_counts_at(spark, small_dir)) == here
