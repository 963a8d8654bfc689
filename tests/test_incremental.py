"""Loads of newly arrived rows from an in-process Derby database: repeated, failed and stopped runs."""

from __future__ import annotations

import uuid

import pytest
from ferrylane.session import scratch_database
from ferrylane.spec import Endpoint, TableSpec

DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


class Source:
    """A table T (K, P, ARRIVED) whose rows arrive over time."""

    def __init__(self, spark):
        self.url = f"jdbc:derby:memory:i{uuid.uuid4().hex[:8]}"
        self.connect = lambda url: spark.sparkContext._jvm.java.sql.DriverManager.getConnection(url)
        self.run("CREATE TABLE T (K BIGINT, P VARCHAR(10), ARRIVED TIMESTAMP)", ";create=true")
        self.endpoint = Endpoint("shop", "jdbc", url=self.url, options={"driver": DRIVER})

    def run(self, sql, suffix=""):
        connection = self.connect(self.url + suffix)
        try:
            connection.createStatement().execute(sql)
        finally:
            connection.close()

    def arrive(self, *rows):
        for k, p, at in rows:
            self.run(f"INSERT INTO T VALUES ({k}, '{p}', {f"'{at}'" if at else 'NULL'})")


@pytest.fixture
def source(spark):
    source = Source(spark)
    source.arrive((1, "b", "2024-05-01 00:00:00"), (2, "b", "2024-05-01 10:00:00.123456"), (2, "b", "2024-05-01 10:00:00.123456"), (3, "c", "2024-05-09 00:00:00"), (4, "b ", "2024-05-02 00:00:00"))
    return source


SPEC = TableSpec("T", "t", ("k", "p"), "p = 'b'", parallelism=3)


def keys(df):
    return sorted(r["k"] for r in df.collect())


def test_a_dry_run_lets_the_database_count(spark, source):
    from ferrylane.plans.dry_run import dry_run

    endpoints = {"shop": source.endpoint, "lake": Endpoint("lake", "catalog", database=scratch_database(spark, "dry"))}
    planned = dry_run(spark, "job", [TableSpec("T", "t", ("k", "p"), "k > 1", source_endpoint="shop", target_endpoint="lake", spec_id=1)], endpoints)
    assert tuple(planned.first()) == (1, "job", 1, "create", None, 4)
