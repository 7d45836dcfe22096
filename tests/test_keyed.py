"""Keyed-table operations on small made-up tables."""

from __future__ import annotations

from tests.helpers import normalized, rows_of
from wavelake.operators.keyed import precombine, register_table, upsert, upsert_partitioned

SCHEMA = "k string, v string, o bigint"


def test_upsert_replaces_whole_rows_and_keeps_the_rest(spark):
    current = spark.createDataFrame(
        [("a", "old", 1), ("a", "old2", 2), ("b", "keep", 1), ("b", "keep", 1), (None, "nullkey", 1)], SCHEMA)
    incoming = spark.createDataFrame([("a", None, 5), ("a", "late", 3), ("c", "new", 1)], SCHEMA)
    got = rows_of(upsert(current, incoming, ["k"], ["o"]))
    assert got == normalized([("a", None, 5), ("b", "keep", 1), ("b", "keep", 1), (None, "nullkey", 1),
                              ("c", "new", 1)])


def test_upsert_twice_equals_once(spark):
    current = spark.createDataFrame([("a", "x", 1), ("b", "y", 1)], SCHEMA)
    incoming = spark.createDataFrame([("a", "z", 2)], SCHEMA)
    once = upsert(current, incoming, ["k"], ["o"])
    assert rows_of(upsert(once, incoming, ["k"], ["o"])) == rows_of(once)


def test_precombine_breaks_ties_by_later_columns(spark):
    df = spark.createDataFrame([("a", "p0", 7), ("a", "p1", 7), ("a", "p2", 3)], SCHEMA)
    got = rows_of(precombine(df.withColumnRenamed("v", "part"), ["k"], ["o", "part"]))
    assert got == [("a", "p1", 7)]


def test_registered_partitions_are_queryable(spark, scratch):
    schema = "k string, v bigint, date string"
    table = f"{scratch}/t"
    for day, rows in (("d1", [("a", 1)]), ("d2", [("a", 2), ("b", 3)])):
        df = spark.createDataFrame([(k, v, day) for k, v in rows], schema)
        upsert_partitioned(spark, df, table, ["k", "date"], "date", [day], ["v"], schema)
    register_table(spark, "keyed_sample", table, schema, "date")
    assert rows_of(spark.sql("SELECT k, v, date FROM keyed_sample")) == normalized(
        [("a", 1, "d1"), ("a", 2, "d2"), ("b", 3, "d2")])
    assert sorted(r[0] for r in spark.sql("SHOW PARTITIONS keyed_sample").collect()) == ["date=d1", "date=d2"]


def test_partitioned_upsert_ignores_rows_outside_its_partitions(spark, scratch):
    schema = "k string, v bigint, date string"
    table = f"{scratch}/t"
    first = spark.createDataFrame([("a", 1, "d1"), ("b", 1, "d2")], schema)
    upsert_partitioned(spark, first, table, ["k"], "date", ["d1", "d2"], ["v"], schema)
    second = spark.createDataFrame([("a", 9, "d1"), ("b", 9, "d2")], schema)
    upsert_partitioned(spark, second, table, ["k"], "date", ["d1"], ["v"], schema)
    got = rows_of(spark.read.schema(schema).parquet(table).select("k", "v", "date"))
    assert got == normalized([("a", 9, "d1"), ("b", 1, "d2")])


def test_registration_adds_only_new_partitions(spark, scratch):
    schema = "k string, v bigint, date string"
    table = f"{scratch}/t"
    for day in ("d1", "d2"):
        df = spark.createDataFrame([("a", 1, day)], schema)
        upsert_partitioned(spark, df, table, ["k"], "date", [day], ["v"], schema)
        register_table(spark, "keyed_daily", table, schema, "date", [day])
    assert sorted(r[0] for r in spark.sql("SHOW PARTITIONS keyed_daily").collect()) == ["date=d1", "date=d2"]
    assert spark.table("keyed_daily").count() == 2
