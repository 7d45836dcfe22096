"""Small made-up rows with expected results written out by hand."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from tests.helpers import rows_of
from wavelake.functions import parse_compact_timestamp, parse_usage_hour, sum_slots, volume_add, volume_sum
from wavelake.operators.keyed import upsert
from wavelake.operators.quality import segment_5g_volume, unregistered_subscribers, usage_duplicate_summary
from wavelake.operators.usage import promote_5g

LARGEST = 2**63 - 1


def test_totals_stay_in_the_64_bit_range(spark):
    df = spark.createDataFrame([("a", LARGEST), ("a", 1), ("b", 2), ("b", None), ("c", None)], "k string, v bigint")
    assert rows_of(df.groupBy("k").agg(volume_sum("v"))) == [("a", LARGEST), ("b", 2), ("c", None)]
    pairs = spark.createDataFrame([(LARGEST, 1), (1, 2), (None, 2)], "a bigint, b bigint")
    assert [r[0] for r in pairs.select(volume_add(F.col("a"), F.col("b"))).collect()] == [LARGEST, 3, None]
    slots = spark.createDataFrame([(str(LARGEST), "5,00"), ("3", "?")], "v0 string, v1 string")
    assert [r[0] for r in slots.select(sum_slots("v", 2)).collect()] == [LARGEST, 3]


def test_usage_times_have_no_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    df = spark.createDataFrame([("2026-03-29 02:30:00", "20260329023000"), ("2026-13-01 00:00:00", "x")], "a string, b string")
    try:
        # Clocks in Paris skip this hour.
        spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
        got = [tuple(r) for r in df.select(parse_usage_hour("a"), parse_compact_timestamp("b")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [(datetime.datetime(2026, 3, 29, 2), datetime.datetime(2026, 3, 29, 2, 30)), (None, None)]


def test_duplicates_compare_stored_text(spark):
    rows = [("f", "?"), ("f", None), ("f", None), ("f", "null"), ("?", ""), (None, "a"), (None, "a")]
    df = spark.createDataFrame(rows, "file_id string, x string")
    got = rows_of(usage_duplicate_summary(df, df.limit(0)))
    assert got == [("5g", "?", 1, 1, 0), ("5g", "f", 4, 3, 1), ("5g", None, 2, 1, 1)]


def test_upsert_replaces_by_key_and_keeps_the_rest(spark):
    schema = "id string, v string"
    current = spark.createDataFrame([("a", "old"), ("a", "older"), ("b", "x"), ("b", "x"), (None, "n")], schema)
    incoming = spark.createDataFrame([("a", "new", 2), ("a", "stale", 1), ("c", None, 1), (None, "m", 1)], schema + ", o int")
    got = rows_of(upsert(current, incoming, ["id"], ["o"]))
    assert got == rows_of(spark.createDataFrame(
        [("a", "new"), ("b", "x"), ("b", "x"), ("c", None), (None, "m"), (None, "n")], schema))


def test_records_of_one_sim_are_promoted_in_many_tasks(spark):
    usage = spark.range(400).select(
        F.when(F.col("id") < 300, "hot").when(F.col("id") < 399, "cold").alias("servedimsi"),
        F.col("id").alias("uplink_vol"), F.lit("4G").alias("line_type"))
    members = spark.createDataFrame([("hot",), (None,)], "servedimsi string")
    promoted = promote_5g(usage, members)
    assert promoted.columns == usage.columns
    counts = rows_of(promoted.groupBy("servedimsi", "line_type").count())
    assert counts == [("cold", "4G", 99), ("hot", "5G", 300), (None, "4G", 1)]


def test_usage_meets_parties_once_per_number(spark):
    classified = spark.createDataFrame(
        [("5g", "accepted", "i1", "06", 5), ("5g", "accepted", "i1", "06", 7), ("5g", "accepted", "i2", "07", 1),
         ("5g", "accepted", "i1", None, 2), ("legacy", "accepted", "i3", "08", 9), ("5g", "header", "h", "09", 0)],
        "feed string, reason string, servedimsi string, servedmsisdn string, volume bigint")
    party = spark.createDataFrame(
        [("2", "06", "GOLD"), ("1", "06", None), ("3", "08", "GOLD")], "Id string, msisdn string, segmentation_category string")
    assert rows_of(segment_5g_volume(classified, party)) == [("NO_PARTY", 2, 2, 3), ("UNKNOWN", 2, 1, 12)]
    assert rows_of(unregistered_subscribers(classified, party)) == [("07", 1, 1)]
