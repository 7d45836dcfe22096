"""Scalar cleaning rules on hand-picked odd values."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from wavelake.functions import (
    comma_volume,
    dot_volume,
    lenient_bigint,
    lenient_float,
    parse_compact_timestamp,
    parse_usage_time,
    record_key,
    strip_quotes,
    sum_slots,
    wilaya_from_postal,
)


def _one(spark, column, value, kind="string"):
    return spark.createDataFrame([(value,)], f"x {kind}").select(column(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize("text, expected", [
    ("1234", 1234), ("12.50", 12), ("-7", -7), ("+40", 40), ("12.", 12), ("007", 7),
    (" 40", None), ("40 ", None), ("1e3", None), ("0x1F", None), ("12 000", None), ("N/A", None),
    ("-", None), ("", None), (None, None), ("12\n", None), (".5", None), ("99999999999999999999", None),
])
def test_lenient_bigint(spark, text, expected):
    assert _one(spark, lenient_bigint, text) == expected


@pytest.mark.parametrize("text, expected", [
    ("1234.00", 1234), ("12.50", 12), ("+40.00", 40), ("-7.00", -7), (" 435.00", None), ("", None), (None, None),
])
def test_dot_volume(spark, text, expected):
    assert _one(spark, dot_volume, text) == expected


@pytest.mark.parametrize("text, expected", [
    ("1234,00", 1234), ("1,000", 10), ("12,50", 0), ("100,00", 100), (" 40,00", 0), ("+40,00", 40),
    ("-7,00", -7), ("1,00,00", 1), ("", 0), (None, 0), ("N/A", 0),
])
def test_comma_volume(spark, text, expected):
    assert _one(spark, comma_volume, text) == expected


@pytest.mark.parametrize("text, expected", [
    ("36.75", 36.75), (" 3.0 ", 3.0), ("-0.5", -0.5), ("5,41", None), ("N/A", None), ("?", None),
    ("1e3", None), ("NaN", None), ("", None), (".5", 0.5), ("7", 7.0),
])
def test_lenient_float(spark, text, expected):
    assert _one(spark, lenient_float, text) == expected


def test_strip_quotes_and_keys(spark):
    assert _one(spark, strip_quotes, '"a""b"') == "ab"
    df = spark.createDataFrame([("d", "i"), ("d", None)], "d string, i string")
    assert [r[0] for r in df.select(record_key("d", "i")).collect()] == ["d_i", "d"]


@pytest.mark.parametrize("code, expected", [("16000", "16"), ("9", "9"), ("", ""), (None, None)])
def test_wilaya_from_postal(spark, code, expected):
    assert _one(spark, wilaya_from_postal, code) == expected


def test_timestamps(spark):
    assert _one(spark, parse_compact_timestamp, "20260601123000") == datetime.datetime(2026, 6, 1, 12, 30)
    assert _one(spark, parse_compact_timestamp, "2026060112300") is None
    assert _one(spark, parse_compact_timestamp, "20261301123000") is None
    assert _one(spark, parse_usage_time, "2026-06-01 07:05:09") == datetime.datetime(2026, 6, 1, 7, 5, 9)
    assert _one(spark, parse_usage_time, "01/06/2026 07:05") is None
    assert _one(spark, parse_usage_time, "") is None


def test_sum_slots_counts_every_slot(spark):
    cols = [f"v{i}" for i in range(3)]
    df = spark.createDataFrame([("1,00", None, "2,00"), ("12,50", "1,000", " 3,00")], ", ".join(f"{c} string" for c in cols))
    assert [r[0] for r in df.select(sum_slots("v", 3)).collect()] == [3, 10]
