"""Laws the KPI and its reports keep on the test tables, and the volume
rules on generated text."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import tables
from tests.helpers import rows_of
from wavelake.functions import comma_volume, dot_volume, lenient_bigint
from wavelake.operators import reports
from wavelake.plans import table_jobs

FOLDER = tables("sf0.01")


def test_kpi_conserves_accepted_volume(spark):
    kpi = table_jobs.kpi_daily_subscriber(spark, FOLDER)
    e5 = table_jobs.usage_5g_enriched(spark, FOLDER)
    el = table_jobs.usage_legacy_enriched(spark, FOLDER)
    volume = F.coalesce("uplink_vol", F.lit(0)) + F.coalesce("downlink_vol", F.lit(0))
    accepted = e5.agg(F.sum(volume)).first()[0] + el.agg(F.sum(volume)).first()[0]
    assert kpi.agg(F.sum(F.col("vol_4g") + F.col("vol_5g"))).first()[0] == accepted


def test_kpi_keys_and_promotion(spark):
    kpi = table_jobs.kpi_daily_subscriber(spark, FOLDER)
    imsis = [r[0] for r in kpi.filter(F.col("servedimsi").isNotNull()).select("servedimsi").collect()]
    assert len(imsis) == len(set(imsis))
    members = table_jobs.subscribers_5g(spark, FOLDER)
    promoted = kpi.join(members, "servedimsi")
    assert promoted.filter(F.col("vol_4g") != 0).count() == 0
    assert kpi.filter(F.col("servedimsi").isNull()).count() <= 2


def test_kpi_does_not_depend_on_partitioning(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = rows_of(table_jobs.kpi_daily_subscriber(spark, FOLDER))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = rows_of(table_jobs.kpi_daily_subscriber(spark, FOLDER))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_reports_reconcile(spark):
    kpi = table_jobs.kpi_job_rows(spark, FOLDER)
    total_5g = kpi.agg(F.sum("vol_5g")).first()[0]
    assert reports.regional_5g_volume(kpi).agg(F.sum("vol_5g")).first()[0] == total_5g
    by_region = {r[0]: r[1] for r in reports.regional_5g_volume(kpi).collect()}
    wilayas = reports.wilaya_5g_volume(kpi).groupBy("region").agg(F.sum("vol_5g")).collect()
    assert {r[0]: r[1] for r in wilayas} == by_region
    rollup = reports.geography_volume_rollup(kpi)
    for level in ("commune", "wilaya", "region", "total"):
        assert rollup.filter(F.col("level") == level).agg(F.sum("vol_5g")).first()[0] == total_5g


_INTEGER = re.compile(r"([+-]?[0-9]+)(\.[0-9]*)?")


def _lenient(text):
    if text is None:
        return None
    m = _INTEGER.fullmatch(text)
    if not m:
        return None
    value = int(m.group(1))
    return value if -(2 ** 63) <= value < 2 ** 63 else None


def _dot(text):
    if text is None:
        return None
    return _lenient(text[:-3] if text.endswith(".00") else text)


def _comma(text):
    if text is None:
        return 0
    value = _lenient(text.replace(",00", ""))
    return 0 if value is None else value


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789+-.,0 e", max_size=12)), min_size=200, max_size=200))
def test_volume_rules_on_generated_text(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", lenient_bigint("t"), dot_volume("t"), comma_volume("t")).collect()
    for t, lenient, dot, comma in got:
        assert (lenient, dot, comma) == (_lenient(t), _dot(t), _comma(t)), t


_DECIMAL = re.compile(r"\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*")


def _float_text(text):
    if text is None:
        return None
    m = _DECIMAL.fullmatch(text)
    return None if not m else float(m.group(1))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789+-.,eN/A \t", max_size=10)), min_size=200, max_size=200))
def test_float_rule_on_generated_text(spark, texts):
    import struct

    from wavelake.functions import lenient_float

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for t, got in df.select("t", lenient_float("t")).collect():
        want = _float_text(t)
        if want is None:
            assert got is None, t
        else:
            as_float32 = struct.unpack("f", struct.pack("f", want))[0]
            assert got == as_float32, t
