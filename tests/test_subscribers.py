"""Subscriptions by phone number, wilaya codes, subscribers over periods, and busy SIMs.

Customers, messages and usage are made up for the tests.
"""

from __future__ import annotations

import datetime
import json

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from tests.helpers import normalized, rows_of, staging_table
from wavelake.operators import usage
from wavelake.operators.audience import SUMMARY_SCHEMA, subscribers_by_period
from wavelake.operators.party import party_wilaya_codes
from wavelake.plans import table_jobs
from wavelake.plans.kpi_job import store_daily_subscribers
from wavelake.schemas import CELL_SITE_COLUMNS, TOPIC_SCHEMA

T0 = datetime.datetime(2026, 6, 1, 8)
OFR = '''ofr_id|line_type|main_tp|tariff_profile|start_date|end_date
"10"|"4G"|"PREPAID"|"P"|"2025-01-01"|"9999-12-31"'''


def messages(spark, documents: list, offsets=None):
    rows = [(None, (d if isinstance(d, str) else json.dumps(d)).encode(), "t", i % 2, i, T0, 0)
            for i, d in enumerate(documents)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def test_wilaya_codes(spark):
    cells = staging_table(spark, CELL_SITE_COLUMNS, "id|wilaya|code_wilaya\na|Oran |31\nb|oran|31\nc|Alger|16\nd|ALGER|9\n"
                                                    "e|Blida|9\nf|Setif|190\ng||5")
    provinces = ["9", " 16 ", "ORAN", "alger", "Blida\t", "Setif", "?", None, "", "123", "1"]
    extract = spark.createDataFrame(
        [(str(i), *["x"] * 5, p, "07", "x", "x", "x", "x") for i, p in enumerate(provinces)],
        "Id string, first_name string, last_name string, birth_date string, gender string, city string, province string, "
        "contact_phone string, email string, segmentation_category string, registration_date string, status string")
    postal = {"10": 9000, "20": "31000", "21": " 9000 ", "22": "900", "23": None, "24": "310001", "25": "3100a"}
    events = messages(spark, [{"customer": {"id": i, "legal-address": {"postal-code": p}}} for i, p in postal.items()])
    got = {r.Id: r.wilaya_code for r in party_wilaya_codes(extract, events, cells).collect()}
    assert got == {**dict(zip(map(str, range(10)), ["09", "16", "31", None, "09", *[None] * 5])),
                   "10": "09", "20": "31", "21": "09", "22": None, "23": None, "24": None, "25": None}


def test_periods_count_everyone_once(spark, scratch):
    kpi = table_jobs.kpi_by_usage_day(spark, tables("odd"))
    many = spark.range(60_000).select(
        F.concat(F.lit("2026-05-3"), (F.col("id") % 2).cast("string")).alias("date"),
        (F.col("id") % 45_000).cast("string").alias("servedimsi"), F.lit("Big").alias("wilaya"))
    rows = kpi.select("date", "servedimsi", "wilaya").unionByName(many).cache()
    for _ in range(2):  # a day stored again counts nobody twice
        store_daily_subscribers(rows, f"{scratch}/days")
    periods = [("2026-05-30", "2026-05-31"), ("2026-05-31", "2026-06-01"), ("2020-01-01", "2020-01-02")]
    stored = spark.read.schema(SUMMARY_SCHEMA).parquet(f"{scratch}/days")
    got = {(str(r[0]), str(r[1]), r[2]): r[3] for r in subscribers_by_period(stored, periods).collect()}
    expected: dict = {}
    for r in rows.filter("servedimsi IS NOT NULL").collect():
        for first, last in periods:
            if first <= r.date <= last:
                for wilaya in (r.wilaya or "UNKNOWN", None):
                    expected.setdefault((first, last, wilaya), set()).add(r.servedimsi)
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - len(v)) <= 0.05 * len(v) for k, v in expected.items())


def test_only_busy_sims_are_split(spark, monkeypatch):
    monkeypatch.setattr(usage, "HEAVY_SIMS", 1)
    names = "servedimsi string, line_type string, n long"
    rows = [("busy", "4G", i) for i in range(3000)] + [("calm", "4G", 1), ("other", "3G", 2), (None, "4G", 3)]
    members = spark.createDataFrame([("busy",), ("calm",), (None,)], "servedimsi string")
    promoted = usage.promote_5g(spark.createDataFrame(rows, names), members)
    assert rows_of(promoted) == normalized([(s, "5G" if s in ("busy", "calm") else t, n) for s, t, n in rows])
