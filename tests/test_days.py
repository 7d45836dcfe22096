"""KPI and records by day of use, and catalogue histories day by day.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from tests.helpers import normalized, rows_of, staging_table
from wavelake.operators.periods import cell_geography_history
from wavelake.operators.quality import classified_usage
from wavelake.plans import table_jobs
from wavelake.plans.kpi_job import Staging, run_kpi_by_usage_day, run_usage_details
from wavelake.schemas import CELL_SITE_COLUMNS, EGSN_5G_COLUMNS, EGSN_COLUMNS, OFR_COLUMNS
from wavelake.sources.staging import null_sentinel

OFR = '''ofr_id|line_type|main_tp|tariff_profile|start_date|end_date|record_deleted_flag
"10"|"4G"|"PREPAID"|"OLD"|"2025-01-01"|"2026-05-31"|"0"
"10"|"5G"|"PREPAID"|"NEW"|"2026-06-01"|"9999-12-31"|"0"'''

CELLS = '''id|region|wilaya|commune|longitude|altitude|start_date|end_date|update_dttm
C1|EST|SETIF|OLD|3.0|36.0|2025-01-01|2026-05-31|a
C1|EST|SETIF|NEW|3.0|36.0|2026-06-01|9999-12-31|a'''

EGSN = '''servedimsi|offering_id|cell_id|datavolumefbcuplink|datavolumefbcdownlink|timeoffirstusage|file_id
A|10|C1|1.00|2.00|2026-05-31 23:59:59|f
A|10|C1|10.00|20.00|01/06/2026 00:00|f
A|10|C1|10.00|20.00|01/06/2026 00:00|f
A|10|C1|100.00|N/A|2026-02-30 10:00:00|f
A|99|C1|7.00|7.00|2026-06-01 10:00:00|f'''

LEGACY = '''servedimsi|offering_id|cell_id|datavolumeuplink0|datavolumedownlink0|ranstarttime0|ranstarttime7|file_arriving_date
A|10|C2|5,00|?|20260601080000|20260531230000|d
B|10|C1|8,00|?| 20260601080000|?|d'''


def example(spark) -> Staging:
    return Staging(*[staging_table(spark, c, t) for c, t in (
        (EGSN_COLUMNS, EGSN), (EGSN_5G_COLUMNS, LEGACY), (OFR_COLUMNS, OFR), (CELL_SITE_COLUMNS, CELLS))])


def test_usage_counts_for_its_own_day(spark, scratch):
    for _ in range(2):  # a rerun changes nothing
        kpi = run_kpi_by_usage_day(spark, example(spark), f"{scratch}/kpi")
        got = {(r.date, r.servedimsi): (r.line_type, r.vol_4g, r.vol_5g) for r in kpi.collect()}
        # A record counts for both rows of its offer and of C1. A is on the 5G side, so all its usage is 5G.
        assert got == {("2026-05-31", "A"): ("5G", 0, 12 + 10), ("2026-06-01", "A"): ("5G", 0, 240),
                       ("UNKNOWN", "A"): ("5G", 0, 400), ("UNKNOWN", "B"): ("5G", 16, 16)}


def test_records_have_the_catalogues_of_their_day(spark, scratch):
    got = run_usage_details(spark, example(spark), scratch).select(
        "feed", "servedimsi", F.col("usage_day").cast("string"), "uplink_vol", "downlink_vol", "tariff_profile", "commune")
    assert rows_of(got) == normalized([
        ("5g", "A", "2026-05-31", 1, 2, "OLD", "OLD"), ("5g", "A", "2026-06-01", 10, 20, "NEW", "NEW"),
        ("5g", "A", None, 100, None, None, None), ("legacy", "A", "2026-05-31", 5, 0, "OLD", None),
        ("legacy", "B", None, 8, 0, None, None)])
    assert [r.reason for r in spark.read.parquet(f"{scratch}/rejected").collect()] == ["unknown_offer"]


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_days_add_up_to_the_kpi(spark, table_set):
    totals = lambda df: rows_of(df.groupBy("servedimsi").agg(F.sum("vol_4g"), F.sum("vol_5g")))
    folder = tables(table_set)
    assert totals(table_jobs.kpi_by_usage_day(spark, folder)) == totals(table_jobs.kpi_daily_subscriber(spark, folder))


def test_details_keep_each_accepted_record_once(spark):
    """As many as the feeds' different rows that are accepted, without lookups that repeat them."""
    folder = tables("odd")
    feeds = [null_sentinel(spark.read.parquet(f"{folder}/{t}.parquet")).distinct() for t in ("stg_egsn", "stg_egsn_5g")]
    offers = table_jobs.offer_lookup(spark, folder)
    accepted = classified_usage(*feeds, offers).filter("reason = 'accepted'")
    key = ["feed", "servedimsi", "offering_id", "cell_id"]
    assert rows_of(table_jobs.usage_detail_job(spark, folder).select(*key)) == rows_of(accepted.select(*key))


def test_cell_history_equals_every_day_taken_alone(spark):
    pick = random.Random(6)
    first = datetime.date(2026, 1, 1)
    day = lambda n: (first + datetime.timedelta(n)).isoformat()
    rows = [("ID", "REGION", "WILAYA", "COMMUNE", "LONGITUDE", "x", "2026-01-01", "2026-01-09", "U"),
            ("a", "EST", "w", "c", "1.5", "2", "2026-02-30", "2026-03-01", None), (None, *["x"] * 5, day(0), day(9), "u")]
    for i in range(150):
        start = pick.randint(0, 30)
        rows.append((f"c{i % 12}", pick.choice(["EST", "SUD", None]), pick.choice("vw"), "c", pick.choice(["1.5", "1,5", None]),
                     "2", day(start), day(start + pick.randint(-1, 12)), pick.choice(["u1", "u2", None])))
    rows += rows[5:60]
    names = "id string, region string, wilaya string, commune string, longitude string, altitude string, start_date string, " \
            "end_date string, update_dttm string"
    found = cell_geography_history(spark.createDataFrame(rows, names).repartition(4)).collect()
    last = lambda v: (v is None, v or 0)
    expected = {}
    for cell in {r[0] for r in rows if r[0] not in (None, "ID", "a")}:
        for n in range(45):
            valid = [r for r in rows if r[0] == cell and r[6] <= day(n) <= r[7]]
            if valid:
                geo = lambda r: (r[1], r[2], r[3], float(r[4]) if r[4] == "1.5" else None, 2.0)
                latest = max((r[6], r[8] or "") for r in valid)
                best = min((geo(r) for r in valid if (r[6], r[8] or "") == latest), key=lambda g: [last(v) for v in g])
                expected[cell, day(n)] = best
    got = {}
    for r in found:
        assert r.valid_from <= r.valid_to
        assert tuple(r)[3:] != got.get((r.id, (r.valid_from - datetime.timedelta(1)).isoformat()))
        for n in range((r.valid_to - r.valid_from).days + 1):
            key = r.id, (r.valid_from + datetime.timedelta(n)).isoformat()
            assert key not in got
            got[key] = tuple(r)[3:]
    assert got == expected
