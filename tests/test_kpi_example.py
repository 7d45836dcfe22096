"""The daily KPI on a small hand-built example covering each rule.

All rows are made up for the test. Subscriber A adds up both feeds and
truncates ``12.50``; B's unknown offer still promotes it; C's 2G record
counts on the 5G side only; D has a NULL usage time and tied offers and
locations; E exercises ``1,000`` and ``12,50``; F has a duplicated offer;
G has no arrival date; H has an empty usage time and an unknown cell; and
two NULL-IMSI rows share one record key.
"""

from __future__ import annotations

import pytest

from tests.helpers import normalized, rows_of, staging_table
from wavelake.operators.daily import kpi_daily_subscriber
from wavelake.operators.keyed import precombine
from wavelake.operators.lookups import cell_lookup, offer_lookup
from wavelake.operators.reports import regional_5g_volume
from wavelake.plans.kpi_job import KPI_PRECOMBINE, Staging, run_daily_kpi
from wavelake.schemas import CELL_SITE_COLUMNS, EGSN_5G_COLUMNS, EGSN_COLUMNS, OFR_COLUMNS

OFR = '''ofr_id|line_type|main_tp|tariff_profile
"OFR_ID"|"LINE_TYPE"|"MAIN_TP"|"TARIFF_PROFILE"
"10"|"4G"|"PREPAID"|"P1"
"20"|"5G"|"POSTPAID"|"P2"
"30"|"3G"|"PREPAID"|"P3"
"40"|"2G"|"HYBRID"|"P4"
"50"|"4G"|?|?
"60"|"4G"|"PREPAID"|"P6"
"60"|"4G"|"PREPAID"|"P6"
""|"4G"|"PREPAID"|"P7"'''

CELLS = '''id|region|wilaya|commune|longitude|altitude
ID|REGION|WILAYA|COMMUNE|LONGITUDE|ALTITUDE
C1|CENTRE|ALGER|HYDRA|3.0|36.75
C2|OUEST|ORAN|SENIA|-0.5|35.5
C3|?|BLIDA|BOUFARIK|2.75|36.5
C4|EST|SETIF|?|5,41|36.25'''

EGSN = '''servedimsi|offering_id|cell_id|datavolumefbcuplink|datavolumefbcdownlink|timeoffirstusage
servedIMSI|OFFERING_ID|CELL_ID|up|down|timeOfFirstUsage
A|10|C1|100.00|200.00|t
A|10|C1|1.00|?|t
A|10|C2|12.50|7|t
B|99|C1|500.00|500.00|t
C|40|C4|5.00|5.00|t
D|20|C1|9.00|9.00|?
H|20|C9|?|?|
?|20|C1|1.00|1.00|t'''

LEGACY = '''servedimsi|offering_id|cell_id|datavolumeuplink0|datavolumedownlink0|datavolumeuplink49|datavolumedownlink49|file_arriving_date
servedIMSI|OFFERING_ID|CELL_ID|up|down|up|down|File_Arriving_Date
A|10|C2|10,00|20,00|1,00|2,00|d
B|10|C2|40,00|?|?|?|d
C|10|C1|3,00|?|?|?|d
C|40|C1|900,00|?|?|?|d
D|30|C2|5,00|5,00|?|?|d
D|20|C1|6,00|?|?|?|d
E|50|C3|1,000|12,50|?|?|d
F|60|C1|7,00|?|?|?|d
G|10|C1|8,00|?|?|?|?
?|10|C2|4,00|?|?|?|d'''

D = "2026-06-01"
EXPECTED = [
    (D, "A", "4G", 0, 353, f"{D}_A", "PREPAID", "P1", "CENTRE", "ALGER", "HYDRA", 3.0, 36.75),
    (D, "B", "5G", 0, 40, f"{D}_B", "PREPAID", "P1", "OUEST", "ORAN", "SENIA", -0.5, 35.5),
    (D, "C", "2G", 0, 13, f"{D}_C", "HYBRID", "P4", "EST", "SETIF", "HYDRA", 3.0, 36.25),
    (D, "D", "5G", 10, 6, f"{D}_D", "POSTPAID", "P2", "CENTRE", "ALGER", "HYDRA", 3.0, 36.75),
    (D, "E", "4G", 10, 0, f"{D}_E", "UNKNOWN", "UNKNOWN", None, None, None, None, None),
    (D, "F", "4G", 14, 0, f"{D}_F", "PREPAID", "P6", "CENTRE", "ALGER", "HYDRA", 3.0, 36.75),
    (D, "H", "5G", 0, 0, f"{D}_H", "POSTPAID", "P2", None, None, None, None, None),
    (D, None, "5G", 0, 2, D, "POSTPAID", "P2", None, None, None, None, None),
    (D, None, "4G", 4, 0, D, "PREPAID", "P1", None, None, None, None, None),
]


@pytest.fixture(scope="module")
def example(spark):
    return Staging(
        egsn=staging_table(spark, EGSN_COLUMNS, EGSN),
        egsn_5g=staging_table(spark, EGSN_5G_COLUMNS, LEGACY),
        ofr=staging_table(spark, OFR_COLUMNS, OFR),
        cell_site=staging_table(spark, CELL_SITE_COLUMNS, CELLS),
    )


def _kpi(example):
    return kpi_daily_subscriber(example.egsn, example.egsn_5g, offer_lookup(example.ofr),
                                cell_lookup(example.cell_site), D)


def test_kpi_rows(example):
    assert rows_of(_kpi(example)) == normalized(EXPECTED)


def test_volumes_conserve_accepted_usage(example):
    total = sum(r[3] + r[4] for r in EXPECTED)
    assert sum(r["vol_4g"] + r["vol_5g"] for r in _kpi(example).collect()) == total


def test_regional_report(example):
    kpi = precombine(_kpi(example), ["record_key"], KPI_PRECOMBINE)
    assert rows_of(regional_5g_volume(kpi)) == normalized(
        [("CENTRE", 359), ("OUEST", 40), ("EST", 13), ("UNKNOWN", 2)])


def test_job_upserts_and_reruns(spark, example, scratch):
    table = f"{scratch}/kpi"
    first = rows_of(run_daily_kpi(spark, example, table, D))
    expected = normalized([r for r in EXPECTED if not (r[1] is None and r[4] == 0)])
    assert first == expected
    assert rows_of(run_daily_kpi(spark, example, table, D)) == expected
    both = rows_of(run_daily_kpi(spark, example, table, "2026-06-02"))
    assert len(both) == 2 * len(expected)
    assert [r for r in both if r[0] == D] == expected
