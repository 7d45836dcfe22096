"""Catalogue versions as valid on a date, on made-up catalogue rows."""

from __future__ import annotations

from tests.helpers import normalized, rows_of, staging_table
from wavelake.functions import lenient_float
from wavelake.operators.geo import nearest_known_region
from wavelake.operators.lookups import cell_catalog_as_of, offer_catalog_as_of
from wavelake.schemas import CELL_SITE_COLUMNS, OFR_COLUMNS

OFR = '''ofr_id|line_type|main_tp|tariff_profile|start_date|end_date|record_deleted_flag
"OFR_ID"|"LINE_TYPE"|"MAIN_TP"|"TARIFF_PROFILE"|"START_DATE"|"END_DATE"|"RECORD_DELETED_FLAG"
"1"|"4G"|"PREPAID"|"TP_B"|"2024-01-01"|"9999-12-31"|"0"
"1"|"5G"|"PREPAID"|"TP_A"|"2025-01-01"|"9999-12-31"|"0"
"1"|"5G"|"PREPAID"|"TP_A"|"2025-01-01"|"9999-12-31"|"0"
"2"|"4G"|"HYBRID"|"TP_C"|"2024-01-01"|"2026-05-31"|"0"
"3"|"3G"|"PREPAID"|?|"2024-01-01"|"9999-12-31"|"1"
"4"|"4G"|?|"TP_Z"|"2024-01-01"|"9999-12-31"|"0"
"4"|"4G"|"POSTPAID"|"TP_Z"|"2024-01-01"|"9999-12-31"|"0"
""|"4G"|"PREPAID"|"TP_X"|"2024-01-01"|"9999-12-31"|"0"'''

CELLS = '''id|region|wilaya|commune|longitude|altitude|start_date|end_date|update_dttm
ID|REGION|WILAYA|COMMUNE|LONGITUDE|ALTITUDE|START_DATE|END_DATE|UPDATE_DTTM
C1|EST|OLD|X|1.0|2.0|2023-01-01|2026-03-31|2026-01-01 00:00:00
C1|CENTRE|NEW|Y|1.5|2.5|2026-04-01|9999-12-31|2026-04-01 00:00:00
C2|SUD|A|Z|5,41|N/A|2023-01-01|9999-12-31|2026-05-01 00:00:00
C2|SUD|A|Z|5.41|3|2023-01-01|9999-12-31|2026-05-02 00:00:00
C3|OUEST|B|W|1|1|2027-01-01|9999-12-31|?'''


def test_offer_versions(spark):
    ofr = staging_table(spark, OFR_COLUMNS, OFR)
    got = rows_of(offer_catalog_as_of(ofr, "2026-06-01"))
    assert got == normalized([
        ("1", "5G", "PREPAID", "TP_A", "2025-01-01", "9999-12-31"),
        ("4", "4G", "POSTPAID", "TP_Z", "2024-01-01", "9999-12-31"),
    ])


def test_cell_versions(spark):
    cells = staging_table(spark, CELL_SITE_COLUMNS, CELLS)
    got = rows_of(cell_catalog_as_of(cells, "2026-06-01"))
    assert got == normalized([
        ("C1", "CENTRE", "NEW", "Y", 1.5, 2.5, "2026-04-01"),
        ("C2", "SUD", "A", "Z", 5.41, 3.0, "2023-01-01"),
    ])


def test_absurd_coordinates_are_left_out(spark):
    rows = [("a", "EST", "1.0", "2.0"), ("b", None, "1.5", "2.0"), ("c", None, "9" * 45, "2.0"), ("d", "SUD", "2", "9" * 45)]
    places = spark.createDataFrame(rows, "id string, region string, x string, y string").select(
        "id", "region", lenient_float("x").alias("longitude"), lenient_float("y").alias("latitude"))
    assert rows_of(nearest_known_region(places)) == [("b", "EST", "a", 0.5)]
