"""Column lists of the landed feeds and the silver tables.

Staging files are positional: field ``i`` of a line is column ``i`` below.
"""

from __future__ import annotations

# 5G-side usage feed, pipe-delimited, 29 fields in file order.
EGSN_COLUMNS = (
    "file_id subs_id line_id contrno offering_id servedimsi chargingid datavolumegprsuplink "
    "datavolumegprsdownlink changetime duration causeforrecclosing recordsequencenumber servedmsisdn "
    "servedimeisv lac ci ratinggroup timeusage datavolumefbcuplink datavolumefbcdownlink "
    "file_arriving_date insertion_dt timeoffirstusage sgsnplmnidentifier cell_id "
    "serviceidentifier_se serviceidentifier_cs ipv6address"
).split()

# Number of repeating usage slots on the legacy feed.
LEGACY_SLOTS = 50

# Legacy usage feed, tab-delimited: 16 leading fields, 50 groups of four slot
# fields, then two trailing fields (218 in all).
EGSN_5G_COLUMNS = (
    "file_id recordtype servedimsi servedimei userlocationinformation lac ci cell_id chargingid "
    "accesspointnameni duration causeforrecclosing nodeid servedmsisdn subs_id offering_id"
).split() + [
    name
    for i in range(LEGACY_SLOTS)
    for name in (f"datavolumeuplink{i}", f"datavolumedownlink{i}", f"ranstarttime{i}", f"ranendtime{i}")
] + ["insertion_dt", "file_arriving_date"]

# Offer catalogue, pipe-delimited with every value in double quotes, 24 fields.
OFR_COLUMNS = (
    "ofr_id ofr_desc tariff_profile category customer_type subscription_type package_code main_tp "
    "line_type ofr_strt_dt ofr_end_dt ofr_status map_group start_ts end_ts start_date end_date "
    "record_deleted_flag ctl_id file_id process_name process_id update_process_name update_process_id"
).split()

# Cell catalogue, pipe-delimited, 18 fields. ``altitude`` holds the latitude.
CELL_SITE_COLUMNS = (
    "cell_site_id technologie bsc cell_name commune wilaya region code longitude altitude "
    "code_commune site_location sut_lot code_wilaya start_date end_date id update_dttm"
).split()

# Customer extract, a pipe-delimited CSV with a header line.
PARTY_EXTRACT_COLUMNS = (
    "Id first_name last_name birth_date gender city province contact_phone email "
    "segmentation_category registration_date status"
).split()

STAGING_COLUMNS = {
    "stg_egsn": EGSN_COLUMNS,
    "stg_egsn_5g": EGSN_5G_COLUMNS,
    "stg_ofr": OFR_COLUMNS,
    "stg_cell_site": CELL_SITE_COLUMNS,
}

# Silver table: one row per subscriber and day.
KPI_SCHEMA = (
    "date string, servedimsi string, line_type string, vol_4g bigint, vol_5g bigint, "
    "record_key string, main_tp string, tariff_profile string, region string, wilaya string, "
    "commune string, longitude float, latitude float"
)
KPI_COLUMNS = [f.split()[0] for f in KPI_SCHEMA.split(", ")]

# Silver table: one row per customer, keyed by ``Id``.
PARTY_SCHEMA = (
    "Id string, first_name string, last_name string, city string, wilaya string, "
    "msisdn string, segmentation_category string"
)
PARTY_COLUMNS = [f.split()[0] for f in PARTY_SCHEMA.split(", ")]

# A message as read from the subscription topic.
TOPIC_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestamp_type int"
)

# Name of the topic carrying customer subscription events.
SUBSCRIPTION_TOPIC = "customer-subscription"

# Default reporting day of the daily KPI.
DEFAULT_RUN_DATE = "2026-06-01"
