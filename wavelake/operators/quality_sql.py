"""Reference SQL (DuckDB dialect) for the data-quality reports.

Built on the staging CTEs of :mod:`wavelake.operators.daily_sql` and the
party CTEs of :mod:`wavelake.operators.party_sql`.
"""

from __future__ import annotations

from wavelake.operators.daily_sql import STAGING_CTES, _slot_sum, comma_volume_sql, dot_volume_sql, lenient_bigint_sql
from wavelake.operators.party_sql import PARTY_CTES
from wavelake.schemas import CELL_SITE_COLUMNS, EGSN_5G_COLUMNS, EGSN_COLUMNS, LEGACY_SLOTS, OFR_COLUMNS

CLASSIFIED_CTES = f"""
flags AS (
  SELECT ofr_id, bool_or(COALESCE(line_type IN ('3G', '4G', '5G'), false)) AS line_ok FROM offers GROUP BY ofr_id),
c5 AS (
  SELECT '5g' AS feed,
         CASE WHEN u.timeoffirstusage = 'timeOfFirstUsage' THEN 'header'
              WHEN u.timeoffirstusage IS NULL THEN 'no_usage_time'
              WHEN f.ofr_id IS NULL THEN 'unknown_offer' ELSE 'accepted' END AS reason,
         u.servedimsi, u.servedmsisdn, u.offering_id, u.cell_id, u.timeoffirstusage,
         COALESCE({dot_volume_sql('u.datavolumefbcuplink')}, 0) AS uplink,
         COALESCE({dot_volume_sql('u.datavolumefbcdownlink')}, 0) AS downlink
  FROM egsn u LEFT JOIN flags f ON u.offering_id = f.ofr_id),
cl AS (
  SELECT 'legacy' AS feed,
         CASE WHEN u.offering_id = 'OFFERING_ID' OR u.file_arriving_date = 'File_Arriving_Date' THEN 'header'
              WHEN u.offering_id IS NULL THEN 'no_offer'
              WHEN u.file_arriving_date IS NULL THEN 'no_arrival_date'
              WHEN f.ofr_id IS NULL THEN 'unknown_offer'
              WHEN NOT f.line_ok THEN 'line_type' ELSE 'accepted' END AS reason,
         u.servedimsi, u.servedmsisdn, u.offering_id, u.cell_id, CAST(NULL AS VARCHAR) AS timeoffirstusage,
         {_slot_sum('u.datavolumeuplink')} AS uplink, {_slot_sum('u.datavolumedownlink')} AS downlink
  FROM egsn5g u LEFT JOIN flags f ON u.offering_id = f.ofr_id),
classified AS (
  SELECT *, uplink + downlink AS volume FROM c5 UNION ALL SELECT *, uplink + downlink AS volume FROM cl)
"""


def with_classified(select: str, party: bool = False) -> str:
    parts = [STAGING_CTES.strip(), CLASSIFIED_CTES.strip()]
    if party:
        parts.append(PARTY_CTES.strip())
    return "WITH " + ",\n".join(parts) + "\n" + select


USAGE_VOLUME_RECONCILIATION_SQL = with_classified(
    "SELECT feed, reason, count(*) AS records, CAST(sum(volume) AS BIGINT) AS volume FROM classified GROUP BY 1, 2"
)
UNKNOWN_OFFER_IDS_SQL = with_classified(
    "SELECT feed, offering_id, count(*) AS records, count(DISTINCT servedimsi) AS subscribers, "
    "CAST(sum(volume) AS BIGINT) AS volume FROM classified WHERE reason = 'unknown_offer' GROUP BY 1, 2"
)
UNKNOWN_CELL_USAGE_SQL = with_classified(
    "SELECT feed, cell_id, count(*) AS records, CAST(sum(COALESCE(uplink_vol, 0) + COALESCE(downlink_vol, 0)) AS BIGINT) "
    "AS volume FROM (SELECT '5g' AS feed, * FROM e5 UNION ALL SELECT 'legacy' AS feed, * FROM el) u "
    "WHERE NOT EXISTS (SELECT 1 FROM cells c WHERE c.id = u.cell_id) GROUP BY 1, 2"
)
USAGE_DUPLICATE_SUMMARY_SQL = """
SELECT feed, file_id, rows, distinct_rows, rows - distinct_rows AS surplus FROM (
  SELECT '5g' AS feed, file_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
  FROM (SELECT *, count(*) AS n FROM stg_egsn GROUP BY ALL) GROUP BY file_id
  UNION ALL
  SELECT 'legacy' AS feed, file_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
  FROM (SELECT *, count(*) AS n FROM stg_egsn_5g GROUP BY ALL) GROUP BY file_id)
"""
DUPLICATE_LOOKUP_KEYS_SQL = with_classified("""
SELECT 'offer' AS lookup, ofr_id AS id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM offers GROUP BY ALL) GROUP BY ofr_id HAVING sum(n) > 1
UNION ALL
SELECT 'cell' AS lookup, id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM cells GROUP BY ALL) GROUP BY id HAVING sum(n) > 1
""")

_LEGACY_VOLUMES = ", ".join(
    f"datavolumeuplink{i}, datavolumedownlink{i}" for i in range(LEGACY_SLOTS)
)
_LEGACY_RULE = lenient_bigint_sql("replace(v, ',00', '')")
MALFORMED_VOLUME_VALUES_SQL = with_classified(f"""
SELECT feed, raw_value, count(*) AS occurrences FROM (
  SELECT '5g' AS feed, v AS raw_value FROM egsn, unnest([datavolumefbcuplink, datavolumefbcdownlink]) AS t(v)
  WHERE COALESCE(timeoffirstusage <> 'timeOfFirstUsage', true) AND v IS NOT NULL AND {dot_volume_sql('v')} IS NULL
  UNION ALL
  SELECT 'legacy' AS feed, v AS raw_value FROM egsn5g, unnest([{_LEGACY_VOLUMES}]) AS t(v)
  WHERE NOT COALESCE(offering_id = 'OFFERING_ID' OR file_arriving_date = 'File_Arriving_Date', false)
    AND v IS NOT NULL AND {_LEGACY_RULE} IS NULL)
GROUP BY 1, 2
""")
ARRIVAL_PROFILE_SQL = with_classified("""
SELECT feed, file_arriving_date, count(*) AS records, count(DISTINCT servedimsi) AS subscribers FROM (
  SELECT '5g' AS feed, file_arriving_date, servedimsi FROM egsn
  UNION ALL SELECT 'legacy' AS feed, file_arriving_date, servedimsi FROM egsn5g)
WHERE COALESCE(file_arriving_date <> 'File_Arriving_Date', true)
GROUP BY 1, 2
""")


def _profile(table: str, columns: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS total, "
        f"count(*) FILTER (WHERE {c} IS NULL OR {c} = '?') AS nulls, count(*) FILTER (WHERE {c} = '') AS empties "
        f"FROM {table}"
        for c in columns
    )


STAGING_NULL_PROFILE_SQL = "\nUNION ALL\n".join([
    _profile("stg_egsn", EGSN_COLUMNS),
    _profile("stg_egsn_5g", EGSN_5G_COLUMNS),
    _profile("stg_ofr", OFR_COLUMNS),
    _profile("stg_cell_site", CELL_SITE_COLUMNS),
])
OFFER_USAGE_SUMMARY_SQL = with_classified("""
SELECT o.ofr_id, COALESCE(u.records_5g, 0) AS records_5g, COALESCE(u.records_legacy, 0) AS records_legacy,
       COALESCE(u.subscribers, 0) AS subscribers, COALESCE(u.volume, 0) AS volume
FROM (SELECT DISTINCT ofr_id FROM offers) o
LEFT JOIN (
  SELECT offering_id, count(*) FILTER (WHERE feed = '5g') AS records_5g,
         count(*) FILTER (WHERE feed = 'legacy') AS records_legacy,
         count(DISTINCT servedimsi) AS subscribers, CAST(sum(volume) AS BIGINT) AS volume
  FROM classified WHERE reason = 'accepted' GROUP BY offering_id) u ON u.offering_id = o.ofr_id
""")
CELL_TRAFFIC_SQL = with_classified("""
SELECT cell_id, count(*) AS records, count(DISTINCT servedimsi) AS subscribers, CAST(sum(volume) AS BIGINT) AS volume,
       bool_or(EXISTS (SELECT 1 FROM cells c WHERE c.id = k.cell_id)) AS known
FROM classified k WHERE reason <> 'header' GROUP BY cell_id
""")
HOURLY_5G_TRAFFIC_SQL = with_classified("""
SELECT date_trunc('hour', CASE WHEN regexp_full_match(timeoffirstusage, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                               THEN TRY_STRPTIME(timeoffirstusage, '%Y-%m-%d %H:%M:%S') END) AS hour,
       count(*) AS records, count(DISTINCT servedimsi) AS subscribers,
       CAST(sum(uplink) AS BIGINT) AS uplink, CAST(sum(downlink) AS BIGINT) AS downlink
FROM classified WHERE feed = '5g' AND reason = 'accepted' GROUP BY 1
""")
IMSI_MSISDN_MAPPING_SQL = with_classified("""
SELECT servedimsi,
       COALESCE(list_sort(list(DISTINCT servedmsisdn) FILTER (WHERE servedmsisdn IS NOT NULL)), []) AS msisdns,
       count(*) AS records
FROM classified WHERE reason <> 'header' AND servedimsi IS NOT NULL GROUP BY servedimsi
""")
UNREGISTERED_SUBSCRIBERS_SQL = with_classified("""
SELECT servedmsisdn, count(*) AS records, count(DISTINCT servedimsi) AS imsis
FROM classified k
WHERE reason <> 'header' AND servedmsisdn IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM party p WHERE p.msisdn = k.servedmsisdn)
GROUP BY servedmsisdn
""", party=True)
SEGMENT_5G_VOLUME_SQL = with_classified("""
SELECT CASE WHEN o.msisdn IS NULL THEN 'NO_PARTY' ELSE COALESCE(o.segment, 'UNKNOWN') END AS segment,
       count(*) AS records, count(DISTINCT k.servedimsi) AS subscribers, CAST(sum(k.volume) AS BIGINT) AS volume
FROM classified k
LEFT JOIN (
  SELECT msisdn, first(segmentation_category ORDER BY Id NULLS LAST) AS segment
  FROM party WHERE msisdn IS NOT NULL GROUP BY msisdn) o ON o.msisdn = k.servedmsisdn
WHERE k.feed = '5g' AND k.reason = 'accepted'
GROUP BY 1
""", party=True)
HOME_WILAYA_MISMATCH_SQL = with_classified("""
SELECT p.Id, p.msisdn, p.wilaya AS party_wilaya, b.code AS usage_wilaya, b.n AS records
FROM party p JOIN (
  SELECT servedmsisdn, first(code_wilaya ORDER BY n DESC, code_wilaya) AS code, max(n) AS n FROM (
    SELECT k.servedmsisdn, s.code_wilaya, count(*) AS n
    FROM classified k JOIN cell_site s ON s.id = k.cell_id
    WHERE k.feed = '5g' AND k.reason = 'accepted' AND k.servedmsisdn IS NOT NULL
      AND s.id IS NOT NULL AND s.id <> 'ID' AND s.code_wilaya IS NOT NULL
    GROUP BY 1, 2)
  GROUP BY servedmsisdn) b ON b.servedmsisdn = p.msisdn
WHERE p.wilaya IS NULL OR p.wilaya <> b.code
""", party=True)

_SLOTS = ", ".join(
    f"{{'slot': {i}, 'up': datavolumeuplink{i}, 'down': datavolumedownlink{i}, "
    f"'start': ranstarttime{i}, 'end': ranendtime{i}}}"
    for i in range(LEGACY_SLOTS)
)


def _compact_time(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[0-9]{{14}}') THEN TRY_STRPTIME({x}, '%Y%m%d%H%M%S') END"


LEGACY_SLOT_USAGE_SQL = with_classified(f"""
SELECT file_id, chargingid, servedimsi, CAST(s.slot AS INTEGER) AS slot,
       {comma_volume_sql('s.up')} AS uplink, {comma_volume_sql('s.down')} AS downlink,
       {_compact_time('s.start')} AS start_time, {_compact_time('s."end"')} AS end_time
FROM (SELECT file_id, chargingid, servedimsi, unnest([{_SLOTS}]) AS s
      FROM egsn5g
      WHERE NOT COALESCE(offering_id = 'OFFERING_ID' OR file_arriving_date = 'File_Arriving_Date', false))
WHERE s.up IS NOT NULL OR s.down IS NOT NULL OR s.start IS NOT NULL OR s."end" IS NOT NULL
""")
APPROX_HEAVY_HITTER_IMSIS_SQL = """
WITH r AS (
  SELECT NULLIF(servedimsi, '?') AS servedimsi FROM stg_egsn
  WHERE COALESCE(NULLIF(timeoffirstusage, '?') <> 'timeOfFirstUsage', true) AND NULLIF(servedimsi, '?') IS NOT NULL),
n AS (SELECT count(*) AS n FROM r)
SELECT servedimsi, CAST(count(*) AS DOUBLE) AS records, count(*) / (SELECT n FROM n) AS share
FROM r GROUP BY servedimsi HAVING count(*) >= 0.01 * (SELECT n FROM n)
"""
SUBSCRIBER_MOBILITY_SQL = with_classified("""
SELECT '2026-06-01' AS date, c.servedimsi, c.records, c.cells, COALESCE(p.wilayas, 0) AS wilayas,
       COALESCE(p.regions, 0) AS regions, c.unknown_cell_records
FROM (
  SELECT servedimsi, count(*) AS records, count(DISTINCT cell_id) AS cells,
         count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM cells x WHERE x.id = k.cell_id)) AS unknown_cell_records
  FROM classified k WHERE feed = '5g' AND reason = 'accepted' GROUP BY servedimsi) c
LEFT JOIN (
  SELECT k.servedimsi, count(DISTINCT x.wilaya) AS wilayas, count(DISTINCT x.region) AS regions
  FROM classified k JOIN cells x ON x.id = k.cell_id
  WHERE k.feed = '5g' AND k.reason = 'accepted' GROUP BY k.servedimsi) p
  ON p.servedimsi IS NOT DISTINCT FROM c.servedimsi
""")
OFFER_VERSION_CONFLICTS_SQL = with_classified("""
SELECT v.ofr_id, v.rows, v.line_types, v.main_tps, v.tariff_profiles,
       COALESCE(u.records_5g, 0) AS records_5g, COALESCE(u.records_legacy, 0) AS records_legacy
FROM (
  SELECT ofr_id, count(*) AS rows, count(DISTINCT line_type) AS line_types, count(DISTINCT main_tp) AS main_tps,
         count(DISTINCT tariff_profile) AS tariff_profiles
  FROM offers GROUP BY ofr_id
  HAVING count(DISTINCT line_type) > 1 OR count(DISTINCT main_tp) > 1 OR count(DISTINCT tariff_profile) > 1) v
LEFT JOIN (
  SELECT offering_id, count(*) FILTER (WHERE feed = '5g') AS records_5g,
         count(*) FILTER (WHERE feed = 'legacy') AS records_legacy
  FROM classified WHERE reason = 'accepted' GROUP BY offering_id) u ON u.offering_id = v.ofr_id
""")
SILVER_REGION_OVERVIEW_SQL = with_classified("""
SELECT COALESCE(region, 'UNKNOWN') AS region, count(servedimsi) AS subscribers,
       CAST(sum(vol_5g) AS BIGINT) AS vol_5g, CAST(sum(vol_4g) AS BIGINT) AS vol_4g,
       (SELECT count(DISTINCT Id) FROM party) AS customers
FROM kpi_job GROUP BY 1
""", party=True)


def _device(x: str) -> str:
    return f"CASE WHEN regexp_full_match(substr({x}, 1, 14), '[0-9]{{14}}') THEN substr({x}, 1, 14) END"


# Components by recursive reachability over SIM pairs sharing a device;
# quadratic in component size, which is fine for a check on small tables.
DEVICE_SHARING_GROUPS_SQL = "WITH RECURSIVE " + ",\n".join([STAGING_CTES.strip(), f"""
sightings AS (
  SELECT servedimsi, {_device('servedimeisv')} AS device FROM egsn
  WHERE timeoffirstusage IS DISTINCT FROM 'timeOfFirstUsage' AND servedimsi IS NOT NULL
  UNION ALL
  SELECT servedimsi, {_device('servedimei')} AS device FROM egsn5g
  WHERE NOT COALESCE(offering_id = 'OFFERING_ID' OR file_arriving_date = 'File_Arriving_Date', false)
    AND servedimsi IS NOT NULL),
links AS (
  SELECT DISTINCT a.servedimsi AS a, b.servedimsi AS b
  FROM sightings a JOIN sightings b ON a.device = b.device),
reach(a, b) AS (
  SELECT DISTINCT servedimsi, servedimsi FROM sightings
  UNION
  SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a)""".strip()]) + """
SELECT a AS servedimsi, min(b) AS group_id, count(DISTINCT b) AS group_size FROM reach GROUP BY a
"""
CUSTOMER_DATA_ACTIVITY_SQL = with_classified("""
SELECT COALESCE(p.wilaya, 'UNKNOWN') AS wilaya, count(DISTINCT p.Id) AS customers,
       count(DISTINCT CASE WHEN u.servedmsisdn IS NOT NULL THEN p.Id END) AS active_customers,
       count(DISTINCT CASE WHEN u.servedmsisdn IS NOT NULL AND u.on_5g THEN p.Id END) AS customers_5g
FROM party p
LEFT JOIN (SELECT servedmsisdn, bool_or(feed = '5g') AS on_5g FROM classified
           WHERE reason = 'accepted' AND servedmsisdn IS NOT NULL GROUP BY servedmsisdn) u
  ON u.servedmsisdn = p.msisdn
GROUP BY 1
""", party=True)
