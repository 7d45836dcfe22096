"""Reference SQL (DuckDB dialect) for the daily KPI and its building blocks.

Each statement reads the raw staging tables, registered as views under
their names, and states the rules row by row, independently of the
Spark plans: the legacy promotion is a join on usage rows, the plan and
the location are picked with window ranks, and every lookup repeat
multiplies. Used by the tests to cross-check the DataFrame jobs.
"""

from __future__ import annotations

from wavelake.schemas import CELL_SITE_COLUMNS, EGSN_5G_COLUMNS, EGSN_COLUMNS, LEGACY_SLOTS, OFR_COLUMNS

RUN_DATE = "2026-06-01"


def _nulled(table: str, columns: list[str]) -> str:
    return "SELECT " + ", ".join(f"NULLIF({c}, '?') AS {c}" for c in columns) + f" FROM {table}"


def lenient_bigint_sql(x: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({x}, '^([+-]?[0-9]+)(\\.[0-9]*)?$', 1), '') AS BIGINT)"


def dot_volume_sql(x: str) -> str:
    return lenient_bigint_sql(f"regexp_replace({x}, '\\.00$', '')")


def comma_volume_sql(x: str) -> str:
    removed = f"regexp_replace({x}, ',00', '', 'g')"
    return f"COALESCE({lenient_bigint_sql(removed)}, 0)"


def lenient_float_sql(x: str) -> str:
    pattern = "^\\s*([+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+))\\s*$"
    return f"TRY_CAST(NULLIF(regexp_extract({x}, '{pattern}', 1), '') AS FLOAT)"


def _slot_sum(prefix: str) -> str:
    return " + ".join(comma_volume_sql(f"{prefix}{i}") for i in range(LEGACY_SLOTS))


def staging_ctes(run_date: str) -> str:
    """The staging and KPI CTEs for one reporting day."""
    return f"""
egsn AS ({_nulled('stg_egsn', EGSN_COLUMNS)}),
egsn5g AS ({_nulled('stg_egsn_5g', EGSN_5G_COLUMNS)}),
ofr AS ({_nulled('stg_ofr', OFR_COLUMNS)}),
cell_site AS ({_nulled('stg_cell_site', CELL_SITE_COLUMNS)}),
offers AS (
  SELECT * FROM (
    SELECT replace(ofr_id, '"', '') AS ofr_id, replace(line_type, '"', '') AS line_type,
           replace(main_tp, '"', '') AS main_tp, replace(tariff_profile, '"', '') AS tariff_profile
    FROM ofr)
  WHERE ofr_id IS NOT NULL AND ofr_id <> '' AND ofr_id <> 'OFR_ID'),
cells AS (
  SELECT id, region, wilaya, commune,
         {lenient_float_sql('longitude')} AS longitude, {lenient_float_sql('altitude')} AS latitude
  FROM cell_site WHERE id IS NOT NULL AND id <> 'ID'),
subs5g AS (
  SELECT DISTINCT servedimsi FROM egsn
  WHERE timeoffirstusage IS NOT NULL AND timeoffirstusage <> 'timeOfFirstUsage'),
e5 AS (
  SELECT '{run_date}' AS date, u.servedimsi, u.offering_id, o.line_type, o.main_tp, o.tariff_profile, u.cell_id,
         {dot_volume_sql('u.datavolumefbcuplink')} AS uplink_vol, {dot_volume_sql('u.datavolumefbcdownlink')} AS downlink_vol,
         c.region, c.wilaya, c.commune, c.longitude, c.latitude
  FROM egsn u JOIN offers o ON u.offering_id = o.ofr_id LEFT JOIN cells c ON u.cell_id = c.id
  WHERE u.timeoffirstusage IS NOT NULL AND u.timeoffirstusage <> 'timeOfFirstUsage'),
legacy AS (
  SELECT servedimsi, offering_id, cell_id,
         {_slot_sum('datavolumeuplink')} AS uplink_vol, {_slot_sum('datavolumedownlink')} AS downlink_vol
  FROM egsn5g
  WHERE offering_id IS NOT NULL AND offering_id <> 'OFFERING_ID'
    AND file_arriving_date IS NOT NULL AND file_arriving_date <> 'File_Arriving_Date'),
el AS (
  SELECT '{run_date}' AS date, u.servedimsi, u.offering_id,
         CASE WHEN s.servedimsi IS NOT NULL THEN '5G' ELSE o.line_type END AS line_type,
         o.main_tp, o.tariff_profile, u.cell_id, u.uplink_vol, u.downlink_vol,
         c.region, c.wilaya, c.commune, c.longitude, c.latitude
  FROM legacy u JOIN offers o ON u.offering_id = o.ofr_id
  LEFT JOIN subs5g s ON u.servedimsi = s.servedimsi
  LEFT JOIN cells c ON u.cell_id = c.id
  WHERE o.line_type IN ('3G', '4G', '5G')),
a5 AS (
  SELECT date, servedimsi, CAST(sum(uplink_vol) AS BIGINT) AS uplink_5g, CAST(sum(downlink_vol) AS BIGINT) AS downlink_5g,
         first(main_tp ORDER BY main_tp NULLS LAST, tariff_profile NULLS LAST, line_type NULLS LAST) AS main_tp,
         first(tariff_profile ORDER BY main_tp NULLS LAST, tariff_profile NULLS LAST, line_type NULLS LAST) AS tariff_profile,
         first(line_type ORDER BY main_tp NULLS LAST, tariff_profile NULLS LAST, line_type NULLS LAST) AS line_type
  FROM e5 GROUP BY date, servedimsi),
bl AS (
  SELECT date, servedimsi,
         CAST(sum(CASE WHEN line_type = '5G' THEN uplink_vol ELSE 0 END) AS BIGINT) AS uplink_5g_from_legacy,
         CAST(sum(CASE WHEN line_type = '5G' THEN downlink_vol ELSE 0 END) AS BIGINT) AS downlink_5g_from_legacy,
         CAST(sum(CASE WHEN line_type <> '5G' THEN uplink_vol ELSE 0 END) AS BIGINT) AS uplink_4g,
         CAST(sum(CASE WHEN line_type <> '5G' THEN downlink_vol ELSE 0 END) AS BIGINT) AS downlink_4g,
         first(main_tp ORDER BY main_tp NULLS LAST, tariff_profile NULLS LAST, line_type NULLS LAST) AS main_tp,
         first(tariff_profile ORDER BY main_tp NULLS LAST, tariff_profile NULLS LAST, line_type NULLS LAST) AS tariff_profile,
         first(line_type ORDER BY main_tp NULLS LAST, tariff_profile NULLS LAST, line_type NULLS LAST) AS line_type
  FROM el GROUP BY date, servedimsi),
loc_counts AS (
  SELECT side, date, servedimsi, region, wilaya, commune, longitude, latitude, count(*) AS records FROM (
    SELECT '5g' AS side, * FROM e5 UNION ALL SELECT 'legacy' AS side, * FROM el)
  WHERE region IS NOT NULL
  GROUP BY side, date, servedimsi, region, wilaya, commune, longitude, latitude),
loc_best AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY side, date, servedimsi ORDER BY records DESC,
        region NULLS LAST, wilaya NULLS LAST, commune NULLS LAST, longitude NULLS LAST, latitude NULLS LAST) AS rn
    FROM loc_counts)
  WHERE rn = 1),
kpi AS (
  SELECT COALESCE(a.date, b.date) AS date, COALESCE(a.servedimsi, b.servedimsi) AS servedimsi,
         COALESCE(a.line_type, b.line_type) AS line_type,
         CAST(COALESCE(b.uplink_4g, 0) + COALESCE(b.downlink_4g, 0) AS BIGINT) AS vol_4g,
         CAST(COALESCE(a.uplink_5g, 0) + COALESCE(a.downlink_5g, 0) + COALESCE(b.uplink_5g_from_legacy, 0)
              + COALESCE(b.downlink_5g_from_legacy, 0) AS BIGINT) AS vol_5g,
         concat_ws('_', COALESCE(a.date, b.date), COALESCE(a.servedimsi, b.servedimsi)) AS record_key,
         COALESCE(a.main_tp, b.main_tp, 'UNKNOWN') AS main_tp,
         COALESCE(a.tariff_profile, b.tariff_profile, 'UNKNOWN') AS tariff_profile,
         COALESCE(l5.region, ll.region) AS region, COALESCE(l5.wilaya, ll.wilaya) AS wilaya,
         COALESCE(l5.commune, ll.commune) AS commune, COALESCE(l5.longitude, ll.longitude) AS longitude,
         COALESCE(l5.latitude, ll.latitude) AS latitude
  FROM a5 a FULL JOIN bl b ON a.date = b.date AND a.servedimsi = b.servedimsi
  LEFT JOIN loc_best l5 ON l5.side = '5g' AND l5.date = COALESCE(a.date, b.date)
       AND l5.servedimsi = COALESCE(a.servedimsi, b.servedimsi)
  LEFT JOIN loc_best ll ON ll.side = 'legacy' AND ll.date = COALESCE(a.date, b.date)
       AND ll.servedimsi = COALESCE(a.servedimsi, b.servedimsi)),
kpi_job AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY record_key ORDER BY vol_5g DESC, vol_4g DESC) AS rn FROM kpi)
  WHERE rn = 1)
"""


STAGING_CTES = staging_ctes(RUN_DATE)


def with_staging(select: str, run_date: str = RUN_DATE) -> str:
    """A statement over the staging views, with the KPI building blocks as CTEs."""
    return f"WITH {staging_ctes(run_date).strip()}\n{select}"


OFFER_LOOKUP_SQL = with_staging("SELECT * FROM offers")
CELL_LOOKUP_SQL = with_staging("SELECT * FROM cells")
SUBSCRIBERS_5G_SQL = with_staging("SELECT * FROM subs5g")
USAGE_5G_ENRICHED_SQL = with_staging("SELECT * FROM e5")
USAGE_LEGACY_ENRICHED_SQL = with_staging("SELECT * FROM el")
DAILY_USAGE_5G_SQL = with_staging("SELECT * FROM a5")
USAGE_BY_LINE_TYPE_SQL = with_staging(
    "SELECT date, servedimsi, line_type, CAST(sum(uplink_vol) AS BIGINT) AS uplink_legacy, "
    "CAST(sum(downlink_vol) AS BIGINT) AS downlink_legacy FROM el GROUP BY date, servedimsi, line_type"
)
DAILY_USAGE_LEGACY_SQL = with_staging("SELECT * FROM bl")
LOCATION_COUNTS_SQL = with_staging("SELECT * FROM loc_counts")
DOMINANT_LOCATION_SQL = with_staging("SELECT * FROM loc_best")
KPI_DAILY_SUBSCRIBER_SQL = with_staging("SELECT * FROM kpi")
DAILY_KPI_JOB_SQL = with_staging("SELECT * FROM kpi_job")

REGIONAL_5G_VOLUME_SQL = with_staging(
    "SELECT COALESCE(region, 'UNKNOWN') AS region, CAST(sum(vol_5g) AS BIGINT) AS vol_5g "
    "FROM kpi_job GROUP BY 1"
)
KPI_TOTALS_BY_DATE_SQL = with_staging(
    "SELECT date, count(*) AS kpi_rows, count(servedimsi) AS subscribers, CAST(sum(vol_4g) AS BIGINT) AS vol_4g, "
    "CAST(sum(vol_5g) AS BIGINT) AS vol_5g, count(*) FILTER (WHERE vol_5g > 0) AS users_5g, "
    "count(*) FILTER (WHERE line_type = '5G') AS line_5g FROM kpi_job GROUP BY date"
)
WILAYA_5G_VOLUME_SQL = with_staging(
    "SELECT COALESCE(region, 'UNKNOWN') AS region, COALESCE(wilaya, 'UNKNOWN') AS wilaya, "
    "CAST(sum(vol_5g) AS BIGINT) AS vol_5g, CAST(sum(vol_4g) AS BIGINT) AS vol_4g, "
    "count(DISTINCT servedimsi) AS subscribers FROM kpi_job GROUP BY 1, 2"
)
GEOGRAPHY_VOLUME_ROLLUP_SQL = with_staging(
    "SELECT CASE grouping(region, wilaya, commune) WHEN 0 THEN 'commune' WHEN 1 THEN 'wilaya' "
    "WHEN 3 THEN 'region' ELSE 'total' END AS level, region, wilaya, commune, "
    "CAST(sum(vol_5g) AS BIGINT) AS vol_5g, CAST(sum(vol_4g) AS BIGINT) AS vol_4g FROM ("
    "SELECT COALESCE(region, 'UNKNOWN') AS region, COALESCE(wilaya, 'UNKNOWN') AS wilaya, "
    "COALESCE(commune, 'UNKNOWN') AS commune, vol_5g, vol_4g FROM kpi_job) "
    "GROUP BY ROLLUP (region, wilaya, commune)"
)
TOP_SUBSCRIBERS_BY_VOLUME_SQL = with_staging(
    "SELECT CAST(row_number() OVER (ORDER BY vol_4g + vol_5g DESC, servedimsi) AS INTEGER) AS rank, servedimsi, "
    "vol_4g + vol_5g AS total, vol_5g, vol_4g, line_type FROM kpi_job WHERE servedimsi IS NOT NULL "
    "ORDER BY total DESC, servedimsi LIMIT 100"
)
LINE_TYPE_MIX_SQL = with_staging(
    "SELECT COALESCE(line_type, 'UNKNOWN') AS line_type, count(*) AS kpi_rows, CAST(sum(vol_5g) AS BIGINT) AS vol_5g, "
    "CAST(sum(vol_4g) AS BIGINT) AS vol_4g, count(*) FILTER (WHERE vol_4g = 0 AND vol_5g > 0) AS only_5g "
    "FROM kpi_job GROUP BY 1"
)
TARIFF_PROFILE_VOLUME_SQL = with_staging(
    "SELECT main_tp, tariff_profile, count(*) AS kpi_rows, CAST(sum(vol_5g) AS BIGINT) AS vol_5g, "
    "CAST(sum(vol_4g) AS BIGINT) AS vol_4g FROM kpi_job GROUP BY 1, 2"
)
FIVEG_ADOPTION_BY_WILAYA_SQL = with_staging(
    "SELECT region, wilaya, subscribers, users_5g, users_5g / subscribers AS share_5g, "
    "CASE WHEN v4 + v5 <> 0 THEN v5 / (v4 + v5) END AS vol_share_5g FROM ("
    "SELECT COALESCE(region, 'UNKNOWN') AS region, COALESCE(wilaya, 'UNKNOWN') AS wilaya, count(*) AS subscribers, "
    "count(*) FILTER (WHERE vol_5g > 0) AS users_5g, CAST(sum(vol_5g) AS DOUBLE) AS v5, "
    "CAST(sum(vol_4g) AS DOUBLE) AS v4 FROM kpi_job WHERE servedimsi IS NOT NULL GROUP BY 1, 2)"
)
UPGRADE_CANDIDATES_SQL = with_staging(
    "SELECT wilaya, rank, servedimsi, vol_4g, main_tp, tariff_profile FROM ("
    "SELECT COALESCE(wilaya, 'UNKNOWN') AS wilaya, servedimsi, vol_4g, main_tp, tariff_profile, "
    "CAST(row_number() OVER (PARTITION BY COALESCE(wilaya, 'UNKNOWN') ORDER BY vol_4g DESC, servedimsi) AS INTEGER) "
    "AS rank FROM kpi_job WHERE servedimsi IS NOT NULL AND vol_5g = 0 AND vol_4g > 0) WHERE rank <= 10"
)

BACKFILL_DATES = ("2026-05-31", "2026-06-01", "2026-06-02")
KPI_BACKFILL_DATES_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({with_staging('SELECT * FROM kpi_job', d)})" for d in BACKFILL_DATES
)
