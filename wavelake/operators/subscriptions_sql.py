"""Reference SQL (DuckDB dialect) for subscriptions, customer profiles and 5G coverage."""

from __future__ import annotations

from wavelake.operators.lookups_sql import AS_OF, OFFER_CATALOG_AS_OF_SQL
from wavelake.operators.quality_sql import with_classified

_MESSAGES = """
messages AS (
  SELECT partition, "offset", timestamp, json_extract_string(doc, '$.subscription.msisdn') AS msisdn,
         json_extract_string(doc, '$.customer.id') AS Id,
         json_extract_string(doc, '$.subscription."offer-id"') AS offer_id,
         json_extract_string(doc, '$."event-type"') AS event_type
  FROM (SELECT *, CASE WHEN json_valid(TRY(decode(value))) THEN TRY(decode(value)) END AS doc FROM (
    SELECT *, row_number() OVER (PARTITION BY partition, key, value ORDER BY "offset") AS delivery
    FROM subscription_events) WHERE delivery = 1)
  WHERE json_extract_string(doc, '$.subscription.msisdn') <> '')
"""
PLAN_MIGRATIONS_SQL = f"""
WITH {_MESSAGES.strip()},
typed AS (
  SELECT m.*, CASE WHEN event_type = 'TERMINATE' THEN 'NONE' ELSE COALESCE(upper(o.line_type), 'UNKNOWN') END AS to_type
  FROM messages m LEFT JOIN ({OFFER_CATALOG_AS_OF_SQL}) o ON o.ofr_id = m.offer_id),
steps AS (SELECT *, lag(to_type) OVER (PARTITION BY msisdn ORDER BY "offset", partition) AS from_type FROM typed)
SELECT CAST(timestamp AS DATE) AS day, from_type, to_type, count(*) AS moves, count(DISTINCT msisdn) AS msisdns
FROM steps WHERE from_type <> to_type GROUP BY 1, 2, 3
"""

# A number's latest message may be a retry, so all deliveries count here.
_SUBSCRIBED = f"""(
  SELECT s.msisdn, s.Id, s.offer_id, COALESCE(s.event_type <> 'TERMINATE', true) AS active,
         o.line_type, o.main_tp, o.tariff_profile
  FROM (SELECT *, row_number() OVER (PARTITION BY msisdn ORDER BY "offset" DESC, partition DESC) AS rn
        FROM (WITH {_MESSAGES.strip().replace("WHERE delivery = 1", "")} SELECT * FROM messages)) s
  LEFT JOIN ({OFFER_CATALOG_AS_OF_SQL}) o ON o.ofr_id = s.offer_id
  WHERE rn = 1)"""
UNUSED_5G_SUBSCRIPTIONS_SQL = with_classified(f"""
SELECT s.msisdn, s.Id, s.offer_id, count(k.feed) AS legacy_records,
       CAST(COALESCE(sum(k.volume), 0) AS BIGINT) AS legacy_volume
FROM {_SUBSCRIBED} s
LEFT JOIN classified k ON k.feed = 'legacy' AND k.reason <> 'header' AND k.servedmsisdn = s.msisdn
WHERE s.active AND s.line_type = '5G' AND NOT EXISTS (
  SELECT 1 FROM egsn e WHERE e.timeoffirstusage <> 'timeOfFirstUsage' AND e.servedmsisdn = s.msisdn)
GROUP BY 1, 2, 3
""")
CUSTOMER_PROFILE_JOB_SQL = with_classified(f"""
SELECT p.Id, p.msisdn, p.wilaya, p.segmentation_category, s.offer_id, s.active, s.line_type, s.main_tp,
       s.tariff_profile, COALESCE(u.sims, 0) AS sims, COALESCE(u.vol_4g, 0) AS vol_4g, COALESCE(u.vol_5g, 0) AS vol_5g
FROM party p LEFT JOIN {_SUBSCRIBED} s ON s.msisdn = p.msisdn
LEFT JOIN (
  SELECT w.servedmsisdn, count(*) AS sims, CAST(sum(vol_4g) AS BIGINT) AS vol_4g, CAST(sum(vol_5g) AS BIGINT) AS vol_5g
  FROM kpi_job j JOIN (
    SELECT servedimsi, first(servedmsisdn ORDER BY n DESC, servedmsisdn) AS servedmsisdn FROM (
      SELECT servedimsi, servedmsisdn, count(*) AS n FROM classified
      WHERE reason <> 'header' AND servedimsi IS NOT NULL AND servedmsisdn <> '' GROUP BY 1, 2)
    GROUP BY 1) w ON w.servedimsi = j.servedimsi
  GROUP BY 1) u ON u.servedmsisdn = p.msisdn
""", party=True)
FIVEG_COVERAGE_BY_COMMUNE_SQL = with_classified(f"""
SELECT c.wilaya, c.commune, count(DISTINCT c.id) AS cells, count(DISTINCT c.id) FILTER (c.is_5g) AS cells_5g,
       count(DISTINCT k.servedimsi) AS subscribers, CAST(COALESCE(sum(k.volume), 0) AS BIGINT) AS volume,
       CAST(COALESCE(sum(k.volume) FILTER (NOT c.is_5g), 0) AS BIGINT) AS volume_off_5g
FROM (
  SELECT id, COALESCE(regexp_replace(wilaya, '^\\s+|\\s+$', '', 'g'), 'UNKNOWN') AS wilaya,
         COALESCE(regexp_replace(commune, '^\\s+|\\s+$', '', 'g'), 'UNKNOWN') AS commune,
         bool_or(COALESCE(technologie = '5G', false)) AS is_5g
  FROM (SELECT *, rank() OVER (PARTITION BY id ORDER BY start_date DESC, update_dttm DESC NULLS LAST, region NULLS LAST,
                               wilaya NULLS LAST, commune NULLS LAST) AS place
        FROM cell_site WHERE id <> 'ID' AND start_date <= '{AS_OF}' AND end_date >= '{AS_OF}')
  WHERE place = 1 GROUP BY 1, 2, 3) c
LEFT JOIN classified k ON k.reason = 'accepted' AND k.cell_id = c.id
GROUP BY 1, 2
""")
