"""Reference SQL (DuckDB dialect) for the party rows, topic analytics and reports.

The statements read the raw ``party_extract`` and ``subscription_events``
tables. JSON fields are pulled one path at a time, as an independent
statement of what the single parse of each message must give.
"""

from __future__ import annotations

PARTY_CTES = """
events AS (SELECT partition, "offset", timestamp, value, TRY(decode(value)) AS txt FROM subscription_events),
parsed AS (
  SELECT partition, "offset", timestamp,
         json_extract_string(doc, '$.customer.id') AS Id,
         json_extract_string(doc, '$.customer."first-name"') AS first_name,
         json_extract_string(doc, '$.customer."last-name"') AS last_name,
         json_extract_string(doc, '$.customer."legal-address".city') AS city,
         substr(json_extract_string(doc, '$.customer."legal-address"."postal-code"'), 1, 2) AS wilaya,
         json_extract_string(doc, '$.subscription.msisdn') AS msisdn,
         json_extract_string(doc, '$.customer."segmentation-category"') AS segmentation_category
  FROM (SELECT *, CASE WHEN json_valid(txt) THEN txt END AS doc FROM events)),
accepted AS (SELECT * FROM parsed WHERE Id IS NOT NULL AND Id <> ''),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY Id ORDER BY "offset" DESC, partition DESC) AS rn FROM accepted)
  WHERE rn = 1),
base AS (
  SELECT Id, first_name, last_name, city, province AS wilaya, contact_phone AS msisdn, segmentation_category
  FROM party_extract),
party AS (
  SELECT * FROM base b WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.Id = b.Id)
  UNION ALL
  SELECT Id, first_name, last_name, city, wilaya, msisdn, segmentation_category FROM latest),
by_wilaya AS (
  SELECT COALESCE(wilaya, 'UNKNOWN') AS wilaya, count(DISTINCT Id) AS subscribers FROM party GROUP BY 1)
"""


def with_party(select: str) -> str:
    """A statement over the raw tables with the party rows as CTEs."""
    return f"WITH {PARTY_CTES.strip()}\n{select}"


PARSE_PARTY_EVENTS_SQL = with_party("SELECT * FROM parsed")
PARTY_EVENT_REJECTS_SQL = with_party(
    "SELECT p.partition, p.\"offset\", p.timestamp, e.txt AS text FROM parsed p "
    "JOIN events e ON e.partition = p.partition AND e.\"offset\" = p.\"offset\" "
    "WHERE p.Id IS NULL OR p.Id = ''"
)
PRECOMBINE_PARTY_EVENTS_SQL = with_party(
    "SELECT Id, partition, \"offset\", first_name, last_name, city, wilaya, msisdn, segmentation_category FROM latest"
)
PARTY_CURRENT_STATE_SQL = with_party("SELECT * FROM party")
PARTY_BOOTSTRAP_JOB_SQL = with_party("SELECT * FROM base")
SUBSCRIBERS_BY_WILAYA_SQL = with_party("SELECT * FROM by_wilaya")
TOP_WILAYAS_SQL = with_party(
    "SELECT CAST(row_number() OVER (ORDER BY subscribers DESC, wilaya) AS INTEGER) AS rank, wilaya, subscribers "
    "FROM by_wilaya ORDER BY subscribers DESC, wilaya LIMIT 15"
)
PARTY_CHANGE_HISTORY_SQL = with_party("""
SELECT Id, partition, "offset", first_name, last_name, city, wilaya, msisdn, segmentation_category,
       timestamp AS valid_from,
       lead(timestamp) OVER w AS valid_to,
       lead("offset") OVER w IS NULL AS is_current
FROM (
  SELECT *,
         lag("offset") OVER w0 IS NULL
         OR first_name IS DISTINCT FROM lag(first_name) OVER w0
         OR last_name IS DISTINCT FROM lag(last_name) OVER w0
         OR city IS DISTINCT FROM lag(city) OVER w0
         OR wilaya IS DISTINCT FROM lag(wilaya) OVER w0
         OR msisdn IS DISTINCT FROM lag(msisdn) OVER w0
         OR segmentation_category IS DISTINCT FROM lag(segmentation_category) OVER w0 AS changes
  FROM accepted
  WINDOW w0 AS (PARTITION BY Id ORDER BY "offset", partition))
WHERE changes
WINDOW w AS (PARTITION BY Id ORDER BY "offset", partition)
""")
PARTY_EXTRACT_QUALITY_SQL = """
SELECT Id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows, count(*) > 1 AS conflicting
FROM (SELECT Id, first_name, last_name, city, province, contact_phone, segmentation_category, count(*) AS n
      FROM party_extract GROUP BY ALL)
GROUP BY Id
HAVING Id IS NULL OR sum(n) > 1
"""
LATE_EVENT_PROFILE_SQL = """
SELECT partition, count(*) AS messages, min("offset") AS first_offset, max("offset") AS last_offset,
       count(*) FILTER (WHERE timestamp < seen) AS late,
       COALESCE(max(CASE WHEN timestamp < seen THEN (epoch_us(seen) - epoch_us(timestamp)) // 1000 END), 0)
         AS max_lateness_ms,
       min(timestamp) AS min_ts, max(timestamp) AS max_ts
FROM (SELECT *, max(timestamp) OVER (PARTITION BY partition ORDER BY "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
      FROM subscription_events)
GROUP BY partition
"""
