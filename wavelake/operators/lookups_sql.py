"""Reference SQL (DuckDB dialect) for catalogue versions and cell imputation."""

from __future__ import annotations

from wavelake.operators.daily_sql import lenient_float_sql

AS_OF = "2026-06-01"

OFFER_CATALOG_AS_OF_SQL = f"""
WITH o AS (
  SELECT replace(NULLIF(ofr_id, '?'), '"', '') AS ofr_id, replace(NULLIF(line_type, '?'), '"', '') AS line_type,
         replace(NULLIF(main_tp, '?'), '"', '') AS main_tp,
         replace(NULLIF(tariff_profile, '?'), '"', '') AS tariff_profile,
         replace(NULLIF(start_date, '?'), '"', '') AS start_date, replace(NULLIF(end_date, '?'), '"', '') AS end_date,
         replace(NULLIF(record_deleted_flag, '?'), '"', '') AS record_deleted_flag
  FROM stg_ofr)
SELECT ofr_id, line_type, main_tp, tariff_profile, start_date, end_date FROM (
  SELECT *, row_number() OVER (PARTITION BY ofr_id ORDER BY start_date DESC, tariff_profile NULLS LAST,
                               main_tp NULLS LAST, line_type NULLS LAST, end_date NULLS LAST) AS rn
  FROM o
  WHERE ofr_id IS NOT NULL AND ofr_id <> '' AND ofr_id <> 'OFR_ID' AND COALESCE(record_deleted_flag <> '1', true)
    AND start_date <= '{AS_OF}' AND end_date >= '{AS_OF}')
WHERE rn = 1
"""

_CELL_CATALOG = f"""
cat AS (
  SELECT id, region, wilaya, commune, {lenient_float_sql('longitude')} AS longitude,
         {lenient_float_sql('altitude')} AS latitude, start_date FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY start_date DESC, update_dttm DESC NULLS LAST,
                                 region NULLS LAST, wilaya NULLS LAST, commune NULLS LAST,
                                 longitude NULLS LAST, altitude NULLS LAST) AS rn
    FROM (SELECT NULLIF(id, '?') AS id, NULLIF(region, '?') AS region, NULLIF(wilaya, '?') AS wilaya,
                 NULLIF(commune, '?') AS commune, NULLIF(longitude, '?') AS longitude,
                 NULLIF(altitude, '?') AS altitude, NULLIF(start_date, '?') AS start_date,
                 NULLIF(end_date, '?') AS end_date, NULLIF(update_dttm, '?') AS update_dttm
          FROM stg_cell_site)
    WHERE id IS NOT NULL AND id <> 'ID' AND start_date <= '{AS_OF}' AND end_date >= '{AS_OF}')
  WHERE rn = 1)
"""

CELL_CATALOG_AS_OF_SQL = f"WITH {_CELL_CATALOG.strip()}\nSELECT * FROM cat"

# Every pair of an unknown-region cell and a known cell; fine for a check.
CELL_REGION_IMPUTATION_SQL = f"""
WITH {_CELL_CATALOG.strip()},
known AS (
  SELECT id AS nid, region AS nregion, CAST(longitude AS DOUBLE) AS nx, CAST(latitude AS DOUBLE) AS ny
  FROM cat WHERE region IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL),
todo AS (
  SELECT id, CAST(longitude AS DOUBLE) AS x, CAST(latitude AS DOUBLE) AS y
  FROM cat WHERE region IS NULL AND longitude IS NOT NULL AND latitude IS NOT NULL)
SELECT id, first(nregion ORDER BY d, nid) AS region, first(nid ORDER BY d, nid) AS neighbour_id, min(d) AS distance
FROM (SELECT t.id, k.nid, k.nregion, sqrt((t.x - k.nx) * (t.x - k.nx) + (t.y - k.ny) * (t.y - k.ny)) AS d
      FROM todo t CROSS JOIN known k)
GROUP BY id
"""
