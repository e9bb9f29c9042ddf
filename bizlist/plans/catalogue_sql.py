"""Reference SQL for DuckDB of the jobs that check and complete the catalogue.

Written from the job definitions over the stored tables, like
``reference_sql``, whose building blocks it uses.
"""

from .reference_sql import ITEM_COORDINATES_SQL, KEYED_CTE, REPAIR_POSTCODES_SQL

SOURCE_COMBINATIONS_SQL = f"""WITH {KEYED_CTE},
sets AS (SELECT key, list_sort(list(DISTINCT source_id)) AS ids FROM keyed GROUP BY key)
SELECT array_to_string(ids, '|') AS sources, len(ids)::INT AS source_count, count(*) AS businesses FROM sets GROUP BY ids"""

HARVEST_SESSIONS_SQL = """WITH marks AS (
  SELECT *, lag(written_at) OVER (PARTITION BY profile, search ORDER BY written_at) AS before FROM shard_log
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE before IS NULL OR written_at - before > INTERVAL 10 MINUTE)
    OVER (PARTITION BY profile, search ORDER BY written_at RANGE UNBOUNDED PRECEDING) AS session FROM marks
)
SELECT profile, search, min(written_at) AS started_at, max(written_at) AS ended_at, count(DISTINCT partition_id) AS partitions
FROM numbered GROUP BY profile, search, session"""

_LOCATED_CTE = f"""coords AS ({ITEM_COORDINATES_SQL}),
postcodes AS ({REPAIR_POSTCODES_SQL}),
located AS (SELECT c.key, p.cp_repaired AS cp, c.latitude, c.longitude FROM coords c JOIN postcodes p ON c.key = p.key)"""

MISPLACED_COORDINATES_SQL = f"""WITH {_LOCATED_CTE},
known AS (SELECT * FROM located WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND cp <> '00000'),
good AS (SELECT * FROM known WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
nearest AS (
  SELECT a.key, a.cp, a.latitude, a.longitude, min(2 * 6371.0088 * asin(least(1, sqrt(
    sin(radians(b.latitude - a.latitude) / 2) ** 2
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2)))) AS nearest_km
  FROM good a JOIN good b ON a.cp = b.cp AND a.key <> b.key GROUP BY ALL
)
SELECT key, cp, latitude, longitude, nearest_km FROM nearest WHERE nearest_km > 30
UNION ALL
SELECT key, cp, latitude, longitude, NULL FROM known
WHERE NOT (latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)"""

FILL_MISSING_COORDINATES_SQL = f"""WITH {_LOCATED_CTE},
middles AS (
  SELECT cp, median(latitude) AS latitude, median(longitude) AS longitude, count(*) AS neighbours
  FROM located WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND cp <> '00000' GROUP BY cp
)
SELECT l.key, l.cp, m.latitude, m.longitude, coalesce(m.neighbours, 0) AS neighbours
FROM located l LEFT JOIN middles m ON l.cp = m.cp WHERE l.latitude IS NULL OR l.longitude IS NULL"""

ALL = {
    "source_combinations": SOURCE_COMBINATIONS_SQL,
    "harvest_sessions": HARVEST_SESSIONS_SQL,
}
