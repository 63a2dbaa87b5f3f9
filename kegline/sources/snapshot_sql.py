"""Reference SQL (DuckDB dialect) for the day-snapshot rule, used by tests as
an independent statement of what the Spark snapshot selection computes.

``SNAPSHOT_CTES`` defines, over a ``brewery_records`` view:
``bounds`` (ingest_date, run_start, fetch_runs), ``snapshots`` (the rows of
every day's last fetch run) and ``latest`` (the latest day's snapshot).
"""

SNAPSHOT_CTES = """
stamps AS (
  SELECT DISTINCT ingest_date, fetched_at FROM brewery_records
),
gaps AS (
  SELECT ingest_date, fetched_at,
         lag(fetched_at) OVER (PARTITION BY ingest_date ORDER BY fetched_at) AS prev
  FROM stamps
),
bounds AS (
  SELECT ingest_date,
         max(fetched_at) FILTER (WHERE prev IS NULL OR fetched_at - prev > INTERVAL 1 HOUR) AS run_start,
         count(*) FILTER (WHERE prev IS NULL OR fetched_at - prev > INTERVAL 1 HOUR) AS fetch_runs
  FROM gaps GROUP BY ingest_date
),
snapshots AS (
  SELECT r.* FROM brewery_records r JOIN bounds b ON r.ingest_date = b.ingest_date
  WHERE r.fetched_at >= b.run_start
),
latest AS (
  SELECT * FROM snapshots WHERE ingest_date = (SELECT max(ingest_date) FROM brewery_records)
)
"""

# Cleaned keys as the curated table reads them back.
CLEAN_COUNTRY_SQL = "nullif(trim(coalesce(country, ''), ' '), '')"
CLEAN_STATE_SQL = "nullif(regexp_replace(coalesce(state, ''), '[^a-zA-Z0-9 ]', '', 'g'), '')"
PLAIN_DECIMAL_SQL = "regexp_full_match({c}, '[+-]?[0-9]+(\\.[0-9]+)?')"
VALID_PAIR_SQL = (
    "coalesce(regexp_full_match(longitude, '[+-]?[0-9]+(\\.[0-9]+)?') "
    "AND regexp_full_match(latitude, '[+-]?[0-9]+(\\.[0-9]+)?') "
    "AND TRY_CAST(longitude AS DOUBLE) BETWEEN -180 AND 180 "
    "AND TRY_CAST(latitude AS DOUBLE) BETWEEN -90 AND 90, false)"
)
