"""Reference SQL (DuckDB dialect) for the archive reports."""

ARCHIVE_DUPLICATES_SQL = """
SELECT partition, seq, pos, count(*) AS copies,
       count(DISTINCT (event_ts, doc, message, type, tags, index_name, day)) = 1 AS identical,
       count(DISTINCT day) AS days
FROM metric_archive GROUP BY partition, seq, pos HAVING count(*) > 1"""

ARCHIVE_RETENTION_SQL = """
WITH d AS (SELECT day, count(*) AS events FROM metric_archive GROUP BY day)
SELECT day, events, day > (SELECT max(day) FROM d) - 7 AS kept FROM d"""

ARCHIVE_VALIDATION_SQL = """
WITH c AS (
  SELECT partition, seq, pos, day,
    coalesce(day = CAST(timezone('UTC', event_ts) AS DATE), false) AS day_ok,
    coalesce(index_name = 'video-metrics-' || strftime(day, '%Y.%m.%d'), false) AS name_ok,
    coalesce(tags IS NOT NULL AND len(tags) >= 2 AND tags[len(tags) - 1] = 'log'
             AND tags[len(tags)] = 'kafka_source', false) AS tags_ok,
    (doc IS NULL) <> (message IS NULL) AS body_ok
  FROM metric_archive
)
SELECT * FROM c WHERE NOT (day_ok AND name_ok AND tags_ok AND body_ok)"""

INDEX_DAILY_COUNTS_SQL = """
SELECT day, index_name, type, count(*) AS events FROM metric_archive GROUP BY ALL"""

DAILY_RANGE_SCAN_SQL = """
SELECT * FROM metric_archive
WHERE day BETWEEN DATE '2026-03-03' AND DATE '2026-03-05'
  AND event_ts BETWEEN TIMESTAMPTZ '2026-03-03 00:00:00+00' AND TIMESTAMPTZ '2026-03-05 12:00:00+00'"""

_DASHBOARD_ROWS = """
SELECT * FROM metric_archive
WHERE day BETWEEN DATE '2026-03-02' AND DATE '2026-03-08'
  AND event_ts BETWEEN TIMESTAMPTZ '2026-03-02 00:00:00+00' AND TIMESTAMPTZ '2026-03-08 23:59:59.999999+00'"""

EVENT_HISTOGRAM_SQL = f"""
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', event_ts))) AS bucket, type, count(*) AS events
FROM ({_DASHBOARD_ROWS}) GROUP BY ALL"""

PARSE_FAILURE_DAILY_SQL = """
SELECT day, count(*) AS events,
       CAST(count_if(list_contains(tags, '_jsonparsefailure')) AS BIGINT) AS json_failures,
       CAST(count_if(list_contains(tags, '_timestampparsefailure')) AS BIGINT) AS timestamp_failures,
       CAST(count_if(tags IS NULL) AS BIGINT) AS untagged
FROM metric_archive GROUP BY day"""

TAG_COUNTS_SQL = """
SELECT day, tag, count(*) AS events
FROM (SELECT day, unnest(list_distinct(tags)) AS tag FROM metric_archive)
WHERE tag IS NOT NULL GROUP BY ALL"""


def _number(field: str) -> str:
    """DuckDB: the top-level field of ``doc`` as a double when it is a JSON number."""
    return (f"CASE WHEN json_type(doc, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN CAST(json_extract(doc, '$.{field}') AS DOUBLE) END")


DOC_FIELD_EXTRACT_SQL = """
SELECT partition, seq, pos, day,
  CASE WHEN json_type(doc, '$.bitrate_kbps') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(doc, '$.bitrate_kbps') AS BIGINT)
       WHEN json_type(doc, '$.bitrate_kbps') = 'DOUBLE'
            AND CAST(json_extract(doc, '$.bitrate_kbps') AS DOUBLE)
                = floor(CAST(json_extract(doc, '$.bitrate_kbps') AS DOUBLE))
         THEN TRY_CAST(CAST(json_extract(doc, '$.bitrate_kbps') AS DOUBLE) AS BIGINT)
  END AS value
FROM metric_archive"""

METRIC_ROLLUP_SQL = f"""
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', event_ts))) AS bucket, type,
       count(*) AS n, avg(v) AS avg_value, min(v) AS min_value, max(v) AS max_value
FROM (SELECT *, {_number('buffer_ms')} AS v FROM ({_DASHBOARD_ROWS}))
WHERE v IS NOT NULL GROUP BY ALL"""
