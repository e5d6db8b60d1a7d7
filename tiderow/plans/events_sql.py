"""Reference SQL (DuckDB dialect) for the destination-capture event reports.

The event rules written in DuckDB's JSON functions: duplicate field names are
checked on the top-level object and on each array element; ``@timestamp`` must
match the ISO pattern with in-range fields and name a real instant.
"""

from tiderow.plans.lines_sql import utf8_text_sql

ISO_STRICT = (r"^\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
              r"(Z|[+-]([01]\d|2[0-3]):[0-5]\d)$")


def _no_repeats(obj: str) -> str:
    return f"(len(json_keys({obj})) = len(list_distinct(json_keys({obj}))))"


_EVENTS = f"""
WITH rec AS (
  SELECT DISTINCT ON (topic, partition, "offset") partition, "offset", "timestamp", key,
         {utf8_text_sql('value')} AS text
  FROM destination_records WHERE value IS NOT NULL
), p AS (
  SELECT *, CASE WHEN json_valid(text) THEN json_type(CAST(text AS JSON)) END AS kind FROM rec
), a AS (
  SELECT *, CASE WHEN kind = 'ARRAY' THEN json_extract(text, '$[*]') END AS elems FROM p
), c AS (
  SELECT *,
    CASE WHEN kind = 'OBJECT' AND {_no_repeats('text')} THEN 'object'
         WHEN kind = 'ARRAY' AND len(elems) = 0 THEN 'empty'
         WHEN kind = 'ARRAY' AND list_bool_and(list_transform(elems,
              lambda e: json_type(e) = 'OBJECT' AND {_no_repeats('e')})) THEN 'objects'
         ELSE 'failure' END AS shape
  FROM a
), ev AS (
  SELECT partition, "offset", "timestamp", key, 0 AS pos, CAST(text AS JSON) AS body, false AS failed, text
  FROM c WHERE shape = 'object'
  UNION ALL
  SELECT partition, "offset", "timestamp", key, CAST(i - 1 AS INTEGER), elems[i], false, text
  FROM c, range(1, CAST(len(elems) AS BIGINT) + 1) t(i) WHERE shape = 'objects'
  UNION ALL
  SELECT partition, "offset", "timestamp", key, 0, NULL, true, text FROM c WHERE shape = 'failure'
), f AS (
  SELECT *,
    json_type(body, '$."@timestamp"') AS ts_kind,
    CASE WHEN json_type(body, '$."@timestamp"') = 'VARCHAR'
              AND regexp_matches(json_extract_string(body, '$."@timestamp"'), '{ISO_STRICT}')
         THEN TRY_CAST(json_extract_string(body, '$."@timestamp"') AS TIMESTAMPTZ) END AS valid_ts
  FROM ev
), events AS (
  SELECT partition, "offset", pos, "timestamp", key, failed, text,
    coalesce(valid_ts, "timestamp") AS event_ts,
    CASE WHEN NOT failed AND json_type(body, '$.type') = 'VARCHAR'
              AND json_extract_string(body, '$.type') <> '' THEN json_extract_string(body, '$.type')
         ELSE 'log' END AS type,
    CASE WHEN failed THEN []::VARCHAR[]
         WHEN json_type(body, '$.tags') = 'ARRAY' THEN list_transform(
              list_filter(json_extract(body, '$.tags[*]'), lambda x: json_type(x) = 'VARCHAR'),
              lambda x: json_extract_string(x, '$'))
         WHEN json_type(body, '$.tags') = 'VARCHAR' THEN [json_extract_string(body, '$.tags')]
         ELSE []::VARCHAR[] END
    || CASE WHEN failed THEN ['_jsonparsefailure'] ELSE []::VARCHAR[] END
    || CASE WHEN ts_kind IS NOT NULL AND valid_ts IS NULL THEN ['_timestampparsefailure'] ELSE []::VARCHAR[] END
    || ['log', 'kafka_source'] AS tags,
    body
  FROM f
)"""

EVENT_DECORATE_SQL = _EVENTS + f"""
SELECT partition, "offset", pos, type, tags, {utf8_text_sql('key')} AS kafka_key,
       "timestamp" AS kafka_timestamp, 'indexer' AS consumer_group
FROM events"""

LATE_EVENT_REPORT_SQL = _EVENTS + """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS arrival_day,
       CAST(timezone('UTC', event_ts) AS DATE) AS day, count(*) AS events
FROM events
WHERE CAST(timezone('UTC', "timestamp") AS DATE) <> CAST(timezone('UTC', event_ts) AS DATE)
GROUP BY ALL"""

JSON_FIELD_INVENTORY_SQL = _EVENTS + """
, fields AS (
  SELECT unnest(json_keys(body)) AS field, body FROM events WHERE NOT failed
)
SELECT field,
  CASE json_type(body, '$."' || replace(field, '"', '\\"') || '"')
       WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
       WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS kind,
  count(*) AS events
FROM fields GROUP BY ALL"""


PLAYBACK_SESSIONS_SQL = _EVENTS + """
, s AS (
  SELECT json_extract_string(body, '$.session') AS session, event_ts, (event_ts, partition, "offset", pos) AS place, json_type(body, '$.error_code') = 'VARCHAR' AS is_error,
         CASE WHEN json_type(body, '$.buffer_ms') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(body->'$.buffer_ms' AS DOUBLE) END AS buffer_ms,
         CASE WHEN json_type(body, '$.bitrate_kbps') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(body->'$.bitrate_kbps' AS DOUBLE) END AS bitrate_kbps
  FROM events WHERE NOT failed AND json_type(body, '$.session') = 'VARCHAR'
), g AS (
  SELECT *, coalesce(event_ts - lag(event_ts) OVER (PARTITION BY session ORDER BY place) >= INTERVAL 30 MINUTE, true) AS begins FROM s
), v AS (SELECT *, sum(begins::INT) OVER (PARTITION BY session ORDER BY place ROWS UNBOUNDED PRECEDING) AS visit FROM g)
SELECT session, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS events, count_if(coalesce(is_error, false))::BIGINT AS errors,
       sum(buffer_ms) AS buffer_ms, avg(bitrate_kbps) AS bitrate_kbps
FROM v GROUP BY session, visit"""
