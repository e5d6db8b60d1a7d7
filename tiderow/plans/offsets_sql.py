"""Reference SQL (DuckDB dialect) for the offset, capture and state-log reports."""

from tiderow.plans.lines_sql import utf8_text_sql

_CAPTURED = """
WITH ids AS (
  SELECT topic, partition, "offset" FROM source_records
  UNION ALL SELECT topic, partition, "offset" FROM destination_records
)"""

_RESTART = """
restart AS (
  SELECT group_id, topic, partition,
         arg_max(committed_offset, (commit_ts, committed_offset)) AS committed_offset,
         max(commit_ts) AS commit_ts, count(*) AS commits
  FROM offset_commits GROUP BY ALL
)"""

RESTART_OFFSETS_SQL = "WITH" + _RESTART + """
SELECT group_id, topic, partition, committed_offset, commit_ts, commits FROM restart"""

CONSUMER_LAG_SQL = _CAPTURED + "," + _RESTART + """
, d AS (SELECT DISTINCT topic, partition, "offset" FROM ids)
SELECT r.group_id, r.topic, r.partition, r.committed_offset,
  (SELECT max("offset") + 1 FROM ids i WHERE i.topic = r.topic AND i.partition = r.partition) AS end_offset,
  (SELECT count(*) FROM d WHERE d.topic = r.topic AND d.partition = r.partition
     AND d."offset" >= r.committed_offset) AS lag_records
FROM restart r"""

OFFSET_RESET_REPORT_SQL = """
WITH c AS (
  SELECT group_id, topic, partition, commit_ts, committed_offset,
         max(committed_offset) OVER (PARTITION BY group_id, topic, partition
             ORDER BY commit_ts, committed_offset
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_max
  FROM offset_commits
)
SELECT group_id, topic, partition, commit_ts, committed_offset, previous_max,
       previous_max - committed_offset AS rewind
FROM c WHERE committed_offset < previous_max"""

CAPTURE_COPY_REPORT_SQL = _CAPTURED + """
SELECT topic, partition, "offset", count(*) AS copies FROM ids GROUP BY ALL HAVING count(*) > 1"""

OFFSET_GAP_REPORT_SQL = _CAPTURED + """
, d AS (SELECT DISTINCT topic, partition, "offset" FROM ids)
, p AS (SELECT *, lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS prev FROM d)
SELECT topic, partition, prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM p WHERE "offset" - prev > 1"""

INVALID_UTF8_RECORDS_SQL = f"""
WITH v AS (
  SELECT topic, partition, "offset", value FROM source_records
  UNION ALL SELECT topic, partition, "offset", value FROM destination_records
)
SELECT DISTINCT topic, partition, "offset", CAST(octet_length(value) AS INTEGER) AS n_bytes,
       {utf8_text_sql('value')} AS line
FROM v WHERE value IS NOT NULL AND try(decode(value)) IS NULL"""

LATE_RECORD_REPORT_SQL = """
WITH d AS (SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp" FROM source_records)
, p AS (SELECT *, max("timestamp") OVER (PARTITION BY partition ORDER BY "offset"
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM d)
SELECT partition, "offset", "timestamp", epoch_us(prev_max) // 1000 - epoch_us("timestamp") // 1000 AS lateness_ms
FROM p WHERE "timestamp" < prev_max"""

LATEST_KEY_STATE_SQL = """
SELECT key, arg_max(count, batch_id) AS count, arg_max(last_modified_ms, batch_id) AS last_modified_ms,
       max(batch_id) AS batch_id
FROM key_state_log GROUP BY key"""


TOPIC_RESTORE_SQL = """
WITH r AS (
  SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", key, value, "timestamp"
  FROM (SELECT * FROM source_records UNION ALL BY NAME SELECT * FROM destination_records)
)
SELECT topic, partition, "offset", row_number() OVER (PARTITION BY topic, partition ORDER BY "offset") - 1 AS new_offset,
       key, value, "timestamp" FROM r"""

MOVED_RESTARTS_SQL = _CAPTURED + "," + _RESTART + """
SELECT group_id, topic, partition, committed_offset,
       (SELECT count(DISTINCT "offset") FROM ids i WHERE i.topic = r.topic AND i.partition = r.partition
        AND i."offset" < r.committed_offset) AS new_offset
FROM restart r WHERE topic IN (SELECT topic FROM ids)"""


_DEVICE_TEXTS = {
    **{name: (f"[{utf8_text_sql('key')}, {utf8_text_sql('value')}]", '"timestamp"') for name in (
        "source_records", "destination_records", "wide_source_records", "wide_destination_records")},
    "producer_lines": ("[text]", "event_ts"), "metric_archive": ("[doc, message]", "day"), "key_state_log": ("[key]", "written_at"),
}

DEVICE_ERASURE_SQL = "WITH texts AS (" + " UNION ALL ".join(
    f"SELECT '{store}' AS store, {texts} AS texts, CAST({dated} AS DATE) AS day FROM {store}"
    for store, (texts, dated) in _DEVICE_TEXTS.items()) + """)
SELECT store, device, day, count(*) AS removed
FROM texts, (SELECT unnest(['tv-00000000', 'cast-00779b11', 'andr-00ef3622']) AS device)
WHERE len(list_filter(texts, lambda t: regexp_matches(t, '(?i)(^|[^A-Za-z0-9_-])' || device || '($|[^A-Za-z0-9_-])'))) > 0
GROUP BY ALL"""
