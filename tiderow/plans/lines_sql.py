"""Reference SQL (DuckDB dialect) for the source-capture reports.

Each constant states what one report returns, written independently of the
Spark code: it decodes bytes with a regular-expression repair of ill-formed
UTF-8, matches pairs with the pattern, and uses window functions in arrival
order.  Tests run these over the same Parquet tables and compare results.
The tables are expected as views named after them (``source_records`` ...).
"""

_B = "[89AB][0-9A-F]"  # a UTF-8 continuation byte, in hex

# Well-formed UTF-8 sequences (Unicode table 3-7), as hex.
_UTF8_VALID = "|".join([
    "[0-7][0-9A-F]",
    "(?:C[2-9A-F]|D[0-9A-F])" + _B,
    "E0[AB][0-9A-F]" + _B,
    "(?:E[1-9A-C]|E[EF])" + _B + _B,
    "ED[89][0-9A-F]" + _B,
    "F0(?:9[0-9A-F]|[AB][0-9A-F])" + _B + _B,
    "F[1-3]" + _B + _B + _B,
    "F48[0-9A-F]" + _B + _B,
])
# Maximal ill-formed subparts: the longest proper prefix of a well-formed
# sequence, else a single byte.
_UTF8_PARTIAL = "|".join([
    "E0[AB][0-9A-F]", "(?:E[1-9A-C]|E[EF])" + _B, "ED[89][0-9A-F]",
    "F0(?:9[0-9A-F]|[AB][0-9A-F])" + _B, "F0(?:9[0-9A-F]|[AB][0-9A-F])",
    "F[1-3]" + _B + _B, "F[1-3]" + _B, "F48[0-9A-F]" + _B, "F48[0-9A-F]",
    "[0-9A-F]{2}",
])


def utf8_text_sql(blob: str) -> str:
    """SQL decoding ``blob`` with one U+FFFD per maximal ill-formed subpart."""
    marked = (f"regexp_replace(hex({blob}), '((?:{_UTF8_VALID}))|((?:{_UTF8_PARTIAL}))', "
              f"'\\1<\\2>', 'g')")
    return (f"decode(unhex(regexp_replace(regexp_replace({marked}, '<>', '', 'g'), "
            f"'<[0-9A-F]+>', 'EFBFBD', 'g')))")


PAIR_RE = r"\A([^|]*)\|([^|]+)\|*\z"
TRIM_RE = r"\A[\x00-\x20]+|[\x00-\x20]+\z"

# Full upper-case mapping for the characters whose upper case is longer than
# one character (the ones that occur in line payloads), applied before UPPER.
_SPECIAL_UPPER = [("ß", "SS"), ("ﬀ", "FF"), ("ﬁ", "FI"), ("ﬂ", "FL"),
                  ("ﬃ", "FFI"), ("ﬄ", "FFL"), ("ﬅ", "ST"), ("ﬆ", "ST")]


def upper_full_sql(text: str) -> str:
    """SQL upper-casing ``text`` with the multi-character mappings above."""
    expr = text
    for src, dst in _SPECIAL_UPPER:
        expr = f"replace({expr}, '{src}', '{dst}')"
    return f"upper({expr})"


def _classified(table: str = "source_records") -> str:
    """CTEs ``rec`` (distinct records with ``line``), ``lines`` (classified, split
    and trimmed) and ``acc`` (accepted lines).  ``table`` is any relation with
    the envelope columns."""
    return f"""
WITH rec AS (
  SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", "timestamp",
         {utf8_text_sql('value')} AS line
  FROM {table}
), cls AS (
  SELECT *,
    CASE WHEN line IS NULL OR NOT contains(line, '|') THEN 'rejected'
         WHEN regexp_matches(line, '{PAIR_RE}') THEN 'pair'
         ELSE 'fallback' END AS outcome
  FROM rec
), split AS (
  SELECT *,
    CASE outcome WHEN 'pair' THEN regexp_extract(line, '{PAIR_RE}', 1)
                 WHEN 'fallback' THEN line END AS raw_key,
    CASE outcome WHEN 'pair' THEN regexp_extract(line, '{PAIR_RE}', 2)
                 WHEN 'fallback' THEN '' END AS payload
  FROM cls
), lines AS (
  SELECT *, regexp_replace(raw_key, '{TRIM_RE}', '', 'g') AS key,
         epoch_us("timestamp") // 1000 AS ms,
         CAST(timezone('UTC', "timestamp") AS DATE) AS day
  FROM split
), acc AS (
  SELECT * FROM lines WHERE outcome <> 'rejected'
)"""


_STATE = """, state AS (
  SELECT key, count(*) AS records, CAST(count_if(payload = '') AS BIGINT) AS empty,
         CAST(count(*) - 1 + count_if(payload = '') AS BIGINT) AS count,
         coalesce(last(ms ORDER BY partition, "offset") FILTER (WHERE payload = ''),
                  first(ms ORDER BY partition, "offset")) AS last_modified_ms
  FROM acc GROUP BY key
)"""

_TRACE = """, trace AS (
  SELECT partition, "offset", key, ms,
    CAST(count(*) OVER w - 1 + sum(CASE WHEN payload = '' THEN 1 ELSE 0 END) OVER w AS BIGINT) AS count,
    coalesce(last_value(CASE WHEN payload = '' THEN ms END IGNORE NULLS) OVER w,
             first_value(ms) OVER w) AS last_modified_ms,
    lead(ms) OVER (PARTITION BY key ORDER BY partition, "offset") AS next_ms
  FROM acc
  WINDOW w AS (PARTITION BY key ORDER BY partition, "offset"
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""

LINE_OUTCOMES_SQL = _classified() + """
SELECT partition, "offset", outcome, line, raw_key, key, payload FROM lines"""

LINE_COUNTERS_SQL = _classified() + """
SELECT count(*) AS records,
       CAST(count_if(outcome = 'rejected') AS BIGINT) AS rejected,
       CAST(count_if(outcome = 'pair') AS BIGINT) AS pairs,
       CAST(count_if(outcome = 'fallback') AS BIGINT) AS fallbacks
FROM lines"""

LINE_OUTCOMES_DAILY_SQL = _classified() + """
SELECT day, count(*) AS records,
       CAST(count_if(outcome = 'rejected') AS BIGINT) AS rejected,
       CAST(count_if(outcome = 'pair') AS BIGINT) AS pairs,
       CAST(count_if(outcome = 'fallback') AS BIGINT) AS fallbacks
FROM lines GROUP BY day"""

MAIN_OUTPUT_SQL = _classified() + f"""
SELECT partition, "offset", {upper_full_sql('payload')} AS value,
       'Print Sink> ' || {upper_full_sql('payload')} AS printed
FROM lines WHERE outcome = 'pair'"""

MAIN_OUTPUT_COUNTS_SQL = _classified() + f"""
SELECT {upper_full_sql('payload')} AS value, count(*) AS emitted
FROM lines WHERE outcome = 'pair' GROUP BY 1"""

KEY_ACTIVITY_DAILY_SQL = _classified() + """
SELECT key, day, count(*) AS records, CAST(count_if(payload = '') AS BIGINT) AS empty
FROM acc GROUP BY key, day"""

KEY_CASE_VARIANTS_SQL = _classified() + """
SELECT lower(key) AS fold, count(DISTINCT key) AS variants, count(*) AS records
FROM acc GROUP BY 1 HAVING count(DISTINCT key) >= 2"""

KEY_VOLUME_TOP_SQL = _classified() + """
, per_key AS (SELECT key, count(*) AS records FROM acc GROUP BY key)
SELECT CAST(row_number() OVER (ORDER BY records DESC, key) AS INTEGER) AS rank, key, records,
       records / (SELECT sum(records) FROM per_key) AS share
FROM per_key ORDER BY records DESC, key LIMIT 20"""

KEY_TIMEOUTS_SQL = _classified() + _STATE + """
SELECT key, count, last_modified_ms + 60000 AS deadline_ms FROM state"""

KEY_TIMEOUTS_AS_OF_SQL = _classified() + _STATE + """
SELECT key, count, last_modified_ms + 60000 AS deadline_ms FROM state
WHERE last_modified_ms + 60000 <= epoch_ms(TIMESTAMPTZ '2026-03-10 00:00:00+00')"""

FALLBACK_KEY_REPORT_SQL = _classified() + """
SELECT key, count(*) AS records, CAST(2 * count(*) - 1 AS BIGINT) AS count,
       last(ms ORDER BY partition, "offset") AS last_modified_ms
FROM acc WHERE outcome = 'fallback' GROUP BY key"""

KEY_STATE_TRACE_SQL = _classified() + _TRACE + """
SELECT partition, "offset", key, count, last_modified_ms FROM trace"""

KEY_TIMEOUTS_REPLAY_SQL = _classified() + _TRACE + """
SELECT key, partition, "offset", count, last_modified_ms + 60000 AS deadline_ms FROM trace
WHERE next_ms IS NULL OR (next_ms > last_modified_ms + 60000 AND next_ms > ms)"""

LINE_STATE_SQL = _classified() + _STATE + """
SELECT key, records, empty, count, last_modified_ms FROM state"""

LINE_TIMEOUT_CHANNELS_SQL = _classified() + _STATE + f"""
SELECT 'main' AS channel, partition, "offset", {upper_full_sql('payload')} AS value,
       CAST(NULL AS BIGINT) AS deadline_ms
FROM lines WHERE outcome = 'pair'
UNION ALL
SELECT 'side', NULL, NULL, key || ':' || CAST(count AS VARCHAR), last_modified_ms + 60000
FROM state"""

LINE_JOB_FROM_TIME_SQL = _classified() + f"""
, starts AS (
  SELECT partition, min("offset") AS start FROM rec
  WHERE "timestamp" >= TIMESTAMPTZ '2026-03-08 00:00:00+00' GROUP BY partition
)
SELECT l.partition, l."offset", {upper_full_sql('l.payload')} AS value
FROM lines l JOIN starts s ON l.partition = s.partition AND l."offset" >= s.start
WHERE l.outcome = 'pair'"""

KEYED_LINE_LOAD_SQL = """
SELECT seq, substr(text, 1, strpos(text, ':') - 1) AS key, substr(text, strpos(text, ':') + 1) AS value,
       event_ts AS "timestamp", 'source' AS topic
FROM producer_lines WHERE contains(text, ':')"""

PRODUCER_LINE_JOB_SQL = f"""
WITH v AS (SELECT seq, substr(text, strpos(text, ':') + 1) AS v FROM producer_lines WHERE contains(text, ':'))
SELECT seq, {upper_full_sql(f"regexp_extract(v, '{PAIR_RE}', 2)")} AS value
FROM v WHERE contains(v, '|') AND regexp_matches(v, '{PAIR_RE}')"""

_RESUMED_SOURCE = """(
  SELECT s.* FROM source_records s
  LEFT JOIN (SELECT partition, arg_max(committed_offset, (commit_ts, committed_offset)) AS start
             FROM offset_commits WHERE group_id = 'line-counter' AND topic = 'source'
             GROUP BY partition) r USING (partition)
  WHERE r.start IS NULL OR s."offset" >= r.start
)"""

LINE_JOB_RESUME_SQL = _classified(_RESUMED_SOURCE) + """
, new AS (
  SELECT key, count(*) AS n, count_if(payload = '') AS e,
         first(ms ORDER BY partition, "offset") AS f,
         last(ms ORDER BY partition, "offset") FILTER (WHERE payload = '') AS le
  FROM acc GROUP BY key
), saved AS (
  SELECT key, arg_max(count, batch_id) AS count, arg_max(last_modified_ms, batch_id) AS lm
  FROM key_state_log GROUP BY key
)
SELECT coalesce(s.key, n.key) AS key,
       CAST(CASE WHEN s.key IS NOT NULL THEN s.count + coalesce(n.n, 0) + coalesce(n.e, 0)
                 ELSE n.n - 1 + n.e END AS BIGINT) AS count,
       coalesce(n.le, s.lm, n.f) AS last_modified_ms,
       coalesce(n.n, 0) AS new_records
FROM saved s FULL JOIN new n ON s.key = n.key"""

KEY_STATE_GROWTH_DAILY_SQL = _classified() + """
, firsts AS (
  SELECT key, first(day ORDER BY partition, "offset") AS day, bool_or(outcome = 'fallback') AS fallback
  FROM acc GROUP BY key
), per_day AS (
  SELECT day, count(*) AS new_keys, CAST(count_if(fallback) AS BIGINT) AS new_fallback_keys
  FROM firsts GROUP BY day
)
SELECT day, new_keys, new_fallback_keys,
       CAST(sum(new_keys) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total_keys
FROM per_day"""

MALFORMED_LINE_TEMPLATES_SQL = _classified() + r"""
, bad AS (SELECT line, regexp_extract_all(line, '[^|\x00-\x20]+') AS words FROM rec
          WHERE line IS NOT NULL AND NOT regexp_matches(line, '\A([^|]*)\|([^|]+)\|*\z')),
w AS (SELECT generate_subscripts(words, 1) AS place, unnest(words) AS word FROM bad),
constant AS (SELECT place, word FROM w GROUP BY ALL HAVING count(*) * 100 >= (SELECT count(*) FROM bad)),
known AS (SELECT list((place, word)) AS known FROM constant),
t AS (SELECT line, list_transform(words, lambda x, i: CASE WHEN list_contains(known, (i, x)) THEN x ELSE '*' END) AS kept,
             regexp_split_to_array(line, '[^|\x00-\x20]+') AS gaps FROM bad, known)
SELECT array_to_string(list_transform(gaps, lambda g, i: g || coalesce(kept[i], '')), '') AS template,
       count(*) AS lines, min(line) AS example
FROM t GROUP BY ALL"""

MISTYPED_KEYS_SQL = _classified() + """
, k AS (SELECT key, count(*) AS n FROM lines WHERE outcome = 'pair' GROUP BY key)
SELECT a.key AS key_a, b.key AS key_b, a.n AS records_a, b.n AS records_b
FROM k a JOIN k b ON a.key < b.key AND abs(length(a.key) - length(b.key)) <= 1
 AND len(list_filter(range(1, greatest(length(a.key), length(b.key)) + 1), lambda i:
   a.key[1:i - 1] = b.key[1:i - 1] AND (a.key[i + 1:] = b.key[i + 1:] OR a.key[i:] = b.key[i + 1:] OR a.key[i + 1:] = b.key[i:]))) > 0"""
