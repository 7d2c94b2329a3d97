"""Result SQL (DuckDB dialect): what the job-log queries in ``eventloom.plans.logs`` return."""

_IN = "sourceType=(.*?), eventTime=(.*?), vin=(.*?), source=(.*?), "
_OUT = "sourceType=(.*?), windowStart=(.*?), eventTime=(.*?), cnt=(.*?), vin=(.*?), source=(.*?), "


def _grp(pattern: str, i: int) -> str:
    return f"CASE WHEN regexp_matches(message, '{pattern}') THEN regexp_extract(message, '{pattern}', {i}) END"


def _int(text: str, t: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS {t}) END"


LOG_MARKER_FILTER = """
SELECT log_seq, log_ts, level, task, message FROM task_log WHERE contains(message, 'ProcessWindowFunction:')"""

LOG_FIELD_EXTRACT = f"""
SELECT log_seq, log_ts, {_grp(_OUT, 1)} AS sourceType, {_grp(_OUT, 2)} AS windowStart, {_grp(_OUT, 3)} AS eventTime,
       {_grp(_OUT, 4)} AS cnt, {_grp(_OUT, 5)} AS vin, {_grp(_OUT, 6)} AS source
FROM task_log WHERE message IS NOT NULL"""

ORDERED_LIMIT = "SELECT log_ts, log_seq, level, message FROM task_log ORDER BY log_ts, log_seq LIMIT 1000"

LOG_INPUT_TRACE = f"""
SELECT log_ts, {_int(_grp(_IN, 2))} AS eventTime, {_grp(_IN, 3)} AS vin, {_grp(_IN, 4)} AS source,
       {_int(_grp(_IN, 1), 'INTEGER')} AS sourceType
FROM task_log WHERE contains(message, 'watermarkedStream') ORDER BY log_ts, log_seq LIMIT 2000"""

_OUT_SELECT = f"""
SELECT {_int(_grp(_OUT, 2))} AS windowStart, log_ts, {_int(_grp(_OUT, 3))} AS eventTime,
       {_int(_grp(_OUT, 4), 'INTEGER')} AS cnt, {_grp(_OUT, 5)} AS vin, {_grp(_OUT, 6)} AS source,
       {_int(_grp(_OUT, 1), 'INTEGER')} AS sourceType, log_seq
FROM task_log"""

LOG_OUTPUT_TRACE = f"""
SELECT windowStart, log_ts, eventTime, cnt, vin, source, sourceType
FROM ({_OUT_SELECT} WHERE contains(message, 'windowed_value'))
ORDER BY eventTime ASC NULLS LAST, log_seq LIMIT 1000"""

LOG_WINDOW_TRACE = f"""
SELECT windowStart, log_ts, eventTime, cnt, vin, source, sourceType
FROM ({_OUT_SELECT} WHERE contains(message, 'ProcessWindowFunction:'))
ORDER BY log_ts, log_seq LIMIT 2000"""

LOG_WINDOW_SIZES = """
SELECT log_ts, message FROM task_log WHERE contains(message, 'ProcessWindowFunctionTreeMap')
ORDER BY log_ts, log_seq LIMIT 2000"""

_DIFF_IN = "eventTime=(.*?), vin=(.*?), "
_DIFF_OUT = "eventTime=(.*?), cnt=(.*?), vin=(.*?), "

LOG_INPUT_OUTPUT_DIFF = f"""
WITH lines AS (SELECT DISTINCT log_seq, log_ts, message FROM task_log WHERE message IS NOT NULL),
i AS (SELECT log_seq, log_ts, {_grp(_DIFF_IN, 2)} AS vin, {_int(_grp(_DIFF_IN, 1))} AS eventTime
      FROM lines WHERE contains(message, 'watermarkedStream')),
o AS (SELECT {_grp(_DIFF_OUT, 3)} AS vin, {_int(_grp(_DIFF_OUT, 1))} AS eventTime
      FROM lines WHERE contains(message, 'windowed_value'))
SELECT log_seq, log_ts, vin, eventTime FROM i
WHERE eventTime IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM o WHERE o.vin = i.vin AND o.eventTime = i.eventTime)"""

_DUP = "windowStart=(.*?), eventTime=(.*?), cnt=(.*?), vin=(.*?), "

LOG_OUTPUT_DUPLICATES = f"""
WITH o AS (
  SELECT log_seq, {_grp(_DUP, 4)} AS vin, {_int(_grp(_DUP, 1))} AS windowStart, {_int(_grp(_DUP, 3), 'INTEGER')} AS cnt
  FROM task_log WHERE contains(message, 'windowed_value')
)
SELECT vin, windowStart, cnt, count(DISTINCT log_seq) AS lines FROM o
WHERE vin IS NOT NULL AND windowStart IS NOT NULL AND cnt IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(DISTINCT log_seq) > 1"""

# Pieces between ", "; the last one counts only if a brace ends it.
_PIECES = "list_filter(string_split(body, ', '), lambda x, i: contains(x, '}') OR i < len(string_split(body, ', ')))"


def _field(name: str, kind: str) -> str:
    v = f"vals[list_position(names, '{name}')]"
    if kind == "text":
        return v
    if kind == "double":
        return f"CASE WHEN regexp_full_match({v}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST({v} AS DOUBLE) END"
    return _int(v, kind)


_LATEST = "QUALIFY row_number() OVER (PARTITION BY vin, eventTime ORDER BY log_ts DESC, log_seq DESC) = 1"
_TOLD = "row({0}.windowStart, {0}.cnt, {0}.distance, {0}.sourceType, {0}.source, {0}.speed, {0}.attr21, {0}.attr31, {0}.attr32)"

LOG_PARSE_ALL = f"""
WITH taps AS (
  SELECT DISTINCT log_seq, log_ts, level, message FROM task_log
  WHERE starts_with(message, 'watermarkedStream: +I{{') OR starts_with(message, 'ProcessWindowFunction: +I{{')
     OR starts_with(message, 'windowed_value: +I{{')
), p AS (
  SELECT log_seq, log_ts, level, split_part(message, ': ', 1) AS marker,
         list_transform({_PIECES}, lambda x: regexp_extract(x, '^([^=,{{}}]+)=', 1)) AS names,
         list_transform({_PIECES}, lambda x: regexp_extract(x, '^[^=,{{}}]+=([^}}]*)', 1)) AS vals
  FROM (SELECT *, substr(message, strpos(message, '{{') + 1) AS body FROM taps)
)
SELECT log_seq, log_ts, level, marker, {_field('distance', 'double')} AS distance,
       {_field('sourceType', 'INTEGER')} AS sourceType, {_field('windowStart', 'BIGINT')} AS windowStart,
       {_field('eventTime', 'BIGINT')} AS eventTime, {_field('cnt', 'INTEGER')} AS cnt, {_field('vin', 'text')} AS vin,
       {_field('source', 'text')} AS source, {_field('speed', 'INTEGER')} AS speed,
       {_field('attr21', 'INTEGER')} AS attr21, {_field('attr31', 'INTEGER')} AS attr31,
       {_field('attr32', 'INTEGER')} AS attr32
FROM p"""

LOG_MERGE_REPLAY_CHECK = f"""
WITH parsed AS ({LOG_PARSE_ALL}),
valid AS (SELECT * FROM parsed WHERE vin IS NOT NULL AND eventTime IS NOT NULL),
latest AS (SELECT * REPLACE (eventTime - (((eventTime % 100) + 100) % 100) AS windowStart)
           FROM valid WHERE marker = 'watermarkedStream' {_LATEST}),
e AS (SELECT * REPLACE (CAST(row_number() OVER (PARTITION BY vin, windowStart ORDER BY eventTime) AS INTEGER) AS cnt) FROM latest),
o AS (SELECT * FROM valid WHERE marker = 'windowed_value' {_LATEST})
SELECT coalesce(e.vin, o.vin) AS vin, coalesce(e.eventTime, o.eventTime) AS eventTime, e.cnt AS expected_cnt, o.cnt AS logged_cnt,
       CASE WHEN o.vin IS NULL THEN 'missing' WHEN e.vin IS NULL THEN 'unexpected'
            WHEN {_TOLD.format('e')} IS DISTINCT FROM {_TOLD.format('o')} THEN 'differs' ELSE 'ok' END AS status
FROM e FULL JOIN o ON e.vin = o.vin AND e.eventTime = o.eventTime"""

LOG_LATENCY_BY_HOUR = f"""
WITH parsed AS ({LOG_PARSE_ALL}),
r AS (SELECT vin, eventTime, source, min(log_ts) FILTER (WHERE marker = 'watermarkedStream') AS a,
             min(log_ts) FILTER (WHERE marker = 'windowed_value') AS b
      FROM parsed WHERE vin IS NOT NULL AND eventTime IS NOT NULL AND source IS NOT NULL GROUP BY 1, 2, 3),
w AS (SELECT *, CAST(epoch_us(b) - epoch_us(a) AS DOUBLE) / 1000 AS wait FROM r WHERE a IS NOT NULL)
SELECT source, date_trunc('hour', a) AS hourStart, count(*) AS readings, count(b) AS emitted,
       quantile_disc(wait, 0.5) AS p50_ms, quantile_disc(wait, 0.99) AS p99_ms, max(wait) AS max_ms
FROM w GROUP BY 1, 2"""
