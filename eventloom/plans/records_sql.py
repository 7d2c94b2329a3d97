"""Result SQL (DuckDB dialect): what the raw JSON record jobs in ``eventloom.plans.records`` return."""

from eventloom.plans.feeds_sql import _STRICT, UNITED

# JSON functions see only valid JSON text; anything else reads as NULL.
_J = "(CASE WHEN json_valid(value) THEN value END)"
_IS_OBJECT = f"coalesce(json_type({_J}) = 'OBJECT', false)"
_INTEGRAL = "('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'UBIGINT')"


def _str(f: str) -> str:
    return f"CASE WHEN json_type({_J}, '$.{f}') = 'VARCHAR' THEN {_J} ->> '$.{f}' END"


def _int(f: str, t: str = "INTEGER") -> str:
    return f"CASE WHEN json_type({_J}, '$.{f}') IN {_INTEGRAL} THEN TRY_CAST({_J} ->> '$.{f}' AS {t}) END"


def _dbl(f: str) -> str:
    return f"CASE WHEN json_type({_J}, '$.{f}') IN {_INTEGRAL[:-1]}, 'DOUBLE') THEN TRY_CAST({_J} ->> '$.{f}' AS DOUBLE) END"


# eventTime: an integer, bare or quoted with spaces around.
_TIME = f"""CASE WHEN json_type({_J}, '$.eventTime') IN {_INTEGRAL} THEN TRY_CAST({_J} ->> '$.eventTime' AS BIGINT)
     WHEN json_type({_J}, '$.eventTime') = 'VARCHAR' AND regexp_full_match(trim({_J} ->> '$.eventTime'), '[+-]?[0-9]+')
     THEN TRY_CAST(trim({_J} ->> '$.eventTime') AS BIGINT) END"""

_TYPED = f"""
typed AS (
  SELECT record_id, shard, arrival_ts, value,
         {_str('vin')} AS vin, {_int('speed')} AS speed, {_dbl('distance')} AS distance, {_TIME} AS eventTime,
         {_int('sourceType')} AS sourceType, {_str('source')} AS source, {_int('attr21')} AS attr21,
         {_int('attr31')} AS attr31, {_int('attr32')} AS attr32, {_str('sentAt')} AS sentAt,
         {_dbl('pos.lat')} AS lat, {_dbl('pos.lon')} AS lon, {_str('fw')} AS fw
  FROM feed_json WHERE {_IS_OBJECT}
)"""

EVENT_TIME_ASSIGN = f"""
WITH {_TYPED}
SELECT record_id, eventTime, epoch_ms(eventTime) AT TIME ZONE 'UTC' AS event_ts FROM typed WHERE eventTime IS NOT NULL"""

JSON_CORRUPT_QUARANTINE = f"""
WITH r AS (
  SELECT record_id, shard, arrival_ts, value,
         CASE WHEN value IS NULL THEN 'null_value'
              WHEN NOT {_IS_OBJECT} THEN 'not_object'
              WHEN json_type({_J}, '$.vin') IS DISTINCT FROM 'VARCHAR' THEN 'missing_vin'
              WHEN ({_TIME}) IS NULL THEN 'invalid_time' END AS reason
  FROM feed_json
)
SELECT * FROM r WHERE reason IS NOT NULL"""

JSON_SENT_TIME_NORMALIZE = f"""
WITH {_TYPED}, p AS (SELECT record_id, arrival_ts, sentAt, {_STRICT.format(c='sentAt')} AS ts FROM typed)
SELECT record_id, sentAt AS sent_text, coalesce(ts, arrival_ts) AS sent_ts, ts IS NULL AS parse_failed FROM p"""

JSON_STREAM_INGEST = f"""
WITH {_TYPED}
SELECT f.record_id, f.shard, f.arrival_ts, t.vin, t.speed, t.distance, t.eventTime, t.sourceType, t.source,
       t.attr21, t.attr31, t.attr32, t.sentAt, t.lat, t.lon, t.fw,
       CASE WHEN f.value IS NOT NULL AND t.record_id IS NULL THEN f.value END AS corrupt_record
FROM feed_json f LEFT JOIN (SELECT DISTINCT * FROM typed) t
  ON t.record_id = f.record_id AND t.value = f.value AND t.arrival_ts = f.arrival_ts"""

MERGE_ORDERED_JSON_BACKFILL = f"""
WITH {_TYPED},
survivors AS (
  SELECT *, eventTime - (((eventTime % 100) + 100) % 100) AS windowStart FROM typed
  WHERE vin IS NOT NULL AND eventTime IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY vin, eventTime ORDER BY arrival_ts DESC, record_id DESC) = 1
)
SELECT vin, speed, distance, eventTime, sourceType, source, attr21, attr31, attr32, sentAt, record_id, arrival_ts,
       windowStart, CAST(row_number() OVER (PARTITION BY vin, windowStart ORDER BY eventTime) AS INTEGER) AS cnt
FROM survivors"""

EXTERNAL_STREAM_CUTOVER_CHECK = f"""
WITH {UNITED}, {_TYPED},
f AS (SELECT * FROM valid WHERE source IS NOT NULL QUALIFY row_number() OVER (PARTITION BY vin, eventTime, source ORDER BY seq DESC) = 1),
j AS (SELECT * FROM typed WHERE vin IS NOT NULL AND eventTime IS NOT NULL AND source IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY vin, eventTime, source ORDER BY arrival_ts DESC, record_id DESC) = 1)
SELECT coalesce(f.vin, j.vin) AS vin, coalesce(f.eventTime, j.eventTime) AS eventTime, coalesce(f.source, j.source) AS source, f.seq, j.record_id,
       CASE WHEN j.record_id IS NULL THEN 'feed_only' WHEN f.seq IS NULL THEN 'json_only'
            WHEN f.speed IS DISTINCT FROM j.speed OR f.distance IS DISTINCT FROM j.distance OR f.sourceType IS DISTINCT FROM j.sourceType
              OR f.attr21 IS DISTINCT FROM j.attr21 OR f.attr31 IS DISTINCT FROM j.attr31 OR f.attr32 IS DISTINCT FROM j.attr32 THEN 'differs' ELSE 'same' END AS status
FROM f FULL JOIN j ON f.vin = j.vin AND f.eventTime = j.eventTime AND f.source = j.source"""
