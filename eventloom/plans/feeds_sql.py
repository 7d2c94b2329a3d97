"""Result SQL (DuckDB dialect): what the feed jobs in ``eventloom.plans.feeds`` return.

Each constant states, over the stored tables registered as views under their
own names, what the job of the same name returns. The tests run both and
compare. Approximate jobs have no constant here; their tests bound the error.
"""

# The three feeds united by column name; a column a feed lacks is null.
UNITED = """
united AS (
  SELECT seq, vin, speed, distance, eventTime, sourceType, source,
         CAST(NULL AS INTEGER) AS attr21, CAST(NULL AS INTEGER) AS attr31, CAST(NULL AS INTEGER) AS attr32,
         CAST(NULL AS VARCHAR) AS device_time, arrival_ts
  FROM can_feed
  UNION ALL
  SELECT seq, vin, speed, distance, eventTime, sourceType, source, attr21, NULL, NULL, NULL, arrival_ts FROM iis_feed
  UNION ALL
  SELECT seq, vin, speed, distance, eventTime, sourceType, source, NULL, attr31, attr32, device_time, arrival_ts
  FROM sms_feed
),
valid AS (SELECT * FROM united WHERE vin IS NOT NULL AND eventTime IS NOT NULL)"""

# Window start: floor(t / 100) * 100, also for times before the epoch.
WS = "(eventTime - (((eventTime % 100) + 100) % 100))"

SURVIVORS = f"""
survivors AS (
  SELECT *, {WS} AS windowStart FROM valid
  QUALIFY row_number() OVER (PARTITION BY vin, eventTime ORDER BY seq DESC) = 1
),
merged AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY vin, windowStart ORDER BY eventTime) AS INTEGER) AS cnt
  FROM survivors
)"""

SOURCE_CONFORM = """
SELECT seq, vin, speed, distance, eventTime - 1 AS eventTime, CAST(2 AS INTEGER) AS sourceType, 'IIS' AS source,
       CAST(1 AS INTEGER) AS attr21, arrival_ts
FROM iis_feed"""

UNION_STREAMS = f"WITH {UNITED} SELECT * FROM united"

KEYED_TUMBLING_WINDOW = f"""
WITH {UNITED}
SELECT seq, vin, eventTime, {WS} AS windowStart, {WS} + 100 AS windowEnd FROM valid"""

FEED_VALIDATE = f"""
WITH {UNITED}
SELECT source, seq, CASE WHEN vin IS NULL THEN 'null_vin' ELSE 'null_eventTime' END AS reason
FROM united WHERE vin IS NULL OR eventTime IS NULL"""

# Strict clock text: yyyy-MM-ddTHH:mm:ss. and 1-6 fraction digits, a real date, read as UTC.
_STRICT = """
CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\\.[0-9]{{1,6}}')
     THEN (try_strptime(substr({c}, 1, 19), '%Y-%m-%dT%H:%M:%S')
           + to_microseconds(CAST(rpad(substr({c}, 21), 6, '0') AS BIGINT))) AT TIME ZONE 'UTC' END"""

TIMESTAMP_NORMALIZE = f"""
WITH p AS (SELECT seq, device_time, arrival_ts, {_STRICT.format(c='device_time')} AS ts FROM sms_feed)
SELECT seq, device_time, coalesce(ts, arrival_ts) AS device_ts, ts IS NULL AS parse_failed FROM p"""

MERGE_ORDERED = f"WITH {UNITED}, {SURVIVORS} SELECT * FROM merged"

MERGE_ORDERED_RANGE = f"""
WITH {UNITED.replace("valid AS (SELECT * FROM united WHERE vin IS NOT NULL AND eventTime IS NOT NULL)",
                     "valid AS (SELECT * FROM united WHERE vin IS NOT NULL AND eventTime >= 1715040000000 AND eventTime < 1715126400000)")},
{SURVIVORS} SELECT * FROM merged"""

DRAIN_SINK = f"WITH {UNITED}, {SURVIVORS} SELECT count(*) AS rows FROM merged"

DEDUP_LAST_WINS = f"""
WITH {UNITED}
SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY vin, eventTime ORDER BY seq DESC) = 1"""

_LOSERS = f"""
{UNITED},
d AS (SELECT DISTINCT seq, vin, eventTime, source FROM valid),
w AS (SELECT *, max(seq) OVER (PARTITION BY vin, eventTime) AS winner_seq,
             arg_max(source, seq) OVER (PARTITION BY vin, eventTime) AS winner_source FROM d),
losers AS (SELECT seq, vin, eventTime, source, winner_seq, winner_source FROM w WHERE seq <> winner_seq)"""

DEDUP_LOSERS = f"WITH {_LOSERS} SELECT * FROM losers"

DEDUP_LOSS_BY_FEED = f"""
WITH {_LOSERS}
SELECT source AS lost_source, winner_source, count(*) AS rows FROM losers GROUP BY 1, 2"""

WINDOW_SEQUENCE = f"WITH {UNITED}, {SURVIVORS} SELECT seq, vin, eventTime, windowStart, cnt FROM merged"

WINDOW_SORT = f"""
WITH {UNITED}, {SURVIVORS}
SELECT vin, windowStart, list(eventTime ORDER BY eventTime) AS event_times, list(seq ORDER BY eventTime) AS seqs
FROM merged GROUP BY vin, windowStart"""

_DISTINCT_COUNT = f"""
counts AS (SELECT vin, {WS} AS windowStart, count(DISTINCT eventTime) AS n FROM valid GROUP BY 1, 2)"""

WINDOW_DISTINCT_COUNT = f"WITH {UNITED}, {_DISTINCT_COUNT} SELECT * FROM counts"

WINDOW_SIZE_HISTOGRAM = f"WITH {UNITED}, {_DISTINCT_COUNT} SELECT n AS size, count(*) AS windows FROM counts GROUP BY n"

WINDOW_SIZE_TAP = f"""
WITH {UNITED}, {_DISTINCT_COUNT}
SELECT vin, windowStart, 'ProcessWindowFunctionTreeMap: ' || CAST(n AS VARCHAR) AS message FROM counts"""

STAGE_AUDIT_TAP = f"""
WITH {UNITED}
SELECT seq, 'watermarkedStream: +I{{' || concat_ws(', ', 'attr31=' || attr31, 'distance=' || CAST(distance AS VARCHAR),
       'sourceType=' || sourceType, 'eventTime=' || eventTime, 'vin=' || vin, 'source=' || source,
       'speed=' || speed, 'attr21=' || attr21, 'attr32=' || attr32) || '}}' AS message
FROM united"""

STAGE_AUDIT_TAP_OUTPUT = f"""
WITH {UNITED}, {SURVIVORS}
SELECT vin, eventTime, 'windowed_value: +I{{' || concat_ws(', ', 'attr31=' || attr31,
       'distance=' || CAST(distance AS VARCHAR), 'sourceType=' || sourceType, 'windowStart=' || windowStart,
       'eventTime=' || eventTime, 'cnt=' || cnt, 'vin=' || vin, 'source=' || source, 'speed=' || speed,
       'attr21=' || attr21, 'attr32=' || attr32) || '}}' AS message
FROM merged"""

# Greatest event time among valid rows delivered strictly before each row.
_DELIVERY = f"""
{UNITED},
d AS (SELECT DISTINCT seq, vin, eventTime, source FROM valid),
m AS (SELECT *, {WS} AS windowStart,
             max(eventTime) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
      FROM d)"""

WATERMARK_BOUNDED = f"WITH {_DELIVERY} SELECT seq, max_before - 60100 AS watermark FROM m"

LATE_ROW_REPORT = f"""
WITH {_DELIVERY}
SELECT seq, vin, eventTime, source, windowStart, max_before - 60100 AS watermark,
       max_before - 60100 - (windowStart + 100) AS lateness_ms
FROM m WHERE windowStart + 100 <= max_before - 60100"""

LATE_ROWS_BY_FEED = f"""
WITH {_DELIVERY}
SELECT source, eventTime - (((eventTime % 3600000) + 3600000) % 3600000) AS hourStart, count(*) AS rows,
       count(*) FILTER (WHERE windowStart + 100 <= max_before - 60100) AS late_rows
FROM m GROUP BY 1, 2"""

LATE_ROWS_BY_VEHICLE = f"""
WITH {_DELIVERY}
SELECT vin, eventTime - (((eventTime % 86400000) + 86400000) % 86400000) AS dayStart, count(*) AS rows,
       count(*) FILTER (WHERE windowStart + 100 <= max_before - 60100) AS late_rows,
       max(max_before - 60100 - (windowStart + 100)) FILTER (WHERE windowStart + 100 <= max_before - 60100) AS max_lateness_ms
FROM m GROUP BY 1, 2"""

VEHICLE_TRIPS = f"""
WITH {UNITED}, {SURVIVORS},
pauses AS (SELECT vin, eventTime, speed, lead(eventTime) OVER w - eventTime AS pause, eventTime - lag(eventTime) OVER w AS before
           FROM survivors WINDOW w AS (PARTITION BY vin ORDER BY eventTime)),
numbered AS (SELECT *, sum(CASE WHEN before > 300000 THEN 1 ELSE 0 END) OVER (PARTITION BY vin ORDER BY eventTime) AS trip FROM pauses)
SELECT vin, min(eventTime) AS tripStart, max(eventTime) AS tripEnd, count(*) AS readings, max(speed) AS max_speed,
       coalesce(sum(CASE WHEN pause <= 300000 THEN CAST(speed AS DOUBLE) / 3.6 * pause / 1000 END), 0) AS distance_m
FROM numbered GROUP BY vin, trip"""

_READING = """
{c} AS (SELECT vin, eventTime, speed, distance FROM {c}_feed WHERE vin IS NOT NULL AND eventTime IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY vin, eventTime ORDER BY seq DESC) = 1)"""

VEHICLE_STATE_TIMELINE = f"""
WITH {UNITED}, {_READING.format(c="can")}, {_READING.format(c="iis")}, {_READING.format(c="sms")},
moments AS (SELECT DISTINCT vin, eventTime FROM valid)
SELECT m.vin, m.eventTime, can.eventTime AS can_time, can.speed AS can_speed, can.distance AS can_distance,
       iis.eventTime AS iis_time, iis.speed AS iis_speed, iis.distance AS iis_distance,
       sms.eventTime AS sms_time, sms.speed AS sms_speed, sms.distance AS sms_distance
FROM moments m
ASOF LEFT JOIN can ON can.vin = m.vin AND m.eventTime >= can.eventTime
ASOF LEFT JOIN iis ON iis.vin = m.vin AND m.eventTime >= iis.eventTime
ASOF LEFT JOIN sms ON sms.vin = m.vin AND m.eventTime >= sms.eventTime"""

# The console's pattern ends after another field behind source, so a line whose row has none doesn't match.
AUDIT_LOG_ROUNDTRIP = f"""
WITH {UNITED}, {SURVIVORS},
found AS (SELECT *, speed IS NOT NULL OR attr21 IS NOT NULL OR attr32 IS NOT NULL AS ok FROM merged)
SELECT marker, vin, eventTime, CASE WHEN ok THEN CAST(sourceType AS VARCHAR) END AS log_sourceType,
       CASE WHEN ok THEN CAST(windowStart AS VARCHAR) END AS log_windowStart,
       CASE WHEN ok THEN CAST(eventTime AS VARCHAR) END AS log_eventTime, CASE WHEN ok THEN CAST(cnt AS VARCHAR) END AS log_cnt,
       CASE WHEN ok THEN vin END AS log_vin, CASE WHEN ok THEN source END AS log_source, ok AS parses_back
FROM found, (VALUES ('windowed_value'), ('ProcessWindowFunction')) AS t(marker)"""

WATERMARK_DELAY_SWEEP = f"""
WITH {_DELIVERY}, delays AS (SELECT unnest([0, 1000, 10000, 60100, 300000, 3600000]) AS delay_ms)
SELECT CAST(delay_ms AS BIGINT) AS delay_ms, source, count(*) AS rows,
       count(*) FILTER (WHERE windowStart + 100 <= max_before - delay_ms) AS late_rows
FROM m, delays GROUP BY 1, 2"""

WINDOW_CLOSE_LATENCY = f"""
WITH {UNITED},
d AS (SELECT DISTINCT seq, vin, eventTime, arrival_ts FROM valid),
firsts AS (SELECT eventTime, min(seq) AS s FROM d GROUP BY eventTime),
suffix AS (SELECT eventTime, min(s) OVER (ORDER BY eventTime DESC ROWS UNBOUNDED PRECEDING) AS close_seq FROM firsts),
arrivals AS (SELECT seq, min(arrival_ts) AS a FROM d GROUP BY seq),
wins AS (SELECT DISTINCT vin, {WS} AS windowStart FROM d),
t AS (SELECT vin, windowStart, windowStart + 100 + 60100 AS thr FROM wins)
SELECT t.vin, t.windowStart, arrivals.a AS close_arrival,
       CAST(epoch_us(arrivals.a) AS DOUBLE) / 1000.0 - (t.windowStart + 100) AS wait_ms
FROM t ASOF LEFT JOIN suffix ON suffix.eventTime >= t.thr
LEFT JOIN arrivals ON arrivals.seq = suffix.close_seq"""

OUT_OF_ORDER_ROWS = f"""
WITH {UNITED},
d AS (SELECT DISTINCT seq, vin, source, eventTime FROM valid),
m AS (SELECT *, max(eventTime) OVER (PARTITION BY vin, source ORDER BY seq
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb FROM d)
SELECT source, count(*) AS rows, count(*) FILTER (WHERE mb > eventTime) AS out_of_order FROM m GROUP BY source"""

RUNNING_DISTANCE = f"""
WITH {UNITED},
d AS (SELECT DISTINCT seq, vin, source, eventTime, speed FROM valid)
SELECT seq, vin, source, eventTime,
       CAST(sum(coalesce(speed, 0)) OVER (PARTITION BY vin, source ORDER BY eventTime, seq
                                          ROWS UNBOUNDED PRECEDING) AS DOUBLE) / 3.6 AS distance_run
FROM d"""

BOUNDED_RUNNING_TOTAL = """
WITH RECURSIVE d AS (
  SELECT step_id, vin, eventTime, coalesce(delta, 0) AS delta,
         row_number() OVER (PARTITION BY vin ORDER BY eventTime, step_id) AS n
  FROM speed_steps WHERE vin IS NOT NULL AND eventTime IS NOT NULL
), r AS (
  SELECT vin, n, step_id, eventTime, least(100, greatest(0, 50 + delta)) AS level FROM d WHERE n = 1
  UNION ALL
  SELECT d.vin, d.n, d.step_id, d.eventTime, least(100, greatest(0, r.level + d.delta))
  FROM r JOIN d ON d.vin = r.vin AND d.n = r.n + 1
)
SELECT step_id, vin, eventTime, CAST(level AS INTEGER) AS level FROM r"""

# Exact distinct counts, to check the estimates of hourly_distinct_times_approx.
HOURLY_DISTINCT_TIMES_EXACT = f"""
WITH {UNITED}
SELECT vin, eventTime - (((eventTime % 3600000) + 3600000) % 3600000) AS hourStart,
       count(DISTINCT eventTime) AS distinct_times
FROM valid GROUP BY 1, 2"""

VEHICLE_LATEST = f"""
WITH {UNITED}
SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY vin ORDER BY eventTime DESC, seq DESC) = 1"""

FEED_CLOCK_OFFSET = """
WITH can AS (SELECT DISTINCT vin, eventTime AS t FROM can_feed WHERE vin IS NOT NULL AND eventTime IS NOT NULL),
r AS (SELECT DISTINCT vin, eventTime, 'IIS' AS feed FROM iis_feed WHERE vin IS NOT NULL AND eventTime IS NOT NULL
      UNION ALL SELECT DISTINCT vin, eventTime, 'SMS' FROM sms_feed WHERE vin IS NOT NULL AND eventTime IS NOT NULL),
p AS (SELECT r.*, b.t AS before, a.t AS after FROM r
      ASOF LEFT JOIN can b ON b.vin = r.vin AND r.eventTime >= b.t
      ASOF LEFT JOIN can a ON a.vin = r.vin AND r.eventTime <= a.t),
o AS (SELECT *, CASE WHEN before IS NULL OR after - eventTime < eventTime - before THEN eventTime - after ELSE eventTime - before END AS d FROM p)
SELECT vin, feed, eventTime - (((eventTime % 86400000) + 86400000) % 86400000) AS dayStart, count(*) AS readings,
       count(*) FILTER (WHERE abs(d) <= 250) AS paired, median(d) FILTER (WHERE abs(d) <= 250) AS offset_ms
FROM o GROUP BY 1, 2, 3"""

FEED_OUTAGES = """
WITH r AS (SELECT DISTINCT vin, eventTime AS t, feed FROM (
             SELECT vin, eventTime, 'CAN' AS feed FROM can_feed UNION ALL SELECT vin, eventTime, 'IIS' FROM iis_feed
             UNION ALL SELECT vin, eventTime, 'SMS' FROM sms_feed) WHERE vin IS NOT NULL AND eventTime IS NOT NULL),
m AS (SELECT vin, t, t - lag(t) OVER w AS pause, row_number() OVER w AS place
      FROM (SELECT DISTINCT vin, t FROM r) WINDOW w AS (PARTITION BY vin ORDER BY t)),
n AS (SELECT *, sum(CASE WHEN pause > 300000 THEN 1 ELSE 0 END) OVER (PARTITION BY vin ORDER BY t) AS trip FROM m),
trips AS (SELECT vin, trip, min(t) AS tripStart, max(t) AS tripEnd FROM n GROUP BY vin, trip),
marks AS (SELECT vin, feed, t FROM r
          UNION SELECT vin, feed, tripStart FROM trips, (VALUES ('CAN'), ('IIS'), ('SMS')) AS f(feed)
          UNION SELECT vin, feed, tripEnd FROM trips, (VALUES ('CAN'), ('IIS'), ('SMS')) AS f(feed)),
s AS (SELECT k.vin, k.feed, n.trip, n.t, n.place, lag(n.t) OVER w AS before, lag(n.place) OVER w AS place_before
      FROM marks k JOIN n ON n.vin = k.vin AND n.t = k.t WINDOW w AS (PARTITION BY k.vin, k.feed, n.trip ORDER BY n.t))
SELECT s.vin, s.feed, s.before AS outageStart, s.t AS outageEnd, trips.tripStart, s.place - s.place_before - 1 AS missed
FROM s JOIN trips ON trips.vin = s.vin AND trips.trip = s.trip WHERE s.t - s.before > 60000 AND s.place - s.place_before > 1"""
