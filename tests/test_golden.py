"""Small hand-built cases: ties, window edges, differing schemas, bad input, log round trips."""

import datetime as dt

import pytest

from pyspark.sql import functions as F

from eventloom.functions.time import duration_ms
from eventloom.operators.conform import event_time_assign, source_conform, timestamp_normalize, union_streams
from eventloom.operators.logs import log_parse_all
from eventloom.operators.records import parse_records, quarantine_reasons
from eventloom.functions.jsonfields import parse_record, typed_field
from eventloom.operators.windows import dedup_last_wins, merge_ordered, window_sort

FEED = "seq long, vin string, eventTime long, sourceType int"

# Ties and window edges: (seq, vin, eventTime, sourceType) -> expected (windowStart, cnt) or None.
EDGES = [
    ((1, "v0", 1050, 1), None),          # replaced by seq 3 from another feed
    ((2, "v0", 1010, 2), (1000, 2)),     # out of order
    ((3, "v0", 1050, 3), (1000, 3)),     # last arrival wins
    ((4, "v0", 1099, 1), (1000, 4)),     # last millisecond of the window
    ((5, "v0", 1100, 2), (1100, 1)),     # end is exclusive; cnt restarts
    ((6, "v1", 1050, 1), (1000, 1)),     # keys are independent
    ((7, "v0", 1000, 3), (1000, 1)),     # start is inclusive
    ((8, "v1", -1, 1), (-100, 1)),       # before the epoch
]


def test_ties_and_window_edges(spark):
    df = spark.createDataFrame([r for r, _ in EDGES], FEED)
    got = {r.seq: (r.windowStart, r.cnt) for r in merge_ordered(df, 100).collect()}
    want = {r[0]: e for r, e in EDGES if e is not None}
    assert got == want


def test_merge_ignores_input_order_and_partitioning(spark):
    rows = [r for r, _ in EDGES]
    a = merge_ordered(spark.createDataFrame(rows, FEED), 100).collect()
    b = merge_ordered(spark.createDataFrame(list(reversed(rows)), FEED).repartition(5), 100).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_last_arrival_is_kept_whole_not_first(spark):
    rows = [(1, "v0", 10, 1, 55), (2, "v0", 10, 2, None), (2, "v0", 10, 2, None)]
    df = spark.createDataFrame(rows, "seq long, vin string, eventTime long, sourceType int, speed int")
    out = dedup_last_wins(df).collect()
    assert [(r.seq, r.speed) for r in out] == [(2, None)]


def test_window_sort_aligns_seqs(spark):
    df = spark.createDataFrame([r for r, _ in EDGES], FEED)
    got = {(r.vin, r.windowStart): (r.event_times, r.seqs) for r in window_sort(df, 100).collect()}
    assert got[("v0", 1000)] == ([1000, 1010, 1050, 1099], [7, 2, 3, 4])


def test_union_by_name_with_differing_columns(spark):
    can = spark.createDataFrame([(1, "v0", 5)], "seq long, vin string, eventTime long")
    iis = spark.createDataFrame([(2, "v0", 6, 1)], "seq long, vin string, eventTime long, attr21 int")
    sms = spark.createDataFrame([(3, 1, "v0", 7)], "seq long, attr31 int, vin string, eventTime long")
    out = union_streams(can, iis, sms, columns=["seq", "vin", "eventTime", "attr21", "attr31"]).orderBy("seq").collect()
    assert [tuple(r) for r in out] == [(1, "v0", 5, None, None), (2, "v0", 6, 1, None), (3, "v0", 7, None, 1)]


def test_source_conform_overrides_constants(spark):
    df = spark.createDataFrame([(1, None, "X", 5, None), (2, 9, None, None, 7)],
                               "seq long, sourceType int, source string, attr21 int, eventTime long")
    out = source_conform(df, "IIS", 2, {"attr21": 1}, offset_ms=-1).orderBy("seq").collect()
    assert [(r.sourceType, r.source, r.attr21, r.eventTime) for r in out] == [(2, "IIS", 1, None), (2, "IIS", 1, 6)]


def test_durations():
    assert duration_ms("100 milliseconds") == 100
    assert duration_ms("60100 MILLIS") == 60100
    assert duration_ms("2 days") == 172_800_000


# Device clock text, made up for the test (junk included), and what each parsing mode
# gives, in UTC (None: the fallback).
CLOCK = [
    ("2022-04-01T12:00:00.000000", "2022-04-01T12:00:00", "2022-04-01T12:00:00"),
    ("2022-04-01T12:00:00.000123", "2022-04-01T12:00:00.000123", "2022-04-01T12:00:00.123000"),
    ("2022-04-01T12:00:00.123456", "2022-04-01T12:00:00.123456", "2022-04-01T12:02:03.456000"),
    ("2022-04-01T12:00:00.5", "2022-04-01T12:00:00.500000", "2022-04-01T12:00:00.005000"),
    ("2022-04-01T12:00:00.000000Z", None, "2022-04-01T12:00:00"),
    ("2022-02-30T12:00:00.000000", None, "2022-03-02T12:00:00"),
    ("2022-04-01T12:00:00", None, None),
    (" 2022-04-01T12:00:00.5", None, "2022-04-01T12:00:00.005000"),
    ("junk", None, None),
    (None, None, None),
]
FALLBACK = dt.datetime(2000, 1, 1)


def _iso(v):
    return None if v == FALLBACK else v.isoformat()


def test_strict_and_lenient_clock_text(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CLOCK)], "i int, raw string")
    fb = F.lit(FALLBACK).cast("timestamp")
    strict = {r.i: (_iso(r.device_ts), r.parse_failed) for r in timestamp_normalize(df, "raw", fb).collect()}
    lenient = {r.i: _iso(r.device_ts) for r in timestamp_normalize(df, "raw", fb, "lenient_millis").collect()}
    for i, (_, want_strict, want_lenient) in enumerate(CLOCK):
        assert strict[i] == (want_strict, want_strict is None), CLOCK[i]
        assert lenient[i] == want_lenient, CLOCK[i]


# JSON records: made up for the test, including broken text.
RECORDS = [
    (1, '{"vin":"v0","eventTime":1050,"attr21":1}', None),
    (2, '{"vin":"v0","eventTime":"1050"}', None),
    (3, '{"vin":"v0","eventTime":" 1050 ","speed":"5"}', None),
    (4, '{"vin":"v0","eventTime":1050.5}', "invalid_time"),
    (5, '{"vin":"v0"}', "invalid_time"),
    (6, '{"eventTime":1050}', "missing_vin"),
    (7, '{"vin":17,"eventTime":1050}', "missing_vin"),
    (8, '{bad', "not_object"),
    (9, "[]", "not_object"),
    (10, "", "not_object"),
    (11, None, "null_value"),
]


def test_json_records_validation(spark):
    df = spark.createDataFrame([(i, 0, FALLBACK, v) for i, v, _ in RECORDS],
                               "record_id long, shard int, arrival_ts timestamp, value string")
    reasons = {r.record_id: r.reason for r in quarantine_reasons(df).collect()}
    assert reasons == {i: want for i, _, want in RECORDS if want}
    typed = {r.record_id: r for r in parse_records(df).collect()}
    assert typed[1].attr21 == 1 and typed[1].eventTime == 1050
    assert typed[2].eventTime == 1050 and typed[3].eventTime == 1050
    assert typed[3].speed is None  # a quoted number is not an int
    assert typed[7].vin is None  # a number is not a string
    assert typed[8].corrupt_record == "{bad" and typed[8].vin is None
    assert typed[9].corrupt_record == "[]"
    assert typed[11].corrupt_record is None
    timed = event_time_assign(df, typed_field(parse_record(F.col("value")), "eventTime", "integer_text"), "drop")
    assert sorted(r.record_id for r in timed.collect()) == [1, 2, 3, 6, 7]  # time checks only


def test_truncated_tap_pair_is_dropped(spark):
    # A log line cut off mid-field, made up for the test.
    log = spark.createDataFrame(
        [(1, FALLBACK, "WARN", "t", "watermarkedStream: +I{distance=1.5, sourceType=1, eventTi")],
        "log_seq long, log_ts timestamp, level string, task string, message string")
    r = log_parse_all(log).first()
    assert (r.distance, r.sourceType, r.eventTime, r.marker) == (1.5, 1, None, "watermarkedStream")


def test_audit_log_of_the_merge_parses_back(spark, sf0001):
    from eventloom.operators.logs import log_parse_all
    from eventloom.plans import feeds

    log = feeds.merge_audit_log(spark, sf0001)
    merged = feeds.merged_timeline(spark, sf0001)
    parsed = log_parse_all(log.where(F.col("message").startswith("windowed_value")))
    assert parsed.count() == merged.count()
    back = parsed.select("vin", "eventTime", "windowStart", "cnt", "source")
    want = merged.select("vin", "eventTime", "windowStart", "cnt", "source")
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    inputs = log.where(F.col("message").startswith("watermarkedStream")).count()
    assert inputs == feeds.union_streams(spark, sf0001).count()


def test_audit_window_size_lines_match_the_size_tap(spark, sf0001):
    from eventloom.plans import feeds

    log = feeds.merge_audit_log(spark, sf0001)
    sizes = log.where(F.col("message").startswith("ProcessWindowFunctionTreeMap")).select("message")
    want = feeds.window_size_tap(spark, sf0001).select("message")
    assert sizes.exceptAll(want).count() == 0 and want.exceptAll(sizes).count() == 0


def test_a_row_redelivered_thousands_of_times_counts_once(spark):
    from eventloom.operators.lateness import watermark_bounded
    from eventloom.operators.windows import dedup_losers

    rows = [(7, "v0", 1050, "CAN")] * 5000 + [(3, "v0", 1050, "IIS"), (9, "v0", 1060, "CAN")]
    df = spark.createDataFrame(rows, "seq long, vin string, eventTime long, source string").repartition(8)
    assert [(r.seq, r.cnt) for r in merge_ordered(df, 100).orderBy("seq").collect()] == [(7, 1), (9, 2)]
    assert [(r.seq, r.winner_seq) for r in dedup_losers(df).collect()] == [(3, 7)]
    wm = {r.seq: r.watermark for r in watermark_bounded(df, 0).collect()}
    assert wm == {3: None, 7: 1050, 9: 1050}


def test_schemaless_payload_round_trips_every_object(spark, sf0001):
    import json

    from eventloom.plans import records

    out = records.json_schemaless_ingest(spark, sf0001).select("record_id", F.to_json("payload").alias("p"), "vin",
                                                               "eventTime")
    raw = {r.record_id: r.value for r in spark.read.parquet(f"{sf0001}/feed_json.parquet").collect()}
    rows = out.collect()
    objects = [k for k, v in raw.items() if v and v.lstrip().startswith("{") and _loads(json, v) is not None]
    assert len({r.record_id for r in rows}) == len(set(objects))
    for r in rows:
        original = json.loads(raw[r.record_id])
        assert json.loads(r.p) == original  # every field, nested and unknown ones, key order aside
        assert r.vin == (original.get("vin") if isinstance(original.get("vin"), str) else None)


def _loads(json, text):
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_lenient_clock_mode_matches_the_jdk_lenient_parser(spark, data_root, folder):
    import os

    from eventloom.plans import feeds

    sf001 = os.path.join(data_root, folder)
    jvm = spark.sparkContext._jvm
    fmt = jvm.java.text.SimpleDateFormat("yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    fmt.setTimeZone(jvm.java.util.TimeZone.getTimeZone("UTC"))
    fmt.setLenient(True)

    def jdk_millis(text):
        if text is None:
            return None
        try:
            return fmt.parse(text).getTime()
        except Exception:  # the JDK parser rejects the text
            return None

    rows = feeds.timestamp_normalize_lenient(spark, sf001).select(
        "device_time", "parse_failed", (F.unix_micros("device_ts") / 1000).alias("ms")).distinct().collect()
    checked = 0
    for r in rows:
        want = jdk_millis(r.device_time)
        if want is None:
            assert r.parse_failed, r.device_time
        else:
            assert not r.parse_failed and r.ms == want, (r.device_time, r.ms, want)
        checked += 1
    assert checked > 100


def _parse_tap_line(message):
    """A direct reading of the tap-line rule, one character at a time."""
    body = message[message.index("{") + 1:]
    pairs, i = {}, 0
    while i < len(body):
        eq = body.find("=", i)
        if eq < 0:
            break
        name = body[i:eq]
        ends = [p for p in (body.find(", ", eq + 1), body.find("}", eq + 1)) if p >= 0]
        if not ends:
            break  # a truncated last pair counts for nothing
        end = min(ends)
        pairs.setdefault(name, body[eq + 1:end])
        i = end + (2 if body.startswith(", ", end) else 1)
    return pairs


def test_log_parser_matches_a_direct_reading_of_every_tap_line(spark, sf001):
    import re

    from eventloom.plans import logs

    raw = {r.log_seq: r.message for r in spark.read.parquet(f"{sf001}/task_log.parquet").collect()}
    parsed = {r.log_seq: r for r in logs.parsed_log(spark, sf001).collect()}
    taps = {k: m for k, m in raw.items() if m and re.match(r"(watermarkedStream|ProcessWindowFunction|windowed_value): \+I\{", m)}
    assert parsed.keys() == taps.keys()
    ints = {"sourceType", "cnt", "speed", "attr21", "attr31", "attr32", "windowStart", "eventTime"}
    for k, message in taps.items():
        want = _parse_tap_line(message)
        row = parsed[k]
        assert row.marker == message.split(": ", 1)[0]
        for name in ("distance", *ints, "vin", "source"):
            text = want.get(name)
            if name in ints:
                expected = int(text) if text is not None and re.fullmatch(r"[+-]?\d+", text) else None
            elif name == "distance":
                expected = float(text) if text is not None and re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text) else None
            else:
                expected = text
            assert getattr(row, name) == expected, (message, name)


def test_named_groups_of_any_pattern_become_columns(spark):
    from eventloom.operators.logs import log_field_extract

    # Log lines made up for this test: a value with a line break, and a line without the fields.
    rows = [(1, "a (x) vin=V\n1, cnt=12;"), (2, "vin=V2, cnt=;"), (3, None)]
    logs = spark.createDataFrame(rows, "log_seq long, message string")
    found = log_field_extract(logs, r"(a|b)? ?(?:\(x\) )?vin=(?<vin>.*?), cnt=(?<cnt>[(0-9]+)(?=;)", keep=("log_seq",))
    assert found.columns == ["log_seq", "vin", "cnt"]
    assert sorted(tuple(r) for r in found.collect()) == [(1, "V\n1", "12"), (2, None, None)]
