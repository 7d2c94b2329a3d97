"""Scripted micro-batches: late rows, watermark placement, restarts, stream against batch."""

import os
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F
from eventloom.operators.windows import merge_ordered
from eventloom.plans import feeds
from eventloom.streaming import jobs
from eventloom.streaming.runner import run_available

SCHEMA = "seq long, vin string, eventTime long, sourceType int"


def _write_files(folder, batches, start_mtime=1_700_000_000):
    """One Parquet file per batch, with rising modification times so the stream reads them in order."""
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pd.DataFrame(rows, columns=["seq", "vin", "eventTime", "sourceType"]).astype(
            {"seq": "int64", "eventTime": "int64", "sourceType": "int32"}).to_parquet(path, index=False)
        os.utime(path, (start_mtime + i, start_mtime + i))


def _stream(spark, folder):
    return spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", "1").parquet(folder)


# Late rows, window 100 ms, delay 50 ms, one file per trigger.
LATE_FILES = [
    [(1, "v0", 1010, 1), (2, "v1", 1149, 1)],
    [(3, "v0", 1020, 1)],
    [(4, "v0", 1005, 1), (5, "v1", 1150, 1)],
    [(6, "v0", 1030, 1)],
    [(7, "v0", 1040, 1), (8, "v0", 1041, 1)],
    [(9, "flush", 9000, 1)],
]


def _closed_by_final_watermark(batch, delay_ms=60_100, size_ms=100):
    final = batch.agg(F.max("eventTime")).first()[0] - delay_ms
    return batch.where(F.col("windowStart") + size_ms <= final)


def test_stream_equals_batch_on_closed_windows(spark, sf0001):
    batch = feeds.merged_timeline(spark, sf0001)
    stream = jobs.merge_ordered_stream(spark, sf0001)
    closed = _closed_by_final_watermark(batch)
    want = sorted(map(tuple, closed.collect()))
    got = sorted(map(tuple, stream.join(closed.select("vin", "windowStart").distinct(), ["vin", "windowStart"],
                                        "left_semi").select(*closed.columns).collect()))
    assert got == want
    pairs = stream.groupBy("vin", "eventTime").count().where("count > 1").count()
    assert pairs == 0


def test_union_stream_and_counting_sink(spark, sf0001):
    union = jobs.union_streams_stream(spark, sf0001)
    assert union.count() == feeds.union_streams(spark, sf0001).count()
    assert jobs.drain_sink_stream(spark, sf0001).first().rows == union.count()


def test_window_streams_match_batch_on_closed_windows(spark, sf0001):
    counts = feeds.window_distinct_count(spark, sf0001)
    final = feeds.valid_feed_rows(spark, sf0001).agg(F.max("eventTime")).first()[0] - 60_100
    closed = counts.where(F.col("windowStart") + 100 <= final)
    got = jobs.window_distinct_count_stream(spark, sf0001)
    assert sorted(map(tuple, got.join(closed.select("vin", "windowStart"), ["vin", "windowStart"], "left_semi")
                      .select("vin", "windowStart", "n").collect())) == sorted(map(tuple, closed.collect()))
    sorts = jobs.window_sort_stream(spark, sf0001)
    batch_sorts = feeds.window_sort(spark, sf0001).join(closed.select("vin", "windowStart"), ["vin", "windowStart"],
                                                         "left_semi")
    got_sorts = sorts.join(closed.select("vin", "windowStart"), ["vin", "windowStart"], "left_semi")
    assert sorted(map(tuple, got_sorts.select(*batch_sorts.columns).collect())) == sorted(
        map(tuple, batch_sorts.collect()))


def test_json_stream_ingest_and_merge(spark, sf0001):
    from eventloom.plans import records

    typed = jobs.json_stream_ingest(spark, sf0001)
    assert sorted(map(tuple, typed.collect())) == sorted(map(tuple, records.json_records_typed(spark, sf0001).collect()))
    merged = jobs.merge_ordered_json_stream(spark, sf0001)
    batch = records.merge_ordered_json_backfill(spark, sf0001)
    final = batch.agg(F.max("eventTime")).first()[0] - 60_100
    closed = batch.where(F.col("windowStart") + 100 <= final)
    got = merged.join(closed.select("vin", "windowStart").distinct(), ["vin", "windowStart"], "left_semi")
    assert sorted(map(tuple, got.select(*closed.columns).collect())) == sorted(map(tuple, closed.collect()))


def test_rerun_on_the_same_root_repeats_nothing(spark, sf0001, scratch):
    first = sorted(map(tuple, jobs.merge_ordered_stream(spark, sf0001, root=f"{scratch}/m").collect()))
    again = sorted(map(tuple, jobs.merge_ordered_stream(spark, sf0001, root=f"{scratch}/m").collect()))
    assert again == first
    audit = spark.read.parquet(f"{scratch}/m/audit")
    assert audit.where("stage = 'input'").count() == feeds.union_streams(spark, sf0001).count()
    total = feeds.union_streams(spark, sf0001).count()
    assert jobs.drain_sink_stream(spark, sf0001, root=f"{scratch}/d").first().rows == total
    assert jobs.drain_sink_stream(spark, sf0001, root=f"{scratch}/d").first().rows == total  # not recounted


def _stage_in_delivery_order(spark, src, dest, files=8):
    """Copy the three feeds into ``files`` files each, cut at shared seq ranges, modified in that order."""
    import pyarrow.parquet as pq

    from eventloom.sources.feeds import read_feed

    union = spark.read.parquet(*[f"{src}/{n}.parquet" for n in ("can_feed", "iis_feed", "sms_feed")]).select("seq")
    cuts = union.agg(F.percentile_approx("seq", [i / files for i in range(1, files)], 10000)).first()[0]
    part = F.lit(0)
    for c in cuts:
        part = part + F.when(F.col("seq") > c, 1).otherwise(0)
    for name in ("can_feed", "iis_feed", "sms_feed"):
        staged = read_feed(spark, src, name).withColumn("_part", part)
        os.makedirs(f"{dest}/{name}.parquet")
        for i in range(files):
            path = f"{dest}/{name}.parquet/part-{i:03d}.parquet"
            pq.write_table(staged.where(F.col("_part") == i).drop("_part").toArrow(), path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def test_stream_in_delivery_order_matches_batch_within_tolerance(spark, sf0001, scratch):
    from eventloom.plans import feeds as batch_jobs

    _stage_in_delivery_order(spark, sf0001, f"{scratch}/data")
    settings = jobs.MergeSettings(max_files_per_trigger=1)
    stream = jobs.merge_ordered_stream(spark, f"{scratch}/data", settings)
    batch = batch_jobs.merged_timeline(spark, sf0001)
    late = batch_jobs.late_rows(spark, sf0001).select("vin", "windowStart").distinct()
    final = batch.agg(F.max("eventTime")).first()[0] - 60_100
    keys = ["vin", "windowStart"]
    assert stream.groupBy("vin", "eventTime").count().where("count > 1").count() == 0
    assert stream.select(*keys).distinct().count() == stream.groupBy(*keys).agg(F.max("cnt")).count()
    strict = batch.where(F.col("windowStart") + 100 <= final).join(late, keys, "left_anti").select(*batch.columns)
    got = stream.join(strict.select(*keys).distinct(), keys, "left_semi").select(*batch.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, strict.collect()))
    per_feed = jobs.merge_ordered_feed_watermark(spark, f"{scratch}/data", settings)
    assert per_feed.groupBy("vin", "eventTime").count().where("count > 1").count() == 0
    # Every row the after-union stream kept is kept here too, among the windows this stream closed.
    closed_here = per_feed.select(*keys).distinct()
    kept_there = stream.join(closed_here, keys, "left_semi").select("vin", "eventTime")
    assert kept_there.exceptAll(per_feed.select("vin", "eventTime")).count() == 0


def test_streams_on_odd_rows_match_batch_on_closed_windows(spark, odd_dir):
    from eventloom.plans import records

    keys = ["vin", "windowStart"]
    closed = _closed_by_final_watermark(feeds.merged_timeline(spark, odd_dir))
    stream = jobs.merge_ordered_stream(spark, odd_dir)
    got = stream.join(closed.select(*keys).distinct(), keys, "left_semi").select(*closed.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, closed.collect()))
    for out in (stream, jobs.dedup_last_wins_stream(spark, odd_dir)):
        assert out.groupBy("vin", "eventTime").count().where("count > 1").count() == 0

    json_batch = records.merge_ordered_json_backfill(spark, odd_dir)
    final = json_batch.agg(F.max("eventTime")).first()[0] - 60_100
    json_closed = json_batch.where(F.col("windowStart") + 100 <= final)
    json_stream = jobs.merge_ordered_json_stream(spark, odd_dir)
    got = json_stream.join(json_closed.select(*keys).distinct(), keys, "left_semi").select(*json_closed.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, json_closed.collect()))


def test_dedup_stream_matches_batch_dedup_on_closed_windows(spark, sf0001):
    batch = feeds.dedup_last_wins(spark, sf0001)
    final = batch.agg(F.max("eventTime")).first()[0] - 60_100
    closed = batch.where(F.col("eventTime") - F.pmod("eventTime", F.lit(100)) + 100 <= final)
    stream = jobs.dedup_last_wins_stream(spark, sf0001)
    got = stream.join(closed.select("vin", "eventTime"), ["vin", "eventTime"], "left_semi").select(*closed.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, closed.collect()))


def test_rocksdb_state_store_gives_the_same_merge_and_leaves_the_session_alone(spark, sf0001, scratch):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    plain = sorted(map(tuple, jobs.merge_ordered_stream(spark, sf0001).collect()))
    root = f"{scratch}/rocks"
    rocks = jobs.merge_ordered_stream(spark, sf0001, jobs.MergeSettings(state_store="rocksdb"), root)
    assert sorted(map(tuple, rocks.collect())) == plain
    assert spark.conf.get(key, None) == before
    kinds = {f.suffix for f in Path(root, "checkpoint", "state").rglob("*") if f.is_file()}
    assert kinds & {".zip", ".changelog"} and ".delta" not in kinds


@pytest.fixture(scope="module")
def delivered(spark, sf0001, tmp_path_factory):
    """The feeds in eight files each, in delivery order, so that micro-batches see late rows."""
    folder = str(tmp_path_factory.mktemp("delivered"))
    _stage_in_delivery_order(spark, sf0001, folder)
    return folder


STEPWISE = jobs.MergeSettings(max_files_per_trigger=1)


def _rows(df, columns=None):
    return sorted(map(repr, map(tuple, df.select(*(columns or df.columns)).collect())))


def test_repaired_timeline_equals_the_batch_merge(spark, sf0001, delivered, scratch):
    want = feeds.merged_timeline(spark, sf0001)
    first = jobs.merge_stream_late_repair(spark, delivered, STEPWISE, scratch)
    assert _rows(first, want.columns) == _rows(want)
    assert spark.read.parquet(f"{scratch}/late").count() > 0
    rewritten = spark.read.parquet(f"{scratch}/timeline/run=1").count()
    assert 0 < rewritten < want.count() / 2
    again = jobs.merge_stream_late_repair(spark, delivered, STEPWISE, scratch)  # goes on from the checkpoint, repairs again
    assert _rows(again, want.columns) == _rows(want)


def test_audit_log_of_the_stream_is_whole(spark, sf0001, delivered, scratch):
    log = jobs.merge_stream_audit_log(spark, delivered, STEPWISE, scratch)
    of = {m: log.where(F.col("marker") == m) for m in ("watermarkedStream", "ProcessWindowFunctionTreeMap", "ProcessWindowFunction", "windowed_value")}
    assert _rows(of["watermarkedStream"], ["seq", "message"]) == _rows(feeds.stage_audit_tap(spark, sf0001))
    sizes = {(r.vin, r.windowStart): int(r.message.split(": ")[1]) for r in of["ProcessWindowFunctionTreeMap"].collect()}
    assert len(sizes) == of["ProcessWindowFunctionTreeMap"].count() > 0
    for marker in ("ProcessWindowFunction", "windowed_value"):
        lines = of[marker].withColumn("cnt", F.regexp_extract("message", "cnt=([0-9]+)", 1).cast("int"))
        found = {(r.vin, r.windowStart): sorted(r.cnt) for r in lines.groupBy("vin", "windowStart").agg(F.collect_list("cnt").alias("cnt")).collect()}
        assert found == {group: list(range(1, n + 1)) for group, n in sizes.items()}
    assert _rows(jobs.merge_stream_audit_log(spark, delivered, STEPWISE, scratch)) == _rows(log)


def test_newest_readings_do_not_depend_on_delivery(spark, sf0001, delivered, scratch):
    last = feeds.merged_timeline(spark, sf0001).groupBy("vin").agg(F.max_by(F.struct("eventTime", "seq", "source"), "eventTime").alias("row"))
    want = _rows(last.select("vin", "row.*"))
    for i, (data, settings) in enumerate([(delivered, STEPWISE), (sf0001, jobs.DEFAULT)]):
        for _ in range(2):  # the second run finds nothing new
            assert _rows(jobs.vehicle_latest_stream(spark, data, settings, f"{scratch}/{i}"), ["vin", "eventTime", "seq", "source"]) == want


def test_a_restart_keeps_newer_readings(spark, scratch):
    def deliver(i, rows):
        frame = spark.createDataFrame(rows, "seq long, vin string, eventTime long, speed int")
        for name in ("can_feed", "iis_feed", "sms_feed"):
            (frame if name == "iis_feed" else frame.where("false")).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}.parquet")
        return [tuple(r) for r in jobs.vehicle_latest_stream(spark, scratch, root=f"{scratch}/out").orderBy("vin").select("vin", "eventTime", "seq", "speed").collect()]

    assert deliver(0, [(1, "a", 5000, 10), (2, "b", 7000, None), (3, None, 9000, 1)]) == [("a", 5000, 1, 10), ("b", 7000, 2, None)]
    # An hour late, newer, a tie in time with a later arrival, and a time beyond the calendar.
    assert deliver(1, [(4, "a", 4000, 20), (5, "b", 7000, 30), (6, "c", 2**60, 1)]) == [("a", 5000, 1, 10), ("b", 7000, 5, 30), ("c", 2**60, 6, 1)]


@pytest.mark.parametrize("cut", ["2024-05-01T00:00:00Z", "2024-05-07T09:30:00Z", "2025-01-01T00:00:00Z"])
def test_history_and_stream_meet_without_gap_or_overlap(spark, sf0001, scratch, cut):
    from eventloom.plans import records
    from eventloom.sources.feeds import table_glob

    source = jobs.RecordSource(path=table_glob(sf0001, "feed_json"), start_at=cut)
    for _ in range(2):
        found = jobs.json_backfill_then_stream(spark, sf0001, source, scratch)
        assert _rows(found.drop("loaded_by")) == _rows(records.json_records_typed(spark, sf0001))
        assert found.where((F.col("loaded_by") == "backfill") != (F.col("arrival_ts") < F.lit(cut).cast("timestamp"))).count() == 0


def test_finished_trips_do_not_depend_on_delivery(spark, sf0001, delivered, scratch):
    greatest = feeds.valid_feed_rows(spark, sf0001).agg(F.max("eventTime")).first()[0]
    columns = ["vin", "tripStart", "tripEnd", "readings", "max_speed", F.round("distance_m", 3)]
    want = _rows(feeds.vehicle_trips(spark, sf0001).where(F.col("tripEnd") + 300_000 < greatest - 60_100), columns)
    for i, (data, settings) in enumerate([(delivered, STEPWISE), (sf0001, jobs.DEFAULT)]):
        for _ in range(2):  # the second run finds nothing new
            assert _rows(jobs.vehicle_trips_stream(spark, data, settings, f"{scratch}/{i}"), columns) == want


@pytest.mark.parametrize("job, of_feeds", [(jobs.merge_ordered_stream, max), (jobs.merge_ordered_feed_watermark, min)])
def test_of_a_backlog_only_open_windows_are_kept(spark, sf0001, scratch, monkeypatch, job, of_feeds):
    queries, run = [], jobs.run_available
    monkeypatch.setattr(jobs, "run_available", lambda *args, **kwargs: queries.append(run(*args, **kwargs)))
    found = job(spark, sf0001, root=scratch)
    assert max(op["numRowsTotal"] for p in queries[0].recentProgress for op in p["stateOperators"]) < 10  # one, counted at each reading of the batch
    greatest = feeds.valid_feed_rows(spark, sf0001).groupBy("source").agg(F.max("eventTime").alias("t")).collect()
    closed = F.col("windowStart") + 100 <= of_feeds(r.t for r in greatest) - 60_100
    batch = feeds.merged_timeline(spark, sf0001)
    assert _rows(found) == _rows(batch.where(closed), found.columns)
    kept = spark.read.parquet(f"{scratch}/open/0")
    assert _rows(kept) == _rows(batch.where(~closed), kept.columns) != []


def test_a_repair_reads_no_feed_again(spark, sf0001, scratch, monkeypatch):
    def repaired(spark, rows, *args):
        files.extend(rows.inputFiles())
        upsert(spark, rows, *args)

    files, upsert = [], jobs.upsert_groups
    monkeypatch.setattr(jobs, "upsert_groups", repaired)
    found = jobs.merge_stream_late_repair(spark, sf0001, root=scratch)
    assert files and all(scratch in f for f in files)
    assert _rows(found) == _rows(feeds.merged_timeline(spark, sf0001), found.columns)


def test_the_longest_audit_tasks_start_first(spark):
    rows = spark.createDataFrame([(1, "v0", 1010), (2, "v0", 1020), (3, "v1", 1010)], "seq long, vin string, eventTime long")
    log = jobs._batch_log(rows, merge_ordered(rows)).select("stage", F.spark_partition_id().alias("task"))
    tasks = {r.stage: (r.first, r.last) for r in log.groupBy("stage").agg(F.min("task").alias("first"), F.max("task").alias("last")).collect()}
    assert tasks["output"][1] < tasks["input"][0] and tasks["input"][1] < tasks["size"][0]
