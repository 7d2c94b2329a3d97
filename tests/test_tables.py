"""Jobs that write tables: day replay, upsert, quarantine and side tables."""

from pyspark.sql import functions as F

from eventloom.plans import backfill, feeds, records
from eventloom.operators.conform import union_streams
from eventloom.sources.feeds import read_feeds

DAY = feeds.REPLAY_DAY


def test_replay_overwrites_only_its_day(spark, sf001, scratch):
    path = f"{scratch}/timeline"
    backfill.merge_job(spark, sf001, path)
    before = spark.read.parquet(path)
    other_days = before.where(F.col("day") != F.lit("2024-05-07")).collect()
    assert before.select("day", "hour").distinct().count() > 24
    replayed = backfill.replay_range(spark, sf001, path, *DAY)
    after = spark.read.parquet(path)
    assert sorted(map(tuple, after.where(F.col("day") != F.lit("2024-05-07")).collect())) == sorted(map(tuple, other_days))
    day_rows = feeds.merged_timeline(spark, sf001).where((F.col("eventTime") >= DAY[0]) & (F.col("eventTime") < DAY[1]))
    assert sorted(map(tuple, replayed.collect())) == sorted(map(tuple, day_rows.collect()))


def test_upsert_equals_full_merge_and_repeats_change_nothing(spark, sf001, scratch):
    path = f"{scratch}/timeline"
    united = union_streams(*read_feeds(spark, sf001))
    cut = F.to_timestamp(F.lit(feeds.UPSERT_CUTOFF))
    backfill.write_timeline(backfill.merge_ordered(united.where(F.col("arrival_ts") < cut)), path)
    late = united.where(F.col("arrival_ts") >= cut)
    backfill.upsert_windows(spark, late, path)
    once = sorted(map(tuple, backfill.read_timeline(spark, path).collect()))
    assert once == sorted(map(tuple, feeds.merged_timeline(spark, sf001).collect()))
    backfill.upsert_windows(spark, late, path)
    assert sorted(map(tuple, backfill.read_timeline(spark, path).collect())) == once


def test_quarantine_and_side_tables(spark, sf001, scratch):
    records.quarantine_records_job(spark, sf001, f"{scratch}/q")
    records.quarantine_records_job(spark, sf001, f"{scratch}/q")
    n = records.json_corrupt_quarantine(spark, sf001).count()
    assert spark.read.parquet(f"{scratch}/q").count() == 2 * n  # appended twice
    feeds.late_rows_job(spark, sf001, f"{scratch}/late")
    assert spark.read.parquet(f"{scratch}/late").count() == feeds.late_row_report(spark, sf001).count()
    feeds.quarantine_invalid_feed_rows(spark, sf001, f"{scratch}/bad")
    assert spark.read.parquet(f"{scratch}/bad").count() == feeds.feed_validate(spark, sf001).count()


def test_command_line_backfill_and_replay(spark, sf0001, scratch):
    from eventloom.__main__ import main

    main(["backfill", "--base-dir", sf0001, "--out", f"{scratch}/t"])
    main(["replay", "--base-dir", sf0001, "--out", f"{scratch}/t", "--start", "2024-05-07T00:00:00Z",
          "--end", "2024-05-08T00:00:00Z"])
    got = backfill.read_timeline(spark, f"{scratch}/t")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, feeds.merged_timeline(spark, sf0001).collect()))


def test_command_line_upsert_json_log_and_stream(spark, sf0001, scratch):
    from eventloom.__main__ import main
    from eventloom.plans import logs

    main(["upsert", "--base-dir", sf0001, "--out", f"{scratch}/u", "--cutoff", feeds.UPSERT_CUTOFF])
    got = backfill.read_timeline(spark, f"{scratch}/u")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, feeds.merged_timeline(spark, sf0001).collect()))
    main(["json-backfill", "--base-dir", sf0001, "--out", f"{scratch}/j", "--quarantine", f"{scratch}/q"])
    assert spark.read.parquet(f"{scratch}/q").count() == records.json_corrupt_quarantine(spark, sf0001).count()
    main(["parse-log", "--base-dir", sf0001, "--out", f"{scratch}/log"])
    assert spark.read.parquet(f"{scratch}/log").count() == logs.log_parse_all(spark, sf0001).count()
    main(["stream", "--base-dir", sf0001, "--root", f"{scratch}/s"])
    assert spark.read.parquet(f"{scratch}/s/timeline").count() > 0


def _timeline(spark, path):
    return sorted(map(tuple, spark.read.parquet(path).drop("day", "hour").collect()))


def test_replay_within_an_hour_leaves_its_other_rows(spark, sf0001, scratch):
    path = f"{scratch}/timeline"
    backfill.merge_job(spark, sf0001, path)
    before = _timeline(spark, path)
    start = DAY[0] + 10 * 3_600_000 + 1_800_000
    backfill.replay_range(spark, sf0001, path, start, start + 3_600_000)
    assert _timeline(spark, path) == before


def test_replay_clears_an_hour_that_a_correction_emptied(spark, sf0001, scratch):
    path, corrected = f"{scratch}/timeline", f"{scratch}/corrected"
    backfill.merge_job(spark, sf0001, path)
    start, end = DAY[0] + 10 * 3_600_000, DAY[0] + 11 * 3_600_000
    gone = (F.col("eventTime") >= start) & (F.col("eventTime") < end)
    for feed in ("can_feed", "iis_feed", "sms_feed"):
        spark.read.parquet(f"{sf0001}/{feed}.parquet").where(~gone | F.col("eventTime").isNull()).write.parquet(f"{corrected}/{feed}.parquet")
    assert spark.read.parquet(path).where(gone).count() > 0
    assert backfill.replay_range(spark, corrected, path, *DAY).where(gone).count() == 0
    assert _timeline(spark, path) == sorted(map(tuple, feeds.merged_timeline(spark, corrected).collect()))
    # A full backfill over the corrected sources leaves no earlier hour behind either.
    backfill.merge_job(spark, sf0001, path)
    backfill.merge_job(spark, corrected, path)
    assert spark.read.parquet(path).where(gone).count() == 0


def test_an_hour_has_few_files(spark, sf001, scratch):
    path = f"{scratch}/timeline"
    backfill.merge_job(spark, sf001, path)
    files = spark.read.parquet(path).select("day", "hour", F.input_file_name().alias("f")).distinct()
    assert files.groupBy("day", "hour").count().agg(F.max("count")).first()[0] <= 2
