"""Run the table-writing jobs from the command line (``spark-submit -m eventloom ...`` or ``python -m eventloom``).

Examples::

    python -m eventloom backfill --base-dir /data/telemetry --out /tables/timeline
    python -m eventloom replay --base-dir /data/telemetry --out /tables/timeline \\
        --start 2024-05-07T00:00:00Z --end 2024-05-08T00:00:00Z
    python -m eventloom stream --base-dir /data/telemetry --root /shared/merge \\
        --window-size "100 milliseconds" --watermark-delay "60100 milliseconds"
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession


def _epoch_ms(text: str) -> int:
    return int(dt.datetime.fromisoformat(text.replace("Z", "+00:00")).timestamp() * 1000)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="eventloom", description="Merge out-of-order telemetry feeds on Spark.")
    sub = parser.add_subparsers(dest="job", required=True)

    p = sub.add_parser("backfill", help="merge the stored feeds into the timeline table")
    p.add_argument("--base-dir", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("replay", help="rebuild the timeline for an event-time range, overwriting only its days")
    p.add_argument("--base-dir", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--start", required=True, help="ISO instant, a multiple of the window size")
    p.add_argument("--end", required=True)

    p = sub.add_parser("upsert", help="backfill rows that arrived before a cutoff, then upsert the later ones")
    p.add_argument("--base-dir", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--cutoff", required=True, help="arrival instant, e.g. 2024-05-08T00:00:00Z")

    p = sub.add_parser("json-backfill", help="reprocess stored JSON records; rejects go to quarantine")
    p.add_argument("--base-dir", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--quarantine", required=True)

    p = sub.add_parser("stream", help="the streaming merge, resumable from --root")
    p.add_argument("--base-dir", required=True)
    p.add_argument("--root", required=True)
    p.add_argument("--window-size", default="100 milliseconds")
    p.add_argument("--watermark-delay", default="60100 milliseconds")
    p.add_argument("--per-feed-watermark", action="store_true")
    p.add_argument("--max-files-per-trigger", type=int, default=1000)
    p.add_argument("--state-store", choices=["rocksdb"], default=None)

    p = sub.add_parser("parse-log", help="parse every row-tap line of a job log into a table")
    p.add_argument("--base-dir", required=True)
    p.add_argument("--out", required=True)

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"eventloom-{args.job}").getOrCreate()

    from eventloom.plans import backfill, logs
    from eventloom.streaming import jobs

    if args.job == "backfill":
        backfill.merge_job(spark, args.base_dir, args.out)
    elif args.job == "replay":
        backfill.replay_range(spark, args.base_dir, args.out, _epoch_ms(args.start), _epoch_ms(args.end))
    elif args.job == "upsert":
        backfill.upsert_job(spark, args.base_dir, args.out, args.cutoff)
    elif args.job == "json-backfill":
        backfill.json_backfill(spark, args.base_dir, args.out, args.quarantine)
    elif args.job == "stream":
        settings = jobs.MergeSettings(args.window_size, args.watermark_delay, args.max_files_per_trigger,
                                      args.state_store)
        run = jobs.merge_ordered_feed_watermark if args.per_feed_watermark else jobs.merge_ordered_stream
        run(spark, args.base_dir, settings, root=args.root)
    elif args.job == "parse-log":
        logs.parse_log_job(spark, args.base_dir, args.out)


if __name__ == "__main__":
    main()
