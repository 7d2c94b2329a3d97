"""eventloom: merge out-of-order event feeds into ordered per-key timelines on Spark.

The library is a set of ``DataFrame -> DataFrame`` functions built from Spark's
own operators (unions, windows, aggregates, Structured Streaming) plus a few
composed jobs that read, transform and write tables.

Packages:

* ``eventloom.sources``   -- readers for feeds, raw JSON records and job logs; table sinks
* ``eventloom.functions`` -- column expressions: window starts, time parsing, audit rendering, log fields
* ``eventloom.operators`` -- conform/union, dedup, window operators, running measures, lateness analysis, audit taps
* ``eventloom.plans``     -- composed batch jobs that write tables (backfill, day replay, upsert, log queries)
* ``eventloom.streaming`` -- Structured Streaming jobs (merge, per-feed watermark, JSON stream, sinks)
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
