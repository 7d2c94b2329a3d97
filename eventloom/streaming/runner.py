"""Running a streaming query to completion over the files present, with exactly-once output.

Output and audit tables are written per micro-batch into a folder named for
the batch id, replaced if the batch runs again after a failure, so a restart
from the checkpoint neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def _state_store(spark: SparkSession, kind: str | None) -> Iterator[None]:
    """Choose the state store of queries started inside; a query keeps the settings it started with."""
    if kind is None:
        yield
        return
    if kind != "rocksdb":
        raise ValueError("state_store must be None or 'rocksdb'")
    before = spark.conf.get(_STATE_STORE, None)
    spark.conf.set(_STATE_STORE, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_STATE_STORE)
        else:
            spark.conf.set(_STATE_STORE, before)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace the folder of one micro-batch: idempotent when the batch is retried."""
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def start_available(stream: DataFrame, checkpoint: str, output_path: str | None = None,
                    on_batch: Callable[[DataFrame, int], None] | None = None, output_mode: str = "append",
                    fmt: str = "parquet", name: str | None = None, once: bool = False,
                    state_store: str | None = None) -> StreamingQuery:
    """Start processing everything available now, in micro-batches; the query stops by itself.

    Either ``output_path`` (a file sink, exactly once through its own log)
    or ``on_batch`` (called per batch; it must be idempotent per batch id), or
    a ``noop`` sink when ``fmt="noop"``. ``state_store="rocksdb"`` keeps this
    query's state in RocksDB.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(once=True) if once else writer.trigger(availableNow=True)
    if on_batch is not None:
        writer = writer.foreachBatch(on_batch)
    elif output_path is not None:
        writer = writer.format(fmt).option("path", output_path)
    else:
        writer = writer.format(fmt)
    with _state_store(stream.sparkSession, state_store):
        return writer.start()


def run_available(stream: DataFrame, checkpoint: str, **kwargs) -> StreamingQuery:
    """``start_available`` and wait until the query has processed everything."""
    query = start_available(stream, checkpoint, **kwargs)
    query.awaitTermination()
    return query


def await_all(*queries: StreamingQuery) -> None:
    for q in queries:
        q.awaitTermination()


def read_batches(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """A table written per batch (see ``write_batch``), without the batch column; on request only earlier batches."""
    rows = spark.read.parquet(path)
    return (rows if before is None else rows.where(F.col("batch") < before)).drop("batch")
