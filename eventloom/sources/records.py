"""Raw record streams from any Structured Streaming source.

The merge reads records as ``record_id, shard, arrival_ts, value`` (JSON
text). ``read_record_stream`` opens a source by format and options -- the
start position is the source's own option (``startingOffsets`` for Kafka,
for example) -- and ``from_kafka`` maps Kafka's columns onto that shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_record_stream(spark: SparkSession, fmt: str, options: dict[str, str] | None = None,
                       path: str | None = None, schema: T.StructType | None = None) -> DataFrame:
    """A raw record stream from source ``fmt`` with ``options``."""
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path) if path else reader.load()


def from_kafka(stream: DataFrame) -> DataFrame:
    """Kafka rows as records: offset as id, partition as shard, broker time as arrival."""
    return stream.select(
        F.col("offset").alias("record_id"),
        F.col("partition").alias("shard"),
        F.col("timestamp").alias("arrival_ts"),
        F.col("value").cast("string").alias("value"),
    )
