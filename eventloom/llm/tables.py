"""Working tables of the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.session import fresh_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame below the shared work folder and read it back.

    The table cuts lineage: a lost executor costs only the tasks it ran, and
    later steps read the columns they need instead of computing them again.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def held_out(doc_id):
    """Rows kept out of training: those whose checksum of the id leaves remainder 1 by 3."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def texts_of(docs: DataFrame, ids: DataFrame, most: int = 2_000_000) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is among ``ids``.

    Up to ``most`` ids, which are counted first, are sent to every task, so
    that texts stay where they are; beyond that both sides are shuffled.
    """
    ids = staged(ids.select("doc_id").distinct(), "ids")
    return docs.join(F.broadcast(ids) if ids.count() <= most else ids, "doc_id", "left_semi")
