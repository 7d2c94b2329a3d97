"""Table sinks: write a result as a table, or consume it without storing it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "error", partition_by: list[str] | None = None,
                dynamic_overwrite: bool = False) -> None:
    """Write ``df`` as a Parquet table.

    By default the table must not exist yet; ``mode="append"`` adds to it.
    With ``mode="overwrite"`` and ``dynamic_overwrite`` only the partitions
    present in ``df`` are replaced, so other partitions stay as they are.
    """
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic_overwrite:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.save(path)


def drain(df: DataFrame) -> int:
    """Run the full computation of ``df``, store nothing, and return its row count.

    The count is observed on the way through (``Observation``), so the result
    is never collected or written anywhere.
    """
    obs = Observation("drained")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    observed.write.format("noop").mode("overwrite").save()
    return int(obs.get["rows"])
