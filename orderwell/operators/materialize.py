"""Cut lineage by writing an intermediate as Parquet in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from orderwell.session import temporary_path


def materialize_counted(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """``materialize`` that also returns the row count, counted while writing."""
    path = temporary_path(df.sparkSession, label)
    rows = Observation(f"rows-{label}")
    df.observe(rows, F.count(F.lit(1)).alias("n")).write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path), int(rows.get["n"])


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once below ``spark.checkpoint.dir`` and read it back.

    Used where an intermediate must not be recomputed differently (sampled range bounds)
    or is read by several later steps. The copy is columnar, so later readers prune
    columns and push filters into it, and lost executors re-read it instead of
    recomputing the lineage. It is deleted when the application ends.
    """
    path = temporary_path(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
