"""Intermediate results as Parquet tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cadence.session import fresh_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write `frame` to a new folder under the shared folder and read it back.

    Later steps then depend on files that every executor sees, not on tasks of lost executors, and values made by
    row order (such as generated ids) can't change when a task runs again.
    """
    path = fresh_dir(frame.sparkSession, "llm", name)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
