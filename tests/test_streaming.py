"""Incremental loads over arriving files, streaming hourly counts and day-range backfills."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from cadence.streaming.logs import read_fact, read_plays_per_hour


def _land_in_waves(spark, root, landing, waves):
    """Write the log files into ``landing`` in ``waves`` groups, in file-name order, yielding after each."""
    lines = spark.read.parquet(f"{root}/log_lines.parquet")
    files = sorted(r[0] for r in lines.select("file_path").distinct().collect())
    size = -(-len(files) // waves)
    for i in range(0, len(files), size):
        lines.where(F.col("file_path").isin(files[i : i + size])).write.mode("append").parquet(landing)
        yield


def test_reads_before_any_batch_are_empty(spark):
    run = tempfile.mkdtemp(prefix="cadence-stream-")
    assert read_fact(spark, f"{run}/target").count() == 0
    assert read_plays_per_hour(spark, f"{run}/target").count() == 0
