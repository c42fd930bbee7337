"""Per-run staging: replace the staging table with the lines of one run date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cadence.plans.staging.logs import lines_for_run, stage_hourly
from cadence.session import fresh_dir, input_tag


def stage_run(
    spark: SparkSession,
    lines: DataFrame,
    paths: DataFrame,
    run_date: dt.date | None,
    source: str,
    target: str | None = None,
) -> DataFrame:
    """Empty the staging table, stage the run date's files into it, quarantine their malformed lines.

    Returns the staging table as stored.  ``target`` defaults to a new folder in
    the shared work area.
    """
    base = target or fresh_dir(spark, "stage_log_for_run", input_tag(source))
    if run_date is None:
        selected = lines.limit(0)
    else:
        selected = lines_for_run(lines, run_date)
    staged, quarantine = stage_hourly(selected, paths)
    staged.write.mode("overwrite").parquet(f"{base}/staging")
    quarantine.write.mode("overwrite").parquet(f"{base}/quarantine")
    return spark.read.parquet(f"{base}/staging")
