"""Structured Streaming jobs over arriving raw log files.

Arriving log files are read as a stream of raw lines (``file_path``, ``line_no``,
``line``) from a landing folder; the file source takes new files in order of
their modification time and records which files each micro-batch holds in its
checkpoint before running it.  Progress therefore survives a stop: a restart
resumes with the next unprocessed file.

* :func:`run_incremental_load` stages each micro-batch in the hourly layout,
  left-joins it to the (static) catalog and appends the fact rows.  Each batch
  writes to its own ``batch_id=<n>`` partition with overwrite, so a batch that
  is re-run after a failure replaces its own output instead of duplicating it.
  There is no watermark: late files load when they arrive.
* :func:`run_plays_per_hour` keeps a running count of plays per event-time hour
  in the streaming state store (no watermark, so no event is dropped as late)
  and rewrites the small per-hour result table after each micro-batch.  A second
  query writes malformed lines to a quarantine table through the exactly-once
  file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions import epoch_ms_to_timestamp
from cadence.operators.select import PLAY_PAGE
from cadence.plans.hourly.builders import build_songplays
from cadence.plans.staging.logs import HOURLY_STAGING, as_wire_columns
from cadence.sources.jsonlines import stage_lines

LOG_LINE_SCHEMA = "file_path string, line_no int, line string"
FACT_NOT_NULL = ("playid", "start_time", "userid")


def log_line_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw log lines of files arriving in ``landing`` (Parquet files of ``file_path, line_no, line``)."""
    reader = spark.readStream.schema(LOG_LINE_SCHEMA).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.load(landing)


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_incremental_load(
    spark: SparkSession,
    landing: str,
    catalog: DataFrame,
    paths: list[str],
    target: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Load every file that arrived in ``landing`` and is not loaded yet, then stop."""

    def load_batch(lines: DataFrame, batch_id: int) -> None:
        # Three outputs read the batch's lines; keep them for the batch.  A lost block is
        # recomputed from the same files, which the source recorded for this batch id.
        lines = lines.persist()
        try:
            staged, quarantine = stage_lines(lines, paths, HOURLY_STAGING)
            fact = build_songplays(as_wire_columns(staged), catalog)
            ok = F.lit(True)
            for c in FACT_NOT_NULL:
                ok = ok & F.col(c).isNotNull()
            fact.where(ok).write.mode("overwrite").parquet(f"{target}/songplays/batch_id={batch_id}")
            fact.where(~ok).write.mode("overwrite").parquet(f"{target}/rejects/batch_id={batch_id}")
            quarantine.write.mode("overwrite").parquet(f"{target}/quarantine/batch_id={batch_id}")
        finally:
            lines.unpersist()

    query = (
        log_line_stream(spark, landing, files_per_batch)
        .writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _await(query)


FACT_SCHEMA = (
    "playid string, start_time timestamp, userid int, level string, songid string, artistid string, "
    "sessionid int, location string, user_agent string"
)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet dataset at ``path``, or no rows when nothing has been written there."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)


def read_fact(spark: SparkSession, target: str) -> DataFrame:
    """The fact rows loaded so far (none before the first batch)."""
    cols = [c.split()[0] for c in FACT_SCHEMA.split(", ")]
    return read_or_empty(spark, f"{target}/songplays", FACT_SCHEMA).select(*cols)


def plays_per_hour(lines: DataFrame, paths: list[str]) -> DataFrame:
    """Plays and paid plays per event-time hour of staged lines (streaming or batch)."""
    staged, _ = stage_lines(lines, paths, HOURLY_STAGING)
    plays = staged.where((F.col("page") == F.lit(PLAY_PAGE)) & F.col("ts").isNotNull())
    return plays.groupBy(F.window(epoch_ms_to_timestamp("ts"), "1 hour").start.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("plays"), F.count_if(F.col("level") == F.lit("paid")).alias("paid_plays")
    )


def run_plays_per_hour(
    spark: SparkSession, landing: str, paths: list[str], target: str, checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Update the per-hour play counts with every file that arrived in ``landing``, then stop."""
    counts = plays_per_hour(log_line_stream(spark, landing, files_per_batch), paths)

    def publish(result: DataFrame, batch_id: int) -> None:
        result.write.mode("overwrite").parquet(f"{target}/plays_per_hour")

    counting = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{checkpoint}/counts")
        .trigger(availableNow=True)
        .start()
    )
    quarantine = (
        stage_lines(log_line_stream(spark, landing, files_per_batch), paths, HOURLY_STAGING)[1]
        .writeStream.format("parquet")
        .option("path", f"{target}/quarantine")
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .trigger(availableNow=True)
        .start()
    )
    _await(counting)
    _await(quarantine)


def read_plays_per_hour(spark: SparkSession, target: str) -> DataFrame:
    """The per-hour counts as of the last batch (none before the first batch)."""
    schema = "hour_start timestamp, plays bigint, paid_plays bigint"
    return read_or_empty(spark, f"{target}/plays_per_hour", schema).select("hour_start", "plays", "paid_plays")
