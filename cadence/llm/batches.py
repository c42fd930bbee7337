"""How much data a task hands to its Python worker at once."""

from __future__ import annotations

from pyspark.sql import SparkSession

BATCH_BYTES = "4m"
_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Pass rows to Python in batches of a few MB, unless the session has a limit of its own.

    Spark's default is 10,000 rows or 64 MB. Each running task holds such a batch several times, in the executor and in its
    Python worker, and a worker keeps much of that memory for later tasks.
    """
    if spark.conf.get(_SETTING, None) is None:
        spark.conf.set(_SETTING, BATCH_BYTES)
