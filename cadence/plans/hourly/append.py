"""The append mode of the hourly dimensions: rows are added to the stored table, which keeps all it holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators.quality import reject_reason
from cadence.operators.select import filter_plays
from cadence.plans.hourly.builders import build_users
from cadence.plans.hourly.refresh import SPECS
from cadence.session import configure, fresh_dir, input_tag
from cadence.sinks.files import write_partitioned
from cadence.sources import tables

SCHEMA = "userid int, first_name string, last_name string, gender string, level string, file_day date"


def daily_users(log: DataFrame) -> DataFrame:
    """The user rows of each file day's plays; within a day, equal rows appear once."""
    day = F.to_date(F.regexp_extract("src_file", r"(\d{4}-\d{2}-\d{2})[^/]*$", 1))
    return build_users(filter_plays(log).withColumn("file_day", day), "file_day")


def append_users(log: DataFrame, target: str) -> None:
    """Add the user rows of every file day in ``log`` to the table under ``target``.

    Rows are neither compared with stored ones nor with those of other days, so all days are added by one write, and adding
    a day again adds its rows again.  Rows without a user id go to ``rejects`` with the reason.
    """
    reason = reject_reason(SPECS["users"].not_null, ())
    rows = daily_users(log).withColumn("reason", reason)
    write_partitioned(rows.where("reason is null").drop("reason"), f"{target}/users", ["file_day"], mode="append")
    rows.where("reason is not null").write.mode("append").parquet(f"{target}/rejects")


def appended_users(spark: SparkSession, target: str) -> DataFrame:
    """All rows of the users table."""
    return spark.read.schema(SCHEMA).parquet(f"{target}/users")


def users_append_daily(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The users table after appending every file day of the log to an empty one."""
    configure(spark)
    target = target or fresh_dir(spark, "users_append_daily", input_tag(root))
    append_users(tables.listen_log(spark, root), target)
    return appended_users(spark, target)
