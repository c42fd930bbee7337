"""Read the service's input tables from a folder of Parquet files.

Each input is one Parquet dataset named ``<table>.parquet`` under a root folder.
Reads are lazy; Catalyst prunes the columns a job uses and pushes its filters
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SONG_CATALOG = "song_catalog"
LISTEN_LOG = "listen_log"
LOG_LINES = "log_lines"
EVENT_CSV = "event_csv"
FILE_LISTING = "file_listing"
JSON_PATHS = "json_paths"

INPUT_TABLES = (SONG_CATALOG, LISTEN_LOG, LOG_LINES, EVENT_CSV, FILE_LISTING, JSON_PATHS)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table as a DataFrame."""
    return spark.read.parquet(table_path(root, name))


def song_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SONG_CATALOG)


def listen_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LISTEN_LOG)


def log_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LOG_LINES)


def event_csv(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, EVENT_CSV)


def file_listing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FILE_LISTING)


def json_paths(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, JSON_PATHS)
