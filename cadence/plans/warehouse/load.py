"""The warehouse job: stage raw log lines by a path list and the catalog, reset the five tables, load them.

Staged inputs are written once to Parquet and every table is built from those
files, so the raw JSON is parsed a single time.  Tables are laid out by their
distribution and sort keys: users, artists and time are bucketed on their key
(the distribution key) and sorted on it; songplays and songs are
range-partitioned and sorted on their sort key so Parquet min/max statistics
prune reads.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.plans.staging.logs import as_wire_columns, stage_warehouse
from cadence.plans.warehouse.builders import (
    build_artists,
    build_songplays,
    build_songs,
    build_time,
    build_users,
    stage_catalog,
)
from cadence.session import configure, fresh_dir, input_tag
from cadence.sinks.files import write_parquet, write_sorted
from cadence.sinks.tables import default_buckets, write_clustered
from cadence.sources import tables

# Table layout: (name, bucket/distribution key, sort key).
WAREHOUSE_LAYOUT = {
    "songplays": ((), ("start_time",)),
    "users": (("user_id",), ("user_id",)),
    "songs": ((), ("song_id",)),
    "artists": (("artist_id",), ("artist_id",)),
    "time": (("start_time",), ("start_time",)),
}


@dataclass
class WarehouseLoad:
    staged_events: int
    staged_songs: int
    quarantined: int
    tables: dict[str, str]


def run_warehouse(
    spark: SparkSession, lines: DataFrame, paths: DataFrame, catalog: DataFrame, output: str, namespace: str
) -> WarehouseLoad:
    """Stage, reset and load the five warehouse tables under ``output``."""
    staged, quarantine = stage_warehouse(lines, paths)
    write_parquet(staged, f"{output}/staging_events")
    write_parquet(quarantine, f"{output}/quarantine")
    write_parquet(stage_catalog(catalog), f"{output}/staging_songs")
    events = as_wire_columns(spark.read.parquet(f"{output}/staging_events")).withColumn("start_time", F.col("ts"))
    songs_staged = spark.read.parquet(f"{output}/staging_songs")

    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{output}/db'")
    built = {
        "songplays": build_songplays(events, songs_staged),
        "users": build_users(events),
        "songs": build_songs(songs_staged),
        "artists": build_artists(songs_staged),
        "time": build_time(events),
    }
    names = {}
    buckets = default_buckets(spark)
    for name, df in built.items():
        bucket_by, sort_by = WAREHOUSE_LAYOUT[name]
        table = f"`{namespace}`.`{name}`"
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        if bucket_by:
            write_clustered(df, table, f"{output}/{name}", bucket_by, sort_by, buckets)
        else:
            key = "songplay_id" if name == "songplays" else None
            write_sorted(df.drop(key) if key else df, f"{output}/{name}", sort_by, key=key)
            spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{output}/{name}'")
        names[name] = table
    counts = spark.read.parquet(f"{output}/staging_events").agg(F.count(F.lit(1))).first()[0]
    report = [("staging_events", counts), ("staging_songs", songs_staged.count())]
    write_parquet(spark.createDataFrame(report, "table_name string, row_count long"), f"{output}/staging_counts")
    return WarehouseLoad(
        staged_events=counts,
        staged_songs=songs_staged.count(),
        quarantined=spark.read.parquet(f"{output}/quarantine").count(),
        tables=names,
    )


def warehouse_load(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Run the warehouse job on an input folder; returns the songplays table after the load."""
    configure(spark)
    output = output or fresh_dir(spark, "warehouse_load", input_tag(root))
    tag = input_tag(output)
    result = run_warehouse(
        spark,
        tables.log_lines(spark, root),
        tables.json_paths(spark, root),
        tables.song_catalog(spark, root),
        output,
        f"cadence_warehouse_{tag}",
    )
    return spark.table(result.tables["songplays"])
