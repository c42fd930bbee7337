"""The hourly refresh: create tables, stage, reload the fact, replace the dimensions, run quality checks.

The task graph of a scheduler run becomes one job: every step is a Spark write,
and the checks run on the loaded tables in order, failing at the first mismatch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators.quality import Check, enforce_checks, key_violations, null_count, reject_reason, run_checks
from cadence.plans.hourly.builders import build_artists, build_songplays, build_songs, build_time, build_users
from cadence.plans.staging.logs import as_wire_columns, stage_hourly
from cadence.session import configure, fresh_dir, input_tag
from cadence.sinks.files import write_parquet
from cadence.sinks.tables import TableSpec, create_tables, insert_select
from cadence.sources import tables

HOURLY_TABLES = (
    TableSpec("songplays", (("playid", "string"), ("start_time", "timestamp"), ("userid", "int"), ("level", "string"),
                            ("songid", "string"), ("artistid", "string"), ("sessionid", "int"), ("location", "string"),
                            ("user_agent", "string")), not_null=("playid", "start_time", "userid")),
    TableSpec("users", (("userid", "int"), ("first_name", "string"), ("last_name", "string"), ("gender", "string"),
                        ("level", "string")), not_null=("userid",)),
    TableSpec("songs", (("songid", "string"), ("title", "string"), ("artistid", "string"), ("year", "int"),
                        ("duration", "decimal(18,0)")), not_null=("songid",)),
    TableSpec("artists", (("artistid", "string"), ("name", "string"), ("location", "string"),
                          ("lattitude", "decimal(18,0)"), ("longitude", "decimal(18,0)")), not_null=("artistid",)),
    TableSpec("time", (("start_time", "timestamp"), ("hour", "int"), ("day", "int"), ("week", "int"),
                       ("month", "string"), ("year", "int"), ("weekday", "string")), not_null=("start_time",)),
)
SPECS = {s.name: s for s in HOURLY_TABLES}


def _split(df: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    reason = reject_reason(spec.not_null, ())
    tagged = df.withColumn("__reason", reason)
    good = tagged.where(F.col("__reason").isNull()).drop("__reason")
    bad = tagged.where(F.col("__reason").isNotNull()).select(
        F.lit(spec.name).alias("table_name"), F.col("__reason").alias("reason"),
        F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row")
    )
    return good, bad


def quality_checks_for(spark: SparkSession, namespace: str) -> list[Check]:
    """The refresh's checks: no user without id, no song without id."""
    return [
        Check(lambda: null_count(spark.table(f"`{namespace}`.users"), "userid"), 0),
        Check(lambda: null_count(spark.table(f"`{namespace}`.songs"), "songid"), 0),
    ]


def run_refresh(
    spark: SparkSession, lines: DataFrame, paths: DataFrame, catalog: DataFrame, output: str, namespace: str,
    fail: bool = True,
) -> DataFrame:
    """One refresh into the tables of ``namespace`` under ``output``; returns the check report."""
    create_tables(spark, namespace, f"{output}/db", HOURLY_TABLES)
    staged, quarantine = stage_hourly(lines, paths)
    write_parquet(staged, f"{output}/staging_events")
    write_parquet(quarantine, f"{output}/quarantine")
    write_parquet(catalog, f"{output}/staging_songs")
    events = as_wire_columns(spark.read.parquet(f"{output}/staging_events"))
    songs_staged = spark.read.parquet(f"{output}/staging_songs")

    fact = build_songplays(events, songs_staged)
    write_parquet(fact, f"{output}/fact_candidates")
    fact = spark.read.parquet(f"{output}/fact_candidates")
    built = {
        "songplays": fact,
        "users": build_users(events),
        "songs": build_songs(songs_staged),
        "artists": build_artists(songs_staged),
        "time": build_time(fact),
    }
    rejects = []
    for name, df in built.items():
        spec = SPECS[name]
        good, bad = _split(df, spec)
        insert_select(spark, namespace, spec, good, overwrite=True)
        rejects.append(bad)
    write_parquet(reduce(DataFrame.unionByName, rejects), f"{output}/rejects")
    report = run_checks(spark, quality_checks_for(spark, namespace))
    if fail:
        enforce_checks(report)
    return report


def hourly_refresh(
    spark: SparkSession, root: str, output: str | None = None, run_date=None
) -> DataFrame:
    """Run one refresh on an input folder; returns the songplays table after the run.

    Without ``run_date`` every log file is staged (a full reload); with it, only
    the files of that date's dated prefix.
    """
    from cadence.plans.staging.logs import lines_for_run

    configure(spark)
    output = output or fresh_dir(spark, "hourly_refresh", input_tag(root))
    tag = input_tag(output)
    namespace = f"cadence_hourly_{tag}"
    lines = tables.log_lines(spark, root)
    if run_date is not None:
        lines = lines_for_run(lines, run_date)
    run_refresh(
        spark, lines, tables.json_paths(spark, root), tables.song_catalog(spark, root), output, namespace,
    )
    return spark.table(f"`{namespace}`.songplays")


def quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """The refresh's checks on the user and song dimensions as built, before rejection.

    Returns the report; :func:`cadence.operators.quality.enforce_checks` turns a
    failed check into an error naming the actual value.
    """
    configure(spark)
    users = build_users(tables.listen_log(spark, root))
    songs = build_songs(tables.song_catalog(spark, root))
    return run_checks(spark, [Check(lambda: null_count(users, "userid"), 0), Check(lambda: null_count(songs, "songid"), 0)])


def key_violations_report(spark: SparkSession, root: str) -> DataFrame:
    """Key values declared unique that repeat in the warehouse and hourly tables."""
    from cadence.plans.warehouse.builders import build_artists as wh_artists
    from cadence.plans.warehouse.builders import build_songs as wh_songs
    from cadence.plans.warehouse.builders import build_users as wh_users
    from cadence.plans.warehouse.builders import stage_catalog, stage_events

    configure(spark)
    log, catalog = tables.listen_log(spark, root), tables.song_catalog(spark, root)
    events, staged_catalog = stage_events(log), stage_catalog(catalog)
    # The time table has one row per fact row, so both tables' keys are counted in one pass over the joined fact.
    second = F.date_format("start_time", "yyyy-MM-dd HH:mm:ss")
    keys = F.create_map(F.lit("hourly_songplays"), F.col("playid"), F.lit("hourly_time"), second)
    fact_keys = build_songplays(log, catalog).select(F.explode(keys).alias("table_name", "key_value"))
    # Nearly all of these keys differ, so counting them before the shuffle would only hold every key of a split in memory.
    # Up to 200 partitions are written without sorting them in memory first.
    placed = fact_keys.where("key_value is not null").repartition(200, "table_name", "key_value")
    repeated = placed.groupBy("table_name", "key_value").agg(F.count(F.lit(1)).alias("row_count"))
    parts = [
        key_violations(wh_users(events), "warehouse_users", "user_id"),
        key_violations(wh_songs(staged_catalog), "warehouse_songs", "song_id"),
        key_violations(wh_artists(staged_catalog), "warehouse_artists", "artist_id"),
        repeated.where("row_count > 1"),
        key_violations(build_users(log), "hourly_users", "userid"),
        key_violations(build_songs(catalog), "hourly_songs", "songid"),
    ]
    return reduce(DataFrame.unionByName, parts)
