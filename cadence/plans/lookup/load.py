"""The lookup job: consolidate the event CSVs into one quoted CSV dataset and fill the three lookup tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.plans.lookup.builders import (
    EVENT_COLUMNS,
    build_artist_library,
    build_events,
    build_song_library,
    build_user_library,
    store_library,
)
from cadence.session import configure, fresh_dir, input_tag
from cadence.sinks.files import read_csv_quoted, write_csv_quoted

@dataclass
class LookupLoad:
    """What a lookup load wrote: the consolidated rows read back, their count and the table names."""

    events: DataFrame
    event_rows: int
    tables: dict[str, str]


def run_lookup(spark: SparkSession, raw: DataFrame, output: str, namespace: str) -> LookupLoad:
    """Consolidate ``raw`` event rows and (re)build the three lookup tables under ``output``."""
    consolidated = f"{output}/event_datafile_new"
    write_csv_quoted(build_events(raw), consolidated)
    events = read_csv_quoted(spark, consolidated, EVENT_COLUMNS)
    event_rows = events.count()

    arrival_events = build_events(raw, keep_arrival=True)
    builders = {
        "song_library": build_song_library,
        "artist_library": build_artist_library,
        "user_library": build_user_library,
    }
    names = {name: store_library(build(arrival_events), name, output, namespace) for name, build in builders.items()}
    return LookupLoad(events=events, event_rows=event_rows, tables=names)


def lookup_load(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Run the lookup job on an input folder; returns the consolidated rows read back from the CSV."""
    configure(spark)
    output = output or fresh_dir(spark, "lookup_load", input_tag(root))
    tag = input_tag(output)
    from cadence.sources import tables

    result = run_lookup(spark, tables.event_csv(spark, root), output, f"cadence_lookup_{tag}")
    return result.events.select(*[F.col(c) for c in EVENT_COLUMNS])
