"""From a folder of daily event CSV files to answers read from the stored lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.plans.lookup.builders import read_lookup_table, session_playlist, song_at_session_item, song_listeners
from cadence.plans.lookup.load import run_lookup
from cadence.session import configure, input_tag
from cadence.sinks.files import write_new
from cadence.sources.files import scan_csv_dir

ANSWER = (
    ("question", "int"), ("item_in_session", "int"), ("artist", "string"), ("song", "string"), ("length", "float"),
    ("user_id", "int"), ("first_name", "string"), ("last_name", "string"),
)


def busiest_session(artist_library: DataFrame) -> dict[str, object]:
    """Keys for all three questions, read from the first row of the session with most rows; none if there are no rows."""
    busiest = artist_library.groupBy("session_id").count().orderBy(F.desc("count"), "session_id").limit(1)
    rows = artist_library.join(F.broadcast(busiest), "session_id").orderBy("item_in_session", "user_id").limit(1)
    row = rows.select("session_id", "item_in_session", "user_id", F.col("song").alias("title")).first()
    return {} if row is None else row.asDict()


def ask(
    spark: SparkSession, tables: dict[str, str], session_id: int | None = None, item_in_session: int | None = None,
    user_id: int | None = None, title: str | None = None,
) -> DataFrame:
    """One row per answer: 1. the song at an item of a session, 2. a user's session in order, 3. who played a title.

    ``tables`` names the stored song, artist and user library; each question reads one bucket of one table.  A question
    that lacks one of its keys has no answer.  Columns that a question doesn't ask for are NULL.
    """
    found = [
        song_at_session_item(read_lookup_table(spark, tables["song_library"]), session_id, item_in_session),
        session_playlist(read_lookup_table(spark, tables["artist_library"]), user_id, session_id),
        song_listeners(read_lookup_table(spark, tables["user_library"]), title),
    ]
    answers = None
    for question, rows in enumerate(found, start=1):
        rows = rows.withColumn("question", F.lit(question))
        columns = [(F.col(c) if c in rows.columns else F.lit(None)).cast(kind).alias(c) for c, kind in ANSWER]
        answers = rows.select(*columns) if answers is None else answers.unionByName(rows.select(*columns))
    return answers


def answer_stored_lookups(spark: SparkSession, folder: str, output: str, **keys: object) -> DataFrame:
    """Consolidate every CSV file under ``folder``, store the three lookup tables under ``output``, then :func:`ask` them.

    Without any of ``session_id``, ``item_in_session``, ``user_id`` and ``title``, the busiest session supplies them all.
    """
    configure(spark)
    stored = run_lookup(spark, write_new(scan_csv_dir(spark, folder), "lookup_events"), output, f"cadence_lookup_{input_tag(output)}")
    if all(value is None for value in keys.values()):
        keys = busiest_session(spark.table(stored.tables["artist_library"]))
    return ask(spark, stored.tables, **keys)
