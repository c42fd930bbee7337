"""Songs for every listener, learned from what all listeners play.

A factor model (alternating least squares on play counts) gives each listener and each song a short vector; their product
says how well the two match.  Listeners and songs are dealt into blocks, and a pair of blocks is scored in one task, so
neither side has to fit into one machine.  Songs are dealt by the length of their vectors: no product is larger than that of
the two lengths, so most listeners' best songs are known after few blocks, and the others can be left out without loss.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.operators.keys import dense_key
from cadence.operators.select import filter_plays
from cadence.session import configure
from cadence.sinks.files import write_new
from cadence.sources import tables

FACTORS = 16
TRUST = 10.0  # how much more a play counts than a song not played
PENALTY = 0.05
LISTENERS_PER_BLOCK = 10_000
LISTENERS_AT_ONCE = 500
SONGS_PER_BLOCK = 20_000


def play_counts(log: DataFrame) -> DataFrame:
    """``user_id``, ``song``, ``artist`` and ``plays`` of all listeners with an id; a line delivered twice counts once."""
    plays = filter_plays(log).where("userId != '' and song is not null and artist is not null")
    once = plays.select("src_file", "src_line", F.col("userId").alias("user_id"), "song", "artist").distinct()
    return once.groupBy("user_id", "song", "artist").agg(F.count(F.lit(1)).alias("plays"))


def score_blocks(listeners: pd.DataFrame, songs: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best songs of one block for each listener of another, without those in the listener's ``heard``."""
    users, found, values = [], [], []
    if len(listeners) and len(songs):
        songs = songs.sort_values("song_no")
        numbers, factors = songs["song_no"].to_numpy(), np.stack(songs["factors"]).T
        for start in range(0, len(listeners), LISTENERS_AT_ONCE):
            some = listeners.iloc[start : start + LISTENERS_AT_ONCE]
            scores = np.stack(some["factors"]) @ factors
            for user, heard, row in zip(some["user_no"], some["heard"], scores, strict=True):
                at = np.searchsorted(numbers, heard)
                row[at[(at < len(numbers)) & (numbers[np.minimum(at, len(numbers) - 1)] == heard)]] = -np.inf
                least = np.partition(row, -k)[-k] if k < len(row) else -np.inf
                best = np.flatnonzero((row >= least) & (row > -np.inf))
                best = best[np.argsort(-row[best], kind="stable")[:k]]
                users.append(np.full(len(best), user))
                found.append(numbers[best])
                values.append(row[best])
    if not users:
        return pd.DataFrame({"user_no": [], "song_no": [], "score": []})
    return pd.DataFrame({"user_no": np.concatenate(users), "song_no": np.concatenate(found), "score": np.concatenate(values)})


def _length(factors: str) -> Column:
    return F.sqrt(F.aggregate(factors, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))


def best_products(listeners: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The ``k`` songs of largest product for every listener, ``heard`` ones left out: ``user_no``, ``song_no``, ``score``, ``rank``.

    All listeners meet the songs with the longest vectors.  Further blocks of songs are scored only for listeners for whom
    the block's longest vector could still reach their ``k``-th score.
    """
    listeners = listeners.withColumn("length", _length("factors"))
    blocks = -(-listeners.count() // LISTENERS_PER_BLOCK)
    listeners = listeners.withColumn("i", F.pmod("user_no", F.lit(max(1, blocks))).cast("int"))
    placed = dense_key(items.withColumn("back", -_length("factors")), ["back", "song_no"], name="place")
    songs = write_new(placed.select(
        F.floor(F.col("place") / SONGS_PER_BLOCK).cast("int").alias("j"), "song_no", "factors", (-F.col("back")).alias("length")
    ), "recommend_songs")

    def scored(some: DataFrame) -> DataFrame:
        pairs = F.broadcast(some.select(F.col("i").alias("with"), "j").distinct())
        met = songs.join(pairs, "j").select(F.col("with").alias("i"), F.col("j").alias("j"), "song_no", "factors")
        return some.select("i", "j", "user_no", "factors", "heard").groupBy("i", "j").cogroup(met.groupBy("i", "j")).applyInPandas(
            lambda one, other: score_blocks(one, other, k), "user_no long, song_no long, score double"
        )

    first = write_new(scored(listeners.withColumn("j", F.lit(0))), "recommend_songs")
    reached = first.groupBy("user_no").agg(F.count(F.lit(1)).alias("found"), F.min("score").alias("least"))
    ranges = songs.where("j > 0").groupBy("j").agg(F.max("length").alias("longest"))  # one row for each block
    # Scores are single precision, hence the margin.
    open_still = F.col("least").isNull() | (F.col("length") * F.col("longest") * 1.0001 >= F.col("least"))
    further = listeners.join(reached.where(F.col("found") >= k), "user_no", "left").join(F.broadcast(ranges), open_still)
    best = Window.partitionBy("user_no").orderBy(F.desc("score"), "song_no")
    found = first.unionByName(scored(further))
    return found.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k)


def build_recommendations(counts: DataFrame, k: int = 10, seed: int = 17) -> DataFrame:
    """``k`` songs per listener that are not in ``counts`` (``user_id``, ``song``, ``artist``, ``plays``) for that listener.

    Returns ``user_id``, ``rank`` (from 1), ``song``, ``artist`` and ``score``.  A listener who has played nearly every song
    gets the few that are left.
    """
    spark = counts.sparkSession
    users = dense_key(counts.select("user_id").distinct(), ["user_id"], name="user_no")
    songs = dense_key(counts.select("song", "artist").distinct(), ["song", "artist"], name="song_no")
    numbered = counts.join(users, "user_id").join(songs, ["song", "artist"])
    # Repeated listening says less with every play.
    rated = write_new(numbered.select("user_no", "song_no", F.log1p("plays").alias("weight")), "recommend_songs")
    if rated.isEmpty():
        return spark.createDataFrame([], "user_id string, rank int, song string, artist string, score double")
    ids = [F.col(c).cast("int").alias(c) for c in ("user_no", "song_no")]
    model = ALS(
        rank=FACTORS, maxIter=10, regParam=PENALTY, implicitPrefs=True, alpha=TRUST, seed=seed,
        userCol="user_no", itemCol="song_no", ratingCol="weight",
    ).fit(rated.select(*ids, "weight"))

    heard = rated.groupBy("user_no").agg(F.sort_array(F.collect_set("song_no")).alias("heard"))
    listeners = model.userFactors.toDF("user_no", "factors").join(heard, "user_no")
    ranked = best_products(listeners, model.itemFactors.toDF("song_no", "factors"), k)
    return ranked.join(users, "user_no").join(songs, "song_no").select("user_id", "rank", "song", "artist", "score")


def recommend_songs(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """``k`` songs for every listener that they have not played yet."""
    configure(spark)
    return build_recommendations(play_counts(tables.listen_log(spark, root)), k)
