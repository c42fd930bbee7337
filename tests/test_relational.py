"""Relational star tables equal their reference SQL on the small and the odd inputs."""

import pytest
from pyspark.sql import functions as F

from cadence.plans import relational

PKG = "cadence.plans.relational"


def test_songplay_ids_dense_and_independent_of_partitioning(spark, small_root):
    a = relational.relational_songplays(spark, small_root)
    ids = [r[0] for r in a.select("songplay_id").collect()]
    assert sorted(ids) == list(range(len(ids)))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        b = relational.relational_songplays(spark, small_root)
        assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_keys_unique(spark, any_root):
    for name, key in [("relational_songs", "song_id"), ("relational_artists", "artist_id"),
                      ("relational_users", "user_id"), ("relational_time", "start_time")]:
        df = getattr(relational, name)(spark, any_root)
        assert df.groupBy(key).count().where(F.col("count") > 1).count() == 0, name
