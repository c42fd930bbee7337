"""Previous-row values in a global order without gathering a group into one task.

``lag`` over ``Window.partitionBy(group)`` puts every row of a group into one
task; a listener with a third of all events would then run alone.  Here the rows
are range-partitioned on (group, order), so a large group spreads over several
partitions, and ``lag`` looks back within one partition's share of a group.  Only
the first row of a share lacks its predecessor; that is the last row of the
nearest non-empty earlier partition, a table with one row per partition that is
joined back by broadcast.  The ranged rows are checkpointed so both passes agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.session import checkpoint_dir


def previous_in_order(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    value: str,
    name: str = "previous",
    num_partitions: int | None = None,
) -> DataFrame:
    """Adds ``name``: ``value`` of the previous row of the same group in ``order``; NULL for a group's first row."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    group, order = list(group), list(order)
    keys = [*group, *order]
    n = num_partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    ranged = (
        df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in keys])
        .withColumn("__pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    tails = ranged.groupBy("__pid").agg(
        F.max(F.struct(*[F.col(c).alias(f"__k{i}") for i, c in enumerate(keys)], F.col(value).alias("__v"))).alias(
            "__last"
        )
    )
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    carry = tails.select(
        "__pid", F.last("__last", ignorenulls=True).over(before).alias("__carry")
    ).where(F.col("__carry").isNotNull())

    share = Window.partitionBy("__pid", *group).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    # A struct tells a missing predecessor from one whose value is NULL.
    looked_back = ranged.withColumn("__prev", F.lag(F.struct(F.col(value).alias("v"))).over(share))
    same_group = F.col("__carry").isNotNull()
    for i, c in enumerate(group):
        same_group = same_group & F.col(c).eqNullSafe(F.col(f"__carry.__k{i}"))
    previous = F.when(F.col("__prev").isNotNull(), F.col("__prev.v")).when(same_group, F.col("__carry.__v"))
    return looked_back.join(F.broadcast(carry), "__pid", "left").withColumn(name, previous).drop(
        "__pid", "__prev", "__carry"
    )
