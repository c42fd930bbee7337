"""Generated keys and row positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.operators.dedup import keep_first
from cadence.session import checkpoint_dir


def monotonic_key(df: DataFrame, name: str = "id") -> DataFrame:
    """A unique, sparse 64-bit key that depends on partitioning (no shuffle)."""
    return df.withColumn(name, F.monotonically_increasing_id())


def dense_key(
    df: DataFrame,
    order: Sequence[str],
    name: str = "id",
    start: int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """A dense key ``start, start+1, ...`` in ``order`` (ascending, NULLs first), computed in parallel.

    A global ``row_number()`` would run in a single task.  When the first order
    column is numeric or a time, rows are cut into buckets by approximate
    quantiles of that column, computed once so the buckets are fixed literals
    (``Bucketizer`` finds a row's bucket by binary search over them): bucket
    ``i`` holds smaller values than bucket ``i + 1``.  Each row's rank
    within its bucket plus the number of rows in earlier buckets (a table with
    one row per bucket, broadcast) gives its key.  Nothing depends on how tasks
    are scheduled, so a recomputed partition gets the same keys.  Other first
    columns use :func:`dense_key_by_range`.  Rows that tie on the whole order
    must be identical, or their keys may swap between runs.
    """
    first = df.schema[order[0]].dataType
    if not isinstance(first, (T.NumericType, T.TimestampType, T.TimestampNTZType, T.DateType)):
        return dense_key_by_range(df, order, name, start, num_partitions)
    spark = df.sparkSession
    n = num_partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    lead = F.col(order[0])
    if isinstance(first, (T.TimestampType, T.TimestampNTZType)):
        numeric = F.unix_micros(lead.cast("timestamp")).cast("double")
    elif isinstance(first, T.DateType):
        numeric = F.unix_date(lead).cast("double")
    else:
        numeric = lead.cast("double")
    probs = [i / n for i in range(1, n)]
    bounds = df.select(numeric.alias("__x")).where(F.col("__x").isNotNull()).stat.approxQuantile(
        "__x", probs, 0.5 / n
    ) if n > 1 else []
    bounds = sorted(set(b for b in bounds if b is not None))
    # Bucket = number of bounds at or below the value, found by binary search; NULLs come first.
    with_x = df.withColumn("__x", numeric)
    if bounds:
        splits = [float("-inf"), *[float(b) for b in bounds], float("inf")]
        with_x = Bucketizer(splits=splits, inputCol="__x", outputCol="__bx", handleInvalid="keep").transform(with_x)
        position = F.col("__bx").cast("int")
    else:
        with_x = with_x.withColumn("__bx", F.lit(0.0))
        position = F.lit(0)
    bucketed = with_x.withColumn("__b", F.when(F.col("__x").isNull(), F.lit(-1)).otherwise(position)).drop(
        "__x", "__bx"
    )
    sizes = bucketed.groupBy("__b").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__b", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    within = Window.partitionBy("__b").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    ranked = bucketed.withColumn("__r", F.row_number().over(within))
    keyed = ranked.join(F.broadcast(offsets), "__b").withColumn(
        name, (F.lit(start) + F.col("__before") + F.col("__r") - F.lit(1)).cast("bigint")
    )
    return keyed.drop("__b", "__r", "__before")


def dense_key_by_range(
    df: DataFrame,
    order: Sequence[str],
    name: str = "id",
    start: int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """A dense key for any order: range partitioning, positions within partitions, checkpointed.

    Rows are range-partitioned on the order columns and sorted within each
    partition, so partition ``i`` holds the ``i``-th slice of the order.  Each
    row's position in its partition comes from ``monotonically_increasing_id``;
    a running total of partition sizes (one row per partition, broadcast) gives
    each partition's offset.  Range bounds come from sampling, so the ranged
    rows are checkpointed to the shared checkpoint folder first: both passes
    then see the same partitioning, also when tasks are retried.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = num_partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    order_cols = [F.col(c).asc_nulls_first() for c in order]
    ranged = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"), F.min("__pos").alias("__first"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__pid", "__first", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    keyed = ranged.join(F.broadcast(offsets), "__pid").withColumn(
        name, (F.lit(start) + F.col("__before") + F.col("__pos") - F.col("__first")).cast("bigint")
    )
    return keyed.drop("__pid", "__pos", "__first", "__before")


def row_in_file(df: DataFrame, file_col: str, line_col: str, name: str = "row_in_file") -> DataFrame:
    """Zero-based position of a record in its source file, in line order.

    A dense key over (file, line) minus the file's first key, rather than a
    window over the file, so a file holding a large share of all records is
    spread over many tasks.
    """
    keyed = dense_key(df, [file_col, line_col], name="__g")
    firsts = keyed.groupBy(file_col).agg(F.min("__g").alias("__g0"))
    return keyed.join(firsts, file_col).withColumn(name, F.col("__g") - F.col("__g0")).drop("__g", "__g0")


def first_row_per_file(df: DataFrame, file_col: str = "src_file", line_col: str = "src_line") -> DataFrame:
    """Only the first record (smallest line number) of each source file.

    A first-per-key aggregate rather than a window over the file, so even a
    file holding a large share of all records is combined map-side.
    """
    return keep_first(df, [file_col], [line_col])
