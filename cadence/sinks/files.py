"""Dataset writers.

Partitioned writes shuffle on the partition columns.  Where one value (a busy
month, say) can hold a large share of the rows, adaptive execution splits it by
its measured size, so no writer gets more than it can sort in memory.  Where
values are many and small, the shuffle names its partition count explicitly:
joined into a few tasks, they would open every value's file one after another.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.session import disk_path, fresh_dir

NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
ESCAPED = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")  # characters that folder names hold as %XX


def _writers(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def _placed(df: DataFrame, by: Sequence[str], salt: int) -> DataFrame:
    """Rows where their partition is written, in the order of ``by``."""
    columns = [F.col(c) for c in by]
    placed = df.hint("rebalance", *columns) if salt > 1 else df.repartition(_writers(df), *columns)
    return placed.sortWithinPartitions(*by)


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned Parquet dataset."""
    df.write.mode("overwrite").parquet(path)


def write_new(df: DataFrame, *parts: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared work area and read it back, so later steps don't compute it again."""
    path = fresh_dir(df.sparkSession, *parts)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], salt: int = 1, mode: str = "overwrite",
                      key: str | None = None) -> None:
    """Replace (or append to) a Parquet dataset partitioned by ``by``.

    With a ``salt`` over 1, a value with many rows is spread over as many tasks (and
    files) as its size asks for; use it where one can hold a large share of the rows.
    ``key`` names a unique id to add.  It is made after the shuffle, right before
    the write, so rows don't move and ids don't repeat when a task runs again.
    """
    by = list(by)
    placed = _placed(df, by, salt)
    if key:
        placed = placed.withColumn(key, F.monotonically_increasing_id())
    placed.write.mode(mode).partitionBy(*by).parquet(path)


def partition_folder(values: dict) -> str:
    """The folder of a partition, such as ``year=2001/artist_id=AR1``."""
    names = {c: NULL_FOLDER if v is None else ESCAPED.sub(lambda m: f"%{ord(m[0]):02X}", str(v)) for c, v in values.items()}
    return "/".join(f"{c}={name}" for c, name in names.items())


def write_small_partitions(df: DataFrame, path: str, by: Sequence[str]) -> int | None:
    """Replace a Parquet dataset partitioned by ``by``, whose values (text or whole numbers) are many and have few rows each.

    On a disk, Hadoop's file system starts a process for the permissions of every file and folder, which takes far longer
    than writing a few rows.  There, tasks write the file of each partition themselves; the number of rows written is
    returned.  Other stores get their files from Spark's own writer, which doesn't count them.
    """
    by, target = list(by), disk_path(df.sparkSession, path)
    text = [c for c, kind in df.dtypes if c in by and kind == "string"]
    df = df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in text})  # a folder name can't hold an empty text
    placed = _placed(df, by, 1)
    # Each task moves its own files into place; one after another, that takes long for many small partitions.
    moved = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}
    if target is None:
        placed.write.mode("overwrite").options(**moved).partitionBy(*by).parquet(path)
        return None

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.parquet as pq
        from pyspark import TaskContext

        task = TaskContext.get()
        name = f"part-{task.partitionId():05d}.snappy.parquet"
        folder, file, key, rows = "", None, None, 0

        def finish() -> None:
            # A file gets its name when it is whole, so a task that runs again replaces its files and adds none.
            if file is not None:
                file.close()
                os.replace(f"{folder}/.{task.taskAttemptId()}-{name}", f"{folder}/{name}")

        for batch in batches:
            keys = list(zip(*[batch.column(c).to_pylist() for c in by], strict=True))
            data, first = batch.drop_columns(by), 0
            while first < len(keys):
                last = first + 1
                while last < len(keys) and keys[last] == keys[first]:
                    last += 1
                if file is None or keys[first] != key:
                    finish()
                    key = keys[first]
                    folder = f"{target}/{partition_folder(dict(zip(by, key, strict=True)))}"
                    os.makedirs(folder, exist_ok=True)
                    file = pq.ParquetWriter(f"{folder}/.{task.taskAttemptId()}-{name}", data.schema)
                file.write_batch(data.slice(first, last - first))
                first = last
            rows += len(keys)
        finish()
        yield pa.RecordBatch.from_pydict({"rows": pa.array([rows], pa.int64())})

    nothing = df.limit(0).write.partitionBy(*by)
    nothing.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
    written = placed.mapInArrow(write, "rows long").agg(F.sum("rows")).first()[0]
    nothing.mode("append").parquet(path)  # marks the dataset as complete
    return written or 0


def write_partitions_dynamic(df: DataFrame, path: str, by: Sequence[str], salt: int = 1) -> None:
    """Replace only the partitions that ``df`` holds rows for; other partitions stay."""
    by = list(by)
    (
        _placed(df, by, salt)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(path)
    )


def write_sorted(df: DataFrame, path: str, sort_key: Sequence[str], num_partitions: int | None = None,
                 key: str | None = None) -> None:
    """Replace a dataset range-partitioned and sorted on ``sort_key``, so min/max statistics skip files.

    ``key`` names a unique id to add after the shuffle, as in :func:`write_partitioned`.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    placed = df.repartitionByRange(n, *sort_key).sortWithinPartitions(*sort_key)
    if key:
        placed = placed.select(F.monotonically_increasing_id().alias(key), "*")
    placed.write.mode("overwrite").parquet(path)


# CSV dialect of the consolidated event file: header, every field quoted, quotes doubled,
# CRLF line ends, no trimming.  On reading, only a never-used marker means NULL, so an
# empty quoted field reads back as the empty string.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "quote": '"',
    "escape": '"',
    "lineSep": "\r\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "emptyValue": '""',
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "nullValue": "\u0000",
    "emptyValue": "",
    "mode": "FAILFAST",
}


def write_csv_quoted(df: DataFrame, path: str) -> None:
    """Replace a folder of CSV parts with a header row and every field quoted."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv_quoted(spark, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a folder written by :func:`write_csv_quoted`, every column as text."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
