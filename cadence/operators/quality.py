"""Data-quality operators: ordered scalar checks, NOT NULL and width rules, repeated keys, NULL profiles."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Check:
    """A quality check: a query whose first cell must equal ``expected``."""

    query: Callable[[], DataFrame] | str
    expected: int


CHECK_SCHEMA = T.StructType(
    [
        T.StructField("check_no", T.IntegerType(), False),
        T.StructField("expected", T.LongType(), True),
        T.StructField("actual", T.LongType(), True),
        T.StructField("passed", T.BooleanType(), False),
    ]
)


NAMED_CHECK_SCHEMA = "check_no int not null, name string, expected string, actual string, passed boolean not null"


class QualityCheckFailed(RuntimeError):
    def __init__(self, check_no: int, expected, actual):
        super().__init__(f"data-quality check {check_no} failed: expected {expected}, actual {actual}")
        self.check_no, self.expected, self.actual = check_no, expected, actual


def run_checks(spark: SparkSession, checks: Sequence[Check]) -> DataFrame:
    """Run checks in order and stop after the first failure, which is still reported.

    Each check query is planned and executed by Spark; only its first cell comes
    back.  A query with no rows fails with a NULL actual value.  An empty list
    returns no rows.
    """
    results = []
    for i, check in enumerate(checks, start=1):
        df = spark.sql(check.query) if isinstance(check.query, str) else check.query()
        row = df.limit(1).first()
        actual = None if row is None else row[0]
        passed = actual is not None and actual == check.expected
        results.append((i, int(check.expected), None if actual is None else int(actual), bool(passed)))
        if not passed:
            break
    return spark.createDataFrame(results, CHECK_SCHEMA)


def run_named_checks(spark: SparkSession, namespace: str, checks: Sequence[tuple[str, str, object]]) -> DataFrame:
    """Run a caller's checks - name, SQL and expected value - on the tables of ``namespace``, in order.

    The SQL names the tables plainly.  The first value of its first row must equal the expected value; a query without rows
    fails with a NULL actual value.  Nothing runs after the first failure, which is still reported.
    """
    results = []
    before = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(namespace)
    try:
        for i, (name, query, expected) in enumerate(checks, start=1):
            row = spark.sql(query).limit(1).first()
            actual = None if row is None else row[0]
            passed = row is not None and actual == expected
            results.append((i, name, *[None if v is None else str(v) for v in (expected, actual)], passed))
            if not passed:
                break
    finally:
        spark.catalog.setCurrentDatabase(before)
    return spark.createDataFrame(results, NAMED_CHECK_SCHEMA)


def enforce_checks(report: DataFrame) -> DataFrame:
    """Raise at the first failed check of a report, naming its actual value; returns the report."""
    for row in report.where(~F.col("passed")).orderBy("check_no").limit(1).collect():
        raise QualityCheckFailed(row["check_no"], row["expected"], row["actual"])
    return report


def null_count(df: DataFrame, col: str) -> DataFrame:
    """One row, one cell: the number of rows where ``col`` is NULL."""
    return df.agg(F.count_if(F.col(col).isNull()).alias("n"))


def rule_violations(df: DataFrame, table: str, not_null: Sequence[str], widths: Sequence[tuple[str, int]],
                    not_null_conditions: dict | None = None) -> DataFrame:
    """Counts per NOT NULL and width rule in one pass (width = characters, NULL never breaks it)."""
    not_null_conditions = not_null_conditions or {}
    aggs, rules = [], []
    for c in not_null:
        cond = not_null_conditions.get(c, F.col(c).isNull())
        aggs.append(F.count_if(cond).alias(f"nn_{c}"))
        rules.append((c, "not_null", None, f"nn_{c}"))
    for c, limit in widths:
        aggs.append(F.count_if(F.char_length(F.col(c)) > limit).alias(f"w_{c}"))
        rules.append((c, "max_length", limit, f"w_{c}"))
    counts = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.lit(rule).alias("rule"),
            F.lit(limit).cast("int").alias("max_length"),
            F.col(alias).cast("bigint").alias("violations"),
        )
        for c, rule, limit, alias in rules
    ])
    return counts.select(F.inline(rows))


def reject_reason(not_null: Sequence[str], widths: Sequence[tuple[str, int]], conditions: dict | None = None):
    """A column naming the first broken rule of a row, NULL when the row is valid."""
    conditions = conditions or {}
    reason = F.lit(None).cast("string")
    for c, limit in reversed(list(widths)):
        reason = F.when(F.char_length(F.col(c)) > limit, F.lit(f"{c} longer than {limit}")).otherwise(reason)
    for c in reversed(list(not_null)):
        reason = F.when(conditions.get(c, F.col(c).isNull()), F.lit(f"{c} is NULL")).otherwise(reason)
    return reason


def key_violations(df: DataFrame, table: str, key: str, as_text=None) -> DataFrame:
    """Key values that occur in more than one row (NULL keys left out)."""
    text = as_text if as_text is not None else F.col(key).cast("string")
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(text.alias("key_value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
        .select(F.lit(table).alias("table_name"), "key_value", "row_count")
    )


def count_rows(frames: dict[str, DataFrame]) -> DataFrame:
    """``table_name, row_count`` for each named DataFrame (repeated rows counted each time)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in frames.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def count_nulls(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``column_name, null_count`` for each column, all counted in one pass."""
    cols = list(cols) if cols is not None else df.columns
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return counts.unpivot([], cols, "column_name", "null_count")
