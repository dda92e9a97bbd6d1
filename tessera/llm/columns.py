"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A word is a run of characters other than these, the ASCII blanks.
BLANK = r"[\x20\x09-\x0D]"


BATCH_ROWS = 1000


def small_batches(df: DataFrame) -> None:
    """Let the session hand at most ``BATCH_ROWS`` texts at a time to Python.

    Spark's own number suits rows of a few bytes; of whole documents that many take tens of megabytes, several
    times over, in every task. A lower setting stays as it is.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(df.sparkSession.conf.get(name)) <= BATCH_ROWS:
        df.sparkSession.conf.set(name, str(BATCH_ROWS))


def text_or_empty(text: Column | str) -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def runs_between(text: Column | str, separators: str) -> Column:
    """The text's pieces between runs of the pattern ``separators``, as an array; none for null.

    Splitting takes time in proportion to the text, where extracting every match copies it each time.
    """
    return F.array_remove(F.split(text_or_empty(text), f"(?:{separators})+"), "")


def word_count(text: Column | str) -> Column:
    """Number of words of the text as a long; 0 for null."""
    return F.size(runs_between(text, BLANK)).cast("long")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once per row however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def quantile_edges(df: DataFrame, column: str, n: int) -> list:
    """At most ``n`` - 1 values of a numeric column that cut its rows into about equal runs.

    The edges are values that occur in the column, in ascending order
    without repeats and without the smallest value; nulls are ignored. One aggregate over one
    column; the result is bounded by ``n``.
    """
    shares = [k / n for k in range(1, n)]
    if not shares:
        return []
    found = df.agg(F.percentile_approx(column, shares, 100 * n).alias("e"), F.min(column).alias("least")).first()
    return sorted({e for e in found["e"] or [] if e > found["least"]})


def range_code(value: Column, edges: Sequence) -> Column:
    """How many of the ascending ``edges`` are at most ``value`` (0 for null), by binary search."""
    if not edges:
        return F.lit(0)
    steps = [1 << k for k in reversed(range(len(edges).bit_length()))]
    table = F.lit(list(edges))
    return F.aggregate(
        F.lit(steps),
        F.lit(0),
        lambda low, step: F.when(F.get(table, low + step - 1) <= value, low + step).otherwise(low),
    )


def running_start(rows: DataFrame, group: str, amount: str, order: Sequence[str]) -> DataFrame:
    """Add ``start``: the sum of ``amount`` over the rows laid before each row of its group.

    A group is cut into about as many parts as a part has rows, by a hash of
    the ``order`` columns, so that the running sums of a group with most of
    the rows are spread over many tasks. Rows that are equal in the order columns can stand for each other.
    """
    parts = max(1, isqrt(rows.count()))
    spread = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    totals = spread.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_of")).agg(F.sum(amount).alias("_sum"))
    before = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_group", "_of", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = spread.withColumn("_earlier", F.coalesce(F.sum(amount).over(within), F.lit(0)))
    joined = placed.join(offsets, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of")))
    return joined.select(*rows.columns, (F.col("_offset") + F.col("_earlier")).alias("start"))
