"""Ranking: global top-k, top-k per group, and positions in a total order.

A global top-k is ``orderBy().limit()``, which Spark plans as
``TakeOrderedAndProject``: each task keeps only its own k best rows and one
final merge sees at most k rows per task. A per-group top-k is a
``row_number()`` window with a ``<= k`` filter, which Spark plans with a
partial ``WindowGroupLimit`` before the shuffle, so a hot group sends at
most k rows per task, never the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir


def _check_k(k: int) -> None:
    if not isinstance(k, int) or k < 1:
        raise ValueError(f"k must be an integer of at least 1, not {k!r}")


def _score(col: str, round_to: int | None) -> Column:
    c = F.col(col)
    return F.round(c, round_to) if round_to is not None else c


def _asc(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.asc_nulls_last()


def top_k(
    df: DataFrame,
    k: int,
    by: str,
    tie_break: Sequence[str | Column] = (),
    distinct: bool = False,
    round_to: int | None = None,
) -> DataFrame:
    """The k rows with the largest ``by``, returned in ascending order.

    Rows with a null or NaN score are not ranked. Equal scores (compared
    after rounding to ``round_to`` places, when given) go to the smaller
    ``tie_break`` values. ``distinct`` collapses identical rows first.
    Fewer than k ranked rows: all of them.
    """
    _check_k(k)
    src = df.distinct() if distinct else df
    src = src.where(F.col(by).isNotNull() & ~F.isnan(F.col(by).cast("double")))
    score = _score(by, round_to)
    best = src.orderBy(score.desc(), *[_asc(t) for t in tie_break]).limit(k)
    return best.orderBy(score.asc(), *[(F.col(t) if isinstance(t, str) else t).desc_nulls_first() for t in tie_break])


def top_k_per_group(
    df: DataFrame,
    group: str | Sequence[str],
    k: int,
    order: Sequence[Column],
    rank: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k within each group under ``order``; ``rank`` is the 1-based position."""
    _check_k(k)
    keys = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def with_position(df: DataFrame, order: Sequence[Column], pos: str = "pos") -> DataFrame:
    """Attach the 1-based position of every row in a total order.

    The rows are range-partitioned and sorted in parallel; the sorted result
    is checkpointed so that its partitioning is fixed, and each row's
    position is the number of rows in earlier partitions plus its place
    within its own partition. The per-partition counts are one row per
    partition, so they are broadcast. No step holds all rows in one task.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint()
    )
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    cols = [c for c in df.columns]
    return ordered.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + F.col("_row") - F.col("_first") + 1).alias(pos), *cols
    )


def sort_by_key(df: DataFrame, keys: Sequence[str], sep: str = ",", pos: str = "pos") -> DataFrame:
    """Rows ordered by the UTF-8 bytes of their rendered key, with a 1-based position.

    The key is the ``keys`` columns written as text and joined by ``sep``, so
    ``10,0`` comes before ``2,0`` exactly as in sorted text output.
    """
    rendered = F.concat_ws(sep, *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
    keyed = df.withColumn("_key", rendered)
    return with_position(keyed, [F.col("_key").asc()], pos=pos).drop("_key")


def top_k_by_avg(
    df: DataFrame, keys: str | Sequence[str], measure: str, k: int, name: str = "avg", round_to: int | None = 6
) -> DataFrame:
    """The k groups with the highest mean of ``measure``, in ascending order of mean.

    Groups without a non-null value are not ranked; means equal to
    ``round_to`` places tie and the smaller key wins (nulls last).
    """
    group = [keys] if isinstance(keys, str) else list(keys)
    means = df.groupBy(*group).agg(F.avg(F.col(measure).cast("double")).alias(name))
    return top_k(means, k, name, tie_break=group, round_to=round_to)
