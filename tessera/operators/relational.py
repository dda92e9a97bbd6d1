"""Relational operators: filters, projections, token explosion, joins and grouped aggregates.

All take and return DataFrames and trigger no actions. Aggregates are plain
``groupBy().agg()`` calls, so Spark combines partial results on the map side
before the shuffle; a hot key therefore sends one partial row per task, not
every input row, across the network.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import has_token, tokens


def _names(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def require_fields(df: DataFrame, col: str, sep: str, n: int) -> DataFrame:
    """Rows whose ``col`` has at least ``n`` non-empty ``sep``-separated fields."""
    return df.where(F.size(tokens(col, sep)) >= n)


def at_least(df: DataFrame, col: str, bound) -> DataFrame:
    """Rows with ``col >= bound`` (inclusive); a null value is dropped."""
    return df.where(F.col(col) >= F.lit(bound))


def project(df: DataFrame, *cols: str | Column) -> DataFrame:
    """Pick and reorder columns, keeping every row."""
    return df.select(*cols)


def with_token(df: DataFrame, col: str, token: str, sep: str = "|") -> DataFrame:
    """Rows whose ``sep``-separated list in ``col`` holds ``token`` as a whole token."""
    return df.where(has_token(col, token, sep))


def explode_tokens(
    df: DataFrame, col: str, sep: str, out: str, keep: Sequence[str] = ()
) -> DataFrame:
    """One row per non-empty token of ``col``; a repeated token gives a repeated row."""
    return df.select(*keep, F.explode(tokens(col, sep)).alias(out))


def distinct_tokens(df: DataFrame, key: str, col: str, sep: str, out: str) -> DataFrame:
    """Distinct ``(key, token)`` pairs over every row of each key."""
    return explode_tokens(df, col, sep, out, keep=[key]).distinct()


def lookup_join(
    left: DataFrame, right: DataFrame, on: str, value: str, default: str | None = ""
) -> DataFrame:
    """Many-to-one left outer lookup of ``value`` by key ``on``.

    Exactly one output row per left row: a key listed more than once on the
    right contributes its largest value, a missing or null key gets
    ``default``. The right side is reduced to one row per key before the
    join, so it never multiplies left rows; Spark broadcasts it only when its
    measured size is below the broadcast threshold, and otherwise runs a
    sort-merge join whose skewed partitions adaptive execution splits.
    """
    lookup = right.where(F.col(on).isNotNull()).groupBy(on).agg(F.max(value).alias(value))
    joined = left.join(lookup, on, "left")
    if default is None:
        return joined
    return joined.withColumn(value, F.coalesce(F.col(value), F.lit(default)))


def join_facts(
    entities: DataFrame, facts: DataFrame, on: str, keep_unmatched: bool = False
) -> DataFrame:
    """One-to-many join of entities to their facts; facts of no entity are dropped."""
    return entities.join(facts, on, "left" if keep_unmatched else "inner")


def without_match(df: DataFrame, other: DataFrame, on: str) -> DataFrame:
    """Rows of ``df`` whose key has no equal in ``other`` (an anti join)."""
    return df.join(other.select(on).where(F.col(on).isNotNull()).distinct(), on, "left_anti")


def count_by(df: DataFrame, keys: str | Sequence[str], name: str = "n") -> DataFrame:
    """Row count per key."""
    return df.groupBy(*_names(keys)).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, keys: str | Sequence[str], measures: Sequence[str]) -> DataFrame:
    """64-bit sums of the non-null measures per key; a sum over only nulls is null."""
    return df.groupBy(*_names(keys)).agg(*[F.sum(m).cast("long").alias(m) for m in measures])


def avg_by(
    df: DataFrame,
    keys: str | Sequence[str],
    measure: str,
    name: str = "avg",
    count_name: str | None = None,
) -> DataFrame:
    """Unweighted mean of the non-null ``measure`` per key, in double division."""
    aggs = [F.avg(F.col(measure).cast("double")).alias(name)]
    if count_name:
        aggs.append(F.count(measure).alias(count_name))
    return df.groupBy(*_names(keys)).agg(*aggs)


def product_by(df: DataFrame, keys: str | Sequence[str], measure: str, name: str | None = None) -> DataFrame:
    """Exact 64-bit integer product of the non-null values of ``measure`` per key; null if there are none.

    Equal factors are counted first, so a hot key is spread over its
    values. Only factors other than -1, 0 and 1 are multiplied. More than 63
    of them leave the 64-bit range, so such groups fail before any are
    gathered, as does every other product outside the range.
    """
    keys = _names(keys)
    out = name or measure
    factor, times = F.col("_factor"), F.col("_times")
    counted = df.groupBy(*keys, F.col(measure).cast("long").alias("_factor")).agg(F.count(F.lit(1)).alias("_times"))
    large = ~factor.between(-1, 1)
    groups = counted.groupBy(*keys).agg(
        F.count("_factor").alias("_known"),
        F.count(F.when(factor == 0, 1)).alias("_zeros"),
        F.sum(F.when(factor < 0, times).otherwise(0)).alias("_negative"),
        F.sum(F.when(large, times).otherwise(0)).alias("_large"),
    )
    positive = F.col("_negative") % 2 == 0
    multiply = (F.col("_zeros") == 0) & F.col("_large").between(1, 63)
    too_many = F.raise_error(F.lit("integer product leaves the 64-bit range")).cast("long")
    plain = groups.where(~multiply).select(
        *keys,
        F.when(F.col("_known") == 0, F.lit(None).cast("long"))
        .when(F.col("_zeros") > 0, F.lit(0).cast("long"))
        .when(F.col("_large") > 63, too_many)
        .otherwise(F.when(positive, 1).otherwise(-1).cast("long"))
        .alias(out),
    )
    wanted = groups.where(multiply).select(*[F.col(k).alias(f"_of_{k}") for k in keys], positive.alias("_positive"))
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys])
    factors = F.flatten(F.collect_list(F.array_repeat(factor, times.cast("int"))))
    gathered = counted.where(large).join(wanted, same).groupBy(*keys, "_positive").agg(factors.alias("_factors"))
    # The product is kept negative on the way, as only the negative side holds 2 ** 63; null is out of range.
    zero = F.lit(0).cast("long")
    negative = F.aggregate(
        "_factors",
        F.lit(-1).cast("long"),
        lambda so_far, x: F.when(x > 0, F.try_multiply(so_far, x))
        .when(so_far == -1, x)
        .otherwise(F.try_multiply(so_far, F.try_subtract(zero, x))),
    )
    signed = F.when(F.col("_positive"), F.try_subtract(zero, F.col("_product"))).otherwise(F.col("_product"))
    exact = gathered.select(*keys, "_positive", negative.alias("_product")).select(
        *keys, F.coalesce(signed, too_many).alias(out)
    )
    return plain.unionByName(exact)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Identical rows collapsed to one; nulls compare equal."""
    return df.distinct()


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; nothing is merged or removed."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out
