"""Running totals over a total order that no single task has to hold.

The rows are sorted in parallel, so that a group with most of the rows is spread over
many partitions. Each partition works out the totals of its own rows, and what earlier partitions
had of the same group is carried over to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir

# How rows are combined, and how two partitions' results are.
_TOTALS = {
    "max": (F.max, F.greatest),
    "sum": (F.sum, lambda a, b: F.coalesce(a + b, a, b)),
}


def with_earlier(
    df: DataFrame, order: Sequence[str], totals: dict[str, tuple[str, str]], by: Sequence[str] = ()
) -> DataFrame:
    """Add totals over all rows that come before each row in ``order``, within its group of equal ``by`` columns.

    ``totals`` maps a new column to ``("max" or "sum", column)``. A total is null where no earlier row
    has a value. Strings are ordered by their UTF-8 bytes, nulls first. Rows equal in all ``order``
    columns stand in an order of their own, so give columns that tell them apart.
    """
    ensure_checkpoint_dir(df.sparkSession)
    placed = (
        df.orderBy(*by, *order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint()
    )
    whole = placed.groupBy("_part", *by).agg(*[_TOTALS[kind][0](c).alias(f"_{n}") for n, (kind, c) in totals.items()])
    before = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # Only the first group of a partition can have begun in an earlier one: a row per partition at most.
    carried = whole.select(
        F.col("_part").alias("_to"),
        *[F.col(c).alias(f"_by_{c}") for c in by],
        F.count(F.lit(1)).over(before).alias("_parts_before"),
        *[_TOTALS[kind][0](f"_{n}").over(before).alias(f"_{n}") for n, (kind, _) in totals.items()],
    ).where("_parts_before > 0")
    same = F.col("_part") == F.col("_to")
    for c in by:
        same &= F.col(c).eqNullSafe(F.col(f"_by_{c}"))
    within = Window.partitionBy("_part", *by).orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    own = placed.select("*", *[_TOTALS[kind][0](c).over(within).alias(f"_own_{n}") for n, (kind, c) in totals.items()])
    return own.join(F.broadcast(carried), same, "left").select(
        *df.columns, *[_TOTALS[kind][1](F.col(f"_own_{n}"), F.col(f"_{n}")).alias(n) for n, (kind, _) in totals.items()]
    )
