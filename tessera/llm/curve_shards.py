"""Shards along a Hilbert curve, so that each shard covers a small box of the metadata.

Several metadata dimensions are quantised, the codes are folded into one
curve index, and the rows in index order are cut into runs. Neighbours on
the curve are neighbours in every dimension, so a reader that filters on
any of them can skip most shards by their minimum and maximum values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.columns import bound, quantile_edges, range_code, text_or_empty
from tessera.operators.ranking import with_position
from tessera.sources.tables import read_table


def hilbert_index(codes: Sequence[Column], bits: int) -> Column:
    """Position on the Hilbert curve of a cell with one code of ``bits`` bits per dimension.

    Walks from the highest bit down, undoing the reflections and exchanges
    of the curve in each dimension, then reads the Gray code off as one
    number of ``bits * len(codes)`` bits (at most 62).
    """
    dims = len(codes)
    if bits * dims > 62:
        raise ValueError("bits times dimensions must be at most 62")

    def turn(cell: Column, step: Column) -> Column:
        axis, high = step["axis"], step["bit"]
        low = high - 1
        first, own = F.get(cell, F.lit(0)), F.get(cell, axis)
        swapped = first.bitwiseXOR(own).bitwiseAND(low)
        return F.transform(
            cell,
            lambda v, k: F.when(
                own.bitwiseAND(high) != 0, F.when(k == 0, v.bitwiseXOR(low)).otherwise(v)
            ).otherwise(F.when((k == 0) | (k == axis), v.bitwiseXOR(swapped)).otherwise(v)),
        )

    steps = F.array(
        *[
            F.struct(F.lit(axis).alias("axis"), F.lit(1 << bit).cast("long").alias("bit"))
            for bit in range(bits - 1, 0, -1)
            for axis in range(dims)
        ]
    )
    highs = F.lit([1 << bit for bit in range(bits - 1, 0, -1)]).cast("array<long>")
    places = F.array(
        *[
            F.struct(F.lit(axis).alias("axis"), F.lit(1 << bit).cast("long").alias("bit"))
            for bit in range(bits - 1, -1, -1)
            for axis in range(dims)
        ]
    )
    zero = F.lit(0).cast("long")

    def gray_code(turned: Column) -> Column:
        """Exclusive-or of each dimension with all before it."""
        return F.transform(
            F.sequence(F.lit(1), F.lit(dims)),
            lambda k: F.aggregate(F.slice(turned, F.lit(1), k), zero, lambda a, v: a.bitwiseXOR(v)),
        )

    def correction(grays: Column) -> Column:
        """What the last dimension's bits above the lowest turn over in every dimension."""
        last = F.element_at(grays, -1)
        return F.aggregate(
            highs, zero, lambda a, q: F.when(last.bitwiseAND(q) != 0, a.bitwiseXOR(q - 1)).otherwise(a)
        )

    def interleaved(grays: Column, fix: Column) -> Column:
        return F.aggregate(
            places,
            zero,
            lambda a, p: a * 2
            + F.when(F.get(grays, p["axis"]).bitwiseXOR(fix).bitwiseAND(p["bit"]) != 0, 1).otherwise(0),
        )

    cell = F.array(*[c.cast("long") for c in codes])
    turned = F.aggregate(steps, cell, turn) if bits > 1 else cell
    return bound(turned, lambda t: bound(gray_code(t), lambda g: bound(correction(g), lambda fix: interleaved(g, fix))))


def category_codes(df: DataFrame, column: str, bits: int) -> DataFrame:
    """``[value, code]`` of a category: its values in order, cut so that codes hold about equal rows."""
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(F.col("value").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    placed = counts.select("value", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    total = df.count()
    return placed.select("value", F.floor(F.col("_before") * (1 << bits) / max(total, 1)).cast("long").alias("code"))


def curve_shards(
    df: DataFrame,
    n_shards: int,
    categories: Sequence[str] = (),
    measures: Sequence[str] = (),
    tie_break: Sequence[str] = (),
    bits: int = 5,
) -> DataFrame:
    """Add ``curve`` (Hilbert index), ``shard`` (0-based) and ``slot`` (0-based place in the shard).

    Shards are runs of the curve whose row counts differ by at most one.
    ``categories`` (few distinct values) and numeric ``measures`` are the
    dimensions; ``tie_break`` orders rows of one cell. A null is the lowest
    value of its dimension; repeated rows each get a slot; an empty table
    gives an empty table. Input columns named like an added one are replaced.

    Pass narrow rows: they are range-partitioned, sorted and checkpointed
    once. No step holds more than one cut of the sort in a task, however
    many rows share a value.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    kept = [c for c in df.columns if c not in ("curve", "shard", "slot")]
    coded, codes = df.select(*kept), []
    for k, name in enumerate(categories):
        table = category_codes(df, name, bits).toDF(f"_value{k}", f"_category{k}")
        coded = coded.join(table, F.col(name).eqNullSafe(F.col(f"_value{k}")), "left")
        codes.append(F.col(f"_category{k}"))
    for name in measures:
        codes.append(range_code(F.col(name), quantile_edges(df, name, 1 << bits)))
    indexed = coded.select(*kept, hilbert_index(codes, bits).alias("curve"))
    placed = with_position(indexed, ["curve", *tie_break], pos="_pos")
    total, place = df.count(), F.col("_pos") - 1
    shard = F.expr(f"((_pos - 1) * {n_shards}) div {max(total, 1)}")
    first = F.expr(f"(_shard * {total} + {n_shards - 1}) div {n_shards}")
    return placed.withColumn("_shard", shard).select(
        *kept, "curve", F.col("_shard").cast("int").alias("shard"), (place - first).alias("slot")
    )


def document_shards_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of equal row counts along source, language and size.

    Returns ``[doc_id, size, text_crc32, law, shard, slot, grown_shard]``:
    ``size`` is the UTF-8 length plus one, ``law`` is ``rows`` (counts are at
    most one apart), ``grown_shard`` is null because a further shard would
    move rows among all of them.
    """
    text = text_or_empty("text")
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        "lang",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    sharded = curve_shards(
        rows, 8, categories=["source", "lang"], measures=["size"], tie_break=["text_crc32", "doc_id"]
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
