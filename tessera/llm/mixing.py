"""Mixing sources to target weights in fixed-length blocks of words.

The documents of a source, laid end to end, form one stream of words cut
into blocks. Each source has a quota of blocks to hand out. Which output
shard takes a block is a multinomial draw, and which block it takes comes
from a pseudorandom permutation of the source's block indices, so a source
is used up completely before any of its blocks repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.columns import BLANK, running_start, text_or_empty, word_count
from tessera.session import ensure_checkpoint_dir, work_dir
from tessera.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)  # of the sources in code point order, repeating
MAX_REPEATS = 3
BLOCK_WORDS = 128
SLOTS_PER_ROW = 10_000  # slots that one row of the quota table unfolds into


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to ``[source, source_size]``: words that the mix should take from each source.

    The targets share the sum of all sizes by weight. None is above
    ``max_repeats`` times its source's size; what the capped sources leave
    goes to the others by weight. Sources are weighed in code point order,
    null last. One row per source, so the running sums stay small.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.lit([float(w) for w in weights]), (F.row_number().over(order) - 1) % len(weights) + 1)
    weighed = sizes.withColumn("_weight", weight).withColumn("_cap", F.col("source_size") * float(max_repeats))
    # With sources ordered by cap per weight, the capped ones come first. The level is the
    # words per weight left to the rest; it is right at the first source that stays below its cap.
    by_cap = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    rest = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    earlier = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    levels = weighed.withColumn(
        "_level",
        (F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(earlier), F.lit(0.0)))
        / F.sum("_weight").over(rest),
    )
    fits = F.when(F.col("_level") * F.col("_weight") <= F.col("_cap"), F.col("_level"))
    level = F.coalesce(F.max(fits).over(everything), F.lit(float("inf")))
    return levels.withColumn("target", F.least(F.col("_cap"), level * F.col("_weight"))).drop(
        "_weight", "_cap", "_level"
    )


def permuted_index(index: Column, size: Column, key: list[Column], rounds: int = 24) -> Column:
    """A pseudorandom permutation of 0 .. ``size`` - 1 chosen by ``key``, applied to ``index``.

    Each round pairs every index with its mirror image about a random
    point and swaps the pair or not by a hash of the pair, which maps the
    range onto itself for any size.
    """

    def swap_or_not(at: Column, turn: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(*key, turn), size) - at, size)
        return F.when(F.xxhash64(*key, turn, F.greatest(at, other)) % 2 == 0, other).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), index, swap_or_not)


def block_slots(targets: DataFrame, n_shards: int = 64, block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """``[source, shard, block]``: one row for each block that the mix takes.

    ``targets`` is ``[source, source_size, target]``. A source's slots are its target in
    blocks, never more than ``MAX_REPEATS`` for each block. Every slot draws
    its output shard uniformly, so the counts of a source in the shards are
    multinomial and add up to its quota.
    """
    blocks = F.ceil(F.col("source_size") / block_words).cast("long")
    quota = F.round(F.col("target") * F.col("_blocks") / F.col("source_size")).cast("long")
    quotas = (
        targets.where(F.col("source_size") > 0)
        .withColumn("_blocks", blocks)
        .withColumn("_quota", F.least(quota, F.col("_blocks") * MAX_REPEATS))
        .where(F.col("_quota") > 0)
    )
    runs = quotas.select(
        "source", "_blocks", "_quota", F.explode(F.expr(f"sequence(0, (_quota - 1) div {SLOTS_PER_ROW})")).alias("_run")
    ).repartition(int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions")), "source", "_run")
    first = F.col("_run") * SLOTS_PER_ROW
    last = F.least(first + SLOTS_PER_ROW, F.col("_quota")) - 1
    slots = runs.select("source", "_blocks", F.explode(F.sequence(first, last)).alias("_slot"))
    turn = F.expr("_slot div _blocks")
    name = F.coalesce(F.concat(F.lit("s"), F.col("source")), F.lit("null"))
    return slots.select(
        "source",
        F.pmod(F.xxhash64(F.lit(seed), name, "_slot"), F.lit(n_shards)).cast("int").alias("shard"),
        permuted_index(F.col("_slot") % F.col("_blocks"), F.col("_blocks"), [F.lit(seed), name, turn]).alias("block"),
    )


def checksum(text: str = "text") -> Column:
    """``check``: tells documents of the same id apart by their texts."""
    return F.xxhash64(text_or_empty(text)).alias("check")


def mix_blocks(rows: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """One row per part of a document that lies in one block, with how often the mix uses it.

    ``rows`` is ``[row, doc_id, check, source, size]`` with a unique ``row``, already
    stored. A document's place in its source follows from its id and ``check``, a checksum of the text, never
    from the order in which rows are read. Returns those columns with ``source_size``, ``target``, ``from`` (words of the
    document before the part), ``words``, ``uses`` and ``shards``, the output shard of each use.
    A document without words has one part with 0 words.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes)
    uses = (
        block_slots(targets, block_words=block_words, seed=seed)
        .groupBy(F.col("source").alias("_of"), "block")
        .agg(F.count(F.lit(1)).alias("uses"), F.sort_array(F.collect_list("shard")).alias("shards"))
    )
    covered = F.expr(f"sequence(start div {block_words}, greatest(start, start + size - 1) div {block_words})")
    placed = running_start(rows, "source", "size", ["doc_id", "check", "size"])
    parts = placed.withColumn("_block", F.explode(covered))
    begin = F.greatest(F.col("start"), F.col("_block") * block_words)
    end = F.least(F.col("start") + F.col("size"), (F.col("_block") + 1) * block_words)
    known = targets.withColumnRenamed("source", "_known")
    return (
        # The number of slots shows only once they are unfolded, so the planner must not take them for few.
        parts.join(uses.hint("merge"), F.col("source").eqNullSafe(F.col("_of")) & (F.col("_block") == F.col("block")), "left")
        .join(known, F.col("source").eqNullSafe(F.col("_known")))
        .select(
            *rows.columns,
            "source_size",
            "target",
            (begin - F.col("start")).alias("from"),
            F.greatest(end - begin, F.lit(0)).alias("words"),
            F.coalesce("uses", F.lit(0)).alias("uses"),
            F.coalesce("shards", F.array().cast("array<int>")).alias("shards"),
        )
    )


def mixed_documents(docs: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """The documents as the mix takes them, with the input's columns.

    A document is repeated as often as its blocks are used. Where only some
    of its blocks are used (again), that copy holds just their words, in
    order, and ``n_chars`` is its length. Documents without words are in no
    block, so they are left out. Null sources form a source of their own.

    The input is written once to the session's work folder, which fixes the
    row numbers that tell repeated rows apart.
    """
    spark = docs.sparkSession
    stored = work_dir(spark, "mixing")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(stored)
    numbered = spark.read.parquet(stored)
    rows = numbered.select(F.col("_row").alias("row"), "doc_id", checksum(), "source", word_count("text").alias("size"))
    parts = mix_blocks(rows.checkpoint(), block_words, seed).where("uses > 0 and words > 0")
    used = parts.groupBy(F.col("row").alias("_taken")).agg(
        F.sort_array(F.collect_list(F.struct("from", "words", "uses"))).alias("_parts"),
        F.sum("words").alias("_used_words"),
        F.min("size").alias("_size"),
        F.max("uses").alias("_copies"),
    )
    copies = numbered.join(used, F.col("_row") == F.col("_taken")).withColumn(
        "_copy", F.explode(F.expr("sequence(1L, _copies)"))
    )
    chosen = F.filter("_parts", lambda p: p["uses"] >= F.col("_copy"))
    counted = F.aggregate(chosen, F.lit(0).cast("long"), lambda n, p: n + p["words"])
    # Each word with the blanks after it, so that joined words read as in the text.
    pieces = F.split(F.regexp_replace("text", f"^{BLANK}+", ""), f"(?<={BLANK})(?!{BLANK})")
    cut = F.array_join(
        F.flatten(F.transform(chosen, lambda p: F.slice(pieces, (p["from"] + 1).cast("int"), p["words"].cast("int")))),
        "",
    )
    text = F.when(counted == F.col("_size"), F.col("text")).otherwise(cut)
    mixed = copies.withColumn("text", text)
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(*docs.columns)


def source_mix_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes: ``[doc_id, size, source_size, target, taken, shards]``.

    ``shards`` are the output shards that get words of the document. A document without words takes none. Repeated rows are mixed apart.
    """
    ensure_checkpoint_dir(spark)
    docs = read_table(spark, data_dir, "documents")
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", checksum(), "source", word_count("text").alias("size")
    ).checkpoint()
    return (
        mix_blocks(rows)
        .groupBy("row", "doc_id", "size", "source_size", "target")
        .agg(
            F.sum(F.col("words") * F.col("uses")).alias("taken"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("shards")))).alias("shards"),
        )
        .drop("row")
    )
