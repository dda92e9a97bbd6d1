"""Document fingerprints by winnowing.

Every run of k consecutive tokens is hashed, and of each window of w
consecutive hashes the smallest is kept, the rightmost on ties. Two texts
that share k + w - 1 tokens in a row therefore always share a fingerprint
hash, and each kept hash carries the token position it was found at.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.columns import BLANK, bound, quantile_edges, range_code, runs_between, text_or_empty
from tessera.sources.tables import read_table

# Longer runs without blanks, as in scripts that write none, are cut so that they too have many tokens.
TOKEN_CHARS = 32
GRAM = 4
WINDOW = 8
_PLACE_BITS = 31  # of a kept value that hold the position, below the hash
_LAST_PLACE = (1 << _PLACE_BITS) - 1


def tokens(text: Column | str) -> Column:
    """The text's runs without ASCII blanks, cut after every ``TOKEN_CHARS`` characters; none for null."""
    runs = runs_between(text, BLANK)
    parted = F.regexp_replace(text_or_empty(text), rf"([^\x20\x09-\x0D]{{{TOKEN_CHARS}}})", "$1 ")
    cut = runs_between(parted, BLANK)
    return bound(runs, lambda r: F.when(F.exists(r, lambda t: F.length(t) > TOKEN_CHARS), cut).otherwise(r))


def rolling(values: Column, width: int, combine: Callable[[Column, Column], Column]) -> Column:
    """``combine`` over every ``width`` consecutive values, built from overlapping runs of half the width.

    An array shorter than ``width`` gives one value over all of it, an empty one none.
    """
    if width == 1:
        return values
    half = (width + 1) // 2

    def paired(runs: Column) -> Column:
        whole = F.zip_with(runs, F.slice(runs, F.lit(width - half + 1), F.greatest(F.size(runs), F.lit(1))), combine)
        return F.slice(whole, F.lit(1), F.greatest(F.size(runs) - (width - half), F.lit(1)))

    return bound(rolling(values, half, combine), paired)


def winnow(text: Column | str, gram: int = GRAM, window: int = WINDOW) -> Column:
    """The kept hashes of the text as an array of longs, each with its position in the low bits.

    A text of fewer than ``gram`` tokens has the hash of all of them; one
    of no token (null, empty, blank) has none. Positions are stored
    counting down, so that the smallest value of a window is the rightmost
    of its smallest hashes.
    """
    grams = rolling(F.transform(tokens(text), lambda t: F.xxhash64(t)), gram, lambda a, b: F.xxhash64(a, b))
    placed = F.transform(
        grams, lambda h, at: h.bitwiseAND(~_LAST_PLACE).bitwiseOR(F.lit(_LAST_PLACE).cast("long") - at)
    )
    return F.array_distinct(rolling(placed, window, lambda a, b: F.least(a, b)))


def kept_hashes(kept: Column) -> Column:
    """The distinct hashes of ``winnow``'s result, without positions."""
    return F.array_distinct(F.transform(kept, lambda v: F.shiftrightunsigned(v, _PLACE_BITS)))


def kept_places(kept: Column) -> Column:
    """``winnow``'s result as an array of ``{hash, position}``, the position counted in tokens from 0."""
    return F.transform(
        kept,
        lambda v: F.struct(
            F.shiftrightunsigned(v, _PLACE_BITS).alias("hash"),
            (F.lit(_LAST_PLACE).cast("long") - v.bitwiseAND(_LAST_PLACE)).alias("position"),
        ),
    )


def likeness(a: Column, b: Column) -> Column:
    """Share of two arrays' distinct hashes that both have; 1 for two empty ones."""
    shared = F.size(F.array_intersect(a, b))
    union = F.size(a) + F.size(b) - shared
    return F.when(union == 0, F.lit(1.0)).otherwise(shared / union)


def with_next(
    df: DataFrame, key: str, tie_break: str, derived: dict[str, Column], following: dict[str, str], n_runs: int
) -> DataFrame:
    """Add ``derived`` columns, and columns of the row that follows in ascending order of ``key``.

    ``following`` maps a column to the name of its value in the following
    row; the last row is followed by the first. Rows are cut into runs of
    about equal length at values of ``key`` and each run is ordered on its
    own; the row that starts a run is also sent to the run before it, so
    that every row finds its follower. Rows of equal key are ordered by
    ``tie_break``; null keys come first. Derived columns are computed after the shuffle.
    """
    edges = quantile_edges(df, key, n_runs)
    least = df.select(F.min(F.struct(F.col(key).isNotNull(), F.col(key).alias("key")))["key"]).first()[0]
    starts = F.col(key) == F.get(F.lit(edges), F.col("_run") - 1) if edges else F.lit(False)
    copies = F.array(
        F.struct(F.col("_run").alias("run"), F.lit(0).alias("guest")),
        F.struct(F.when(starts, F.col("_run") - 1).alias("run"), F.lit(1).alias("guest")),
        F.struct(F.when(F.col(key).eqNullSafe(F.lit(least)), len(edges)).alias("run"), F.lit(2).alias("guest")),
    )
    sent = (
        df.withColumn("_run", range_code(F.col(key), edges))
        .withColumn("_to", F.explode(F.filter(copies, lambda c: c["run"].isNotNull())))
        .select(*df.columns, F.col("_to.run").alias("_run"), F.col("_to.guest").alias("_guest"))
        .repartition("_run")
        .withColumns(derived)
    )
    order = Window.partitionBy("_run").orderBy(
        "_guest", F.col(key).asc_nulls_first(), F.col(tie_break).asc_nulls_first()
    )
    return (
        sent.withColumns({name: F.lead(column).over(order) for column, name in following.items()})
        .where("_guest = 0")
        .drop("_run", "_guest")
    )


def document_fingerprints_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they are.

    The edited text keeps the first half of the document and continues with
    the first characters of the next document by id, as many as it lost.
    Returns ``[doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next]``; a fingerprint is written
    as the hexadecimal hashes with their token positions.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", text_or_empty("text").alias("text"))
    n_runs = min(10_000, max(1, 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))))
    followed = with_next(
        docs, "doc_id", "text", {"kept": winnow("text")}, {"text": "next_text", "kept": "next_kept"}, n_runs
    )
    lost = F.expr("length(text) div 2").cast("int")
    kept_part = F.expr("left(text, length(text) - length(text) div 2)")
    marked = followed.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.concat(kept_part, F.substring("next_text", F.lit(1), lost)).alias("edited"),
        "kept",
        "next_kept",
    ).withColumn("edited_kept", winnow("edited"))

    def written(kept: str) -> Column:
        places = F.transform(kept_places(F.col(kept)), lambda p: F.concat_ws("@", F.hex(p["hash"]), p["position"]))
        return F.array_join(places, " ")

    hashed = marked.withColumns(
        {
            "hashes": kept_hashes(F.col("kept")),
            "edited_hashes": kept_hashes(F.col("edited_kept")),
            "next_hashes": kept_hashes(F.col("next_kept")),
        }
    )
    return hashed.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        written("kept").alias("fingerprint"),
        written("edited_kept").alias("edited_fingerprint"),
        likeness(F.col("hashes"), F.col("edited_hashes")).alias("near_edited"),
        likeness(F.col("hashes"), F.col("next_hashes")).alias("near_next"),
    )
