"""Strings one typing slip apart, found by equality joins instead of comparing all pairs.

Two strings of one length that differ in one place are equal once that place
is left out of both. A missing or extra character makes one string a
shortened form of the other, and swapped neighbours make it a swapped form.
So every pair that a join finds is a result, however common a form is.

Each string has as many forms as characters. Spark judges their size by that
of the stored strings, so it is told to merge the two sides; it would send
all forms to every task through the driver otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_slip_apart(strings: DataFrame, column: str) -> DataFrame:
    """``[a, b]``: each pair of different strings one added, missing, replaced or swapped character apart.

    ``a`` is the smaller by UTF-8 bytes. Characters are code points, compared as they are. Repeated strings
    count once, nulls not at all; the empty string is one slip from every single character.
    """
    distinct = strings.select(F.col(column).alias("text")).dropna().distinct()
    # An empty string has no place to change; sequence(1, 0) would count down.
    places = distinct.where("text != ''").select("text", F.explode(F.expr("sequence(1, char_length(text))")).alias("at"))
    before, after = "substring(text, 1, at - 1)", "substring(text, at + 1)"
    shortened = places.select("text", "at", F.expr(f"concat({before}, {after})").alias("form"))
    swapped = places.where("at < char_length(text)").select(
        "text",
        F.expr(f"concat({before}, substring(text, at + 1, 1), substring(text, at, 1), substring(text, at + 2))").alias("form"),
    )
    other = shortened.toDF("other", "_at", "_form")
    same_place = (F.col("at") == F.col("_at")) & (F.col("form") == F.col("_form")) & (F.col("text") < F.col("other"))
    replaced = shortened.join(other.hint("merge"), same_place).select("text", "other")
    formed = shortened.select("text", "form").unionByName(swapped).where("text != form")
    moved = formed.join(distinct.toDF("other").hint("merge"), F.col("form") == F.col("other")).select("text", "other")
    pairs = replaced.unionByName(moved)
    return pairs.select(F.least("text", "other").alias("a"), F.greatest("text", "other").alias("b")).distinct()
