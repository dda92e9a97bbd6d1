"""Documents rearranged so that a model learns to fill in a missing middle.

A text is cut at two places between its lines into prefix, middle and suffix. One
regular expression, written for each row from the two cuts, captures all three in a single
match: it counts lines off with possessive groups, which neither backtrack nor recurse,
so a text of a million lines is no harder than a short one.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.columns import text_or_empty
from tessera.sources.tables import read_table

LINE = r"[^\n]*\n|[^\n]+"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARKS = "|".join(map(re.escape, (PREFIX, SUFFIX, MIDDLE)))
# What each form writes: a mark, then the captured group with that number.
_LAYOUTS = {
    "psm": ((PREFIX, 1), (SUFFIX, 3), (MIDDLE, 2)),
    "spm": ((SUFFIX, 3), (PREFIX, 1), (MIDDLE, 2)),
}


def _draws(doc_id: Column | str, seed: int) -> list[Column]:
    """Four numbers below 2 ** 32 that depend on the seed and the document's id alone; a null id counts as empty."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")))
    digest = F.sha2(name, 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def _piece(output: Column, form: str, group: int) -> Column:
    """The part that ``form`` wrote from the captured group; the text itself holds none of the marks."""
    place = [g for _, g in _LAYOUTS[form]].index(group) + 1
    return F.get(F.split(output, _MARKS), F.lit(place))


def restored(output: Column | str, form: Column | str) -> Column:
    """The text that ``fill_in_middle`` was given, rebuilt from its output."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    text = F.when(form == "plain", output)
    for name in _LAYOUTS:
        text = text.when(form == name, F.concat(*[_piece(output, name, group) for group in (1, 2, 3)]))
    return text


def fill_in_middle(
    docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first_percent: int = 50, text: str = "text"
) -> DataFrame:
    """Add ``n`` (lines), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` to ``[doc_id, text, ...]``.

    The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``, the
    unchanged text: for ``100 - percent`` in a hundred documents, for empty and null texts, and for
    those that hold one of the marks. Form and cuts follow from the seed and the document's id, so
    reruns agree and rows with the same id and text come out alike. Columns of the five names are replaced.
    """
    added = ("n", "form", "prefix_chars", "middle_chars", "output")
    kept = [c for c in docs.columns if c not in added and c not in ("_text", "_cuts")]
    first, second, chosen, order = _draws("doc_id", seed)
    source = F.col("_text")
    counted = docs.select(*kept, text_or_empty(text).alias("_text")).withColumn(
        "n", F.regexp_count(source, F.lit(LINE)).cast("long")
    )
    plain = (source == "") | source.rlike(_MARKS) | (chosen % 100 >= percent)
    places = F.array_sort(F.array(first % (F.col("n") + 1), second % (F.col("n") + 1)))
    planned = counted.select(
        "*",
        F.when(plain, "plain").when(order % 100 < suffix_first_percent, "spm").otherwise("psm").alias("form"),
        places.alias("_cuts"),
    )
    low, high = F.get("_cuts", F.lit(0)), F.get("_cuts", F.lit(1))
    pattern = F.format_string(rf"(?s)\A((?:{LINE}){{%d}}+)((?:{LINE}){{%d}}+)(.*)\z", low, high - low)
    written = source
    for name, layout in _LAYOUTS.items():
        replacement = "".join(f"{mark}${group}" for mark, group in layout)
        written = F.when(F.col("form") == name, F.regexp_replace(source, pattern, F.lit(replacement))).otherwise(written)
    done = planned.withColumn("output", written)

    def chars(group: int) -> Column:
        sizes = F.when(F.col("form") == "psm", F.length(_piece(F.col("output"), "psm", group)))
        return sizes.when(F.col("form") == "spm", F.length(_piece(F.col("output"), "spm", group))).cast("long")

    return done.select(
        *kept, "n", "form", chars(1).alias("prefix_chars"), chars(2).alias("middle_chars"), "output"
    )


def document_middles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``[doc_id, n, form, prefix_chars, middle_chars, output_sha256, restored_sha256]`` of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return fill_in_middle(docs).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored("output", "form"), 256).alias("restored_sha256"),
    )
