"""Reading raw text files as numbered lines, and telling relations apart by file name.

A lines relation has the columns ``[path, file_name, line_no, value]``: the
file's path relative to the input folder, its base name, the 1-based line
number within the file and the line without its line break.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.sources.tables import file_system

LINE_COLUMNS = ["path", "file_name", "line_no", "value"]


def _folder_prefix_pattern(folder: str) -> str:
    """Regex matching a decoded file URI up to and including the input folder."""
    if "://" in folder:
        tail = folder.split("://", 1)[1]
    elif folder.startswith("file:"):
        tail = folder[len("file:"):]
    else:
        tail = os.path.abspath(folder)
    return r"^[a-zA-Z][a-zA-Z0-9+.-]*:/*" + re.escape(tail.strip("/")) + r"/"


def _decoded(uri: str) -> Column:
    """A file's name or path as written, without the percent codes of its URI; a plus sign stays one."""
    return F.url_decode(F.replace(F.col(uri), F.lit("+"), F.lit("%2B")))


def raw_line_columns(reader_df: DataFrame) -> DataFrame:
    """Lines of a text reader with the file metadata that numbering needs."""
    return reader_df.select(
        "value",
        F.col("_metadata.file_path").alias("_file"),
        _decoded("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
    )


def number_lines(raw: DataFrame, folder: str) -> DataFrame:
    """Give every line of :func:`raw_line_columns` its path and 1-based line number.

    Line numbers are exact and need no single-task pass over a file: each
    split of a file is numbered from its position in the scan, and the
    number of lines in the earlier splits of the same file is added.
    """
    rows = raw.withColumn("_row", F.monotonically_increasing_id())
    per_block = rows.groupBy("_file", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_block.select(
        "_file",
        "_block",
        "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
    )
    numbered = rows.join(offsets, ["_file", "_block"])
    rel_path = F.regexp_replace(_decoded("_file"), _folder_prefix_pattern(folder), "")
    return numbered.select(
        rel_path.alias("path"),
        "file_name",
        (F.col("_offset") + F.col("_row") - F.col("_first") + 1).alias("line_no"),
        "value",
    )


def resolve_folder(folder: str) -> str:
    """A local folder without a scheme as an absolute path; URIs unchanged."""
    return folder if (":/" in folder or folder.startswith("file:")) else os.path.abspath(folder)


def hidden_files(spark: SparkSession, folder: str) -> list[str]:
    """Files and folders under ``folder`` that Spark's readers pass over because of their names.

    Empty files are left out, such as the ``_SUCCESS`` that marks finished output, and so are checksums. The file
    system matches the names level by level; only hidden ones come back one by one.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path
    _, files = file_system(spark, folder)
    found, level = [], folder.rstrip("/") + "/"
    while files.globStatus(path(level + "*")):
        for entry in files.globStatus(path(level + "[_.]*")):
            name = entry.getPath().getName()
            read_anyway = name.startswith("_") and "=" in name
            if not read_anyway and not name.endswith(".crc") and (entry.isDirectory() or entry.getLen()):
                found.append(entry.getPath().toString())
        level += "*/"
    return found


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file under ``folder``, in every subfolder, numbered per file.

    Spark skips files whose names start with ``_`` or ``.``; rather than lose their lines, such files are refused by name.
    """
    folder = resolve_folder(folder)
    hidden = hidden_files(spark, folder)
    if hidden:
        raise ValueError(f"{len(hidden)} hidden files or folders would be skipped; rename them or move them away: {hidden[:10]}")
    reader = spark.read.option("recursiveFileLookup", "true").text(folder)
    return number_lines(raw_line_columns(reader), folder)


def lines_named(lines: DataFrame, name: str) -> DataFrame:
    """Lines of files whose base name is exactly ``name``."""
    return lines.where(F.col("file_name") == name)


def lines_containing(lines: DataFrame, fragment: str) -> DataFrame:
    """Lines of files whose base name contains ``fragment``."""
    return lines.where(F.col("file_name").contains(fragment))


def lines_starting(lines: DataFrame, prefix: str) -> DataFrame:
    """Lines of files whose base name starts with ``prefix``."""
    return lines.where(F.col("file_name").startswith(prefix))


# The three naming rules the jobs use to split one input folder into relations.
# Each rule is a list of (relation, test, argument); the first match wins and
# the test "rest" matches every name.
RULE_SETS = {
    "movies_ratings": [("movies", "contains", "movies.dat"), ("ratings", "rest", None)],
    "products_codes": [("products", "contains", "relation_a"), ("codes", "rest", None)],
    "matrices": [("a", "equals", "matrix_a"), ("b", "equals", "matrix_b")],
}


def name_relation(name_col: Column, rules: list[tuple[str, str, str | None]]) -> Column:
    """The relation that the first matching rule gives a file name, null if none matches."""
    expr = None
    for relation, test, arg in rules:
        if test == "contains":
            cond = name_col.contains(arg)
        elif test == "equals":
            cond = name_col == arg
        elif test == "starts":
            cond = name_col.startswith(arg)
        elif test == "rest":
            cond = F.lit(True)
        else:
            raise ValueError(f"unknown file-name test {test!r}")
        expr = F.when(cond, F.lit(relation)) if expr is None else expr.when(cond, F.lit(relation))
    return expr


def assign_relations(lines: DataFrame, rule_sets: dict | None = None) -> DataFrame:
    """Label each line with a relation under every rule set.

    Returns ``[rule_set, relation, path, line_no]``, one row per (rule set,
    line) that the rule set assigns; lines no rule matches are left out.
    One pass over the lines feeds every rule set.
    """
    rule_sets = rule_sets or RULE_SETS
    labelled = F.array(
        *[
            F.struct(F.lit(name).alias("rule_set"), name_relation(F.col("file_name"), rules).alias("relation"))
            for name, rules in rule_sets.items()
        ]
    )
    return (
        lines.select("path", "line_no", F.explode(labelled).alias("r"))
        .where(F.col("r.relation").isNotNull())
        .select("r.rule_set", "r.relation", "path", "line_no")
    )


def read_relations(lines: DataFrame, rule_set: str) -> dict[str, DataFrame]:
    """Split a lines relation into one lines relation per relation name of a rule set."""
    rules = RULE_SETS[rule_set]
    rel = name_relation(F.col("file_name"), rules)
    tagged = lines.withColumn("_relation", rel)
    return {
        relation: tagged.where(F.col("_relation") == relation).drop("_relation")
        for relation, _, _ in rules
    }
