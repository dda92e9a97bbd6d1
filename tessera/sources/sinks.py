"""Writing results as plain text lines, in the output layouts of the jobs.

Spark's file committer stages task output and publishes it only when the
job succeeds, so a stopped run leaves no visible part files; ``overwrite``
replaces the folder's whole contents and ``errorifexists`` refuses to write
into an existing folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import format_record
from tessera.sources.lines import number_lines, raw_line_columns


def _s(name: str) -> Column:
    """A column rendered as text, null written as ''."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


# Output line layouts, each a function of the result row's columns.
LAYOUTS: dict[str, Callable[[], Column]] = {
    # genre, tab, count
    "genre_tab_count": lambda: F.concat(_s("genre"), F.lit("\t"), _s("n")),
    # genre, space, count
    "genre_space_count": lambda: F.concat(_s("genre"), F.lit(" "), _s("n")),
    # base,DAY, tab, trips,vehicles
    "base_day_tab_totals": lambda: F.concat(
        _s("base"), F.lit(","), _s("day"), F.lit("\t"), _s("trips"), F.lit(","), _s("vehicles")
    ),
    # (base,DAY,trips,vehicles)
    "base_day_tuple": lambda: F.concat(
        F.lit("("), format_record(["base", "day", "trips", "vehicles"], ","), F.lit(")")
    ),
    # title, tab, mean
    "title_tab_mean": lambda: F.concat(_s("title"), F.lit("\t"), _s("avg_rating")),
    # category, tab, mean
    "category_tab_mean": lambda: F.concat(_s("category"), F.lit("\t"), _s("avg_rating")),
    # emp_id|salary followed by a tab
    "id_salary_tab": lambda: F.concat(format_record(["emp_id", "salary"], "|"), F.lit("\t")),
    # emp_id|dept_id|salary|emp_info
    "staff_record": lambda: format_record(["emp_id", "dept_id", "salary", "emp_info"], "|"),
    # product_id, tab, price, space, description
    "product_tab_price_description": lambda: F.concat(
        _s("product_id"), F.lit("\t"), _s("price"), F.lit(" "), _s("description")
    ),
    # i,j, tab, v
    "cell_tab_value": lambda: F.concat(_s("i"), F.lit(","), _s("j"), F.lit("\t"), _s("v")),
}


def render(df: DataFrame, layout: str) -> DataFrame:
    """The result as one ``line`` column in the named layout."""
    return df.select(LAYOUTS[layout]().alias("line"))


def write_text(
    df: DataFrame,
    path: str,
    layout: str,
    mode: str = "errorifexists",
    order_by: list[Column | str] | None = None,
) -> None:
    """Write ``df`` as UTF-8 text lines under ``path``.

    ``order_by`` writes one ordered part file; it is meant for small ranked
    results such as a top-k. Without it, lines are written in parallel from
    every partition, in no defined order.
    """
    if mode not in ("errorifexists", "error", "overwrite"):
        raise ValueError(f"mode must be 'errorifexists' or 'overwrite', not {mode!r}")
    out = df
    if order_by is not None:
        out = df.coalesce(1).sortWithinPartitions(*order_by)
    render(out, layout).write.mode(mode).text(path)


MAX_FILES = 100_000  # part files are numbered with five digits; beyond them names no longer sort by number


def write_sorted_text(
    df: DataFrame, path: str, layout: str, order_by: list[Column | str], files: int, mode: str = "errorifexists"
) -> None:
    """Write ``df`` as text lines that are in order within each file, and from one file to the next by name.

    The rows are cut into ``files`` ranges of about equal size, which are sorted and written in parallel.
    Rows that are equal in ``order_by`` go to one file, so columns that tell them
    apart should come last in it. A range without rows has no file, or an empty one.
    """
    if not 1 <= files <= MAX_FILES:
        raise ValueError(f"files must be from 1 to {MAX_FILES}, not {files}")
    ranges = df.repartitionByRange(files, *order_by).sortWithinPartitions(*order_by)
    write_text(ranges, path, layout, mode)


def read_sorted_text(spark: SparkSession, path: str) -> DataFrame:
    """``[pos, line]`` of all part files under ``path``, joined in the byte order of their names; ``pos`` is from 1."""
    lines = raw_line_columns(spark.read.text(path))
    # All files count as one, whose splits are ordered by file name and then by place.
    joined = lines.withColumns({"_file": F.lit(path), "_block": F.struct("file_name", "_block")})
    return number_lines(joined, path).select(F.col("line_no").alias("pos"), F.col("value").alias("line"))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of every part file under ``path``, as one ``line`` column."""
    return spark.read.text(path).select(F.col("value").alias("line"))
