"""Ingest jobs: turn raw delimited lines into typed relations.

Each parser takes a lines relation ``[path, file_name, line_no, value]``,
applies a fixed schema (no inference) and returns an :class:`Ingested` pair:
the good rows, and the bad lines ``[path, line_no, value, reason]`` set
aside for a quarantine table. With ``on_bad="fail"`` every value of the good
relation carries a check that fails the job on the first bad line it meets,
so neither column pruning nor a reordered filter can skip it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.numbers import is_double, is_long
from tessera.functions.text import (
    split_fields,
    split_keep_empty,
    tokens,
    trim_all,
    trim_field,
    whitespace_tokens,
)
from tessera.sources.lines import lines_containing, lines_named, lines_starting, read_lines

QUARANTINE_COLUMNS = ["path", "line_no", "value", "reason"]


class Ingested(NamedTuple):
    good: DataFrame
    bad: DataFrame


def _finish(
    parsed: DataFrame,
    reason: Column,
    columns: list[str],
    on_bad: str,
    fatal: Column | None = None,
) -> Ingested:
    """Split parsed lines on ``reason`` (null when the line is good)."""
    if on_bad not in ("drop", "fail"):
        raise ValueError(f"on_bad must be 'drop' or 'fail', not {on_bad!r}")
    tagged = parsed.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    if on_bad == "fail":
        must_fail = ~ok if fatal is None else (~ok & fatal)
        check = F.when(
            must_fail,
            F.raise_error(
                F.concat(
                    F.lit("bad line "),
                    F.col("path"),
                    F.lit(":"),
                    F.col("line_no").cast("string"),
                    F.lit(" ("),
                    F.col("reason"),
                    F.lit("): "),
                    F.col("value"),
                )
            ),
        ).otherwise(F.lit(True)).cast("boolean")
        # Every value of a line carries the check, so whatever later filter
        # the optimizer evaluates first (including inferred null checks) reads
        # through it and a bad line fails the job.
        guarded = tagged.select(*[F.when(check, F.col(c)).alias(c) for c in [*columns, "reason"]])
        good = guarded.where(F.col("reason").isNull()).select(*columns)
    else:
        good = tagged.where(ok).select(*columns)
    return Ingested(good, tagged.where(~ok).select(*QUARANTINE_COLUMNS))


def parse_delimited(
    lines: DataFrame,
    sep: str,
    schema: list[tuple[str, str]],
    collapse: bool = False,
    trim: bool = False,
    on_bad: str = "drop",
    min_fields: int | None = None,
) -> Ingested:
    """Turn delimited lines into a typed relation with a fixed schema.

    ``schema`` lists ``(name, type)`` pairs, type ``string``, ``long`` or
    ``double``, for the leading fields; later fields are ignored. With
    ``collapse`` every empty field is dropped, so later fields shift left;
    otherwise fields are positional, interior empty fields kept and trailing
    ones removed. ``trim`` removes characters up to U+0020 around each field.
    A line is bad when it has fewer than ``min_fields`` fields (default: all
    of ``schema``) or a required numeric field does not parse; a numeric
    field past ``min_fields`` that does not parse is null.
    """
    required = len(schema) if min_fields is None else min_fields
    split = tokens("value", sep) if collapse else split_fields("value", sep)
    parsed = lines.withColumn("_f", trim_all(split) if trim else split)
    reason = F.when(F.size("_f") < required, F.lit("short"))
    values = []
    for n, (name, type_) in enumerate(schema, start=1):
        raw = _field("_f", n)
        if type_ == "string":
            values.append(raw.alias(name))
            continue
        if type_ not in ("long", "double"):
            raise ValueError(f"unsupported field type {type_!r}")
        ok = is_long(raw) if type_ == "long" else is_double(raw)
        if n <= required:
            reason = reason.when(~ok, F.lit(f"bad {name}"))
        values.append(F.when(ok, trim_field(raw).try_cast(type_)).alias(name))
    parsed = parsed.select("*", *values)
    return _finish(parsed, reason, ["path", "line_no", *[name for name, _ in schema]], on_bad)


def read_delimited(
    spark,
    folder: str,
    sep: str,
    schema: list[tuple[str, str]],
    collapse: bool = False,
    trim: bool = False,
    on_bad: str = "drop",
    min_fields: int | None = None,
) -> Ingested:
    """Read every text file under ``folder`` with :func:`parse_delimited`."""
    return parse_delimited(read_lines(spark, folder), sep, schema, collapse, trim, on_bad, min_fields)


def _field(arr: str, n: int) -> Column:
    """The n-th (1-based) element of an array column, null past its end."""
    return F.get(F.col(arr), n - 1)


def parse_movies(lines: DataFrame, on_bad: str = "drop") -> Ingested:
    """Movie-list lines ``id::title::genres`` from files whose name contains ``movies.dat``.

    A good line has at least two ``::`` separators and a 64-bit integer id.
    ``genres`` is the third field split on the pipe with empty tokens dropped.
    """
    src = lines_containing(lines, "movies.dat")
    parsed = src.withColumn("_f", split_keep_empty("value", "::"))
    reason = (
        F.when(F.size("_f") < 3, F.lit("short"))
        .when(~is_long(_field("_f", 1)), F.lit("bad id"))
    )
    parsed = parsed.select(
        "*",
        trim_field(_field("_f", 1)).try_cast("long").alias("movie_id"),
        _field("_f", 2).alias("title"),
        tokens(F.coalesce(_field("_f", 3), F.lit("")), "|").alias("genres"),
    )
    return _finish(parsed, reason, ["path", "line_no", "movie_id", "title", "genres"], on_bad)


def parse_ratings(lines: DataFrame, on_bad: str = "drop") -> Ingested:
    """Rating-log lines ``user::movie::rating::epoch`` from files named ``ratings.dat``.

    Fields are split on ``::`` (trailing empty fields removed) and trimmed. A
    good line has integer user and movie ids and a decimal rating; the fourth
    field, when an integer, is seconds since 1970-01-01 UTC.
    """
    src = lines_named(lines, "ratings.dat")
    parsed = src.withColumn("_f", trim_all(split_fields("value", "::")))
    reason = (
        F.when(F.size("_f") < 3, F.lit("short"))
        .when(~is_long(_field("_f", 1)), F.lit("bad user id"))
        .when(~is_long(_field("_f", 2)), F.lit("bad movie id"))
        .when(~is_double(_field("_f", 3)), F.lit("bad rating"))
    )
    # Seconds beyond what a timestamp in microseconds can hold name no time.
    seconds = F.when(is_long(_field("_f", 4)), _field("_f", 4).try_cast("long"))
    epoch = F.when(seconds.between(-9_223_372_036_000, 9_223_372_036_000), seconds)
    parsed = parsed.select(
        "*",
        _field("_f", 1).try_cast("long").alias("user_id"),
        _field("_f", 2).try_cast("long").alias("movie_id"),
        _field("_f", 3).try_cast("double").alias("rating"),
        F.timestamp_seconds(epoch).alias("rated_at"),
    )
    return _finish(
        parsed, reason, ["path", "line_no", "user_id", "movie_id", "rating", "rated_at"], on_bad
    )


def parse_trips(lines: DataFrame, on_bad: str = "drop", keep_empty: bool = False) -> Ingested:
    """Daily base reports ``base,date,vehicles,trips`` from files named ``trips.csv``.

    By default empty fields are dropped, so later fields shift left; with
    ``keep_empty`` every comma separates a field. A good line has integer
    vehicles and trips; the date is kept as written.
    """
    src = lines_named(lines, "trips.csv")
    split = split_keep_empty("value", ",") if keep_empty else tokens("value", ",")
    parsed = src.withColumn("_f", split)
    reason = (
        F.when(F.size("_f") < 4, F.lit("short"))
        .when(~is_long(_field("_f", 3)), F.lit("bad vehicles"))
        .when(~is_long(_field("_f", 4)), F.lit("bad trips"))
    )
    parsed = parsed.select(
        "*",
        _field("_f", 1).alias("base"),
        _field("_f", 2).alias("trip_date"),
        trim_field(_field("_f", 3)).try_cast("long").alias("vehicles"),
        trim_field(_field("_f", 4)).try_cast("long").alias("trips"),
    )
    return _finish(
        parsed, reason, ["path", "line_no", "base", "trip_date", "vehicles", "trips"], on_bad
    )


def parse_videos(lines: DataFrame, on_bad: str = "drop") -> Ingested:
    """Video records from files named ``videos.txt``: the first seven non-empty pipe fields.

    The fields are video_id, uploader, age, category, length, views and rate.
    """
    src = lines_named(lines, "videos.txt")
    parsed = src.withColumn("_f", tokens("value", "|"))
    reason = (
        F.when(F.size("_f") < 7, F.lit("short"))
        .when(~is_long(_field("_f", 3)), F.lit("bad age"))
        .when(~is_long(_field("_f", 5)), F.lit("bad length"))
        .when(~is_long(_field("_f", 6)), F.lit("bad views"))
        .when(~is_double(_field("_f", 7)), F.lit("bad rate"))
    )
    parsed = parsed.select(
        "*",
        _field("_f", 1).alias("video_id"),
        _field("_f", 2).alias("uploader"),
        trim_field(_field("_f", 3)).try_cast("long").alias("age"),
        _field("_f", 4).alias("category"),
        trim_field(_field("_f", 5)).try_cast("long").alias("length"),
        trim_field(_field("_f", 6)).try_cast("long").alias("views"),
        trim_field(_field("_f", 7)).try_cast("double").alias("rate"),
    )
    cols = ["path", "line_no", "video_id", "uploader", "age", "category", "length", "views", "rate"]
    return _finish(parsed, reason, cols, on_bad)


def parse_employees(lines: DataFrame, on_bad: str = "drop") -> Ingested:
    """Staff lines ``id|dept|salary|info`` from files named ``employees.txt``.

    Pipe-split with empty fields dropped, then each field trimmed. Lines with
    fewer than four fields are short and always skipped; a non-integer id or
    salary makes a line bad, which fails the job in fail mode.
    """
    src = lines_named(lines, "employees.txt")
    parsed = src.withColumn("_f", trim_all(tokens("value", "|")))
    reason = (
        F.when(F.size("_f") < 4, F.lit("short"))
        .when(~is_long(_field("_f", 1)), F.lit("bad id"))
        .when(~is_long(_field("_f", 3)), F.lit("bad salary"))
    )
    parsed = parsed.select(
        "*",
        _field("_f", 1).try_cast("long").alias("emp_id"),
        _field("_f", 2).alias("dept_id"),
        _field("_f", 3).try_cast("long").alias("salary"),
        _field("_f", 4).alias("emp_info"),
    )
    cols = ["path", "line_no", "emp_id", "dept_id", "salary", "emp_info"]
    return _finish(parsed, reason, cols, on_bad, fatal=F.col("reason") != F.lit("short"))


def parse_products(lines: DataFrame, on_bad: str = "drop") -> Ingested:
    """Product lines ``product|price|code`` from files whose name contains ``relation_a``.

    Pipe-split with empty fields dropped; all three fields stay strings as written.
    """
    src = lines_containing(lines, "relation_a")
    parsed = src.withColumn("_f", tokens("value", "|"))
    reason = F.when(F.size("_f") < 3, F.lit("short"))
    parsed = parsed.select(
        "*",
        _field("_f", 1).alias("product_id"),
        _field("_f", 2).alias("price"),
        _field("_f", 3).alias("code"),
    )
    return _finish(parsed, reason, ["path", "line_no", "product_id", "price", "code"], on_bad)


def parse_codes(lines: DataFrame, on_bad: str = "drop") -> Ingested:
    """Code lookup lines ``code|description`` from files named ``relation_b``; commas stay."""
    src = lines_named(lines, "relation_b")
    parsed = src.withColumn("_f", tokens("value", "|"))
    reason = F.when(F.size("_f") < 2, F.lit("short"))
    parsed = parsed.select(
        "*", _field("_f", 1).alias("code"), _field("_f", 2).alias("description")
    )
    return _finish(parsed, reason, ["path", "line_no", "code", "description"], on_bad)


def parse_matrix(lines: DataFrame, on_bad: str = "drop", names: list[str] | None = None) -> Ingested:
    """Matrix cells ``i j v`` from files whose name starts with ``matrix_``.

    Fields are separated by runs of whitespace. ``names`` restricts the input
    to files with exactly those names. The result is
    ``[path, line_no, matrix, i, j, v]`` with ``matrix`` the file name.
    """
    src = lines_starting(lines, "matrix_")
    if names is not None:
        src = src.where(F.col("file_name").isin(names))
    parsed = src.withColumn("_f", whitespace_tokens("value"))
    reason = (
        F.when(F.size("_f") < 3, F.lit("short"))
        .when(~(is_long(_field("_f", 1)) & is_long(_field("_f", 2)) & is_long(_field("_f", 3))), F.lit("bad number"))
    )
    parsed = parsed.select(
        "*",
        F.col("file_name").alias("matrix"),
        _field("_f", 1).try_cast("long").alias("i"),
        _field("_f", 2).try_cast("long").alias("j"),
        _field("_f", 3).try_cast("long").alias("v"),
    )
    return _finish(parsed, reason, ["path", "line_no", "matrix", "i", "j", "v"], on_bad)


def read_matrix(spark, folder: str, on_bad: str = "drop") -> DataFrame:
    """Cells ``[i, j, v]`` of every whitespace-separated matrix file under ``folder``."""
    return parse_matrix(read_lines(spark, folder), on_bad).good.select("i", "j", "v")
