"""Column functions: splitting, trimming, number and date parsing, weekday labels, formatting."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.functions import (
    format_record,
    has_token,
    parse_date,
    split_fields,
    to_double,
    to_long,
    tokens,
    trim_field,
    weekday_label,
    whitespace_tokens,
)


def one_column(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"s {type_}")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_split_fields_follows_positional_split_rules(spark):
    values = ["5::Empty::", "", "::", ":::", "a::::b", "1::A (1995)::Drama|Comedy", "a::b::::", None]
    got = one_column(spark, values, lambda c: split_fields(c, "::"))
    assert got == [
        ["5", "Empty"],
        [""],
        [],
        ["", ":"],
        ["a", "", "b"],
        ["1", "A (1995)", "Drama|Comedy"],
        ["a", "b"],
        None,
    ]


def test_tokens_drop_empty_pieces_and_keep_blanks(spark):
    got = one_column(spark, ["a||b|", "", " x | y ", "|"], lambda c: tokens(c, "|"))
    assert got == [["a", "b"], [], [" x ", " y "], []]


def test_whitespace_tokens(spark):
    got = one_column(spark, ["0 0 1", "  1\t2   3  ", "", "4 5"], whitespace_tokens)
    assert got == [["0", "0", "1"], ["1", "2", "3"], [], ["4", "5"]]


def test_trim_field_removes_controls_and_blanks_only(spark):
    got = one_column(spark, [" \t a b \x01", "été ", "   ", None], trim_field)
    assert got == ["a b", "été", "", None]


def test_has_token_is_whole_and_case_sensitive(spark):
    values = ["Adventure|Fantasy", "fantasy", " Fantasy", "Fantasyland", "", None, "Fantasy|", "a|Fantasy|Fantasy"]
    got = one_column(spark, values, lambda c: has_token(c, "Fantasy"))
    assert got == [True, False, False, False, False, False, True, True]


def test_number_readers(spark):
    values = ["127", "127.85", " 127", "", "N/A", "1,299", None, "-3", "1e3", "+7", "99999999999999999999"]
    longs = one_column(spark, values, to_long)
    doubles = one_column(spark, values, to_double)
    assert longs == [127, None, 127, None, None, None, None, -3, None, 7, None]
    assert doubles == [127.0, 127.85, 127.0, None, None, None, None, -3.0, 1000.0, 7.0, 1e20]


def test_strict_number_reader_fails_on_bad_value(spark):
    df = spark.createDataFrame([("12",), ("oops",)], "s string")
    with pytest.raises(Exception, match="not an integer"):
        df.select(to_long("s", strict=True)).collect()


def test_strict_dates(spark):
    values = ["1/1/2025", "01/01/2025", "2/30/2025", "13/1/2025", "1/1/25", " 3/4/2025", "2025-03-04", "", None, "2/29/2024"]
    got = one_column(spark, values, parse_date)
    d = dt.date
    assert got == [d(2025, 1, 1), d(2025, 1, 1), None, None, None, None, None, None, None, d(2024, 2, 29)]


def test_lenient_dates_roll_over(spark):
    values = ["2/30/2025", "0/5/2025", "13/1/2025", "4/31/2025 ", "1/1/25", "oops", "//", " 1/1/2025", None]
    got = one_column(spark, values, lambda c: parse_date(c, lenient=True))
    d = dt.date
    assert got == [d(2025, 3, 2), d(2024, 12, 5), d(2026, 1, 1), d(2025, 5, 1), d(25, 1, 1), None, None, None, None]


def test_weekday_labels_cycle_with_thursday_as_thr(spark):
    days = [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(8)]
    df = spark.createDataFrame([(x,) for x in days] + [(None,)], "d date")
    got = [r[0] for r in df.select(weekday_label("d")).collect()]
    assert got == ["WED", "THR", "FRI", "SAT", "SUN", "MON", "TUE", "WED", None]


def test_format_record_writes_null_as_empty_without_shifting(spark):
    df = spark.createDataFrame([(1, None, 5, "x"), (2, "D1", None, None)], "a long, b string, c long, d string")
    got = [r[0] for r in df.select(format_record(["a", "b", "c", "d"], "|")).collect()]
    assert got == ["1||5|x", "2|D1||"]
