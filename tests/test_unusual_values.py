"""Dates far off, characters after a number, times out of range and medians of zero."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tessera.functions.dates import parse_date, weekday_label
from tessera.functions.numbers import is_double, to_double
from tessera.functions.text import trim_field
from tessera.plans.text_jobs import run_text_job
from tessera.plans.trips import base_daily_anomalies


def one(spark, value, expression):
    return spark.createDataFrame([(value,)], "v string").select(expression("v").alias("r")).first().r


@pytest.mark.parametrize(("text", "label"), [("1/1/20255", "MON"), ("1/1/0", "SAT"), ("1/1/99999999", None)])
def test_lenient_dates_of_any_year(spark, text, label):
    assert one(spark, text, lambda c: weekday_label(parse_date(F.col(c), lenient=True))) == label


def test_a_line_separator_after_a_value_is_part_of_it(spark):
    assert one(spark, "3.5\u0085", is_double) is False
    assert one(spark, "3.5\u0085", to_double) is None
    assert one(spark, "a \u0085", trim_field) == "a \u0085"


def test_top_k_of_zero_fails(spark, scratch):
    with open(f"{scratch}/employees.txt", "w") as file:
        file.write("1|D01|10|A\n")
    with pytest.raises(ValueError):
        run_text_job(spark, "top_earners", scratch, f"{scratch}-out", k=0)


def test_reports_above_a_median_of_zero_stray(spark):
    rows = [("B1", f"1/{d}/2025", 10, trips) for d, trips in ((1, 0), (2, 0), (3, 0), (4, 50))]
    trips = spark.createDataFrame(rows, "base string, trip_date string, vehicles long, trips long")
    assert [r.trips for r in base_daily_anomalies(trips).collect()] == [50]


def test_invalid_dates_go_to_the_quarantine_of_the_weekday_job(spark, scratch):
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/trips.csv", "w", encoding="utf-8") as f:
        f.write("B1,1/1/2025,2,3\nB1,2/30/2025,2,3\nB1,1/2/2025,x,3\n")
    run_text_job(spark, "weekday_trips", f"{scratch}/in", f"{scratch}/out", quarantine_dir=f"{scratch}/bad")
    bad = {(r.line_no, r.reason) for r in spark.read.parquet(f"{scratch}/bad").collect()}
    assert bad == {(2, "invalid date"), (3, "bad vehicles")}
