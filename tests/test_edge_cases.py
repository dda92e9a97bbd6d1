"""Edge cases of the jobs on small invented rows: short lines, shifted fields, overflow,
rolled-over dates, unknown codes, duplicate lookup keys, ties, copies, unrated movies."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tessera.operators.ranking import top_k
from tessera.plans import movies
from tessera.plans.movies import top_rated_in_genre
from tessera.plans.products import code_conflicts, product_descriptions, products_without_code
from tessera.plans.staff import high_earners, top_earners
from tessera.plans.trips import weekday_trips, weekday_trips_lenient
from tessera.sources.ingest import parse_employees, parse_matrix, parse_movies, parse_ratings, parse_videos
from tessera.sources.tables import read_table


def lines(spark, file_name, values):
    rows = [(f"in/{file_name}", file_name, i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "path string, file_name string, line_no long, value string")


def test_short_staff_line_is_skipped_and_bad_salary_fails(spark):
    src = lines(spark, "employees.txt", ["6|D1|9000000", "7||D1|4000000|x", "8|D1|n/a|y"])
    parsed = parse_employees(src)
    assert [tuple(r) for r in parsed.good.select("emp_id", "dept_id", "salary", "emp_info").collect()] == [
        (7, "D1", 4000000, "x")
    ]
    assert sorted(r.reason for r in parsed.bad.collect()) == ["bad salary", "short"]
    with pytest.raises(Exception, match="bad line"):
        parse_employees(src, on_bad="fail").good.collect()
    # in fail mode a short line alone is still only skipped
    assert parse_employees(lines(spark, "employees.txt", ["6|D1|9000000"]), on_bad="fail").good.count() == 0


def test_empty_genre_field_gives_no_genres(spark):
    parsed = parse_movies(lines(spark, "movies.dat", ["5::Empty::", "x::Bad::Drama", "6::Short"]))
    assert [(r.movie_id, r.genres) for r in parsed.good.collect()] == [(5, [])]
    assert sorted(r.reason for r in parsed.bad.collect()) == ["bad id", "short"]


def test_video_with_extra_fields_uses_first_seven(spark):
    parsed = parse_videos(lines(spark, "videos.txt", ["v1|u1|10|Music|200|1000|4.5|extra", "v2|u2|x"]))
    assert [(r.video_id, r.category, r.rate) for r in parsed.good.collect()] == [("v1", "Music", 4.5)]


def test_fractional_and_bad_ratings(spark):
    parsed = parse_ratings(lines(spark, "ratings.dat", ["1::300::3.5::0", "1::2::x", "2::3::4"]))
    got = sorted((r.movie_id, r.rating, r.rated_at is None) for r in parsed.good.collect())
    assert got == [(3, 4.0, True), (300, 3.5, False)]


def test_dates_strict_and_lenient(spark):
    trips = spark.createDataFrame(
        [("B1", "2/30/2015", 1, 10), ("B1", "oops", 2, 20), ("B1", "1/1/2015", 3, 30), ("B1", None, 4, 40)],
        "base string, trip_date string, vehicles long, trips long",
    )
    strict = {(r.base, r.day): (r.trips, r.vehicles) for r in weekday_trips(trips).collect()}
    assert strict == {("B1", "THR"): (30, 3)}
    lenient = {(r.base, r.day): (r.trips, r.vehicles) for r in weekday_trips_lenient(trips).collect()}
    assert lenient == {("B1", "MON"): (10, 1), ("B1", ""): (60, 6), ("B1", "THR"): (30, 3)}
    with pytest.raises(Exception, match="invalid trip date"):
        weekday_trips(trips, on_bad="fail").collect()


def test_unknown_code_and_duplicate_lookup_keys(spark):
    products = spark.createDataFrame(
        [("p1", "100", "K1"), ("p2", None, "K9"), ("p3", "5", None), ("p4", "7", "K1 "), ("p5", "8", " ")],
        "product_id string, price string, code string",
    )
    codes = spark.createDataFrame([("K1", "a"), ("K1", "lamp, red")], "code string, description string")
    got = {r.product_id: (r.price, r.description) for r in product_descriptions(products, codes).collect()}
    assert got == {"p1": ("100", "lamp, red"), "p2": (None, ""), "p3": ("5", ""), "p4": ("7", ""), "p5": ("8", "")}
    reasons = {r.product_id: r.reason for r in products_without_code(products, codes).collect()}
    assert reasons == {"p2": "unknown", "p3": "null", "p4": "unknown", "p5": "blank"}
    conflict = code_conflicts(codes).collect()[0]
    assert (conflict.code, conflict.n_descriptions, conflict.descriptions, conflict.chosen) == (
        "K1", 2, ["a", "lamp, red"], "lamp, red"
    )


def test_ties_go_to_smaller_key_and_k_is_checked(spark):
    df = spark.createDataFrame([(3, 5.0), (1, 5.0), (2, 5.0), (4, 1.0), (5, None)], "id long, score double")
    assert [r.id for r in top_k(df, 2, "score", tie_break=["id"]).collect()] == [2, 1]
    assert [r.id for r in top_k(df, 10, "score", tie_break=["id"]).collect()] == [4, 3, 2, 1]
    with pytest.raises(ValueError):
        top_k(df, 0, "score")


def test_copied_top_row_counts_once(spark):
    staff = spark.createDataFrame(
        [(1, "D1", 9, "a"), (1, "D1", 9, "a"), (2, "D1", 8, "b"), (3, "D1", 7, "c"), (4, "D1", None, "d")],
        "emp_id long, dept_id string, salary long, emp_info string",
    )
    assert [r.emp_id for r in top_earners(staff).collect()] == [3, 2, 1]


def test_high_earners_bound_is_inclusive_and_blank_rows_are_incomplete(spark):
    staff = spark.createDataFrame(
        [(1, "D1", 3500000, "a"), (2, "D1", 3499999, "b"), (3, " ", 5000000, "c"), (4, "D2", 4000000, None)],
        "emp_id long, dept_id string, salary long, emp_info string",
    )
    assert [tuple(r) for r in high_earners(staff).collect()] == [(1, 3500000)]


def test_numeric_title_counts_and_unrated_movie_is_not_ranked(spark):
    movies = spark.createDataFrame(
        [(1, "300", "Fantasy"), (2, "Unrated (2000)", "Fantasy"), (3, "Other (2001)", "Drama")],
        "movie_id long, title string, genres string",
    )
    ratings = spark.createDataFrame(
        [(1, 1, 3.5), (2, 1, 4.0), (1, 3, 5.0), (1, 2, None)], "user_id long, movie_id long, rating double"
    )
    got = [(r.movie_id, r.title, r.avg_rating) for r in top_rated_in_genre(movies, ratings).collect()]
    assert got == [(1, "300", 3.75)]


def test_null_scores_and_keys(spark):
    left = spark.createDataFrame([(1, None), (2, "K1")], "id long, code string")
    codes = spark.createDataFrame([(None, "x"), ("K1", "y")], "code string, description string")
    got = {r.product_id: r.description for r in product_descriptions(
        left.select(F.col("id").cast("string").alias("product_id"), F.lit("1").alias("price"), "code"), codes
    ).collect()}
    assert got == {"1": "", "2": "y"}


def test_matrix_lines_with_blanks_and_tabs(spark):
    parsed = parse_matrix(lines(spark, "matrix_a", ["  0\t1   2 ", "", "1 2", "x 1 2"]))
    assert [(r.i, r.j, r.v) for r in parsed.good.collect()] == [(0, 1, 2)]
    assert parsed.bad.count() == 3


def test_exact_product_with_zeros_signs_and_large_values(spark):
    from tessera.operators.relational import product_by

    rows = (
        [(0, 0, 3), (0, 0, -5), (0, 1, 0), (0, 1, 7), (1, 1, 9)]
        + [(2, 2, 3)] * 30 + [(2, 2, -1)]
        + [(3, 3, 1)] * 1000 + [(3, 3, 2)]
        + [(5, 5, 3)] * 35 + [(5, 5, -7)] + [(5, 5, 1)] * 5
    )
    df = spark.createDataFrame(rows, "i long, j long, v long")
    got = sorted(tuple(r) for r in product_by(df, ["i", "j"], "v").collect())
    expected = {}
    for i, j, v in rows:
        expected[(i, j)] = expected.get((i, j), 1) * v
    assert got == sorted((i, j, v) for (i, j), v in expected.items())
    with pytest.raises(Exception, match="64-bit range"):
        product_by(spark.createDataFrame([(4, 4, 2)] * 63, "i long, j long, v long"), ["i", "j"], "v").collect()


def test_generic_delimited_reader_matches_the_staff_and_trip_parsers(spark, small_dir):
    from tessera.sources.ingest import parse_delimited, parse_trips
    from tessera.sources.tables import read_table

    text = read_table(spark, small_dir, "text_lines")
    staff_lines = text.where("file_name = 'employees.txt'")
    schema = [("emp_id", "long"), ("dept_id", "string"), ("salary", "long"), ("emp_info", "string")]
    generic = parse_delimited(staff_lines, "|", schema, collapse=True, trim=True)
    specific = parse_employees(text)
    assert sorted(map(tuple, generic.good.collect())) == sorted(map(tuple, specific.good.collect()))
    assert generic.bad.count() == specific.bad.count()
    trip_lines = text.where("file_name = 'trips.csv'")
    trip_schema = [("base", "string"), ("trip_date", "string"), ("vehicles", "long"), ("trips", "long")]
    generic_trips = parse_delimited(trip_lines, ",", trip_schema, collapse=True)
    assert sorted(map(tuple, generic_trips.good.collect())) == sorted(map(tuple, parse_trips(text).good.collect()))


def test_positional_split_keeps_interior_empty_fields(spark):
    from tessera.sources.ingest import parse_delimited

    src = lines(spark, "any.txt", ["a::::3::x", "b::1", "c::2::", "d::z::5"])
    got = parse_delimited(src, "::", [("k", "string"), ("t", "string"), ("n", "long")], min_fields=2)
    rows = sorted((r.k, r.t, r.n) for r in got.good.collect())
    assert rows == [("a", "", 3), ("b", "1", None), ("c", "2", None), ("d", "z", 5)]


def test_strict_prices_fail_only_on_values_that_are_not_numbers(spark):
    from tessera.plans.products import parsed_prices

    ok = spark.createDataFrame([("p1", "127.85"), ("p2", None), ("p3", " 12 ")], "product_id string, price string")
    got = sorted(tuple(r) for r in parsed_prices(ok, strict=True).collect())
    assert got == [("p1", None, 127.85), ("p2", None, None), ("p3", 12, 12.0)]
    bad = spark.createDataFrame([("p1", "127"), ("p2", "N/A")], "product_id string, price string")
    with pytest.raises(Exception, match="not a number"):
        parsed_prices(bad, strict=True).collect()


def test_base_anomalies_against_a_brute_force_median(spark, small_dir):
    import datetime as dt
    import math
    import re

    from tessera.functions.dates import STRICT_MDY
    from tessera.plans.trips import base_daily_anomalies
    from tessera.sources.tables import read_table

    trips = read_table(spark, small_dir, "trips")
    got = base_daily_anomalies(trips).collect()
    ratios = {}
    for r in trips.collect():
        if r.trip_date is None or r.vehicles is None or r.vehicles <= 0 or r.trips is None:
            continue
        m = re.match(STRICT_MDY, r.trip_date)
        if not m:
            continue
        try:
            dt.date(int(m.group(3)), int(m.group(1)), int(m.group(2)))
        except ValueError:
            continue
        ratios.setdefault(r.base, []).append(r.trips / r.vehicles)
    for base, values in ratios.items():
        values.sort()
        median = values[math.ceil(0.5 * len(values)) - 1]
        expected = sum(1 for v in values if v > 2 * median or v < median / 2)
        assert sum(1 for g in got if g.base == base) == expected
        assert all(g.base_median == median for g in got if g.base == base)


@pytest.mark.parametrize("job", ["latest", "affinity"])
def test_tasks_do_not_gather_the_ratings_that_they_read(spark, mid_dir, job):
    """Ratings are dealt out before they are grouped by user, as few of those that one task reads belong together."""
    log = read_table(spark, mid_dir, "ratings")
    listed = read_table(spark, mid_dir, "movies")
    found = movies.latest_ratings(log) if job == "latest" else movies.user_genre_affinity(listed, log)
    plan = found._jdf.queryExecution().executedPlan().toString()
    grouped, dealt = plan.rindex("Aggregate(keys=[user_id"), plan.rindex("Exchange hashpartitioning(user_id")
    assert grouped < dealt  # a plan names the last step first


def test_merging_a_larger_log_takes_more_tasks(spark, scratch, monkeypatch):
    """Each task of the merge holds a bounded number of ratings, however many the log has."""
    monkeypatch.setattr(movies, "LOG_ROWS_PER_TASK", 100)
    tasks = F.spark_partition_id().alias("task")
    for n_rows in (1000, 4000):
        log = spark.range(n_rows).selectExpr(
            "id AS user_id", "id % 7 AS movie_id", "1.0D AS rating", "timestamp_seconds(id) AS rated_at"
        )
        merged = movies.latest_ratings(log, log.count())
        sizes = [r["count"] for r in merged.groupBy(tasks).count().collect()]
        assert sum(sizes) == n_rows and max(sizes) < 200
    assert movies.upsert_latest_ratings(spark, log, f"{scratch}/ratings").count() == n_rows
