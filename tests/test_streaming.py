"""Streaming jobs: files arriving over time, stops and restarts, exactly-once results."""

from __future__ import annotations

import os
import shutil
from collections import Counter

from tessera.plans.movies import genre_counts
from tessera.plans.staff import high_earners
from tessera.plans.text_jobs import ingest_ratings_query
from tessera.plans.trips import weekday_trips_lenient
from tessera.sources.tables import read_table
from tessera.streaming.jobs import (
    QUARANTINE_SCHEMA,
    genre_counts_stream,
    high_earners_stream,
    ingest_ratings_stream,
    movie_mean_rating_stream,
    read_ingested,
    weekday_trips_stream,
)


def split_table(spark, data_dir, name, target, parts):
    """Write a stored table as ``parts`` Parquet files, one folder per file."""
    df = read_table(spark, data_dir, name).repartition(parts)
    staged = os.path.join(target, "_staged")
    df.write.parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    return [os.path.join(staged, f) for f in files]


def land(files, folder):
    os.makedirs(folder, exist_ok=True)
    for f in files:
        shutil.copy(f, os.path.join(folder, os.path.basename(f)))


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_genre_counts_survive_a_restart(spark, small_dir, scratch):
    files = split_table(spark, small_dir, "movies", scratch, 4)
    source, table, ckpt = (os.path.join(scratch, x) for x in ("src", "table", "ckpt"))
    land(files[:2], source)
    genre_counts_stream(spark, source, table, ckpt, max_files_per_trigger=1)
    land(files[2:], source)
    result = genre_counts_stream(spark, source, table, ckpt, max_files_per_trigger=1)
    expected = genre_counts(read_table(spark, small_dir, "movies"))
    assert rows(result.read(spark)) == rows(expected)
    # a further run with no new files changes nothing
    again = genre_counts_stream(spark, source, table, ckpt)
    assert rows(again.read(spark)) == rows(expected)


def test_weekday_totals_and_movie_means_across_batches(spark, small_dir, scratch):
    trips_files = split_table(spark, small_dir, "trips", os.path.join(scratch, "t"), 3)
    land(trips_files, os.path.join(scratch, "trips_src"))
    table = weekday_trips_stream(
        spark, os.path.join(scratch, "trips_src"), os.path.join(scratch, "tt"), os.path.join(scratch, "tc"),
        max_files_per_trigger=1,
    )
    expected = weekday_trips_lenient(read_table(spark, small_dir, "trips"))
    assert rows(table.read(spark).select("base", "day", "trips", "vehicles")) == rows(expected)

    rating_files = split_table(spark, small_dir, "ratings", os.path.join(scratch, "r"), 3)
    land(rating_files, os.path.join(scratch, "ratings_src"))
    means = movie_mean_rating_stream(
        spark, os.path.join(scratch, "ratings_src"), os.path.join(scratch, "rt"), os.path.join(scratch, "rc"),
        max_files_per_trigger=1,
    ).read(spark)
    ratings = read_table(spark, small_dir, "ratings")
    exact = {r.movie_id: r.n for r in ratings.where("rating is not null").groupBy("movie_id").count().withColumnRenamed("count", "n").collect()}
    got = {r.movie_id: r.n_ratings for r in means.collect()}
    assert {k: v for k, v in got.items() if v} == exact


def test_high_earners_appends_exactly_once(spark, small_dir, scratch):
    files = split_table(spark, small_dir, "employees", scratch, 3)
    source, out, ckpt = (os.path.join(scratch, x) for x in ("src", "out", "ckpt"))
    land(files[:1], source)
    high_earners_stream(spark, source, out, ckpt)
    land(files[1:], source)
    high_earners_stream(spark, source, out, ckpt)
    high_earners_stream(spark, source, out, ckpt)
    expected = high_earners(read_table(spark, small_dir, "employees"))
    assert rows(spark.read.parquet(out)) == rows(expected)


def test_ingest_stream_takes_each_file_once(spark, small_dir, scratch):
    lines = read_table(spark, small_dir, "text_lines").where("file_name = 'ratings.dat'").orderBy("path", "line_no")
    folder = os.path.join(scratch, "landing")
    by_path = {}
    for r in lines.collect():
        by_path.setdefault(r.path, []).append(r.value)
    paths = sorted(by_path)
    for p in paths:
        os.makedirs(os.path.dirname(os.path.join(folder, p)), exist_ok=True)
        with open(os.path.join(folder, p), "w", encoding="utf-8") as f:
            f.write("\n".join(by_path[p]) + "\n")
    target, quarantine, ckpt = (os.path.join(scratch, x) for x in ("target", "quarantine", "ckpt"))
    ingest_ratings_stream(spark, folder, target, quarantine, ckpt)
    ingest_ratings_stream(spark, folder, target, quarantine, ckpt)
    got = rows(read_ingested(spark, target))
    expected = rows(ingest_ratings_query(spark, small_dir))
    assert got == expected
    bad = read_ingested(spark, quarantine, QUARANTINE_SCHEMA).count()
    assert bad + sum(got.values()) == lines.count()


def test_keyed_table_of_an_empty_stream_reads_as_empty(spark, small_dir, scratch):
    empty = read_table(spark, small_dir, "movies").limit(0)
    source = os.path.join(scratch, "empty_src")
    empty.write.parquet(source)
    table = genre_counts_stream(spark, source, os.path.join(scratch, "t"), os.path.join(scratch, "c"))
    result = table.read(spark)
    assert result.count() == 0
    assert result.columns == ["genre", "n"]


def test_daily_windows_count_rows_that_arrive_late(spark, scratch):
    import datetime as dt

    from tessera.streaming.jobs import ratings_daily_window_stream

    schema = "user_id long, movie_id long, rating double, rated_at timestamp"
    day = dt.datetime(2025, 3, 1, 12, 0, 0)
    first = [(1, 1, 4.0, day), (2, 1, None, day + dt.timedelta(days=40))]
    # made-up rows that arrive in a later file but carry an earlier event time
    later = [(3, 2, 2.0, day + dt.timedelta(hours=1)), (4, 2, 5.0, day + dt.timedelta(days=41)), (5, 3, 1.0, None)]
    source = os.path.join(scratch, "src")
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(os.path.join(scratch, "f1"))
    spark.createDataFrame(later, schema).coalesce(1).write.parquet(os.path.join(scratch, "f2"))
    land([os.path.join(scratch, "f1", f) for f in os.listdir(os.path.join(scratch, "f1")) if f.endswith(".parquet")], source)
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    ratings_daily_window_stream(spark, source, table, ckpt)
    land([os.path.join(scratch, "f2", f) for f in os.listdir(os.path.join(scratch, "f2")) if f.endswith(".parquet")], source)
    result = ratings_daily_window_stream(spark, source, table, ckpt).read(spark)
    got = {r.window_start.date(): (r.n_rows, r.n_rated, r.avg_rating) for r in result.collect()}
    assert got == {
        dt.date(2025, 3, 1): (2, 2, 3.0),
        dt.date(2025, 4, 10): (1, 0, None),
        dt.date(2025, 4, 11): (1, 1, 5.0),
    }


def test_keyed_table_replays_and_later_epochs(spark, scratch):
    from tessera.streaming.jobs import KeyedTable

    table = KeyedTable(os.path.join(scratch, "keyed"), ["k"])
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n long")
    table.write_batch(first, 0)
    table.write_batch(first, 0)  # a replayed epoch replaces its own partition
    table.write_batch(spark.createDataFrame([("a", 5)], "k string, n long"), 1)
    assert sorted(tuple(r) for r in table.read(spark).collect()) == [("a", 5), ("b", 2)]
