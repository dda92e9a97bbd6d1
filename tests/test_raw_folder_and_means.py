"""Loading mixed folders, hidden input files, movie-list changes, and means kept current from a stream."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from tessera.plans.movies import movie_list_changes
from tessera.plans.raw_folder import load_folder, loaded_table
from tessera.sources.lines import read_lines
from tessera.sources.versions import MergedTable
from tessera.streaming.current_means import movie_current_mean_stream, movie_current_means


def write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_load_folder_twice_leaves_one_copy(spark, scratch):
    source, target = os.path.join(scratch, "in"), os.path.join(scratch, "tables")
    write(source, "a/movies.dat", "1::One (2001)::Drama|War\nno separators\n\n")
    write(source, "b/ratings.dat", "5::1::4::1700000000\n5::1::x::1700000000\n")
    write(source, "b/notes.txt", "read by no relation\n")
    write(source, "matrix_c", "0 1 7\n")
    for _ in range(2):
        report = {r.path: tuple(r)[1:] for r in load_folder(spark, source, target).collect()}
        assert report == {
            "a/movies.dat": ("movies", 3, 1, 2),
            "b/ratings.dat": ("ratings", 2, 1, 1),
            "b/notes.txt": (None, 1, 0, 1),
            "matrix_c": ("matrix", 1, 1, 0),
        }
        assert [(r.movie_id, r.genres) for r in loaded_table(spark, target, "movies").collect()] == [(1, ["Drama", "War"])]
        assert loaded_table(spark, target, "trips").count() == 0
        bad = sorted((r.path, r.line_no, r.value) for r in loaded_table(spark, target, "quarantine").collect())
        assert bad == [("a/movies.dat", 2, "no separators"), ("a/movies.dat", 3, ""), ("b/ratings.dat", 2, "5::1::x::1700000000")]


def test_hidden_files_are_refused_by_name(spark, scratch):
    write(scratch, "x/part.txt", "seen\n")
    write(scratch, "x/_SUCCESS", "")
    assert [r.value for r in read_lines(spark, scratch).collect()] == ["seen"]
    write(scratch, "x/y/_late.txt", "would be skipped\n")
    with pytest.raises(ValueError, match="_late.txt"):
        read_lines(spark, scratch)


def test_movie_list_changes(spark):
    schema = "movie_id long, title string, genres array<string>"
    old = [(1, "A", ["x", "y"]), (1, "A", ["x"]), (2, "B", None), (3, "C", ["x"]), (4, "D", []), (5, None, ["x"])]
    new = [(1, "A", ["y", "x"]), (2, "b", []), (3, "C", ["x", "z"]), (5, None, ["x"]), (6, "F", ["x"])]
    old, new = spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)
    assert sorted(tuple(r) for r in movie_list_changes(old, new).collect()) == [
        (1, "same", False, False), (2, "changed", True, False), (3, "changed", False, True),
        (4, "gone", None, None), (5, "same", False, False), (6, "new", None, None),
    ]
    assert {r.change for r in movie_list_changes(old, old).collect()} == {"same"}


def test_merged_table_keeps_few_parts_and_repeats_a_step(spark, scratch):
    path = os.path.join(scratch, "sums")
    table = MergedTable(path, lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")))
    assert table.read(spark) is None
    for step in range(1, 12):
        table.drop_replaced(spark, step - 1)
        table.add(spark.createDataFrame([("a", step), (f"k{step}", 1)], "k string, n long"), step)
        if step == 6:  # the same step once more, as after a stop
            table.add(spark.createDataFrame([("a", step), (f"k{step}", 1)], "k string, n long"), step)
    got = {r.k: r.n for r in table.read(spark).collect()}
    assert got == {"a": 66} | {f"k{step}": 1 for step in range(1, 12)}
    table.drop_replaced(spark, 11)
    assert sorted(os.listdir(path)) == ["step-10", "step-11", "step-8"]


def test_current_means_equal_a_recount_after_every_run(spark, scratch):
    schema = "user_id long, movie_id long, rating double, rated_at timestamp"
    source, table, checkpoint = (os.path.join(scratch, x) for x in ("source", "table", "checkpoint"))
    rng, start, log = random.Random(3), dt.datetime(2025, 1, 1), []
    for _ in range(3):  # runs, each after a stop
        for _ in range(3):  # files, one batch each
            batch = [
                (rng.randrange(6), rng.choice([1, 1, 2, 3]), rng.choice([0.1, 0.7, 3.3, None, float("nan"), float("inf")]),
                 rng.choice([None, *[start + dt.timedelta(hours=h) for h in range(12)]]))
                for _ in range(15)
            ] + log[:5]  # resent rows
            log += batch
            spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(source)
        counts = movie_current_mean_stream(spark, source, table, checkpoint, max_files_per_trigger=1)
        got = {r.movie_id: (r.n_raters, r.mean_rating) for r in movie_current_means(counts.read(spark)).collect()}

        current = {}
        for user, movie, rating, at in log:
            rating = rating if rating is not None and abs(rating) < float("inf") else None
            order = (at is not None, at or start, rating is not None, rating or 0.0)
            current[user, movie] = max(current.get((user, movie), ((False,), None)), (order, rating), key=lambda x: x[0])
        expected = {}
        for (_, movie), (_, rating) in current.items():
            expected.setdefault(movie, []).extend([] if rating is None else [rating])
        assert got == {
            movie: (len(ratings), pytest.approx(sum(ratings) / len(ratings)) if ratings else None)
            for movie, ratings in expected.items()
        }
