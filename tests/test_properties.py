"""Laws the operators keep: matrix algebra, independence from partitioning, row counts,
prefix property of top-k, and exact positions of a distributed sort."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F
from tessera.operators.ranking import top_k, with_position
from tessera.plans.movies import genre_counts, ratings_with_titles
from tessera.sources.tables import read_table


def cells_to_dense(rows, shape):
    m = np.zeros(shape, dtype=np.int64)
    for r in rows:
        m[r.i, r.j] += r.v
    return m


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    movies = read_table(spark, small_dir, "movies")
    one = sorted(tuple(r) for r in genre_counts(movies.coalesce(1)).collect())
    many = sorted(tuple(r) for r in genre_counts(movies.repartition(7)).collect())
    assert one == many


def test_lookup_join_keeps_left_row_count(spark, small_dir):
    ratings = read_table(spark, small_dir, "ratings")
    movies = read_table(spark, small_dir, "movies")
    assert ratings_with_titles(ratings, movies).count() == ratings.count()


def test_top_k_is_a_prefix_of_the_full_order(spark, small_dir):
    videos = read_table(spark, small_dir, "videos").select("video_id", "age", "category", "views")
    full = [
        tuple(r)
        for r in videos.orderBy(F.desc("views"), "video_id", "age", F.col("category").asc_nulls_last()).collect()
    ]
    best = [tuple(r) for r in top_k(videos, 7, "views", tie_break=["video_id", "age", "category"]).collect()]
    assert list(reversed(best)) == full[:7]


def test_positions_follow_byte_order_of_keys(spark, small_dir):
    cells = read_table(spark, small_dir, "matrix_cells").select("i", "j", "v").repartition(5)
    keyed = cells.select("i", "j", "v", F.concat_ws(",", F.col("i").cast("string"), F.col("j").cast("string")).alias("k"))
    got = [(r.pos, r.k) for r in with_position(keyed, [F.col("k").asc()]).orderBy("pos").collect()]
    keys = sorted((r.k for r in keyed.collect()), key=lambda s: s.encode("utf-8"))
    assert [p for p, _ in got] == list(range(1, len(keys) + 1))
    assert [k for _, k in got] == keys


def test_small_data_dir_exists(small_dir):
    assert os.path.exists(os.path.join(small_dir, "movies.parquet"))


def test_rating_merge_is_idempotent_and_order_free(spark, small_dir, scratch):
    from tessera.plans.movies import latest_ratings, upsert_latest_ratings

    ratings = read_table(spark, small_dir, "ratings")
    target = os.path.join(scratch, "latest")
    once = sorted(tuple(r) for r in upsert_latest_ratings(spark, ratings, target).collect())
    twice = sorted(tuple(r) for r in upsert_latest_ratings(spark, ratings, target).collect())
    shuffled = sorted(tuple(r) for r in latest_ratings(ratings.orderBy(F.rand(3)).repartition(5)).collect())
    assert once == twice == shuffled
    halves = ratings.randomSplit([0.5, 0.5], seed=5)
    split_target = os.path.join(scratch, "latest_in_two")
    upsert_latest_ratings(spark, halves[0], split_target)
    merged = sorted(tuple(r) for r in upsert_latest_ratings(spark, halves[1], split_target).collect())
    assert merged == once
