"""Approximate answers within their bounds, link rank against a brute-force solve,
and the rating model against a held-out baseline."""

from __future__ import annotations

import math
from collections import Counter

import pytest

import numpy as np
from pyspark.sql import functions as F

from tessera.operators.graph import link_rank
from tessera.plans.movies import distinct_raters_estimate, frequent_movies, latest_ratings
from tessera.plans.staff import salary_quantiles
from tessera.plans.videos import related_graph
from tessera.operators.graph import connected_components
from tessera.sources.tables import read_table


def test_distinct_raters_within_five_percent(spark, mid_dir):
    ratings = read_table(spark, mid_dir, "ratings")
    exact = {r.movie_id: r.n for r in ratings.groupBy("movie_id").agg(F.countDistinct("user_id").alias("n")).collect()}
    for r in distinct_raters_estimate(ratings).collect():
        assert abs(r.n_raters - exact[r.movie_id]) <= 0.05 * exact[r.movie_id]


def test_salary_quantiles_rank_error(spark, mid_dir):
    staff = read_table(spark, mid_dir, "employees").distinct().where("dept_id is not null and salary is not null")
    groups = {}
    for r in staff.select("dept_id", "salary").collect():
        groups.setdefault(r.dept_id, []).append(r.salary)
    for r in salary_quantiles(read_table(spark, mid_dir, "employees")).collect():
        values = sorted(groups[r.dept_id])
        n = len(values)
        assert r.n_staff == n
        assert r.p50 <= r.p90 <= r.p99
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_frequent_movies_hold_every_heavy_hitter(spark, mid_dir):
    ratings = read_table(spark, mid_dir, "ratings")
    total = ratings.count()
    counts = {r.movie_id: r["count"] for r in ratings.groupBy("movie_id").count().collect()}
    got = {r.movie_id: r.share for r in frequent_movies(ratings).collect()}
    assert 7 in got
    for movie, n in counts.items():
        if n / total >= 0.01:
            assert abs(got[movie] - n / total) <= 0.001
        if n / total < 0.009:
            assert movie not in got


def test_link_rank_iterates_without_the_names_of_nodes(spark, monkeypatch):
    """What is kept and shuffled in every iteration are numbers; names are looked up before and after."""
    frame, kept = type(spark.range(0)), []
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda df, *level: kept.append(df.schema) or persist(df, *level))
    nodes = spark.createDataFrame([("a",), ("b",), ("c",)], "node string")
    links = spark.createDataFrame([("a", "b"), ("b", "a"), ("c", "a")], "src string, dst string")
    ranks = {r.node: r.rank for r in link_rank(nodes, links, tolerance=0.2).ranks.collect()}
    assert ranks["c"] == pytest.approx(0.05) and sum(ranks.values()) == pytest.approx(1)
    assert kept and not any("string" in schema.simpleString() for schema in kept)


def test_link_rank_matches_a_dense_solve(spark, small_dir):
    nodes, links = related_graph(read_table(spark, small_dir, "videos"))
    result = link_rank(nodes, links, tolerance=1e-10)
    ids = sorted(r.node for r in nodes.collect())
    index = {v: k for k, v in enumerate(ids)}
    n = len(ids)
    out = {}
    for r in links.collect():
        out.setdefault(r.src, []).append(r.dst)
    m = np.zeros((n, n))
    for src, dsts in out.items():
        for d in dsts:
            m[index[d], index[src]] = 1.0 / len(dsts)
    dangling = np.array([0.0 if v in out else 1.0 for v in ids])
    # the fixed point solves (I - 0.85 (M + dangling/N)) r = 0.15/N
    system = np.eye(n) - 0.85 * (m + np.outer(np.ones(n), dangling) / n)
    exact = np.linalg.solve(system, np.full(n, 0.15 / n))
    got = {r.node: r.rank for r in result.ranks.collect()}
    assert result.iterations > 1
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for v, k in index.items():
        assert abs(got[v] - exact[k]) <= 1e-6 * exact[k]


def test_components_of_a_long_chain_and_a_limit(spark):
    nodes = spark.range(40).withColumnRenamed("id", "node")
    chain = nodes.where("node < 39").select(F.col("node").alias("src"), (F.col("node") + 1).alias("dst"))
    found = connected_components(nodes, chain)
    assert {r.component for r in found.labels.collect()} == {0}
    assert found.iterations < 12
    with pytest.raises(RuntimeError):
        connected_components(nodes, chain, max_iterations=1)


def test_components_match_union_find(spark, small_dir):
    from tessera.plans.videos import related_components

    videos = read_table(spark, small_dir, "videos")
    nodes, links = related_graph(videos)
    parent = {r.node: r.node for r in nodes.collect()}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in links.collect():
        a, b = find(r.src), find(r.dst)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for v in parent:
        groups.setdefault(find(v), []).append(v)
    expected = sorted((min(members), len(members)) for members in groups.values())
    got = sorted((r.component, r.n_videos) for r in related_components(videos).collect())
    assert got == expected


def test_unrated_movies_get_predictions(spark, small_dir):
    from tessera.plans.movies import rating_prediction_model_query

    ratings = read_table(spark, small_dir, "ratings").where("rating is not null")
    known = {(r.user_id, r.movie_id) for r in ratings.select("user_id", "movie_id").collect()}
    got = rating_prediction_model_query(spark, small_dir).collect()
    unrated = [(r.user_id, r.movie_id) for r in got if r.rating is None]
    assert unrated and len(set(unrated)) == len(unrated) and not known & set(unrated)
    assert all(r.prediction is not None for r in got) and {(r.user_id, r.movie_id) for r in got if r.rating} <= known
    movies = {r.movie_id for r in read_table(spark, small_dir, "movies").collect()}
    usable = {(r.user_id, r.movie_id) for r in latest_ratings(ratings).where("rating between 0.5 and 5").collect()}
    trained = {(u, m) for u, m in usable if m in movies} - {(r.user_id, r.movie_id) for r in got if r.rating}
    listed, counts = {m for _, m in trained}, Counter(u for u, _ in unrated)
    for user in {u for u, _ in trained}:  # also those with many ratings, as long as movies are left
        assert counts[user] == min(10, sum((user, m) not in known for m in listed))
