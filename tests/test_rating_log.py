"""The rating log in order: running totals over many partitions, sorted output in parts, resent events."""

from __future__ import annotations

import os
from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from tessera.operators.running import with_earlier
from tessera.plans.rating_log import late_arrivals, with_past_mean
from tessera.sources.sinks import read_sorted_text, write_sorted_text
from tessera.streaming.jobs import ratings_once_stream

START = datetime(2025, 1, 1)
RATING = "user_id long, movie_id long, rating double, rated_at timestamp"


@pytest.fixture()
def many_parts(spark):
    """Small partitions stay apart, as large ones would."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_earlier_totals_equal_a_plain_loop(spark, many_parts):
    rng = Random(1)
    # One group holds more than half of all rows, so it fills several partitions.
    rows = [(rng.choice(["a", "a", "a", "b", None]), k, rng.choice([None, k % 50])) for k in range(3000)]
    df = spark.createDataFrame(rows, "g string, k long, v long")
    got = with_earlier(df, ["k"], {"top": ("max", "v"), "total": ("sum", "v")}, by=["g"])
    wanted, seen = {}, {}
    for g, k, v in rows:
        had = [x for x in seen.setdefault(g, []) if x is not None]
        wanted[k] = (max(had), sum(had)) if had else (None, None)
        seen[g].append(v)
    assert {r.k: (r.top, r.total) for r in got.collect()} == wanted
    assert df.orderBy("g", "k").select(F.spark_partition_id()).distinct().count() > 4


def test_late_arrivals_of_a_large_folder(spark, many_parts):
    rng = Random(2)
    rows = [(f"{'p1' if k % 5 < 2 else f'p{k % 7 + 2}'}/ratings.dat", k, k % 9, k % 4, rng.randint(k, k + 90)) for k in range(2000)]
    df = spark.createDataFrame(rows, "path string, line_no long, user_id long, movie_id long, s long")
    got = late_arrivals(df.withColumn("rated_at", F.timestamp_seconds("s")))
    newest, wanted = -1, {}
    for path, line_no, _, _, s in sorted(rows):
        if s < newest:
            wanted[path, line_no] = newest - s
        newest = max(newest, s)
    assert {(r.path, r.line_no): r.late_seconds for r in got.collect()} == wanted


def test_past_mean_with_ties_and_odd_ratings(spark, many_parts):
    rng = Random(3)
    values = [None, float("nan"), float("inf"), 1.0, 2.5, 4.0]
    rows = [
        (k, rng.choice([7, 7, 7, 8, 9]), rng.choice(values), rng.choice([None, START + timedelta(hours=rng.randint(0, 200))]))
        for k in range(1500)
    ]
    got = {r.user_id: (r.n_before, r.mean_before) for r in with_past_mean(spark.createDataFrame(rows, RATING)).collect()}
    for user, movie, _, at in rows:
        past = [r for _, m, r, t in rows if m == movie and at and t and t < at and r is not None and abs(r) < 9]
        n, mean = got[user]
        assert n == len(past) and (mean is None if not past else abs(mean - sum(past) / n) < 1e-9)


def test_sorted_text_in_many_files(spark, scratch):
    df = spark.range(5000).select(F.lit("x").alias("genre"), F.pmod(F.xxhash64("id"), F.lit(9999)).alias("n"))
    order = [F.col("n").cast("string")]
    write_sorted_text(df, f"{scratch}/out", "genre_tab_count", order, 6)
    parts = sorted(f for f in os.listdir(f"{scratch}/out") if f.startswith("part"))
    texts = [open(f"{scratch}/out/{f}", encoding="utf-8").read().splitlines() for f in parts]
    joined = [line for text in texts for line in text]
    assert joined == sorted(joined) and len(joined) == 5000
    assert len(parts) == 6 and max(map(len, texts)) < 2500
    assert [(r.pos, r.line) for r in read_sorted_text(spark, f"{scratch}/out").orderBy("pos").collect()] == [
        (k + 1, line) for k, line in enumerate(joined)
    ]
    with pytest.raises(Exception, match="(?i)exist"):
        write_sorted_text(df, f"{scratch}/out", "genre_tab_count", order, 6)
    write_sorted_text(df.limit(3), f"{scratch}/out", "genre_tab_count", order, 2, mode="overwrite")
    assert read_sorted_text(spark, f"{scratch}/out").count() == 3


def test_resent_events_pass_once_after_a_restart(spark, scratch):
    nan = float("nan")
    first = [(1, 1, 3.0, START), (1, 1, 3.0, START), (1, 1, None, None), (2, 1, nan, START), (2, 1, 0.0, START)]
    later = [(1, 1, 3.0, START), (1, 1, None, None), (2, 1, nan, START), (2, 1, -0.0, START), (1, 1, 3.0, START + timedelta(days=400))]
    for name, rows in (("a", first), ("b", later)):
        spark.createDataFrame(rows, RATING).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        out = ratings_once_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/state")
        assert spark.read.parquet(out).count() == {"a": 4, "b": 5}[name]
