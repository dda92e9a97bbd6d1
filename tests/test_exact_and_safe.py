"""Exact products at the limits of 64 bits, merges that were stopped, dense matrix rows, and file names as written."""

from __future__ import annotations

import pytest
from tessera.operators.relational import product_by
from tessera.plans.movies import latest_ratings, upsert_latest_ratings
from tessera.sources.lines import read_lines

LEAST = -(2**63)


def products(spark, values):
    rows = spark.createDataFrame([("k", v) for v in values], "k string, v long")
    return [r.v for r in product_by(rows, "k", "v").collect()]


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([LEAST], LEAST),
        ([LEAST, 1, 1], LEAST),
        ([-2] * 63, LEAST),
        ([2**31, -(2**32)], LEAST),
        ([3037000499, 3037000499], 3037000499**2),
        ([LEAST, LEAST, 0], 0),
        ([None, -7], -7),
        ([None], None),
    ],
)
def test_products_keep_every_digit(spark, values, expected):
    assert products(spark, values) == [expected]


@pytest.mark.parametrize("values", [[2] * 63, [LEAST, -1], [LEAST, 2], [LEAST, LEAST], [3] * 5000])
def test_products_beyond_64_bits_fail(spark, values):
    with pytest.raises(Exception, match="64-bit range"):
        products(spark, values)


def test_products_of_null_keys_and_without_doubles(spark):
    rows = spark.createDataFrame([(None, 5), (None, 5), ("a", 2)], "k string, v long")
    result = product_by(rows, "k", "v")
    assert {tuple(r) for r in result.collect()} == {(None, 25), ("a", 2)}
    assert "double" not in result._jdf.queryExecution().toString()


def test_a_stopped_merge_leaves_the_table_as_it_was(spark, tmp_path):
    schema = "user_id long, movie_id long, rating double, rated_at timestamp_ntz"
    table = str(tmp_path / "latest")
    first = spark.createDataFrame([(1, 1, 3.0, None), (1, 1, 2.0, None)], schema)
    assert [r.rating for r in upsert_latest_ratings(spark, first, table).collect()] == [3.0]
    broken = first.selectExpr("user_id", "movie_id", "double(raise_error('stop')) AS rating", "rated_at")
    with pytest.raises(Exception, match="stop"):
        upsert_latest_ratings(spark, broken, table)
    more = spark.createDataFrame([(2, 1, None, None)], schema)
    merged = upsert_latest_ratings(spark, more, table)
    assert sorted((r.user_id, r.rating) for r in merged.collect()) == [(1, 3.0), (2, None)]


def test_a_folder_with_other_files_is_no_table(spark, tmp_path):
    (tmp_path / "part-0.parquet").write_bytes(b"")
    rows = spark.createDataFrame([(1, 1, 3.0, None)], "user_id long, movie_id long, rating double, rated_at timestamp")
    with pytest.raises(ValueError, match="no versions"):
        upsert_latest_ratings(spark, rows, str(tmp_path))


def test_latest_ratings_need_no_sort(spark):
    rows = spark.createDataFrame([(1, 1, 3.0, None)], "user_id long, movie_id long, rating double, rated_at timestamp")
    assert "SortAggregate" not in latest_ratings(rows)._jdf.queryExecution().executedPlan().toString()


def test_file_names_come_back_as_written(spark, tmp_path):
    folder = tmp_path / "in put+%41"
    folder.mkdir()
    for name in ("a#b %1.txt", "c+d.txt", "é.txt"):
        (folder / name).write_text("x\ny\n", encoding="utf-8")
    got = sorted((r.path, r.file_name, r.line_no) for r in read_lines(spark, str(folder)).collect())
    assert got == sorted((n, n, k) for n in ("a#b %1.txt", "c+d.txt", "é.txt") for k in (1, 2))


def test_checkpointed_rows_leave_no_shuffle_files(spark):
    import time

    from tessera.session import checkpointed

    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files() -> set[str]:
        files = disk.getAllFiles()
        names = (files.apply(k).getName() for k in range(files.size()))
        return {name for name in names if name.startswith("shuffle_")}

    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, usual = shuffle_files(), spark.conf.get(setting)
    summed = spark.range(1000).selectExpr("id % 10 AS k", "id").groupBy("k").sum("id")
    kept = checkpointed(summed)
    for _ in range(50):  # they are deleted in the background
        left = shuffle_files() - before
        if not left:
            break
        time.sleep(0.1)
    assert not left and spark.conf.get(setting) == usual
    assert sorted(kept.collect()) == sorted(summed.collect()) and kept.count() == 10
