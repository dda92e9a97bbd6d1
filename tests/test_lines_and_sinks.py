"""Reading text folders with exact line numbers, and writing text output safely."""

from __future__ import annotations

import os

import pytest

from tessera.sources.lines import assign_relations, read_lines
from tessera.sources.sinks import read_text_lines, write_text


def write_file(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(lines) + "\n")


def test_line_numbers_are_exact_across_file_splits(spark, scratch):
    # invented lines of varied length; small splits force each file into many pieces
    big = [f"line {i} " + "x" * (i % 37) for i in range(1, 3001)]
    small = ["", "  blank around  ", "\ttab", "été", ""]
    write_file(os.path.join(scratch, "in", "a", "big.txt"), big)
    write_file(os.path.join(scratch, "in", "b", "small.txt"), small)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_lines(spark, os.path.join(scratch, "in")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in got:
        by_file.setdefault(r.path, {})[r.line_no] = r.value
    assert by_file["a/big.txt"] == {i + 1: v for i, v in enumerate(big)}
    assert by_file["b/small.txt"] == {i + 1: v for i, v in enumerate(small)}
    assert {r.file_name for r in got} == {"big.txt", "small.txt"}


def test_relation_rules_by_file_name(spark):
    lines = spark.createDataFrame(
        [("d/movies.dat", "movies.dat", 1, "x"), ("d/ratings.dat", "ratings.dat", 1, "y"),
         ("d/relation_a", "relation_a", 1, "z"), ("d/matrix_c", "matrix_c", 1, "0 0 1"),
         ("d/matrix_a", "matrix_a", 1, "0 0 1")],
        "path string, file_name string, line_no long, value string",
    )
    got = sorted(tuple(r) for r in assign_relations(lines).collect())
    assert ("matrices", "a", "d/matrix_a", 1) in got
    assert not any(r[0] == "matrices" and r[2] == "d/matrix_c" for r in got)
    assert sum(1 for r in got if r[0] == "movies_ratings") == 5
    assert ("products_codes", "products", "d/relation_a", 1) in got


def test_sink_refuses_existing_folder_and_overwrite_replaces(spark, scratch):
    out = os.path.join(scratch, "out")
    first = spark.createDataFrame([(0, 0, 1), (10, 0, 2)], "i long, j long, v long")
    write_text(first, out, "cell_tab_value")
    with pytest.raises(Exception):
        write_text(first, out, "cell_tab_value")
    second = spark.createDataFrame([(2, 0, None)], "i long, j long, v long")
    write_text(second, out, "cell_tab_value", mode="overwrite")
    assert [r.line for r in read_text_lines(spark, out).collect()] == ["2,0\t"]
    assert not [f for f in os.listdir(out) if f.startswith("_temporary")]


def test_rerun_after_a_stopped_run_leaves_one_complete_copy(spark, small_dir, scratch):
    from tessera.plans.movies import genre_counts_query, run_genre_counts

    out = os.path.join(scratch, "genres")
    # what a stopped run can leave behind: a stray part file and uncommitted task output
    os.makedirs(os.path.join(out, "_temporary", "0"))
    write_file(os.path.join(out, "part-00000-stopped.txt"), ["stale\t1"])
    write_file(os.path.join(out, "_temporary", "0", "part-00001.txt"), ["half\t2"])
    run_genre_counts(spark, small_dir, out, mode="overwrite")
    expected = sorted(f"{r.genre}\t{r.n}" for r in genre_counts_query(spark, small_dir).collect())
    assert sorted(r.line for r in read_text_lines(spark, out).collect()) == expected
    run_genre_counts(spark, small_dir, out, mode="overwrite")
    assert sorted(r.line for r in read_text_lines(spark, out).collect()) == expected
    assert not os.path.exists(os.path.join(out, "_temporary"))


def test_refusing_layout_leaves_an_existing_folder_untouched(spark, small_dir, scratch):
    from tessera.plans.movies import run_genre_counts

    out = os.path.join(scratch, "space")
    run_genre_counts(spark, small_dir, out, layout="genre_space_count", mode="errorifexists")
    before = sorted(os.listdir(out))
    with pytest.raises(Exception):
        run_genre_counts(spark, small_dir, out, layout="genre_space_count", mode="errorifexists")
    assert sorted(os.listdir(out)) == before


def test_relative_and_uri_folders_give_the_same_paths(spark, scratch):
    write_file(os.path.join(scratch, "with space", "in", "a", "x.txt"), ["one", "two"])
    absolute = os.path.join(scratch, "with space", "in")
    expected = [("a/x.txt", "x.txt", 1, "one"), ("a/x.txt", "x.txt", 2, "two")]
    assert sorted(tuple(r) for r in read_lines(spark, absolute).collect()) == expected
    assert sorted(tuple(r) for r in read_lines(spark, "file://" + absolute).collect()) == expected
    relative = os.path.relpath(absolute)
    assert sorted(tuple(r) for r in read_lines(spark, relative).collect()) == expected
