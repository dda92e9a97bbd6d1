"""End-to-end jobs from small hand-written text files to text output.

The input lines below are invented for the tests; the expected outputs were
worked out by hand from the job definitions.
"""

from __future__ import annotations

import os

import pytest

from tessera.plans.text_jobs import (
    run_genre_counts_text,
    run_text_pipeline_outputs,
    run_weekday_trips_lenient_text,
    run_weekday_trips_text,
)
from tessera.sources.sinks import read_text_lines

FILES = {
    "movies.dat": [
        "1::Alpha (1995)::Animation|Fantasy",
        "2::Beta: The Return (1996)::Adventure|Fantasy|Comedy",
        "3::Gamma, The (1997)::Comedy",
        "4::Delta (1998)::Fantasy",
    ],
    "ratings.dat": [
        "1::1::5::100",
        "2::1::4::101",
        "1::2::3::102",
        "2::2::4::103",
        "3::2::4::104",
        "1::3::5::105",
        "1::4::2::106",
        "1::9::5::107",
    ],
    "trips.csv": [
        "B001,1/1/2015,10,100",
        "B001,1/8/2015,5,50",
        "B001,01/02/2015,7,70",
        "B002,1/4/2015,3,30",
    ],
    "videos.txt": [
        "v1|u1|10|Music|200|1000|4.5",
        "v2|u2|11|Music|100|500|3.5",
        "v3|u3|12|Comedy|60|20|4.75",
        "v4|u4|13|News & Politics|30|5|2.0",
    ],
    "employees.txt": [
        "1|D1|3500000|ann",
        "2|D1|3499999|bo",
        " 3 | D2 | 5000000 | cy",
        "4|D2|4200000|di",
        "5|D3|1000000|ed",
    ],
    "relation_a": ["p1|100|K1", "p2|250|K1", "p3|75|K9"],
    "relation_b": ["K1|desk lamp", "K2|chair"],
    "matrix_a": ["0 0 1", "0 1 2", "1 0 3", "1 1 4"],
    "matrix_b": ["0 0 5", "0 1 6", "1 0 7", "1 1 8"],
}


@pytest.fixture()
def folder(scratch):
    root = os.path.join(scratch, "input", "p000")
    os.makedirs(root)
    for name, lines in FILES.items():
        with open(os.path.join(root, name), "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
    return os.path.join(scratch, "input")


def lines_of(spark, path):
    return sorted(r.line for r in read_text_lines(spark, path).collect())


def test_genre_counts_from_text(spark, folder, scratch):
    out = os.path.join(scratch, "genres")
    run_genre_counts_text(spark, folder, out, os.path.join(scratch, "bad"))
    assert lines_of(spark, out) == sorted(["Adventure\t1", "Animation\t1", "Comedy\t2", "Fantasy\t3"])


def test_weekday_trips_from_text(spark, folder, scratch):
    out = os.path.join(scratch, "trips")
    run_weekday_trips_text(spark, folder, out, os.path.join(scratch, "bad"))
    assert lines_of(spark, out) == sorted(["B001,FRI\t70,7", "B001,THR\t150,15", "B002,SUN\t30,3"])


def test_lenient_weekday_trips_from_text_and_refusal(spark, folder, scratch):
    out = os.path.join(scratch, "lenient")
    run_weekday_trips_lenient_text(spark, folder, out, os.path.join(scratch, "bad"))
    assert lines_of(spark, out) == sorted(["(B001,FRI,70,7)", "(B001,THR,150,15)", "(B002,SUN,30,3)"])
    with pytest.raises(Exception):
        run_weekday_trips_lenient_text(spark, folder, out, os.path.join(scratch, "bad2"))


def test_other_text_jobs(spark, folder, scratch):
    out = os.path.join(scratch, "out")
    run_text_pipeline_outputs(spark, folder, out)
    # top-k outputs are written in ascending order of their score
    top_movies = [r.line for r in read_text_lines(spark, f"{out}/top_rated_in_genre").collect()]
    assert top_movies[:2] == ["Delta (1998)\t2.0", "Beta: The Return (1996)\t3.6666666666666665"]
    assert top_movies[-1] == "Alpha (1995)\t4.5"
    categories = [r.line for r in read_text_lines(spark, f"{out}/top_categories").collect()]
    assert categories == ["News & Politics\t2.0", "Music\t4.0", "Comedy\t4.75"]
    assert lines_of(spark, f"{out}/high_earners") == sorted(["1|3500000\t", "3|5000000\t", "4|4200000\t"])
    earners = [r.line for r in read_text_lines(spark, f"{out}/top_earners").collect()]
    assert earners == ["1|D1|3500000|ann", "4|D2|4200000|di", "3|D2|5000000|cy"]
    assert lines_of(spark, f"{out}/product_descriptions") == sorted(
        ["p1\t100 desk lamp", "p2\t250 desk lamp", "p3\t75 "]
    )
    assert lines_of(spark, f"{out}/matrix_add") == sorted(["0,0\t6", "0,1\t8", "1,0\t10", "1,1\t12"])
    assert lines_of(spark, f"{out}/matrix_multiply") == sorted(["0,0\t19", "0,1\t22", "1,0\t43", "1,1\t50"])


def test_command_line_runs_a_top_k_job(spark, folder, scratch):
    from tessera.__main__ import main

    out = os.path.join(scratch, "cli_top")
    assert main(["top_rated_in_genre", folder, out, "2", "--quarantine", os.path.join(scratch, "q")]) == 0
    lines = [r.line for r in read_text_lines(spark, out).collect()]
    assert lines == ["Beta: The Return (1996)\t3.6666666666666665", "Alpha (1995)\t4.5"]


def test_every_text_job_runs(spark, folder, scratch):
    from tessera.plans.text_jobs import TEXT_JOBS, run_text_job

    for job in TEXT_JOBS:
        run_text_job(spark, job, folder, os.path.join(scratch, job))
    assert lines_of(spark, os.path.join(scratch, "genre_counts_space_layout")) == sorted(
        ["Adventure 1", "Animation 1", "Comedy 2", "Fantasy 3"]
    )
    assert lines_of(spark, os.path.join(scratch, "matrix_multiply")) == sorted(
        ["0,0\t19", "0,1\t22", "1,0\t43", "1,1\t50"]
    )


def test_trip_text_job_quarantines_or_fails_on_bad_lines(spark, scratch):
    from tessera.plans.text_jobs import run_text_job, run_weekday_trips_text

    root = os.path.join(scratch, "trips_in")
    os.makedirs(root)
    with open(os.path.join(root, "trips.csv"), "w", encoding="utf-8") as f:
        f.write("base,date,vehicles,trips\nB001,1/1/2015,10,100\nB001,2/30/2015,1,1\n")
    out, bad = os.path.join(scratch, "t_out"), os.path.join(scratch, "t_bad")
    run_weekday_trips_text(spark, root, out, bad)
    assert lines_of(spark, out) == ["B001,THR\t100,10"]
    reasons = sorted((r.line_no, r.reason) for r in spark.read.parquet(bad).collect())
    assert reasons == [(1, "bad vehicles"), (3, "invalid date")]
    with pytest.raises(Exception):
        run_text_job(spark, "weekday_trips", root, os.path.join(scratch, "t_fail"), on_bad="fail")


def test_command_line_fail_mode_stops_on_a_bad_line(spark, scratch):
    from tessera.__main__ import main

    root = os.path.join(scratch, "bad_staff")
    os.makedirs(root)
    # made-up staff lines, one with a salary that is not a number
    with open(os.path.join(root, "employees.txt"), "w", encoding="utf-8") as f:
        f.write("1|D1|4000000|ann\n2|D1|n/a|bo\n")
    out = os.path.join(scratch, "he")
    assert main(["high_earners", root, out]) == 0
    assert lines_of(spark, out) == ["1|4000000\t"]
    with pytest.raises(Exception):
        main(["high_earners", root, os.path.join(scratch, "he_fail"), "--fail"])
