"""Titles one typing slip apart, against comparing every pair."""

from __future__ import annotations

from itertools import combinations

import pytest

from tessera.operators.near_strings import one_slip_apart
from tessera.plans.movies import title_near_matches
from tessera.sources.tables import read_table


def one_slip(a: str, b: str) -> bool:
    if len(a) == len(b):
        differ = [k for k in range(len(a)) if a[k] != b[k]]
        if len(differ) == 2:
            i, j = differ
            return j == i + 1 and a[i] == b[j] and a[j] == b[i]
        return len(differ) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def all_pairs(strings: set[str]) -> set[tuple[str, str]]:
    return {tuple(sorted(p, key=str.encode)) for p in combinations(strings, 2) if one_slip(*p)}


def test_short_and_odd_strings(spark):
    # made-up strings: every one of up to three letters, accents, a character beyond 16 bits, repeats and a null
    letters = ["", "a", "b", "é", "\U0001f600"]
    strings = [x + y + z for x in letters for y in letters for z in letters]
    rows = [(s,) for s in [*strings, "Amber (1987)", "Amber (1978)", "Ember (1987)", "amber (1987)", None]]
    found = one_slip_apart(spark.createDataFrame(rows, "s string"), "s").collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == all_pairs({s for (s,) in rows if s is not None})


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_movie_titles(spark, request, folder):
    movies = read_table(spark, request.getfixturevalue(folder), "movies")
    carried = {}
    for r in movies.collect():
        if r.title is not None:
            carried.setdefault(r.title.strip("".join(map(chr, range(33)))), set()).add(r.movie_id)
    expected = {(a, b, len(carried[a] - {None}), len(carried[b] - {None})) for a, b in all_pairs(set(carried))}
    assert {tuple(r) for r in title_near_matches(movies).collect()} == expected


def test_forms_are_not_sent_through_the_driver(spark, mid_dir):
    # The stored list is small enough to be broadcast; all forms of its titles are many times as large.
    pairs = title_near_matches(read_table(spark, mid_dir, "movies"))
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
