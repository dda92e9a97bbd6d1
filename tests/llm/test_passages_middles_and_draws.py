"""Passage removal, fill-in-middle and resampling against plain Python, on small invented rows."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tessera.llm import fill_in_middle, repeated_passages, target_resampling

SCHEMA = "doc_id long, text string, n long, rank string, removed string, score double, _id string"
BLANKS = re.compile(r"[^\x20\x09-\x0D]+")
FOLDED = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Invented texts: copies, shared passages at odd places, repeats within a text, marks, blank, empty and null ones."""
    rng = Random(5)
    words = ["".join(rng.choices("abcdefgäß漢", k=rng.randint(1, 6))) for _ in range(400)]

    def prose(n: int) -> str:
        return "".join(w + rng.choice([" ", " ", " ", "\n", "\t ", " \n\n"]) for w in rng.choices(words, k=n))

    passage, short = prose(50), prose(19)
    found = [prose(rng.randint(1, 200)) for _ in range(40)]
    found += [prose(30) + passage + prose(30), passage, passage + prose(3) + passage, prose(5) + passage.upper()]
    found += [short + prose(40), short + prose(40), " ".join(["same"] * 60), found[3], found[3], prose(4000) + passage]
    found += ["\n\n\n", " ", "", None, "one line", "line\n", "holds <S> a mark\n" * 3, "a\r\nb\0c d\n" * 30, "x" * 5000]
    order = list(range(100, 100 + len(found)))
    rng.shuffle(order)
    return dict(zip(order, found, strict=True))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, 1, "r", "x", 0.5, "i") for k, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def stored(docs, tmp_path_factory, spark):
    folder = str(tmp_path_factory.mktemp("tables"))
    docs.select("doc_id", "text").write.parquet(f"{folder}/documents.parquet")
    target = [(1, "abc gfe ab ab"), (2, None), (3, "AB ß cd")]
    spark.createDataFrame(target, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_removal(texts: dict[int, str | None], window: int) -> dict[int, tuple[int, int, str]]:
    seen, result = set(), {}
    for doc_id in sorted(texts):
        words = BLANKS.findall(texts[doc_id] or "")
        gone = [False] * len(words)
        for k in range(len(words) - window + 1):
            run = tuple(words[k : k + window])
            if run in seen:
                gone[k : k + window] = [True] * window
            seen.add(run)
        kept = [w for w, g in zip(words, gone, strict=True) if not g]
        result[doc_id] = (len(words), sum(gone), sha(" ".join(kept)))
    return result


def test_passages_that_occur_earlier_are_removed(spark, stored, texts):
    got = {r[0]: tuple(r[1:]) for r in repeated_passages.passage_removal_query(spark, stored).collect()}
    assert got == plain_removal(texts, 20)
    assert sum(n for _, n, _ in got.values()) > 300


@pytest.mark.parametrize(("window", "part_bytes"), [(3, 500), (7, 10**9)])
def test_removed_runs_are_maximal_for_any_grouping(docs, texts, window, part_bytes, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SETTLED_AT_ONCE", 700)
    rows = repeated_passages.without_repeated_passages(docs, window, part_bytes).collect()
    wanted = plain_removal(texts, window)
    for r in rows:
        words = BLANKS.findall(texts[r.doc_id] or "")
        runs = [(x.start, x.end) for x in r.removed]
        kept = [w for k, w in enumerate(words) if not any(a <= k < b for a, b in runs)]
        assert (len(words), sum(b - a for a, b in runs), sha(" ".join(kept))) == wanted[r.doc_id]
        assert r.text == " ".join(kept) and r.rank == "r"
        assert all(b < a for (_, b), (a, _) in zip(runs, runs[1:], strict=False))
    assert len(rows) == len(texts)


def test_rows_that_share_an_id_keep_their_passages(spark):
    text = " ".join(map(str, range(30)))
    rows = [(1, text), (1, text), (None, text), (None, text), (None, "own " + text)]
    got = repeated_passages.without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.text) for r in got.collect()) == [(0, ""), (0, ""), (0, "own"), (1, text), (1, text)]


def plain_middle(doc_id: int, text: str | None) -> tuple:
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    h = [int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, sha(text), sha(text)
    form = "spm" if h[3] % 100 < 50 else "psm"
    output = f"<P>{prefix}<S>{suffix}<M>{middle}" if form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), form, len(prefix), len(middle), sha(output), sha(text)


def test_middles_are_cut_at_lines_and_restored(spark, stored, texts):
    got = {r[0]: tuple(r[1:]) for r in fill_in_middle.document_middles_query(spark, stored).collect()}
    assert got == {k: plain_middle(k, t) for k, t in texts.items()}
    assert {"plain", "psm", "spm"} == {form for _, form, *_ in got.values()}


def test_middle_of_a_very_long_text(spark):
    lines = "".join(f"{k}\n" for k in range(300_000)) + "end"
    docs = spark.createDataFrame([(k, lines) for k in range(3)], "doc_id long, text string")
    cut = fill_in_middle.fill_in_middle(docs)
    rows = cut.select("n", "form", (fill_in_middle.restored("output", "form") == F.col("text")).alias("same")).collect()
    assert all(r.n == 300_001 and r.form != "plain" and r.same for r in rows)


def test_share_of_rearranged_documents(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("a\nb\nc").alias("text"))
    forms = Counter(r.form for r in fill_in_middle.fill_in_middle(docs, percent=40, suffix_first_percent=25).collect())
    assert abs(forms["plain"] - 1200) < 120 and abs(forms["spm"] - 200) < 60


def plain_draw(texts: dict[int, str | None], target: list[str | None], percent: int) -> dict[int, tuple]:
    def features(text: str | None) -> list[int]:
        folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        return [zlib.crc32(w.encode()) % 10_000 for w in FOLDED.findall(folded)]

    own = {k: features(t) for k, t in texts.items()}
    s, t = Counter(b for f in own.values() for b in f), Counter(b for x in target for b in features(x))
    n_s, n_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (n_s + 10_000) / ((s[b] + 1) * (n_t + 10_000))))
    result = {}
    for k, found in own.items():
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{k}".encode()).hexdigest()[:8], 16)
        result[k] = (len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    able = sorted((-v[2], k) for k, v in result.items() if v[0] >= 20)
    ranks = {k: n + 1 for n, (_, k) in enumerate(able[: percent * len(able) // 100])}
    return {k: (*v, ranks.get(k)) for k, v in result.items()}


TARGET = ["abc gfe ab ab", None, "AB ß cd"]


def test_draw_of_the_documents_nearest_to_the_target(spark, stored, texts):
    got = {r[0]: tuple(r[1:]) for r in target_resampling.document_resampling_query(spark, stored).collect()}
    assert got == plain_draw(texts, TARGET, 10)


def test_cutoff_by_medians_of_medians(spark, docs, texts):
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    got = target_resampling.resample(docs, target, percent=45, last_keys=1)
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == plain_draw(texts, TARGET, 45)


@pytest.mark.parametrize("n", [1, 2, 250, 499, 500])
def test_nth_key_with_ties(spark, n):
    rng = Random(n)
    keys = [(rng.randint(-3, 3), rng.randint(0, 9)) for _ in range(500)]
    stored = spark.createDataFrame(keys, "a long, b long").repartition(4).checkpoint()
    assert target_resampling.nth_key(stored, n, last_keys=5) == sorted(keys)[n - 1]


def test_longer_runs_of_words(spark):
    words = F.array(*map(F.lit, ["a", "b", "c"]))
    got = spark.range(1).select(target_resampling.feature_buckets(words, 3).alias("x")).first().x
    assert got == [zlib.crc32(f.encode()) % 10_000 for f in ("a", "b", "c", "a b", "b c", "a b c")]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repeated_passages.without_repeated_passages(none).count() == 0
    assert fill_in_middle.fill_in_middle(none).count() == 0
    assert target_resampling.resample(none, none.select("text")).count() == 0
    one = spark.createDataFrame([(None, "w " * 30)], "doc_id long, text string")
    assert target_resampling.resample(one, none.select("text"), percent=100).first().rank == 1
