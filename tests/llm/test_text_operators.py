"""Every text operator on small invented rows, against plain Python, with nulls, repeats and clashing columns."""

from __future__ import annotations

import os
import re
import time
import zlib
from itertools import product
from math import exp
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import (
    curve_shards,
    language_id,
    license_scan,
    main_text,
    mixing,
    near_duplicates,
    packing,
    page_samples,
    quality_rules,
    url_rules,
    winnowing,
)
from tessera.llm.columns import quantile_edges, range_code

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, size long, rule string"


@pytest.fixture(scope="module")
def rows():
    """Invented documents: ordinary, copied, edited, very long, blank, empty and null ones, with repeated rows."""
    rng = Random(3)
    words = ["".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(2, 9))) for _ in range(900)]
    texts = [" ".join(rng.choices(words, k=rng.randint(30, 300))) + ".\nEnd, of text" for _ in range(40)]
    edited = texts[0].split(" ")
    edited[5] = "changed"
    texts += [texts[0], texts[0], " ".join(edited), " ".join(rng.choices(words, k=9000)), "x" * 700, " \n\t ", "", None]
    texts += ["Überall «größe» 漢字 don't <|endoftext|> a\0b 12", "one two"]
    found = [(k, t, "en", f"s{k % 3}" if k % 7 else None, 0, None, 1, "r") for k, t in enumerate(texts)]
    return [*found, found[1], found[1], (None, "no id " * 30, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_codes_of_a_range(spark):
    values = spark.range(100)
    edges = quantile_edges(values, "id", 7)
    got = values.select("id", range_code(F.col("id"), edges).alias("c")).collect()
    assert all(r.c == sum(e <= r.id for e in edges) for r in got)


@pytest.mark.parametrize("dims", [2, 3])
def test_neighbours_on_the_curve_touch(spark, dims):
    cells = spark.range(8**dims).select(*[F.expr(f"(id div {8**k}) % 8").alias(f"x{k}") for k in range(dims)])
    placed = cells.withColumn("h", curve_shards.hilbert_index([F.col(c) for c in cells.columns], 3))
    got = sorted((r.h, tuple(r[:dims])) for r in placed.collect())
    assert [h for h, _ in got] == list(range(8**dims))
    assert all(sum(abs(a - b) for a, b in zip(x, y, strict=True)) == 1 for (_, x), (_, y) in zip(got, got[1:]))


def test_shards_hold_equal_rows(docs, nothing, rows):
    got = curve_shards.curve_shards(docs, 8, ["source", "lang"], ["size"], ["doc_id"]).collect()
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(got) == len(rows) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert curve_shards.curve_shards(nothing, 8, ["source"], ["size"]).count() == 0


def test_swap_or_not_permutes(spark):
    for n in (1, 2, 7, 100):
        ids = spark.range(n).select(mixing.permuted_index(F.col("id"), F.lit(n), [F.lit("k")]).alias("p"))
        assert sorted(r.p for r in ids.collect()) == list(range(n))


def test_targets_are_capped_and_reshared(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 500), (None, 90)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got["a"] == 30 and got[None] == 270
    assert got["b"] == pytest.approx(2 * got["c"]) and sum(got.values()) == pytest.approx(1600)


def test_mixed_documents_keep_their_words(docs, nothing, rows):
    got = mixing.mixed_documents(docs, block_words=16).collect()
    texts = {}
    for r in rows:
        texts.setdefault(r[0], (r[1] or "").split())
    assert got and {r.doc_id for r in got} <= texts.keys()
    for r in got:
        rest = iter(texts[r.doc_id])
        assert r.text.split() and all(w in rest for w in re.split(r"[ \t\n]+", r.text.strip()))
    assert mixing.mixed_documents(nothing).count() == 0


def test_winnowing_keeps_the_rightmost_least_hash(docs):
    kept = docs.select("text", winnowing.kept_places(winnowing.winnow("text", 1, 4)).alias("k")).collect()
    for r in kept:
        tokens = [p for w in re.findall(r"[^\x20\x09-\x0D]+", r.text or "") for p in re.findall(r"(?s).{1,32}", w)]
        places = [p.position for p in r.k]
        assert places == sorted(places) and (not tokens) == (not places)
        if len(tokens) >= 4:  # every window of four has a kept hash
            assert places[0] < 4 and places[-1] >= len(tokens) - 4 and all(b - a <= 4 for a, b in zip(places, places[1:]))


def test_licences_in_odd_places(spark):
    texts = ["Under the MIT License, cc BY-NC", "mit license under the", None, "x apache license, version 2.0 cc by nc"]
    texts.append("permission is hereby granted free of charge to any one getting a copy of this software")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = license_scan.scan_licences(docs, (*license_scan.PHRASES, *license_scan.NOTICES)).orderBy("doc_id").collect()
    assert [sorted((p.template, p.start) for p in r.places) for r in got] == [[(0, 0), (2, 4)], [], [], [(1, 1), (2, 6)], [(10, 0)]]


def test_licences_of_file_headers(spark):
    gpl = "under the terms of the GNU {}General Public License as published by\n * the Free Software Foundation{} version {}"
    texts = {
        gpl.format("", ", either", "3 of the License, or"): {"gpl-3"},
        gpl.format("", "; either", "2 of the License, or"): {"gpl-2"},
        gpl.format("", ";", "2."): {"gpl-2"},
        gpl.format("Lesser ", "; either", "3 of"): {"lgpl"},
        gpl.format("Affero ", ", either", "3 of"): {"agpl-3"},
        "# the terms of the Mozilla Public\n# License, v. 2.0. If a copy of the MPL was not distributed with": {"mpl-2"},
        "Mozilla Public License, v. 2.0": {"mpl-2"},
        "Mozilla Public License, v. 1.1": set(),
    }
    templates = (*license_scan.PHRASES, *license_scan.NOTICES)
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    got = license_scan.scan_licences(docs, templates).select("text", "places").collect()
    assert {r.text: {templates[p.template].label for p in r.places} for r in got} == texts


def test_counts_match_plain_python(docs):
    for r in quality_rules.with_counts(docs).collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        grams = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        inside = {j for k, g in enumerate(grams) if grams.count(g) > 1 for j in range(k, k + 8)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(inside))


def test_repeats_are_counted_as_written(spark):
    line = "one two three four five six seven eight"
    texts = spark.createDataFrame([(f"{line}\n{line.upper()}",), (f"{line}\n{line}",)], "text string")
    got = {r.text: r.n_repeat_words for r in quality_rules.with_counts(texts).collect()}
    assert got == {f"{line}\n{line.upper()}": 0, f"{line}\n{line}": 16}


def test_languages_on_unseen_text(spark, mid_dir, docs):
    stored = spark.read.parquet(os.path.join(mid_dir, "documents.parquet"))
    network = language_id.fit_languages(stored.where(~language_id.held_out("doc_id")), max_docs=600)
    unseen = language_id.with_language(stored.where(language_id.held_out("doc_id")), network)
    assert unseen.where("lang = lang_pred").count() > 0.95 * unseen.count()
    odd = {r.text: r for r in language_id.with_language(docs, network).collect()}
    assert {odd[t].lang_pred for t in (None, "", " \n\t ")} == {"und"} and odd[None].score == 0


def test_copies_share_a_class(docs, nothing, rows):
    got = {r.doc_id: r.class_id for r in near_duplicates.document_classes(docs).collect()}
    assert got[0] == got[40] == got[41] == got[42] == 0
    assert all(got[k] == k for k in range(1, 40))
    kept = near_duplicates.without_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id < 43").collect()) == list(range(40))
    assert near_duplicates.document_classes(nothing).count() == 0


def test_near_copies_in_a_crowd_that_shares_a_passage(spark):
    rng = Random(5)

    def words(n):
        return [f"w{rng.randrange(10**9)}" for _ in range(n)]

    passage, texts = words(320), []
    for _ in range(200):  # two texts that share more with each other than the passage that all have
        both = words(24)
        texts += [" ".join(passage + both + words(20)) for _ in range(2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    alike = near_duplicates.similarity(spark, near_duplicates.shingle_weights(docs), "x", "y") >= 0.8
    pairs = spark.createDataFrame([(texts[k], texts[k + 1], k % 2 == 0) for k in range(399)], "x string, y string, copy boolean")
    assert pairs.where(alike != F.col("copy")).count() == 0
    got = {r.doc_id: r.class_id for r in near_duplicates.document_classes(docs).collect()}
    assert got == {k: k - k % 2 for k in range(len(texts))}


def test_pairs_of_a_crowd_are_all_found(spark):
    """Made-up picks: 120 nodes share 50 of 80 picks, and some share 12 more; every such pair is found, across classes only."""
    rng = Random(3)
    common = [rng.randrange(2**31) for _ in range(50)]
    groups = [[rng.randrange(2**31) for _ in range(12)] for _ in range(12)]
    rows = [(k, k // 24, common + groups[k % 12] + [rng.randrange(2**31) for _ in range(18)]) for k in range(120)]
    nodes = spark.createDataFrame(rows, "node long, class long, picks array<int>")
    for least in (62, 50):
        found = {tuple(r) for r in near_duplicates.agreeing_pairs(nodes, least).collect()}
        agree = lambda x, y: sum(p == q for p, q in zip(x[2], y[2])) >= least
        expected = {(x[0], y[0]) for x in rows for y in rows if x[0] < y[0] and x[1] != y[1] and agree(x, y)}
        assert expected and expected <= found
        assert all(a // 24 != b // 24 for a, b in found)


def test_texts_of_a_crowd_are_compared_block_by_block(spark, monkeypatch):
    """Made-up texts with one base and some words changed: the links are those of comparing every pair."""
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 9)
    monkeypatch.setattr(near_duplicates, "COLUMNS", 50)
    rng = Random(5)
    base = [f"w{k % 70}" for k in range(150)]  # most of its shingles come twice or more
    texts = []
    for k in range(40):
        words = list(base)
        for at in rng.sample(range(150), k % 8):
            words[at] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "node long, text string")
    weights = near_duplicates.shingle_weights(docs)
    crowd = docs.withColumn("class", F.col("node")).withColumn("picks", near_duplicates.signature(docs, weights))
    found = {tuple(r) for r in near_duplicates.agreeing_pairs(crowd, 0, weights).collect()}
    pairs = docs.toDF("a", "x").crossJoin(docs.toDF("b", "y")).where("a < b")
    alike = pairs.where(near_duplicates.similarity(spark, weights, "x", "y") >= near_duplicates.THRESHOLD)
    expected = {tuple(r) for r in alike.select("a", "b").collect()}
    assert 0 < len(expected) < 780
    assert found == expected


def test_texts_are_picked_by_digest(spark):
    texts = spark.range(5000).select(F.unhex(F.sha2(F.col("id").cast("string"), 256)).alias("digest"), "id")
    wanted = texts.where("id % 50 = 0").select(F.col("digest").alias("_digest"))
    got = {r.id for r in near_duplicates.with_digest_among(texts, wanted).collect()}
    assert got >= set(range(0, 5000, 50)) and len(got) < 110
    assert near_duplicates.with_digest_among(texts, wanted.limit(0)).count() == 0


def test_packed_ids_are_the_tokenizers(docs, nothing, rows):
    from tokenizers import Tokenizer

    definition = packing.read_tokenizer()
    tokenizer = Tokenizer.from_str(definition)
    texts = {r[0]: r[1] or "" for r in rows}
    got = packing.pack_documents(docs, definition, sequence=256).collect()
    filled = {}
    for r in got:
        ids = [*tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids, 2]
        part = b"".join(i.to_bytes(4, "little") for i in ids[r.start : r.start + r.length])
        assert (r.ids_crc32, r.doc_tokens) == (zlib.crc32(part), len(ids))
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in filled.values():
        ends = [0, *[a + n for a, n in sorted(parts)]]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 256
    assert packing.pack_documents(nothing, definition).count() == 0


def test_main_text_of_an_unseen_layout(spark):
    model = main_text.train(page_samples.labelled_pages())
    html = (
        "<body><nav><a href=/>Home</a></nav><div class=content><h1>Title &amp; more</h1><p>First <b>bold<p>Second&nbsp; part"
        "<div class=advert><p>Buy now</p></div></div><div id=comments><p>A comment, and a long one at that.</p></div>"
        "<footer>Us</footer><script>'</p>'</script></body>"
    )
    pages = spark.createDataFrame([(1, html, 5), (2, None, 5), (3, "", 5), (4, "<p <b", 5)], "id int, html string, text int")
    got = [r.text for r in main_text.with_main_text(pages, model).orderBy("id").collect()]
    assert got[:3] == ["Title & more\nFirst bold\nSecond part", "", ""]


def test_main_text_of_blogs_tables_and_plain_text():
    """Invented pages: comments marked up as articles, a page laid out as a table, text without tags."""
    model = main_text.train(page_samples.labelled_pages())
    text = "The text of this page, which goes on for a while and says several things about the subject."
    comment = f'<li class="comment"><article class="comment-body"><div class="comment-content"><p>{text}</p></div></article></li>'
    blog = f'<main><article class="post"><h1>Title</h1><p>{text}</p></article><div id="comments"><ol>{comment}</ol></div></main>'
    assert main_text.main_text(f"<body>{blog}</body>", model) == f"Title\n{text}"
    table = f'<table><tr><td><a href="/">Home</a></td><td><h1>Title</h1><p>{text}</p></td></tr></table>'
    assert main_text.main_text(f"<body>{table}</body>", model) == f"Title\n{text}"
    assert main_text.main_text("No tags, 1 < 2 &amp;\n so on", model) == "No tags, 1 < 2 & so on"


@pytest.mark.parametrize("part", ["<a ", "<div>", "<p><b>", "<td><i>", "<!--", "<script ", "<a '\"", "<b></i>"])
def test_main_text_of_long_bad_pages_takes_linear_time(part):
    model = main_text.train(page_samples.labelled_pages(30))
    start = time.process_time()
    main_text.main_text(part * (1_000_000 // len(part)), model)
    assert time.process_time() - start < 30


def test_marginals_equal_the_sum_over_all_labelings():
    model = main_text.train(page_samples.labelled_pages(60))
    page = main_text.parse_page('<body><nav><a class=x href=/>Home</a></nav><article><p>Some text</p></article></body>')
    odds = [sum(model.odds.get(f, 0.0) for f in features) for features in page.features]
    odds[0] -= 5.0
    moves = {(0, 0): model.stays_out, (0, 1): 1 - model.stays_out, (1, 1): model.stays_in, (1, 0): 1 - model.stays_in}
    total, inside = 0.0, [0.0] * len(odds)
    for labels in product((0, 1), repeat=len(odds)):
        weight = exp(sum(o for o, on in zip(odds, labels, strict=True) if on))
        for k in range(1, len(odds)):
            weight *= moves[labels[page.parents[k]], labels[k]]
        total += weight
        inside = [x + weight * on for x, on in zip(inside, labels, strict=True)]
    assert main_text.marginals(page, model) == pytest.approx([x / total for x in inside])


def test_special_tokens_keep_their_case():
    from tokenizers import Tokenizer

    definition = packing.read_tokenizer()
    encoder, tokenizer = packing.WordEncoder(definition), Tokenizer.from_str(definition)
    for text in ("end <|endoftext|> here", "END <|ENDOFTEXT|> here", "a<|EndOfText|>b <B> <b>"):
        data = np.frombuffer(text.encode(), np.uint8)
        ids, _ = encoder.encode(data, np.array([0, len(data)]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_languages_without_anything_to_learn_from(nothing, docs):
    assert language_id.fit_languages(nothing) is None
    assert language_id.fit_languages(docs.where("text is null")) is None
    assert {r.lang_pred for r in language_id.with_language(docs, None).collect()} == {"und"}


def test_mix_does_not_depend_on_the_order_of_rows(spark, mid_dir, scratch):
    docs = spark.read.parquet(os.path.join(mid_dir, "documents.parquet"))
    results = []
    for n in (1, 7):
        docs.repartition(n, F.rand(n)).write.parquet(f"{scratch}/{n}/documents.parquet")
        results.append({r.doc_id: r for r in mixing.source_mix_query(spark, f"{scratch}/{n}").collect()})
    assert results[0] == results[1]
    assert all((r.taken > 0) == (len(r.shards) > 0) for r in results[0].values())


def test_classes_hold_all_similar_pairs(spark, mid_dir):
    """Every pair of 400 stored texts at or above the threshold shares a class; the pairs are made for the test."""
    docs = spark.read.parquet(os.path.join(mid_dir, "documents.parquet")).select("doc_id", "text").orderBy("doc_id").limit(400)
    docs = docs.checkpoint()
    x, y = docs.toDF("a", "x"), docs.toDF("b", "y")
    alike = near_duplicates.similarity(spark, near_duplicates.shingle_weights(docs), "x", "y") >= 0.8
    pairs = x.join(y, F.col("a") < F.col("b")).repartition(8).where(alike).select("a", "b").collect()
    got = {r.doc_id: r.class_id for r in near_duplicates.document_classes(docs).collect()}
    assert len(pairs) > 10 and all(got[p.a] == got[p.b] for p in pairs)


def test_columns_named_like_those_of_the_deduplication(spark):
    docs = spark.createDataFrame([(1, "a b", 7, "x"), (2, "a b", 8, "y")], "doc_id long, text string, _id long, digest string")
    assert near_duplicates.without_duplicates(docs).collect() == [(1, "a b", 7, "x")]


def test_longest_rule_of_a_url(spark):
    urls = [None, "no scheme", "http://", "HTTPS://WWW.Example.com/en/x?y#z", "http://a.example.com/en/", "http://b.net/es/1"]
    urls += ["http://b.net/es", "http://notexample.com/en/", "http://example.org/en/", *["http://b.net/fr/1"] * 30]
    pages = spark.createDataFrame(list(enumerate(urls)), "id int, url string")
    got = [r.rule for r in url_rules.judged_urls(pages, url_rules.RULES).orderBy("id").collect()]
    assert got[:9] == [None, None, None, "www.example.com/en/", "example.com/en/", "net/es/", None, "com/", None]
    assert set(got[9:]) == {"net/fr/"}


def test_texts_of_many_pairs_with_one_end_are_dealt_to_several_tasks(spark):
    from collections import Counter

    from tessera.llm.near_duplicates import PAIRS_AT_ONCE, with_both_texts

    n = 20 * PAIRS_AT_ONCE
    texts = spark.range(n + 1).selectExpr("id AS node", "concat('text ', id) AS text")
    pairs = spark.range(n).selectExpr("id AS a", f"{n}L AS b").unionByName(spark.sql("SELECT 1L AS a, 2L AS b"))
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows = with_both_texts(pairs, texts).selectExpr("*", "spark_partition_id() AS task").collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted((r.a, r.b) for r in rows) == sorted([(k, n) for k in range(n)] + [(1, 2)])
    assert all(r.text_a == f"text {r.a}" and r.text_b == f"text {r.b}" for r in rows)
    assert max(Counter(r.task for r in rows).values()) < n / 2
