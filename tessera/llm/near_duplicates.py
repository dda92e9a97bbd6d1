"""Near-duplicate documents by weighted min-hashing.

A document is a bag of five-word shingles weighted by how often it has
them (on a logarithmic scale) and by how few documents share them. Improved consistent weighted
sampling picks shingles so that two documents pick the same one with a
chance equal to their weighted Jaccard similarity. Documents that agree
on a band of picks are compared exactly, and those at or above the
threshold are linked; linked documents form a class.

In a band each document is compared with two others only, not with all. Where a crowd
shares a passage, its bands then hold several classes. These documents get narrower
bands, made of more picks each, of which fewer unlike documents agree on one; the comparison is repeated
there, between classes. That joins most of a crowd's copies at little cost. In the end every pair of a crowd that is
still in different classes and agrees on enough picks is compared, so no link is lost. For this a crowd is cut
into blocks, and each task compares the texts of two blocks; the pairs themselves are never stored or shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.columns import small_batches, text_or_empty
from tessera.llm.flat_text import find_words, gram_hashes, mixed, text_chunks, word_hashes
from tessera.operators.graph import connected_components
from tessera.session import checkpointed, ensure_checkpoint_dir
from tessera.sources.tables import read_table

SHINGLE = 5  # words
THRESHOLD = 0.8
WEIGHT_BITS = 18  # shingles are counted in 2 ** 18 classes by hash, so the counts have a fixed size
DRAWS = 8  # of every shingle, each into one of BINS bins
BINS = 10
# Rounds of bands, each as (picks in a band, number of bands): for all documents, then for those in crowds. Two
# documents of similarity 0.8 have a band in common with a chance above 0.999 in either round.
ROUNDS = (((4, 20),), ((8, 48), (12, 96)))
# Texts are compared if this share of their picks agrees; at similarity 0.8 it is below that once in 100,000.
LEAST_AGREEMENT = 0.6
BLOCK_TEXTS, BLOCK_BYTES = 1000, 1 << 22  # about as much of a crowd as is compared with as much again in one task
PAIRS_AT_ONCE = 200  # about as many texts are compared with one text in one task
COLUMNS = 2048  # shingles that are compared at once
FILTER_BITS = 24  # of the filter that picks the texts to be compared; it takes 2 MB, whatever the number of texts
RARE_SHARE = 0.001  # of all documents; shingles in fewer count as equally rare
_HASH_BITS = 52
_TEXTS = 1 << (64 - _HASH_BITS)  # that fit beside a hash in one number

_grid = np.linspace(1e-6, 40, 400_000)
_SPREAD = np.interp((np.arange(1 << 16) + 0.5) / (1 << 16), 1 - (1 + _grid) * np.exp(-_grid), _grid)  # Gamma(2, 1)
_SPREAD_LOG = np.log(_SPREAD)


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct shingles: text number, hash and count, in that order.

    A text of fewer than five words has one shingle of all of them; one without words has none.
    """
    words = find_words(data, offsets)
    hashes = word_hashes(data, words)
    grams = gram_hashes(hashes, SHINGLE)
    text = words.text[: len(grams)]
    whole = text == words.text[SHINGLE - 1 :][: len(grams)]
    n_words = np.bincount(words.text, minlength=len(offsets) - 1)
    first = np.cumsum(n_words) - n_words
    short = np.flatnonzero((n_words > 0) & (n_words < SHINGLE))
    folded = [gram_hashes(hashes[first[k] : first[k] + n_words[k]], int(n_words[k]))[0] for k in short]
    text = np.concatenate([text[whole], short]).astype(np.uint64)
    value = np.concatenate([grams[whole], np.array(folded, np.uint64)])
    keys = np.sort((text << np.uint64(_HASH_BITS)) | (value >> np.uint64(64 - _HASH_BITS)))
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.append(new, len(keys)))
    keys = keys[new]
    return (keys >> np.uint64(_HASH_BITS)).astype(np.int64), keys & np.uint64((1 << _HASH_BITS) - 1), counts


def small_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``text_chunks`` of at most as many texts as ``shingles`` can number."""
    for at in range(0, len(texts), _TEXTS):
        for first, data, offsets in text_chunks(texts.slice(at, _TEXTS)):
            yield at + first, data, offsets


def _class_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(_HASH_BITS - WEIGHT_BITS)).astype(np.int64)


def shingle_weights(docs: DataFrame, text: str = "text") -> np.ndarray:
    """The weight of each class of shingles, from the share of all documents that have it.

    Weights fall from 1.5 for shingles in at most ``RARE_SHARE`` of the documents to 1 for what every document has.
    The narrow range keeps large groups of copies, whose shingles are common, from hiding each other's edits. What a
    class gathers from rare shingles is a fixed share too and is taken off, so weights do not drift as a corpus grows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((1 << WEIGHT_BITS) + 1, np.int64)
        for batch in batches:
            found[-1] += batch.num_rows
            for _, data, offsets in small_chunks(batch.column(0)):
                _, hashes, _ = shingles(data, offsets)
                found[:-1] += np.bincount(_class_of(hashes), minlength=1 << WEIGHT_BITS)
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], ["class", "n"])

    counted = docs.select(text_or_empty(text).alias("text")).mapInArrow(count, "class long, n long")
    table = counted.groupBy("class").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros((1 << WEIGHT_BITS) + 1)
    found[table["class"].to_numpy()] = table["n"].to_numpy()
    n_docs = max(found[-1], 2)
    share = (found[:-1] - np.median(found[:-1])) / n_docs
    return 1 + 0.5 * np.log(np.clip(share, RARE_SHARE, 1)) / np.log(RARE_SHARE)


def picks(text: np.ndarray, hashes: np.ndarray, weights: np.ndarray, n_texts: int) -> np.ndarray:
    """Consistent weighted samples: one picked shingle for each text, draw and bin; 0 for texts without shingles."""
    none = np.uint64(0xFFFFFFFFFFFFFFFF)
    best = np.full((n_texts, DRAWS, BINS), none)
    flat, log_weight = best.reshape(-1), np.log(weights)
    for draw in range(DRAWS):
        seed = mixed(hashes + np.uint64((draw + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        spread = _SPREAD[(seed & np.uint64(0xFFFF)).astype(np.int64)]
        shift = ((seed >> np.uint64(32)) & np.uint64(0xFFFF)).astype(np.float64) / 65536
        level = np.floor(log_weight / spread + shift)
        cost = _SPREAD_LOG[((seed >> np.uint64(16)) & np.uint64(0xFFFF)).astype(np.int64)] - spread * (level - shift + 1)
        # The cost as an unsigned number of the same order, above an identity of shingle and level.
        bits = cost.astype(np.float32).view(np.int32).astype(np.int64)
        order = np.where(bits < 0, -1 - (bits & 0x7FFFFFFF), bits) + (1 << 31)
        identity = mixed(seed + level.astype(np.int64).astype(np.uint64)) >> np.uint64(32)
        place = (text * DRAWS + draw) * BINS + ((seed >> np.uint64(48)) % np.uint64(BINS)).astype(np.int64)
        np.minimum.at(flat, place, (order.astype(np.uint64) << np.uint64(32)) | identity)
    # An empty bin takes the pick of the next one that has any.
    filled = best.copy()
    for step in range(1, BINS):
        filled = np.where(filled == none, np.roll(best, -step, axis=2), filled)
    return np.where(filled == none, np.uint64(0), filled & np.uint64(0xFFFFFFFF))


def signature(docs: DataFrame, weights: np.ndarray) -> Column:
    """The text's picks as an array of ints, null for a text without words."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def signed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts, missing = [np.zeros((0, DRAWS * BINS), np.int32)], [np.zeros(0, bool)]
            for _, data, offsets in small_chunks(texts):
                text, hashes, times = shingles(data, offsets)
                n = len(offsets) - 1
                picked = picks(text, hashes, (1 + np.log(times)) * shared.value[_class_of(hashes)], n)
                parts.append(picked.reshape(n, -1).astype(np.uint32).view(np.int32))
                missing.append(np.bincount(text, minlength=n) == 0)
            values = np.concatenate(parts)
            at = pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1])
            lists = pa.ListArray.from_arrays(at, pa.array(values.reshape(-1)))
            yield pa.compute.if_else(pa.array(np.concatenate(missing)), pa.scalar(None, lists.type), lists)

    return F.arrow_udf(signed, "array<int>")(text_or_empty("text"))


def bands(picked: Column, shapes: tuple[tuple[int, int], ...]) -> Column:
    """Hashes of groups of picks, as an array: for each ``(width, n)``, ``n`` groups of ``width`` picks.

    Which picks form a group is the same for all texts. If the groups can share out all picks, they do.
    """
    found = []
    for width, n in shapes:
        chosen = np.random.default_rng(width)
        if width * n == DRAWS * BINS:
            places = chosen.permutation(DRAWS * BINS).reshape(n, width)
        else:
            places = np.array([chosen.choice(DRAWS * BINS, width, replace=False) for _ in range(n)])
        hashed = lambda row, k: F.xxhash64(k, F.transform(row, lambda place: F.get(picked, place)))
        found.append(F.transform(F.lit(places.tolist()), hashed))
    return F.concat(*found)


def similarity(spark: SparkSession, weights: np.ndarray, a: str, b: str) -> Column:
    """Exact weighted Jaccard similarity of two text columns' shingles."""
    shared = spark.sparkContext.broadcast(weights)

    def compared(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left, right in batches:
            found = np.zeros(len(left))
            for at in range(0, len(left), 256):
                sides = []
                for texts in (left.slice(at, 256), right.slice(at, 256)):
                    parts = [(first, *shingles(data, offsets)) for first, data, offsets in small_chunks(texts)]
                    text = np.concatenate([first + t for first, t, _, _ in parts]).astype(np.uint64)
                    hashes = np.concatenate([h for _, _, h, _ in parts])
                    weight = (1 + np.log(np.concatenate([n for *_, n in parts]))) * shared.value[_class_of(hashes)]
                    sides.append(((text << np.uint64(_HASH_BITS)) | hashes, weight))
                (x, wx), (y, wy) = sides
                _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
                n = min(256, len(left) - at)
                per_text = [
                    np.bincount((k >> np.uint64(_HASH_BITS)).astype(np.int64), w, n)
                    for k, w in ((x[i], np.minimum(wx[i], wy[j])), (x, wx), (y, wy))
                ]
                union = per_text[1] + per_text[2] - per_text[0]
                found[at : at + n] = np.divide(per_text[0], union, out=np.zeros(n), where=union > 0)
            yield pa.array(found)

    return F.arrow_udf(compared, "double")(F.col(a), F.col(b))


def candidate_pairs(banded: DataFrame, orders: int = 4) -> DataFrame:
    """``[a, b]``: each node of ``[node, class, band]`` with one of the first and one of the last class of its bands.

    Nodes of one class are not paired. A band of n nodes gives at most 2 n pairs, never all of them. The nodes
    of a class have only so many ``orders``, so bands with much the same nodes mostly give the same pairs.
    """
    member = F.struct("class", F.xxhash64("node", F.pmod("band", F.lit(orders))).alias("_draw"), "node")
    ends = banded.groupBy(F.col("band").alias("_band")).agg(F.min(member).alias("_low"), F.max(member).alias("_high"))
    met = banded.join(ends.where("_low.class < _high.class"), F.col("band") == F.col("_band"))
    pairs = met.select("node", "class", F.explode(F.array("_low", "_high")).alias("other")).where("class != other.class")
    a, b = F.least("node", "other.node"), F.greatest("node", "other.node")
    return pairs.select(a.alias("a"), b.alias("b")).distinct()


def crowded(banded: DataFrame) -> DataFrame:
    """``[node]`` of bands that hold nodes of different classes that may not have been compared."""
    held = banded.groupBy(F.col("band").alias("_band")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("class").alias("_low"), F.max("class").alias("_high")
    )
    # Of three nodes in a band, all have been compared.
    full = held.where("_n > 3 and _low < _high").select("_band")
    return banded.join(full, F.col("band") == F.col("_band")).select("node").distinct()


def crowds(banded: DataFrame) -> DataFrame:
    """``[node, class, crowd]``: nodes of ``[node, class, band]`` that bands or classes connect are one crowd."""
    first = banded.groupBy(F.col("band").alias("_band")).agg(F.min("node").alias("dst"))
    met = banded.join(first, F.col("band") == F.col("_band")).select(F.col("node").alias("src"), "dst")
    nodes = banded.select("node", "class").distinct()
    found = connected_components(nodes, met.union(nodes).distinct()).labels.toDF("_node", "crowd")
    return nodes.join(found, F.col("node") == F.col("_node")).drop("_node")


def _overlaps(x: pa.Array, y: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of each text of ``x`` with each of ``y``, as a matrix."""
    texts, keys, values, sums = [], [], [], []
    for side in (x, y):
        parts = [(first, *shingles(data, offsets)) for first, data, offsets in small_chunks(side)]
        text, hashes, times = (np.concatenate(part) for part in zip(*((first + t, h, n) for first, t, h, n in parts)))
        weight = weights[_class_of(hashes)]
        sums.append(np.bincount(text, (1 + np.log(times)) * weight, len(side)))
        # A shingle that a text has n times is n shingles, of which each adds to the weight. Two texts share the fewer.
        again = np.repeat(np.arange(len(text)), times)
        nth = np.arange(len(again)) - np.repeat(np.cumsum(times) - times, times)
        texts.append(text[again])
        keys.append(mixed(hashes[again] + nth.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
        values.append(weight[again] * np.where(nth == 0, 1.0, np.log1p(1 / np.maximum(nth, 1))))
    both = np.intersect1d(keys[0], keys[1])
    shared = np.zeros((len(x), len(y)))
    held = [np.isin(k, both) for k in keys]
    places = [np.searchsorted(both, k[h]) for k, h in zip(keys, held)]
    for at in range(0, len(both), COLUMNS):
        sides = []
        for text, value, has, place, n in zip(texts, values, held, places, shared.shape):
            now = (place >= at) & (place < at + COLUMNS)
            side = np.zeros((n, min(COLUMNS, len(both) - at)))
            side[text[has][now], place[now] - at] = np.sqrt(value[has][now])
            sides.append(side)
        shared += sides[0] @ sides[1].T
    union = sums[0][:, None] + sums[1] - shared
    return np.divide(shared, union, out=np.zeros_like(shared), where=union > 0)


def agreeing_pairs(signed: DataFrame, least: int, weights: np.ndarray | None = None, threshold: float = THRESHOLD) -> DataFrame:
    """``[a, b]``: every pair of nodes of ``[node, class, picks]`` in different classes with ``least`` picks in common.

    If there is a column ``crowd``, only nodes of one crowd are paired. Given ``weights``, the column ``text`` is
    compared too, and of the pairs that are similar enough one is returned for each two classes of two blocks.
    """
    crowd = F.col("crowd") if "crowd" in signed.columns else F.lit(0)
    size = F.octet_length("text") if weights is not None else F.lit(0)
    members = signed.withColumn("crowd", crowd)
    held = members.groupBy(F.col("crowd").alias("_crowd")).agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS), F.ceil(F.sum(size) / BLOCK_BYTES)).alias("_blocks"),
        F.min("class").alias("_low"), F.max("class").alias("_high"),
    )
    dealt = members.join(held.where("_low < _high"), F.col("crowd") == F.col("_crowd")).withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("_blocks"))
    )
    # Every two blocks meet in one task, and each block meets itself.
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)).alias("_other")
    text = [F.col("text")] if weights is not None else []
    met = dealt.select("crowd", "node", "class", "picks", *text, "block", other).select(
        "crowd", F.least("block", "_other").alias("x"), F.greatest("block", "_other").alias("y"), "node", "class", "picks", *text, "block"
    )
    shared = None if weights is None else signed.sparkSession.sparkContext.broadcast(weights)

    def compared(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        block, node, kind = (group[c].to_numpy() for c in ("block", "node", "class"))
        x, y = (np.flatnonzero(block == group[c][0].as_py()) for c in ("x", "y"))
        picked = np.stack(group["picks"].to_numpy())
        common = np.zeros((len(x), len(y)), np.int16)
        for pick in picked.T:
            common += pick[x][:, None] == pick[y]
        likely = (common >= least) & (kind[x][:, None] != kind[y])
        if group["x"][0] == group["y"][0]:
            likely = np.triu(likely)
        if shared is not None and likely.any():
            rows, columns = np.flatnonzero(likely.any(1)), np.flatnonzero(likely.any(0))
            x, y, likely = x[rows], y[columns], likely[np.ix_(rows, columns)]
            texts = group["text"].chunk(0)
            likely &= _overlaps(texts.take(pa.array(x)), texts.take(pa.array(y)), shared.value) >= threshold
        i, j = np.nonzero(likely)
        a, b = x[i], y[j]
        if shared is not None:
            _, first = np.unique(np.sort(np.stack([kind[a], kind[b]], 1), axis=1), axis=0, return_index=True)
            a, b = a[first], b[first]
        return pa.table({"a": np.minimum(node[a], node[b]), "b": np.maximum(node[a], node[b])})

    return met.groupBy("crowd", "x", "y").applyInArrow(compared, "a long, b long")


def with_digest_among(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose ``digest`` is in ``wanted`` ``[_digest]``, and a few others.

    The digests are marked in a bitmap of fixed size that every task gets, so the other texts are never shuffled.
    """
    place = lambda digest: F.pmod(F.xxhash64(digest), F.lit(1 << FILTER_BITS)) + 1
    marks = wanted.select(place("_digest").alias("_at")).groupBy(F.bitmap_bucket_number("_at").alias("_bucket"))
    bitmap = marks.agg(F.bitmap_construct_agg(F.bitmap_bit_position("_at")).alias("_bits"))
    bit = F.bitmap_bit_position(place("digest"))
    byte = F.conv(F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.get(F.lit([1 << k for k in range(8)]), (bit % 8).cast("int"))
    found = texts.join(F.broadcast(bitmap), F.bitmap_bucket_number(place("digest")) == F.col("_bucket"))
    return found.where(byte.bitwiseAND(marked) != 0).select(*texts.columns)


def with_both_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``[a, b, text_a, text_b]`` of ``pairs`` ``[a, b]``, given ``texts`` ``[node, text]``.

    Many pairs of a crowd have one end in common. Its text is sent to several tasks, each with some of the other
    ends, so that no task gets the texts of a whole crowd.
    """
    parts = pairs.groupBy(F.col("b").alias("_b")).agg(F.ceil(F.count(F.lit(1)) / PAIRS_AT_ONCE).alias("_parts"))
    dealt = pairs.join(parts, F.col("b") == F.col("_b")).select("a", "b", F.pmod(F.xxhash64("a"), F.col("_parts")).alias("_part"))
    part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1)).alias("_part")
    ends = texts.join(parts, F.col("node") == F.col("_b")).select(F.col("node").alias("b"), F.col("text").alias("text_b"), part)
    return dealt.join(texts.toDF("a", "text_a"), "a").join(ends, ["b", "_part"]).select("a", "b", "text_a", "text_b")


def merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` ``[node, class]`` with the classes joined that ``links`` ``[src, dst]`` between their nodes connect.

    Only classes that have a link take part in the search for components, so a late round with few links is short.
    """
    between = checkpointed(
        links.join(labels.toDF("src", "_from"), "src")
        .join(labels.toDF("dst", "_to"), "dst")
        .select(F.col("_from").alias("src"), F.col("_to").alias("dst"))
    )
    if between.isEmpty():
        return labels
    linked = between.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    found = connected_components(linked, between).labels.toDF("_class", "_least")
    return checkpointed(
        labels.join(found, F.col("class") == F.col("_class"), "left").select("node", F.coalesce("_least", "class").alias("class"))
    )


def document_classes(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``[doc_id, digest, class, class_id]`` of every document; ``class_id`` is its class's smallest document id.

    Exact copies are one class from the start. Texts without words equal
    only each other byte for byte; null counts as empty. A null id names a
    class only if it has no other. Repeated rows are each returned.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    small_batches(docs)
    weights = shingle_weights(docs)
    digest = F.unhex(F.sha2(text_or_empty("text").cast("binary"), 256))
    signed = checkpointed(docs.select("doc_id", digest.alias("digest"), signature(docs, weights).alias("picks")))
    texts = signed.groupBy(F.col("digest").alias("_digest")).agg(F.min("doc_id").alias("first_id"), F.first("picks").alias("picks"))
    nodes = checkpointed(texts.withColumn("node", F.monotonically_increasing_id()))

    def with_text(ends: DataFrame) -> DataFrame:
        """``[node, text]`` of the nodes in ``ends``."""
        wanted = checkpointed(ends.join(nodes.select("node", "_digest"), "node"))
        texts = docs.select(digest.alias("digest"), text_or_empty("text").alias("text"))
        found = with_digest_among(texts, wanted).join(wanted, F.col("digest") == F.col("_digest"))
        return found.groupBy("node").agg(F.first("text").alias("text"))

    def links(pairs: DataFrame) -> DataFrame:
        """The pairs whose texts are similar enough; texts are only fetched for those whose picks agree."""
        picked = nodes.select("node", "picks")
        both = pairs.join(picked.toDF("a", "_x"), "a").join(picked.toDF("b", "_y"), "b")
        agreed = F.size(F.filter(F.zip_with("_x", "_y", lambda x, y: x == y), lambda same: same))
        likely = checkpointed(both.where(agreed >= LEAST_AGREEMENT * DRAWS * BINS).select("a", "b"))
        by_node = with_text(likely.select(F.explode(F.array("a", "b")).alias("node")).distinct())
        compared = with_both_texts(likely, by_node)
        alike = compared.where(similarity(spark, weights, "text_a", "text_b") >= threshold)
        return alike.select(F.col("a").alias("src"), F.col("b").alias("dst"))

    labels = nodes.select("node", F.col("node").alias("class"))
    left = nodes.select("node", "picks").where("picks is not null")
    for number, shapes in enumerate(ROUNDS, start=1):
        banded = left.select("node", F.explode(bands(F.col("picks"), shapes)).alias("band"))
        labels = merged(labels, links(candidate_pairs(banded.join(labels, "node"))))
        if number == len(ROUNDS):
            members = checkpointed(crowds(banded.join(labels, "node")))
            several = members.groupBy("crowd").agg(F.min("class").alias("_low"), F.max("class").alias("_high")).where("_low < _high")
            members = members.join(several.select("crowd"), "crowd", "left_semi")
            signed_texts = members.join(left, "node").join(with_text(members.select("node")), "node")
            apart = agreeing_pairs(signed_texts, ceil(LEAST_AGREEMENT * DRAWS * BINS), weights, threshold)
            labels = merged(labels, apart.toDF("src", "dst"))
            break
        left = checkpointed(left.join(crowded(banded.join(labels, "node")), "node", "left_semi"))
        if left.isEmpty():
            break
    named = nodes.join(labels, "node")
    classes = named.groupBy(F.col("class").alias("_class")).agg(F.min("first_id").alias("class_id"))
    by_text = named.join(classes, F.col("class") == F.col("_class")).select(
        "_digest", F.col("_class").alias("class"), "class_id"
    )
    return signed.select("doc_id", "digest").join(by_text, F.col("digest") == F.col("_digest")).drop("_digest")


def without_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One document of each class: the one with the smallest id, once, with all its columns."""
    found = document_classes(docs.select("doc_id", "text"), threshold)
    known_id = F.coalesce("doc_id", F.lit((1 << 63) - 1))
    least = F.min(F.struct(known_id.alias("id"), "digest")).alias("kept")
    kept = found.groupBy("class").agg(least).select("kept.*")
    # The input's columns stay apart in a struct, whatever their names.
    digest = F.unhex(F.sha2(text_or_empty("text").cast("binary"), 256))
    named = docs.select(known_id.alias("id"), digest.alias("digest"), F.struct(*docs.columns).alias("document"))
    # Rows repeated with their id are still there; they lie in one partition after the join.
    return named.join(kept, ["id", "digest"]).dropDuplicates(["id", "digest"]).select("document.*")


def document_duplicates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``[doc_id, class_id]`` of every document; near copies share the class id, the smallest of their ids."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return document_classes(docs).select("doc_id", "class_id")
