"""Drawing the documents that look most like a target corpus.

Words are counted in a fixed number of hash buckets, over all documents and over the
target texts. A document's weight is the mean log-ratio of its words' buckets; Gumbel noise on
top turns the highest scores into a random draw in proportion to the weights.

The draw needs the exact score at which it ends. It is found by weighted median of medians: each
partition gives the median of its remaining keys, and the median of these, weighted by
the partitions' sizes, has at least a quarter of all keys on either side. So every step
discards at least a quarter of the keys, and only the winners are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.columns import runs_between, text_or_empty
from tessera.operators.ranking import with_position
from tessera.session import ensure_checkpoint_dir
from tessera.sources.tables import read_table

BUCKETS = 10_000
MIN_WORDS = 20
LAST_KEYS = 100_000  # from here on the remaining keys are simply sorted
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"  # ASCII characters that are no digits or lower-case letters
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_NO_ID = (1 << 63) - 1  # documents without an id come last


def words_of(text: Column | str) -> Column:
    """The text's words with A-Z in lower case, as an array; none for null."""
    return runs_between(F.translate(text_or_empty(text), _UPPER, _LOWER), _BETWEEN)


def feature_buckets(words: Column, max_run: int = 1, buckets: int = BUCKETS) -> Column:
    """The bucket of every run of 1 to ``max_run`` consecutive words, repeats included."""

    def runs(width: int) -> Column:
        starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - (width - 1), F.lit(0)))
        return F.transform(starts, lambda _, at: F.array_join(F.slice(words, at + 1, F.lit(width)), " "))

    features = words if max_run == 1 else F.flatten(F.array(words, *[runs(w) for w in range(2, max_run + 1)]))
    return F.transform(features, lambda f: (F.crc32(f.cast("binary")) % buckets).cast("int"))


def bucket_counts(texts: DataFrame, max_run: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket; one row per bucket reaches the driver."""
    found = texts.select(F.explode(feature_buckets(words_of("text"), max_run, buckets)).alias("bucket"))
    table = found.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[table["bucket"].to_numpy()] = table["n"].to_numpy()
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> list[int]:
    """A thousand times the log-ratio of the two smoothed shares of each bucket, rounded down."""
    all_source, all_target, n = int(source.sum()), int(target.sum()), len(source)
    pairs = zip(source.tolist(), target.tolist(), strict=True)
    return [floor(1000 * log((t + 1) * (all_source + n) / ((s + 1) * (all_target + n)))) for s, t in pairs]


def with_scores(docs: DataFrame, gains: list[int], max_run: int = 1, seed: int = 2024) -> DataFrame:
    """Add ``n_words``, ``n_features``, ``weight`` and ``score``, all long; columns of these names are replaced.

    A text without features has weight 0. The noise follows from the seed and the document's id.
    """
    added = ("n_words", "n_features", "weight", "score")
    kept = [c for c in docs.columns if c not in added and c not in ("_words", "_buckets")]
    table = F.split(F.lit(",".join(map(str, gains))), ",").cast("array<int>")
    split = docs.select(*kept, words_of("text").alias("_words"))
    hashed = split.select(
        *kept, F.size("_words").cast("long").alias("n_words"), feature_buckets(F.col("_words"), max_run, len(gains)).alias("_buckets")
    )
    total = F.aggregate("_buckets", F.lit(0).cast("long"), lambda sum_, b: sum_ + F.get(table, b))
    size = F.size("_buckets").cast("long")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))
    weighed = hashed.select(
        *kept,
        "n_words",
        size.alias("n_features"),
        F.when(size > 0, F.floor(total / size)).otherwise(0).cast("long").alias("weight"),
    )
    return weighed.withColumn("score", F.col("weight") + noise)


def _medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A partition's median key ``[a, b]`` and its number of keys."""
    keys = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches if b.num_rows]
    if keys:
        a, b = (np.concatenate(x) for x in zip(*keys, strict=True))
        k = np.lexsort((b, a))[(len(a) - 1) // 2]
        yield pa.RecordBatch.from_pydict({"a": [int(a[k])], "b": [int(b[k])], "n": [len(a)]})


def nth_key(keys: DataFrame, n: int, last_keys: int = LAST_KEYS) -> tuple[int, int]:
    """The ``n``-th smallest (from 1) of the keys ``[a, b]``, two longs compared in that order.

    ``keys`` must be stored, hold no null and at least ``n`` rows. The driver gets one row per partition.
    """
    left = keys.count()
    while left > last_keys:
        medians = sorted(map(tuple, keys.mapInArrow(_medians, "a long, b long, n long").collect()))
        passed = np.cumsum([m[2] for m in medians])
        a, b, _ = medians[int(np.searchsorted(passed, passed[-1] / 2))]
        below = (F.col("a") < a) | ((F.col("a") == a) & (F.col("b") < b))
        equal = (F.col("a") == a) & (F.col("b") == b)
        n_below, n_equal = keys.agg(F.count_if(below), F.count_if(equal)).first()
        if n_below < n <= n_below + n_equal:
            return a, b
        if n <= n_below:
            keys, left = keys.where(below).checkpoint(), n_below
        else:
            keys, left, n = keys.where(~below & ~equal).checkpoint(), left - n_below - n_equal, n - n_below - n_equal
    return tuple(keys.orderBy("a", "b").offset(n - 1).first())


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = MIN_WORDS,
    max_run: int = 1,
    buckets: int = BUCKETS,
    seed: int = 2024,
    last_keys: int = LAST_KEYS,
) -> DataFrame:
    """``[doc_id, n_features, weight, score, rank]`` of every document of ``[doc_id, text]``.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred (rounded down) are drawn: those
    most like ``target`` ``[text]`` after the noise, equal scores by smaller id, null ids last. ``rank`` is 1
    for the best and null for what is not drawn. Rows repeated with their id compete like others. Empty tables draw nothing.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, max_run, buckets), bucket_counts(target, max_run, buckets))
    scored = with_scores(docs.select("doc_id", "text"), gains, max_run, seed).drop("text").checkpoint()
    long_enough = F.col("n_words") >= min_words
    key = [-F.col("score"), F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID))]
    n_drawn = percent * scored.where(long_enough).count() // 100
    drawn = F.lit(False)
    if n_drawn:
        a, b = nth_key(scored.where(long_enough).select(*key).toDF("a", "b"), n_drawn, last_keys)
        drawn = long_enough & ((key[0] < a) | ((key[0] == a) & (key[1] <= b)))
    columns = ["doc_id", "n_features", "weight", "score"]
    # Copies of the last row can be too many, so the rank decides.
    ranked = with_position(scored.where(drawn).select(*columns), key, "rank")
    rank = F.when(F.col("rank") <= n_drawn, F.col("rank")).cast("long").alias("rank")
    others = scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank"))
    return ranked.select(*columns, rank).unionByName(others)


def document_resampling_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tenth of the documents that resembles the benchmark texts most, ranked, among all documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return resample(docs, read_table(spark, data_dir, "benchmark").select("text"))
