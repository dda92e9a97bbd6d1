"""Quality filtering by a decision list learned from labelled documents.

Statistics of the whole text are compared with thresholds. Sequential
covering finds one rule after another: a conjunction of thresholds grows
while it gets purer on one part of the labelled documents and is pruned on the other; the
documents that it covers are then set aside. The finished list is readable
and becomes one ordered conditional expression in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.columns import small_batches, text_or_empty
from tessera.llm.flat_text import find_words, gram_hashes, text_chunks, word_hashes
from tessera.sources.tables import read_table

REPEAT_WINDOW = 8  # words
SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURES = ("n_words", "mean_word_chars", "symbol_share", "dup_line_share", "repeat_share")
LABELLED_DOCS = 20_000  # at most, to learn from

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(SYMBOLS)] = True


def _covered(first: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of ``n`` places lie in a run of ``width`` that starts at one of ``first``."""
    edge = np.bincount(first, minlength=n + 1) - np.bincount(first + width, minlength=n + 1)[: n + 1]
    return np.cumsum(edge[:n]) > 0


def _again(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For rows of equal keys (last key first): whether an equal row exists, and whether an equal one came before."""
    order = np.lexsort(keys)  # stable, so equal rows stay in order
    same = np.ones(max(len(order) - 1, 0), bool)
    for key in keys:
        same &= key[order][1:] == key[order][:-1]
    before, after = np.append(False, same)[: len(order)], np.append(same, False)[: len(order)]
    found, earlier = np.zeros(len(order), bool), np.zeros(len(order), bool)
    found[order], earlier[order] = before | after, before
    return found, earlier


def chunk_counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The counts of each text of a chunk."""
    n = len(offsets) - 1
    words = find_words(data, offsets)

    def per_text(flags: np.ndarray, text: np.ndarray) -> np.ndarray:
        return np.bincount(text[flags], minlength=n).astype(np.int64)

    # Characters of words: bytes that start a character and are no blanks.
    begins = np.cumsum(np.append(0, (data & 0xC0) != 0x80))
    chars = np.bincount(words.text, begins[words.end] - begins[words.start], n).astype(np.int64)
    marks = np.flatnonzero(_SYMBOL[data])
    symbols = np.bincount(np.searchsorted(offsets, marks, "right") - 1, minlength=n).astype(np.int64)

    hashes = word_hashes(data, words, fold=False)
    grams = gram_hashes(hashes, REPEAT_WINDOW)
    within = words.text[: len(grams)] == words.text[REPEAT_WINDOW - 1 :][: len(grams)]
    first = np.flatnonzero(within)
    twice, _ = _again([grams[first], words.text[first]])
    repeated = per_text(_covered(first[twice], REPEAT_WINDOW, len(hashes)), words.text)

    # Lines of a text: a text's first byte and every byte after a line break start one.
    breaks = np.flatnonzero(data == 10) + 1
    starts = np.union1d(offsets[:-1][np.diff(offsets) > 0], breaks[breaks < len(data)])
    line_text = np.searchsorted(offsets, starts, "right") - 1
    ends = np.append(starts[1:], len(data))
    ends = ends - ((ends > 0) & (data[ends - 1] == 10) & (ends > starts)) if len(starts) else ends
    in_line = np.searchsorted(starts, words.start, "right") - 1
    filled = np.flatnonzero(np.bincount(in_line, minlength=len(starts)) > 0) if len(starts) else starts
    seen = {}
    duplicate = np.zeros(n, np.int64)
    lengths = ends[filled] - starts[filled]
    # Lines that share text, length and first word are compared in full.
    lead = np.searchsorted(in_line, filled)
    alike, _ = _again([hashes[lead], lengths, line_text[filled]])
    for k in filled[alike]:
        key = (line_text[k], data[starts[k] : ends[k]].tobytes())
        duplicate[line_text[k]] += key in seen
        seen[key] = True
    n_words = np.bincount(words.text, minlength=n).astype(np.int64)
    return dict(zip(COUNTS, (n_words, chars, symbols, duplicate, repeated), strict=True))


def text_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The counts of every whole text as a struct; a null text counts as empty."""
    for texts in batches:
        parts = [chunk_counts(data, offsets) for _, data, offsets in text_chunks(texts)]
        columns = [np.concatenate([p[c] for p in parts]) if parts else np.zeros(0, np.int64) for c in COUNTS]
        yield pa.StructArray.from_arrays([pa.array(c) for c in columns], list(COUNTS))


def measures(counts: dict[str, Column]) -> dict[str, Column]:
    """What the rules look at: counts set against the length of the text."""
    words, chars = F.greatest(counts["n_words"], F.lit(1)), F.greatest(counts["word_chars"], F.lit(1))
    return {
        "n_words": counts["n_words"].cast("double"),
        "mean_word_chars": counts["word_chars"] / words,
        "symbol_share": counts["n_symbols"] / chars,
        "dup_line_share": counts["n_dup_lines"] / words,
        "repeat_share": counts["n_repeat_words"] / words,
    }


class Condition(NamedTuple):
    measure: str
    above: bool
    threshold: float


class Rule(NamedTuple):
    """Documents that meet all conditions are rejected; ``precision`` is the share of labelled ones rightly so."""

    conditions: tuple[Condition, ...]
    precision: float


def _meets(values: dict[str, np.ndarray], conditions: Sequence[Condition], n: int) -> np.ndarray:
    met = np.ones(n, bool)
    for c in conditions:
        met &= values[c.measure] > c.threshold if c.above else values[c.measure] <= c.threshold
    return met


def _gain(bad_before: int, all_before: int, bad: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Bad documents kept times how much purer they get."""
    with np.errstate(divide="ignore", invalid="ignore"):
        better = np.log2(bad / total) - np.log2(bad_before / all_before)
    return bad * np.where(bad > 0, better, 0.0)


def _grow(values: dict[str, np.ndarray], bad: np.ndarray, max_conditions: int) -> list[Condition]:
    rule: list[Condition] = []
    inside = np.ones(len(bad), bool)
    while len(rule) < max_conditions and bad[inside].any() and not bad[inside].all():
        best, choice = 1e-9, None
        for name, column in values.items():
            order = np.argsort(column[inside], kind="stable")
            x, y = column[inside][order], bad[inside][order]
            cuts = np.flatnonzero(x[1:] != x[:-1])
            if not len(cuts):
                continue
            below, count = np.cumsum(y)[cuts], cuts + 1
            for above, n_bad, n_all in ((False, below, count), (True, y.sum() - below, len(y) - count)):
                gains = _gain(int(y.sum()), len(y), n_bad, n_all)
                k = int(gains.argmax())
                if gains[k] > best:
                    best, choice = gains[k], Condition(name, above, float((x[cuts[k]] + x[cuts[k] + 1]) / 2))
        if choice is None:
            break
        rule.append(choice)
        inside &= _meets(values, [choice], len(bad))
    return rule


def learn_rules(
    values: dict[str, np.ndarray],
    bad: np.ndarray,
    min_precision: float = 0.9,
    min_covered: int = 5,
    max_rules: int = 12,
    max_conditions: int = 4,
    seed: int = 11,
) -> list[Rule]:
    """An ordered list of rejecting rules, each at least ``min_precision`` right on documents it did not grow on."""
    part = np.random.default_rng(seed).permutation(len(bad)) % 3 == 0
    left = np.ones(len(bad), bool)  # not covered by a rule of the list
    sought = left.copy()  # nor by a rule that was not right often enough
    rules: list[Rule] = []
    for _ in range(2 * max_rules):
        grow, prune = sought & ~part, left & part
        if len(rules) == max_rules or not (bad & grow).any():
            break

        def worth(conditions: Sequence[Condition], among: np.ndarray = prune) -> float:
            met = _meets(values, conditions, len(bad)) & among
            return (bad[met].sum() + 1) / (met.sum() + 2)

        rule = _grow({k: v[grow] for k, v in values.items()}, bad[grow], max_conditions)
        if not rule:
            break
        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule) and worth(rule[:-1], left) >= min_precision:
            rule = rule[:-1]
        met = _meets(values, rule, len(bad)) & left
        unseen = bad[met & part]
        precision = min(float(bad[met].mean()), float(unseen.mean()) if len(unseen) else 1.0)
        sought &= ~met
        if met.sum() >= min_covered and precision >= min_precision:
            rules.append(Rule(tuple(rule), precision))
            left &= ~met
    return rules


def rejected(rules: Sequence[Rule], columns: dict[str, Column]) -> Column:
    """The list as one conditional expression: true from the first rule that fits, else false."""
    verdict = None
    for rule in rules:
        met = F.lit(True)
        for c in rule.conditions:
            met = met & (columns[c.measure] > c.threshold if c.above else columns[c.measure] <= c.threshold)
        verdict = F.when(met, True) if verdict is None else verdict.when(met, True)
    return F.lit(False) if verdict is None else verdict.otherwise(False)


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the five counts of the text; columns of the same names are replaced."""
    small_batches(docs)
    kept = [c for c in docs.columns if c not in (*COUNTS, "_counts")]
    counts = F.arrow_udf(text_counts, ", ".join(f"{c} long" for c in COUNTS))
    counted = docs.select(*kept, counts(text_or_empty(text)).alias("_counts"))
    return counted.select(*kept, *[F.col(f"_counts.{c}").alias(c) for c in COUNTS])


def fit_quality(docs: DataFrame, labels: DataFrame, max_docs: int = LABELLED_DOCS) -> list[Rule]:
    """Learn the rules from ``[doc_id, quality]`` labels (0 is bad) of at most ``max_docs`` documents.

    Without usable labels the list is empty and rejects nothing.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
    chosen = usable.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    joined = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    counted = with_counts(joined)
    shown = measures({c: F.col(c) for c in COUNTS})
    sample = counted.select("doc_id", "quality", *[c.alias(m) for m, c in shown.items()]).limit(2 * max_docs).toPandas()
    sample = sample.sort_values(["doc_id", *MEASURES])
    values = {m: sample[m].to_numpy(float) for m in MEASURES}
    return learn_rules(values, sample["quality"].to_numpy() == 0) if len(sample) else []


def judged(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the counts, ``base_failed`` (too short or too repetitive) and ``kept``."""
    counted = with_counts(docs.drop("base_failed", "kept"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    verdict = ~failed & ~rejected(rules, measures({c: F.col(c) for c in COUNTS}))
    return counted.withColumns({"base_failed": failed, "kept": verdict})


def document_quality_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``[doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept]`` of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rules = fit_quality(docs, read_table(spark, data_dir, "labels"))
    return judged(docs, rules).select("doc_id", *COUNTS, "base_failed", "kept")
