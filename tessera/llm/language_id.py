"""Language identification by a convolutional network over bytes.

The network reads windows of a fixed number of bytes. Filters of several
widths slide over the window, each filter's largest response is kept, and
a softmax over these tells the languages apart. It is trained with numpy
on a bounded sample of labelled windows and applied to all windows of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.columns import small_batches, text_or_empty
from tessera.llm.flat_text import text_chunks
from tessera.sources.tables import read_table

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8  # of each width
TRAINING_DOCS = 4000  # at most, over all languages
STRETCH = 2  # windows taken from each of them
UNKNOWN = "und"
_AT_ONCE = 256  # windows; keeps the responses in the processor's cache


class Network(NamedTuple):
    """``tables[w][k]`` holds the weights of byte k of a filter of width w, one row per byte value."""

    languages: list[str]
    tables: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray


def folded(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z, and the capitals of the Latin-1 letters, in lower case."""
    low = data + ((data >= 65) & (data <= 90)) * np.uint8(32)
    after = np.zeros(len(data), bool)
    after[1:] = data[:-1] == 0xC3
    return low + (after & (data >= 0x80) & (data <= 0x9E)) * np.uint8(32)


def windows_of(
    data: np.ndarray, offsets: np.ndarray, window: int = WINDOW
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts cut into rows of ``window`` bytes, the last of each filled with 0; their texts and byte counts."""
    lengths = np.diff(offsets)
    counts = -(-lengths // window)
    first = np.concatenate([[0], np.cumsum(counts)])
    rows = np.zeros((first[-1], window), np.uint8)
    flat = rows.reshape(-1)
    for k in np.flatnonzero(lengths):
        at = first[k] * window
        flat[at : at + lengths[k]] = data[offsets[k] : offsets[k + 1]]
    text = np.repeat(np.arange(len(lengths)), counts)
    size = np.minimum(window, lengths[text] - (np.arange(len(text)) - first[text]) * window)
    return rows, text, size


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _responses(tables: list[np.ndarray], rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each filter's largest response in each window, and where it was."""
    best, where = [], []
    for table in tables:
        n = rows.shape[1] - len(table) + 1
        total = table[0][rows[:, :n]]
        for k in range(1, len(table)):
            total += table[k][rows[:, k : k + n]]
        best.append(total.max(axis=1))
        where.append(total.argmax(axis=1))
    return np.concatenate(best, axis=1), np.concatenate(where, axis=1)


def train(rows: np.ndarray, labels: list[str], epochs: int = 12, rate: float = 0.02, seed: int = 7) -> Network:
    """Fit the network to windows of bytes with their languages, by Adam on the cross-entropy."""
    languages, target = np.unique(np.asarray(labels), return_inverse=True)
    rng = np.random.default_rng(seed)
    n_out, n_all = len(languages), FILTERS * len(WIDTHS)
    parts = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    parts += [np.zeros(n_all, np.float32), rng.normal(0, 0.3, (n_all, n_out)).astype(np.float32)]
    parts += [np.zeros(n_out, np.float32)]
    first, second = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    weight = 1 / np.bincount(target, minlength=n_out)
    step, per_epoch = 0, max(1, len(rows) // 64)
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(rows)), per_epoch):
            x, y = rows[batch], target[batch]
            peaks, where = _responses(parts[: len(WIDTHS)], x)
            pre = peaks + parts[-3]
            hidden = np.maximum(pre, 0)
            wrong = _softmax(hidden @ parts[-2] + parts[-1])
            wrong[np.arange(len(y)), y] -= 1
            wrong *= (weight[y] / weight[y].sum())[:, None]
            back = (wrong @ parts[-2].T) * (pre > 0)
            slopes = [np.zeros_like(p) for p in parts]
            # Only the byte run that gave a filter its largest response moves the filter.
            for k, width in enumerate(WIDTHS):
                own = slice(k * FILTERS, (k + 1) * FILTERS)
                for j in range(width):
                    seen = x[np.arange(len(x))[:, None], where[:, own] + j]
                    np.add.at(slopes[k][j], (seen, np.arange(FILTERS)[None, :]), back[:, own])
            slopes[-3], slopes[-2], slopes[-1] = back.sum(axis=0), hidden.T @ wrong, wrong.sum(axis=0)
            step += 1
            for k, slope in enumerate(slopes):
                first[k] += 0.1 * (slope - first[k])
                second[k] += 0.001 * (slope * slope - second[k])
                # Steps shrink towards the end of the training.
                scale = rate * (1 - (step - 1) / (epochs * per_epoch)) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                parts[k] -= (scale * first[k] / (np.sqrt(second[k]) + 1e-8)).astype(np.float32)
    return Network([str(x) for x in languages], parts[: len(WIDTHS)], parts[-3], parts[-2], parts[-1])


def _paired(table: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """The same filters as sums over byte pairs, which halves the look-ups: (place of the pair, table of all pairs)."""
    found = []
    for k in range(0, len(table) - 1, 2):
        found.append((k, (table[k][:, None, :] + table[k + 1][None, :, :]).reshape(65536, -1)))
    if len(table) % 2:
        last = np.broadcast_to(table[-1][None, :, :], (256, 256, table.shape[2]))
        found.append((len(table) - 2, last.reshape(65536, -1)))
    return found


def probabilities(network: Network, rows: np.ndarray, pairs: list[list[tuple[int, np.ndarray]]]) -> np.ndarray:
    """Each window's probability of each language."""
    found = []
    for first in range(0, len(rows), _AT_ONCE):
        part = rows[first : first + _AT_ONCE].astype(np.int64)
        codes = part[:, :-1] * 256 + part[:, 1:]
        peaks = []
        for width, table in zip(WIDTHS, pairs, strict=True):
            n = part.shape[1] - width + 1
            total = np.take(table[0][1], codes[:, table[0][0] : table[0][0] + n], axis=0)
            for at, more in table[1:]:
                total += np.take(more, codes[:, at : at + n], axis=0)
            peaks.append(total.max(axis=1))
        hidden = np.maximum(np.concatenate(peaks, axis=1) + network.bias, 0)
        found.append(_softmax(hidden @ network.out + network.out_bias))
    return np.concatenate(found) if found else np.zeros((0, len(network.languages)))


def predictor(network: Network):
    """An Arrow function from texts to ``{lang, score}``: the mean over all windows, weighted by their bytes."""

    @F.arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs = [_paired(t) for t in network.tables]
        for texts in batches:
            means = np.zeros((len(texts), len(network.languages)))
            for first, data, offsets in text_chunks(texts):
                rows, text, size = windows_of(folded(data), offsets)
                chances = probabilities(network, rows, pairs) * size[:, None]
                for k in range(chances.shape[1]):
                    means[first : first + len(offsets) - 1, k] = np.bincount(text, chances[:, k], len(offsets) - 1)
            total = means.sum(axis=1)
            best = means.argmax(axis=1)
            score = np.divide(means.max(axis=1), total, out=np.zeros(len(total)), where=total > 0)
            names = pa.array(network.languages, pa.string()).take(pa.array(best))
            yield pa.StructArray.from_arrays([names, pa.array(np.minimum(score, 1.0))], ["lang", "score"])

    # Spark runs a deterministic function once more for each filter on its result.
    return predict.asNondeterministic()


def fit_languages(labelled: DataFrame, max_docs: int = TRAINING_DOCS) -> Network | None:
    """Train on ``[doc_id, text, lang]`` rows: at most ``max_docs`` texts, an equal number of each language.

    From each text one stretch of ``STRETCH`` windows is taken, at a place chosen by
    the document id. Rows with a null language or a text without letters are left out; if
    no others are there, there is no network.
    """
    known = labelled.where(F.col("lang").isNotNull())
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return None
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000.0
    wanted = max_docs / len(counts)
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, wanted / n)]), F.col("lang"))
    picked = known.where((chance < share) & F.col("text").rlike(r"\p{L}"))
    reach = F.greatest(F.length("text") - STRETCH * WINDOW, F.lit(1))
    stretch = F.substring("text", (F.pmod(F.xxhash64("doc_id", F.lit(1)), reach) + 1).cast("int"), F.lit(STRETCH * WINDOW))
    sample = picked.select("lang", stretch.alias("text")).limit(2 * max_docs).toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("text", "ascending")])
    rows, labels = [], []
    names = sample["lang"].to_pylist()
    for first, data, offsets in text_chunks(sample["text"].combine_chunks()):
        found, text, size = windows_of(folded(data), offsets)
        # Short texts count whole; of longer ones only full windows.
        full = (size == WINDOW) | (np.diff(offsets)[text] < WINDOW)
        rows.append(found[full])
        labels += [names[first + t] for t in text[full]]
    return train(np.concatenate(rows), labels) if labels else None


def with_language(docs: DataFrame, network: Network | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) from the whole text.

    A null text or one without any letter is ``und`` with score 0, and so is every text without a network. Columns
    of the same names are replaced.
    """
    if network is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    small_batches(docs)
    readable = text_or_empty(text).rlike(r"\p{L}")
    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "_guess")]
    guessed = docs.select(*kept, predictor(network)(text_or_empty(text)).alias("_guess"))
    return guessed.select(
        *kept,
        F.when(readable, F.col("_guess.lang")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(readable, F.col("_guess.score")).otherwise(0.0).alias("score"),
    )


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept from training: a third of them, by checksum of the id."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 3 == 1


def document_languages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``[doc_id, held_out, lang_pred, score]`` of every document; held-out ones took no part in training."""
    docs = read_table(spark, data_dir, "documents")
    network = fit_languages(docs.where(~held_out("doc_id")).select("doc_id", "text", "lang"))
    found = with_language(docs.select("doc_id", "text"), network)
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
