"""Removing passages that an earlier document, or the document itself, already has.

Every window of a fixed number of consecutive words gets a Rabin-Karp
hash. Spark brings the equal hashes together, finds the first document of each and tells
the later ones. Overlapping windows that are repeats merge into maximal runs of
words, which are cut out.

Before the shuffle, a task settles what it can among its own documents: of a
window that thousands of them share only the first is sent on to be compared. So
the rows of a widespread passage grow with the number of tasks, not of its copies.
Two different windows are taken for equal with a chance of one in 2 ** 64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tessera.llm.columns import text_or_empty
from tessera.llm.flat_text import Words, find_words, mixed, rolling_hashes, text_chunks, word_hashes
from tessera.sources.tables import read_table

WINDOW = 20  # words
PART_BYTES = 8 << 20  # of text whose windows are compared in one group
SETTLED_AT_ONCE = 1 << 20  # windows that a task compares before it sends them on
RUN = StructType().add("start", "long").add("end", "long")  # of removed words


class Windows(NamedTuple):
    """Windows of a chunk: their hashes, first words and the texts they are in."""

    words: Words
    hashes: np.ndarray
    first: np.ndarray
    text: np.ndarray


def windows_of(data: np.ndarray, offsets: np.ndarray, window: int) -> Windows:
    """Every run of ``window`` words that lies within one text."""
    words = find_words(data, offsets)
    hashes = rolling_hashes(word_hashes(data, words, fold=False), window)
    first = np.flatnonzero(words.text[: len(hashes)] == words.text[window - 1 :][: len(hashes)])
    return Windows(words, hashes[first], first, words.text[first])


def first_holders(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each (hash, document): whether a smaller document has the hash, and whether the same pair came before."""
    order = np.lexsort((docs, hashes))
    h, d = hashes[order], docs[order]
    same = np.append(False, h[1:] == h[:-1])[: len(h)]
    least = d[np.flatnonzero(~same)][np.cumsum(~same) - 1] if len(h) else d
    late, again = np.zeros(len(h), bool), np.zeros(len(h), bool)
    late[order] = d > least
    again[order] = same & np.append(False, d[1:] == d[:-1])[: len(h)]
    return late, again


def _lists(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, list[pa.ListArray]]:
    """The columns as one list for each distinct key, with the keys; order within a list is kept."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    at = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    offsets = pa.array(np.append(at, len(keys)), pa.int32())
    return keys[at], [pa.ListArray.from_arrays(offsets, pa.array(c[order].view(np.int64))) for c in columns]


def part_of(ids: np.ndarray, n_parts: int) -> np.ndarray:
    """The group of documents that an id belongs to."""
    return (mixed(ids.view(np.uint64)) % np.uint64(n_parts)).astype(np.int64)


def later_windows(docs: DataFrame, n_parts: int, window: int = WINDOW) -> DataFrame:
    """``[part, ids, hashes]``: windows of documents ``[id, text]`` that a document with a smaller id has too.

    The windows are dealt by hash into ``n_parts`` groups and compared there. The result names each such
    window and its document once, in as many lists as there are pairs of a group and a ``part_of`` documents.
    """

    def packed(hashes: np.ndarray, ids: np.ndarray) -> Iterator[pa.RecordBatch]:
        late, again = first_holders(hashes, ids)
        for settled, chosen in ((False, ~late & ~again), (True, late & ~again)):
            h, i = hashes[chosen], ids[chosen]
            # Settled windows only pass through, so they go by document and not with their like.
            by = part_of(i, n_parts) if settled else (h % np.uint64(n_parts)).astype(np.int64)
            parts, columns = _lists(by, i, h)
            flags = pa.array(np.full(len(parts), settled))
            yield pa.RecordBatch.from_arrays([pa.array(parts), flags, *columns], ["part", "settled", "ids", "hashes"])

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, ids, n = [], [], 0
        for batch in batches:
            names = batch.column(0).to_numpy()
            for first, data, offsets in text_chunks(batch.column(1)):
                found = windows_of(data, offsets, window)
                hashes.append(found.hashes)
                ids.append(names[first + found.text])
                n += len(found.hashes)
                if n >= SETTLED_AT_ONCE:
                    yield from packed(np.concatenate(hashes), np.concatenate(ids))
                    hashes, ids, n = [], [], 0
        if n:
            yield from packed(np.concatenate(hashes), np.concatenate(ids))

    def compared(group: pa.Table) -> pa.Table:
        found = []
        for settled in (False, True):
            rows = group.filter(pa.compute.equal(group["settled"], settled))
            ids, hashes = _values(rows, "ids"), _values(rows, "hashes")
            if not settled:
                late, _ = first_holders(hashes, ids)
                ids, hashes = ids[late], hashes[late]
            found.append((ids, hashes))
        ids, hashes = (np.concatenate(x) for x in zip(*found, strict=True))
        parts, columns = _lists(part_of(ids, n_parts), ids, hashes)
        return pa.table([pa.array(parts), *columns], ["part", "ids", "hashes"])

    groups = docs.select("id", "text").mapInArrow(sent, "part long, settled boolean, ids array<long>, hashes array<long>")
    return groups.groupBy("part").applyInArrow(compared, "part long, ids array<long>, hashes array<long>")


def _values(rows: pa.Table, column: str) -> np.ndarray:
    """The members of a column of lists, all in one array."""
    return np.concatenate([np.zeros(0, np.int64), *[c.flatten().to_numpy() for c in rows[column].chunks]])


def _covered(first: np.ndarray, window: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a window that starts at one of ``first``."""
    edges = np.bincount(first, minlength=n + 1) - np.bincount(first + window, minlength=n + 1)
    return np.cumsum(edges[:n]) > 0


def _keyed(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Hashes that also tell the owners apart."""
    return mixed(hashes.view(np.uint64) + mixed(owner.view(np.uint64)))


def cut_chunk(
    data: np.ndarray, offsets: np.ndarray, ids: np.ndarray, later: np.ndarray, window: int
) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Word counts, removed runs and kept words of a chunk's texts.

    ``later`` holds the ``_keyed`` hashes and ids of windows that smaller documents have.
    """
    n = len(offsets) - 1
    found = windows_of(data, offsets, window)
    words = found.words
    again = np.ones(len(found.hashes), bool)
    again[np.unique(_keyed(found.hashes, found.text), return_index=True)[1]] = False
    again |= np.isin(_keyed(found.hashes, ids[found.text]), later)
    gone = _covered(found.first[again], window, len(words.text))

    counts = np.bincount(words.text, minlength=n)
    begin = np.cumsum(counts) - counts
    edge = np.append(True, words.text[1:] != words.text[:-1])[: len(gone)]
    opens = np.flatnonzero(gone & (edge | ~np.append(False, gone[:-1])[: len(gone)]))
    closes = np.flatnonzero(gone & (np.append(edge[1:], True) | ~np.append(gone[1:], False))[: len(gone)]) + 1
    text = words.text[opens]
    runs = pa.StructArray.from_arrays([pa.array(opens - begin[text]), pa.array(closes - begin[text])], ["start", "end"])
    removed = pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(np.bincount(text, minlength=n))), pa.int32()), runs
    )

    # Kept words with the blank behind each, but for the last of a text.
    start, end, text = words.start[~gone], words.end[~gone], words.text[~gone]
    joined = np.append(text[1:] == text[:-1], False)[: len(text)]
    spaced = data.copy()
    spaced[end[joined]] = 0x20
    size = len(data) + 2
    inside = np.cumsum(np.bincount(start, minlength=size) - np.bincount(end + joined, minlength=size))[: len(data)] > 0
    sizes = np.bincount(text, end + joined - start, n).astype(np.int64)
    ends = np.append(0, np.cumsum(sizes)).astype(np.int32)
    kept = pa.StringArray.from_buffers(n, pa.py_buffer(ends), pa.py_buffer(spaced[inside]))
    return pa.array(counts), removed, kept


def without_repeated_passages(docs: DataFrame, window: int = WINDOW, part_bytes: int = PART_BYTES) -> DataFrame:
    """The documents ``[doc_id, text, ...]`` without the passages that came before, with ``n_words`` and ``removed``.

    A word goes if a window of ``window`` words around it also starts in a document with a smaller
    id, or earlier in the same one. ``removed`` lists the maximal runs of such words as ``start`` and
    ``end`` (the word after the last) from 0. ``text`` is what is left, joined by one space, and
    ``n_words`` the number of words before. Columns of the two names are replaced.

    A null text has no words. Documents without an id come last, by a hash of their texts. Rows
    that share an id, or a text without one, are not compared with each other. Windows and
    texts are handled in groups of about ``part_bytes`` of text.
    """
    n_parts = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes
    text = text_or_empty("text")
    no_id = F.xxhash64(text).bitwiseAND((1 << 62) - 1) + (1 << 62)
    named = docs.drop("n_words", "removed").withColumns({"text": text, "_id": F.coalesce(F.col("doc_id").cast("long"), no_id)})
    by_part = F.arrow_udf(lambda ids: pa.array(part_of(ids.to_numpy(), n_parts)), "long")
    later = later_windows(named.select(F.col("_id").alias("id"), "text"), n_parts, window)

    def cut(texts: pa.Table, told: pa.Table) -> pa.Table:
        known = _keyed(_values(told, "hashes"), _values(told, "ids"))
        ids, parts = texts["_id"].to_numpy(), []
        for first, data, offsets in text_chunks(texts["text"].combine_chunks()):
            parts.append(cut_chunk(data, offsets, ids[first : first + len(offsets) - 1], known, window))
        n_words, removed, kept = (pa.chunked_array(column) for column in zip(*parts, strict=True))
        rest = texts.drop_columns(["_id", "_part", "text"])
        return rest.append_column("text", kept).append_column("n_words", n_words).append_column("removed", removed)

    schema = StructType([f for f in named.schema if f.name not in ("_id", "text")])
    schema = schema.add("text", "string").add("n_words", "long").add("removed", ArrayType(RUN))
    placed = named.withColumn("_part", by_part("_id"))
    done = placed.groupBy("_part").cogroup(later.groupBy("part")).applyInArrow(cut, schema)
    return done.select(*[c for c in named.columns if c != "_id"], "n_words", "removed")


def passage_removal_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``[doc_id, n_words, n_removed, kept_sha256]``: what is left of every document without repeated passages."""
    cleaned = without_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return cleaned.select("doc_id", "n_words", n_removed.alias("n_removed"), F.sha2("text", 256).alias("kept_sha256"))
