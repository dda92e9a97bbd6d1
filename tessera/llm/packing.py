"""Packing tokenized documents into sequences of a fixed length.

Documents longer than a sequence are cut into full sequences and a rest.
The lengths of the rests form a histogram of bounded size. Combinations of two or three
lengths that fill a sequence are enumerated, non-negative least squares
finds how often to use each so that together they match the histogram, and the lengths
left after rounding down are packed greedily. Only the histogram reaches the driver.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.columns import running_start, small_batches, text_or_empty
from tessera.llm.flat_text import Words, find_words, text_chunks, word_hashes
from tessera.session import ensure_checkpoint_dir
from tessera.sources.tables import read_table

SEQUENCE = 4096
END_ID = 2
KNOWN_WORDS = 1_000_000  # whose ids a worker keeps from one batch to the next
AT_ONCE = 1 << 20  # bytes of text encoded together, which bounds a worker's memory
ENDING = b".,;:!?*$&%#"  # start a new word after a letter
PIECES = "array<struct<start: long, length: long, ids_crc32: long, doc_tokens: long>>"


class WordEncoder:
    """Token ids of whole texts by way of their distinct words.

    For tokenizers that drop white space and never join text across it: a
    text's ids are then those of its words one after the other, and each
    distinct word has to be encoded once. ASCII letters count as the same in
    upper and lower case, and punctuation after a letter is a word of its own, as it is to the tokenizer.
    Only special tokens, such as ``<|endoftext|>``, are told apart by case, so words that may hold one are too.
    """

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        # A character that hardly occurs in text, as a word between words, shows where each one's ids end.
        (self.mark,) = self._ids("\0")
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = np.zeros(256, bool)
        self.special[[t.encode()[0] for t in special if t.lower() != t.upper()]] = True
        self.forget()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)  # in ascending order
        self.start = np.zeros(0, np.int64)
        self.length = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        marked = np.array(self._ids(" \0 ".join([w if "\0" not in w else "" for w in words]) + " \0"), np.uint32)
        ends = np.flatnonzero(marked == self.mark)
        length = np.diff(ends, prepend=-1) - 1
        start = len(self.ids) + ends - length
        self.ids = np.concatenate([self.ids, marked])
        for k in [k for k, w in enumerate(words) if "\0" in w]:
            own = np.array(self._ids(words[k]), np.uint32)
            start[k], length[k] = len(self.ids), len(own)
            self.ids = np.concatenate([self.ids, own])
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.start, self.length = np.insert(self.start, at, start), np.insert(self.length, at, length)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a chunk of texts, and where each text's begin (one more entry than texts)."""
        words = find_words(data, offsets, ends_before=ENDING)
        hashes = word_hashes(data, words)
        if len(places := np.flatnonzero(self.special[data])):
            k = np.unique(np.searchsorted(words.start, places, "right") - 1)
            as_written = Words(words.start[k], words.end[k], words.text[k])
            hashes[k] = word_hashes(data, as_written, fold=False)
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > KNOWN_WORDS:
            self.forget()
        at = np.searchsorted(self.hashes, distinct)
        new = np.append(self.hashes, np.uint64(0))[at] != distinct
        if new.any():
            raw = data.tobytes()
            spans = zip(words.start[first[new]], words.end[first[new]], strict=True)
            self.learn(distinct[new], [raw[a:b].decode("utf-8", "replace") for a, b in spans])
        at = np.searchsorted(self.hashes, distinct)
        length = self.length[at][which]
        ends = np.cumsum(length)
        ids = self.ids[np.repeat(self.start[at][which] - (ends - length), length) + np.arange(ends[-1] if len(ends) else 0)]
        begins = np.append(0, ends)[np.searchsorted(words.text, np.arange(len(offsets)))]
        return ids, begins


def cut_pieces(ids: np.ndarray, sequence: int, end_id: int) -> list[tuple[int, int, int, int]]:
    """``(start, length, checksum, tokens of the document)`` of a document's full sequences and its rest."""
    total, found = len(ids) + 1, []
    for start in range(0, total, sequence):
        part = ids[start : start + sequence]
        checksum, length = zlib.crc32(part.astype("<u4").tobytes()), len(part)
        if length < sequence and start + length == total - 1:
            checksum, length = zlib.crc32(int(end_id).to_bytes(4, "little"), checksum), length + 1
        found.append((start, length, checksum, total))
    return found


_encoders: dict[int, WordEncoder] = {}  # one per tokenizer in each worker


def worker_encoder(tokenizer_json: str) -> WordEncoder:
    """This worker's encoder, with the words that earlier tasks taught it.

    A function of its own, as one defined inside another would take a copy of ``_encoders`` into every task.
    """
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders[key] = WordEncoder(tokenizer_json)
    return _encoders[key]


def tokenized_pieces(docs: DataFrame, tokenizer_json: str, sequence: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """One row per piece: ``[doc_id, start, length, ids_crc32, doc_tokens]``; a null text is empty."""
    small_batches(docs)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = worker_encoder(shared.value)
        names = ["start", "length", "ids_crc32", "doc_tokens"]
        for texts in batches:
            rows, counts = [], [0]
            for _, data, offsets in text_chunks(texts, AT_ONCE):
                ids, begins = encoder.encode(data, offsets)
                for a, b in zip(begins[:-1], begins[1:], strict=True):
                    rows += cut_pieces(ids[a:b], sequence, end_id)
                    counts.append(len(rows))
            columns = np.array(rows, np.int64).reshape(-1, 4).T
            items = pa.StructArray.from_arrays([pa.array(c) for c in columns], names)
            yield pa.ListArray.from_arrays(pa.array(counts, pa.int32()), items)

    found = docs.select("doc_id", F.arrow_udf(pieces, PIECES)(text_or_empty("text")).alias("_pieces"))
    return found.select("doc_id", F.inline("_pieces"))


class Filling(NamedTuple):
    """A way to fill a sequence, ``{length: how many}``, and for how many sequences it is used."""

    lengths: dict[int, int]
    sequences: int


def combinations(lengths: list[int], sequence: int, seconds: int = 8) -> list[dict[int, int]]:
    """Pairs and triples of the given (ascending) lengths that fill a sequence as well as the lengths allow."""
    found = set()

    def largest(room: int) -> int | None:
        at = bisect_right(lengths, room)
        return lengths[at - 1] if at else None

    for a in lengths:
        if (b := largest(sequence - a)) is not None:
            found.add(tuple(sorted((a, b))))
        below = lengths[: bisect_right(lengths, (sequence - a) // 2)]
        for b in below[:: max(1, len(below) // seconds)]:
            if (c := largest(sequence - a - b)) is not None:
                found.add(tuple(sorted((a, b, c))))
    close = [c for c in sorted(found) if sum(c) >= sequence - sequence // 64]
    return [{x: c.count(x) for x in c} for c in close]


def least_squares_counts(ways: list[dict[int, int]], histogram: dict[int, int], sweeps: int = 40) -> np.ndarray:
    """How often to use each way, at least 0, so that the lengths used come closest to the histogram.

    Coordinate descent: each way in turn takes its best count while the others stay.
    """
    left = {length: float(n) for length, n in histogram.items()}
    counts = np.zeros(len(ways))
    for _ in range(sweeps):
        moved = 0.0
        for k, way in enumerate(ways):
            step = sum(m * left[x] for x, m in way.items()) / sum(m * m for m in way.values())
            new = max(0.0, counts[k] + step)
            if change := new - counts[k]:
                counts[k] = new
                moved = max(moved, abs(change))
                for x, m in way.items():
                    left[x] -= m * change
        if moved < 0.01:
            break
    return counts


def plan_fillings(histogram: dict[int, int], sequence: int = SEQUENCE) -> list[Filling]:
    """Fillings that use every length of the histogram exactly as often as it occurs."""
    left = {x: n for x, n in histogram.items() if n > 0}
    fillings = [Filling({sequence: 1}, left.pop(sequence))] if sequence in left else []
    ways = combinations(sorted(left), sequence)
    for way, count in zip(ways, least_squares_counts(ways, left), strict=True):
        n = min(int(count), *(left[x] // m for x, m in way.items()))
        if n > 0:
            fillings.append(Filling(way, n))
            for x, m in way.items():
                left[x] -= n * m
    # The rest: the longest piece first, then always the longest that still fits.
    lengths = sorted(x for x, n in left.items() if n)
    while lengths:
        way, room, at = {}, sequence, len(lengths)
        while at := bisect_right(lengths, room, 0, at):
            x = lengths[at - 1]
            way[x] = min(left[x], room // x)
            room -= way[x] * x
            at -= 1
        n = min(left[x] // m for x, m in way.items())
        fillings.append(Filling(way, n))
        for x, m in way.items():
            left[x] -= n * m
        lengths = [x for x in lengths if left[x]]
    return fillings


def place_table(fillings: list[Filling]) -> np.ndarray:
    """Where the pieces of each length go, one row per run of equal places, in order of length.

    Columns: length, first rank, pieces per sequence, first sequence, offset of the first piece.
    """
    rows, used, sequence_id = [], {}, 0
    for lengths, sequences in fillings:
        offset = 0
        for x, m in lengths.items():
            rows.append((x, used.get(x, 0), m, sequence_id, offset))
            used[x] = used.get(x, 0) + m * sequences
            offset += m * x
        sequence_id += sequences
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def packed(pieces: DataFrame, sequence: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces with a ``length`` each.

    Pieces of one length are interchangeable, so each needs only its rank
    among them to find its place. The table of places is bounded by the number of distinct lengths.
    """
    histogram = {int(r["length"]): int(r["count"]) for r in pieces.groupBy("length").count().collect()}
    shared = pieces.sparkSession.sparkContext.broadcast(place_table(plan_fillings(histogram, sequence)))

    def places(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        table = shared.value
        # Length and rank as one sortable number; ranks stay far below 2 ** 48.
        keys = (table[:, 0] << 48) + table[:, 1]
        for lengths, ranks in batches:
            length, rank = lengths.to_numpy(zero_copy_only=False), ranks.to_numpy(zero_copy_only=False)
            _, first, many, sequence_id, offset = table[np.searchsorted(keys, (length << 48) + rank, "right") - 1].T
            found = [sequence_id + (rank - first) // many, offset + (rank - first) % many * length]
            yield pa.StructArray.from_arrays([pa.array(x) for x in found], ["sequence_id", "offset"])

    numbered = pieces.withColumns({"_row": F.monotonically_increasing_id(), "_one": F.lit(1).cast("long")})
    ranked = running_start(numbered.withColumnRenamed("start", "_start"), "length", "_one", ["_row"])
    place = F.arrow_udf(places, "sequence_id long, offset long")
    return (
        ranked.withColumn("_place", place("length", "start"))
        .drop("start")
        .withColumnRenamed("_start", "start")
        .select(*pieces.columns, "_place.sequence_id", "_place.offset")
    )


def pack_documents(docs: DataFrame, tokenizer_json: str, sequence: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """Tokenize and pack documents: one row per piece.

    Returns ``[doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset]``. Every document ends with ``end_id``; an empty or null text is that id alone. Repeated
    rows are packed each on their own. The pieces, without their ids, are checkpointed once.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    return packed(tokenized_pieces(docs, tokenizer_json, sequence, end_id).checkpoint(), sequence)


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's definition from ``folder``, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def document_packing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens; see ``pack_documents``."""
    return pack_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_tokenizer())
