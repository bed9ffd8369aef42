"""Substring de-duplication: remove passages that an earlier document already has.

A word goes if it lies in a window of ``WINDOW`` consecutive words that also starts in a document
with a smaller id. Comparing every window of a corpus would shuffle one row per word, so the search
goes by doubling. First, windows of half the length are compared, and of these only a few per
document: each full window elects the half-length window with the lowest hash inside it. The same
words elect the same one wherever they stand, so no repeated window is missed, while neighbours mostly
elect the same one. Full windows are then compared only where the elected half repeats in another
document. Longer repeated passages need no further doubling, for their windows cover them.

Windows are compared by 64-bit hashes at both lengths. Sums per hash are combined before the shuffle,
and the joins on hashes can be split where one passage stands in very many documents.

Defined results: a null text has no words, and nothing is removed from a text shorter than a window.
Repeats inside one document stay. Rows that share a ``doc_id`` don't remove each other's passages.
Additional columns are ignored. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundlens.llm.hash_filter import only_members
from roundlens.llm.tables import read, stored
from roundlens.llm.text_arrays import Words, sliced, split_words, window_hashes

WINDOW = 50


def _sliding(values: np.ndarray, width: int, least: Callable) -> np.ndarray:
    """``least`` (a minimum or maximum) over every run of ``width`` values."""
    reach = 1
    while 2 * reach <= width:
        values = least(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return least(values[: len(values) - rest], values[rest:]) if rest else values


def _halves(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the half-length windows, first words of the full ones, and the lowest hash in each of those."""
    half = (window + 1) // 2
    hashes = window_hashes(words.hashes(), np.arange(len(words.start) - half + 1), half)
    starts = words.windows(window)
    return hashes, starts, _sliding(hashes, window - half + 1, np.minimum)[starts]


def elected_halves(words: Words, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the half-length windows that some full window elects."""
    if len(words.start) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes, starts, lowest = _halves(words, window)
    reach = len(hashes) - (len(words.start) - window)
    electing = np.zeros(len(hashes) + reach - 1, np.uint64)
    electing[starts + reach - 1] = lowest
    places = np.flatnonzero(hashes == _sliding(electing, reach, np.maximum))
    return places, hashes[places]


def windows_at(words: Words, places: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """First words of the full windows whose elected half is at one of ``places``."""
    hashes, starts, lowest = _halves(words, window)
    known = np.full(len(hashes), np.iinfo(np.uint64).max)
    known[places] = hashes[places]
    reach = len(hashes) - (len(words.start) - window)
    return starts[_sliding(known, reach, np.minimum)[starts] == lowest]


def _lists(rows: np.ndarray, n_rows: int, *columns: np.ndarray) -> list[pa.Array]:
    """Per row, the values of each column; ``rows`` is ascending."""
    offsets = pa.array(np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32))
    return [pa.ListArray.from_arrays(offsets, pa.array(c)) for c in columns]


def _places(part: pa.RecordBatch, words: Words) -> np.ndarray:
    """The column ``places`` of a batch, as word numbers of the whole batch."""
    lists = part.column("places")
    rows = np.repeat(np.arange(part.num_rows), lists.value_lengths().to_numpy())
    return lists.flatten().to_numpy() + words.first[rows]


def _digest(words: Iterable[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def first_halves(documents: DataFrame, window: int) -> DataFrame:
    """Per document: word count, digest of all words, places and hashes of its elected halves."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in sliced(batches):
            words = split_words(part.column("text"))
            places, hashes = elected_halves(words, window)
            rows = words.row[places]
            lists = _lists(rows, part.num_rows, (places - words.first[rows]).astype(np.int32), hashes.view(np.int64))
            texts = part.column("text").fill_null("").cast(pa.binary())
            digests = pa.array([_digest(t.as_py().split()) for t in texts], pa.string())
            columns = [part.column("doc_id"), pa.array(words.counts, pa.int64()), digests, *lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "all_sha256", "places", "hashes"])

    schema = "doc_id long, n_words long, all_sha256 string, places array<int>, hashes array<long>"
    return documents.mapInArrow(work, schema)


def full_windows(located: DataFrame, window: int) -> DataFrame:
    """Places and hashes of the full windows around each document's repeated halves."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in sliced(batches):
            words = split_words(part.column("text"))
            starts = windows_at(words, _places(part, words), window)
            hashes = window_hashes(words.hashes(), starts, window)
            rows = words.row[starts]
            lists = _lists(rows, part.num_rows, (starts - words.first[rows]).astype(np.int32), hashes.view(np.int64))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *lists], ["doc_id", "places", "hashes"])

    return located.mapInArrow(work, "doc_id long, places array<int>, hashes array<long>")


def without_windows(located: DataFrame, window: int) -> DataFrame:
    """What is left of each text without the words of the windows at its ``places``."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in sliced(batches):
            words = split_words(part.column("text"))
            edges = np.zeros(len(words.start) + 1, np.int32)
            starts = _places(part, words)
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + window, -1)
            gone = np.cumsum(edges[:-1]) > 0
            kept, removed = [], []
            for row, text in enumerate(part.column("text").fill_null("").cast(pa.binary())):
                own = gone[words.first[row] : words.first[row + 1]]
                kept.append(b" ".join(w for w, g in zip(text.as_py().split(), own.tolist(), strict=True) if not g))
                removed.append(int(own.sum()))
            columns = [part.column("doc_id"), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_removed", "kept_text"])

    return located.mapInArrow(work, "doc_id long, n_removed long, kept_text string")


def _with_places(documents: DataFrame, found: DataFrame) -> DataFrame:
    """The texts of the documents in ``found``, with all their places. Other texts aren't shuffled."""
    places = found.groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    return only_members(documents, "doc_id", found).join(places, "doc_id")


def _in_earlier_or_any(lists: DataFrame, earlier: bool) -> DataFrame:
    """Places whose hash another document has too, or with ``earlier`` one with a smaller id."""
    rows = lists.select("doc_id", F.explode(F.arrays_zip("places", "hashes")).alias("w"))
    rows = rows.select("doc_id", F.col("w.places").alias("place"), F.col("w.hashes").alias("hash"))
    owners = rows.groupBy("hash").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    shared = stored(owners.where("low < high").select("hash", "low"), "passages-shared")
    found = rows.join(shared, "hash")
    return (found.where("low < doc_id") if earlier else found).select("doc_id", "place")


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW) -> tuple[DataFrame, DataFrame]:
    """Every document's word count and digest, and the remaining text of those that lose words."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    halves = stored(first_halves(texts, window), "passages-halves")
    repeated = stored(_in_earlier_or_any(halves, earlier=False), "passages-repeated")
    windows = stored(full_windows(_with_places(texts, repeated), window), "passages-windows")
    covered = stored(_in_earlier_or_any(windows, earlier=True), "passages-covered")
    return halves.select("doc_id", "n_words", "all_sha256"), without_windows(_with_places(texts, covered), window)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words per document, how many of them repeat an earlier document, and a digest of the others."""
    every, changed = remove_repeated_passages(read(spark, folder, "documents"))
    digests = changed.select("doc_id", "n_removed", F.sha2(F.col("kept_text"), 256).alias("kept_sha256"))
    return every.join(digests, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("kept_sha256", "all_sha256").alias("kept_sha256"),
    )
