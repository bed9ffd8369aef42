"""Benchmark decontamination: find benchmark passages in documents by a prefix-filtered set join.

A benchmark item leaks where ``WINDOW`` consecutive words of it occur in a document; a shorter item
leaks as a whole. Each window is a set of overlapping word triples (shingles), and a document that
contains the window contains all of them, so it is enough to look for one. The join uses the window's
rarest shingle, counted over all documents; a window with a shingle that no document has is out at
once. Where the shingle occurs, its place in the window says where the whole window would have to
begin and end, and its words are compared one by one.

Documents are read twice, once to count and once to look. A filter of fixed size keeps all but
benchmark shingles out of both steps.

Defined results: a null text has no words, like one without letters or digits; such an item never
leaks. Copies of an item all count as items. Rows with the same ``doc_id`` are taken for copies of
one document. Additional columns are ignored, and kept by ``drop_contaminated``. Without benchmark
items every document is clean.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roundlens.llm.hash_filter import HashFilter
from roundlens.llm.tables import read, stored
from roundlens.llm.text_arrays import ALPHANUMERIC, Words, sliced, split_words, window_hashes

WINDOW = 10
SHINGLE = 3

_PLAIN = bytes(b + 32 if 0x41 <= b < 0x5B else b if ALPHANUMERIC[b] else 0x20 for b in range(256))


def _text(words: Words, first: int, end: int) -> str:
    """Words ``first`` to ``end - 1`` in lower case, with single spaces."""
    raw = words.data[words.start[first] : words.end[end - 1]].tobytes()
    return b" ".join(raw.translate(_PLAIN).split()).decode("utf-8", "replace")


def item_windows(benchmark: DataFrame) -> DataFrame:
    """A row for every shingle of every window: its ``offset`` in the window and its ``length`` in words."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in sliced(batches):
            words = split_words(part.column("text"), ALPHANUMERIC)
            hashes = words.hashes(fold_case=True)
            rows: list[tuple] = []
            for row, item in enumerate(part.column("item_id").to_pylist()):
                first, end = int(words.first[row]), int(words.first[row + 1])
                size = min(WINDOW, end - first)
                length = min(SHINGLE, size)
                for at in range(first, end - size + 1 if size else first):
                    starts = np.arange(at, at + size - length + 1)
                    text = _text(words, at, at + size)
                    keys = window_hashes(hashes, starts, length).view(np.int64)
                    rows += [(item, at - first, size, text, o, length, int(k)) for o, k in enumerate(keys)]
            names = ["item_id", "place", "size", "window", "offset", "length", "shingle"]
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.int32(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    schema = "item_id long, place long, size int, window string, offset int, length int, shingle long"
    return benchmark.select("item_id", "text").mapInArrow(work, schema)


def _shingles(words: Words, lengths: list[int], known: HashFilter) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of all shingles that the filter may hold."""
    hashes = words.hashes(fold_case=True)
    places, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for length in lengths:
        starts = words.windows(length)
        found = window_hashes(hashes, starts, length)
        held = known.may_hold(found)
        places.append(starts[held])
        keys.append(found[held])
    return np.concatenate(places), np.concatenate(keys)


def shingle_lists(documents: DataFrame, lengths: list[int], known: HashFilter) -> DataFrame:
    """``doc_id``, ``n_words`` and the benchmark shingles of every document, each once."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in sliced(batches):
            words = split_words(part.column("text"), ALPHANUMERIC)
            places, keys = _shingles(words, lengths, known)
            pairs = np.unique(np.column_stack([words.row[places].astype(np.uint64), keys]), axis=0)
            offsets = np.searchsorted(pairs[:, 0], np.arange(part.num_rows + 1).astype(np.uint64)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(pairs[:, 1].copy().view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(words.counts, pa.int64()), lists], ["doc_id", "n_words", "shingles"]
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        work, "doc_id long, n_words long, shingles array<long>"
    )


def shingle_places(documents: DataFrame, lengths: list[int], keys: HashFilter) -> DataFrame:
    """Where chosen shingles stand: ``place`` in the document, and the words ``around``, ``before`` of them ahead."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in sliced(batches):
            words = split_words(part.column("text"), ALPHANUMERIC)
            places, found = _shingles(words, lengths, keys)
            rows = words.row[places]
            low = np.maximum(places - WINDOW + 1, words.first[rows])
            high = np.minimum(places + WINDOW, words.first[rows + 1])
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id").take(pa.array(rows)),
                    pa.array(places - words.first[rows], pa.int64()),
                    pa.array(found.view(np.int64)),
                    pa.array(places - low, pa.int32()),
                    pa.array([_text(words, a, b) for a, b in zip(low, high, strict=True)], pa.string()),
                ],
                ["doc_id", "place", "shingle", "before", "around"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        work, "doc_id long, place long, shingle long, before int, around string"
    )


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: its words, the words inside leaked windows, and the items they come from."""
    windows = stored(item_windows(benchmark), "benchmark-windows")
    lengths = [row["length"] for row in windows.select("length").distinct().collect()]  # SHINGLE values at most
    lists = stored(shingle_lists(documents, lengths, HashFilter.of(windows, "shingle")), "benchmark-shingles")
    counts = lists.select(F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("documents"))
    counted = windows.join(counts, "shingle", "left")
    rarest = counted.groupBy("item_id", "place", "size", "window").agg(
        F.min_by(F.struct("shingle", "offset"), F.struct(F.coalesce("documents", F.lit(0)), "offset")).alias("key"),
        F.count("documents").alias("present"),
        F.count("*").alias("all"),
    )
    needles = stored(rarest.where("present = all").select("item_id", "size", "window", "key.*"), "benchmark-keys")
    places = stored(shingle_places(documents, lengths, HashFilter.of(needles, "shingle")), "benchmark-places")
    start, first = F.col("place") - F.col("offset"), F.col("before") - F.col("offset")
    inside = (first >= 0) & (first + F.col("size") <= F.size(F.split("around", " ")))
    same = F.array_join(F.slice(F.split("around", " "), first + 1, F.col("size")), " ") == F.col("window")
    hits = (
        places.join(needles, "shingle")
        .where(F.when(inside, same).otherwise(False))
        .select("doc_id", "item_id", start.alias("start"), (start + F.col("size")).alias("end"))
    )
    earlier = Window.partitionBy("doc_id").orderBy("start", "end", "item_id").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    leaks = (
        hits.withColumn("new", F.greatest(F.lit(0), F.col("end") - reached))
        .groupBy("doc_id")
        .agg(F.sum("new").alias("n_hit"), F.collect_set(F.col("item_id").cast("string")).alias("items"))
    )
    return lists.drop("shingles").join(leaks, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.sort_array(F.coalesce("items", F.array().cast("array<string>"))).alias("items"),
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark passage, with all their columns."""
    leaked = contamination(documents, benchmark).where("n_hit > 0").select("doc_id")
    return documents.join(leaked, "doc_id", "left_anti").select(documents.columns)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words and items of the benchmark found in every document."""
    found = contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
