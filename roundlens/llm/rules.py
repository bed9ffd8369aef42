"""Quality rules: an isolation forest over rule statistics of every document.

Fixed limits on single statistics miss documents that are odd in combination. Here each document
gets a few shares (symbols, capitals, exclamation marks, words without letters, repeated lines and
words) and its mean word length. A forest of random splits isolates unusual combinations after few
splits, so a short mean path marks an anomaly. Labelled documents set the path length below which a document is rejected:
all labelled documents are counted, and the limit is the one that rejects the most low-quality
documents while losing at most a stated share of the good ones.

The forest is fitted on ``TREES * TREE_ROWS`` documents, the ones with the lowest seeded hash; small
samples per tree are what lets the method isolate anomalies. Everything else covers all documents.

Defined results: a null or empty text has no words and fails the base rule. Documents without
labels are judged like all others. Without any labelled document of both kinds, only the base rule
rejects. Repeated rows get equal results. Additional columns are ignored, or kept by ``keep_good``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundlens.llm.tables import read, stored
from roundlens.llm.text_arrays import ALPHANUMERIC, Words, mix, run_hashes_of_bytes, sliced, split_words, window_hashes

TREES = 100
TREE_ROWS = 256
SEED = 42
GOOD_LOSS = 0.005
WINDOW = 5
STEPS = 10_000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_lines", "n_bare_words")
STATISTICS_SCHEMA = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)

_SYMBOLS, _CAPITALS, _MARKS, _CHARACTERS = (np.zeros(256, bool) for _ in range(4))
_SYMBOLS[list(b"#*$%&|<>")] = True
_CAPITALS[0x41:0x5B] = True
_MARKS[list(b"!?")] = True
_CHARACTERS[:0x80] = _CHARACTERS[0xC0:] = True


def _per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _keyed(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one row."""
    return hashes ^ mix(rows.astype(np.uint64) + np.uint64(1))


def _repeated_words(words: Words) -> np.ndarray:
    """Number of words in windows that occur at least twice in their document."""
    starts = words.windows(WINDOW)
    rows = words.row
    keys = _keyed(window_hashes(words.hashes(), starts, WINDOW), rows[starts])
    order = np.argsort(keys)
    equal = keys[order[1:]] == keys[order[:-1]]
    twice = starts[np.concatenate([order[1:][equal], order[:-1][equal]])]
    covered = np.zeros(len(rows), bool)
    for shift in range(WINDOW):
        covered[twice + shift] = True
    return np.bincount(rows[covered], minlength=len(words.first) - 1)


def _without_letters(words: Words) -> np.ndarray:
    """Whether each word has neither a letter nor a digit."""
    sums = np.zeros(len(words.data) + 1, np.int64)
    np.cumsum(ALPHANUMERIC[words.data], out=sums[1:])
    return sums[words.end] == sums[words.start]


def _duplicate_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word per document, and those among them that equal an earlier one."""
    data, offsets = words.data, words.text_offsets
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    ends = np.minimum(np.append(starts[1:], len(data)), len(data))
    closed = data[ends - 1] == 0x0A
    with_word = np.searchsorted(words.start, ends) > np.searchsorted(words.start, starts)
    starts, ends = starts[with_word], (ends - closed)[with_word]
    rows = np.searchsorted(offsets, starts, "right") - 1
    total = np.bincount(rows, minlength=len(offsets) - 1)
    _, one_of_each = np.unique(_keyed(run_hashes_of_bytes(data, starts, ends), rows), return_index=True)
    return total, total - np.bincount(rows[one_of_each], minlength=len(offsets) - 1)


def statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """The rule statistics of some texts, one array entry per text."""
    words = split_words(texts)
    data, offsets = words.data, words.text_offsets
    inside = np.zeros(len(data) + 1, np.int8)
    inside[words.start] += 1
    inside[words.end] -= 1
    lines, duplicates = _duplicate_lines(words)
    return {
        "n_words": words.counts,
        "word_chars": _per_row(_CHARACTERS[data] & (np.cumsum(inside[:-1], dtype=np.int8) > 0), offsets),
        "n_symbols": _per_row(_SYMBOLS[data], offsets),
        "n_dup_lines": duplicates,
        "n_repeat_words": _repeated_words(words),
        "n_capitals": _per_row(_CAPITALS[data], offsets),
        "n_marks": _per_row(_MARKS[data], offsets),
        "n_lines": lines,
        "n_bare_words": np.bincount(words.row[_without_letters(words)], minlength=len(texts)),
    }


def rule_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the rule statistics of every document."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in sliced(batches):
            counts = statistics(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array(counts[c], pa.int64()) for c in COUNTS)], ["doc_id", *COUNTS]
            )

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(work, STATISTICS_SCHEMA)


def shares(counts: dict[str, np.ndarray]) -> np.ndarray:
    """What the forest splits on: one row per document, independent of its length.

    Square roots keep the extreme documents from taking all random cuts.
    """
    words = np.maximum(counts["n_words"], 1)
    letters = np.maximum(counts["word_chars"], 1)
    return np.sqrt(
        np.column_stack(
            [
                counts["n_symbols"] / words,
                counts["n_capitals"] / letters,
                counts["n_marks"] / words,
                counts["n_bare_words"] / words,
                counts["n_dup_lines"] / np.maximum(counts["n_lines"], 1),
                counts["n_repeat_words"] / words,
                letters / words,
            ]
        )
    )


def base_failed(counts: dict[str, np.ndarray]) -> np.ndarray:
    return (counts["n_words"] < 10) | (100 * counts["n_repeat_words"] > 20 * counts["n_words"])


def _expected_path(n: np.ndarray) -> np.ndarray:
    """Mean depth of an unsuccessful search in a random binary tree over n rows."""
    n = np.maximum(np.asarray(n, float), 1)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / n, n - 1)


@dataclass
class IsolationForest:
    """Complete binary trees: node k has the children 2k + 1 and 2k + 2; rows below the cut go left."""

    column: np.ndarray
    cut: np.ndarray
    path: np.ndarray
    depth: int

    @classmethod
    def fit(cls, rows: np.ndarray, trees: int = TREES, seed: int = SEED) -> IsolationForest:
        rng = np.random.default_rng(seed)
        size = min(TREE_ROWS, len(rows))
        depth = max(1, int(np.ceil(np.log2(max(size, 2)))))
        nodes = 2 ** (depth + 1) - 1
        column, cut, path = np.zeros((trees, nodes), np.int64), np.full((trees, nodes), np.inf), np.zeros((trees, nodes))
        for tree in range(trees):
            members = {0: rows[rng.choice(len(rows), size, replace=False)]}
            for node in range(nodes):
                own = members.pop(node, None)
                level = int(np.log2(node + 1))
                if own is None:
                    # below a leaf every row goes left and keeps the leaf's path
                    path[tree, node] = path[tree, (node - 1) // 2]
                    continue
                path[tree, node] = level + _expected_path(len(own))
                spread = np.flatnonzero(own.max(0) > own.min(0)) if len(own) > 1 else []
                if level == depth or not len(spread):
                    continue
                chosen = rng.choice(spread)
                column[tree, node] = chosen
                cut[tree, node] = rng.uniform(own[:, chosen].min(), own[:, chosen].max())
                left = own[:, chosen] <= cut[tree, node]
                members[2 * node + 1], members[2 * node + 2] = own[left], own[~left]
        return cls(column, cut, path / max(float(_expected_path(size)), 1.0), depth)

    def anomaly(self, rows: np.ndarray) -> np.ndarray:
        """0 to 1; the shorter the mean path, the higher."""
        total, each = np.zeros(len(rows)), np.arange(len(rows))
        for column, cut, path in zip(self.column, self.cut, self.path, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[each, column[node]] > cut[node])
            total += path[node]
        return 2.0 ** (-total / len(self.path))


@dataclass
class RuleModel:
    """A fitted forest and the anomaly above which a document is rejected; no forest rejects nothing."""

    forest: IsolationForest | None
    limit: float = np.inf

    def anomaly(self, counts: dict[str, np.ndarray]) -> np.ndarray:
        return self.forest.anomaly(shares(counts)) if self.forest else np.zeros(len(counts["n_words"]))

    def kept(self, counts: dict[str, np.ndarray], anomaly: np.ndarray) -> np.ndarray:
        return ~base_failed(counts) & (anomaly <= self.limit)


def with_anomaly(measured: DataFrame, model: RuleModel) -> DataFrame:
    """Add the columns ``anomaly``, ``base_failed`` and ``kept`` to rule statistics."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = {c: batch.column(c).to_numpy() for c in COUNTS}
            anomaly = model.anomaly(counts)
            columns = [pa.array(anomaly), pa.array(base_failed(counts)), pa.array(model.kept(counts, anomaly))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "anomaly", "base_failed", "kept"])

    return measured.mapInArrow(work, f"{STATISTICS_SCHEMA}, anomaly double, base_failed boolean, kept boolean")


def calibrated_limit(scored: DataFrame, labels: DataFrame, good_loss: float = GOOD_LOSS) -> float:
    """The anomaly limit that rejects the most low-quality documents for ``good_loss`` of the good ones.

    Only documents that pass the base rule count. The driver gets counts for ``STEPS`` score steps.
    """
    steps = (
        scored.where(~F.col("base_failed"))
        .join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id")
        .groupBy(F.floor(F.col("anomaly") * STEPS).alias("step"))
        .agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad"))
        .collect()
    )
    good, bad = np.zeros(STEPS + 2), np.zeros(STEPS + 2)
    for row in steps:
        good[row["step"]], bad[row["step"]] = row["good"], row["bad"]
    if not good.any() or not bad.any():
        return np.inf
    lost, caught = good[::-1].cumsum()[::-1], bad[::-1].cumsum()[::-1]
    allowed = lost <= good_loss * good.sum()
    best = int(np.flatnonzero(allowed & (caught == caught[allowed].max()))[-1])
    return best / STEPS if caught[best] else np.inf


def fit_rules(measured: DataFrame, labels: DataFrame) -> RuleModel:
    """Fit the forest on a seeded sample of documents and calibrate its limit on all labelled ones."""
    sample = (
        measured.orderBy(F.xxhash64(F.lit(SEED), "doc_id", "n_words", "word_chars"))
        .limit(TREES * TREE_ROWS)
        .select(*COUNTS)
        .toPandas()
    )
    if sample.empty:
        return RuleModel(None)
    forest = IsolationForest.fit(shares({c: sample[c].to_numpy() for c in COUNTS}))
    return RuleModel(forest, calibrated_limit(with_anomaly(measured, RuleModel(forest)), labels))


def rule_verdicts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Rule statistics, anomaly and verdict of every document."""
    measured = stored(rule_statistics(documents), "rule-statistics")
    return with_anomaly(measured, fit_rules(measured, labels))


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns; texts are judged where they are read."""
    model = fit_rules(stored(rule_statistics(documents), "rule-statistics"), labels)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in sliced(batches):
            counts = statistics(part.column("text"))
            yield part.filter(pa.array(model.kept(counts, model.anomaly(counts))))

    return documents.mapInArrow(work, documents.schema)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics of every document and whether the rules and the forest keep it."""
    verdicts = rule_verdicts(read(spark, folder, "documents"), read(spark, folder, "labels"))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return verdicts.select(*columns, "base_failed", "kept", "anomaly")
