"""Language-model scores from a hashed maximum-entropy model with a class-factored softmax.

A word is found in ``LEVELS`` steps, each a softmax over ``BRANCHES`` branches: first its class, then a group
inside the class, and so on. Classes are hashed word endings and groups are hashed words, so every word has a
place, seen or not. In each step a branch has the odds ``its count of tokens * exp(sum of weights)``, with one
weight for each of three context features: the previous word (n-gram), the word before it (skip) and the
classes of both. Weights are hashed by feature and step to one of ``ROWS`` rows. In the last group a word gets
its share of the counts, ``(count + 0.5) / total of the group``. Each group leaves room for one unseen word,
so the probabilities of all words add up to one. Without context the odds are those of plain word counts.

**Counting.** Each task packs its documents into blocks of about ``BLOCK_TOKENS`` tokens: the distinct
words once, and each token as a number into them. Counts are summed over all blocks, and every block
gets back the counts of its own words. So a word costs one row per block, not per occurrence. The
``COMMON_WORDS`` most frequent words, which nearly every block has, are sent to all tasks instead.

**Training.** Every task starts from the current weights and makes gradient steps over its own blocks.
In each step the expected branch is replaced by one drawn from the model, which leaves the gradient right
on average and touches two weights per feature. The changes of all tasks are averaged row by row,
weighted by how often a task has seen the row. The first round uses an eighth of the blocks, the second
the others. The weights have a fixed size; everything else grows with the corpus and stays in Spark.
Blocks are numbered by partition and place, draws are seeded and averages are sums of whole numbers, so two
runs over the same files give the same scores.

Words are compared by 64-bit hashes whose lowest bits are the class.

Defined results: a null or empty text is one end token. Documents without an id are trained on.
Without training documents all words are equally likely. Repeated rows get equal scores. Additional
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roundlens.llm.tables import read, stored
from roundlens.llm.text_arrays import ALPHANUMERIC, Words, mix, sliced, split_words

FOLDS = 5
HELD_OUT_FOLD = 1
BLOCK_TOKENS = 1 << 19
COMMON_WORDS = 1 << 16
BRANCH_BITS = 5
BRANCHES = 1 << BRANCH_BITS
LEVELS = 3
GROUPS = BRANCHES**LEVELS
ROWS = 1 << 16
STEP_TOKENS = 4096
RATE = 0.3
CALM = 10.0
FIRST_SHARE = 8
PLACE_SHIFT = 40
PARTITION_SHIFT = 32
FRACTION_BITS = 20
SEED = 42

_U = np.uint64
_CLASS_BITS = np.uint64(BRANCHES - 1)
_SPREAD = _U(0x9E3779B97F4A7C15)
#: Where the places of each level begin when all inner nodes of the tree are numbered level by level.
TREE_STARTS = [(BRANCHES**level - 1) // (BRANCHES - 1) for level in range(LEVELS + 1)]
_FOLDED = np.arange(256)
_FOLDED[0x41:0x5B] += 0x20

BLOCK_SCHEMA = "block long, doc_ids array<long>, sizes array<int>, trained array<boolean>, tokens binary, words array<long>, counts array<int>"


def fold(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS


def _with_class(hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
    return (hashes & ~_CLASS_BITS) | (mix(endings.astype(np.uint64) + _U(1)) & _CLASS_BITS)


#: The token that closes every text.
END = _with_class(np.array([0x656E64], np.uint64), np.array([0]))


def word_keys(words: Words) -> np.ndarray:
    """A hash of each word with its class in the lowest bits. The class comes from the last two bytes before a mark."""
    last = words.end - 1
    last = last - (~ALPHANUMERIC[words.data[last]] & (last > words.start))
    before = np.maximum(last - 1, words.start)
    return _with_class(words.hashes(fold_case=True), _FOLDED[words.data[last]] * 256 + _FOLDED[words.data[before]])


def pack(numbers: np.ndarray) -> bytes:
    """Numbers as four planes of bytes, the high ones mostly zero, which files compress well."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def token_blocks(documents: DataFrame) -> DataFrame:
    """All documents as blocks. ``documents`` has ``doc_id``, ``text`` and ``trained``."""

    def packed(parts: list[tuple], block: int) -> pa.RecordBatch:
        ids, sizes, trained, keys = (np.concatenate(column) for column in zip(*parts, strict=True))
        words, tokens = np.unique(keys, return_inverse=True)
        counts = np.bincount(tokens[np.repeat(trained, sizes)], minlength=len(words))
        row = [block, ids.tolist(), sizes.tolist(), trained.tolist(), pack(tokens), words.view(np.int64), counts]
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.bool_()), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int32())]
        names = ["block", "doc_ids", "sizes", "trained", "tokens", "words", "counts"]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], names)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size, block = [], 0, TaskContext.get().partitionId() << PARTITION_SHIFT
        for part in sliced(batches):
            words = split_words(part.column("text"))
            keys = np.insert(word_keys(words), words.first[1:], END)
            ids = np.array(part.column("doc_id").to_pylist(), object)
            parts.append((ids, words.counts + 1, part.column("trained").to_numpy(zero_copy_only=False), keys))
            size += len(keys)
            if size >= BLOCK_TOKENS:
                yield packed(parts, block)
                parts, size, block = [], 0, block + 1
        if parts:
            yield packed(parts, block)

    return documents.mapInArrow(work, BLOCK_SCHEMA)


@dataclass
class Block:
    """The documents of one block, with the context features and group of every token."""

    doc_ids: list
    sizes: np.ndarray
    trained: np.ndarray
    tokens: np.ndarray
    groups: np.ndarray
    features: list[np.ndarray]

    @classmethod
    def of(cls, row: dict) -> Block:
        sizes, tokens = np.array(row["sizes"]), unpack(row["tokens"])
        keys = row["words"].view(np.uint64)[tokens]
        classes = (keys & _CLASS_BITS).astype(np.int64)
        first = np.concatenate([[0], np.cumsum(sizes)[:-1]])

        def back(values: np.ndarray, steps: int) -> np.ndarray:
            """Values of the token ``steps`` earlier, 0 before the text's first."""
            moved = np.zeros_like(values)
            moved[steps:] = values[:-steps]
            for step in range(steps):
                moved[(first + step)[sizes > step]] = 0
            return moved

        both = back(classes + 1, 1) * (BRANCHES + 1) + back(classes + 1, 2)
        features = [mix(h) for h in (back(keys, 1) + _U(1), back(keys, 2) + _U(2), both.astype(np.uint64) + _U(3))]
        groups = (keys & _U(GROUPS - 1)).astype(np.int64)
        return cls(row["doc_ids"], sizes, np.array(row["trained"], bool), tokens, groups, features)

    def steps(self, tokens: np.ndarray | slice) -> Iterator[tuple[list[np.ndarray], np.ndarray, np.ndarray]]:
        """For each level: the weight rows of some tokens, their places in the tree and the branches they take."""
        groups, features = self.groups[tokens], [f[tokens] for f in self.features]
        for level in range(LEVELS):
            place = TREE_STARTS[level] + (groups & (BRANCHES**level - 1))
            step = mix(place.astype(np.uint64) + _U(1))
            rows = [((f ^ step) * _SPREAD >> _U(64 - ROWS.bit_length() + 1)).astype(np.int64) for f in features]
            yield rows, place, groups >> (BRANCH_BITS * level) & (BRANCHES - 1)


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[Block, dict]]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            yield Block.of({k: v.values.to_numpy() if k == "words" else v.as_py() for k, v in row.items() if k != "counts"}), row


def branch_odds(group_total: np.ndarray) -> np.ndarray:
    """Log share of every branch at each place of the tree, from the totals of its last groups."""
    odds = []
    for level in range(LEVELS):
        # the lowest bits of a group are its first branch
        totals = group_total.reshape(-1, BRANCHES ** (level + 1)).sum(0).reshape(BRANCHES, -1).T
        odds.append(np.log(totals / totals.sum(1, keepdims=True)))
    return np.concatenate(odds).astype(np.float32)


class TreeModel:
    """Softmax weights: one line of ``BRANCHES`` numbers for each of ``ROWS`` hashed features."""

    def __init__(self, odds: np.ndarray, weights: np.ndarray | None = None):
        self.odds = odds
        self.weights = np.zeros((ROWS, BRANCHES), np.float32) if weights is None else weights.copy()
        self.seen = np.zeros(ROWS, np.int64)
        self.sum, self.one = (np.empty((STEP_TOKENS, BRANCHES), np.float32) for _ in range(2))

    def unscaled(self, rows: list[np.ndarray], place: np.ndarray) -> np.ndarray:
        """Branch probabilities times a factor, in a buffer that the next call reuses."""
        total, one = self.sum[: len(place)], self.one[: len(place)]
        np.take(self.odds, place, axis=0, out=total, mode="clip")
        for row in rows:
            np.take(self.weights, row, axis=0, out=one, mode="clip")
            total += one
        return np.exp(np.minimum(total, 60, out=total), out=total)

    def train(self, block: Block, rng: np.random.Generator) -> None:
        """One gradient step per level for every ``STEP_TOKENS`` training tokens."""
        places = np.flatnonzero(np.repeat(block.trained, block.sizes))
        flat = self.weights.reshape(-1)
        for at in range(0, len(places), STEP_TOKENS):
            for rows, place, true in block.steps(places[at : at + STEP_TOKENS]):
                reached = np.cumsum(self.unscaled(rows, place), axis=1, out=self.one[: len(place)])
                luck = rng.random(len(place), np.float32) * reached[:, -1]
                drawn = np.minimum((reached < luck[:, None]).sum(1), BRANCHES - 1)
                for row in rows:
                    np.add.at(self.seen, row, 1)
                    step = (RATE / np.sqrt(CALM + self.seen[row])).astype(np.float32)
                    np.add.at(flat, row * BRANCHES + true, step)
                    np.subtract.at(flat, row * BRANCHES + drawn, step)

    def log_probabilities(self, block: Block) -> np.ndarray:
        """Log10 probability of every token's group."""
        result = np.zeros(len(block.tokens))
        for at in range(0, len(result), STEP_TOKENS):
            here = slice(at, at + STEP_TOKENS)
            for rows, place, true in block.steps(here):
                odds = self.unscaled(rows, place)
                result[here] += np.log10(odds[np.arange(len(odds)), true] / odds.sum(1))
        return result


def train_round(blocks: DataFrame, odds: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Train on each task's blocks from the same weights, and average the changes."""
    changes = [f"c{i}" for i in range(BRANCHES)]

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, rng = TreeModel(odds, weights), np.random.default_rng(SEED)
        for block, _ in _blocks(batches):
            model.train(block, rng)
        rows = np.flatnonzero(model.seen)
        moved = (model.weights - weights)[rows]
        columns = [pa.array(rows, pa.int32()), pa.array(model.seen[rows]), *(pa.array(moved[:, i]) for i in range(BRANCHES))]
        yield pa.RecordBatch.from_arrays(columns, ["row", "seen", *changes])

    by_task = blocks.mapInArrow(work, "row int, seen long, " + ", ".join(f"{c} float" for c in changes))
    # whole numbers add up to the same sum in any order
    sums = [F.sum(F.round(F.col(c).cast("double") * F.col("seen") * (1 << FRACTION_BITS)).cast("long")) for c in changes]
    means = [(total / F.sum("seen") / (1 << FRACTION_BITS)).cast("float").alias(c) for c, total in zip(changes, sums, strict=True)]
    found = by_task.groupBy("row").agg(*means).toPandas()  # ROWS lines at most
    result = weights.copy()
    result[found["row"].to_numpy()] += found[changes].to_numpy(np.float32)
    return result


def train_tree(blocks: DataFrame, odds: np.ndarray) -> np.ndarray:
    weights = np.zeros((ROWS, BRANCHES), np.float32)
    first = F.pmod(F.xxhash64("block"), F.lit(FIRST_SHARE)) == 0
    for share in (first, ~first):
        weights = train_round(blocks.where(share), odds, weights)
    return weights


def _text_sums(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Sums over the tokens of each text."""
    return pa.array(np.add.reduceat(values, np.cumsum(sizes) - sizes))


def group_scores(blocks: DataFrame, weights: np.ndarray, group_total: np.ndarray, common: pd.DataFrame) -> DataFrame:
    """The blocks without their words, and what each text gets from groups and ``common`` words.

    ``groups`` are log group probabilities over the groups' totals. ``common`` is what the counts of
    common words add to those of unseen ones, and ``n_common`` the number of their occurrences.
    """
    common_words, surplus = common["word"].to_numpy(), np.log10(common["n"].to_numpy() + 0.5) - np.log10(0.5)

    odds, log_total = branch_odds(group_total), np.log10(group_total)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = TreeModel(odds, weights)
        for block, row in _blocks(batches):
            words = row["words"].values.to_numpy()
            places = np.minimum(np.searchsorted(common_words, words), max(len(common_words) - 1, 0))
            found = common_words[places] == words if len(common_words) else np.zeros(len(words), bool)
            added = np.zeros(len(words))
            added[found] = surplus[places[found]]
            sums = [
                _text_sums(model.log_probabilities(block) - log_total[block.groups], block.sizes),
                _text_sums(added[block.tokens], block.sizes),
                _text_sums(found[block.tokens].astype(np.int64), block.sizes),
            ]
            kept = [pa.array([row[name].as_py()], row[name].type) for name in names[:5]]
            yield pa.RecordBatch.from_arrays([*kept, *(pa.array([v.to_pylist()], pa.list_(v.type)) for v in sums)], names)

    names = ["block", "doc_ids", "sizes", "trained", "tokens", "groups", "common", "n_common"]
    schema = "block long, doc_ids array<long>, sizes array<int>, trained array<boolean>, tokens binary, groups array<double>, common array<double>, n_common array<long>"
    return blocks.mapInArrow(work, schema)


def word_scores(blocks: DataFrame, all_total: float) -> DataFrame:
    """One row per text from the blocks of ``group_scores`` and the counts of their ``known`` words.

    A known word is its place in the block, shifted by ``PLACE_SHIFT`` bits, plus its count.
    """

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                sizes, tokens = row["sizes"].values.to_numpy(), unpack(row["tokens"].as_py())
                count = np.zeros(int(tokens.max()) + 1, np.int64)
                if row["known"].is_valid:
                    known = row["known"].values.to_numpy()
                    count[known >> PLACE_SHIFT] = known & ((1 << PLACE_SHIFT) - 1)
                log_count = _text_sums(np.log10(count + 0.5)[tokens], sizes).to_numpy() + row["common"].values.to_numpy()
                n_known = _text_sums((count > 0)[tokens].astype(np.int64), sizes).to_numpy()
                columns = [
                    row["doc_ids"].values,
                    pa.array(~row["trained"].values.to_numpy(zero_copy_only=False)),
                    pa.array(sizes, pa.int64()),
                    pa.array(n_known + row["n_common"].values.to_numpy()),
                    pa.array(log_count - sizes * np.log10(all_total)),
                    pa.array(log_count + row["groups"].values.to_numpy()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    return blocks.mapInArrow(work, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")


def score_texts(documents: DataFrame, held_out: Column) -> DataFrame:
    """Score every document with a model of those that aren't ``held_out``."""
    marked = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", (~held_out).alias("trained"))
    blocks = stored(token_blocks(marked), "model-blocks")
    seen = blocks.select(F.explode(F.arrays_zip("words", "counts")).alias("w")).where("w.counts > 0")
    counts = stored(seen.groupBy(F.col("w.words").alias("word")).agg(F.sum("w.counts").alias("n")), "model-counts")
    of_group = counts.groupBy(F.col("word").bitwiseAND(GROUPS - 1).alias("group")).agg(F.sum("n").alias("n"), F.count("*").alias("words"))
    totals = of_group.toPandas()  # GROUPS lines at most
    n_tokens, n_words = int(totals["n"].sum()), int(totals["words"].sum())
    group_total = np.full(GROUPS, 0.5)
    group_total[totals["group"].to_numpy(int)] += totals["n"].to_numpy(float) + 0.5 * totals["words"].to_numpy(float)
    common = stored(counts.orderBy(F.desc("n"), "word").limit(COMMON_WORDS), "model-common-words")
    places = blocks.select("block", F.posexplode("words").alias("place", "word"))
    rare = places.join(F.broadcast(common.select("word")), "word", "left_anti")  # COMMON_WORDS rows at most
    known = F.shiftleft(F.col("place").cast("long"), PLACE_SHIFT) + F.col("n")
    known = rare.join(counts, "word").groupBy("block").agg(F.collect_list(known).alias("known"))
    weights = train_tree(blocks, branch_odds(group_total))
    scored = group_scores(blocks, weights, group_total, common.toPandas().sort_values("word")).join(known, "block", "left")
    return word_scores(scored, n_tokens + 0.5 * (n_words + 1)).withColumn("train_tokens", F.lit(n_tokens).cast("long"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under the model, and under plain word counts."""
    held_out = F.coalesce(fold(F.col("doc_id")) == HELD_OUT_FOLD, F.lit(False))
    scored = score_texts(read(spark, folder, "documents"), held_out)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
