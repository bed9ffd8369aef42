"""Quality classifier by attention-based multiple-instance learning.

A label says that a document is good or bad, not which part makes it so. Each document is therefore a
bag of passages of ``PASSAGE_WORDS`` words. Every passage is encoded from counts of its characters and
repeats, and from how its words and word pairs lean: towards good or towards bad documents in the training
sample. A gated attention layer learns from the document labels which passages matter, and the
document's score comes from the attention-weighted sum of its encoded passages. Whole texts are scored,
however long, in one pass without a shuffle.

The network is fitted on ``TRAINING_DOCUMENTS`` labelled documents at most, those with the lowest
seeded hash among documents outside the held-out fifth. Its only inputs are texts. Words and pairs are hashed
to ``TERMS`` terms. A term's lean is the log ratio of the shares of good and bad documents that hold it. A
training document is encoded with leans from the other ``PARTS - 1`` parts of the sample, so that its own label
never reaches its features.

Defined results: a null or empty text is one passage without words and gets a score like any other.
Labels that are null or belong to no document are ignored. Without any training label every document
scores 0.5. Repeated rows get equal scores. Additional columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roundlens.llm.hash_filter import only_members
from roundlens.llm.tables import read, stored
from roundlens.llm.text_arrays import ALPHANUMERIC, Words, sliced, split_words, window_hashes

PASSAGE_WORDS = 64
TRAINING_DOCUMENTS = 4_000
HELD_OUT_FOLD = 0
FOLDS = 5
GOOD_FROM = 0.3
TERMS = 1 << 17
PARTS = 5
#: Documents with no lean that are added to a term's own, so that rare terms count little.
PRIOR_DOCUMENTS = 4
HIDDEN = 16
STEPS = 400
RATE = 0.02
DECAY = 1e-4
SEED = 42

#: Kinds of characters that are counted in a passage.
CHARACTERS = (b"#$%&*<>", b"|", b"!?", b".,;:", b"0123456789", bytes(range(0x41, 0x5B)), b"\n", b"\"'()[]{}=+/\\@_-")


def fold(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS


def term_numbers(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The term of every word, and of the pair that it forms with the word before it (0 at a text's first word)."""
    hashes = words.hashes(fold_case=True)
    pairs = np.zeros(len(hashes), np.int64)
    second = words.windows(2) + 1
    pairs[second] = 1 + (window_hashes(hashes, second - 1, 2) % np.uint64(TERMS - 1)).astype(np.int64)
    return 1 + (hashes % np.uint64(TERMS - 1)).astype(np.int64), pairs


def document_terms(labelled: DataFrame) -> DataFrame:
    """The distinct terms of every document as rows of ``part``, ``quality`` and ``term``."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in sliced(batches):
            words = split_words(part.column("text"))
            held = np.unique(np.concatenate([words.row * TERMS + terms for terms in term_numbers(words)]))
            row, term = held // TERMS, held % TERMS
            columns = [part.column(name).take(pa.array(row)) for name in ("part", "quality")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(term)], ["part", "quality", "term"])

    return labelled.mapInArrow(work, "part int, quality int, term long").where("term > 0")


def term_counts(labelled: DataFrame) -> DataFrame:
    """One row per ``term``: in how many documents of each part and quality it stands."""
    cells = (
        F.count_if((F.col("part") == part) & (F.col("quality") == quality)).cast("int").alias(f"{part}-{quality}")
        for part, quality in np.ndindex(PARTS, 2)
    )
    return document_terms(labelled).groupBy("term").agg(*cells)


def term_leans(labelled: DataFrame) -> np.ndarray:
    """``PARTS + 1`` lines of leans: line p leaves out part p of the sample, the last line leaves out none."""
    counts, sizes = np.zeros((PARTS, 2, TERMS), np.float32), np.zeros((PARTS, 2), np.float32)
    found = term_counts(labelled).toArrow()  # TERMS rows at most
    terms = found.column("term").to_numpy()
    for part, quality in np.ndindex(PARTS, 2):
        counts[part, quality, terms] = found.column(f"{part}-{quality}").to_numpy()
    documents = labelled.groupBy("part", "quality").count().toPandas()
    sizes[documents["part"], documents["quality"]] = documents["count"]
    counts, sizes = (np.concatenate([a.sum(0) - a, a.sum(0)[None]]) for a in (counts, sizes))
    share = (sizes + 1) / (sizes.sum(1, keepdims=True) + 2)
    held = counts / share[:, :, None] + PRIOR_DOCUMENTS
    return np.log(held[:, 1] / held[:, 0])


def encoded_passages(texts: pa.Array, leans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One line of features per passage, and for every text where its passages begin.

    ``leans`` has one number per term.
    """
    words = split_words(texts)
    per_text = np.maximum(1, -(-words.counts // PASSAGE_WORDS))
    first = np.concatenate([[0], np.cumsum(per_text)])
    number = np.arange(first[-1]) - np.repeat(first[:-1], per_text)
    begin = np.repeat(words.first[:-1], per_text) + number * PASSAGE_WORDS
    end = np.minimum(begin + PASSAGE_WORDS, np.repeat(words.first[1:], per_text))
    n_words = end - begin
    # a passage reaches to the next one's first byte
    starts = np.append(words.start, len(words.data))
    low = np.where(number == 0, np.repeat(words.text_offsets[:-1], per_text), starts[begin])
    high = np.append(low[1:], len(words.data))

    def between(flags: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[b] - sums[a]

    features = []
    for kind in CHARACTERS:
        counted = np.zeros(256, bool)
        counted[list(kind)] = True
        features.append(between(counted[words.data], low, high))
    hashes = words.hashes()
    same = np.zeros((2, len(hashes)), bool)
    same[0, 1:], same[1, 2:] = hashes[1:] == hashes[:-1], hashes[2:] == hashes[:-2]
    letters = np.concatenate([[0], np.cumsum(ALPHANUMERIC[words.data], dtype=np.int64)])
    features += [between(s, begin, end) for s in same]
    features.append(between(letters[words.end] == letters[words.start], begin, end))
    features.append(between(words.end - words.start, begin, end) / 8)
    shares = np.sqrt(np.column_stack(features) / np.maximum(n_words, 1)[:, None])
    leaning = [np.concatenate([[0], np.cumsum(leans[terms], dtype=float)]) for terms in term_numbers(words)]
    return np.column_stack([shares, *((sums[end] - sums[begin]) / np.maximum(n_words, 1) for sums in leaning)]), first


class AttentionModel:
    """Encoder, gated attention and output layer, with their gradients."""

    def __init__(self, rows: np.ndarray, leans: np.ndarray, seed: int = SEED):
        self.leans = leans
        rng = np.random.default_rng(seed)
        self.mean, self.scale = rows.mean(0), rows.std(0) + 1e-3
        def draw(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        self.weights = {
            "encode": draw(rows.shape[1], HIDDEN), "shift": np.zeros(HIDDEN), "look": draw(HIDDEN, HIDDEN),
            "gate": draw(HIDDEN, HIDDEN), "attend": draw(HIDDEN, 1)[:, 0], "judge": draw(HIDDEN, 1)[:, 0], "bias": np.zeros(1),
        }

    def forward(self, rows: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w, sizes, starts = self.weights, np.diff(first), first[:-1]
        x = (rows - self.mean) / self.scale
        h = np.tanh(x @ w["encode"] + w["shift"])
        look, gate = np.tanh(h @ w["look"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        raw = (look * gate) @ w["attend"]
        share = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), sizes))
        share /= np.repeat(np.add.reduceat(share, starts), sizes)
        bag = np.add.reduceat(share[:, None] * h, starts)
        score = 1 / (1 + np.exp(-(bag @ w["judge"] + w["bias"])))
        return {"x": x, "h": h, "look": look, "gate": gate, "share": share, "bag": bag, "score": score}

    def gradients(self, rows: np.ndarray, first: np.ndarray, good: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss."""
        w, sizes, s = self.weights, np.diff(first), self.forward(rows, first)
        error = (s["score"] - good) / len(good)
        per_passage = np.repeat(error, sizes)
        judged = s["h"] @ w["judge"]
        mean = np.repeat(s["bag"] @ w["judge"], sizes)
        d_raw = per_passage * s["share"] * (judged - mean)
        d_mix = d_raw[:, None] * w["attend"]
        d_look = d_mix * s["gate"] * (1 - s["look"] ** 2)
        d_gate = d_mix * s["look"] * s["gate"] * (1 - s["gate"])
        d_h = (per_passage * s["share"])[:, None] * w["judge"] + d_look @ w["look"].T + d_gate @ w["gate"].T
        d_in = d_h * (1 - s["h"] ** 2)
        return {
            "encode": s["x"].T @ d_in, "shift": d_in.sum(0), "look": s["h"].T @ d_look, "gate": s["h"].T @ d_gate,
            "attend": (s["look"] * s["gate"]).T @ d_raw, "judge": s["bag"].T @ error, "bias": error.sum(keepdims=True),
        }

    def fit(self, rows: np.ndarray, first: np.ndarray, good: np.ndarray) -> AttentionModel:
        """Gradient steps over all passages, with running moments for the step sizes (Adam)."""
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        for step in range(1, STEPS + 1):
            for k, g in self.gradients(rows, first, good).items():
                g = g + DECAY * self.weights[k]
                m, v = moments[k] = (0.9 * moments[k][0] + 0.1 * g, 0.999 * moments[k][1] + 0.001 * g * g)
                self.weights[k] = self.weights[k] - RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        return self

    def score(self, texts: pa.Array) -> np.ndarray:
        return self.forward(*encoded_passages(texts, self.leans))["score"]


def fit_quality(documents: DataFrame, labels: DataFrame) -> AttentionModel | None:
    """Fit on a bounded, seeded sample of the labelled documents outside the held-out fold."""
    usable = labels.where("doc_id is not null and quality is not null").where(fold(F.col("doc_id")) != HELD_OUT_FOLD)
    chosen = usable.select("doc_id", "quality").orderBy(F.xxhash64(F.lit(SEED), "doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            parts = batch.column("part").to_numpy()
            for p in np.unique(parts):
                some = batch.take(pa.array(np.flatnonzero(parts == p)))
                rows, first = encoded_passages(some.column("text"), leans[p])
                lists = pa.ListArray.from_arrays(pa.array(first * rows.shape[1], pa.int32()), pa.array(rows.ravel().astype(np.float32)))
                yield pa.RecordBatch.from_arrays([some.column("doc_id"), some.column("quality"), lists], ["doc_id", "quality", "rows"])

    texts = only_members(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), "doc_id", chosen)
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int")
    quality = (F.col("quality") > 0).cast("int")
    labelled = stored(texts.join(chosen, "doc_id").select("doc_id", "text", quality.alias("quality"), part.alias("part")), "quality-sample")
    leans = term_leans(labelled)
    sample = labelled.mapInArrow(work, "doc_id long, quality int, rows array<float>").toPandas().sort_values("doc_id", kind="stable")
    if sample.empty:
        return None
    rows = np.concatenate(sample["rows"].to_list()).astype(float).reshape(-1, len(CHARACTERS) + 6)
    first = np.concatenate([[0], np.cumsum([len(r) for r in sample["rows"]])]) // rows.shape[1]
    return AttentionModel(rows, leans[-1]).fit(rows, first, sample["quality"].to_numpy(float))


def score_quality(documents: DataFrame, model: AttentionModel | None) -> DataFrame:
    """``doc_id`` and ``score``, 0 to 1, of every document."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in sliced(batches):
            scores = model.score(part.column("text")) if model else np.full(part.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(work, "doc_id long, score double")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of every document."""
    documents = read(spark, folder, "documents")
    scored = score_quality(documents, fit_quality(documents, read(spark, folder, "labels")))
    held_out = F.coalesce(fold(F.col("doc_id")) == HELD_OUT_FOLD, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
