"""Aligning the tokens of two tokenizers over the same text.

Tokenizer A sees a text with a space before it, tokenizer B adds that space itself, so both cover the same
bytes. Every token is an interval of these bytes. All intervals of both tokenizers are sorted by their
start, and the furthest end so far is carried along: where the next start reaches it, no token goes across,
and a new group begins. A group is the smallest piece of text that both tokenizers spell with whole tokens.
Inside the groups, each A token is linked with the B tokens that share bytes with it.

Counting in how many documents of the corpus two ids are linked gives a translation table between both
vocabularies, with which embeddings or probabilities can be carried from one model to the other.

Strings of special tokens inside a text are plain text. Defined results: a text that is null or empty, or
that one of the tokenizers can't spell without loss, has no tokens. Rows that share a ``doc_id`` are
documents of their own, also in the counts. Additional columns are ignored. An empty table gives no rows.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from roundlens.llm.tables import read, stored
from roundlens.llm.text_arrays import sliced
from roundlens.llm.token_files import TextEncoder, byte_alphabet

SLICE = 1 << 17
KNOWN_WORDS = 400_000
#: Linked id pairs at most that every task gets a copy of.
FREQUENT_PAIRS = 1 << 18


class BytePieces:
    """Tokenizer A: a byte-level vocabulary file of the tokenizers library. It spells every text without loss."""

    def __init__(self, path: str):
        self.encoder = TextEncoder(path, special_as_text=True)
        tokenizer = self.encoder.tokenizer
        alphabet = {chr(shown): byte for byte, shown in byte_alphabet().items()}
        self.sizes = np.array([len(tokenizer.id_to_token(i)) for i in range(tokenizer.get_vocab_size())])
        if not all(map(alphabet.__contains__, set("".join(tokenizer.get_vocab())))):
            raise ValueError(f"{path} has no byte-level vocabulary")

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(self.encoder.ids(" " + text), self.encoder.kind)


class WordPieces(dict):
    """Tokenizer B: a sentencepiece model that puts a space before the text.

    If none of its pieces reaches over a space into the next word, the ids of a text are those of its words
    in a row, and each word is encoded once. Words that it can't spell without loss are kept as None.
    """

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.by_word = not any("▁" in name[1:] and name.strip("▁") for name in names)
        self.pieces = [bytes([int(name[1:-1], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
        self.sizes = np.array(list(map(len, self.pieces)))

    def whole(self, text: str) -> bytes | None:
        ids = self.model.encode(text, num_threads=1)
        fits = b"".join(map(self.pieces.__getitem__, ids)) == (" " + text).encode()
        return np.array(ids, np.int32).tobytes() if fits else None

    def __missing__(self, word: str) -> bytes | None:
        ids = self.whole(word)
        if len(self) < KNOWN_WORDS:
            self[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray | None:
        words = text.split(" ")
        parts = [self.whole(text)] if "" in words or not self.by_word else list(map(self.__getitem__, words))
        return None if None in parts else np.frombuffer(b"".join(parts), np.int32)


@lru_cache(maxsize=1)
def _tokenizers(path_a: str, path_b: str) -> tuple[BytePieces, WordPieces]:
    """One pair of tokenizers per Python worker."""
    return BytePieces(path_a), WordPieces(path_b)


def coalesced(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The group of each interval; intervals that share a byte are in one group, numbered along the text."""
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    fresh = np.ones(len(order), bool)
    fresh[1:] = starts[order][1:] >= reached[:-1]
    groups = np.empty(len(order), np.int64)
    groups[order] = np.cumsum(fresh) - 1
    return groups


def overlaps(start_a: np.ndarray, end_a: np.ndarray, start_b: np.ndarray, end_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of all A and B tokens that share a byte; the tokens of each side stand in a row."""
    first = np.searchsorted(end_b, start_a, "right")
    times = np.searchsorted(start_b, end_a, "left") - first
    a = np.repeat(np.arange(len(start_a)), times)
    return a, np.arange(len(a)) - np.repeat(np.cumsum(times) - times, times) + first[a]


def _lists(values: pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), values)


@dataclass
class Alignment:
    """The aligned tokens of some documents, one after the other.

    ``a`` and ``b`` hold token ids, ``group_a`` and ``group_b`` the number of each token's group, and ``row_a``
    and ``row_b`` that of its document. ``link_a`` and ``link_b`` are places of linked tokens.
    """

    a: np.ndarray
    b: np.ndarray
    row_a: np.ndarray
    row_b: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray

    @classmethod
    def of(cls, texts: list[str | None], path_a: str, path_b: str) -> Alignment:
        tokenizers = _tokenizers(path_a, path_b)
        nothing = np.zeros(0, np.int64)
        spelled = [[t.encode(text) if text else None for t in tokenizers] for text in texts]
        spelled = [(a, b) if b is not None else (nothing, nothing) for a, b in spelled]
        (a, row_a, start_a, end_a), (b, row_b, start_b, end_b) = (
            cls.places([pair[side] for pair in spelled], tokenizers[side].sizes) for side in (0, 1)
        )
        groups = coalesced(np.concatenate([start_a, start_b]), np.concatenate([end_a, end_b]))
        return cls(a, b, row_a, row_b, groups[: len(a)], groups[len(a) :], *overlaps(start_a, end_a, start_b, end_b))

    @staticmethod
    def places(spelled: list[np.ndarray], sizes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Ids, documents, starts and ends of one side's tokens; all documents are laid out in a row."""
        ids = np.concatenate([np.zeros(0, np.int64), *spelled]).astype(np.int64)
        ends = np.cumsum(sizes[ids])
        return ids, np.repeat(np.arange(len(spelled)), list(map(len, spelled))), ends - sizes[ids], ends

    def written_groups(self, n_rows: int) -> list[str]:
        """Each document's groups as text: ``a1,a2|b1;a3|b2,b3``."""
        last_a, last_b = (np.diff(group, append=-1) != 0 for group in (self.group_a, self.group_b))
        ends_a, ends_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
        before_b = np.concatenate([[0], ends_b])
        signs = np.empty(len(self.a) + len(self.b), np.int64)
        signs[np.arange(len(self.a)) + before_b[self.group_a]] = self.a * 3 + last_a
        signs[np.arange(len(self.b)) + ends_a[self.group_b]] = self.b * 3 + last_b * 2
        names = _Names()
        cuts = np.searchsorted(self.row_a, np.arange(n_rows + 1)) + np.searchsorted(self.row_b, np.arange(n_rows + 1))
        return ["".join(map(names.__getitem__, signs[i:j].tolist()))[:-1] for i, j in zip(cuts, cuts[1:], strict=False)]


class _Names(dict):
    """Ids with the sign behind them: a comma, a bar after the last A token of a group, a semicolon after its last B token."""

    def __missing__(self, sign: int) -> str:
        self[sign] = name = f"{sign // 3}{',|;'[sign % 3]}"
        return name


def _lists(values: pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), values)


def aligned_texts(documents: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """One row per document with all its groups, as text: ``a1,a2|b1;a3|b2,b3`` is two groups of ids.

    Columns: ``doc_id``, the numbers of tokens and groups ``n_a``, ``n_b`` and ``n_groups``, ``groups``, and
    ``links``: the linked ids ``a`` and ``b``, and how many ``times`` they are linked. ``path_a`` is a byte-level
    file of the tokenizers library, ``path_b`` a sentencepiece model.
    """

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in sliced(batches, size=SLICE):
            n, found = part.num_rows, Alignment.of(part.column("text").to_pylist(), path_a, path_b)
            heads = np.diff(found.group_a, prepend=-1) != 0
            counts = [np.bincount(rows, minlength=n) for rows in (found.row_a, found.row_b, found.row_a[heads])]
            # row, A id and B id in one number, 21 bits for each id
            links, times = np.unique(found.row_a[found.link_a] << 42 | found.a[found.link_a] << 21 | found.b[found.link_b], return_counts=True)
            fields = [pa.array(x.astype(np.int32)) for x in (links >> 21 & 0x1FFFFF, links & 0x1FFFFF, times)]
            linked = _lists(pa.StructArray.from_arrays(fields, ["a", "b", "times"]), np.bincount(links >> 42, minlength=n))
            columns = [part.column("doc_id"), *map(pa.array, counts), pa.array(found.written_groups(n), pa.string()), linked]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    schema = "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<struct<a int, b int, times int>>"
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(work, schema)


def translation_table(links: DataFrame) -> DataFrame:
    """How many documents link the ids ``a`` and ``b`` (``documents``), and the highest such number of each ``a`` (``most``)."""
    counts = stored(links.select(F.explode("links").alias("link")).groupBy("link.a", "link.b").agg(F.count("*").alias("documents")), "alignment-counts")
    return counts.join(counts.groupBy("a").agg(F.max("documents").alias("most")), "a")


def with_counts(links: DataFrame, table: DataFrame) -> DataFrame:
    """Links with their row of the translation table.

    A few frequent pairs make up nearly all links. They are looked up where the links are, so that only links of
    rare pairs are shuffled, and no pair that stands in most documents lands in one task.
    """
    bits = F.length(F.bin("documents"))
    least, pairs = 64, 0
    for size in table.groupBy(bits.alias("bits")).count().orderBy(F.desc("bits")).collect():  # 63 rows at most
        pairs += size["count"]
        if pairs > FREQUENT_PAIRS:
            break
        least = size["bits"]
    frequent = F.broadcast(table.where(bits >= least))
    rare = links.join(frequent, ["a", "b"], "left_anti").join(table.where(bits < least), ["a", "b"])
    return links.join(frequent, ["a", "b"]).unionByName(rare)


def alignment_summary(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """What the alignment of every document looks like, and how usual its links are in the corpus.

    ``tokenizers`` is a folder with the files of both tokenizers, by default ``TOKENIZER_DIR``.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    paths = (os.path.join(tokenizers, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = aligned_texts(read(spark, folder, "documents"), *paths).withColumn("row", F.monotonically_increasing_id())
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "alignment-documents")
    links = aligned.select("row", F.inline("links"))
    usual = F.col("documents") == F.col("most")
    summed = with_counts(links, stored(translation_table(aligned), "alignment-table")).groupBy("row").agg(
        F.sum("times").alias("n_links"),
        F.sum(F.when(usual, F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"),
    )
    sums = (F.coalesce(name, F.lit(0)).alias(name) for name in ("n_links", "n_best", "count_sum"))
    return aligned.join(summed, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", *sums, "groups_sha256")
