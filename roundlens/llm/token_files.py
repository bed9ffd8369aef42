"""Token-id files: one array of ids per file, with Elias-Fano coded document boundaries.

A training loader wants token ids in one flat array and a way to find document i in it. Each file here
is, in this order,

- the ids of its documents one after the other, little-endian, two bytes each if the vocabulary allows
  it and else four, every document closed by an end id;
- the document boundaries and the document ids, both ascending, in Elias-Fano coding;
- a tail of six 8-byte integers: bytes per id, size of the boundaries, size of the document ids,
  the first document id, the number of documents without an id, and ``MAGIC``.

Documents are range-partitioned and sorted by id, so files in order hold all documents in order. Each
task streams its documents into files of ``FILE_TOKENS`` ids or a little more. A file gets a new name
on every attempt, and only the names that successful tasks return are read, so lost executors and
repeated tasks leave at most a file that nobody reads.

Files go to a shared folder through Arrow's file systems, which know ``file:``, ``hdfs:``, ``s3:`` and
``gs:`` addresses.

Defined results: a null or empty text has only the end id. Documents without an id come first. Rows
that share an id stand side by side. Additional columns are ignored. An empty table gives no files.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roundlens.llm.elias_fano import EliasFano
from roundlens.llm.tables import read, stored
from roundlens.llm.text_arrays import sliced
from roundlens.sources.workdir import run_folder

END_ID = 0
FILE_TOKENS = 64 << 20
READ_TOKENS = 1 << 20
KNOWN_WORDS = 800_000
MAGIC = 0x53444B4F54  # "TOKDS"

_MARKS = frozenset(".,;:!?|#$%&*")
_WIDE_SPACE = re.compile(r" (?<=\s )\s")


def byte_alphabet() -> dict[int, int]:
    """The character that stands for each byte in a byte-level vocabulary: printable ones for themselves."""
    printable = [b for b in range(256) if 0x21 <= b < 0x7F or 0xA1 <= b < 0xAD or b >= 0xAE]
    hidden = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 0x100 + i for i, b in enumerate(hidden)}


class WordIds(dict):
    """The ids of single words after a space, as bytes, each encoded once by the tokenizer.

    A byte-level tokenizer never joins a word with the space after it, so a text's ids are those of its
    words in a row. Words of plain letters go straight to the tokenizer's merge model, a mark behind
    such a word is a token run of its own, and everything else takes the tokenizer's whole way.
    """

    def __init__(self, tokenizer: Tokenizer, kind: type):
        self.tokenizer, self.model, self.kind = tokenizer, tokenizer.model, kind
        self.marks = {mark: self.whole(mark) for mark in _MARKS}
        self.alphabet = byte_alphabet()

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()

    def __missing__(self, word: str) -> bytes:
        if word.isalpha() and max(word) < "ɐ":
            piece = (" " + word).encode().decode("latin-1").translate(self.alphabet)
            ids = np.array([token.id for token in self.model.tokenize(piece)], self.kind).tobytes()
        elif word[-1:] in _MARKS and word[:-1].isalpha():
            return self[word[:-1]] + self.marks[word[-1]]
        else:
            ids = self.whole(" " + word)
        if len(self) < KNOWN_WORDS:
            self[word] = ids
        return ids


class TextEncoder:
    """Encodes whole texts to id bytes, exactly as the tokenizer does.

    Strings of special tokens in a text become these tokens, or are plain text if ``special_as_text`` is set.
    """

    def __init__(self, path: str, special_as_text: bool = False):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = special_as_text
        self.kind = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        byte_level = type(self.tokenizer.pre_tokenizer).__name__ == "ByteLevel" and self.tokenizer.normalizer is None
        added = self.tokenizer.get_added_tokens_decoder().values()
        inside_words = all(not (token.lstrip or token.rstrip or " " in token.content) for token in added)
        self.words = WordIds(self.tokenizer, self.kind) if byte_level and inside_words else None
        self.end = np.array([END_ID], self.kind).tobytes()

    def __call__(self, text: str) -> bytes:
        return self.ids(text) + self.end

    def ids(self, text: str) -> bytes:
        first, *others = text.split(" ") if self.words is not None else (text,)
        # only the tokenizer itself splits white space rightly that reaches over both sides of a space
        if not others or "" in others or _WIDE_SPACE.search(text):
            return self.tokenizer_ids(text) if text else b""
        return b"".join([self.tokenizer_ids(first) if first else b"", *map(self.words.__getitem__, others)])

    def tokenizer_ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()


@lru_cache(maxsize=1)
def _encoder(path: str) -> TextEncoder:
    """One encoder per Python worker, so that its words last from task to task."""
    return TextEncoder(path)


class _Writer:
    """One file in the making; documents are appended, and the boundaries follow at the end."""

    def __init__(self, folder: str, kind: type):
        self.path, self.kind = f"{folder}/{uuid.uuid4().hex}.ids", kind
        system, place = FileSystem.from_uri(self.path)
        system.create_dir(os.path.dirname(place), recursive=True)
        self.file, self.ends, self.ids, self.unnamed = system.open_output_stream(place), [0], [], 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.file.write(ids)
        self.ends.append(self.ends[-1] + len(ids) // np.dtype(self.kind).itemsize)
        self.unnamed += doc_id is None
        if doc_id is not None:
            self.ids.append(doc_id)

    def close(self) -> tuple[str, int, int]:
        first = self.ids[0] if self.ids else 0
        ends = EliasFano.encode(np.array(self.ends)).to_bytes()
        ids = EliasFano.encode(np.array(self.ids, np.int64) - first).to_bytes()
        tail = np.array([np.dtype(self.kind).itemsize, len(ends), len(ids), first, self.unnamed, MAGIC], np.int64)
        self.file.write(ends + ids + tail.tobytes())
        self.file.close()
        return self.path, len(self.ends) - 1, self.ends[-1]


class TokenFile:
    """A finished file: ``doc_ids``, ``ends`` (of ``n + 1`` boundaries) and the ids between two places."""

    def __init__(self, path: str):
        system, place = FileSystem.from_uri(path)
        self.file = system.open_input_file(place)
        size = self.file.size()
        width, ends, ids, first, unnamed, magic = np.frombuffer(self.file.read_at(48, size - 48), np.int64).tolist()
        if magic != MAGIC:
            raise ValueError(f"{path} is no token-id file")
        self.kind = {2: np.uint16, 4: np.uint32}[width]
        self.ends = EliasFano.from_bytes(self.file.read_at(ends, size - 48 - ids - ends))
        named = EliasFano.from_bytes(self.file.read_at(ids, size - 48 - ids)).all() + first
        self.doc_ids = [None] * unnamed + named.tolist()

    def ids(self, start: int, end: int) -> np.ndarray:
        width = np.dtype(self.kind).itemsize
        return np.frombuffer(self.file.read_at((end - start) * width, start * width), self.kind)

    def document(self, i: int) -> np.ndarray:
        """The ids of the i-th document, found through the coded boundaries."""
        return self.ids(self.ends[i], self.ends[i + 1])


def write_token_files(documents: DataFrame, tokenizer: str, folder: str) -> DataFrame:
    """Write all documents and return the list of files: ``path``, ``start`` and their sizes."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, writer, done = _encoder(tokenizer), None, []
        for part in sliced(batches):
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                writer = writer or _Writer(folder, encode.kind)
                writer.add(doc_id, encode(text or ""))
                if writer.ends[-1] >= FILE_TOKENS:
                    done.append(writer.close())
                    writer = None
        if writer:
            done.append(writer.close())
        if done:
            place = TaskContext.get().partitionId()
            rows = [(place, number, *row) for number, row in enumerate(done)]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("part", "number", "path", "n_documents", "n_tokens"), row, strict=True)) for row in rows],
                pa.schema([("part", pa.int32()), ("number", pa.int32()), ("path", pa.string()), ("n_documents", pa.int64()), ("n_tokens", pa.int64())]),
            )

    in_order = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = in_order.mapInArrow(work, "part int, number int, path string, n_documents long, n_tokens long")
    # one row per file, a few for each task
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return stored(files, "token-file-list").withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document of the files: its place in the whole array, its length and a checksum."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist(), strict=True):
                file = TokenFile(path)
                ends = file.ends.all()
                at = 0
                while at < len(ends) - 1:
                    to = max(at + 1, int(np.searchsorted(ends, ends[at] + READ_TOKENS, "right")) - 1)
                    ids = file.ids(int(ends[at]), int(ends[to])).astype("<u4")
                    cuts = ends[at : to + 1] - ends[at]
                    sums = [zlib.crc32(ids[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(file.doc_ids[at:to], pa.int64()), pa.array(ends[at:to] + start), pa.array(np.diff(cuts)), pa.array(sums, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"],
                    )
                    at = to

    return files.select("path", "start").repartition("path").mapInArrow(work, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_id_files(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode all documents into token-id files and describe them as read back from these.

    ``tokenizer`` is the path of a tokenizer file, by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_token_files(write_token_files(read(spark, folder, "documents"), tokenizer, run_folder(spark, "token-files")))
