"""Near-duplicate documents by BagMinHash signatures, banding and exact verification.

A document is a bag of runs of five words (shingles), each with the number of times it occurs. Two
documents are near duplicates if their bags overlap by ``SIMILARITY`` or more: shared occurrences over
all occurrences (weighted Jaccard similarity).

**Signature.** Each shingle starts random points in time, the same ones in every document. A shingle
that occurs w times has the points of w unit weights; these come from intervals that double in width
(one process for the first occurrence, one for the second, one for the third and fourth, and so on),
so a frequent shingle costs no more than a rare one. Every point falls on one of ``REGISTERS``
registers, and each register keeps its earliest point. Two documents agree in a register with a
probability equal to their similarity. Only points early enough to be first are made, about as many
per document whatever its length.

**Links.** Equal texts are one class from the start and take part once. Registers are joined into
bands, and documents that agree in a band are compared with its centre. Compared means: the bags of both
texts are counted in full. The centre is the document that meets most others in its bands: among edited
copies of one text, that is the one closest to all. The first round takes a few bands only, and each
document meets one centre, which links most members of large groups. The second round takes all bands.

Copies of copies can be similar to each other and not to the centre. So the bands that still hold several
classes are then searched in full: each two of their texts from different classes are compared. For
that, a band is dealt into blocks, and two blocks at a time are compared by one matrix product. Blocks of
the band's largest class don't meet each other, so a large group with few texts beside it costs little.

Defined results: a null text is an empty one, and all empty texts are copies of each other. A text of
fewer than five words is one shingle. If rows share a ``doc_id``, each keeps the class of its
own text, and a link of one of these texts holds for the id. Additional columns are ignored, and kept by
``one_of_each``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundlens.llm.components import components
from roundlens.llm.hash_filter import only_members
from roundlens.llm.tables import read, stored, with_row_key
from roundlens.llm.text_arrays import Words, mix, sliced, split_words, window_hashes

SHINGLE = 5
SIMILARITY = 0.8
BANDS = 25
BAND_ROWS = 5
REGISTERS = BANDS * BAND_ROWS
FIRST_BANDS = 8
BLOCK_TEXTS = 512
BLOCK_SHINGLES = 1 << 19
COLUMNS = 4096

_U = np.uint64
_STEP = np.array([0x9E3779B97F4A7C15], np.uint64)


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and number of occurrences of every distinct shingle, in row order."""
    starts, counts = words.windows(SHINGLE), words.counts
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    starts = np.concatenate([starts, words.first[short]])
    lengths = np.minimum(SHINGLE, np.repeat(counts, counts)[starts])
    rows = words.row[starts].astype(np.uint64)
    salt = mix(rows + _U(1))
    _, one, times = np.unique(window_hashes(words.hashes(), starts, lengths) ^ salt, return_index=True, return_counts=True)
    order = np.argsort(one, kind="stable")
    one, times = one[order], times[order]
    hashes = window_hashes(words.hashes(), starts[one], lengths[one])
    by_row = np.argsort(rows[one], kind="stable")
    return rows[one][by_row].astype(np.int64), hashes[by_row], times[by_row]


def _weight_intervals(hashes: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, ...]:
    """Split each weight into [0, 1), [1, 2), [2, 4), [4, 8) and so on: source, key, width, part in use."""
    source, keys, widths, used = [], [], [], []
    low, high, level = 0, 1, 0
    while (some := np.flatnonzero(times > low)).size:
        source.append(some)
        keys.append(mix(hashes[some] + _U(level + 1) * _STEP))
        widths.append(np.full(len(some), high - low))
        used.append(np.minimum(times[some], high) - low)
        low, high, level = high, 2 * high, level + 1
    return tuple(map(np.concatenate, (source, keys, widths, used)))


def signatures(rows: np.ndarray, hashes: np.ndarray, times: np.ndarray, n_rows: int) -> np.ndarray:
    """The earliest point of every register, one line per row; infinite for rows without shingles."""
    earliest = np.full(n_rows * REGISTERS, np.inf)
    total = np.bincount(rows, times, n_rows)
    horizon = (np.log(REGISTERS) + 5) / np.maximum(total, 1)
    while len(rows):
        source, keys, widths, used = _weight_intervals(hashes, times)
        row, clock, made = rows[source], np.zeros(len(source)), np.zeros(len(source), np.uint64)
        while len(row):
            block = int(np.clip(100_000 // len(row), 1, 256))
            number = made[:, None] + np.arange(1, block + 1, dtype=np.uint64)
            luck = mix(keys[:, None] + number * _STEP)
            gaps = -np.log(((luck >> _U(11)).astype(float) + 0.5) / 2**53) / (REGISTERS * widths[:, None])
            gaps[:, 0] += clock
            points = np.cumsum(gaps, axis=1)
            where = mix(luck)
            weight = ((where & _U(0xFFFFFFFF)) * widths[:, None].astype(np.uint64)) >> _U(32)
            line, column = np.nonzero((points <= horizon[row][:, None]) & (weight < used[:, None].astype(np.uint64)))
            register = ((where[line, column] >> _U(32)) * _U(REGISTERS)) >> _U(32)
            np.minimum.at(earliest, row[line] * REGISTERS + register.astype(np.int64), points[line, column])
            on = points[:, -1] <= horizon[row]
            row, keys, widths, used = row[on], keys[on], widths[on], used[on]
            clock, made = points[on, -1], made[on] + _U(block)
        # a few documents have registers that no point has reached yet: look further ahead for them
        open_rows = np.isinf(earliest.reshape(n_rows, REGISTERS)).any(axis=1)
        horizon = horizon * 2
        again = open_rows[rows]
        rows, hashes, times = rows[again], hashes[again], times[again]
    return earliest.reshape(n_rows, REGISTERS)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """A hash of each band's registers and number.

    Times count in single precision, so that processors whose logarithms differ in the last bit agree.
    """
    bits = signature.astype(np.float32).view(np.uint32).reshape(len(signature), BANDS, BAND_ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), bits.shape[:2])
    for register in range(BAND_ROWS):
        keys = mix(keys * _STEP + bits[:, :, register])
    return keys


def signed_documents(documents: DataFrame) -> DataFrame:
    """``doc_id``, a 128-bit digest of the text, its number of shingles and its band keys, none for a text without words."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in sliced(batches):
            words = split_words(part.column("text"))
            rows, hashes, times = shingles(words)
            keys = band_keys(signatures(rows, hashes, times, part.num_rows))
            sizes = pa.array(np.bincount(rows, times, part.num_rows).astype(np.int64))
            offsets = np.concatenate([[0], np.cumsum((words.counts > 0) * BANDS)]).astype(np.int32)
            bands = pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[words.counts > 0].ravel().view(np.int64)))
            texts = part.column("text").fill_null("").cast(pa.binary())
            digests = pa.array([hashlib.blake2b(t.as_py(), digest_size=16).digest() for t in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), digests, sizes, bands], ["doc_id", "digest", "size", "bands"])

    return documents.mapInArrow(work, "doc_id long, digest binary, size long, bands array<long>")


def similar_pairs(pairs: DataFrame, documents: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a``, ``b`` of document ids whose bags overlap enough, counted in full."""

    def bags(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows, hashes, times = shingles(split_words(column))
        return rows, hashes ^ mix(rows.astype(np.uint64) + _U(1)), times

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in sliced(batches, "text_a", "text_b"):
            (rows, x, times), (others, y, other_times) = bags(part.column("text_a")), bags(part.column("text_b"))
            _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
            shared = np.bincount(rows[i], np.minimum(times[i], other_times[j]), part.num_rows)
            together = np.bincount(rows, times, part.num_rows) + np.bincount(others, other_times, part.num_rows)
            yield part.select(["a", "b"]).filter(pa.array(shared >= similarity * (together - shared)))

    named = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    texts = only_members(documents, "doc_id", named)
    first, second = (texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
    return pairs.join(first, "a").join(second, "b").mapInArrow(work, "a long, b long")


def with_company(signed: DataFrame) -> DataFrame:
    """Add ``company``: how many other texts each one meets in its first bands."""
    members = signed.select("doc_id", F.explode(F.slice("bands", 1, FIRST_BANDS)).alias("band"))
    crowds = stored(members.groupBy("band").agg((F.count("*") - 1).alias("others")).where("others > 0"), "duplicates-crowds")
    company = members.join(crowds, "band").groupBy("doc_id").agg(F.sum("others").alias("company"))
    return signed.join(company, "doc_id", "left").withColumn("company", F.coalesce("company", F.lit(0)))


def band_centres(members: DataFrame) -> DataFrame:
    """The most typical document ``b`` of every band that holds texts of several classes."""
    centre = F.struct(F.col("doc_id").alias("b"), F.col("class_id").alias("b_class"), F.col("company").alias("b_company"))
    centres = members.groupBy("band").agg(
        F.max_by(centre, F.struct("company", -F.col("doc_id"))).alias("centre"),
        F.min("class_id").alias("low"),
        F.max("class_id").alias("high"),
    )
    return stored(centres.where("low < high").select("band", "centre.*"), "duplicates-centres")


def shingle_bags(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``bag``: a hash of every shingle and the number of its occurrence, so that none is there twice."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in sliced(batches):
            rows, hashes, times = shingles(split_words(part.column("text")))
            number = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            bag = mix(np.repeat(hashes, times) + number.astype(np.uint64) * _STEP)
            offsets = np.searchsorted(np.repeat(rows, times), np.arange(part.num_rows + 1)).astype(np.int32)
            bags = pa.ListArray.from_arrays(pa.array(offsets), pa.array(bag.view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), bags], ["doc_id", "bag"])

    return documents.mapInArrow(work, "doc_id long, bag array<long>")


def block_pairs(people: DataFrame) -> DataFrame:
    """Members of bands with several classes, once for every two blocks ``low`` and ``high`` in which they are compared.

    The first ``others`` blocks of a band hold all classes but its largest, the next ``largest`` blocks that one.
    """
    members = people.select("doc_id", "class_id", "size", F.explode("bands").alias("band"))
    parts = members.groupBy("band", "class_id").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    top = F.max(F.struct("n", "size", "class_id"))
    bands = parts.groupBy("band").agg(top.alias("top"), F.sum("n").alias("n"), F.sum("size").alias("size"), F.count("*").alias("classes"))
    blocks = lambda n, size: F.ceil(F.greatest(n / BLOCK_TEXTS, size / BLOCK_SHINGLES, F.lit(1)))
    # two texts alone in a band have been compared
    bands = bands.where("classes > 1 and n > 2").select(
        "band",
        F.col("top.class_id").alias("top"),
        blocks(F.col("top.n"), F.col("top.size")).alias("largest"),
        blocks(F.col("n") - F.col("top.n"), F.col("size") - F.col("top.size")).alias("others"),
    )
    in_top, luck = F.col("class_id") == F.col("top"), F.xxhash64("doc_id")
    own = F.when(in_top, F.col("others") + F.pmod(luck, "largest")).otherwise(F.pmod(luck, "others"))
    met = F.sequence(F.lit(0).cast("long"), F.col("others") - 1 + F.when(in_top, 0).otherwise(F.col("largest")))
    dealt = members.join(stored(bands, "duplicates-open-bands"), "band").withColumn("own", own).withColumn("met", F.explode(met))
    pairs = dealt.where("own <> met").select("doc_id", "class_id", "size", "band", F.least("own", "met").alias("low"), F.greatest("own", "met").alias("high"))
    return stored(pairs, "duplicates-blocks")


def links_in_bands(people: DataFrame, documents: DataFrame, similarity: float) -> DataFrame:
    """Links ``a``, ``b`` between all classes that have similar texts in a common band."""

    def work(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        ids, classes, sizes = (block[name].to_numpy() for name in ("doc_id", "class_id", "size"))
        bags = block["bag"].combine_chunks()
        _, column, times = np.unique(bags.flatten().to_numpy(), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(ids)), bags.value_lengths().to_numpy())
        common = times > 1
        row, column = row[common[column]], (np.cumsum(common) - 1)[column[common[column]]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        shared = np.zeros((len(ids), len(ids)))
        for first in range(0, int(common.sum()), COLUMNS):
            here = slice(*np.searchsorted(column, [first, first + COLUMNS]))
            held = np.zeros((len(ids), COLUMNS), np.float32)
            held[row[here], column[here] - first] = 1
            shared += held @ held.T
        alike = (shared >= similarity * (sizes[:, None] + sizes - shared)) | (classes[:, None] == classes)
        # each text takes the lowest place among those alike until none changes: one link a text is enough
        lowest, before = np.arange(len(ids)), None
        while before is None or (lowest != before).any():
            before, lowest = lowest, np.where(alike, lowest, len(ids)).min(1)
        apart = classes != classes[lowest]
        return pa.table({"a": ids[apart], "b": ids[lowest[apart]]})

    pairs = block_pairs(people)
    bags = stored(shingle_bags(only_members(documents, "doc_id", pairs.select("doc_id"))), "duplicates-bags")
    return pairs.join(bags, "doc_id").groupBy("band", "low", "high").applyInArrow(work, "a long, b long")


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id``, ``copy_of`` (lowest id with an equal text) and ``class_id`` (lowest id of the group)."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(signed_documents(texts), "duplicates-signed")
    kinds = signed.groupBy("digest").agg(F.min("doc_id").alias("copy_of"), F.any_value("size").alias("size"), F.any_value("bands").alias("bands"))
    kinds = stored(kinds, "duplicates-texts")
    one_each = kinds.where("copy_of is not null").select(F.col("copy_of").alias("doc_id"), "size", "bands")
    one_each = stored(with_company(one_each), "duplicates-company")
    people, found = one_each.withColumn("class_id", F.col("doc_id")), None
    for turn in range(2):
        bands = F.slice("bands", 1, FIRST_BANDS) if turn == 0 else F.col("bands")
        members = people.select("doc_id", "company", "class_id", F.explode(bands).alias("band"))
        met = members.join(band_centres(members), "band").where("class_id <> b_class")
        if turn == 0:
            pairs = met.groupBy(F.col("doc_id").alias("a")).agg(F.max_by("b", F.struct("b_company", -F.col("b"))).alias("b"))
        else:
            pairs = met.select(F.least("doc_id", "b").alias("a"), F.greatest("doc_id", "b").alias("b")).distinct()
        links = stored(similar_pairs(stored(pairs, "duplicates-pairs"), texts, similarity), "duplicates-links")
        classes = components(links if found is None else links.union(found))
        found = classes.select(F.col("id").alias("a"), F.col("class_id").alias("b"))
        known = classes.withColumnRenamed("id", "doc_id")
        people = one_each.join(known, "doc_id", "left").withColumn("class_id", F.coalesce("class_id", "doc_id"))
        people = stored(people, "duplicates-members")
    classes = components(found.union(stored(links_in_bands(people, texts, similarity), "duplicates-links")))
    known = classes.withColumnRenamed("id", "copy_of")
    result = signed.join(kinds.select("digest", "copy_of"), "digest").select("doc_id", "copy_of")
    return result.join(known, "copy_of", "left").select("doc_id", "copy_of", F.coalesce("class_id", "copy_of").alias("class_id"))


def one_of_each(documents: DataFrame) -> DataFrame:
    """One row of every group of near duplicates, that with the lowest id, with all its columns.

    Rows are told apart by a key of their own, so repeated ids and missing ones leave one row a group too.
    """
    keyed = with_row_key(documents, "duplicates-rows")
    classes = near_duplicates(keyed.select(F.col("_row").alias("doc_id"), "text"))
    named = classes.select(F.col("doc_id").alias("_row"), "class_id").join(keyed.select("_row", "doc_id"), "_row")
    first = F.min_by("_row", F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = named.groupBy("class_id").agg(first.alias("_row")).select("_row")
    return keyed.join(kept, "_row", "left_semi").select(documents.columns)


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return near_duplicates(read(spark, folder, "documents"))
