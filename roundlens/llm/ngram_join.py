"""Groups of documents whose word shingles overlap, by an exact set-similarity join.

A document is the set of its runs of four words, A-Z folded to a-z. Two documents are linked if their sets
share at least ``similarity`` per cent of their union. Chains of links make a component.

**Prefixes.** All sets are sorted in one order, rare shingles first. If two sets of sizes m and n are to
share enough, they must already share a shingle among their first few, the prefix; and if both prefixes are
e shingles longer, they must share e more. Each document weighs its own length: frequent shingles in its
prefix bring many candidates, so it takes a longer prefix if demanding more common shingles there costs
less than comparing all these candidates. A pair must share as many as the shorter demand of the two.

The order only has to be the same for all documents. How frequent a shingle is gets estimated from all
texts and is kept in a few bit filters of fixed size, one for each power of ``STEP``.

**Large groups.** Documents with equal sets take part once. Among edited copies of one text every two meet,
so they are first compared with one centre each, the document that shares most with others, until few such
pairs are left. Then only shingles whose documents still belong to several components are searched in full,
and only documents outside the largest of these components are compared with the others. No link between two components is
missed by this, since every pair of theirs is still compared.

**Sketches.** Copies with too many edits have no links, yet share prefixes with their whole group. Each set has a
sketch, one bit for each of 256 hash values: whether an odd number of its shingles fall there. Two sketches differ
in at most as many bits as there are shingles in only one of the sets. So most such pairs end where they meet.

Defined results: null and empty texts have no shingles and no links. A text of one to three words is one
shingle. Documents that share a ``doc_id`` keep the component of their own text. If all documents of a
component lack an id, so does the component. Additional columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roundlens.llm.components import components
from roundlens.llm.hash_filter import HashFilter, only_members
from roundlens.llm.tables import read, stored
from roundlens.llm.text_arrays import mix, sliced, split_words, window_hashes

SHINGLE = 4
SIMILARITY = 85
STEP = 4
COUNTED_TOGETHER = 1 << 20
LONGEST_DEMAND = 24
#: Work of comparing two whole sets, against one of looking at a common shingle.
COMPARISON = 50
#: Pairs to look at, for each row of a prefix, that are cheaper than another round with centres.
VISITS = 3
#: Stands for a missing id, behind all others.
NO_ID = 2**63 - 1

_OTHER = np.uint64(0x9E3779B97F4A7C15)
_HASH_BITS = np.uint64(60)


def ordered_sets(column: pa.Array, filters: Iterable[HashFilter] = ()) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts in a row, rare ones first in each text, and each text's number of them.

    A shingle is a number: its hash in the lower 60 bits, and above them how many ``filters`` hold it.
    """
    words = split_words(column)
    starts, counts = words.windows(SHINGLE), words.counts
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    starts = np.sort(np.concatenate([starts, words.first[short]]))
    lengths = np.minimum(SHINGLE, np.repeat(counts, counts)[starts])
    shingles = window_hashes(words.hashes(fold_case=True), starts, lengths) >> np.uint64(64) - _HASH_BITS
    for held in filters:
        shingles += held.may_hold(shingles).astype(np.uint64) << _HASH_BITS
    ends = np.searchsorted(starts, words.first)
    sets = [np.unique(shingles[i:j]) for i, j in zip(ends, ends[1:], strict=False)]
    return np.concatenate([shingles[:0], *sets]), np.array(list(map(len, sets)), np.int64)


def set_keys(shingles: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """A 128-bit key of each set; neither the order of its shingles nor their frequency changes it."""
    ends = np.concatenate([[0], np.cumsum(sizes)])
    hashes = shingles & (np.uint64(1) << _HASH_BITS) - np.uint64(1)
    sums = np.zeros((2, len(shingles) + 1), np.uint64)
    np.cumsum(mix(hashes ^ np.array([[0], [_OTHER]], np.uint64)), axis=1, out=sums[:, 1:])
    keys = (sums[:, ends[1:]] - sums[:, ends[:-1]]).T.copy()
    return pa.Array.from_buffers(pa.binary(16), len(keys), [None, pa.py_buffer(keys.tobytes())]).cast(pa.binary())


def _lists(shingles: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(shingles.view(np.int64)))


def spreads(shingles: np.ndarray, sizes: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """How many shingles of each set fall on each of 256 hash values, 127 standing for 127 or more.

    The second array has the sketches: four numbers with a bit for each hash value, set if the count is odd.
    """
    rows = np.repeat(np.arange(len(sizes)), sizes)
    counts = np.bincount(rows << 8 | (shingles >> np.uint64(24) & np.uint64(255)).astype(np.int64), minlength=len(sizes) << 8)
    offsets = pa.array(np.arange(0, len(counts) + 1, 256, dtype=np.int32))
    odd = np.packbits((counts & 1).astype(np.uint8)).view(np.int64)
    sketches = pa.ListArray.from_arrays(pa.array(np.arange(0, len(odd) + 1, 4, dtype=np.int32)), pa.array(odd))
    return pa.ListArray.from_arrays(offsets, pa.array(np.minimum(counts, 127).astype(np.int8))), sketches


def frequency_filters(documents: DataFrame) -> list[HashFilter]:
    """Filters of the shingles found in at least ``STEP``, ``STEP ** 2``, ``STEP ** 3`` and so on documents.

    Documents are counted together as they stand, and shingles found only once among them are left out.
    """

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            found, times = np.unique(np.concatenate(held), return_counts=True)
            often = times > 1
            return pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(times[often])], ["shingle", "n"])

        for part in sliced(batches):
            held.append(ordered_sets(part.column("text"))[0])
            size += len(held[-1])
            if size >= COUNTED_TOGETHER:
                yield counted()
                held, size = [], 0
        if held:
            yield counted()

    counts = documents.select("text").mapInArrow(work, "shingle long, n long")
    counts = stored(counts.groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= STEP), "ngrams-counts")
    most, filters = counts.agg(F.max("n")).first()[0] or 0, []
    while STEP ** (len(filters) + 1) <= most:
        filters.append(HashFilter.of(counts.where(F.col("n") >= STEP ** (len(filters) + 1)), "shingle"))
    return filters


def demands(sizes: np.ndarray, least: np.ndarray, first: np.ndarray, partners: np.ndarray) -> np.ndarray:
    """How many common prefix shingles each document should ask for, by the estimated work.

    ``partners`` estimates for each shingle, in order, how many others hold it. A document that asks for e
    common shingles writes ``sizes - least + e`` of them, meets the partners of all these, and compares
    itself with about an e-th of those it has met.
    """
    met = np.concatenate([[0.0], np.cumsum(partners)])
    best, work = np.ones(len(sizes), np.int64), np.full(len(sizes), np.inf)
    for demand in range(1, LONGEST_DEMAND + 1):
        length = sizes - least + demand
        visits = met[np.minimum(first + length, first + sizes)] - met[first]
        cost = np.where(demand <= np.maximum(least, 1), length + visits * (1 + COMPARISON / demand), np.inf)
        better = cost < work
        best[better], work[better] = demand, cost[better]
    return best


def prefixes(documents: DataFrame, filters: list[HashFilter], similarity: int) -> DataFrame:
    """``doc_id``, ``key`` (that of the document's set), its ``size``, ``demand``, ``spread``, ``sketch`` and ``prefix``."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in sliced(batches):
            shingles, sizes = ordered_sets(part.column("text"), filters)
            first, least = np.cumsum(sizes) - sizes, -(-similarity * sizes // 100)
            level = (shingles >> _HASH_BITS).astype(np.int64)
            demand = demands(sizes, least, first, np.where(level > 0, float(STEP) ** level, 0))
            lengths = np.minimum(sizes - least + demand, sizes)
            taken = np.arange(len(shingles)) - np.repeat(first, sizes) < np.repeat(lengths, sizes)
            columns = [part.column("doc_id"), set_keys(shingles, sizes), pa.array(sizes), pa.array(demand)]
            columns += [*spreads(shingles, sizes), _lists(shingles[taken], lengths)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "key", "size", "demand", "spread", "sketch", "prefix"])

    kinds = "doc_id long, key binary, size long, demand long, spread array<tinyint>, sketch array<long>, prefix array<long>"
    return documents.mapInArrow(work, kinds)


def postings(nodes: DataFrame) -> DataFrame:
    """Each prefix shingle that several sets hold, with every one of them: ``shingle``, ``place``, ``node`` and so on.

    ``before`` counts the set's earlier shingles of this kind, and ``company`` how many others hold any of them.
    """
    shared = nodes.select(F.explode("prefix").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("crowd"))
    shared = stored(shared.where("crowd > 1"), "ngrams-shared")
    rows = nodes.select("node", "size", "demand", F.posexplode("prefix").alias("place", "shingle"))
    rows = only_members(rows, "shingle", shared).join(shared, "shingle")
    prefix = Window.partitionBy("node")
    before = F.row_number().over(prefix.orderBy("place")) - 1
    return stored(rows.select("*", before.alias("before"), F.sum(F.col("crowd") - 1).over(prefix).alias("company")).drop("crowd"), "ngrams-members")


def whole_sets(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """``key`` and ``set``, all its shingles, of at least the documents whose ``doc_id`` is in ``wanted``."""
    known = HashFilter.of(wanted, "doc_id")

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for part in sliced([batch.filter(pa.array(known.may_hold(ids)))]):
                shingles, sizes = ordered_sets(part.column("text"))
                yield pa.RecordBatch.from_arrays([set_keys(shingles, sizes), _lists(shingles, sizes)], ["key", "set"])

    return documents.mapInArrow(work, "key binary, set array<long>").groupBy("key").agg(F.any_value("set").alias("set"))


def possible(pairs: DataFrame, nodes: DataFrame, similarity: int) -> DataFrame:
    """The pairs without most of those that can't be similar, with the keys of both sets.

    Two sets have at most as many common shingles on a hash value as the smaller of their counts there.
    """
    named = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    some = stored(nodes.select("node", "key", "size", "spread").join(named, "node", "left_semi"), "ngrams-spreads")
    first, second = (some.select(F.col("node").alias(c), *(F.col(n).alias(f"{n}_{c}") for n in ("key", "size", "spread"))) for c in "ab")
    both = pairs.select("a", "b").join(first, "a").join(second, "b")
    lower = F.least("size_a", "size_b")
    most = F.aggregate(F.zip_with("spread_a", "spread_b", lambda x, y: F.least(x, y)), F.lit(0).cast("long"), lambda n, x: n + F.when(x < 127, x.cast("long")).otherwise(lower))
    return both.where(similar(F.least(most, lower), F.col("size_a") + F.col("size_b"), similarity)).select("a", "b", "key_a", "key_b")


def similar(common: Column, sizes: Column, similarity: int) -> Column:
    """Whether two sets with so many common shingles, and so many together, are similar enough."""
    return 100 * common >= similarity * (sizes - common)


def linked(pairs: DataFrame, nodes: DataFrame, documents: DataFrame, similarity: int) -> DataFrame:
    """The pairs ``a``, ``b`` of sets that are similar, compared in full."""
    pairs = stored(possible(pairs, nodes, similarity), "ngrams-possible")
    wanted = nodes.join(pairs.select(F.explode(F.array("a", "b")).alias("node")), "node", "left_semi")
    sets = whole_sets(documents, wanted)
    first, second = (sets.select(F.col("key").alias(f"key_{c}"), F.col("set").alias(f"set_{c}")) for c in "ab")
    both = pairs.join(first, "key_a").join(second, "key_b")
    return both.where(similar(F.size(F.array_intersect("set_a", "set_b")), F.size("set_a") + F.size("set_b"), similarity)).select("a", "b")


def promising(a: str, b: str, similarity: int) -> Column:
    """Whether two sets that meet at a common prefix shingle can be similar enough, by their sizes and its places.

    Common shingles before it are in both prefixes, so each set has at most ``before`` of them. Behind it,
    there can't be more than the shorter rest.
    """
    of = lambda name: (F.col(a + name), F.col(b + name))
    rests = (size - place for size, place in zip(of("size"), of("place"), strict=True))
    return similar(F.least(*of("before")) + F.least(*rests), sum(of("size")), similarity)


def pairs_with_centres(members: DataFrame, similarity: int) -> DataFrame:
    """One pair for each set that shares a shingle with another component: with the most typical set among them."""
    centre = F.struct(*(F.col(name).alias(f"b_{name}") for name in ("company", "node", "class_id", "size", "place", "before")))
    centres = members.groupBy("shingle").agg(F.max(centre).alias("centre"), F.min("class_id").alias("low"), F.max("class_id").alias("high"))
    met = members.join(centres.where("low < high").select("shingle", "centre.*"), "shingle")
    met = met.where((F.col("class_id") != F.col("b_class_id")) & promising("", "b_", similarity))
    return met.groupBy(F.col("node").alias("a")).agg(F.max_by("b_node", F.struct("b_company", "b_node")).alias("b"))


def open_shingles(members: DataFrame) -> DataFrame:
    """Shingles held in several components: the largest of these (``top``), and how many pairs a full search visits."""
    parts = members.groupBy("shingle", "class_id").agg(F.count("*").alias("n"))
    tops = parts.groupBy("shingle").agg(F.max(F.struct("n", "class_id")).alias("top"), F.sum("n").alias("n"), F.count("*").alias("classes"))
    visits = (F.col("n") - F.col("top.n")) * F.col("n")
    return stored(tops.where("classes > 1").select("shingle", F.col("top.class_id").alias("top"), visits.alias("visits")), "ngrams-open")


def alike(a: str, b: str, similarity: int) -> Column:
    """Whether two sets can be similar enough by their sketches: every differing bit is a shingle in only one of them."""
    only_one = sum(F.bit_count(F.col(a + "sketch")[i].bitwiseXOR(F.col(b + "sketch")[i])) for i in range(4))
    sizes = F.col(a + "size") + F.col(b + "size")
    return similar((sizes - only_one) / 2, sizes, similarity)


def pairs_between_components(members: DataFrame, shingles: DataFrame, nodes: DataFrame, similarity: int) -> DataFrame:
    """All pairs of sets in different components that share enough of their prefixes to be similar."""
    rows = members.join(nodes.select("node", "sketch"), "node").join(shingles.drop("visits"), "shingle")
    rows = rows.withColumn("in_top", F.col("class_id") == F.col("top")).drop("top", "company")
    a, b = rows.where("not in_top").alias("a"), rows.alias("b")
    fits = promising("a.", "b.", similarity) & alike("a.", "b.", similarity)
    once = F.col("b.in_top") | (F.col("a.node") < F.col("b.node"))
    met = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.class_id") != F.col("b.class_id")) & once & fits)
    rest = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place")) - 1
    met = met.select(
        F.least("a.node", "b.node").alias("a"),
        F.greatest("a.node", "b.node").alias("b"),
        F.least("a.demand", "b.demand").alias("demand"),
        (F.col("a.size") + F.col("b.size")).alias("sizes"),
        rest.alias("rest"),
    )
    # behind the last common prefix shingle, no more can be common than the shorter rest
    pairs = met.groupBy("a", "b", "demand", "sizes").agg(F.count("*").alias("common"), F.min("rest").alias("rest"))
    return pairs.where((F.col("common") >= F.col("demand")) & similar(F.col("common") + F.col("rest"), F.col("sizes"), similarity))


def shingle_components(documents: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the lowest id among all documents that links lead to."""
    texts = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    keyed = stored(prefixes(texts, frequency_filters(texts), similarity), "ngrams-prefixes")
    first = (F.any_value(name).alias(name) for name in ("size", "demand", "spread", "sketch", "prefix"))
    nodes = keyed.where("size > 0").groupBy("key").agg(F.min("doc_id").alias("doc_id"), *first)
    # short numbers stand for the sets from here on, as each has many rows
    nodes = stored(nodes.withColumn("node", F.monotonically_increasing_id()), "ngrams-nodes")
    members = postings(nodes)
    n_members, found, complete = members.count(), None, False
    people = members.withColumn("class_id", F.col("node"))
    while not complete:
        if found is not None:
            shingles = open_shingles(people)
            visits = shingles.agg(F.sum("visits")).first()[0] or 0
            # centres are only worth another round if they link large groups
            complete = visits <= VISITS * n_members or links.isEmpty()
        pairs = pairs_between_components(people, shingles, nodes, similarity) if complete else pairs_with_centres(people, similarity)
        links = stored(linked(stored(pairs, "ngrams-pairs"), nodes, texts, similarity), "ngrams-links")
        classes = components(links if found is None else links.union(found))
        found = classes.select(F.col("id").alias("a"), F.col("class_id").alias("b"))
        known = classes.withColumnRenamed("id", "node")
        people = stored(members.join(known, "node", "left").withColumn("class_id", F.coalesce("class_id", "node")), "ngrams-people") if not complete else None
    grouped = nodes.select("node", "key", "doc_id").join(known, "node", "left").withColumn("class_id", F.coalesce("class_id", "node"))
    lowest = grouped.groupBy("class_id").agg(F.min("doc_id").alias("component_id"))
    named = stored(grouped.join(lowest, "class_id").select("key", "component_id"), "ngrams-components")
    result = keyed.select("doc_id", "key", "size").join(named, "key", "left")
    return result.select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.nullif(F.coalesce("component_id", "doc_id"), F.lit(NO_ID)).alias("component_id"),
    )


def overlapping_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The component of every document whose shingle sets overlap by 85 per cent or more."""
    return shingle_components(read(spark, folder, "documents"))
