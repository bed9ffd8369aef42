"""Hard negatives for contrastive training: rows of another label that score high, but not too high.

The score of two rows is the inner product of their integer vectors. For every anchor, its best rows of
the same label are its positives. Each positive opens a window of scores below its own, and the best rows
of other labels inside this window are its hard negatives.

**Blocks.** All rows are sorted by label and by their place on a Hilbert curve through the vector space,
which keeps near vectors near each other, and are written to Parquet files in blocks of ``BLOCK_ROWS``.
Each file also holds a zone map: the lowest and highest value of every dimension in every block.

**Search.** Interval arithmetic on an anchor's vector and a block's zone map gives the lowest and highest
score that any row of the block can have. A task takes some neighbouring anchors and some files, goes
through the blocks from the most promising one on, and reads only those which can still change the result
of one of its anchors. So what is read depends on how well the vectors cluster; vectors without any
clusters need nearly all blocks. The result is exact in every case. Tasks hold one block at a time.

Defined results: higher scores come first, equal ones by the lower id. Rows with the anchor's own id are
never its positives or negatives. If several rows share an anchor's id, each is an anchor of its own.
A shorter vector counts as filled up with zeros. Positives with a negative score have an empty window.
Scores must stay below 2**56. An empty table gives no rows. Additional columns are ignored.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roundlens.llm.tables import read, stored
from roundlens.sources.workdir import run_folder

BLOCK_ROWS = 512
FILE_ROWS = 4096
GROUP_ANCHORS = 1024
CURVE_BITS = 4
NONE = -(2**62)
FOUND = pa.schema({"anchor": pa.int64(), "anchor_id": pa.int64(), "window": pa.int32(), "id": pa.int64(), "score": pa.int64()})


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on a Hilbert curve as big-endian bytes, one line per point of a grid of ``2 ** bits`` cells a side."""
    x = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in x:
            upper = (axis >> level & 1).astype(bool)
            swap = np.where(upper, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(upper, below, swap)
            axis ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= turn
    return np.packbits(np.concatenate([x.T >> level & 1 for level in range(bits - 1, -1, -1)], axis=1).astype(np.uint8), axis=1)


def matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """List vectors as the lines of a matrix, short ones filled up with zeros and long ones cut."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), max(dimensions, lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out[:, :dimensions]


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all lines of ``a`` and ``b``: in floating point where that cannot round."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2**53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def score_bounds(a: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest inner product of each line of ``a`` with any vector between ``low`` and ``high``."""
    up, down = np.maximum(a, 0), np.minimum(a, 0)
    return products(up, low) + products(down, high), products(up, high) + products(down, low)


def with_curve(vectors: DataFrame) -> DataFrame:
    """Add ``curve``, the place of each vector on the Hilbert curve through the table's range of values."""
    sizes = vectors.agg(F.max(F.size("vector")), F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    dimensions, low, high = (value or 0 for value in sizes)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = (matrix(batch.column("vector"), dimensions) - low) / (high - low + 1)
            cells = np.clip(place * 2**CURVE_BITS, 0, 2**CURVE_BITS - 1).astype(np.int64)
            keys = [line.tobytes() for line in hilbert_keys(cells, CURVE_BITS)] if dimensions else [b""] * batch.num_rows
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.binary())], [*batch.schema.names, "curve"])

    return vectors.mapInArrow(work, "id long, label long, vector array<long>, curve binary")


def write_blocks(placed: DataFrame, n_rows: int, folder: str) -> DataFrame:
    """Write all rows to block files along the curve; returns their ``path``."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, zones, waiting = None, [], None
        path = f"{folder}/{uuid.uuid4().hex}.parquet"

        def write(rows: pa.Table) -> None:
            nonlocal writer
            if writer is None:
                system, place = FileSystem.from_uri(path)
                system.create_dir(place.rsplit("/", 1)[0], recursive=True)
                writer = pq.ParquetWriter(place, rows.schema, filesystem=system)
            writer.write_table(rows.sort_by("id"), row_group_size=BLOCK_ROWS)
            vectors, labels = rows["vector"].combine_chunks(), rows["label"].to_numpy()
            values = matrix(vectors, int(vectors.value_lengths().to_numpy(zero_copy_only=False).max()))
            zones.append((values.min(0).tolist(), values.max(0).tolist(), int(labels.min()), int(labels.max())))

        for batch in batches:
            rows = pa.Table.from_batches([batch.select(["id", "label", "vector"])])
            waiting = rows if waiting is None else pa.concat_tables([waiting, rows]).combine_chunks()
            while waiting.num_rows >= BLOCK_ROWS:
                write(waiting.slice(0, BLOCK_ROWS))
                waiting = waiting.slice(BLOCK_ROWS)
        if waiting is not None and waiting.num_rows:
            write(waiting)
        if writer:
            table = pa.table(dict(zip(("low", "high", "first_label", "last_label"), zip(*zones, strict=True), strict=True)))
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema) as stream:
                stream.write_table(table)
            writer.add_key_value_metadata({"zones": sink.getvalue().to_pybytes().hex()})
            writer.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    order = ["label", "curve", "id"]
    along = placed.repartitionByRange(-(-n_rows // FILE_ROWS), *order).sortWithinPartitions(*order)
    return stored(along.mapInArrow(work, "path string"), "negatives-files")


class BlockFile:
    """A file of blocks with the zone map that tells which of them are worth reading."""

    def __init__(self, path: str, dimensions: int):
        system, place = FileSystem.from_uri(path)
        self.file, self.dimensions = pq.ParquetFile(place, filesystem=system), dimensions
        zones = pa.ipc.open_stream(bytes.fromhex(self.file.metadata.metadata[b"zones"].decode())).read_all()
        self.low, self.high = (matrix(zones[name].combine_chunks(), dimensions) for name in ("low", "high"))
        self.first_label, self.last_label = (zones[name].to_numpy() for name in ("first_label", "last_label"))

    def read(self, block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = self.file.read_row_group(block)
        return rows["id"].to_numpy(), rows["label"].to_numpy(), matrix(rows["vector"].combine_chunks(), self.dimensions)


class BestInWindows:
    """For some anchors: the best ``k`` rows of every score window among all blocks seen so far."""

    def __init__(self, anchors: pa.Table, k: int, same_label: bool):
        anchors = anchors.combine_chunks()
        lists = {name: anchors[name].combine_chunks() for name in ("vector", "low", "high")}
        self.k, self.same_label = k, same_label
        self.keys, self.ids, self.labels = (anchors[name].to_numpy() for name in ("anchor", "id", "label"))
        width = {name: int(column.value_lengths().to_numpy(zero_copy_only=False).max()) for name, column in lists.items()}
        self.vectors = matrix(lists["vector"], width["vector"])
        self.low, self.high = matrix(lists["low"], width["low"]), matrix(lists["high"], width["high"])
        # anchors with fewer windows than others get empty ones
        unused = np.arange(width["low"]) >= lists["low"].value_lengths().to_numpy(zero_copy_only=False)[:, None]
        self.low[unused], self.high[unused] = 1, 0
        self.scores = np.full((*self.low.shape, k), NONE)
        self.found = np.zeros(self.scores.shape, np.int64)

    def fits(self, first_label: np.ndarray, last_label: np.ndarray) -> np.ndarray:
        """Whether labels between the two can belong to rows that an anchor looks for."""
        if self.same_label:
            return (first_label <= self.labels) & (self.labels <= last_label)
        return (first_label != self.labels) | (last_label != self.labels)

    def search(self, file: BlockFile) -> None:
        lowest, highest = score_bounds(self.vectors, file.low, file.high)
        for block in np.argsort(-highest.max(0)):
            floor = np.maximum(self.low, self.scores[:, :, -1])
            open_windows = (floor <= self.high) & (highest[:, block, None] >= floor) & (lowest[:, block, None] <= self.high)
            who = np.flatnonzero(open_windows.any(1) & self.fits(file.first_label[block], file.last_label[block]))
            if who.size:
                self.add(who, *file.read(int(block)))

    def add(self, who: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Take in a block's rows, which are sorted by id, for the anchors ``who``."""
        scores = products(self.vectors[who], vectors)
        wrong = (labels != self.labels[who, None]) == self.same_label
        scores[wrong | (ids == self.ids[who, None])] = NONE
        line = np.arange(len(who))
        for window in range(self.low.shape[1]):
            low, high = self.low[who, window, None], self.high[who, window, None]
            inside = np.where((scores >= low) & (scores <= high), scores, NONE)
            best, found = [self.scores[who, window]], [self.found[who, window]]
            for _ in range(min(self.k, len(ids))):
                top = inside.argmax(1)
                best.append(inside[line, top][:, None])
                found.append(ids[top][:, None])
                inside[line, top] = NONE
            best, found = np.concatenate(best, 1), np.concatenate(found, 1)
            order = np.lexsort((found, -best), axis=1)[:, : self.k]
            self.scores[who, window] = np.take_along_axis(best, order, 1)
            self.found[who, window] = np.take_along_axis(found, order, 1)

    def rows(self) -> pa.Table:
        anchor, window, place = np.nonzero(self.scores > NONE)
        columns = (self.keys[anchor], self.ids[anchor], window.astype(np.int32), self.found[anchor, window, place], self.scores[anchor, window, place])
        return pa.table([pa.array(column) for column in columns], FOUND)


def best_in_windows(anchors: DataFrame, files: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The best ``k`` rows of each window: ``anchor``, ``anchor_id``, ``window``, ``rank``, ``id`` and ``score``.

    ``anchors`` holds ``anchor`` (a key of its own for each), ``group``, ``id``, ``label``, ``vector``, and the
    windows' bounds as the arrays ``low`` and ``high``. Each group meets each slice of the files in one task.
    """

    def work(some: pa.Table, paths: pa.Table) -> pa.Table:
        if not some.num_rows:
            return FOUND.empty_table()
        best = BestInWindows(some, k, same_label)
        for path in paths["path"].to_pylist():
            best.search(BlockFile(path, max(best.vectors.shape[1], 1)))
        return best.rows()

    groups = anchors.agg(F.max("group")).first()[0]
    if groups is None:
        return anchors.sparkSession.createDataFrame([], "anchor long, anchor_id long, window int, rank int, id long, score long")
    # few groups need several tasks each; with many groups, one task takes all files
    slices = max(1, 3 * anchors.sparkSession.sparkContext.defaultParallelism // (groups + 1))
    asked = anchors.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    offered = files.select("path", F.pmod(F.xxhash64("path"), F.lit(slices)).cast("int").alias("slice"))
    offered = offered.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups))))
    met = asked.groupBy("group", "slice").cogroup(offered.groupBy("group", "slice"))
    found = stored(met.applyInArrow(work, "anchor long, anchor_id long, window int, id long, score long"), "negatives-found")
    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("order"), "id"))), 1, k)
    # each slice of the files adds at most k rows to a window
    merged = found.groupBy("anchor", "anchor_id", "window").agg(best.alias("best"))
    ranked = merged.select("anchor", "anchor_id", "window", F.posexplode("best").alias("rank", "row"))
    return ranked.select("anchor", "anchor_id", "window", (F.col("rank") + 1).alias("rank"), "row.id", (-F.col("row.order")).alias("score"))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """Hard negatives of the rows of ``vectors`` (``id``, ``label``, ``vector`` of integers) where ``is_anchor`` holds.

    For each anchor and each of its ``positives`` best rows of the same label, the best ``negatives`` rows of
    other labels whose score is ``low`` to ``high`` per cent of the positive's. Columns: ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>"))
    n_rows, n_anchors = vectors.agg(F.count("*"), F.count_if(is_anchor)).first()
    placed = with_curve(vectors)
    files = write_blocks(placed, max(n_rows, 1), run_folder(spark, "negatives-blocks"))
    near = placed.where(is_anchor).repartitionByRange(max(1, -(-n_anchors // GROUP_ANCHORS)), "label", "curve", "id")
    near = near.select(F.monotonically_increasing_id().alias("anchor"), F.spark_partition_id().alias("group"), "id", "label", "vector")
    anchors = stored(near, "negatives-anchors")
    everything = anchors.select("*", F.array(F.lit(NONE + 1)).alias("low"), F.array(F.lit(-NONE)).alias("high"))
    best = best_in_windows(everything, files, positives, same_label=True).where("score >= 0")
    best = stored(best.select("anchor", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "negatives-positives")
    window = F.struct("window", F.expr(f"({low} * positive_score + 99) div 100").alias("low"), F.expr(f"{high} * positive_score div 100").alias("high"))
    windows = best.groupBy("anchor").agg(F.sort_array(F.collect_list(window)).alias("windows"))
    asked = anchors.join(windows, "anchor").select(*anchors.columns, "windows.low", "windows.high")
    found = best_in_windows(asked, files, negatives, same_label=False).withColumnRenamed("id", "negative_id")
    return found.withColumnRenamed("score", "negative_score").join(best, ["anchor", "window"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding against all others, a seventh of them with a shifted label.

    Components count in steps of 1/256. Rows without a label, or with a missing or infinite component, take no part.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = read(spark, folder, "embeddings").where(F.col("label").isNotNull() & F.col("embedding").isNotNull() & whole)
    shifted = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    steps = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    vectors = rows.select(F.col("vec_id").alias("id"), shifted.alias("label"), steps.alias("vector"))
    return hard_negatives(vectors, F.col("id") % 50 == 0)
