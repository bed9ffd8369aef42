"""Build kill snapshots continuously as replay files land.

The headers table is the completion signal of a match: the decoder writes a
match's header row after all its event and tick rows. The job reads the
landing folder's headers as a file stream (oldest files first), and every
micro-batch builds the snapshots of the kept matches that arrived in it
from the static telemetry tables, restricted to those matches.

There is no event-time watermark: a file that arrives weeks after it was
recorded is processed like any other, so lateness never drops a match.
Each batch overwrites exactly the output partitions of its matches
(dynamic partition overwrite, output partitioned by ``demo_file``), so a
batch replayed after a restart from the checkpoint rewrites the same
partitions instead of appending duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roundlens.plans import snapshots as S
from roundlens.sources.scans import Telemetry, kept_path, table_path
from roundlens.sources.schemas import HEADERS, MATCH_DATASET_COLUMNS


def header_stream(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The landing folder's header rows as a stream, oldest files first.

    The glob matches the headers table whether it is one file or a folder of
    part files that grows as replays land.
    """
    reader = spark.readStream.schema(HEADERS).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(table_path(data_dir, "headers") + "*")


def snapshot_batch_writer(spark: SparkSession, data_dir: str, output: str):
    """foreachBatch function: snapshots of the kept matches of one header batch."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        arrived = batch.where(kept_path(F.col("demo_path"))).select("demo_file").distinct()
        if arrived.limit(1).count() == 0:
            return
        rows = S.match_dataset(Telemetry(spark, data_dir, matches=arrived))
        # a match has a few hundred rows at most: one file each
        by_match = rows.repartition("demo_file").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        by_match.partitionBy("demo_file").parquet(output)

    return write


def start_match_stream(
    spark: SparkSession,
    data_dir: str,
    output: str,
    checkpoint: str,
    available_now: bool = False,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the snapshot stream; progress is kept in ``checkpoint``."""
    writer = (
        header_stream(spark, data_dir, files_per_batch)
        .writeStream.foreachBatch(snapshot_batch_writer(spark, data_dir, output))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_stream_output(spark: SparkSession, output: str) -> DataFrame:
    """The snapshot rows written by the stream, in the 21-column order."""
    return spark.read.parquet(output).select(*MATCH_DATASET_COLUMNS)
