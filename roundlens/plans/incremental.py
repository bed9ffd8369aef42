"""Keep a stored snapshot table current as match deliveries arrive.

Storage layout under ``store``:

* ``snapshots/demo_file=<match>/delivery=<ingested_at micros>/`` - the
  snapshot rows of one delivery of one match (Parquet);
* ``deliveries/`` - an append-only log of (demo_file, delivery, run_id) for
  every delivery whose rows are completely written.

A run finds the kept matches whose latest delivery is not yet in the log,
builds their snapshots in one plan, overwrites exactly those
(match, delivery) partitions (dynamic partition overwrite), and only then
appends the deliveries to the log. Readers see, per match, the rows of the
latest logged delivery, so a re-delivered match switches to its new rows
at the single log commit and never mixes two deliveries. A run stopped
anywhere before the log append leaves the log unchanged; the rerun rebuilds
and overwrites the same partitions, so nothing is duplicated or lost.
Nothing is ever deleted: matches whose files disappeared stay stored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roundlens.plans import snapshots as S
from roundlens.sources.scans import Telemetry
from roundlens.sources.schemas import MATCH_DATASET_COLUMNS

LOG_SCHEMA = "demo_file STRING, delivery BIGINT, run_id STRING"


def _exists(spark: SparkSession, path: str) -> bool:
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def delivery_log(spark: SparkSession, store: str) -> DataFrame:
    path = f"{store}/deliveries"
    if _exists(spark, path):
        return spark.read.schema(LOG_SCHEMA).parquet(path)
    return spark.createDataFrame([], LOG_SCHEMA)


def latest_logged(spark: SparkSession, store: str) -> DataFrame:
    """The newest completed delivery of every stored match."""
    return delivery_log(spark, store).groupBy("demo_file").agg(F.max("delivery").alias("delivery"))


def pending_deliveries(tel: Telemetry, done: DataFrame) -> DataFrame:
    """Kept matches whose current delivery is newer than the stored one (or unseen)."""
    current = tel.kept_matches().join(tel.raw("headers").select("demo_file", "ingested_at"), "demo_file")
    delivery = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', ingested_at)")
    current = current.select("demo_file", delivery.alias("delivery"))
    newest = Window.partitionBy("demo_file").orderBy(F.col("delivery").desc_nulls_last())
    current = current.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") == 1).drop("_n")
    stored = done.withColumnRenamed("delivery", "_stored")
    return current.join(stored, "demo_file", "left").where(
        F.col("_stored").isNull() | (F.col("delivery") > F.col("_stored"))
    ).select("demo_file", "delivery")


def stored_snapshots(spark: SparkSession, store: str) -> DataFrame:
    """Rows of the latest completed delivery of every stored match (21 columns)."""
    path = f"{store}/snapshots"
    if not _exists(spark, path):
        return spark.createDataFrame([], S.MATCH_DATASET_SCHEMA)
    rows = spark.read.parquet(path)
    return rows.join(latest_logged(spark, store), ["demo_file", "delivery"], "left_semi").select(
        *MATCH_DATASET_COLUMNS
    )


def refresh(spark: SparkSession, data_dir: str, store: str) -> DataFrame:
    """Add new matches, replace re-delivered ones, and return the stored table."""
    pending = pending_deliveries(Telemetry(spark, data_dir), latest_logged(spark, store))
    pending_path = f"{store}/_pending/{uuid.uuid4().hex}"
    pending.write.parquet(pending_path)
    pending = spark.read.parquet(pending_path)
    if pending.limit(1).count():
        tel = Telemetry(spark, data_dir, matches=pending)
        rows = S.match_dataset(tel).join(pending, "demo_file", "inner")
        # a match has a few hundred rows at most: one file each
        by_match = rows.repartition("demo_file").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        by_match.partitionBy("demo_file", "delivery").parquet(f"{store}/snapshots")
        run_id = uuid.uuid4().hex
        pending.select("demo_file", "delivery", F.lit(run_id).alias("run_id")).write.mode("append").parquet(
            f"{store}/deliveries"
        )
    return stored_snapshots(spark, store)
