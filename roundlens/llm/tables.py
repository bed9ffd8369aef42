"""Reading the input tables, and storing intermediate tables where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundlens.sources.workdir import run_folder


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a table to a new shared folder and read it back.

    Later steps start from the files: they neither repeat the work nor depend on executors that
    have been lost since, and the planner knows the table's true size.
    """
    path = run_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def with_row_key(frame: DataFrame, name: str) -> DataFrame:
    """Store a table with ``_row``, a number of its own for every row, also for repeated ones.

    The low bits differ between partitions, so that filters by these bits stay selective.
    """
    number = F.monotonically_increasing_id()
    spread = F.pmod(F.shiftrightunsigned(number, 33) * 10368889, F.lit(1 << 24))
    return stored(frame.withColumn("_row", number.bitwiseXOR(spread)), name)
