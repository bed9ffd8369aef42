"""CSV hand-off between the snapshot build and model training.

Text is always quoted with ``"`` and quotes are doubled, leading and
trailing spaces are kept, and the file is read back with the declared
schema, so names with quotes, commas, outer spaces, combining marks or emoji
survive byte for byte. NULL and the empty string are both written as an
empty field and read back as NULL. The output is a folder of part files
written in parallel; no single task or the driver sees all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roundlens.sources.schemas import MATCH_DATASET

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write with a header line, replacing any earlier output at ``path``."""
    df.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType = MATCH_DATASET) -> DataFrame:
    """Read a CSV written by :func:`write_csv` with declared column types."""
    df = spark.read.schema(schema).options(**_READ_OPTIONS).csv(path)
    return df.select(*schema.fieldNames())


def csv_roundtrip(spark: SparkSession, df: DataFrame, path: str, schema: StructType = MATCH_DATASET) -> DataFrame:
    """Write ``df`` as CSV and return the rows read back with ``schema``."""
    write_csv(df, path)
    return read_csv(spark, path, schema)
