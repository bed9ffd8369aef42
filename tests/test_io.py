"""CSV hand-off and declared-schema reads."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from roundlens.sources import csv_io
from roundlens.sources.scans import SchemaMismatchError, read_declared
from roundlens.sources.schemas import DEATHS

# Made-up player names that stress CSV quoting.
NAMES = ['plain', 'with "quotes"', "a,b", "  padded  ", "line\nbreak", "emoji 🎯", "e\u0301", None]


def test_text_survives_the_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(i, n) for i, n in enumerate(NAMES)], "id INT, name STRING")
    back = csv_io.csv_roundtrip(spark, df, str(tmp_path / "out"), df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_empty_string_reads_back_as_null(spark, tmp_path):
    df = spark.createDataFrame([(1, "")], "id INT, name STRING")
    back = csv_io.csv_roundtrip(spark, df, str(tmp_path / "out"), df.schema)
    assert back.collect()[0]["name"] is None


def test_overwrite_replaces_earlier_output(spark, tmp_path):
    path = str(tmp_path / "out")
    schema = "id INT, name STRING"
    csv_io.write_csv(spark.createDataFrame([(1, "a"), (2, "b")], schema), path)
    csv_io.write_csv(spark.createDataFrame([(3, "c")], schema), path)
    assert [tuple(r) for r in csv_io.read_csv(spark, path, spark.createDataFrame([], schema).schema).collect()] == [(3, "c")]


def test_schema_mismatch_is_rejected(spark, tmp_path):
    path = str(tmp_path / "deaths.parquet")
    spark.createDataFrame([("m.dem", 1)], "demo_file STRING, tick STRING").write.parquet(path)
    with pytest.raises(SchemaMismatchError):
        read_declared(spark, path, DEATHS)


def test_missing_path_raises(spark, tmp_path):
    with pytest.raises(AnalysisException):
        read_declared(spark, str(tmp_path / "nowhere.parquet"), DEATHS)
