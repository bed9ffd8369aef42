"""Scalar column functions on edge values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roundlens.functions import columns as C


def _one(spark, expr, schema, rows):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr.alias("v")).collect()]


def test_basename_takes_text_after_either_separator(spark):
    paths = [(r"C:\a\b\m1.dem",), ("/x/y/m2.dem",), ("m3.dem",), ("dir/",), (None,)]
    assert _one(spark, C.file_basename(F.col("p")), "p STRING", paths) == ["m1.dem", "m2.dem", "m3.dem", "", None]


def test_side_names(spark):
    rows = [(2,), (3,), (1,), (0,), (None,)]
    assert _one(spark, C.side_name(F.col("t")), "t INT", rows) == ["T", "CT", None, None, None]


def test_site_letter_and_code(spark):
    rows = [("BombsiteA",), ("BombsiteB",), ("BombsiteBombsiteA",), ("Middle",), (None,)]
    letters = _one(spark, C.site_letter(F.col("p")), "p STRING", rows)
    assert letters == ["A", "B", "A", "Middle", None]
    codes = _one(spark, C.site_code(C.site_letter(F.col("p"))), "p STRING", rows)
    assert codes == [1, 2, 1, 0, 0]


def test_whole_seconds_round_halves_to_even(spark):
    rows = [(20.5,), (21.5,), (-0.5,), (3.49,), (None,)]
    assert _one(spark, C.whole_seconds(F.col("s")), "s DOUBLE", rows) == [20.0, 22.0, -0.0, 3.0, None]


def test_elapsed_seconds_treats_nan_as_missing(spark):
    rows = [(100.0, 40.0), (float("nan"), 1.0), (5.0, None)]
    got = _one(spark, C.elapsed_seconds(F.col("g"), F.col("r")), "g DOUBLE, r DOUBLE", rows)
    assert got == [60.0, None, None]


def test_planted_flag_includes_the_plant_tick(spark):
    rows = [(100, 100), (100, 99), (100, 101), (None, 5)]
    assert _one(spark, C.planted_flag(F.col("p"), F.col("t")), "p BIGINT, t BIGINT", rows) == [1, 0, 1, 0]


def test_round_time_left_is_not_clamped(spark):
    rows = [(0, 15.0, None), (1, 30.0, 20), (1, 90.0, 20), (0, 130.0, None), (0, None, None)]
    expr = C.round_time_left(F.col("b"), F.col("t"), F.col("p"))
    got = _one(spark, expr, "b INT, t DOUBLE, p BIGINT", rows)
    assert got == [100.0, 30.0, -30.0, -15.0, None]


def test_side_flag_and_pistol_rounds(spark):
    assert _one(spark, C.side_flag(F.col("w")), "w STRING", [("T",), ("CT",), ("t",), (None,)]) == [1, 0, 0, 0]
    rounds = [(1,), (2,), (12,), (13,), (14,), (None,)]
    assert _one(spark, C.pistol_round_flag(F.col("r")), "r INT", rounds) == [1, 0, 0, 1, 0, 0]


@pytest.mark.parametrize("value", [float("nan"), None])
def test_nan_to_null(spark, value):
    assert _one(spark, C.nan_to_null(F.col("x")), "x DOUBLE", [(value,)]) == [None]
