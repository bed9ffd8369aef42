"""Category codes, splits and folds."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from roundlens.operators import features as FT
from roundlens.operators.ranking import sorted_rank


def test_codes_sort_by_code_point_with_null_last(spark):
    df = spark.createDataFrame([("b",), ("B",), (None,), ("a",), ("b",)], "weapon STRING")
    codes = {r["value"]: r["code"] for r in FT.label_encode(df, ["weapon"]).collect()}
    assert codes == {"b": 2, "B": 0, None: 3, "a": 1}


def test_unseen_values_share_one_extra_code(spark):
    fit = spark.createDataFrame([("a",), ("b",)], "weapon STRING")
    codes = FT.label_encode(fit, ["weapon"])
    new = spark.createDataFrame([("a",), ("zz",), ("yy",), (None,)], "weapon STRING")
    got = sorted((r["weapon"] for r in FT.apply_codes(new, codes, ["weapon"]).collect()))
    assert got == [0, 2, 2, 2]


def _rows(spark, n=2000):
    return spark.range(n).select(
        (F.col("id") % 97).cast("string").alias("demo_file"),
        F.col("id").alias("tick"),
        (F.col("id") % 3 == 0).cast("int").alias("t_won_round"),
    )


def test_split_is_complete_and_exact(spark):
    rows = _rows(spark)
    split = FT.train_val_split(rows, seed=42)
    assert split.count() == 2000
    assert split.where(F.col("split") == "validation").count() == 400
    again = FT.train_val_split(rows.repartition(7), seed=42)
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, again.collect()))


def test_grouped_split_keeps_matches_whole(spark):
    split = FT.grouped_train_val_split(_rows(spark), seed=42)
    sides = split.groupBy("demo_file").agg(F.countDistinct("split").alias("n"))
    assert sides.where(F.col("n") > 1).count() == 0
    matches = split.select("demo_file", "split").distinct()
    assert matches.where(F.col("split") == "validation").count() == round(97 * 0.2)


def test_stratified_folds_balance_each_label(spark):
    folds = FT.stratified_folds(_rows(spark), k=5, seed=42).collect()
    assert len(folds) == 2000
    for label in (0, 1):
        sizes = Counter(r["fold"] for r in folds if r["t_won_round"] == label)
        assert set(sizes) == set(range(5)) and max(sizes.values()) - min(sizes.values()) <= 1
    again = FT.stratified_folds(_rows(spark).repartition(3), k=5, seed=42).collect()
    assert sorted(map(tuple, folds)) == sorted(map(tuple, again))


def test_sorted_rank_matches_a_plain_sort(spark):
    # made-up values across many partitions, with non-ASCII text to check code-point order
    words = ["Z", "a", "é", "日本", "ab", "", "aa", "Ω", "zz"]
    rows = [(g, f"{w}{i}") for g in ("x", "y") for i in range(300) for w in words]
    rows += [("z", w) for w in words]
    df = spark.createDataFrame(rows, "g STRING, v STRING").repartition(13)
    got = {(r["g"], r["v"]): r["rank"] for r in sorted_rank(df, "g", "v").collect()}
    want = {}
    for g in {"x", "y", "z"}:
        for i, v in enumerate(sorted(v for gg, v in rows if gg == g)):
            want[(g, v)] = i
    assert got == want
