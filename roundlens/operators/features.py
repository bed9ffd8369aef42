"""Model features: category codes, pistol-round flag, splits and folds.

Category codes follow a label encoder: each value's 0-based rank among the
column's distinct non-null values sorted by code point; NULL takes the code
after the last value, and values never seen when the codes were fitted share
the code after that. Codes are a small (column, value, code) table that is
stored with the model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundlens.functions.columns import pistol_round_flag
from roundlens.operators.ranking import global_rank, seeded_hash, sorted_rank
from roundlens.sources.workdir import checkpoint_root

CATEGORICAL_COLUMNS = ["weapon", "attacker_team_name", "user_team_name", "map"]
IDENTIFIER_COLUMNS = ["demo_file", "tick", "user_name", "attacker_name"]
LABEL = "t_won_round"
FEATURE_COLUMNS = [
    "attacker_X",
    "attacker_Y",
    "attacker_Z",
    "user_X",
    "user_Y",
    "user_Z",
    "weapon",
    "bomb_site",
    "is_bomb_planted",
    "round_time_left",
    "attacker_alive_count",
    "user_alive_count",
    "attacker_team_name",
    "user_team_name",
    "map",
    "is_pistol_round",
]
FEATURE_TABLE_COLUMNS = IDENTIFIER_COLUMNS + FEATURE_COLUMNS[:6] + [
    "weapon",
    "bomb_site",
    "is_bomb_planted",
    "round_time_left",
    "attacker_alive_count",
    "user_alive_count",
    "attacker_team_name",
    "user_team_name",
    "map",
    "is_pistol_round",
    LABEL,
]


def label_encode(df: DataFrame, columns: list[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Fit codes: one row per (column_name, value) with its code, NULL included."""
    pairs = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
        ).alias("p")
    ).select("p.column_name", "p.value")
    distinct = pairs.distinct()
    values = distinct.where(F.col("value").isNotNull())
    checkpoint_root(df.sparkSession)
    ranked = sorted_rank(values, "column_name", "value", rank_col="code")
    counts = values.groupBy("column_name").agg(F.count(F.lit(1)).alias("_n"))
    nulls = distinct.where(F.col("value").isNull()).join(counts, "column_name", "left").select(
        "column_name", "value", F.coalesce(F.col("_n"), F.lit(0)).alias("code")
    )
    return ranked.select("column_name", "value", "code").unionByName(nulls).select(
        "column_name", "value", F.col("code").cast("int").alias("code")
    )


def special_codes(codes: DataFrame) -> dict[str, tuple[int | None, int]]:
    """Per column, the code of NULL (None if NULL was never seen) and the code
    shared by unseen values. One small row per categorical column."""
    rows = codes.groupBy("column_name").agg(
        F.max(F.when(F.col("value").isNull(), F.col("code"))).alias("null_code"),
        F.max("code").alias("max_code"),
    ).collect()
    return {r["column_name"]: (r["null_code"], r["max_code"] + 1) for r in rows}


def apply_codes(df: DataFrame, codes: DataFrame, columns: list[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Replace each categorical column by its code; unseen values share max code + 1."""
    special = special_codes(codes)
    out = df
    for c in columns:
        null_code, unseen_code = special.get(c, (None, 0))
        known = codes.where((F.col("column_name") == F.lit(c)) & F.col("value").isNotNull()).select(
            F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_c_{c}")
        )
        unseen = F.lit(unseen_code)
        code = F.when(
            F.col(c).isNull(), F.lit(null_code if null_code is not None else unseen_code)
        ).otherwise(F.coalesce(F.col(f"_c_{c}"), unseen))
        out = (
            out.join(known, out[c] == F.col(f"_v_{c}"), "left")
            .withColumn(c, code.cast("int"))
            .drop(f"_v_{c}", f"_c_{c}")
        )
    return out


def feature_rows(dataset: DataFrame) -> DataFrame:
    """Identifiers, raw features (categories still text), pistol flag and label."""
    return dataset.withColumn("is_pistol_round", pistol_round_flag(F.col("round"))).select(
        *FEATURE_TABLE_COLUMNS
    )


def training_feature_table(dataset: DataFrame, codes: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The 16 features and label of every snapshot row, plus the fitted codes."""
    codes = codes if codes is not None else label_encode(dataset)
    return apply_codes(feature_rows(dataset), codes).select(*FEATURE_TABLE_COLUMNS), codes


def _first_share(df: DataFrame, key_cols: list[str], seed: int, share: float) -> DataFrame:
    """``split`` per distinct key: the first round(share x keys) in seeded hash order
    are ``validation``, the rest ``train``; the share is exact."""
    ranked = global_rank(df, seeded_hash(seed, *key_cols), key_cols, rank_col="_rank", total_col="_total")
    cut = F.round(F.col("_total") * F.lit(share))
    return ranked.withColumn(
        "split", F.when(F.col("_rank") < cut, F.lit("validation")).otherwise(F.lit("train"))
    ).drop("_rank", "_total")


def train_val_split(features: DataFrame, seed: int = 42, validation_share: float = 0.2) -> DataFrame:
    """Each row once, marked ``train`` or ``validation``; not stratified.

    Rows are ranked by a seeded hash of the whole row and the first
    round(share x rows) go to validation, so the share is exact and the
    assignment does not depend on partitioning or row order.
    """
    return _first_share(features, features.columns, seed, validation_share).select(*features.columns, "split")


def grouped_train_val_split(
    features: DataFrame, group_col: str = "demo_file", seed: int = 42, validation_share: float = 0.2
) -> DataFrame:
    """Split 80/20 by match: every row of one match lands on the same side."""
    keys = _first_share(features.select(group_col).distinct(), [group_col], seed, validation_share)
    return features.join(keys, group_col, "inner").select(*features.columns, "split")


def stratified_folds(rows: DataFrame, k: int = 5, seed: int = 42, label: str = LABEL) -> DataFrame:
    """Deal rows of each label into k folds in seeded hash order (fold = rank mod k).

    Per label, fold sizes differ by at most one; the deal does not depend on
    partitioning or input order.
    """
    cols = rows.columns
    ranked = global_rank(rows, seeded_hash(seed, *cols), cols, group_cols=[label], rank_col="_rank")
    return ranked.select(*cols, F.pmod(F.col("_rank"), F.lit(k)).cast("int").alias("fold"))
