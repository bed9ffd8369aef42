"""Win-probability model: a Spark ML gradient-boosted tree pipeline.

The pipeline is ``SQLTransformer`` (missing numeric features become a
sentinel far below any real value, so rows with gaps are kept and trees can
still split them apart) -> ``VectorAssembler`` -> ``GBTClassifier``. Every
fit, score and metric is a distributed Spark job; the driver only keeps the
list of candidate parameter sets and one score per (trial, fold).

Parameter names follow the gradient-boosting vocabulary the training
notebooks use (``n_estimators``, ``learning_rate``, ``num_leaves`` ...) and
are mapped onto ``GBTClassifier``; parameters with no Spark counterpart are
reported, never silently dropped.
"""

from __future__ import annotations

import logging
import math
import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roundlens.operators.features import FEATURE_COLUMNS, LABEL
from roundlens.operators.metrics import HIGHER_IS_BETTER, roc_auc, selection_metrics
from roundlens.sources.notes import Notes
from roundlens.sources.workdir import stored_rows

log = logging.getLogger(__name__)

MISSING_SENTINEL = -1.0e9
SEED = 42

# Defaults of a fit without tuning: 100 trees, learning rate 0.1, depth at
# most 5, at least 20 rows per leaf, 255 histogram bins, seed 42.
DEFAULT_PARAMS = {
    "n_estimators": 100,
    "learning_rate": 0.1,
    "max_depth": 5,
    "min_data_in_leaf": 20,
    "max_bin": 255,
}

# Search space of the training notebook: (kind, low, high, step); step None
# means a continuous draw. Both fraction grids run 0.2 to 0.9 in 0.1 steps.
NOTEBOOK_SPACE = {
    "n_estimators": ("int", 50, 1000, 5),
    "learning_rate": ("float", 0.01, 0.3, None),
    "num_leaves": ("int", 15, 3000, 5),
    "max_depth": ("int", 2, 12, 1),
    "min_data_in_leaf": ("int", 20, 100, 5),
    "max_bin": ("int", 20, 300, 1),
    "lambda_l1": ("float", 0.0, 0.8, 0.02),
    "lambda_l2": ("float", 0.0, 0.8, 0.02),
    "min_gain_to_split": ("float", 0.0, 15.0, None),
    "bagging_fraction": ("float", 0.2, 0.9, 0.1),
    "feature_fraction": ("float", 0.2, 0.9, 0.1),
}
# Search space of a custom training run: the learning rate is fixed.
CUSTOM_SPACE = NOTEBOOK_SPACE | {"learning_rate": 0.1}
PARAM_NAMES = list(NOTEBOOK_SPACE)
INT_PARAMS = {"n_estimators", "num_leaves", "max_depth", "min_data_in_leaf", "max_bin"}
UNSUPPORTED = {"lambda_l1", "lambda_l2"}


# --- parameter candidates ---------------------------------------------------


def _draw(trial, name: str, seed: int):
    """A uniform number in [0, 1) from a seeded hash of (seed, trial, parameter)."""
    h = F.xxhash64(F.lit(seed), trial, F.lit(name))
    return F.pmod(h, F.lit(1 << 40)).cast("double") / F.lit(float(1 << 40))


def param_candidates(spark: SparkSession, n_trials: int = 50, seed: int = SEED, space: dict | None = None) -> DataFrame:
    """One row per trial with a value for every parameter of the space.

    A range (kind, low, high, step) is drawn uniformly (on the step grid when
    a step is given); any other value is a fixed setting copied to every row.
    """
    space = NOTEBOOK_SPACE if space is None else space
    trial = F.col("id").cast("int")
    cols = [trial.alias("trial")]
    for name, spec in space.items():
        if isinstance(spec, tuple) and len(spec) == 4:
            kind, low, high, step = spec
            u = _draw(F.col("id"), name, seed)
            if step is None:
                value = F.lit(float(low)) + u * F.lit(float(high - low))
            else:
                n_steps = int(round((high - low) / step)) + 1
                value = F.lit(low) + F.floor(u * F.lit(n_steps)) * F.lit(step)
                if kind == "float":
                    value = F.round(value, 10)
            value = value.cast("int" if kind == "int" else "double")
        else:
            value = F.lit(spec).cast("int" if name in INT_PARAMS else "double")
        cols.append(value.alias(name))
    return spark.range(n_trials).select(*cols)


# --- pipeline ----------------------------------------------------------------


@dataclass
class FitSettings:
    """GBTClassifier settings of one parameter set, plus what could not be mapped."""

    gbt: dict
    unsupported: dict = field(default_factory=dict)


def gbt_settings(params: dict | None, training_rows: int | None = None, seed: int = SEED) -> FitSettings:
    """Map boosting parameters onto GBTClassifier.

    num_leaves caps the depth at ceil(log2(num_leaves)); min_gain_to_split is
    a summed gain, turned into Spark's per-row information gain by dividing it
    by the training rows and multiplying it by four: Spark's trees fit four
    times the gradient, which makes gains 16 times as large, and hessians near
    1/4 account for a quarter. lambda_l1 and lambda_l2 have no counterpart.
    """
    p = dict(DEFAULT_PARAMS)
    p.update({k: v for k, v in (params or {}).items() if v is not None})
    depth = int(p["max_depth"])
    if p.get("num_leaves"):
        depth = min(depth, max(1, math.ceil(math.log2(int(p["num_leaves"])))))
    gbt = {
        "maxIter": int(p["n_estimators"]),
        "stepSize": float(p["learning_rate"]),
        "maxDepth": max(1, min(depth, 30)),
        "minInstancesPerNode": int(p["min_data_in_leaf"]),
        "maxBins": max(2, int(p["max_bin"])),
        "seed": seed,
        "lossType": "logistic",
    }
    if p.get("min_gain_to_split"):
        gbt["minInfoGain"] = 4.0 * float(p["min_gain_to_split"]) / max(1, training_rows or 1)
    if p.get("bagging_fraction"):
        gbt["subsamplingRate"] = float(p["bagging_fraction"])
    if p.get("feature_fraction"):
        gbt["featureSubsetStrategy"] = repr(float(p["feature_fraction"]))
    unsupported = {k: p[k] for k in UNSUPPORTED if p.get(k)}
    if unsupported:
        log.warning("parameters without a GBTClassifier counterpart are not applied: %s", unsupported)
    return FitSettings(gbt=gbt, unsupported=unsupported)


def win_pipeline(settings: FitSettings, features: list[str] = FEATURE_COLUMNS) -> Pipeline:
    imputed = ", ".join(
        f"coalesce(CAST(`{c}` AS DOUBLE), {MISSING_SENTINEL}) AS `_f_{c}`" for c in features
    )
    return Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {imputed}, CAST(`{LABEL}` AS DOUBLE) AS `_label` FROM __THIS__"),
            VectorAssembler(inputCols=[f"_f_{c}" for c in features], outputCol="_features"),
            GBTClassifier(featuresCol="_features", labelCol="_label", **settings.gbt),
        ]
    )


def fit_win_model(train: DataFrame, params: dict | None = None, training_rows: int | None = None) -> PipelineModel:
    """Fit the pipeline on rows holding the 16 features and the label.

    The model holds all requested trees. One without a split doesn't end boosting: trees draw rows
    and features anew, so a later one may find a split that meets the minimum gain.
    """
    return win_pipeline(gbt_settings(params, training_rows)).fit(train)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Input columns plus probability (of a T win) and prediction (probability > 0.5)."""
    scored = model.transform(rows)
    prob = vector_to_array(F.col("probability"))[1]
    out = scored.withColumn("_p", prob)
    return out.select(
        *rows.columns,
        F.when(F.col("_p") > F.lit(0.5), F.lit(1)).otherwise(F.lit(0)).alias("prediction"),
        F.col("_p").alias("probability"),
    )


def tree_count(model: PipelineModel) -> int:
    return model.stages[-1].getNumTrees


# --- evaluation --------------------------------------------------------------


def metric_value(scored: DataFrame, metric: str) -> float:
    """balanced_accuracy or log_loss of scored rows, as one number."""
    rows = scored.select(
        F.col(LABEL).cast("int").alias("label"), "prediction", F.col("probability").alias("score")
    )
    return selection_metrics(rows).first()[metric]


def auc_of(scored: DataFrame) -> DataFrame:
    return roc_auc(scored.select(F.col(LABEL).cast("int").alias("label"), F.col("probability").alias("score")))


# --- cross-validation and search -----------------------------------------------

ROWS_PER_FIT_PARTITION = 200_000


def fit_partitions(rows: int, rows_per_partition: int = ROWS_PER_FIT_PARTITION) -> int:
    return max(1, math.ceil(rows / rows_per_partition))


def right_sized(df: DataFrame, rows: int, rows_per_partition: int = ROWS_PER_FIT_PARTITION) -> DataFrame:
    """Fewer partitions for small training sets: one per ``rows_per_partition`` rows.

    Every boosting iteration runs a few Spark jobs; on a small table most of
    their time is task scheduling, so a handful of rows should not be spread
    over many tasks. Large tables keep (at least) their partitioning.
    """
    wanted = fit_partitions(rows, rows_per_partition)
    return df.coalesce(wanted) if wanted < df.rdd.getNumPartitions() else df


def cross_val_score(
    folds: DataFrame,
    params: dict | None = None,
    metric: str = "balanced_accuracy",
    parallelism: int = 4,
) -> DataFrame:
    """Fit on all folds but one and score the held-out fold, for every fold.

    One row per fold (fold, rows, score) and a row with fold NULL holding
    the unweighted mean score and the total rows. The folds are stored first:
    fits read them in few tasks, and dealing them out must keep its own many.
    """
    spark = folds.sparkSession
    folds = stored_rows(folds, "folds")
    sizes = {r["fold"]: r["n"] for r in folds.groupBy("fold").agg(F.count(F.lit(1)).alias("n")).collect()}
    k_values = sorted(sizes)
    total = sum(sizes.values())
    folds = right_sized(folds, total).persist()
    results = _run_fold_fits(folds, [(0, params or {})], k_values, sizes, total, metric, parallelism)
    rows = [(f, sizes[f], results[(0, f)]) for f in k_values]
    mean = sum(s for _, _, s in rows) / len(rows) if rows else None
    folds.unpersist()
    return spark.createDataFrame(
        rows + [(None, total, mean)], "fold INT, rows BIGINT, score DOUBLE"
    )


def _run_fold_fits(folds, trials, k_values, sizes, total, metric, parallelism, notes=None) -> dict:
    """Score every (trial, fold) pair; fits run concurrently as separate Spark jobs.

    With ``notes``, each score is noted when its fit ends, and noted ones aren't fitted again. Every session
    takes the fits in an order of its own, so that sessions that search at once share the work.
    """

    def one(trial_id, params, fold):
        name = f"score-{trial_id}-{fold}"
        known = notes.get(name) if notes else None
        if known is None:
            known = fitted(params, fold)
            known = notes.put(name, repr(known)) if notes else known
        return (trial_id, fold), float(known)

    def fitted(params, fold):
        train = folds.where(F.col("fold") != F.lit(fold))
        held = folds.where(F.col("fold") == F.lit(fold))
        model = fit_win_model(train, params, total - sizes[fold])
        return metric_value(score(model, held), metric)

    jobs = [(t, p, f) for t, p in trials for f in k_values]
    random.shuffle(jobs)
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return dict(pool.map(lambda a: one(*a), jobs))


def hyperparameter_search(
    folds: DataFrame,
    candidates: DataFrame,
    metric: str = "balanced_accuracy",
    parallelism: int = 4,
    notes: Notes | None = None,
) -> DataFrame:
    """Cross-validate every candidate and mark the best one (is_best = 1).

    Higher is better for balanced accuracy, lower for log loss; ties go to
    the lowest trial. ``notes`` keep the score of every finished fit, so a
    stopped search goes on where it was.
    """
    if metric not in HIGHER_IS_BETTER:
        raise ValueError(f"unknown metric {metric!r}")
    spark = folds.sparkSession
    cand_rows = candidates.orderBy("trial").collect()
    sizes = {r["fold"]: r["n"] for r in folds.groupBy("fold").agg(F.count(F.lit(1)).alias("n")).collect()}
    k_values = sorted(sizes)
    total = sum(sizes.values())
    folds = right_sized(folds, total).persist()
    trials = [(r["trial"], {n: r[n] for n in r.asDict() if n != "trial"}) for r in cand_rows]
    results = _run_fold_fits(folds, trials, k_values, sizes, total, metric, parallelism, notes)
    folds.unpersist()
    cv = [(t, sum(results[(t, f)] for f in k_values) / len(k_values)) for t, _ in trials]
    cv_df = spark.createDataFrame(cv, "trial INT, cv_score DOUBLE")
    order = F.col("cv_score").desc() if HIGHER_IS_BETTER[metric] else F.col("cv_score").asc()
    best = cv_df.orderBy(order, "trial").first()["trial"] if cv else None
    out = candidates.join(cv_df, "trial", "inner")
    return out.withColumn("is_best", F.when(F.col("trial") == F.lit(best), F.lit(1)).otherwise(F.lit(0)))


def best_params(trials: DataFrame) -> dict:
    """Parameters of the row marked best, sampled and fixed values alike."""
    row = trials.where(F.col("is_best") == F.lit(1)).first()
    return {k: v for k, v in row.asDict().items() if k in PARAM_NAMES}


# --- persistence and importances ------------------------------------------------


def save_model(model: PipelineModel, codes: DataFrame, path: str) -> None:
    """Write the pipeline and its category codes under ``path``, overwriting."""
    model.write().overwrite().save(f"{path}/pipeline")
    codes.write.mode("overwrite").parquet(f"{path}/codes")


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, DataFrame]:
    return PipelineModel.load(f"{path}/pipeline"), spark.read.parquet(f"{path}/codes")


def split_counts(spark: SparkSession, model_path: str, features: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """Number of splits on each feature over all trees of a saved model.

    Reads the tree node table the model was saved with; internal nodes are
    those with a left child. Features never used count 0.
    """
    nodes = spark.read.parquet(f"{model_path}/pipeline/stages/*GBTClassifier*/data")
    used = (
        nodes.where(F.col("nodeData.leftChild") >= F.lit(0))
        .groupBy(F.col("nodeData.split.featureIndex").alias("idx"))
        .agg(F.count(F.lit(1)).alias("importance"))
    )
    names = spark.createDataFrame(list(enumerate(features)), "idx INT, feature STRING")
    return names.join(used, "idx", "left").select(
        "feature", F.coalesce(F.col("importance"), F.lit(0)).cast("long").alias("importance")
    )


def top_features(importances: DataFrame, top_n: int = 20) -> DataFrame:
    """The top_n most important features, listed least important first (position 1);
    ties are ordered by feature name. A table of at most one row per feature."""
    top = importances.orderBy(F.desc("importance"), F.asc("feature")).limit(top_n)
    ascending = Window.orderBy(F.asc("importance"), F.asc("feature"))
    return top.select(F.row_number().over(ascending).cast("int").alias("position"), "feature", "importance")
