"""Classification metrics as DataFrame jobs over (label, prediction, probability) rows.

All metrics are exact. Counts are partial-aggregated per distinct value
before any shuffle, and the only ordered scan (cumulative negatives below a
score, for the AUC) runs per score bucket in parallel plus a per-bucket
offset table of fixed size, never as one window over all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCORE_BUCKETS = 1024
LOG_LOSS_EPS = 1e-15


def fixed_score(round_time_left: Column, attacker_team_name: Column) -> Column:
    """A fixed, model-free win score in (0, 1) with ties, for checking metrics:
    (1 + (time left mod 7) / 7 + [attacker is T]) / 4."""
    own = F.when(attacker_team_name == F.lit("T"), F.lit(1.0)).otherwise(F.lit(0.0))
    return (F.lit(1.0) + F.pmod(round_time_left, F.lit(7.0)) / F.lit(7.0) + own) / F.lit(4.0)


def scored_snapshots(dataset: DataFrame) -> DataFrame:
    """Snapshot rows with a time left, scored with :func:`fixed_score`."""
    score = fixed_score(F.col("round_time_left"), F.col("attacker_team_name"))
    return dataset.where(F.col("round_time_left").isNotNull()).select(
        F.col("t_won_round").cast("int").alias("label"),
        score.alias("score"),
        F.when(score > F.lit(0.5), F.lit(1)).otherwise(F.lit(0)).alias("prediction"),
    )


def roc_auc(rows: DataFrame, label: str = "label", score: str = "score", buckets: int = SCORE_BUCKETS) -> DataFrame:
    """Area under the ROC curve: the share of (positive, negative) pairs ranked
    correctly, ties counting one half. One row: auc, positives, negatives.

    Scores are expected in [0, 1]; values outside fall into the end buckets,
    which keeps the order and therefore the result.
    """
    per_score = rows.groupBy(F.col(score).alias("s")).agg(
        F.count_if(F.col(label) == F.lit(1)).alias("pos"),
        F.count_if(F.col(label) == F.lit(0)).alias("neg"),
    )
    b = F.least(F.greatest(F.floor(F.col("s") * F.lit(buckets)), F.lit(0)), F.lit(buckets - 1))
    per_score = per_score.withColumn("b", b.cast("int"))
    below_in_bucket = Window.partitionBy("b").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_score.withColumn("neg_below", F.coalesce(F.sum("neg").over(below_in_bucket), F.lit(0)))
    bucket_neg = per_score.groupBy("b").agg(F.sum("neg").alias("bneg"))
    earlier = Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucket_neg.select("b", F.coalesce(F.sum("bneg").over(earlier), F.lit(0)).alias("neg_before"))
    wins = ranked.join(offsets, "b").select(
        "pos",
        "neg",
        (F.col("pos") * (F.col("neg_before") + F.col("neg_below") + F.col("neg") / F.lit(2.0))).alias("w"),
    )
    total = wins.agg(
        F.sum("w").alias("w"), F.sum("pos").alias("positives"), F.sum("neg").alias("negatives")
    )
    p, n = F.coalesce(F.col("positives"), F.lit(0)), F.coalesce(F.col("negatives"), F.lit(0))
    return total.select(
        F.when((p > 0) & (n > 0), F.col("w") / (p * n).cast("double")).alias("auc"),
        p.cast("long").alias("positives"),
        n.cast("long").alias("negatives"),
    )


def f1_score(rows: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """F1 of class 1 only: 2tp / (2tp + fp + fn), 0 when that denominator is 0."""
    y, p = F.col(label), F.col(prediction)
    counts = rows.agg(
        F.count_if((p == 1) & (y == 1)).alias("tp"),
        F.count_if((p == 1) & (y == 0)).alias("fp"),
        F.count_if((p == 0) & (y == 1)).alias("fn"),
    )
    denom = F.lit(2) * F.col("tp") + F.col("fp") + F.col("fn")
    return counts.select(
        F.when(denom > 0, (F.lit(2.0) * F.col("tp")) / denom).otherwise(F.lit(0.0)).alias("f1"),
        "tp",
        "fp",
        "fn",
    )


def clipped(p: Column, eps: float = LOG_LOSS_EPS) -> Column:
    return F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps))


def selection_metrics(
    rows: DataFrame, label: str = "label", prediction: str = "prediction", probability: str = "score"
) -> DataFrame:
    """Balanced accuracy (mean recall over present labels) and binary log loss."""
    y = F.col(label)
    p = clipped(F.col(probability))
    loss = -(y * F.log(p) + (F.lit(1) - y) * F.log(F.lit(1.0) - p))
    per_label = rows.groupBy(label).agg(
        F.avg(F.when(F.col(prediction) == y, F.lit(1.0)).otherwise(F.lit(0.0))).alias("recall"),
        F.sum(loss).alias("loss"),
        F.count(F.lit(1)).alias("n"),
    )
    return per_label.agg(
        F.avg("recall").alias("balanced_accuracy"),
        (F.sum("loss") / F.sum("n")).alias("log_loss"),
    )


def _confusion_by_class(rows: DataFrame, label: str, prediction: str) -> DataFrame:
    """(class, correct, predicted, support) for every class seen as label or prediction."""
    confusion = rows.groupBy(
        F.col(label).cast("string").alias("y"), F.col(prediction).cast("string").alias("p")
    ).agg(F.count(F.lit(1)).alias("n"))
    parts = confusion.select(
        F.explode(
            F.array(
                F.struct(F.col("y").alias("cls"), F.lit(0).cast("long").alias("correct"),
                         F.lit(0).cast("long").alias("predicted"), F.col("n").alias("support")),
                F.struct(F.col("p").alias("cls"), F.lit(0).cast("long").alias("correct"),
                         F.col("n").alias("predicted"), F.lit(0).cast("long").alias("support")),
                F.struct(F.col("y").alias("cls"),
                         F.when(F.col("y") == F.col("p"), F.col("n")).otherwise(F.lit(0)).cast("long").alias("correct"),
                         F.lit(0).cast("long").alias("predicted"), F.lit(0).cast("long").alias("support")),
            )
        ).alias("e")
    ).select("e.*")
    return parts.groupBy("cls").agg(
        F.sum("correct").alias("correct"), F.sum("predicted").alias("predicted"), F.sum("support").alias("support")
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den).otherwise(F.lit(0.0))


def classification_report(rows: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per class precision, recall, F1 and support, then accuracy, macro and
    weighted averages. A zero denominator gives 0."""
    per_class = _confusion_by_class(rows, label, prediction)
    precision = _ratio(F.col("correct"), F.col("predicted"))
    recall = _ratio(F.col("correct"), F.col("support"))
    classes = per_class.select(
        F.col("cls").alias("label"),
        precision.alias("precision"),
        recall.alias("recall"),
        F.when(precision + recall > 0, F.lit(2.0) * precision * recall / (precision + recall))
        .otherwise(F.lit(0.0))
        .alias("f1_score"),
        F.col("support").cast("long").alias("support"),
        F.col("correct"),
    )
    totals = classes.agg(
        F.avg("precision").alias("mp"),
        F.avg("recall").alias("mr"),
        F.avg("f1_score").alias("mf"),
        (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("wp"),
        (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("wr"),
        (F.sum(F.col("f1_score") * F.col("support")) / F.sum("support")).alias("wf"),
        _ratio(F.sum("correct"), F.sum("support")).alias("acc"),
        F.sum("support").cast("long").alias("n"),
    )
    summary = totals.select(
        F.explode(
            F.array(
                F.struct(F.lit("accuracy").alias("label"), F.col("acc").alias("precision"),
                         F.col("acc").alias("recall"), F.col("acc").alias("f1_score"), F.col("n").alias("support")),
                F.struct(F.lit("macro avg").alias("label"), F.col("mp").alias("precision"),
                         F.col("mr").alias("recall"), F.col("mf").alias("f1_score"), F.col("n").alias("support")),
                F.struct(F.lit("weighted avg").alias("label"), F.col("wp").alias("precision"),
                         F.col("wr").alias("recall"), F.col("wf").alias("f1_score"), F.col("n").alias("support")),
            )
        ).alias("r")
    ).select("r.*")
    return classes.drop("correct").unionByName(summary)


METRIC_ROWS = ["precision", "recall", "f1-score", "support"]
REPORT_COLUMNS = {"0": "class_0", "1": "class_1", "macro avg": "macro_avg", "weighted avg": "weighted_avg"}


def metrics_table(report: DataFrame, auc: DataFrame) -> DataFrame:
    """One row per metric (precision, recall, f1-score, support) and one column
    per class or average; accuracy and AUC are repeated on every row."""
    long = report.select(
        "label",
        F.explode(
            F.array(
                F.struct(F.lit("precision").alias("metric"), F.col("precision").alias("value")),
                F.struct(F.lit("recall").alias("metric"), F.col("recall").alias("value")),
                F.struct(F.lit("f1-score").alias("metric"), F.col("f1_score").alias("value")),
                F.struct(F.lit("support").alias("metric"), F.col("support").cast("double").alias("value")),
            )
        ).alias("m"),
    ).select("label", "m.metric", "m.value")
    accuracy = report.where(F.col("label") == F.lit("accuracy")).select(F.col("precision").alias("v"))
    repeated = accuracy.select(F.lit("accuracy").alias("label"), F.explode(F.array(*[F.lit(m) for m in METRIC_ROWS])).alias("metric"), F.col("v").alias("value")).unionByName(
        auc.select(F.lit("auc").alias("label"), F.explode(F.array(*[F.lit(m) for m in METRIC_ROWS])).alias("metric"), F.col("auc").alias("value"))
    )
    wide = (
        long.where(F.col("label") != F.lit("accuracy"))
        .unionByName(repeated)
        .groupBy("metric")
        .pivot("label", ["0", "1", "accuracy", "macro avg", "weighted avg", "auc"])
        .agg(F.first("value"))
    )
    return wide.select(
        "metric",
        F.col("0").alias("class_0"),
        F.col("1").alias("class_1"),
        "accuracy",
        F.col("macro avg").alias("macro_avg"),
        F.col("weighted avg").alias("weighted_avg"),
        "auc",
    )


def probability_calibration(rows: DataFrame, label: str = "label", score: str = "score", bins: int = 10) -> DataFrame:
    """Rows, mean score and observed positive rate per probability decile."""
    b = F.least(F.floor(F.col(score) * F.lit(bins)), F.lit(bins - 1)).cast("int")
    return rows.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(score).alias("mean_score"),
        F.avg(F.col(label).cast("double")).alias("observed_rate"),
    )


def trial_thresholds(n: int = 10, start: float = 0.30, step: float = 0.05) -> list[float]:
    """Decision thresholds of the stand-in trials: start + step * i."""
    return [round(start + step * i, 10) for i in range(n)]


def threshold_trials(rows: DataFrame, label: str = "label", score: str = "score", n_trials: int = 10) -> DataFrame:
    """Score stand-in trials that differ only in their decision threshold.

    Trial i predicts 1 when score > threshold_i; its log loss uses the clipped
    score shifted by (0.5 - threshold_i) and clipped again. Rows are first
    collapsed to distinct (score, label) counts, then fanned out per trial.
    """
    counts = rows.groupBy(F.col(score).alias("s"), F.col(label).alias("y")).agg(F.count(F.lit(1)).alias("n"))
    trials = F.array(*[F.struct(F.lit(i).alias("trial"), F.lit(t).alias("threshold"))
                       for i, t in enumerate(trial_thresholds(n_trials))])
    fanned = counts.select("s", "y", "n", F.explode(trials).alias("t")).select("s", "y", "n", "t.trial", "t.threshold")
    pred = F.when(F.col("s") > F.col("threshold"), F.lit(1)).otherwise(F.lit(0))
    p = clipped(clipped(F.col("s")) + (F.lit(0.5) - F.col("threshold")))
    loss = -(F.col("y") * F.log(p) + (F.lit(1) - F.col("y")) * F.log(F.lit(1.0) - p))
    per_label = fanned.groupBy("trial", "threshold", "y").agg(
        (F.sum(F.when(pred == F.col("y"), F.col("n")).otherwise(F.lit(0))) / F.sum("n")).alias("recall"),
        F.sum(F.col("n") * loss).alias("loss"),
        F.sum("n").alias("n"),
    )
    return per_label.groupBy("trial", "threshold").agg(
        F.avg("recall").alias("balanced_accuracy"), (F.sum("loss") / F.sum("n")).alias("log_loss")
    )


HIGHER_IS_BETTER = {"balanced_accuracy": True, "log_loss": False}


def best_trial(trials: DataFrame, metric: str = "balanced_accuracy", score_col: str | None = None) -> DataFrame:
    """The trial with the best score in the metric's direction; ties go to the lowest trial."""
    if metric not in HIGHER_IS_BETTER:
        raise ValueError(f"unknown metric {metric!r}; expected one of {sorted(HIGHER_IS_BETTER)}")
    col = F.col(score_col or metric)
    order = col.desc() if HIGHER_IS_BETTER[metric] else col.asc()
    return trials.orderBy(order, F.col("trial").asc()).limit(1)
