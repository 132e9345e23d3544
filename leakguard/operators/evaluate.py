"""Trivial baselines and binary classification metrics.

The positive class is 1. Metrics are computed from confusion counts, which
are partial aggregates, so scoring a billion predictions shuffles one row per
group and task. Average precision is the step-wise area under the
precision-recall curve over distinct scores (tied scores form one step), not
the trapezoidal area.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakguard.functions.hashing import seeded_uniform
from leakguard.operators.running import descending_running_sums, fixed_width_bucket
from leakguard.session import materialize

BASELINE_SALT = "baseline"
THRESHOLD = 0.5


def class_counts(df: DataFrame, target: str) -> dict:
    """Rows per label, collected (one row per class)."""
    return {r[0]: r[1] for r in df.groupBy(target).count().collect()}


def majority_class(counts: dict) -> int:
    """The most frequent label; a tie goes to the smaller label; 0 when empty."""
    if not counts:
        return 0
    best = max(counts.values())
    return min(label for label, n in counts.items() if n == best and label is not None)


def positive_share(counts: dict, positive: int = 1) -> float:
    total = sum(counts.values())
    return counts.get(positive, 0) / total if total else 0.0


def majority_predictions(df: DataFrame, id_col: str, target: str, majority: int,
                         keep: tuple[str, ...] = ()) -> DataFrame:
    """id, label, prediction (the majority class) and score = prediction."""
    return df.select(*keep, id_col, target, F.lit(majority).cast("int").alias("prediction"),
                     F.lit(float(majority)).alias("score"))


def prior_predictions(df: DataFrame, id_col: str, target: str, prior: float, seed: int,
                      salt: str = BASELINE_SALT, keep: tuple[str, ...] = ()) -> DataFrame:
    """Predict 1 with probability ``prior``, from a seeded hash of the id, so
    the draw is repeatable on any layout; score = prediction."""
    pred = (seeded_uniform(seed, F.col(id_col), salt) < F.lit(prior)).cast("int")
    return df.select(*keep, id_col, target, pred.alias("prediction"),
                     pred.cast("double").alias("score"))


def hard_prediction(score: Column, threshold: float = THRESHOLD) -> Column:
    return (score >= F.lit(threshold)).cast("int")


def confusion_metrics(df: DataFrame, groups: list[str], label: str, prediction: str) -> DataFrame:
    """Per group: tp, fp, tn, fn, accuracy, precision, recall, f1 (precision,
    recall and f1 are 0 when undefined)."""
    y, p = F.col(label), F.col(prediction)
    counts = df.groupBy(*groups).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count(F.lit(1)).alias("__all"))
    return with_rates(counts, groups)


def with_rates(counts: DataFrame, groups: list[str]) -> DataFrame:
    tp, fp, tn, fn = (F.col(c).cast("double") for c in ("tp", "fp", "tn", "fn"))
    zero = F.lit(0.0)
    return counts.select(
        *groups, "tp", "fp", "tn", "fn",
        F.try_divide(tp + tn, F.col("__all").cast("double")).alias("accuracy"),
        F.coalesce(F.try_divide(tp, tp + fp), zero).alias("precision"),
        F.coalesce(F.try_divide(tp, tp + fn), zero).alias("recall"),
        F.coalesce(F.try_divide(2 * tp, 2 * tp + fp + fn), zero).alias("f1"))


def average_precision(df: DataFrame, groups: list[str], label: str, score: str,
                      score_buckets: int = 4096) -> DataFrame:
    """Per group: n_scored, n_positive and average precision.

    Rows are first reduced to one row per (group, distinct score) with partial
    aggregation. Each step contributes its recall increment times the
    precision at that step, which needs running sums over descending scores;
    scores (0 to 1) are cut into equal-width buckets so those running sums
    only sort one bucket per task, and the sum over steps is an aggregate.
    """
    steps = df.groupBy(*groups, F.col(score).alias("__s")).agg(
        F.count(F.lit(1)).alias("__n"), F.count_if(F.col(label) == 1).alias("__pos"))
    # One row per distinct score; reused three times, so computed once.
    steps = materialize(steps.withColumn(
        "__b", fixed_width_bucket(F.col("__s"), 0.0, 1.0, score_buckets)))
    run = descending_running_sums(steps, groups, "__b", "__s", ["__n", "__pos"])
    totals = steps.groupBy(*groups).agg(F.sum("__n").cast("long").alias("n_scored"),
                                        F.sum("__pos").cast("long").alias("n_positive"))
    contrib = F.col("__pos").cast("double") * F.col("__pos_from").cast("double") / F.col("__n_from")
    sums = run.groupBy(*groups).agg(F.sum(contrib).alias("__sum"))
    return totals.join(sums, groups).select(
        *groups, "n_scored", "n_positive",
        F.when(F.col("n_positive") > 0, F.col("__sum") / F.col("n_positive"))
        .otherwise(F.lit(0.0)).alias("average_precision"))
