"""Jobs that train classifiers on the prepared splits, and the target encoding of categories."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.operators import evaluate as ev
from leakguard.operators import variants as var
from leakguard.operators.classifiers import classify, train_classifier
from leakguard.operators.clean import clean_table
from leakguard.operators.target_encoding import encode_targets, fit_target_encoding, fold_of
from leakguard.plans.features import stored_splits
from leakguard.roles import DEFAULT_SEED, FLOW_ROLES, Roles
from leakguard.session import materialize, scratch_path, wide_rows
from leakguard.sources.exports import ingest_lines
from leakguard.sources.flow_schema import FLOW_SCHEMA
from leakguard.sources.tables import read_table

ROLES = FLOW_ROLES


def leak_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """F1 and average precision of a classifier per feature variant, with and without the leak columns,
    beside those of always predicting the majority class."""
    splits = stored_splits(spark, folder)
    return compare_variants(spark, splits, scratch_path(spark, "classifiers"))


def compare_variants(spark: SparkSession, splits: dict[str, DataFrame], out: str, roles: Roles = ROLES,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Train one classifier per variant on the train split, save each below ``out`` and score val and test."""
    rows = splits["val"].withColumn("split", F.lit("val")).unionByName(splits["test"].withColumn("split", F.lit("test")))
    scores = []
    with wide_rows(spark):
        states = var.fit_variants(splits["train"], roles)
        for v in var.VARIANTS:
            train_classifier(v, states[v.name], splits["train"], roles.target, f"{out}/{v.name}", seed)
            scores.append(classify(spark, f"{out}/{v.name}", rows, ["split", roles.target]).select(
                F.lit(v.name).alias("variant"), "split", F.col(roles.target).alias("label"), "score"))
        scored = materialize(reduce(DataFrame.unionByName, scores))
    groups = ["variant", "split"]
    hard = scored.withColumn("prediction", ev.hard_prediction(F.col("score")))
    own = ev.confusion_metrics(hard, groups, "label", "prediction").join(ev.average_precision(scored, groups, "label", "score"), groups)

    # One score for all rows makes one step, whose precision is the share of positives.
    majority = ev.majority_class(ev.class_counts(splits["train"], roles.target))
    share = F.col("n_positive") / F.col("n_scored")
    baseline_f1 = 2 * share / (1 + share) if majority == 1 else F.lit(0.0)
    return own.select(*groups, F.col("n_scored").alias("n_rows"), "precision", "recall", "f1",
                      F.col("average_precision").alias("pr_auc"), baseline_f1.alias("baseline_f1"), share.alias("baseline_pr_auc"))


def score_new_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Attack score and prediction of every accepted export row, by a random forest that was trained on
    the prepared train split without the leak columns, saved and read back."""
    train = stored_splits(spark, folder)["train"]
    tree = next(v for v in var.VARIANTS if v.name == "tree")
    path = scratch_path(spark, "classifier")
    with wide_rows(spark):
        train_classifier(tree, var.fit_variants(train, ROLES)[tree.name], train, ROLES.target, path, DEFAULT_SEED)
    return score_exports(spark, read_table(spark, folder, "export_lines"), path)


def score_exports(spark: SparkSession, lines: DataFrame, classifier: str, roles: Roles = ROLES) -> DataFrame:
    """file_name, line_no, score and prediction of each accepted line by a saved classifier."""
    accepted, _ = ingest_lines(lines, FLOW_SCHEMA)
    scored = classify(spark, classifier, clean_table(accepted.drop("landed_at"), roles), ["file_name", "line_no"])
    return scored.withColumn("prediction", ev.hard_prediction(F.col("score")))


def out_of_fold_target_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Protocol, service and state of every prepared row as attack rates learned on the train split,
    for train rows without those of their own fold."""
    splits = stored_splits(spark, folder)
    columns = ROLES.categoricals(splits["train"].columns)
    sums = fit_target_encoding(splits["train"], ROLES.id, ROLES.target, columns, DEFAULT_SEED)
    rows = reduce(DataFrame.unionByName, [df.withColumn("split", F.lit(s)) for s, df in splits.items()])
    fold = F.when(F.col("split") == "train", fold_of(ROLES.id, DEFAULT_SEED))
    return encode_targets(rows, sums, ["split", ROLES.id], columns, fold)
