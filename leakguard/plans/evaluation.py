"""Jobs that score trivial baselines and submitted model scores on the flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.operators import evaluate as ev
from leakguard.plans.preparation import prepared
from leakguard.roles import DEFAULT_SEED, FLOW_ROLES
from leakguard.sources.tables import read_table

ROLES = FLOW_ROLES
STRATEGIES = ("most_frequent", "stratified")


def majority_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Every test flow predicted as the most frequent training class."""
    counts = ev.class_counts(read_table(spark, folder, "flow_train"), ROLES.target)
    test = read_table(spark, folder, "flow_test")
    return ev.majority_predictions(test, ROLES.id, ROLES.target, ev.majority_class(counts))


def stratified_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Test flows predicted 1 at random with the training attack share (seed 42)."""
    counts = ev.class_counts(read_table(spark, folder, "flow_train"), ROLES.target)
    test = read_table(spark, folder, "flow_test")
    return ev.prior_predictions(test, ROLES.id, ROLES.target, ev.positive_share(counts),
                                DEFAULT_SEED)


def scored_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct score rows joined to the true test labels: model, flow_id, label, score.

    The join on flow_id comes first, so removing repeated rows afterwards
    reuses its partitioning instead of shuffling again.
    """
    scores = read_table(spark, folder, "model_scores")
    labels = read_table(spark, folder, "flow_test").select(
        F.col(ROLES.id).alias("flow_id"), F.col(ROLES.target).alias("label"))
    return scores.join(labels, "flow_id").select("model", "flow_id", "label", "score").distinct()


def confusion_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts and rates of each model's hard predictions (score >= 0.5)."""
    scored = scored_flows(spark, folder).withColumn("prediction", ev.hard_prediction(F.col("score")))
    return ev.confusion_metrics(scored, ["model"], "label", "prediction")


def recall_by_attack_family(spark: SparkSession, folder: str) -> DataFrame:
    """Share of the attacks of each family that each model detects among those it scored."""
    families = read_table(spark, folder, "flow_test").select(F.col(ROLES.id).alias("flow_id"), "attack_cat")
    attacks = scored_flows(spark, folder).where("label = 1").join(families, "flow_id")
    found = attacks.groupBy("model", "attack_cat").agg(
        F.count(F.lit(1)).alias("n_flows"), F.count_if(ev.hard_prediction(F.col("score")) == 1).alias("n_detected"))
    return found.withColumn("recall", F.col("n_detected") / F.col("n_flows"))


def average_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Step-wise average precision of each model's scores."""
    return ev.average_precision(scored_flows(spark, folder), ["model"], "label", "score")


def model_vs_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each model beats the prepared-train majority class on F1 and average precision."""
    frame = prepared(spark, folder).frame
    majority = ev.majority_class(ev.class_counts(frame.where(F.col("split") == "train"),
                                                 ROLES.target))
    scored = scored_flows(spark, folder)
    kinds = (scored.withColumn("kind", F.lit("model"))
             .unionByName(scored.withColumn("score", F.lit(float(majority)))
                          .withColumn("kind", F.lit("baseline"))))
    kinds = kinds.withColumn("prediction", ev.hard_prediction(F.col("score")))
    conf = ev.confusion_metrics(kinds, ["model", "kind"], "label", "prediction")
    ap = ev.average_precision(kinds, ["model", "kind"], "label", "score")
    both = conf.join(ap, ["model", "kind"])
    wide = both.groupBy("model").agg(
        F.first(F.when(F.col("kind") == "model", F.col("f1")), True).alias("f1"),
        F.first(F.when(F.col("kind") == "baseline", F.col("f1")), True).alias("baseline_f1"),
        F.first(F.when(F.col("kind") == "model", F.col("average_precision")), True)
        .alias("average_precision"),
        F.first(F.when(F.col("kind") == "baseline", F.col("average_precision")), True)
        .alias("baseline_ap"))
    return wide.select("model", "f1", "baseline_f1", "average_precision", "baseline_ap",
                       ((F.col("f1") > F.col("baseline_f1"))
                        & (F.col("average_precision") > F.col("baseline_ap"))).alias("beats"))


def baseline_report(spark: SparkSession, folder: str) -> DataFrame:
    """Majority and prior-sampling baselines, learned on the prepared train split,
    scored on val and test; metrics rounded to 4 places."""
    frame = prepared(spark, folder).frame
    counts = ev.class_counts(frame.where(F.col("split") == "train"), ROLES.target)
    rows = frame.where(F.col("split").isin("val", "test")).select(ROLES.id, ROLES.target, "split")
    most = ev.majority_predictions(rows, ROLES.id, ROLES.target, ev.majority_class(counts),
                                   keep=("split",))
    prior = ev.prior_predictions(rows, ROLES.id, ROLES.target, ev.positive_share(counts),
                                 DEFAULT_SEED, keep=("split",))
    preds = (most.withColumn("strategy", F.lit("most_frequent"))
             .unionByName(prior.withColumn("strategy", F.lit("stratified"))))
    return report_of(preds)


def report_of(preds: DataFrame) -> DataFrame:
    groups = ["strategy", "split"]
    conf = ev.confusion_metrics(preds, groups, ROLES.target, "prediction")
    ap = ev.average_precision(preds, groups, ROLES.target, "score")
    out = conf.join(ap, groups)
    return out.select("strategy", "split",
                      *[F.round(c, 4).alias(c) for c in ("accuracy", "precision", "recall", "f1")],
                      F.round("average_precision", 4).alias("pr_auc"))
