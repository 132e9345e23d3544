"""Jobs that probe the raw flow tables for label leakage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.operators import leakage as leak
from leakguard.operators.clean import clean_table
from leakguard.roles import FLOW_ROLES
from leakguard.sources.tables import read_table

ROLES = FLOW_ROLES

# The probed column and the thresholds of the sweep, in position order.
PROBE_COLUMN = "sttl"
PROBE_THRESHOLDS = [32, 63, 128, 200, 254]
RULE_THRESHOLD = 32
PROBE_CLASS = 1
HISTOGRAM_BINS = 60
TOP_K = 4


def class_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sttl values of the flows labelled 1."""
    train = read_table(spark, folder, "flow_train")
    return train.where(F.col(ROLES.target) == PROBE_CLASS).select(ROLES.id, PROBE_COLUMN)


def threshold_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Prediction of the rule sttl >= 32 for every raw training flow."""
    train = read_table(spark, folder, "flow_train")
    return leak.threshold_rule(train, PROBE_COLUMN, RULE_THRESHOLD, ROLES.id, ROLES.target)


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of sttl thresholds 32, 63, 128, 200 and 254 on raw training flows."""
    train = read_table(spark, folder, "flow_train")
    return leak.threshold_sweep(train, PROBE_COLUMN, PROBE_THRESHOLDS, ROLES.target)


def best_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """The most accurate threshold of the sweep."""
    return leak.best_threshold(threshold_sweep(spark, folder))


def class_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """60 equal-width sttl bins per class."""
    train = read_table(spark, folder, "flow_train")
    return leak.class_histogram(train, PROBE_COLUMN, ROLES.target, HISTOGRAM_BINS)


def top_values_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """The four most frequent sttl values per class."""
    train = read_table(spark, folder, "flow_train")
    return leak.top_values_by_class(train, PROBE_COLUMN, ROLES.target, TOP_K)


def leak_column_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Best single threshold of every numeric predictor, leak columns included."""
    train = clean_table(read_table(spark, folder, "flow_train"), ROLES)
    columns = ROLES.numeric(train.columns, include_leak=True)
    best = leak.best_single_thresholds(train, columns, ROLES.target)
    return best.select("column_name", "best_threshold", "accuracy",
                       F.col("column_name").isin(list(ROLES.leak)).alias("leak"))
