"""Bucketed running sums give the same answers with few or many buckets."""

from pyspark.sql import functions as F

from leakguard.operators.clean import clean_table
from leakguard.operators.evaluate import average_precision
from leakguard.operators.leakage import best_single_thresholds
from leakguard.roles import FLOW_ROLES as R
from leakguard.sources.tables import read_table
from tests.support import assert_same_rows, folder


def test_leak_scan_independent_of_bucket_count(spark):
    train = clean_table(read_table(spark, folder("odd"), "flow_train"), R)
    cols = R.numeric(train.columns, include_leak=True)
    few = best_single_thresholds(train, cols, "label", buckets=3).toPandas()
    many = best_single_thresholds(train, cols, "label", buckets=1024).toPandas()
    assert_same_rows(few, many)


def test_average_precision_independent_of_bucket_count(spark):
    scores = read_table(spark, folder("odd"), "model_scores")
    labels = read_table(spark, folder("odd"), "flow_test").select(
        F.col("id").alias("flow_id"), "label")
    scored = scores.join(labels, "flow_id").distinct()
    few = average_precision(scored, ["model"], "label", "score", score_buckets=2).toPandas()
    many = average_precision(scored, ["model"], "label", "score", score_buckets=4096).toPandas()
    assert_same_rows(few, many)
