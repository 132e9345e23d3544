"""The evaluation jobs agree with independent DuckDB SQL, and the metric
rules hold on hand-made cases."""

import pytest

from leakguard.operators import evaluate as ev
from leakguard.plans import evaluation as P
from leakguard.plans import evaluation_sql as S
from tests.support import assert_same_rows, duck, folder

CASES = [
    (P.majority_baseline, S.MAJORITY_BASELINE_SQL),
    (P.stratified_baseline, S.STRATIFIED_BASELINE_SQL),
    (P.confusion_metrics, S.CONFUSION_METRICS_SQL),
    (P.average_precision, S.AVERAGE_PRECISION_SQL),
    (P.model_vs_baseline, S.MODEL_VS_BASELINE_SQL),
    (P.baseline_report, S.BASELINE_REPORT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    path = folder(scale)
    got = job(spark, path).toPandas()
    want = duck(path).sql(sql).df()
    assert_same_rows(got, want)


def test_average_precision_is_stepwise(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)], "label int, score double")
    row = ev.average_precision(df.selectExpr("'m' AS model", "*"), ["model"], "label", "score").collect()[0]
    assert row["average_precision"] == pytest.approx(0.8333333333333333)


def test_tied_scores_form_one_step(spark):
    df = spark.createDataFrame([(1, 0.5), (0, 0.5), (1, 0.2)], "label int, score double")
    row = ev.average_precision(df.selectExpr("'m' AS model", "*"), ["model"], "label", "score").collect()[0]
    # step 1: two rows at 0.5, precision 1/2, recall 1/2; step 2: precision 2/3, recall 1
    assert row["average_precision"] == pytest.approx(0.5 * 0.5 + 0.5 * (2 / 3))


def test_no_predicted_positives_gives_zero_rates(spark):
    df = spark.createDataFrame([(1, 0), (0, 0)], "label int, prediction int")
    row = ev.confusion_metrics(df.selectExpr("'m' AS model", "*"), ["model"], "label", "prediction").collect()[0]
    assert (row["precision"], row["recall"], row["f1"]) == (0.0, 0.0, 0.0)


def test_majority_tie_goes_to_zero():
    assert ev.majority_class({0: 5, 1: 5}) == 0
    assert ev.majority_class({0: 4, 1: 5}) == 1


def test_published_most_frequent_test_row(spark):
    rows = [(1, 1)] * 45332 + [(0, 1)] * 37000
    df = spark.createDataFrame(rows, "label int, prediction int").selectExpr("'m' AS model", "*")
    r = ev.confusion_metrics(df, ["model"], "label", "prediction").collect()[0]
    assert round(r["accuracy"], 4) == 0.5506 and round(r["f1"], 4) == 0.7102
