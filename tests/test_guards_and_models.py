"""Drift, grouped splits, near twins, classifiers and target encoding against SQL and on small tables."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from leakguard.operators.drift import largest_gaps
from leakguard.operators.grouped_split import assign_grouped_split
from leakguard.operators.near_twins import near_twins
from leakguard.operators.target_encoding import encode_targets, fit_target_encoding, fold_of
from leakguard.plans import guards, guards_sql, models, models_sql
from tests.support import assert_same_rows, duck, folder

CASES = [
    (guards.numeric_drift, guards_sql.NUMERIC_DRIFT_SQL),
    (guards.near_test_twins, guards_sql.NEAR_TEST_TWINS_SQL),
    (models.out_of_fold_target_encoding, models_sql.OUT_OF_FOLD_TARGET_ENCODING_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    path = folder(scale)
    assert_same_rows(job(spark, path).toPandas(), duck(path).sql(sql).df())


def test_gaps_equal_numpy(spark):
    rng = np.random.default_rng(3)
    a, b = rng.normal(size=400).round(1), rng.normal(0.5, 2, size=150).round(1)
    left = spark.createDataFrame([(float(x), None, 1) for x in a] + [(float("nan"), None, 1)], "x double, none double, one int")
    right = spark.createDataFrame([(float(x), 1.0, 2) for x in b] + [(None, 1.0, 2)], "x double, none double, one int")
    both = np.union1d(a, b)
    gap = max(abs((a <= x).mean() - (b <= x).mean()) for x in both)
    for buckets in (1, 7):
        for copies in (1, 2):
            out = {r["column_name"]: tuple(r)[1:] for r in largest_gaps(
                left, right.union(right) if copies == 2 else right, ["x", "none", "one"], buckets).collect()}
            assert out["x"] == (400, 150 * copies, pytest.approx(gap, abs=1e-12))
            assert out["none"] == (0, 151 * copies, None) and out["one"] == (401, 151 * copies, 1.0)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_grouped_splits(spark, scale):
    path = folder(scale)
    out = guards.prepare_grouped_splits(spark, path).toPandas()
    assert_same_rows(out[["id", "group_id", "label"]], duck(path).sql(guards_sql.GROUPED_ROWS_SQL).df())
    assert out.groupby("group_id")["split"].nunique().max() == 1
    largest = out.groupby("group_id").size().max()
    for _, rows in out.groupby("label"):
        assert abs((rows["split"] == "val").sum() - len(rows) / 5) <= largest


def test_grouped_splits_clean_and_match_once(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(guards, "assign_grouped_split", lambda df, *rest: seen.append(df) or assign_grouped_split(df, *rest))
    guards.prepare_grouped_splits(spark, folder("sf0.001"))
    assert seen and not [f for f in seen[0].inputFiles() if "flow_t" in f]


def test_grouped_split_with_mixed_groups_ignores_layout(spark):
    rng = random.Random(2)
    rows = [(i, rng.randrange(2), rng.choice([None, *range(150)]), "x") for i in range(900)]
    df = spark.createDataFrame(rows, "id long, label int, k int, rest string")
    own = {tuple(r) for r in assign_grouped_split(df.where("k is null or k % 5 > 0 or label = 0"), "id", "label", ["k"], 7, 0.2).collect()}
    again = assign_grouped_split(df.where("k is null or k % 5 > 0 or label = 0").repartition(5, "rest", "id"), "id", "label", ["k"], 7, 0.2, 1)
    assert own == {tuple(r) for r in again.collect()} and {r[-1] for r in own} == {"train", "val"}
    assert assign_grouped_split(df.limit(0), "id", "label", ["k"], 7, 0.2).count() == 0


def test_near_twins_at_the_limit(spark):
    schema = "id long, kind string, a double, b long"
    left = spark.createDataFrame([(1, "x", 100.0, 0), (2, "x", -100.0, 0), (3, None, None, 7), (4, "x", 0.0, 0), (5, "x", 1e-9, 0)], schema)
    right = spark.createDataFrame([(1, "x", 95.0, 0), (2, "x", 94.99, 0), (3, "x", 105.2, 0), (4, "x", 105.3, 0), (5, None, None, 7),
                                   (6, "x", None, 0), (7, "y", 100.0, 0), (8, "x", 95.0, 0)], schema)
    out = {r["id"]: r["n_right_rows"] for r in near_twins(left, right, ["a", "b"], ["kind"], "id").collect()}
    assert out == {1: 3, 3: 1}


def test_near_twins_look_for_cells_without_all_values(spark):
    df = spark.createDataFrame([(1, "x", 1.0, 2.0, 3.0, 4.0, 5.0)], "id long, kind string, a double, b double, c double, d double, other double")
    plans, copied = [near_twins(df, df, ["a", "b", "c", "d", "other"], ["kind"], "id")._jdf.queryExecution().optimizedPlan()], []
    while plans:
        plan = plans.pop()
        plans += [plan.children().apply(i) for i in range(plan.children().size())]
        if plan.nodeName() == "Generate":
            copied.append(plan.output().mkString(","))
    assert copied and not any("other" in columns for columns in copied)


def test_random_categories_tell_nothing(spark):
    """Levels that only one row has carry no trace of its label."""
    rows = [(i, i % 2, f"only-{i}") for i in range(400)]
    train = spark.createDataFrame(rows, "id long, label int, c string")
    sums = fit_target_encoding(train, "id", "label", ["c"], 42)
    values = encode_targets(train, sums, ["id", "label"], ["c"], fold_of("id", 42)).groupBy("label").agg(F.avg("value")).collect()
    assert abs(values[0][1] - values[1][1]) < 0.05


def test_classifiers_beat_the_baseline(spark):
    path = folder("sf0.01")
    rows = models.leak_ablation(spark, path).collect()
    assert len(rows) == 8
    for r in rows:
        assert r["f1"] > r["baseline_f1"] and r["pr_auc"] >= (1 + r["baseline_pr_auc"]) / 2, r


def test_training_splits_wide_projections_into_small_methods(spark, monkeypatch):
    name, seen = "spark.sql.codegen.hugeMethodLimit", []

    def stop(*_):
        seen.append(spark.conf.get(name, None))
        raise InterruptedError

    monkeypatch.setattr(models, "train_classifier", stop)
    with pytest.raises(InterruptedError):
        models.leak_ablation(spark, folder("sf0.001"))
    assert seen == ["8000"] and spark.conf.get(name, None) is None    # the session is left as it was


def test_export_scores(spark):
    path = folder("sf0.001")
    scored = models.score_new_exports(spark, path).collect()
    assert scored and all(0 <= r["score"] <= 1 and r["prediction"] == int(r["score"] >= 0.5) for r in scored)
