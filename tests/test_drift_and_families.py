"""Twins, drift and recall by group, on hand-made rows and by their laws."""

from leakguard.operators.twins import twin_group_pairs
from leakguard.plans import evaluation, features, preparation
from leakguard.sources.tables import read_table
from tests.support import folder


def test_twins_count_once_in_each_group(spark):
    schema = "k int, family string, label int"
    left = spark.createDataFrame([(1, "Worms", 1), (1, "Worms", 1), (None, None, 0), (3, "DoS", 1)], schema)
    right = spark.createDataFrame([(1, "Normal", 0), (1, "Normal", 0), (1, "worms", 1), (None, "DoS", 1)], schema)
    out = twin_group_pairs(left, right, ["k"], {"family": ("a", "b"), "label": ("x", "y")})
    assert {(r["a"], r["x"], r["b"], r["y"], r["n_train_rows"]) for r in out.collect()} == {
        ("Worms", 1, "Normal", 0, 2), ("Worms", 1, "worms", 1, 2), (None, 0, "DoS", 1, 1)}


def test_family_pairs_cover_all_label_pairs(spark):
    path = folder("sf0.001")
    families = preparation.twin_pairs_by_attack_family(spark, path).collect()
    labels = preparation.twin_label_conflicts(spark, path).collect()
    assert {(r["train_label"], r["test_label"]) for r in families} == {(r["train_label"], r["test_label"]) for r in labels}


def test_drift_share_is_the_report_over_all_test_rows(spark):
    path = folder("sf0.001")
    rows = read_table(spark, path, "flow_test").count()
    want = {r["column_name"]: (r["n_unseen"] + r["n_pooled"]) / rows
            for r in features.unseen_level_report(spark, path).collect()}
    assert {r["column_name"]: r["drift_share"] for r in features.drift_share_by_column(spark, path).collect()} == want


def test_detected_attacks_sum_to_true_positives(spark):
    path = folder("sf0.001")
    found, flows = {}, {}
    for r in evaluation.recall_by_attack_family(spark, path).collect():
        found[r["model"]] = found.get(r["model"], 0) + r["n_detected"]
        flows[r["model"]] = flows.get(r["model"], 0) + r["n_flows"]
        assert r["recall"] == r["n_detected"] / r["n_flows"]
    for r in evaluation.confusion_metrics(spark, path).collect():
        assert (found[r["model"]], flows[r["model"]]) == (r["tp"], r["tp"] + r["fn"])
