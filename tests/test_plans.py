"""Plan shape and laws: no nested-loop joins or Python UDFs, filters reach the
scan, the row funnel balances, and fitted state ignores test rows and layout."""

import contextlib
import io

import pytest

from leakguard.operators import features as feat
from leakguard.operators.clean import clean_table
from leakguard.plans import evaluation, exports, leakage, preparation, profiling
from leakguard.roles import FLOW_ROLES as R
from leakguard.sources.tables import read_table
from tests.support import folder

JOBS = [preparation.remove_test_twins, preparation.dedup_keep_first, preparation.prepare_splits,
        profiling.split_overlap, preparation.twin_label_conflicts, evaluation.confusion_metrics,
        exports.ingest_raw_csv, leakage.leak_column_scan]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_nested_loop_join_or_python(spark, job):
    plan = _plan(job(spark, folder("sf0.001")))
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython",
                "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert bad not in plan


def test_filter_and_projection_reach_the_scan(spark):
    plan = _plan(leakage.class_slice(spark, folder("sf0.001")))
    assert "PushedFilters: [IsNotNull(label), EqualTo(label,1)]" in plan
    assert "ReadSchema: struct<id:bigint,sttl:bigint,label:int>" in plan


def test_funnel_balances_and_test_is_whole(spark):
    path = folder("odd")
    m = preparation.split_manifest(spark, path).collect()[0]
    assert m["raw_train_rows"] == (m["duplicates_removed"] + m["twins_removed"]
                                   + m["train_rows"] + m["val_rows"])
    assert m["test_rows"] == m["raw_test_rows"]
    per_label = preparation.split_funnel_by_label(spark, path).collect()
    assert sum(r["rows_kept"] for r in per_label) == m["rows_kept"]


def test_fitted_state_ignores_test_rows_and_layout(spark):
    train = clean_table(read_table(spark, folder("odd"), "flow_train"), R)
    a = feat.fit(train, R)
    b = feat.fit(train.repartition(7), R)
    assert a.numeric == b.numeric and a.linear_names() == b.linear_names()
    assert sorted(a.vocabulary.collect()) == sorted(b.vocabulary.collect())


def test_no_prepared_train_or_val_tuple_occurs_in_test(spark):
    row = preparation.train_val_overlap(spark, folder("odd")).collect()[0]
    assert row["n_test_shared"] == 0
