"""The profiling and leakage jobs agree with independent DuckDB SQL."""

import pytest

from leakguard.plans import leakage as L
from leakguard.plans import leakage_sql as LS
from leakguard.plans import profiling as P
from leakguard.plans import profiling_sql as S
from tests.support import assert_same_rows, duck, folder

CASES = [
    (P.table_shape, S.TABLE_SHAPE_SQL),
    (P.class_balance, S.CLASS_BALANCE_SQL),
    (P.class_balance_pivot, S.CLASS_BALANCE_PIVOT_SQL),
    (P.text_column_audit, S.TEXT_COLUMN_AUDIT_SQL),
    (P.missing_profile, S.MISSING_PROFILE_SQL),
    (P.preclean_max, S.PRECLEAN_MAX_SQL),
    (P.duplicate_profile, S.DUPLICATE_PROFILE_SQL),
    (P.duplicate_patterns_top, S.DUPLICATE_PATTERNS_TOP_SQL),
    (P.split_overlap, S.SPLIT_OVERLAP_SQL),
    (P.category_levels, S.CATEGORY_LEVELS_SQL),
    (P.category_drift, S.CATEGORY_DRIFT_SQL),
    (L.class_slice, LS.CLASS_SLICE_SQL),
    (L.threshold_rule, LS.THRESHOLD_RULE_SQL),
    (L.threshold_sweep, LS.THRESHOLD_SWEEP_SQL),
    (L.best_threshold, LS.BEST_THRESHOLD_SQL),
    (L.class_histogram, LS.CLASS_HISTOGRAM_SQL),
    (L.top_values_by_class, LS.TOP_VALUES_BY_CLASS_SQL),
    (L.leak_column_scan, LS.LEAK_COLUMN_SCAN_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    path = folder(scale)
    got = job(spark, path).toPandas()
    want = duck(path).sql(sql).df()
    assert_same_rows(got, want)


def test_approx_duplicate_profile_within_tolerance(spark):
    path = folder("odd")
    got = {r["origin"]: r for r in P.approx_duplicate_profile(spark, path).collect()}
    exact = {r["origin"]: r for r in P.duplicate_profile(spark, path).collect()}
    for origin, row in exact.items():
        distinct = row["n_rows"] - row["n_surplus"]
        assert got[origin]["n_rows"] == row["n_rows"]
        assert abs(got[origin]["approx_distinct"] - distinct) <= 0.05 * distinct
        assert got[origin]["approx_surplus"] == row["n_rows"] - got[origin]["approx_distinct"]
