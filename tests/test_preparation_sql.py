"""The preparation jobs agree with independent DuckDB SQL on real tables."""

import pytest

from leakguard.plans import preparation as P
from leakguard.plans import preparation_sql as S
from tests.support import assert_same_rows, duck, folder

CASES = [
    (P.select_roles, S.SELECT_ROLES_SQL),
    (P.clean_table, S.CLEAN_TABLE_SQL),
    (P.coerce_numeric, S.COERCE_NUMERIC_SQL),
    (P.clamp_flag, S.CLAMP_FLAG_SQL),
    (P.normalize_categories, S.NORMALIZE_CATEGORIES_SQL),
    (P.dedup_keep_first, S.DEDUP_KEEP_FIRST_SQL),
    (P.distinct_keys, S.DISTINCT_KEYS_SQL),
    (P.remove_test_twins, S.REMOVE_TEST_TWINS_SQL),
    (P.twin_label_conflicts, S.TWIN_LABEL_CONFLICTS_SQL),
    (P.stratified_split, S.STRATIFIED_SPLIT_SQL),
    (P.prepare_splits, S.PREPARE_SPLITS_SQL),
    (P.split_balance, S.SPLIT_BALANCE_SQL),
    (P.split_manifest, S.SPLIT_MANIFEST_SQL),
    (P.train_val_overlap, S.TRAIN_VAL_OVERLAP_SQL),
    (P.split_funnel_by_label, S.SPLIT_FUNNEL_BY_LABEL_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    path = folder(scale)
    got = job(spark, path).toPandas()
    want = duck(path).sql(sql).df()
    assert_same_rows(got, want)
