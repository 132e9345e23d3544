"""The feature jobs agree with independent DuckDB SQL."""

import pytest

from leakguard.plans import features as P
from leakguard.plans import features_sql as S
from tests.support import assert_same_rows, duck, folder

CASES = [
    (P.impute_median, S.IMPUTE_MEDIAN_SQL),
    (P.impute_category, S.IMPUTE_CATEGORY_SQL),
    (P.robust_scale, S.ROBUST_SCALE_SQL),
    (P.fold_rare_levels, S.FOLD_RARE_LEVELS_SQL),
    (P.one_hot, S.ONE_HOT_SQL),
    (P.ordinal_encode, S.ORDINAL_ENCODE_SQL),
    (P.linear_features, S.LINEAR_FEATURES_SQL),
    (P.tree_features, S.TREE_FEATURES_SQL),
    (P.feature_names, S.FEATURE_NAMES_SQL),
    (P.unseen_level_report, S.UNSEEN_LEVEL_REPORT_SQL),
    (P.apply_saved_state, S.APPLY_SAVED_STATE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    path = folder(scale)
    got = job(spark, path).toPandas()
    want = duck(path).sql(sql).df()
    assert_same_rows(got, want)


VARIANT_CASES = [
    (P.fit_feature_variants, S.FIT_FEATURE_VARIANTS_SQL),
    (P.validate_features, S.VALIDATE_FEATURES_SQL),
    (P.feature_manifest, S.FEATURE_MANIFEST_SQL),
]


@pytest.mark.parametrize("job,sql", VARIANT_CASES, ids=[c[0].__name__ for c in VARIANT_CASES])
def test_variants_match_sql(spark, job, sql):
    path = folder("sf0.001")
    got = job(spark, path).toPandas()
    want = duck(path).sql(sql).df()
    assert_same_rows(got, want)
