"""Edge cases of the cleaning, de-duplication, twin, split, encoder and
histogram rules, on small hand-made rows, plus laws the operators obey."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leakguard.operators import features as feat
from leakguard.operators.clean import clamp_flag, clean_table, coerce_numeric
from leakguard.operators.duplicates import dedup_keep_first
from leakguard.operators.leakage import class_histogram, threshold_sweep, best_threshold
from leakguard.operators.split import assign_stratified_split, class_quotas
from leakguard.operators.twins import overlap_counts, remove_twins
from leakguard.functions.text import normalize_category
from leakguard.roles import FLOW_ROLES as R, Roles
from leakguard.sources.tables import read_table
from tests.support import folder

SMALL = Roles(id="id", target="y", dropped=("id",), categorical=("c",))


def test_coerce_and_fill(spark):
    df = spark.createDataFrame([(" ",), (" 2 ",), ("NaN",), ("1d",), ("1e2",), (None,), ("",)],
                               "t string")
    got = [r[0] for r in df.select(coerce_numeric(F.col("t"))).collect()]
    assert got == [None, 2.0, None, None, 100.0, None, None]
    filled = [r[0] for r in df.select(F.coalesce(coerce_numeric(F.col("t")), F.lit(0.0))).collect()]
    assert filled == [0.0, 2.0, 0.0, 0.0, 100.0, 0.0, 0.0]


def test_clamp_flag(spark):
    df = spark.createDataFrame([(None,), (0.0,), (1.0,), (4.0,), (-1.0,), (0.9,)], "f double")
    assert [r[0] for r in df.select(clamp_flag(F.col("f"))).collect()] == [0, 0, 1, 1, -1, 0]


def test_normalize_categories(spark):
    df = spark.createDataFrame([("FIN",), ("\tfin ",), ("-",), (None,), (" dns",), ("A b",)],
                               "s string")
    got = [r[0] for r in df.select(normalize_category(F.col("s"))).collect()]
    assert got == ["fin", "fin", "-", None, "dns", "a b"]


def test_cleaning_is_idempotent(spark):
    raw = read_table(spark, folder("odd"), "flow_train")
    once = clean_table(raw, R)
    twice = clean_table(once, R)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_dedup_keeps_smallest_id_and_is_idempotent(spark):
    df = spark.createDataFrame([(7, 1.0, "a", 1), (3, 1.0, "a", 1), (5, None, "a", 1),
                                (9, None, "a", 1), (4, 1.0, "a", 0)], "id long, x double, c string, y int")
    key = SMALL.dedup_key(df.columns)
    kept = dedup_keep_first(df, key, "id")
    assert sorted((r["id"], r["n_copies"]) for r in kept.collect()) == [(3, 2), (4, 1), (5, 2)]
    again = dedup_keep_first(kept.drop("n_copies"), key, "id")
    assert again.count() == kept.count()


def test_twins_match_null_to_null_whatever_the_label(spark):
    train = spark.createDataFrame([(1, None, "a", 0), (2, 2.0, "a", 1)], "id long, x double, c string, y int")
    test = spark.createDataFrame([(1, None, "a", 1)], "id long, x double, c string, y int")
    predictors = SMALL.predictors(train.columns)
    assert [r["id"] for r in remove_twins(train, test, predictors).collect()] == [2]
    # with the label in the key the same pair is not an overlap
    key = SMALL.dedup_key(train.columns)
    assert overlap_counts(train, test, key).collect()[0]["n_overlap"] == 0


def test_class_quotas():
    assert class_quotas({0: 7, 1: 4}, 0.2) == {0: 2, 1: 1}
    assert sum(class_quotas({0: 48672, 1: 57346}, 0.2).values()) == 21204
    with pytest.raises(ValueError):
        class_quotas({0: 10, 1: 1}, 0.2)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(0, 1), min_size=12, max_size=80), st.integers(1, 4),
       st.integers(1, 6))
def test_split_sizes_and_layout_independence(spark, labels, digits, parts):
    rows = [(i * 7 + 3, y) for i, y in enumerate(labels)]
    if min(labels.count(0), labels.count(1)) < 2:
        return
    df = spark.createDataFrame(rows, "id long, y int")
    a = assign_stratified_split(df, "id", "y", 42, 0.2, bucket_digits=digits)
    b = assign_stratified_split(df.repartition(parts), "id", "y", 42, 0.2, bucket_digits=1)
    assert sorted(a.collect()) == sorted(b.collect())
    quotas = class_quotas({0: labels.count(0), 1: labels.count(1)}, 0.2)
    got = {y: n for y, n in a.where(F.col("split") == "val").groupBy("y").count().collect()}
    assert {k: got.get(k, 0) for k in quotas} == quotas


def _vocab(spark, counts):
    rows = [(lv,) for lv, n in counts.items() for _ in range(n)]
    df = spark.createDataFrame(rows, "c string")
    return {r["level"]: r["kept"] for r in feat.fit_vocabulary(df, ["c"]).collect()}


def test_min_frequency_boundary(spark):
    assert _vocab(spark, {"a": 10, "b": 9}) == {"a": True, "b": False}


def test_cap_keeps_29_and_pools_the_first_level_on_a_tie(spark):
    levels = {f"l{i:02d}": 10 for i in range(30)}
    kept = _vocab(spark, levels)
    assert sum(kept.values()) == 29 and kept["l00"] is False


def test_ordinal_codes_with_unseen_level(spark):
    train = spark.createDataFrame([(1, "b"), (2, "b"), (3, "a")], "id long, c string")
    test = spark.createDataFrame([(1, "a"), (2, "b"), (3, "z")], "id long, c string")
    state = feat.fit(train, SMALL, learn="levels")
    codes = feat.ordinal_codes(test, state, ["id"]).orderBy("id").collect()
    assert [r["c"] for r in codes] == [0.0, 1.0, -1.0]


def test_unseen_level_goes_to_pool_or_zeros(spark):
    train = spark.createDataFrame([(i, "a") for i in range(10)] + [(99, "b")], "id long, c string")
    state = feat.fit(train, SMALL, learn="levels")
    test = spark.createDataFrame([(1, "z")], "id long, c string")
    assert test.select(feat.one_hot_feature(state, "c")).first()[0] == "c_infrequent"
    only_frequent = feat.fit(train.where(F.col("c") == "a"), SMALL, learn="levels")
    assert test.select(feat.one_hot_feature(only_frequent, "c")).first()[0] is None


def test_robust_scale_rules(spark):
    df = spark.createDataFrame([(float(v),) if v is not None else (None,) for v in [1, 2, 3, 10, None]],
                               "x double")
    p = feat.fit_numeric(df, ["x"])[0]
    assert (p.median, p.q75 - p.q25) == (2.5, 1.0)
    out = [r[0] for r in df.select(feat.scaled(p)).collect()]
    assert out == [-1.5, -0.5, 0.5, 7.5, 0.0]
    flat = spark.createDataFrame([(0.0,)] * 9 + [(5.0,)], "x double")
    q = feat.fit_numeric(flat, ["x"])[0]
    assert q.scale == 1.0 and flat.select(feat.scaled(q)).collect()[-1][0] == 5.0


def test_histogram_of_constant_column(spark):
    df = spark.createDataFrame([(1, 1)] * 5, "v long, y int")
    rows = class_histogram(df, "v", "y", 60).orderBy("bin").collect()
    assert rows[0]["lower"] == 0.5 and rows[-1]["upper"] == pytest.approx(1.5)
    assert sum(r["n"] for r in rows) == 5 and len(rows) == 60


def test_best_threshold_tie_goes_to_earlier_position(spark):
    df = spark.createDataFrame([(100, 1), (10, 0), (300, 1)], "t long, y int")
    sweep = threshold_sweep(df, "t", [63, 128, 200, 254], "y")
    assert best_threshold(sweep).first()["threshold"] == 63
    none = spark.createDataFrame([(1, 1)], "t long, y int")
    assert best_threshold(threshold_sweep(none, "t", [63], "y")).count() == 0
