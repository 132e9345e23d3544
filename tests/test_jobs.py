"""The batch jobs write what the queries compute, and state round-trips."""

import os
import tempfile

import pytest
from pyspark.sql.types import StructType

from leakguard import jobs
from leakguard.operators import variants
from leakguard.operators.clean import clean_table
from leakguard.plans import evaluation, features, preparation
from leakguard.roles import FLOW_ROLES
from leakguard.sources.csv_files import read_flow_csv
from leakguard.sources.state_store import StateVersionError, load_state, save_state
from leakguard.sources.tables import read_table
from tests.support import assert_same_rows, folder


def test_prepare_features_and_baselines_jobs(spark):
    path = folder("sf0.001")
    out = tempfile.mkdtemp(prefix="jobs-")
    manifest = jobs.prepare_job(spark, read_table(spark, path, "flow_train"),
                                read_table(spark, path, "flow_test"), out)
    parts = sorted(d for d in os.listdir(f"{out}/splits") if d.startswith("split="))
    assert parts == ["split=test", "split=train", "split=val"]
    expected = preparation.split_manifest(spark, path).collect()[0].asDict()
    assert manifest == expected
    written = spark.read.parquet(f"{out}/splits")
    assert_same_rows(written.select(*preparation.prepare_splits(spark, path).columns).toPandas(),
                     preparation.prepare_splits(spark, path).toPandas())
    widths = jobs.features_job(spark, f"{out}/splits", f"{out}/features")
    listing = features.fit_feature_variants(spark, path).groupBy("variant").count().collect()
    assert widths == {r["variant"]: r["count"] for r in listing}
    described = {r["variant"]: r["n_features"] for r in spark.read.json(f"{out}/features/manifest").collect()}
    assert described == widths
    prints = spark.read.json(f"{out}/features/input_fingerprints").collect()
    assert prints and all(len(r["sha256_16"]) == 16 for r in prints)
    jobs.apply_job(spark, read_table(spark, path, "flow_test"), f"{out}/features/tree", f"{out}/applied")
    applied = spark.read.parquet(f"{out}/applied")
    assert applied.count() == widths["tree"] * read_table(spark, path, "flow_test").count()
    assert applied.where("value is null").isEmpty()
    report = jobs.baselines_job(spark, f"{out}/splits", f"{out}/baselines")
    want = {(r["strategy"], r["split"]): r.asDict() for r in evaluation.baseline_report(spark, path).collect()}
    assert {(r["strategy"], r["split"]): r for r in report} == want


def test_saved_state_round_trip_and_version_guard(spark):
    path = folder("sf0.001")
    state = features.fit_on_train(spark, path)
    root = tempfile.mkdtemp(prefix="state-")
    save_state(state, root, "linear", 42, state.linear_names())
    loaded, meta = load_state(spark, root)
    assert loaded.numeric == state.numeric
    assert loaded.linear_names() == state.linear_names()
    test = features._clean(spark, path, "flow_test")
    once = features.linear_long(test, loaded, ["id"]).toPandas()
    twice = features.linear_long(test, load_state(spark, root)[0], ["id"]).toPandas()
    assert_same_rows(once, twice)
    with pytest.raises(StateVersionError):
        load_state(spark, root, expected_version=meta["format_version"] + 1)


def test_read_flow_csv_with_bom_crlf_blank_line_and_null_tokens(spark):
    header = ",".join(read_table(spark, folder("sf0.001"), "flow_train").columns)
    row = ["7", "NA", " TCP", "-", "FIN"] + ["1"] * 4 + ["nan"] + ["31", "29"] + ["1.0"] * 2 \
        + ["0"] * 2 + ["0.1"] * 4 + ["0"] * 4 + ["0.0"] * 3 + ["10"] * 4 + ["1"] * 6 \
        + ["#N/A", " ", "", "1", "1", "0", "Normal", "0"]
    bad = list(row)
    bad[0] = "x7"
    root = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(root, "flows.csv"), "w", encoding="utf-8-sig", newline="") as fh:
        fh.write(header + "\r\n" + ",".join(row) + "\r\n\r\n" + ",".join(bad) + "\r\n")
    accepted, rejected = read_flow_csv(spark, root)
    rows = accepted.collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["id"] == 7 and r["dur"] is None and r["rate"] is None and r["is_ftp_login"] is None
    assert r["ct_ftp_cmd"] == " " and r["ct_flw_http_mthd"] is None and r["proto"] == " TCP"
    assert [x["reason"] for x in rejected.collect()] == ["bad_value:id"]


def test_ingest_job_reads_only_verified_exports(spark):
    path = folder("sf0.1")
    lines = read_table(spark, path, "export_lines")
    manifest = read_table(spark, path, "export_manifest")
    out = tempfile.mkdtemp(prefix="ingest-")
    summary = jobs.ingest_exports_job(spark, lines, manifest, out)
    ok = {r["file_name"] for r in spark.read.parquet(f"{out}/verification").collect() if r["ok"]}
    written = {r["file_name"] for r in spark.read.parquet(f"{out}/flows").select("file_name").distinct().collect()}
    assert written and written <= ok
    assert summary["accepted"] == spark.read.parquet(f"{out}/flows").count()
    reasons = {r["reason"] for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert reasons and all(r == "field_count" or r.startswith("bad_") for r in reasons)


def test_featurize_exports_job_uses_saved_state(spark):
    from leakguard.plans import exports
    path = folder("sf0.001")
    state = features.fit_on_train(spark, path)
    root = tempfile.mkdtemp(prefix="featurize-")
    save_state(state, f"{root}/state", "linear", 42, state.linear_names())
    exports.featurize_exports_job(spark, read_table(spark, path, "export_lines"),
                                  f"{root}/state", f"{root}/features")
    written = spark.read.parquet(f"{root}/features").select("file_name", "line_no", "feature", "value")
    assert_same_rows(written.toPandas(), exports.featurize_new_exports(spark, path).toPandas())


def test_a_split_without_a_column_fails_its_check(spark):
    train = clean_table(read_table(spark, folder("sf0.001"), "flow_train"), FLOW_ROLES)
    states = variants.fit_variants(train, FLOW_ROLES)
    got = {(r["variant"], r["split"]): (r["n_missing"], r["same_columns"], r["passed"])
           for r in variants.check_splits(states, {"train": train, "val": train.drop("dur"),
                                                   "test": train.drop("sttl")}).collect()}
    assert got == {(v, s): (0, ok, ok) for v in ("linear", "linear_with_leak", "tree", "tree_with_leak")
                   for s, ok in (("train", True), ("val", False), ("test", not v.endswith("leak")))}


def test_profile_job_writes_every_table(spark):
    out = tempfile.mkdtemp(prefix="profile-")
    for name in jobs.profile_job(spark, folder("sf0.001"), out)["tables"]:
        assert not spark.read.parquet(f"{out}/{name}").isEmpty()


def test_csv_with_a_truncated_record_and_a_wrong_header(spark):
    """The records are made up for the test."""
    schema = "id long, name string"
    root = tempfile.mkdtemp(prefix="csv-")
    for name, text in (("good", "id,name\n1,\"a\n2\n3,b\n"), ("wrong", "name,id\n4,c\n")):
        with open(os.path.join(root, f"{name}.csv"), "w", encoding="utf-8") as fh:
            fh.write(text)
    accepted, rejected = read_flow_csv(spark, root, StructType.fromDDL(schema))
    assert {tuple(r) for r in accepted.collect()} == {(1, '"a'), (3, "b")}
    assert {(r["reason"], r["text"]) for r in rejected.collect()} == {("field_count", "2"), ("bad_header", "4,c")}
