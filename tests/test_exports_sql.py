"""The export jobs agree with independent DuckDB SQL, and ingestion rules
hold on hand-made lines."""

import datetime as dt

import pytest

from leakguard.plans import exports as P
from leakguard.plans import exports_sql as S
from leakguard.sources import exports as ex
from leakguard.sources.flow_schema import FLOW_SCHEMA
from tests.support import assert_same_rows, duck, folder

CASES = [
    (P.verify_raw_files, S.VERIFY_RAW_FILES_SQL),
    (P.fingerprint_raw_files, S.FINGERPRINT_RAW_FILES_SQL),
    (P.ingest_raw_csv, S.INGEST_RAW_CSV_SQL),
    (P.export_quality_report, S.EXPORT_QUALITY_REPORT_SQL),
    (P.featurize_new_exports, S.FEATURIZE_NEW_EXPORTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    path = folder(scale)
    got = job(spark, path).toPandas()
    want = duck(path).sql(sql).df()
    assert_same_rows(got, want)


HEADER = ",".join(FLOW_SCHEMA.fieldNames())


def _line(values):
    return ",".join(values)


def _good(i):
    vals = [str(i), "0.5", " TCP", "-", "FIN"] + ["1"] * 4 + ["2.5"] + ["31", "29"] + ["1.0"] * 2 \
        + ["0"] * 2 + ["0.1"] * 4 + ["0"] * 4 + ["0.0"] * 3 + ["10"] * 4 + ["1"] * 6 \
        + ["0", " 2 ", "NA", "1", "1", "0", "Normal", "0"]
    assert len(vals) == 45
    return vals


def test_ingest_rules_on_hand_made_lines(spark):
    t1 = dt.datetime(2026, 1, 2, 3, 0, 0)
    t2 = dt.datetime(2026, 1, 5, 3, 0, 0)
    bad_number = _good(3)
    bad_number[5] = "1.5"              # spkts must be an integer
    rows = [
        ("flows_20260102_a.csv", 1, "﻿" + HEADER + "\r\n", t1),
        ("flows_20260102_a.csv", 2, _line(_good(1)) + "\r\n", t1),
        ("flows_20260102_a.csv", 1, HEADER + "\n", t2),          # re-delivery replaces t1
        ("flows_20260102_a.csv", 2, _line(_good(1)) + "\n", t2),
        ("flows_20260102_a.csv", 3, "\n", t2),                   # blank: skipped
        ("flows_20260102_a.csv", 4, _line(_good(2)[:44]) + "\n", t2),  # truncated
        ("flows_20260102_a.csv", 5, _line(bad_number) + "\n", t2),
        ("flows_20260102_a.csv", 6, "#" + "x" * 50, t2),         # junk, last line without ending
        ("flows_20260103_b.csv", 1, HEADER.replace(",label", "") + "\n", t1),  # wrong header
        ("flows_20260103_b.csv", 2, _line(_good(1)) + "\n", t1),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, text string, landed_at timestamp_ntz")
    accepted, rejected = ex.ingest_lines(lines)
    acc = accepted.collect()
    assert [(r["file_name"], r["line_no"]) for r in acc] == [("flows_20260102_a.csv", 2)]
    r = acc[0]
    assert r["proto"] == " TCP" and r["ct_ftp_cmd"] == " 2 " and r["ct_flw_http_mthd"] is None
    assert r["landed_at"] == t2
    reasons = {(x["file_name"], x["line_no"]): x["reason"] for x in rejected.collect()}
    assert reasons == {("flows_20260102_a.csv", 4): "field_count",
                       ("flows_20260102_a.csv", 5): "bad_value:spkts",
                       ("flows_20260102_a.csv", 6): "field_count",
                       ("flows_20260103_b.csv", 2): "bad_header"}
    report = {x["file_name"]: x for x in ex.quality_report(lines, accepted).collect()}
    a = report["flows_20260102_a.csv"]
    assert (a["deliveries"], a["data_lines"], a["blank_lines"], a["accepted"], a["rejected"]) == (2, 5, 1, 1, 3)
    assert a["lag_hours"] == pytest.approx(3 * 24 + 3)
