"""The profile report and the combined preparation agree with independent DuckDB SQL."""

import pytest

from leakguard.plans import combined, combined_sql, report, report_sql
from leakguard.sources.tables import read_table
from tests.support import assert_same_rows, duck, folder

CASES = [
    (report.profile_raw_tables, report_sql.PROFILE_RAW_TABLES_SQL),
    (combined.prepare_with_csv_exports, combined_sql.PREPARE_WITH_CSV_EXPORTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    path = folder(scale)
    assert_same_rows(job(spark, path).toPandas(), duck(path).sql(sql).df())


def test_report_counts_levels_of_one_table(spark):
    """Some states occur in train only and some in test only, so neither count is 0."""
    rows = report.profile_raw_tables(spark, folder("sf0.01")).where("section = 'only_here' and item = 'state'").collect()
    assert {r["origin"] for r in rows} == {"train", "test"} and all(r["value"] > 0 for r in rows)


def test_combined_preparation_records_its_inputs(spark, tmp_path):
    names = ("flow_train", "flow_test", "export_lines", "export_manifest")
    out = str(tmp_path / "combined")
    rows = combined.write_combined_splits(*[read_table(spark, folder("sf0.001"), n) for n in names], out)
    used = {r["file_name"] for r in spark.read.parquet(f"{out}/exports").collect()}
    assert {r["file_name"] for r in rows.select("file_name").distinct().collect()} <= used | {None}
    assert spark.read.parquet(f"{out}/quarantine").where("reason is null").count() == 0
