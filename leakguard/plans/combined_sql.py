"""DuckDB SQL stating which rows the combined preparation returns (see plans.combined)."""

from leakguard.plans.exports_sql import INGEST_RAW_CSV_SQL, VERIFY_RAW_FILES_SQL
from leakguard.plans.flow_sql import DEDUP_KEY, PREDICTORS, clean, quota_split

_SPLIT = quota_split("kept").replace("md5('42:' || CAST(id AS VARCHAR))", "md5('42:' || id)")

PREPARE_WITH_CSV_EXPORTS_SQL = f"""
WITH delivered AS (SELECT * FROM ({INGEST_RAW_CSV_SQL}) WHERE label IS NOT NULL
                   AND file_name NOT IN (SELECT file_name FROM ({VERIFY_RAW_FILES_SQL}) WHERE NOT ok)),
ct AS (SELECT CAST(NULL AS VARCHAR) AS file_name, id AS row_no, {DEDUP_KEY} FROM ({clean('flow_train')})
       UNION ALL SELECT file_name, line_no, {DEDUP_KEY} FROM ({clean('delivered')})),
cs AS ({clean('flow_test')}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY {DEDUP_KEY} ORDER BY file_name NULLS FIRST, row_no) AS nth FROM ct),
tk AS (SELECT DISTINCT row({PREDICTORS}) AS k FROM cs),
kept AS (SELECT * EXCLUDE (nth), concat_ws(':', file_name, row_no) AS id FROM ranked ANTI JOIN tk ON row({PREDICTORS}) = tk.k
         WHERE nth = 1),
{_SPLIT}
SELECT file_name, row_no, split, label, attack_cat, {PREDICTORS} FROM split_rows
"""
