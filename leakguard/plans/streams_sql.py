"""DuckDB SQL stating what each streaming job's sink holds once the whole
input has been consumed (see plans.streams): the batch result."""

from leakguard.plans.evaluation_sql import CONFUSION_METRICS_SQL
from leakguard.plans.exports_sql import _INGESTED
from leakguard.plans.preparation_sql import DEDUP_KEEP_FIRST_SQL, REMOVE_TEST_TWINS_SQL
from leakguard.sources.flow_schema import FLOW_SCHEMA

STREAM_TWIN_FILTER_SQL = REMOVE_TEST_TWINS_SQL

STREAM_DEDUP_TRAIN_SQL = f"SELECT id, label FROM ({DEDUP_KEEP_FIRST_SQL})"

STREAM_INGEST_EXPORTS_SQL = f"""
WITH {_INGESTED},
lat AS (SELECT file_name, max(landed_at) AS landed_at FROM export_lines GROUP BY file_name)
SELECT i.file_name, i.line_no, lat.landed_at, {", ".join("i." + n for n in FLOW_SCHEMA.fieldNames())}
FROM ingested i JOIN lat USING (file_name)
"""

STREAM_CAPTURE_BALANCE_SQL = f"""
WITH {_INGESTED}
SELECT CAST(strptime(regexp_extract(file_name, '([0-9]{{8}})', 1), '%Y%m%d') AS DATE) AS capture_date,
       label, count(*) AS n
FROM ingested GROUP BY ALL
"""

STREAM_MODEL_METRICS_SQL = CONFUSION_METRICS_SQL
