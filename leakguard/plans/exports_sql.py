"""DuckDB SQL stating what each export job returns (see plans.exports)."""

from pyspark.sql import types as T

from leakguard.plans.features_sql import _NUM, _base
from leakguard.plans.flow_sql import DECIMAL, clean
from leakguard.sources.flow_schema import FLOW_SCHEMA, NULL_TOKENS

_LATEST = """
    latest AS (SELECT l.* FROM export_lines l
               JOIN (SELECT file_name, max(landed_at) AS m FROM export_lines GROUP BY file_name) x
                 ON l.file_name = x.file_name AND l.landed_at = x.m)"""

_HEADER = r"regexp_replace(regexp_replace(text, '^\x{feff}', ''), '\r?\n$', '')"
_BODY = r"regexp_replace(text, '\r?\n$', '')"

VERIFY_RAW_FILES_SQL = f"""
WITH {_LATEST},
st AS (SELECT file_name, count(*) FILTER (WHERE line_no > 1) AS data_rows,
              max(CASE WHEN line_no = 1 THEN {_HEADER} END) AS header FROM latest GROUP BY file_name),
j AS (SELECT m.*, st.data_rows, st.header, st.file_name IS NOT NULL AS present,
             CAST(length(st.header) - length(replace(st.header, ',', '')) + 1 AS INTEGER) AS hc
      FROM export_manifest m LEFT JOIN st USING (file_name)),
k AS (SELECT *, present AND coalesce(starts_with(header, header_prefix) AND ends_with(header, header_suffix), false) AS header_ok,
             present AND coalesce(hc = expected_cols, false) AS cols_ok,
             present AND coalesce(data_rows = expected_rows, false) AS rows_ok FROM j)
SELECT file_name, present, CASE WHEN present THEN data_rows END AS data_rows,
       CASE WHEN present THEN hc END AS header_cols, header_ok, cols_ok, rows_ok,
       header_ok AND cols_ok AND rows_ok AS ok
FROM k
"""

FINGERPRINT_RAW_FILES_SQL = """
SELECT file_name, landed_at, CAST(sum(strlen(text)) AS BIGINT) AS n_bytes,
       substr(sha256(string_agg(text, '' ORDER BY line_no)), 1, 16) AS sha256_16
FROM export_lines GROUP BY file_name, landed_at
"""

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
_NAMES = FLOW_SCHEMA.fieldNames()
_SQLTYPE = {T.LongType: "BIGINT", T.IntegerType: "INTEGER", T.DoubleType: "DOUBLE",
            T.StringType: "VARCHAR"}


def _typed(i: int, f: T.StructField) -> str:
    v = f"v[{i + 1}]"
    kind = _SQLTYPE[type(f.dataType)]
    if kind == "VARCHAR":
        return f"{v} AS {f.name}"
    pattern = "[+-]?[0-9]+" if kind in ("BIGINT", "INTEGER") else DECIMAL
    return f"CASE WHEN regexp_full_match({v}, '{pattern}') THEN TRY_CAST({v} AS {kind}) END AS {f.name}"


_VALID = " AND ".join(
    f"(v[{i + 1}] IS NULL OR {f.name} IS NOT NULL)" for i, f in enumerate(FLOW_SCHEMA.fields))

_INGESTED = f"""
    {_LATEST},
    hdr AS (SELECT file_name, landed_at, {_HEADER} = '{",".join(_NAMES)}' AS ok FROM latest WHERE line_no = 1),
    body AS (SELECT l.file_name, l.line_no, {_BODY.replace('text', 'l.text')} AS b
             FROM latest l JOIN hdr h ON l.file_name = h.file_name AND l.landed_at = h.landed_at
             WHERE l.line_no > 1 AND h.ok),
    fl AS (SELECT file_name, line_no, string_split(b, ',') AS a FROM body WHERE b <> ''),
    vl AS (SELECT file_name, line_no, [CASE WHEN x IN ({_TOKENS}) THEN NULL ELSE x END FOR x IN a] AS v
           FROM fl WHERE len(a) = {len(_NAMES)}),
    typedl AS (SELECT file_name, line_no, v, {", ".join(_typed(i, f) for i, f in enumerate(FLOW_SCHEMA.fields))}
           FROM vl),
    ingested AS (SELECT file_name, line_no, {", ".join(_NAMES)} FROM typedl WHERE {_VALID})"""

INGEST_RAW_CSV_SQL = f"WITH {_INGESTED} SELECT * FROM ingested"

EXPORT_QUALITY_REPORT_SQL = f"""
WITH {_INGESTED},
pf AS (SELECT file_name, CAST(count(DISTINCT landed_at) AS INTEGER) AS deliveries,
              min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
       FROM export_lines GROUP BY file_name),
lt AS (SELECT file_name, count(*) FILTER (WHERE line_no > 1) AS data_lines,
              count(*) FILTER (WHERE line_no > 1 AND {_BODY} = '') AS blank_lines
       FROM latest GROUP BY file_name),
ac AS (SELECT file_name, count(*) AS accepted FROM ingested GROUP BY file_name)
SELECT pf.file_name,
       CAST(strptime(regexp_extract(pf.file_name, '([0-9]{{8}})', 1), '%Y%m%d') AS DATE) AS capture_date,
       deliveries, first_landed_at, last_landed_at,
       coalesce(data_lines, 0) AS data_lines, coalesce(blank_lines, 0) AS blank_lines,
       coalesce(accepted, 0) AS accepted,
       coalesce(data_lines, 0) - coalesce(blank_lines, 0) - coalesce(accepted, 0) AS rejected,
       (epoch_us(last_landed_at) - epoch_us(CAST(CAST(strptime(regexp_extract(pf.file_name, '([0-9]{{8}})', 1), '%Y%m%d') AS DATE) AS TIMESTAMP))) / 3.6e9 AS lag_hours
FROM pf LEFT JOIN lt USING (file_name) LEFT JOIN ac USING (file_name)
"""

_NEW_ROWS = ("SELECT file_name || '#' || CAST(line_no AS VARCHAR) AS id, * EXCLUDE (file_name, line_no, id) "
             "FROM (" + clean("ingested") + ")")

FEATURIZE_NEW_EXPORTS_SQL = f"""
WITH {_INGESTED}, {_base(clean('flow_train'), _NUM, _NEW_ROWS)},
lin AS (
  SELECT tsn.id, tsn.column_name AS feature, (coalesce(tsn.v, p.median) - p.median) / p.scale AS value
  FROM tsn JOIN sparams p USING (column_name) WHERE p.median IS NOT NULL
  UNION ALL
  SELECT oh.id, f.feature, CASE WHEN oh.feature = f.feature THEN 1.0 ELSE 0.0 END
  FROM oh JOIN feats f USING (column_name))
SELECT split_part(id, '#', 1) AS file_name, CAST(split_part(id, '#', 2) AS BIGINT) AS line_no, feature, value
FROM lin
"""
