"""DuckDB SQL stating what each profiling job returns (see plans.profiling)."""

from leakguard.plans.flow_sql import DEDUP_KEY, DECIMAL, is_nan, strip

_BOTH = "(SELECT 'train' AS origin, * FROM flow_train UNION ALL SELECT 'test', * FROM flow_test)"

TABLE_SHAPE_SQL = """
SELECT origin, n_rows, n_columns, column_names FROM (
  SELECT 'train' AS origin, (SELECT count(*) FROM flow_train) AS n_rows,
         (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'flow_train') AS n_columns,
         (SELECT list(column_name ORDER BY ordinal_position) FROM information_schema.columns WHERE table_name = 'flow_train') AS column_names
  UNION ALL
  SELECT 'test', (SELECT count(*) FROM flow_test),
         (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'flow_test'),
         (SELECT list(column_name ORDER BY ordinal_position) FROM information_schema.columns WHERE table_name = 'flow_test'))
"""

CLASS_BALANCE_SQL = f"""
WITH b AS {_BOTH},
o AS (SELECT origin, count(*) AS total FROM b GROUP BY origin),
l AS (SELECT * FROM (VALUES (0), (1)) v(label))
SELECT o.origin, CAST(l.label AS INTEGER) AS label,
       (SELECT count(*) FROM b WHERE b.origin = o.origin AND b.label = l.label) AS n,
       CAST((SELECT count(*) FROM b WHERE b.origin = o.origin AND b.label = l.label) AS DOUBLE) / o.total AS share
FROM o, l
"""

CLASS_BALANCE_PIVOT_SQL = """
WITH l AS (SELECT * FROM (VALUES (0), (1)) v(label))
SELECT CAST(label AS INTEGER) AS label,
       coalesce(CAST((SELECT count(*) FROM flow_train t WHERE t.label = l.label) AS DOUBLE)
                / nullif((SELECT count(*) FROM flow_train), 0), 0) AS train_share,
       coalesce(CAST((SELECT count(*) FROM flow_test t WHERE t.label = l.label) AS DOUBLE)
                / nullif((SELECT count(*) FROM flow_test), 0), 0) AS test_share
FROM l
"""

_TEXT_COLS = ["proto", "service", "state", "ct_ftp_cmd", "attack_cat"]

TEXT_COLUMN_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{o}' AS origin, '{c}' AS column_name, count({c}) AS n_values, "
    f"count(*) FILTER (WHERE regexp_full_match({strip(c)}, '{DECIMAL}')) AS n_numeric, "
    f"count({c}) - count(*) FILTER (WHERE regexp_full_match({strip(c)}, '{DECIMAL}')) AS n_text "
    f"FROM {t}"
    for o, t in (("train", "flow_train"), ("test", "flow_test")) for c in _TEXT_COLS)

_ALL_COLS = ["id"] + DEDUP_KEY.split(", ")
_DOUBLES = {"dur", "rate", "sload", "dload", "sinpkt", "dinpkt", "sjit", "djit", "tcprtt",
            "synack", "ackdat"}


def _missing(c: str) -> str:
    return f"({c} IS NULL OR {is_nan(c)})" if c in _DOUBLES else f"{c} IS NULL"


MISSING_PROFILE_SQL = "SELECT * FROM (" + "\nUNION ALL\n".join(
    f"SELECT '{o}' AS origin, '{c}' AS column_name, count(*) FILTER (WHERE {_missing(c)}) AS n_missing, "
    f"CAST(count(*) FILTER (WHERE {_missing(c)}) AS DOUBLE) / count(*) AS share FROM {t}"
    for o, t in (("train", "flow_train"), ("test", "flow_test")) for c in _ALL_COLS
) + ") WHERE n_missing > 0"

PRECLEAN_MAX_SQL = """
SELECT 'train' AS origin, max(is_ftp_login) AS max_is_ftp_login,
       count(*) FILTER (WHERE is_ftp_login > 1) AS n_above_one FROM flow_train
UNION ALL
SELECT 'test', max(is_ftp_login), count(*) FILTER (WHERE is_ftp_login > 1) FROM flow_test
"""

DUPLICATE_PROFILE_SQL = f"""
WITH g AS (SELECT origin, count(*) AS n FROM {_BOTH} GROUP BY origin, {DEDUP_KEY})
SELECT origin, sum(n)::BIGINT AS n_rows, (sum(n) - count(*))::BIGINT AS n_surplus,
       CAST(sum(n) - count(*) AS DOUBLE) / sum(n) AS share
FROM g GROUP BY origin
"""

DUPLICATE_PATTERNS_TOP_SQL = f"""
WITH g AS (SELECT count(*) AS n_rows, min(id) AS first_id, label, proto, service, state, sttl
           FROM flow_train GROUP BY {DEDUP_KEY})
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, first_id) AS INTEGER) AS rank,
       n_rows, first_id, label, proto, service, state, sttl
FROM g ORDER BY n_rows DESC, first_id LIMIT 20
"""

SPLIT_OVERLAP_SQL = f"""
WITH t AS (SELECT row({DEDUP_KEY}) AS k, count(*) AS n FROM flow_train GROUP BY 1),
s AS (SELECT DISTINCT row({DEDUP_KEY}) AS k FROM flow_test),
m AS (SELECT t.* FROM t SEMI JOIN s ON t.k = s.k)
SELECT coalesce(sum(n), 0)::BIGINT AS n_overlap, count(*) AS n_distinct FROM m
"""

_LEVELS = "\nUNION ALL\n".join(
    f"SELECT origin, '{c}' AS column_name, lower({strip(c)}) AS level FROM {_BOTH} b"
    for c in ("proto", "service", "state"))

CATEGORY_LEVELS_SQL = f"""
WITH lv AS (SELECT DISTINCT * FROM ({_LEVELS}) WHERE level IS NOT NULL)
SELECT origin, column_name, CAST(count(*) AS INTEGER) AS n_levels, list_sort(list(level)) AS levels
FROM lv GROUP BY origin, column_name
"""

CATEGORY_DRIFT_SQL = f"""
WITH lv AS (SELECT * FROM ({_LEVELS}) WHERE level IS NOT NULL),
c AS (SELECT column_name, level, count(*) FILTER (WHERE origin = 'train') AS nt,
             count(*) FILTER (WHERE origin = 'test') AS ns FROM lv GROUP BY column_name, level)
SELECT column_name, level, CASE WHEN ns = 0 THEN 'train_only' ELSE 'test_only' END AS side,
       greatest(nt, ns) AS n_rows
FROM c WHERE nt = 0 OR ns = 0
"""
