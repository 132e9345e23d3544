"""DuckDB SQL stating what the jobs in plans.guards return."""

from leakguard.plans.flow_sql import DEDUP_KEY, NUMERIC, PREDICTORS, PREPARED_CTE, clean

_LEAK = ("sttl", "dttl", "ct_state_ttl")
_NUMERIC = NUMERIC.split(", ") + list(_LEAK)
_VISIBLE = ", ".join(c for c in PREDICTORS.split(", ") if c not in _LEAK)

NUMERIC_DRIFT_SQL = f"""
WITH {PREPARED_CTE},
long AS ({' UNION ALL '.join(f"SELECT split, '{c}' AS column_name, CAST({c} AS DOUBLE) AS v FROM prepared" for c in _NUMERIC)}),
counts AS (SELECT column_name, v, count(*) FILTER (WHERE split = 'train') AS a, count(*) FILTER (WHERE split = 'test') AS b
           FROM long WHERE v IS NOT NULL AND split != 'val' GROUP BY ALL),
upto AS (SELECT *, sum(a) OVER w AS ua, sum(b) OVER w AS ub, sum(a) OVER p AS na, sum(b) OVER p AS nb FROM counts
         WINDOW w AS (PARTITION BY column_name ORDER BY v), p AS (PARTITION BY column_name))
SELECT n.column_name, CAST(coalesce(max(na), 0) AS BIGINT) AS n_train, CAST(coalesce(max(nb), 0) AS BIGINT) AS n_test,
       max(abs(ua / nullif(na, 0) - ub / nullif(nb, 0))) AS max_gap
FROM (SELECT DISTINCT column_name FROM long) n LEFT JOIN upto USING (column_name) GROUP BY n.column_name
"""

# Which groups go to which split is open, so this states the rows and their groups.
GROUPED_ROWS_SQL = f"""
WITH ct AS ({clean('flow_train')}), cs AS ({clean('flow_test')}),
dd AS (SELECT min(id) AS id, {DEDUP_KEY} FROM ct GROUP BY {DEDUP_KEY}),
tk AS (SELECT DISTINCT row({_VISIBLE}) AS k FROM cs),
kept AS (SELECT * FROM dd ANTI JOIN tk ON row({_VISIBLE}) = tk.k)
SELECT id, min(id) OVER (PARTITION BY {_VISIBLE}) AS group_id, label FROM kept
"""

_CLOSE = " AND ".join(
    f"(a.{c} IS NOT DISTINCT FROM b.{c} OR coalesce(20 * abs(CAST(a.{c} AS DOUBLE) - b.{c}) <= greatest(abs(a.{c}), abs(b.{c})), false))"
    for c in _NUMERIC if c not in ("stcpb", "dtcpb"))

NEAR_TEST_TWINS_SQL = f"""
WITH ct AS ({clean('flow_train')}), cs AS ({clean('flow_test')}),
near AS (SELECT a.id, a.label, count(*) AS n_test_rows FROM ct a JOIN cs b
         ON a.proto IS NOT DISTINCT FROM b.proto AND a.service IS NOT DISTINCT FROM b.service
         AND a.state IS NOT DISTINCT FROM b.state AND {_CLOSE} GROUP BY a.id, a.label),
twins AS (SELECT id FROM ct SEMI JOIN (SELECT DISTINCT row({PREDICTORS}) AS k FROM cs) t ON row({PREDICTORS}) = t.k)
SELECT near.id, near.label, n_test_rows, twins.id IS NOT NULL AS exact FROM near LEFT JOIN twins USING (id)
"""
