"""DuckDB SQL stating what each leakage job returns (see plans.leakage)."""

from leakguard.plans.flow_sql import clean

CLASS_SLICE_SQL = "SELECT id, sttl FROM flow_train WHERE label = 1"

THRESHOLD_RULE_SQL = """
SELECT id, label, CAST(CASE WHEN sttl >= 32 THEN 1 ELSE 0 END AS INTEGER) AS prediction
FROM flow_train
"""

THRESHOLD_SWEEP_SQL = """
WITH t AS (SELECT * FROM (VALUES (0, 32), (1, 63), (2, 128), (3, 200), (4, 254)) v(position, threshold))
SELECT CAST(t.position AS INTEGER) AS position, CAST(t.threshold AS BIGINT) AS threshold,
       count(*) FILTER (WHERE (CASE WHEN f.sttl >= t.threshold THEN 1 ELSE 0 END) = f.label) AS n_correct,
       CAST(count(*) FILTER (WHERE (CASE WHEN f.sttl >= t.threshold THEN 1 ELSE 0 END) = f.label) AS DOUBLE)
         / count(*) AS accuracy
FROM t, flow_train f GROUP BY t.position, t.threshold
"""

BEST_THRESHOLD_SQL = f"""
WITH s AS ({THRESHOLD_SWEEP_SQL})
SELECT threshold, accuracy FROM s WHERE accuracy > 0 ORDER BY accuracy DESC, position LIMIT 1
"""

CLASS_HISTOGRAM_SQL = """
WITH v AS (SELECT label, CAST(sttl AS DOUBLE) AS v FROM flow_train WHERE sttl IS NOT NULL),
r0 AS (SELECT label, min(v) AS mn, max(v) AS mx FROM v GROUP BY label),
r AS (SELECT label, mx, CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
             CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi FROM r0),
rw AS (SELECT *, (hi - lo) / 60.0 AS w FROM r),
b0 AS (SELECT v.label, v.v, rw.lo, rw.w, rw.mx, floor((v.v - rw.lo) / rw.w) AS raw FROM v JOIN rw USING (label)),
b1 AS (SELECT label, CASE WHEN v >= mx THEN 59
                          WHEN v < lo + raw * w THEN raw - 1
                          WHEN v >= lo + (raw + 1) * w THEN raw + 1 ELSE raw END AS b FROM b0),
c AS (SELECT label, CAST(least(greatest(b, 0), 59) AS INTEGER) AS bin, count(*) AS n FROM b1 GROUP BY ALL),
g AS (SELECT rw.label, rw.lo, rw.w, CAST(s.bin AS INTEGER) AS bin FROM rw, range(60) s(bin))
SELECT CAST(g.label AS INTEGER) AS label, g.bin, g.lo + g.bin * g.w AS lower,
       g.lo + (g.bin + 1) * g.w AS upper, coalesce(c.n, 0) AS n
FROM g LEFT JOIN c USING (label, bin)
"""

TOP_VALUES_BY_CLASS_SQL = """
WITH c AS (SELECT label, sttl AS value, count(*) AS n FROM flow_train WHERE sttl IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY label ORDER BY n DESC, value) AS INTEGER) AS rank FROM c)
SELECT CAST(label AS INTEGER) AS label, rank, value, n FROM r WHERE rank <= 4
"""

_NUMERIC39 = [
    "dur", "spkts", "dpkts", "sbytes", "dbytes", "rate", "sttl", "dttl", "sload", "dload",
    "sloss", "dloss", "sinpkt", "dinpkt", "sjit", "djit", "swin", "stcpb", "dtcpb", "dwin",
    "tcprtt", "synack", "ackdat", "smean", "dmean", "trans_depth", "response_body_len",
    "ct_srv_src", "ct_state_ttl", "ct_dst_ltm", "ct_src_dport_ltm", "ct_dst_sport_ltm",
    "ct_dst_src_ltm", "is_ftp_login", "ct_ftp_cmd", "ct_flw_http_mthd", "ct_src_ltm",
    "ct_srv_dst", "is_sm_ips_ports"]

_LONG = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value, label FROM ct" for c in _NUMERIC39)

LEAK_COLUMN_SCAN_SQL = f"""
WITH ct AS ({clean('flow_train')}),
n AS (SELECT count(*) AS n_all, count(*) FILTER (WHERE label = 0) AS n_neg FROM ct),
lg AS ({_LONG}),
pv AS (SELECT column_name, value, count(*) FILTER (WHERE label = 1) AS pos,
              count(*) FILTER (WHERE label = 0) AS neg FROM lg WHERE value IS NOT NULL GROUP BY ALL),
run AS (SELECT column_name, value,
          sum(pos) OVER (PARTITION BY column_name ORDER BY value DESC ROWS UNBOUNDED PRECEDING) AS pa,
          sum(neg) OVER (PARTITION BY column_name ORDER BY value DESC ROWS UNBOUNDED PRECEDING) AS na
        FROM pv),
sc AS (SELECT column_name, value, pa + n.n_neg - na AS correct, n.n_all FROM run, n),
best AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY correct DESC, value) AS r FROM sc)
SELECT column_name, value AS best_threshold, CAST(correct AS DOUBLE) / n_all AS accuracy,
       column_name IN ('sttl', 'dttl', 'ct_state_ttl') AS leak
FROM best WHERE r = 1
"""
