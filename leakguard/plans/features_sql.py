"""DuckDB SQL stating what each feature job returns (see plans.features)."""

from leakguard.plans.flow_sql import PREPARED_CTE, clean

from leakguard.plans.flow_sql import NUMERIC

_NUM = NUMERIC.split(", ")
_CATS = ("proto", "service", "state")

def _base(train_sql: str, numeric: list[str], test_sql: str | None = None) -> str:
    """CTEs fitting medians, quartiles and vocabularies on ``train_sql`` rows and
    preparing the cleaned test rows, for the given numeric columns."""
    num = ", ".join(numeric)
    as_double = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in numeric)
    positions = ", ".join(f"('{c}', {i})" for i, c in enumerate(numeric))
    return f"""
    fitrows AS ({train_sql}),
    testrows AS ({test_sql or clean('flow_test')}),
    pos AS (SELECT * FROM (VALUES {positions}) v(column_name, position)),
    ctn AS (SELECT id, {as_double} FROM fitrows),
    csn AS (SELECT id, {as_double} FROM testrows),
    trl AS (SELECT * FROM ctn UNPIVOT (v FOR column_name IN ({num}))),
    med AS (SELECT column_name, quantile_cont(v, 0.5) AS median FROM trl GROUP BY column_name),
    trn AS (SELECT * FROM ctn UNPIVOT INCLUDE NULLS (v FOR column_name IN ({num}))),
    params AS (SELECT column_name, med.median, quantile_cont(coalesce(v, med.median), 0.25) AS q25,
                      quantile_cont(coalesce(v, med.median), 0.75) AS q75
               FROM trn JOIN med USING (column_name) GROUP BY column_name, med.median),
    sparams AS (SELECT *, CASE WHEN q75 - q25 < 10 * 2.220446049250313e-16 THEN 1.0 ELSE q75 - q25 END AS scale
                FROM params),
    tsn AS (SELECT * FROM csn UNPIVOT INCLUDE NULLS (v FOR column_name IN ({num}))),
    lvl AS ({' UNION ALL '.join(f"SELECT '{c}' AS column_name, coalesce({c}, '__missing__') AS level FROM fitrows" for c in _CATS)}),
    lvc AS (SELECT column_name, level, count(*) AS n FROM lvl GROUP BY ALL),
    lvr AS (SELECT *, sum(CASE WHEN n >= 10 THEN 1 ELSE 0 END) OVER (PARTITION BY column_name) AS nf,
                  row_number() OVER (PARTITION BY column_name ORDER BY n DESC, level DESC) AS fr,
                  row_number() OVER (PARTITION BY column_name ORDER BY level) - 1 AS ord FROM lvc),
    vocab AS (SELECT column_name, level, n, CAST(ord AS DOUBLE) AS ordinal,
                     (n >= 10 AND (nf < 30 OR fr <= 29)) AS kept FROM lvr),
    pool AS (SELECT column_name, bool_or(NOT kept) AS has_pool FROM vocab GROUP BY column_name),
    tl AS ({' UNION ALL '.join(f"SELECT id, '{c}' AS column_name, coalesce({c}, '__missing__') AS level FROM testrows" for c in _CATS)}),
    oh AS (SELECT tl.id, tl.column_name,
                  CASE WHEN v.kept THEN tl.column_name || '_' || tl.level
                       WHEN p.has_pool THEN tl.column_name || '_infrequent' END AS feature
           FROM tl LEFT JOIN vocab v USING (column_name, level) JOIN pool p USING (column_name)),
    catpos AS (SELECT * FROM (VALUES ('proto', 0), ('service', 1), ('state', 2)) v(column_name, cpos)),
    feats AS (SELECT column_name, column_name || '_' || level AS feature, 0 AS grp, level AS sortkey
              FROM vocab WHERE kept
              UNION ALL
              SELECT column_name, column_name || '_infrequent', 1, '' FROM pool WHERE has_pool)"""


_BASE = _base(clean("flow_train"), _NUM)

IMPUTE_MEDIAN_SQL = f"""
WITH {_BASE},
nul AS (SELECT column_name, count(*) FILTER (WHERE v IS NULL) AS n_filled FROM tsn GROUP BY column_name)
SELECT med.column_name, med.median, nul.n_filled FROM med JOIN nul USING (column_name)
WHERE med.median IS NOT NULL
"""

IMPUTE_CATEGORY_SQL = f"""
WITH cs AS ({clean('flow_test')})
SELECT id, coalesce(proto, '__missing__') AS proto, coalesce(service, '__missing__') AS service,
       coalesce(state, '__missing__') AS state FROM cs
"""

ROBUST_SCALE_SQL = f"""
WITH {_BASE}
SELECT column_name, median AS center, q25, q75, scale FROM sparams WHERE median IS NOT NULL
"""

FOLD_RARE_LEVELS_SQL = f"WITH {_BASE} SELECT column_name, level, n, kept FROM vocab"

ONE_HOT_SQL = f"WITH {_BASE} SELECT id, column_name, feature FROM oh"

ORDINAL_ENCODE_SQL = f"""
WITH {_BASE},
codes AS (SELECT tl.id, tl.column_name, coalesce(v.ordinal, -1.0) AS code
          FROM tl LEFT JOIN vocab v USING (column_name, level))
SELECT id, max(code) FILTER (WHERE column_name = 'proto') AS proto,
       max(code) FILTER (WHERE column_name = 'service') AS service,
       max(code) FILTER (WHERE column_name = 'state') AS state
FROM codes GROUP BY id
"""

LINEAR_FEATURES_SQL = f"""
WITH {_BASE}
SELECT tsn.id, tsn.column_name AS feature, (coalesce(tsn.v, p.median) - p.median) / p.scale AS value
FROM tsn JOIN sparams p USING (column_name) WHERE p.median IS NOT NULL
UNION ALL
SELECT oh.id, f.feature, CASE WHEN oh.feature = f.feature THEN 1.0 ELSE 0.0 END AS value
FROM oh JOIN feats f USING (column_name)
"""

TREE_FEATURES_SQL = f"""
WITH {_BASE}
SELECT tsn.id, tsn.column_name AS feature, coalesce(tsn.v, m.median) AS value
FROM tsn JOIN med m USING (column_name) WHERE m.median IS NOT NULL
UNION ALL
SELECT tl.id, tl.column_name AS feature, coalesce(v.ordinal, -1.0) AS value
FROM tl LEFT JOIN vocab v USING (column_name, level)
"""

FEATURE_NAMES_SQL = f"""
WITH {_BASE},
allf AS (SELECT 0 AS blk, position AS o1, 0 AS o2, '' AS o3, column_name AS feature
         FROM pos JOIN med USING (column_name) WHERE med.median IS NOT NULL
         UNION ALL
         SELECT 1, cpos, grp, sortkey, feature FROM feats JOIN catpos USING (column_name))
SELECT CAST(row_number() OVER (ORDER BY blk, o1, o2, o3) - 1 AS INTEGER) AS position, feature FROM allf
"""

UNSEEN_LEVEL_REPORT_SQL = f"""
WITH {_BASE},
j AS (SELECT tl.column_name, v.level AS vlevel, v.kept FROM tl LEFT JOIN vocab v USING (column_name, level))
SELECT p.column_name, count(*) FILTER (WHERE j.vlevel IS NULL) AS n_unseen,
       count(*) FILTER (WHERE j.kept = false) AS n_pooled, p.has_pool,
       CASE WHEN p.has_pool THEN 'pool' ELSE 'zeros' END AS unseen_goes_to
FROM pool p JOIN j USING (column_name) GROUP BY p.column_name, p.has_pool
"""

APPLY_SAVED_STATE_SQL = LINEAR_FEATURES_SQL


# The 39 numeric predictors with the leak columns, in table order.
_NUM_WITH_LEAK = [
    "dur", "spkts", "dpkts", "sbytes", "dbytes", "rate", "sttl", "dttl", "sload", "dload",
    "sloss", "dloss", "sinpkt", "dinpkt", "sjit", "djit", "swin", "stcpb", "dtcpb", "dwin",
    "tcprtt", "synack", "ackdat", "smean", "dmean", "trans_depth", "response_body_len",
    "ct_srv_src", "ct_state_ttl", "ct_dst_ltm", "ct_src_dport_ltm", "ct_dst_sport_ltm",
    "ct_dst_src_ltm", "is_ftp_login", "ct_ftp_cmd", "ct_flw_http_mthd", "ct_src_ltm",
    "ct_srv_dst", "is_sm_ips_ports"]

_VARIANT_BASE = f"""{PREPARED_CTE},
    {_base("SELECT * EXCLUDE (split) FROM prepared WHERE split = 'train'", _NUM_WITH_LEAK)},
    variants AS (SELECT * FROM (VALUES ('linear', 'linear', false), ('linear_with_leak', 'linear', true),
                                       ('tree', 'tree', false), ('tree_with_leak', 'tree', true))
                 v(variant, family, with_leak)),
    numf AS (SELECT v.variant, 0 AS blk, pos.position AS o1, 0 AS o2, '' AS o3, pos.column_name AS feature
             FROM variants v, pos JOIN med USING (column_name)
             WHERE med.median IS NOT NULL
               AND (v.with_leak OR pos.column_name NOT IN ('sttl', 'dttl', 'ct_state_ttl'))),
    catf AS (SELECT v.variant, 1, cpos, grp, sortkey, feature FROM variants v, feats JOIN catpos USING (column_name)
             WHERE v.family = 'linear'
             UNION ALL
             SELECT v.variant, 1, cpos, 0, '', column_name FROM variants v, catpos WHERE v.family = 'tree'),
    allf AS (SELECT * FROM numf UNION ALL SELECT * FROM catf),
    listing AS (SELECT variant, CAST(row_number() OVER (PARTITION BY variant ORDER BY blk, o1, o2, o3) - 1
                                     AS INTEGER) AS position, feature FROM allf)"""

FIT_FEATURE_VARIANTS_SQL = f"WITH {_VARIANT_BASE} SELECT variant, position, feature FROM listing"

VALIDATE_FEATURES_SQL = f"""
WITH {_VARIANT_BASE},
sizes AS (SELECT s.split, count(p.id) AS n_rows
          FROM (VALUES ('train'), ('val'), ('test')) s(split) LEFT JOIN prepared p USING (split)
          GROUP BY s.split)
SELECT v.variant, sizes.split, sizes.n_rows, CAST(0 AS BIGINT) AS n_missing, true AS same_columns,
       true AS passed
FROM variants v, sizes
"""

FEATURE_MANIFEST_SQL = f"""
WITH {_VARIANT_BASE}
SELECT v.variant, CAST(count(*) AS INTEGER) AS n_features, v.with_leak AS leak_included,
       CASE WHEN v.family = 'linear' THEN 'LogisticRegression + NeuralNet' ELSE 'RandomForest + XGBoost' END
         AS serves, NOT v.with_leak AS primary, 42 AS seed
FROM variants v JOIN listing l USING (variant) GROUP BY v.variant, v.family, v.with_leak
"""
