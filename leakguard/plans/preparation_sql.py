"""DuckDB SQL stating what each preparation job returns (see plans.preparation)."""

from leakguard.plans.flow_sql import (DEDUP_KEY, EDGE, PREDICTORS, PREPARED_CTE, clean,
                                      parse_decimal, quota_split, strip)

SELECT_ROLES_SQL = """
WITH cols AS (SELECT column_name, ordinal_position AS pos FROM information_schema.columns
              WHERE table_name = 'flow_train'),
r AS (SELECT column_name, pos,
        CASE WHEN column_name = 'label' THEN 'target'
             WHEN column_name IN ('id', 'attack_cat') THEN 'dropped'
             WHEN column_name IN ('proto', 'service', 'state') THEN 'categorical'
             WHEN column_name IN ('sttl', 'dttl', 'ct_state_ttl') THEN 'leak'
             ELSE 'numeric' END AS role FROM cols),
nn AS (SELECT count(*) AS n FROM r WHERE role = 'numeric')
SELECT column_name, role,
  CAST(CASE WHEN role = 'numeric' THEN (SELECT count(*) FROM r r2 WHERE r2.role = 'numeric'
                                        AND r2.pos < r.pos)
            WHEN role = 'categorical' THEN (SELECT n FROM nn) +
              CASE column_name WHEN 'proto' THEN 0 WHEN 'service' THEN 1 ELSE 2 END
       END AS INTEGER) AS feature_position
FROM r
"""

CLEAN_TABLE_SQL = clean("flow_train")

COERCE_NUMERIC_SQL = f"SELECT id, {parse_decimal('ct_ftp_cmd')} AS ct_ftp_cmd FROM flow_train"

CLAMP_FLAG_SQL = """
SELECT id, CAST(CASE WHEN is_ftp_login IS NULL THEN 0 WHEN is_ftp_login > 1 THEN 1
                     ELSE is_ftp_login END AS INTEGER) AS is_ftp_login
FROM flow_train
"""

NORMALIZE_CATEGORIES_SQL = f"""
SELECT 'train' AS origin, id, lower({strip('proto')}) AS proto, lower({strip('service')}) AS service,
       lower({strip('state')}) AS state FROM flow_train
UNION ALL
SELECT 'test' AS origin, id, lower({strip('proto')}) AS proto, lower({strip('service')}) AS service,
       lower({strip('state')}) AS state FROM flow_test
"""

DEDUP_KEEP_FIRST_SQL = f"""
WITH ct AS ({clean('flow_train')})
SELECT min(id) AS id, label, count(*) AS n_copies FROM ct GROUP BY {DEDUP_KEY}
"""

DISTINCT_KEYS_SQL = f"""
WITH cs AS ({clean('flow_test')})
SELECT {PREDICTORS}, count(*) AS n_rows FROM cs GROUP BY {PREDICTORS}
"""

REMOVE_TEST_TWINS_SQL = f"""
WITH ct AS ({clean('flow_train')}), cs AS ({clean('flow_test')}),
tk AS (SELECT DISTINCT row({PREDICTORS}) AS k FROM cs)
SELECT id, label FROM ct ANTI JOIN tk ON row({PREDICTORS}) = tk.k
"""

TWIN_LABEL_CONFLICTS_SQL = f"""
WITH ct AS ({clean('flow_train')}), cs AS ({clean('flow_test')}),
t AS (SELECT label, row({PREDICTORS}) AS k FROM ct),
s AS (SELECT DISTINCT row({PREDICTORS}) AS k, label AS test_label FROM cs)
SELECT t.label AS train_label, s.test_label, count(*) AS n_train_rows
FROM t JOIN s ON t.k = s.k GROUP BY t.label, s.test_label
"""

STRATIFIED_SPLIT_SQL = f"""
WITH base AS (SELECT id, label FROM flow_train), {quota_split('base')}
SELECT id, label, split FROM split_rows
"""

PREPARE_SPLITS_SQL = f"WITH {PREPARED_CTE} SELECT * FROM prepared"

SPLIT_BALANCE_SQL = f"""
WITH {PREPARED_CTE},
names AS (SELECT * FROM (VALUES ('train'), ('val'), ('test')) v(split))
SELECT names.split, count(p.id) AS n,
       CAST(count(p.id) FILTER (WHERE p.label = 0) AS DOUBLE) / nullif(count(p.id), 0) AS normal_share,
       CAST(count(p.id) FILTER (WHERE p.label = 1) AS DOUBLE) / nullif(count(p.id), 0) AS attack_share
FROM names LEFT JOIN prepared p USING (split) GROUP BY names.split
"""

SPLIT_MANIFEST_SQL = f"""
WITH {PREPARED_CTE},
dd_n AS (SELECT count(*) AS n FROM dd),
kept_n AS (SELECT count(*) AS n FROM kept)
SELECT (SELECT count(*) FROM flow_train) AS raw_train_rows,
       (SELECT count(*) FROM flow_test) AS raw_test_rows,
       (SELECT max(is_ftp_login) FROM flow_train) AS ftp_login_max_raw,
       (SELECT count(*) FROM flow_train) - (SELECT n FROM dd_n) AS duplicates_removed,
       (SELECT n FROM dd_n) - (SELECT n FROM kept_n) AS twins_removed,
       (SELECT n FROM kept_n) AS rows_kept,
       count(*) FILTER (WHERE split = 'train') AS train_rows,
       round(CAST(count(*) FILTER (WHERE split = 'train' AND label = 1) AS DOUBLE)
             / nullif(count(*) FILTER (WHERE split = 'train'), 0), 4) AS train_attack_share,
       count(*) FILTER (WHERE split = 'val') AS val_rows,
       round(CAST(count(*) FILTER (WHERE split = 'val' AND label = 1) AS DOUBLE)
             / nullif(count(*) FILTER (WHERE split = 'val'), 0), 4) AS val_attack_share,
       count(*) FILTER (WHERE split = 'test') AS test_rows,
       round(CAST(count(*) FILTER (WHERE split = 'test' AND label = 1) AS DOUBLE)
             / nullif(count(*) FILTER (WHERE split = 'test'), 0), 4) AS test_attack_share,
       42 AS seed, 0.2 AS val_fraction
FROM prepared
"""

TRAIN_VAL_OVERLAP_SQL = f"""
WITH {PREPARED_CTE},
tv AS (SELECT split, row({PREDICTORS}) AS k FROM prepared WHERE split IN ('train', 'val')),
per AS (SELECT k, count(*) FILTER (WHERE split = 'train') AS nt,
               count(*) FILTER (WHERE split = 'val') AS nv FROM tv GROUP BY k),
both_ AS (SELECT * FROM per WHERE nt > 0 AND nv > 0),
tkeys AS (SELECT DISTINCT row({PREDICTORS}) AS k FROM prepared WHERE split = 'test')
SELECT (SELECT count(*) FROM both_) AS n_tuples,
       (SELECT coalesce(sum(nt), 0) FROM both_) AS n_train_rows,
       (SELECT coalesce(sum(nv), 0) FROM both_) AS n_val_rows,
       (SELECT count(*) FROM tv SEMI JOIN tkeys ON tv.k = tkeys.k) AS n_test_shared
"""

SPLIT_FUNNEL_BY_LABEL_SQL = f"""
WITH {PREPARED_CTE},
raw AS (SELECT label, count(*) AS raw_rows FROM flow_train GROUP BY label),
d AS (SELECT label, count(*) AS deduped FROM dd GROUP BY label),
k AS (SELECT label, count(*) AS kept FROM kept GROUP BY label),
s AS (SELECT label, count(*) FILTER (WHERE split = 'train') AS train_rows,
             count(*) FILTER (WHERE split = 'val') AS val_rows FROM prepared
      WHERE split IN ('train', 'val') GROUP BY label)
SELECT CAST(raw.label AS INTEGER) AS label, raw.raw_rows,
       raw.raw_rows - coalesce(d.deduped, 0) AS duplicates_removed,
       coalesce(d.deduped, 0) - coalesce(k.kept, 0) AS twins_removed,
       coalesce(k.kept, 0) AS rows_kept, coalesce(s.train_rows, 0) AS train_rows,
       coalesce(s.val_rows, 0) AS val_rows
FROM raw LEFT JOIN d USING (label) LEFT JOIN k USING (label) LEFT JOIN s USING (label)
"""

__all__ = [n for n in dir() if n.endswith("_SQL")] + ["EDGE"]
