"""DuckDB SQL stating what the target encoding returns (see plans.models)."""

from leakguard.plans.flow_sql import PREPARED_CTE

OUT_OF_FOLD_TARGET_ENCODING_SQL = f"""
WITH {PREPARED_CTE},
folded AS (SELECT *, CASE WHEN split = 'train' THEN
                       ('0x' || substr(md5('42:fold:' || CAST(id AS VARCHAR)), 1, 8))::BIGINT % 5 END AS fold
           FROM prepared),
long AS (SELECT split, id, label, fold, 'proto' AS column_name, coalesce(proto, '__missing__') AS level FROM folded
         UNION ALL SELECT split, id, label, fold, 'service', coalesce(service, '__missing__') FROM folded
         UNION ALL SELECT split, id, label, fold, 'state', coalesce(state, '__missing__') FROM folded),
per AS (SELECT column_name, level, fold, sum(label) AS y, count(*) AS n FROM long WHERE split = 'train' GROUP BY ALL),
means AS (SELECT w.column_name, w.level, f.fold, sum(p.y) / sum(p.n) AS value
          FROM (SELECT DISTINCT column_name, level FROM per) w, (SELECT unnest([0, 1, 2, 3, 4, NULL]) AS fold) f
          JOIN per p ON p.column_name = w.column_name AND p.level = w.level AND p.fold IS DISTINCT FROM f.fold
          GROUP BY ALL),
general AS (SELECT f.fold, sum(p.label) / count(*) AS value
            FROM (SELECT unnest([0, 1, 2, 3, 4, NULL]) AS fold) f
            JOIN folded p ON p.split = 'train' AND p.fold IS DISTINCT FROM f.fold GROUP BY f.fold)
SELECT l.split, l.id, l.column_name, coalesce(m.value, g.value) AS value
FROM long l LEFT JOIN means m ON l.column_name = m.column_name AND l.level = m.level AND l.fold IS NOT DISTINCT FROM m.fold
LEFT JOIN general g ON l.fold IS NOT DISTINCT FROM g.fold
"""
