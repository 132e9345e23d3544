"""DuckDB SQL stating what each evaluation job returns (see plans.evaluation).

The prior-sampling baseline draws u = first 8 hex digits of
md5('42:baseline:' || id) / 2^32 and predicts 1 when u is below the prior.
"""

from leakguard.plans.flow_sql import PREPARED_CTE

MAJORITY_BASELINE_SQL = """
WITH c AS (SELECT label, count(*) AS n FROM flow_train GROUP BY label),
m AS (SELECT coalesce((SELECT label FROM c ORDER BY n DESC, label LIMIT 1), 0) AS maj)
SELECT id, label, CAST(m.maj AS INTEGER) AS prediction, CAST(m.maj AS DOUBLE) AS score
FROM flow_test, m
"""

STRATIFIED_BASELINE_SQL = """
WITH p AS (SELECT CAST(count(*) FILTER (WHERE label = 1) AS DOUBLE) / count(*) AS prior FROM flow_train),
u AS (SELECT id, label, CAST(('0x' || substr(md5('42:baseline:' || CAST(id AS VARCHAR)), 1, 8)) AS BIGINT)
             / 4294967296.0 AS u FROM flow_test)
SELECT id, label, CAST(CASE WHEN u < p.prior THEN 1 ELSE 0 END AS INTEGER) AS prediction,
       CAST(CASE WHEN u < p.prior THEN 1 ELSE 0 END AS DOUBLE) AS score
FROM u, p
"""

_SCORED = """
    scored AS (SELECT DISTINCT s.model, s.flow_id, t.label, s.score
               FROM model_scores s JOIN flow_test t ON s.flow_id = t.id)"""


def _confusion(src: str, groups: str, pred: str) -> str:
    return f"""
    SELECT {groups},
      count(*) FILTER (WHERE label = 1 AND {pred} = 1) AS tp,
      count(*) FILTER (WHERE label = 0 AND {pred} = 1) AS fp,
      count(*) FILTER (WHERE label = 0 AND {pred} = 0) AS tn,
      count(*) FILTER (WHERE label = 1 AND {pred} = 0) AS fn,
      count(*) AS n_all
    FROM {src} GROUP BY {groups}"""


def _rates(src: str, groups: str) -> str:
    return f"""
    SELECT {groups}, tp, fp, tn, fn,
      CAST(tp + tn AS DOUBLE) / n_all AS accuracy,
      coalesce(CAST(tp AS DOUBLE) / nullif(tp + fp, 0), 0.0) AS precision,
      coalesce(CAST(tp AS DOUBLE) / nullif(tp + fn, 0), 0.0) AS recall,
      coalesce(CAST(2 * tp AS DOUBLE) / nullif(2 * tp + fp + fn, 0), 0.0) AS f1
    FROM {src}"""


def _ap(src: str, groups: str, group_cols: list[str]) -> str:
    on = " AND ".join(f"st.{g} = tot.{g}" for g in group_cols)
    return f"""
    steps AS (SELECT {groups}, score, count(*) AS n, count(*) FILTER (WHERE label = 1) AS pos
              FROM {src} GROUP BY {groups}, score),
    run AS (SELECT *, sum(n) OVER (PARTITION BY {groups} ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS cn,
                   sum(pos) OVER (PARTITION BY {groups} ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS cp
            FROM steps),
    tot AS (SELECT {groups}, sum(n) AS n_scored, sum(pos) AS n_positive FROM steps GROUP BY {groups}),
    ap AS (SELECT {', '.join('tot.' + g for g in group_cols)}, CAST(tot.n_scored AS BIGINT) AS n_scored,
                  CAST(tot.n_positive AS BIGINT) AS n_positive,
                  CASE WHEN tot.n_positive = 0 THEN 0.0
                       ELSE sum(CAST(st.pos AS DOUBLE) / tot.n_positive * CAST(st.cp AS DOUBLE) / st.cn) END
                    AS average_precision
           FROM run st JOIN tot ON {on}
           GROUP BY {', '.join('tot.' + g for g in group_cols)}, tot.n_scored, tot.n_positive)"""


CONFUSION_METRICS_SQL = f"""
WITH {_SCORED},
p AS (SELECT *, CASE WHEN score >= 0.5 THEN 1 ELSE 0 END AS prediction FROM scored),
c AS ({_confusion('p', 'model', 'prediction')})
{_rates('c', 'model')}
"""

AVERAGE_PRECISION_SQL = f"""
WITH {_SCORED}, {_ap('scored', 'model', ['model'])}
SELECT model, n_scored, n_positive, average_precision FROM ap
"""

MODEL_VS_BASELINE_SQL = f"""
WITH {PREPARED_CTE}, {_SCORED},
tc AS (SELECT label, count(*) AS n FROM prepared WHERE split = 'train' GROUP BY label),
maj AS (SELECT coalesce((SELECT label FROM tc ORDER BY n DESC, label LIMIT 1), 0) AS m),
both_ AS (SELECT model, 'model' AS kind, label, score FROM scored
          UNION ALL SELECT model, 'baseline', label, CAST(maj.m AS DOUBLE) FROM scored, maj),
p AS (SELECT *, CASE WHEN score >= 0.5 THEN 1 ELSE 0 END AS prediction FROM both_),
c AS ({_confusion('p', 'model, kind', 'prediction')}),
r AS ({_rates('c', 'model, kind')}),
{_ap('both_', 'model, kind', ['model', 'kind'])}
SELECT m.model, m.f1, b.f1 AS baseline_f1, am.average_precision, ab.average_precision AS baseline_ap,
       (m.f1 > b.f1 AND am.average_precision > ab.average_precision) AS beats
FROM r m JOIN r b ON m.model = b.model AND m.kind = 'model' AND b.kind = 'baseline'
JOIN ap am ON am.model = m.model AND am.kind = 'model'
JOIN ap ab ON ab.model = m.model AND ab.kind = 'baseline'
"""

BASELINE_REPORT_SQL = f"""
WITH {PREPARED_CTE},
tc AS (SELECT label, count(*) AS n FROM prepared WHERE split = 'train' GROUP BY label),
maj AS (SELECT coalesce((SELECT label FROM tc ORDER BY n DESC, label LIMIT 1), 0) AS m),
pri AS (SELECT CAST(coalesce(sum(n) FILTER (WHERE label = 1), 0) AS DOUBLE) / sum(n) AS prior FROM tc),
rows_ AS (SELECT id, label, split,
                 CAST(('0x' || substr(md5('42:baseline:' || CAST(id AS VARCHAR)), 1, 8)) AS BIGINT)
                   / 4294967296.0 AS u
          FROM prepared WHERE split IN ('val', 'test')),
preds AS (SELECT 'most_frequent' AS strategy, split, label, maj.m AS prediction, CAST(maj.m AS DOUBLE) AS score
          FROM rows_, maj
          UNION ALL
          SELECT 'stratified', split, label, CASE WHEN u < pri.prior THEN 1 ELSE 0 END,
                 CASE WHEN u < pri.prior THEN 1.0 ELSE 0.0 END FROM rows_, pri),
c AS ({_confusion('preds', 'strategy, split', 'prediction')}),
r AS ({_rates('c', 'strategy, split')}),
{_ap('preds', 'strategy, split', ['strategy', 'split'])}
SELECT r.strategy, r.split, round(accuracy, 4) AS accuracy, round(precision, 4) AS precision,
       round(recall, 4) AS recall, round(f1, 4) AS f1, round(average_precision, 4) AS pr_auc
FROM r JOIN ap ON r.strategy = ap.strategy AND r.split = ap.split
"""
