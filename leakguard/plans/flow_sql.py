"""DuckDB SQL building blocks for the flow tables.

These state, in plain SQL over the tables registered as views, what several
flow jobs compute. They are used to check the Spark jobs against an
independent engine. Column lists are the flow table's columns in table order.
"""

# The 42 model predictors of the flow tables, in table order.
PREDICTORS = (
    "dur, proto, service, state, spkts, dpkts, sbytes, dbytes, rate, sttl, dttl, sload, "
    "dload, sloss, dloss, sinpkt, dinpkt, sjit, djit, swin, stcpb, dtcpb, dwin, tcprtt, "
    "synack, ackdat, smean, dmean, trans_depth, response_body_len, ct_srv_src, "
    "ct_state_ttl, ct_dst_ltm, ct_src_dport_ltm, ct_dst_sport_ltm, ct_dst_src_ltm, "
    "is_ftp_login, ct_ftp_cmd, ct_flw_http_mthd, ct_src_ltm, ct_srv_dst, is_sm_ips_ports"
)

# The 44 columns that define a duplicate row: every column but id.
DEDUP_KEY = PREDICTORS + ", attack_cat, label"

# The 36 numeric predictors without the leak columns, in table order.
NUMERIC = (
    "dur, spkts, dpkts, sbytes, dbytes, rate, sload, dload, sloss, dloss, sinpkt, dinpkt, "
    "sjit, djit, swin, stcpb, dtcpb, dwin, tcprtt, synack, ackdat, smean, dmean, "
    "trans_depth, response_body_len, ct_srv_src, ct_dst_ltm, ct_src_dport_ltm, "
    "ct_dst_sport_ltm, ct_dst_src_ltm, is_ftp_login, ct_ftp_cmd, ct_flw_http_mthd, "
    "ct_src_ltm, ct_srv_dst, is_sm_ips_ports"
)

# Leading or trailing white space as Python's str.strip() sees it, in RE2 syntax.
EDGE = (r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
        r"\x{202f}\x{205f}\x{3000}]")

# A decimal number: optional sign, digits, optional fraction and exponent.
DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{EDGE}+|{EDGE}+$', '', 'g')"


def parse_decimal(x: str) -> str:
    s = strip(x)
    return f"CASE WHEN regexp_full_match({s}, '{DECIMAL}') THEN TRY_CAST({s} AS DOUBLE) END"


def is_nan(x: str) -> str:
    # NaN is whatever is neither finite nor infinite; isnan() misses some stored NaN patterns.
    return f"(NOT isfinite({x}) AND NOT isinf({x}))"


def nan_null(x: str) -> str:
    return f"CASE WHEN {is_nan(x)} THEN NULL ELSE {x} END AS {x}"


_DOUBLES = ["dur", "rate", "sload", "dload", "sinpkt", "dinpkt", "sjit", "djit", "tcprtt",
            "synack", "ackdat"]


def clean(table: str) -> str:
    """The cleaned rows of a raw flow table, all 45 columns in table order."""
    replaced = [nan_null(c) for c in _DOUBLES] + [
        f"lower({strip(c)}) AS {c}" for c in ("proto", "service", "state")] + [
        f"coalesce({parse_decimal('ct_ftp_cmd')}, 0) AS ct_ftp_cmd",
        "coalesce(ct_flw_http_mthd, 0) AS ct_flw_http_mthd",
        "CAST(CASE WHEN is_ftp_login IS NULL THEN 0 WHEN is_ftp_login > 1 THEN 1 "
        "ELSE is_ftp_login END AS INTEGER) AS is_ftp_login"]
    return f"SELECT * REPLACE ({', '.join(replaced)}) FROM {table}"


def quota_split(rows: str) -> str:
    """Rows (id, label, ...) of CTE ``rows`` with split 'val' or 'train' by exact
    class quotas (seed 42, fraction 0.2), ordered by md5('42:' || id), then id."""
    return f"""
    qr AS (SELECT *, md5('42:' || CAST(id AS VARCHAR)) AS h FROM {rows}),
    qc AS (SELECT label, count(*) AS n FROM qr GROUP BY label),
    qt AS (SELECT sum(n) AS n, CAST(ceil(sum(n) * 0.2) AS BIGINT) AS nv FROM qc),
    q0 AS (SELECT qc.label, (qt.nv * qc.n) // qt.n AS base, (qt.nv * qc.n) % qt.n AS rem,
                  qt.nv FROM qc, qt),
    q1 AS (SELECT *, row_number() OVER (ORDER BY rem DESC, label) AS rk,
                  nv - sum(base) OVER () AS leftover FROM q0),
    qq AS (SELECT label, base + CASE WHEN rk <= leftover THEN 1 ELSE 0 END AS quota FROM q1),
    qo AS (SELECT qr.*, row_number() OVER (PARTITION BY qr.label ORDER BY h, id) AS rn FROM qr),
    split_rows AS (SELECT qo.* EXCLUDE (h, rn), CASE WHEN rn <= quota THEN 'val' ELSE 'train' END
                   AS split FROM qo JOIN qq USING (label))"""


# Prepared splits: cleaned, de-duplicated train without test twins, split by
# quota, plus every cleaned test row. Defines CTE ``prepared``.
PREPARED_CTE = f"""
    ct AS ({clean('flow_train')}),
    cs AS ({clean('flow_test')}),
    dd AS (SELECT min(id) AS id, {DEDUP_KEY} FROM ct GROUP BY {DEDUP_KEY}),
    tk AS (SELECT DISTINCT row({PREDICTORS}) AS k FROM cs),
    kept AS (SELECT dd.* FROM dd ANTI JOIN tk ON row({PREDICTORS}) = tk.k),
    {quota_split('kept')},
    prepared AS (
      SELECT id, split, label, attack_cat, {PREDICTORS} FROM split_rows
      UNION ALL
      SELECT id, 'test' AS split, label, attack_cat, {PREDICTORS} FROM cs)"""
