"""The declared schema of a flow table, as delivered in CSV exports."""

from pyspark.sql import types as T

_L, _D, _S, _I = T.LongType(), T.DoubleType(), T.StringType(), T.IntegerType()

# The 45 columns of a flow export, in order, with their types.
FLOW_SCHEMA = T.StructType([T.StructField(name, kind, True) for name, kind in [
    ("id", _L), ("dur", _D), ("proto", _S), ("service", _S), ("state", _S), ("spkts", _L),
    ("dpkts", _L), ("sbytes", _L), ("dbytes", _L), ("rate", _D), ("sttl", _L), ("dttl", _L),
    ("sload", _D), ("dload", _D), ("sloss", _L), ("dloss", _L), ("sinpkt", _D), ("dinpkt", _D),
    ("sjit", _D), ("djit", _D), ("swin", _L), ("stcpb", _L), ("dtcpb", _L), ("dwin", _L),
    ("tcprtt", _D), ("synack", _D), ("ackdat", _D), ("smean", _L), ("dmean", _L),
    ("trans_depth", _L), ("response_body_len", _L), ("ct_srv_src", _L), ("ct_state_ttl", _L),
    ("ct_dst_ltm", _L), ("ct_src_dport_ltm", _L), ("ct_dst_sport_ltm", _L),
    ("ct_dst_src_ltm", _L), ("is_ftp_login", _I), ("ct_ftp_cmd", _S), ("ct_flw_http_mthd", _L),
    ("ct_src_ltm", _L), ("ct_srv_dst", _L), ("is_sm_ips_ports", _I), ("attack_cat", _S),
    ("label", _I),
]])

# Field texts read as missing, compared case-sensitively: the tokens pandas'
# CSV reader treats as NA by default.
NULL_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
               "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")
