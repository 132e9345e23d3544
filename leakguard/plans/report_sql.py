"""DuckDB SQL stating what the profile report holds (see plans.report)."""

from leakguard.plans.leakage_sql import THRESHOLD_SWEEP_SQL, TOP_VALUES_BY_CLASS_SQL
from leakguard.plans.profiling_sql import (CATEGORY_DRIFT_SQL, CATEGORY_LEVELS_SQL, CLASS_BALANCE_SQL, DUPLICATE_PROFILE_SQL,
                                           MISSING_PROFILE_SQL, SPLIT_OVERLAP_SQL, TABLE_SHAPE_SQL, TEXT_COLUMN_AUDIT_SQL)


def _part(section: str, source: str, item: str, value: str, origin: str = "origin") -> str:
    return (f"SELECT '{section}' AS section, {origin} AS origin, CAST({item} AS VARCHAR) AS item, "
            f"CAST({value} AS DOUBLE) AS value FROM ({source})")


_ONLY_HERE = f"""
SELECT o.origin, c.column_name, count(d.level) AS n FROM (VALUES ('train'), ('test')) o(origin)
CROSS JOIN (VALUES ('proto'), ('service'), ('state')) c(column_name)
LEFT JOIN ({CATEGORY_DRIFT_SQL}) d ON d.column_name = c.column_name AND d.side = o.origin || '_only' GROUP BY ALL"""

PROFILE_RAW_TABLES_SQL = " UNION ALL ".join([
    _part("shape", TABLE_SHAPE_SQL, "'n_rows'", "n_rows"),
    _part("shape", TABLE_SHAPE_SQL, "'n_columns'", "n_columns"),
    _part("balance", CLASS_BALANCE_SQL, "label", "n"),
    _part("text", TEXT_COLUMN_AUDIT_SQL, "column_name", "n_text"),
    _part("missing", MISSING_PROFILE_SQL, "column_name", "n_missing"),
    _part("duplicates", DUPLICATE_PROFILE_SQL, "'n_surplus'", "n_surplus"),
    _part("levels", CATEGORY_LEVELS_SQL, "column_name", "n_levels"),
    _part("only_here", _ONLY_HERE, "column_name", "n"),
    _part("overlap", SPLIT_OVERLAP_SQL, "'n_overlap'", "n_overlap", "'train'"),
    _part("top_values", TOP_VALUES_BY_CLASS_SQL, "label || ':' || value", "n", "'train'"),
    _part("threshold", THRESHOLD_SWEEP_SQL, "threshold", "accuracy", "'train'"),
])
