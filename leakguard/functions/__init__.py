"""Column-expression building blocks shared by the operators.

Everything here returns a :class:`pyspark.sql.Column` made of built-in
functions, so it stays inside whole-stage code generation.
"""

from leakguard.functions.text import (DECIMAL_PATTERN, edge_strip, is_decimal_text,
                                      normalize_category, parse_decimal)
from leakguard.functions.nulls import is_missing, nan_to_null, null_safe_equal
from leakguard.functions.hashing import seeded_hex, seeded_uniform

__all__ = [
    "DECIMAL_PATTERN", "edge_strip", "is_decimal_text", "normalize_category", "parse_decimal",
    "is_missing", "nan_to_null", "null_safe_equal", "seeded_hex", "seeded_uniform",
]
