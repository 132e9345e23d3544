"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space as Python's str.strip() sees it: Unicode
# white space (tabs, no-break spaces, ...) plus the separators U+001C..U+001F.
# Spark's trim() would only remove ASCII spaces.
EDGE_SPACE_PATTERN = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"

# A decimal number: optional sign, digits with an optional fraction, and an
# optional exponent. 'NaN', 'inf' and '1d' are not numbers.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# An integer: optional sign and digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def edge_strip(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; null stays null.

    Text that begins and ends with visible ASCII, as most does, is spared the slow pattern.
    """
    clean = F.ascii(c).between(33, 126) & F.ascii(F.substring(c, -1, 1)).between(33, 126)
    return F.when(clean, c).otherwise(F.regexp_replace(c, EDGE_SPACE_PATTERN, ""))


def normalize_category(c: Column) -> Column:
    """Strip edge white space and lowercase; inner characters and null are kept."""
    return F.lower(edge_strip(c))


def is_decimal_text(c: Column) -> Column:
    """True when the stripped text is a decimal number, false otherwise, null for null."""
    return edge_strip(c).rlike(DECIMAL_PATTERN)


def parse_decimal(c: Column) -> Column:
    """The stripped text as a double when it is a decimal number, else null."""
    stripped = edge_strip(c)
    return F.when(stripped.rlike(DECIMAL_PATTERN), stripped.try_cast("double"))
