"""Column roles: which column is the target, which are dropped, categorical,
leaking, zero-filled, coerced to numbers or clamped.

Operators never name dataset columns themselves; they take a :class:`Roles`
object. ``FLOW_ROLES`` holds the roles of the labelled network-flow tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

_NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                  T.DoubleType, T.DecimalType)


@dataclass(frozen=True)
class Roles:
    """Roles of the columns of one labelled table.

    ``dropped`` columns are never features; ``leak`` columns stay in the data
    and are left out of the features unless a variant asks for them.
    """

    id: str = "id"
    target: str = "label"
    dropped: tuple[str, ...] = ("id",)
    categorical: tuple[str, ...] = ()
    leak: tuple[str, ...] = ()
    zero_fill: tuple[str, ...] = ()
    coerce_numeric: tuple[str, ...] = ()
    clamp_to_one: tuple[str, ...] = ()
    family: str | None = None

    # -- column lists derived from a schema -------------------------------------------------
    def dedup_key(self, columns: list[str]) -> list[str]:
        """Columns that define a duplicate: every column but the row id (label included)."""
        return [c for c in columns if c != self.id]

    def predictors(self, columns: list[str]) -> list[str]:
        """Model inputs in table order: all columns but dropped ones and the target."""
        excluded = set(self.dropped) | {self.target}
        return [c for c in columns if c not in excluded]

    def numeric(self, columns: list[str], include_leak: bool = False) -> list[str]:
        """Numeric predictors in table order: whatever is left after the categoricals."""
        excluded = set(self.dropped) | {self.target} | set(self.categorical)
        if not include_leak:
            excluded |= set(self.leak)
        return [c for c in columns if c not in excluded]

    def categoricals(self, columns: list[str]) -> list[str]:
        """Categorical predictors in configured order, skipping absent ones."""
        present = set(columns)
        return [c for c in self.categorical if c in present]

    def role_of(self, column: str) -> str:
        if column == self.target:
            return "target"
        if column in self.dropped:
            return "dropped"
        if column in self.categorical:
            return "categorical"
        if column in self.leak:
            return "leak"
        return "numeric"

    def check_numeric_types(self, schema: T.StructType, include_leak: bool = True) -> None:
        """Raise when a column that would become a numeric feature is not numeric.

        Coerced columns are exempt: cleaning turns them into doubles.
        """
        names = self.numeric(schema.fieldNames(), include_leak)
        for field in schema.fields:
            if field.name in names and field.name not in self.coerce_numeric:
                if not isinstance(field.dataType, _NUMERIC_TYPES):
                    raise TypeError(
                        f"column {field.name!r} would be a numeric feature but has type "
                        f"{field.dataType.simpleString()}; give it a role")


# Roles of the labelled network-flow tables: label is the target (1 = attack),
# id and attack_cat are dropped, the time-to-live columns leak the label, and
# the FTP/HTTP counters are zero-filled because missing means "did not happen".
FLOW_ROLES = Roles(
    id="id",
    target="label",
    dropped=("id", "attack_cat"),
    categorical=("proto", "service", "state"),
    leak=("sttl", "dttl", "ct_state_ttl"),
    zero_fill=("ct_flw_http_mthd", "is_ftp_login", "ct_ftp_cmd"),
    coerce_numeric=("ct_ftp_cmd",),
    clamp_to_one=("is_ftp_login",),
    family="attack_cat",
)

# Seed and validation fraction used by the flow preparation jobs.
DEFAULT_SEED = 42
DEFAULT_VAL_FRACTION = 0.2
