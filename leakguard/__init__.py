"""leakguard: leakage-aware preparation of labelled tables on Apache Spark.

The library turns raw labelled tables into model-ready data. It checks and
profiles inputs, applies constant cleaning rules, removes duplicate rows and
training rows that also occur in the hold-out, makes exact, repeatable
stratified splits, fits imputers, scalers and encoders on training rows only,
and scores trivial baselines so that real models have a floor to beat.

Every operator is a function from DataFrames to DataFrames built on Spark's
DataFrame API. Column roles are configuration (:class:`leakguard.roles.Roles`),
so the operators work on any table with a binary label.
"""

from leakguard.roles import FLOW_ROLES, Roles

__all__ = ["FLOW_ROLES", "Roles"]
__version__ = "0.1.0"
