"""Paths of fitted tree ensembles as conditions on numbered features."""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Path(NamedTuple):
    """Conditions (feature, comparison, bound) from a root to a node; ``value`` only at leaves,
    times the weight of the tree."""

    conditions: tuple[tuple[int, str, float], ...]
    value: float | None


def paths_of(ensemble: str) -> list[Path]:
    """Read all paths from the printed form (``toDebugString``) of an ensemble."""
    out, stack, weight = [], [], 1.0
    for line in ensemble.splitlines():
        if found := re.search(r"Tree \d+ \(weight (\S+)\)", line):
            stack, weight = [], float(found[1])
        elif found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            stack = [x for x in stack if x[0] < len(found[1])]
            stack.append((len(found[1]), (int(found[2]), found[3], float(found[4]))))
            out.append(Path(tuple(c for _, c in stack), None))
        elif found := re.match(r"( *)Predict: (\S+)", line):
            stack = [x for x in stack if x[0] < len(found[1])]
            out.append(Path(tuple(c for _, c in stack), weight * float(found[2])))
    return out


def holds(conditions: tuple, value_of: Callable[[int], Column]) -> Column:
    """Whether all conditions hold, with ``value_of`` giving each feature's column."""
    out = F.lit(True)
    for feature, comparison, bound in conditions:
        value = value_of(feature)
        out = out & (value <= bound if comparison == "<=" else value > bound)
    return out
