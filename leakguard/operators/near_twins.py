"""Rows of one table that nearly equal rows of another.

Two numbers are close when they differ by at most a twentieth of the larger one, so their logarithms
lie within a fixed distance. Rows are dealt to cells of a grid over the logarithms of a few columns; the
cells are twice that distance wide, so a close row lies in one of at most two cells per column.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakguard.functions.nulls import null_safe_equal
from leakguard.session import materialize

#: Two numbers are close when this many times their difference is at most the larger.
CLOSENESS = 20
GRID_COLUMNS = 4


def close(a: Column, b: Column) -> Column:
    """Whether two numbers are close; null is close to null only."""
    near = CLOSENESS * F.abs(a - b) <= F.greatest(F.abs(a), F.abs(b))
    return a.eqNullSafe(b) | F.coalesce(near, F.lit(False))


def _cell(value: Column, factor: float = 1.0) -> Column:
    """A number's cell, with its size multiplied by ``factor``: sign and place of the logarithm."""
    width = -2.001 * math.log(1 - 1 / CLOSENESS)
    place = F.floor((F.log(F.abs(value)) + math.log(factor)) / width)
    return F.when(value.isNull(), "null").when(value == 0, "0").otherwise(F.concat(F.signum(value).cast("int"), F.lit(":"), place))


def _both_cells(value: Column) -> Column:
    """The cells that hold every number close to ``value``."""
    reach = (1 - 1 / CLOSENESS) * (1 - 1e-9)
    return F.array_distinct(F.array(_cell(value, reach), _cell(value, 1 / reach)))


def near_twins(left: DataFrame, right: DataFrame, numeric: list[str], categorical: list[str], id_col: str) -> DataFrame:
    """Rows of ``left`` that some row of ``right`` nearly equals: the id and n_right_rows, the number of such rows.

    Values of ``categorical`` must be equal (null equals null), those of ``numeric`` close. Both tables are
    first reduced to distinct rows with their counts, so repeated flows are compared once. The grid lies
    over the columns with the most cells; every pair in a cell is then compared on all columns. A row of
    ``right`` is looked for in up to sixteen cells by its number alone; its values only go to cells that
    hold rows of ``left``.
    """
    columns = [*categorical, *numeric]

    def plain(df: DataFrame) -> DataFrame:
        return df.select(id_col, *categorical, *[F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c)
                                                 for c in numeric])

    rows = plain(left)
    ours = materialize(rows.select(*columns).distinct())
    theirs = materialize(plain(right).groupBy(*columns).agg(F.count("*").alias("__n"))
                         .withColumn("__row", F.monotonically_increasing_id()))
    spread = ours.agg(*[F.approx_count_distinct(_cell(F.col(c))).alias(c) for c in numeric]).first()
    grid = sorted(numeric, key=lambda c: -spread[c])[:GRID_COLUMNS]

    kinds = [F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("")) for c in categorical]
    ours = ours.withColumn("__cell", F.concat_ws("|", *kinds, *[_cell(F.col(c)) for c in grid]))
    places = theirs.select("__row", *grid, F.concat_ws("|", *kinds).alias("__cell"))
    for c in grid:   # at most two cells for each column, so sixteen for a row
        places = places.withColumn("__place", F.explode(_both_cells(F.col(c)))).withColumn("__cell", F.concat_ws("|", "__cell", "__place"))
    shared = places.select("__row", "__cell").join(ours.select("__cell").distinct(), "__cell", "left_semi")
    theirs = theirs.join(shared, "__row").select("__cell", "__n", *[F.col(c).alias(f"{c}__r") for c in columns])
    alike = reduce(and_, [F.col(c).eqNullSafe(F.col(f"{c}__r")) for c in categorical]
                   + [close(F.col(c), F.col(f"{c}__r")) for c in numeric])
    found = ours.join(theirs, "__cell").where(alike).groupBy(*columns).agg(F.sum("__n").alias("n_right_rows"))
    found = found.select("n_right_rows", *[F.col(c).alias(f"{c}__f") for c in columns])
    return rows.join(found, null_safe_equal(rows, found, columns, [f"{c}__f" for c in columns])).select(id_col, "n_right_rows")
