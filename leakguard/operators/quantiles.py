"""Exact and approximate quantiles of many columns at once.

Spark's exact ``percentile`` keeps every distinct value of a column in one
task. ``exact_ranks`` needs only those near the wanted ranks: an approximate
sketch (bounded memory per task) gives an interval of values around each rank,
then one pass counts the distinct values inside the intervals one by one and
everything between them as a whole. Running sums of these counts give the exact
rank of each value. Equal values collapse before the shuffle, so a heavily
repeated value costs one row. Ranks that the sketch missed are looked for again
in wider intervals. Only one value per wanted rank reaches the driver.

Quantiles use linear interpolation at position ``(n - 1) * p`` over the
ascending non-null values, NumPy's default rule and that of Spark's
``percentile``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

Intervals = list[tuple[float, float]]


def numeric_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """The columns as doubles with NaN as null."""
    return df.select(*[F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c)
                       for c in columns])


def non_null_counts(vals: DataFrame, columns: list[str]) -> tuple[dict[str, int], int]:
    row = vals.agg(F.count(F.lit(1)).alias("__all"),
                   *[F.count(c).alias(f"n{i}") for i, c in enumerate(columns)]).collect()[0]
    return {c: row[f"n{i}"] for i, c in enumerate(columns)}, row["__all"]


def _around(ranks: list[int], n: int, margin: float) -> Intervals:
    """Disjoint ranges of quantile probabilities that hold each rank with room on both sides."""
    out: Intervals = []
    for k in ranks:
        low, high = max(0.0, (k - 1) / n - margin), min(1.0, (k + 2) / n + margin)
        if out and low <= out[-1][1]:
            low = out.pop()[0]
        out.append((low, high))
    return out


def _intervals(vals: DataFrame, ranks: dict[str, list[int]], counts: dict[str, int],
               margin: float, accuracy: int) -> dict[str, Intervals]:
    """Ascending, disjoint intervals of values that should hold the wanted ranks, from one sketch pass."""
    probes = {c: _around(wanted, counts[c], margin) for c, wanted in ranks.items()}
    row = vals.agg(*[F.percentile_approx(c, [p for pair in pairs for p in pair], accuracy).alias(f"q{i}")
                     for i, (c, pairs) in enumerate(probes.items())]).collect()[0]
    out: dict[str, Intervals] = {}
    for i, (c, pairs) in enumerate(probes.items()):
        out[c] = []
        for (p, q), low, high in zip(pairs, row[f"q{i}"][::2], row[f"q{i}"][1::2]):
            low, high = -math.inf if p == 0 else low, math.inf if q == 1 else high
            if out[c] and low <= out[c][-1][1]:
                low = out[c].pop()[0]
            out[c].append((low, high))
    return out


def _ranked(vals: DataFrame, ranks: dict[str, list[int]],
            intervals: dict[str, Intervals]) -> dict[str, dict[int, float]]:
    """The value at each rank that lies inside an interval of its column."""
    columns = list(ranks)
    most = max(len(intervals[c]) for c in columns)
    # NaN sorts above every value, so padded bounds are never reached
    padded = [intervals[c] + [(math.nan, math.nan)] * (most - len(intervals[c])) for c in columns]
    bounds = [[F.array(*[F.lit(pairs[t][side]) for pairs in padded]) for side in (0, 1)] for t in range(most)]
    stacked = F.stack(F.lit(len(columns)), *[x for i, c in enumerate(columns) for x in (F.lit(i), F.col(c))])
    long = vals.select(stacked.alias("column", "value")).where(F.col("value").isNotNull())
    region = F.lit(0)   # odd inside an interval, even between two
    for low, high in bounds:
        region = (region + (F.col("value") >= F.get(low, F.col("column"))).cast("int")
                  + (F.col("value") > F.get(high, F.col("column"))).cast("int"))
    counted = (long.withColumn("region", region)
               .groupBy("column", "region", F.when(F.col("region") % 2 == 1, F.col("value")).alias("value"))
               .agg(F.count(F.lit(1)).alias("n")))
    upto = Window.partitionBy("column").orderBy("region", "value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    # One small row per wanted rank (columns x ranks), matched to the value whose running count covers it.
    wanted = vals.sparkSession.createDataFrame(
        [(i, k) for i, c in enumerate(columns) for k in ranks[c]], "column int, k long")
    hits = (counted.withColumn("upto", F.sum("n").over(upto)).where(F.col("region") % 2 == 1)
            .join(F.broadcast(wanted), "column")
            .where((F.col("upto") - F.col("n") <= F.col("k")) & (F.col("k") < F.col("upto"))))
    out: dict[str, dict[int, float]] = {c: {} for c in columns}
    for r in hits.select("column", "k", "value").collect():
        out[columns[r["column"]]][r["k"]] = r["value"]
    return out


def exact_ranks(vals: DataFrame, ranks: dict[str, list[int]], counts: dict[str, int],
                accuracy: int = 10_000) -> dict[str, dict[int, float]]:
    """The value at each wanted 0-based rank of each column's ascending non-null values."""
    out: dict[str, dict[int, float]] = {c: {} for c in ranks}
    margin = 4 / accuracy
    while True:
        missing = {c: sorted({k for k in wanted if 0 <= k < counts[c]} - out[c].keys())
                   for c, wanted in ranks.items()}
        missing = {c: wanted for c, wanted in missing.items() if wanted}
        if not missing:
            return out
        for c, found in _ranked(vals, missing, _intervals(vals, missing, counts, margin, accuracy)).items():
            out[c].update(found)
        margin *= 8   # at 1 an interval holds every value


def interpolate(values: dict[int, float], n: int, p: float) -> float:
    """Linear interpolation at position (n - 1) * p from exact rank values."""
    pos = (n - 1) * p
    lo, hi = math.floor(pos), math.ceil(pos)
    a, b = values[lo], values[hi]
    if lo == hi or a == b:
        return a
    return a + (b - a) * (pos - lo)


def quantile_ranks(n: int, p: float) -> list[int]:
    pos = (n - 1) * p
    return sorted({math.floor(pos), math.ceil(pos)})


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float],
                    accuracy: int = 10_000) -> dict[str, dict]:
    """``{column: {"n": non-null count, "values": {p: quantile}}}`` for every
    column with at least one non-null value. NaN counts as missing."""
    if not columns:
        return {}
    vals = numeric_values(df, columns)
    counts, _ = non_null_counts(vals, columns)
    some = [c for c in columns if counts[c]]
    got = exact_ranks(vals, {c: [k for p in probs for k in quantile_ranks(counts[c], p)] for c in some},
                      counts, accuracy)
    return {c: {"n": counts[c], "values": {p: interpolate(got[c], counts[c], p) for p in probs}}
            for c in some}


def median_filled_quantiles(df: DataFrame, columns: list[str], probs: list[float],
                            accuracy: int = 10_000) -> dict[str, dict]:
    """Median of the non-null values and quantiles of the values after filling
    nulls with that median.

    One exact selection over the non-null values gives both: with m filled
    nulls, rank k of the filled values is the non-null value at rank k if that
    is below the median, the non-null value at rank k - m if that is above it,
    and the median otherwise.
    """
    if not columns:
        return {}
    vals = numeric_values(df, columns)
    counts, total = non_null_counts(vals, columns)
    ranks = {c: quantile_ranks(n, 0.5) + [k - filled for p in probs for k in quantile_ranks(total, p)
                                          for filled in (0, total - n)]
             for c, n in counts.items() if n}
    got = exact_ranks(vals, ranks, counts, accuracy)
    out = {}
    for c in ranks:
        n, m, values = counts[c], total - counts[c], got[c]
        median = interpolate(values, n, 0.5)

        def filled_at(k: int) -> float:
            if values.get(k, median) < median:
                return values[k]
            return max(values.get(k - m, median), median)

        out[c] = {"n": n, "median": median, "values": {
            p: interpolate({k: filled_at(k) for k in quantile_ranks(total, p)}, total, p) for p in probs}}
    return out


def approx_quantiles(df: DataFrame, columns: list[str], probs: list[float],
                     accuracy: int = 10000) -> DataFrame:
    """(column_name, n, q0, q1, ...) from one sketch pass: each reported value is
    a value of the column whose rank is within n / accuracy of p * n."""
    vals = numeric_values(df, columns)
    one = vals.agg(*[F.count(c).alias(f"n{i}") for i, c in enumerate(columns)],
                   *[F.percentile_approx(c, probs, accuracy).alias(f"q{i}")
                     for i, c in enumerate(columns)])
    stacked = F.stack(F.lit(len(columns)), *[
        x for i, c in enumerate(columns) for x in (F.lit(c), F.col(f"n{i}"), F.col(f"q{i}"))])
    out = one.select(stacked.alias("column_name", "n", "q")).where(F.col("n") > 0)
    return out.select("column_name", "n", *[F.col("q")[i].alias(f"q{i}") for i in range(len(probs))])
