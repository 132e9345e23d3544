"""Text quality from a sparse ensemble of rules over text statistics.

A random forest is grown on labelled documents; every path from a root to a node
is a rule, a conjunction of conditions on statistics. Lasso logistic regression
gives most rules no weight. The rest become one Spark column expression.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.llm.storage import stored
from leakguard.llm.text_batches import LOWER, SPACES, chunks, mix, row_of, span_hashes, spans
from leakguard.llm.tree_rules import holds, paths_of
from leakguard.sources.tables import read_table

#: Labelled documents that the rules are fitted on, at most; picked by a hash of their id.
TRAINING_DOCUMENTS = 20_000
ACCEPT_SCORE = 0.7
TREES, TREE_DEPTH, LASSO = 20, 3, 0.001

STATISTICS = ["words", "word_bytes", "upper_share", "digit_share", "mark_share", "bar_share",
              "shout_share", "stop_share", "repeat_share", "distinct_share", "line_words"]


def _class(characters: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(characters)] = True
    return out


UPPER, LETTERS = _class(bytes(range(65, 91))), _class(bytes([*range(65, 91), *range(97, 123), *range(128, 256)]))
DIGITS, MARKS = _class(b"0123456789"), _class(b"#$%&*+/<=>@\\^_`{}~")


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        def count(members: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(members[chunk.data])])[chunk.offsets])

        starts, ends, first = spans(chunk, ~SPACES)
        rows, n = row_of(first), np.diff(first)
        words = span_hashes(LOWER[chunk.data], starts, ends)
        again = (words[1:] == words[:-1]) & (rows[1:] == rows[:-1])
        _, head = np.unique(words ^ mix(rows.astype(np.uint64) + np.uint64(1)), return_index=True)
        per_word, size = np.maximum(n, 1), np.maximum(np.diff(chunk.offsets), 1)
        values = [n, count(~SPACES) / per_word, count(UPPER) / np.maximum(count(LETTERS), 1),
                  count(DIGITS) / size, count(MARKS) / size, count(_class(b"|")) / per_word,
                  count(_class(b"!")) / per_word, count(_class(b".")) / per_word,
                  np.bincount(rows[1:][again], minlength=len(n)) / per_word,
                  np.bincount(rows[head], minlength=len(n)) / per_word, n / (count(_class(b"\n")) + 1)]
        yield pa.RecordBatch.from_arrays(
            [chunk.rows.column("doc_id"), *(pa.array(v.astype(float)) for v in values)], ["doc_id", *STATISTICS])


def text_statistics(docs: DataFrame) -> DataFrame:
    """Statistics of every whole text; all are 0 for a null or empty one."""
    return docs.select("doc_id", "text").mapInArrow(
        _statistics, "doc_id long, " + ", ".join(f"{s} double" for s in STATISTICS))


def rule_column(rule: tuple) -> Column:
    """1.0 where all conditions of the rule hold, else 0.0."""
    return F.when(holds(rule, lambda i: F.col(STATISTICS[i])), 1.0).otherwise(0.0)


def fit_score(labelled: DataFrame) -> Column:
    """Probability of label 1 as a column over the statistics, from rows with a 0/1 ``label``.

    With labels of one kind only, or none, the score is 1 unless all labels are 0.
    """
    sample = stored(labelled.where("label in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id")
                    .limit(TRAINING_DOCUMENTS).select(F.col("label").cast("double").alias("label"), *STATISTICS),
                    "labelled")
    seen = {row["label"] for row in sample.select("label").distinct().collect()}
    if len(seen) < 2:
        return F.lit(0.0 if seen == {0.0} else 1.0)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=TREE_DEPTH, seed=1).fit(
        sample.select("label", array_to_vector(F.array(*STATISTICS)).alias("features")))
    rules = list(dict.fromkeys(p.conditions for p in paths_of(forest.toDebugString) if p.conditions))
    weights = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, maxIter=60, standardization=False).fit(
        sample.select("label", array_to_vector(F.array(*map(rule_column, rules))).alias("features")))
    total = F.lit(float(weights.intercept))
    for rule, weight in zip(rules, weights.coefficients):
        if weight:
            total = total + rule_column(rule) * float(weight)
    return 1 / (1 + F.exp(-total))


def held_out() -> Column:
    """A quarter of all documents that nothing is learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document from 0 to 1 as ``labels.quality`` marks documents.

    Returns doc_id, held_out, score and predicted (1 from a score of 0.7), one row per input row.
    Only labels of documents that are not held out are learned from. Null and empty texts are
    scored by their statistics, which are all 0. Documents without an id are scored too; repeated
    ids are scored by their own text.
    """
    statistics = stored(text_statistics(docs), "statistics")
    marks = labels.select("doc_id", F.col("quality").alias("label")).where("label is not null")
    score = fit_score(statistics.where(~held_out()).join(marks, "doc_id"))
    return statistics.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), score.alias("score")) \
        .withColumn("predicted", (F.col("score") >= ACCEPT_SCORE).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
