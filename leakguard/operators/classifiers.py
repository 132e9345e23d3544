"""Classifiers trained on fitted features, saved together with the state that made the features.

A saved classifier is a folder with the state tables of its variant (see ``sources.state_store``) and
the trained model in ``model``. New rows are turned into features by that state, never refitted.
"""

from __future__ import annotations

from pyspark.ml import PredictionModel
from pyspark.ml.classification import (LogisticRegression, LogisticRegressionModel, RandomForestClassificationModel,
                                       RandomForestClassifier)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.operators import features as feat
from leakguard.operators import variants as var
from leakguard.session import materialize
from leakguard.sources.state_store import load_state, save_state

MODELS = {"linear": LogisticRegressionModel, "tree": RandomForestClassificationModel}
TREES, TREE_DEPTH, ITERATIONS = 20, 8, 30


def _vectors(variant: var.Variant, state: feat.FittedState, df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` and the variant's features of each cleaned row as one vector."""
    names = var.feature_list(variant, state)
    wide = var.transform(variant, state, df, keep)
    return wide.select(*keep, array_to_vector(F.array(*[F.col(feat.quoted(n)) for n in names])).alias("features"))


def train_classifier(variant: var.Variant, state: feat.FittedState, train: DataFrame, target: str, path: str,
                     seed: int) -> None:
    """Train the variant's model on all rows of ``train`` and write it below ``path`` with ``state``.

    Linear features get a logistic regression, tree features a random forest.
    """
    kinds = {"linear": LogisticRegression(labelCol=target, maxIter=ITERATIONS, regParam=1e-4),
             "tree": RandomForestClassifier(labelCol=target, numTrees=TREES, maxDepth=TREE_DEPTH, seed=seed)}
    model = kinds[variant.family].fit(materialize(_vectors(variant, state, train, [target])))   # read many times
    save_state(state, path, variant.name, seed, var.feature_list(variant, state))
    model.save(f"{path}/model")


def load_classifier(spark: SparkSession, path: str) -> tuple[var.Variant, feat.FittedState, PredictionModel]:
    """A saved classifier; state of another format version is refused."""
    state, meta = load_state(spark, path)
    variant = next(v for v in var.VARIANTS if v.name == meta["variant"])
    return variant, state, MODELS[variant.family].load(f"{path}/model")


def classify(spark: SparkSession, path: str, df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` and the score (probability of label 1) of each cleaned row by a saved classifier."""
    variant, state, model = load_classifier(spark, path)
    scored = model.transform(_vectors(variant, state, df, keep))
    return scored.select(*keep, F.get(vector_to_array("probability"), F.lit(1)).alias("score"))
