"""Preparation of a text corpus for training: five stages from raw documents to packed windows.

Each stage takes (spark, docs, folder), where ``folder`` holds the benchmark and labels tables,
and works on all documents the stage before it kept. The first four return the columns of docs;
the last returns the packed pieces. A document that a stage removes is removed with all rows of its
doc_id; rows without a doc_id are kept. Extra columns stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.llm.decontamination import find_passages, is_contaminated
from leakguard.llm.line_dedup import drop_repeated_lines
from leakguard.llm.near_duplicates import near_duplicate_groups
from leakguard.llm.packing import pack_documents, tokenizer_file
from leakguard.llm.quality import score_quality
from leakguard.llm.storage import stored
from leakguard.sources.tables import read_table


def _without(docs: DataFrame, removed: DataFrame) -> DataFrame:
    return docs.join(removed.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def quality_filter(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that the quality rules reject."""
    scores = score_quality(docs, read_table(spark, folder, "labels"))
    return _without(docs, scores.where("predicted = 0"))


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that an earlier document holds; n_chars follows the text."""
    out = drop_repeated_lines(docs)
    kept = {"text": F.col("text"), "n_chars": F.length("text").cast("long").alias("n_chars")}
    return out.select(*[kept.get(c, F.col("rest")[c].alias(c)) for c in docs.columns])


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each near-duplicate group."""
    return _without(docs, near_duplicate_groups(docs).where("not kept"))


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that benchmark items contaminate."""
    return _without(docs, find_passages(docs, read_table(spark, folder, "benchmark")).where(is_contaminated()))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into training windows."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality classifier", quality_filter),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("benchmark decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``folder``/documents; each result is stored before the next stage reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
