"""Cleaning of a document table and its packing into training sequences.

Each stage takes what the one before it kept. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcraft.llm.common import documents, small_or_plain
from tillcraft.llm.components import written
from tillcraft.llm.contamination import find_contained
from tillcraft.llm.packing import pack_documents
from tillcraft.llm.secret_scan import redact_live_secrets
from tillcraft.llm.similarity import join_similar
from tillcraft.llm.tokens import tokenizer_dir
from tillcraft.llm.toxicity import score_toxicity, train_toxicity_model
from tillcraft.sources import read_table


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` less the ids in ``rejected``; rows with a null id stay."""
    return docs.join(small_or_plain(rejected.select("doc_id").distinct()), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents less likely toxic than not, by a model of the labelled ones."""
    model = train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return without(docs, written(score_toxicity(docs, model).where("score >= 0.5"), "toxic"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each component of near copies, the document with the smallest id."""
    return without(docs, written(join_similar(docs).where("doc_id != component_id"), "copies"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return without(docs, written(find_contained(docs, read_table(spark, sf_dir, "benchmark")), "contained"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with live-looking secrets taken out of their texts."""
    return redact_live_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 1024, one row per piece."""
    return pack_documents(docs, tokenizer_dir())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is a table the next one reads."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
