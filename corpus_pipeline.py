"""From raw documents to token sequences: a pipeline of five stages.

Each stage is a function of ``(spark, docs, data_dir)`` that works on all rows its predecessor kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wordmill.llm.mixing import mix_documents
from wordmill.llm.near_duplicates import drop_near_duplicates
from wordmill.llm.packing import pack_documents
from wordmill.llm.quality import drop_rejected
from wordmill.llm.secret_scan import mask_secrets
from wordmill.llm.tables import materialise, read_table
from wordmill.session import ship_package


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop what the quality rules reject."""
    return drop_rejected(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    ship_package(spark)
    return drop_near_duplicates(docs)


def secrets_masked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets by their kind."""
    ship_package(spark)
    return mask_secrets(docs)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents at the rates that meet the domain targets."""
    return mix_documents(docs, read_table(spark, data_dir, "labels"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents in token sequences."""
    ship_package(spark)
    return pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("secrets", secrets_masked),
    ("mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``; each result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
