"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and does one job:
select documents that resemble good ones, drop those that break the quality
rules or come from bad hosts, keep one of each class of near duplicates, remove
personal data, and pack what is left into sequences of tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.llm import near_duplicates, packing, personal_data, quality_model, quality_rules
from starcast.llm.shared import written


def select_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that importance resampling does not take."""
    return quality_model.keep_selected(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def apply_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that fail the quality rules, and all those of failing hosts."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near_duplicates.keep_one(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data and credentials in the texts by their kinds."""
    return personal_data.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("quality model", select_good),
    ("quality rules", apply_rules),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is written before the next one reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
