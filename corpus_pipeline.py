"""Turn raw documents into packed training sequences.

Low-quality texts go, one text of each group of near-duplicates stays, texts
with benchmark passages go, secrets are cut out, and what is left is tokenised
and packed. Every stage is written as Parquet before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewise.llm.decontaminate import benchmark_overlaps
from farewise.llm.near_texts import first_of_each
from farewise.llm.packing import pack
from farewise.llm.quality import KEEP_FROM, fit_quality, score_quality
from farewise.llm.secrets import remove_secrets
from farewise.llm.storage import materialise
from farewise.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score, learnt from the labelled ones, is high enough."""
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return score_quality(docs, model).where(F.col("quality_score") >= KEEP_FROM).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    return first_of_each(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark; those without an id are kept."""
    found = benchmark_overlaps(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(materialise(found.select("doc_id").distinct(), "benchmark-texts"), "doc_id", "left_anti").select(*docs.columns)


def cut_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    clean = remove_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequence and offset of every piece of every document."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality", keep_good_texts),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_texts),
    ("secrets", cut_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
