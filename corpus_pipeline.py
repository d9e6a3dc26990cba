"""Turn raw documents into clean token ids: quality, near-duplicates, benchmark leaks, personal data, encoding.

Every stage takes ``(spark, docs, base)`` and returns what it keeps; each result
is written as Parquet and read again as the next stage's ``docs``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from eventflow.llm import decontaminate, near_dedup, perplexity, pieces, pii
from eventflow.llm.store import materialize
from eventflow.session import apply_settings

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def with_settings(stage: Stage) -> Stage:
    """``stage`` in a session with the settings the jobs need, also when it is called by itself."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
        apply_settings(spark)
        return stage(spark, docs, base)
    return run_stage


@with_settings
def keep_good_text(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that a model of trusted text finds too unlikely, and those without text."""
    trusted = spark.read.parquet(f"{base}/labels.parquet").where("quality = 1 and toxic = 0")
    return perplexity.judge_quality(docs, trusted).where("accepted").select(docs.columns)


@with_settings
def keep_one_of_each(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


@with_settings
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{base}/benchmark.parquet"))


@with_settings
def mask_personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace personal data by its kind."""
    return pii.mask_pii(docs, pii.learn_spans(docs))


@with_settings
def encode_pieces(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Add each document's token ids and replace its text by what they decode to."""
    return pieces.encode_texts(docs, pieces.read_model(), decoded="text")


STAGES = [
    ("quality", keep_good_text),
    ("near duplicates", keep_one_of_each),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("piece ids", encode_pieces),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in folder ``base``."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
