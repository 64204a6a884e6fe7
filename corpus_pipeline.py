"""A text corpus from raw documents to a training mix, one stage after another.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps. ``run`` writes
the result of every stage as Parquet in the shared folder, and the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.llm import decontaminate, exact_dedup, language, mixing, simhash
from restock.llm.queries import held_out
from restock.llm.shared import materialize, read


def languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in some language; those without a letter go."""
    return language.keep_languages(docs, language.train(docs.where(~held_out(F.col("doc_id")))))


def exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=4, distance=4)


def benchmark_free(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontaminate.drop_contaminated(docs, read(spark, data_dir, "benchmark"), window=10)


def training_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of the mix, with the number of words it takes of each in ``taken``."""
    return mixing.take_mix(docs)


STAGES = [
    ("languages", languages),
    ("exact duplicates", exact_duplicates),
    ("near duplicates", near_duplicates),
    ("benchmark", benchmark_free),
    ("mix", training_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
