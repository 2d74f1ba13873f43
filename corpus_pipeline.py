"""From raw documents to a training mix, in stages that each read what the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipledger.llm import decontamination, mixing, quality, secret_scan, similarity
from clipledger.llm.text import keep, read_documents


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop short, repetitive and outlying texts."""
    return quality.drop_rejected(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return similarity.drop_near_duplicates(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontamination.drop_leaks(docs, decontamination.read_benchmark(spark, tables_dir))


def secret_scans(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark and count the characters anew."""
    return secret_scan.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their weights."""
    return mixing.repeat_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("benchmark_leaks", benchmark_leaks),
    ("secret_scans", secret_scans),
    ("source_mix", source_mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over the stored documents; each stage's result is stored and read again."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, tables_dir), name)
    return docs
