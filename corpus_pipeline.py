"""Raw documents to packed training sequences, in stages that each write their table.

``run(spark, base_dir)`` reads ``documents`` and returns the last stage's
table. Each stage reads what the one before it has written, so a restart needs
to repeat one stage at most, and every stage decides what the next one sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm import language, lines, mixing, nearcopies, packing
from eventloom.llm.tables import read, staged


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Fills in missing languages and drops documents in none: null texts and those without any letter."""
    return language.with_language(docs)


def boilerplate_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cuts lines that ten sources or more carry; no document goes."""
    cut = lines.without_boilerplate(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, which share four fifths of their shingles or more."""
    return nearcopies.without_near_copies(docs, percent=80)


def source_weights(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Takes each document as often as the mix of sources asks for, a row for each copy."""
    return mixing.mixed(docs)


def sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Packs the documents into sequences that hold no text twice."""
    return packing.pack(docs)


STAGES = [
    ("language", known_language),
    ("lines", boilerplate_lines),
    ("near-duplicates", near_duplicates),
    ("mix", source_weights),
    ("packing", sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, base_dir), name)
    return docs
