"""Corpus jobs of ``(spark, base_dir)``: each applies one operator to a stored table.

``base_dir`` holds ``documents``, ``embeddings`` and ``labels`` as
``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventloom.llm import chunks, language, lines, mixing, nearcopies, packing, quality, suffixes, toxicity, vectors
from eventloom.llm.tables import read


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, to filter a corpus or weigh its sources."""
    return toxicity.score_toxicity(read(spark, base_dir, "documents"), read(spark, base_dir, "labels"))


def repeated_passages_by_chunks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share, found by content-defined chunks."""
    return chunks.repeated_chunks(read(spark, base_dir, "documents"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest rows, found approximately, for every twentieth embedding."""
    return vectors.nearest(read(spark, base_dir, "embeddings"))


def near_copy_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicate documents and the one of each that stays."""
    return nearcopies.near_copies(read(spark, base_dir, "documents"))


def texts_without_boilerplate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text without lines that ten sources or more carry, and how many went."""
    return lines.without_boilerplate(read(spark, base_dir, "documents")).select("doc_id", "removed_lines", "text")


def repeated_passages_by_suffixes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share, found by a sparse suffix array."""
    return suffixes.repeated_suffixes(read(spark, base_dir, "documents"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents packed into training sequences of at most 2,048 words, none of which holds two near copies."""
    docs = read(spark, base_dir, "documents")
    return packing.pack(docs, packing.near_copy_groups(docs))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document."""
    return language.identify(read(spark, base_dir, "documents"))


def largest_vector_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 largest integer inner products, exactly, for every fiftieth embedding."""
    return vectors.largest_products(read(spark, base_dir, "embeddings"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    return mixing.mix(read(spark, base_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies")


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, to keep good texts or to weigh them."""
    return quality.score_quality(read(spark, base_dir, "documents"), read(spark, base_dir, "labels"))
