"""Best-fit packing of documents into training sequences, under conflict constraints.

A sequence never holds two pieces of the same duplicate cluster, nor more than
a set number of one source. Bins are kept in order of the room they have left
and carry bitmaps of the sources and clusters in them; the search starts at
the smallest room that suffices and goes on upwards to the first bin without a
conflict, which is the tightest one possible.
"""

from __future__ import annotations

from bisect import bisect_left

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.mixing import WORD
from eventloom.llm.nearcopies import near_copies
from eventloom.llm.tables import staged


def best_fit(sizes: list[int], sources: list[int], clusters: list[int], capacity: int, per_source: int) -> list[int]:
    """The bin of each piece, for pieces in the order they are placed."""
    rooms: list[tuple[int, int]] = []  # room left and bin, ascending
    full_sources: list[int] = []  # by bin: bit s is set when source s has all its places
    held_clusters: list[int] = []
    places: list[dict[int, int]] = []
    out = []
    for size, source, cluster in zip(sizes, sources, clusters):
        source_bit, cluster_bit = 1 << source, 1 << cluster
        at = bisect_left(rooms, (size, -1))
        while at < len(rooms) and (full_sources[rooms[at][1]] & source_bit or held_clusters[rooms[at][1]] & cluster_bit):
            at += 1
        if at < len(rooms):
            room, chosen = rooms.pop(at)
        else:
            room, chosen = capacity, len(places)
            full_sources.append(0)
            held_clusters.append(0)
            places.append({})
        held_clusters[chosen] |= cluster_bit
        places[chosen][source] = places[chosen].get(source, 0) + 1
        if places[chosen][source] >= per_source:
            full_sources[chosen] |= source_bit
        if room > size:
            left = (room - size, chosen)
            rooms.insert(bisect_left(rooms, left), left)
        out.append(chosen)
    return out


def _pack(capacity: int, per_source: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["words", "doc_id", "first_word", "text"], ascending=[False, True, True, True], kind="stable")
        # Equal texts are near copies of the same texts, so a row without an id finds its group by its text.
        group = rows.groupby("text")["near"].transform("max")
        rows["cluster"] = rows["text"].where(group < 0, group)
        sources, clusters = (pd.factorize(rows[c], use_na_sentinel=False)[0].tolist() for c in ("source", "cluster"))
        bins = best_fit(rows["words"].tolist(), sources, clusters, capacity, per_source)
        rows = rows.assign(bin=bins)
        rows["slot"] = rows.groupby("bin").cumcount()
        rows["bin_id"] = rows["shard"] * (1 << 32) + rows["bin"]
        return rows[["bin_id", "slot", "doc_id", "first_word", "words"]]

    return run


def near_copy_groups(documents: DataFrame) -> DataFrame:
    """``doc_id, near``: groups of documents that share four fifths of their shingles or more, for :func:`pack`."""
    found = near_copies(documents, percent=80).where("doc_id is not null and n_shingles > 0")
    return found.groupBy("doc_id").agg(F.min("component_id").alias("near"))


def pack(documents: DataFrame, groups: DataFrame | None = None, capacity: int = 2048, per_source: int = 4, rows_per_shard: int = 4096,
         id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """Sequences of at most ``capacity`` words: ``bin_id, slot, doc_id, first_word, words``.

    Texts longer than the capacity are cut into pieces; each row places the
    ``words`` words from ``first_word`` on (from 0). Equal texts are one
    duplicate cluster, and so are documents with the same ``near`` in ``groups``
    (``doc_id, near``, an id once). Pieces are dealt into shards by hash, equal
    rows by their number, and each shard is packed by itself, longest first.
    Texts that are null or without words take no place; a null source is a
    source; repeated rows are packed each.
    """
    words = F.regexp_count(F.col(text_column), F.lit(WORD)).cast("long")
    docs = documents.select(F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"), F.xxhash64(text_column).alias("text"), words.alias("all_words"))
    docs = docs.where("all_words > 0").groupBy("doc_id", "source", "text", "all_words").agg(F.count("*").alias("copies"))
    if groups is None:
        docs = docs.withColumn("near", F.lit(-1).cast("long"))
    else:
        # Rows without an id match nothing; they are spread, so that no task gets them all.
        spread = F.when(F.col("doc_id").isNull(), F.col("text")).otherwise(F.lit(0))
        near = groups.select("doc_id", F.lit(0).cast("long").alias("spread"), F.abs(F.xxhash64("near")).alias("near"))
        docs = docs.withColumn("spread", spread).join(near, ["doc_id", "spread"], "left").withColumn("near", F.coalesce("near", F.lit(-1)))
    pieces = docs.withColumn("first_word", F.explode(F.sequence(F.lit(0), F.col("all_words") - 1, F.lit(capacity))))
    pieces = staged(pieces.select("doc_id", "source", "text", "near", "copies", "first_word", F.least(F.lit(capacity), F.col("all_words") - F.col("first_word")).alias("words")), "pieces")
    shards = max(1, -(-(pieces.agg(F.sum("copies")).first()[0] or 0) // rows_per_shard))
    kind = pieces.schema["doc_id"].dataType.simpleString()
    return (
        pieces.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
        .withColumn("shard", F.pmod(F.xxhash64("doc_id", "text", "first_word", "copy"), F.lit(shards)))
        .groupBy("shard").applyInPandas(_pack(capacity, per_source), f"bin_id long, slot int, doc_id {kind}, first_word long, words long")
    )
