"""Removal of boilerplate lines: lines that many different sites carry.

Each distinct line's sites are summed up in a HyperLogLog sketch, which merges
in the shuffle. Only lines whose estimate lies near the threshold have their
sites counted exactly. Everything runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.tables import staged

SKETCH_BITS = 12
MARGIN = 0.1  # six standard errors of a sketch of 2^12 registers


def _hashes(text):
    """Hashes of a text's lines without outer blanks; blank lines are null."""
    return F.transform(F.split(text, "\n"), lambda line: F.when(F.trim(line) != "", F.xxhash64(F.trim(line))))


def _carried(lines: DataFrame, min_sites: int) -> DataFrame:
    """The ``line`` hashes that at least ``min_sites`` different sites have, of rows ``site, line``."""
    lines = lines.where("line is not null and site is not null")
    sites = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
    sites = staged(sites.where(F.col("sites") >= int(min_sites * (1 - MARGIN))), "line-sites")
    sure = sites.where(F.col("sites") > min_sites * (1 + MARGIN) + 1).select("line")
    close = sites.where(F.col("sites") <= min_sites * (1 + MARGIN) + 1).select("line")
    counted = lines.join(close, "line", "left_semi").distinct().groupBy("line").count().where(F.col("count") >= min_sites)
    return sure.unionByName(counted.select("line"))


def widespread_lines(documents: DataFrame, min_sites: int, text_column: str = "text", site_column: str = "source") -> DataFrame:
    """``line`` hashes carried by at least ``min_sites`` different sites; a null site counts for none."""
    return _carried(documents.select(F.col(site_column).alias("site"), F.explode(F.array_distinct(_hashes(F.col(text_column)))).alias("line")), min_sites)


def _among(hashes: list[int]) -> str:
    return f"xxhash64(trim(line)) in ({', '.join(f'{h}L' for h in hashes)})" if hashes else "false"


def _without(text_column: str, goes: str) -> str:
    """The lines of a document's text less those for which a condition on ``line`` holds; blank ones stay."""
    return f"filter(split(doc.`{text_column}`, '\\n'), line -> trim(line) = '' or not {goes})"


def _in_place(documents: DataFrame, spread: DataFrame, min_sites: int, most_share: float, text_column: str, site_column: str) -> tuple[DataFrame, str]:
    """Documents as ``doc``, and the lines that each one keeps, tested against the hashes themselves."""
    wide = [r["line"] for r in spread.collect()]
    docs = documents.select(F.struct(*documents.columns).alias("doc"))
    lines = f"filter(split(doc.`{text_column}`, '\\n'), line -> trim(line) != '' and {_among(wide)})"
    share = f"aggregate({lines}, 0L, (total, line) -> total + length(line)) <= {most_share} * length(doc.`{text_column}`)"
    minor = documents.sparkSession.createDataFrame([], "site string, line long")
    if wide:
        minor = docs.where(F.expr(share)).select(
            F.col("doc").getField(site_column).alias("site"), F.expr(f"explode(array_distinct(transform({lines}, line -> xxhash64(trim(line)))))").alias("line"))
    boilerplate = [r["line"] for r in _carried(staged(minor, "lines-of-minor-share"), min_sites).collect()]
    return docs, f"if({share}, {_without(text_column, _among(wide))}, {_without(text_column, _among(boilerplate))})"


def _by_join(documents: DataFrame, spread: DataFrame, min_sites: int, most_share: float, id_column: str, text_column: str, site_column: str) -> tuple[DataFrame, str]:
    """The same for any number of lines: each document is joined with those of its lines that go."""
    row = F.xxhash64(id_column, site_column, text_column).alias("row")
    parts = F.arrays_zip(_hashes(F.col(text_column)).alias("line"), F.split(text_column, "\n").alias("part"))
    each = documents.select(row, F.col(site_column).alias("site"), F.length(text_column).alias("all"), F.posexplode(parts).alias("at", "x"))
    each = each.select("row", "site", "all", "at", F.col("x.line").alias("line"), F.length("x.part").alias("chars")).where("line is not null")
    # A set of places, so that rows that are there twice count once.
    found = each.join(spread, "line", "left_semi").groupBy("row").agg(
        F.first("site").alias("site"), F.max("all").alias("all"), F.collect_set(F.struct("at", "line", "chars")).alias("places"))
    share = F.aggregate("places", F.lit(0).cast("long"), lambda total, x: total + x["chars"]) / F.col("all")
    found = staged(found.select("row", "site", F.array_distinct(F.col("places.line")).alias("cut"), (share <= most_share).alias("minor")), "pages-with-widespread-lines")
    minor, major = found.where("minor"), found.where("not minor").select("row", F.explode("cut").alias("line"))
    boilerplate = _carried(minor.select("site", F.explode("cut").alias("line")), min_sites)
    major = major.join(boilerplate, "line", "left_semi").groupBy("row").agg(F.collect_set("line").alias("cut"))
    docs = documents.select(F.struct(*documents.columns).alias("doc"), row)
    return docs.join(minor.select("row", "cut").unionByName(major), "row", "left"), _without(text_column, "coalesce(array_contains(cut, xxhash64(trim(line))), false)")


def without_boilerplate(documents: DataFrame, min_sites: int = 10, most_share: float = 0.5, most_in_place: int = 10_000,
                        id_column: str = "doc_id", text_column: str = "text", site_column: str = "source") -> DataFrame:
    """The documents with widespread lines cut from their texts, and ``removed_lines``.

    Where such lines make up more than ``most_share`` of the characters, the text
    may be a copy of another document or a short page with long boilerplate.
    What tells them apart is where else the lines stand: those that
    ``min_sites`` sites carry on pages with mostly other text are boilerplate
    and go here too, while lines of a copied document stay for near-duplicate
    removal. A text without any line of its own stays whole, as do null and
    empty texts and blank lines. Other columns are unchanged.

    Up to ``most_in_place`` widespread lines are sent to the texts; beyond that
    texts are shuffled to meet their lines, with the same result.
    """
    spread = staged(widespread_lines(documents, min_sites, text_column, site_column), "widespread-lines")
    if spread.count() <= most_in_place:
        docs, kept = _in_place(documents, spread, min_sites, most_share, text_column, site_column)
    else:
        docs, kept = _by_join(documents, spread, min_sites, most_share, id_column, text_column, site_column)
    whole = f"split(doc.`{text_column}`, '\\n')"
    docs = docs.withColumn("kept", F.expr(kept))
    removed = F.expr(f"if(exists(kept, line -> trim(line) != ''), size({whole}) - size(kept), 0)")
    text = F.when(removed > 0, F.array_join("kept", "\n")).otherwise(F.col("doc").getField(text_column))
    columns = [text.alias(c) if c == text_column else F.col("doc").getField(c).alias(c) for c in documents.columns]
    return docs.select(*columns, F.coalesce(removed, F.lit(0)).cast("int").alias("removed_lines"))
