"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the expected number of times the mix takes it. Of
all rates whose words meet each source's target, the ones wanted are closest to
taking everything once, in relative entropy weighted by words. Their dual has
one multiplier a source, and the rates are ``exp(multiplier)``. A document has
one source, so the Hessian is diagonal and a Newton step is a column
expression over the sources' totals. Rates are then rounded into whole copies.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventloom.llm.tables import staged

WORD = r"[^\x20\x09-\x0D]+"
NEWTON_STEPS = 64


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """``source, documents, source_size, target, rate`` from rows ``source, size``.

    Sources in code point order, null last, take the weights in turn and share
    all words. No target is above ``most`` times its source's size: what it
    can't take is shared again by weight among the others. Windows here run
    over one row a source.
    """
    each = sizes.groupBy("source").agg(F.count("*").alias("documents"), F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    each = each.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((place - 1) % len(weights) + 1).cast("int")))
    # By how little weight it takes to fill a source: those filled before share nothing further.
    each = each.withColumn("full", F.col("source_size") * most)
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("full") / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("full").over(filling), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filling), F.lit(0.0))
    each = each.withColumn("level", left / open_weight)
    level = F.max(F.when(F.col("full") > F.col("level") * F.col("weight"), F.col("level"))).over(everything)
    each = each.withColumn("target", F.least("full", F.coalesce(level * F.col("weight"), "full")))
    wanted = F.col("target") / F.col("source_size")
    multiplier = F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), F.lit(0.0), lambda x, _: x + wanted / F.exp(x) - 1)
    return each.select("source", "documents", "source_size", "target", F.when(F.col("source_size") > 0, F.exp(multiplier)).otherwise(0.0).alias("rate"))


def _copies(most: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        """Round from the longest document to the shortest, handing each error on to the next."""
        rows = rows.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable")
        owed, out = 0.0, []
        for size, rate in zip(rows["size"].tolist(), rows["rate"].tolist()):
            owed += rate * size
            copies = min(most, max(0, int(owed / size + 0.5))) if size else 0
            owed -= copies * size
            out.append(copies)
        return rows.assign(copies=out)[["doc_id", "size", "source_size", "target", "copies"]]

    return run


def mix(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3, rows_per_part: int = 4_000,
        id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """How often the mix takes each document: ``doc_id, size, source_size, target, copies, taken``.

    ``size`` counts the text's words (null: 0) and ``taken`` is size times
    copies. A large source is rounded in parts of about ``rows_per_part``
    documents, dealt by hash, each of which meets its share of the target to
    within about its shortest document. Documents without words are taken
    zero times; repeated rows are separate documents. Reruns agree.
    """
    words = F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD)), F.lit(0)).cast("long")
    docs = staged(documents.select(F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"), words.alias("size")), "sizes")
    targets = source_targets(docs, weights, most)
    placed = docs.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    part = F.pmod(F.xxhash64("doc_id", "size"), F.ceil(F.col("documents") / rows_per_part))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        placed.withColumn("part", part).groupBy("source", "part")
        .applyInPandas(_copies(most), f"doc_id {kind}, size long, source_size long, target double, copies int")
        .withColumn("taken", F.col("size") * F.col("copies"))
    )


def mixed(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3, steps: int = 1 << 16,
          most_sources: int = 100_000, text_column: str = "text", source_column: str = "source") -> DataFrame:
    """The documents as the mix takes them, a row for each copy, columns unchanged.

    A source's rate is rounded down for some of its documents and up for the
    others. Which is told by a hash of the row, so texts stay where they are:
    a histogram of each source's words over ``steps`` ranges of the hash
    gives the range up to which the rate is rounded up. A target is so met to
    within half the words of one range. Equal rows are taken alike; documents
    without words aren't taken. Up to ``most_sources`` sources are sent to the texts.
    """
    words = F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD)), F.lit(0)).cast("long")
    step = F.pmod(F.xxhash64(*documents.columns), F.lit(steps))
    sizes = documents.select(F.col(source_column).alias("source"), step.alias("step"), words.alias("size"))
    sizes = staged(sizes.groupBy("source", "step").agg(F.sum("size").alias("size")), "source-words")
    rates = source_targets(sizes, weights, most).select(F.col("source").alias("s"), "source_size", F.round("rate", 9).alias("rate"))
    filled = sizes.join(rates, F.col("source").eqNullSafe(F.col("s")))
    before = F.sum("size").over(Window.partitionBy("source").orderBy("step")) - F.col("size") / 2
    rates = filled.withColumn("up", F.when(before <= F.col("rate") % 1 * F.col("source_size"), F.col("step")))
    rates = staged(rates.groupBy("source").agg(F.floor(F.first("rate")).alias("copies"), F.coalesce(F.max("up"), F.lit(-1)).alias("up")), "source-copies")
    rates = F.broadcast(rates) if rates.count() <= most_sources else rates
    docs = documents.select(F.struct(*documents.columns).alias("doc"), F.col(source_column).alias("of"), step.alias("step"), (words > 0).alias("filled"))
    taken = docs.where("filled").join(rates, F.col("of").eqNullSafe(F.col("source")))
    copies = (F.col("copies") + F.when(F.col("step") <= F.col("up"), 1).otherwise(0)).cast("int")
    taken = taken.where(copies > 0).select("doc", F.explode(F.sequence(F.lit(1), copies)))
    return taken.select(*[F.col("doc").getField(c).alias(c) for c in documents.columns])
