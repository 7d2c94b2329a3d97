"""Repeated passages by a sparse suffix array.

Only suffixes that begin at minimisers are kept: places whose four-word hash is
the least within a window. Any two passages that agree over a window have the
same minimiser there. Suffixes are sorted across the cluster by their next
words; where neighbours agree in all of them, the whole windows around them are
matched, and each match is extended to the left and to the right.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.passages import PLACES, anchors, shared_passages
from eventloom.llm.tables import staged
from eventloom.llm.words import words

GRAM = 4


def _suffixes(window: int, key_words: int, min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in words(batch.column(1)):
                grams = w.hash.copy()
                for k in range(1, GRAM):
                    grams[:-k] = grams[:-k] * np.uint64(0x9E3779B97F4A7C15) + w.hash[k:]
                doc, at, first, windows, around = anchors(w, grams >> np.uint64(1), window, min_words)
                keys = (w.hash >> np.uint64(48)).astype(">u2")[at[:, None] + np.arange(key_words)]
                data = pa.Array.from_buffers(pa.binary(2 * key_words), len(at), [None, pa.py_buffer(np.ascontiguousarray(keys))]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [data, pa.array(around.view(np.int64)), batch.column(0).take(pa.array(w.first + doc)),
                     pa.array((first - w.bounds[doc]).astype(np.int32)), pa.array(windows.astype(np.int32))],
                    names=["key", "around", "doc_id", "at", "windows"])

    return run


def repeated_suffixes(documents: DataFrame, min_words: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, first_word, words, other_id``: passages of ``min_words`` or more words that documents share.

    Half of the wanted length is the window of the minimisers and the other
    half the part of a suffix that is compared, so every such passage has a
    suffix that begins in it and is compared within it. Equal suffixes are
    matched where all of ``min_words`` words around them agree, however many
    there are. Case of ASCII letters and kinds of white space don't
    count. Null, empty and short texts repeat nothing; rows without an id are
    left out.
    """
    docs = documents.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    window = min_words // 2
    suffixes = staged(docs.mapInArrow(_suffixes(window, min_words - window - GRAM + 1, min_words), PLACES.format(key="binary")), "suffixes")
    return shared_passages(suffixes, docs, min_words)
