"""Repeated passages by content-defined chunks.

A gear hash rolls over the bytes of each text's words, and a cut lies at each
word where the hash is the least of some run of words around it. Cuts depend on
nearby bytes alone, so an insertion moves only the chunks that it touches. A
chunk runs from one cut to the first other that is far enough away, so chunks
differ in length, and each passage of the wanted length holds a whole one,
however short its words are. Chunks are deduplicated by a digest of their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.passages import PLACES, anchors, minima, shared_passages
from eventloom.llm.tables import staged
from eventloom.llm.words import Words, span_hashes, words

MEMORY = 8  # bytes that the gear hash remembers
_GEAR = np.random.Generator(np.random.PCG64(3)).integers(0, 2**32, 256, dtype=np.uint32)


def gear(data: np.ndarray) -> np.ndarray:
    """The gear hash ``h = (h << 4) + G[byte]`` at every byte; 32 bits remember 8 bytes."""
    h = _GEAR[data]
    for step in (1, 2, 4):
        h[step:] = h[step:] + (h[:-step] << np.uint32(4 * step))
    return h


def cut(w: Words, min_words: int) -> tuple[np.ndarray, ...]:
    """Chunks of a run of documents: ``digest, doc, start, end, first, windows, around``.

    ``start`` and ``end`` are word numbers; the other parts are those of
    :func:`anchors`. The hash at a word covers the ``MEMORY`` bytes from it on, so
    the last ``MEMORY - 1`` words of a passage may hash differently elsewhere. In the
    words before those, the first cut lies among the first ``width`` and the last
    among the last ``width``, which leaves ``least`` words between them at the worst.
    """
    width = max(1, (min_words - MEMORY) * 2 // 5)
    least = min_words - MEMORY + 2 - 2 * width
    # Bytes of words alone: how texts are spaced and broken into lines makes no difference.
    solid = np.zeros(len(w.data) + 1, dtype=np.int64)
    solid[w.start] = 1
    solid[w.end] -= 1
    solid = np.cumsum(solid[:-1]).astype(bool)
    data, place = w.data[solid], np.concatenate([[0], np.cumsum(solid)])
    start, end = place[w.start], place[w.end]
    values = gear(data)[np.minimum(start + MEMORY - 1, len(data) - 1)]
    doc, at, first, windows, around = anchors(w, values, width, min_words)
    cuts = minima(w, values, width, width + MEMORY - 1)[2]
    to = cuts[np.searchsorted(cuts, at + least)] if len(at) else at
    return span_hashes(data, start[at], end[to - 1]), doc, at, to, first, windows, around


def _chunks(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in words(batch.column(1)):
                if not len(w.hash):
                    continue
                digest, doc, _, _, first, windows, around = cut(w, min_words)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(digest.view(np.int64)), pa.array(around.view(np.int64)), batch.column(0).take(pa.array(w.first + doc)),
                     pa.array((first - w.bounds[doc]).astype(np.int32)), pa.array(windows.astype(np.int32))],
                    names=["key", "around", "doc_id", "at", "windows"])

    return run


def repeated_chunks(documents: DataFrame, min_words: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, first_word, words, other_id``: passages of ``min_words`` or more words that documents share.

    Copies of a chunk are matched where all of ``min_words`` words around them
    agree, and the passage is extended and confirmed word by word.
    Case of ASCII letters and kinds of white space don't count. Null, empty
    and short texts repeat nothing; rows without an id are left out.
    ``min_words`` is 9 or more.
    """
    if min_words <= MEMORY:
        raise ValueError(f"min_words must be above {MEMORY}")
    docs = documents.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    chunks = staged(docs.mapInArrow(_chunks(min_words), PLACES.format(key="long")), "chunks")
    return shared_passages(chunks, docs, min_words)
