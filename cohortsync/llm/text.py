"""Shared helpers: whole texts as bytes in Arrow batches, words, and stable word hashes.

Texts are handled as UTF-8 bytes: splitting, lower-casing and hashing then run in C, and a
malformed text cannot fail a job.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MIX_A = np.uint64(0xBF58476D1CE4E5B9)
MIX_B = np.uint64(0x94D049BB133111EB)


class WordHashes(dict):
    """64-bit hash of each word, remembered for frequent words within a size limit."""

    def __init__(self, limit: int = 120_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * MIX_A
    values = (values ^ (values >> np.uint64(27))) * MIX_B
    return values ^ (values >> np.uint64(31))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words; fewer words give one hash of all of them."""
    size = min(size, len(words))
    if not size:
        return words
    out = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        out = mix(out * MIX_A + words[k : len(words) - size + 1 + k])
    return out


Batches = Iterable[pa.RecordBatch]


def tidy(run: Callable[[Batches], Iterator[pa.RecordBatch]]) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    """``run`` for ``mapInArrow``, returning freed memory to the system when a task ends.

    Python workers stay alive between tasks; what they keep is missing in later stages.
    """

    def whole(batches: Batches) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only in the GNU C library
        if trim:
            trim(0)

    return whole


def map_texts(
    docs: DataFrame,
    summarise: Callable[[list[bytes | None]], list],
    fields: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One output row per document: its id and what ``summarise`` finds in its whole text.

    ``summarise`` gets the texts of a batch and returns one array per column of ``fields``
    (a DDL string). Only the id and the text are read, so other columns cannot clash.
    """
    added = T.StructType.fromDDL(fields)
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), *added.fields])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = summarise(batch.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], schema.names)

    return docs.select(F.col(id_col), F.col(text_col).cast("binary").alias("text")).mapInArrow(tidy(run), schema)


def keep_texts(docs: DataFrame, accept: Callable[[list[bytes | None]], np.ndarray], text_col: str = "text") -> DataFrame:
    """The rows, all columns unchanged, whose whole text ``accept`` marks true."""
    place = docs.columns.index(text_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                texts = batch.column(place).cast(pa.binary()).to_pylist()
                yield batch.filter(pa.array(np.asarray(accept(texts), bool)))

    return docs.mapInArrow(tidy(run), docs.schema)
