"""Removing passages that an earlier document already holds.

Texts are cut into units whose normalised digests are compared across the whole corpus. The
earliest occurrence by document id and position stays; later ones go, with their offsets in the
original text. Units are lines, paragraphs, or *passages*: short stretches cut where the words
themselves say so, which find a repeat that begins and ends in the middle of a line.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortsync.llm.tables import stored
from cohortsync.llm.text import MIX_A, WordHashes, mix, tidy

BLANK = np.isin(np.arange(256), (9, 10, 11, 12, 13, 32))
CUTS = {"line": re.compile(rb"\n"), "paragraph": re.compile(rb"\n[\x20\x09-\x0D]*\n")}
#: A passage unit begins where a word pair's hash is the least among this many on either side.
REACH = 3
UNDO_MIX_A = np.uint64(pow(int(MIX_A), -1, 1 << 64))


def word_spans(text: bytes) -> np.ndarray:
    """Byte ranges of the words of a text."""
    blank = np.concatenate([[True], BLANK[np.frombuffer(text, np.uint8)], [True]])
    return np.flatnonzero(blank[1:] != blank[:-1]).reshape(-1, 2)


def unit_starts(text: bytes, ends: np.ndarray, words: np.ndarray, unit: str) -> np.ndarray:
    """The numbers of the words that begin a unit."""
    if unit == "passage":
        pairs = mix(words[:-1] * np.uint64(3) + words[1:])
        padded = np.concatenate([np.full(REACH, np.iinfo(np.uint64).max), pairs, np.full(REACH, np.iinfo(np.uint64).max)])
        around = np.lib.stride_tricks.sliding_window_view(padded, 2 * REACH + 1) if len(pairs) else padded[:0].reshape(0, 1)
        starts = np.flatnonzero(around.min(axis=1) == pairs) if len(pairs) else np.zeros(0, np.int64)
    else:
        starts = np.searchsorted(ends, [m.end() for m in CUTS[unit].finditer(text)], side="right")
    return np.unique(np.concatenate([[0], starts[starts < len(words)]])).astype(np.int64)


def runs(digests: np.ndarray, starts: np.ndarray, n_words: int, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first unit, unit behind the last, digest) of the shortest run of units from each unit on
    that has ``min_words`` words, and of the shortest such run that ends the text."""
    edges = np.append(starts, n_words)
    first = np.append(np.arange(len(starts)), np.searchsorted(edges, n_words - min_words, side="right") - 1)
    behind = np.append(np.searchsorted(edges, starts + min_words), len(starts))
    first, behind = first[behind < len(edges)], behind[behind < len(edges)]
    # Digests of runs as differences of one running sum, each brought back to power 0.
    up, down = (np.cumprod(np.append(np.uint64(1), np.full(len(digests), x))) for x in (MIX_A, UNDO_MIX_A))
    sums = np.append(np.uint64(0), np.cumsum(digests * up[:-1]))
    return first, behind, mix((sums[behind] - sums[first]) * down[first] + (behind - first).astype(np.uint64))


def cut_runs(rows: DataFrame, unit: str, min_words: int) -> DataFrame:
    """One row per run of units of every whole text: digest, document, text and byte range.

    A range ends where the next unit begins, so neighbours touch. Digests ignore the case of A-Z
    and the kind and amount of white space.
    """
    kind = rows.schema["id"].dataType.simpleString()
    hashes = WordHashes()
    names = ["digest", "id", "version", "first", "last"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, tables = [], []
            for i in range(batch.num_rows):
                text = batch.column(2)[i].as_py() or b""
                spans = word_spans(text)
                if len(spans) < min_words:
                    continue
                words = hashes.of(text.lower().split())
                starts = unit_starts(text, spans[:, 1], words, unit)
                sizes = np.diff(np.append(starts, len(words)))
                within = (np.arange(len(words)) - np.repeat(starts, sizes)).astype(np.uint64)
                digests = mix(np.add.reduceat(mix(words + within * np.uint64(0x9E3779B97F4A7C15)), starts) + sizes.astype(np.uint64))
                first, behind, found = runs(digests, starts, len(words), min_words)
                places = np.append(spans[starts, 0], len(text))
                owners.append(np.full(len(first), i))
                tables.append(np.stack([found.view(np.int64), places[first], places[behind]], 1))
            if tables:
                table = np.concatenate(tables)
                owner = pa.array(np.concatenate(owners))
                whole = [pa.array(table[:, k].astype(np.int32)) for k in (1, 2)]
                yield pa.RecordBatch.from_arrays([pa.array(table[:, 0]), batch.column(0).take(owner), batch.column(1).take(owner), *whole], names)

    return rows.mapInArrow(tidy(run), f"digest long, id {kind}, version int, first int, last int")


def repeated_spans(rows: DataFrame, unit: str, min_words: int) -> DataFrame:
    """(id, version, spans): byte ranges of each text that repeat an earlier place.

    Runs that overlap or touch form one span, whose ``source`` is the document that holds the
    first of them.
    """
    found = stored(cut_runs(rows, unit, min_words), "text_runs")
    place = F.struct("id", "version", "first")
    # Stored, so that adaptive execution can split a digest that very many texts share.
    earliest = stored(found.groupBy("digest").agg(F.count("*").alias("n"), F.min(place).alias("kept")).where("n > 1").drop("n"), "repeated_runs")
    later = found.join(earliest, "digest").where(place > F.col("kept"))
    texts = later.groupBy("id", "version").agg(F.sort_array(F.collect_set(F.struct("first", "last", F.col("kept.id").alias("source")))).alias("runs"))
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            joined = []
            for parts in batch.column(2).to_pylist():
                spans: list[dict] = []
                for x in parts:
                    if spans and x["first"] <= spans[-1]["last"]:
                        spans[-1]["last"] = max(spans[-1]["last"], x["last"])
                    else:
                        spans.append(x)
                joined.append(spans)
            fields = [("first", pa.int32()), ("last", pa.int32()), ("source", batch.schema.field(0).type)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(joined, pa.list_(pa.struct(fields)))], ["id", "version", "spans"])

    return texts.mapInArrow(tidy(run), f"id {kind}, version int, spans array<struct<first:int,last:int,source:{kind}>>")


def remove_repeats(docs: DataFrame, unit: str = "line", min_words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its text without repeats, and the spans that were removed.

    What goes lies in runs of whole units with at least ``min_words`` words that stand word for
    word, side by side, at an earlier place (by id, then position). ``spans`` holds byte ranges in
    the original text and the document that keeps the passage.

    NULL, empty and blank texts and rows with a NULL id come back unchanged, with no spans. Rows
    that repeat an id are told apart by their text; equal rows stay, each like the first.
    """
    text = F.col(text_col).cast("binary")
    rows = docs.select(F.col(id_col).alias("id"), (F.crc32(text) % (1 << 31)).cast("int").alias("version"), text.alias("text"))
    spans = repeated_spans(rows.where(F.col("id").isNotNull()), unit, min_words)
    spans = spans.select(F.col("id").alias("span_id"), F.col("version").alias("span_version"), "spans")
    found = rows.join(spans, (F.col("id") == F.col("span_id")) & (F.col("version") == F.col("span_version")), "left").withColumnRenamed("text", "whole")
    edges = F.concat(F.array(F.lit(0)), F.col("spans.last"))
    ends = F.concat(F.col("spans.first"), F.array(F.length("whole")))

    def cut(first: F.Column, last: F.Column) -> F.Column:
        return F.substring(F.col("whole"), first + 1, last - first).cast("string")

    pieces = F.transform(F.arrays_zip(edges.alias("a"), ends.alias("b")), lambda x: cut(x["a"], x["b"]))
    left = F.when(F.col("spans").isNull(), F.col("whole").cast("string")).otherwise(F.array_join(pieces, ""))
    words = F.aggregate("spans", F.lit(0), lambda n, x: n + F.regexp_count(cut(x["first"], x["last"]), F.lit(r"[^\x20\x09-\x0D]+")))
    return found.select(F.col("id").alias(id_col), left.alias("text"), F.coalesce(F.size("spans"), F.lit(0)).alias("n_removed"), F.coalesce(words, F.lit(0)).alias("removed_words"), "spans")
