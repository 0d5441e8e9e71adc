"""Finding benchmark passages in a corpus with a distributed positional inverted index.

The index is partitioned by document: each row of the index table is a *shard*, the postings
of one block of whole documents. Searching is therefore a map over shards, with no shuffle
and no group per word, however frequent a word is. Benchmark items are broadcast in blocks
of bounded size, and every block is searched in all shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortsync.llm.text import WordHashes, tidy

#: Lower-cases A-Z and turns every other ASCII character that is no digit or letter into a blank.
FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
WINDOW = 13
SHARD_WORDS = 400_000
#: Free positions between two documents; at least any window or span, so that no match crosses over.
GAP = 128
#: Words of benchmark text sent to the executors at once.
BLOCK_WORDS = 2_000_000

SHARD = T.StructType([
    T.StructField(name, T.BinaryType())
    for name in ("ids", "sizes", "terms", "starts", "postings", "hits", "found_doc", "found_item", "near")
])


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(FOLD).split()


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Postings of every word of every whole text: one row per shard.

    ``terms`` holds the sorted word hashes of the shard, ``starts`` where each one's postings
    begin, ``postings`` the ascending positions. NULL and empty texts have no postings but
    keep their place in ``ids``.
    """

    def shard(ids: list[pa.Array], texts: list[np.ndarray]) -> pa.RecordBatch:
        sizes = np.array([len(x) for x in texts], np.int64)
        words = np.concatenate(texts)
        place = np.arange(len(words)) + np.repeat(np.arange(len(texts)) * GAP, sizes)
        order = np.argsort(words, kind="stable")
        terms, starts = np.unique(words[order], return_index=True)
        ids_ = pa.concat_arrays(ids)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, pa.schema([("id", ids_.type)])) as out:
            out.write_batch(pa.RecordBatch.from_arrays([ids_], ["id"]))
        parts = [sizes, terms, np.r_[starts, len(words)].astype(np.int32), place[order].astype(np.int32)]
        row = [sink.getvalue().to_pybytes(), *(x.tobytes() for x in parts), b"", b"", b"", b""]
        return pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in row], SHARD.names)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        ids: list[pa.Array] = []
        texts: list[np.ndarray] = []
        waiting = 0
        for batch in batches:
            begun = 0
            for i in range(batch.num_rows):
                texts.append(hashes.of(words_of(batch.column(1)[i].as_py())))
                waiting += len(texts[-1]) + GAP
                if waiting >= SHARD_WORDS:
                    yield shard([*ids, batch.column(0)[begun : i + 1]], texts)
                    ids, texts, waiting, begun = [], [], 0, i + 1
            if begun < batch.num_rows:
                ids.append(batch.column(0)[begun:])
        if texts:
            yield shard(ids, texts)

    return docs.select(F.col(id_col), F.col(text_col).cast("binary").alias("text")).mapInArrow(tidy(run), SHARD)


class Postings:
    """The postings of one shard."""

    def __init__(self, row: dict[str, bytes]):
        self.terms = np.frombuffer(row["terms"], np.uint64)
        self.starts = np.frombuffer(row["starts"], np.int32)
        self.places = np.frombuffer(row["postings"], np.int32)
        sizes = np.frombuffer(row["sizes"], np.int64)
        self.begins = np.r_[0, np.cumsum(sizes + GAP)][:-1]

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per word: its number in the shard and how many postings it has (0 if absent)."""
        if not len(self.terms):
            return np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        return at, np.where(self.terms[at] == words, self.starts[at + 1] - self.starts[at], 0)

    def of(self, term: int) -> np.ndarray:
        return self.places[self.starts[term] : self.starts[term + 1]]

    def has(self, term: int, wanted: np.ndarray) -> np.ndarray:
        places = self.of(term)
        return places[np.minimum(np.searchsorted(places, wanted), len(places) - 1)] == wanted

    def phrase(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Where the phrase begins: offset-adjusted postings, intersected from the rarest word on."""
        order = np.argsort(counts, kind="stable")
        found = self.of(terms[order[0]]) - order[0]
        for k in order[1:]:
            if not len(found):
                break
            found = found[self.has(terms[k], found + k)]
        return found

    def close(self, words: np.ndarray, percent: int, span: int) -> np.ndarray:
        """Where a stretch of ``span`` words ends that holds ``percent`` of the different words.

        With ``spare`` words allowed to be missing, each such stretch holds one of the ``spare + 1``
        rarest, so only their surroundings are searched; places missing too many words drop out.
        """
        terms, counts = self.look_up(np.unique(words))
        spare = len(terms) * (100 - percent) // 100
        absent = int((counts == 0).sum())
        order = np.argsort(counts, kind="stable")
        lists = [self.of(terms[k]) for k in order[absent:]]
        if absent > spare or not lists:
            return np.zeros(0, np.int64)

        def narrow(places: np.ndarray, ahead: int) -> np.ndarray:
            missing = np.full(len(places), absent)
            for near in lists:
                last = np.searchsorted(near, places + ahead, side="right") - 1
                missing += (last < 0) | (near[last] <= places - span)
                places, missing = places[missing <= spare], missing[missing <= spare]
                if not len(places):
                    break
            return places

        found = narrow(np.sort(np.concatenate(lists[: spare + 1 - absent])), span - 1)
        if not len(found):
            return found
        ends = np.concatenate(lists)
        before = np.searchsorted(found, ends, side="right") - 1
        return narrow(ends[(before >= 0) & (ends - found[before] < span)], 0)


def search_block(
    index: DataFrame, numbers: np.ndarray, items: list[np.ndarray], window: int, near_percent: int, span: int
) -> DataFrame:
    """Search a block of items in every shard, adding to what earlier blocks found there."""

    def search(row: dict[str, bytes]) -> dict[str, bytes]:
        shard = Postings(row)
        length = int(shard.places.max()) + 1 if len(shard.places) else 0
        hit = np.unpackbits(np.frombuffer(row["hits"], np.uint8), count=length).astype(np.int32) if row["hits"] else np.zeros(length, np.int32)
        edges = np.zeros(length + 1, np.int32)
        docs, found, near = [], [], []
        for number, words in zip(numbers, items, strict=True):
            terms, counts = shard.look_up(words)
            size = min(window, len(words))
            least = np.lib.stride_tricks.sliding_window_view(counts, size).min(axis=1)
            places = [np.zeros(0, np.int64)]
            for at in np.flatnonzero(least):
                starts = shard.phrase(terms[at : at + size], counts[at : at + size])
                if len(starts):
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + size, -1)
                    places.append(starts)
            which = np.unique(np.searchsorted(shard.begins, np.concatenate(places), side="right") - 1)
            docs.append(which)
            found.append(np.full(len(which), number, np.int64))
            near.append(np.unique(np.searchsorted(shard.begins, shard.close(words, near_percent, span), side="right") - 1))
        hit = (hit > 0) | (np.cumsum(edges[:-1]) > 0)
        return row | {
            "hits": np.packbits(hit).tobytes(),
            "found_doc": row["found_doc"] + np.concatenate([np.zeros(0, np.int64), *docs]).astype(np.int64).tobytes(),
            "found_item": row["found_item"] + np.concatenate([np.zeros(0, np.int64), *found]).tobytes(),
            "near": row["near"] + np.concatenate([np.zeros(0, np.int64), *near]).astype(np.int64).tobytes(),
        }

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield pa.RecordBatch.from_pylist([search(batch.slice(i, 1).to_pylist()[0])], batch.schema)

    return index.mapInArrow(tidy(run), SHARD)


def item_blocks(items: DataFrame, id_col: str, text_col: str, block_words: int) -> Iterator[tuple[list[str | None], list[np.ndarray]]]:
    """The benchmark's items with a word, in blocks of bounded size, one in memory at a time."""
    hashes = WordHashes()
    names: list[str | None] = []
    texts: list[np.ndarray] = []
    rows = items.select(F.col(id_col).cast("string").alias("name"), F.col(text_col).cast("binary").alias("text"))
    for name, text in rows.toLocalIterator():
        words = hashes.of(words_of(bytes(text) if text is not None else None))
        if len(words):
            names.append(name)
            texts.append(words)
        if sum(map(len, texts[-1:])) and sum(map(len, texts)) >= block_words:
            yield names, texts
            names, texts = [], []
    if texts:
        yield names, texts


def find_contamination(
    index: DataFrame,
    items: DataFrame,
    id_type: T.DataType,
    id_col: str = "doc_id",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
    min_share: float = 0.05,
    near_percent: int = 80,
    span: int = 100,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Per indexed document: its words, those inside benchmark passages, and the items found.

    A passage is ``window`` consecutive words of an item (a shorter item is one passage).
    ``contaminated`` marks documents with a hit whose hit words are at least ``min_share`` of
    all. ``n_near_items`` counts items with a proximity match: at least ``near_percent`` of their
    different words stand within some ``span`` consecutive words of the document, in any order.
    Items with a NULL id count as hits but are not listed; repeated items count once. An
    empty index gives no rows, an empty benchmark no hits.
    """
    names: list[str | None] = []
    for block_names, texts in item_blocks(items, item_id_col, item_text_col, block_words):
        numbers = np.arange(len(names), len(names) + len(texts))
        index = search_block(index, numbers, texts, window, near_percent, span)
        names += block_names
    schema = T.StructType([
        T.StructField(id_col, id_type),
        *T.StructType.fromDDL(
            "n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, n_near_items long, items array<string>"
        ).fields,
    ])

    def finish(row: dict[str, bytes]) -> pa.RecordBatch:
        ids = pa.ipc.open_stream(row["ids"]).read_all().column("id").combine_chunks()
        sizes = np.frombuffer(row["sizes"], np.int64)
        begins = np.r_[0, np.cumsum(sizes + GAP)][:-1]
        total = np.r_[0, np.cumsum(np.unpackbits(np.frombuffer(row["hits"], np.uint8)).astype(np.int64))]
        hits = total[np.minimum(begins + sizes, len(total) - 1)] - total[np.minimum(begins, len(total) - 1)]
        near = np.bincount(np.frombuffer(row["near"], np.int64), minlength=len(sizes))
        listed: dict[int, set[str]] = {}
        for doc, item in zip(np.frombuffer(row["found_doc"], np.int64).tolist(), np.frombuffer(row["found_item"], np.int64).tolist(), strict=True):
            if names[item] is not None:
                listed.setdefault(doc, set()).add(names[item])
        found = [sorted(listed.get(i, ())) for i in range(len(sizes))]
        digests = [hashlib.sha256(",".join(x).encode()).hexdigest() for x in found]
        share = np.round(min_share * 10_000).astype(np.int64)
        marked = (hits > 0) & (10_000 * hits >= share * sizes)
        columns = [ids, sizes, hits, [len(x) for x in found], digests, marked, near, pa.array(found, pa.list_(pa.string()))]
        return pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in columns], schema.names)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield finish(batch.slice(i, 1).to_pylist()[0])

    return index.select("ids", "sizes", "hits", "found_doc", "found_item", "near").mapInArrow(tidy(run), schema)
