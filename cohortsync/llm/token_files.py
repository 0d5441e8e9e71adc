"""Token files: a corpus as compressed token ids in document order.

A file holds blocks of whole documents; each block names its documents, their lengths and a
compressed body that can be read on its own. Files are written through Spark's own commit
protocol, so a lost executor leaves no partial file behind.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortsync.llm.text import tidy
from cohortsync.llm.token_coder import decode_block, encode_block

#: Ids gathered before a block is closed; a longer document makes a longer block.
BLOCK_IDS = 1_000_000
END_ID = 1


#: A line of lower-case letters, then punctuation: in such a word these two are tokens apart, and
#: nothing is left to normalise. Apostrophes are left out, as are the signs that special tokens are
#: made of. Any other line gives two empty parts.
PLAIN = re.compile(rb"^(?:((?:[a-z]++|\xC3[\x9F-\xB6\xB8-\xBF])*+)([!-&(-/:;=?@\[-`{}~]*+)|.*)$", re.MULTILINE)
#: Byte-level models write bytes as Latin-1 characters, but for those that do not print there. These
#: are the ones that end a letter of ``PLAIN``.
UNPRINTED = (("\x9f", "\u0141"), ("\xa0", "\u0142"), ("\xad", "\u0143"))
#: Words that a worker remembers, and text that it encodes at once.
MOST_WORDS, CALL_BYTES = 1_000_000, 2_000_000


def words_of(text: bytes) -> list[bytes]:
    """The words of a text, A-Z in lower case but for words that may hold a special token."""
    if b"<|" not in text:
        return text.lower().split()
    return [x if b"<|" in x else x.lower() for x in text.split()]


class WordTokens:
    """Token ids of texts, word by word, remembering the words met before.

    Only for byte-level tokenizers that lower-case, drop white space, and join no characters
    across it nor letters with punctuation: there a text's ids are those of its words in turn.
    ``mark`` is a special token of the vocabulary. Words are remembered by their 64-bit hash in
    an open-addressing table, about 25 bytes each.
    """

    def __init__(self, tokenizer_json: str, mark: str = "<|startoftext|>", limit: int = MOST_WORDS):
        from tokenizers import Tokenizer

        # Spark's tasks use all cores already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.alphabet = self.tokenizer.get_vocab_size()
        self.mark, self.mark_id = mark, self.tokenizer.token_to_id(mark)
        # The same model without normalising and splitting, which take most of the time.
        self.plain = Tokenizer(self.tokenizer.model)
        self.limit = limit
        self.clear()

    def clear(self) -> None:
        self.slots = np.full(1 << 16, -1, np.int32)
        self.sums = np.zeros(0, np.int64)
        self.starts = np.zeros(1, np.int32)
        self.ids = np.zeros(0, np.uint16 if self.alphabet <= 1 << 16 else np.int32)

    def find(self, sums: np.ndarray) -> np.ndarray:
        """The number of each word by its hash, -1 for new ones."""
        numbers = np.full(len(sums), -1, np.int32)
        left, slot, last = np.arange(len(sums)), sums & (len(self.slots) - 1), len(self.slots) - 1
        while len(left) and len(self.sums):
            found = self.slots[slot]
            right = (self.sums[found] == sums[left]) & (found >= 0)
            numbers[left[right]] = found[right]
            on = (found >= 0) & ~right
            left, slot = left[on], (slot[on] + 1) & last
        return numbers

    def place(self, first: int) -> None:
        """Enter the words from number ``first`` on; of several that want a slot, one gets it."""
        left = np.arange(first, len(self.sums), dtype=np.int32)
        last = len(self.slots) - 1
        slot = self.sums[first:] & last
        while len(left):
            free = self.slots[slot] < 0
            self.slots[slot[free]] = left[free]
            on = self.slots[slot] != left
            left, slot = left[on], (slot[on] + 1) & last

    def add(self, sums: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        """Remember words whose ids follow one another, ``sizes`` ids each."""
        first = len(self.sums)
        self.sums = np.concatenate([self.sums, sums])
        self.starts = np.concatenate([self.starts, (self.starts[-1] + np.cumsum(sizes)).astype(np.int32)])
        self.ids = np.concatenate([self.ids, ids.astype(self.ids.dtype)])
        if 2 * len(self.sums) > len(self.slots):
            self.slots = np.full(1 << (4 * len(self.sums) - 1).bit_length(), -1, np.int32)
            first = 0
        self.place(first)

    def ids_of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words in turn, and how many each has."""
        starts, sizes = self.starts[numbers], self.starts[numbers + 1] - self.starts[numbers]
        ends = np.cumsum(sizes, dtype=np.int64)
        return self.ids[np.arange(sizes.sum()) + np.repeat(starts - ends + sizes, sizes)], sizes

    def learn(self, words: list[bytes], sums: np.ndarray) -> None:
        """Encode new words: plain ones without normalising, others told apart by a special token.

        Letters and punctuation of a plain word are remembered as words of their own.
        """
        parts = PLAIN.findall(b"\n".join(words))
        counts = np.fromiter((bool(a) + bool(b) for a, b in parts), np.int64, len(words))
        pieces = list(filter(None, itertools.chain.from_iterable(parts)))
        own = np.fromiter(map(hash, pieces), np.int64, len(pieces))
        if len(new := np.flatnonzero(self.find(own) < 0)):
            wanted, first = np.unique(own[new], return_index=True)
            text = b" ".join([pieces[i] for i in new[first].tolist()]).decode("latin-1")
            for old, shown in UNPRINTED:
                text = text.replace(old, shown)
            ids = [x.ids for x in self.plain.encode_batch_fast(text.split(" "), add_special_tokens=False)]
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            self.add(wanted, np.fromiter(itertools.chain.from_iterable(ids), np.int32, int(sizes.sum())), sizes)
        if (counts == 2).any():
            ids, sizes = self.ids_of(self.find(own[np.repeat(counts, counts) == 2]))
            self.add(sums[counts == 2], ids, sizes.reshape(-1, 2).sum(axis=1))
        others = np.flatnonzero(counts == 0)
        special = np.array([b"<|" in words[i] for i in others], bool)
        if len(marked := others[~special]):
            joined = f" {self.mark} ".join(words[i].decode("utf-8", "replace") for i in marked)
            ids = np.array(self.tokenizer.encode(joined, add_special_tokens=False).ids, np.int32)
            ends = np.append(np.flatnonzero(ids == self.mark_id), len(ids))
            self.add(sums[marked], ids[ids != self.mark_id], np.diff(ends, prepend=-1) - 1)
        for i in others[special]:
            ids = self.tokenizer.encode(words[i].decode("utf-8", "replace"), add_special_tokens=False).ids
            self.add(sums[[i]], np.array(ids, np.int32), np.array([len(ids)]))

    def encode(self, texts: list[bytes | None]) -> list[np.ndarray]:
        """The ids of each text; a NULL text has none."""
        words = [words_of(x or b"") for x in texts]
        counts = np.fromiter(map(len, words), np.int64, len(words))
        flat = list(itertools.chain.from_iterable(words))
        if len(self.sums) > self.limit:
            self.clear()
        sums = np.fromiter(map(hash, flat), np.int64, len(flat))
        at = self.find(sums)
        if len(new := np.flatnonzero(at < 0)):
            wanted, first = np.unique(sums[new], return_index=True)
            self.learn([flat[i] for i in new[first].tolist()], wanted)
            at[new] = self.find(sums[new])
        ids, sizes = self.ids_of(at)
        ends = np.append(0, np.cumsum(sizes, dtype=np.int64))
        return np.split(ids, ends[np.cumsum(counts)[:-1]]) if texts else []


def portions(texts: list[bytes | None], most: int = CALL_BYTES) -> Iterator[slice]:
    """Ranges of texts of about ``most`` bytes, so that long texts are not split up all at once."""
    begun = size = 0
    for i, text in enumerate(texts, 1):
        size += len(text or b"")
        if size >= most or i == len(texts):
            yield slice(begun, i)
            begun, size = i, 0


@functools.cache
def word_tokens(tokenizer_json: str) -> WordTokens:
    """One tokenizer per Python worker, shared by its tasks."""
    return WordTokens(tokenizer_json)


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, end it with ``END_ID``, and write files in ascending id order.

    ``path`` must not exist. A NULL or empty text is its end id alone. Rows with a NULL id come
    first; rows that repeat an id are all written, side by side.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(tokenizer_json)
        part, written = TaskContext.get().partitionId(), 0
        ids: list = []
        texts: list[np.ndarray] = []
        waiting = 0

        def block(kind_: pa.DataType) -> pa.RecordBatch:
            nonlocal ids, texts, waiting, written
            columns = [
                pa.array([part], pa.int32()), pa.array([written], pa.int64()), pa.array([waiting], pa.int64()),
                pa.array([ids], pa.list_(kind_)), pa.array([[len(x) for x in texts]], pa.list_(pa.int64())),
                pa.array([encode_block(np.concatenate(texts), tokens.alphabet)], pa.binary()),
            ]
            written += waiting
            ids, texts, waiting = [], [], 0
            return pa.RecordBatch.from_arrays(columns, ["part", "start", "n_ids", "doc_ids", "sizes", "body"])

        for batch in batches:
            names = batch.column(0).to_pylist()
            bodies = batch.column(1).to_pylist()
            for some in portions(bodies):
                for name, text in zip(names[some], tokens.encode(bodies[some]), strict=True):
                    ids.append(name)
                    texts.append(np.append(text, np.uint16(END_ID)))
                    waiting += len(text) + 1
                    if waiting >= BLOCK_IDS:
                        yield block(batch.schema.field(0).type)
            last = batch.schema.field(0).type
        if texts:
            yield block(last)

    ordered = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).repartitionByRange("id")
    schema = f"part int, start long, n_ids long, doc_ids array<{kind}>, sizes array<long>, body binary"
    ordered.sortWithinPartitions("id").mapInArrow(tidy(run), schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id", with_ids: bool = False) -> DataFrame:
    """One row per document in the files: where its ids start, how many, and their checksum.

    ``start`` counts all ids before the document in the whole corpus; ``ids`` are the token ids
    themselves, on request. A damaged block fails the job.
    """
    blocks = spark.read.parquet(path)
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    totals = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    names = ["part", id_col, "start", "n_tokens", "ids_crc32", *(["ids"] if with_ids else [])]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                part, start, docs, sizes = (batch.column(i)[k] for i in range(4))
                ids = decode_block(batch.column(4)[k].as_py()).astype("<u4")
                sizes = np.array(sizes.values, np.int64)
                ends = np.cumsum(sizes)
                checks = [zlib.crc32(ids[a:b]) for a, b in zip(ends - sizes, ends, strict=True)]
                columns = [pa.array(np.full(len(sizes), part.as_py(), np.int32)), docs.values, pa.array(start.as_py() + ends - sizes), pa.array(sizes), pa.array(checks, pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.r_[0, ends].astype(np.int32)), pa.array(ids.astype(np.int64))))
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"part int, `{id_col}` {kind}, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    found = blocks.select("part", "start", "doc_ids", "sizes", "body").mapInArrow(tidy(run), schema).join(offsets, "part")
    return found.withColumn("start", F.col("start") + F.col("offset")).drop("part", "offset")
