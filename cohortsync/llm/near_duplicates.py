"""Near-duplicate documents: SuperMinHash signatures, banding, exact verification, components.

Documents with equal shingle sets collapse to one representative first, so a group of copies
costs one row from then on. Representatives that share a band of their signature meet in a
bucket; buckets with the same members are compared once. Large buckets are compared in pairs
of blocks, so that no task holds a whole bucket, and each comparison reports only links that
join its groups, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortsync.llm.tables import stored
from cohortsync.llm.text import MIX_A, WordHashes, map_texts, mix, shingle_hashes, tidy

SLOTS = 64
BAND_ROWS = 4
#: Documents of a bucket compared with each other, or with those of another block, in one go.
BLOCK = 500


def shingle_set(text: bytes | None, hashes: WordHashes, shingle: int) -> np.ndarray:
    """Sorted distinct hashes of the whole text's shingles."""
    return np.unique(shingle_hashes(hashes.of((text or b"").lower().split()), shingle))


def signatures(values: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
    """SuperMinHash signatures of ``count`` sets; ``owner`` says whose each value is.

    In step j each element puts a value from [j, j + 1) into the j-th slot of its own random
    permutation. Slots keep their minimum, so a set whose slots are all below j + 1 needs no
    further step; sets with many elements stop after one or two.
    """
    out = np.full(count * SLOTS, np.iinfo(np.uint64).max, np.uint64)
    left, order = None, None
    for j in range(SLOTS):
        random = mix(values + np.uint64(j + 1) * MIX_A)
        pick = j + ((random >> np.uint64(32)) % np.uint64(SLOTS - j)).astype(np.int64)
        if order is None:
            slot = pick
        else:
            slot = order[left, pick].astype(np.int64)
            order[left, pick] = order[left, j]
        np.minimum.at(out, owner * SLOTS + slot, np.uint64(j << 32) | (random & np.uint64(0xFFFFFFFF)))
        unfinished = out.reshape(-1, SLOTS).max(axis=1) >= np.uint64((j + 1) << 32)
        going = unfinished[owner]
        if not going.any():
            break
        values, owner = values[going], owner[going]
        if order is None:
            left = np.arange(len(values))
            order = np.tile(np.arange(SLOTS, dtype=np.uint8), (len(values), 1))
            order[left, pick[going]] = 0
        else:
            left = left[going]
    return out.reshape(-1, SLOTS)


def band_keys(slots: np.ndarray) -> np.ndarray:
    """A 64-bit key per band of each signature."""
    bands = slots.reshape(len(slots), -1, BAND_ROWS)
    keys = np.arange(bands.shape[1], dtype=np.uint64) * MIX_A + np.zeros((len(slots), 1), np.uint64)
    for k in range(BAND_ROWS):
        keys = mix(keys * MIX_A + bands[:, :, k])
    return keys.view(np.int64)


def sketch(docs: DataFrame, shingle: int, id_col: str, text_col: str) -> DataFrame:
    """Per document: size and digest of its shingle set, and its band keys."""
    hashes = WordHashes()

    def summarise(texts: list[bytes | None]) -> list[pa.Array]:
        sizes, digests, bands = np.zeros(len(texts), np.int64), [None] * len(texts), [None] * len(texts)
        for part in np.array_split(np.arange(len(texts)), max(1, len(texts) // 500)):
            sets = [shingle_set(texts[i], hashes, shingle) for i in part]
            sizes[part] = [len(x) for x in sets]
            full = [k for k, x in enumerate(sets) if len(x)]
            if full:
                owner = np.repeat(np.arange(len(full)), [len(sets[k]) for k in full])
                keys = band_keys(signatures(np.concatenate([sets[k] for k in full]), owner, len(full)))
                for k, row in zip(full, keys, strict=True):
                    digests[part[k]] = xxhash.xxh3_128_digest(sets[k].tobytes())
                    bands[part[k]] = row
        return [sizes, pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]

    return map_texts(docs, summarise, "n_shingles long, digest binary, bands array<long>", id_col, text_col)


def bucket_members(representatives: DataFrame) -> DataFrame:
    """(rep, key, size): the buckets with company that each representative has to be compared in."""
    rows = representatives.select("rep", F.explode("bands").alias("key"))
    met = rows.groupBy("key").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("rep")).alias("who")).where("size > 1")
    once = met.groupBy("size", "who").agg(F.min("key").alias("key")).select("key", "size")
    return rows.join(once, "key")


def join_groups(sets: list[np.ndarray], sides: np.ndarray, min_percent: int) -> np.ndarray:
    """For each set the first one it is linked with, directly or through others.

    Only pairs of different sides are compared when there are two sides.
    """
    n = len(sets)
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(n), sizes)
    _, element, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    column = (np.cumsum(shared) - 1)[element[shared[element]]]
    bits = np.zeros((n, int(shared.sum()) // 64 + 1), np.uint64)
    np.bitwise_or.at(bits, (owner[shared[element]], column >> 6), np.uint64(1) << (column & 63).astype(np.uint64))
    group = np.arange(n)
    two = sides.any() and not sides.all()
    for i in range(n):
        others = np.flatnonzero(sides) if two else np.arange(i + 1, n)
        others = others[group[others] != group[i]]
        others = others[(100 * np.minimum(sizes[others], sizes[i]) >= min_percent * np.maximum(sizes[others], sizes[i]))]
        if two and sides[i] or not len(others):
            continue
        common = np.bitwise_count(bits[others] & bits[i]).sum(axis=1, dtype=np.int64)
        near = others[100 * common >= min_percent * (sizes[others] + sizes[i] - common)]
        if len(near):
            joined = np.unique(np.r_[group[near], group[i]])
            group[np.isin(group, joined)] = joined[0]
    return group


def verified_links(docs: DataFrame, members: DataFrame, representatives: DataFrame, shingle: int, min_percent: int, id_col: str, text_col: str) -> DataFrame:
    """Links (a, b) between representatives, confirmed on their full shingle sets."""
    wanted = members.groupBy("rep").agg(F.collect_list(F.struct("key", "size")).alias("buckets"))
    wanted = wanted.join(representatives.select("rep", "digest"), "rep")
    texts = docs.select(F.col(id_col).alias("rep"), F.col(text_col).cast("binary").alias("text")).join(wanted, "rep")
    kind = representatives.schema["rep"].dataType.simpleString()
    hashes = WordHashes()

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each set once for every pair of blocks it takes part in."""
        names = ["key", "low", "high", "side", "rep", "elements"]
        for batch in batches:
            rows: list[tuple] = []
            for rep, text, buckets, digest in zip(*(batch.column(k).to_pylist() for k in range(4)), strict=True):
                elements = shingle_set(text, hashes, shingle).tobytes()
                if xxhash.xxh3_128_digest(elements) != digest:
                    continue
                for bucket in buckets:
                    blocks = -(-bucket["size"] // BLOCK)
                    own = xxhash.xxh3_64_intdigest(str(rep)) % blocks
                    rows += ((bucket["key"], min(own, k), max(own, k), int(own > k), rep, elements) for k in range(blocks))
            if rows:
                types = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), batch.schema.field(0).type, pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types, strict=True)], names)

    dealt = texts.select("rep", "text", "buckets", "digest").mapInArrow(
        tidy(deal), f"key long, low int, high int, side int, rep {kind}, elements binary"
    )

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows, found = None, [], []

        def finish() -> None:
            if len(rows) > 1:
                group = join_groups([np.frombuffer(x[2], np.uint64) for x in rows], np.array([x[0] for x in rows]), min_percent)
                found.extend((rows[i][1], rows[g][1]) for i, g in enumerate(group) if i != g)

        for batch in batches:
            columns = [batch.column(k).to_pylist() for k in range(6)]
            for *at, side, rep, elements in zip(*columns, strict=True):
                if at != key:
                    finish()
                    key, rows = at, []
                rows.append((side, rep, elements))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, batch.schema.field(4).type) for x in zip(*found)], ["a", "b"])
                found.clear()
            kind_ = batch.schema.field(4).type
        finish()
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x, kind_) for x in zip(*found)], ["a", "b"])

    ordered = dealt.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
    return ordered.mapInArrow(tidy(compare), f"a {kind}, b {kind}")


def components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each linked node can reach.

    Alternates two steps until nothing changes: every node ties its larger neighbours, then
    its smaller ones, to the smallest it knows. Both are joins and aggregations over links;
    nothing is gathered per node.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges = stored(edges, "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        root = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(root, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b")
        edges = stored(smaller.unionByName(root.select("a", F.col("root").alias("b"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 5, min_percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: set size, group (its smallest document id) and whether it stays.

    Texts are lower-cased (A-Z) and split at white space. Two documents are linked when their
    sets of distinct ``shingle``-word runs share at least ``min_percent`` percent of their
    union; a shorter text is one run. NULL, empty and blank texts are linked with nothing. A
    NULL id stays and belongs to no group; rows that repeat an id share its group.
    """
    sketches = stored(sketch(docs, shingle, id_col, text_col), "sketches")
    representatives = stored(
        sketches.where(F.col("digest").isNotNull() & F.col(id_col).isNotNull())
        .groupBy("digest").agg(F.min(id_col).alias("rep"), F.first("bands").alias("bands")),
        "representatives",
    )
    links = verified_links(docs, bucket_members(representatives), representatives, shingle, min_percent, id_col, text_col)
    linked = components(links)
    roots = representatives.join(linked, F.col("rep") == F.col("node"), "left").select("digest", F.coalesce("component", "rep").alias("component_id"))
    found = sketches.join(roots, "digest", "left")
    group = F.coalesce("component_id", id_col)
    return found.select(id_col, "n_shingles", group.alias("component_id"), F.coalesce(F.col(id_col) == group, F.lit(True)).alias("kept"))
