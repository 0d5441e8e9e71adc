"""Hard negatives: for each anchor and positive, the closest vectors of other labels.

Vectors are rounded to integers, so inner products are exact. Anchors and candidates are packed
into tiles sorted by label, and every anchor tile meets every candidate tile once per pass, with
Strassen's multiplication. Each pair of tiles keeps a few rows per anchor, and these short lists
merge into the final ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortsync.llm.tables import stored
from cohortsync.llm.text import tidy

SCALE = 256
ANCHOR_TILE, CANDIDATE_TILE = 512, 2048
#: Matrices with a side of at most this many are multiplied directly.
LEAF = 8
#: Rows handed to a Python worker at once, where a row is a pair of tiles.
PAIRS = 16
TILE = "first long, last long, n int, width int, labels binary, ids binary, vectors binary, goals binary, partners binary"
#: No positive: no score fits its window.
NONE = np.iinfo(np.int64).min


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product by Strassen's seven products of quarters; odd sides get a row of zeros.

    Integers stay exact: sums that leave the range of 64 bits on the way come back into it.
    """
    rows, inner, columns = a.shape[0], a.shape[1], b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return a @ b
    if rows % 2 or inner % 2 or columns % 2:
        a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
        b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
        return multiply(a, b)[:rows, :columns]
    i, k, j = rows // 2, inner // 2, columns // 2
    a11, a12, a21, a22 = a[:i, :k], a[:i, k:], a[i:, :k], a[i:, k:]
    b11, b12, b21, b22 = b[:k, :j], b[:k, j:], b[k:, :j], b[k:, j:]
    p1 = multiply(a11 + a22, b11 + b22)
    p2 = multiply(a21 + a22, b11)
    p3 = multiply(a11, b12 - b22)
    p4 = multiply(a22, b21 - b11)
    p5 = multiply(a11 + a12, b22)
    out = np.empty((rows, columns), a.dtype)
    out[:i, :j] = p1 + p4 - p5 + multiply(a12 - a22, b21 + b22)
    out[:i, j:] = p3 + p5
    out[i:, :j] = p2 + p4
    out[i:, j:] = p1 - p2 + p3 + multiply(a21 - a11, b11 + b12)
    return out


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, anchor: Column) -> DataFrame:
    """(label, id, vector, anchor): rows that can take part, components as whole numbers."""
    x = F.col(vector_col).cast("array<double>")
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v) < F.lit(float("inf")), F.lit(False)))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite)
    whole = F.transform(x, lambda v: F.floor(v * SCALE))
    return rows.select(F.col(label_col).cast("long").alias("label"), F.col(id_col).cast("long").alias("id"), whole.alias("vector"), anchor.alias("anchor"))


def pack(rows: DataFrame, size: int) -> DataFrame:
    """Tiles of up to ``size`` vectors, in order of label and id.

    ``rows`` has label, id, vector, and per row the scores and ids of its positives (or NULL).
    """

    def tile(rows_: list[dict]) -> dict:
        width = max(len(x["vector"]) for x in rows_)
        table = np.zeros((len(rows_), width), np.int64)
        for i, x in enumerate(rows_):
            table[i, : len(x["vector"])] = x["vector"]
        small = table.astype(np.int16)
        most = max((len(x["goals"] or ()) for x in rows_), default=0)
        goals = [[*(x["goals"] or ()), *[NONE] * (most - len(x["goals"] or ()))] for x in rows_]
        partners = [[*(x["partners"] or ()), *[0] * (most - len(x["partners"] or ()))] for x in rows_]
        numbers = {"labels": [x["label"] for x in rows_], "ids": [x["id"] for x in rows_], "goals": goals, "partners": partners}
        return {
            "first": rows_[0]["label"], "last": rows_[-1]["label"], "n": len(rows_), "width": width,
            "vectors": (small if (small == table).all() else table).tobytes(),
            **{k: np.array(v, np.int64).tobytes() for k, v in numbers.items()},
        }

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[dict] = []
        last = None
        for batch in batches:
            for row in batch.to_pylist():
                if (row["label"], row["id"]) == last:
                    continue
                last = (row["label"], row["id"])
                waiting.append(row)
                if len(waiting) == size:
                    yield pa.RecordBatch.from_pylist([tile(waiting)], schema)
                    waiting = []
        if waiting:
            yield pa.RecordBatch.from_pylist([tile(waiting)], schema)

    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in TILE.split(", "))])
    ordered = rows.select("label", "id", "vector", "goals", "partners").repartitionByRange("label", "id")
    return ordered.sortWithinPartitions("label", "id", "vector").mapInArrow(tidy(run), TILE)


class Tile:
    """The vectors of a packed row."""

    def __init__(self, row: dict, side: str):
        n, data = row[f"{side}n"], row[f"{side}vectors"]
        kind = np.int16 if len(data) == 2 * n * row[f"{side}width"] else np.int64
        self.vectors = np.frombuffer(data, kind).reshape(n, -1).astype(np.int64)
        self.labels, self.ids = (np.frombuffer(row[side + x], np.int64) for x in ("labels", "ids"))
        self.goals, self.partners = (np.frombuffer(row[side + x], np.int64).reshape(n, -1) for x in ("goals", "partners"))


def scores(a: Tile, b: Tile) -> np.ndarray:
    """Inner products of all vectors of two tiles; shorter vectors end in zeros."""
    width = max(a.vectors.shape[1], b.vectors.shape[1])
    left, right = (np.pad(x.vectors, ((0, 0), (0, width - x.vectors.shape[1]))) for x in (a, b))
    largest = [int(np.abs(x.astype(float)).max(initial=0)) for x in (left, right)]
    if width * largest[0] * largest[1] * CANDIDATE_TILE >= 1 << 62:
        left, right = left.astype(object), right.astype(object)
    return multiply(left, np.ascontiguousarray(right.T))


def ranked(found: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row, sort keys in ascending order, and the column order behind them.

    A key holds a score and, for ties, how small the id is; forbidden columns come first.
    """
    width = len(ids)
    by_id = np.argsort(-ids, kind="stable")
    keys = found[:, by_id] * width + np.arange(width)
    keys[~allowed[:, by_id]] = NONE
    return np.sort(keys, axis=1), by_id


def nearest_positives(a: Tile, b: Tile, most: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(anchor, label, positive, score) columns: the best of the same label in one tile pair."""
    allowed = (a.labels[:, None] == b.labels) & (a.ids[:, None] != b.ids)
    keys, order = ranked(scores(a, b), allowed, b.ids)
    for k in range(1, min(most, len(order)) + 1):
        key = keys[:, -k]
        rows = np.flatnonzero(key != NONE)
        yield a.ids[rows], a.labels[rows], b.ids[order[(key[rows] % len(order)).astype(np.int64)]], key[rows] // len(order)


def window_negatives(a: Tile, b: Tile, most: int, low: int, high: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(anchor, label, positive, score, negative, score) columns: for each positive, the best of
    other labels within its window in one tile pair."""
    allowed = (a.labels[:, None] != b.labels) & (a.ids[:, None] != b.ids)
    keys, order = ranked(scores(a, b), allowed, b.ids)
    width = len(order)
    for slot in range(a.goals.shape[1]):
        goal = a.goals[:, slot].astype(keys.dtype)
        real = a.goals[:, slot] != NONE
        goal = np.where(real, goal, 0)
        least, limit = -(-low * goal // 100), high * goal // 100
        below = (keys < ((limit + 1) * width)[:, None]).sum(axis=1)
        for k in range(1, most + 1):
            at = np.maximum(below - k, 0)
            key = keys[np.arange(len(keys)), at]
            rows = np.flatnonzero(real & (below >= k) & (key != NONE) & (key >= least * width))
            found = b.ids[order[(key[rows] % width).astype(np.int64)]]
            yield a.ids[rows], a.labels[rows], a.partners[rows, slot], a.goals[rows, slot], found, key[rows] // width


def compare(anchors: DataFrame, candidates: DataFrame, where: Column, find, fields: list[str]) -> DataFrame:
    """``find`` applied to each pair of an anchor tile and a candidate tile that meets ``where``."""
    pairs = anchors.select(*(F.col(c).alias(f"a_{c}") for c in anchors.columns)).join(
        candidates.select(*(F.col(c).alias(f"b_{c}") for c in candidates.columns)), where
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                for columns in find(Tile(row, "a_"), Tile(row, "b_")):
                    yield pa.RecordBatch.from_arrays([pa.array(x.tolist(), pa.int64()) for x in columns], fields)

    return pairs.mapInArrow(tidy(run), ", ".join(f"{x} long" for x in fields))


@contextmanager
def small_batches(spark: SparkSession):
    """Jobs inside hand few rows at a time to Python workers, as pairs of tiles are large."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, PAIRS)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def mine_hard_negatives(
    vectors: DataFrame, anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
) -> DataFrame:
    """Per anchor and positive, the best vectors of other labels that score less than the positive.

    Anchors are the rows where ``anchor`` holds. Scores are inner products of components as
    floor(256 * x). A positive is one of the anchor's ``positives`` best rows of its own label; its
    negatives score ``low`` to ``high`` per cent of its score. Ties go to the smaller id.

    Rows with a NULL id, label or vector, or with a NULL or infinite component, take no part.
    Vectors of different lengths are compared as if the shorter one ended in zeros. Rows that
    repeat id and label count once; an id under two labels is no partner of itself. Ids and
    labels are integers, and scores must fit 64 bits. An empty table gives no rows.
    """
    rows = whole_vectors(vectors, id_col, vector_col, label_col, anchor)
    nothing = F.lit(None).cast("array<long>")
    plain = rows.withColumns({"goals": nothing, "partners": nothing})
    candidates = stored(pack(plain, CANDIDATE_TILE), "candidate_tiles")
    anchors = stored(pack(plain.where("anchor"), ANCHOR_TILE), "anchor_tiles")
    one = Window.partitionBy("anchor_id", "label")
    with small_batches(vectors.sparkSession):
        same = (F.col("a_first") <= F.col("b_last")) & (F.col("b_first") <= F.col("a_last"))
        near = compare(anchors, candidates, same, lambda a, b: nearest_positives(a, b, positives), ["anchor_id", "label", "positive_id", "positive_score"])
        rank = F.row_number().over(one.orderBy(F.desc("positive_score"), "positive_id"))
        near = near.withColumn("rank", rank).where(F.col("rank") <= positives)
        near = stored(near, "positives")
    goals = near.groupBy(F.col("anchor_id").alias("id"), "label").agg(F.sort_array(F.collect_list(F.struct("rank", "positive_score", "positive_id"))).alias("found"))
    aimed = rows.where("anchor").join(goals, ["id", "label"]).select("label", "id", "vector", F.col("found.positive_score").alias("goals"), F.col("found.positive_id").alias("partners"))
    targets = stored(pack(aimed, ANCHOR_TILE), "anchor_tiles")
    fields = ["anchor_id", "label", "positive_id", "positive_score", "negative_id", "negative_score"]
    with small_batches(vectors.sparkSession):
        other = ~((F.col("a_first") == F.col("a_last")) & (F.col("b_first") == F.col("b_last")) & (F.col("a_first") == F.col("b_first")))
        hard = compare(targets, candidates, other, lambda a, b: window_negatives(a, b, negatives, low, high), fields)
        each = Window.partitionBy("anchor_id", "label", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
        hard = hard.withColumn("rank", F.row_number().over(each)).where(F.col("rank") <= negatives)
        return stored(hard.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"), "hard_negatives")
