"""Document quality from text statistics, with gradient-boosted trees.

Executors reduce each whole text to a few statistics. The trees are trained in numpy on
histograms of a bounded sample of labelled documents and flattened into arrays, which score
a batch of documents by walking all of them down each tree at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortsync.llm.text import keep_texts, map_texts, tidy

#: Most labelled documents that a model is trained on, taken by a hash of their id.
TRAINING_ROWS = 20_000
THRESHOLD = 0.3

UPPER = np.zeros(256, bool)
UPPER[65:91] = True
LOWER = np.zeros(256, bool)
LOWER[97:123] = True
DIGIT = np.zeros(256, bool)
DIGIT[48:58] = True
HIGH = np.arange(256) >= 128
SPACE = np.isin(np.arange(256), (9, 10, 11, 12, 13, 32))
STOPS = np.isin(np.arange(256), tuple(b".,;:?'-\"()"))
MARKS = ~(UPPER | LOWER | DIGIT | HIGH | SPACE | STOPS)
CLASSES = np.stack([UPPER, LOWER, DIGIT, HIGH, SPACE, STOPS, MARKS], 1).astype(np.float64)
N_STATISTICS = 22


def statistics(text: bytes | None) -> np.ndarray:
    """Statistics of one whole text; a NULL text counts as empty."""
    out = np.zeros(N_STATISTICS)
    words = (text or b"").split()
    if not words:
        return out
    n = len(words)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    sizes = np.fromiter(map(len, words), np.int64, n)
    distinct = set(words)
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    shares = counts[counts > 0] / len(text)
    pairs = len(set(zip(words, words[1:], words[2:])))
    out[0] = np.log1p(n)
    out[1:8] = counts @ CLASSES / len(text)
    out[8] = sizes.mean()
    out[9] = sizes.std()
    out[10] = len(distinct) / n
    out[11] = len(distinct) / np.sqrt(n)
    out[12] = 1 - len(set(lines)) / len(lines)
    out[13] = n / len(lines)
    out[14] = 1 - pairs / max(n - 2, 1)
    out[15] = -(shares * np.log(shares)).sum()
    out[16] = counts[124] / n
    out[17] = counts[33] / n
    out[18] = (counts[35] + counts[36] + counts[37] + counts[38] + counts[42]) / n
    out[19] = counts[46] / n
    out[20] = np.count_nonzero(sizes == 1) / n
    out[21] = sizes.max()
    return out


@dataclass(frozen=True)
class Trees:
    """Flattened trees: node arrays, with leaves pointing at themselves."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total = np.full(len(rows), self.base)
        at = np.arange(len(rows))
        for root in self.roots:
            node = np.full(len(rows), root)
            for _ in range(self.depth):
                goes_left = rows[at, self.feature[node]] <= self.threshold[node]
                node = np.where(goes_left, self.left[node], self.right[node])
            total += self.value[node]
        return 1 / (1 + np.exp(-total))


def train_trees(
    rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15, least: float = 3.0
) -> Trees:
    """Boost depth-limited trees on logistic loss, choosing splits from histograms.

    Without rows, the model scores everything 0.5; with one label only, near that label.
    """
    mean = np.clip(labels.mean(), 0.01, 0.99) if len(labels) else 0.5
    base = float(np.log(mean / (1 - mean)))
    nodes: list[list[float]] = []
    roots: list[int] = []
    if len(labels) and labels.min() != labels.max():
        edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
        binned = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, rows.T, strict=True)], 1)
        offset = np.arange(rows.shape[1]) * bins
        score = np.full(len(labels), base)

        def grow(members: np.ndarray, slope: np.ndarray, curve: np.ndarray, left_levels: int) -> int:
            number = len(nodes)
            g, h = slope[members].sum(), curve[members].sum()
            nodes.append([0, 0.0, number, number, rate * g / (h + 1)])
            if not left_levels or h < 2 * least:
                return number
            cells = (binned[members] + offset).ravel()
            each = rows.shape[1]
            size = each * bins
            gs = np.bincount(cells, np.repeat(slope[members], each), size).reshape(-1, bins).cumsum(1)
            hs = np.bincount(cells, np.repeat(curve[members], each), size).reshape(-1, bins).cumsum(1)
            gain = gs**2 / (hs + 1) + (g - gs) ** 2 / (h - hs + 1) - g**2 / (h + 1)
            gain[(hs < least) | (h - hs < least)] = 0
            f, b = np.unravel_index(gain.argmax(), gain.shape)
            if gain[f, b] <= 1e-6 or b >= len(edges[f]):
                return number
            low = binned[members, f] <= b
            nodes[number][:2] = [f, edges[f][b]]
            nodes[number][2] = grow(members[low], slope, curve, left_levels - 1)
            nodes[number][3] = grow(members[~low], slope, curve, left_levels - 1)
            return number

        for _ in range(trees):
            chance = 1 / (1 + np.exp(-score))
            start = len(nodes)
            roots.append(grow(np.arange(len(labels)), labels - chance, chance * (1 - chance), depth))
            flat = flatten(nodes[start:], [0], depth, 0.0, start)
            score += np.log(1 / (1 / np.clip(flat.score(rows), 1e-12, 1 - 1e-12) - 1))
    return flatten(nodes, roots, depth, base, 0)


def flatten(nodes: list[list[float]], roots: list[int], depth: int, base: float, start: int) -> Trees:
    """Node arrays of trees whose node numbers begin at ``start``."""
    table = np.array(nodes or [[0, 0, start, start, 0]], np.float64)
    whole = [table[:, k].astype(np.int64) for k in (0, 2, 3)]
    return Trees(whole[0], table[:, 1], whole[1] - start, whole[2] - start, table[:, 4], np.array(roots, np.int64), depth, base)


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and the statistics of its whole text."""

    def summarise(texts: list[bytes | None]) -> list[pa.Array]:
        table = np.stack([statistics(x) for x in texts])
        return [pa.FixedSizeListArray.from_arrays(pa.array(table.ravel()), N_STATISTICS).cast(pa.list_(pa.float64()))]

    return map_texts(docs, summarise, "statistics array<double>", id_col, text_col)


def in_sample(id_col: str, rows: int, max_rows: int = TRAINING_ROWS) -> Column:
    """Whether a document's id is among the about ``max_rows`` of ``rows`` to train on."""
    share = min(1.0, max_rows / max(rows, 1))
    return F.pmod(F.xxhash64(F.col(id_col)), F.lit(1_000_000)) < int(share * 1_000_000)


def fit_quality(statistics_: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality", max_rows: int = TRAINING_ROWS) -> Trees:
    """Train on the labelled documents, at most about ``max_rows`` of them.

    Rows with a NULL id or label are left out; a document labelled twice counts twice.
    """
    labelled = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")
    )
    chosen = labelled.where(in_sample("id", labelled.count(), max_rows))
    features = statistics_.select(F.col(id_col).alias("id"), "statistics")
    sample = features.join(chosen, "id").select("id", "statistics", "label").toArrow().sort_by([("id", "ascending"), ("label", "ascending")])
    rows = np.array(sample.column("statistics").combine_chunks().flatten(), np.float64).reshape(-1, N_STATISTICS)
    return train_trees(rows, np.array(sample.column("label"), np.float64))


def score_quality(statistics_: DataFrame, model: Trees, id_col: str = "doc_id") -> DataFrame:
    """One row per document: id and ``score``, the probability of good quality."""
    schema = f"`{id_col}` {statistics_.schema[id_col].dataType.simpleString()}, score double"

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                rows = np.array(batch.column(1).flatten(), np.float64).reshape(-1, N_STATISTICS)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(rows))], [id_col, "score"])

    return statistics_.select(id_col, "statistics").mapInArrow(tidy(run), schema)


def keep_good_texts(docs: DataFrame, model: Trees, least: float = THRESHOLD, text_col: str = "text") -> DataFrame:
    """The documents, all columns unchanged, that score at least ``least``."""
    return keep_texts(docs, lambda texts: model.score(np.stack([statistics(x) for x in texts])) >= least, text_col)
