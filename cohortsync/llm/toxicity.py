"""Toxicity of texts from their nearest labelled examples.

Texts are compared by the exact cosine of TF-IDF vectors over word stems that tell toxic from
other examples. An inverted index keeps, for every stem and block of examples, the largest
weight; blocks that cannot hold one of the nearest examples are skipped without changing the
result. The examples found vote by their distance, and are returned as evidence.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortsync.llm.language_id import LETTERS
from cohortsync.llm.quality_classifier import in_sample
from cohortsync.llm.text import map_texts

#: Bytes of a word that make a stem; the rest of a word is often an ending.
STEMS = (4, 5)
#: Labelled texts that become examples, at most, taken by a hash of their id.
EXAMPLES = 10_000
#: A stem counts when this many examples have it and its use differs between the labels with
#: this chi-square value (a chance of about 1 in 100,000 for an unrelated stem).
LEAST_EXAMPLES, LEAST_CHI_SQUARE = 3, 20.0
MOST_STEMS = 2000
NEAREST = 10
BLOCK = 64
#: Added to each distance, so that an equal example outvotes others but is not alone.
NEARBY = 0.1
LEVELS = 10


def stems(text: bytes | None) -> list[bytes]:
    """The stems of a text's words, repeats included; words of ASCII and other letters count."""
    words = (text or b"").translate(LETTERS).split()
    short, long = STEMS
    return [w[:short] for w in words] + [w[:long] for w in words if len(w) > short]


class BlockMaxIndex:
    """Postings of example vectors, and the largest weight per term in each block of examples."""

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], n_terms: int):
        self.blocks = max(1, -(-len(vectors) // BLOCK))
        example = np.repeat(np.arange(len(vectors)), [len(x[0]) for x in vectors]).astype(np.int64)
        term = np.concatenate([np.zeros(0, np.int64), *(x[0] for x in vectors)])
        weight = np.concatenate([np.zeros(0), *(x[1] for x in vectors)])
        cell = term * self.blocks + example // BLOCK
        order = np.lexsort((example, cell))
        self.example, self.weight = example[order], weight[order]
        self.starts = np.searchsorted(cell[order], np.arange(n_terms * self.blocks + 1))
        self.most = np.zeros(n_terms * self.blocks)
        np.maximum.at(self.most, cell, weight)
        self.most = self.most.reshape(n_terms, self.blocks)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of highest cosine above 0, ties by number, and their cosines."""
        names, scores = np.zeros(0, np.int64), np.zeros(0)
        bounds = weights @ self.most[terms]
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or (len(scores) == k and bounds[block] < scores[-1] - 1e-12):
                break
            cells = terms * self.blocks + block
            begins, sizes = self.starts[cells], self.starts[cells + 1] - self.starts[cells]
            at = np.arange(sizes.sum()) + np.repeat(begins - np.cumsum(sizes) + sizes, sizes)
            found = np.bincount(self.example[at] - block * BLOCK, self.weight[at] * np.repeat(weights, sizes), BLOCK)
            hit = np.flatnonzero(found)
            names, scores = np.append(names, hit + block * BLOCK), np.append(scores, found[hit])
            best = np.lexsort((names, -np.round(scores, 12)))[:k]
            names, scores = names[best], scores[best]
        return names, scores


def vote(scores: np.ndarray, toxic: np.ndarray) -> float:
    """The share of toxic examples among the nearest, each weighted by its closeness."""
    closeness = 1 / (1 - np.minimum(scores, 1) + NEARBY)
    return float(closeness @ toxic / closeness.sum())


@dataclass(frozen=True)
class ToxicityModel:
    """Stems with their rarity, indexed examples, and how votes translate into probabilities."""

    numbers: dict[bytes, int]
    rarity: np.ndarray
    index: BlockMaxIndex
    names: list
    toxic: np.ndarray
    levels: np.ndarray
    without_stems: float

    def vector(self, counts: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
        return weigh(counts, self.numbers, self.rarity)

    def score(self, text: bytes | None) -> tuple[float, list[tuple]]:
        """Probability of toxicity, and the nearest examples as (name, cosine, toxic)."""
        counts = Counter(filter(self.numbers.__contains__, stems(text)))
        near, scores = self.index.nearest(*self.vector(counts), NEAREST) if counts else ((), ())
        if not len(near):
            return self.without_stems, []
        evidence = [(self.names[i], float(s), bool(self.toxic[i])) for i, s in zip(near, scores, strict=True)]
        return calibrated(vote(scores, self.toxic[near]), self.levels), evidence


def weigh(counts: dict[bytes, int], numbers: dict[bytes, int], rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A TF-IDF vector of length 1: ascending stem numbers and their weights."""
    terms = np.array([numbers[x] for x in counts], np.int64)
    order = np.argsort(terms)
    weights = ((1 + np.log(np.array(list(counts.values()), float))) * rarity[terms])[order]
    return terms[order], weights / np.sqrt(weights @ weights) if len(weights) else weights


def calibrated(share: float, levels: np.ndarray) -> float:
    return float(np.interp(share, (np.arange(len(levels)) + 0.5) / len(levels), levels))


def telling_stems(counts: list[dict[bytes, int]], toxic: np.ndarray) -> tuple[dict[bytes, int], np.ndarray]:
    """Numbers and rarity of the stems whose use differs most between the labels."""
    all_, bad = Counter(), Counter()
    for found, label in zip(counts, toxic, strict=True):
        all_.update(found.keys())
        if label:
            bad.update(found.keys())
    names = sorted(x for x, n in all_.items() if n >= LEAST_EXAMPLES)
    n, total = len(counts), int(toxic.sum())
    have, have_bad = (np.array([c[x] for x in names], float) for c in (all_, bad))
    spread = have * (n - have) * total * (n - total)
    chi = n * (have_bad * n - have * total) ** 2 / np.maximum(spread, 1)
    chosen = [i for i in np.argsort(-chi, kind="stable")[:MOST_STEMS].tolist() if chi[i] >= LEAST_CHI_SQUARE]
    return {names[i]: k for k, i in enumerate(chosen)}, np.log((1 + n) / (1 + have[chosen])) + 1


def train(names: list, counts: list[dict[bytes, int]], toxic: np.ndarray) -> ToxicityModel:
    """Index the examples and calibrate votes by judging each example from the others."""
    numbers, rarity = telling_stems(counts, toxic)
    vectors = [weigh({x: c for x, c in found.items() if x in numbers}, numbers, rarity) for found in counts]
    empty = np.array([not len(x[0]) for x in vectors], bool)
    # Examples with the same heaviest stem share blocks, which lets more blocks be skipped.
    order = sorted(np.flatnonzero(~empty).tolist(), key=lambda i: (int(vectors[i][0][vectors[i][1].argmax()]), i))
    index, labels = BlockMaxIndex([vectors[i] for i in order], len(numbers)), toxic[order].astype(float)
    tries, hits = np.zeros(LEVELS), np.zeros(LEVELS)
    for place, i in enumerate(order):
        near, scores = index.nearest(*vectors[i], NEAREST + 1)
        others = near != place
        if others.any():
            level = min(int(vote(scores[others][:NEAREST], labels[near[others][:NEAREST]]) * LEVELS), LEVELS - 1)
            tries[level] += 1
            hits[level] += labels[place]
    levels = np.maximum.accumulate((hits + (np.arange(LEVELS) + 0.5) / LEVELS) / (tries + 1))
    return ToxicityModel(numbers, rarity, index, [names[i] for i in order], labels, levels, float(toxic[empty].sum() / (empty.sum() + 1)))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", max_rows: int = EXAMPLES
) -> ToxicityModel:
    """Learn from whole labelled texts, at most about ``max_rows`` of them.

    Executors reduce each text to its distinct stems. Rows with a NULL id or label are left out;
    a document that is labelled both ways counts as toxic, and rows that repeat an id are an
    example each. Without examples every text scores 0.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    known = known.groupBy(F.col(id_col).alias("label_id")).agg(F.max(F.col(label_col).cast("int") > 0).alias("toxic"))
    # The broadcast side has at most about ``max_rows`` ids.
    chosen = F.broadcast(known.where(in_sample("label_id", known.count(), max_rows)))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen, F.col("id") == F.col("label_id"))

    def summarise(texts: list[bytes | None]) -> list[pa.Array]:
        found = [Counter(stems(x)) for x in texts]
        return [pa.array([list(x) for x in found], pa.list_(pa.binary())), pa.array([list(x.values()) for x in found], pa.list_(pa.int32()))]

    sample = map_texts(rows.select(F.struct("id", "toxic").alias("known"), "text"), summarise, "stems array<binary>, counts array<int>", "known")
    found = sorted(sample.toArrow().to_pylist(), key=lambda x: (x["known"]["id"], x["known"]["toxic"], x["stems"]))
    counts = [dict(zip(x["stems"], x["counts"], strict=True)) for x in found]
    return train([x["known"]["id"] for x in found], counts, np.array([x["known"]["toxic"] for x in found], bool))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``score``, and the nearest labelled examples as ``evidence``.

    A NULL text, or one without a telling stem, has no evidence and scores as such examples do.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    fields = f"score double, evidence array<struct<example:{kind},similarity:double,toxic:boolean>>"

    def summarise(texts: list[bytes | None]) -> list[pa.Array]:
        found = [model.score(x) for x in texts]
        evidence = [[{"example": a, "similarity": b, "toxic": c} for a, b, c in x[1]] for x in found]
        example = pa.array([x for x in model.names[:1]]).type if model.names else pa.int64()
        return [pa.array([x[0] for x in found]), pa.array(evidence, pa.list_(pa.struct([("example", example), ("similarity", pa.float64()), ("toxic", pa.bool_())])))]

    return map_texts(docs, summarise, fields, id_col, text_col)
