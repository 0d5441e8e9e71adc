"""Language identification: averaged subword embeddings and a linear softmax.

A text is the average of the embeddings of its hashed byte n-grams. Embeddings and softmax
weights are trained together by stochastic gradient descent in numpy on a bounded sample;
for prediction they fold into one score per n-gram bucket and language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortsync.llm.text import map_texts

BUCKETS = 4096
SIZES = (2, 3, 4)
#: Most labelled texts that a model is trained on, taken by a hash of their id.
TRAINING_ROWS = 3000
UNKNOWN = "und"
#: Lower-cases A-Z and turns all other ASCII characters but a-z into a blank.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def has_letter(text: bytes | None) -> bool:
    """Whether a text holds a letter of any script."""
    folded = (text or b"").translate(LETTERS)
    if not folded or folded.isspace():
        return False
    return not folded.translate(None, bytes(range(97, 123))) == folded or any(map(str.isalpha, text.decode("utf-8", "ignore")))


def subwords(text: bytes) -> np.ndarray:
    """How often each bucket's n-grams occur in the whole text, as shares of all n-grams."""
    letters = np.frombuffer(b" " + b" ".join(text.translate(LETTERS).split()) + b" ", np.uint8).astype(np.uint32)
    counts = np.zeros(BUCKETS)
    rolling = letters
    for size in range(2, max(SIZES) + 1):
        rolling = rolling[:-1] * np.uint32(0x01000193) + letters[size - 1 :] if len(rolling) > 1 else rolling[:0]
        if size in SIZES:
            mixed = rolling * np.uint32(0x9E3779B1) + np.uint32(size)
            counts += np.bincount(mixed >> np.uint32(20), minlength=BUCKETS)
    return (counts / max(counts.sum(), 1)).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """Scores per bucket and language, a temperature, and the least score to accept."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    sharpness: float
    accept: float

    def chances(self, rows: np.ndarray) -> np.ndarray:
        logits = (rows @ self.weights + self.bias) * self.sharpness
        logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return logits / logits.sum(axis=1, keepdims=True)


def train(
    rows: np.ndarray, names: list[str], width: int = 16, epochs: int = 30, rate: float = 0.5, accuracy: float = 0.98, seed: int = 7
) -> LanguageModel:
    """Fit embeddings and softmax on four fifths of the rows and calibrate on the rest.

    Calibration picks the temperature with the least log loss, then the lowest score at which
    accepted texts reach ``accuracy``. Without rows the model knows no language.
    """
    languages = sorted(set(names))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0, np.float32), 1.0, 0.0)
    random = np.random.default_rng(seed)
    label = np.searchsorted(languages, names)
    order = random.permutation(len(rows))
    fit, held = np.split(order, [max(1, len(order) * 4 // 5)])
    embed = random.normal(0, 0.1, (BUCKETS, width)).astype(np.float32)
    weights, bias = random.normal(0, 0.1, (width, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)
    scale = np.float32(np.sqrt(BUCKETS))
    target = np.eye(len(languages), dtype=np.float32)[label]
    for epoch in range(epochs):
        pace = np.float32(rate * (1 - epoch / epochs))
        for batch in np.array_split(random.permutation(fit), max(1, len(fit) // 32)):
            x = rows[batch] * scale
            hidden = x @ embed
            logits = hidden @ weights + bias
            chance = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = (target[batch] - chance / chance.sum(axis=1, keepdims=True)) / len(batch)
            step = x.T @ (error @ weights.T)
            weights += pace * hidden.T @ error
            embed += pace * step
            bias += pace * error.sum(axis=0)
    folded = (embed @ weights * scale).astype(np.float32)
    held = held if len(held) else fit
    models = [LanguageModel(languages, folded, bias, s, 0.0) for s in (0.25, 0.5, 1.0, 2.0, 4.0)]
    best = min(models, key=lambda m: -np.log(m.chances(rows[held])[np.arange(len(held)), label[held]] + 1e-9).mean())
    chance = best.chances(rows[held])
    score, right = chance.max(axis=1), chance.argmax(axis=1) == label[held]
    falling = np.argsort(-score)
    good = np.flatnonzero(np.cumsum(right[falling]) >= accuracy * np.arange(1, len(held) + 1))
    accept = float(score[falling][good[-1]]) if len(good) else 1.0
    return LanguageModel(languages, folded, bias, best.sharpness, accept)


def fit_languages(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", max_rows: int = TRAINING_ROWS
) -> LanguageModel:
    """Train on whole labelled texts, at most about ``max_rows`` of them.

    Executors reduce each text to its bucket shares, so what reaches the driver is bounded
    by ``max_rows`` whatever the texts' lengths. Rows with a NULL text or language are left out.
    """
    known = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    share = min(1.0, max_rows / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < int(share * 1_000_000)).select(
        F.struct(F.col(id_col).alias("id"), F.col(lang_col).alias("lang")).alias("known"), F.col(text_col).alias("text")
    )
    rows = map_texts(chosen, lambda texts: [[subwords(x).tobytes() for x in texts]], "shares binary", "known", "text").toArrow()
    known_rows = sorted(zip(rows.column("known").to_pylist(), rows.column("shares").to_pylist(), strict=True), key=lambda x: (x[0]["id"] is None, x[0]["id"] or 0, x[0]["lang"], x[1]))
    table = np.frombuffer(b"".join(x[1] for x in known_rows), np.float32).reshape(-1, BUCKETS)
    return train(table, [x[0]["lang"] for x in known_rows])


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language of each whole text, its calibrated score, and whether the score is accepted.

    A NULL text or one without a letter is ``und`` with score 0, as is every text when the
    model knows no language. ``accepted`` is false where the score is too low to trust.
    """

    def summarise(texts: list[bytes | None]) -> list[pa.Array]:
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        known = [i for i, x in enumerate(texts) if has_letter(x)] if model.languages else []
        for part in (known[k : k + 256] for k in range(0, len(known), 256)):
            chance = model.chances(np.stack([subwords(texts[i]) for i in part]))
            scores[part] = chance.max(axis=1)
            for i, k in zip(part, chance.argmax(axis=1), strict=True):
                names[i] = model.languages[k]
        accepted = (scores >= model.accept) & (scores > 0)
        return [pa.array(names, pa.string()), pa.array(scores), pa.array(accepted)]

    return map_texts(docs, summarise, "lang_pred string, score double, accepted boolean", id_col, text_col)
