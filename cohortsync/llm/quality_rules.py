"""Quality rules on repetition, found with a suffix array over each text's words.

Every text is checked whole. A block of texts shares one suffix array, built by prefix
doubling in numpy; words carry their document in their key, so no repeat spans two texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from cohortsync.llm.text import MIX_A, WordHashes, map_texts, mix

SYMBOLS = b"#*$%&|<>"
BLOCK_WORDS = 400_000


@dataclass(frozen=True)
class Rules:
    """Limits of a kept text.

    A text fails the base rules with fewer than ``min_words`` words, or when more than
    ``max_repeat_percent`` of its words lie in 3-word windows that occur twice. It fails
    the repetition rules when maximal repeats of at least ``min_repeat`` words cover more
    than ``max_covered`` of its words, or its longest repeat is more than ``max_longest``
    of them.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_repeat: int = 5
    max_covered: float = 0.3
    max_longest: float = 0.2


def longest_repeats(words: np.ndarray, document: np.ndarray) -> np.ndarray:
    """For each word: how many words from it on occur elsewhere in the same document.

    ``words`` are hashes, ``document`` numbers the text of each word. The result is the
    larger common prefix with the two neighbours in suffix order.
    """
    n = len(words)
    longest = np.zeros(n, np.int64)
    if n < 2:
        return longest
    place = np.arange(n)
    key = mix(words + document.astype(np.uint64) * MIX_A)
    order = np.argsort(key)
    fresh = np.r_[True, key[order][1:] != key[order][:-1]]
    rank = np.full(n + 1, -1, np.int32)
    rank[order] = np.maximum.accumulate(np.where(fresh, place, 0))
    levels = [rank]
    open_ = order[~(fresh & np.r_[fresh[1:], True])]
    step = 1
    while len(open_):
        after = np.minimum(open_ + step, n)
        pair = rank[open_].astype(np.int64) * (n + 2) + rank[after] + 1
        order = np.argsort(pair)
        moved, pair = open_[order], pair[order]
        at, old = place[: len(moved)], rank[moved]
        fresh = np.r_[True, pair[1:] != pair[:-1]]
        first = np.maximum.accumulate(np.where(np.r_[True, old[1:] != old[:-1]], at, 0))
        rank = rank.copy()
        rank[moved] = old + np.maximum.accumulate(np.where(fresh, at, 0)) - first
        levels.append(rank)
        open_ = moved[~(fresh & np.r_[fresh[1:], True])]
        step *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank[:n]] = place
    a, b = suffixes[:-1], suffixes[1:]
    same = levels[0][a] == levels[0][b]
    a, b = a[same], b[same]
    common = np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        common += (levels[k][a + common] == levels[k][b + common]) * np.int64(1 << k)
    np.maximum.at(longest, a, common)
    np.maximum.at(longest, b, common)
    return longest


def covered(longest: np.ndarray, least: int) -> np.ndarray:
    """Whether each word lies in a repeat of at least ``least`` words."""
    place = np.arange(len(longest))
    ends = np.where(longest >= least, place + longest, 0)
    return np.maximum.accumulate(ends) > place if len(ends) else ends.astype(bool)


def measure(texts: list[bytes | None], hashes: WordHashes, min_repeat: int) -> np.ndarray:
    """Per text: words, letters and other characters in them, symbols, repeated lines, words
    in repeated 3-word windows, words in long repeats, and the longest repeat."""
    out = np.zeros((len(texts), 7), np.int64)
    pending: list[np.ndarray] = []
    numbers: list[int] = []

    def flush() -> None:
        if pending:
            sizes = np.array([len(x) for x in pending])
            document = np.repeat(np.arange(len(pending)), sizes)
            longest = longest_repeats(np.concatenate(pending), document)
            for column, values in ((4, covered(longest, 3)), (5, covered(longest, min_repeat))):
                out[numbers, column] = np.bincount(document, values, len(pending))
            out[numbers, 6] = np.maximum.reduceat(longest, np.r_[0, np.cumsum(sizes)[:-1]])
            pending.clear()
            numbers.clear()

    waiting = 0
    for i, text in enumerate(texts):
        words = (text or b"").split()
        if not words:
            continue
        letters = np.frombuffer(b"".join(words), np.int8)
        lines = [x for x in text.split(b"\n") if x and not x.isspace()]
        out[i, :4] = len(words), np.count_nonzero(letters >= -64), len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines))
        pending.append(hashes.of(words))
        numbers.append(i)
        waiting += len(words)
        if waiting >= BLOCK_WORDS:
            flush()
            waiting = 0
    for i, text in enumerate(texts):
        if text and not out[i, 0]:
            out[i, 2] = len(text) - len(text.translate(None, SYMBOLS))
    flush()
    return out


def check_quality(docs: DataFrame, rules: Rules = Rules(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its counts, its repetition figures and the verdict.

    ``kept`` is true when the text passes the base rules and the repetition rules. A NULL or
    empty text has no words and fails; repeated rows are judged each on its own.
    """
    hashes = WordHashes()

    def summarise(texts: list[bytes | None]) -> list[np.ndarray]:
        found = measure(texts, hashes, rules.min_repeat)
        words, chars, symbols, lines, repeated, long_repeats, longest = found.T
        failed = (words < rules.min_words) | (100 * repeated > rules.max_repeat_percent * words)
        share = long_repeats / np.maximum(words, 1)
        kept = ~failed & (share <= rules.max_covered) & (longest <= rules.max_longest * words)
        return [words, chars, symbols, lines, repeated, failed, kept, share, longest]

    fields = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, repeated_share double, longest_repeat long"
    )
    return map_texts(docs, summarise, fields, id_col, text_col)
