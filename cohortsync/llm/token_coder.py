"""Lossless compression of token ids: a context-mixing range coder in numpy.

A block is cut into lanes that are coded side by side with one shared, adaptive model, so each
numpy operation handles one id of every lane. The chance of an id mixes three predictions: its
frequency in the block so far (order 0) and the id that last followed the previous one (order 1)
or the previous two (order 2), each weighted by how often such a prediction came true. Blocks
start from an empty model and carry a checksum, so each can be read on its own.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

U = np.uint64
#: Frequencies of a model add up to 2**22, weights to 2**10.
TOTAL_BITS, WEIGHT_BITS = 22, 10
LANES, LANE_IDS = 8192, 128
REFRESH = 8
CONTEXTS = 1 << 17
#: How a context's trust rises with each right prediction; a wrong one sets it to 0.
RISE = np.array([1, 2, 3, 4, 5, 6, 7, 7], np.int8)
HEADER = struct.Struct("<4sIIIII")
MAGIC = b"TOK1"


class Model:
    """What is known about the next id of each lane; encoder and decoder update it alike."""

    def __init__(self, lanes: int, alphabet: int):
        self.alphabet = alphabet
        self.counts = np.ones(alphabet, np.int64)
        self.next = [np.zeros(alphabet, np.int32), np.zeros(CONTEXTS, np.int32)]
        self.trust = [np.zeros(alphabet, np.int8), np.zeros(CONTEXTS, np.int8)]
        self.right = np.ones((2, 8), np.int64)
        self.tries = np.full((2, 8), 8, np.int64)
        self.last = np.zeros(lanes, np.int64)
        self.before = np.zeros(lanes, np.int64)
        self.seen: list[np.ndarray] = []
        self.steps = 0
        self.refresh()

    def refresh(self) -> None:
        if self.seen:
            self.counts += 16 * np.bincount(np.concatenate(self.seen), minlength=self.alphabet)
            self.seen = []
        ends = np.cumsum(self.counts)
        spread = ends * ((1 << TOTAL_BITS) - self.alphabet) // ends[-1] + np.arange(1, self.alphabet + 1)
        self.starts = np.concatenate(([0], spread)).astype(np.uint32)
        self.weight = self.right * 1000 // self.tries

    def predict(self) -> None:
        self.context = [self.last, (self.last * 40503 + self.before * 10007) & (CONTEXTS - 1)]
        self.guess = [self.next[k][self.context[k]] for k in (0, 1)]
        self.level = [self.trust[k][self.context[k]] for k in (0, 1)]
        second = self.weight[1][self.level[1]]
        first = self.weight[0][self.level[0]] * ((1 << WEIGHT_BITS) - second) >> WEIGHT_BITS
        self.plain = (1 << WEIGHT_BITS) - first - second
        self.bonus = [first << TOTAL_BITS, second << TOTAL_BITS]

    def update(self, ids: np.ndarray) -> None:
        told = self.steps % REFRESH == 0 or self.steps < REFRESH
        for k in (0, 1):
            hit = self.guess[k] == ids
            if told:
                self.right[k] += np.bincount(self.level[k][hit], minlength=8)
                self.tries[k] += np.bincount(self.level[k], minlength=8)
            self.next[k][self.context[k]] = ids
            self.trust[k][self.context[k]] = RISE[self.level[k]] * hit
        self.before, self.last = self.last, ids
        self.seen.append(ids)
        self.steps += 1
        if self.steps % REFRESH == 0 or self.steps < REFRESH:
            self.refresh()


def settle(low: np.ndarray, width: np.ndarray):
    """Shift out 16 bits wherever they are settled or the interval has become too narrow.

    Yields the lanes and their 16-bit words; ``low`` and ``width`` change in place.
    """
    lanes, a, b = None, low, width
    while True:
        fixed = (a ^ (a + b)) < U(1 << 48)
        going = np.flatnonzero(fixed | (b < U(1 << 40)))
        if not len(going):
            return
        lanes = going if lanes is None else lanes[going]
        a, b = a[going], b[going]
        narrow = np.flatnonzero(~fixed[going])
        b[narrow] = (U(0) - a[narrow]) & U((1 << 40) - 1)
        yield lanes, (a >> U(48)).astype(np.uint16)
        a, b = a << U(16), b << U(16)
        low[lanes], width[lanes] = a, b


def encode_block(ids: np.ndarray, alphabet: int) -> bytes:
    """Compress ids below ``alphabet``; an empty array is a valid block."""
    lanes = min(LANES, max(1, len(ids) // LANE_IDS))
    steps = -(-len(ids) // lanes)
    table = np.zeros(lanes * steps, np.int64)
    table[: len(ids)] = ids
    columns = np.ascontiguousarray(table.reshape(lanes, steps).T)
    model = Model(lanes, alphabet)
    low, width = np.zeros(lanes, U), np.full(lanes, np.iinfo(U).max, U)
    owners, words = [], []
    for now in columns:
        model.predict()
        start = model.plain * model.starts[now]
        size = model.plain * (model.starts[now + 1] - model.starts[now])
        for guess, bonus in zip(model.guess, model.bonus, strict=True):
            start += bonus * (guess < now)
            size += bonus * (guess == now)
        unit = width >> U(TOTAL_BITS + WEIGHT_BITS)
        low += unit * start.astype(U)
        width = unit * size.astype(U)
        for which, word in settle(low, width):
            owners.append(which.astype(np.uint16))
            words.append(word)
        model.update(now)
    last = (low + U((1 << 32) - 1)) >> U(32)
    for word in (last >> U(16), last & U(0xFFFF)):
        owners.append(np.arange(lanes, dtype=np.uint16))
        words.append(word.astype(np.uint16))
    owner = np.concatenate(owners)
    body = np.concatenate(words)[np.argsort(owner, kind="stable")].astype("<u2").tobytes()
    sizes = np.bincount(owner, minlength=lanes).astype("<u4").tobytes()
    check = zlib.crc32(ids.astype("<u4").tobytes())
    return HEADER.pack(MAGIC, len(ids), alphabet, lanes, steps, check) + sizes + body


def decode_block(block: bytes) -> np.ndarray:
    """The ids of a block; a damaged block raises ``ValueError``."""
    magic, count, alphabet, lanes, steps, check = HEADER.unpack_from(block)
    if magic != MAGIC:
        raise ValueError("not a token block")
    sizes = np.frombuffer(block, "<u4", lanes, HEADER.size).astype(np.int64)
    words = np.frombuffer(block, "<u2", -1, HEADER.size + 4 * lanes).astype(U)
    ends = np.cumsum(sizes)
    words = np.append(words, U(0))
    at = ends - sizes

    def take(which: np.ndarray) -> np.ndarray:
        word = np.where(at[which] < ends[which], words[np.minimum(at[which], len(words) - 1)], U(0))
        at[which] += 1
        return word

    everyone = np.arange(lanes)
    code = np.zeros(lanes, U)
    for _ in range(4):
        code = code << U(16) | take(everyone)
    model = Model(lanes, alphabet)
    low, width = np.zeros(lanes, U), np.full(lanes, np.iinfo(U).max, U)
    out = np.empty((steps, lanes), np.int64)
    for step in range(steps):
        model.predict()
        unit = width >> U(TOTAL_BITS + WEIGHT_BITS)
        value = np.minimum((code - low) // unit, U((1 << (TOTAL_BITS + WEIGHT_BITS)) - 1)).astype(np.int64)
        starts, plain = model.starts, model.plain
        rest, ids = value, np.full(lanes, -1, np.int64)
        swap = model.guess[1] < model.guess[0]
        same = model.guess[0] == model.guess[1]
        both = model.bonus[0] + model.bonus[1]
        lower = np.where(swap, model.bonus[1], model.bonus[0])
        for guess, gain in (
            (np.minimum(*model.guess), np.where(same, both, lower)),
            (np.maximum(*model.guess), np.where(same, 0, both - lower)),
        ):
            past = rest - plain * starts[guess]
            inside = (past >= 0) & (past < plain * (starts[guess + 1] - starts[guess]) + gain) & (ids < 0)
            ids[inside] = guess[inside]
            rest = rest - gain * (past >= gain)
        other = np.flatnonzero(ids < 0)
        wanted = (rest[other] / plain[other]).astype(np.uint32)
        order = np.argsort(wanted)
        ids[other[order]] = np.searchsorted(starts, wanted[order], side="right") - 1
        start, size = plain * starts[ids], plain * (starts[ids + 1] - starts[ids])
        for guess, bonus in zip(model.guess, model.bonus, strict=True):
            start += bonus * (guess < ids)
            size += bonus * (guess == ids)
        low += unit * start.astype(U)
        width = unit * size.astype(U)
        for which, _ in settle(low, width):
            code[which] = code[which] << U(16) | take(which)
        model.update(ids)
        out[step] = ids
    ids = np.ascontiguousarray(out.T).ravel()[:count]
    if zlib.crc32(ids.astype("<u4").tobytes()) != check:
        raise ValueError("damaged token block")
    return ids
