"""Repairing the structure of conversations at the least cost.

A sound conversation is an optional system turn, then pairs of a user and an assistant turn, or
nothing. A repair keeps, re-roles or deletes turns and inserts empty ones. It is the cheapest parse
of the turns by a weighted grammar in Chomsky normal form. Its symbols say which turns may stand
before and after a span::

    Conversation -> Span[start, start] | Span[start, assistant]
    Span[p, q]   -> Span[p, r] Span[r, q] | one turn, edited

A cell holds, for each symbol, the least (cost, edits) of a span, with insertions around its turns
already included. As a symbol fixes both neighbours of a span, any one place to split a span gives
the same cell, so cells are combined bottom-up from spans of 1, 2, 4, ... turns, and a long
conversation may be parsed in parts by several tasks.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortsync.llm.text import tidy

BLANKS = " \t\n\x0b\f\r"
RE_ROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
START, SYSTEM, USER, ASSISTANT = range(4)
#: Where a turn with this role initial may follow, and where it leads.
MOVES = {"s": [(START, SYSTEM)], "u": [(START, USER), (SYSTEM, USER), (ASSISTANT, USER)], "a": [(USER, ASSISTANT)]}
LEGAL = {"su", "ua", "au"}

#: (cost, edits) per symbol Span[p, q], at place 4 * p + q; None where no repair leads there.
Cell = tuple[tuple[int, str] | None, ...]


def cell(found: Iterable[tuple[int, int, int, str]]) -> Cell:
    """The cell of the cheapest of (p, q, cost, edits); ties go to the ASCII-least edits."""
    best: dict[int, tuple[int, str]] = {}
    for p, q, cost, edits in found:
        best[4 * p + q] = min(best.get(4 * p + q, (cost, edits)), (cost, edits))
    return tuple(best.get(k) for k in range(16))


def combine(left: Cell, right: Cell) -> Cell:
    """The cell of two spans that follow one another."""
    return cell(
        (p, q, a[0] + b[0], a[1] + b[1])
        for p in range(4) for r in range(4) if (a := left[4 * p + r])
        for q in range(4) if (b := right[4 * r + q])
    )


#: Short spans recur in many conversations.
combine_short = functools.lru_cache(50_000)(combine)
NOTHING = cell((p, p, 0, "") for p in range(4))
ONE_INSERTED = cell([*((p, p, 0, "") for p in range(4)), *((p, q, INSERT, "I") for x in "ua" for p, q in MOVES[x])])
#: What insertions alone can do: two reach every state that any number of them reaches.
INSERTED = combine(ONE_INSERTED, ONE_INSERTED)


@functools.cache
def turn_cell(initial: str, fault: str) -> Cell:
    """One turn: kept, given another role, or deleted, with insertions before and after it."""
    edits = [(p, p, DELETE, "D") for p in range(4)]
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED if fault == "truncated" else 0
        edits += [(p, q, extra, "K") for p, q in MOVES.get(initial, ())]
        edits += [(p, q, RE_ROLE + extra, "R") for x in "ua" for p, q in MOVES[x]]
    return combine(combine(INSERTED, cell(edits)), INSERTED)


class Chart:
    """The cells of a growing run of turns: neighbours of equal length are combined."""

    def __init__(self) -> None:
        self.spans: list[tuple[int, Cell]] = []

    def add(self, found: Cell) -> None:
        size = 1
        while self.spans and self.spans[-1][0] == size:
            found = (combine_short if size < 8 else combine)(self.spans.pop()[1], found)
            size *= 2
        self.spans.append((size, found))

    def whole(self) -> Cell:
        """The cell of all turns."""
        return functools.reduce(lambda right, left: combine(left, right), (x[1] for x in reversed(self.spans)), NOTHING)


COUNTS = ["blank", "duplicate", "truncated", "illegal"]
PART = (
    "part int, blank long, duplicate long, truncated long, illegal long, first_turn long, last_turn long, turns long, "
    "first_role string, last_role string, costs array<long>, edits array<string>"
)


class Part:
    """Consecutive turns of one conversation: their cells, faults and turn numbers."""

    def __init__(self, name: object):
        self.name, self.chart = name, Chart()
        self.counts = dict.fromkeys(COUNTS, 0)
        self.first_turn = self.last_turn = self.first_role = self.last_role = None
        self.turns = 0

    def add(self, turn: int | None, initial: str, fault: str) -> None:
        self.chart.add(turn_cell(initial, fault))
        if fault:
            self.counts[fault] += 1
        if self.last_role is None:
            self.first_role = initial
        elif self.last_role + initial not in LEGAL:
            self.counts["illegal"] += 1
        self.last_role = initial
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
            self.turns += 1

    def row(self, part: int) -> dict:
        whole = self.chart.whole()
        own = {k: getattr(self, k) for k in ("first_turn", "last_turn", "turns", "first_role", "last_role")}
        return {"part": part, **self.counts, **own, "costs": [x and x[0] for x in whole], "edits": [x and x[1] for x in whole]}


def merge(parts: list[dict]) -> dict:
    """The report of a conversation from its parts in order."""
    report = {k: sum(x[k] for x in parts) for k in COUNTS}
    chart, last_role, turns, numbered = Chart(), None, 0, []
    for x in parts:
        chart.add(tuple(None if c is None else (c, e) for c, e in zip(x["costs"], x["edits"], strict=True)))
        report["illegal"] += last_role is not None and last_role + x["first_role"] not in LEGAL
        last_role = x["last_role"]
        if x["first_turn"] is not None:
            turns += x["turns"] - (bool(numbered) and numbered[-1] == x["first_turn"])
            numbered += [x["first_turn"], x["last_turn"]]
    whole = chart.whole()
    cost, edits = min(x for x in (whole[4 * START + START], whole[4 * START + ASSISTANT]) if x)
    gaps = numbered[-1] - numbered[0] + 1 - turns if numbered else 0
    return {"gaps": gaps, **report, "cost": cost, "edits": edits}


def find_faults(turns: DataFrame) -> DataFrame:
    """(conversation, turn, role, sum, initial, fault, copies): what parsing needs of the turns.

    Equal rows are counted, not repeated. A role and text that came earlier is a duplicate.
    """
    text = F.rtrim("text", F.lit(BLANKS))
    seen = F.when(text == "", "blank").when(~F.right(text, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("")
    rows = turns.select("conversation", "turn", "role", "sum", F.substring("role", 1, 1).alias("initial"), seen.alias("fault"))
    rows = rows.groupBy("conversation", "turn", "role", "sum", "initial", "fault").agg(F.count("*").alias("copies"))
    first = rows.groupBy("conversation", "role", "sum").agg(F.min(F.struct("turn")).alias("first"))
    first = first.select(*(F.col(c).alias(f"f_{c}") for c in ("conversation", "role", "sum")), "first")
    met = F.col("conversation").eqNullSafe(F.col("f_conversation")) & (F.col("role") == F.col("f_role")) & (F.col("sum") == F.col("f_sum"))
    fault = F.when((F.col("fault") != "blank") & (F.struct("turn") > F.col("first")), "duplicate").otherwise(F.col("fault"))
    return rows.join(first, met).select("conversation", "turn", "role", "sum", "initial", fault.alias("fault"), "copies")


def parse(faults: DataFrame) -> DataFrame:
    """One row per conversation and task that holds a part of it."""
    kind = faults.schema["conversation"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId()
        part: Part | None = None
        for batch in batches:
            done = []
            for name, turn, initial, fault, copies in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                if part is None or name != part.name:
                    done += [part] if part else []
                    part = Part(name)
                part.add(turn, initial, fault)
                for _ in range(copies - 1):
                    part.add(turn, initial, "blank" if fault == "blank" else "duplicate")
            yield packed(done, number, batch.schema.field(0).type)
        if part:
            yield packed([part], number, batch.schema.field(0).type)

    def packed(parts: list[Part], number: int, name: pa.DataType) -> pa.RecordBatch:
        texts = dict.fromkeys(("first_role", "last_role"), pa.string()) | {"part": pa.int32(), "costs": pa.list_(pa.int64()), "edits": pa.list_(pa.string())}
        fields = [x.split()[0] for x in PART.split(", ")]
        rows = [x.row(number) for x in parts]
        columns = [pa.array([x[f] for x in rows], texts.get(f, pa.int64())) for f in fields]
        return pa.RecordBatch.from_arrays([pa.array([x.name for x in parts], name), *columns], ["conversation", *fields])

    ordered = faults.repartitionByRange("conversation", "turn", "role", "sum").sortWithinPartitions("conversation", "turn", "role", "sum")
    return ordered.select("conversation", "turn", "initial", "fault", "copies").mapInArrow(tidy(run), f"conversation {kind}, {PART}")


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, edits string"


class Rewriter:
    """Applies the edits of one conversation to its turns as they pass by."""

    def __init__(self, name: object):
        self.name, self.parts, self.edits = name, [], None
        self.at = self.position = 0
        self.last = b""

    def out(self, edit: str, role: bytes, text: bytes) -> tuple:
        self.position += 1
        self.last = role[:1]
        return self.name, self.position, edit, role, text, None

    def due(self) -> bytes:
        """The role that an inserted or re-roled turn takes."""
        return b"assistant" if self.last == b"u" else b"user"

    def start(self) -> Iterator[tuple]:
        if self.edits is None:
            report = merge(self.parts)
            self.edits, self.parts = report["edits"], []
            yield self.name, 0, None, None, None, report

    def inserted(self) -> Iterator[tuple]:
        while self.edits[self.at : self.at + 1] == "I":
            self.at += 1
            yield self.out("I", self.due(), b"")

    def turn(self, role: bytes, text: bytes) -> Iterator[tuple]:
        yield from self.start()
        yield from self.inserted()
        edit = self.edits[self.at]
        self.at += 1
        if edit != "D":
            yield self.out(edit, role if edit == "K" else self.due(), text)

    def finish(self) -> Iterator[tuple]:
        yield from self.start()
        yield from self.inserted()


def repair_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """The repaired turns of every conversation, and a report of its faults.

    A conversation's first row has position 0 and its ``report``: missing turn numbers (``gaps``),
    turns that are blank, duplicates or truncated (each turn's first fault), neighbours whose
    roles may not follow one another, the repair's cost and its edits (K keep, R re-role, D
    delete, I insert). Its repaired turns follow in order, from position 1 on.

    Blank and duplicate turns are always deleted. Turns are taken by turn number, NULL first, then
    by role and checksum of the text. A NULL role or text counts as one blank; turns with a NULL id
    are one conversation. Role initials count, so an unknown role is re-roled or deleted. An empty
    table gives no rows.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in (role_col, text_col))
    rows = turns.select(F.col(id_col).alias("conversation"), F.col(turn_col).cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    rows = rows.withColumn("sum", F.md5("text"))
    parts = parse(find_faults(rows))
    part = F.struct(*(F.col(c) for c in parts.columns[1:]))
    both = parts.select("conversation", part.alias("part")).unionByName(rows, allowMissingColumns=True)
    order: list[str | Column] = ["conversation", F.col("part").isNull(), "part.part", "turn", "role", "sum"]
    dealt = both.repartition("conversation").sortWithinPartitions(*order)
    kind = rows.schema["conversation"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now: Rewriter | None = None
        for batch in batches:
            found: list[tuple] = []
            for name, part_, role_, text_ in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                if now is None or name != now.name:
                    found += now.finish() if now else ()
                    now = Rewriter(name)
                if part_ is None:
                    found += now.turn(role_, text_)
                else:
                    now.parts.append(part_)
            yield packed(found, batch.schema.field(0).type)
        if now:
            yield packed(list(now.finish()), batch.schema.field(0).type)

    def packed(found: list[tuple], name: pa.DataType) -> pa.RecordBatch:
        report = pa.struct([(k, pa.string() if k == "edits" else pa.int64()) for k in (x.split()[0] for x in REPORT.split(", "))])
        types = [name, pa.int64(), pa.string(), pa.binary(), pa.binary(), report]
        columns = zip(*found, strict=True) if found else [()] * 6
        return pa.RecordBatch.from_arrays([pa.array(list(x), t) for x, t in zip(columns, types, strict=True)], ["conversation", "position", "edit", "role", "text", "report"])

    ready = dealt.select("conversation", "part", F.col("role").cast("binary").alias("role"), F.col("text").cast("binary").alias("text"))
    fields = ", ".join(x.replace(" ", ":") for x in REPORT.split(", "))
    repaired = ready.mapInArrow(tidy(run), f"conversation {kind}, position long, edit string, role binary, text binary, report struct<{fields}>")
    return repaired.select(F.col("conversation").alias(id_col), "position", "edit", F.col("role").cast("string"), F.col("text").cast("string"), "report")


def digest_repairs(repaired: DataFrame) -> DataFrame:
    """One row per conversation: its report and the SHA-256 of its repaired ``role:text`` lines.

    ``repaired`` must be as ``repair_conversations`` returns it, as turns are read in that order.
    """
    id_col = repaired.columns[0]
    kind = repaired.schema[0].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            done = []
            for name, position, role, text, report in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                if not position:
                    done += [now] if now else []
                    now = (name, report, hashlib.sha256())
                else:
                    now[2].update(b"\n" * (position > 1) + role + b":" + text)
            yield packed(done, batch.schema)
        if now:
            yield packed([now], batch.schema)

    def packed(done: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
        sums = [x[2].hexdigest() for x in done]
        columns = [pa.array([x[0] for x in done], schema.field(0).type), pa.array([x[1] for x in done], schema.field(4).type), pa.array(sums, pa.string())]
        return pa.RecordBatch.from_arrays(columns, ["id", "report", "sha256"])

    fields = ", ".join(x.replace(" ", ":") for x in REPORT.split(", "))
    rows = repaired.select(F.col(f"`{id_col}`").alias("id"), "position", F.col("role").cast("binary").alias("role"), F.col("text").cast("binary").alias("text"), "report")
    return rows.mapInArrow(tidy(run), f"id {kind}, report struct<{fields}>, sha256 string").select(F.col("id").alias(id_col), "report.*", "sha256")
