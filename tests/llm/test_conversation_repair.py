"""Conversation repair against a search over all edits, on made-up chat turns."""

import hashlib
import itertools
import random
import re

import pytest

from cohortsync.llm import conversation_repair

SCHEMA = "conv_id long, turn long, role string, text string, position string, report int"
SOUND = re.compile(r"(s?(ua)+)?")


def rows_in_order(rows):
    """(turn, role, text) as the repair reads them."""
    clean = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    return sorted(clean, key=lambda x: (x[0] is not None, x[0] or 0, x[1], hashlib.md5(x[2].encode()).hexdigest()))


def faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        bare = text.strip(" \t\n\x0b\f\r")
        out.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def cheapest(rows):
    """(cost, edits, lines) by walking the turns once, insertions tried everywhere."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}
    best = {"": (0, "", ())}

    def insert(now):
        for _ in range(2):
            for last, (cost, edits, lines) in list(now.items()):
                for role in ("user", "assistant"):
                    if role[0] in follow[last]:
                        new = (cost + 2, edits + "I", (*lines, f"{role}:"))
                        now[role[0]] = min(now.get(role[0], new), new)
        return now

    for (_, role, text), fault in zip(rows, faults(rows), strict=True):
        after = {}
        for last, (cost, edits, lines) in insert(best).items():
            tries = [(last, cost + 3, "D", ())]
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                tries += [(role[:1], cost + extra, "K", (f"{role}:{text}",))] if role[:1] and role[0] in follow[last] else []
                tries += [(x[0], cost + 2 + extra, "R", (f"{x}:{text}",)) for x in ("user", "assistant") if x[0] in follow[last]]
            for state, total, edit, line in tries:
                new = (total, edits + edit, lines + line)
                after[state] = min(after.get(state, new), new)
        best = after
    best = insert(best)
    return min(x for state, x in best.items() if state in ("", "a"))


def check(spark, conversations):
    table = [(name, *row, "clash", 1) for name, rows in conversations.items() for row in rows]
    turns = spark.createDataFrame(table, SCHEMA).repartition(4)
    repaired = conversation_repair.repair_conversations(turns)
    found = {r.conv_id: r for r in conversation_repair.digest_repairs(repaired).collect()}
    assert found.keys() == conversations.keys()
    for name, rows in conversations.items():
        rows = rows_in_order(rows)
        cost, edits, lines = cheapest(rows)
        got = found[name]
        assert (got.cost, got.edits) == (cost, edits)
        assert got.sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert [got.blank, got.duplicate, got.truncated] == [faults(rows).count(x) for x in ("blank", "duplicate", "truncated")]
        initials = [r[1][:1] for r in rows]
        assert got.illegal == sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials))
        numbers = {r[0] for r in rows if r[0] is not None}
        assert got.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
    for name, lines in itertools.groupby(sorted((r.conv_id is None, r.conv_id or 0, r.position, r.role) for r in repaired.where("position > 0").collect()), lambda x: x[:2]):
        assert SOUND.fullmatch("".join(x[3][0] for x in lines))


def random_turns(pick, n):
    texts = ["Yes.", "No!", "cut off", "", " \n", None, "Why? ", "é.", "same."]
    roles = ["user", "assistant", "system", "user", "assistant", "tool", None, ""]
    return [(pick.choice([None, i, i, i, i + 1]), pick.choice(roles), pick.choice(texts) if pick.random() < 0.5 else f"text {i}.") for i in range(n)]


@pytest.mark.parametrize("partitions", ["8", "60"])
def test_repairs_are_the_cheapest(spark, partitions):
    pick = random.Random(5)
    conversations = {i: random_turns(pick, 1 + i % 9) for i in range(80)} | {None: random_turns(pick, 6), 500: random_turns(pick, 700)}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        check(spark, conversations)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_every_split_of_a_span_gives_the_same_cell():
    pick = random.Random(2)
    for _ in range(50):
        turns = [conversation_repair.turn_cell(pick.choice("suat"), pick.choice(["", "", "truncated", "blank"])) for _ in range(7)]

        def whole(a, b, turns=turns):
            if b - a == 1:
                return turns[a]
            found = {conversation_repair.combine(whole(a, k), whole(k, b)) for k in range(a + 1, b)}
            assert len(found) == 1
            return found.pop()

        chart = conversation_repair.Chart()
        for x in turns:
            chart.add(x)
        assert chart.whole() == whole(0, 7)


def test_no_conversations(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert conversation_repair.digest_repairs(conversation_repair.repair_conversations(turns)).count() == 0
