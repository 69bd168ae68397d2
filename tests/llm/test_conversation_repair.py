"""Conversation repair against Dijkstra's algorithm. All turns are made up for the test."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from cohortlab.llm import conversation_repair, jobs

SCHEMA = "conv_id long, turn long, role string, text string, cost string, piece string"
INK = re.compile(r"[^\x20\x09-\x0D]")
FOLLOWS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
NAMES = {"u": "user", "a": "assistant"}


def plain_repair(rows):
    """Faults, cheapest edits and digest of the turns ``(turn, role, text)`` in order."""
    seen, faults = set(), ""
    for _, role, text in rows:
        ink = INK.findall(text)
        faults += "b" if not ink else "d" if (role, text) in seen else "." if ink[-1] in ".!?" else "t"
        seen.add((role, text))
    turns = {turn for turn, _, _ in rows if turn is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    first = [role[:1] for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(first, first[1:]))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, last, out = heapq.heappop(heap)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(rows) and last in ("", "a"):
            break
        new = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 5, edits + "I", at, new, (*out, f"{NAMES[new]}:")))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(heap, (cost + 2, edits + "D", at + 1, last, out))
            if faults[at] in ".t":
                more = 5 * (faults[at] == "t")
                if (last, role[:1]) in FOLLOWS:
                    heapq.heappush(heap, (cost + more, edits + "K", at + 1, FOLLOWS[last, role[:1]], (*out, f"{role}:{text}")))
                heapq.heappush(heap, (cost + more + 1, edits + "R", at + 1, new, (*out, f"{NAMES[new]}:{text}")))
    digest = hashlib.sha256("\n".join(out).encode()).hexdigest()
    return gaps, *(faults.count(f) for f in "bdt"), illegal, cost, edits, digest


def conversation(draw, turns):
    rows = []
    for turn in range(turns):
        role = draw.choice(("user", "assistant", "system", None, "tool")) if draw.random() < 0.2 else ("user", "assistant")[turn % 2]
        text = draw.choice((None, " \n", "Yes.", "cut off he")) if draw.random() < 0.3 else f"Turn {turn} says so. "
        rows += [(None if draw.random() < 0.02 else turn + draw.choice((0, 0, 0, 1)), role, text)]
    return rows


@pytest.mark.parametrize("piece_turns", [3, conversation_repair.PIECE_TURNS])
def test_repairs_are_the_cheapest(spark, monkeypatch, piece_turns):
    monkeypatch.setattr(conversation_repair, "PIECE_TURNS", piece_turns)
    draw, rows = random.Random(1), []
    for conv_id in range(150):
        rows += [(None if conv_id == 7 else conv_id, *turn, "x", "y") for turn in conversation(draw, draw.choice((1, 2, 3, 6, 8, 20)))]
    rows += [(500, *turn, "x", "y") for turn in conversation(draw, 400)]
    draw.shuffle(rows)
    found = {r[0]: tuple(r)[1:] for r in jobs.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    given = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        given[conv_id].append((turn, role or "", text or ""))
    for turns in given.values():
        turns.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    assert found == {conv_id: plain_repair(turns) for conv_id, turns in given.items()}


def test_repaired_turns_alternate(spark):
    rows = [(1, 0, "assistant", "Hello."), (1, 1, "user", "Hi."), (2, 0, "system", "Be kind."), (2, 1, "user", "So?"), (2, 2, "assistant", "So.")]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    left = conversation_repair.repaired_turns(turns, conversation_repair.plan_repairs(turns))
    assert sorted(map(tuple, left.collect())) == [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi."),
        (2, 0, "system", "Be kind."), (2, 1, "user", "So?"), (2, 2, "assistant", "So."),
    ]


def test_no_conversations(spark):
    assert jobs.repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
