"""Repair of conversations that lost, repeated or mislabelled turns.

A sound conversation is an optional system turn followed by pairs of a user's
and an assistant's turn. Each conversation gets the cheapest edits that make it
sound, written as one letter per edit, in order: ``K`` keeps a turn, ``D``
deletes it, ``R`` gives it the role that fits and ``I`` inserts an empty turn.

The edits are found by iterative-deepening A*: a depth-first search tries them
in alphabetical order within a bound on their cost, which rises until a path
fits, so the first path found is the alphabetically least of the cheapest. A
table of failed states remembers how much each still needs at least; no state
is tried again with less.

A conversation may be of any length. Its turns are put in order by ranges, cut
into pieces and searched piece by piece in parallel, from every state in which
a piece can begin to every one in which it can end. Only the edits of the
pieces, a letter per turn, come together in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.texts import map_rows
from cohortlab.sources.workspace import run_folder, write_and_read

DELETE, RELABEL, INSERT, INCOMPLETE = 2, 1, 5, 5
#: Turns searched at once.
PIECE_TURNS = 64
#: What a conversation ends with so far: nothing, a system, a user's or an assistant's turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
SOUND = (NOTHING, ASSISTANT)
LEGAL = {"su", "ua", "au"}
_FOLLOWS = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}

ORDER = ["conv_id", "turn", "role", "text"]
ROUTES = "array<struct<start:int,end:int,cost:long,edits:string>>"


def _wanted(state: int) -> tuple[int, str]:
    """The state after a new or relabelled turn, and its role."""
    return (ASSISTANT, "assistant") if state == USER else (USER, "user")


class Search:
    """Cheapest edits of one piece that lead to one of the ``ends``."""

    def __init__(self, roles: str, faults: str, ends: tuple[int, ...]):
        self.roles, self.faults, self.ends = roles, faults, ends
        self.least = [0] * (len(roles) + 1)  # no edit of a faulty turn costs less than deleting it
        for i in range(len(roles) - 1, -1, -1):
            self.least[i] = self.least[i + 1] + (DELETE if faults[i] != "." else 0)
        self.failed: dict[tuple[int, int], int] = {}

    def edits(self, at: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        """Letter, cost, next turn and next state of each edit, in alphabetical order."""
        left = at < len(self.roles)
        if left:
            yield "D", DELETE, at + 1, state
        wanted, _ = _wanted(state)
        yield "I", INSERT, at, wanted
        if left and self.faults[at] in ".t":
            extra = INCOMPLETE if self.faults[at] == "t" else 0
            follows = _FOLLOWS.get((state, self.roles[at]))
            if follows is not None:
                yield "K", extra, at + 1, follows
            yield "R", RELABEL + extra, at + 1, wanted

    def needs(self, at: int, state: int) -> int:
        return self.failed.get((at, state), self.least[at])

    def within(self, at: int, state: int, bound: int, path: list[str]) -> bool:
        if at == len(self.roles) and state in self.ends:
            return True
        needs = []
        for letter, cost, after, then in self.edits(at, state):
            if cost + self.needs(after, then) <= bound:
                path.append(letter)
                if self.within(after, then, bound - cost, path):
                    return True
                path.pop()
            needs.append(cost + self.needs(after, then))
        self.failed[at, state] = min(needs)
        return False

    def cheapest(self, state: int) -> tuple[int, str] | None:
        most = DELETE * len(self.roles) + 2 * INSERT  # delete every turn, then insert a pair
        bound = self.needs(0, state)
        while bound <= most:
            path: list[str] = []
            if self.within(0, state, bound, path):
                return bound, "".join(path)
            bound = self.failed[0, state]
        return None


@lru_cache(maxsize=50_000)
def routes(roles: str, faults: str, whole: bool) -> list[tuple[int, int, int, str]]:
    """``(start, end, cost, edits)`` of a piece: for a whole conversation the
    one way from nothing to a sound end, else one for every start and end."""
    if whole:
        cost, edits = Search(roles, faults, SOUND).cheapest(NOTHING)
        return [(NOTHING, ASSISTANT, cost, edits)]
    found = []
    for end in range(4):
        search = Search(roles, faults, (end,))
        for start in range(4):
            if end > SYSTEM or start == end or (start == NOTHING and end == SYSTEM and "s" in roles):
                if way := search.cheapest(start):
                    found.append((start, end, *way))
    return found


def _routes(roles: pa.Array, faults: pa.Array, whole: pa.Array) -> pa.Array:
    ways = [routes(*piece) for piece in zip(roles.to_pylist(), faults.to_pylist(), whole.to_pylist())]
    kind = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())])
    return pa.array([[dict(zip(("start", "end", "cost", "edits"), w)) for w in way] for way in ways], pa.list_(kind))


def _ordered_turns(turns: DataFrame) -> DataFrame:
    """Initial of the role and first fault of every turn, with its place ``at``."""
    text = F.coalesce("text", F.lit(""))
    initial = F.substring(F.coalesce("role", F.lit("")), 1, 1)
    place = F.monotonically_increasing_id()
    in_order = turns.select(*ORDER).repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
    return in_order.select(
        "conv_id", "turn", place.alias("at"),
        F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("role"),
        F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "b")
        .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "t").otherwise(".").alias("fault"),
        F.md5(F.concat_ws(":", F.length("role"), "role", "text")).alias("digest"),
    )


def _pieces(turns: DataFrame) -> DataFrame:
    """Turns in pieces: their roles and faults as strings of one letter per turn."""
    same = F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("digest") == F.col("copied"))
    copied = turns.filter("fault != 'b'").groupBy(F.col("conv_id").alias("of"), F.col("digest").alias("copied")).agg(
        F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    again = (F.col("at") > F.col("first")) & (F.col("fault") != "b")
    marked = turns.join(copied, same, "left").withColumn("fault", F.when(again, "d").otherwise(F.col("fault")))
    rows = F.sort_array(F.collect_list(F.struct("at", "turn", "role", "fault")))  # PIECE_TURNS at most
    numbers = F.array_compact(F.array_distinct("rows.turn"))
    pieces = marked.groupBy("conv_id", F.floor(F.col("at") / PIECE_TURNS).alias("piece")).agg(rows.alias("rows"))
    return pieces.select(
        "conv_id", "piece", F.array_join("rows.role", "").alias("roles"), F.array_join("rows.fault", "").alias("faults"),
        F.size(numbers).alias("turns"), F.array_min(numbers).alias("first"), F.array_max(numbers).alias("last"),
        (F.count(F.lit(1)).over(Window.partitionBy("conv_id")) == 1).alias("whole"),
    )


def _join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """One row per conversation from its pieces in order."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, pieces in groupby(rows, key=lambda row: row["conv_id"]):
        best, before = {NOTHING: (0, "")}, ""
        counts = dict.fromkeys("bdt", 0)
        turns, illegal, first, last = 0, 0, None, None
        for piece in pieces:
            reached: dict[int, tuple[int, str]] = {}
            for way in piece["routes"]:
                if way["start"] in best:
                    cost, edits = best[way["start"]]
                    path = (cost + way["cost"], edits + way["edits"])
                    reached[way["end"]] = min(path, reached.get(way["end"], path))
            best = reached
            for fault in counts:
                counts[fault] += piece["faults"].count(fault)
            illegal += sum(a + b not in LEGAL for a, b in pairwise(before + piece["roles"]))
            before = piece["roles"][-1]
            if piece["turns"]:
                turns += piece["turns"] - (piece["first"] == last)
                first, last = piece["first"] if first is None else first, piece["last"]
        gaps = last - first + 1 - turns if turns else 0
        yield conv_id, gaps, *counts.values(), illegal, *min(best[end] for end in SOUND if end in best)


def plan_repairs(turns: DataFrame) -> DataFrame:
    """``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit`` per
    conversation: what is wrong with it and the edits that repair it.

    ``turns`` holds integers ``conv_id`` and ``turn``, ``role`` and ``text``;
    other columns are ignored. Turns count in order of ``turn``, null first, then
    role and text. ``gaps`` are numbers missing between the first and last one.
    Each turn has one fault at most: it is blank (null and white space), repeats
    an earlier one of its conversation, or is truncated, without a closing mark.
    ``illegal`` counts neighbours whose roles don't follow each other. Null and
    unknown roles fit nowhere. Rows without ``conv_id`` are one conversation; an
    empty table has none.
    """
    folder = run_folder(turns.sparkSession, "conversation_repair")
    ordered = write_and_read(_ordered_turns(turns), f"{folder}/ordered")
    find = F.arrow_udf(_routes, ROUTES)
    # A given number of partitions: pieces are few bytes but take long.
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    searched = _pieces(ordered).repartition(parts, "conv_id", "piece").withColumn("routes", find("roles", "faults", "whole"))
    joined = map_rows(
        searched.repartition("conv_id").sortWithinPartitions("conv_id", "piece"), _join_pieces,
        f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, gaps long, blank long, duplicate long, "
        "truncated long, illegal long, cost long, audit string",
    )
    return write_and_read(joined, f"{folder}/repairs")


def _edit_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Turns after the edits, which come as a row before the turns of a conversation."""
    for batch in batches:
        for conv_id, is_turn, role, text in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3, 4))):
            if not is_turn:
                edits, at, state, place = text, 0, NOTHING, 0
            else:
                letter, at = edits[at], at + 1
                if letter != "D":
                    then, wanted = _wanted(state)
                    state, role = (_FOLLOWS[state, role[0]], role) if letter == "K" else (then, wanted)
                    yield conv_id, place, role, text
                    place += 1
            while edits[at : at + 1] == "I":
                state, role = _wanted(state)
                yield conv_id, place, role, ""
                at, place = at + 1, place + 1


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """``conv_id, place, role, text`` of the conversations after the edits that
    ``plan_repairs`` found for the same ``turns``. The turns of a conversation
    lie together, in order; they pass through a task one by one."""
    plans = repairs.select("conv_id", F.lit(False).alias("is_turn"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"),
                           F.lit(None).cast("string").alias("role"), F.col("audit").alias("text"))
    rows = turns.select("conv_id", F.lit(True).alias("is_turn"), "turn", "role", "text")
    both = plans.unionByName(rows).repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "turn", "role", "text")
    return map_rows(
        both, _edit_turns, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, place long, role string, text string")


def _hash_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    rows = (row for batch in batches for row in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3))))
    for conv_id, turns in groupby(rows, key=lambda row: row[0]):
        digest, between = hashlib.sha256(), ""
        for _, role, text in turns:
            digest.update(f"{between}{role}:{text}".encode())
            between = "\n"
        yield conv_id, digest.hexdigest()


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation that ``repaired_turns`` returned,
    written as lines ``role:text``."""
    kind = repaired.schema["conv_id"].dataType.simpleString()
    return map_rows(repaired, _hash_turns, f"conv_id {kind}, sha256 string")
