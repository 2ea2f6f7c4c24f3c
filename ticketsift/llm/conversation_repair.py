"""Repair of conversations whose turns are missing, repeated, cut short or out of order.

A well-formed conversation has an optional system turn and then pairs of user and assistant turns. The cheapest
edits that give one are a shortest path through a lattice: a node is a place between two turns with the role
kept last, an edge keeps, relabels or deletes a turn or inserts an empty one. Two searches,
from the start forward and from the end back, meet in the middle; of all cheapest paths the one whose
edits read first in ASCII order wins.

Only what the search needs of a turn is sorted by conversation. Long conversations are cut into segments,
each searched between every pair of roles at its ends, so no task needs a whole conversation to find
its edits. The texts are then streamed once, in order, past the edits.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import itertools
import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketsift.session import shared_dir

RELABEL, DELETE, INSERT, CUT_SHORT = 3, 4, 3, 3  # costs; a turn cut short costs more unless it is deleted
SEGMENT = 256
SPACE = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}
STATES = ("", "s", "u", "a")  # the role kept last; a conversation may end after "" and "a"
CLOSING = {"": "", "s": "II", "u": "I", "a": ""}  # the edits that complete it from each state

Step = tuple[str, str, int]  # state reached, edits, cost


def due(state: str) -> str:
    """The role, of user and assistant, that can follow."""
    return "a" if state == "u" else "u"


def follow(state: str, role: str) -> str | None:
    return role if role == due(state) or (state, role) == ("", "s") else None


class Turn(NamedTuple):
    """A turn and its exact copies beside it, as the search sees them."""

    role: str  # initial
    unusable: bool  # blank or seen before
    cut_short: bool
    copies: int


@functools.lru_cache(maxsize=1 << 16)
def steps(turn: Turn) -> tuple[dict[str, list[Step]], dict[str, list[Step]]]:
    """Ways past a turn, from each state on and back from each state. All copies but the first are deleted."""
    ahead = {state: [(state, "D" * turn.copies, DELETE * turn.copies)] for state in STATES}
    rest, cost = "D" * (turn.copies - 1), DELETE * (turn.copies - 1) + CUT_SHORT * turn.cut_short
    for state, ways in ahead.items():
        if not turn.unusable:
            if follow(state, turn.role):
                ways.append((turn.role, "K" + rest, cost))
            if turn.role != due(state):
                ways.append((due(state), "R" + rest, cost + RELABEL))
    return ahead, {end: [(s, e, c) for s, ways in ahead.items() for reached, e, c in ways if reached == end] for end in STATES}


def cheapest_edits(turns: list[Turn], start: str, ends: Iterable[str], may_append: bool) -> tuple[int, str] | None:
    """Cost and edits of the cheapest path from ``start`` before the turns to one of ``ends`` after them.

    A search's queue is ordered by cost, then by turns passed: edges without cost pass a turn, so a node's edits
    are final when it leaves the queue.
    """
    last, ends = len(turns), set(ends)

    def ahead(place: int, state: str) -> Iterator[tuple[int, str, str, int]]:
        if place < last:
            yield from ((place + 1, *way) for way in steps(turns[place])[0][state])
        if place < last or may_append:
            yield place, due(state), "I", INSERT

    def back(place: int, state: str) -> Iterator[tuple[int, str, str, int]]:
        if place:
            yield from ((place - 1, *way) for way in steps(turns[place - 1])[1][state])
        if place < last or may_append:
            yield from ((place, before, "I", INSERT) for before in STATES if due(before) == state)

    queues = [[(0, 0, "", 0, start)], [(0, 0, "", last, end) for end in sorted(ends)]]
    final: list[dict] = [{}, {}]
    best = float("inf")
    while queues[0] and queues[1] and queues[0][0][0] + queues[1][0][0] <= best:
        side = int(queues[1][0][0] < queues[0][0][0])
        cost, _, edits, *node = heapq.heappop(queues[side])
        node = tuple(node)
        if node in final[side]:
            continue
        final[side][node] = cost, edits
        if node in final[1 - side]:
            best = min(best, cost + final[1 - side][node][0])
        for place, state, more, extra in (back if side else ahead)(*node):
            if (place, state) in final[1 - side]:
                best = min(best, cost + extra + final[1 - side][place, state][0])
            if (place, state) not in final[side]:
                passed = last - place if side else place
                heapq.heappush(queues[side], (cost + extra, passed, more + edits if side else edits + more, place, state))
    found = []
    for (place, state), (cost, edits) in final[0].items():
        if place == last and state in ends:
            found.append((cost, edits))
        for place, state, more, extra in ahead(place, state):
            if (place, state) in final[1] and (place, state) not in final[0]:
                rest = final[1][place, state]
                found.append((cost + extra + rest[0], edits + more + rest[1]))
    return min(found, default=None)


def segment_edits(turns: list[Turn]) -> list[dict]:
    """The cheapest edits between every two states at the ends of a segment. Turns after it are inserted by the next."""
    ways = ((a, b, cheapest_edits(turns, a, [b], False)) for a, b in itertools.product(STATES, STATES))
    return [{"before": a, "after": b, "cost": way[0], "edits": way[1]} for a, b, way in ways if way]


def join_segments(segments: list[list[dict]]) -> tuple[int, str]:
    """Cost and edits of a conversation from those of its segments: costs from the end back, then edits forward."""
    rest = [{state: INSERT * len(more) for state, more in CLOSING.items()}]
    for ways in reversed(segments):
        rest.append({s: min((w["cost"] + rest[-1].get(w["after"], 1 << 60) for w in ways if w["before"] == s), default=1 << 60) for s in STATES})
    state, chosen, costs = "", [], rest[::-1]
    for ways, here, there in zip(segments, costs, costs[1:], strict=False):
        way = min((w for w in ways if w["before"] == state and w["cost"] + there[w["after"]] == here[state]), key=lambda w: w["edits"])
        chosen.append(way["edits"])
        state = way["after"]
    return costs[0][""], "".join(chosen) + CLOSING[state]


# ---------------------------------------------------------------------------------------
# Turns in order


def _order() -> list[Column]:
    return [F.asc_nulls_first("conversation"), F.asc_nulls_first("turn"), F.col("role"), F.col("mark")]


def _turns(conversations: DataFrame, id_col: str) -> DataFrame:
    """``conversation, turn, role, mark, text``; nulls in role and text count as one space, and ``mark`` stands for the text."""
    text = F.coalesce(conversations["text"], F.lit(" "))
    return conversations.select(
        conversations[id_col].cast("long").alias("conversation"), conversations["turn"].cast("long").alias("turn"),
        F.coalesce(conversations["role"], F.lit(" ")).alias("role"), F.md5(text).alias("mark"), text.alias("text"))


def _marked_turns(turns: DataFrame) -> DataFrame:
    """One row for each turn and its exact copies, with its faults.

    A text that recurs throughout a long conversation is first looked for among the turns of one of several shares,
    so no task gets all its rows.
    """
    trimmed = F.rtrim(F.col("text"), F.lit(SPACE))
    light = turns.select("conversation", "turn", "role", "mark", (trimmed == "").alias("blank"),
                         (~F.right(trimmed, F.lit(1)).isin(".", "!", "?")).alias("cut_short"))
    light = light.groupBy(light.columns).agg(F.count("*").alias("copies")).withColumn("share", F.pmod(F.xxhash64("turn"), F.lit(16)))
    order = F.struct(F.col("turn").isNotNull(), F.coalesce("turn", F.lit(0).cast("long")))
    said = ["conversation", "role", "mark"]
    by_share = light.groupBy(*said, "share").agg(F.min(order).alias("first"))
    firsts = by_share.groupBy(said).agg(F.min("first").alias("first"), F.collect_list("share").alias("shares")).select(
        *[F.col(c).alias(f"{c}_") for c in said], "first", F.explode("shares").alias("share_"))
    same = [F.col(c).eqNullSafe(F.col(f"{c}_")) for c in (*said, "share")]
    return light.join(firsts, same).select("conversation", "turn", "role", "mark", "blank", "cut_short", "copies", (order != F.col("first")).alias("repeated"))


SEGMENT_FIELDS = pa.struct([
    ("blank", pa.int64()), ("duplicate", pa.int64()), ("truncated", pa.int64()), ("illegal", pa.int64()), ("turns", pa.int64()),
    ("low", pa.int64()), ("high", pa.int64()), ("first", pa.string()), ("last", pa.string()), ("first_turn", pa.int64()), ("last_turn", pa.int64()),
    ("ways", pa.list_(pa.struct([("before", pa.string()), ("after", pa.string()), ("cost", pa.int64()), ("edits", pa.string())])))])
SEGMENT_DDL = ("struct<blank: long, duplicate: long, truncated: long, illegal: long, turns: long, low: long, high: long, first: string, last: string,"
               " first_turn: long, last_turn: long, ways: array<struct<before: string, after: string, cost: long, edits: string>>>")
REPORT = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
REPORT_DDL = "conversation long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _illegal(before: str, after: str) -> bool:
    return before + after not in ("su", "ua", "au")


def _summary(rows: list[dict], whole: bool) -> dict:
    """What a segment adds to its conversation's report. ``ways`` has all its edits, or only the cheapest if it is ``whole``."""
    turns, faults, illegal = [], {"blank": 0, "duplicate": 0, "truncated": 0}, 0
    for r in rows:
        first = "blank" if r["blank"] else "duplicate" if r["repeated"] else "truncated" if r["cut_short"] else None
        turn = Turn(r["role"][:1], first in ("blank", "duplicate"), first == "truncated", r["copies"])
        if first:
            faults[first] += 1
        faults["blank" if r["blank"] else "duplicate"] += turn.copies - 1
        illegal += (turn.copies - 1) * _illegal(turn.role, turn.role) + (bool(turns) and _illegal(turns[-1].role, turn.role))
        turns.append(turn)
    numbers = [r["turn"] for r in rows if r["turn"] is not None]
    if whole:
        cost, edits = cheapest_edits(turns, "", ["", "a"], True)
        ways = [{"before": "", "after": "", "cost": cost, "edits": edits}]
    else:
        ways = segment_edits(turns)
    return {**faults, "illegal": illegal, "turns": len(set(numbers)), "low": min(numbers, default=None), "high": max(numbers, default=None),
            "first": turns[0].role, "last": turns[-1].role, "first_turn": rows[0]["turn"], "last_turn": rows[-1]["turn"], "ways": ways}


def _report(segments: list[dict]) -> dict:
    """The report of a conversation from its segments in order."""
    total = {k: sum(s[k] for s in segments) for k in ("blank", "duplicate", "truncated", "illegal", "turns")}
    for one, other in itertools.pairwise(segments):
        total["illegal"] += _illegal(one["last"], other["first"])
        total["turns"] -= one["last_turn"] is not None and one["last_turn"] == other["first_turn"]
    low, high = ([s[k] for s in segments if s[k] is not None] for k in ("low", "high"))
    cost, audit = join_segments([s["ways"] for s in segments])
    return {"gaps": max(high) - min(low) + 1 - total["turns"] if low else 0, **{k: v for k, v in total.items() if k != "turns"}, "cost": cost, "audit": audit}


PARTS = pa.schema([("conversation", pa.int64()), ("part", pa.int64()), ("report", pa.struct([(c, pa.string() if c == "audit" else pa.int64()) for c in REPORT])),
                   ("segment", SEGMENT_FIELDS)])
PARTS_DDL = (f"conversation long, part long, report struct<{', '.join(f'{c}: ' + ('string' if c == 'audit' else 'long') for c in REPORT)}>, "
             f"segment {SEGMENT_DDL}")


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reports of the conversations that lie wholly in this task, and segments of the two that may go on in others."""
    rows = itertools.chain.from_iterable(b.to_pylist() for b in batches)
    groups = itertools.groupby(rows, key=lambda r: r["conversation"])
    out, following, at_start = [], next(groups, None), True
    while following is not None:
        conversation, group = following
        segments, chunk = [], list(itertools.islice(group, SEGMENT))
        while chunk:
            more = list(itertools.islice(group, SEGMENT))
            if not more:
                following = next(groups, None)
            inside = not at_start and following is not None
            segments.append((chunk[0]["place"], _summary(chunk, whole=inside and not more and not segments)))
            chunk = more
        if at_start or following is None:
            out += [{"conversation": conversation, "part": place, "segment": s} for place, s in segments]
        else:
            out.append({"conversation": conversation, "part": 0, "report": _report([s for _, s in segments])})
        at_start = False
        if len(out) >= 1000:
            yield pa.RecordBatch.from_pylist(out, PARTS)
            out = []
    yield pa.RecordBatch.from_pylist(out, PARTS)


def _join_parts(parts: pa.Table) -> pa.Table:
    segments = parts.sort_by("part")["segment"].to_pylist()
    return pa.Table.from_pylist([{"conversation": parts["conversation"][0].as_py(), **_report(segments)}], pa.schema(
        [("conversation", pa.int64()), *[(c, pa.string() if c == "audit" else pa.int64()) for c in REPORT]]))


def find_edits(conversations: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Faults and cheapest edits of every conversation in a table with ``turn``, ``role`` and ``text``.

    Turns are taken by number, those without one first, then by role. Each turn counts for its first fault: ``blank``,
    ``duplicate`` (role and text seen earlier in the conversation) or ``truncated`` (no full stop, exclamation or question mark
    at the end). ``gaps`` counts missing turn numbers and ``illegal`` neighbours whose roles can't follow each other. ``audit`` has a letter
    for each edit in order - K keep, R relabel, D delete, I insert - and ``cost`` is their price. Nulls in role and
    text count as one space; rows without an id form one conversation.
    """
    folder = f"{shared_dir(conversations.sparkSession)}/conversations-{uuid.uuid4().hex}"
    ordered = (_marked_turns(_turns(conversations, id_col)).repartitionByRange(*_order()).sortWithinPartitions(*_order())
               .withColumn("place", F.monotonically_increasing_id()))
    ordered.mapInArrow(_search, PARTS_DDL).write.parquet(folder)
    parts = conversations.sparkSession.read.parquet(folder)
    joined = parts.where("segment is not null").select("conversation", "part", "segment").groupBy("conversation").applyInArrow(_join_parts, REPORT_DDL)
    return parts.where("report is not null").select("conversation", "report.*").unionByName(joined).withColumnRenamed("conversation", id_col)


# ---------------------------------------------------------------------------------------
# Repaired texts


REPAIRED = pa.schema([("conversation", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream turns past the edits of their conversation, which come before its first turn."""
    edits, state, place, conversation, out = iter(""), "", 0, None, []

    def until_turn() -> str | None:
        """Insert turns up to the next edit that uses one."""
        nonlocal state, place
        for edit in edits:
            if edit != "I":
                return edit
            state = due(state)
            out.append({"conversation": conversation, "place": place, "edit": edit, "role": ROLES[state], "text": ""})
            place += 1
        return None

    for batch in batches:
        for row in batch.to_pylist():
            if row["audit"] is not None:
                until_turn()
                edits, state, place, conversation = iter(row["audit"]), "", 0, row["conversation"]
                continue
            edit = until_turn()
            if edit == "D":
                continue
            state = row["role"][:1] if edit == "K" else due(state)
            out.append({"conversation": conversation, "place": place, "edit": edit, "role": row["role"] if edit == "K" else ROLES[state], "text": row["text"]})
            place += 1
        yield pa.RecordBatch.from_pylist(out, REPAIRED)
        out.clear()
    until_turn()
    yield pa.RecordBatch.from_pylist(out, REPAIRED)


def apply_edits(conversations: DataFrame, edits: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The repaired turns: id, ``place`` (from 0), ``edit``, ``role`` and ``text``, each conversation in one partition and in order.

    ``edits`` is what ``find_edits`` returned for the same table. Turns are streamed, never held together.
    """
    turns = _turns(conversations, id_col).unionByName(edits.select(F.col(id_col).alias("conversation"), "audit"), allowMissingColumns=True)
    conversation, *rest = _order()
    ordered = turns.repartition("conversation").sortWithinPartitions(conversation, F.desc_nulls_last("audit"), *rest)
    return ordered.select("conversation", "audit", "role", "text").mapInArrow(
        _apply, "conversation long, place long, edit string, role string, text string").withColumnRenamed("conversation", id_col)


def transcript_digests(repaired: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """SHA-256 of each repaired conversation, written as ``role:text`` lines, from the ordered rows of ``apply_edits``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, whole = None, None
        for batch in batches:
            done = []
            for number, place, role, text in zip(*(batch[c].to_pylist() for c in (id_col, "place", "role", "text")), strict=True):
                if place == 0:
                    done += [(conversation, whole.hexdigest())] if whole else []
                    conversation, whole = number, hashlib.sha256()
                whole.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield _digests(done)
        yield _digests([(conversation, whole.hexdigest())] if whole else [])

    def _digests(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.string())], [id_col, "repaired_sha256"])

    return repaired.select(id_col, "place", "role", "text").mapInArrow(run, f"`{id_col}` long, repaired_sha256 string")


def repair_report(conversations: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """``find_edits`` with the digest of every repaired conversation; one left without turns has that of an empty text."""
    edits = find_edits(conversations, id_col)
    digests = transcript_digests(apply_edits(conversations, edits, id_col), id_col).withColumnRenamed(id_col, "repaired")
    return edits.join(digests, F.col(id_col).eqNullSafe(F.col("repaired")), "left").select(
        *edits.columns, F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
