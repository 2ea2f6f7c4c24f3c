"""Conversation repair against a plain search turn by turn. All turns are made up, many of them broken on purpose."""

import hashlib
import random

import pytest

from ticketsift.llm import conversation_repair as repair

SPACE = " \t\n\x0b\x0c\r"


def plain_search(turns):
    """The least (cost, edits) after each turn for each role kept last."""
    def with_inserts(best):
        for _ in range(6):
            for state, (cost, edits) in list(best.items()):
                role = "a" if state == "u" else "u"
                best[role] = min(best.get(role, (1 << 60, "")), (cost + 3, edits + "I"))
        return best

    best = with_inserts({"": (0, "")})
    for role, unusable, cut_short in turns:
        ways = [(state, cost + 4, edits + "D") for state, (cost, edits) in best.items()]
        for state, (cost, edits) in best.items() if not unusable else ():
            due = "a" if state == "u" else "u"
            ways.append((due, cost + 3 + 3 * cut_short, edits + "R"))
            if role == due or (state, role) == ("", "s"):
                ways.append((role, cost + 3 * cut_short, edits + "K"))
        best = with_inserts({s: min((c, e) for t, c, e in ways if t == s) for s in {w[0] for w in ways}})
    return min(v for s, v in best.items() if s in ("", "a"))


def random_turns(count):
    return [(random.choice("suaua"), random.random() < 0.15, random.random() < 0.2) for _ in range(count)]


def test_cheapest_edits():
    random.seed(1)
    for size in [*range(7), 12] * 150:
        turns = random_turns(size)
        tuples = [repair.Turn(*t, 1) for t in turns]
        assert repair.cheapest_edits(tuples, "", ["", "a"], True) == plain_search(turns)
        cut = random.randint(1, max(size, 1))
        parts = [repair.segment_edits(tuples[i:i + cut]) for i in range(0, size, cut)]
        assert repair.join_segments(parts) == plain_search(turns)


def expected(rows):
    conversations, out = {}, []
    for number, turn, role, text in rows:
        text = " " if text is None else text
        conversations.setdefault(number, []).append((turn is not None, turn or 0, " " if role is None else role, hashlib.md5(text.encode()).hexdigest(), text))
    for number, turns in conversations.items():
        turns.sort()
        seen, marked, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
        for *_, role, _, text in turns:
            end = text.strip(SPACE)[-1:]
            fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
            seen.add((role, text))
            if fault:
                faults[fault] += 1
            marked.append((role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
        cost, audit = plain_search(marked)
        left, state, lines = iter(turns), "", []
        for edit in audit:
            role, text = ("", "") if edit == "I" else (lambda t: (t[2], t[4]))(next(left))
            if edit != "D":
                state = role[:1] if edit == "K" else "a" if state == "u" else "u"
                lines.append(f"{role if edit == 'K' else repair.ROLES[state]}:{text}")
        numbers = [t[1] for t in turns if t[0]]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:], strict=False))
        out.append((number, gaps, *faults.values(), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("partitions", [1, 13])
def test_report(spark, partitions):
    random.seed(partitions)
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", None, "long " * 3000, *(f"Line {i}." for i in range(40))]
    roles = ["user", "assistant", "system", "tool", None, ""]
    rows = [(random.choice([None, *range(60)]), random.choice([None, *range(9)]), random.choice(roles[:2] * 4 + roles), random.choice(texts))
            for _ in range(400)]
    rows += [(99, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}." if i % 9 else "Same again.") for i in range(1500)]
    rows += [(98, 4, "user", "One turn, many times.")] * 900
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "conv_id long, turn long, role string, text string, place int, audit string")
    got = repair.repair_report(docs.repartition(partitions)).collect()
    assert sorted((tuple(r) for r in got), key=str) == expected(rows)


def test_repaired_turns(spark):
    rows = [(1, 0, "assistant", "Hello."), (1, 1, "assistant", "How can I help?"), (1, 2, "user", "It is broken."), (2, 5, "user", "")]
    docs = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    edits = repair.find_edits(docs)
    assert {r.conv_id: (r.audit, r.cost) for r in edits.collect()} == {1: plain_audit(rows, 1), 2: ("D", 4)}
    turns = sorted((r.conv_id, r.place, r.role) for r in repair.apply_edits(docs, edits).collect())
    assert [r[2] for r in turns] == ["user", "assistant"] * (len(turns) // 2)


def plain_audit(rows, number):
    cost, audit = plain_search([(r[2][:1], False, False) for r in rows if r[0] == number])
    return audit, cost


def test_empty_table(spark):
    assert repair.repair_report(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
