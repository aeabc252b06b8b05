"""Conversation repair against a plain search over all edits.  All chat turns are made up for the tests."""

import hashlib
import heapq
import random

import pytest

from playlens.llm.conversation_repair import KINDS, block_table, plan_repairs, repair_report, repair_turns
from playlens.llm.textblocks import text_session

SPACE = " \t\n\x0b\x0c\r"


def cheapest(turns):
    """The least (cost, audit) by a search in that order over single edits; turns are (initial, must go, cut off)."""
    follow = {"": "u", "s": "u", "u": "a", "a": "u"}
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, i, last = heapq.heappop(heap)
        if i == len(turns) and last in ("", "a"):
            return cost, audit
        if (i, last) in done:
            continue
        done.add((i, last))
        heapq.heappush(heap, (cost + 5, audit + "I", i, follow[last]))
        if i < len(turns):
            initial, must_go, cut = turns[i]
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, last))
            if not must_go:
                heapq.heappush(heap, (cost + 1 + 5 * cut, audit + "R", i + 1, follow[last]))
                if initial == follow[last] or (initial, last) == ("s", ""):
                    heapq.heappush(heap, (cost + 5 * cut, audit + "K", i + 1, initial))


def plain(rows):
    """A conversation's report by the definitions, from (turn, role, text) rows."""
    rows = sorted(((turn, role or "", text or "") for turn, role, text in rows),
                  key=lambda row: (row[0] is not None, row[0] or 0, row[1].encode(), row[2].encode()))
    blank = duplicate = truncated = 0
    seen, turns = set(), []
    for _, role, text in rows:
        end, repeated = text.strip(SPACE)[-1:], (role, text) in seen
        seen.add((role, text))
        cut = end not in (".", "!", "?")
        blank += not end
        duplicate += bool(end and repeated)
        truncated += bool(end and not repeated and cut)
        turns.append((role[:1], not end or repeated, cut))
    numbers = {turn for turn, _, _ in rows if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    roles = [role[:1] for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    cost, audit = cheapest(turns)
    lines, last, source = [], "", iter(rows)
    for letter in audit:
        _, role, text = next(source) if letter != "I" else (None, "", "")
        if letter != "D":
            role = role if letter == "K" else "assistant" if last == "u" else "user"
            last = role[:1]
            lines.append(f"{role}:{text}")
    return gaps, blank, duplicate, truncated, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_block_tables_find_the_least_audit():
    rng = random.Random(5)
    for _ in range(3000):
        turns = bytes(rng.choices(range(len(KINDS)), [3, 2, 5, 5, 1, 1, 2, 2, 1], k=rng.randint(0, 14)))
        plain_turns = [("", True, False) if kind == 0 else (KINDS[kind][0] or "x", False, KINDS[kind][1]) for kind in turns]
        assert block_table().repair(turns) == cheapest(plain_turns)


def conversations():
    rng = random.Random(2)
    roles = ["user", "assistant", "system", "User", "", "umpire", None, "tool"]
    texts = ["Yes.", "No!", "Why?  ", "cut", "", " \n\t", None, "né。", "Yes.", "ok. "]
    made = {}
    for conv in range(200):
        made[conv] = [(rng.choice([None, k, k, k, k + 2]), rng.choices(roles, [8, 8, 2, 1, 1, 1, 1, 1])[0], rng.choice(texts))
                      for k in range(rng.randint(1, 12))]
    made[200] = [(k, "user" if k % 2 == 0 else "assistant", f"Turn {k}.") for k in range(12_000)]
    made[None] = [(7, "user", "Hello.")]
    made[201] = [(1, "user", "Same."), ] * 3000
    return made


@pytest.fixture(scope="module")
def turns(spark):
    # The last columns clash with names that the operators use themselves.
    rows = [(conv, turn, role, text, "x", 1) for conv, own in conversations().items() for turn, role, text in own]
    random.Random(1).shuffle(rows)
    return text_session(spark).createDataFrame(
        rows, "conv_id long, turn long, role string, text string, audit string, body int")


def test_report_equals_plain_search(spark, turns):
    known = spark.createDataFrame([(conv,) for conv in [*conversations(), 999, 0]], "conv_id long")
    found = {row[0]: tuple(row[1:]) for row in repair_report(turns, known).collect()}
    expected = {conv: plain(own) for conv, own in conversations().items()} | {999: plain([])}
    assert found == expected


def test_repaired_turns_are_well_formed(turns):
    repaired = repair_turns(turns, plan_repairs(turns)).collect()
    roles = {}
    for row in sorted(repaired, key=lambda row: row["position"]):
        roles.setdefault(row["conv_id"], []).append(row["role"][:1])
    assert all("".join(own).removeprefix("s") == "ua" * (len(own) // 2) for own in roles.values())


def test_no_turns(spark, turns):
    none = turns.where("false")
    assert plan_repairs(none).collect() == []
    assert repair_report(none, none).collect() == []
