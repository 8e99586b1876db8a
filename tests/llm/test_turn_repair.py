"""Repaired conversations against a search over all edits. All turns here are made up for the tests."""

from __future__ import annotations

import heapq
import random
import re

from ordermart.llm import turn_repair


def _cheapest(turns: list[tuple[str, bool, bool]]) -> tuple[int, str, str]:
    """Cost, edits and roles of the cheapest repair, by trying edits in order of cost."""
    heap, most = [(0, "", 0, "")], len(turns)
    seen = set()
    while True:
        cost, edits, at, roles = heapq.heappop(heap)
        if at == most and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, roles
        if (at, roles[-1:], len(roles) > 1) in seen:
            continue
        seen.add((at, roles[-1:], len(roles) > 1))
        ways = [(3, "I", at, roles + x) for x in "ua"]
        if at < most:
            role, must_go, cut = turns[at]
            ways.append((4, "D", at + 1, roles))
            if not must_go:
                ways += [(3 * cut, "K", at + 1, roles + role)] + [(3 + 3 * cut, "R", at + 1, roles + x) for x in "ua"]
        for more, edit, place, then in ways:
            if re.fullmatch("s?(ua)*u?", then):
                heapq.heappush(heap, (cost + more, edits + edit, place, then))


def _plain(rows: list[tuple]) -> tuple:
    rows = sorted(((turn is not None, turn or 0, role or "", text or "") for _, turn, role, text in rows))
    seen, facts, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, _, role, text in rows:
        bare = text.rstrip(turn_repair.BLANKS)
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else ""
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        facts.append((role[:1] if role[:1] in ("s", "u", "a") else "o", fault in ("blank", "duplicate"), fault == "truncated"))
    numbers = {turn for known, turn, _, _ in rows if known}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(facts, facts[1:]))
    cost, edits, roles = _cheapest(facts)
    out, place, roles = [], 0, iter(roles)
    for edit in edits:
        if edit != "D":
            role = next(roles)
            own = rows[place][2:] if edit != "I" else ("", "")
            out.append((own[0] if edit == "K" else turn_repair.NAMES[role], own[1]))
        place += edit != "I"
    return (gaps, *faults.values(), illegal, cost, edits), out


def _made(seed: int) -> list[tuple]:
    draw, rows = random.Random(seed), []
    for conv in range(150):
        for turn in range(draw.randint(1, 9)):
            role = draw.choice(["system", "user", "user", "assistant", "assistant", "tool", None, ""])
            text = draw.choice(["Yes.", "No! \n", "cut", " ", "", None, "Why?", f"Line {turn}.", f"Line {turn}", "é"])
            rows += [(conv, draw.choice([turn, turn, turn + 3, None]), role, text)] * draw.choice([1, 1, 1, 2])
    return rows


def test_repairs_match_a_search(spark, monkeypatch):
    rows = _made(1)
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    turns = turn_repair.in_order(frame)
    for rules, block in ((256, 1024), (3, 2)):
        monkeypatch.setattr(turn_repair, "RULES", rules)
        found = turn_repair.judged(turns, block)
        texts: dict[int, list] = {}
        for row in turn_repair.repaired(turns, found).orderBy("conv_id", "turn").collect():
            texts.setdefault(row.conv_id, []).append((row.role, row.text))
        got = {row.conv_id: (tuple(row)[1:-1], texts.get(row.conv_id, [])) for row in found.collect()}
        assert got == {conv: _plain([row for row in rows if row[0] == conv]) for conv in range(150)}
    assert turn_repair.judged(turn_repair.in_order(frame.limit(0))).count() == 0


def test_a_long_conversation_over_many_tasks(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(5000)]
    rows[2500] = (1, 2500, "assistant", "Odd one.")
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(4)
    row = turn_repair.judged(turn_repair.in_order(frame)).first()
    assert (row.cost, row.audit) == (3, "K" * 2500 + "R" + "K" * 2499)
