"""Conversation repair against a search over all edits, on small made-up conversations."""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import defaultdict

import pytest

from docfold.llm import turn_repair

TURNS = "conv_id bigint, turn bigint, role string, text string, fault string, id int"


def digest(role, text):
    return hashlib.md5(f"{len(role)}:{role}:{text}".encode()).hexdigest()


def faults_of(talk):
    seen, faults = set(), []
    for _, role, text in talk:
        said = text.strip(turn_repair.SPACES)
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None)
        seen.add((role, text))
    return faults


def cheapest(talk, faults):
    """Cost, letters and turns of the best repair: the first complete one in order of cost and letters."""
    names = {"u": "user", "a": "assistant"}
    queue, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, state, said = heapq.heappop(queue)
        if at == len(talk) and state in ("", "a"):
            return cost, edits, said
        if (at, state) in seen:
            continue
        seen.add((at, state))
        due = "a" if state == "u" else "u"
        heapq.heappush(queue, (cost + 5, edits + "I", at, due, (*said, (names[due], ""))))
        if at == len(talk):
            continue
        _, role, text = talk[at]
        heapq.heappush(queue, (cost + 2, edits + "D", at + 1, state, said))
        if faults[at] in (None, "truncated"):
            extra = 5 if faults[at] else 0
            heapq.heappush(queue, (cost + extra + 1, edits + "R", at + 1, due, (*said, (names[due], text))))
            if role[:1] == due or (role[:1] == "s" and state == ""):
                heapq.heappush(queue, (cost + extra, edits + "K", at + 1, role[:1], (*said, (role, text))))


def made_up(conversations):
    """Conversations of random roles and texts with repeated, blank, unfinished and unnumbered turns."""
    draw, rows = random.Random(8), []
    for conversation in range(conversations):
        for turn in range(draw.randint(1, 9)):
            role = draw.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            text = draw.choice(["Yes.", "No!", "Why? ", "and then", " \n", "", None, f"Text {turn}.", f"Line {turn}"])
            rows.append((conversation or None, draw.choice([turn, turn, turn, 2 * turn, None]), role, text))
    return rows


@pytest.mark.parametrize("held", [3, turn_repair.HELD])
def test_repairs_equal_a_search_over_all_edits(spark, monkeypatch, held):
    monkeypatch.setattr(turn_repair, "HELD", held)
    rows = made_up(300)
    talks = defaultdict(list)
    for conversation, turn, role, text in rows:
        talks[conversation].append((turn, role or "", text or ""))
    edits = turn_repair.repair_conversations(spark.createDataFrame([(*row, "x", 1) for row in rows], TURNS))
    repaired, report = defaultdict(list), {r.conv_id: r for r in turn_repair.repair_report(edits).collect()}
    for r in edits.collect():
        assert r.place == len(repaired[r.conv_id])
        repaired[r.conv_id].append(r)
    assert set(report) == set(talks)
    for key, talk in talks.items():
        talk.sort(key=lambda t: (t[0] is not None, t[0] or 0, digest(*t[1:])))
        faults = faults_of(talk)
        cost, letters, said = cheapest(talk, faults)
        assert [(r.role, r.text) for r in repaired[key] if r.edit != "D"] == list(said)
        assert [r.fault for r in repaired[key] if r.edit != "I"] == faults
        numbers = [turn for turn, _, _ in talk if turn is not None]
        got = report[key]
        assert (got.cost, got.audit) == (cost, letters)
        assert (got.blank, got.duplicate, got.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert got.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        assert got.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(talk, talk[1:]))
        assert got.repaired_sha256 == hashlib.sha256("\n".join(map(":".join, said)).encode()).hexdigest()


def test_no_conversations(spark):
    edits = turn_repair.repair_conversations(spark.createDataFrame([], TURNS))
    assert edits.count() == turn_repair.repair_report(edits).count() == 0
