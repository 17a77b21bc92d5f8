"""Repaired conversations against a plain shortest-path search. All turns are made up."""

import hashlib
import heapq
import random

from meteoflux.llm.turn_repair import repair_report

TURNS = "conv_id long, turn long, role string, text string, audit string"  # the last name clashes
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
FULL = {"u": "user", "a": "assistant"}


def faults(turns):
    seen, found = set(), []
    for turn in turns:
        text = turn[1].strip(" \t\n\x0b\x0c\r")
        found.append("blank" if not text else "duplicate" if turn in seen else
                     "truncated" if text[-1] not in ".!?" else None)
        seen.add(turn)
    return found


def cheapest(turns):
    """(cost, edits, lines) of the first complete conversation that a search by cost reaches."""
    found, queue, done = faults(turns), [(0, "", 0, "", ())], set()
    while queue:
        cost, edits, i, state, lines = heapq.heappop(queue)
        if i == len(turns) and state in ("", "a"):
            return cost, edits, lines
        if (i, state) in done:
            continue
        done.add((i, state))
        for initial, role in FULL.items():
            if (state, initial) in NEXT:
                heapq.heappush(queue, (cost + 2, edits + "I", i, initial, (*lines, f"{role}:")))
        if i < len(turns):
            (role, text), cut = turns[i], found[i] == "truncated"
            heapq.heappush(queue, (cost + 3, edits + "D", i + 1, state, lines))
            if found[i] in (None, "truncated"):
                if (state, role[:1]) in NEXT:
                    heapq.heappush(queue, (cost + cut, edits + "K", i + 1, role[:1],
                                           (*lines, f"{role}:{text}")))
                for initial, new in FULL.items():
                    if (state, initial) in NEXT:
                        heapq.heappush(queue, (cost + 2 + cut, edits + "R", i + 1, initial,
                                               (*lines, f"{new}:{text}")))


def test_repairs_are_the_cheapest(frame):
    rng = random.Random(12)
    rows = []
    for conv in range(150):
        for turn in range(rng.randrange(1, 9)):
            number = rng.choice([turn, turn, turn * 700, None])  # 700: several spans of turn numbers
            row = (conv, number, rng.choice(["user", "assistant", "system", "tool", None]),
                   rng.choice(["Yes.", "No!", "Well", " \n", "Hm?  ", None, f"Turn {turn}."]), "x")
            rows += [row] * rng.choice([1, 1, 1, 2, 5])
    rows += [(900, i, "user" if i % 2 else "assistant", f"{i}" + "." * (i % 7), None) for i in range(2100)]
    rows += [(901, 0, "user", "long " * 50_000, None), (None, 1, "user", "No id.", None)]
    conversations = {}
    for conv, turn, role, text, _ in rows:
        conversations.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    got = {r["conv_id"]: r for r in repair_report(frame(rows, TURNS)).collect()}
    assert got.keys() == conversations.keys()
    for conv, turns in conversations.items():
        turns.sort()
        numbers = [n for known, n, *_ in turns if known]
        spoken = [t[2:] for t in turns]
        found, (cost, edits, lines) = faults(spoken), cheapest(spoken)
        r = got[conv]
        assert (r["cost"], r["audit"]) == (cost, edits), turns[:9]
        assert r["repaired_sha256"] == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert [r[k] for k in ("blank", "duplicate", "truncated")] == [
            found.count(k) for k in ("blank", "duplicate", "truncated")]
        assert r["gaps"] == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        assert r["illegal"] == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au")
                                   for a, b in zip(spoken, spoken[1:]))
    assert repair_report(frame([], TURNS)).count() == 0
