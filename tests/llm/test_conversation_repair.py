"""Conversation repair against a search over all edits. The chat turns are made up for the tests."""

import random
import re

from earshot.llm import conversation_repair

SCHEMA = "conv_id long, turn long, role string, text string, place string"
GAP = " \t\n\x0b\x0c\r"
NEXT = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}


def made_up_turns():
    rng = random.Random(5)
    rows = []
    for conv in range(120):
        number = None if rng.random() < 0.2 else 0
        for turn in range(rng.choice([1, 2, 3, 5, 8, 8, 30])):
            role = rng.choice(["user", "assistant"] * 5 + ["system", "tool", None]) if rng.random() < 0.4 else ("user", "assistant")[turn % 2]
            text = rng.choice(["Yes.", "No!", "cut off", " ", "", None, "\t\n"]) if rng.random() < 0.3 else f"Text {conv} {turn}. \n"
            rows.append((conv, number, role, text))
            number = (number or 0) + rng.choice([1, 1, 1, 2])
    rows += [(500, t, ("user", "assistant")[t % 2 if t < 1500 else 0], f"line {t}.") for t in range(2500)]  # a conversation over several segments
    rows += [(501, 1, "system", "Only.")] + [(502, 3, "user", "Again?")] * 40 + [(None, 1, "user", "No id."), (503, None, None, None)]
    return rows


def cheapest(rows):
    """Edits and turns of the cheapest repair with the least audit, by dynamic programming over whole strings."""
    best = {s: ((0, "", ()) if s in (0, 3) else (2, "I", (("assistant", ""),)) if s == 2 else (4, "II", (("user", ""), ("assistant", "")))) for s in range(4)}
    for role, text, fault in reversed(rows):
        now = {}
        for s in range(4):
            options = [(3 + best[s][0], "D" + best[s][1], best[s][2])]
            if fault in ("", "truncated"):
                extra = int(fault == "truncated")
                new = "assistant" if s == 2 else "user"
                ways = [(2, "R", new, NEXT[s][new[0]])] + ([(0, "K", role, NEXT[s][role[0]])] if role[:1] in NEXT[s] else [])
                options += [(c + extra + best[t][0], e + best[t][1], ((r, text), *best[t][2])) for c, e, r, t in ways]
            now[s] = min(options)
        for _ in range(3):
            for s in range(4):
                new = "assistant" if s == 2 else "user"
                c, e, t = now[NEXT[s][new[0]]]
                now[s] = min(now[s], (c + 2, "I" + e, ((new, ""), *t)))
        best = now
    return best[0]


def expected(rows):
    by_conv = {}
    for conv, turn, role, text in rows:
        by_conv.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    found = {}
    for conv, turns in by_conv.items():
        turns.sort()
        seen, coded = set(), []
        for _, _, role, text in turns:
            fault = ("blank" if not text.strip(GAP) else "duplicate" if (role, text) in seen else "truncated" if text.strip(GAP)[-1] not in ".!?" else "")
            seen.add((role, text))
            coded.append((role, text, fault))
        numbers = {t for known, t, _, _ in turns if known}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(coded, coded[1:])]
        counts = [sum(c[2] == f for c in coded) for f in ("blank", "duplicate", "truncated")]
        cost, audit, repaired = cheapest(coded)
        assert re.fullmatch("(s?(ua)+)?", "".join(r[:1] for r, _ in repaired))
        found[conv] = (gaps, *counts, sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, repaired)
    return found


def test_repairs_are_the_cheapest_with_the_least_audit(spark):
    rows = made_up_turns()
    rng = random.Random(1)
    report, repaired = conversation_repair.repair(spark.createDataFrame([(*r, "x") for r in rng.sample(rows, len(rows))], SCHEMA))
    texts = {}
    for r in sorted(repaired.collect(), key=lambda r: r["turn"]):
        texts.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
        assert r["turn"] == len(texts[r["conv_id"]]) - 1
    got = {r["conv_id"]: (*tuple(r)[1:], tuple(texts.get(r["conv_id"], ()))) for r in report.collect()}
    want = expected(rows)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == want[k], k


def test_no_turns_give_no_conversations(spark):
    report, repaired = conversation_repair.repair(spark.createDataFrame([], SCHEMA))
    assert report.count() == 0 and repaired.count() == 0
