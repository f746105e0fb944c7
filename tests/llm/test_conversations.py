"""Conversation repair against every possible list of edits, on turns made up for the tests."""

import hashlib
import itertools
import random
import re
from functools import lru_cache

import pytest

from ledgerlens.llm import conversations
from ledgerlens.llm.conversations import conversation_reports, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit string"
SPACES = " \t\n\x0b\x0c\r"
SOUND = re.compile("(s?(ua)+)?")


def faults(rows):
    """(role, text, fault) of each turn in order."""
    seen, out = set(), []
    for _, role, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or "")):
        role, text = role or "", text or ""
        solid = text.strip(SPACES)
        fault = ("blank" if not solid else "duplicate" if (role, text) in seen
                 else "truncated" if solid[-1] not in ".!?" else None)
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def cheapest(turns):
    """(cost, audit, repaired turns) by trying every way to insert, keep, change and delete."""
    best = None
    inserts = [(), ("user",), ("assistant",), ("user", "assistant"), ("assistant", "user")]
    options = []
    for role, text, fault in turns:
        ways = [(3, "D", [])]
        if fault not in ("blank", "duplicate"):
            more = fault == "truncated"
            ways += [(more, "K", [(role, text)])] + [(2 + more, "R", [(r, text)]) for r in ("user", "assistant")]
        options.append([(2 * len(i) + cost, "I" * len(i) + edit, [(r, "") for r in i] + kept)
                        for i in inserts for cost, edit, kept in ways])
    options.append([(2 * len(i), "I" * len(i), [(r, "") for r in i]) for i in inserts])
    for ways in itertools.product(*options):
        kept = [turn for way in ways for turn in way[2]]
        if SOUND.fullmatch("".join((role or "-")[0] for role, _ in kept)):
            found = (sum(w[0] for w in ways), "".join(w[1] for w in ways), kept)
            best = found if best is None else min(best, found, key=lambda f: f[:2])
    return best


def expected(rows):
    turns = faults(rows)
    cost, audit, kept = cheapest(turns)
    numbers = {n for n, *_ in rows if n is not None}
    roles = [(role or "-")[0] for role, *_ in turns]
    counts = [sum(t[2] == f for t in turns) for f in ("blank", "duplicate", "truncated")]
    digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in kept).encode()).hexdigest()
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *counts,
            sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(roles)), cost, audit, digest)


@lru_cache
def made_up_conversations():
    rng = random.Random(4)
    roles, texts = ["user", "assistant", "system", "tool", None, ""], ["Hi.", "Yes!", "cut off", "so?", " \n", None, "", "é. "]
    found = {i: [(rng.choice([0, 1, 2, 3, 7, None]), rng.choices(roles, [4, 4, 2, 1, 1, 1])[0], rng.choice(texts))
                 for _ in range(rng.randrange(1, 4))] for i in range(150)}
    found[None] = [(0, "user", "Hi."), (0, "user", "Hi."), (1, "assistant", "No")]
    return found


@pytest.mark.parametrize("piece_turns", [1, 1000])
def test_repairs_are_the_cheapest(spark, monkeypatch, piece_turns):
    monkeypatch.setattr(conversations, "PIECE_TURNS", piece_turns)
    rows = [(i, *row, "x") for i, own in made_up_conversations().items() for row in own]
    reports = conversation_reports(repair_conversations(spark.createDataFrame(rows, SCHEMA))).collect()
    found = {r.conv_id: tuple(r)[1:] for r in reports}
    assert found == {i: expected(own) for i, own in made_up_conversations().items()}


def test_a_long_conversation_spans_ranges(spark):
    # One conversation holds nearly all rows, many of them equal.
    rng = random.Random(5)
    turns = [(n, rng.choice(["user", "assistant", "system"]), rng.choice(["a.", f"{n}!", f"{n}", "", "a."])) for n in range(1500)]
    rows = [(7, *t, None) for t in turns + turns[:40]] + [(i, 0, "user", "b.", None) for i in (1, 6, 8, 9)]
    # Small ranges are not joined here, as they would not be with large data.
    joins = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(joins, "false")
    repairs = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    spark.conf.unset(joins)
    assert repairs.where("conv_id = 7").select("part").distinct().count() > 1
    found = {r.conv_id: r for r in conversation_reports(repairs).collect()}
    best = {"": (0, "", [])}
    for role, text, fault in faults([r[1:4] for r in rows if r[0] == 7]):
        best = plain_step(best, role, text, fault)
    cost, audit, kept = min((c + 2 * len(e), a + e, k + [(r, "") for r in more]) for last, (c, a, k) in best.items()
                            for e, more in [{"": ("", []), "s": ("II", ["user", "assistant"]), "u": ("I", ["assistant"]),
                                             "a": ("", [])}[last]])
    digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in kept).encode()).hexdigest()
    assert (found[7].cost, found[7].audit, found[7].repaired_sha256) == (cost, audit, digest)
    assert all(found[i].audit == "KI" for i in (1, 6, 8, 9)) and len(found) == 5


def plain_step(best, role, text, fault):
    """The best (cost, audit, turns) by last role, one turn further; whole lists of edits are kept."""
    out = {}
    for last, (cost, audit, kept) in best.items():
        for n in range(3):
            after = "a" if last == "u" else "u"
            ways = [(3, "D", last, [])]
            if fault not in ("blank", "duplicate"):
                more = int(fault == "truncated")
                name = {"u": "user", "a": "assistant"}[after]
                ways.append((2 + more, "R", after, [(name, text)]))
                if role[:1] == after or (role[:1] == "s" and last == ""):
                    ways.append((more, "K", role[0], [(role, text)]))
            for extra, edit, end, turn in ways:
                found = (cost + extra, audit + edit, kept + turn)
                out[end] = min(out.get(end, found), found)
            cost, audit, last, kept = cost + 2, audit + "I", after, kept + [({"u": "user", "a": "assistant"}[after], "")]
    return out


def test_empty_table(spark):
    assert conversation_reports(repair_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
