"""Conversation repair against a search over all edits."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest

from ridelake.llm.conversation_repair import Repair, repair_summary, repaired_turns

COLUMNS = "conv_id long, turn long, role string, text string"
# Made up for the tests: short turns, of which some are empty, repeated or unfinished.
TEXTS = ["Hello.", "Hello.", "What now?", "Well", " \n", "Yes!\t", "So be it"]
ROLES = ["system", "user", "user", "assistant", "assistant", "other"]


def _cheapest(turns):
    """(cost, audit, repaired turns) of the best of all edit sequences with few inserts."""
    seen, faults = set(), []
    for role, text in turns:
        end = text.strip(" \t\n\v\f\r")[-1:]
        faults.append("D" if not end or (role, text) in seen else "T" if end not in ".!?" else "")
        seen.add((role, text))
    new = ("user", "assistant")
    inserts = [(), *product(new), *product(new, new)]
    states = {(): (0, "")}
    for place in range(len(turns) + 1):
        after = {}
        for kept, (cost, audit) in states.items():
            for more in inserts:
                ways = [(kept + tuple((r, "") for r in more), cost + 2 * len(more), audit + "I" * len(more))]
                if place < len(turns):
                    (role, text), fault = turns[place], faults[place]
                    (so_far, c, a), ways = ways[0], []
                    ways.append((so_far, c + 3, a + "D"))
                    if fault != "D":
                        extra = fault == "T"
                        ways.append((so_far + ((role, text),), c + extra, a + "K"))
                        ways += [(so_far + ((r, text),), c + 2 + extra, a + "R") for r in new]
                for out, c, a in ways:
                    # Only beginnings of a well-formed conversation lead anywhere.
                    if re.fullmatch("s?(ua)*u?", "".join(r[:1] for r, _ in out)) and ((c, a) < after.get(out, (99, ""))):
                        after[out] = c, a
        states = after
    ends = [(c, a, out) for out, (c, a) in states.items() if re.fullmatch("(s?(ua)+)?", "".join(r[:1] for r, _ in out))]
    return min(ends)


def _run(turns):
    repair, out, seen = Repair(), [], set()
    for number, (role, text) in enumerate(turns):
        out += repair.add(number, role, text, (role, text) in seen, 1)
        seen.add((role, text))
    out += repair.finish()
    return repair, out


@pytest.mark.parametrize("seed", range(60))
def test_the_cheapest_repair_is_found(seed):
    chance = random.Random(seed)
    turns = [(chance.choice(ROLES), chance.choice(TEXTS)) for _ in range(seed % 5)]
    cost, audit, kept = _cheapest(turns)
    repair, out = _run(turns)
    assert (repair.counts["cost"], "".join(repair.settled), out) == (cost, audit, list(kept))


def test_long_conversations_are_settled_on_the_way():
    turns = [("system", "Be brief.")] + [(("user", "assistant")[k % 2], f"Turn {k}.") for k in range(5000)]
    del turns[2500]
    repair, out = _run(turns)
    assert repair.counts["cost"] == 2 and len(repair.settled) > 50 and len(out) == 5001
    assert repair.summary()[-1] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()


def test_tables_of_conversations(spark):
    rows = [
        (1, 0, "user", "Hi there."), (1, 1, "assistant", "Hello."),
        # Three equal turns, a gap, and an answer that breaks off.
        (2, 1, "user", "Why?"), (2, 1, "user", "Why?"), (2, 1, "user", "Why?"), (2, 4, "assistant", "Because"),
        (3, None, "user", None), (3, 0, None, "Nobody said this."), (3, None, "user", " "),
        (None, 5, "system", "Alone."),
    ]
    turns = spark.createDataFrame(rows, COLUMNS)
    found = {r["conv_id"]: tuple(r)[1:-1] for r in repair_summary(turns).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KK"),
        2: (2, 0, 2, 1, 2, 7, "KDDK"),
        3: (0, 2, 0, 0, 2, 9, "DDD"),
        None: (0, 0, 0, 0, 0, 3, "D"),
    }
    kept = sorted(tuple(r) for r in repaired_turns(turns).collect())
    assert kept == [(1, 0, "user", "Hi there."), (1, 1, "assistant", "Hello."), (2, 0, "user", "Why?"), (2, 1, "assistant", "Because")]
    assert repair_summary(turns.limit(0)).collect() == [] == repaired_turns(turns.limit(0)).collect()
