"""Conversation repair against trying every edit. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest

from bookpulse.llm.conversations import EditCosts, repair, summarise

COLUMNS = "conv_id long, turn long, role string, text string, place int, fault string, edit string"
SOUND = re.compile("(s?(ua)+)?")
ROLE = {"u": "user", "a": "assistant"}


def turns_of(conversations: dict[int, list[tuple]]) -> list[tuple]:
    """Rows with columns whose names the repair uses itself, in no order."""
    rows = [(conv, *turn, 1, "f", "e") for conv, turns in conversations.items() for turn in turns]
    random.Random(3).shuffle(rows)
    return rows


def found_faults(turns: list[tuple]) -> list[str | None]:
    faults, seen = [], set()
    for _, role, text in turns:
        said = text.strip(" \t\n\x0b\f\r")
        fault = "blank" if not said else "duplicate" if (role, text) in seen else None if said[-1] in ".!?" else "truncated"
        faults.append(fault)
        seen.add((role, text))
    return faults


def cheapest(turns: list[tuple], costs: EditCosts) -> tuple[int, str, str]:
    """Cost, audit and repaired text of the best of all combinations of edits."""
    options = []
    for (_, role, text), fault in zip(turns, found_faults(turns)):
        own = [(costs.delete, "D", None)]
        if fault not in ("blank", "duplicate"):
            extra = costs.truncated if fault else 0
            own += [(extra, "K", (role, text)), *((costs.rerole + extra, "R", (r, text)) for r in ROLE.values())]
        options.append(own)
    gaps = [(len(new) * costs.insert, "I" * len(new), [(ROLE[r], "") for r in new]) for new in ("", "u", "a", "ua", "au")]
    best = None
    for edits in product(*options):
        for new in product(gaps, repeat=len(turns) + 1):
            kept, audit, cost = list(new[0][2]), new[0][1], new[0][0]
            for (price, letter, turn), (more, letters, inserted) in zip(edits, new[1:]):
                kept += ([turn] if turn else []) + inserted
                audit, cost = audit + letter + letters, cost + price + more
            if (best is None or (cost, audit) < best[:2]) and SOUND.fullmatch("".join(role[:1] for role, _ in kept)):
                best = cost, audit, "\n".join(f"{role}:{text}" for role, text in kept)
    return best


def random_conversations(number: int, longest: int) -> dict[int, list[tuple]]:
    chance = random.Random(number)
    roles, texts = ["user", "user", "assistant", "assistant", "system", "tool"], ["Yes.", "No!", "and then", " ", "Why? "]
    return {
        conv: [(turn * 2, chance.choice(roles), chance.choice(texts)) for turn in range(chance.randint(1, longest))]
        for conv in range(number)
    }


@pytest.mark.parametrize("costs", [EditCosts(), EditCosts(rerole=3, delete=4, insert=1, truncated=2)])
def test_repair_is_the_cheapest(spark, costs):
    conversations = random_conversations(40, 3)
    # two turns a part, and two parts of a part, so that crossings between parts matter
    repaired = repair(spark.createDataFrame(turns_of(conversations), COLUMNS), costs, part_bits=(1, 1, 61))
    got = {row["conv_id"]: row for row in summarise(repaired, costs).collect()}
    assert got.keys() == conversations.keys()
    for conv, turns in conversations.items():
        cost, audit, text = cheapest(turns, costs)
        row, faults = got[conv], found_faults(turns)
        assert (row["cost"], row["audit"]) == (cost, audit)
        assert row["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert [row[fault] for fault in ("blank", "duplicate", "truncated")] == [
            faults.count(fault) for fault in ("blank", "duplicate", "truncated")
        ]
        assert row["gaps"] == len(turns) - 1
        pairs = zip(turns, turns[1:])
        assert row["illegal"] == sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in pairs)


def test_long_sound_and_blank_conversations(spark):
    """All turns of one must be kept and all of the other deleted, so some states cost very much."""
    sound = [(turn, ("user", "assistant")[turn % 2], f"{turn}.") for turn in range(1_000)]
    blank = [(turn, "user", "") for turn in range(1_001)]
    got = {row["conv_id"]: row for row in summarise(repair(spark.createDataFrame(turns_of({1: sound, 2: blank}), COLUMNS))).collect()}
    assert (got[1]["audit"], got[1]["cost"], got[2]["audit"], got[2]["cost"]) == ("K" * 1_000, 0, "D" * 1_001, 2_002)


def test_parts_do_not_matter(spark):
    rows = turns_of(random_conversations(5, 300))
    turns = spark.createDataFrame(rows, COLUMNS).repartition(3)
    whole, cut = (sorted(summarise(repair(turns, part_bits=bits)).collect()) for bits in [(63,), (3, 4, 56)])
    assert whole == cut


def test_awkward_conversations(spark):
    conversations = {
        1: [(None, None, None), (None, "user", "Hi."), (3, "assistant", "Yes."), (3, "assistant", "Yes.")],
        2: [(None, "", "Hi."), (None, "user", None)],
        None: [(1, "user", "word " * 200_000 + "."), (2, "assistant", "So it is.")],
    }
    got = {row["conv_id"]: row for row in summarise(repair(spark.createDataFrame(turns_of(conversations), COLUMNS))).collect()}
    assert (got[1]["audit"], got[1]["gaps"], got[1]["blank"], got[1]["duplicate"]) == ("DKKD", 0, 1, 1)
    assert (got[2]["audit"], got[2]["gaps"], got[2]["cost"]) == ("DD", 0, 4)
    assert got[None]["audit"] == "KK"
    assert not summarise(repair(spark.createDataFrame([], COLUMNS))).collect()
