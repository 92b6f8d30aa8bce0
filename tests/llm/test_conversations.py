"""Conversation repair against all sequences of edits; the chat turns are made up for these tests."""

from __future__ import annotations

import random
import re
from itertools import product

from growthlens.llm.conversations import BLANK, SOUND, TRUNCATED, audit_conversations, cheapest_edits, repair_conversations

WHOLE = re.compile("(s?(ua)+)?")


def all_edits(turns: list[tuple[str, int]]) -> tuple[int, str]:
    """The least cost and first audit over all choices, with up to three turns inserted at each place."""
    best = (10**9, "")
    inserts = ["", "u", "a", "ua", "au"]
    choices = []
    for initial, fault in turns:
        extra = 5 if fault == TRUNCATED else 0
        own = [("D", 2, "")]
        if fault in (SOUND, TRUNCATED):
            own += [("K", extra, initial), ("R", 1 + extra, "u"), ("R", 1 + extra, "a")]
        choices += [[("I" * len(x), 5 * len(x), x) for x in inserts], own]
    for way in product(*choices, [("I" * len(x), 5 * len(x), x) for x in inserts]):
        if WHOLE.fullmatch("".join(roles for _, _, roles in way)):
            best = min(best, (sum(cost for _, cost, _ in way), "".join(edits for edits, _, _ in way)))
    return best


def test_edits_are_the_cheapest_and_first_of_all():
    rng = random.Random(7)
    for n in (0, 1, 2, 3, 3, 3, 4, 4):
        for _ in range(6):
            turns = [(rng.choice("suat"), rng.choice([SOUND, SOUND, TRUNCATED, BLANK])) for _ in range(n)]
            assert cheapest_edits(bytes(4 * "suat".index(r) + f for r, f in turns)) == all_edits(turns)


def test_long_conversations_keep_every_sound_turn():
    codes = bytes([4 * 1, 4 * 2] * 20_000)
    assert cheapest_edits(codes) == (0, "K" * 40_000)
    assert cheapest_edits(codes[1:]) == (2, "D" + "K" * 39_998)


def test_faults_edits_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."), (1, 5, "user", "Hi!"), (1, 6, "assistant", "cut of"),
        (2, None, "user", "?"), (2, 3, "user", " \t"), (2, 3, "assistant", "Yes. "), (2, 3, "assistant", "Yes. "),
        (3, None, None, None),
        (4, 7, "user", "Well?"), (4, 8, "user", "So."),
    ]
    turns = spark.createDataFrame([(*r, 1, 2) for r in rows], "conv_id long, turn int, role string, text string, code int, audit int")
    audits = audit_conversations(turns.repartition(3))
    assert {tuple(r) for r in audits.collect()} == {
        (1, 2, 0, 1, 1, 0, 4, "KKKDD"),
        (2, 0, 1, 1, 0, 1, 4, "KKDD"),
        (3, 0, 1, 0, 0, 0, 2, "D"),
        (4, 0, 0, 0, 0, 1, 1, "KR"),
    }
    repaired = {(r[0], r[1]): (r[2], r[3]) for r in repair_conversations(turns, audits).collect()}
    assert repaired[4, 1] == ("assistant", "So.") and repaired[2, 1] == ("assistant", "Yes. ") and repaired[1, 2] == ("assistant", "Hello.")
    assert len(repaired) == 7
    assert audit_conversations(turns.limit(0)).collect() == []
