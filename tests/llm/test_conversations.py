"""Conversation repair against trying every edit. All turns are made up for the tests."""

import random
import re

import pytest

from barsmith.llm.conversations import LETTERS, cheapest_repair, repair_plans, repaired_turns

KINDS = {letter: (initial, truncated) for initial, letters in LETTERS.items() for truncated, letter in enumerate(letters)}


def by_trying_all(turns):
    best = (2 * len(turns), "D" * len(turns))

    def go_on(i, cost, audit, roles, inserted):
        nonlocal best
        if cost > best[0]:
            return
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, audit))
        if inserted < 2:
            for role in "ua":
                go_on(i, cost + 5, audit + "I", roles + role, inserted + 1)
        if i < len(turns):
            initial, truncated = KINDS[turns[i]]
            go_on(i + 1, cost + 2, audit + "D", roles, 0)
            if initial:
                go_on(i + 1, cost + 5 * truncated, audit + "K", roles + initial, 0)
                for role in "ua":
                    go_on(i + 1, cost + 1 + 5 * truncated, audit + "R", roles + role, 0)

    go_on(0, 0, "", "", 0)
    return best


def test_search_finds_the_cheapest_and_first_repair():
    rng = random.Random(3)
    for length in range(6):
        for _ in range(40):
            turns = "".join(rng.choice("-suaSUA?!uaua") for _ in range(length))
            assert cheapest_repair(bytearray(turns.encode())) == by_trying_all(turns), turns


def test_very_long_conversation_is_searched_in_one_go():
    cost, audit = cheapest_repair(bytearray(b"ua" * 200_000 + b"u"))
    assert (cost, len(audit)) == (2, 400_001)


CONVERSATION = "conv_id long, turn long, role string, text string, cost string"


def repaired(spark, rows):
    turns = spark.createDataFrame([(*r, "other") for r in rows], CONVERSATION)
    plans = repair_plans(turns).cache()
    found = {}
    for t in repaired_turns(turns, plans).orderBy("position").collect():
        found.setdefault(t.conv_id, []).append((t.role, t.text))
    return {p.conv_id: tuple(p)[1:] for p in plans.collect()}, found


def test_faults_are_counted_and_repaired(spark):
    plans, turns = repaired(spark, [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi there."), (1, 1, "user", "Hi there."), (1, 4, "assistant", "Hello!\n"),
        (2, 0, "user", "Why?"), (2, 1, "user", "Because."),
        (3, None, None, None), (3, 5, "", "\t \n"),
        (None, 0, "assistant", "Only me."),
    ])
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert plans[1] == (2, 0, 1, 0, 1, 2, "KKDK")
    assert turns[1] == [("system", "Be kind."), ("user", "Hi there."), ("assistant", "Hello!\n")]
    assert plans[2] == (0, 0, 0, 0, 1, 1, "KR")
    assert [role for role, _ in turns[2]] == ["user", "assistant"]
    assert plans[3] == (0, 2, 0, 0, 1, 4, "DD") and 3 not in turns
    assert plans[None] == (0, 0, 0, 0, 0, 2, "D")


def test_keeping_a_cut_off_turn_costs_more_than_its_deletion(spark):
    plans, turns = repaired(spark, [(1, 0, "user", "Well"), (1, 1, "assistant", "Yes."), (1, 2, "user", "And?"), (1, 3, "assistant", "No.")])
    assert plans[1][3:] == (1, 0, 4, "DDKK")
    assert turns[1] == [("user", "And?"), ("assistant", "No.")]


@pytest.mark.parametrize("rows", [[], [(1, 0, "user", "x" * 3_000_000 + "."), (1, 1, "assistant", "Ok.")]])
def test_empty_table_and_very_long_text(spark, rows):
    plans, turns = repaired(spark, rows)
    assert {k: v[-1] for k, v in plans.items()} == ({1: "KK"} if rows else {})
    assert [t for ts in turns.values() for _, t in ts] == [r[3] for r in rows]
