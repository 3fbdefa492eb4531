"""Conversation repair, against a search of all cheapest edits.  All turns are made up for these tests."""

import hashlib
import random
import re

import pytest

from carestack.llm import conversations

SOUND = re.compile("(s?(ua)+)?")
SPACE = " \t\n\x0b\x0c\r"


def expected(turns: list[tuple]) -> tuple:
    """The report on ordered ``(turn, role, text)``, by the plainest search there is."""
    seen, faults = set(), []
    for _, role, text in turns:
        end = text.rstrip(SPACE)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen
                      else "truncated" if end not in ".!?" else "")
        seen.add((role, text))
    # Best edits for every sequence of role initials that can still become sound, reduced to its last state.
    best = {"": (0, "", ())}

    def offer(into: dict, state: str, cost: int, audit: str, lines: tuple) -> None:
        into[state] = min(into.get(state, (10**9,)), (cost, audit, lines))

    follow = {"": "su", "s": "u", "u": "a", "a": "u"}

    def inserted(states: dict) -> dict:
        states = dict(states)
        for _ in range(3):
            for state, (cost, audit, lines) in list(states.items()):
                role = follow[state][-1]
                offer(states, role, cost + 5, audit + "I", (*lines, {"u": "user:", "a": "assistant:"}[role]))
        return states

    for (_, role, text), fault in zip(turns, faults):
        after = {}
        # Every inserted turn is tried before this one, from each state apart, so that prefixes never compete.
        for state, so_far in best.items():
            for at, (cost, audit, lines) in inserted({state: so_far}).items():
                offer(after, at, cost + 2, audit + "D", lines)
                if fault not in ("blank", "duplicate"):
                    cost += 5 * (fault == "truncated")
                    if role[:1] and role[0] in follow[at]:
                        offer(after, role[0], cost, audit + "K", (*lines, f"{role}:{text}"))
                    new = follow[at][-1]
                    offer(after, new, cost + 1, audit + "R", (*lines, f"{ {'u': 'user', 'a': 'assistant'}[new]}:{text}"))
        best = after
    ends = [end for state, so_far in best.items() for at, end in inserted({state: so_far}).items() if at in ("", "a")]
    cost, audit, lines = min(ends)
    assert SOUND.fullmatch("".join(line[0] for line in lines))
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def invented(rng: random.Random, n: int) -> list[tuple]:
    roles = ["user", "assistant"] * 3 + ["system", "tool", " ", ""]
    texts = ["Hello.", "Hello", "So?", "Well", " ", "", "Yes! \n", "No:\n"] + [f"Text {i}." for i in range(20)]
    turns = [(rng.choice([None, *range(-3, 12)]), rng.choice(roles), rng.choice(texts)) for _ in range(n)]
    return sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))


@pytest.mark.parametrize("block", [10**6, 5])
def test_reports_equal_a_full_search(spark, block):
    rng = random.Random(block)
    talks = {i: invented(rng, rng.randrange(1, 14)) for i in range(400)} | {None: invented(rng, 30)}
    talks[2**60 + 3] = invented(rng, 700)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7 if block == 5 else 10_000)
    rows = [(i, *turn, 1) for i, talk in talks.items() for turn in talk]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int").repartition(3)
    try:
        got = {row.conv_id: tuple(row)[1:] for row in conversations.repair_conversations(df, block).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got.keys() == talks.keys()
    for i, talk in talks.items():
        assert got[i] == expected(talk), talk


def test_missing_roles_and_texts_count_as_a_space(spark):
    df = spark.createDataFrame([("a", 1, None, "Hi."), ("a", 2, "assistant", "Yes."), ("b", 1, "user", None)],
                               "conv_id string, turn int, role string, text string")
    got = {row.conv_id: tuple(row)[1:8] for row in conversations.repair_conversations(df).collect()}
    assert got == {"a": (0, 0, 0, 0, 1, 1, "RK"), "b": (0, 1, 0, 0, 0, 2, "D")}


def test_empty_table(spark):
    df = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.repair_conversations(df).collect() == []
