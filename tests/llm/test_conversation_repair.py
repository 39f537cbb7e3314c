"""Conversation repair against a search of all edits.  All turns here are made up for the test."""

import hashlib
import heapq
import random

from martflow.llm import conversation_repair

FOLLOWS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns):
    """Cost, letters and lines of the first of all cheapest edits, by trying all of them in order."""
    seen, rows = set(), []
    for role, text in turns:
        role, text = " " if role is None else role, " " if text is None else text
        solid = "".join(text.split())
        must_go = not solid or (role, text) in seen
        rows.append((role, text, must_go, not must_go and solid[-1] not in ".!?"))
        seen.add((role, text))
    queue, done = [(0, "", 0, 0, ())], set()
    while True:
        cost, letters, at, state, lines = heapq.heappop(queue)
        if at == len(rows) and state in (0, 3):
            return cost, letters, hashlib.sha256("\n".join(lines).encode()).hexdigest()
        if (at, state) in done:
            continue
        done.add((at, state))
        for initial, name in NAMES.items():
            if after := FOLLOWS.get((state, initial)):
                heapq.heappush(queue, (cost + 2, letters + "I", at, after, (*lines, f"{name}:")))
        if at == len(rows):
            continue
        role, text, must_go, is_cut = rows[at]
        heapq.heappush(queue, (cost + 3, letters + "D", at + 1, state, lines))
        for letter, initial, name in [("K", role[:1], role), *(("R", i, n) for i, n in NAMES.items())]:
            if not must_go and (after := FOLLOWS.get((state, initial))):
                more = is_cut + 2 * (letter == "R")
                heapq.heappush(queue, (cost + more, letters + letter, at + 1, after, (*lines, f"{name}:{text}")))


def check(spark, conversations):
    rows = [(c, i, role, text, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    given = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")
    found = {r.conv_id: r for r in conversation_repair.report(conversation_repair.repair(given)).collect()}
    assert len(found) == len(conversations)
    for conversation, turns in conversations.items():
        row = found[conversation]
        assert (row.cost, row.audit, row.repaired_sha256) == cheapest(turns), turns
    return found


def test_equals_a_search_of_all_edits(spark):
    chance = random.Random(7)
    roles, texts = ["user", "assistant", "system", "tool", None, ""], ["Yes.", "No!", "cut off", "", None, "\n", "Why? "]
    weights = [5, 5, 1, 1, 1, 1]
    conversations = {
        n: [(chance.choices(roles, weights)[0], f"{chance.choice(texts) or ''}" if chance.random() < 0.4 else f"{i}.")
            for i in range(chance.randint(1, 7))]
        for n in range(150)
    }
    conversations[None] = [("assistant", None), ("user", "Hm")]
    check(spark, conversations)


def test_long_conversation_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "BLOCK_BITS", 2)
    chance = random.Random(8)
    check(spark, {n: [(chance.choice(["user", "assistant"]), f"{i}.") for i in range(60)] for n in range(5)})


def test_counts_faults_and_gaps(spark):
    turns = [(None, "system", "Be kind."), (1, "user", "Hi"), (1, "user", "Hi"), (4, "assistant", "")]
    given = spark.createDataFrame([(1, *t) for t in turns], "conv_id long, turn long, role string, text string")
    row = conversation_repair.report(conversation_repair.repair(given)).first()
    assert (row.gaps, row.blank, row.duplicate, row.truncated, row.illegal) == (2, 1, 1, 1, 1)
    assert row.audit == "KKDDI" and row.cost == 9


def test_empty_table(spark):
    given = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    assert conversation_repair.report(conversation_repair.repair(given)).count() == 0
