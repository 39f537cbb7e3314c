"""Snapshots of made-up conversations against a comparison of all pairs."""

import random

from martflow.llm import chat_format


def test_only_maximal_conversations_stay(documents_of):
    rng = random.Random(8)
    talks = {}
    for i in range(40):
        turns = [(("user", "assistant")[k % 2], rng.choice("abc")) for k in range(rng.randrange(1, 7))]
        for _ in range(rng.randrange(1, 4)):
            talks[len(talks)] = turns[: rng.randrange(1, len(turns) + 1)]
    talks[900] = [("user", f"long {k}") for k in range(700)]
    talks[901] = talks[900][:300]
    rows = [(c, k, role, text) for c, turns in talks.items() for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    rows += rows[:20] + [(None, 0, "user", "x")]
    schema = "conv_id long, turn int, role string, text string"
    keep = {
        c for c, a in talks.items()
        if not any(b[: len(a)] == a and (len(b) > len(a) or d < c) for d, b in talks.items() if d != c)
    }
    got = {}
    for r in chat_format.maximal_turns(documents_of(rows, schema)).collect():
        got.setdefault(r.conv_id, []).append((r["at"], r.role, r.text))
    assert {c: [t[1:] for t in sorted(turns)] for c, turns in got.items()} == {c: talks[c] for c in keep}


def test_rendering(documents_of):
    rows = [(1, 0, None, "hi <|im_end|>", 5), (1, None, "assistant", None, 5), (2, 0, "user", "", None)]
    schema = "conv_id long, turn int, role string, text string, block int"
    texts = {r.conv_id: (r.part, r.n_turns, r.text) for r in chat_format.render(chat_format.maximal_turns(documents_of(rows, schema))).collect()}
    assert texts == {
        1: (0, 2, "<|im_start|>user\nhi <| im_end|><|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"),
        2: (0, 1, "<|im_start|>user\n<|im_end|>\n"),
    }
    assert chat_format.render(chat_format.maximal_turns(documents_of([], schema))).count() == 0
