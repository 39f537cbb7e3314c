"""Spelling variants against a comparison of all pairs.  All words here are made up for the test."""

import random

from martflow.llm import spelling


def is_near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    a, b = sorted((a, b), key=len)
    head = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[head + (len(a) == len(b)):] == b[head + 1:]


def expected(counts):
    """Every word with its number of near words, form, its count, and root."""
    near = {w: [v for v in counts if is_near(w, v)] for w in counts}
    best = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in near.items() if v}
    form = {w: b for w, b in best.items() if counts[b] >= 10 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {w: (n, len(near[w]), form.get(w), counts.get(form.get(w)), root(w)) for w, n in counts.items()}


def found(documents):
    rows = spelling.group_variants(documents).collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in rows}


def test_equals_comparing_all_pairs(documents_of, monkeypatch):
    monkeypatch.setattr(spelling, "BRANCH_WORDS", 40)
    chance = random.Random(5)
    counts = {}
    while len(counts) < 300:
        word = "".join(chance.choice("abcéß") for _ in range(chance.choice([7, 8, 9])))
        counts[word] = chance.choice([2, 3, 30, 400])
    texts = [" ".join(w for w in counts for _ in range(counts[w] // 2)), "".join(f"{w}, {w.replace('a', 'A')}-" for w in counts)]
    counts = {w: n // 2 + 2 for w, n in counts.items()}
    assert found(documents_of([(1, texts[0]), (2, texts[1]), (3, None), (4, "")])) == expected(counts)


def test_forms_lead_to_a_root(documents_of):
    counts = {"wonderful": 300, "wonderfull": 25, "wonderrfull": 2, "unrelated": 2}
    text = "\n".join(" ".join([word] * n) for word, n in counts.items())
    rows = found(documents_of([(1, text), (2, "short words, und Kürzel")]))
    assert rows == expected(counts) and rows["wonderrfull"][4] == "wonderful"


def test_words_of_any_length_and_repeated_letters(documents_of):
    counts = {"a" * 50_000: 2, "a" * 49_999: 2, "a" * 40: 20, "a" * 41: 2, "b" * 31: 2, "b" * 32: 2}
    text = " ".join(" ".join([word] * n) for word, n in counts.items())
    assert found(documents_of([(1, text)])) == expected(counts)


def test_texts_without_long_words(documents_of):
    assert found(documents_of([(1, None), (2, ""), (3, "only once seen: particular")])) == {}
    assert found(documents_of([])) == {}
