"""Counts against plain Python, and what the cutoffs guarantee."""

import random
import re

from martflow.llm import quality_rules


def _plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(3)}
    seen, doubled = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            doubled += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), doubled, len(inside)


def test_counts_match_plain_python(documents_of):
    rng = random.Random(4)
    texts = [None, "", " \n\t", "é ü ü", "a a a a", "x" * 100_000, "a\nb\na\n a\n\na"]
    for _ in range(200):
        parts = ["a", "bé", "c#", "D", "|", "\n", "a b c", "\n\n", "\t", "漢"]
        texts.append(" ".join(rng.choice(parts) for _ in range(rng.randrange(80))))
    docs = documents_of([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    got = {r[0]: tuple(r)[2:7] for r in quality_rules.text_counts(docs).collect()}
    assert got == {i: _plain(t) for i, t in enumerate(texts)}


def test_cutoffs_keep_good_texts(spark, documents_of):
    """Made-up texts: in one language symbols are usual, in the other a sign of junk."""
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(6))
    plain = lambda: " ".join(word() for _ in range(60))
    marked = lambda: " ".join(word() + "#" for _ in range(60))
    good = [(i, plain(), "aa") for i in range(2500)] + [(i, marked(), "bb") for i in range(2500, 5000)] + [(9000, plain(), "cc")]
    schema = "doc_id long, text string, lang string"
    cutoffs = quality_rules.safe_cutoffs(quality_rules.text_counts(documents_of(good, schema)))
    rows = [(1, marked(), "aa"), (2, marked(), "bb"), (3, plain(), "aa"), (4, marked(), "cc"), (5, marked(), None), (6, None, "aa"), (7, "few", "aa")]
    verdicts = quality_rules.judged(quality_rules.text_counts(documents_of(rows, schema)), cutoffs)
    assert {r.doc_id: (r.base_failed, r.kept) for r in verdicts.collect()} == {
        1: (False, False), 2: (False, True), 3: (False, True), 4: (False, True), 5: (False, True), 6: (True, False), 7: (True, False),
    }


def test_few_good_documents_are_rejected(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    good = spark.read.parquet(f"{root}/labels.parquet").where("quality = 1").select("doc_id")
    rows = quality_rules.judge_documents(spark, root).join(good, "doc_id").where("not base_failed").collect()
    assert sum(not r.kept for r in rows) <= 0.02 * len(rows)
