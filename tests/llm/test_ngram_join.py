"""The similarity join against a comparison of all pairs."""

import random
import re

from pyspark.sql import functions as F

from martflow.llm.ngram_join import jaccard_groups, one_of_each_group


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def _expected(rows):
    sets = [_shingles(text) for _, text in rows]
    parent = list(range(len(rows)))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                parent[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    return sorted((doc_id, len(sets[i]), least[find(i)]) for i, (doc_id, _) in enumerate(rows))


def _edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return words


def test_matches_all_pairs(documents_of):
    rng = random.Random(5)
    rows = []
    for length in (4, 5, 6, 9, 30, 100, 400):
        for _ in range(4):
            base = [f"w{rng.randrange(300)}" for _ in range(length)]
            for edits in (0, 0, 1, 1, 2, 3, length // 40, length // 25):
                rows.append(" ".join(_edited(rng, base, edits)))
    base = [f"v{rng.randrange(300)}" for _ in range(150)]
    rows += [" ".join(_edited(rng, base, rng.randrange(1, 6))) for _ in range(60)]  # one large group
    footer = " licensed under the terms of the shared notice that every page of this site shows"
    rows += [" ".join(f"u{rng.randrange(900)}" for _ in range(n)) + footer for n in range(0, 30)]
    rng.shuffle(rows)
    rows = [(1000 + 3 * i, text) for i, text in enumerate(rows)]
    got = sorted(tuple(r) for r in jaccard_groups(documents_of(rows)).collect())
    assert got == _expected(rows)


def test_odd_rows(documents_of):
    long_word = "x" * 3_000_000
    rows = [
        (9, None), (8, ""), (7, " \n\t"), (6, "one TWO"), (5, "one\ttwo "), (4, "one two three"),
        (3, long_word), (2, long_word), (1, "É é"), (0, "é é"), (6, "one two"),
    ]
    got = sorted(tuple(r) for r in jaccard_groups(documents_of(rows)).collect())
    assert got == sorted([
        (9, 0, 9), (8, 0, 8), (7, 0, 7), (6, 1, 5), (5, 1, 5), (4, 1, 4),
        (3, 1, 2), (2, 1, 2), (1, 1, 1), (0, 1, 0), (6, 1, 5),
    ])


def test_null_ids_extra_columns_and_no_rows(spark, documents_of):
    schema = "doc_id long, text string, id int, node string, n int, component string, shingle int"
    text = "a b c d e f"
    rows = [(None, text, 1, "x", 1, "y", 1), (None, text + " g", 1, "x", 1, "y", 1), (3, text, 2, None, 2, None, None)]
    got = [tuple(r) for r in jaccard_groups(documents_of(rows, schema)).collect()]
    assert sorted(got, key=str) == sorted([(None, 2, 3), (3, 2, 3), (None, 3, None)], key=str)
    assert jaccard_groups(documents_of([])).count() == 0


def test_one_of_each_group_keeps_whole_rows(documents_of):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(4, text, "a"), (2, text + " more", "b"), (3, "", "c"), (5, None, "d"), (2, "other words", "e"), (None, "x", "f")]
    kept = one_of_each_group(documents_of(rows, "doc_id long, text string, id string"))
    assert kept.columns == ["doc_id", "text", "id"]
    assert sorted(r.id for r in kept.collect()) == ["b", "c", "d", "e", "f"]


def test_one_of_each_group_keeps_one_of_equal_rows(documents_of):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(1, text), (2, text + " more"), (3, "alone"), (None, "no id"), (None, "no id"), (None, "no id either"), (4, ""), (5, None)]
    kept = one_of_each_group(documents_of(rows + rows))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(1, text), (3, "alone"), (None, "no id"), (None, "no id either"), (4, ""), (5, None)], key=str
    )


def test_documents_without_copies_are_not_moved(spark):
    words = [F.concat(F.lit(f"w{i}x"), F.col("doc_id")) for i in range(20)]
    docs = spark.range(0, 300, 1, 3).withColumnRenamed("id", "doc_id").withColumn("text", F.concat_ws(" ", *words))
    copies = docs.where("doc_id < 5").withColumn("doc_id", F.col("doc_id") + 1000)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = one_of_each_group(docs.unionByName(copies)).select("doc_id", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted(doc_id for doc_id, _ in kept) == list(range(300))
    assert all(part == doc_id // 100 for doc_id, part in kept if doc_id >= 5)
