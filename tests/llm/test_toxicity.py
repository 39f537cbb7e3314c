"""Held-out accuracy on the labelled documents, and made-up insults in odd spellings."""

import random

import pyarrow as pa

from martflow.llm import toxicity


def test_held_out_accuracy(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    scored = toxicity.score_documents(spark, root).where("held_out")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic")
    rows = [(r.toxic, r.predicted) for r in scored.join(labels, "doc_id").collect()]
    caught, missed, wrong = (rows.count(pair) for pair in ((1, 1), (1, 0), (0, 1)))
    assert caught / (caught + missed) > 0.75
    assert wrong / (rows.count((0, 0)) + wrong) < 0.03


def test_odd_spellings_and_odd_rows(spark, documents_of):
    rng = random.Random(1)
    mild = ["".join(rng.choice("abdeghiklnorstu") for _ in range(rng.randrange(2, 9))) for _ in range(500)]
    rows = []
    for i in range(400):
        words = rng.choices(mild, k=40)
        if i % 4 == 0:
            words[7] = rng.choice(["dumbhead", "wretchface", "Nitwit!"])
        rows.append((" ".join(words), int(i % 4 == 0)))
    model = toxicity.train(documents_of(rows + [(None, 1), ("x", None)], "text string, label int"))
    plain = " ".join(mild[:30])
    texts = [plain, plain + " dumbhead", plain + " dumb-head", plain + " nitXwit", "n i t w i t " + plain, None, "", "z" * 10**6]
    docs = documents_of([(i, t, "") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    got = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert [got[i] >= 0.5 for i in range(len(texts))] == [False, True, True, True, True, False, False, False]
    assert toxicity.score(documents_of([]), model).count() == 0
    kept = {(r.doc_id, r.score) for r in toxicity.keep_mild(docs, model).collect()}
    assert kept == {(i, "") for i in range(len(texts)) if got[i] < 0.5}


def test_long_random_strings_are_not_toxic(documents_of):
    rng = random.Random(2)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/"
    mild = ["".join(rng.choices(letters[:26], k=rng.randrange(3, 9))) for _ in range(300)]
    rows = [(" ".join(rng.choices(mild, k=30) + ["dumbhead", "nitwit"] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(400)]
    model = toxicity.train(documents_of(rows, "text string, label int"))
    # Made-up strings like embedded binary data.
    docs = documents_of([(n, "".join(rng.choices(letters, k=n))) for n in (1_000, 1_500, 5_000, 20_000)])
    assert all(r.score < 0.5 for r in toxicity.score(docs, model).collect())


def test_training_without_both_labels(documents_of):
    model = toxicity.train(documents_of([("a b c", 0)], "text string, label int"))
    assert [r.score < 0.5 for r in toxicity.score(documents_of([(1, "a")]), model).collect()] == [True]
    assert toxicity.train(documents_of([], "text string, label int")).landmarks == ()


def test_words_are_split_off_in_small_pieces(documents_of, monkeypatch):
    # Made-up texts and insults.
    rows = [(f"some text of {i} words " * 20 + ("dumbhead " if i % 3 == 0 else "friend "), int(i % 3 == 0)) for i in range(300)]
    docs = documents_of([(i, text) for i, (text, _) in enumerate(rows)], "doc_id long, text string")
    whole = toxicity.train(documents_of(rows, "text string, label int"))
    scores = {r.doc_id: r.score for r in toxicity.score(docs, whole).collect()}
    texts, sizes, split = pa.array([text for text, _ in rows]), [], toxicity._text_words

    def measured(piece):
        sizes.append(len("".join(piece.to_pylist())))
        return split(piece)

    kernel = toxicity._Kernel(whole.landmarks)
    expected = toxicity._features(texts, kernel)
    monkeypatch.setattr(toxicity, "PIECE_BYTES", 4000)
    monkeypatch.setattr(toxicity, "_text_words", measured)
    assert (toxicity._features(texts, kernel) == expected).all() and expected.any()
    assert len(sizes) > 10 and max(sizes) < 5000
    assert all((scores[i] >= 0.5) == bool(label) for i, (_, label) in enumerate(rows))
