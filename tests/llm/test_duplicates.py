"""Near-duplicate vectors and texts against all pairs, and recurring lines on written-out files."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm import lines, links, ngrams, vectors


def _components(linked):
    """Smallest reachable index of each row, by repeated minima."""
    own = np.arange(len(linked))
    while True:
        new = np.array([min([own[i], *own[linked[i]]]) for i in range(len(linked))])
        if (new == own).all():
            return own
        own = new


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "id long, hub long")
    got = {r["id"]: r["component"] for r in links.connected_components(spark, edges).collect()}
    assert got == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_vectors_equal_all_pairs(spark):
    random_ = np.random.default_rng(1)
    centres = random_.normal(size=(40, 32))
    data = np.concatenate([centres[random_.integers(0, 40, 300)] + random_.normal(size=(300, 32)) * 0.12, random_.normal(size=(100, 32))]).astype(np.float32)
    data[5] = data[6]
    rows = [(i, x.tolist()) for i, x in enumerate(data)]
    odd = [(1000, None), (1001, []), (1002, [0.0] * 32), (1003, [float("nan")] * 32), (1004, [None] * 32), (1005, [1.0]), (1006, [2.0]), (None, data[5].tolist())]
    got = vectors.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("id", F.lit(1)))
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got.collect()}
    unit = data.astype(float) / np.linalg.norm(data.astype(float), axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    assert linked.sum() > 300
    own = _components(linked)
    assert {i: got[i] for i in range(400)} == {i: (linked[i].sum(), own[i]) for i in range(400)}
    assert all(got[i] == (0, i) for i in range(1000, 1005)) and got[1006] == (1, 1005) and got[None] == (0, None)


def test_estimates_are_unbiased_and_bounded():
    random_ = np.random.default_rng(2)
    unit = random_.normal(size=(400, 64))
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    guess, bound = vectors.estimates(*vectors.binary_codes(unit), unit, 4.0)
    error = (guess - unit @ unit.T)[~np.eye(400, dtype=bool)]
    assert abs(error.mean()) < 0.005 and (np.abs(guess - unit @ unit.T) <= bound[:, None]).mean() > 0.999


def test_no_vectors(spark):
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_texts_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(ngrams, "BLOCK", 16)
    rng, texts = random.Random(9), []
    for _ in range(12):
        words = [f"w{rng.randint(0, 5000)}" for _ in range(rng.randint(20, 120))]
        for _ in range(rng.randint(1, 40)):
            copy = list(words)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = f"w{rng.randint(0, 5000)}"
            texts.append(" ".join(copy))
    texts += ["a b c", "a b c", "a b", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = []
    for t in texts:
        words = (t or "").split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    same = lambda a, b: len(a & b) >= 0.8 * len(a | b) if a or b else True
    linked = np.array([[i != j and same(a, b) for j, b in enumerate(sets)] for i, a in enumerate(sets)])
    own = _components(linked)
    got = {r["doc_id"]: (r["class_id"], r["n_links"], r["kept"]) for r in ngrams.near_duplicates(docs).collect()}
    assert got == {i: (own[i], linked[i].sum(), own[i] == i) for i in range(len(texts))}


def test_odd_texts_join(odd_docs, no_docs):
    got = ngrams.near_duplicates(odd_docs).collect()
    classes = {r["doc_id"]: r["class_id"] for r in got}
    assert len(got) == odd_docs.count() and classes[0] == classes[1] == classes[10] == 0 and classes[6] == 5 and classes[None] is None
    assert ngrams.near_duplicates(no_docs).count() == 0


def test_recurring_lines_go_from_later_documents(spark):
    shared = "this notice number 17 stands at the foot of every single page here"
    texts = [
        "alpha beta gamma delta epsilon zeta\n" + shared, "one two three four five six\n" + shared.replace("17", "18") + "\nend",
        shared.replace("single", "printed"), "short line\nshort line", "short line", None, "one line here that is said twice\none line here that is said twice",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["text"], r["dropped_lines"]) for r in lines.drop_recurring_lines(docs).collect()}
    assert got == {0: (texts[0], 0), 1: ("one two three four five six\nend", 1), 2: ("", 1), 3: (texts[3], 0), 4: (texts[4], 0), 5: (None, 0), 6: (texts[6], 0)}


def test_rows_with_one_id_are_documents_of_their_own(spark):
    """Made-up rows: an id used twice, a row loaded twice, and null ids."""
    a, b, c = "the first line of one text", "another line that no text repeats", "a third one stands here alone"
    rows = [(1, a), (2, f"{a}\n{b}"), (2, f"{c}\n{a}"), (2, f"{c}\n{a}"), (None, f"{b}\nnothing like it anywhere else here"), (None, None)]
    got = lines.drop_recurring_lines(spark.createDataFrame([(*r, 7, 8) for r in rows], "doc_id long, text string, line_nos int, split int"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(1, a, 7, 8, 0), (2, b, 7, 8, 1), (2, c, 7, 8, 1), (2, c, 7, 8, 1), (None, "nothing like it anywhere else here", 7, 8, 1), (None, None, 7, 8, 0)], key=str)


def test_a_large_leaf_is_parsed_in_slices(spark, monkeypatch):
    """A made-up log: the same message with many names, and many lines that share only its start."""
    monkeypatch.setattr(lines, "SLICE", 50)
    rng = random.Random(2)
    name = lambda: "".join(rng.choice("abcdefghij") for _ in range(8))
    log = [f"job worker started for user {name()} on the main queue of this host" for _ in range(400)]
    other = ["job worker started " + " ".join(name() for _ in range(10)) for _ in range(400)]
    docs = spark.createDataFrame([(i, "\n".join(pair)) for i, pair in enumerate(zip(log, other, strict=True))], "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in lines.drop_recurring_lines(docs).collect()}
    assert got == {i: f"{log[0]}\n{line}" if i == 0 else line for i, line in enumerate(other)}


def test_odd_texts_keep_their_rows(odd_docs, no_docs):
    got = lines.drop_recurring_lines(odd_docs)
    assert got.columns == [c for c in odd_docs.columns if c != "dropped_lines"] + ["dropped_lines"] and got.count() == odd_docs.count()
    assert lines.drop_recurring_lines(no_docs).count() == 0
