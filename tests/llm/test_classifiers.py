"""Quality, language and toxicity on small made-up corpora, by held-out accuracy."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import language, quality, toxicity
from ledgerline.llm.linear import fit_hinge, margin


def test_hinge_fit_separates():
    rows = [np.array(x, np.int32) for x in ([0, 2], [0, 3], [1, 2], [1, 3])]
    weights, bias = fit_hinge(rows, np.ones(4), np.array([1, 1, -1, -1]), np.full(4, 10.0))
    assert [margin(r, weights, bias) > 0 for r in rows] == [True, True, False, False]


def _words(rng, stems, n):
    return " ".join(rng.choice(stems) + rng.choice(stems) for _ in range(n))


@pytest.fixture(scope="module")
def mixed(spark):
    """Made-up texts: half plain, half shouted or repeated; every fifth holds an invented insult."""
    rng, rows = random.Random(3), []
    for i in range(400):
        text = _words(rng, ["an", "to", "re", "li", "mo"], rng.randint(30, 80))
        good = i % 2
        if not good:
            text = "!! ".join(text.upper().split()) + "!!" if i % 4 else " ".join(w for w in text.split() for _ in range(8))
        if i % 5 == 0:
            text += " grobnik " + _words(rng, ["to", "re"], 3)
        rows.append((i, text, good, int(i % 5 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")


def test_quality_held_out(mixed, odd_docs, no_docs):
    model = quality.fit_quality(mixed.where("doc_id < 300").withColumnRenamed("quality", "label"))
    scored = quality.score_quality(mixed, model).join(mixed, "doc_id").where("doc_id >= 300")
    assert scored.where("predicted = quality").count() >= 97
    got = quality.score_quality(odd_docs, model)
    assert got.count() == odd_docs.count() and not got.where("score is null or not score between 0 and 1").count()
    assert quality.score_quality(no_docs, quality.fit_quality(no_docs.withColumn("label", F.lit(1)))).count() == 0


def test_toxicity_held_out(mixed, odd_docs, no_docs):
    model = toxicity.fit_toxicity(mixed, mixed.where("doc_id < 300").withColumnRenamed("toxic", "label"))
    scored = toxicity.score_toxicity(mixed, model).where("doc_id >= 300")
    assert scored.where((F.col("toxicity") >= 0.5).cast("int") == F.col("toxic")).count() == 100
    got = toxicity.score_toxicity(odd_docs, model)
    assert got.count() == odd_docs.count() and dict(got.dtypes)["toxicity"] == "double"
    bare = toxicity.fit_toxicity(no_docs, no_docs.withColumn("label", F.lit(1)))
    insult = odd_docs.limit(1).withColumn("text", F.lit("you stupid moron"))
    assert toxicity.score_toxicity(insult, bare).first()["toxicity"] > 0.5
    assert toxicity.score_toxicity(no_docs, bare).count() == 0


def test_label_model_weighs_dependent_voters_once():
    """Two voters that always agree count as one; an independent third tips the scale."""
    votes = np.array([0, 0b11, 0b100, 0b111])
    posterior = toxicity.label_posteriors(votes, np.array([900.0, 40, 20, 100]), np.array([0.0, 2, 5, 30]), np.array([90.0, 8, 1, 0]))
    assert posterior[0] < 0.1 and posterior[3] > 0.9 and posterior[1] < posterior[3]


def _segmentations(word, known):
    """Every way to cut a word into known pieces and single characters."""
    if not word:
        yield []
    for end in range(1, len(word) + 1):
        if end == 1 or word[:end] in known:
            for rest in _segmentations(word[end:], known):
                yield [word[:end], *rest]


def test_forward_sums_all_segmentations():
    """Short and long words, alone and together; the longest would leave the range of a double."""
    pieces = ["a", "b", "ab", "ba", "aba", "abcabcabcabc", " "]
    numbers = np.array(sorted(language._numbers(p) for p in pieces), np.uint64)
    chance = {p: (i + 1) / 30 for i, p in enumerate(pieces)}
    table = np.zeros((len(pieces) + 1, 1))
    for p, c in chance.items():
        table[np.searchsorted(numbers, np.uint64(language._numbers(p)))] = c
    table[-1] = language.UNKNOWN
    model = language.Languages(numbers, table, ["x"], np.ones(1), 12)
    words = ["abab", "ababa", "bac", "c" * 20 + "ababa" + "c" * 15, "abc" * 9]
    got = language.log_chances(words, model)[:, 0]
    for word, found in zip(words, got, strict=True):
        total = sum(np.prod([chance.get(p, language.UNKNOWN) for p in parts]) for parts in _segmentations(word, chance))
        assert np.isclose(found, np.log(total)) and np.isclose(language.log_chances([word], model)[0, 0], found)
    assert np.isclose(language.log_chances(["c" * 70_000, "a"], model)[:, 0], [70_000 * np.log(language.UNKNOWN), np.log(1 / 30)]).all()


def test_runs_of_letters():
    assert language.runs("Don't".encode()) == [" don", "t"]
    assert language.runs("“हिन्दी”".encode()) == [" हिन्दी"]
    assert language.runs(b"12-3") == []


def test_language_held_out(spark, odd_docs, no_docs):
    rng = random.Random(4)
    stems = {"aa": ["the", "ing", "an", "er"], "bb": ["der", "ung", "sch", "ein"], "cc": ["que", "ión", "ado", "el"]}
    rows = [(i, _words(rng, stems[name], rng.randint(4, 30)), name) for i, name in enumerate(list(stems) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string")
    pieces = language.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    model = language.fit_languages(docs.where("doc_id < 90"), pieces)
    got = language.predict_language(docs, model).join(docs, "doc_id").where("doc_id >= 90")
    assert got.where("lang_pred = label and score > 0.5").count() == 90
    odd = {r["doc_id"]: r["lang_pred"] for r in language.predict_language(odd_docs, model).collect()}
    assert odd[0] == odd[1] == odd[2] == odd[4] == odd[10] == "und" and odd[5] != "und"
    empty = language.fit_languages(no_docs.withColumn("label", F.lit("x")), pieces)
    assert {r["lang_pred"] for r in language.predict_language(odd_docs, empty).collect()} == {"und"}
