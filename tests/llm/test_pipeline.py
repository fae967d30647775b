"""The whole pipeline on a small folder of tables."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_the_columns_and_their_decisions_last(spark, sf_small):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf_small)
        assert kept.dtypes == docs.dtypes
        docs = spark.createDataFrame(kept.collect(), kept.schema)
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3] > counts[4] > 0
    packed = corpus_pipeline.run(spark, sf_small)
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == {r["doc_id"] for r in docs.select("doc_id").collect()}


def test_rows_with_repeated_or_missing_ids_are_judged_one_by_one(spark):
    """Made-up texts: ids that are null, shared by a good and a bad text, or loaded twice."""
    rng = random.Random(6)
    plain = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(60))
    a, b, c, d = (plain() for _ in range(4))
    rows = [(None, "too short"), (1, "too short"), (1, a), (3, b), (3, b), (2, b), (2, b), (None, c), (None, c), (None, d), (9, d)]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in rows], "doc_id long, text string, lang string, source string")
    good = corpus_pipeline.drop_low_quality(spark, docs, "")
    order = lambda found: sorted(found, key=str)
    assert order((r["doc_id"], r["text"]) for r in good.collect()) == order(rows[2:])
    single = corpus_pipeline.drop_near_duplicates(spark, good, "")
    assert order((r["doc_id"], r["text"]) for r in single.collect()) == order([(1, a), (2, b), (None, c), (9, d)])


def test_odd_documents_pass_every_stage(spark, odd_docs, no_docs, sf_small):
    """Null, empty and very long texts, and columns named like those that stages work with."""
    def clash(docs):
        for name in ("_row", "row", "number", "kept", "class_id", "score"):
            docs = docs.withColumn(name, F.lit(name))
        return docs

    for docs in (clash(odd_docs), clash(no_docs)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, docs, sf_small)
            assert out.columns == docs.columns
            rows = out.collect()
            assert all((r["_row"], r["row"], r["toxicity"], r["dropped_lines"]) == ("_row", "row", "y", "x") for r in rows)
        assert corpus_pipeline.pack_sequences(spark, docs, sf_small).count() >= docs.count()
