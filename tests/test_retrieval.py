"""Chunking, ids, index checks and search against brute-force versions."""

from __future__ import annotations

import hashlib
import os

import pytest

from ledgerline.operators import retrieval as ops


def chunk_id(key: str) -> str:
    return hashlib.sha256(key.encode()).hexdigest()[:16]


# Made-up files for the test, each with the (section, content) pairs it must give.
FILES = {
    "empty.md": ("", []),
    "plain.md": ("no headings at all\nsecond line", [("Introduction", "no headings at all\nsecond line")]),
    "lone.md": ("## Only heading", [("Only heading", "## Only heading")]),
    "blank.md": ("\n  \n## A\n\n", [("A", "## A")]),
    "crlf.md": (
        "# T\r\nintro\r\n## One \r\nbody\r\n### deeper\r\n##x no heading\r\n## One\r\nagain",
        [("Introduction", "# T\nintro"), ("One", "## One \nbody\n### deeper\n##x no heading"), ("One", "## One\nagain")],
    ),
    "separators.md": ("pre\u2028## Sep\u00a0\nend\u00a0 ", [("Introduction", "pre"), ("Sep", "## Sep\u00a0\nend")]),
    "indented.md": (" ## not a heading\n##\u00a0nor this", [("Introduction", "## not a heading\n##\u00a0nor this")]),
}


def test_chunks_of_written_out_files(spark):
    docs = spark.createDataFrame([(name, text) for name, (text, _) in FILES.items()], "source string, text string")
    got = ops.chunk_ids(ops.chunk_markdown(docs)).collect()
    for name, (_, want) in FILES.items():
        rows = sorted((r["chunk_pos"], r["section"], r["content"]) for r in got if r["source"] == name)
        assert rows == [(i, *pair) for i, pair in enumerate(want)]


def test_ids_come_from_source_and_section_and_number_repeats(spark):
    docs = spark.createDataFrame([("d.md", FILES["crlf.md"][0])], "source string, text string")
    ids = [r["chunk_id"] for r in ops.chunk_ids(ops.chunk_markdown(docs)).orderBy("chunk_pos").collect()]
    assert ids == [chunk_id("d.md::Introduction"), chunk_id("d.md::One"), chunk_id("d.md::One::2")]


def test_large_ids_keep_the_order_of_scores(spark):
    big = 1 << 62
    index = spark.createDataFrame([(big, [1.0, 0.05]), (big + 1, [1.0, 0.0]), (5, [1.0, 0.0]), (7, [0.0, 1.0])], "id long, embedding array<float>")
    asked = spark.createDataFrame([(1, [1.0, 0.0])], "query_id long, embedding array<float>")
    got = ops.vector_top_k(index, asked, 3).orderBy("rank").collect()
    assert [r["id"] for r in got] == [5, big + 1, big]


def test_search_skips_zero_vectors_and_caps_k(spark):
    index = spark.createDataFrame(
        [(1, "a", "s.md", "S", "x", [1.0, 0.0]), (2, "b", "s.md", "S", "y", [0.0, 0.0]), (3, "c", "t.md", "T", "z", [0.6, 0.8])],
        "id long, chunk_id string, source string, section string, content string, embedding array<float>",
    )
    questions = spark.createDataFrame([(10, [1.0, 0.0]), (11, [0.0, 0.0])], "question_id long, embedding array<float>")
    hits = ops.search_index(index, questions, k=4).orderBy("question_id", "rank").collect()
    assert [(h["question_id"], h["id"], round(h["score"], 6)) for h in hits] == [(10, 1, 1.0), (10, 3, 0.6)]


def test_empty_index_is_an_error(spark):
    index = spark.createDataFrame(
        [(1, "a", "s.md", "S", "x", [0.0, 0.0])],
        "id long, chunk_id string, source string, section string, content string, embedding array<float>",
    )
    questions = spark.createDataFrame([(10, [1.0, 0.0])], "question_id long, embedding array<float>")
    with pytest.raises(ValueError):
        ops.search_index(index, questions)


def test_blocked_search_equals_single_block(spark, sf_small):
    index = ops.scorable(spark.read.parquet(os.path.join(sf_small, "rag_chunks.parquet")))
    vecs = index.select("id", "embedding")
    q = vecs.selectExpr("id AS qid", "embedding AS vec")
    c = vecs.selectExpr("id AS cid", "embedding AS vec")
    one = ops.blocked_top_k(q, c, 3).select("qid", "cid", "rank").collect()
    many = ops.blocked_top_k(q, c, 3, query_block_rows=2, index_block_rows=2).select("qid", "cid", "rank").collect()
    sliced = ops.blocked_top_k(q, c, 3, slice_rows=1).select("qid", "cid", "rank").collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many)) == sorted(map(tuple, sliced))


def test_hashing_encoder_is_unit_length_and_shared(spark):
    df = spark.createDataFrame([("Revenue by month",), ("revenue BY month!",), ("",)], "text string")
    rows = ops.embed_text(df, "text").collect()
    import numpy as np

    a, b, z = (np.array(r["embedding"]) for r in rows)
    assert a.shape == (1536,) and abs(np.linalg.norm(a) - 1) < 1e-5
    assert np.allclose(a, b) and not z.any()
