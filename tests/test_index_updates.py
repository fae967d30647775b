"""Index updates, word search and overlapping calls."""

from __future__ import annotations

import os
import random
import tempfile

import numpy as np
import pytest

from ledgerline.operators import keywords
from ledgerline.operators.overlaps import calls_during_timeouts
from ledgerline.plans import refresh
from ledgerline.session import new_work_dir
from ledgerline.sources.files import read_table
from ledgerline.sources.lake import read_latest


def _counting_encoder(log):
    """Notes every text it encodes in a file of ``log``, since it runs in other processes."""
    def encode(texts):
        with open(os.path.join(log, str(os.getpid())), "a", encoding="utf-8") as f:
            f.writelines(f"{len(t)}\n" for t in texts)
        return [np.full(4, float(len(t))) for t in texts]

    return encode


def _encoded(log):
    return sum(len(open(os.path.join(log, n), encoding="utf-8").readlines()) for n in os.listdir(log))


def test_only_changed_sections_are_embedded(spark):
    root, log = f"{new_work_dir(spark, 'index-test')}/index", tempfile.mkdtemp(prefix="encoded-")
    files = lambda rows: spark.createDataFrame(rows, "path string, text string")
    old = files([("d/a.md", "intro\n## One\nx\n## Two\ny\n## Two\nz"), ("d/b.md", "## B\nb"), ("d/c.txt", "## C")])
    new = files([("d/a.md", "## Two  \ny \n\n## One\nnew\n## Two\nz\n## Three\n"), ("d/n.md", "hello")])
    encoder = _counting_encoder(log)
    refresh.update_index(old, root, encoder, dim=4)
    assert _encoded(log) == 5
    before = {r["chunk_id"]: r for r in read_latest(spark, root).collect()}
    report = refresh.update_index(new, root, encoder, dim=4).collect()
    assert sorted((r["source"], r["section"], r["chunk_pos"], r["action"]) for r in report if r["content"] is not None) == [
        ("a.md", "One", 1, "changed"), ("a.md", "Three", 3, "added"), ("a.md", "Two", 0, "changed"), ("a.md", "Two", 2, "unchanged"), ("n.md", "Introduction", 0, "added")]
    assert sorted((r["source"], r["section"]) for r in report if r["action"] == "removed") == [("a.md", "Introduction"), ("b.md", "B")]
    assert _encoded(log) == 5 + 4
    after = {r["chunk_id"]: r for r in read_latest(spark, root).collect()}
    assert set(after) == {r["chunk_id"] for r in report if r["action"] != "removed"}
    for r in report:
        if r["action"] == "unchanged":
            assert after[r["chunk_id"]]["created_at"] == before[r["chunk_id"]]["created_at"]
    assert {r["action"] for r in refresh.update_index(new, root, encoder, dim=4).collect()} == {"unchanged"} and _encoded(log) == 9
    assert {r["action"] for r in refresh.update_index(new.where("false"), root, encoder, dim=4).collect()} == {"removed"}
    assert read_latest(spark, root).count() == len(after)


def test_updated_index_equals_a_new_one(spark, sf_small):
    report = refresh.incremental_index_update(spark, sf_small)
    root = f"{new_work_dir(spark, 'index-test')}/index"
    refresh.build_index(read_table(spark, sf_small, "report_revisions"), root)
    columns = ["chunk_id", "source", "section", "chunk_pos", "content"]
    key = lambda df: sorted(map(tuple, df.select(*columns).collect()))
    assert key(report.where("action <> 'removed'")) == key(read_latest(spark, root))
    assert {r["action"] for r in report.select("action").distinct().collect()} >= {"added", "changed", "unchanged"}


def test_word_search_by_hand(spark):
    chunks = spark.createDataFrame([(1, "a", "s", "t", "red red fox"), (2, "b", "s", "t", "Red hen"), (3, "c", "s", "t", "café no. 12"), (4, "d", "s", "t", "")], "id long, chunk_id string, source string, section string, content string")
    questions = spark.createDataFrame([(1, "RED?"), (2, "the CAFÉ"), (3, "12 hens"), (4, "nothing"), (5, ""), (6, "red red")], "question_id long, question string")
    for block_rows in (1, 100):
        got = keywords.keyword_search(chunks, questions, k=2, block_rows=block_rows).collect()
        assert sorted((r["question_id"], r["rank"], r["id"]) for r in got) == [(1, 1, 1), (1, 2, 2), (2, 1, 3), (3, 1, 3), (6, 1, 1), (6, 2, 2)]


def test_overlaps_equal_all_pairs(spark):
    """Made-up calls of very different lengths; one spans all others, some only touch."""
    rng = random.Random(12)
    rows = [(0, "sql", "timeout", 0, 10**12)]
    for i in range(1, 150):
        start = rng.randrange(0, 10**12, 10**9)
        rows.append((i, rng.choice(["rag", "sql"]), rng.choice(["ok", "timeout", None]), start, start + rng.choice([-5, 0, 1, 10**9, 2 * 10**9, 3 * 10**10])))
    rows += [(200, "sql", "ok", 5, None), rows[0], rows[7]]
    calls = spark.createDataFrame(rows, "call_id long, tool string, outcome string, a long, b long").selectExpr("call_id", "tool", "outcome", "timestamp_micros(a) started_at", "timestamp_micros(b) ended_at")
    once = {r[0]: r for r in rows if r[4] is not None and r[4] > r[3]}.values()
    want = sorted((t[0], o[0], o[1], min(t[4], o[4]) - max(t[3], o[3])) for t in once for o in once if t[2] == "timeout" and t[0] != o[0] and o[3] < t[4] and t[3] < o[4])
    got = sorted(tuple(r) for r in calls_during_timeouts(calls).collect())
    assert got == want and len(got) > 150
