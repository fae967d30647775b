"""The most similar earlier question: equal to comparing all pairs, from an index that grows."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from ledgerline.operators import earlier
from ledgerline.plans import question_index

LOG_SCHEMA = "question_id long, asked_at timestamp, embedding array<float>"


def _brute_force(log):
    """question_id: (highest cosine to an earlier question or None, {earlier id: cosine})."""
    rows = {r["question_id"]: r for r in log.collect() if r["embedding"] is not None and any(r["embedding"])}
    unit = {i: np.array(r["embedding"]) / np.linalg.norm(r["embedding"]) for i, r in rows.items()}
    found = {}
    for i, r in rows.items():
        cosines = {j: float(unit[i] @ unit[j]) for j, other in rows.items() if other["asked_at"] < r["asked_at"]}
        found[i] = max(cosines.values(), default=None), cosines
    return found


def _check(got, want):
    rows = got.collect()
    assert len(rows) == len(want) and {r["question_id"] for r in rows} == set(want)
    for r in rows:
        best, cosines = want[r["question_id"]]
        if best is None:
            assert r["earlier_id"] is None and r["score"] is None
        else:
            assert r["score"] == pytest.approx(best, abs=2e-6) and cosines[r["earlier_id"]] == pytest.approx(best, abs=2e-6)


def _made_up_log(spark, n=300, topics=12):
    """Made-up questions around a few topics, some unlike all others, in random order of time; ids in no order."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(topics, 24))
    start = datetime(2024, 1, 1, tzinfo=timezone.utc)
    rows = []
    for i in range(n):
        vector = rng.normal(size=24) * (1 if i % 10 == 0 else 0.3) + (0 if i % 10 == 0 else centres[i % topics])
        rows.append((i * 7 % 1000, start + timedelta(minutes=int(rng.integers(0, 200))), vector.tolist()))
    return spark.createDataFrame(rows + rows[:20] + [(5001, start, None), (5002, start, [0.0] * 24)], LOG_SCHEMA)


def test_search_equals_all_pairs_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(earlier, "BLOCK_ROWS", 7)
    log, root = _made_up_log(spark), tempfile.mkdtemp(prefix="questions-")
    question_index.extend_question_index(log, root)
    _check(question_index.similar_earlier(spark, root), _brute_force(log))


def test_index_grows_without_new_centres(spark, monkeypatch):
    log, root = _made_up_log(spark), tempfile.mkdtemp(prefix="questions-")
    old = log.where("question_id % 3 = 0")
    assert question_index.extend_question_index(old, root).count() == old.where("question_id < 5000").distinct().count()
    monkeypatch.setattr(question_index, "fit_centres", None)
    new = question_index.extend_question_index(log, root)
    want = _brute_force(log)
    _check(question_index.similar_earlier(spark, root, new), {i: found for i, found in want.items() if i % 3})
    assert question_index.extend_question_index(log, root).count() == 0
    _check(question_index.similar_earlier(spark, root), want)


def test_logs_with_one_question_or_none(spark):
    one = spark.createDataFrame([(1, datetime(2024, 1, 1), [1.0, 2.0])], LOG_SCHEMA)
    for log, rows in ((one.limit(0), []), (one, [(1, None, None)])):
        root = tempfile.mkdtemp(prefix="questions-")
        question_index.extend_question_index(log, root)
        assert [tuple(r) for r in question_index.similar_earlier(spark, root).collect()] == rows
