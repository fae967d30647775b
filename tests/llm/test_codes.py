"""Vector compression against plain whole-number k-means."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from ledgerline.llm.codes import compress_vectors, largest_component, nearest, walsh

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error string"


def _plain(rows, parts, entries, rounds):
    kept = sorted((i, [math.floor(4096 * float(np.float32(x))) for x in v], label) for i, v, label in rows)
    width = len(kept[0][1]) // parts
    cut = lambda v, p: v[p * width:(p + 1) * width]
    books = [[cut(v, p) for _, v, _ in kept[:entries]] for p in range(parts)]
    best = lambda v, p: min((sum((a - b) ** 2 for a, b in zip(cut(v, p), e, strict=True)), k) for k, e in enumerate(books[p]))
    for _ in range(rounds):
        new = []
        for p in range(parts):
            own = [[] for _ in books[p]]
            for _, v, _ in kept:
                own[best(v, p)[1]].append(cut(v, p))
            new.append([[sum(c) // len(o) for c in zip(*o, strict=True)] if o else e for o, e in zip(own, books[p], strict=True)])
        books = new
    found = [(i, [best(v, p) for p in range(parts)], label) for i, v, label in kept]
    errors = {}
    for _, f, label in found:
        errors[label] = errors.get(label, 0) + sum(d for d, _ in f)
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    return {(i, "".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f), errors[label], digest) for i, f, label in found}


@pytest.mark.parametrize(("size", "parts", "entries", "count"), [(12, 4, 5, 300), (10, 2, 16, 60), (6, 6, 3, 2)])
def test_codes_equal_plain_arithmetic(spark, size, parts, entries, count):
    random_ = np.random.default_rng(size)
    data = np.round(random_.normal(size=(count, size)), 1).astype(np.float32)
    rows = [(i * 3, v.tolist(), None if i % 4 == 0 else i % 3) for i, v in enumerate(data)]
    odd = [None, [], [float("nan")] * size, [float("inf")] * size, [None] * size, [1e30] * size, [1.0]]
    table = rows + [(1000 + i, v, 1) for i, v in enumerate(odd)]
    df = spark.createDataFrame([(*r, "x", "y") for r in table], SCHEMA).repartition(5)
    got = {tuple(r) for r in compress_vectors(df, parts, entries, 3).collect()}
    assert got == _plain(rows, parts, entries, 3)


def test_coefficients_scale_distances_and_come_by_sign_changes():
    basis = walsh(np.eye(8, dtype=np.int64)).T
    assert (np.diff(basis, axis=1) != 0).sum(1).tolist() == list(range(8)) and (basis @ basis.T == 8 * np.eye(8)).all()


def test_ties_go_to_the_lower_entry_and_large_values_stay_exact():
    top = largest_component(48, 8)
    entries = np.array([[top] * 6, [-top] * 6, [top] * 6, [-top + 1] + [-top] * 5])
    best, distance = nearest(walsh(np.array([[top] * 6, [0] * 6, [-top] * 6, [-top + 1] + [-top] * 5])), walsh(entries))
    assert best.tolist() == [0, 3, 1, 3] and distance.tolist() == [0, 5 * top**2 + (top - 1) ** 2, 0, 0]


def test_no_usable_vectors_and_repeated_rows(spark):
    empty = spark.createDataFrame([(1, None, 1, "x", "y")], SCHEMA)
    assert compress_vectors(empty).count() == 0 and compress_vectors(empty.where("false")).count() == 0
    twice = spark.createDataFrame([(1, [0.5] * 8, None, "x", "y")] * 2 + [(None, [0.25] * 8, 1, "x", "y")], SCHEMA)
    assert [r["error"] for r in compress_vectors(twice).collect()] == [0, 0, 0]
    with pytest.raises(ValueError):
        compress_vectors(twice, parts=3)
