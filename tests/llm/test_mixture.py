"""Packing by a mixture of sources: every token in its place, and every source served in time."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerline.llm.mixture import END, pack_mixture

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
CAPACITY = 64


def _check(docs, got):
    """Puts the sequences together again and returns (source, token) of each place in order."""
    tokenizer = Tokenizer.from_file(VOCABULARY)
    want = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, END] for i, t, _ in docs}
    sources = {i: s or "" for i, _, s in docs}
    starts, places = defaultdict(list), defaultdict(list)
    for r in got:
        ids = want[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert len(ids) == r["length"] > 0 and r["doc_tokens"] == len(want[r["doc_id"]])
        assert zlib.crc32(np.array(ids, "<u4").tobytes()) == r["ids_crc32"]
        starts[r["doc_id"]].append((r["start"], r["length"]))
        places[r["sequence_id"]].append((r["offset"], r["length"], sources[r["doc_id"]]))
    for i, ids in want.items():
        assert sum(n for _, n in starts[i]) == len(ids) and [s for s, _ in sorted(starts[i])] == [0, *np.cumsum([n for _, n in sorted(starts[i])])[:-1]]
    flat, sizes = [], []
    for _, pieces in sorted(places.items()):
        pieces.sort()
        assert [o for o, _, _ in pieces] == [0, *np.cumsum([n for _, n, _ in pieces])[:-1]]
        sizes.append(sum(n for _, n, _ in pieces))
        flat += [s for _, n, s in pieces for _ in range(n)]
    full = sum(sizes) // CAPACITY
    assert sizes[:full] == [CAPACITY] * full and all(n & n - 1 == 0 for n in sizes[full:])
    return flat


def _docs():
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice(["data", "Spark", "é", "12", "don't", "packing"]) for _ in range(n))
    return [(i, text(rng.choice([0, 3, 20, 20, 300])), rng.choice("aaaaaabbc")) for i in range(400)] + [(400, None, None), (401, "", "")]


def test_sequences_hold_the_mixture_of_the_corpus(spark):
    docs = _docs()
    flat = _check(docs, pack_mixture(spark.createDataFrame(docs, "doc_id long, text string, source string"), VOCABULARY, CAPACITY).collect())
    totals, seen = Counter(flat), Counter()
    for i, source in enumerate(flat, 1):
        seen[source] += 1
        if i % CAPACITY == 0:
            assert all(abs(seen[s] - i * totals[s] / len(flat)) <= 3 * CAPACITY for s in totals)


def test_named_shares_hold_until_a_source_runs_out(spark):
    docs = _docs()
    flat = _check(docs, pack_mixture(spark.createDataFrame(docs, "doc_id long, text string, source string"), VOCABULARY, CAPACITY, {"c": 0.5, "none": 0.1}).collect())
    end = len(flat) - flat[::-1].index("c")
    seen = Counter(flat[:end])
    assert end < 0.4 * len(flat) and abs(seen["c"] / end - 0.5 / 0.9) < 0.05
    with pytest.raises(ValueError):
        pack_mixture(spark.createDataFrame(docs, "doc_id long, text string, source string"), VOCABULARY, CAPACITY, {"a": 1.0})


def test_odd_documents_are_packed(odd_docs, no_docs):
    got = pack_mixture(odd_docs, VOCABULARY, CAPACITY).collect()
    places = sorted((r["sequence_id"], r["offset"], r["length"]) for r in got)
    assert all(b[1] in (0, a[1] + a[2]) for a, b in zip(places, places[1:], strict=False))
    assert {r["doc_id"] for r in got} == {None, *range(13)} and pack_mixture(no_docs, VOCABULARY, CAPACITY).count() == 0
