"""Collocations against counting every phrase of every text."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ledgerline.llm.phrases import collocations


def _plain(rows, least, top, cover):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                counts.update((lang, tuple(words[i:i + size])) for i in range(len(words) - size + 1))
    out = {}
    frequent = {k: a for k, a in counts.items() if a >= least and len(k[1]) > 1}
    covered = {(lang, p[i:j]) for (lang, p), f in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
               if j - i < len(p) and 100 * f >= cover * counts[lang, p[i:j]]}
    for (lang, p), a in frequent.items():
        if (lang, p) in covered:
            continue
        cuts = [(1000 * a * totals[lang] // (counts[lang, p[:k]] * counts[lang, p[k:]]), k, counts[lang, p[:k]], counts[lang, p[k:]]) for k in range(1, len(p))]
        score, _, left, right = min(cuts)
        out.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), left, right))
    return {(lang, i + 1, p.decode(), -a, left, right, totals[lang], -s) for lang, found in out.items() for i, (s, a, p, left, right) in enumerate(sorted(found)[:top])}


@pytest.mark.parametrize(("least", "cover", "chunk"), [(3, 100, 50), (8, 60, 1_000_000)])
def test_phrases_equal_counting_everything(spark, least, cover, chunk):
    """Few documents are sampled, so most frequent phrases come from the expansion pass."""
    rng = random.Random(4)
    words = ["The", "of", "New", "york", "é", " ", "x\x1c", "42", "state", "a-b", "Éa"]
    rows = []
    for i in range(150):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", "\n", "\x0b", ". "]) for _ in range(rng.randint(0, 40)))
        rows.append((rng.choice(["en", "fr", None]), text + rng.choice(["", "one two three four five six seven"])))
    rows += [("en", None), (None, ""), ("de", "the the the the the the the the the the the the"), ("und", "new york")] + [rows[0]] * 5
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n long, phrase string")
    got = {tuple(r) for r in collocations(docs, least, 40, cover, chunk).collect()}
    want = _plain(rows, least, 40, cover)
    assert len(want) > 50 and got == want


def test_large_counts_are_exact(spark):
    up = spark.sql("select (1000 * cast(a as decimal(38,0)) * cast(n as decimal(38,0))) div (cast(l as decimal(38,0)) * cast(r as decimal(38,0))) s from values (900000000000, 19999999999999, 900000000001, 1000000000003) t(a, n, l, r)")
    assert up.first()["s"] == 1000 * 900000000000 * 19999999999999 // (900000000001 * 1000000000003)


def test_odd_documents(odd_docs, no_docs):
    got = {(r["lang"], r["phrase"], r["a"]) for r in collocations(odd_docs).collect()}
    assert got == {("en", " ".join(["the"] * n), 801 - n) for n in range(2, 6)}
    assert collocations(no_docs).count() == 0
