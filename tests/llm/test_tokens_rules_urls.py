"""Token ids against the public libraries, packing, quality rules and url verdicts."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerline.llm import bpe, packing, rules, urls


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_bpe_equals_the_library_and_round_trips(odd_docs, no_docs):
    import tiktoken

    ranks = bpe.load_ranks(_file("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = {r["doc_id"]: r["text"] or "" for r in odd_docs.collect()}
    got = bpe.decode(bpe.encode(odd_docs, ranks), ranks).collect()
    assert len(got) == odd_docs.count()
    for r in got:
        assert bytes(r["bytes"]) == texts[r["doc_id"]].encode()
        if len(texts[r["doc_id"]]) != 100_000:
            assert r["ids"] == library.encode_ordinary(texts[r["doc_id"]])
    assert bpe.decode(bpe.encode(no_docs, ranks), ranks).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(codec="utf-8"), max_size=60))
def test_word_ids_equal_the_tokenizer(text):
    with open(_file("word_bpe_49k.json"), encoding="utf-8") as f:
        tokens = packing.word_tokens(f.read())
    assert tokens.text(text) == tokens.whole(text)


def test_pieces_and_packing(odd_docs, no_docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(_file("word_bpe_49k.json"))
    library.encode_special_tokens = True
    pieces = packing.token_pieces(odd_docs, _file("word_bpe_49k.json"), 512, keep_ids=True)
    got = packing.pack(pieces, 512).toPandas()
    for doc, text in {r["doc_id"]: r["text"] or "" for r in odd_docs.where("doc_id is not null").collect()}.items():
        want = np.array(library.encode(text, add_special_tokens=False).ids + [0])
        own = got[got.doc_id == doc].drop_duplicates("piece").sort_values("piece")
        assert np.concatenate(own.ids.to_list()).tolist() == want.tolist()
        assert own.ids_crc32.to_list() == [zlib.crc32(want[i:i + 512].astype("<u4").tobytes()) for i in range(0, len(want), 512)]
    for _, s in got.sort_values("offset").groupby("sequence_id"):
        assert s.offset.to_list() == [0, *s.length.cumsum()[:-1]] and s.length.sum() <= 512
    assert packing.pack(packing.token_pieces(no_docs, _file("word_bpe_49k.json"), 512), 512).count() == 0


def _fewest(sizes, capacity):
    """The least number of sequences, by trying every placement."""
    best = [len(sizes)]

    def place(i, rooms):
        if len(rooms) >= best[0]:
            return
        if i == len(sizes):
            best[0] = len(rooms)
            return
        for room in set(rooms):
            if room >= sizes[i]:
                left = list(rooms)
                left[left.index(room)] -= sizes[i]
                place(i + 1, left)
        place(i + 1, [*rooms, capacity - sizes[i]])

    place(0, [])
    return best[0]


def test_plans_hold_every_piece_in_few_sequences():
    rng, more = random.Random(8), 0
    for _ in range(150):
        sizes = sorted((rng.randint(1, 20) for _ in range(rng.randint(1, 9))), reverse=True)
        plan = packing.plan_sequences(Counter(sizes), 20)
        assert Counter(k for p in plan for k in p.lengths * p.copies) == Counter(sizes) and all(sum(p.lengths) <= 20 for p in plan)
        more += sum(p.copies for p in plan) - _fewest(sizes, 20)
    assert more <= 3


def test_statistics_by_hand(spark, odd_docs, no_docs):
    run = "a b c d e f g h"
    docs = spark.createDataFrame([(1, f"x {run} y {run} z\n#1\n#1\n\n\n", "en", "s"), (2, "é\u00a0é ||", None, None)], "doc_id long, text string, lang string, source string")
    got = {r["doc_id"]: tuple(r)[1:] for r in rules.judge_quality(docs).collect()}
    assert got[1] == (21, 23, 2, 1, 16, True, False) and got[2] == (2, 5, 2, 0, 0, True, False)
    judged = rules.judge_quality(odd_docs)
    assert judged.count() == odd_docs.count() and not judged.where("kept is null").count()
    assert rules.judge_quality(no_docs).count() == 0


def test_outliers_go_and_the_rest_stays(spark):
    """Made-up texts; a tenth are littered with signs, so much that the plain mean would shift."""
    rng = random.Random(2)
    word = lambda i: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9))) + ("###" if i % 10 == 0 else "")
    rows = [(i, " ".join(word(i) for _ in range(rng.randint(40, 300))), "en", "s") for i in range(600)]
    got = rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r["doc_id"] for r in got.where("not kept").collect()} == set(range(0, 600, 10))


def test_one_moderate_outlying_statistic_is_enough(spark):
    """Made-up texts: some have 7 % signs, some repeat short lines between others, the rest are clean."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9)))
    line = lambda: " ".join(word() for _ in range(5))
    def text(i):
        lines = [line() for _ in range(rng.randint(20, 40))]
        if i % 40 == 1:
            lines = [x + " ||" for x in lines]
        if i % 40 == 2:
            menu = [word() for _ in range(4)]
            lines = [x for own in lines[:8] for x in (own, *rng.sample(menu, 3))]
        return "\n".join(lines)
    rows = [(i, text(i), "en", "s") for i in range(600)]
    got = rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert not any(r["base_failed"] for r in got)
    assert {r["doc_id"] for r in got if not r["kept"]} == {i for i in range(600) if i % 40 in (1, 2)}


def test_small_groups_are_judged_by_their_own_kind(spark):
    """Made-up texts: a small source of a language with long words keeps them, and loses its littered text."""
    rng = random.Random(4)
    def text(least, most, end=""):
        return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(least, most))) + end for _ in range(rng.randint(60, 200)))
    rows = [(i, text(2, 7), "en", "s") for i in range(600)]
    rows += [(i, text(12, 20), "fi", None) for i in range(600, 620)] + [(i, text(12, 20), None, "t") for i in range(620, 630)]
    rows += [(630, text(12, 20, "##"), "fi", None), (631, text(2, 7, "##"), "en", "single")]
    got = rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r["doc_id"] for r in got.where("not kept").collect()} == {630, 631}


RULES = [urls.Rule("allow", "com"), urls.Rule("block", "example.com", "/en/"), urls.Rule("allow", "www.example.com", "/en/"), urls.Rule("block", "net", "/es/")]


@pytest.mark.parametrize("words", [urls.BLOCKED_WORDS, ()])
def test_urls(spark, words):
    cases = {
        "http://a.example.com/en/1?x": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "https://WWW.Example.com/en/#t": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://example.com": ("example.com", "", None, "allow"),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "x://b.net/es/": ("b.net", "/es/", "net/es/", "block"),
        "http://big-casino.example.org/": ("big-casino.example.org", "/", None, "block" if words else "allow"),
        "no scheme": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, host string")
    got = {r["page_id"]: tuple(r)[1:] for r in urls.judge_urls(pages, RULES, words).collect()}
    assert got == dict(enumerate(cases.values()))
    assert urls.judge_urls(pages.limit(0), []).count() == 0


def test_equal_digests_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(urls.xxhash, "xxh64_intdigest", lambda text: len(text) % 3)
    name, _ = urls.write_digests(spark, RULES, ["ab", "cd"])
    from pyspark import SparkFiles

    found = urls.Digests(SparkFiles.get(name)).find([b"com/", b"net/es/", b"word:ab", b"word:xy", b"org/"])
    assert (found >= 0).tolist() == [True, True, True, False, False] and len(set(found[:3])) == 3


def test_repeated_words_by_brute_force():
    rng = random.Random(1)
    for _ in range(50):
        words = [rng.choice("ab") for _ in range(rng.randint(0, 40))]
        runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        inside = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(8)}
        assert rules.repeated_words(np.array([ord(w) for w in words], np.uint64)) == len(inside)
