"""Toxicity by weak supervision: many voters, a label model, and a linear classifier.

Voters are a fixed list of insults, patterns for masked swear words and threats, and
lexicons of words and word stems taken from labelled texts. Each voter says yes when a
text holds one of its words. A generative label model estimates from all texts how
accurate the voters are and which of them depend on each other; its posterior labels
train a linear classifier that scores every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import WordHashes, utf8
from ledgerline.llm.linear import feature_counts, fit_hinge, log_count_ratio, margin, probability

BITS = 20
SIZE = 1 << BITS
STEM = 4
WORD_VOTERS, STEM_VOTERS = 6, 3
#: Common English insults.
INSULTS = frozenset("idiot moron stupid loser scum trash worthless pathetic disgusting clown dumb jerk bastard imbecile".split())
#: Words of threats and harassment.
THREATS = frozenset("kill murder strangle lynch rape".split())
#: A swear word with letters masked, such as f**k.
MASKED = re.compile(r"^\W*[a-z]+[*#@$]{2,}[a-z]+\W*$")
_FIXED = 3
VOTERS = _FIXED + WORD_VOTERS + STEM_VOTERS


class _Plain(WordHashes):
    """Bucket of the lower-cased letters, bucket of their stem, and votes of the fixed voters."""

    limit = 200_000

    def code(self, word: bytes) -> int:
        text = word.decode("utf-8", "replace").lower()
        plain = text if text.isalpha() else "".join(filter(str.isalpha, text))
        fixed = (plain in INSULTS) | (plain in THREATS) << 1 | bool(MASKED.match(text)) << 2
        whole = xxhash.xxh64_intdigest(plain) >> (64 - BITS) if plain else 0
        stem = xxhash.xxh64_intdigest("^" + plain[:STEM]) >> (64 - BITS) if len(plain) > STEM else 0
        return whole | stem << BITS | fixed << 2 * BITS


class Toxicity(NamedTuple):
    """A fitted model: the lexicon voters' words, and the classifier over words and votes."""

    lexicon: np.ndarray
    weights: np.ndarray
    bias: float


def _parts(text: bytes, words: WordHashes) -> tuple[np.ndarray, int]:
    """Buckets of a text's distinct words and stems, and the fixed voters' votes."""
    codes = np.unique(words.array(text.split()))
    fixed = int(np.bitwise_or.reduce(codes >> np.uint64(2 * BITS))) if len(codes) else 0
    both = np.concatenate([codes & np.uint64(SIZE - 1), codes >> np.uint64(BITS) & np.uint64(SIZE - 1)])
    both = np.unique(both)
    return both[both > 0].astype(np.int32), fixed


def _votes(row: np.ndarray, fixed: int, lexicon: np.ndarray) -> int:
    return fixed | int(np.bitwise_or.reduce(lexicon[row])) << _FIXED if len(row) else fixed


def induce_lexicon(rows: list[np.ndarray], labels: np.ndarray, least: int = 4, precision: float = 0.9) -> np.ndarray:
    """For each bucket the lexicon voters that list it, as bits.

    A word is listed when at least ``least`` toxic texts hold it and, with half a clean
    text added, ``precision`` of its texts are toxic. Words are dealt over the word
    voters by their number.
    """
    toxic, every = feature_counts(rows, labels, SIZE), feature_counts(rows, np.ones(len(rows)), SIZE)
    listed = np.flatnonzero((toxic >= least) & (toxic >= precision * (every + 0.5)))
    lexicon = np.zeros(SIZE, np.int32)
    lexicon[listed] = 1 << (listed % (WORD_VOTERS + STEM_VOTERS))
    return lexicon


def label_posteriors(votes: np.ndarray, counts: np.ndarray, toxic: np.ndarray, clean: np.ndarray, steps: int = 15) -> np.ndarray:
    """P(toxic) for each vote pattern, from a latent-class model with dependent voters.

    ``counts`` holds how many texts show a pattern, ``toxic`` and ``clean`` how many of
    them are labelled so. Expectation-maximisation estimates each voter's accuracy in
    either class. Its correlations are modelled by a tree: every voter depends on the
    class and on the voter it shares most information with.
    """
    v = (votes[:, None] >> np.arange(VOTERS) & 1).astype(float)
    free = np.maximum(counts - toxic - clean, 0)
    prior = (toxic.sum() + 1) / (toxic.sum() + clean.sum() + 2)
    q = (toxic + prior) / (toxic + clean + 1)
    for _ in range(steps):
        classes = (clean + free * (1 - q), toxic + free * q)
        joint, shared = [], np.zeros((VOTERS, VOTERS))
        for w in classes:
            n = w.sum() + 1
            one = ((v * w[:, None]).sum(0) + 0.5) / n
            both = np.clip(((v * w[:, None]).T @ v + 0.25) / n, 1e-9, None)
            cells = {(1, 1): both, (1, 0): one[:, None] - both, (0, 1): one[None] - both, (0, 0): 1 - one[:, None] - one[None] + both}
            cells = {k: np.clip(c, 1e-9, None) for k, c in cells.items()}
            rate = {1: np.clip(one, 1e-9, 1), 0: np.clip(1 - one, 1e-9, 1)}
            shared += n * sum(c * np.log(c / (rate[a][:, None] * rate[b][None])) for (a, b), c in cells.items())
            joint.append((cells, rate))
        parent, inside = {0: None}, [0]
        while len(inside) < VOTERS:
            rest = [j for j in range(VOTERS) if j not in parent]
            i, j = max(((i, j) for i in inside for j in rest), key=lambda p: shared[p])
            parent[j] = i
            inside.append(j)
        score = []
        for (cells, rate), w in zip(joint, classes, strict=True):
            total = np.full(len(v), np.log(w.sum() + 1))
            for j, i in parent.items():
                for a in (0, 1):
                    if i is None:
                        total += (v[:, j] == a) * np.log(rate[a][j])
                    else:
                        for b in (0, 1):
                            total += (v[:, j] == a) * (v[:, i] == b) * np.log(cells[a, b][j, i] / rate[b][i])
            score.append(total)
        q = 1 / (1 + np.exp(np.clip(score[0] - score[1], -500, 500)))
    return q


def fit_toxicity(docs: DataFrame, sample: DataFrame) -> Toxicity:
    """Fits lexicons, label model and classifier.

    ``sample`` holds (text, label) rows, bounded by the caller. The label model counts
    the votes of every text of ``docs``; there are at most 2^12 vote patterns. A sample
    without a toxic example leaves the fixed voters alone to mark texts.
    """
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Plain()
        for b in batches:
            parts = [_parts(t, words) for t in utf8(b.column("text"))]
            yield pa.RecordBatch.from_arrays([b.column("label"), pa.array([p[1] for p in parts], pa.int32()), pa.array([p[0].astype(np.int32) for p in parts], pa.list_(pa.int32()))], ["label", "fixed", "row"])

    got = sample.select("text", "label").mapInArrow(features, "label int, fixed int, row array<int>").toPandas()
    labels = got["label"].to_numpy(float)
    rows = [np.asarray(x, np.int32) for x in got.pop("row")]
    lexicon = induce_lexicon(rows, labels)
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Plain()
        for b in batches:
            votes = [_votes(*_parts(t, words), shared.value) for t in utf8(b.column("text"))]
            kinds, n = np.unique(np.array(votes, np.int32), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(kinds), pa.array(n)], ["votes", "n"])

    counted = docs.select("text").mapInArrow(vote, "votes int, n long").groupBy("votes").agg(F.sum("n").alias("n")).toPandas()
    seen = np.array([_votes(r, f, lexicon) for r, f in zip(rows, got["fixed"], strict=True)], np.int64)
    kinds = np.union1d(np.append(counted["votes"].to_numpy(np.int64), 0), seen)
    total = np.zeros(len(kinds))
    total[np.searchsorted(kinds, counted["votes"].to_numpy(np.int64))] = counted["n"]
    at = np.searchsorted(kinds, seen)
    toxic, clean = (np.bincount(at, x, len(kinds)) for x in (labels, 1 - labels))
    posterior = label_posteriors(kinds, total, toxic, clean)
    target = posterior[at]
    if not len(rows) or target.max() < 0.5 or target.min() >= 0.5:
        weights = np.zeros(SIZE + VOTERS)
        weights[SIZE:SIZE + _FIXED] = 4.0
        return Toxicity(lexicon, weights, -0.5)
    full = [_with_votes(r, v) for r, v in zip(rows, seen, strict=True)]
    ratio = log_count_ratio(full, target, SIZE + VOTERS)
    ratio[np.abs(ratio) < 1.5] = 0
    balance = np.where(target >= 0.5, min(10.0, (target < 0.5).sum() / (target >= 0.5).sum()), 1.0)
    weights, bias = fit_hinge(full, ratio, np.where(target >= 0.5, 1.0, -1.0), 10 * balance * np.abs(2 * target - 1))
    return Toxicity(lexicon, weights, bias)


def _with_votes(row: np.ndarray, votes: int) -> np.ndarray:
    return np.concatenate([row, (SIZE + np.flatnonzero(votes >> np.arange(VOTERS) & 1)).astype(np.int32)])


def score_toxicity(docs: DataFrame, model: Toxicity) -> DataFrame:
    """``docs`` with every row and column, and ``toxicity`` from 0 to 1 for the whole text.

    From 0.5 on a text counts as toxic. Null and empty texts get the score of the model's
    bias. A column already named ``toxicity`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model._replace(weights=model.weights.astype(np.float32)))

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words, (lexicon, weights, bias) = _Plain(), shared.value
        for batch in texts:
            far = []
            for t in utf8(batch):
                row, fixed = _parts(t, words)
                far.append(margin(_with_votes(row, _votes(row, fixed, lexicon)), weights, bias))
            yield pa.array(probability(np.array(far, float)))

    return docs.withColumn("toxicity", score("text"))
