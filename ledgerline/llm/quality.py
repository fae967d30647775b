"""Text quality by a Naive Bayes support-vector classifier over n-gram indicators."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from ledgerline.llm.common import WordHashes, utf8
from ledgerline.llm.linear import fit_hinge, log_count_ratio, margin, probability

BITS = 18
_LETTERS = re.compile(r"[^\W\d_]+")
_RUN = re.compile(r"(.)\1{2,}")
_FORM = 0xFFFF


def word_form(word: str) -> str:
    """How a word is written: ``A`` for capitals, ``a`` for other letters, ``0`` for digits.

    >>> word_form("WOW!!!!"), word_form("Hello,"), word_form("x12")
    ('A!!!', 'a,', 'a0')
    """
    form = _LETTERS.sub(lambda m: "A" if len(m[0]) > 1 and m[0].isupper() else "a", word)
    return _RUN.sub(r"\1\1\1", re.sub(r"\d+", "0", form))[:24]


class _Forms(WordHashes):
    """The word's hash with the hash of its form in the low 16 bits."""

    def code(self, word: bytes) -> int:
        form = xxhash.xxh64_intdigest(word_form(word.decode("utf-8", "replace")))
        return xxhash.xxh64_intdigest(word) & ~_FORM | form & _FORM


def ngram_indicators(text: bytes, forms: WordHashes) -> np.ndarray:
    """Numbers of the n-grams a text has: its words, and one to three forms in a row.

    A word equal to the one before it counts as a form of its own, so repetition shows
    in the n-grams whatever word is repeated.
    """
    words = forms.array(text.split())
    if not len(words):
        return np.zeros(0, np.int32)
    form = words & np.uint64(_FORM)
    form[1:][words[1:] == words[:-1]] = 1 << 16
    k = np.uint64(0x9E3779B97F4A7C15)
    one = form * k + np.uint64(1)
    two = (one[:-1] ^ form[1:]) * k + np.uint64(2)
    three = (two[:-1] ^ form[2:]) * k + np.uint64(3)
    mixed = np.concatenate([words * k, np.unique(one) * k, np.unique(two) * k, np.unique(three) * k])
    return np.unique(mixed >> np.uint64(64 - BITS)).astype(np.int32)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    forms = _Forms()
    for b in batches:
        rows = [ngram_indicators(t, forms) for t in utf8(b.column("text"))]
        yield pa.RecordBatch.from_arrays([b.column("label"), pa.array(rows, pa.list_(pa.int32()))], ["label", "row"])


def fit_quality(sample: DataFrame, cost: float = 1.0) -> tuple[np.ndarray, float]:
    """Weights and bias learned from (text, label) rows, a sample the caller has bounded.

    N-gram indicators are scaled by the log-count ratio of the two classes before the
    hinge-loss fit. With no example, or of one class only, the model gives that class
    (or 0.5) to every text.
    """
    got = sample.select("text", "label").mapInArrow(_features, "label int, row array<int>").toPandas()
    labels = got["label"].to_numpy(float)
    if len(set(labels)) < 2:
        return np.zeros(1 << BITS), float(2 * labels[0] - 1) if len(labels) else 0.0
    rows = [np.asarray(x, np.int32) for x in got.pop("row")]
    ratio = log_count_ratio(rows, labels, 1 << BITS)
    return fit_hinge(rows, ratio, 2 * labels - 1, np.full(len(rows), cost))


def score_quality(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """(doc_id, score, predicted) of every row of ``docs``, whole texts, repeated rows too.

    Null and empty texts get the model's bias as their score. Other columns are ignored.
    """
    weights, bias = docs.sparkSession.sparkContext.broadcast(model[0].astype(np.float32)), model[1]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forms, w = _Forms(), weights.value
        for b in batches:
            far = [margin(ngram_indicators(t, forms), w, bias) for t in utf8(b.column("text"))]
            p = probability(np.array(far, float))
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(p), pa.array((p >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, predicted int")
