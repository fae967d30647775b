"""Language identification by unigram pieces, summed over all segmentations.

Every language has a probability for each piece of one fixed, public vocabulary. The
probability of a word is the sum over all ways to cut it into pieces, computed by the
forward algorithm; a text's languages are compared by the product over its words. Words of
any length are summed whole.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import utf8

UNKNOWN = 1e-7
UNDETERMINED = "und"
#: Characters whose words are summed at once; a longer word is taken alone.
BATCH_CHARACTERS = 50_000
#: Sums are scaled back every so many characters, so that none becomes too small for a double.
RESCALE = 16
_PIECE = regex.compile(r" ?[\p{L}\p{M}]+")
_RUN = regex.compile(r"\p{L}[\p{L}\p{M}]*")


def load_pieces(path: str) -> list[str]:
    """Pieces of letters and their marks, with or without a space before them, from a file of base64 tokens and ranks."""
    pieces = set()
    with open(path, "rb") as lines:
        for line in lines:
            try:
                piece = base64.b64decode(line.split()[0]).decode().lower()
            except UnicodeDecodeError:
                continue
            if _PIECE.fullmatch(piece):
                pieces.add(piece)
    return sorted(pieces)


def _numbers(piece: str) -> int:
    """A 64-bit number for a piece, which grows character by character."""
    value = 0
    for c in piece:
        value = (value * 0x100000001B3 + ord(c) + 1) % (1 << 64)
    return value


class Languages(NamedTuple):
    """Sorted piece numbers, a row of probabilities per piece (last: unknown), names, shares, and the longest piece."""

    pieces: np.ndarray
    chances: np.ndarray
    names: list[str]
    shares: np.ndarray
    longest: int


def runs(token: bytes) -> list[str]:
    """The lower-cased runs of letters in a token, the first with a space before it."""
    text = token.decode("utf-8", "replace").lower()
    found = [text] if text.isalpha() else _RUN.findall(text)
    return [" " + found[0], *found[1:]] if found else []


class _Lattice(NamedTuple):
    """All pieces that occur in some words, longest word first.

    ``first`` is where a word's positions start in a flat array that has one more than
    characters for every word. Each edge has its word, start, length and piece row.
    """

    sizes: np.ndarray
    first: np.ndarray
    word: np.ndarray
    start: np.ndarray
    length: np.ndarray
    row: np.ndarray


def _lattice(words: list[str], pieces: np.ndarray, longest: int) -> _Lattice:
    sizes = np.array([len(w) for w in words])
    chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
    word = np.repeat(np.arange(len(words)), sizes)
    start = np.arange(len(chars)) - (sizes.cumsum() - sizes)[word]
    at, number, edges = np.arange(len(chars)), np.zeros(len(chars), np.uint64), []
    for length in range(1, longest + 1):
        fits = start[at] + length <= sizes[word[at]]
        at, number = at[fits], number[fits]
        if not len(at):
            break
        number = number * np.uint64(0x100000001B3) + chars[at + length - 1]
        row = np.minimum(np.searchsorted(pieces, number), len(pieces) - 1)
        known = pieces[row] == number
        if length == 1:  # only single characters may be unknown
            edges.append((at, np.full(len(at), 1), np.where(known, row, len(pieces))))
        else:
            edges.append((at[known], np.full(int(known.sum()), length), row[known]))
    at, length, row = (np.concatenate(c) for c in zip(*edges, strict=True))
    return _Lattice(sizes, (sizes + 1).cumsum() - sizes - 1, word[at], start[at], length, row)


def _path_sums(lattice: _Lattice, chances: np.ndarray, longest: int, backward: bool = False) -> np.ndarray:
    """Per position and language, the logarithm of the summed probability of all paths to it.

    Paths start at the words' first positions, or ``backward`` at their last ones. All words
    advance together; only the sums that a piece can still reach are held.
    """
    sizes, first, word, start, length, row = lattice
    step = sizes[word] - start - length if backward else start
    order = np.argsort(step, kind="stable")
    word, length, row = word[order], length[order], row[order]
    cuts = np.searchsorted(step[order], np.arange(sizes[0] + 2))
    active = np.searchsorted(-sizes, -np.arange(sizes[0] + 1), "right")
    logs = np.empty((int((sizes + 1).sum()), chances.shape[1]))
    ahead = np.zeros((longest + 1, len(sizes), chances.shape[1]))
    scale = np.zeros(ahead.shape[1:])
    ahead[0] = 1
    for at, n in enumerate(active):
        if at % RESCALE == RESCALE - 1:
            top = ahead[:, :n].max(0)
            ahead[:, :n] /= top
            scale[:n] += np.log(top)
        now = ahead[at % (longest + 1)]
        place = first[:n] + (sizes[:n] - at if backward else at)
        logs[place] = np.log(np.maximum(now[:n], 1e-300)) + scale[:n]
        edges = slice(cuts[at], cuts[at + 1])
        ahead[(at + length[edges]) % (longest + 1), word[edges]] += now[word[edges]] * chances[row[edges]]
        now[:n] = 0
    return logs


def _batches(words: list[str]) -> Iterator[np.ndarray]:
    """Places of words to take together, longest first."""
    sizes = np.array([len(w) for w in words], int)
    order = np.argsort(-sizes, kind="stable")
    batch = (sizes[order].cumsum() - sizes[order]) // BATCH_CHARACTERS
    return iter(np.split(order, np.flatnonzero(np.diff(batch)) + 1)) if words else iter(())


def log_chances(words: list[str], model: Languages) -> np.ndarray:
    """log P(word | language) of each word, over all segmentations."""
    out = np.zeros((len(words), len(model.names)))
    for at in _batches(words):
        lattice = _lattice([words[i] for i in at], model.pieces, model.longest)
        out[at] = _path_sums(lattice, model.chances, model.longest)[lattice.first + lattice.sizes]
    return out


def fit_languages(sample: DataFrame, pieces: list[str], steps: int = 3) -> Languages:
    """Learns the piece probabilities from (text, label) rows, a sample the caller has bounded.

    Expectation-maximisation over all segmentations: each step counts every piece by the
    share of a word's probability that runs through it. Words are counted per language by
    Spark; the model needs their distinct runs only.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            seen: dict[tuple[str, str], int] = defaultdict(int)
            for label, text in zip(b.column("label").to_pylist(), utf8(b.column("text")), strict=True):
                for token in text.split():
                    seen[label, token] += 1
            seen2: dict[tuple[str, str], int] = defaultdict(int)
            for (label, token), n in seen.items():
                for run in runs(token):
                    seen2[label, run] += n
            yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in seen2], pa.string()), pa.array([k[1] for k in seen2], pa.string()), pa.array(list(seen2.values()), pa.int64())], ["label", "run", "n"])

    got = (
        sample.select("text", "label").mapInArrow(count, "label string, run string, n long")
        .groupBy("label", "run").agg(F.sum("n").alias("n")).toPandas()
    )
    names = sorted(set(got["label"]))
    numbers, longest = np.unique(np.array([_numbers(p) for p in pieces], np.uint64)), max(map(len, pieces))
    if not names:
        return Languages(numbers, np.full((len(numbers) + 1, 0), UNKNOWN), [], np.zeros(0), longest)
    distinct = sorted(set(got["run"]))
    where = {w: i for i, w in enumerate(distinct)}
    counts = np.zeros((len(distinct), len(names)))
    np.add.at(counts, (got["run"].map(where).to_numpy(int), got["label"].map({n: i for i, n in enumerate(names)}).to_numpy(int)), got["n"].to_numpy(float))
    chances = None
    for _ in range(steps + 1):
        gained = np.zeros((len(numbers) + 1, len(names)))
        for at in _batches(distinct):
            lattice, n = _lattice([distinct[i] for i in at], numbers, longest), counts[at]
            if chances is None:  # start from how often each piece occurs as a substring
                share = n[lattice.word] * lattice.length[:, None] ** 2
            else:
                before, after = (_path_sums(lattice, chances, longest, backward) for backward in (False, True))
                start = lattice.first[lattice.word] + lattice.start
                whole = before[lattice.first + lattice.sizes]
                share = n[lattice.word] * chances[lattice.row] * np.exp(before[start] + after[start + lattice.length] - whole[lattice.word])
            for j in range(len(names)):
                gained[:, j] += np.bincount(lattice.row, share[:, j], len(gained))
        gained[-1] = 0
        chances = (gained + 0.01) / (gained.sum(0) + 0.01 * len(gained))
        chances[-1] = UNKNOWN
    shares = counts.sum(0) / counts.sum()
    return Languages(numbers, chances, names, shares, longest)


class _Words(dict):
    """Row of each token's language scores in a table that grows with the words seen, up to ``limit``."""

    limit = 250_000

    def __init__(self, model: Languages):
        super().__init__()
        self.model, self.table = model, np.zeros((0, len(model.names) + 1), np.float32)

    def learn(self, texts: list[list[bytes]]) -> None:
        if len(self) > self.limit:
            self.clear()
            self.table = self.table[:0]
        new = sorted(set().union(*texts).difference(self))
        if not new:
            return
        parts = [runs(t) for t in new]
        owner = np.repeat(np.arange(len(new)), [len(p) for p in parts])
        rows = np.zeros((len(new), self.table.shape[1]))
        np.add.at(rows[:, :-1], owner, log_chances([run for p in parts for run in p], self.model))
        rows[:, -1] = [len(p) for p in parts]
        first = len(self.table)
        self.table = np.concatenate([self.table, rows.astype(np.float32)])
        self.update(zip(new, range(first, first + len(new)), strict=True))


def predict_language(docs: DataFrame, model: Languages) -> DataFrame:
    """(doc_id, lang_pred, score) of every row of ``docs``, whole texts, repeated rows too.

    The score is the posterior probability of the language. Null and empty texts, texts
    without a letter, and every text under a model that learned no language get ``und``
    and 0. Ties go to the first name. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, (_, _, names, shares, _) = _Words(shared.value), shared.value
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                b = whole.slice(at, 500)
                texts = [t.split() for t in utf8(b.column("text"))]
                words.learn(texts) if names else None
                best, score = [], []
                for tokens in texts:
                    total = words.table[np.fromiter(map(words.__getitem__, tokens), np.int64, len(tokens))].sum(0, dtype=float) if names else [0]
                    if not total[-1]:
                        best.append(UNDETERMINED)
                        score.append(0.0)
                        continue
                    p = total[:-1] + np.log(shares)
                    p = np.exp(p - p.max())
                    best.append(names[int(p.argmax())])
                    score.append(float(p.max() / p.sum()))
                yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(best, pa.string()), pa.array(score, pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")
