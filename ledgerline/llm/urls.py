"""URL filter: rules in a sorted digest array that every worker maps into memory.

The array holds the 64-bit xxhash of each rule's text in order, beside the texts. A url
is judged by looking up all rules that could fit it, in one vectorised binary search; a
hit counts only when the stored text is equal, so hash collisions change nothing.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

ALLOW, BLOCK = "allow", "block"
_WORD = "word:"
#: Words in a host name that mark gambling, adult and spam sites.
BLOCKED_WORDS = ("adult", "bet", "bets", "betting", "casino", "escort", "gambling", "poker", "porn", "sex", "slots", "spam", "viagra", "warez", "xxx")


class Rule(NamedTuple):
    """Allows or blocks a host with its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def split_url(url: str | None) -> tuple[str, str]:
    """(host, path): the host after the first ``://`` with A-Z lower-cased, the path up to ``?`` or ``#``.

    >>> split_url("HTTP://Blog.Example.com/En/1?q#x"), split_url("no scheme")
    (('blog.example.com', '/En/1'), ('', ''))
    """
    _, scheme, rest = (url or "").partition("://")
    if not scheme:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.translate(_LOWER), slash + path


_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def write_digests(spark: SparkSession, rules: Iterable[Rule], words: Iterable[str] = BLOCKED_WORDS) -> tuple[str, tuple[int, ...]]:
    """Writes the digest array and ships it to every worker, those that start later too.

    Returns its file name and the distinct lengths of rule paths. The file is a count,
    sorted digests, text ends and verdicts as 64-bit numbers, then the texts.
    """
    texts = {r.host + r.path: r.verdict == ALLOW for r in rules} | {_WORD + w: False for w in words}
    order = sorted(texts, key=lambda t: (xxhash.xxh64_intdigest(t.encode()), t))
    raw = [t.encode() for t in order]
    numbers = np.array([len(raw), *map(xxhash.xxh64_intdigest, raw), *np.cumsum([len(t) for t in raw]), *(texts[t] for t in order)], np.uint64)
    with tempfile.NamedTemporaryFile(prefix="url-digests-", suffix=".bin", delete=False) as f:
        f.write(numbers.tobytes() + b"".join(raw))
    spark.sparkContext.addFile(f.name)
    return os.path.basename(f.name), tuple(sorted({len(r.path) for r in rules}))


class Digests:
    """The mapped array. ``find`` gives each text's row, or -1."""

    def __init__(self, path: str):
        data = np.memmap(path, np.uint8, "r")
        n = int(data[:8].view(np.uint64)[0])
        self.keys, self.ends, self.allowed = data[8:8 + 24 * n].view(np.uint64).reshape(3, n)
        self.texts = data[8 + 24 * n:]

    def text(self, row: int) -> bytes:
        return self.texts[int(self.ends[row - 1]) if row else 0:int(self.ends[row])].tobytes()

    def find(self, texts: list[bytes]) -> np.ndarray:
        wanted = np.array([xxhash.xxh64_intdigest(t) for t in texts], np.uint64)
        rows = np.searchsorted(self.keys, wanted)
        hit = np.flatnonzero((rows < len(self.keys)) & (self.keys[np.minimum(rows, len(self.keys) - 1)] == wanted)) if len(self.keys) else []
        found = np.full(len(texts), -1)
        for i in hit:
            row = rows[i]
            while row < len(self.keys) and self.keys[row] == wanted[i]:  # equal digests stand together
                if self.text(row) == texts[i]:
                    found[i] = row
                    break
                row += 1
        return found


def _candidates(host: str, path: str, lengths: tuple[int, ...]) -> list[str]:
    """Texts of all rules that could fit, longest first, then the words of the host name."""
    labels = host.split(".")
    hosts = [".".join(labels[i:]) for i in range(len(labels))] if host else []
    fits = [h + path[:n] for h in hosts for n in lengths if n <= len(path)]
    return sorted(fits, key=len, reverse=True) + [_WORD + w for w in dict.fromkeys(host.replace("-", ".").split(".")) if w]


def judge_urls(pages: DataFrame, rules: list[Rule], words: Iterable[str] = BLOCKED_WORDS) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every row of ``pages``.

    The longest rule that fits decides (``rule`` is its host and path); otherwise a url
    is blocked if its host name holds a blocked word, else allowed. A null url or one
    without ``://`` has an empty host and path and is allowed. Repeated rows stay.
    """
    name, lengths = write_digests(pages.sparkSession, rules, words)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = Digests(SparkFiles.get(name))
        for b in batches:
            parts = [split_url(u) for u in b.column("url").to_pylist()]
            tried = [_candidates(h, p, lengths) for h, p in parts]
            rows = iter(digests.find([t.encode() for texts in tried for t in texts]).tolist())
            rule, verdict = [], []
            for texts in tried:
                hits = [(t, r) for t, r in zip(texts, [next(rows) for _ in texts], strict=True) if r >= 0]
                text, row = hits[0] if hits else (_WORD, None)
                rule.append(None if text.startswith(_WORD) else text)
                verdict.append(ALLOW if row is None or digests.allowed[row] else BLOCK)
            yield pa.RecordBatch.from_arrays([b.column("page_id"), pa.array([p[0] for p in parts], pa.string()), pa.array([p[1] for p in parts], pa.string()), pa.array(rule, pa.string()), pa.array(verdict, pa.string())], ["page_id", "host", "path", "rule", "verdict"])

    return pages.select("page_id", "url").mapInArrow(judge, "page_id long, host string, path string, rule string, verdict string")
