"""Byte-level BPE: whole texts to token ids and back.

Texts are cut by a split pattern. Each distinct word is encoded once per worker by
folding ranked merges over its bytes; the ids of a text are the joined ids of its words.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: Contractions, letters, digits, other signs (each with a space before), and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: ``\s`` as Unicode defines white space; the regex module would add four control characters.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORDS = regex.compile(SPLIT.replace(r"[^\s\p", f"[^{_SPACE}" + r"\p").replace(r"\S", f"[^{_SPACE}]").replace(r"\s", f"[{_SPACE}]"))


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, from a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one word: the adjacent pair of lowest rank merges first, the leftmost of equals.

    Pairs wait in a heap and parts form a linked list, so long words stay cheap.
    """
    if word in ranks:
        return [ranks[word]]
    parts: list[bytes | None] = [word[i:i + 1] for i in range(len(word))]
    left, right = list(range(-1, len(word) - 1)), list(range(1, len(word) + 1))
    heap = [(ranks[pair], i, pair) for i in range(len(word) - 1) if (pair := word[i:i + 2]) in ranks]
    heapq.heapify(heap)
    while heap:
        _, i, pair = heapq.heappop(heap)
        j = right[i]
        if parts[i] is None or j >= len(parts) or parts[i] + parts[j] != pair:
            continue  # one of the two has merged since
        parts[i], parts[j], right[i] = pair, None, right[j]
        if right[j] < len(parts):
            left[right[j]] = i
        for a in (left[i], i):
            if a >= 0 and right[a] < len(parts) and (joined := parts[a] + parts[right[a]]) in ranks:
                heapq.heappush(heap, (ranks[joined], a, joined))
    return [ranks[p] for p in parts if p is not None]


class _Encoded(dict):
    """Ids of each distinct word as packed 32-bit numbers; forgets all beyond ``limit`` words."""

    limit = 300_000

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        ids = self[word] = np.array(merge_word(word.encode(), self.ranks), "<u4").tobytes()
        return ids


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``docs`` with only doc_id, and ``ids`` (array of int): the token ids of each whole text.

    Null and empty texts give an empty array; special tokens in a text are ordinary text.
    ``ranks`` must hold all 256 single bytes. Repeated rows stay repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Encoded(shared.value)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                b = whole.slice(at, 500)
                ids = [b"".join(map(words.__getitem__, _WORDS.findall(t or ""))) for t in b.column("text").to_pylist()]
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
                flat = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
                yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), flat)], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(tokens: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``tokens`` (doc_id, ids) with ``bytes``: the joined bytes of the ids. Null ids give no bytes."""
    pieces = [b""] * (max(ranks.values(), default=-1) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece
    shared = tokens.sparkSession.sparkContext.broadcast(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = shared.value.__getitem__
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                b = whole.slice(at, 500)
                out = [b"".join(map(piece, x.values.to_numpy().tolist())) if x.is_valid else b"" for x in b.column("ids")]
                yield pa.RecordBatch.from_arrays([b.column("doc_id"), b.column("ids"), pa.array(out, pa.binary())], ["doc_id", "ids", "bytes"])

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, bytes binary")
