"""Packs tokenized documents into as few fixed-size sequences as possible.

Sequences are planned on counts: how many pieces there are of each length, at most one
count per possible length. The plan first fixes small sets that provably dominate every
other choice (the reduction of Martello and Toth), then places the rest by best fit,
longest first. Spark numbers the pieces of each length and reads their places from the
plan, so neither the driver nor a task ever holds the documents.
"""

from __future__ import annotations

import functools
import re
import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerline.llm.common import stored

SEPARATOR = 0
_CUT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:(?![^\W_]).)+", re.S)
_SPLIT_UNLIKE_SPACE = re.compile("[\x1c-\x1f]")


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _Tokens(dict):
    """Token ids (packed 32-bit numbers) of each distinct blank-separated word.

    The vocabulary's rules never join text across white space, so a text's ids are its
    words' ids in a row. Words of plain Latin letters go straight to the merge model;
    others take the tokenizer's whole way.
    """

    limit = 400_000

    def __init__(self, source: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(source)
        self.tokenizer.encode_special_tokens = True
        self.model, self.letters, self.parts = self.tokenizer.model, _byte_letters(), {}

    def whole(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def part(self, text: str) -> bytes:
        if (ids := self.parts.get(text)) is None:
            if len(self.parts) >= self.limit:
                self.parts.clear()
            seen = text if text.isascii() and text.isprintable() else text.encode().decode("latin-1").translate(self.letters)
            ids = self.parts[text] = _packed([t.id for t in self.model.tokenize(seen)])
        return ids

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        if len(word) < 200 and (word.isascii() or not _ODD.search(word)):
            ids = b"".join(map(self.part, _CUT.findall(word.lower())))
        else:
            ids = self.whole(word)
        self[word] = ids
        return ids

    def text(self, text: str) -> bytes:
        return self.whole(text) if _SPLIT_UNLIKE_SPACE.search(text) else b"".join(map(self.__getitem__, text.split()))


#: Characters beyond plain Latin letters, or whose class or lower case differs between libraries.
_ODD = re.compile("[\u0130\xaa\xba\xb2\xb3\xb9\xbc-\xbe\x80-\x9f\u02b0-\U0010ffff]")


@functools.lru_cache(2)
def word_tokens(source: str) -> _Tokens:
    """One vocabulary per worker process, kept from task to task."""
    return _Tokens(source)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, keep_ids: bool = False) -> DataFrame:
    """Tokenizes whole texts and cuts those longer than ``capacity`` tokens.

    ``tokenizer`` is the path of a tokenizer file the driver can read. Each document is its
    ids and one separator (id 0), so null and empty texts have one token. Returns doc_id,
    piece, start, length, ids_crc32, and ``ids`` if ``keep_ids``. Repeated rows stay.
    """
    with open(tokenizer, encoding="utf-8") as f:
        source = docs.sparkSession.sparkContext.broadcast(f.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end = word_tokens(source.value), np.array([SEPARATOR], "<u4").tobytes()
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                b = whole.slice(at, 500)
                rows = []
                for doc, text in zip(b.column("doc_id").to_pylist(), b.column("text").to_pylist(), strict=True):
                    ids = tokens.text(text or "") + end
                    for start in range(0, len(ids) // 4, capacity):
                        part = ids[4 * start:4 * (start + capacity)]
                        rows.append((doc, start // capacity, start, len(part) // 4, zlib.crc32(part), part))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=False)]
                if keep_ids:
                    columns.append(pa.array([np.frombuffer(r[5], "<u4").astype(np.int32) for r in rows], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids
    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids)


class Pattern(NamedTuple):
    """``copies`` sequences that each hold pieces of these lengths, in this order."""

    copies: int
    lengths: tuple[int, ...]


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Sequences for ``counts[length]`` pieces of each length, as few as the method finds.

    Reduction, longest piece first: a piece that nothing left fits beside stands alone; a
    piece and a partner that fill the sequence, or between which no two pieces fit, stay
    together. Any packing can be changed to hold such a set without another sequence, so
    fixing it is free. What remains goes, longest first, into the fullest open sequence
    with room. The work grows with the number of lengths, not of pieces.
    """
    left = {k: n for k, n in counts.items() if n}
    done: list[Pattern] = []

    def fix(copies: int, *lengths: int) -> None:
        done.append(Pattern(copies, lengths))
        for k in lengths:
            left[k] -= copies
            if not left[k]:
                del left[k]

    for long in sorted(left, reverse=True):
        while n := left.get(long, 0):
            small = sorted(left)[:2]
            free = capacity - long
            least = small[0]
            if least > free or n == 1 and len(left) == 1:
                fix(n, long)
                continue
            if free == long and n > 1:
                fix(n // 2, long, long)
                continue
            if free in left and free != long:
                fix(min(n, left[free]), long, free)
                continue
            pair = 2 * least if left[least] > 1 else sum(small)
            if pair <= free:
                break
            partner = max(k for k in left if k <= free and (k != long or n > 1))
            fix(n // 2 if partner == long else min(n, left[partner]), long, partner)
    open_: dict[int, list[Pattern]] = defaultdict(list)
    rooms = np.zeros(capacity + 1, bool)
    for size in sorted(left, reverse=True):
        n = left[size]
        while n:
            at = size + int(rooms[size:].argmax())
            if not rooms[at]:
                each = min(n, capacity // size)
                copies = n // each
                new, n = Pattern(copies, (size,) * each), n - copies * each
                room = capacity - each * size
            else:
                old = open_[at].pop()
                rooms[at] = bool(open_[at])
                each = min(at // size, n)
                copies = min(old.copies, n // each)
                if copies < old.copies:
                    open_[at].append(Pattern(old.copies - copies, old.lengths))
                    rooms[at] = True
                new, n = Pattern(copies, old.lengths + (size,) * each), n - copies * each
                room = at - each * size
            if room:
                open_[room].append(new)
                rooms[room] = True
            else:
                done.append(new)
    return done + [p for patterns in open_.values() for p in patterns]


def _places(patterns: list[Pattern]) -> dict[int, tuple[np.ndarray, ...]]:
    """Per length: first piece number, pieces per sequence, first sequence, offset of the first and step, by pattern."""
    rows, used, sequence = defaultdict(list), defaultdict(int), 0
    for copies, lengths in patterns:
        offset = 0
        for length in dict.fromkeys(lengths):
            each = lengths.count(length)
            rows[length].append((used[length], each, sequence, offset))
            used[length] += copies * each
            offset += each * length
        sequence += copies
    return {k: tuple(np.array(c, np.int64) for c in zip(*v, strict=True)) for k, v in rows.items()}


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` (with a ``length`` from 1 to ``capacity``) with ``sequence_id`` and ``offset``.

    Every sequence is filled from offset 0 without gaps. Pieces of one length are
    numbered in slices, so a very common length is not gathered in one task. An empty
    table stays empty; repeated rows are packed like any others.
    """
    spark = pieces.sparkSession
    columns = pieces.columns
    slices = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [c for c in ("doc_id", "piece", "ids_crc32") if c in columns]
    sliced = stored(spark, pieces.withColumn("slice", F.pmod(F.xxhash64(*keys), F.lit(slices)).cast("int")), "pieces")
    counted = sliced.groupBy("length", "slice").agg(F.count(F.lit(1)).alias("n"))
    before = W.partitionBy("length").orderBy("slice").rowsBetween(W.unboundedPreceding, -1)
    firsts = counted.select("length", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    totals = {r["length"]: r["n"] for r in counted.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.sparkContext.broadcast(_places(plan_sequences(totals, capacity)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            lengths, numbers = b.column("length").to_numpy(), b.column("number").to_numpy()
            sequence, offset = np.zeros((2, len(lengths)), np.int64)
            order = np.argsort(lengths, kind="stable")
            for at in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(order) else ():
                length = int(lengths[at[0]])
                first, each, start, begin = plan.value[length]
                row = np.searchsorted(first, numbers[at], "right") - 1
                copy, slot = np.divmod(numbers[at] - first[row], each[row])
                sequence[at], offset[at] = start[row] + copy, begin[row] + slot * length
            yield pa.RecordBatch.from_arrays([*(b.column(c) for c in columns), pa.array(sequence), pa.array(offset)], [*columns, "sequence_id", "offset"])

    number = F.col("first") + F.row_number().over(W.partitionBy("length", "slice").orderBy(*keys)) - 1
    numbered = sliced.join(firsts, ["length", "slice"]).select(*columns, number.cast("long").alias("number"))
    return numbered.mapInArrow(place, StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())]))
