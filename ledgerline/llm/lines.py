"""Drops lines that recur across documents, found by a tree of line templates.

A line's place in the tree is its word count and its leading words, where words with
digits count as variable. Lines at one leaf that agree in most positions share a
template; the positions where they differ become variable too. Only the first document
of a template keeps its lines. A leaf with many lines is parsed in slices, whose templates are
then merged like lines.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from ledgerline.llm.common import WordHashes, stored, utf8

DEPTH = 3
_MIX = np.uint64(0x9E3779B97F4A7C15)
VARIABLE = 1
#: Distinct lines of one leaf that a task parses at a time.
SLICE = 5000
_DIGIT = re.compile(rb"[0-9]")


class _Masked(WordHashes):
    """Words that hold a digit are all the same, variable word."""

    def code(self, word: bytes) -> int:
        return VARIABLE if _DIGIT.search(word) else super().code(word) | 2


def _fold(words: list[bytes], sizes: list[int], hashes: WordHashes) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Leaf, line hash and packed words of lines that stand one after another in ``words``."""
    codes, length = hashes.array(words), np.array(sizes)
    starts = length.cumsum() - length
    place = np.arange(len(codes)) - np.repeat(starts, length)
    mixed = (codes ^ codes >> np.uint64(31)) * (place.astype(np.uint64) * _MIX * np.uint64(2) + np.uint64(1))
    mixed ^= mixed >> np.uint64(29)
    ends = lambda x: (x ^ x >> np.uint64(32)).view(np.int64)
    line = np.add.reduceat(mixed, starts) * _MIX
    leaf = (np.add.reduceat(np.where(place < DEPTH, mixed, np.uint64(0)), starts) + length.astype(np.uint64)) * _MIX
    short = (codes >> np.uint64(48)).astype("<u2").tobytes()
    return ends(leaf), ends(line), [short[2 * i:2 * (i + n)] for i, n in zip(starts.tolist(), sizes, strict=True)]


def parse_lines(docs: DataFrame, least_words: int) -> DataFrame:
    """(doc, body, line_no, leaf, line, words) of each line with at least ``least_words`` words.

    ``docs`` has doc, body and text. ``leaf`` and ``line`` are hashes, ``words`` 16 bits of each word's hash.
    """
    names = ["doc", "body", "line_no", "leaf", "line", "words"]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _Masked()
        docs_: list[int] = []
        bodies: list[int] = []
        places: list[int] = []
        sizes: list[int] = []
        words: list[bytes] = []

        def folded() -> pa.RecordBatch:
            leaf, line, short = _fold(words, sizes, hashes)
            out = pa.RecordBatch.from_arrays([pa.array(docs_, pa.int64()), pa.array(bodies, pa.int64()), pa.array(places, pa.int32()), pa.array(leaf), pa.array(line), pa.array(short, pa.binary())], names)
            for held in (docs_, bodies, places, sizes, words):
                held.clear()
            return out

        for b in batches:
            for doc, body, text in zip(b.column("doc").to_pylist(), b.column("body").to_pylist(), utf8(b.column("text")), strict=True):
                for i, line in enumerate(text.split(b"\n")):
                    own = line.split()
                    if len(own) >= least_words:
                        docs_.append(doc)
                        bodies.append(body)
                        places.append(i)
                        sizes.append(len(own))
                        words += own
                if len(words) > 100_000:
                    yield folded()
        if words:
            yield folded()

    return docs.mapInArrow(parse, "doc long, body long, line_no int, leaf long, line long, words binary")


class _Leaf:
    """The templates of one group of lines, and which of them each line has."""

    def __init__(self, size: int):
        self.known, self.used = np.zeros((4, size), np.uint16), 0
        self.templates: list[int] = []

    def add(self, codes: np.ndarray, agreement: float) -> None:
        known = self.known[:self.used]
        equal = known == codes
        score = (equal | (known == 0) | (codes == 0)).mean(1)
        best = int(score.argmax()) if self.used else 0
        if self.used and score[best] >= agreement and equal[best].mean() >= agreement / 2:
            known[best][~equal[best]] = 0
        else:
            if self.used == len(self.known):
                self.known = np.concatenate([self.known, np.zeros_like(self.known)])
            best, self.known[self.used] = self.used, codes
            self.used += 1
        self.templates.append(best)

    def patterns(self) -> list[bytes]:
        """Each line's template in the end: its words, 0 where they vary."""
        return [self.known[t].astype("<u2").tobytes() for t in self.templates]


def _templates(agreement: float):
    """Adds ``pattern`` to rows sorted by ``task`` and then by the length of ``words``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held, leaf = None, [], None

        def done() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            return pa.RecordBatch.from_arrays([*rows.drop_columns("words").columns, pa.array(leaf.patterns(), pa.binary())], [*(c for c in rows.schema.names if c != "words"), "pattern"])

        for b in batches:
            start = 0
            for i, key in enumerate(zip(b.column("task").to_pylist(), pc.binary_length(b.column("words")).to_pylist(), strict=True)):
                if key != group:
                    if i > start:
                        held.append(b.slice(start, i - start))
                    if held:
                        yield done()
                    group, held, leaf, start = key, [], _Leaf(key[1] // 2), i
                leaf.add(np.frombuffer(b.column("words")[i].as_buffer(), "<u2"), agreement)
            if b.num_rows > start:
                held.append(b.slice(start))
        if held:
            yield done()

    return run


def _parsed(lines: DataFrame, agreement: float) -> DataFrame:
    """``lines`` (task, words, ...) with the ``pattern`` that the lines of each task give, without ``words``."""
    schema = StructType([*(f for f in lines.schema if f.name != "words"), StructField("pattern", BinaryType())])
    return lines.repartition("task").sortWithinPartitions("task", F.length("words"), "words").mapInArrow(_templates(agreement), schema)


def recurring_lines(docs: DataFrame, least_words: int = 5, agreement: float = 0.8) -> DataFrame:
    """(doc, body, line_nos): the lines of each document whose template an earlier one has.

    ``docs`` has doc, body and text; doc and body together name a document and order them. Equal
    lines are first reduced to one row with their first and last document, so a line that
    most documents share costs no more than a rare one.
    """
    spark = docs.sparkSession
    parsed = stored(spark, parse_lines(docs, least_words), "lines")
    place = F.struct("doc", "body")
    ends = F.min(place).alias("first"), F.max(place).alias("last")
    shared = parsed.groupBy("leaf").agg(*ends, F.approx_count_distinct("line").alias("size")).where("first < last")
    shared = shared.select("leaf", F.ceil(F.col("size") / SLICE).cast("long").alias("slices"))
    distinct = parsed.join(shared, "leaf", "left_semi").groupBy("leaf", "line").agg(*ends, F.first("words").alias("words"))
    task = F.xxhash64("leaf", F.pmod("line", "slices"))
    whole = stored(spark, _parsed(distinct.join(shared, "leaf").select(task.alias("task"), "leaf", "slices", "line", "first", "last", "words"), agreement), "templates")

    sliced = whole.where("slices > 1").select(F.col("leaf").alias("task"), F.col("pattern").alias("slice_pattern"), F.col("pattern").alias("words")).distinct()
    merged = _parsed(sliced, agreement).select(F.col("task").alias("leaf"), F.col("slice_pattern").alias("pattern"), F.col("pattern").alias("merged"))
    lines = whole.join(merged, ["leaf", "pattern"], "left").withColumn("pattern", F.coalesce("merged", "pattern"))
    keepers = lines.groupBy("leaf", "pattern").agg(F.min("first").alias("keeper"), F.max("last").alias("end")).where("keeper < end").drop("end")
    found = lines.join(keepers, ["leaf", "pattern"]).select("leaf", "line", "keeper")
    return (
        parsed.select("doc", "body", "line_no", "leaf", "line").join(found, ["leaf", "line"]).where(place > F.col("keeper"))
        .groupBy("doc", "body").agg(F.collect_set("line_no").alias("line_nos"))
    )


def drop_recurring_lines(docs: DataFrame, least_words: int = 5, agreement: float = 0.8) -> DataFrame:
    """``docs`` with every column, its ``text`` without recurring lines, and ``dropped_lines``.

    Lines under ``least_words`` words always stay; so do the lines of the first document among
    those that share a template: the one with the smallest id, null ids last. Rows with one id and
    different texts are different documents; rows equal in both are one, and keep or lose
    the same lines. Null texts stay null, a text may become empty, no row goes. A column named
    ``dropped_lines`` is replaced; others keep their names and values.
    """
    names = {"doc": F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)), "body": F.xxhash64("text")}
    found = recurring_lines(docs.select(*(c.alias(n) for n, c in names.items()), "text"), least_words, agreement)
    columns = [c for c in docs.columns if c != "dropped_lines"]
    rows = docs.select(F.struct(*columns).alias("row"), *(c.alias(n) for n, c in names.items()))
    joined = rows.join(found, ["doc", "body"], "left").withColumn("split", F.when(F.col("line_nos").isNotNull(), F.split("row.text", "\n", -1)))
    stay = F.array_except(F.sequence(F.lit(0), F.size("split") - 1), F.col("line_nos"))
    text = F.when(F.col("line_nos").isNull(), F.col("row.text")).otherwise(F.array_join(F.transform(stay, lambda i: F.get(F.col("split"), i)), "\n"))
    return joined.select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in columns), F.coalesce(F.size("line_nos"), F.lit(0)).alias("dropped_lines"))
