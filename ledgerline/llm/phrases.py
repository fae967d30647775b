"""Phrases whose words stand together more often than their parts would by chance.

Frequent phrases are found as Toivonen does it. A sample of the documents proposes phrases
with a lowered limit. A first pass over all documents counts the proposed phrases and their
negative border: every phrase whose two next shorter parts were proposed. It counts hashes, of which
several phrases may share one, so a count is never too low and rules out nearly all of the border.
The second pass counts what is left exactly, as text. Frequent phrases that had not been
proposed may have longer ones behind them; it follows these too, so nothing stays open.

Sets of phrases travel to the tasks as bitmaps of fixed size. Phrases that share a bit are
counted without need, and no result changes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerline.llm.common import stored, utf8

LONGEST = 5
#: One document in so many proposes phrases.
SAMPLE = 16
BITS = 1 << 26
#: Words that a task holds before it passes their counts on.
CHUNK = 500_000
#: Added-up phrases that a task holds.
HELD = 1_000_000
_MIX = np.uint64(0x9E3779B97F4A7C15)
_LETTERS = bytes(range(65, 91)) + b".,;:!?\x0b\x0c\r\t"
_PLAIN = bytes.maketrans(_LETTERS, bytes(range(97, 123)) + b"\n" * 9 + b" ")


class _Book(dict):
    """Numbers the distinct words of one language within a chunk; all languages share the lists."""

    def __init__(self, lang: str, texts: list[bytes], hashes: list[int]):
        super().__init__()
        self.seed, self.texts, self.hashes = xxhash.xxh64_intdigest(lang), texts, hashes

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self.texts)
        self.texts.append(word)
        self.hashes.append(xxhash.xxh64_intdigest(word, self.seed))
        return number


class _Chunk:
    """Words of many documents in a row, cut into pieces that no phrase crosses."""

    def __init__(self) -> None:
        self.texts, self.hashes, self.books = [], [], {}
        self.words: list[int] = []
        self.sizes: list[int] = []
        self.langs: list[tuple[int, str]] = []

    def add(self, lang: str, text: bytes) -> None:
        book = self.books.get(lang)
        if book is None:
            book = self.books[lang] = _Book(lang, self.texts, self.hashes)
        if not self.langs or self.langs[-1][1] != lang:
            self.langs.append((len(self.words), lang))
        for piece in text.translate(_PLAIN).split(b"\n"):
            if own := piece.split():
                self.words += map(book.__getitem__, own)
                self.sizes.append(len(own))

    def hashed(self, proposed: np.ndarray | None) -> pa.Table:
        """Hashes, keys and counts of the phrases that ``proposed`` admits; without it, of all."""
        found = [(hashes, n) for _, _, hashes, n, _ in self._grow(lambda hashes, _: _has(proposed, hashes))]
        hashes, n = (np.concatenate(c) for c in zip(*found, strict=True))
        return pa.table({"hash": hashes, "key": _low(hashes).view(np.int32), "n": n.astype(np.int32)})

    def exact(self, proposed: np.ndarray, heavy: np.ndarray) -> pa.Table:
        """Hashes, languages, texts and counts of the phrases in ``heavy`` and of those that ``proposed`` had not admitted."""
        length = np.fromiter(map(len, self.texts), np.int64, len(self.texts))[self.words] + 1
        ends = length.cumsum()
        joined = b" ".join(map(self.texts.__getitem__, self.words))
        starts, names = np.array([at for at, _ in self.langs]), np.array([name for _, name in self.langs], object)
        stays = lambda hashes, admitted: _has(heavy, hashes) | ~admitted
        found = [(np.zeros(len(names), np.uint64), names, np.diff(np.append(starts, len(self.words))))]
        texts = [b""] * len(names)
        for size, first, hashes, n, admitted in self._grow(stays, proposed):
            new = np.flatnonzero(stays(hashes, admitted))
            first = first[new]
            texts += [joined[a:b] for a, b in zip((ends[first] - length[first]).tolist(), (ends[first + size - 1] - 1).tolist(), strict=True)]
            found.append((hashes[new], names[np.searchsorted(starts, first, "right") - 1], n[new]))
        hashes, lang, n = (np.concatenate(c) for c in zip(*found, strict=True))
        return pa.table({"hash": hashes, "lang": pa.array(lang, pa.string()), "phrase": pa.array(texts, pa.binary()), "n": n})

    def _grow(self, stays: Callable, proposed: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """(words, first place, hash, count, admitted) of the distinct phrases whose two next shorter parts ``stays``.

        ``admitted`` says whether both parts and theirs are in ``proposed``. A phrase is numbered by its
        first words' number and its last word, so equal numbers mean equal phrases.
        """
        words, sizes = np.array(self.words, np.int64), np.array(self.sizes)
        room = np.repeat(sizes.cumsum(), sizes) - np.arange(len(words))
        singles = np.array(self.hashes, np.uint64)
        inverse = ids = words
        first = np.zeros(len(singles), np.int64)
        first[words[::-1]] = np.arange(len(words))[::-1]
        at, hashes, n, admitted = np.arange(len(words)), singles, np.bincount(words), np.ones(len(singles), bool)
        for size in range(1, LONGEST + 1):
            if size > 1:
                at = np.flatnonzero(open_[:-1] & open_[1:] & (room[:-1] >= size))
                if not len(at):
                    return
                _, first, inverse, n = np.unique(ids[at] * len(singles) + words[at + size - 1], return_index=True, return_inverse=True, return_counts=True)
                first = at[first]
                start = hashes[ids[first]]
                hashes = (start ^ start >> np.uint64(29)) * _MIX + singles[words[first + size - 1]]
                admitted = old[first] & old[first + 1]
                ids = np.zeros(len(words), np.int64)
                ids[at] = inverse
            yield size, first, hashes, n, admitted
            open_, old = np.zeros((2, len(words)), bool)
            open_[at] = stays(hashes, admitted)[inverse]
            if proposed is not None:
                old[at] = (_has(proposed, hashes) & admitted)[inverse]


def _low(hashes: np.ndarray) -> np.ndarray:
    """The 32 bits of a hash that are counted; the others choose the slice that counts them."""
    return (hashes * _MIX >> np.uint64(32)).astype(np.uint32)


def _has(bits: np.ndarray | None, hashes: np.ndarray) -> np.ndarray:
    if bits is None:
        return np.ones(len(hashes), bool)
    bit = _low(hashes) >> np.uint32(6)
    return (bits[bit >> np.uint32(3)] >> (bit & np.uint32(7)).astype(np.uint8) & 1).astype(bool)


def _add_up(docs: DataFrame, chunk: int, count: Callable, columns: dict[str, str], total: Callable[[pa.Table], pa.Table], schema: str, keys: list[str] | None = None) -> DataFrame:
    """``total`` over all counts of ``docs``, taken slice by slice of the phrases' hashes.

    A task counts ``chunk`` words at a time and deals the counts out as arrays, one row for
    each slice, so no phrase costs a row of its own before the counts are added up. With ``keys`` it
    first adds up the counts of all its chunks that agree in them, as far as ``HELD`` rows hold them.
    """
    slices = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbers = pa.array(np.arange(slices, dtype=np.int32))

    def deal(counts: pa.Table) -> pa.RecordBatch:
        own = (counts.column("hash").to_numpy() * _MIX & np.uint64(0xFFFFFFFF)) % np.uint64(slices)
        order = np.argsort(own.astype(np.int32), kind="stable")
        ends = pa.array(np.searchsorted(own[order], np.arange(slices + 1)).astype(np.int32))
        values = counts.select(list(columns)).take(pa.array(order)).combine_chunks()
        return pa.RecordBatch.from_arrays([numbers, *(pa.ListArray.from_arrays(ends, pa.concat_arrays(v.chunks)) for v in values.columns)], ["slice", *columns])

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held = _Chunk()
        for b in batches:
            for lang, text in zip(b.column("lang").to_pylist(), utf8(b.column("text")), strict=True):
                held.add(lang, text)
                if len(held.words) >= chunk:
                    yield count(held)
                    held = _Chunk()
        if held.words:
            yield count(held)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: pa.Table | None = None
        for counts in chunks(batches):
            if not keys:
                yield deal(counts)
                continue
            both = pa.concat_tables([sums, counts]) if sums else counts
            sums = both.group_by(keys).aggregate([("n", "sum")]).rename_columns([*keys, "n"])
            if sums.num_rows > HELD:
                yield deal(sums)
                sums = None
        if sums:
            yield deal(sums)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        last = None
        for b in batches:
            own = b.column("slice").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(own)) + 1).tolist(), len(own)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                if end > start and own[start] != last and held:
                    yield from total(pa.concat_tables(held)).to_batches()
                    held = []
                if end > start:
                    part = b.slice(start, end - start)
                    held.append(pa.table({name: part.column(name).flatten() for name in columns}))
                    last = own[start]
        if held:
            yield from total(pa.concat_tables(held)).to_batches()

    dealt = docs.mapInArrow(read, "slice int, " + ", ".join(f"{name} array<{kind}>" for name, kind in columns.items()))
    return dealt.repartition("slice").sortWithinPartitions("slice").mapInArrow(add, schema)


def heavy_phrases(docs: DataFrame, least: int, proposed: np.ndarray | None = None, chunk: int = CHUNK) -> np.ndarray:
    """A bitmap that holds every phrase ``proposed`` admits and ``docs`` (lang, text) has ``least`` times or more."""
    sent = docs.sparkSession.sparkContext.broadcast(proposed)

    def total(counts: pa.Table) -> pa.Table:
        distinct, inverse = np.unique(counts.column("key").to_numpy().view(np.uint32), return_inverse=True)
        heavy = distinct[np.bincount(inverse, counts.column("n").to_numpy(), len(distinct)) >= least]
        return pa.table({"bit": np.unique(heavy >> np.uint32(6)).astype(np.int64) + 1})

    found = _add_up(docs, chunk, lambda held: held.hashed(sent.value), {"key": "int", "n": "int"}, total, "bit long")
    parts = found.groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    bits = np.zeros(BITS // 8, np.uint8)
    for row in parts.collect():
        bits[(row["part"] - 1) * 4096:][:4096] = np.frombuffer(row["bits"], np.uint8)
    return bits


def frequent_phrases(docs: DataFrame, least: int, chunk: int = CHUNK) -> DataFrame:
    """(lang, words, phrase, n) of all phrases of up to five words that occur ``least`` times or more.

    ``docs`` has lang and text; neither is null. The empty phrase of 0 words counts all words.
    """
    proposed = heavy_phrases(docs.sample(1 / SAMPLE, seed=1), max(2, least // (3 * SAMPLE)), chunk=chunk)
    sent = docs.sparkSession.sparkContext.broadcast((proposed, heavy_phrases(docs, least, proposed, chunk)))

    def total(counts: pa.Table) -> pa.Table:
        sums = counts.group_by(["lang", "phrase"]).aggregate([("n", "sum")]).rename_columns(["lang", "phrase", "n"])
        return sums.filter((pc.field("n") >= least) | (pc.field("phrase") == b""))

    found = _add_up(docs, chunk, lambda held: held.exact(*sent.value), {"lang": "string", "phrase": "binary", "n": "long"}, total, "lang string, phrase binary, n long", ["hash", "lang", "phrase"])
    text = F.col("phrase").cast("string")
    words = F.when(text == "", 0).otherwise(F.size(F.split(text, " ")))
    return stored(docs.sparkSession, found.select("lang", words.alias("words"), text.alias("phrase"), "n"), "phrases")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, cover: int = 100, chunk: int = CHUNK) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language.

    Texts are lower-cased (A to Z), cut into pieces at ``.,;:!?`` and line ends, and those into
    words at blanks and tabs. ``a`` counts a phrase of two to five words that occurs ``least`` times or
    more; ``n`` counts all words of the language. Of all cuts in two parts, which occur ``l`` and ``r``
    times, the one with the lowest ``score`` counts: the whole part of 1000 a n / (l r).
    A phrase goes if a longer one that holds it occurs ``cover`` percent as often, whether that
    one stays or not.

    A null language is ``und``, a null text empty. Repeated rows count each time. No documents
    or no frequent phrase give no rows; other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counts = frequent_phrases(texts, least, chunk)
    phrases = counts.where("words > 1").withColumnRenamed("n", "a")
    ends = F.array(F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))
    longer = phrases.where("words > 2").select("lang", F.explode(ends).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    open_ = phrases.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < cover * F.col("a"))).drop("longer")

    cuts = open_.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', k)")).withColumn("right", F.expr("substring_index(phrase, ' ', k - words)"))
    part = lambda side, n: counts.where(f"words between 1 and {LONGEST - 1}").select("lang", F.col("phrase").alias(side), F.col("n").alias(n))
    total = counts.where("words = 0").select("lang", "n")
    parts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(total, "lang")
    big = lambda c: F.col(c).cast("decimal(38,0)")
    scored = parts.withColumn("up", 1000 * big("a") * big("n")).withColumn("down", big("l") * big("r")).withColumn("score", F.expr("up div down"))
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = W.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
