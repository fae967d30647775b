"""Packs documents so that every training sequence holds the sources in set proportions.

Each source is a queue, served by deficit round-robin: with every sequence that is filled, a
source gains credit for its share of the tokens, and its next document is due once the
credit covers it. What a source is still owed carries over to the next sequence.

How much credit a document needs follows from the tokens before it in its own queue, so no
task walks through the sequences in order. Spark sums lengths within slices of a queue, then
within blocks of sequences, and documents find their places on their own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerline.llm.common import stored
from ledgerline.llm.packing import word_tokens

END = 1


def token_parts(docs: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """(row, source, doc_id, start, length, doc_tokens, ids): documents cut every ``capacity`` tokens.

    ``tokenizer`` is the path of a tokenizer file the driver can read. A document is its ids
    and the end marker, id 1; ``ids`` are packed 32-bit numbers.
    """
    with open(tokenizer, encoding="utf-8") as f:
        source = docs.sparkSession.sparkContext.broadcast(f.read())
    names = ["row", "source", "doc_id", "start", "length", "doc_tokens", "ids"]
    types = pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end = word_tokens(source.value), np.array([END], "<u4").tobytes()
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                rows = []
                for row, name, doc, text in zip(*(whole.slice(at, 500).column(c).to_pylist() for c in ("row", "source", "doc_id", "text")), strict=True):
                    ids = tokens.text(text or "") + end
                    n = len(ids) // 4
                    rows.extend((row, name, doc, start, min(capacity, n - start), n, ids[4 * start:4 * (start + capacity)]) for start in range(0, n, capacity))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    return docs.mapInArrow(cut, "row long, source string, doc_id long, start long, length long, doc_tokens long, ids binary")


def _due(shares: dict[str, float], totals: dict[str, int], everything: int) -> Column:
    """How many tokens all sources together are served until a document's last one is due.

    A source's clock runs in tokens served over its share. At clock c each source has had
    its share of c, or all it holds. Sources without a share of their own split the rest by
    size, so they all end at the same moment.
    """
    rest, left = 1 - sum(shares.values()), everything - sum(totals.values())
    clock = F.col("until") * F.lit(float(left)) / (F.col("total") * F.lit(max(rest, 1e-9)))
    for name, share in shares.items():
        clock = F.when(F.col("source") == name, F.col("until") / F.lit(share)).otherwise(clock)
    served = F.least(F.lit(float(left)), clock * F.lit(max(rest, 1e-9)))
    for name, share in shares.items():
        served += F.least(F.lit(float(totals.get(name, 0))), clock * F.lit(share))
    return served


def pack_mixture(docs: DataFrame, tokenizer: str, capacity: int, shares: dict[str, float] | None = None) -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset) of all documents' pieces.

    ``docs`` has doc_id, text and source; other columns are ignored. ``shares`` names sources and
    the part of every sequence, above 0 and below 1 in all, that is theirs; the other sources
    share the rest by size. Without it every sequence has the mixture of the whole corpus. When
    a named source runs out, the others take over its part. At no point has a source more than
    one part of a document, at most ``capacity`` tokens, less than its due.

    Every sequence holds ``capacity`` tokens without gaps. The tokens left at the end fill
    sequences whose lengths are falling powers of two, so nothing is padded. Null texts are
    empty and have one token. A null source is the same as an empty one. Repeated rows and
    null or repeated ids are packed like any others; an empty table stays empty.
    """
    spark, shares = docs.sparkSession, shares or {}
    if any(s <= 0 for s in shares.values()) or sum(shares.values()) >= 1:
        raise ValueError("shares must be positive and leave something to the other sources")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    parts = stored(spark, token_parts(rows, tokenizer, capacity), "tokens")
    slices = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    sliced = parts.select("row", "start", "source", "length", F.pmod(F.xxhash64("row"), F.lit(slices)).cast("int").alias("slice"))
    sums = sliced.groupBy("source", "slice").agg(F.sum("length").alias("n"))
    queue = W.partitionBy("source")
    firsts = sums.select("source", "slice", F.sum("n").over(queue).alias("total"), (F.sum("n").over(queue.orderBy("slice")) - F.col("n")).alias("first"))
    known = sums.groupBy().agg(F.sum("n"), *(F.sum(F.when(F.col("source") == name, F.col("n"))) for name in shares)).first()
    everything, totals = known[0] or 0, {name: n or 0 for name, n in zip(shares, known[1:], strict=True)}
    place = W.partitionBy("source", "slice").orderBy("row", "start")
    queued = sliced.withColumn("own", F.sum("length").over(place)).join(firsts, ["source", "slice"]).withColumn("until", F.col("first") + F.col("own"))
    turn = F.floor((_due(shares, totals, everything) - 0.5) / capacity)
    block = F.floor(F.col("turn") * slices * capacity / F.lit(max(everything, 1)))
    served = stored(spark, queued.select("row", "start", "length", "source", "until", turn.alias("turn")).withColumn("block", block), "turns")

    blocks = served.groupBy("block").agg(F.sum("length").alias("n"))
    begins = blocks.select("block", (F.sum("n").over(W.orderBy("block")) - F.col("n")).alias("begin"))
    order = W.partitionBy("block").orderBy("turn", "source", "until")
    placed = served.withColumn("end", F.sum("length").over(order)).join(F.broadcast(begins), "block")
    placed = placed.select("row", "start", (F.col("begin") + F.col("end") - F.col("length")).alias("at"))
    return parts.drop("source").join(placed, ["row", "start"]).mapInArrow(
        _pieces(everything, capacity), "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def _pieces(everything: int, capacity: int):
    """Cuts parts at the ends of sequences; the last tokens' sequences have lengths of powers of two."""
    full, left = divmod(everything, capacity)
    tail = [full * capacity]
    for power in reversed(range(left.bit_length())):
        if left >> power & 1:
            tail.append(tail[-1] + (1 << power))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for doc, start, n, ids, at in zip(*(b.column(c).to_pylist() for c in ("doc_id", "start", "doc_tokens", "ids", "at")), strict=True):
                while ids:
                    if at < tail[0]:
                        sequence, offset = divmod(at, capacity)
                        room = capacity - offset
                    else:
                        k = int(np.searchsorted(tail, at, "right"))
                        sequence, offset, room = full + k - 1, at - tail[k - 1], tail[k] - at
                    piece, ids = ids[:4 * room], ids[4 * room:]
                    length = len(piece) // 4
                    rows.append((doc, start, length, zlib.crc32(piece), n, sequence, offset))
                    start, at = start + length, at + length
            columns = zip(*rows, strict=True) if rows else [()] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    return cut
