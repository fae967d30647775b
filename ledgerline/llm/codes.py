"""Compresses vectors to one small code per part, with whole numbers only.

Every part of a vector is replaced by the nearest entry of that part's codebook. Distances are
compared on Walsh-Hadamard coefficients: the transform of n values multiplies every squared
distance by n, and gathers most of it in the first coefficients when these are taken in the
order of their sign changes. An entry whose sum over the first coefficients is already
larger than another entry's whole distance cannot be the nearest and is left there. All sums are whole
numbers, so the results are exact and the same on every machine.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import stored

SCALE = 4096
#: Vectors that a task compares at a time.
BLOCK = 4096


def walsh(values: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients along the last axis, zero-padded to a power of two, fewest sign changes first."""
    size = 1 << max(0, values.shape[-1] - 1).bit_length()
    out = np.zeros((*values.shape[:-1], size), np.int64)
    out[..., :values.shape[-1]] = values
    step = 1
    while step < size:
        pairs = out.reshape(*out.shape[:-1], -1, 2, step)
        out = np.stack([pairs[..., 0, :] + pairs[..., 1, :], pairs[..., 0, :] - pairs[..., 1, :]], -2).reshape(out.shape)
        step *= 2
    changes = np.arange(size) ^ np.arange(size) >> 1
    order = np.zeros(size, np.int64)
    for bit in range(size.bit_length() - 1):
        order |= (changes >> bit & 1) << (size.bit_length() - 2 - bit)
    return out[..., order]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each part's nearest entry, the lower one of equals, and the squared distance.

    Both come as Walsh coefficients. Each step doubles the coefficients looked at.
    """
    size, here = parts.shape[1], np.arange(len(parts))
    seen = min(2, size)
    sums = np.square(parts[:, None, :seen] - entries[None, :, :seen]).sum(2)
    guess = sums.argmin(1)
    limit = np.square(parts - entries[guess]).sum(1)
    row, entry = np.nonzero(sums <= limit[:, None])
    total = sums[row, entry]
    while seen < size:
        total = total + np.square(parts[row, seen:2 * seen] - entries[entry, seen:2 * seen]).sum(1)
        seen *= 2
        stay = total <= limit[row]
        row, entry, total = row[stay], entry[stay], total[stay]
    whole = np.full(sums.shape, np.iinfo(np.int64).max)
    whole[row, entry] = total
    best = whole.argmin(1)
    return best, whole[here, best] // size


def largest_component(size: int, parts: int) -> int:
    """The largest whole number whose scaled squared distances surely fit 64 bits."""
    part = size // parts
    return math.isqrt((1 << 61) // max(1, part * (1 << max(0, part - 1).bit_length()))) - 1


def whole_vectors(vectors: DataFrame, size: int, parts: int) -> DataFrame:
    """(vec_id, label, ints) of the usable vectors: components times 4096, rounded down, as packed 32-bit numbers."""
    limit = min(largest_component(size, parts), (1 << 31) - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            keep, packed = [], []
            for i, x in enumerate(b.column("embedding")):
                if x.is_valid and len(x) == size and not x.values.null_count:
                    whole = np.floor(x.values.to_numpy().astype(np.float64) * SCALE)
                    if (np.abs(whole) <= limit).all():
                        keep.append(i)
                        packed.append(whole.astype("<i4").tobytes())
            kept = b.select(["vec_id", "label"]).take(pa.array(keep, pa.int64()))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(packed, pa.binary())], ["vec_id", "label", "ints"])

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.select(F.col("vec_id").cast("long"), "label", "embedding").mapInArrow(run, f"vec_id long, label {label}, ints binary")


def _blocks(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for whole in batches:
        for at in range(0, whole.num_rows, BLOCK):
            b = whole.slice(at, BLOCK)
            yield b, np.frombuffer(b"".join(b.column("ints").to_pylist()), "<i4").reshape(b.num_rows, parts, -1).astype(np.int64)


def refine(ints: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks (part, entry, position) whose entries are the means, rounded down, of the parts nearest to them.

    A task adds up its own vectors, so one row per task and entry is shuffled. Entries
    without a part stay as they are.
    """
    sent, (parts, entries, width) = ints.sparkSession.sparkContext.broadcast(walsh(books)), books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts, entries, width), np.int64), np.zeros((parts, entries), np.int64)
        for _, values in _blocks(batches, parts):
            turned = walsh(values)
            for p in range(parts):
                best, _ = nearest(turned[:, p], sent.value[p])
                np.add.at(sums[p], best, values[:, p])
                counts[p] += np.bincount(best, minlength=entries)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts.ravel()[used]), pa.array(list(sums.reshape(-1, width)[used]), pa.list_(pa.int64()))], ["entry", "n", "sums"])

    added = ints.select("ints").mapInArrow(run, "entry long, n long, sums array<long>")
    totals = added.select("entry", "n", F.posexplode("sums").alias("place", "value")).groupBy("entry", "place").agg(
        F.sum("n").alias("n"), F.sum(F.col("value").cast("decimal(38,0)")).alias("total"))
    new = books.reshape(-1, width).copy()
    for r in totals.collect():
        new[r["entry"], r["place"]] = int(r["total"]) // r["n"]
    return new.reshape(books.shape)


def encode(ints: DataFrame, books: np.ndarray) -> DataFrame:
    """(vec_id, label, code, error): the nearest entry of every part in hex, two digits each, and the squared error."""
    sent, parts = ints.sparkSession.sparkContext.broadcast(walsh(books)), len(books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b, values in _blocks(batches, parts):
            turned = walsh(values)
            found = [nearest(turned[:, p], sent.value[p]) for p in range(parts)]
            codes = np.stack([best for best, _ in found], 1).astype(np.uint8)
            columns = [b.column("vec_id"), b.column("label"), pa.array([c.tobytes().hex() for c in codes]), pa.array(sum(d for _, d in found))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    label = ints.schema["label"].dataType.simpleString()
    return ints.mapInArrow(run, f"vec_id long, label {label}, code string, error long")


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> DataFrame:
    """(vec_id, code, error, label_error, codebooks_sha256) of every usable vector.

    Components count as whole numbers, 4096 times their value rounded down. A codebook starts as its
    part of the vectors with the ``entries`` (256 at most) smallest ids and is refined ``rounds``
    times. ``error`` is the squared distance between a vector and its entries; ``label_error`` its sum
    over all vectors with the same label, null ones together; ``codebooks_sha256`` the digest of all entries.

    Rows are left out whose vector is null, empty, holds a null or non-finite component, differs in
    length from the one with the smallest id, or has a component so large (``largest_component``; in
    the thousands for usual sizes) that squared distances would pass 64 bits. Repeated rows count
    each time. With fewer vectors than ``entries`` the codebooks are smaller; none give no rows. A length
    that ``parts`` does not divide is an error.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", "label", "embedding")
    finite = "embedding is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    head = rows.where(finite).orderBy(F.col("vec_id").asc_nulls_last()).select(F.size("embedding")).first()
    size = head[0] if head else parts
    if size % parts:
        raise ValueError(f"{parts} equal parts need a length they divide, not {size}")
    ints = stored(spark, whole_vectors(rows, size, parts), "vectors")
    start = ints.orderBy(F.col("vec_id").asc_nulls_last(), "ints").limit(entries).collect()
    books = np.array([np.frombuffer(r["ints"], "<i4") for r in start], np.int64).reshape(len(start), parts, size // parts).transpose(1, 0, 2)
    for _ in range(rounds if start else 0):
        books = refine(ints, books)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = stored(spark, encode(ints, books), "codes")
    labels = coded.groupBy(F.col("label").alias("same")).agg(F.sum(F.col("error").cast("decimal(38,0)")).cast("long").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("same"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
