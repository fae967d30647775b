"""Near-duplicate vectors by randomly rotated binary codes.

A unit vector, rotated at random, is stored as the signs of its components and one
correction factor. From them another vector's inner product with it is estimated without
bias, with an error bound that holds with a confidence the caller sets. Only pairs that the
bound cannot rule out are computed exactly. Which pairs meet at all is decided by equal
groups of signs under further rotations.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import stored
from ledgerline.llm.links import LINKS, block_pairs, by_task, link_classes, link_rows

BLOCK = 1024
_MIX = np.uint64(0x9E3779B97F4A7C15)


@functools.lru_cache(4)
def rotations(size: int, columns: int) -> np.ndarray:
    """Random orthogonal matrices side by side, at least ``columns`` wide, equal on every worker."""
    random = np.random.default_rng(size)
    return np.hstack([np.linalg.qr(random.normal(size=(size, size)))[0] for _ in range(-(-columns // size))])


def binary_codes(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signs of the rotated vectors as packed bits, and the code's inner product with its vector."""
    turned = unit @ rotations(unit.shape[1], 1)
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(1) / math.sqrt(unit.shape[1])


def estimates(codes: np.ndarray, factors: np.ndarray, unit: np.ndarray, confidence: float) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of coded (rows) and plain vectors (columns), and the error bound by row.

    ``confidence`` counts standard deviations of the estimate's error.
    """
    size = unit.shape[1]
    signs = 2.0 * np.unpackbits(codes, axis=1, count=size) - 1
    turned = unit @ rotations(size, 1)
    bound = np.sqrt(np.maximum(1 - factors**2, 0)) / factors * confidence / math.sqrt(max(1, size - 1))
    return signs @ turned.T / (math.sqrt(size) * factors[:, None]), bound


def choose_tables(rows: int, similarity: float, recall: float) -> tuple[int, int]:
    """(tables, bits): enough bits that unlike vectors seldom meet, and tables for the recall wanted.

    Two vectors agree in a sign with chance 1 - angle / pi.
    """
    bits = max(4, math.ceil(math.log2(max(rows, 2))) + 1)
    agree = (1 - math.acos(similarity) / math.pi) ** bits
    return math.ceil(math.log(1 - recall) / math.log(1 - agree)), bits


def _keys(unit: np.ndarray, tables: int, bits: int) -> np.ndarray:
    """A number per vector and table for the signs the table looks at."""
    signs = unit @ rotations(unit.shape[1], unit.shape[1] + tables * bits)[:, unit.shape[1]:][:, :tables * bits] > 0
    packed = signs.reshape(len(unit), tables, bits) @ (1 << np.arange(bits, dtype=np.int64))
    mixed = (packed.astype(np.uint64) * np.uint64(tables) + np.arange(tables, dtype=np.uint64)) * _MIX + np.uint64(unit.shape[1])
    return (mixed ^ mixed >> np.uint64(31)).view(np.int64)


def _unit(raw: np.ndarray) -> np.ndarray:
    """Rows scaled to length one in double precision, by their largest component first."""
    raw = raw / np.abs(raw).max(1, keepdims=True)
    return raw / np.sqrt(np.square(raw).sum(1, keepdims=True))


def encode_vectors(vectors: DataFrame, tables: int, bits: int) -> DataFrame:
    """(id, digest, vector, code, factor, keys); all but the id null for unusable vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids, column = b.column("vec_id"), b.column("embedding")
            out: list[list] = [[None] * b.num_rows for _ in range(5)]
            groups: dict[int, list[int]] = {}
            usable = {}
            for i, x in enumerate(column):
                if ids[i].is_valid and x.is_valid and len(x) and not x.values.null_count:
                    v = x.values.to_numpy().astype(np.float64) + 0.0
                    if np.isfinite(v).all() and v.any():
                        usable[i] = v
                        groups.setdefault(len(v), []).append(i)
            for at in groups.values():
                raw = np.stack([usable[i] for i in at])
                unit = _unit(raw)
                codes, factors = binary_codes(unit)
                keys = _keys(unit, tables, bits)
                for k, i in enumerate(at):
                    plain = raw[k].tobytes()
                    for column_, value in zip(out, (xxhash.xxh3_128_digest(plain), plain, codes[k].tobytes(), factors[k], keys[k]), strict=True):
                        column_[i] = value
            types = pa.binary(), pa.binary(), pa.binary(), pa.float64(), pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([ids, *(pa.array(c, t) for c, t in zip(out, types, strict=True))], ["id", "digest", "vector", "code", "factor", "keys"])

    return vectors.select("vec_id", "embedding").mapInArrow(run, "id long, digest binary, vector binary, code binary, factor double, keys array<long>")


def _compare(similarity: float, tables: int, bits: int, confidence: float):
    def compare(rows: pa.Table):
        ids, side = rows.column("id").to_numpy(), rows.column("side").to_numpy()
        if len(ids) < 2:
            return None
        unpack = lambda name, kind: np.frombuffer(b"".join(rows.column(name).to_pylist()), kind).reshape(len(ids), -1)
        unit, factors = _unit(unpack("vector", np.float64)), rows.column("factor").to_numpy()
        guess, bound = estimates(unpack("code", np.uint8), factors, unit, confidence)
        maybe = guess + bound[:, None] >= similarity
        maybe = np.triu((maybe & maybe.T) & ((side[:, None] != side[None]) | (side[:, None] == 2)), 1)
        a, b = np.nonzero(maybe)
        exact = np.concatenate([np.einsum("ij,ij->i", unit[a[i:i + 50_000]], unit[b[i:i + 50_000]]) for i in range(0, len(a), 50_000)] or [np.zeros(0)])
        a, b = a[exact >= similarity], b[exact >= similarity]
        if not len(a):
            return None
        linked, counted = np.zeros((2, len(ids), len(ids)), bool)
        linked[a, b] = linked[b, a] = True
        keys, table = _keys(unit, tables, bits), int(rows.column("table")[0].as_py())
        new = np.ones(len(a), bool)
        for t in range(table):  # a pair counts in the first table where it meets
            new &= keys[a, t] != keys[b, t]
        counted[a[new], b[new]] = counted[b[new], a[new]] = True
        return link_rows(ids, linked, rows.column("weight").to_numpy().astype(float), counted)

    return compare


def near_vectors(vectors: DataFrame, similarity: float = 0.95, recall: float = 0.999, confidence: float = 5.0) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors``.

    Vectors link when their cosine, in double precision, is at least ``similarity``; none
    below it ever links. ``recall`` is the chance to find a pair exactly at the threshold;
    closer pairs are found more surely. Null, empty and zero vectors, those with null or
    non-finite components and rows with a null id link with nothing. Vectors of different
    lengths never link. Equal vectors are compared once and count as links of each other; so do
    rows that repeat a vec_id.
    """
    spark = vectors.sparkSession
    tables, bits = choose_tables(vectors.count(), similarity, recall)
    coded = stored(spark, encode_vectors(vectors, tables, bits), "codes")
    copies = stored(spark, coded.where("digest is not null").groupBy("digest").agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("n"), *(F.first(c).alias(c) for c in ("vector", "code", "factor", "keys"))), "vectors")
    members = copies.select(F.col("rep").alias("id"), F.posexplode("keys").alias("table", "group"))
    plain = copies.select(F.col("rep").alias("id"), F.col("n").alias("weight"), "vector", "code", "factor")
    tasks = block_pairs(members, BLOCK).join(plain, "id")
    found = tasks.repartition("task").sortWithinPartitions("task").mapInArrow(by_task(_compare(similarity, tables, bits, confidence)), LINKS)
    classes = link_classes(spark, coded.select("id", "digest"), copies.select("digest", "rep", "n"), found)
    return classes.select(F.col("id").alias("vec_id"), "n_links", F.col("class_id").alias("component_id"), F.coalesce(F.col("id") == F.col("class_id"), F.lit(True)).alias("kept"))
