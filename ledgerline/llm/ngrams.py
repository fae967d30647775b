"""Near-duplicate texts: a similarity join on word n-grams by banded MinHash."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import WordHashes, stored, utf8
from ledgerline.llm.links import LINKS, block_pairs, by_task, connected_components, link_classes, link_rows

WORDS = 5
SIMILARITY = 0.8
#: Distinct texts in a block; two blocks are compared at a time.
BLOCK = 256
_MIX = np.uint64(0x9E3779B97F4A7C15)


def choose_bands(similarity: float, recall: float, hashes: int) -> tuple[int, int]:
    """(bands, rows): the most selective banding that finds a pair at ``similarity`` with chance ``recall``.

    >>> choose_bands(0.8, 0.999, 128)
    (18, 5)
    """
    fits = [(1, 1)]
    for rows in range(1, hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
        if bands * rows <= hashes:
            fits.append((bands, rows))
    return fits[-1]


def shingles(text: bytes, hashes: WordHashes, size: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one run."""
    codes = hashes.array(text.split())
    size = min(size, len(codes))
    if not size:
        return codes
    runs = np.zeros(len(codes) - size + 1, np.uint64)
    for i in range(size):
        runs = (runs ^ runs >> np.uint64(29)) * _MIX + codes[i:i + len(runs)]
    return np.unique(runs)


def _minima(runs: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """The least value of each hash function over the runs."""
    mixed = (runs * _MIX >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(mixed), 2048):
        part = factors[:, None] * mixed[None, at:at + 2048]
        part ^= part >> np.uint32(15)
        part *= shifts[:, None]
        np.minimum(least, part.min(1), out=least)
    return least


def signatures(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """(id, digest, bands): a digest of each text's set of word runs, and its band hashes."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random, hashes = np.random.default_rng(11), WordHashes()
        factors, shifts = random.integers(1, 1 << 32, (2, bands * rows), dtype=np.uint32) | np.uint32(1)
        numbers = np.arange(bands, dtype=np.uint64)
        for b in batches:
            digests, keys = [], []
            for text in utf8(b.column("text")):
                runs = shingles(text, hashes)
                digests.append(xxhash.xxh3_128_digest(runs.tobytes()))
                least = _minima(runs, factors, shifts).astype(np.uint64).reshape(bands, rows)
                key = numbers
                for i in range(rows):
                    key = (key ^ key >> np.uint64(31)) * _MIX + least[:, i]
                keys.append(key.view(np.int64))
            flat = np.concatenate([*keys, np.zeros(0, np.int64)])
            ends = np.arange(len(keys) + 1, dtype=np.int32) * bands
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(digests, pa.binary()), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))], ["id", "digest", "bands"])

    return docs.select("doc_id", "text").mapInArrow(sign, "id long, digest binary, bands array<long>")


def shared_runs(sets: list[np.ndarray]) -> np.ndarray:
    """How many runs each two sets have in common, by products of slices of the incidence matrix."""
    flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    fresh = np.append(True, flat[1:] != flat[:-1])
    column = fresh.cumsum() - 1
    common = np.bincount(column) > 1
    owner, column = owner[common[column]], (common.cumsum() - 1)[column[common[column]]]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(common.sum()), 4096):
        start, end = np.searchsorted(column, (at, at + 4096))
        part = np.zeros((len(sets), min(4096, int(common.sum()) - at)), np.float32)
        part[owner[start:end], column[start:end] - at] = 1
        total += part @ part.T
    return total


def _compare(similarity: float):
    hashes = WordHashes()

    def compare(rows: pa.Table):
        ids, first = np.unique(rows.column("id").to_numpy(), return_index=True)
        rows = rows.take(pa.array(first))
        sets = [shingles(t, hashes) for t in utf8(rows.column("text").combine_chunks())]
        common, sizes, side = shared_runs(sets).astype(float), np.array([len(s) for s in sets], float), rows.column("side").to_numpy()
        linked = common / np.maximum(sizes[:, None] + sizes[None] - common, 1) >= similarity
        linked &= (side[:, None] != side[None]) | (side[:, None] == 2)
        np.fill_diagonal(linked, False)
        return link_rows(ids, linked, rows.column("weight").to_numpy().astype(float))

    return compare


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = 0.999, hashes: int = 128) -> DataFrame:
    """(doc_id, class_id, n_links, kept) for every row of ``docs``.

    Two texts link when the Jaccard similarity of their sets of five-word runs is at least
    ``similarity``; every link is verified on the full sets. ``n_links`` counts the other
    documents linked directly, ``class_id`` is the smallest doc_id reachable by links, and
    ``kept`` marks the document that has it.

    Texts with equal sets are joined first, by digest. The others meet when a band of
    their MinHash signatures is equal; ``recall`` is the chance of that for a pair exactly
    at the threshold. Texts without a word (null ones too) have equal, empty sets. A row with a
    null doc_id links with nothing and is kept. Rows that repeat a doc_id count as copies.
    """
    spark = docs.sparkSession
    signed = stored(spark, signatures(docs, *choose_bands(similarity, recall, hashes)), "signatures")
    signed = signed.withColumn("digest", F.when(F.col("id").isNotNull(), F.col("digest")))
    copies = stored(spark, signed.where("id is not null").groupBy("digest").agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("n"), F.first("bands").alias("bands")), "copies")
    keys = copies.select("rep", F.explode("bands").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("rep").alias("hub"), F.count(F.lit(1)).alias("c")).where("c > 1")
    near = keys.join(hubs, "key").where("rep <> hub").select(F.col("rep").alias("id"), "hub")
    members = connected_components(spark, near).select(F.col("component").alias("group"), "id")
    members = members.join(copies.select(F.col("rep").alias("id"), F.col("n").alias("weight")), "id")
    tasks = block_pairs(members, BLOCK).join(docs.select(F.col("doc_id").alias("id"), "text"), "id")
    found = tasks.repartition("task").sortWithinPartitions("task").mapInArrow(by_task(_compare(similarity)), LINKS)
    classes = link_classes(spark, signed.select("id", "digest"), copies.select("digest", "rep", "n"), found)
    return classes.select(F.col("id").alias("doc_id"), "class_id", "n_links", F.coalesce(F.col("id") == F.col("class_id"), F.lit(True)).alias("kept"))
