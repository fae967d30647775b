"""Markdown chunking, chunk ids, embeddings and cosine search.

Chunking is a per-row projection (split, filter, explode) with no shuffle. Search is
an exact blocked matrix product: queries and index rows are hashed into blocks, each
pair of blocks meets once in a task, numpy scores it in slices and only each query's
best ``k`` leave the task; a final per-query ranking merges the candidates. No
question-chunk pair is ever materialised as a row.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.text import (
    HEADING_PREFIX,
    file_name,
    normalise_line_breaks,
    short_sha256,
    strip_unicode,
)
from ledgerline.schemas import EMBEDDING_DIM

INTRODUCTION = "Introduction"
DEFAULT_K = 4
# Rows per block of the blocked search. Every index row is copied once per query block
# and every query once per index block, so large blocks keep the copies few. A task holds
# the vectors of one query block (8192 x 1536 floats, 48 MiB), reads the index block as it
# comes and compares slices of both (1024 x 1024 doubles, 8 MiB).
QUERY_BLOCK_ROWS = 8192
INDEX_BLOCK_ROWS = 16384
SLICE_ROWS = 1024
# Texts that are encoded at a time (512 x 1536 doubles, 6 MiB).
ENCODE_ROWS = 512
SCORE_PLACES = 6
# Score, in units of the last kept place, of a pair that must not be returned.
_NO_PAIR = -2 * 10**SCORE_PLACES


# --------------------------------------------------------------------------- documents


def markdown_docs(files: DataFrame, path_col: str = "path", text_col: str = "text") -> DataFrame:
    """Files whose path ends in ``.md`` (case-sensitive) as ``(source, text)``; text untouched."""
    return files.filter(F.col(path_col).endswith(".md")).select(
        file_name(F.col(path_col)).alias("source"), F.col(text_col).alias("text")
    )


def _section_of(piece: Column) -> Column:
    heading = F.regexp_extract(piece, "^## ([^\n]*)", 1)
    return F.when(piece.startswith(HEADING_PREFIX), strip_unicode(heading)).otherwise(F.lit(INTRODUCTION))


def chunk_markdown(docs: DataFrame) -> DataFrame:
    """One row per level-2 section: ``source, chunk_pos, section, content``.

    Line breaks are normalised, the text is split before every line starting with
    ``'## '``, each piece keeps its heading line, is stripped of Unicode white space
    and dropped when empty; ``chunk_pos`` numbers the kept pieces of a file from 0.
    """
    pieces = F.split(normalise_line_breaks(F.col("text")), "\n(?=## )")
    sections = F.transform(
        pieces, lambda p: F.struct(_section_of(p).alias("section"), strip_unicode(p).alias("content"))
    )
    kept = F.filter(sections, lambda s: s["content"] != F.lit(""))
    exploded = docs.select("source", F.posexplode(kept).alias("chunk_pos", "chunk"))
    return exploded.select(
        "source",
        F.col("chunk_pos").cast("int").alias("chunk_pos"),
        F.col("chunk.section").alias("section"),
        F.col("chunk.content").alias("content"),
    )


def chunk_ids(chunks: DataFrame) -> DataFrame:
    """Add ``chunk_id``: 16 hex digits of SHA-256 of ``source::section``; the n-th repeat
    of a heading in a file hashes ``source::section::n``. Content never enters the id."""
    occurrence = F.row_number().over(Window.partitionBy("source", "section").orderBy("chunk_pos"))
    base = F.concat_ws("::", F.col("source"), F.col("section"))
    key = F.when(occurrence == 1, base).otherwise(F.concat_ws("::", base, occurrence.cast("string")))
    return chunks.select(short_sha256(key).alias("chunk_id"), "source", "chunk_pos", "section", "content")


def repeated_sections(chunks: DataFrame) -> DataFrame:
    """``(source, section)`` pairs with two or more chunks, with the id they would share."""
    return (
        chunks.groupBy("source", "section")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") >= 2)
        .withColumn("plain_id", short_sha256(F.concat_ws("::", F.col("source"), F.col("section"))))
    )


# --------------------------------------------------------------------------- embeddings

# The default encoder is lexical feature hashing: lower-cased letter-and-digit tokens
# counted in ``dim`` buckets chosen by the first 8 hex digits of their MD5, then scaled
# to unit length. Any batch encoder (texts in, vectors out) can replace it.
TOKEN_SPLIT = "[^\\p{L}\\p{N}]+"


def token_buckets(text: Column, dim: int = EMBEDDING_DIM) -> Column:
    tokens = F.filter(F.split(F.lower(text), TOKEN_SPLIT), lambda t: t != F.lit(""))
    return F.transform(
        tokens, lambda t: F.pmod(F.conv(F.substring(F.md5(t), 1, 8), 16, 10).cast("long"), F.lit(dim)).cast("int")
    )


def _bucket_counts(buckets: pa.Array, dim: int) -> np.ndarray:
    """Unit-length bucket counts, one row per list of buckets."""
    sizes = np.diff(buckets.offsets.to_numpy())
    cells = np.repeat(np.arange(len(sizes)), sizes) * dim + buckets.flatten().to_numpy(zero_copy_only=False)
    counts = np.bincount(cells, minlength=len(sizes) * dim).reshape(-1, dim).astype(np.float64)
    norms = np.sqrt((counts * counts).sum(axis=1, keepdims=True))
    return (counts / np.where(norms > 0, norms, 1)).astype(np.float32)


def _encoded(texts: pa.Array, encoder: Callable[[list[str]], list], dim: int) -> np.ndarray:
    vectors = [np.asarray(v, dtype=np.float32) for v in encoder(["" if t is None else t for t in texts.to_pylist()])]
    for v in vectors:
        if v.shape != (dim,):
            raise ValueError(f"encoder returned a vector of shape {v.shape}, expected ({dim},)")
    return np.stack(vectors)


def embed_text(
    df: DataFrame,
    col: str,
    encoder: Callable[[list[str]], list] | None = None,
    dim: int = EMBEDDING_DIM,
    out: str = "embedding",
) -> DataFrame:
    """Add one ``dim``-value vector per text, from ``encoder`` or the hashing encoder.

    The encoder runs on the executors, on ``ENCODE_ROWS`` texts at a time, so a task never holds
    the vectors of more; chunks and questions must use the same one.
    """
    source = F.col(col) if encoder else token_buckets(F.coalesce(F.col(col), F.lit("")), dim)
    kept = [f for f in df.schema.fields if f.name != out]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, ENCODE_ROWS):
                part = batch.slice(lo, ENCODE_ROWS)
                vectors = _encoded(part.column(len(kept)), encoder, dim) if encoder else _bucket_counts(part.column(len(kept)), dim)
                lists = pa.ListArray.from_arrays(np.arange(0, vectors.size + 1, dim, dtype=np.int32), vectors.ravel())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], lists], names=[*part.schema.names[:-1], out])

    schema = T.StructType([*kept, T.StructField(out, T.ArrayType(T.FloatType()))])
    return df.select(*(F.col(f"`{f.name}`") for f in kept), source.alias("_source")).mapInArrow(encode, schema)


# --------------------------------------------------------------------------- index checks


def nonzero(vec: Column) -> Column:
    """True when the vector has a non-zero value."""
    return F.coalesce(F.exists(vec, lambda x: x != F.lit(0.0)), F.lit(False))


def index_summary(index: DataFrame) -> DataFrame:
    """Chunk count and the distinct sources sorted by code point."""
    return index.agg(
        F.count(F.lit(1)).alias("chunks"), F.sort_array(F.collect_set("source")).alias("sources")
    )


def index_health(index: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Sizes, zero vectors, duplicate ids and duplicate content of an index, with a verdict."""
    rows = index.agg(
        F.count(F.lit(1)).alias("chunks"),
        F.count_if(F.col("embedding").isNull() | (F.size("embedding") != dim)).alias("wrong_size"),
        F.count_if(F.col("embedding").isNotNull() & ~nonzero(F.col("embedding"))).alias("zero_vectors"),
    )
    dup_ids = (
        index.groupBy("chunk_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(F.count(F.lit(1))).scalar()
    )
    # Contents are grouped by their SHA-256 and length, so the shuffle carries 70 bytes
    # per chunk instead of the text itself.
    dup_content = (
        index.groupBy(F.sha2(F.col("content"), 256), F.length("content"))
        .agg(F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
        .select(F.coalesce(F.sum("n"), F.lit(0)))
        .scalar()
    )
    out = rows.select(
        "chunks",
        "wrong_size",
        "zero_vectors",
        dup_ids.cast("long").alias("duplicate_ids"),
        dup_content.cast("long").alias("duplicate_content"),
    )
    return out.withColumn(
        "valid", (F.col("wrong_size") == 0) & (F.col("duplicate_ids") == 0) & (F.col("chunks") > 0)
    )


# --------------------------------------------------------------------------- search

_CANDIDATES = "qid long, cid long, score double"


def _top_k_rows(keys: np.ndarray, k: int) -> np.ndarray:
    """Column indices of the ``k`` largest keys of each row, largest first."""
    if keys.shape[1] > k:
        part = np.argpartition(-keys, k - 1, axis=1)[:, :k]
    else:
        part = np.tile(np.arange(keys.shape[1]), (keys.shape[0], 1))
    picked = np.take_along_axis(keys, part, axis=1)
    order = np.argsort(-picked, axis=1, kind="stable")
    return np.take_along_axis(part, order, axis=1)


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    if pc.count_distinct(pc.list_value_length(vectors)).as_py() > 1:
        raise ValueError("vectors of different lengths can't be compared")
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


class _Best:
    """The best ``k`` index rows so far of each query in a block (score, then smaller id).

    Index rows must come in id order, so that of equal rounded scores the earlier one has the
    smaller id. Both sides are compared in slices: only the queries' own vectors stay in memory.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, exclude_self: bool, slice_rows: int):
        self.ids, self.vectors, self.k, self.exclude_self, self.slice_rows = ids, vectors, k, exclude_self, slice_rows
        self.keys = np.full((len(ids), k), _NO_PAIR, dtype=np.int64)
        self.found, self.scores = np.zeros((len(ids), k), dtype=np.int64), np.zeros((len(ids), k))

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        for lo in range(0, len(ids), self.slice_rows):
            some, unit = ids[lo : lo + self.slice_rows], _unit(vectors[lo : lo + self.slice_rows]).T
            for at in range(0, len(self.ids), self.slice_rows):
                rows = slice(at, at + self.slice_rows)
                sims = _unit(self.vectors[rows]) @ unit
                keys = np.rint(sims * 10**SCORE_PLACES).astype(np.int64)
                if self.exclude_self:
                    keys[self.ids[rows, None] == some[None, :]] = _NO_PAIR
                keys = np.concatenate([self.keys[rows], keys], axis=1)
                top = _top_k_rows(keys * keys.shape[1] - np.arange(keys.shape[1]), self.k)
                take = lambda old, new: np.take_along_axis(np.concatenate([old, new], axis=1), top, axis=1)
                self.found[rows] = take(self.found[rows], np.broadcast_to(some, sims.shape))
                self.scores[rows] = take(self.scores[rows], sims)
                self.keys[rows] = np.take_along_axis(keys, top, axis=1)

    def batch(self) -> pa.RecordBatch:
        keep = self.keys > _NO_PAIR
        owner = np.broadcast_to(self.ids[:, None], keep.shape)
        return pa.RecordBatch.from_pydict({"qid": owner[keep], "cid": self.found[keep], "score": self.scores[keep]})


def score_blocks(queries: DataFrame, index: DataFrame, block: list[str], k: int, exclude_self: bool = False, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """``qid, cid, score``: each query's best ``k`` of the index rows in its block.

    ``queries (qid, vec)`` and ``index (cid, vec)`` both have the ``block`` columns. A task reads
    the queries of a block first and then the index row by row, which it never holds as a whole.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, best, ids, vectors = None, None, [], []
        for batch in batches:
            names = list(zip(*(batch.column(c).to_pylist() for c in [*block, "_indexed"]), strict=True))
            starts = [i for i in range(len(names)) if i == 0 or names[i] != names[i - 1]]
            for lo, hi in zip(starts, [*starts[1:], len(names)], strict=True):
                part, (*name, indexed) = batch.slice(lo, hi - lo), names[lo]
                if name != now:
                    if best:
                        yield best.batch()
                    now, best, ids, vectors = name, None, [], []
                if not indexed:
                    ids.append(part.column("_id").to_numpy())
                    # A copy, as the view would keep the whole batch in memory.
                    vectors.append(_matrix(part.column("_vec")).copy())
                    continue
                if ids:
                    best = _Best(np.concatenate(ids), np.concatenate(vectors), k, exclude_self, slice_rows)
                    ids, vectors = [], []
                if best:
                    best.add(part.column("_id").to_numpy(), _matrix(part.column("_vec")))
        if best:
            yield best.batch()

    side = lambda rows, key, indexed: rows.select(*block, F.lit(indexed).alias("_indexed"), F.col(key).cast("long").alias("_id"), F.col("vec").alias("_vec"))
    both = side(queries, "qid", False).unionByName(side(index, "cid", True))
    return both.repartition(*block).sortWithinPartitions(*block, "_indexed", "_id").mapInArrow(score, _CANDIDATES)


def _blocks(n: int, rows_per_block: int) -> int:
    return max(1, math.ceil(n / rows_per_block))


def blocked_top_k(
    queries: DataFrame,
    index: DataFrame,
    k: int = DEFAULT_K,
    exclude_self: bool = False,
    query_block_rows: int = QUERY_BLOCK_ROWS,
    index_block_rows: int = INDEX_BLOCK_ROWS,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Exact cosine top-``k`` of ``index (cid, vec)`` for every ``queries (qid, vec)`` row.

    Returns ``qid, cid, score, rank`` with scores rounded to 6 places and ties broken by
    the smaller ``cid``. Zero vectors must already be removed. Each query block meets
    each index block once; the block counts come from the two row counts.
    """
    nq = _blocks(queries.count(), query_block_rows)
    nc = _blocks(index.count(), index_block_rows)
    block = lambda key, n: F.pmod(F.xxhash64(key), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    q = queries.select("qid", "vec", block("qid", nq).alias("qb"), every(nc).alias("cb"))
    c = index.select("cid", "vec", block("cid", nc).alias("cb"), every(nq).alias("qb"))
    rounded = score_blocks(q, c, ["qb", "cb"], k, exclude_self, slice_rows).withColumn("score", F.round("score", SCORE_PLACES))
    order = Window.partitionBy("qid").orderBy(F.desc("score"), F.asc("cid"))
    return rounded.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= k)


def scorable(df: DataFrame, vec: str = "embedding") -> DataFrame:
    """Rows with a non-null, non-zero vector."""
    return df.filter(F.col(vec).isNotNull() & nonzero(F.col(vec)))


def search_index(index: DataFrame, questions: DataFrame, k: int = DEFAULT_K, top_k=blocked_top_k) -> DataFrame:
    """The ``k`` nearest index chunks of each question: ``question_id, rank, id, chunk_id,
    source, section, content, score``. An index with nothing to score is an error."""
    chunks = scorable(index)
    if chunks.limit(1).count() == 0:
        raise ValueError("the vector index is empty: nothing can be searched")
    asked = scorable(questions).select(F.col("question_id").alias("qid"), F.col("embedding").alias("vec"))
    hits = top_k(asked, chunks.select(F.col("id").alias("cid"), F.col("embedding").alias("vec")), k)
    payload = index.select(F.col("id").alias("cid"), "id", "chunk_id", "source", "section", "content")
    return hits.join(payload, "cid").select(
        F.col("qid").alias("question_id"), "rank", "id", "chunk_id", "source", "section", "content", "score"
    )


def chunk_neighbours(index: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """For every scorable chunk its ``k`` nearest other chunks by cosine similarity."""
    chunks = scorable(index).select(F.col("id").alias("cid"), F.col("embedding").alias("vec"), "chunk_id")
    hits = blocked_top_k(chunks.select(F.col("cid").alias("qid"), "vec"), chunks.select("cid", "vec"), k, exclude_self=True)
    names = chunks.select("cid", F.col("chunk_id").alias("neighbour_chunk_id"))
    return hits.join(names, "cid").select(
        F.col("qid").alias("id"), "rank", F.col("cid").alias("neighbour_id"), "neighbour_chunk_id", "score"
    )


def latest_questions(question_log: DataFrame) -> DataFrame:
    """One row per question id (logged copies are identical)."""
    return question_log.dropDuplicates(["question_id"])



def vector_top_k(index: DataFrame, queries: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Exact cosine top-``k`` of ``index (id, embedding)`` for ``queries (query_id, embedding)``.

    Zero vectors are left out on both sides; ``score`` is the cosine similarity rounded
    to 6 places, ties broken by the smaller id.
    """
    hits = blocked_top_k(
        scorable(queries).select(F.col("query_id").alias("qid"), F.col("embedding").alias("vec")),
        scorable(index).select(F.col("id").alias("cid"), F.col("embedding").alias("vec")),
        k,
    )
    return hits.select(F.col("qid").alias("query_id"), "rank", F.col("cid").alias("id"), "score")


def search_text(index: DataFrame, questions: DataFrame, k: int = DEFAULT_K, encoder=None) -> DataFrame:
    """Embed each question's text with the index's encoder, then return its ``k`` nearest
    chunks (``question_id, rank, id, chunk_id, source, section, content, score``)."""
    embedded = embed_text(questions.select("question_id", "question"), "question", encoder)
    return search_index(index, embedded, k)


def search_reports(chunks: DataFrame, questions: DataFrame, k: int = DEFAULT_K, encoder=None) -> DataFrame:
    """The ``k`` chunks (chunk_id, source, section, content) nearest to the text of each question.

    One encoder serves both sides. Chunks are numbered by their hexadecimal ids, so equal
    scores go to the smaller id. No chunk at all is an error.
    """
    number = (F.conv("chunk_id", 16, 10).cast("decimal(20,0)") - F.lit(Decimal(2**63))).cast("long")
    return search_text(embed_text(chunks.withColumn("id", number), "content", encoder), questions, k, encoder).drop("id")
