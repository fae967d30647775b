"""Shared by the corpus operators: word hashing, Arrow batches of texts, stored tables, samples."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import new_work_dir


class WordHashes(dict):
    """Maps each word (bytes) to a 64-bit number, computed once per distinct word.

    The map forgets everything when it holds ``limit`` words, so its memory is bounded
    however many distinct words a corpus has. Subclasses override ``code``.
    """

    limit = 300_000

    def code(self, word: bytes) -> int:
        return xxhash.xxh64_intdigest(word)

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = self.code(word)
        return value

    def array(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8 bytes; null becomes an empty text."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def stored(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def id_remainder(doc_id: str, divisor: int) -> Column:
    """crc32 of the id's decimal text, modulo ``divisor``: a stable split into folds."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % divisor


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, keep: Column, limit: int) -> DataFrame:
    """(doc_id, text, label) of at most ``limit`` labelled documents, picked by hashed id.

    Repeated label rows count once (the largest label). The broadcast side holds at most
    ``limit`` rows.
    """
    picked = (
        labels.where(keep & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
