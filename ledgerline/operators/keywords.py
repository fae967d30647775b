"""Word search over index chunks, scored by BM25.

Each chunk keeps its distinct words with their weight in a score. Questions and chunks are
compared block by block: a task inverts one block of chunks, adds up the weights of the words
that each question shares with them, and passes on the best chunks of each question only.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SATURATION = 1.2
LENGTH_SHARE = 0.75
# Rows per block of questions and of chunks. A task scores a slice of its questions at a time
# (256 x 4096 doubles, 8 MiB).
BLOCK_ROWS = 4096
SLICE_ROWS = 256
SCORE_PLACES = 6


def text_words(text: Column) -> Column:
    """The maximal runs of letters, marks and digits in ``text``, lower-cased."""
    return F.filter(F.split(F.lower(text), "[^\\p{L}\\p{M}\\p{Nd}]+"), lambda w: w != F.lit(""))


def word_index(chunks: DataFrame, text: str = "content") -> DataFrame:
    """``id, words, weights``: the distinct words of every chunk and what each adds to a score.

    A rare word weighs more than a common one, a repeated word less than in proportion, and a
    word in a long chunk less than in a short one.
    """
    split = chunks.select("id", text_words(F.coalesce(F.col(text), F.lit(""))).alias("all"))
    totals = split.agg(F.count(F.lit(1)).alias("chunks"), F.avg(F.size("all")).alias("mean_length"))
    counted = split.select("id", F.size("all").alias("length"), F.explode("all").alias("word")).groupBy("id", "length", "word").agg(F.count(F.lit(1)).alias("f"))
    spread = counted.groupBy("word").agg(F.count(F.lit(1)).alias("d"))
    rarity = F.log1p((F.col("chunks") - F.col("d") + 0.5) / (F.col("d") + 0.5))
    damped = F.col("f") + SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.col("mean_length"))
    weighted = counted.join(spread, "word").join(F.broadcast(totals)).withColumn("weight", rarity * (SATURATION + 1) * F.col("f") / damped)
    pairs = weighted.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("word", "weight"))).alias("pairs"))
    return pairs.select("id", F.col("pairs.word").alias("words"), F.col("pairs.weight").alias("weights"))


def _best(k: int):
    def score(asked: pd.DataFrame, chunks: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or chunks.empty:
            return pd.DataFrame({"key": [], "id": [], "score": []}).astype({"key": "int64", "id": "int64", "score": "float64"})
        chunks = chunks.sort_values("id")
        ids, keys = chunks["id"].to_numpy(np.int64), asked["key"].to_numpy(np.int64)
        used = {word for words in asked["words"] for word in words}
        places: dict[str, tuple[list[int], list[float]]] = {}
        for column, (words, weights) in enumerate(zip(chunks["words"], chunks["weights"], strict=True)):
            for word, weight in zip(words, weights, strict=True):
                if word in used:
                    found = places.setdefault(word, ([], []))
                    found[0].append(column)
                    found[1].append(weight)
        return pd.concat([best(keys[lo : lo + SLICE_ROWS], asked["words"].iloc[lo : lo + SLICE_ROWS], ids, places) for lo in range(0, len(keys), SLICE_ROWS)])

    def best(keys: np.ndarray, asked: pd.Series, ids: np.ndarray, places: dict[str, tuple[list[int], list[float]]]) -> pd.DataFrame:
        wanted: dict[str, list[int]] = {}
        for row, words in enumerate(asked):
            for word in words:
                if word in places:
                    wanted.setdefault(word, []).append(row)
        scores = np.zeros((len(keys), len(ids)))
        for word, rows in sorted(wanted.items()):
            columns, weights = places[word]
            scores[np.ix_(rows, columns)] += weights
        rounded = np.round(scores, SCORE_PLACES)
        # Chunks are in id order and the sort is stable, so equal scores go to the smaller id.
        top = np.argsort(-rounded, axis=1, kind="stable")[:, :k]
        row = np.repeat(np.arange(len(keys)), top.shape[1])
        column = top.ravel()
        hit = scores[row, column] > 0
        return pd.DataFrame({"key": keys[row[hit]], "id": ids[column[hit]], "score": rounded[row[hit], column[hit]]})

    return score


def keyword_search(chunks: DataFrame, questions: DataFrame, k: int = 4, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` chunks that share the most telling words with each question:
    ``question_id, rank, id, chunk_id, source, section, score``.

    Chunks that share no word never appear. Questions with the same distinct words are searched once.
    """
    asked = questions.select("question_id", F.sort_array(F.array_distinct(text_words(F.col("question")))).alias("words")).where(F.size("words") > 0)
    keyed = asked.withColumn("key", F.xxhash64("words"))
    distinct = keyed.groupBy("key").agg(F.first("words").alias("words"))
    index = word_index(chunks)
    asked_blocks, index_blocks = (max(1, -(-df.count() // block_rows)) for df in (distinct, chunks))
    block = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = distinct.select("key", "words", block("key", asked_blocks).alias("a"), every(index_blocks).alias("b"))
    right = index.select("id", "words", "weights", block("id", index_blocks).alias("b"), every(asked_blocks).alias("a"))
    found = left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInPandas(_best(k), "key long, id long, score double")
    best = Window.partitionBy("key").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    named = ranked.join(chunks.select("id", "chunk_id", "source", "section"), "id")
    return keyed.select("question_id", "key").join(named, "key").select("question_id", "rank", "id", "chunk_id", "source", "section", "score")
