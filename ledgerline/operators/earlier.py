"""Exact search for the most similar earlier vector, over cells that can be ruled out.

Vectors lie in cells around fitted centres, and within a cell in rings by their angle to the
centre. The angles between a vector and a centre bound its similarity to everything in
a ring. A first pass scores the two most promising rings that hold something earlier; a second
one scores only rings whose bound is above what the first found. So a question like an old
one is compared with a few rings, and only one unlike all others with many.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.retrieval import SCORE_PLACES
from ledgerline.sources.lake import stored

#: The centres are fitted on about this many vectors, however many there are.
SAMPLE_ROWS = 20_000
RINGS = 16
WIDTH = math.pi / RINGS
FIRST_RINGS = 2
#: Most rows of either side that one task compares at a time, on average.
BLOCK_ROWS = 2_000
#: Rows whose distances to all rings are held in memory at once.
SLICE_ROWS = 256
#: Room for rounding in a bound.
SLACK = 1e-6
PLACED_SCHEMA = "id long, at timestamp, vec array<float>, ring int"


def _unit(vectors: pd.Series) -> np.ndarray:
    v = np.stack(vectors.to_numpy()).astype(np.float64)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def fit_centres(vectors: DataFrame, sample_rows: int = SAMPLE_ROWS, seed: int = 17) -> np.ndarray:
    """Unit-length centres for ``vectors (id, vec)``, twice the root of the sampled rows. At least one row is needed."""
    share = min(1.0, sample_rows / vectors.count())
    sample = vectors.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < math.ceil(share * 1_000_000))
    unit = Normalizer(inputCol="raw", outputCol="features", p=2.0).transform(sample.select(array_to_vector("vec").alias("raw")))
    cells = max(2, round(2 * math.sqrt(sample.count())))
    # The solver by rows also copes with fewer distinct vectors than cells.
    centres = np.array(KMeans(k=cells, seed=seed, solver="row").fit(unit).clusterCenters())
    return centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)


def place(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    """``vectors (id, at, vec)`` with the number of their ring; the rings of a cell are numbered in a row."""
    @F.pandas_udf("int")
    def ring(vecs: pd.Series) -> pd.Series:
        cosines = _unit(vecs) @ centres.T
        angle = np.arccos(np.clip(cosines.max(axis=1), -1, 1))
        return pd.Series(cosines.argmax(axis=1) * RINGS + np.minimum(angle / WIDTH, RINGS - 1).astype(int))

    return vectors.select("id", "at", "vec", ring("vec").alias("ring"))


def _promising(centres: np.ndarray, rings: np.ndarray, oldest: np.ndarray, again: bool):
    """Chooses the rings to score for a vector: the first few, or ``again`` all others that may hold a better one."""
    cell, low = rings // RINGS, rings % RINGS * WIDTH

    @F.pandas_udf("array<int>")
    def choose(vecs: pd.Series, at: pd.Series, best: pd.Series) -> pd.Series:
        chosen = []
        for i in range(0, len(vecs), SLICE_ROWS):
            part = slice(i, i + SLICE_ROWS)
            angle = np.arccos(np.clip(_unit(vecs[part]) @ centres.T, -1, 1))[:, cell]
            earlier = oldest < at[part].to_numpy()[:, None]
            expected = np.where(earlier, np.cos(angle) * np.cos(low + WIDTH / 2), -np.inf)
            first = np.zeros_like(earlier)
            np.put_along_axis(first, np.argsort(-expected, axis=1, kind="stable")[:, :FIRST_RINGS], True, axis=1)
            gap = np.maximum(np.maximum(low - angle, angle - low - WIDTH), 0)
            wanted = ~first & (np.cos(gap) + SLACK > best[part].to_numpy()[:, None]) if again else first
            chosen.extend(rings[row] for row in wanted & earlier)
        return pd.Series(chosen)

    return choose


def _best_in_block(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
    """The most similar earlier row of ``held`` for each row of ``asked`` that has one."""
    if asked.empty or held.empty:
        return pd.DataFrame({"id": [], "earlier_id": [], "score": []})
    cosines = np.where(held["held_at"].to_numpy() < asked["asked_at"].to_numpy()[:, None], _unit(asked["asked_vec"]) @ _unit(held["held_vec"]).T, -np.inf)
    best = cosines.argmax(axis=1)
    found = pd.DataFrame({"id": asked["asked_id"], "earlier_id": held["held_id"].to_numpy()[best], "score": cosines.max(axis=1)})
    return found[found["score"] > -np.inf]


def _score(wanted: DataFrame, asked: DataFrame, held: DataFrame) -> DataFrame:
    """The best earlier row for each ``wanted (id, ring)``, compared in blocks of both sides so that no ring is one task."""
    blocks = lambda df, name: df.groupBy("ring").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias(name))
    sizes = F.broadcast(blocks(wanted, "asked_blocks").join(blocks(held, "held_blocks"), "ring"))

    def deal(df: DataFrame, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.col(f"{own}_blocks")).cast("int").alias(own)
        copies = F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)).alias(other)
        values = F.col("id").alias(f"{own}_id"), F.unix_micros("at").alias(f"{own}_at"), F.col("vec").alias(f"{own}_vec")
        return df.join(sizes, "ring").select(F.col("ring").alias("ring"), block, copies, *values)

    keys = ["ring", "asked", "held"]
    left = deal(wanted.join(asked.select("id", "at", "vec"), "id"), "asked", "held").groupBy(*keys)
    return left.cogroup(deal(held, "held", "asked").groupBy(*keys)).applyInPandas(_best_in_block, "id long, earlier_id long, score double")


def nearest_earlier(asked: DataFrame, held: DataFrame, centres: np.ndarray) -> DataFrame:
    """``id, earlier_id, score`` for every row of ``asked (id, at, vec)``: the row of ``held`` with the highest cosine among those with an earlier ``at``.

    ``held`` comes from ``place`` with the same ``centres``. Ids are unique on either side. Both results are null where nothing is earlier.
    """
    oldest = held.groupBy("ring").agg(F.min(F.unix_micros("at"))).collect()  # a row for each ring, whose number is bounded
    rings, since = np.array(oldest, np.int64).reshape(-1, 2).T
    want = lambda df, again: stored(df.select("id", F.explode(_promising(centres, rings, since, again)("vec", F.unix_micros("at"), "best")).alias("ring")), "rings")
    first = stored(_score(want(asked.withColumn("best", F.lit(-2.0)), False), asked, held), "first-rings")
    so_far = first.groupBy("id").agg(F.max("score").alias("best"))
    rest = _score(want(asked.join(so_far, "id"), True), asked, held)
    best = first.unionByName(rest).groupBy("id").agg(F.max_by("earlier_id", "score").alias("earlier_id"), F.round(F.max("score"), SCORE_PLACES).alias("score"))
    return asked.select("id").join(best, "id", "left")
