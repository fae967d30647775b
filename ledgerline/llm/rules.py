"""Quality rules: plain limits, and robust outliers among texts of the same language and source.

Each text gets a vector of transformed statistics. For every group the operator finds the
three quarters of its texts whose covariance is smallest (the minimum covariance
determinant), by repeated concentration steps over all rows. The fewer texts a group has, the
more its estimate leans on those of its language and of all texts. Texts go when their
Mahalanobis distance is beyond what all but a stated share of clean texts would show.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import WordHashes, stored, utf8

WINDOW = 8
FEWEST_WORDS = 20
SYMBOLS = b"#*$%&|<>"
#: Units that the shortest judged texts count in each dimension: one text, 20 words, their 100
#: characters, ten lines, and ten runs of repeated words.
UNITS = (1, 20, 100, 10, 10)
#: Smallest spread per dimension: the root of a share of n units varies by 0.5 / sqrt(n) by chance, and
#: so does the log of a mean of n word lengths. Smaller differences say nothing about quality.
FLOORS = tuple(0.5 / n**0.5 for n in UNITS)
#: Share of clean texts that may be rejected as outliers.
FALSE_REJECTIONS = 0.001
DIMENSIONS = len(FLOORS)
#: How many texts of its own a group needs to count as much as the wider group around it.
PRIOR = 50
#: Rows of one group meet its estimates in so many places, so a group of any size spreads over tasks.
SHARDS = 256
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(codes: np.ndarray, size: int = WINDOW) -> int:
    """How many words lie in a run of ``size`` words that the text holds twice or more."""
    if len(codes) <= size:
        return 0
    windows = np.zeros(len(codes) - size + 1, np.uint64)
    for i in range(size):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + len(windows)]
    _, back, n = np.unique(windows, return_inverse=True, return_counts=True)
    edges = np.zeros(len(codes) + 1, np.int64)
    twice = np.flatnonzero(n[back] > 1)
    edges[twice] += 1
    edges[twice + size] -= 1
    return int((edges.cumsum() > 0).sum())


def _statistics(text: bytes, hashes: WordHashes) -> tuple[int, ...]:
    words = text.split()
    n = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    chars = int(n.sum() - n[128:192].sum() - n[9:14].sum() - n[32])
    lines = [x for x in text.split(b"\n") if x.strip()]
    return len(words), chars, int(n[list(SYMBOLS)].sum()), len(lines) - len(set(lines)), repeated_words(hashes.array(words)), len(lines)


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the counts of each whole text; null counts as empty."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for b in batches:
            got = np.array([_statistics(t, hashes) for t in utf8(b.column("text"))], np.int64).reshape(-1, 6)
            yield pa.RecordBatch.from_arrays([*(b.column(c) for c in ("doc_id", "lang", "source")), *map(pa.array, got.T)], ["doc_id", "lang", "source", *_COUNTS, "n_lines"])

    return docs.select("doc_id", "lang", "source", "text").mapInArrow(count, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in (*_COUNTS, "n_lines")))


def _vector() -> list[Column]:
    """Length, word length, and the square roots of three shares."""
    share = lambda a, b: F.sqrt(F.col(a) / F.greatest(F.col(b), F.lit(1)))
    return [F.log1p("n_words"), F.log(F.col("word_chars") / F.greatest(F.col("n_words"), F.lit(1)) + 1), share("n_symbols", "word_chars"), share("n_dup_lines", "n_lines"), share("n_repeat_words", "n_words")]


def chi_square(share: float, freedom: int) -> float:
    """The value that a chi-square variable stays below with probability ``share`` (Wilson-Hilferty)."""
    c = 2 / (9 * freedom)
    return freedom * (1 - c + NormalDist().inv_cdf(share) * c**0.5) ** 3


def _distance() -> Column:
    """Squared Mahalanobis distance of x from the centre, under the inverse covariance."""
    gap = [F.col("x")[i] - F.col("centre")[i] for i in range(DIMENSIONS)]
    return sum(F.col("inverse")[i * DIMENSIONS + j] * gap[i] * gap[j] for i in range(DIMENSIONS) for j in range(DIMENSIONS))


def _solve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centre, covariance and its inverse of each group, from sums of the values and their products."""
    for f in frames:
        rows = []
        for r in f.itertuples(index=False):
            centre = np.array(r.sums) / r.n
            spread = np.array(r.products).reshape(DIMENSIONS, DIMENSIONS) / r.n - np.outer(centre, centre) + np.diag(np.square(FLOORS))
            rows.append((r.grp, r.n, centre.tolist(), spread.ravel().tolist(), np.linalg.inv(spread).ravel().tolist()))
        yield pd.DataFrame(rows, columns=["grp", "core", "centre", "spread", "inverse"])


def _join_group(rows: DataFrame, estimates: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` (grp, shard, ...) with the single row of ``estimates`` for their group."""
    copies = estimates.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(SHARDS - 1))))
    return rows.join(copies, ["grp", "shard"], how)


def robust_cores(points: DataFrame, steps: int = 3, core: float = 0.75) -> DataFrame:
    """(grp, core, centre, spread) of the tightest ``core`` share of each group's points.

    ``points`` has grp, shard (0 to ``SHARDS`` - 1, spread evenly) and the vector x.

    Starts from the medians and moves by concentration steps: each keeps the nearest
    share under the last estimate and estimates anew. Every step reads all points and
    only sums are shuffled. ``spread`` is the core's covariance, widened where the median
    distance of all points is larger than it would be for normally spread ones.
    """
    spark, d = points.sparkSession, DIMENSIONS
    middle = points.groupBy("grp").agg(*(F.percentile_approx(F.col("x")[i], [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in range(d)))
    scale = [F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, 2) + FLOORS[i] ** 2 for i in range(d)]
    state = middle.select("grp", F.array(*(F.col(f"q{i}")[1] for i in range(d))).alias("centre"), F.array(*((1 / scale[i] if i == j else F.lit(0.0)) for i in range(d) for j in range(d))).alias("inverse"))
    for _ in range(steps):
        far = _join_group(points, state).select("grp", "shard", "x", _distance().alias("d2"))
        near = far.groupBy("grp").agg(F.percentile_approx("d2", core, 1000).alias("limit"))
        sums = _join_group(far, near).where("d2 <= limit").groupBy("grp").agg(
            F.count(F.lit(1)).alias("n"), F.array(*(F.sum(F.col("x")[i]) for i in range(d))).alias("sums"),
            F.array(*(F.sum(F.col("x")[i] * F.col("x")[j]) for i in range(d) for j in range(d))).alias("products"))
        state = stored(spark, sums.mapInPandas(_solve, "grp string, core long, centre array<double>, spread array<double>, inverse array<double>"), "cores")
    typical = _join_group(points, state).groupBy("grp").agg(F.percentile_approx(_distance(), 0.5, 1000).alias("typical"))
    wider = F.greatest(F.col("typical") / chi_square(0.5, d), F.lit(1.0))
    return state.join(typical, "grp").select("grp", "core", "centre", F.transform("spread", lambda s: s * wider).alias("spread"))


def _group(*names: Column | str) -> Column:
    """The name of a group of texts: of all, of a language, or of a language and source."""
    return F.to_json(F.array(*names).cast("array<string>"))


def _mix(n: int, own: tuple[np.ndarray, np.ndarray], wider: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Centre and covariance of a mixture in which an estimate from ``n`` texts has the share n / (n + ``PRIOR``)."""
    share, gap = n / (n + PRIOR), own[0] - wider[0]
    return wider[0] + share * gap, share * own[1] + (1 - share) * wider[1] + share * (1 - share) * np.outer(gap, gap)


def blended_cores(cores: DataFrame) -> DataFrame:
    """(grp, centre, inverse) of each language and source, from the ``cores`` of all three kinds of group.

    A group's own estimate is mixed with that of its language, and that one with all texts',
    by weights that change smoothly with the number of texts. The gap between the centres
    widens the mixture, so a small group of another kind keeps its typical texts.
    """
    names = F.from_json("grp", "array<string>")
    every = cores.where(F.size(names) == 0).first()
    languages = cores.where(F.size(names) == 1).select("grp", *(F.col(c).alias(f"wider_{c}") for c in ("core", "centre", "spread")))
    own = cores.where(F.size(names) == 2).select(F.col("grp").alias("own"), F.pmod(F.xxhash64("grp"), F.lit(SHARDS)).cast("int").alias("shard"), _group(names[0]).alias("grp"), "core", "centre", "spread")
    moments = lambda centre, spread: (np.array(centre), np.array(spread).reshape(DIMENSIONS, DIMENSIONS))

    def mix(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            rows = []
            for r in f.itertuples(index=False):
                language = _mix(r.wider_core, moments(r.wider_centre, r.wider_spread), moments(every["centre"], every["spread"]))
                centre, spread = _mix(r.core, moments(r.centre, r.spread), language)
                rows.append((r.own, centre.tolist(), np.linalg.inv(spread).ravel().tolist()))
            yield pd.DataFrame(rows, columns=["grp", "centre", "inverse"])

    return _join_group(own, languages).mapInPandas(mix, "grp string, centre array<double>, inverse array<double>")


def judge_quality(docs: DataFrame, false_rejections: float = FALSE_REJECTIONS) -> DataFrame:
    """doc_id, the counts, ``base_failed`` and ``kept`` for every row of ``docs``.

    A text fails the plain limits with fewer than 20 words or over 30 % of its words in
    repeated runs. Others are compared with the texts of their language and source, and the
    fewer those are, the more with the whole language and all texts; they go when only a share ``false_rejections`` of clean, normally spread texts would lie so far out. In a
    group without signs or repeated lines, 6 % signs or 60 % repeated lines suffice alone. Null
    languages and sources are groups like any other. Repeated rows get equal verdicts.
    """
    spark = docs.sparkSession
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    counts = stored(spark, text_statistics(docs).withColumns({"base_failed": failed, "grp": _group("lang", "source"), "language": _group("lang"), "shard": F.pmod(F.xxhash64("doc_id", *_COUNTS), F.lit(SHARDS)).cast("int"), "x": F.array(*_vector())}).drop("lang", "source"), "statistics")
    points = counts.where(~F.col("base_failed")).select("x", "shard", F.explode(F.array("grp", "language", _group())).alias("grp"))
    judged = _join_group(counts, blended_cores(stored(spark, robust_cores(points), "estimates")), "left")
    inside = F.coalesce(_distance() <= chi_square(1 - false_rejections, DIMENSIONS), F.lit(True))
    return judged.select("doc_id", *_COUNTS, "base_failed", (~F.col("base_failed") & inside).alias("kept"))
