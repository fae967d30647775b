"""Pairs within groups, and groups from pairs, without a row for each pair.

A group's members are dealt into blocks; every two blocks meet once, in one task, which
compares them as matrices and reports per member how many partners it has and one edge
to the smallest linked member. Connected components then join the edges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import stored

LINKS = "id long, links long, hub long"


def block_pairs(members: DataFrame, block: int) -> DataFrame:
    """``members`` (group, id) of groups with two or more, with ``task``, ``side`` and repeated for each block pair.

    ``side`` is 0 and 1 for the two blocks of a pair, or 2 where a block meets itself. A
    group of n blocks of about ``block`` members gives n(n+1)/2 tasks of equal size.
    """
    sizes = members.groupBy("group").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / block).cast("int")
    own = F.pmod(F.xxhash64("id", F.lit(5)), F.col("blocks")).cast("int")
    low, high = F.least("own", "other"), F.greatest("own", "other")
    return (
        members.join(sizes, "group").withColumn("blocks", blocks).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("task", F.xxhash64("group", low, high))
        .withColumn("side", F.when(F.col("own") == F.col("other"), 2).otherwise(F.when(F.col("own") == low, 0).otherwise(1)))
        .drop("n", "blocks", "own", "other")
    )


def by_task(compare: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]) -> Callable:
    """A mapInArrow function over rows sorted by ``task``.

    ``compare`` gets all rows of one task, at most two blocks, and returns their ids with a
    boolean matrix of links and a column of weights through ``link_rows``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for b in batches:
            tasks = b.column("task").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(tasks)) + 1).tolist(), len(tasks)]
            done = []
            for start, end in zip(cuts, cuts[1:], strict=False):
                if start == end:
                    continue
                if held and held[0].column("task")[0].as_py() != tasks[start]:
                    done.append(compare(pa.Table.from_batches(held)))
                    held = []
                held.append(b.slice(start, end - start))
            if done := [d for d in done if d is not None]:
                yield _rows(*(np.concatenate(c) for c in zip(*done, strict=True)))
        if held and (last := compare(pa.Table.from_batches(held))) is not None:
            yield _rows(*last)

    return run


def _rows(ids: np.ndarray, links: np.ndarray, hubs: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links.astype(np.int64)), pa.array(hubs)], ["id", "links", "hub"])


def link_rows(ids: np.ndarray, linked: np.ndarray, weights: np.ndarray, counted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Per linked member: id, summed weight of its partners, smallest id reachable here.

    ``linked`` is a symmetric matrix; ``counted`` the part of it that adds to the sums.
    """
    rows = np.flatnonzero(linked.any(1))
    if not len(rows):
        return None
    near = linked[np.ix_(rows, rows)]
    hubs = ids[rows].copy()
    unseen = np.ones(len(rows), bool)
    while unseen.any():
        reach = np.zeros(len(rows), bool)
        front = np.array([int(unseen.argmax())])
        reach[front] = True
        while len(front):
            new = near[front].any(0) & ~reach
            reach |= new
            front = np.flatnonzero(new)
        hubs[reach] = ids[rows][reach].min()
        unseen &= ~reach
    sums = (linked if counted is None else counted)[rows].astype(np.float64) @ weights
    return ids[rows], np.rint(sums), hubs


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(id, component) for every id in ``edges`` (id, hub); the component is its smallest id.

    Alternates two steps until nothing changes: each id's larger neighbours move to its
    smallest neighbour, then its smaller ones do. A hub of millions of edges only ever
    meets a minimum that is combined before the shuffle. Takes about as many steps as the
    logarithm of the longest path; every step is stored.
    """
    summary = lambda df: df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    now = stored(spark, edges.where("id <> hub").select(F.greatest("id", "hub").alias("a"), F.least("id", "hub").alias("b")).distinct(), "edges")
    last, mark = None, summary(now)
    while mark[0] and mark != last:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        ends = F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))
        moved = large.join(least, "a").select(F.inline(ends)).where("a <> b").distinct()
        now = stored(spark, moved, "edges")
        last, mark = mark, summary(now)
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(now.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def link_classes(spark: SparkSession, rows: DataFrame, copies: DataFrame, found: DataFrame) -> DataFrame:
    """(id, class_id, n_links) for each of ``rows`` (id, digest).

    ``copies`` (digest, rep, n) are the distinct contents, ``found`` what ``by_task`` reported
    for their representatives. Equal contents link with each other; a null digest links with
    nothing, so its class is its own id.
    """
    found = stored(spark, found, "links")
    sums = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = copies.join(sums.withColumnRenamed("id", "rep"), "rep", "left").join(connected_components(spark, found).withColumnRenamed("id", "rep"), "rep", "left")
    classes = classes.select("digest", F.coalesce("component", "rep").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"))
    return rows.join(classes, "digest", "left").select("id", F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
