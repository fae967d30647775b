"""A stored index of question vectors that grows with the log and is never built anew."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.earlier import PLACED_SCHEMA, fit_centres, nearest_earlier, place
from ledgerline.operators.retrieval import latest_questions, scorable
from ledgerline.sources.lake import append_batch, latest_version, publish, read_batches, read_latest


def _centres(spark: SparkSession, root: str) -> np.ndarray:
    return np.array([r["centre"] for r in read_latest(spark, f"{root}/centres").orderBy("cell").collect()])


def extend_question_index(log: DataFrame, root: str) -> DataFrame:
    """Add the questions of ``log`` that the index at ``root`` lacks, and return them as stored.

    Questions without a vector, or with one of zeros only, are left out. The first questions
    also fix the centres; later ones are placed around these. Results stay exact however
    the log changes, but a log that has outgrown its centres many times over is searched
    faster from a new index. A run that stops adds nothing and can be repeated.
    """
    spark = log.sparkSession
    questions = latest_questions(scorable(log)).select(F.col("question_id").alias("id"), F.col("asked_at").alias("at"), F.col("embedding").alias("vec"))
    if latest_version(spark, f"{root}/centres") is None:
        if questions.isEmpty():
            return spark.createDataFrame([], PLACED_SCHEMA)
        publish(spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(fit_centres(questions))], "cell int, centre array<double>"), f"{root}/centres")
    new = questions.join(read_batches(spark, f"{root}/questions", PLACED_SCHEMA).select("id"), "id", "left_anti")
    return spark.read.schema(PLACED_SCHEMA).parquet(append_batch(place(new, _centres(spark, root)), f"{root}/questions", uuid.uuid4().hex))


def similar_earlier(spark: SparkSession, root: str, asked: DataFrame | None = None) -> DataFrame:
    """``question_id, earlier_id, score``: the most similar earlier question in the index at ``root``.

    Asks for all indexed questions, or only for those in ``asked``, as ``extend_question_index``
    returns them. Of equally similar questions any may be returned.
    """
    held = read_batches(spark, f"{root}/questions", PLACED_SCHEMA)
    if held.isEmpty():
        return spark.createDataFrame([], "question_id long, earlier_id long, score double")
    found = nearest_earlier(held if asked is None else asked, held, _centres(spark, root))
    return found.withColumnRenamed("id", "question_id")
