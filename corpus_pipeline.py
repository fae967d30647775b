"""Turns raw documents into packed training sequences, in five stages.

Each stage gets the documents that the one before it kept and its result is written as
Parquet before the next one reads it, so a stopped run loses one stage at most. All
stages but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import queries
from ledgerline.llm.common import labelled_sample, stored
from ledgerline.llm.lines import drop_recurring_lines
from ledgerline.llm.ngrams import near_duplicates
from ledgerline.llm.packing import pack, token_pieces
from ledgerline.llm.rules import judge_quality
from ledgerline.llm.toxicity import fit_toxicity, score_toxicity


def numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(number, row): every row of ``docs`` whole, with a unique number, stored so that it never changes.

    Ids may be null or repeated. Kept in a struct, no column can clash with one that a stage adds.
    """
    return stored(spark, docs.select(F.monotonically_increasing_id().alias("number"), F.struct(*docs.columns).alias("row")), "numbered")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier scores below 0.5; it learns from all labels.

    Null and empty texts are scored like any others. No documents give none.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = fit_toxicity(docs, labelled_sample(docs, labels, "toxic", F.lit(True), queries.TOXICITY_SAMPLE))
    return score_toxicity(docs.select("text", F.struct(*docs.columns).alias("row")), model).where("toxicity < 0.5").select("row.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the plain limits and are no outliers in their language and source.

    Null and empty texts fail. Null languages and sources are groups like others.
    """
    rows = numbered(spark, docs)
    failed = judge_quality(rows.select(F.col("number").alias("doc_id"), "row.text", "row.lang", "row.source")).where("not kept").select(F.col("doc_id").alias("number"))
    return rows.join(failed, "number", "left_anti").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that an earlier document has too; ``n_chars`` follows the text."""
    kept = drop_recurring_lines(docs.select("doc_id", "text", F.struct(*docs.columns).alias("row")))
    changed = {"text": F.col("text"), "n_chars": F.when(F.col("dropped_lines") > 0, F.length("text").cast("long")).otherwise(F.col("row")["n_chars"])}
    return kept.select(*(changed[c].alias(c) if c in changed else F.col("row")[c].alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near-duplicates: one with the smallest id, or without an id if none has one."""
    rows = numbered(spark, docs)
    classes = near_duplicates(rows.select(F.col("number").alias("doc_id"), "row.text")).select(F.col("doc_id").alias("number"), "class_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "number"))
    kept = rows.select("number", "row.doc_id").join(classes, "number").groupBy("class_id").agg(first.alias("first")).select("first.number")
    return rows.join(kept, "number", "left_semi").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences; a text without a word has one token."""
    pieces = token_pieces(docs, queries.vocabulary("word_bpe_49k.json"), queries.SEQUENCE_TOKENS)
    return pack(pieces, queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("line deduplication", drop_repeated_lines),
    ("n-gram join", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
