"""The corpus operators applied to a folder of tables, with the settings used in production.

Each function takes ``(spark, folder)``; tables are ``<folder>/<name>.parquet``. Vocabulary
files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.bpe import decode, encode, load_ranks
from ledgerline.llm.codes import compress_vectors
from ledgerline.llm.common import id_remainder, labelled_sample
from ledgerline.llm.language import fit_languages, load_pieces, predict_language
from ledgerline.llm.lines import drop_recurring_lines
from ledgerline.llm.mixture import pack_mixture
from ledgerline.llm.ngrams import near_duplicates
from ledgerline.llm.packing import pack, token_pieces
from ledgerline.llm.phrases import collocations
from ledgerline.llm.quality import fit_quality, score_quality
from ledgerline.llm.rules import judge_quality
from ledgerline.llm.toxicity import Toxicity, fit_toxicity, score_toxicity
from ledgerline.llm.urls import ALLOW, BLOCK, Rule, judge_urls
from ledgerline.llm.vectors import near_vectors

#: At most so many labelled documents train a classifier.
QUALITY_SAMPLE, LANGUAGE_SAMPLE, TOXICITY_SAMPLE = 8_000, 6_000, 10_000
SEQUENCE_TOKENS = 2048
URL_RULES = [
    Rule(ALLOW, "com"), Rule(BLOCK, "example.com", "/en/"), Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"), Rule(BLOCK, "net", "/fr/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str) -> str:
    """The path of a public vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from labels outside the held-out third."""
    docs, held_out = _table(spark, folder, "documents"), id_remainder("doc_id", 3) == 1
    model = fit_quality(labelled_sample(docs, _table(spark, folder, "labels"), "quality", ~held_out, QUALITY_SAMPLE))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the named languages outside the held-out third."""
    docs, held_out = _table(spark, folder, "documents"), id_remainder("doc_id", 3) == 1
    picked = docs.where(~held_out & F.col("lang").isNotNull()).select("doc_id", F.col("lang").alias("label"), F.xxhash64("doc_id").alias("_order")).orderBy("_order", "doc_id").limit(LANGUAGE_SAMPLE)
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    model = fit_languages(sample, load_pieces(vocabulary("byte_bpe_multi_50k.tiktoken")))
    return predict_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def _toxicity_model(spark: SparkSession, docs: DataFrame, folder: str, keep: Column) -> Toxicity:
    return fit_toxicity(docs, labelled_sample(docs, _table(spark, folder, "labels"), "toxic", keep, TOXICITY_SAMPLE))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out fifth."""
    docs, held_out = _table(spark, folder, "documents"), id_remainder("doc_id", 5) == 0
    scored = score_toxicity(docs.select("doc_id", "text"), _toxicity_model(spark, docs, folder, ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors with a cosine of 0.95 or more: links and components."""
    return near_vectors(_table(spark, folder, "embeddings"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier document has too."""
    return drop_recurring_lines(_table(spark, folder, "documents"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the text decoded from them."""
    ranks = load_ranks(vocabulary("byte_bpe_50k.tiktoken"))
    decoded = decode(encode(_table(spark, folder, "documents"), ranks), ranks)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Plain quality limits and outlier verdicts for every document."""
    return judge_quality(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in training sequences of 2,048 tokens."""
    pieces = token_pieces(_table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"), SEQUENCE_TOKENS)
    return pack(pieces, SEQUENCE_TOKENS)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed, and the rule that decides."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES)


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share four fifths of their five-word runs: links and classes."""
    return near_duplicates(_table(spark, folder, "documents"))


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return collocations(_table(spark, folder, "documents"))


def mixed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in training sequences that all hold the corpus's mixture of sources."""
    return pack_mixture(_table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"), SEQUENCE_TOKENS)


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as eight codes, with its squared error."""
    return compress_vectors(_table(spark, folder, "embeddings"))
