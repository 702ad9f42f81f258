"""From raw documents to training tokens, in five stages.

Each stage takes the documents that the one before it kept. :func:`run` writes every
stage's result to the shared work folder and reads it again, so a lost executor costs at
most one stage. Tables beside ``documents`` come from the same folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm import byte_bpe, decontamination, line_dedup, quality_classifier, similar_documents
from shoplytics.llm.queries import MIN_QUALITY, table, tokenizer_file
from shoplytics.llm.storage import keeper

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, learned from all labels, doesn't reject."""
    labels = table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    scored = quality_classifier.classify(docs, quality_classifier.fit(docs, labels))
    return scored.where(F.col("score") >= MIN_QUALITY).select(*COLUMNS)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have; those with nothing left go."""
    cut = line_dedup.remove_repeated_lines(docs, keeper(spark, "repeated-lines"))
    left = (F.col("removed_lines") == 0) | F.col("text").rlike(r"\S")
    return cut.where(left).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies (0.8 over five-word shingles), the one with the lowest id."""
    groups = similar_documents.similar_documents(docs, keeper(spark, "near-copies"))
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("first")).distinct()
    return docs.join(first, F.col("doc_id").eqNullSafe(F.col("first")), "left_semi").select(*COLUMNS)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't consist of benchmark passages to a twentieth or more."""
    found = decontamination.find_passages(docs, table(spark, sf_dir, "benchmark"))
    return found.where(~decontamination.is_contaminated()).select(*COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    decoded = byte_bpe.round_trip(docs, ranks, lambda ids: hashlib.sha256(ids).hexdigest())
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return decoded.select("doc_id", "lang", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", "ids_digest", same.alias("decodes"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", cut_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_copies),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, from the folder's documents to token ids."""
    keep = keeper(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = keep(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs
