"""The corpus operators applied to a folder of tables: ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``.

Each function takes the session and the folder and returns a DataFrame. Tokenizer files are
read from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm import (
    byte_bpe, decontamination, languages, licenses, line_dedup, neighbours, quality_classifier, quality_rules, similar_documents, source_vocabulary, token_files,
    url_filters,
)
from shoplytics.llm.storage import keeper
from shoplytics.session import new_run_dir

END_ID = 1
MIN_LOG_RATIO = -0.15
MIN_QUALITY = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder. Workers started later find this package where the driver has it."""
    root = str(Path(__file__).resolve().parents[2])
    known = spark.sparkContext.environment.get("PYTHONPATH", "")
    if root not in known.split(os.pathsep):
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [root, known]))
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """The text of a file in the tokenizer folder."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def _remainder(n: int) -> Column:
    """A fixed remainder for each document id, to hold documents out of training."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(n))


def packed_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as packed token ids, and read from the files where each one lies, with a checksum."""
    path = f"{new_run_dir(spark, 'token-files')}/tokens"
    token_files.write_tokens(table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=END_ID)
    return token_files.read_tokens(spark, path).withColumnRenamed("digest", "ids_crc32")


def _sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with a byte-level tokenizer and decode it again; checksums of both."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    decoded = byte_bpe.round_trip(table(spark, folder, "documents").select("doc_id", "text"), ranks, _sha256)
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.col("ids_digest").alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Every license statement in the documents."""
    return licenses.find_licenses(table(spark, folder, "documents"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.9 over three-word shingles."""
    return similar_documents.similar_documents(table(spark, folder, "documents"), keeper(spark, "similar-documents"), n=3, percent=90)


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document, whether the rules reject it, and whether it reads like trusted text."""
    docs = table(spark, folder, "documents")
    trusted = table(spark, folder, "labels").where("quality = 1 and toxic = 0")
    keep = keeper(spark, "quality-rules")
    scored = quality_rules.score(docs, quality_rules.fit_ratios(docs, trusted, keep), keep).withColumn("base_failed", quality_rules.fails_rules())
    return scored.select("doc_id", *quality_rules.STATISTICS, "base_failed", (~F.col("base_failed") & (F.col("score") >= MIN_LOG_RATIO)).alias("kept"), "score")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document consists of benchmark passages, and of which items."""
    found = decontamination.find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"),
                        decontamination.is_contaminated().alias("contaminated"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages may be used, by address rules and those of their aliases."""
    return url_filters.judge(table(spark, folder, "pages"), keeper(spark, "page-verdicts"))


def _quality_model(docs: DataFrame, labels: DataFrame) -> quality_classifier.Model | None:
    return quality_classifier.fit(docs, labels.select("doc_id", F.col("quality").alias("label")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, learned from four fifths of the labels."""
    docs = table(spark, folder, "documents")
    model = _quality_model(docs, table(spark, folder, "labels").where(_remainder(5) != 0))
    return quality_classifier.classify(docs, model).select("doc_id", F.coalesce(_remainder(5) == 0, F.lit(False)).alias("held_out"), "score",
                                                           (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"))


def repeated_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that earlier ones have, and how many lines went."""
    cut = line_dedup.remove_repeated_lines(table(spark, folder, "documents"), keeper(spark, "repeated-lines"))
    return cut.select("doc_id", "removed_lines", "text")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of those with a known one."""
    docs = table(spark, folder, "documents")
    model = languages.fit(docs.where(_remainder(4) != 2))
    return languages.predict(docs, model).select("doc_id", F.coalesce(_remainder(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def source_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """What sets the vocabulary of each source apart from its language and from other sources."""
    return source_vocabulary.compare_vocabularies(table(spark, folder, "documents"), keeper(spark, "source-vocabularies"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = neighbours.nearest_neighbours(vectors, vectors.where("id % 100 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))
