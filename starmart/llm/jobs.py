"""Corpus jobs: each applies one operator to a whole table and returns a row per input row or finding.

All take the session and the folder that holds the tables.
"""

from __future__ import annotations

import secrets
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.config import work_root
from starmart.llm import (
    collocations,
    decontaminate,
    host_rules,
    jaccard_join,
    katz,
    language,
    mixing,
    pseudonyms,
    quality,
    sentence_spans,
    simhash,
    warc,
)

# Documents that score less are taken for bad ones.
LEAST_QUALITY = 0.3

# Set this in the session to the secret key that pseudonyms are made with.
KEY_SETTING = "spark.starmart.pseudonym.key"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold by its identifier, to hold documents out from learning."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def pseudonym_key(spark: SparkSession) -> str:
    """The secret key of the session's setting, or else a new one, which links values within one run only."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def fingerprint_edits(spark: SparkSession, folder: str) -> DataFrame:
    """How near each document's fingerprint stays when half of its text is replaced."""
    return simhash.half_replaced(table(spark, folder, "documents"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words to take of each document so that the sources reach their target weights."""
    return mixing.words_taken(table(spark, folder, "documents"))


def score_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document under a model that one document in seven is held out from."""
    documents = table(spark, folder, "documents")
    held_out = _fold(7) == 2
    return katz.score(documents, ~held_out).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def find_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that documents hold, copied or with other names and numbers."""
    return decontaminate.leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, by a model that one document in five is held out from."""
    documents = table(spark, folder, "documents")
    held_out = _fold(5) == 0
    model = quality.train(documents, table(spark, folder, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), quality.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


def detect_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, by a model that one document in four is held out from."""
    documents = table(spark, folder, "documents")
    held_out = _fold(4) == 2
    model = language.train(documents.where(~held_out).select("text", "lang"))
    found = documents.select("doc_id", held_out.alias("held_out"), language.detect(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without the passages that an earlier document or place has."""
    return sentence_spans.deduplicate(table(spark, folder, "documents")).select("doc_id", "text", "removed_words")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives in the shared folder and read their records back."""
    path = f"{work_root(spark)}/llm/archives-{uuid.uuid4().hex}"
    warc.write(table(spark, folder, "pages"), path)
    page_id = lambda record: F.regexp_extract(record, r"^<urn:page:(-?\d+)>$", 1).cast("long")
    return warc.read_records(spark, path).select(
        page_id("record").alias("page_id"),
        F.col("bytes").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"),
        page_id("refers_to").alias("refers_to"),
    )


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their runs of four words."""
    return jaccard_join.groups(table(spark, folder, "documents"), size=4, percent=85)


def replace_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text with pseudonyms for personal data, and how many were put in."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(documents, pseudonym_key(spark), count="n_replaced")


def judge_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of each document by quality rules, and whether it is kept given its host's record."""
    return host_rules.judge(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate")


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's phrases of up to five words that occur most above chance."""
    return collocations.mine(table(spark, folder, "documents"))
