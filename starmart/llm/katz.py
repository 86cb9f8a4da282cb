"""Language-model scoring: a bigram model with Katz backoff over the whole vocabulary.

Word pairs seen in training keep their share of what follows their first word, less
a Good-Turing discount. What the discounts set free goes to all other words, in
proportion to their add-one unigram probabilities, by a weight per first word that
makes the probabilities sum to exactly 1. Counts and weights are kept in tables
partitioned by their keys, and texts are scored by joining them: every token backs
off first, and pairs that the model knows then correct this.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm import tokens
from starmart.llm.stored import stored

# Pairs seen up to so often are discounted by Good-Turing's estimate.
DISCOUNTED = 5
_END = np.uint64(0x656E64)


def _sequence(words: tokens.Words) -> tuple[np.ndarray, np.ndarray]:
    """All tokens in order, an end after each text's words, and the text of each.

    The token before a text's first word is always an end.
    """
    return np.insert(words.hashes, words.bounds[1:], _END), np.repeat(np.arange(len(words.counts)), words.counts + 1)


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in tokens.parts(batch["text"], 1 << 24):
            after, _ = _sequence(tokens.split_words(part))
            before = np.concatenate([[_END], after[:-1]])
            pair = tokens.mix(before * np.uint64(3) + tokens.mix(after))
            pair, first, count = np.unique(pair, return_index=True, return_counts=True)
            columns = [pair.view(np.int64), before[first].view(np.int64), after[first].view(np.int64), count]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["pair", "before", "word", "n"])


def _text_keys(rows: DataFrame, pairs: bool) -> DataFrame:
    """How often each document holds each word, or each pair of words, by hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in tokens.parts(batch["text"]):
                ids = batch["doc_id"].slice(at, len(part))
                at += len(part)
                key, text = _sequence(tokens.split_words(part))
                if pairs:
                    key = tokens.mix(np.concatenate([[_END], key[:-1]]) * np.uint64(3) + tokens.mix(key))
                distinct, key = np.unique(key, return_inverse=True)
                both, n = np.unique((text.astype(np.int64) << 32) | key, return_counts=True)
                found = distinct[both & 0xFFFFFFFF].view(np.int64)
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(both >> 32)), pa.array(found), pa.array(n)], names=["doc_id", "key", "n"])

    return rows.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, key long, n long")


def discounts(seen: dict[int, int], most: int = DISCOUNTED) -> list[float]:
    """Katz's discounts for counts 1 to `most`, from the number of pairs seen so often.

    Where the estimate fails, as on small or odd tables, half a count is taken off.
    """
    share = (most + 1) * seen.get(most + 1, 0) / max(seen.get(1, 0), 1)
    out = []
    for r in range(1, most + 1):
        turing = (r + 1) * seen.get(r + 1, 0) / (r * max(seen.get(r, 0), 1))
        value = (turing - share) / (1 - share) if share < 1 else 0.0
        out.append(value if 0 < value < 1 else (r - 0.5) / r)
    return out


def fit(documents: DataFrame) -> tuple[DataFrame, DataFrame, int, int]:
    """Learn from the texts of `documents`, null as empty.

    Returns the word table (`key`, `count`, `unigram`: log10 probability, `backoff`:
    log10 weight of words after it), the pair table (`key`, `gain`: log10 of the
    pair's probability over that of backing off), and the numbers of tokens and of
    distinct ones.
    """
    counted = documents.select("text").mapInArrow(_pair_counts, "pair long, before long, word long, n long")
    pairs = stored(
        counted.groupBy("pair").agg(F.first("before").alias("before"), F.first("word").alias("word"), F.sum("n").alias("n")), "pairs"
    )
    words = stored(pairs.groupBy(F.col("word").alias("key")).agg(F.sum("n").alias("count")), "words")
    total, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    chance = (F.col("count") + 1) / F.lit(float(total + distinct + 1))
    rare = pairs.where(F.col("n") <= DISCOUNTED + 1).groupBy("n").count().collect()
    factor = F.lit(1.0)
    for r, value in enumerate(discounts({x["n"]: x["count"] for x in rare}), 1):
        factor = F.when(F.col("n") == r, value).otherwise(factor)
    # One unseen word is added after every word, so that some probability is always left.
    known = pairs.join(words.select(F.col("key").alias("word"), chance.alias("chance")), "word").withColumn("kept", factor * F.col("n"))
    weights = (
        known.groupBy("before")
        .agg((F.sum("n") + 1).alias("followers"), F.sum("kept").alias("kept"), F.sum("chance").alias("chance"))
        .select("before", "followers", F.log10((1 - F.col("kept") / F.col("followers")) / (1 - F.col("chance"))).alias("backoff"))
    )
    weights = stored(weights, "weights")
    gain = F.log10(F.col("kept") / F.col("followers")) - F.col("backoff") - F.log10("chance")
    pair_table = stored(known.join(weights, "before").select(F.col("pair").alias("key"), gain.alias("gain")), "gains")
    word_table = words.join(weights.select(F.col("before").alias("key"), "backoff"), "key", "left").select(
        "key", "count", F.log10(chance).alias("unigram"), F.coalesce("backoff", F.lit(0.0)).alias("backoff")
    )
    return stored(word_table, "unigrams"), pair_table, total, distinct


def score(documents: DataFrame, learned: Column) -> DataFrame:
    """Score every document under a model of those for which `learned` is true.

    Returns `doc_id`, `n_tokens` (words and an end), `n_known` (tokens that training
    has), `train_tokens`, `base_score` (log10 probability by unigrams alone) and
    `score` (by the model). An empty or null text is an end alone. `doc_id` must be
    unique.
    """
    words, pairs, total, distinct = fit(documents.where(learned))
    unseen = float(-np.log10(total + distinct + 1))
    by_word = (
        _text_keys(documents, pairs=False)
        .join(words, "key", "left")
        .groupBy("doc_id")
        .agg(
            F.sum("n").alias("n_tokens"),
            F.sum(F.when(F.col("count") > 0, F.col("n")).otherwise(0)).alias("n_known"),
            F.sum(F.col("n") * F.coalesce("unigram", F.lit(unseen))).alias("base_score"),
            F.sum(F.col("n") * F.coalesce("backoff", F.lit(0.0))).alias("backed_off"),
        )
    )
    by_pair = _text_keys(documents, pairs=True).join(pairs, "key").groupBy("doc_id").agg(F.sum(F.col("n") * F.col("gain")).alias("gained"))
    return by_word.join(by_pair, "doc_id", "left").select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(total).cast("long").alias("train_tokens"),
        "base_score",
        (F.col("base_score") + F.col("backed_off") + F.coalesce("gained", F.lit(0.0))).alias("score"),
    )
