"""Language of words and texts by a linear-chain conditional random field.

Every word of a text gets a language. A word speaks for one by its affixes, its
character trigrams and itself (a learned lexicon); learned transitions say how
likely the next word keeps or changes it. Forward-backward gives each word's chance
of every language, so passages in another language are told apart inside one text.
A text's language is the one with the largest share of its words.

The model is fitted on Spark's driver from a bounded sample of labelled texts;
labelling reads every text in whole, in chains of `CHAIN` words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm import tokens

CHAIN = 32
UNKNOWN = "und"
# Texts per language, and words of one stretch of each, that the fit uses at most.
TEXTS_PER_LANGUAGE = 600
STRETCH = 64
_PLACES = 1 << 17
_STEPS = 40
_AFFIX = 4
_TRIGRAMS = 6


def word_features(words: tokens.Words, chosen: np.ndarray) -> np.ndarray:
    """Feature places of the chosen words, one row each: affixes, trigrams and the word."""
    data = np.concatenate([tokens.lower(words.data), np.zeros(1, np.uint8)]).astype(np.uint64)
    starts, ends = words.starts[chosen], words.ends[chosen]
    size = ends - starts

    def byte(at: np.ndarray) -> np.ndarray:
        return np.where((at >= starts) & (at < ends), data[np.clip(at, 0, len(data) - 1)], np.uint64(0))

    first = [byte(starts + k) for k in range(_TRIGRAMS + 2)]
    last = [byte(ends - 1 - k) for k in range(_AFFIX)]
    columns = [words.hashes[chosen]]
    for side, letters in ((1, first[:_AFFIX]), (2, last)):
        value = np.full(len(chosen), side, np.uint64)
        for k, letter in enumerate(letters):
            value = value * np.uint64(257) + letter
            columns.append(np.where(size > k, value, np.uint64(side)))
    for k in range(_TRIGRAMS):
        value = (first[k] * np.uint64(257) + first[k + 1]) * np.uint64(257) + first[k + 2] + np.uint64(3 << 40)
        columns.append(np.where(size > k + 2, value, np.uint64(3)))
    return (tokens.mix(np.stack(columns, 1)) % np.uint64(_PLACES)).astype(np.int64)


def _chains(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lay the words of texts out in chains: word places by chain and step, and which are real."""
    per_text = -(-counts // CHAIN)
    text = np.repeat(np.arange(len(counts)), per_text)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    begin = (np.cumsum(counts) - counts)[text] + nth * CHAIN
    real = np.arange(CHAIN) < np.minimum(counts[text] - nth * CHAIN, CHAIN)[:, None]
    return np.where(real, begin[:, None] + np.arange(CHAIN), 0), real


def forward_backward(speaks: np.ndarray, moves: np.ndarray, real: np.ndarray, count_moves: bool = False):
    """Chances of every label at every step and, if asked for, the expected number of each transition.

    `speaks` holds log scores by chain, step and label, `moves` log scores of a label
    after another, and `real` marks the steps that hold words.
    """
    local = np.exp(speaks - speaks.max(2, keepdims=True))
    move = np.exp(moves).astype(speaks.dtype)
    ahead, back = np.empty_like(local), np.ones_like(local)
    ahead[:, 0] = local[:, 0]
    for t in range(1, local.shape[1]):
        now = (ahead[:, t - 1] @ move) * local[:, t]
        ahead[:, t] = now / now.sum(1, keepdims=True)
    for t in range(local.shape[1] - 2, -1, -1):
        now = (local[:, t + 1] * back[:, t + 1]) @ move.T
        back[:, t] = np.where(real[:, t + 1, None], now / now.sum(1, keepdims=True), 1)
    chance = ahead * back
    chance /= chance.sum(2, keepdims=True)
    if not count_moves:
        return chance, None
    pair = ahead[:, :-1, :, None] * move * (local[:, 1:] * back[:, 1:])[:, :, None, :]
    pair /= pair.sum((2, 3), keepdims=True)
    return chance, (pair * real[:, 1:, None, None]).sum((0, 1))


@dataclass
class Model:
    """Learned weights: by feature place and language, and by language after language."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray

    def word_chances(self, words: tokens.Words) -> np.ndarray:
        """Each word's chance of every language."""
        if not len(words.hashes):
            return np.zeros((0, len(self.languages)), np.float32)
        _, one, back = np.unique(words.hashes, return_index=True, return_inverse=True)
        speaks = self.weights[word_features(words, one)].sum(1)[back]
        places, real = _chains(words.counts)
        chance, _ = forward_backward(np.where(real[:, :, None], speaks[places], np.float32(0)), self.moves, real)
        out = np.empty_like(speaks)
        out[places[real]] = chance[real]
        return out

    def texts(self, texts: pa.Array) -> pa.Array:
        """The main language of each text and its share of the words' chances."""
        names, shares = [], []
        for part in tokens.parts(texts, 1 << 21):
            words = tokens.split_words(part)
            running = np.concatenate([np.zeros((1, len(self.languages))), np.cumsum(self.word_chances(words), 0, np.float64)])
            total = running[words.bounds[1:]] - running[words.bounds[:-1]]
            share = total / np.maximum(words.counts, 1)[:, None]
            names.append(share.argmax(1))
            shares.append(share.max(1))
        chosen = np.concatenate([np.zeros(0, np.int64), *names])
        share = np.clip(np.concatenate([np.zeros(0), *shares]), 0, 1)
        return pa.StructArray.from_arrays([pa.array(self.languages, pa.string()).take(pa.array(chosen)), pa.array(share)], ["lang", "score"])


def fit(texts: pa.Array, languages: list[str]) -> Model:
    """Fit the model to texts of known languages by gradient steps on their likelihood.

    Every other chain is spliced from two texts, so that changes of language are seen.
    """
    names = sorted(set(languages))
    words = tokens.split_words(texts)
    label = np.repeat(np.array([names.index(x) for x in languages]), words.counts)
    _, one, back = np.unique(words.hashes, return_index=True, return_inverse=True)
    found = word_features(words, one)[back]
    places, real = _chains(words.counts)
    full = np.flatnonzero(real.all(1))
    spliced = np.random.default_rng(3).permutation(full)[: len(full) // 2]
    places[spliced, CHAIN // 2 :] = places[np.roll(spliced, 1), CHAIN // 2 :]
    truth = np.eye(len(names))[label[places]]
    seen = np.einsum("ctk,ctl->kl", truth[:, :-1], truth[:, 1:] * real[:, 1:, None])
    weights, moves = np.zeros((_PLACES, len(names))), np.zeros((len(names), len(names)))
    speed = [np.zeros_like(weights), np.zeros_like(moves)]
    scale = max(real.sum(), 1)
    flat = found[places[real]].ravel()
    for _ in range(_STEPS):
        speaks = weights[found].sum(1)[places]
        chance, moved = forward_backward(speaks, moves, real, True)
        missing = (truth - chance)[real]
        pull = [
            np.stack([np.bincount(flat, np.repeat(missing[:, k], found.shape[1]), _PLACES) for k in range(len(names))], 1),
            seen - moved,
        ]
        for value, total, slope in zip((weights, moves), speed, pull):
            slope = slope / scale - 1e-7 * value
            total += slope**2
            value += 0.3 * slope / (np.sqrt(total) + 1e-7)
    return Model(names, weights.astype(np.float32), moves)


def train(documents: DataFrame, language: str = "lang") -> Model | None:
    """Fit the model on documents with a language; none without any.

    Of each language about `TEXTS_PER_LANGUAGE` texts are drawn by a hash, and of each
    text a stretch of `STRETCH` words at a place set by the hash.
    """
    known = documents.where(F.col(language).isNotNull() & F.col("text").rlike("\\p{L}"))
    counts = {row[0]: row[1] for row in known.groupBy(language).count().collect()}
    if not counts:
        return None
    spark = documents.sparkSession
    share = spark.createDataFrame([(x, min(1.0, TEXTS_PER_LANGUAGE / n)) for x, n in counts.items()], "_lang string, _share double")
    drawn = F.pmod(F.xxhash64(F.lit("fit"), "text"), F.lit(10**6)) < F.col("_share") * 10**6
    sample = known.join(F.broadcast(share), F.col(language) == F.col("_lang")).where(drawn)
    words = F.split("text", "[ \\t-\\r]+")
    at = F.pmod(F.xxhash64("text"), F.greatest(F.size(words) - STRETCH, F.lit(1))).cast("int") + 1
    rows = sample.select("_lang", F.array_join(F.slice(words, at, STRETCH), " ").alias("text")).toArrow()
    rows = rows.sort_by([("_lang", "ascending"), ("text", "ascending")])
    return fit(rows["text"], rows["_lang"].to_pylist())


def detect(text: Column, model: Model | None) -> Column:
    """A struct of `lang` and `score` for a text; texts without a letter are `UNKNOWN`, with score 0."""
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return unknown
    found = F.arrow_udf(model.texts, "struct<lang: string, score: double>")(text)
    return F.when(F.coalesce(text.rlike("\\p{L}"), F.lit(False)), found).otherwise(unknown)
