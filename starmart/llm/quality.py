"""Quality classifier: a linear support vector machine over Naive Bayes features.

A text's features are the distinct words and word pairs it holds, hashed to
`2**BITS` places, plus a few marks of its shape. Each place is scaled by the log
ratio of its smoothed rates in good and bad texts; dual coordinate descent then fits
a linear hinge-loss model on the scaled indicators. A logistic curve fitted on the
margins turns them into scores.

The model is fitted on Spark's driver from a bounded sample of labelled rows; scoring
reads every text in whole, batch by batch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm import tokens

BITS = 18
# About so many labelled rows are drawn for the fit, which bounds its memory.
LABELLED_ROWS = 8_000
_SMOOTHING = 1.0
_COST = 0.02
_PASSES = 10
_MARKS = 12


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct feature places of each text, as (places, bounds per text)."""
    words = tokens.split_words(texts)
    count = len(words.counts)
    pairs, pair_bounds = tokens.shingles(words, 2)
    data, bounds = words.data, words.offsets
    size = np.maximum(np.diff(bounds), 1)
    kinds = [
        np.isin(np.arange(256), list(b"0123456789")),
        np.isin(np.arange(256), list(b"!\"#$%&*+<=>@[]^_{|}~")),
        np.isin(np.arange(256), list(range(65, 91))),
        np.isin(np.arange(256), list(b"\n")),
    ]
    marks = []
    for k, kind in enumerate(kinds):
        running = np.concatenate([[0], np.cumsum(kind[data])])
        share = (running[bounds[1:]] - running[bounds[:-1]]) / size
        marks.append(k * _MARKS + np.minimum(np.ceil(share * 40), _MARKS - 1).astype(np.int64))
    distinct = np.array([len(np.unique(words.hashes[a:b])) for a, b in zip(words.bounds[:-1], words.bounds[1:])])
    repeats = 1 - distinct / np.maximum(words.counts, 1)
    marks.append(len(kinds) * _MARKS + np.minimum(repeats * _MARKS, _MARKS - 1).astype(np.int64))
    marks.append((len(kinds) + 1) * _MARKS + np.minimum(np.log2(words.counts + 1), _MARKS - 1).astype(np.int64))
    owner = np.concatenate(
        [words.texts, np.repeat(np.arange(count), np.diff(pair_bounds)), np.tile(np.arange(count), len(marks))]
    )
    place = np.concatenate(
        [words.hashes >> np.uint64(64 - BITS), pairs >> np.uint64(64 - BITS), np.concatenate(marks).astype(np.uint64)]
    )
    both = np.unique((owner.astype(np.uint64) << np.uint64(BITS)) | place)
    return (both & np.uint64((1 << BITS) - 1)).astype(np.int64), np.searchsorted(
        both, np.arange(count + 1).astype(np.uint64) << np.uint64(BITS)
    )


@dataclass
class Model:
    """Weights of the feature places, and the logistic curve from margin to score."""

    weights: np.ndarray
    slope: float
    offset: float

    def margins(self, places: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(self.weights[places])])
        return (sums[bounds[1:]] - sums[bounds[:-1]]) / np.sqrt(np.maximum(np.diff(bounds), 1))

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The chance, from 0 to 1, that each text is a good one."""
        found = [self.margins(*features(part)) for part in tokens.parts(texts)]
        margin = np.concatenate(found) if found else np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30)))


def _descend(rows: list[np.ndarray], signs: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Dual coordinate descent for the squared hinge loss; returns weights of the indicators."""
    scales = np.array([1 / np.sqrt(max(len(x), 1)) for x in rows])
    costs = np.where(signs > 0, len(signs) / (2 * max((signs > 0).sum(), 1)), len(signs) / (2 * max((signs < 0).sum(), 1)))
    diagonal = 1 / (2 * _COST * costs)
    norms = np.array([ratios[x] @ ratios[x] for x in rows]) * scales**2 + diagonal
    dual, weights = np.zeros(len(rows)), np.zeros(len(ratios))
    order = np.random.default_rng(5)
    for _ in range(_PASSES):
        for i in order.permutation(len(rows)):
            values = ratios[rows[i]] * scales[i]
            slack = signs[i] * (values @ weights[rows[i]]) - 1 + diagonal[i] * dual[i]
            new = max(dual[i] - slack / norms[i], 0.0)
            weights[rows[i]] += (new - dual[i]) * signs[i] * values
            dual[i] = new
    return weights * ratios


def _curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Fit a logistic curve to margins by Newton's method, with smoothed targets."""
    n1, n0 = good.sum(), (~good).sum()
    goal = np.where(good, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x = np.stack([margins, np.ones_like(margins)], 1)
    at = np.array([1.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        slope = x.T @ (chance - goal) + 1e-3 * at
        at = at - np.linalg.solve((x * (chance * (1 - chance))[:, None]).T @ x + 1e-3 * np.eye(2), slope)
    return float(at[0]), float(at[1])


def fit(rows: list[np.ndarray], good: np.ndarray) -> Model:
    """Fit the model to the feature places and labels of some texts.

    Without labels of both kinds every text scores the share of good ones, or a half.
    """
    if good.all() or not good.any():
        share = good.mean() if len(good) else 0.5
        return Model(np.zeros(1 << BITS), 0.0, float(np.log((share + 0.01) / (1.01 - share))))
    signs = np.where(good, 1.0, -1.0)

    def weights(chosen: np.ndarray) -> np.ndarray:
        rates = []
        for kind in (True, False):
            held = [rows[i] for i in np.flatnonzero(chosen & (good == kind))]
            seen = np.full(1 << BITS, _SMOOTHING)
            for places in held:  # a text has each place once
                seen[places] += 1
            rates.append(np.log(seen / (len(held) + 2 * _SMOOTHING)))
        picked = np.flatnonzero(chosen)
        return _descend([rows[i] for i in picked], signs[picked], (rates[0] - rates[1]).astype(np.float32))

    # Margins of texts that the weights did not learn from set the curve.
    fold = np.random.default_rng(7).permutation(len(rows)) % 4
    margins = np.zeros(len(rows))
    for part in range(4):
        model = Model(weights(fold != part), 1.0, 0.0)
        for i in np.flatnonzero(fold == part):  # row by row: all places at once would take the driver's memory
            margins[i] = model.margins(rows[i], np.array([0, len(rows[i])]))[0]
    return Model(weights(np.ones(len(rows), bool)), *_curve(margins, good))


def _places(texts: pa.Array) -> pa.Array:
    out = []
    for part in tokens.parts(texts):
        places, bounds = features(part)
        out.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(places, pa.int32())))
    return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int32()))


def train(documents: DataFrame, labels: DataFrame, label: str = "quality") -> Model:
    """Fit the model on labelled documents: rows of `labels` with 0 or 1 in `label`.

    Above `LABELLED_ROWS` rows, a fixed share of them is drawn by a hash of `doc_id`.
    Rows without a text or label are left out.
    """
    known = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("boolean").alias("good"))
    share = min(1.0, LABELLED_ROWS / max(known.count(), 1))
    drawn = known.where(F.pmod(F.xxhash64(F.lit("fit"), "doc_id"), F.lit(10**6)) < int(share * 10**6))
    texts = documents.where("text is not null").select("doc_id", "text").join(drawn, "doc_id")
    places = F.arrow_udf(_places, "array<int>")
    found = texts.select("doc_id", "good", places("text").alias("places")).orderBy("doc_id").toArrow()
    rows = [x.values.to_numpy() for x in found["places"]]
    return fit(rows, np.array(found["good"].to_pylist(), bool))


def score(text: Column, model: Model) -> Column:
    """The quality score of a text; null counts as empty."""
    return F.arrow_udf(lambda texts: pa.array(model.scores(texts)), "double")(text)


def keep_good(documents: DataFrame, model: Model, least: float) -> DataFrame:
    """The documents that score at least `least`, with their columns."""
    return documents.where(score(F.col("text"), model) >= least)
