"""Groups of words that differ by one letter, with the commoner spelling of each.

Two words differ by one inserted, deleted or replaced code point exactly if their common prefix
and common suffix together reach the longer word's length less one. One of the two then covers
half of the shorter word, so only words that share their first or last half are compared. Each such
set is cut into blocks, and every pair of blocks is compared in one task: as matrices of padded code
points, column by column, for all pairs of words at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.stored import stored

# Words of a block, on average. Two blocks make matrices of a few million cells.
BLOCK_WORDS = 1024

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = "[A-Za-z\\u00C0-\\u00FF]+"

_TILE = ["from_start", "length", "half", "left", "right"]


def count_words(documents: DataFrame, least_length: int = 5, least: int = 3) -> DataFrame:
    """Every word of `least_length` code points that occurs `least` times or more: `word`, `n`.

    Words are runs of Latin letters, with A to Z lower-cased. Null texts hold none.
    """
    words = documents.select(F.explode(F.regexp_extract_all(F.translate("text", _CAPITALS, _SMALL), F.lit(LETTERS), F.lit(0))).alias("word"))
    words = words.where(F.length("word") >= least_length)
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


def _tiles(words: DataFrame) -> DataFrame:
    """A row per word and pair of blocks that it takes part in.

    Words of `length` code points and those with one more are compared if they share `half`: their
    first `length` div 2 code points (`from_start`), or their last.
    """
    size = F.length("word")
    keyed = words.select("word", "n", F.explode(F.array(size, size - 1)).alias("length")).where("length > 0")
    keyed = keyed.select("word", "n", "length", F.explode(F.array(F.lit(True), F.lit(False))).alias("from_start"))
    share = F.expr("length div 2").cast("int")
    half = F.when(F.col("from_start"), F.substring("word", F.lit(1), share)).otherwise(F.substring("word", size - share + 1, share))
    keyed = keyed.withColumn("half", half)
    sets = keyed.groupBy("from_start", "length", "half").agg(F.count("*").alias("words")).where("words > 1")
    blocks = F.ceil(F.col("words") / BLOCK_WORDS).cast("int")
    placed = keyed.join(sets, ["from_start", "length", "half"]).withColumn("blocks", blocks)
    placed = placed.withColumn("block", F.pmod(F.xxhash64("word"), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = placed.select("from_start", "length", "half", "word", "n", "block", other.alias("other"))
    return placed.select("from_start", "length", "half", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"),
                         "block", "word", "n")


def _codes(words: np.ndarray, from_start: bool, width: int) -> np.ndarray:
    """Code points of the words, one column per place counted from the start or the end, padded with zeros."""
    if not from_start:
        words = np.array([x[::-1] for x in words])
    codes = words.astype(f"<U{width}").view(np.uint32).reshape(len(words), width)
    return codes.astype(np.uint16) if codes.max() < 2**16 else codes


def _common(a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """Equal leading columns, up to `most`, of every row of `a` with every row of `b`."""
    same = np.ones((len(a), len(b)), bool)
    total = np.zeros(same.shape, np.uint16)
    for column in range(most):
        same &= a[:, column, None] == b[None, :, column]
        if not same.any():
            break
        total += same
    return total


def _near(first: np.ndarray, second: np.ndarray, length: int, from_start: bool) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pairs of words, one of each array, that are one edit apart; the shorter has `length`."""
    longer = max(len(first[0]), len(second[0]))
    prefix, suffix = (_common(_codes(first, side, longer), _codes(second, side, longer), length) for side in (True, False))
    near = (prefix + suffix >= longer - 1) & ((prefix < length) | (longer > length))
    if not from_start:
        near &= prefix < length // 2  # the others share their first half and are found there
    return np.nonzero(near)


def _compare(tile: dict, words: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places in `words` that are one edit apart, both ways round."""
    short = np.char.str_len(words) == tile["length"]
    left, right = blocks == tile["left"], blocks == tile["right"]
    sides = [(short & left, short & right), (short & left, ~short & right)]
    if tile["left"] != tile["right"]:
        sides.append((~short & left, short & right))
    found = []
    for one, other in sides:
        one, other = np.flatnonzero(one), np.flatnonzero(other)
        if len(one) and len(other):
            a, b = _near(words[one], words[other], tile["length"], tile["from_start"])
            a, b = one[a], other[b]
            if tile["left"] == tile["right"] and len(one) == len(other) and (one == other).all():
                found.append((a, b))  # a block with itself gives both ways already
            else:
                found += [(a, b), (b, a)]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found))


def _near_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of a tile: its near words there, and the commonest of them."""
    waiting = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([waiting, rows]) if waiting is not None else rows
        cuts = _tile_starts(rows)
        yield from _summed(rows.slice(0, cuts[-1]), cuts[:-1])
        waiting = rows.slice(cuts[-1])
    if waiting is not None:
        yield from _summed(waiting, np.zeros(1, np.int64))


def _tile_starts(rows: pa.Table) -> np.ndarray:
    """First row of every tile; the last tile may go on in the next batch."""
    changed = np.zeros(max(len(rows) - 1, 0), bool)
    for name in _TILE:
        values = rows[name].combine_chunks()
        changed |= pc.not_equal(values.slice(1), values.slice(0, len(changed))).to_numpy(zero_copy_only=False)
    return np.concatenate([[0], np.flatnonzero(changed) + 1])


def _summed(rows: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
    if not len(rows):
        return
    ends = np.append(starts[1:], len(rows))
    starts, ends = starts[ends - starts > 1], ends[ends - starts > 1]
    words, n, blocks = (rows[x].to_numpy() for x in ("word", "n", "block"))
    out = []
    keys = rows.select(_TILE)
    for begin, end in zip(starts, ends):
        here = words[begin:end].astype(str)
        times = n[begin:end]
        a, b = _compare({k: v[0] for k, v in keys.slice(begin, 1).to_pydict().items()}, here, blocks[begin:end])
        if len(a):
            order = np.lexsort((here, -times))
            rank = np.empty(len(here), np.int64)
            rank[order] = np.arange(len(here))
            best = np.full(len(here), len(here))
            np.minimum.at(best, a, rank[b])
            found = np.flatnonzero(best < len(here))
            top = order[best[found]]
            out.append((here[found], np.bincount(a, minlength=len(here))[found], here[top], times[top]))
    if out:
        word, near, form, form_n = (np.concatenate(x) for x in zip(*out))
        yield pa.RecordBatch.from_arrays([pa.array(word.tolist(), pa.string()), pa.array(near), pa.array(form.tolist(), pa.string()), pa.array(form_n)],
                                         names=["word", "n_near", "form", "form_n"])


def near_words(words: DataFrame) -> DataFrame:
    """Per word with near words: their number `n_near`, and the commonest, `form`, with its count `form_n`.

    `words` has distinct `word` and `n`. Ties go to the smallest word in code-point order. A null or
    empty word is near to none.
    """
    tiles = _tiles(words.where("word != ''")).repartition(*_TILE).sortWithinPartitions(*_TILE)
    found = tiles.mapInArrow(_near_rows, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), "form")).alias("best")
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    return found.select("word", "n_near", "best.form", (-F.col("best.rank")).alias("form_n"))


def group(words: DataFrame, times: int = 2) -> DataFrame:
    """Lead every word to the spelling it is a variant of.

    `words` has distinct `word` and `n`, as from `count_words`. A word's `form` is its commonest near
    word if that occurs at least `times` times as often, else null; its `root` is where following forms
    ends, the word itself if it has no form. Returns `word`, `form`, `root`, `n`, `n_near`, `form_n`.
    """
    words = stored(words.select("word", "n"), "words")
    holds = F.col("form_n") >= times * F.col("n")
    forms = words.join(near_words(words), "word", "left").select(
        "word", F.when(holds, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(holds, F.col("form_n")).alias("form_n"))
    forms = stored(forms, "forms")
    roots = stored(forms.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:  # each round follows twice as many forms; counts grow along them, so they end
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            break
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
