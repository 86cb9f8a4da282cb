"""Benchmark decontamination by templates: finds copied and re-parameterised questions.

Numbers, capitalised names and units after numbers are replaced by typed
placeholders, so that a question asked again with other values has the same
template. Neighbouring names also count as one, so that a name can become a longer one.
Windows of template words are joined by hash between documents and benchmark items, and
an item's windows are counted over a stretch of the document, so that words may be put in
or left out between them. The values that stood in the placeholders must then match one to
one over the whole passage: a name that was swapped once is swapped everywhere.

Items are sought by windows of `WINDOW` words, or whole if they are shorter. One changed word
would spoil most such windows of an item of up to 20 words, so these are sought by smaller ones too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import tokens

WINDOW = 8
# Smaller windows for items of so many words, from and to.
SMALLER = {3: (7, 12), 5: (13, 20)}
# Templates of fewer words say too little: such windows go by their own words.
LEAST_TEMPLATE = 5
# The share of an item's windows that a document must hold in one stretch.
SHARE = 0.4
# The share of an item's words that its windows below `LEAST_TEMPLATE` must cover.
COVERED = 0.7

UNITS = (
    "mm cm m km in ft yd mi inches feet yards miles metres meters kilometres kilometers "
    "mg g kg lb lbs oz grams kilograms pounds ounces ml l litres liters gallons "
    "s sec min h seconds minutes hours days weeks months years "
    "$ € £ % percent cents dollars euros degrees mph"
).split()

_BITS = 24
_DIGIT = np.isin(np.arange(256), list(b"0123456789"))
_UNIT_HASHES = np.sort(tokens.split_words(pa.array([" ".join(UNITS)])).hashes)
_NUMBER, _NAME, _UNIT = (np.uint64(x) for x in (11, 12, 13))


def _templates(words: tokens.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Template words, which of them are placeholders, and which are names that the next word continues."""
    number = np.zeros(len(words.hashes), bool)
    number[np.searchsorted(words.starts, np.flatnonzero(_DIGIT[words.data]), side="right") - 1] = True
    first = words.data[words.starts]
    second = words.data[np.minimum(words.starts + 1, max(len(words.data) - 1, 0))]
    name = (first >= ord("A")) & (first <= ord("Z")) & (second >= ord("a")) & (words.ends - words.starts > 1) & ~number
    unit = np.zeros_like(number)
    after = np.flatnonzero(number[:-1]) + 1
    unit[after] = np.isin(words.hashes[after], _UNIT_HASHES) & ~number[after]
    kinds = np.select([number, unit, name], [_NUMBER, _UNIT, _NAME], words.hashes)
    goes_on = name & (words.data[words.ends - 1] >= ord("a"))
    goes_on[:-1] &= name[1:]
    goes_on[words.bounds[1:][words.counts > 0] - 1] = False
    return kinds, number | name | unit, goes_on


def _sums(marks: np.ndarray, size: int) -> np.ndarray:
    """How many marks each window of `size` places holds."""
    running = np.concatenate([[0], np.cumsum(marks)])
    return running[size:] - running[:-size]


def _windows(words: tokens.Words, size: int, wanted: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places, hashes and placeholder values of the windows whose hash bits are `wanted`.

    Windows that are placeholders for more than half go by their own words. Windows with
    neighbouring names come a second time with these as one, valued as the last of them; at
    the window's end, where the names may run on into other text, the value is left open (0).
    """
    kinds, slots, goes_on = _templates(words)
    every = np.arange(len(kinds))
    readings = [every, every[~goes_on]] if size >= LEAST_TEMPLATE and goes_on.any() else [every]
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros((0, size), np.uint64))]
    for kept in readings:
        if len(kept) < size:
            continue
        hashes = tokens.window_hashes(kinds[kept], size)
        own = (_sums(slots[kept], size) * 2 > size) | (size < LEAST_TEMPLATE)
        longer = (kept > 0) & goes_on[kept - 1] & (kept is not every)
        if kept is every and own.any():
            hashes[own] = tokens.window_hashes(words.hashes, size)[own]
        good = np.ones(len(hashes), bool) if wanted is None else wanted[hashes >> np.uint64(64 - _BITS)]
        if kept is not every:
            good &= (_sums(longer, size) > 0) & ~own
        places = np.flatnonzero(good)
        text = np.searchsorted(words.bounds, kept[places], side="right") - 1
        places = places[kept[places + size - 1] < words.bounds[text + 1]]
        at = kept[places[:, None] + np.arange(size)]
        values = np.where(slots[at], words.hashes[at], np.uint64(0))
        values[longer[places + size - 1], -1] = 0
        found.append((kept[places], hashes[places], values))
    return tuple(np.concatenate(x) for x in zip(*found))


def _window_rows(rows: DataFrame, key: str, sizes: list[int], wanted: np.ndarray | None) -> DataFrame:
    """A row per window: the row's key, its length in words, the place, hash and values."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in tokens.parts(batch["text"]):
                ids = batch[key].slice(at, len(part))
                at += len(part)
                words = tokens.split_words(part)
                for size in sizes:
                    places, hashes, values = _windows(words, size, wanted)
                    if not len(places):
                        continue
                    text = np.searchsorted(words.bounds, places, side="right") - 1
                    flat = pa.array(values.ravel().view(np.int64))
                    yield pa.RecordBatch.from_arrays(
                        [
                            ids.take(pa.array(text)),
                            pa.array(words.counts[text]),
                            pa.array(places - words.bounds[text]),
                            pa.array(np.full(len(places), size, np.int32)),
                            pa.array(hashes.view(np.int64)),
                            pa.ListArray.from_arrays(pa.array(np.arange(len(places) + 1) * size, pa.int32()), flat),
                        ],
                        names=[key, "n_words", "place", "size", "hash", "slot_values"],
                    )

    return rows.select(F.col(key).cast("long"), "text").mapInArrow(
        find, f"{key} long, n_words long, place long, size int, hash long, slot_values array<long>"
    )


def leaks(documents: DataFrame, benchmark: DataFrame, share: float = SHARE) -> DataFrame:
    """Find which benchmark items (`item_id`, `text`) each document holds.

    Returns `doc_id`, `item_id`, `windows` (of the item found in one stretch), `share` (of
    the item's windows) and `same_values` (whether names, numbers and units are the
    item's own). Null and empty texts hold and give nothing; so do rows without
    an id.
    """
    items = benchmark.where("item_id is not null").select("item_id", "text")
    lengths = _window_rows(items, "item_id", list(range(1, WINDOW + 1)), None)
    chosen = F.col("size") == F.least("n_words", F.lit(WINDOW))
    for size, (least, most) in SMALLER.items():
        chosen |= (F.col("size") == size) & F.col("n_words").between(least, most)
    asked = lengths.where(chosen)
    found = asked.select("size", F.shiftrightunsigned("hash", 64 - _BITS).cast("int").alias("bits")).distinct().toArrow()
    wanted = np.zeros(1 << _BITS, bool)  # a filter of fixed size before the join, whatever the benchmark's size
    wanted[found["bits"].to_numpy()] = True
    sizes = sorted(set(found["size"].to_pylist()))
    known = asked.select(
        "item_id",
        F.col("place").alias("item_place"),
        "size",
        "hash",
        F.col("slot_values").alias("item_values"),
        F.col("n_words").alias("item_words"),
    )
    spark = documents.sparkSession
    packed = spark.sparkContext.broadcast(np.packbits(wanted))
    rows = documents.where("doc_id is not null")
    hits = _document_windows(rows, sizes, packed).join(known, ["size", "hash"])
    item = ["doc_id", "item_id", "size", "item_words"]
    pairs = F.filter(F.arrays_zip("item_values", "slot_values"), lambda x: (x["item_values"] != 0) & (x["slot_values"] != 0))
    runs = (
        hits.groupBy(*item, (F.col("place") - F.col("item_place")).alias("shift"))
        .agg(F.collect_list(F.struct("item_place", pairs.alias("pairs"))).alias("run"))
        .withColumn("length", F.size("run"))
    )
    # A stretch is one shift, or all shifts in a range. Ranges overlap by half: shifts that
    # differ by less than half of the item's words are together in one.
    near = F.greatest(F.lit(4), F.expr("item_words div 2"))
    band = F.floor(F.col("shift") / near)
    stretches = F.array(
        F.struct(F.lit(True).alias("single"), F.col("shift").alias("at")),
        F.struct(F.lit(False).alias("single"), band.alias("at")),
        F.struct(F.lit(False).alias("single"), (band - 1).alias("at")),
    )
    placed = runs.withColumn("stretch", F.explode(stretches)).select(*item, "stretch", "shift", "length", F.explode("run").alias("hit"))
    # Where a window of the item is found more than once, the longest run has it.
    best = placed.groupBy(*item, "stretch", F.col("hit.item_place").alias("item_place")).agg(
        F.max_by("hit.pairs", F.struct("length", "shift")).alias("pairs")
    )
    covers = F.expr("shiftleft(shiftleft(1L, size) - 1, cast(item_place as int))")  # a bit per word, for short items
    whole = best.groupBy(*item, "stretch").agg(
        F.count("*").alias("windows"),
        F.bit_count(F.bit_or(covers)).alias("covered"),
        F.array_distinct(F.flatten(F.collect_list("pairs"))).alias("pairs"),
    )
    one_to_one = (F.size("pairs") == F.size(F.array_distinct("pairs.item_values"))) & (
        F.size("pairs") == F.size(F.array_distinct("pairs.slot_values"))
    )
    item_windows = F.col("item_words") - F.col("size") + 1
    return (
        whole.where((F.col("windows") >= share * item_windows) & one_to_one)
        .where((F.col("size") >= LEAST_TEMPLATE) | (F.col("covered") >= COVERED * F.col("item_words")))
        .withColumn("same", F.forall("pairs", lambda x: x["item_values"] == x["slot_values"]))
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct((F.col("windows") / item_windows).alias("share"), "windows", "same")).alias("best"))
        .select("doc_id", "item_id", "best.windows", "best.share", F.col("best.same").alias("same_values"))
    )


def _document_windows(documents: DataFrame, sizes: list[int], packed) -> DataFrame:
    """The documents' windows that pass the filter, which tasks unpack once."""

    class Filter:
        bits = None

        def __getitem__(self, places):
            if self.bits is None:
                self.bits = np.unpackbits(packed.value).astype(bool)
            return self.bits[places]

    return _window_rows(documents, "doc_id", sizes, Filter()).drop("n_words")


def remove_leaked(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with their columns."""
    return documents.join(leaks(documents, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")
