"""Phrases whose words occur together more often than chance, per language, by prefix-free parsing.

Texts are cut into chunks at words picked by their hash, so equal passages give equal chunks
wherever they stand. A chunk runs on for `LONGEST` - 1 words into the next one; a phrase counts for
the chunk that owns its first word, so overlaps count once. Each distinct chunk is read once and
its phrases count as often as the chunk occurs.

Phrases are counted from short to long. A phrase can reach `least` occurrences only if its parts
do, so what earlier counts rule out is never sent over the network. Workers get those counts as a
bitmap of fixed size that never rules out a frequent phrase.

Words are lower-cased (A to Z only) runs between spaces and tabs; phrases end at `.,;:!?` and line
breaks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm import tokens
from starmart.llm.stored import stored

LONGEST = 5
UNKNOWN_LANGUAGE = "und"

# About one word in this many starts a new chunk.
CHUNK_WORDS = 32

# Bits of the map of frequent phrases: 8 MB, however many phrases there are.
_BITS = 26

# Chunks fall into this many buckets by their hash, so that a phrase can be looked up in few of them.
_BUCKETS = 1024
_IN_BUCKET = (1 << 53) + 1  # moves a bucket's number to both ends of a key

# The best phrases of a language are first sought in this many parts of it.
_PARTS = 32

_BREAK, _GAP = ord("\n"), ord(" ")
_SEPARATORS = np.zeros(256, np.uint8)
_SEPARATORS[list(b" \t")] = _GAP
_SEPARATORS[list(b".,;:!?\n\x0b\x0c\r")] = _BREAK


def _strings(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> pa.Array:
    raw = data.tobytes()
    return pa.array([raw[a:b] for a, b in zip(begins.tolist(), ends.tolist())], pa.string())


def _next(places: np.ndarray, at: np.ndarray, none: int) -> np.ndarray:
    """For each value of `at`, the first of the sorted `places` that is not before it."""
    return np.append(places, none)[np.searchsorted(places, at)]


def _cut(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All chunks of some texts, the number of words each owns, and the text each is from."""
    data, offsets = tokens.text_bytes(texts)
    closed = np.full(len(data) + len(texts), _BREAK, np.uint8)  # every text ends with a break
    for i, (begin, end) in enumerate(zip(offsets, offsets[1:])):
        closed[begin + i : end + i] = data[begin:end]
    kind = _SEPARATORS[closed]
    inside = np.concatenate([[False], kind == 0])
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    count = len(starts)
    if not count:
        return pa.array([], pa.string()), starts, starts
    ending = _next(np.flatnonzero(kind == _BREAK), ends, len(kind)) < np.append(starts[1:], len(kind))
    keep = inside[1:].copy()
    keep[ends] = True  # one separator after each word
    plain = tokens.lower(closed[keep])
    after = np.cumsum(ends - starts + 1) - 1
    plain[after] = np.where(ending, _BREAK, _GAP)

    words = tokens.split_words(_strings(plain, np.array([0]), np.array([len(plain)])))
    first = np.searchsorted(starts, offsets[:-1] + np.arange(len(texts)))
    begins = np.union1d(first[first < count], np.flatnonzero(words.hashes % np.uint64(CHUNK_WORDS) == 0))
    stops = np.append(begins[1:], count)
    reach = np.minimum(stops + LONGEST - 1, _next(np.flatnonzero(ending), stops - 1, count) + 1)
    chunks = _strings(plain, words.starts[begins], after[reach - 1])
    return chunks, stops - begins, np.searchsorted(first, begins, side="right") - 1


def _chunk_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for part in tokens.parts(batch["text"]):
            langs = batch["lang"].slice(at, len(part))
            at += len(part)
            chunks, owned, text = _cut(part)
            yield pa.RecordBatch.from_arrays([langs.take(pa.array(text)), chunks, pa.array(owned)], names=["lang", "chunk", "owned"])


def parse(documents: DataFrame) -> DataFrame:
    """The distinct chunks of each language: `lang`, `chunk`, words it owns (`owned`) and occurrences (`times`)."""
    rows = documents.select("text", F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"))
    chunks = rows.mapInArrow(_chunk_rows, "lang string, chunk string, owned long")
    return chunks.groupBy("lang", "chunk", "owned").agg(F.count("*").alias("times"))


def _marked(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether both of a key's bits, one picked by its first and one by its last digits, are set."""
    places = keys >> np.uint64(64 - _BITS), keys & np.uint64(2**_BITS - 1)
    first, last = ((known[x >> np.uint64(6)] >> (x & np.uint64(63))) & np.uint64(1) == 1 for x in places)
    return first & last


def _phrase_rows(batches: Iterator[pa.RecordBatch], sizes: range, known: np.ndarray | None = None, spell: bool = False) -> Iterator[pa.RecordBatch]:
    """Keys of the phrases of the given sizes and their occurrences, summed up within each part of a batch.

    Each comes with the smallest `bucket` of the chunks that hold it. `known` marks the frequent phrases
    one word shorter than the first of `sizes`. With `spell`, it marks those to return, in chunks of their
    bucket only, with their language and words in place of occurrences.
    """
    for batch in batches:
        at = 0
        for part in tokens.parts(batch["chunk"]):
            rows = batch.slice(at, len(part))
            at += len(part)
            words = tokens.split_words(part)
            here, count, chunk = np.arange(len(words.hashes)), len(words.hashes), words.texts
            owned = here - words.bounds[chunk] < rows["owned"].to_numpy()[chunk]
            ending = np.append(words.data, _BREAK)[words.ends] == _BREAK
            ending[words.bounds[1:] - 1] = True
            stop = _next(np.flatnonzero(ending), here, count) + 1
            lang = rows["lang_key"].to_numpy().view(np.uint64)[chunk]
            keys = lambda size: tokens.mix(tokens.window_hashes(words.hashes, size) ^ lang[: max(count - size + 1, 0)])
            if known is not None and not spell:
                shorter = sizes[0] - 1
                rare = np.flatnonzero(~_marked(known, keys(shorter)))
                stop = np.minimum(stop, _next(rare, here, count) + shorter - 1)
            times, bucket = rows["times"].to_numpy(), rows["bucket"].to_numpy()
            for size in sizes:
                begins = np.flatnonzero(owned & (here + size <= stop))
                found = keys(size)[begins]
                if spell:
                    asked = _marked(known, found ^ (bucket[chunk[begins]].astype(np.uint64) * np.uint64(_IN_BUCKET)))
                    begins, found = begins[asked], found[asked]
                found, one, group = np.unique(found, return_index=True, return_inverse=True)
                key = pa.array(found.view(np.int64))
                if spell:
                    begins = begins[one]
                    phrases = _strings(words.data, words.starts[begins], words.ends[begins + size - 1])
                    yield pa.RecordBatch.from_arrays([key, rows["lang"].take(pa.array(chunk[begins])), phrases], names=["key", "lang", "phrase"])
                else:
                    sums = np.zeros(len(one), np.int64)
                    np.add.at(sums, group, times[chunk[begins]])
                    least = np.full(len(one), _BUCKETS, np.int16)
                    np.minimum.at(least, group, bucket[chunk[begins]])
                    yield pa.RecordBatch.from_arrays([key, pa.array(sums), pa.array(least)], names=["key", "times", "bucket"])


def _map(found: DataFrame) -> np.ndarray:
    """Mark phrases in a bitmap by their key; at most 2**20 rows of it reach the driver."""
    places = F.array(F.shiftrightunsigned("key", 64 - _BITS), F.col("key").bitwiseAND(2**_BITS - 1))
    marks = found.select(F.explode(places).alias("at"))
    bits = F.expr("bit_or(shiftleft(1L, cast(at & 63 as int)))")
    rows = marks.groupBy(F.shiftright("at", 6).alias("place")).agg(bits.alias("bits")).toArrow()
    known = np.zeros(2 ** (_BITS - 6), np.uint64)
    known[rows["place"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return known


def frequent_phrases(chunks: DataFrame, least: int) -> DataFrame:
    """Every phrase of 1 to `LONGEST` words that occurs `least` times or more: `lang`, `phrase`, `size`, `times`.

    Phrases are told apart by 64-bit hashes; only the frequent ones are spelled out, in a last reading.
    """
    chunks = chunks.withColumns({"lang_key": F.xxhash64("lang"), "bucket": F.pmod(F.xxhash64("chunk"), F.lit(_BUCKETS)).cast("short")})
    frequent = known = None
    for sizes in (range(1, 2), range(2, 3), range(3, LONGEST + 1)):
        rows = chunks.mapInArrow(partial(_phrase_rows, sizes=sizes, known=known), "key long, times long, bucket short")
        found = rows.groupBy("key").agg(F.sum("times").alias("times"), F.min("bucket").alias("bucket"))
        found = stored(found.where(F.col("times") >= least), "phrases")
        frequent = found if frequent is None else frequent.unionByName(found)
        known = _map(found) if sizes[-1] < LONGEST else None
    in_bucket = F.col("key").bitwiseXOR(F.col("bucket").cast("long") * _IN_BUCKET)
    spell = partial(_phrase_rows, sizes=range(1, LONGEST + 1), known=_map(frequent.select(in_bucket.alias("key"))), spell=True)
    words = chunks.mapInArrow(spell, "key long, lang string, phrase string").distinct()
    return stored(frequent.join(words, "key").select("lang", "phrase", F.size(F.split("phrase", " ")).alias("size"), "times"), "phrases")


def mine(documents: DataFrame, least: int = 100, absorbed: int = 100, top: int = 2000) -> DataFrame:
    """The `top` phrases of each language by how much oftener they occur than their parts would by chance.

    A phrase of two words or more that occurs `a` >= `least` times is scored at its weakest cut:
    floor(1000 * a * n / (l * r)), where its first words occur `l` times, the rest `r` times, and the
    language has `n` words. Phrases inside a longer one that has at least `absorbed` percent of their
    occurrences are left out. Null texts hold no words, a null `lang` counts as `und`, and repeated rows
    count each time. Returns `lang`, `rank`, `phrase`, `a`, `l`, `r`, `n`, `score`; other columns are not read.
    """
    chunks = stored(parse(documents), "chunks")
    total = chunks.groupBy("lang").agg(F.sum(F.col("owned") * F.col("times")).alias("n"))
    known = frequent_phrases(chunks, least)
    phrases = known.where("size > 1").select("lang", "phrase", "size", F.col("times").alias("a"), F.split("phrase", " ").alias("words"))
    part = lambda begin, length: F.array_join(F.slice("words", begin, length), " ")

    inside = phrases.where("size > 2").select("lang", "words", "size", "a", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length"))
    inside = inside.select("lang", "words", "a", "length", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("begin"))
    inside = inside.groupBy("lang", part(F.col("begin"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer"))
    kept = phrases.join(inside, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < absorbed * F.col("a")))

    cuts = kept.select("lang", "phrase", "size", "a", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("first"),
                       part(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("rest"))
    times = lambda column, name: known.select("lang", F.col("phrase").alias(column), F.col("times").alias(name))
    cuts = cuts.join(times("first", "l"), ["lang", "first"]).join(times("rest", "r"), ["lang", "rest"]).join(total, "lang")
    wide = lambda name: F.col(name).cast("decimal(38,0)")
    cuts = cuts.withColumns({"above": 1000 * wide("a") * wide("n"), "below": wide("l") * wide("r")})
    weakest = F.min(F.struct(F.expr("above div below").alias("score"), "cut", "l", "r")).alias("weakest")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(weakest).select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")

    order = (F.desc("score"), F.desc("a"), F.asc("phrase"))
    ranked = scored.withColumn("_part", F.pmod(F.xxhash64("phrase"), F.lit(_PARTS)))
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "_part").orderBy(*order))).where(F.col("rank") <= top)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
