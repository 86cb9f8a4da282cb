"""Substring deduplication by sliding spans of sentences.

For every sentence, the shortest run of at least `SENTENCES` sentences and `WORDS` words
that starts with it is hashed, and the shortest that ends with it. A sentence of `LONG`
words is a run by itself too, and so is a document's last sentence from `WORDS` words on,
which may be its only one. Runs are joined over all documents, and the sentences of every
repeated run are removed except where it occurs first, by `doc_id` and place. As the runs
inside a passage depend on nothing around it, they are the same wherever it stands, and
they reach from its first sentence to its last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import tokens
from starmart.llm.stored import stored

SENTENCES = 2
WORDS = 20
LONG = 40
_STOPS = np.isin(np.arange(256), list(b".!?"))


def _spans(words: tokens.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, word after the last, and hash of every run."""
    count = len(words.hashes)
    if not count:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    closes = _STOPS[words.data[words.ends - 1]]
    lines = np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")), side="right") - 1
    closes[lines[lines >= 0]] = True
    closes[words.bounds[1:][words.counts > 0] - 1] = True
    ends = np.flatnonzero(closes) + 1
    begins = np.concatenate([[0], ends[:-1]])
    text = np.searchsorted(words.bounds, begins, side="right") - 1
    first = np.searchsorted(begins, words.bounds[text])
    last = np.searchsorted(ends, words.bounds[text + 1])
    here = np.arange(len(ends))
    onward = np.minimum(np.maximum(here + SENTENCES - 1, np.searchsorted(ends, begins + WORDS)), last)
    back = np.minimum(here - SENTENCES + 1, np.searchsorted(begins, ends - WORDS, side="right") - 1)
    closed = back >= first
    long = ends - begins >= LONG
    begins, stops = (
        np.concatenate(x)
        for x in ((begins, begins[back[closed]], begins[long]), (ends[onward], ends[closed], ends[long]))
    )
    begins, stops = np.divmod(np.unique((begins * (count + 1) + stops)[stops - begins >= WORDS]), count + 1)
    return begins, stops, tokens.run_hashes(words.hashes, begins, stops)


def _span_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for part in tokens.parts(batch["text"]):
            ids = batch["doc_id"].slice(at, len(part))
            at += len(part)
            words = tokens.split_words(part)
            begins, stops, hashes = _spans(words)
            text = np.searchsorted(words.bounds, begins, side="right") - 1
            columns = [hashes.view(np.int64), begins - words.bounds[text], stops - words.bounds[text]]
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(text)), *map(pa.array, columns)], names=["doc_id", "span", "first_word", "end_word"]
            )


def repeated(documents: DataFrame) -> DataFrame:
    """Every run that occurred before, as `doc_id`, `first_word` and `end_word` (exclusive)."""
    rows = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    spans = rows.mapInArrow(_span_rows, "doc_id long, span long, first_word long, end_word long")
    spans = spans.repartition("span")
    firsts = (
        spans.groupBy("span")
        .agg(F.min(F.struct("doc_id", "first_word", "end_word")).alias("first"), F.count("*").alias("times"))
        .where("times > 1")
        .select("span", "first")
    )
    here = F.struct("doc_id", "first_word", "end_word")
    return spans.join(firsts.hint("shuffle_hash"), "span").where(here != F.col("first")).select("doc_id", "first_word", "end_word")


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, found in zip(texts, spans.to_pylist()):
        if not found:
            out.append(text.as_py())
            continue
        words = tokens.split_words(pa.array([text.as_py()], pa.string()))
        gone = np.zeros(len(words.data), bool)
        for span in found:
            begin, stop = words.starts[span["first_word"]], words.ends[span["end_word"] - 1]
            gone[begin:stop] = True
        out.append(words.data[~gone].tobytes().decode().strip())
    return pa.array(out, pa.string())


def deduplicate(documents: DataFrame) -> DataFrame:
    """Remove repeated sentences from the texts, keeping all rows and columns.

    `removed_words` is added, in place of a column of that name. Documents without repeats, null texts and rows without
    a `doc_id` stay as they are; `doc_id` must be unique.
    """
    found = (
        repeated(documents)
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set(F.struct("first_word", "end_word"))).alias("spans"))
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda done, x: F.struct(
            (done["n"] + F.greatest(x["end_word"] - F.greatest(done["end"], x["first_word"]), F.lit(0))).alias("n"),
            F.greatest(done["end"], x["end_word"]).alias("end"),
        ),
    )["n"]
    found = stored(found.withColumn("removed_words", covered), "repeats")
    # What was found is joined as a struct, and under a name that the documents lack.
    name = "found" + "_" * max(map(len, documents.columns))
    found = found.select("doc_id", F.struct("spans", "removed_words").alias(name))
    spans = F.coalesce(F.col(name)["spans"], F.array().cast(found.schema[name].dataType["spans"].dataType))
    text = F.when(F.col(name).isNotNull(), F.arrow_udf(_cut, "string")("text", spans))
    return (
        documents.join(found, "doc_id", "left")
        .withColumn("text", F.coalesce(text, "text"))
        .withColumn("removed_words", F.coalesce(F.col(name)["removed_words"], F.lit(0).cast("long")))
        .select(*[c for c in documents.columns if c != "removed_words"], "removed_words")
    )
