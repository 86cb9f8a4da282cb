"""WARC archives of web pages, written and read as tables of record chunks.

A page becomes a `response` record, or a `revisit` record if a page with a larger
`page_id` holds the same payload. Long payloads are written as segments, which the
format provides for: a first record and numbered `continuation` records. Reading
gives a row per record identifier and chunk number; the digest of a payload in
several chunks is carried from chunk to chunk, so a record never has to fit into
memory in one piece.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Characters of one chunk at most; payloads of fewer bytes are never revisits.
CHUNK = 16_384
LEAST_REVISITED = 1_000

_VERSION = "WARC/1.0\r\n"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def _chunks(payload: Column, size: int) -> Column:
    """Cut a payload into chunks; one that holds the version line is cut within it.

    So the version line only ever starts a record, and archives can be split there.
    """
    apart = F.split(payload, r"(?<=WARC/)(?=1\.0\r\n)")

    def cut(part: Column) -> Column:
        count = F.greatest(F.ceil(F.length(part) / size), F.lit(1)).cast("int")
        return F.transform(F.sequence(F.lit(0), count - 1), lambda k: F.substring(part, k * size + 1, F.lit(size)))

    return F.flatten(F.transform(apart, cut))


def write(pages: DataFrame, path: str, chunk: int = CHUNK) -> None:
    """Write a record for every row of `pages` (`page_id`, `url`, `html`) to archives in `path`.

    Null html is an empty payload and a null url an empty one. `page_id` must be
    unique; rows without one are given an identifier of their own and are responses.
    """
    payload = F.coalesce("html", F.lit(""))
    digests = pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("bytes"))
    kept = (
        digests.where(F.col("bytes") >= LEAST_REVISITED)
        .groupBy("digest")
        .agg(F.max("page_id").alias("kept"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    revisits = digests.join(kept, "digest").where("page_id < kept").select("page_id", "kept")
    rows = pages.select("page_id", "url", payload.alias("payload")).join(revisits, "page_id", "left")
    rows = rows.withColumns(
        {
            "digest": F.sha1("payload"),
            "bytes": F.octet_length("payload"),
            "record": F.coalesce(_record_id(F.col("page_id")), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))),
        }
    )
    stored = F.when(F.col("kept").isNull(), F.col("payload")).otherwise("")
    rows = rows.select("*", F.posexplode(_chunks(stored, chunk)).alias("at", "part")).drop("payload")
    first, revisit = F.col("at") == 0, F.col("kept").isNotNull()
    block = F.when(first & ~revisit, F.concat(F.lit(_HTTP), "part")).otherwise(F.col("part"))

    def field(name: str, value: Column, when: Column | None = None) -> Column:
        line = F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))
        return line if when is None else F.when(when, line).otherwise("")

    kind = F.when(~first, "continuation").when(revisit, "revisit").otherwise("response")
    segment = F.concat(F.regexp_replace("record", ">$", "/"), (F.col("at") + 1).cast("string"), F.lit(">"))
    record = F.concat(
        F.lit(_VERSION),
        field("WARC-Type", kind),
        field("WARC-Record-ID", F.when(first, F.col("record")).otherwise(segment)),
        field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Segment-Number", F.col("at") + 1),
        field("WARC-Segment-Origin-ID", F.col("record"), ~first),
        field("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", ""), first),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest"), first),
        field("WARC-Payload-Length", F.col("bytes"), first),
        field("WARC-Refers-To", F.coalesce(_record_id(F.col("kept")), F.lit("")), first & revisit),
        field("Content-Type", F.lit("application/http; msgtype=response"), first),
        field("Content-Length", F.octet_length(block)),
        F.lit("\r\n"),
        block,
        F.lit("\r\n"),
    )
    rows.select(record.alias("value")).write.option("lineSep", "\r\n").option("compression", "gzip").text(path)


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read archives as a row per record and chunk number.

    Columns: `record`, `chunk` (from 1), `type`, `digest`, `bytes`, `refers_to` (of a
    record's first chunk) and `content`. Fails on a record whose length is wrong.
    """
    text = spark.read.option("lineSep", _VERSION).text(path).where("value != ''")
    split = F.expr("instr(value, '\\r\\n\\r\\n')")
    rows = text.select(F.substring("value", F.lit(1), split + 1).alias("head"), F.substring("value", split + 4, F.length("value") - split - 7).alias("block"))

    def field(name: str) -> Column:
        return F.nullif(F.regexp_extract("head", f"(?:^|\\n){name}: ([^\\r]*)", 1), F.lit(""))

    wrong = F.octet_length("block") != field("Content-Length").cast("long")
    block = F.when(wrong, F.raise_error(F.concat(F.lit("damaged record: "), "head"))).otherwise(F.col("block"))
    kind = field("WARC-Type")
    return rows.select(
        F.coalesce(field("WARC-Segment-Origin-ID"), field("WARC-Record-ID")).alias("record"),
        field("WARC-Segment-Number").cast("int").alias("chunk"),
        kind.alias("type"),
        F.regexp_replace(field("WARC-Payload-Digest"), "^sha1:", "").alias("digest"),
        field("WARC-Payload-Length").cast("long").alias("bytes"),
        field("WARC-Refers-To").alias("refers_to"),
        F.when(kind == "response", F.expr("substring(block, instr(block, '\\r\\n\\r\\n') + 4)")).otherwise(block).alias("content"),
        block.isNotNull().alias("whole"),
    ).where("whole").drop("whole")


def _digest_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the chunks of each record as they pass by, in order."""
    record, digest, size = None, None, 0
    for batch in batches:
        done = []
        for name, content in zip(batch["record"].to_pylist(), batch["content"]):
            if name != record:
                if record is not None:
                    done.append((record, digest.hexdigest(), size))
                record, digest, size = name, hashlib.sha1(), 0
            data = content.as_py().encode()
            digest.update(data)
            size += len(data)
        if done:
            yield _digested(done)
    if record is not None:
        yield _digested([(record, digest.hexdigest(), size)])


def _digested(rows: list[tuple[str, str, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(dict(zip(("record", "found_digest", "found_bytes"), map(list, zip(*rows)))))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """A row per record: `record`, `type`, `bytes` and `digest` of its payload, `refers_to`.

    Digests and lengths of responses are those of the bytes read; revisits, which
    hold no payload, have those of the record they refer to.
    """
    chunks = read_chunks(spark, path)
    long = chunks.where("type = 'continuation'").select("record").distinct()
    in_order = chunks.join(long, "record").repartition("record").sortWithinPartitions("record", "chunk")
    hashed = in_order.select("record", "content").mapInArrow(
        _digest_in_order, "record string, found_digest string, found_bytes long"
    )
    held = F.col("type") == "response"
    firsts = chunks.where("chunk = 1").select(
        "record",
        "type",
        "refers_to",
        F.when(held, F.octet_length("content")).otherwise(F.col("bytes")).cast("long").alias("bytes"),
        F.when(held, F.sha1("content")).otherwise(F.col("digest")).alias("digest"),
    )
    return firsts.join(hashed, "record", "left").select(
        "record",
        "type",
        F.coalesce("found_bytes", "bytes").alias("bytes"),
        F.coalesce("found_digest", "digest").alias("digest"),
        "refers_to",
    )
