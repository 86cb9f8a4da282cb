"""Document fingerprints: SimHash votes and Hamming-radius search, in DataFrame functions only.

Every word of a text, lower-cased, is hashed to 64 bits and votes on each bit, with
its weight where the hash has a one and against it where it has a zero, as often as
it occurs. The signs of the 64 sums are the fingerprint, so texts that share most
words differ in few bits.

To find fingerprints within a Hamming radius, the 64 bits are cut into blocks and
one table is made for every choice of blocks that must agree: with `radius`
differing bits, at least `blocks - radius` blocks are equal, so every pair within
the radius meets in one of the tables.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.stored import stored

# A word's weight is its length in bytes, up to this: short words are mostly the
# language's own, long ones tell documents apart.
LONGEST = 16
RADIUS = 3
BLOCKS = 6

# Rows of one range when rows are put in order, and the most ranges made of a table:
# the table of range starts is broadcast, and so stays under a few megabytes.
ROWS_PER_RANGE = 5_000
MOST_RANGES = 50_000

_PAIR_OF_COUNTERS = 0x0000000100000001


def fingerprints(rows: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """Fingerprint the text of every row as the bigint column `fingerprint`, beside `keys`.

    Rows that agree in `keys` are taken as one row and its copies. Null and blank
    texts get the fingerprint 0. Columns other than `keys` are dropped.
    """
    words = F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), "[ \\t-\\r]+")
    votes = rows.select(*keys, F.explode(words).alias("_word")).select(
        *keys,
        F.xxhash64("_word").alias("_term"),
        F.least(F.octet_length("_word"), F.lit(LONGEST)).cast("long").alias("_weight"),
    )
    # One bigint sums the weights of the ones of two bits, 32 places apart.
    sums = [
        F.sum(F.shiftrightunsigned("_term", bit).bitwiseAND(F.lit(_PAIR_OF_COUNTERS)) * F.col("_weight")).alias(
            f"_ones{bit}"
        )
        for bit in range(32)
    ]
    counted = votes.groupBy(*keys).agg(F.sum("_weight").alias("_total"), *sums)
    low = [F.col(f"_ones{bit}").bitwiseAND(F.lit(0xFFFFFFFF)) for bit in range(32)]
    high = [F.shiftrightunsigned(f"_ones{bit}", 32) for bit in range(32)]
    signs = F.array(*[(ones * 2 > F.col("_total")).cast("long") for ones in reversed(low + high)])
    bits = F.aggregate(signs, F.lit(0).cast("long"), lambda done, sign: F.shiftleft(done, 1).bitwiseOR(sign))
    return counted.select(*keys, bits.alias("fingerprint"))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as 16 hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def likeness(left: Column, right: Column) -> Column:
    """The share of equal bits of two fingerprints."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / F.lit(64.0)


def with_next(rows: DataFrame, order: str, columns: dict[str, str]) -> DataFrame:
    """Add to each row columns of the row that follows it by `order`, an integer column.

    `columns` maps a column to the name its following value gets. The last row is
    followed by the first; rows without a place come first; ties follow each other
    in the order of `columns`. Ranges of places are put in order side by side, each
    with a copy of the first row of the next range.
    """
    span = rows.agg(F.min(order).alias("low"), F.max(order).alias("high"), F.count("*").alias("n")).first()
    low = (span["low"] or 0) - 1
    ranges = min(MOST_RANGES, span["n"] // ROWS_PER_RANGE + 1)
    width = ((span["high"] or 0) - low) // ranges + 1
    placed = rows.withColumn("_place", F.coalesce(F.col(order), F.lit(low)).cast("long"))
    placed = placed.withColumn("_range", F.expr(f"(_place - ({low}L)) div {width}L"))
    firsts = placed.groupBy("_range").agg(F.min("_place").alias("_place"))
    # One row per range, at most MOST_RANGES: small enough for one window and for a broadcast.
    before = Window.partitionBy(F.lit(0)).orderBy("_range")
    last = F.max("_range").over(Window.partitionBy(F.lit(0)))
    firsts = firsts.select("_place", F.coalesce(F.lag("_range").over(before), last).alias("_before"))
    host = F.struct(F.col("_range").alias("range"), F.lit(0).alias("guest"))
    guest = F.struct(F.col("_before").alias("range"), F.lit(1).alias("guest"))
    copies = F.when(F.col("_before").isNotNull(), F.array(host, guest)).otherwise(F.array(host))
    spread = placed.join(F.broadcast(firsts), "_place", "left").withColumn("_home", F.explode(copies))
    ordered = Window.partitionBy("_home.range").orderBy("_home.guest", "_place", *columns)
    following = [F.lead(column).over(ordered).alias(name) for column, name in columns.items()]
    return spread.select(*rows.columns, "_home", *following).where("_home.guest = 0").drop("_home")


def block_keys(fingerprint: Column, radius: int = RADIUS, blocks: int = BLOCKS) -> Column:
    """The keys of a fingerprint in every permuted table, as an array of (table, key)."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << edges[i + 1]) - 1) ^ ((1 << edges[i]) - 1) for i in range(blocks)]
    keys = []
    for table, chosen in enumerate(combinations(range(blocks), blocks - radius)):
        mask = sum(masks[i] for i in chosen)
        mask -= (mask >> 63) << 64
        keys.append(F.struct(F.lit(table).alias("table"), fingerprint.bitwiseAND(F.lit(mask).cast("long")).alias("key")))
    return F.array(*keys)


def within_radius(
    queries: DataFrame, fingerprinted: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS
) -> DataFrame:
    """All pairs of a query's and a table's fingerprint that differ in at most `radius` bits.

    Both inputs need a bigint column `fingerprint`; each distinct value takes part
    once, so copies add no pairs, and null fingerprints find nothing. Returns
    `query`, `fingerprint` and `distance`.
    """
    if not 0 <= radius < blocks:
        raise ValueError("radius must be at least 0 and less than the number of blocks")
    left = queries.select(F.col("fingerprint").alias("query")).where("query is not null").distinct()
    right = fingerprinted.select("fingerprint").where("fingerprint is not null").distinct()
    left = left.withColumn("_at", F.explode(block_keys(F.col("query"), radius, blocks)))
    right = right.withColumn("_at", F.explode(block_keys(F.col("fingerprint"), radius, blocks)))
    distance = F.bit_count(F.col("query").bitwiseXOR(F.col("fingerprint")))
    return (
        left.join(right, "_at")
        .withColumn("distance", distance)
        .where(F.col("distance") <= radius)
        .select("query", "fingerprint", "distance")
        .distinct()
    )


def half_replaced(documents: DataFrame) -> DataFrame:
    """Compare every document with an edited version of itself and with the next document.

    The edited text has the document's last half (rounded down) replaced by as many
    first characters of the next document by `doc_id`. Returns per document its
    length in characters, the edited text's SHA-256, both fingerprints, their
    likeness, and the likeness to the next document's fingerprint.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("following", F.lit(1), half))
    both = (
        with_next(texts, "doc_id", {"text": "following"})
        .select("doc_id", F.length("text").cast("long").alias("n_chars"), "text", edited.alias("edited"))
        .withColumn("edited_sha256", F.sha2("edited", 256))
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            F.posexplode(F.array("text", "edited")).alias("is_edited", "text"),
        )
    )
    keys = ["doc_id", "n_chars", "edited_sha256"]
    prints = (
        fingerprints(both, [*keys, "is_edited"])
        .groupBy(*keys)
        .agg(
            F.max(F.when(F.col("is_edited") == 0, F.col("fingerprint"))).alias("own"),
            F.max(F.when(F.col("is_edited") == 1, F.col("fingerprint"))).alias("edited"),
        )
    )
    return with_next(stored(prints, "fingerprints"), "doc_id", {"own": "next"}).select(
        *keys,
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"),
    )
