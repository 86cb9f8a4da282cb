"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a row of slots of equally many words. Slot `i` gets the golden-ratio
point `frac((i + 0.5) / phi)`; laid over the sources' cumulative shares, these points
give every source its share of any stretch of slots, to within a slot or two. The
k-th slot of a source takes its k-th block of words, after the source's documents
have been shuffled by a keyed hash; when the blocks run out they are taken again.

Slots never exist one by one in a single place: a source's blocks are spread over
ranges of slots that Spark makes, ranks and joins side by side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.stored import stored

# Weights of the sources in order of name, repeating, and the words of the mix
# relative to the words given.
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_REPEATS = 2

_GOLDEN = (5**0.5 - 1) / 2
# Slots of the mix at most, words of a slot at least, and how finely sources are cut
# for running totals.
_MOST_SLOTS = 1 << 20
_LEAST_BLOCK = 64
_SLOTS_PER_CHUNK = 1 << 12
_CHUNK_BITS = 10
_SPACE, _NO_SPACE = "[\\x20\\x09-\\x0D]", "[^\\x20\\x09-\\x0D]"


def word_count(text: Column) -> Column:
    """Number of words of a text, split at ASCII spaces; null texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(f"{_NO_SPACE}+")), F.lit(0)).cast("long")


def targets(
    sizes: dict[str | None, int],
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    most: float = MOST_REPEATS,
) -> dict[str | None, float]:
    """Words wanted of each source, given its size.

    Sources in code point order of their names (null last) get the weights in turn
    and share `share` times all words by weight. No source gives more than `most`
    times its size; what is over goes to the others by weight, until none is above.
    """
    names = sorted((x for x in sizes if x is not None), key=lambda x: [ord(c) for c in x]) + [None] * (None in sizes)
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    wanted: dict[str | None, float] = {}
    left, open_names = share * sum(sizes.values()), names
    while open_names:
        per_weight = left / sum(weight[x] for x in open_names)
        full = [x for x in open_names if per_weight * weight[x] > most * sizes[x]]
        if not full:
            return wanted | {x: per_weight * weight[x] for x in open_names}
        wanted |= {x: float(most * sizes[x]) for x in full}
        left -= sum(wanted[x] for x in full)
        open_names = [x for x in open_names if x not in full]
    return wanted


def with_total_before(rows: DataFrame, order: list[str], value: str, name: str) -> DataFrame:
    """Add the sum of `value` over all earlier rows of the same `_source`, in `order`.

    `_chunk` must not fall as `order` rises: chunks are summed first and ordered
    among themselves, so no task holds a whole source.
    """
    inside = Window.partitionBy("_source", "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("_source").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = rows.groupBy("_source", "_chunk").agg(F.sum(value).alias("_sum"))
    chunks = chunks.select("_source", "_chunk", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_earlier"))
    total = F.col("_earlier") + F.coalesce(F.sum(value).over(inside), F.lit(0))
    return rows.join(chunks, ["_source", "_chunk"]).withColumn(name, total).drop("_earlier")


def schedule(spark: SparkSession, wanted: list[int], block: int) -> DataFrame:
    """Deal slots of `block` words to sources: columns `_source`, `_rank` and `slot`.

    `wanted[i]` is the number of words source `i` gives. A source that the points
    leave a slot short gets its last slots at the end of the mix.
    """
    slots = sum(-(-x // block) for x in wanted)
    total = sum(wanted) or 1
    edges, done = [], 0
    for x in wanted[:-1]:
        done += x
        edges.append(done / total)
    point = (F.col("slot") + 0.5) * _GOLDEN % 1
    chosen = F.size(F.filter(F.array(*map(F.lit, edges)).cast("array<double>"), lambda edge: edge <= point))
    dealt = spark.range(slots).select(F.col("id").alias("slot"))
    dealt = dealt.select("slot", chosen.alias("_source"), F.expr(f"slot div {_SLOTS_PER_CHUNK}").alias("_chunk"), F.lit(1).alias("_one"))
    ranked = with_total_before(dealt, ["slot"], "_one", "_rank")
    needed = spark.createDataFrame([(i, -(-x // block)) for i, x in enumerate(wanted)], "_source int, _needed long")
    given = dealt.groupBy("_source").agg(F.count("*").alias("_given"))
    short = (
        needed.join(given, "_source", "left")
        .withColumn("_given", F.coalesce("_given", F.lit(0)))
        .where("_given < _needed")
        .select("_source", F.explode(F.expr("sequence(_given, _needed - 1)")).alias("_rank"))
        .select("_source", "_rank", (F.lit(slots) + F.col("_rank")).alias("slot"))
    )
    return ranked.select("_source", "_rank", "slot").unionByName(short)


def mix(
    documents: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    most: int = MOST_REPEATS,
) -> tuple[DataFrame, DataFrame]:
    """Mix documents so that their sources reach target weights.

    Returns two tables. The first has a row per document: `doc_id`, `source`, `size`
    (words), `source_size` and `target` (words wanted of its source). The second is
    the mix: a row for each stretch of a document in a slot, with `doc_id`, `slot`,
    `size`, `pass` (0 for the first use of the document), `first_word` and `words`. Documents
    without words take no part in it. A source gives its target, rounded to words.
    One row per source is kept on Spark's driver.
    """
    spark = documents.sparkSession
    place = F.xxhash64(F.lit("mix"), "doc_id")
    sized = stored(
        documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), place.alias("_place")), "sizes"
    )
    sizes = {row["source"]: row["n"] for row in sized.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    wanted = targets(sizes, weights, share, most)
    names = list(sizes)
    whole = [min(round(wanted[x]), most * sizes[x]) for x in names]
    block = max(_LEAST_BLOCK, sum(whole) // _MOST_SLOTS)
    facts = spark.createDataFrame(
        [(x, i, sizes[x], float(wanted[x]), whole[i]) for i, x in enumerate(names)],
        "_name string, _source int, source_size long, target double, _whole long",
    )
    known = sized.join(F.broadcast(facts), F.col("source").eqNullSafe(F.col("_name"))).drop("_name")
    streams = with_total_before(
        known.where("size > 0").withColumn("_chunk", F.shiftright("_place", 64 - _CHUNK_BITS)),
        ["_place", "doc_id", "size"],
        "size",
        "_offset",
    )
    uses = streams.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(most - 1))))
    uses = uses.withColumn("_from", F.col("pass") * F.col("source_size") + F.col("_offset"))
    uses = uses.withColumn("_to", F.least(F.col("_from") + F.col("size"), "_whole")).where("_from < _to")
    parts = uses.withColumn("_rank", F.explode(F.expr(f"sequence(_from div {block}, (_to - 1) div {block})")))
    begin = F.greatest("_from", F.col("_rank") * block)
    stop = F.least("_to", (F.col("_rank") + 1) * block)
    mixed = parts.join(schedule(spark, whole, block), ["_source", "_rank"]).select(
        "doc_id", "slot", "size", "pass", (begin - F.col("_from")).alias("first_word"), (stop - begin).alias("words")
    )
    return known.select("doc_id", "source", "size", "source_size", "target"), mixed


def words_taken(documents: DataFrame) -> DataFrame:
    """Per document, its size, its source's size and target, and the words the mix takes of it."""
    known, mixed = mix(documents)
    taken = mixed.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    return known.join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mix as documents: a row for each use of a document, with its text as far as the mix takes it.

    Added are `pass` (0 for the first use), `slot` (where the use begins; the order of the
    mix) and `words` (taken), in place of columns of these names. Documents that the mix leaves out
    have no row. `doc_id` must be unique.
    """
    _, mixed = mix(documents)
    uses = mixed.groupBy("doc_id", "pass").agg(
        F.min("slot").alias("slot"), F.sum("words").alias("words"), F.first("size").alias("size")
    )
    # Whole rows are joined as structs, so that no column of the documents can clash.
    document, use = F.col("document"), F.col("use")
    # A use starts with the first word, and only a source's last use ends before the document does.
    words = F.regexp_extract_all(document["text"], F.lit(f"{_SPACE}*{_NO_SPACE}+"), F.lit(0))
    start = F.array_join(F.slice(words, 1, use["words"].cast("int")), "")
    text = F.when(use["words"] < use["size"], start).otherwise(document["text"])
    added = ["pass", "slot", "words"]
    return (
        documents.select(F.struct("*").alias("document"))
        .join(uses.select(F.struct("*").alias("use")), document["doc_id"].eqNullSafe(use["doc_id"]))
        .select(
            *[(text if c == "text" else document[c]).alias(c) for c in documents.columns if c not in added],
            *[use[c].alias(c) for c in added],
        )
    )
