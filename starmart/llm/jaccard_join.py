"""N-gram Jaccard join: groups documents whose sets of word shingles are alike.

Two documents link when their sets have a Jaccard similarity of at least
`PERCENT` / 100. Put the shingles of all documents in one order; then linked
documents share one of the first few shingles of their sets (a prefix). This holds
for any order, so several are used, and only documents that share prefixes under all
of them are compared:

* An order puts one part of the hash space first, there the shingles that only one
  set has, and then rarer before more frequent ones. Most documents have a prefix
  full of shingles of their own and drop out.
* Documents that share a prefix shingle form a family. The next order, led by another
  part of the hash space, is applied within families and splits them further.
* Sets are compared exactly within the families left, in blocks of bounded size. A
  comparison is skipped where both sets are already connected, so a family gives at
  most a link per member and block, never all its pairs.

Equal sets count as one throughout. While groups are sought, tables are joined by shuffles
only, since the driver would have to hold any that it broadcasts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm import tokens
from starmart.llm.components import components
from starmart.llm.stored import stored

SHINGLE_WORDS = 5
PERCENT = 80
ORDERS = 2

# Sets compared at once are at most two blocks of so many members.
BLOCK = 400
_FILTER_BITS = 24


def _leading(sorted_hashes: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The hashes that can be in a set's prefix, and how many more than that lead the order.

    The lowest hashes lead; their part of the hash space holds twice the share of a
    set that a prefix takes.
    """
    prefix = len(sorted_hashes) - -(-percent * len(sorted_hashes) // 100) + 1
    leading = int(np.searchsorted(sorted_hashes, np.uint64(_limit(percent))))
    return sorted_hashes[: max(prefix, leading)], leading - prefix


def _limit(percent: int) -> int:
    return min(2 * (100 - percent), 50) * 2**64 // 100 - 1


def _sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for part in tokens.parts(texts):
        hashes, bounds = tokens.shingles(tokens.split_words(part), size)
        for begin, end in zip(bounds[:-1], bounds[1:]):
            yield np.unique(hashes[begin:end])


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in arrays])])
    flat = np.concatenate([np.zeros(0, np.uint64), *arrays]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat))


def _node(found: np.ndarray) -> int | None:
    """The hash that stands for a whole set; none for the empty set."""
    if not len(found):
        return None
    total = tokens.mix(found ^ np.uint64(1)).sum(dtype=np.uint64, keepdims=True)
    return int(tokens.mix(tokens.mix(total) + np.uint64(len(found))).view(np.int64)[0])


def _scan(documents: DataFrame, size: int, make: Callable, schema: str, chosen: Broadcast | None = None) -> DataFrame:
    """Read all texts and return columns that `make` gives for the `doc_id`s and sets of a batch.

    Sets are cut anew each time rather than kept: they are larger than the texts.
    `chosen` is a packed filter over hashes of `doc_id`.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = None if chosen is None else np.unpackbits(chosen.value, bitorder="little").astype(bool)
        for batch in batches:
            some = batch if passes is None else batch.filter(pa.array(passes[batch["place"].to_numpy()]))
            if some.num_rows:
                yield pa.RecordBatch.from_pydict(make(some["doc_id"], list(_sets(some["text"], size))))

    rows = documents.select(F.col("doc_id").cast("long"), "text", _place())
    return rows.mapInArrow(scan, schema)


def _place() -> Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - _FILTER_BITS).cast("int").alias("place")


def _summaries(documents: DataFrame, size: int) -> DataFrame:
    """Per document its set's size and the set's hash, `node`, null for empty sets."""

    def make(ids: pa.Array, sets: list[np.ndarray]) -> dict:
        nodes = pa.array([_node(x) for x in sets], pa.int64())
        return {"doc_id": ids, "n_shingles": pa.array([len(x) for x in sets], pa.int64()), "node": nodes}

    return _scan(documents, size, make, "doc_id long, n_shingles long, node long")


def _leaders(documents: DataFrame, size: int, percent: int, order: int, chosen: Broadcast | None) -> DataFrame:
    """Per document the shingles that lead its set under one order, each marked if it comes late."""

    def make(ids: pa.Array, sets: list[np.ndarray]) -> dict:
        sets = [x for x in sets if len(x)]
        found = [_leading(x if order == 0 else np.sort(tokens.mix(x ^ np.uint64(order))), percent) for x in sets]
        return {
            "node": pa.array([_node(x) for x in sets], pa.int64()),
            "spare": pa.array([x[1] for x in found], pa.int32()),
            "leading": _lists([x[0] for x in found]),
        }

    limit = F.lit(_limit(percent))
    rows = _scan(documents, size, make, "node long, spare int, leading array<long>", chosen)
    rows = rows.select("node", "spare", F.explode("leading").alias("shingle"))
    return rows.withColumn("late", (F.col("shingle") < 0) | (F.col("shingle") >= limit))


def _candidates(rows: DataFrame) -> DataFrame:
    """Links `a`, `b` between sets that share a prefix shingle under one order.

    Each shingle links its sets to the smallest of them only.
    """
    dealt = rows.select("shingle", "node", "spare", "late").repartition("shingle")
    # Asking for every column here lets both uses of `dealt` share one shuffle.
    every = [F.min("node").alias("low"), F.max("node").alias("high"), F.max("spare").alias("spare"), F.max("late").alias("late")]
    shared = dealt.groupBy("shingle").agg(F.count("*").alias("often"), *every)
    shared = shared.where("low != high and spare is not null and late is not null").select("shingle", "often")
    kept = dealt.join(shared.hint("shuffle_hash"), "shingle").distinct()
    mine = Window.partitionBy("node")
    ranked = kept.withColumns(
        {
            "shared": F.sum(F.when(~F.col("late"), 1).otherwise(0)).over(mine),
            "rank": F.row_number().over(mine.orderBy("late", "often", "shingle")),
        }
    )
    prefixes = stored(ranked.where("late or rank <= shared - spare").select("shingle", "node"), "prefixes")
    heads = prefixes.groupBy("shingle").agg(F.min("node").alias("head"))
    linked = prefixes.join(heads.hint("merge"), "shingle").where("node != head")
    return linked.select(F.col("node").alias("a"), F.col("head").alias("b")).distinct()


def _filter(documents: DataFrame) -> Broadcast:
    """A packed filter of fixed size over the `doc_id`s given, so that few texts are cut up in vain.

    The executors set the bits, so what reaches the driver does not grow with the documents.
    """
    place = F.col("place") + 1  # Spark's bitmaps count from 1
    parts = documents.select(_place()).groupBy(F.bitmap_bucket_number(place).alias("part"))
    bits = np.zeros((1 << _FILTER_BITS) // 8, np.uint8)
    for part, bitmap in parts.agg(F.bitmap_construct_agg(F.bitmap_bit_position(place))).collect():
        bits[(part - 1) * len(bitmap) : part * len(bitmap)] = np.frombuffer(bitmap, np.uint8)
    return documents.sparkSession.sparkContext.broadcast(bits)


def connect(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect whatever chains of similar sets connect, at most one per set."""
    sizes = np.array([len(x) for x in sets])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    begins = np.cumsum(sizes) - sizes
    holds = np.zeros(int(flat.max()) + 1, np.int64)
    left = np.arange(len(sets))
    links, queue = [], []
    while len(left):
        if not queue:
            queue.append(int(left[0]))
            left = left[1:]
            continue
        at = queue.pop()
        own = flat[begins[at] : begins[at] + sizes[at]]
        # Sets of a size too far from this one's cannot be alike.
        near = left[(sizes[left] * 100 >= percent * sizes[at]) & (sizes[at] * 100 >= percent * sizes[left])]
        if not len(near):
            continue
        holds[own] = 1
        places = np.repeat(begins[near] - (np.cumsum(sizes[near]) - sizes[near]), sizes[near]) + np.arange(sizes[near].sum())
        common = np.add.reduceat(holds[flat[places]], np.cumsum(sizes[near]) - sizes[near])
        holds[own] = 0
        alike = near[common * 100 >= percent * (sizes[near] + sizes[at] - common)]
        links += [(at, int(x)) for x in alike]
        queue += alike.tolist()
        left = left[~np.isin(left, alike)]
    return links


def _compare(sets: DataFrame, percent: int) -> DataFrame:
    """Links between the sets of each family that connect what is alike."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, nodes, members = None, [], []

        def links() -> pa.RecordBatch:
            found = connect(members, percent) if len(members) > 1 else []
            ends = [pa.array([nodes[x[side]] for x in found], pa.int64()) for side in (0, 1)]
            return pa.RecordBatch.from_arrays(ends, names=["a", "b"])

        for batch in batches:
            values = batch["shingles"].values.to_numpy().view(np.uint64)
            bounds = batch["shingles"].offsets.to_numpy()
            for i, (group, node) in enumerate(zip(batch["group"].to_pylist(), batch["node"].to_pylist())):
                if group != key:
                    yield links()
                    key, nodes, members = group, [], []
                nodes.append(node)
                members.append(values[bounds[i] : bounds[i + 1]].copy())
        yield links()

    return sets.repartition("group").sortWithinPartitions("group", "node").mapInArrow(blocks, "a long, b long")


def _blocks(family: DataFrame) -> DataFrame:
    """The groups in which each set of a family is compared: pairs of blocks, if it has several."""
    counts = family.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda k: k != block)
    pairs = F.when(F.col("blocks") == 1, F.array(F.lit("0"))).otherwise(
        F.transform(others, lambda k: F.concat_ws("-", F.least(k, block), F.greatest(k, block)))
    )
    compared = family.join(counts.hint("merge"), "family").select("node", "family", F.explode(pairs).alias("pair"))
    return compared.select("node", F.concat_ws(":", "family", "pair").alias("group"))


def groups(documents: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT, orders: int = ORDERS) -> DataFrame:
    """Group documents by chains of links between similar ones.

    Returns `doc_id`, `n_shingles` and `component_id`, the smallest `doc_id` of the
    group. A text of fewer than `size` words is one shingle. Null and blank texts
    have none and stay alone, as do all documents not like any other. Rows without a
    `doc_id` can lead no group; a group of only such rows has a null id.
    """
    known = stored(_summaries(documents, size), "summaries")
    firsts = known.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    family = components(_candidates(_leaders(documents, size, percent, 0, None))).withColumnRenamed("component", "family")
    chosen = _filter(family.join(firsts.hint("merge"), "node"))
    for order in range(1, orders):
        # Shingles count as the same within a family only.
        leaders = _leaders(documents, size, percent, order, chosen).join(family.hint("merge"), "node")
        leaders = leaders.withColumn("shingle", F.xxhash64("family", "shingle"))
        family = components(_candidates(leaders)).withColumnRenamed("component", "family")

    def whole(ids: pa.Array, sets: list[np.ndarray]) -> dict:
        return {"node": pa.array([_node(x) for x in sets], pa.int64()), "shingles": _lists(sets)}

    sets = _scan(documents, size, whole, "node long, shingles array<long>", chosen).join(_blocks(family).hint("merge"), "node")
    linked = components(_compare(sets, percent)).withColumnRenamed("component", "class")
    classes = firsts.join(linked.hint("merge"), "node", "left").withColumn("class", F.coalesce("class", "node"))
    smallest = classes.groupBy("class").agg(F.min("doc_id").alias("component_id"))
    found = classes.join(smallest.hint("merge"), "class").select("node", "component_id")
    return known.join(found.hint("merge"), "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_first(documents: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """One document of each group, the one with the smallest `doc_id`, with its columns.

    Of several rows with one `doc_id` one stays. Rows without a `doc_id` all stay.
    """
    found = groups(documents, size, percent).groupBy("doc_id").agg(
        F.max(F.col("doc_id") != F.col("component_id")).alias("other"), F.count("*").alias("rows"))
    found = stored(found.where("doc_id is not null and (other or rows > 1)"), "copies")
    repeated = documents.join(found.where("not other").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return documents.join(found.select("doc_id"), "doc_id", "left_anti").unionByName(repeated)
