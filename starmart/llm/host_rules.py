"""Quality rules judged with the record of the host that a document comes from.

Every text is measured by the same rules. Per host, the share of documents that fail is
counted and drawn towards the share of all hosts by a beta prior fitted to the hosts
themselves, so a host with few documents is judged mostly by the others' record. Documents of
a host whose share stays above `MOST_FAILING` have to meet stricter limits than those of others.

A word is a run of characters other than space, tab and line breaks. All of it is SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.stored import stored

SPACE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

# A text fails with fewer words, or with a larger percentage of words in repeated windows.
LEAST_WORDS = 20
MOST_REPEATED = 30

# Symbols per hundred words, repeated lines per hundred words, and code points per word that a text
# may have: usual limits, and those for hosts with a bad record.
LIMITS = {"symbols": (50, 10), "lines": (10, 3), "word_length": (40, 15)}

# A host has a bad record if more of its documents fail the strict limits.
MOST_FAILING = 0.5


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _covered(windows: Column) -> Column:
    """Words inside windows whose hash occurs twice or more; `windows` holds one hash per starting word."""

    def cover(placed: Column) -> Column:
        hash_at = lambda k: F.get(placed, k)["hash"]
        repeated = F.filter(placed, lambda x, k: (hash_at(k - 1) == x["hash"]) | (hash_at(k + 1) == x["hash"]))
        starts = F.sort_array(F.transform(repeated, lambda x: x["at"]))
        steps = lambda at: F.transform(at, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - x, F.lit(WINDOW))))
        return _let(starts, lambda at: F.aggregate(steps(at), F.lit(0).cast("long"), lambda a, b: a + b))

    placed = F.sort_array(F.transform(windows, lambda x, k: F.struct(x.alias("hash"), k.alias("at"))))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), _let(placed, cover)).otherwise(F.lit(0).cast("long"))


def _of_words(text: Column) -> Column:
    """Number of words, and of words in repeated windows. Windows are compared by 64-bit hashes."""
    words = F.filter(F.split(text, f"[{SPACE}]+"), lambda x: x != "")
    hashes = F.transform(words, lambda x: F.xxhash64(x))

    def count(known: Column) -> Column:
        ahead = lambda x, k: F.xxhash64(x, *(F.get(known, k + step) for step in range(1, WINDOW)))
        windows = F.slice(F.transform(known, ahead), 1, F.greatest(F.size(known) - WINDOW + 1, F.lit(0)))
        return F.struct(F.size(known).cast("long").alias("n_words"), _let(windows, _covered).alias("n_repeat_words"))

    return _let(hashes, count)


def measure(documents: DataFrame, host: str = "source") -> DataFrame:
    """Measure every whole text: `doc_id`, `host`, counts and `base_failed`.

    A null text holds no words. Rows are measured one by one, repeated ones too; other columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{SPACE}]"))
    rows = documents.select("doc_id", F.col(host).alias("host"), _of_words(text).alias("words"),
                            F.length(F.regexp_replace(text, f"[{SPACE}]+", "")).cast("long").alias("word_chars"),
                            F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
                            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return rows.select("doc_id", "host", "words.n_words", "word_chars", "n_symbols", "n_dup_lines", "words.n_repeat_words") \
        .withColumn("base_failed", failed)


def _breaks(strict: bool) -> Column:
    """Whether a measured text breaks the limits, the strict or the usual ones."""
    limit = {name: pair[strict] for name, pair in LIMITS.items()}
    return ((100 * F.col("n_symbols") > limit["symbols"] * F.col("n_words"))
            | (100 * F.col("n_dup_lines") > limit["lines"] * F.col("n_words"))
            | (F.col("word_chars") > limit["word_length"] * F.col("n_words")))


def host_records(measured: DataFrame) -> DataFrame:
    """Per host: documents, those that fail, and the failing share after shrinking (`rate`).

    The prior is a beta distribution whose mean is the share over all documents and whose weight
    follows from how much more the hosts' shares differ than chance would have it. Hosts that don't
    differ all get the common share. A null host is one more host.
    """
    hosts = measured.groupBy("host").agg(
        F.count("*").alias("documents"), F.count_if(F.col("base_failed") | _breaks(strict=True)).alias("failing"))
    hosts = stored(hosts, "hosts")
    all_hosts = hosts.agg(F.count("*"), F.sum("documents"), F.sum("failing"), F.sum(F.col("failing") ** 2 / F.col("documents")),
                          F.sum(F.col("documents").cast("double") ** 2)).first()
    weight, mean = prior(*(float(x or 0) for x in all_hosts))
    return hosts.withColumn("rate", (F.col("failing") + F.lit(weight * mean)) / (F.col("documents") + F.lit(weight)))


def prior(hosts: float, documents: float, failing: float, squares: float, sizes: float) -> tuple[float, float]:
    """Weight (in documents) and mean of the beta prior, by the method of moments.

    `squares` sums failing**2 / documents over the hosts, `sizes` documents**2.
    """
    if not documents:
        return 1.0, 0.0
    mean = failing / documents
    chance = mean * (1 - mean)
    between = squares - documents * mean**2 - (hosts - 1) * chance
    room = chance * (documents - sizes / documents - (hosts - 1))
    alike = between / room if room > 0 else 0.0  # correlation of two documents of one host
    return 1 / min(max(alike, 1e-9), 0.999) - 1, mean


def judge(documents: DataFrame, host: str = "source") -> DataFrame:
    """A verdict per document: its measures, its host's `host_rate`, and `kept`.

    Texts that fail the base rules or break the usual limits are not kept; nor are those that break the
    strict limits and come from a host with a bad record. Null and empty texts fail.
    """
    measured = stored(measure(documents, host), "measures")
    records = stored(host_records(measured).select(F.col("host").alias("_host"), F.col("rate").alias("host_rate")), "records")
    strict = F.col("host_rate") > MOST_FAILING
    return measured.join(records, F.col("host").eqNullSafe(F.col("_host")), "left").drop("_host") \
        .withColumn("kept", ~(F.col("base_failed") | _breaks(strict=False) | (strict & _breaks(strict=True))))
