"""Session settings the library is designed for."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Adaptive execution re-plans joins and shuffles from run-time sizes: it turns a
# shuffle join whose side proves small into a broadcast join, splits skewed
# partitions (a hot customer or product), and coalesces small shuffle outputs.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def configure(builder: SparkSession.Builder, shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """Apply the recommended settings to a session builder.

    ``shuffle_partitions`` should be sized so one partition holds roughly
    128 MB of the largest shuffle (the fact load's line join).
    """
    for key, value in RECOMMENDED.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder


_setting_guard = threading.RLock()


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Hold a session setting at ``value`` inside a ``with`` block, then put back what it was.

    One thread at a time, so that none takes another's value for the original.
    """
    with _setting_guard:
        before = spark.conf.get(name)
        spark.conf.set(name, str(value))
        try:
            yield
        finally:
            spark.conf.set(name, before)
