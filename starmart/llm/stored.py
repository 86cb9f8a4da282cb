"""Intermediate tables: written once to the shared folder, so that a lost executor costs no recomputation."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from starmart.config import work_root


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write `rows` as a new Parquet table in the session's shared folder and read it back."""
    path = f"{work_root(rows.sparkSession)}/llm/{name}-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
