"""Storage of the warehouse on shared files, and the load control table.

Layout under a warehouse root:

- ``load_control/``: append-only Parquet; the row with the highest ``seq``
  per process is that process's state (mark, counters, status, and the run
  directory that holds its table).
- ``<dim_table>/run=<run_id>/``: one complete version of a dimension per
  load. A version becomes visible only when a control row names it, so a
  load stopped before its control write leaves the previous table and mark
  in force.
- ``dim_product``, ``dim_customer`` and ``dim_salesperson`` are kept in buckets of their keys,
  ``<dim_table>/run=<run_id>/bucket=<n>/``. A load writes the buckets that it touches.
- ``dimension_buckets/<dim_table>/run=<run>/``: the buckets of one version and the run that wrote each.
- ``fact_sales/run=<run>/order_month=YYYY-MM-01/``: the fact, partitioned
  by order month. A load writes the months it touches in its own folder.
- ``extracts/<table>/run=<run>/``: the rows that each run extracted for a table; of sales lines, each order's latest
  row per line and the number of rows it stands for.
- ``fact_rejects/run=<run>/``, ``fact_removed/run=<run>/``: lines that a run refused or removed.
- ``fact_months/run=<run>/``: the months of one fact version and the run that
  wrote each; a version becomes visible when a control row names it.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starmart.config import FLOOR_MARK, PROCESS_FACT, PROCESS_TABLE, PROCESSES, STATUS_OK
from starmart.functions.stamps import ntz
from starmart.operators.incremental import latest_per_key
from starmart.schemas import empty, warehouse_schema

CREATED_RUN = "created"
BUCKETS = "bucket int, written string, rows bigint, buckets int"
REJECTS = "line_id bigint, order_id bigint, reason string, changed_at timestamp_ntz"


def new_run_id(load_ts: datetime) -> str:
    return f"{load_ts:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:10]}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def remove_own_output(spark: SparkSession, path: str) -> None:
    """Delete a folder this process wrote earlier in the same run (a staged copy)."""
    p, fs = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


class Warehouse:
    """A star-schema warehouse stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ---- locations -------------------------------------------------------
    @property
    def control_path(self) -> str:
        return f"{self.root}/load_control"

    def table_path(self, table: str, run: str) -> str:
        return f"{self.root}/{table}/run={run}"

    def stage_path(self, table: str, run: str) -> str:
        return f"{self.root}/_staging/{table}/run={run}"

    def months_path(self, run: str) -> str:
        return f"{self.root}/fact_months/run={run}"

    def buckets_path(self, table: str, run: str) -> str:
        return f"{self.root}/dimension_buckets/{table}/run={run}"

    def extract_path(self, table: str, run: str) -> str:
        return f"{self.root}/extracts/{table}/run={run}"

    def removed_path(self, run: str) -> str:
        return f"{self.root}/fact_removed/run={run}"

    def rejects_path(self, run: str) -> str:
        return f"{self.root}/fact_rejects/run={run}"

    # ---- creation --------------------------------------------------------
    def exists(self) -> bool:
        return path_exists(self.spark, self.control_path)

    def create(self) -> None:
        """Create empty typed tables and seed one control row per process, if absent."""
        if self.exists():
            return
        for process in PROCESSES:
            table = PROCESS_TABLE[process]
            writer = empty(self.spark, table).write.mode("errorifexists")
            if table == "fact_sales":
                writer = writer.partitionBy("order_month")
            writer.parquet(self.table_path(table, CREATED_RUN))
        rows = [
            (process, FLOOR_MARK, FLOOR_MARK, 0, 0, STATUS_OK, None, CREATED_RUN, i, CREATED_RUN, 0)
            for i, process in enumerate(PROCESSES)
        ]
        self.spark.createDataFrame(rows, warehouse_schema("load_control")).coalesce(1) \
            .write.mode("errorifexists").parquet(self.control_path)

    def reset(self) -> None:
        """Point every process at new empty tables with the floor mark and zero counters.

        Old versions stay on disk, unreferenced; nothing is deleted.
        """
        self.create()
        run = new_run_id(datetime.now())
        for process in PROCESSES:
            table = PROCESS_TABLE[process]
            writer = empty(self.spark, table).write.mode("errorifexists")
            if table == "fact_sales":
                writer = writer.partitionBy("order_month")
            writer.parquet(self.table_path(table, run))
        for process in PROCESSES:
            self.append_control(process, last_run_at=FLOOR_MARK, mark=FLOOR_MARK, rows_inserted=0,
                                rows_updated=0, status=STATUS_OK, message=None, run_id=run,
                                table_run=run, max_sk=0)

    # ---- control table ---------------------------------------------------
    def control(self) -> DataFrame:
        return self.spark.read.schema(warehouse_schema("load_control")).parquet(self.control_path)

    def control_state(self) -> DataFrame:
        """The latest control row of each process."""
        return latest_per_key(self.control(), "process", "seq")

    def state(self, until: datetime | None = None) -> dict[str, dict]:
        """Latest control row per process, as a small dict on the driver; of runs up to ``until``, if given."""
        rows = self.control_state() if until is None else \
            latest_per_key(self.control().where(F.col("last_run_at") <= ntz(until)), "process", "seq")
        return {r["process"]: r.asDict() for r in rows.collect()}

    def repoint(self, state: dict[str, dict], run: str, processes: Sequence[str], **values) -> None:
        """Publish the versions that ``run`` wrote for several processes in one step.

        Marks, counters and times of the last load stay, unless ``values`` names them.
        """
        seq = max(int(r["seq"] or 0) for r in state.values())
        schema = warehouse_schema("load_control")
        rows = [state[p] | {"table_run": run, "seq": seq + i} | values for i, p in enumerate(processes, 1)]
        self.spark.createDataFrame([tuple(r[f] for f in schema.fieldNames()) for r in rows], schema) \
            .coalesce(1).write.mode("append").parquet(self.control_path)
        state.update({r["process"]: r for r in rows})

    def append_control(self, process: str, state: dict[str, dict] | None = None, **values) -> dict:
        """Append one control row and return it.

        ``state`` (the latest row per process) saves re-reading the table for
        the next sequence number and is updated in place with the new row.
        """
        if state:
            seq = max(int(r["seq"] or 0) for r in state.values())
        else:
            seq = self.control().agg(F.max("seq")).first()[0]
        row = {"process": process, "seq": (seq or 0) + 1, **values}
        schema = warehouse_schema("load_control")
        self.spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields)], schema) \
            .coalesce(1).write.mode("append").parquet(self.control_path)
        if state is not None:
            state[process] = {f.name: row.get(f.name) for f in schema.fields}
        return row

    # ---- tables ----------------------------------------------------------
    def read(self, table: str, state: dict[str, dict] | None = None) -> DataFrame:
        """The published version of ``table``."""
        state = state or self.state()
        process = next(p for p, t in PROCESS_TABLE.items() if t == table)
        run = state[process]["table_run"]
        if table == "fact_sales" and (months := self.fact_months(run)):
            base = f"{self.root}/fact_sales"
            paths = [f"{base}/run={written}/order_month={month}" for month, written in months.items()]
            schema = warehouse_schema(table)
            return self.spark.read.schema(schema).option("basePath", base).parquet(*paths).select(*schema.fieldNames())
        return self.read_dimension(table, run)

    def read_dimension(self, table: str, run: str, only: Collection[int] | None = None) -> DataFrame:
        """A dimension's version ``run``, or ``only`` some of its buckets."""
        if run == CREATED_RUN:
            return empty(self.spark, table).where(F.lit(False))  # empty by plan, so that merges skip their joins
        held = self.buckets(table, run)
        if not held:
            return self.spark.read.schema(warehouse_schema(table)).parquet(self.table_path(table, run))
        paths = [f"{self.table_path(table, r['written'])}/bucket={r['bucket']}" for r in held if only is None or r["bucket"] in only]
        return self.spark.read.schema(warehouse_schema(table)).parquet(*paths) if paths else empty(self.spark, table)

    def buckets(self, table: str, run: str) -> list[Row]:
        """The buckets of a dimension's version ``run`` that hold rows; none if it is stored whole."""
        path = self.buckets_path(table, run)
        return self.spark.read.schema(BUCKETS).parquet(path).collect() if path_exists(self.spark, path) else []

    def write_buckets(self, table: str, run: str, buckets: list[tuple]) -> None:
        """List the buckets of a dimension's version ``run``; it is published once a control row names it."""
        self.spark.createDataFrame(buckets, BUCKETS).coalesce(1).write.mode("errorifexists").parquet(self.buckets_path(table, run))

    def fact_months(self, run: str) -> dict[date, str]:
        """The months of the fact version ``run``, each with the run that wrote its files."""
        if not path_exists(self.spark, self.months_path(run)):
            return {}
        return {r["order_month"]: r["written"] for r in self.spark.read.parquet(self.months_path(run)).collect()}

    def write_fact_months(self, run: str, months: dict[date, str]) -> None:
        """List the months of the fact version ``run``; it is published once a control row names it."""
        rows = self.spark.createDataFrame(list(months.items()), "order_month date, written string")
        rows.coalesce(1).write.mode("errorifexists").parquet(self.months_path(run))

    def fact(self, state: dict[str, dict] | None = None) -> DataFrame:
        return self.read("fact_sales", state)

    def rejects(self, state: dict[str, dict] | None = None) -> DataFrame:
        """Lines rejected by the latest fact load, with their reason and change stamp."""
        state = state or self.state()
        run = state[PROCESS_FACT]["run_id"]
        if not path_exists(self.spark, self.rejects_path(run)):
            return self.spark.createDataFrame([], REJECTS)
        return self.spark.read.schema(REJECTS).parquet(self.rejects_path(run))
