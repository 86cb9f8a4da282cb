"""The incremental warehouse load: calendar, five dimensions, then the sales fact.

Each process reads its mark from the control table, extracts rows changed
since, merges them into a new version of its table, checks the version and
only then publishes it by appending a control row. The first failing process
records its error (its mark and table stay as they were) and stops the run.
A process whose control row already records a successful run at the same
or a later load time is skipped, so restarting a stopped load re-applies
only the work that was never recorded.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starmart.config import (
    FLOOR_MARK, PROCESS_CALENDAR, PROCESS_CUSTOMER, PROCESS_FACT, PROCESS_PRODUCT, PROCESS_PROMOTION,
    PROCESS_SALESPERSON, PROCESS_TERRITORY, PROCESSES, STANDARD_CALENDAR, STATUS_FAILED, STATUS_OK,
)
from starmart.functions.calendar import calendar_days
from starmart.functions.stamps import ntz
from starmart.operators.incremental import latest_per_key
from starmart.operators.keys import number_stored, reject_reason, resolve_keys
from starmart.operators.merge import change_counts, insert_missing, scd2_merge, upsert
from starmart.operators.quality import QualityError
from starmart.plans.extract import (
    changed_line_pairs, extract_customer, extract_product, extract_promotion, extract_salesperson, extract_territory,
    latest_of_lines, latest_of_orders,
)
from starmart.plans.measures import allocate_header_amounts, line_measures
from starmart.schemas import COLUMN_RULES, DIMENSION_KEYS, WAREHOUSE_SCHEMAS, warehouse_schema
from starmart.session import setting
from starmart.sources.warehouse import Warehouse, new_run_id, remove_own_output

# Attributes of each type 2 dimension, in the order that ranks a key's versions
# after the change stamp; trailing underscore columns are tie-breakers that
# are not stored.
PRODUCT_ATTRS = ["product_name", "product_number", "color", "size", "weight", "list_price",
                 "standard_cost", "subcategory", "category", "class", "product_line"]
CUSTOMER_ATTRS = ["full_name", "customer_type", "store_name", "email", "phone", "territory",
                  "region_group", "country", "state", "city", "postal_code"]
SALESPERSON_ATTRS = ["full_name", "job_title", "territory", "region_group", "country", "quota",
                     "bonus", "commission"]

# Fact columns a later batch may change; keys, discount, cost, freight, tax
# and the load time keep their first-loaded values.
FACT_UPDATE_COLS = ["quantity", "unit_price", "gross_revenue", "net_revenue", "total_cost",
                    "gross_profit", "margin", "changed_at", "line_modified_at"]


class LoadFailed(RuntimeError):
    """A load process failed; its error is recorded in the control table."""

    def __init__(self, process: str, error: BaseException):
        super().__init__(f"{process}: {error}")
        self.process = process
        self.error = error


@dataclass
class ProcessResult:
    process: str
    status: str
    inserted: int = 0
    updated: int = 0
    mark: datetime | None = None
    skipped: bool = False
    message: str | None = None
    months: list = field(default_factory=list)


@dataclass
class LoadReport:
    run_id: str
    results: list[ProcessResult] = field(default_factory=list)


@dataclass
class _Ctx:
    spark: SparkSession
    wh: Warehouse
    sources: Mapping[str, DataFrame]
    load_ts: datetime
    run_id: str
    state: dict
    calendar: tuple[date, date]
    newer_only: bool = False


def _write_version(ctx: _Ctx, table: str, merged: DataFrame) -> DataFrame:
    """Write a merge result as an unpublished version and read it back, with each row's ``_change``.

    Counts are taken from the files afterwards: a task that ran twice has written its rows once, which
    counters kept while writing would not tell.
    """
    schema = warehouse_schema(table).add("_change", "string")
    path = ctx.wh.table_path(table, ctx.run_id)
    merged.select(*schema.fieldNames()).write.mode("errorifexists").parquet(path)
    return ctx.spark.read.schema(schema).parquet(path)


def _extracted(ctx: _Ctx, table: str, batch: DataFrame) -> DataFrame:
    """Write what a process extracted to its log, so that the extract runs once, and read it back."""
    path = ctx.wh.extract_path(table, ctx.run_id)
    batch.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return ctx.spark.read.schema(batch.schema).parquet(path)


def _dimension_checks(table: str, written: DataFrame) -> list[tuple[str, Column]]:
    """Counts that must be zero: broken column rules, and rows too many per natural or surrogate key.

    A key is repeated exactly when its row count exceeds its distinct count.
    """
    nk, sk = DIMENSION_KEYS[table]
    current = F.col("is_current") if "is_current" in written.columns else F.lit(True)
    checks = []
    for column, limit, required in COLUMN_RULES.get(table, ()):
        if required:
            checks.append((f"{column} null", F.count_if(F.col(column).isNull())))
        if limit is not None:
            checks.append((f"{column} too_long", F.count_if(F.char_length(F.col(column)) > limit)))
    return checks + [
        (f"more than one current row per {nk}",
         F.count_if(current) - F.count_distinct(F.when(current, F.col(nk)))),
        (f"{sk} repeated", F.count(F.lit(1)) - F.count_distinct(sk)),
        (f"{sk} missing or not positive", F.count_if(F.col(sk).isNull() | (F.col(sk) <= 0))),
    ]


def _measure(table: str, written: DataFrame, checks: list[tuple[str, Column]], *more: Column) -> Row:
    """Insert and update counts of a written version, with ``more``, in one pass that refuses broken rules."""
    counts = written.agg(*change_counts(written), *more, *[e.alias(f"_c{i}") for i, (_l, e) in enumerate(checks)]).first()
    problems = [f"{label} x{counts[f'_c{i}']}" for i, (label, _e) in enumerate(checks) if counts[f"_c{i}"]]
    if problems:
        raise QualityError(f"{table}: " + ", ".join(problems))
    return counts


def _max_sk(state_row: dict) -> int:
    return int(state_row.get("max_sk") or 0)


def _publish(ctx: _Ctx, process: str, inserted: int, updated: int, mark: datetime, max_sk: int,
             table_run: str | None = None, on_publish: Callable[[str], None] | None = None) -> ProcessResult:
    prev = ctx.state[process]
    if on_publish is not None:
        on_publish(process)
    ctx.wh.append_control(
        process, state=ctx.state, last_run_at=ctx.load_ts, mark=mark,
        rows_inserted=int(prev["rows_inserted"] or 0) + inserted,
        rows_updated=int(prev["rows_updated"] or 0) + updated,
        status=STATUS_OK, message=None, run_id=ctx.run_id,
        table_run=table_run or ctx.run_id, max_sk=max_sk,
    )
    return ProcessResult(process, STATUS_OK, inserted, updated, mark)


def _keep(ctx: _Ctx, process: str, on_publish) -> ProcessResult:
    """Record a run that found nothing to change: same table version, same mark."""
    prev = ctx.state[process]
    return _publish(ctx, process, 0, 0, prev["mark"] or FLOOR_MARK, _max_sk(prev), table_run=prev["table_run"],
                    on_publish=on_publish)


def _advance(old: datetime | None, batch_max: datetime | None) -> datetime:
    old = old or FLOOR_MARK
    return max(old, batch_max) if batch_max is not None else old


def load_calendar(ctx: _Ctx, on_publish=None) -> ProcessResult:
    """Add the calendar days the dimension lacks; existing days stay as they are."""
    start, end = ctx.calendar
    target = ctx.wh.read("dim_date", ctx.state)
    days = calendar_days(ctx.spark, start, end)
    if days.join(target.select("full_date"), "full_date", "left_anti").isEmpty():
        return _keep(ctx, PROCESS_CALENDAR, on_publish)
    merged = insert_missing(target, days, "full_date")
    written = _write_version(ctx, "dim_date", merged)
    counts = _measure("dim_date", written, _dimension_checks("dim_date", written))
    return _publish(ctx, PROCESS_CALENDAR, counts["inserted"], 0, ctx.state[PROCESS_CALENDAR]["mark"] or FLOOR_MARK, 0,
                    on_publish=on_publish)


def _scd1(ctx: _Ctx, process: str, table: str, batch: DataFrame, update_cols: list[str],
          on_publish=None) -> ProcessResult:
    nk, sk = DIMENSION_KEYS[table]
    latest = latest_per_key(_extracted(ctx, table, batch), nk, "modified_at")
    batch_max = latest.agg(F.max("modified_at")).first()[0]
    if batch_max is None:
        return _keep(ctx, process, on_publish)
    merged = upsert(ctx.wh.read(table, ctx.state), latest.drop("modified_at"), nk, sk, update_cols,
                    _max_sk(ctx.state[process]), folder=f"{ctx.wh.stage_path(table, ctx.run_id)}/numbered")
    return _finish_dimension(ctx, process, table, _write_version(ctx, table, merged), batch_max, on_publish)


def _finish_dimension(ctx: _Ctx, process: str, table: str, written: DataFrame, batch_max: datetime, on_publish):
    """Check and publish a written dimension version; an unchanged table keeps its published version."""
    prev = ctx.state[process]
    counts = _measure(table, written, _dimension_checks(table, written), F.max(DIMENSION_KEYS[table][1]).alias("max_sk"))
    remove_own_output(ctx.spark, ctx.wh.stage_path(table, ctx.run_id))
    changed = counts["inserted"] or counts["updated"]
    return _publish(ctx, process, counts["inserted"], counts["updated"], _advance(prev["mark"], batch_max),
                    max(counts["max_sk"] or 0, _max_sk(prev)), table_run=None if changed else prev["table_run"],
                    on_publish=on_publish)


def load_territory(ctx: _Ctx, on_publish=None) -> ProcessResult:
    """Type 1: a territory's latest change overwrites name, country and group."""
    batch = extract_territory(ctx.sources, ctx.state[PROCESS_TERRITORY]["mark"])
    return _scd1(ctx, PROCESS_TERRITORY, "dim_territory", batch, ["territory", "country", "region_group"],
                 on_publish)


def load_promotion(ctx: _Ctx, on_publish=None) -> ProcessResult:
    """Type 1: new offers are inserted whole; a known offer updates only description and rate."""
    batch = extract_promotion(ctx.sources, ctx.state[PROCESS_PROMOTION]["mark"])
    return _scd1(ctx, PROCESS_PROMOTION, "dim_promotion", batch, ["description", "discount_rate"], on_publish)


# Versions that a bucket of a type 2 dimension holds on average, at most.
ROWS_PER_BUCKET = 1_000_000


def write_buckets(wh: Warehouse, table: str, run: str, rows: DataFrame, buckets: int, kept: Sequence[Row] = ()) -> DataFrame:
    """Write ``rows`` of a type 2 dimension as buckets of a new version, which holds the ``kept`` ones as well.

    Returns the rows written, with their ``_change``. A control row has to publish the version.
    """
    schema = warehouse_schema(table).add("_change", "string")
    path = wh.table_path(table, run)
    rows.select(*schema.fieldNames(), _bucket(table, buckets)).hint("rebalance", "bucket") \
        .write.mode("errorifexists").partitionBy("bucket").parquet(path)
    written = wh.spark.read.schema(schema.add("bucket", "integer")).parquet(path)
    filled = [(r["bucket"], run, r["count"], buckets) for r in written.groupBy("bucket").count().collect()]
    wh.write_buckets(table, run, [tuple(r) for r in kept] + filled)
    return written


def _bucket(table: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(DIMENSION_KEYS[table][0]), F.lit(buckets)).cast("int").alias("bucket")


def buckets_for(rows: int, buckets: int = 1) -> int:
    """The number of buckets for ``rows`` versions: ``buckets``, doubled as long as they would hold too many."""
    while rows > buckets * ROWS_PER_BUCKET:
        buckets *= 2
    return buckets


def _scd2(ctx: _Ctx, process: str, table: str, batch: DataFrame, order: list[str], valid_from,
          on_publish=None) -> ProcessResult:
    """Type 2 merge of ``batch``, which reads and writes only the buckets of its keys."""
    nk, sk = DIMENSION_KEYS[table]
    batch = _extracted(ctx, table, batch)
    batch_max, size = batch.agg(F.max("changed_at"), F.count(F.lit(1))).first()
    if batch_max is None:
        return _keep(ctx, process, on_publish)
    run = ctx.state[process]["table_run"]
    held = ctx.wh.buckets(table, run)
    before = held[0]["buckets"] if held else 0
    buckets = buckets_for(size + sum(r["rows"] for r in held), before or 1)
    touched = None  # all of them, if their number changes
    if buckets == before:
        touched = {r["bucket"] for r in batch.select(_bucket(table, buckets)).distinct().collect()}
    merged = scd2_merge(ctx.wh.read_dimension(table, run, touched), batch, nk, sk, order, ctx.load_ts.date(), valid_from,
                        _max_sk(ctx.state[process]), folder=f"{ctx.wh.stage_path(table, ctx.run_id)}/numbered")
    kept = [r for r in held if touched is not None and r["bucket"] not in touched]
    written = write_buckets(ctx.wh, table, ctx.run_id, merged, buckets, kept)
    return _finish_dimension(ctx, process, table, written, batch_max, on_publish)


def load_product(ctx: _Ctx, on_publish=None) -> ProcessResult:
    """Type 2: every product row opens a version starting at its sell-start day."""
    batch = extract_product(ctx.sources, ctx.state[PROCESS_PRODUCT]["mark"]) \
        .withColumnRenamed("modified_at", "changed_at")
    return _scd2(ctx, PROCESS_PRODUCT, "dim_product", batch, ["changed_at"] + PRODUCT_ATTRS,
                 F.to_date("sell_start"), on_publish)


def load_customer(ctx: _Ctx, on_publish=None) -> ProcessResult:
    """Type 2: every flattened customer row opens a version starting at the load day."""
    batch = extract_customer(ctx.sources, ctx.state[PROCESS_CUSTOMER]["mark"], with_tiebreak=True)
    order = ["changed_at"] + CUSTOMER_ATTRS + ["row_modified_at", "_account", "_address_id"]
    return _scd2(ctx, PROCESS_CUSTOMER, "dim_customer", batch, order,
                 F.lit(ctx.load_ts.date().isoformat()).cast("date"), on_publish)


def load_salesperson(ctx: _Ctx, on_publish=None) -> ProcessResult:
    """Type 2: every salesperson row with a person opens a version starting at the load day."""
    batch = extract_salesperson(ctx.sources, ctx.state[PROCESS_SALESPERSON]["mark"], with_tiebreak=True)
    order = ["changed_at"] + SALESPERSON_ATTRS + ["row_modified_at", "_territory_id"]
    return _scd2(ctx, PROCESS_SALESPERSON, "dim_salesperson", batch, order,
                 F.lit(ctx.load_ts.date().isoformat()).cast("date"), on_publish)


def resolved_sales_lines(batch: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Add measures, allocations and the six surrogate keys to a batch of sales lines.

    Amounts are computed last, so that no join has to shuffle them.
    """
    return _with_amounts(_with_keys(batch, dims))


def _with_amounts(lines: DataFrame) -> DataFrame:
    return allocate_header_amounts(line_measures(lines))


def _with_keys(batch: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Add the surrogate keys that ``batch`` lacks.

    Type 2 dimensions resolve to their current version; the calendar by day.
    The joins are left to the planner, which broadcasts dimensions while they
    are small and shuffles (with skew splitting) when they grow.
    """
    current = {t: dims[t].where(F.col("is_current")) for t in ("dim_product", "dim_customer", "dim_salesperson")}
    lookups = [
        (dims["dim_date"].select("full_date", "date_sk"), "order_date", "full_date", "date_sk"),
        (current["dim_product"], "product_id", "product_id", "product_sk"),
        (current["dim_customer"], "customer_id", "customer_id", "customer_sk"),
        (current["dim_salesperson"], "salesperson_id", "salesperson_id", "salesperson_sk"),
        (dims["dim_territory"].select("territory_id", "territory_sk"), "territory_id", "territory_id", "territory_sk"),
        (dims["dim_promotion"].select("promotion_id", "promotion_sk"), "offer_id", "promotion_id", "promotion_sk"),
    ]
    return resolve_keys(batch, [x for x in lookups if x[-1] not in batch.columns])


REQUIRED_FACT_KEYS = [("date_sk", "date"), ("product_sk", "product"), ("customer_sk", "customer")]


def load_fact(ctx: _Ctx, on_publish=None, batch: DataFrame | None = None) -> ProcessResult:
    """Upsert the sales fact on line_id, one month partition at a time.

    The extract is written once to the process's log, reduced to its latest pairs and with their
    surrogate keys, and read from there; a ``batch`` given is staged instead. New lines are numbered
    by their place in these files, which leaves gaps where a line is not new. Rejected lines
    go to a side table with their reason and stamp. Matches are found by line_id across
    all months; every month holding a matched or new line is written anew in
    this run's folder. The new version is a list of months and the runs that
    wrote them, published by the control row: until then the previous version
    is in force, and untouched months keep their files.
    """
    spark, wh = ctx.spark, ctx.wh
    prev = ctx.state[PROCESS_FACT]
    mark = prev["mark"] or FLOOR_MARK
    dims = {t: wh.read(t, ctx.state) for t in DIMENSION_KEYS}
    stage_root = wh.stage_path("fact_sales", ctx.run_id)
    if batch is None:
        customers = dims["dim_customer"].where("is_current")
        pairs = latest_of_orders(changed_line_pairs(ctx.sources, mark, customers))
        extracted = _extracted(ctx, "fact_sales", _with_keys(pairs, dims))
        keyed = latest_of_lines(number_stored(extracted, "sale_sk", _max_sk(prev)))
    else:
        _with_keys(batch, dims).write.mode("errorifexists").parquet(f"{stage_root}/resolved")
        keyed = number_stored(spark.read.parquet(f"{stage_root}/resolved"), "sale_sk", _max_sk(prev))
    staged_lines = keyed.withColumn("reason", reject_reason(REQUIRED_FACT_KEYS))
    staged_lines.where(F.col("reason").isNotNull()).select("line_id", "order_id", "reason", "changed_at") \
        .write.mode("errorifexists").parquet(wh.rejects_path(ctx.run_id))
    accepted = staged_lines.where(F.col("reason").isNull()).drop("reason")

    fact = wh.read("fact_sales", ctx.state)
    # Stored lines matching the batch: a semi join keeps the fact side to its hits, so an incremental
    # batch never shuffles the whole fact. They are staged and joined back: once their size is known,
    # Spark can send a few of them to the batch instead of shuffling it.
    stored = fact.select("line_id", F.col("order_month").alias("_stored_month"),
                         F.col("line_modified_at").alias("_stored_line_mod"))
    stored.join(accepted.select("line_id"), "line_id", "left_semi") \
        .write.mode("errorifexists").option("compression", "zstd").parquet(f"{stage_root}/known")
    hits = spark.read.schema(stored.schema).parquet(f"{stage_root}/known")
    probe = accepted.join(hits, "line_id", "left")
    if ctx.newer_only:
        newer = F.col("_stored_month").isNull() | (
            F.col("line_modified_at").isNotNull()
            & (F.col("_stored_line_mod").isNull() | (F.col("line_modified_at") > F.col("_stored_line_mod"))))
        probe = probe.where(newer)
    probe = probe.withColumn("order_month", F.coalesce("_stored_month", F.trunc("order_date", "month")))
    touched = probe.groupBy("order_month").agg(F.max("changed_at").alias("_max")).collect()
    months = [r["order_month"] for r in touched]
    batch_max = max((r["_max"] for r in touched if r["_max"] is not None), default=None)
    if months:
        needed = {*warehouse_schema("fact_sales").fieldNames(), "line_total", "subtotal", "_stored_month"}
        incoming = probe.select(*[c for c in probe.columns if c in needed])
        merged = upsert(fact.where(F.col("order_month").isin(months)), incoming, "line_id", "sale_sk", FACT_UPDATE_COLS,
                        _max_sk(prev), touched={"updated_at": ntz(ctx.load_ts)}, known=F.col("_stored_month").isNotNull(),
                        complete=lambda lines: fact_rows(_with_amounts(lines), ctx.load_ts))
        counts = write_fact_months(wh, ctx.run_id, prev["table_run"], merged, months, gather=False)
        remove_own_output(spark, stage_root)
        result = _publish(ctx, PROCESS_FACT, counts["inserted"], counts["updated"], _advance(mark, batch_max),
                          max(_max_sk(prev), counts["max_sk"]), on_publish=on_publish)
        result.months = months
    else:
        remove_own_output(spark, stage_root)
        result = _keep(ctx, PROCESS_FACT, on_publish)
    return result


def fact_rows(lines: DataFrame, load_ts: datetime) -> DataFrame:
    """Resolved lines as new fact rows: those of the fact's columns that they have, loaded at ``load_ts``."""
    lines = lines.withColumns({"loaded_at": ntz(load_ts), "updated_at": ntz(load_ts)})
    return lines.select(*[c for c in warehouse_schema("fact_sales").fieldNames() if c in lines.columns])


# Fact columns that every row must hold.
REQUIRED_FACT_COLUMNS = ["order_id", "line_id", "date_sk", "product_sk", "customer_sk", "quantity", "unit_price",
                         "gross_revenue", "net_revenue"]


# The order of the stored fact's rows.
FACT_ORDER = ["order_month", "date_sk", "line_id"]

# Bytes of stored lines that one task reads, sorts by month and writes; few enough to sort them in memory.
SORTED_BYTES = 32 << 20


def write_fact_months(wh: Warehouse, run: str, base_run: str, rows: DataFrame, months: list[date],
                      gather: bool = True) -> Row:
    """Write a fact version in which ``months`` hold ``rows``, and all others what they hold in ``base_run``.

    Refuses rows without a required column, and repeated lines. Keys need no look-up: they were joined from
    the dimensions. Returns the counts of inserted and updated rows and the greatest surrogate key. A
    control row has to publish the version. With ``gather`` a month's rows are brought together first, for
    few files; without it no row is moved, and each task writes a file for every month that it has rows of.
    """
    schema = warehouse_schema("fact_sales").add("_change", "string")
    path = wh.table_path("fact_sales", run)
    rows = rows.select(*schema.fieldNames())
    if gather:  # rebalancing keeps a month's rows together only as far as files of a good size allow
        rows = rows.hint("rebalance", "order_month")
    with setting(wh.spark, "spark.sql.files.maxPartitionBytes", SORTED_BYTES):
        rows.sortWithinPartitions(*FACT_ORDER).write.mode("errorifexists").option("compression", "zstd") \
            .partitionBy("order_month").parquet(path)
    written = wh.spark.read.schema(schema).parquet(path)
    missing = F.lit(False)
    for column in REQUIRED_FACT_COLUMNS:
        missing = missing | F.col(column).isNull()
    checks = [("null in a required column", F.count_if(missing)),
              ("repeated line_id", F.count(F.lit(1)) - F.count_distinct("line_id"))]
    counts = _measure("fact_sales", written, checks, F.coalesce(F.max("sale_sk"), F.lit(0)).alias("max_sk"))
    filled = {r["order_month"]: run for r in written.select("order_month").distinct().collect()}
    kept = {month: by for month, by in wh.fact_months(base_run).items() if month not in months}
    wh.write_fact_months(run, kept | filled)
    return counts


LOADERS = {
    PROCESS_CALENDAR: load_calendar,
    PROCESS_TERRITORY: load_territory,
    PROCESS_PROMOTION: load_promotion,
    PROCESS_PRODUCT: load_product,
    PROCESS_CUSTOMER: load_customer,
    PROCESS_SALESPERSON: load_salesperson,
    PROCESS_FACT: load_fact,
}


def incremental_warehouse_load(spark: SparkSession, sources: Mapping[str, DataFrame], root: str,
                               load_ts: datetime, calendar: tuple[date, date] = STANDARD_CALENDAR,
                               processes: tuple[str, ...] = PROCESSES,
                               on_publish: Callable[[str], None] | None = None) -> LoadReport:
    """Run the load processes in order into the warehouse at ``root``, creating it if absent.

    ``load_ts`` is the run's clock: it dates closed versions, new versions
    and update times, and identifies the run, so a rerun at the same (or an
    earlier) time skips processes already recorded as done. ``on_publish`` is called with
    the process name after its data is written and before its control row.
    Raises LoadFailed after recording the first failure.
    """
    wh = Warehouse(spark, root)
    wh.create()
    report = LoadReport(new_run_id(load_ts))
    state = wh.state()
    for process in processes:
        row = state[process]
        if row["status"] == STATUS_OK and row["last_run_at"] is not None and row["last_run_at"] >= load_ts:
            report.results.append(ProcessResult(process, STATUS_OK, mark=row["mark"], skipped=True))
            continue
        ctx = _Ctx(spark, wh, sources, load_ts, report.run_id, state, calendar)
        try:
            report.results.append(LOADERS[process](ctx, on_publish=on_publish))
        except LoadStopped:
            raise
        except Exception as error:
            message = f"{type(error).__name__}: {error}"
            wh.append_control(
                process, state=state, last_run_at=load_ts, mark=row["mark"], rows_inserted=row["rows_inserted"],
                rows_updated=row["rows_updated"], status=STATUS_FAILED, message=message,
                run_id=report.run_id, table_run=row["table_run"], max_sk=row["max_sk"],
            )
            report.results.append(ProcessResult(process, STATUS_FAILED, message=message))
            raise LoadFailed(process, error) from error
    return report


class LoadStopped(RuntimeError):
    """Raised by an ``on_publish`` hook to stop a load before a control write."""


def warehouse_tables(wh: Warehouse) -> dict[str, DataFrame]:
    """Every published warehouse table of ``wh``, keyed by name."""
    state = wh.state()
    return {t: wh.read(t, state) for t in WAREHOUSE_SCHEMAS if t != "load_control"}
