"""Constants shared by the loaders and the reports, and the session work root."""

from __future__ import annotations

import hashlib
import os
from datetime import date, datetime

from pyspark.sql import SparkSession

# The mark a process starts from before its first load.
FLOOR_MARK = datetime(1900, 1, 1)

# Load-process names as stored in the control table, in run order.
PROCESS_CALENDAR = "dim_tempo"
PROCESS_TERRITORY = "dim_territorio"
PROCESS_PROMOTION = "dim_promocao"
PROCESS_PRODUCT = "dim_produto"
PROCESS_CUSTOMER = "dim_cliente"
PROCESS_SALESPERSON = "dim_vendedor"
PROCESS_FACT = "fato_vendas"
PROCESSES = (
    PROCESS_CALENDAR,
    PROCESS_TERRITORY,
    PROCESS_PROMOTION,
    PROCESS_PRODUCT,
    PROCESS_CUSTOMER,
    PROCESS_SALESPERSON,
    PROCESS_FACT,
)

# Warehouse table written by each process.
PROCESS_TABLE = {
    PROCESS_CALENDAR: "dim_date",
    PROCESS_TERRITORY: "dim_territory",
    PROCESS_PROMOTION: "dim_promotion",
    PROCESS_PRODUCT: "dim_product",
    PROCESS_CUSTOMER: "dim_customer",
    PROCESS_SALESPERSON: "dim_salesperson",
    PROCESS_FACT: "fact_sales",
}

# Defaults of the standard load: one run at the start of 2017 over a
# calendar that covers the four sales years.
STANDARD_LOAD_TS = datetime(2017, 1, 1)
STANDARD_CALENDAR = (date(2011, 1, 1), date(2014, 12, 31))

# Defaults of the two-step history load: the sources as they stood at the
# cut, loaded the next day, then everything changed since.
HISTORY_CUT = datetime(2013, 1, 1)
HISTORY_FIRST_LOAD_TS = datetime(2013, 1, 2)

# Reference day of the customer segmentation report.
RFM_AS_OF = date(2015, 1, 1)

STATUS_OK = "OK"
STATUS_FAILED = "ERRO"


def work_root(spark: SparkSession) -> str:
    """The shared folder this library writes warehouses and checkpoints to.

    It is the cluster's ``spark.checkpoint.dir``, so every executor sees the
    same files and a lost executor loses no state.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor shares"
        )
    return root.rstrip("/")


def _code_fingerprint() -> str:
    """Hash of this package's source, so warehouses built by other code are not reused."""
    digest = hashlib.sha256()
    base = os.path.dirname(os.path.abspath(__file__))
    for folder, _dirs, files in sorted(os.walk(base)):
        for name in sorted(files):
            if name.endswith(".py"):
                with open(os.path.join(folder, name), "rb") as handle:
                    digest.update(name.encode())
                    digest.update(handle.read())
    return digest.hexdigest()[:12]


CODE_FINGERPRINT = _code_fingerprint()


def source_stamp(spark: SparkSession, source_dir: str) -> str:
    """A hash of the names, sizes and change times of all files in ``source_dir``.

    Files are listed by Spark's file systems, so any store they read will do.
    """
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(source_dir)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(folder, True)
    found = []
    while files.hasNext():
        status = files.next()
        found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()[:10]


def lasting_location(spark: SparkSession, source_dir: str, purpose: str) -> str:
    """A folder for ``purpose`` that stays the same while the files in ``source_dir`` change."""
    name = hashlib.sha256(os.path.normpath(source_dir).encode()).hexdigest()[:10]
    return f"{work_root(spark)}/starmart/{purpose}-{name}"


def warehouse_location(spark: SparkSession, source_dir: str, purpose: str) -> str:
    """A warehouse folder for ``purpose`` built from the tables in ``source_dir`` as they stand now."""
    leaf = os.path.basename(os.path.normpath(source_dir)) or "sources"
    return f"{work_root(spark)}/starmart/{leaf}-{source_stamp(spark, source_dir)}-{CODE_FINGERPRINT}/{purpose}"
