"""Publishing results: catalog tables, views, path tables and connectors.

Every write replaces the target completely (overwrite), so re-running a job
with unchanged inputs leaves the same table.  Writer parallelism is a setting;
a load too large for that many tasks gets more of them (see ``writer_tasks``), and
``None`` keeps the plan's own partitioning.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roost import STATE_VERSION

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Optional per-session override of the work folder (a runtime setting, so a
# session can point separate runs at separate folders).
WORK_DIR_CONF = "roost.work.dir"
WAREHOUSE_CONF = "spark.sql.warehouse.dir"
# Stands between a published table's name and the id of one of its versions.
VERSION_MARK = "--"
# Rows that one writer task takes before a table gets further tasks.
ROWS_PER_WRITER = 500_000


def sql_text(value: str) -> str:
    """A text as it stands between single quotes in SQL."""
    return value.replace("\\", "\\\\").replace("'", "\\'")


def work_root(spark: SparkSession) -> str:
    """Shared folder for job state: the session's checkpoint folder.

    Reads ``roost.work.dir`` if set, else ``spark.checkpoint.dir`` (or the
    context's checkpoint folder); when none is configured it falls back to a
    folder inside the warehouse location.  On a cluster that location must not be
    a folder of one machine.
    """
    root = spark.conf.get(WORK_DIR_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get(WAREHOUSE_CONF)
        if warehouse.startswith("file:") and not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to storage that all executors share")
        root = warehouse.rstrip("/") + "/_roost_work"
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A location under the shared work folder."""
    return "/".join([work_root(spark).rstrip("/"), *parts])


def fresh_work_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused location under the shared work folder."""
    return work_path(spark, f"{prefix}-{uuid.uuid4().hex[:12]}")


def job_path(spark: SparkSession, job: str, source: str) -> str:
    """Where a job keeps its state for a source path from run to run, under the current state version."""
    digest = hashlib.sha1(f"{STATE_VERSION}:{source}".encode("utf-8")).hexdigest()[:16]
    return work_path(spark, job, digest)


def writer_tasks(df: DataFrame, writers: int | None, rows_per_writer: int | None = ROWS_PER_WRITER) -> int | None:
    """How many tasks write ``df``: ``writers``, or more if one would take over ``rows_per_writer`` rows.

    So a task's share stays bounded as a table grows.  ``rows_per_writer=None`` holds to
    ``writers`` at any size.  Counts the rows, so store ``df`` first if it is costly.
    """
    if not writers or not rows_per_writer:
        return writers
    return max(writers, math.ceil(df.count() / rows_per_writer))


def for_writers(df: DataFrame, writers: int | None, rows_per_writer: int | None = ROWS_PER_WRITER) -> DataFrame:
    """Split ``df`` into a share for each of its ``writer_tasks``, without a shuffle if its partitions allow.

    Tables of several files or blocks are read in partitions that can be written as they
    are: merged to the wanted number of tasks or, if a task would then take over
    ``rows_per_writer`` rows, one by one.  Too few or too large partitions are dealt out
    evenly.  That moves every row, so call this before columns are added.
    """
    tasks = writer_tasks(df, writers, rows_per_writer)
    if not tasks:
        return df
    # The lower 33 bits of Spark's increasing ids count the rows of each partition from 0.
    place = F.monotonically_increasing_id() % (1 << 33)
    for unmoved in (df.coalesce(tasks), df) if rows_per_writer else ():
        filled, last = unmoved.select(place.alias("place")).agg(F.count_if(F.col("place") == 0), F.max("place")).first()
        if filled >= tasks and last < rows_per_writer:
            return unmoved
    return df.repartition(tasks)


def _writer(df: DataFrame, partitions: int | None):
    if partitions:
        df = df.repartition(partitions)
    return df.write.mode("overwrite")


def write_version(df: DataFrame, name: str, *, partitions: int | None = None) -> str:
    """Write rows to a new folder of the warehouse, for a table to be pointed at; return the folder."""
    warehouse = df.sparkSession.conf.get(WAREHOUSE_CONF).rstrip("/")
    path = f"{warehouse}/{name}{VERSION_MARK}{uuid.uuid4().hex[:12]}"
    write_parquet(df, path, partitions=partitions)
    return path


def point_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Let a catalog table show the rows of a written folder, in place of earlier ones.

    A table that keeps its columns is moved in one catalog change, so readers always find it.
    """
    schema = spark.read.parquet(path).schema
    movable = spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "EXTERNAL"
    if movable and spark.table(name).schema == schema:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{sql_text(path)}'")
        spark.catalog.refreshTable(name)
        return spark.table(name)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    return spark.catalog.createTable(name, path=path, source="parquet", schema=schema)


def publish_table(df: DataFrame, name: str, *, partitions: int | None = None) -> DataFrame:
    """Store a DataFrame as a catalog table by full replacement; return the stored table.

    The rows go to a new folder of the warehouse first and the table name is then
    pointed at it.  So any session can replace a table that another one left
    behind, a failed write leaves the earlier table whole, and results read from
    an earlier version stay readable.
    """
    return point_table(df.sparkSession, name, write_version(df, name, partitions=partitions))


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a DataFrame as a view: no rows are stored, readers see the plan."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def write_parquet(df: DataFrame, path: str, *, partitions: int | None = None, mode: str = "errorifexists") -> DataFrame:
    """Write a Parquet dataset at ``path`` (a new location unless ``mode`` says otherwise); return it read back."""
    if partitions:
        df = df.repartition(partitions)
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def write_connector(
    df: DataFrame,
    fmt: str,
    options: Mapping[str, str],
    *,
    partitions: int | None = 4,
    rows_per_writer: int | None = ROWS_PER_WRITER,
) -> None:
    """Replace an external table through a Spark data source (JDBC, a warehouse connector...).

    The caller supplies format and options (connection, table name, secrets);
    nothing here hard-codes an endpoint or a credential.  ``partitions`` tasks write, or
    more for a large table (see ``writer_tasks``); a store that takes few connections at
    once needs ``rows_per_writer=None``.
    """
    _writer(df, writer_tasks(df, partitions, rows_per_writer)).format(fmt).options(**dict(options)).save()
