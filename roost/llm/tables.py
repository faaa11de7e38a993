"""Reading corpus tables, storing intermediate ones, and Arrow-batch columns."""

from __future__ import annotations

import os
import shutil
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

import roost
from roost.sources import read_parquet, table_path, write_intermediate


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers, once per session, so that executors need no copy of it."""
    context, folder = spark.sparkContext, os.path.dirname(os.path.abspath(roost.__file__))
    if not os.path.isdir(folder) or any(name.endswith("/roost.zip") for name in context.listFiles):
        return
    # Spark serves the file from here for as long as the session lasts, and then removes the folder.
    archive = os.path.join(SparkFiles.getRootDirectory(), "packages", "roost")
    context.addPyFile(shutil.make_archive(archive, "zip", os.path.dirname(folder), os.path.basename(folder)))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of a data folder, with the columns its files have."""
    return read_parquet(spark, table_path(data_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write rows once to the cluster's shared work folder and read them back: lost executors cost no recomputation."""
    return write_intermediate(df, name)


def unused_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores in front until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = "_" + wanted
    return wanted


def add_columns(
    df: DataFrame,
    text: str,
    fields: str,
    start: Callable[[], Callable[[pa.Array], Sequence[pa.Array]]],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add columns computed from whole texts, one Arrow batch at a time.

    ``start`` runs once per task and returns the function from a column of texts
    to the new columns, which ``fields`` declares as DDL.  The columns in ``keep``
    (default: all) stand in front of them.
    """
    ship_package(df.sparkSession)
    kept = list(df.columns if keep is None else keep)
    schema = StructType([df.schema[c] for c in kept] + StructType.fromDDL(fields).fields)
    source = df.select(*dict.fromkeys([*kept, text]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            columns = [batch.column(c) for c in kept] + list(compute(batch.column(text)))
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return source.mapInArrow(run, schema)
