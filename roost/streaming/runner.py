"""Shared plumbing of the streaming jobs: sources, locations and runs.

Sources are new Parquet files of a landing table, read under the table's
fixed schema.  Every job keeps its progress (and state) in a checkpoint under
the shared work folder, at a location derived from the job name and the
source path: starting a job again over the same source resumes it, so a
restart neither loses nor repeats rows.  Runs use the available-now trigger:
process everything that has arrived, in as many micro-batches as the source
options ask for, then stop.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from roost.schemas import SCHEMAS
from roost.sources.landing import table_path
from roost.sources.paths import is_directory
from roost.sources.sinks import job_path


@dataclass(frozen=True)
class StreamLocation:
    """Checkpoint and output locations of one streaming job over one source."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def table(self) -> str:
        return f"{self.root}/table"

    def child(self, name: str) -> str:
        return f"{self.root}/{name}"


def stream_location(spark: SparkSession, job: str, source: str) -> StreamLocation:
    """Stable location of a job's state for a given source path and state version."""
    return StreamLocation(job_path(spark, f"streams/{job}", source))


# Files per micro-batch when the caller sets no limit: a backlog of landing files is
# processed in bounded micro-batches instead of one batch holding all of it.
DEFAULT_MAX_FILES_PER_TRIGGER = 1000


def read_table_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of a table as they arrive, under a fixed schema.

    ``source`` is either a directory of part files or a single file, whose
    folder is then watched for that file name.  Each micro-batch takes at most
    ``max_files_per_trigger`` new files (``DEFAULT_MAX_FILES_PER_TRIGGER`` when
    unset).
    """
    reader = spark.readStream.schema(schema).format("parquet")
    files = max_files_per_trigger or DEFAULT_MAX_FILES_PER_TRIGGER
    reader = reader.option("maxFilesPerTrigger", str(files))
    if is_directory(spark, source):
        return reader.load(source)
    folder, name = os.path.split(source.rstrip("/"))
    return reader.option("pathGlobFilter", name).load(folder)


def landing_stream(
    spark: SparkSession, data_dir: str, table: str, max_files_per_trigger: int | None = None
) -> tuple[str, DataFrame]:
    """(source path, stream) of a named table of a data folder."""
    source = table_path(data_dir, table)
    return source, read_table_stream(spark, source, SCHEMAS[table], max_files_per_trigger)


def run_available_now(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> None:
    """Start a stream over everything available now and wait until it finishes."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
