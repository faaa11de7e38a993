"""Tables that a job writes between its steps, and their removal once nobody needs them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roost.sources.paths import delete_folder
from roost.sources.sinks import fresh_work_path, write_parquet

# Folders of the intermediate tables that this process has written and not removed yet.
_written: list[str] = []


def write_intermediate(df: DataFrame, name: str) -> DataFrame:
    """Write rows once to a new folder of the shared work folder and read them back.

    Lost executors then cost no recomputation of the steps before.
    """
    path = fresh_work_path(df.sparkSession, name)
    _written.append(path)
    return write_parquet(df, path)


def remove_intermediate(spark: SparkSession, *results: DataFrame) -> int:
    """Delete the intermediate tables that this process has written; return their number.

    Jobs return DataFrames that may still read such tables.  Tables that one of ``results``
    reads stay, so pass every DataFrame that is still to be used, and call this while no job runs.
    Published tables, archives, exports and the state of streams are never touched.
    """
    files = [file for result in results for file in result.inputFiles()]
    needed = {path for path in _written if any(f"/{path.rsplit('/', 1)[-1]}/" in file for file in files)}
    unneeded = [path for path in _written if path not in needed]
    for path in unneeded:
        delete_folder(spark, path)
        _written.remove(path)
    return len(unneeded)
