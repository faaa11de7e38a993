"""Streaming upsert of listing changes into the current cleaned listings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roost.operators.cleaning import clean_listings
from roost.operators.versions import latest_versions
from roost.sources.keyed import KeyedTable
from roost.streaming.runner import landing_stream, run_available_now, stream_location
from roost.schemas import LANDING_LISTINGS
from roost.plans.cleaning import LISTINGS_UPSERT_SQL


def listings_upsert_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge streamed listing changes into the current table, newest version per id winning.

    Each micro-batch is merged by id into the keyed table of raw newest
    versions; the choice is a max over the ordering columns, so an older
    version arriving late, or a redelivered batch, changes nothing.  The
    result is the current table cleaned.
    """
    source, stream = landing_stream(spark, data_dir, "listings", max_files_per_trigger)
    location = stream_location(spark, "listings_upsert_stream", source)
    table = KeyedTable(spark, location.table, LANDING_LISTINGS, latest_versions)
    run_available_now(stream.writeStream.foreachBatch(table.merge), location.checkpoint)
    return clean_listings(table.current())


# -- expected-result SQL (DuckDB): the stream's final table equals the batch merge ------

LISTINGS_UPSERT_STREAM_SQL = LISTINGS_UPSERT_SQL
