"""Reading landing and source tables.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a directory of part files).  Tables are always read under their
declared schema, so only the named columns are scanned and filters reach the
Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roost.schemas import SCHEMAS


def table_path(data_dir: str, table: str) -> str:
    """Location of a table inside a data folder."""
    return os.path.join(data_dir, f"{table}.parquet")


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read Parquet under a fixed schema (inferred only when none is given)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a named table of a data folder under its declared schema."""
    return read_parquet(spark, table_path(data_dir, table), SCHEMAS.get(table))


def read_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hosts")


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing reviews: id, listing, date text, reviewer and comment."""
    return read_table(spark, data_dir, "reviews")


def read_rated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source reviews: typed date and an upstream sentiment label, no key."""
    return read_table(spark, data_dir, "rated_reviews")


def read_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "availability")


def read_listing_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_scores")
