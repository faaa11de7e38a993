"""Runnable jobs for the landing scans and the publishing round trips.

The scans read each landing table under its fixed schema; the round trips
publish a cleaned table as a stored catalog table or as a view and read it
back through the catalog, which is how downstream jobs consume them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roost.operators import cleaning, staging
from roost.plans.cleaning import CLEAN_HOSTS_SQL
from roost.plans.models import WAREHOUSE_CTES_SQL
from roost.sources import publish_table, publish_view, read_hosts, read_listings, read_reviews


def scan_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing hosts under the fixed five-column schema."""
    return read_hosts(spark, data_dir)


def scan_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing listings under the fixed nine-column schema."""
    return read_listings(spark, data_dir)


def scan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing reviews under the fixed five-column schema (all text)."""
    return read_reviews(spark, data_dir)


def table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned hosts stored as the catalog table ``roundtrip_hosts`` and read back by name."""
    publish_table(cleaning.clean_hosts(read_hosts(spark, data_dir)), "roundtrip_hosts")
    return spark.table("roundtrip_hosts")


def view_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged hosts published as the view ``roundtrip_stage_hosts`` and read back by name."""
    publish_view(staging.stage_hosts(read_hosts(spark, data_dir)), "roundtrip_stage_hosts")
    return spark.table("roundtrip_stage_hosts")


# -- expected-result SQL (DuckDB) -----------------------------------------------------

SCAN_HOSTS_SQL = """
SELECT id, name, is_superhost, timezone('UTC', created_at) AS created_at, timezone('UTC', updated_at) AS updated_at
FROM hosts"""
SCAN_LISTINGS_SQL = """
SELECT id, listing_url, name, room_type, minimum_nights, price, host_id,
       timezone('UTC', created_at) AS created_at, timezone('UTC', updated_at) AS updated_at
FROM listings"""
SCAN_REVIEWS_SQL = 'SELECT id, listing_id, "date", reviewer_name, comments FROM reviews'
TABLE_ROUNDTRIP_SQL = CLEAN_HOSTS_SQL
VIEW_ROUNDTRIP_SQL = f"WITH {WAREHOUSE_CTES_SQL}\nSELECT * FROM stage_hosts"
