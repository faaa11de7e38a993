"""A warehouse built only from rows that pass the declared checks.

The tables are named ``trusted_<model>``; rejected rows stand in ``trusted_quarantine`` with
their table, the check they fail, the row as JSON and the number of its rejected copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roost.functions.dates import AsOf
from roost.functions.text import SENTIMENT_LABELS
from roost.operators import marts, quality, quarantine
from roost.plans.checks import DECLARED_CHECKS, PUBLISHED_TABLES
from roost.plans.models import SNAPSHOT_AS_OF
from roost.sources import (
    point_table,
    publish_table,
    read_hosts,
    read_listings,
    read_rated_reviews,
    write_intermediate,
    write_version,
)


def trusted_gold_refresh(spark: SparkSession, data_dir: str, as_of: AsOf = SNAPSHOT_AS_OF) -> DataFrame:
    """Build the warehouse from trusted rows and publish it if every check passes; return the host summary.

    All models are written before the first table name is pointed at one.  So if a check
    fails, an error names it and the earlier tables stay as they are.
    """

    def stored(rows: DataFrame, name: str) -> DataFrame:
        return write_intermediate(rows, f"trusted-{name}")

    tables, written = {}, {}

    def model(rows: DataFrame, name: str) -> DataFrame:
        written[name] = write_version(rows, f"trusted_{name}")
        tables[name] = spark.read.parquet(written[name])
        return tables[name]

    hosts, failed_hosts = quarantine.trusted_hosts(read_hosts(spark, data_dir), stored)
    tables["stage_hosts"] = hosts
    listings, failed_listings = quarantine.trusted_listings(read_listings(spark, data_dir), hosts, stored)
    tables["stage_listings"] = listings
    reviews, failed_reviews = quarantine.trusted_reviews(
        read_rated_reviews(spark, data_dir), listings, (*SENTIMENT_LABELS, ""), stored
    )
    tables["stage_reviews"] = reviews
    publish_table(failed_hosts.unionAll(failed_listings).unionAll(failed_reviews), "trusted_quarantine")

    hosts_dim = model(marts.host_dimension(hosts, as_of), "host_dimension")
    listings_dim = model(marts.listing_dimension(listings, hosts_dim, as_of), "listing_dimension")
    facts = model(marts.review_facts(reviews, listings_dim), "review_facts")
    model(
        marts.host_summary(hosts_dim, marts.host_listing_metrics(listings), marts.host_review_metrics(facts)), "host_summary"
    )
    report = quality.quality_report(tables, [c for c in DECLARED_CHECKS if c.table in tables])
    failures = report.where("status = 'fail'").collect()
    if failures:
        raise ValueError("checks failed: " + ", ".join(f"{r.table_name}.{r.column_name} {r.check_kind}" for r in failures))
    published = {name: point_table(spark, f"trusted_{name}", written[name]) for name in PUBLISHED_TABLES}
    return published["host_summary"].orderBy(F.col("host_id").asc_nulls_last())
