"""A warehouse that takes source rows delivery by delivery.

Each delivery adds a folder of its own to every table of the warehouse: the newest rows it
brought, its changes of the review counts per listing, and the summary rows it made new or
different.  The summary is written last.  A delivery counts once that is complete, so one
that fails half-way leaves no trace and can simply be merged again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roost.functions.dates import AsOf, as_of_date
from roost.operators import deltas
from roost.operators.versions import latest_versions
from roost.plans.cleaning import latest_sql
from roost.plans.models import SNAPSHOT_AS_OF, warehouse_ctes_sql
from roost.schemas import SOURCE_HOSTS, SOURCE_LISTINGS
from roost.sources import fresh_work_path, read_table
from roost.sources.paths import complete_folders

# The day after the second delivery's quarter.
SECOND_AS_OF = "2026-10-01"
REVIEWS = "review_id string, listing_id string, review_sentiment string"
COUNTS = "listing_id string, " + ", ".join(f"{c} bigint" for c in deltas.REVIEW_COUNTS)
SUMMARY = (
    "host_id string, host_name string, is_superhost boolean, total_listings bigint, avg_listing_price decimal(14,6), "
    "first_listing_date timestamp, last_listing_date timestamp, total_reviews_on_listings bigint, avg_review_sentiment_score double, "
    "total_positive_reviews bigint, total_negative_reviews bigint, total_neutral_reviews bigint, host_created_on date"
)
DELIVERY = "delivery"


@dataclass(frozen=True)
class DeliveredWarehouse:
    """The warehouse tables under ``path``, a folder that all executors share.  It has one writer at a time."""

    spark: SparkSession
    path: str

    def deliveries(self) -> list[str]:
        """The names of all complete deliveries, in order."""
        return complete_folders(self.spark, f"{self.path}/summary")

    def _rows(self, table: str, schema: StructType | str, deliveries: list[str]) -> DataFrame:
        """What the given deliveries added to a table."""
        if not deliveries:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/{table}/{name}" for name in deliveries])

    def summary(self, deliveries: list[str] | None = None) -> DataFrame:
        """The newest summary row of every host, and the number of the ``delivery`` that last changed it."""
        rows = self._rows("summary", f"{SUMMARY}, {DELIVERY} int", self.deliveries() if deliveries is None else deliveries)
        return latest_versions(rows, "host_id", [DELIVERY])

    def merge(self, hosts: DataFrame, listings: DataFrame, rated_reviews: DataFrame) -> None:
        """Take in source rows of any age: changed ones, new ones, and ones that were delivered before."""
        known = self.deliveries()
        name = f"{len(known):06d}-{uuid.uuid4().hex[:12]}"

        def store(table: str, rows: DataFrame) -> DataFrame:
            rows.write.parquet(f"{self.path}/{table}/{name}")
            return self.spark.read.schema(rows.schema).parquet(f"{self.path}/{table}/{name}")

        def changed(table: str, schema: StructType | str, key: str, combine: Callable[[DataFrame], DataFrame], rows: DataFrame) -> tuple[DataFrame, DataFrame]:
            """Signed changes of the current rows, and all current rows after them."""
            earlier, added = self._rows(table, schema, known), store(table, combine(rows))
            replaced = combine(earlier.join(added, key, "left_semi"))
            changes = deltas.signed_changes(replaced, combine(replaced.unionByName(added)))
            return store(f"{table}-changes", changes), combine(earlier.unionByName(added))

        host_changes, hosts_now = changed("hosts", SOURCE_HOSTS, "id", latest_versions, hosts)
        listing_changes, listings_now = changed("listings", SOURCE_LISTINGS, "id", latest_versions, listings)
        review_changes, _ = changed("reviews", REVIEWS, "review_id", deltas.current_reviews, deltas.staged_review_keys(rated_reviews))
        count_changes = store("review-counts", deltas.review_count_changes(review_changes))
        counts = deltas.add_review_counts(self._rows("review-counts", COUNTS, known).unionByName(count_changes))

        touched = store("touched-hosts", deltas.touched_hosts(host_changes, listing_changes, count_changes, listings_now))
        current = deltas.CurrentRows(hosts_now, listings_now, counts)
        before = self.summary(known).drop(DELIVERY).join(touched, "host_id", "left_semi")
        different = deltas.signed_changes(before, deltas.summarise(current, touched)).where(F.col(deltas.SIGN) > 0)
        store("summary", different.drop(deltas.SIGN).withColumn(DELIVERY, F.lit(len(known))))

    def compared_summary(self, as_of: AsOf = None) -> DataFrame:
        """The host summary at a run date, and whether the last delivery made a host ``new``, ``changed`` it or left it the ``same``."""
        names = self.deliveries()
        earlier = self.summary(names[:-1]).select("host_id", F.lit(True).alias("_known"))
        recent = F.col(DELIVERY) == len(names) - 1
        change = F.when(F.col("_known").isNull(), "new").when(recent, "changed").otherwise("same")
        tenure = F.datediff(as_of_date(as_of), "host_created_on").alias("host_tenure_days")
        metrics = [c for c in self.summary(names).columns[3:] if c not in ("host_created_on", DELIVERY)]
        return self.summary(names).join(earlier, "host_id", "left").select(
            "host_id", "host_name", "is_superhost", tenure, *metrics, change.alias("change")
        )


def delivery_refresh(spark: SparkSession, data_dir: str, as_of: AsOf = SECOND_AS_OF) -> DataFrame:
    """Build the warehouse from the first delivery, merge the second one and report what it changed.

    Returns the host summary after both deliveries, one row per host, with ``change``.
    """
    warehouse = DeliveredWarehouse(spark, fresh_work_path(spark, "delivered-warehouse"))
    for prefix in ("", "next_"):
        warehouse.merge(*[read_table(spark, data_dir, prefix + table) for table in ("hosts", "listings", "rated_reviews")])
    return warehouse.compared_summary(as_of)


# -- expected-result SQL (DuckDB): one build over each delivery and over both together ----

def _summary_sql(*prefixes: str) -> str:
    """The host summary over the current rows of some deliveries."""
    rows = {t: "(" + " UNION ALL ".join(f"SELECT * FROM {p}{t}" for p in prefixes) + ")" for t in ("hosts", "listings", "rated_reviews")}
    hosts = latest_sql(rows["hosts"], ["updated_at", "created_at", "name", "is_superhost"])
    listings = latest_sql(
        rows["listings"], ["updated_at", "created_at", "listing_url", "name", "room_type", "minimum_nights", "price", "host_id"]
    )
    reviews = f"""SELECT * FROM {rows["rated_reviews"]} QUALIFY row_number() OVER (
      PARTITION BY listing_id, reviewer_name, "date", comments ORDER BY lower(trim(sentiment, ' ')) DESC NULLS LAST) = 1"""
    ctes = warehouse_ctes_sql(f"({hosts})", f"({listings})", f"({reviews})").replace(SNAPSHOT_AS_OF, SECOND_AS_OF)
    return f"WITH {ctes} SELECT * FROM host_summary"


DELIVERY_REFRESH_SQL = f"""
WITH earlier AS ({_summary_sql("")}), later AS ({_summary_sql("", "next_")})
SELECT later.*, CASE WHEN later.host_id NOT IN (SELECT host_id FROM earlier) THEN 'new'
                     WHEN EXISTS (SELECT 1 FROM (SELECT later.* EXCEPT SELECT * FROM earlier)) THEN 'changed'
                     ELSE 'same' END AS change
FROM later"""
