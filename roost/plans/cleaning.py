"""Runnable cleaning jobs over the landing folder.

The cleaned tables are ``cleaned_hosts``, ``cleaned_listings`` and
``cleaned_reviews``; every write replaces the table.  Row counts of a write
come from an observed metric of the write itself, not from a second scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from roost.operators import adapters, cleaning, insights, marts, quarantine, versions
from roost.operators.staging import stage_listings
from roost.plans.models import SNAPSHOT_AS_OF, models_from_tables, warehouse_ctes_sql
from roost.sources import (
    ROWS_PER_WRITER,
    for_writers,
    fresh_work_path,
    job_path,
    publish_table,
    publish_view,
    read_hosts,
    read_listings,
    read_reviews,
    table_path,
    write_connector,
)
from roost.sources.keyed import KeyedTable

CLEANED_TABLES = {"hosts": "cleaned_hosts", "listings": "cleaned_listings", "reviews": "cleaned_reviews"}
DEFAULT_WRITERS = 4


def clean_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean landing hosts and replace the cleaned hosts table."""
    return publish_table(cleaning.clean_hosts(read_hosts(spark, data_dir)), CLEANED_TABLES["hosts"])


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean landing listings and replace the cleaned listings table."""
    return publish_table(cleaning.clean_listings(read_listings(spark, data_dir)), CLEANED_TABLES["listings"])


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean landing reviews and replace the cleaned reviews table."""
    return publish_table(cleaning.clean_reviews(read_reviews(spark, data_dir)), CLEANED_TABLES["reviews"])


def _write_counted(df: DataFrame, table: str) -> int:
    obs = Observation(f"rows_{table}")
    publish_table(df.observe(obs, F.count(F.lit(1)).alias("rows")), table)
    return int(obs.get["rows"])


def silver_refresh(
    spark: SparkSession,
    data_dir: str,
    writers: int | None = DEFAULT_WRITERS,
    rows_per_writer: int | None = ROWS_PER_WRITER,
) -> DataFrame:
    """Clean the three landing datasets and replace the three cleaned tables.

    The writes are independent (no cross-table transaction).  ``writers`` sets
    the writer tasks per table, and a table gets more if one would take over
    ``rows_per_writer`` rows; ``writers=None`` keeps the plan's own parallelism.
    Returns the rows written per table.
    """
    jobs = {
        "hosts": (cleaning.clean_hosts, read_hosts(spark, data_dir)),
        "listings": (cleaning.clean_listings, read_listings(spark, data_dir)),
        "reviews": (cleaning.clean_reviews, read_reviews(spark, data_dir)),
    }
    counts = [
        (name, _write_counted(clean(for_writers(rows, writers, rows_per_writer)), CLEANED_TABLES[name]))
        for name, (clean, rows) in jobs.items()
    ]
    return spark.createDataFrame(counts, "table_name string, rows_written bigint")


def connector_export(
    spark: SparkSession,
    data_dir: str,
    connector: str = "orc",
    targets: Mapping[str, Mapping[str, str]] | None = None,
    writers: int | None = DEFAULT_WRITERS,
    rows_per_writer: int | None = ROWS_PER_WRITER,
) -> DataFrame:
    """Load the three cleaned tables into an external store and read the listings back.

    ``connector`` is a Spark data source and ``targets`` holds its options per table
    (``hosts``, ``listings``, ``reviews``); each target is replaced.  Unset, the tables
    go to a new folder each of the shared work folder.  ``writers`` tasks write a table, or
    more if one would take over ``rows_per_writer`` rows (``None``: never more).
    """
    targets = targets or {name: {"path": fresh_work_path(spark, f"export/{name}")} for name in CLEANED_TABLES}
    cleaned = {
        "hosts": cleaning.clean_hosts(read_hosts(spark, data_dir)),
        "listings": cleaning.clean_listings(read_listings(spark, data_dir)),
        "reviews": cleaning.clean_reviews(read_reviews(spark, data_dir)),
    }
    for name, df in cleaned.items():
        write_connector(df, connector, targets[name], partitions=writers, rows_per_writer=rows_per_writer)
    return spark.read.format(connector).options(**targets["listings"]).load().select(*cleaned["listings"].columns)


def adapt_hosts_to_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned hosts turned back into the source hosts layout."""
    return adapters.adapt_hosts(cleaning.clean_hosts(read_hosts(spark, data_dir)))


def adapt_listings_to_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings turned back into the source listings layout."""
    return adapters.adapt_listings(cleaning.clean_listings(read_listings(spark, data_dir)))


def adapt_reviews_to_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned reviews turned into the source reviews layout."""
    return adapters.adapt_reviews(cleaning.clean_reviews(read_reviews(spark, data_dir)))


def chained_host_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, write the cleaned tables, adapt them to the source layout and build the host summary.

    The warehouse models over the adapted tables are published with a
    ``chained_`` prefix so they never overwrite the warehouse's own models.
    """
    clean_hosts(spark, data_dir)
    clean_listings(spark, data_dir)
    clean_reviews(spark, data_dir)
    m = models_from_tables(
        spark,
        adapters.adapt_hosts(spark.table(CLEANED_TABLES["hosts"])),
        adapters.adapt_listings(spark.table(CLEANED_TABLES["listings"])),
        adapters.adapt_reviews(spark.table(CLEANED_TABLES["reviews"])),
        as_of=SNAPSHOT_AS_OF,
    )
    publish_view(m.stage_hosts, "chained_stage_hosts")
    publish_view(m.stage_listings, "chained_stage_listings")
    publish_view(m.stage_reviews, "chained_stage_reviews")
    hosts_dim = publish_table(m.host_dimension, "chained_host_dimension")
    listings_dim = publish_table(
        marts.listing_dimension(m.stage_listings, hosts_dim, m.as_of), "chained_listing_dimension"
    )
    facts = publish_table(marts.review_facts(m.stage_reviews, listings_dim), "chained_review_facts")
    summary = marts.host_summary(hosts_dim, marts.host_listing_metrics(listings_dim), marts.host_review_metrics(facts))
    return publish_table(summary, "chained_host_summary").orderBy(F.col("host_id").asc_nulls_last())


def listing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage readable listings; quarantine rows with a missing id or unreadable price or nights."""
    passing, quarantined = quarantine.split_listings(read_listings(spark, data_dir))
    publish_table(stage_listings(passing), "staged_listings_passing")
    return publish_table(quarantined, "listing_quarantine")


def review_date_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean dated landing reviews; quarantine those whose date is missing or unreadable."""
    dated, quarantined = quarantine.split_reviews_by_date(read_reviews(spark, data_dir))
    publish_table(cleaning.clean_reviews(dated), "cleaned_reviews_dated")
    return publish_table(quarantined, "review_date_quarantine")


# -- change feeds ---------------------------------------------------------------


def merge_hosts(spark: SparkSession, path: str, changes: DataFrame) -> DataFrame:
    """Merge raw host rows into the current-hosts table at ``path``; return it cleaned."""
    table = KeyedTable(spark, path, changes.schema, versions.latest_versions)
    table.merge(changes)
    return cleaning.clean_hosts(table.current())


def merge_listings(spark: SparkSession, path: str, changes: DataFrame) -> DataFrame:
    """Merge raw listing rows into the current-listings table at ``path``; return it cleaned."""
    table = KeyedTable(spark, path, changes.schema, versions.latest_versions)
    table.merge(changes)
    return cleaning.clean_listings(table.current())


def merge_host_history(spark: SparkSession, path: str, changes: DataFrame) -> DataFrame:
    """Merge raw host rows into the host history table at ``path`` and return it.

    Intervals are rebuilt from all stored versions, so a newer version closes the
    previous one, and merging the same rows again changes nothing.
    """

    def combine(rows: DataFrame) -> DataFrame:
        return versions.version_history(versions.history_as_rows(rows))

    new = versions.rows_as_history(changes)
    table = KeyedTable(spark, path, new.schema, combine)
    table.merge(new)
    return table.current()


def hosts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all landing host rows into a new current-hosts table (newest version per id)."""
    return merge_hosts(spark, fresh_work_path(spark, "current-hosts"), read_hosts(spark, data_dir))


def listings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all landing listing rows into a new current-listings table (newest version per id)."""
    return merge_listings(spark, fresh_work_path(spark, "current-listings"), read_listings(spark, data_dir))


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price versions of every listing with validity intervals, from all landing listing rows."""
    return versions.listing_price_history(read_listings(spark, data_dir))


def superhost_changes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts gaining or losing superhost status per month, from the host version history."""
    return insights.superhost_changes_by_month(read_hosts(spark, data_dir))


def host_history_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the lasting history of a folder's hosts up to date with its landing rows; return it."""
    path = job_path(spark, "host-history", table_path(data_dir, "hosts"))
    return merge_host_history(spark, path, read_hosts(spark, data_dir))


# -- expected-result SQL (DuckDB) -----------------------------------------------------

_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_PLAIN_DECIMAL = r"'^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$'"
_DECIMAL_WITH_EXPONENT = r"'^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$'"
_ISO_DATE = r"'^\s*\d{4}(-\d{1,2}(-\d{1,2}([ T].*)?)?)?\s*$'"


def _date_sql(c: str) -> str:
    def part(pattern: str) -> str:
        return f"regexp_extract({c}, '{pattern}', 1)"

    month = f"CAST(coalesce(nullif({part(r'^\s*\d{4}-(\d{1,2})')}, ''), '1') AS INTEGER)"
    day = f"CAST(coalesce(nullif({part(r'^\s*\d{4}-\d{1,2}-(\d{1,2})')}, ''), '1') AS INTEGER)"
    year = part(r"^\s*(\d{4})")
    return (
        f"CASE WHEN regexp_matches({c}, {_ISO_DATE}) "
        f"THEN TRY_CAST(printf('%s-%02d-%02d', {year}, {month}, {day}) AS DATE) END"
    )


def _keyword_sql(c: str) -> str:
    return (
        f"CASE WHEN contains(lower({c}), 'great') THEN 'positive' "
        f"WHEN contains(lower({c}), 'bad') THEN 'negative' ELSE 'neutral' END"
    )


def _truncated_int_sql(c: str) -> str:
    return (
        f"CASE WHEN regexp_matches({c}, {_PLAIN_DECIMAL}) "
        f"THEN TRY_CAST(trunc(TRY_CAST(trim({c}, {_WS}) AS DECIMAL(38,18))) AS INTEGER) END"
    )


def _money_double_sql(c: str) -> str:
    stripped = f"replace(replace({c}, '$', ''), ',', '')"
    return (
        f"CASE WHEN regexp_matches({stripped}, {_DECIMAL_WITH_EXPONENT}) "
        f"THEN TRY_CAST(trim({stripped}, {_WS}) AS DOUBLE) END"
    )


def clean_hosts_sql(source: str = "hosts") -> str:
    return f"""SELECT id AS host_id, coalesce(name, 'Unknown') AS host_name,
       coalesce(lower(trim(is_superhost, ' ')) IN ('t', 'true'), false) AS is_superhost,
       timezone('UTC', created_at) AS host_created_at, timezone('UTC', updated_at) AS host_updated_at
FROM {source}"""


def clean_listings_sql(source: str = "listings") -> str:
    return f"""SELECT id AS listing_id, listing_url, name AS listing_name, coalesce(room_type, 'Unknown') AS room_type,
       coalesce({_truncated_int_sql('minimum_nights')}, 1) AS minimum_nights,
       coalesce({_money_double_sql('price')}, 0.0) AS price_usd, host_id,
       timezone('UTC', created_at) AS listing_created_at, timezone('UTC', updated_at) AS listing_updated_at
FROM {source}"""


def clean_reviews_sql(source: str = "reviews") -> str:
    return f"""SELECT id AS review_id, listing_id, {_date_sql('"date"')} AS review_date,
       coalesce(reviewer_name, 'Anonymous') AS reviewer_name, coalesce(comments, 'No comment') AS review_comment,
       lower(comments) AS review_comment_lower, {_keyword_sql('comments')} AS review_sentiment
FROM {source}"""


CLEAN_HOSTS_SQL = clean_hosts_sql()
CLEAN_LISTINGS_SQL = clean_listings_sql()
CLEAN_REVIEWS_SQL = clean_reviews_sql()
SILVER_REFRESH_SQL = """
SELECT 'hosts' AS table_name, CAST(count(*) AS BIGINT) AS rows_written FROM hosts
UNION ALL SELECT 'listings', CAST(count(*) AS BIGINT) FROM listings
UNION ALL SELECT 'reviews', CAST(count(*) AS BIGINT) FROM reviews"""
ADAPT_HOSTS_TO_SOURCE_SQL = f"""
SELECT host_id AS id, host_name AS name, CASE WHEN is_superhost THEN 't' ELSE 'f' END AS is_superhost,
       host_created_at AS created_at, host_updated_at AS updated_at
FROM ({CLEAN_HOSTS_SQL})"""
ADAPT_REVIEWS_TO_SOURCE_SQL = f"""
SELECT listing_id, review_date AS "date", reviewer_name, review_comment AS comments, review_sentiment AS sentiment
FROM ({CLEAN_REVIEWS_SQL})"""
_ADAPTED_LISTINGS_SQL = f"""
SELECT listing_id AS id, listing_url, listing_name AS name, room_type,
       CAST(minimum_nights AS VARCHAR) AS minimum_nights, CAST(price_usd AS VARCHAR) AS price, host_id,
       listing_created_at AS created_at, listing_updated_at AS updated_at
FROM ({CLEAN_LISTINGS_SQL})"""
CHAINED_HOST_SUMMARY_SQL = f"""WITH
adapted_hosts AS ({ADAPT_HOSTS_TO_SOURCE_SQL}),
adapted_listings AS ({_ADAPTED_LISTINGS_SQL}),
adapted_reviews AS ({ADAPT_REVIEWS_TO_SOURCE_SQL}),
{warehouse_ctes_sql('adapted_hosts', 'adapted_listings', 'adapted_reviews').replace("timezone('UTC', created_at)", "created_at").replace("timezone('UTC', updated_at)", "updated_at")}
SELECT * FROM host_summary ORDER BY host_id NULLS LAST"""


def latest_sql(source: str, order: list[str]) -> str:
    keys = ", ".join(f"{c} DESC NULLS LAST" for c in order)
    return (
        f"SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY {keys}) AS _rn "
        f"FROM {source} WHERE id IS NOT NULL) WHERE _rn = 1"
    )


HOSTS_UPSERT_SQL = clean_hosts_sql(f"({latest_sql('hosts', ['updated_at', 'created_at', 'name', 'is_superhost'])})")
LISTINGS_UPSERT_SQL = clean_listings_sql(
    "("
    + latest_sql(
        "listings",
        ["updated_at", "created_at", "listing_url", "name", "room_type", "minimum_nights", "price", "host_id"],
    )
    + ")"
)
HOST_HISTORY_SNAPSHOT_SQL = """
WITH versions AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT id, name, is_superhost, created_at, updated_at,
           row_number() OVER (PARTITION BY id, updated_at
                              ORDER BY created_at DESC NULLS LAST, name DESC NULLS LAST,
                                       is_superhost DESC NULLS LAST) AS _rn
    FROM hosts WHERE id IS NOT NULL AND updated_at IS NOT NULL) WHERE _rn = 1),
chained AS (SELECT *, lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS next_from FROM versions)
SELECT id AS host_id, name, is_superhost, timezone('UTC', created_at) AS created_at,
       timezone('UTC', updated_at) AS valid_from, timezone('UTC', next_from) AS valid_to,
       next_from IS NULL AS is_current
FROM chained"""
LISTING_QUARANTINE_SQL = """
SELECT id, price, minimum_nights, reason FROM (
  SELECT *, CASE WHEN id IS NULL THEN 'null_id'
                 WHEN price IS NOT NULL AND TRY_CAST(round(TRY_CAST(trim(replace(replace(price, '$', ''), ',', ''))
                      AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) IS NULL THEN 'bad_price'
                 WHEN minimum_nights IS NOT NULL AND TRY_CAST(round(TRY_CAST(trim(minimum_nights) AS DECIMAL(38,10)))
                      AS BIGINT) IS NULL THEN 'bad_nights' END AS reason
  FROM listings) WHERE reason IS NOT NULL"""
REVIEW_DATE_QUARANTINE_SQL = f"""
SELECT id, listing_id, "date", reason FROM (
  SELECT *, CASE WHEN ({_date_sql('"date"')}) IS NULL THEN
              CASE WHEN "date" IS NULL OR regexp_matches("date", '^\\s*$') THEN 'missing_date' ELSE 'bad_date' END
            END AS reason
  FROM reviews) WHERE reason IS NOT NULL"""
LISTING_PRICE_HISTORY_SQL = """
WITH versions AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT id, price, updated_at,
           row_number() OVER (PARTITION BY id, updated_at
                              ORDER BY created_at DESC NULLS LAST, listing_url DESC NULLS LAST,
                                       name DESC NULLS LAST, room_type DESC NULLS LAST,
                                       minimum_nights DESC NULLS LAST, price DESC NULLS LAST,
                                       host_id DESC NULLS LAST) AS _rn
    FROM listings WHERE id IS NOT NULL AND updated_at IS NOT NULL) WHERE _rn = 1),
chained AS (SELECT *, lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS next_from FROM versions)
SELECT id AS listing_id, price,
       TRY_CAST(round(TRY_CAST(trim(replace(replace(price, '$', ''), ',', '')) AS DECIMAL(38,10)), 2)
                AS DECIMAL(10,2)) AS price_usd,
       timezone('UTC', updated_at) AS valid_from, timezone('UTC', next_from) AS valid_to,
       next_from IS NULL AS is_current
FROM chained"""
SUPERHOST_CHANGES_BY_MONTH_SQL = f"""
WITH history AS ({HOST_HISTORY_SNAPSHOT_SQL}),
flagged AS (
  SELECT host_id, valid_from, valid_to,
         coalesce(lower(trim(is_superhost, ' ')) IN ('t', 'true'), false) AS flag
  FROM history)
SELECT CAST(date_trunc('month', n.valid_from) AS DATE) AS month,
       CAST(count_if(n.flag) AS BIGINT) AS became_superhost,
       CAST(count_if(NOT n.flag) AS BIGINT) AS lost_superhost
FROM flagged v JOIN flagged n ON n.host_id = v.host_id AND n.valid_from = v.valid_to
WHERE v.flag <> n.flag
GROUP BY 1"""
