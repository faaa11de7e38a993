"""Looking at data before loading it: references nobody declared, and drift between deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roost.operators import drift, references
from roost.operators.staging import stage_hosts, stage_listings, stage_reviews
from roost.plans.models import warehouse_ctes_sql
from roost.schemas import SCHEMAS
from roost.sources import fresh_work_path, read_table, write_intermediate, write_parquet

SEARCHED_TABLES = ("hosts", "listings", "reviews", "rated_reviews", "availability", "listing_scores")


def reference_discovery(
    spark: SparkSession,
    data_dir: str,
    least_distinct: float = references.LEAST_DISTINCT,
    least_found: float = references.LEAST_FOUND,
) -> DataFrame:
    """Which text columns of the source tables refer to another table's key, judged by their values."""
    values = references.column_values({t: read_table(spark, data_dir, t) for t in SEARCHED_TABLES})
    values = write_intermediate(values, "column-values")
    return references.discover_references(values, least_distinct=least_distinct, least_found=least_found)


def delivery_profile(spark: SparkSession, data_dir: str, prefix: str = "") -> DataFrame:
    """Profile the hosts, listings and reviews of one delivery and store the profile."""
    hosts, listings, reviews = (read_table(spark, data_dir, prefix + t) for t in ("hosts", "listings", "rated_reviews"))
    staged = {"hosts": stage_hosts(hosts), "listings": stage_listings(listings), "reviews": stage_reviews(reviews)}
    return write_parquet(drift.delivery_profile(staged), fresh_work_path(spark, f"{prefix}delivery-profile"))


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the second delivery's values have shifted from the first one's, by their stored profiles."""
    return drift.compare_profiles(delivery_profile(spark, data_dir), delivery_profile(spark, data_dir, "next_"))


# -- expected-result SQL (DuckDB) -----------------------------------------------------


def _text_columns_sql() -> str:
    columns = [(t, f.name) for t in SEARCHED_TABLES for f in SCHEMAS[t].fields if f.dataType.simpleString() == "string"]
    return " UNION ALL ".join(f"""SELECT '{t}' AS t, '{c}' AS c, "{c}" AS v FROM {t} WHERE "{c}" IS NOT NULL""" for t, c in columns)


REFERENCE_DISCOVERY_SQL = f"""
WITH cells AS ({_text_columns_sql()}),
columns AS (SELECT t, c, count(*) AS n, count(DISTINCT v) AS d FROM cells GROUP BY ALL),
parents AS (SELECT DISTINCT t, c, v FROM cells JOIN columns USING (t, c) WHERE d >= 0.9 * n)
SELECT a.t AS child_table, a.c AS child_column, p.t AS parent_table, p.c AS parent_column,
       any_value(n) AS child_rows, any_value(n) - count(*) AS orphan_rows
FROM cells a JOIN parents p ON a.v = p.v AND a.t <> p.t JOIN columns k ON a.t = k.t AND a.c = k.c
GROUP BY 1, 2, 3, 4 HAVING count(*) >= 0.95 * any_value(n)"""


def _drift_sql(table: str, column: str, kind: str) -> str:
    """The exact drift of one column between the staged relations ``<table>_a`` and ``<table>_b``."""
    a, b = (f"(SELECT {column} AS v FROM {table}_{side} WHERE {column} IS NOT NULL)" for side in "ab")
    share = lambda rows, test: f"(SELECT count_if({test}) / count(*) FROM {rows} x)"
    shift = {
        "id": f"(SELECT count_if(v NOT IN {a}) / count(*) FROM (SELECT DISTINCT v FROM {b}))",
        "label": f"(SELECT sum(abs({share(a, 'x.v = n.v')} - {share(b, 'x.v = n.v')})) / 2 FROM (FROM {a} UNION FROM {b}) n)",
        "number": f"""(SELECT max(abs(p / (SELECT count(*) FROM {a}) - q / (SELECT count(*) FROM {b}))) FROM (
          SELECT sum(a) OVER (ORDER BY v) AS p, sum(b) OVER (ORDER BY v) AS q FROM (
            SELECT v, count_if(s = 'a') AS a, count_if(s = 'b') AS b
            FROM (SELECT v, 'a' AS s FROM {a} UNION ALL SELECT v, 'b' FROM {b}) GROUP BY v)))""",
    }[kind]
    nulls = [f"(SELECT count_if({column} IS NULL) / count(*) FROM {table}_{side})" for side in "ab"]
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {nulls[0]} AS earlier_null_share, {nulls[1]} AS later_null_share,
      CASE WHEN EXISTS {a} AND EXISTS {b} THEN {shift} END AS shift"""


def _staged_deliveries_sql() -> str:
    staged = [
        f"{name}_{side} AS (WITH {warehouse_ctes_sql(*[prefix + t for t in ('hosts', 'listings', 'rated_reviews')])} SELECT * FROM stage_{name})"
        for side, prefix in (("a", ""), ("b", "next_")) for name in drift.COMPARED
    ]
    return ", ".join(staged)


# Exact values; the job's may be off by 0.01.
DELIVERY_DRIFT_SQL = f"WITH {_staged_deliveries_sql()} " + " UNION ALL ".join(
    _drift_sql(table, column, kind) for table, columns in drift.COMPARED.items() for column, kind in columns.items()
)
