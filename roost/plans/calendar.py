"""Runnable calendar jobs over the availability table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roost.operators import calendar, note_rules
from roost.operators.rules import BASE_PROFILE, CLIENT_PROFILES, UnavailabilityProfile, profile_for
from roost.operators.staging import stage_availability as classify_calendar
from roost.operators.staging import stage_listings
from roost.operators.versions import latest_versions
from roost.plans.cleaning import latest_sql
from roost.sources import read_availability, read_listings, read_table


def stage_availability_with(spark: SparkSession, data_dir: str, profile: str = "base") -> DataFrame:
    """Calendar rows with every note classified under a rule profile."""
    return classify_calendar(read_availability(spark, data_dir), profile_for(profile))


def stage_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar classified with the base rules."""
    return stage_availability_with(spark, data_dir, "base")


def stage_availability_corporate_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar classified with holiday names matched only at the start of the note."""
    return stage_availability_with(spark, data_dir, "corporate_client")


def stage_availability_managed_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar classified with the managed-properties personal-use patterns."""
    return stage_availability_with(spark, data_dir, "managed_properties")


def stage_availability_boutique_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar classified with an extra no-more-bookings suspension rule."""
    return stage_availability_with(spark, data_dir, "boutique_hotels")


def stage_availability_vacation_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar classified with an extra owner-out-of-town personal-use rule."""
    return stage_availability_with(spark, data_dir, "vacation_rentals")


def stage_availability_special_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar classified with an extra event-block rule."""
    return stage_availability_with(spark, data_dir, "special_events")


def availability_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct blocked days per listing and base-rule reason."""
    return calendar.availability_reason_counts(classify_calendar(read_availability(spark, data_dir), BASE_PROFILE))


def monthly_unavailability_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocked listing-days per month and base-rule reason."""
    return calendar.monthly_unavailability_by_reason(
        classify_calendar(read_availability(spark, data_dir), BASE_PROFILE)
    )


def listing_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open, blocked and unknown days per listing."""
    return calendar.listing_occupancy(read_availability(spark, data_dir))


def host_availability_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar coverage per host over the listings it owns."""
    occupancy = calendar.listing_occupancy(read_availability(spark, data_dir))
    return calendar.host_availability_summary(occupancy, read_listings(spark, data_dir))


def availability_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days reported both available and unavailable."""
    return calendar.availability_conflicts(read_availability(spark, data_dir))


def profile_reason_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reason changes of each client profile against the base rules."""
    return calendar.profile_reason_shift(read_availability(spark, data_dir))


def listing_blocked_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken runs of blocked days per listing."""
    return calendar.listing_blocked_runs(read_availability(spark, data_dir))


def unavailability_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """What blocked days cost each host per month and reason, at its listings' newest prices."""
    listings = stage_listings(latest_versions(read_listings(spark, data_dir)))
    return calendar.unavailability_cost(stage_availability(spark, data_dir), listings)


def host_note_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar rows classified with the base rules and then with the rules that each listing's host keeps in a table."""
    owners = latest_versions(read_listings(spark, data_dir)).select(F.col("id").alias("listing_id"), "host_id")
    return note_rules.classify_with_host_rules(stage_availability(spark, data_dir), owners, read_table(spark, data_dir, "note_rules"))


# -- expected-result SQL (DuckDB) -----------------------------------------------------


def reason_sql(profile: UnavailabilityProfile, notes: str = "notes") -> str:
    """A rule profile as a SQL CASE over the note column (first matching rule wins)."""
    branches = " ".join(
        "WHEN " + " OR ".join(f"{notes} ILIKE '{p}'" for p in rule.patterns) + f" THEN '{rule.reason}'"
        for rule in profile.rules
    )
    return f"CASE {branches} ELSE '{profile.fallback}' END"


def stage_availability_sql(profile: str) -> str:
    """Classified calendar rows under a named profile."""
    return (
        "SELECT listing_id, available_date, is_available, notes AS listing_notes_column, "
        f"{reason_sql(profile_for(profile))} AS unavailability_reason FROM availability"
    )


STAGE_AVAILABILITY_SQL = stage_availability_sql("base")
STAGE_AVAILABILITY_CORPORATE_CLIENT_SQL = stage_availability_sql("corporate_client")
STAGE_AVAILABILITY_MANAGED_PROPERTIES_SQL = stage_availability_sql("managed_properties")
STAGE_AVAILABILITY_BOUTIQUE_HOTELS_SQL = stage_availability_sql("boutique_hotels")
STAGE_AVAILABILITY_VACATION_RENTALS_SQL = stage_availability_sql("vacation_rentals")
STAGE_AVAILABILITY_SPECIAL_EVENTS_SQL = stage_availability_sql("special_events")

AVAILABILITY_REASON_COUNTS_SQL = f"""
WITH staged AS ({STAGE_AVAILABILITY_SQL})
SELECT listing_id, unavailability_reason, CAST(count(DISTINCT available_date) AS BIGINT) AS blocked_days
FROM staged WHERE is_available = false GROUP BY listing_id, unavailability_reason"""

MONTHLY_UNAVAILABILITY_BY_REASON_SQL = f"""
WITH staged AS ({STAGE_AVAILABILITY_SQL})
SELECT CAST(date_trunc('month', available_date) AS DATE) AS month, unavailability_reason,
       CAST(count(DISTINCT (listing_id, available_date)) AS BIGINT) AS listing_days
FROM staged WHERE is_available = false GROUP BY 1, 2"""

LISTING_OCCUPANCY_SQL = """
WITH days AS (
  SELECT listing_id, available_date,
         CASE WHEN bool_or(is_available = false) THEN 'blocked'
              WHEN bool_or(is_available = true) THEN 'open' ELSE 'unknown' END AS status
  FROM availability GROUP BY listing_id, available_date),
per_listing AS (
  SELECT listing_id, CAST(count(*) AS BIGINT) AS calendar_days,
         CAST(sum(CASE WHEN status = 'open' THEN 1 ELSE 0 END) AS BIGINT) AS open_days,
         CAST(sum(CASE WHEN status = 'blocked' THEN 1 ELSE 0 END) AS BIGINT) AS blocked_days,
         CAST(sum(CASE WHEN status = 'unknown' THEN 1 ELSE 0 END) AS BIGINT) AS unknown_days
  FROM days GROUP BY listing_id)
SELECT *, CASE WHEN open_days + blocked_days > 0 THEN blocked_days / (open_days + blocked_days) END AS blocked_share
FROM per_listing"""

HOST_AVAILABILITY_SUMMARY_SQL = f"""
WITH occupancy AS ({LISTING_OCCUPANCY_SQL}),
owners AS (SELECT DISTINCT id, host_id FROM listings WHERE id IS NOT NULL AND host_id IS NOT NULL),
per_host AS (
  SELECT o.host_id, CAST(count(*) AS BIGINT) AS listings_with_calendar,
         CAST(sum(c.open_days) AS BIGINT) AS open_days, CAST(sum(c.blocked_days) AS BIGINT) AS blocked_days
  FROM occupancy c JOIN owners o ON c.listing_id = o.id GROUP BY o.host_id)
SELECT *, CASE WHEN open_days + blocked_days > 0 THEN blocked_days / (open_days + blocked_days) END AS blocked_share
FROM per_host"""

AVAILABILITY_CONFLICTS_SQL = """
SELECT listing_id, available_date,
       CAST(sum(CASE WHEN is_available = true THEN 1 ELSE 0 END) AS BIGINT) AS true_rows,
       CAST(sum(CASE WHEN is_available = false THEN 1 ELSE 0 END) AS BIGINT) AS false_rows,
       CAST(sum(CASE WHEN is_available IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_rows
FROM availability GROUP BY listing_id, available_date
HAVING sum(CASE WHEN is_available = true THEN 1 ELSE 0 END) > 0
   AND sum(CASE WHEN is_available = false THEN 1 ELSE 0 END) > 0"""

PROFILE_REASON_SHIFT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{p}' AS profile, base_reason, profile_reason, CAST(count(*) AS BIGINT) AS row_count
FROM (SELECT {reason_sql(profile_for('base'))} AS base_reason, {reason_sql(profile_for(p))} AS profile_reason
      FROM availability)
WHERE base_reason <> profile_reason GROUP BY base_reason, profile_reason"""
    for p in CLIENT_PROFILES
)

# A run begins on each blocked day whose eve is not blocked and lasts until the next day like it.
LISTING_BLOCKED_RUNS_SQL = """
WITH blocked AS (SELECT DISTINCT listing_id, available_date AS d FROM availability WHERE NOT is_available),
starts AS (SELECT * FROM blocked b WHERE NOT EXISTS (SELECT 1 FROM blocked e WHERE e.listing_id = b.listing_id AND e.d = b.d - 1)),
ends AS (SELECT * FROM blocked b WHERE NOT EXISTS (SELECT 1 FROM blocked e WHERE e.listing_id = b.listing_id AND e.d = b.d + 1))
SELECT s.listing_id, s.d AS start_date, MIN(e.d) AS end_date, MIN(e.d) - s.d + 1 AS days
FROM starts s JOIN ends e ON e.listing_id = s.listing_id AND e.d >= s.d GROUP BY s.listing_id, s.d
"""

HOST_NOTE_REASONS_SQL = f"""
WITH staged AS ({STAGE_AVAILABILITY_SQL}),
owners AS (SELECT id, host_id FROM ({latest_sql(
    "listings", ["updated_at", "created_at", "listing_url", "name", "room_type", "minimum_nights", "price", "host_id"]
)})),
notes AS (
  SELECT DISTINCT host_id, lower(listing_notes_column) AS note FROM staged JOIN owners ON id = listing_id
  WHERE unavailability_reason = 'OTHER_UNAVAILABILITY'),
rules AS (
  SELECT DISTINCT host_id, priority, reason, replace(replace(lower(pattern), '!', '!!'), '_', '!_') AS pattern
  FROM note_rules WHERE pattern IS NOT NULL AND reason IS NOT NULL),
matched AS (
  SELECT host_id, note, reason FROM notes JOIN rules USING (host_id) WHERE note LIKE pattern ESCAPE '!'
  QUALIFY row_number() OVER (PARTITION BY host_id, note ORDER BY priority NULLS LAST, reason) = 1)
SELECT listing_id, available_date, is_available, listing_notes_column,
       CASE WHEN unavailability_reason = 'OTHER_UNAVAILABILITY' THEN coalesce(reason, unavailability_reason)
            ELSE unavailability_reason END AS unavailability_reason
FROM staged LEFT JOIN owners ON id = listing_id
LEFT JOIN matched ON matched.host_id = owners.host_id AND note = lower(listing_notes_column)"""
