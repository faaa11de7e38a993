"""Business rules as data: market approval policies and note classification.

Rules are frozen dataclasses turned into one native ``Column``; the chosen
market or profile is picked in Python, so Catalyst only ever sees the one rule
set a run uses and constant-folds the rest away.  No Python UDF is involved.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from roost.functions import matches_any

# ---------------------------------------------------------------------------
# Listing approval policies
# ---------------------------------------------------------------------------


@dataclass(frozen=True)
class ReviewRequirement:
    """Review condition: ``(n >= min_reviews and s >= min_score) or (n = 0 if allowed)``.

    A ``None`` bound is not checked.  ``n`` is the review count, ``s`` the score.
    """

    min_reviews: int | None = None
    min_score: float | None = None
    allow_unreviewed: bool = False

    def column(self, n: Column, s: Column) -> Column:
        parts = []
        if self.min_reviews is not None:
            parts.append(n >= F.lit(self.min_reviews))
        if self.min_score is not None:
            parts.append(s >= F.lit(self.min_score))
        met = F.lit(True)
        for p in parts:
            met = met & p
        if self.allow_unreviewed:
            met = met | (n == F.lit(0))
        return met


@dataclass(frozen=True)
class ApprovalPolicy:
    """Quality policy of one market.  Bounds are inclusive; nights have no lower bound."""

    market: str
    room_types: tuple[str, ...]
    min_price: float
    max_price: float
    max_minimum_nights: int
    reviews: ReviewRequirement
    denied_name_patterns: tuple[str, ...]


# Market policies: room types (case-sensitive), price band, most minimum
# nights, review condition, and name patterns that reject a listing.
NEW_YORK = ApprovalPolicy(
    market="new_york",
    room_types=("Entire home/apt", "Private room"),
    min_price=50,
    max_price=1000,
    max_minimum_nights=30,
    reviews=ReviewRequirement(min_reviews=5, min_score=4.0, allow_unreviewed=True),
    denied_name_patterns=("%illegal%", "%unauthorized%", "%not real%", "%test%", "%fake%"),
)
SAN_FRANCISCO = ApprovalPolicy(
    market="san_francisco",
    room_types=("Entire home/apt", "Private room", "Shared room"),
    min_price=75,
    max_price=1200,
    max_minimum_nights=14,
    reviews=ReviewRequirement(min_score=3.8),
    denied_name_patterns=("%short term%", "%under 30 days%", "%lease%"),
)
TOKYO = ApprovalPolicy(
    market="tokyo",
    room_types=("Entire home/apt", "Private room"),
    min_price=3000,
    max_price=50000,
    max_minimum_nights=7,
    reviews=ReviewRequirement(min_reviews=3),
    denied_name_patterns=("%minpaku%", "%違法%"),
)
LONDON = ApprovalPolicy(
    market="london",
    room_types=("Entire home/apt", "Private room"),
    min_price=40,
    max_price=800,
    max_minimum_nights=90,
    reviews=ReviewRequirement(min_reviews=2, min_score=4.2, allow_unreviewed=True),
    denied_name_patterns=("%council flat%", "%housing association%", "%sublet%"),
)
DEFAULT = ApprovalPolicy(
    market="default",
    room_types=("Entire home/apt", "Private room", "Shared room", "Hotel room"),
    min_price=20,
    max_price=2000,
    max_minimum_nights=365,
    reviews=ReviewRequirement(min_reviews=1, min_score=3.5, allow_unreviewed=True),
    denied_name_patterns=("%not real%", "%test%", "%fake%", "%scam%"),
)

POLICIES: dict[str, ApprovalPolicy] = {p.market: p for p in (NEW_YORK, SAN_FRANCISCO, TOKYO, LONDON, DEFAULT)}
MARKETS: tuple[str, ...] = tuple(POLICIES)


def policy_for(market: str | ApprovalPolicy) -> ApprovalPolicy:
    """The policy of a market name; an unknown market gets the default policy."""
    if isinstance(market, ApprovalPolicy):
        return market
    return POLICIES.get(market, DEFAULT)


def approval_criteria(
    policy: ApprovalPolicy,
    name: Column,
    room_type: Column,
    price: Column,
    minimum_nights: Column,
    review_count: Column,
    review_score: Column,
) -> dict[str, Column]:
    """The criteria of a policy by name, each true only if it is surely met, else false."""
    conditions = {
        "name": name.isNotNull() & ~matches_any(F.lower(name), policy.denied_name_patterns),
        "room_type": room_type.isin(*policy.room_types),
        "price": price.between(F.lit(policy.min_price), F.lit(policy.max_price)),
        "minimum_nights": minimum_nights <= F.lit(policy.max_minimum_nights),
        "reviews": policy.reviews.column(review_count, review_score),
    }
    return {criterion: F.coalesce(met, F.lit(False)) for criterion, met in conditions.items()}


def approval_flag(policy: ApprovalPolicy, *listing: Column) -> Column:
    """Never-NULL approval flag: true only when every criterion of ``approval_criteria`` is met."""
    return reduce(Column.__and__, approval_criteria(policy, *listing).values())


# ---------------------------------------------------------------------------
# Unavailability note classification
# ---------------------------------------------------------------------------

OTHER_UNAVAILABILITY = "OTHER_UNAVAILABILITY"


@dataclass(frozen=True)
class ReasonRule:
    """A reason and the LIKE patterns (case-insensitive, whole note) that select it."""

    reason: str
    patterns: tuple[str, ...]


@dataclass(frozen=True)
class UnavailabilityProfile:
    """Ordered rules: the first rule with a matching pattern gives the reason."""

    name: str
    rules: tuple[ReasonRule, ...]
    fallback: str = OTHER_UNAVAILABILITY

    def replacing(self, name: str, rule: ReasonRule) -> UnavailabilityProfile:
        """A profile whose rule for ``rule.reason`` uses only the given patterns."""
        rules = tuple(rule if r.reason == rule.reason else r for r in self.rules)
        return replace(self, name=name, rules=rules)

    def appending(self, name: str, rule: ReasonRule) -> UnavailabilityProfile:
        """A profile with one more rule after the existing ones."""
        return replace(self, name=name, rules=self.rules + (rule,))


# Base note rules in priority order: reason, then its patterns.  Spaces inside
# patterns are significant and 'CLOISED'/'CLOSEWD' are deliberate misspellings.
HOLIDAY_CLOSURE = ReasonRule(
    "HOLIDAY_CLOSURE",
    (
        "%HOLIDAY%",
        "%CHRISTMAS%",
        "%NEW YEAR%",
        "%THANKSGIVING%",
        "%INDEPENDENCE DAY%",
        "%LABOR DAY%",
        "%MEMORIAL DAY%",
        "%BANK HOLIDAY%",
    ),
)
HOST_PERSONAL_USE = ReasonRule(
    "HOST_PERSONAL_USE",
    (
        "%host unavailable%",
        "%personal leave%",
        "%owner use%",
        "%blocked by owner%",
        "%not accepting bookings%",
    ),
)
MAINTENANCE_OR_REPAIR = ReasonRule(
    "MAINTENANCE_OR_REPAIR",
    (
        "CLOSED FOR REPAIR",
        "% REPAIR%",
        "%CONSTRUCTION%",
        "CONSTR%",
        "%RENOVATION%",
        "%PAINTING%",
        "%UPDATE%",
        "% EQUIPMENT%",
        "%UPGRADE%",
        "%MAINTENANCE%",
        "%MODERNIZATION%",
        "%INSTALL%",
        "%BROKEN%",
        "%SERVICE CALLED%",
    ),
)
CLEANING_OR_TURNOVER = ReasonRule(
    "CLEANING_OR_TURNOVER",
    ("%TURNOVER%", "TURN OVER%", "SET%UP%", "% clean%", "%CLEANING%", "%GUEST PREP%", "%SANITIZ%"),
)
LISTING_SUSPENDED = ReasonRule(
    "LISTING_SUSPENDED",
    ("%CLOSE%", "%CLOSURE%", "CLOSE", "CLOISED", "CLOSEWD", "%SUSPENDED%", "%NOT ACTIVE%", "%INACTIVE%"),
)

BASE_PROFILE = UnavailabilityProfile(
    "base",
    (HOLIDAY_CLOSURE, HOST_PERSONAL_USE, MAINTENANCE_OR_REPAIR, CLEANING_OR_TURNOVER, LISTING_SUSPENDED),
)

# Client profiles.  Corporate clients match holidays only at the start of the
# note; managed properties use their own personal-use patterns; the other three
# append one rule after the base rules, so base rules keep priority.
CORPORATE_CLIENT = BASE_PROFILE.replacing(
    "corporate_client",
    ReasonRule(
        "HOLIDAY_CLOSURE",
        ("Christmas%", "New Year%", "Thanksgiving%", "Independence Day%", "Labor Day%", "Memorial Day%"),
    ),
)
MANAGED_PROPERTIES = BASE_PROFILE.replacing(
    "managed_properties",
    ReasonRule("HOST_PERSONAL_USE", ("%owner occupied%", "%personal use%", "%family visit%", "%staffing issue%")),
)
BOUTIQUE_HOTELS = BASE_PROFILE.appending("boutique_hotels", ReasonRule("LISTING_SUSPENDED", ("%NO MORE BOOKINGS%",)))
VACATION_RENTALS = BASE_PROFILE.appending("vacation_rentals", ReasonRule("HOST_PERSONAL_USE", ("%OWNER OUT OF TOWN%",)))
SPECIAL_EVENTS = BASE_PROFILE.appending(
    "special_events", ReasonRule("EVENT_BLOCK", ("%EVENT BLOCK%", "%FESTIVAL%", "%CITY EVENT%"))
)

PROFILES: dict[str, UnavailabilityProfile] = {
    p.name: p
    for p in (BASE_PROFILE, CORPORATE_CLIENT, MANAGED_PROPERTIES, BOUTIQUE_HOTELS, VACATION_RENTALS, SPECIAL_EVENTS)
}
CLIENT_PROFILES: tuple[str, ...] = tuple(n for n in PROFILES if n != "base")


def profile_for(profile: str | UnavailabilityProfile | None) -> UnavailabilityProfile:
    """The profile of a name; an unknown or missing name gets the base rules."""
    if isinstance(profile, UnavailabilityProfile):
        return profile
    return PROFILES.get(profile or "base", BASE_PROFILE)


def unavailability_reason(notes: Column, profile: str | UnavailabilityProfile = BASE_PROFILE) -> Column:
    """Classify a note with an ordered rule list; first match wins, never NULL.

    Notes are not trimmed.  The note is lower-cased once and compared with
    lower-cased patterns, which equals a case-insensitive LIKE.
    """
    rules = profile_for(profile)
    lowered = F.lower(notes)
    chain = None
    for rule in rules.rules:
        test = matches_any(lowered, rule.patterns)
        chain = F.when(test, F.lit(rule.reason)) if chain is None else chain.when(test, F.lit(rule.reason))
    if chain is None:
        return F.lit(rules.fallback)
    return chain.otherwise(F.lit(rules.fallback))


def shared_rule_matches(notes: Column, profiles) -> tuple[list[Column], dict[ReasonRule, str]]:
    """One boolean column per distinct rule of the given profiles, and each rule's column name.

    Profiles share most rules, so when several profiles classify the same
    notes, each distinct rule's patterns are matched once and every profile
    reads the shared results (see ``reason_from_matches``).
    """
    lowered = F.lower(notes)
    names: dict[ReasonRule, str] = {}
    columns = []
    for profile in profiles:
        for rule in profile_for(profile).rules:
            if rule not in names:
                names[rule] = f"_rule_{len(names)}"
                columns.append(F.coalesce(matches_any(lowered, rule.patterns), F.lit(False)).alias(names[rule]))
    return columns, names


def reason_from_matches(profile: str | UnavailabilityProfile, names: dict[ReasonRule, str]) -> Column:
    """A profile's reason from precomputed rule-match columns (first true rule wins)."""
    rules = profile_for(profile)
    chain = None
    for rule in rules.rules:
        test = F.col(names[rule])
        chain = F.when(test, F.lit(rule.reason)) if chain is None else chain.when(test, F.lit(rule.reason))
    return F.lit(rules.fallback) if chain is None else chain.otherwise(F.lit(rules.fallback))
