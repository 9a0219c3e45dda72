"""The bank's business definitions: generations, plan tiers and notification scores."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only transaction state in which money has moved.
COMPLETED = "COMPLETED"

# Generations by their last birth year, and the label for anyone born later.
GENERATIONS = (
    (1945, "Silent Generation"),
    (1964, "Baby-boomers"),
    (1980, "Generation X"),
    (1996, "Generation Y"),
    (2010, "Generation Z"),
)
YOUNGEST_GENERATION = "Generation Alpha"

# The tier of each subscription plan. Names must match exactly; any other plan has no tier.
PLAN_TIERS = {
    "STANDARD": 1,
    "PREMIUM": 2,
    "PREMIUM_OFFER": 2,
    "PREMIUM_FREE": 2,
    "METAL": 3,
    "METAL_FREE": 3,
}

# Fatigue scores by number of back-to-back notification pairs, and the score for higher counts.
FATIGUE_SCORES = ((0, 5), (1, 1), (2, 0), (3, -2))
WORST_FATIGUE_SCORE = -5

# Receptiveness band thresholds: a response one day or one week off the user's usual interval.
NEAR_HOURS = 24
FAR_HOURS = 168


def is_completed() -> Column:
    """Return whether a transaction is completed."""
    return F.col("transactions_state") == COMPLETED


def assign_band(
    value: Column, bands: Sequence[tuple[float, object]], overflow_label: object
) -> Column:
    """Return the label of the first band whose upper bound is at least `value`; null stays null."""
    band_expr = F.when(value > bands[-1][0], overflow_label)
    for upper_bound, label in bands:
        band_expr = band_expr.when(value <= upper_bound, label)
    return band_expr


def generation(birth_year: Column) -> Column:
    """Map a birth year to its generation name."""
    return assign_band(birth_year, GENERATIONS, YOUNGEST_GENERATION)


def plan_tier(plan: Column, tiers: Mapping[str, int] = PLAN_TIERS) -> Column:
    """Map a plan to its tier, or null if the plan is not listed."""
    lookup = F.create_map(*(F.lit(item) for entry in tiers.items() for item in entry))
    return F.try_element_at(lookup, plan).cast("long")


def fatigue_score(pairs: Column) -> Column:
    """Score notification fatigue; fewer consecutive unanswered notifications score higher."""
    return assign_band(pairs, FATIGUE_SCORES, WORST_FATIGUE_SCORE).cast("long")


def receptiveness_band(
    hours_gained: Column, near: float = NEAR_HOURS, far: float = FAR_HOURS
) -> Column:
    """Score from -5 to 5 by how many hours sooner than usual a user acts after a notification."""
    return (
        F.when(hours_gained > far, 5)
        .when(hours_gained > near, 3)
        .when(hours_gained >= -near, 1)
        .when(hours_gained >= -far, -3)
        .when(hours_gained.isNotNull(), -5)
        .cast("long")
    )
