"""Reference dates for the models, and Spark config keys for tuning skew and partitioning."""

from dataclasses import dataclass
from datetime import date

HOT_KEY_ROWS = "spark.ledgerpulse.hotKeyRows"
SLICE_SECONDS = "spark.ledgerpulse.sliceSeconds"
TASK_ROWS = "spark.ledgerpulse.taskRows"


@dataclass(frozen=True)
class ReportingDates:
    """Reference dates for a reporting run.

    Attributes:
        as_of: The reference date for recency calculations.
        cutoff: The latest churn date to include; later ones are too recent to be reliable.
        age_year: The reference year for age calculations.
    """

    as_of: date = date(2019, 5, 16)
    cutoff: date = date(2019, 5, 1)
    age_year: int = 2023


DEFAULT_DATES = ReportingDates()
