"""Boundary tests for band, date and numeric column expressions."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from ledgerpulse.functions import bands, dates, numbers
from ledgerpulse.sources.workspace import create_small_dataframe
from tests.support import at


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column expression maps each key of `cases` to its value."""

    def assert_expression_results(column_fn, schema: str, cases: dict) -> None:
        df = create_small_dataframe(
            spark, [key if isinstance(key, tuple) else (key,) for key in cases], schema
        )
        results = df.select(column_fn(*map(F.col, df.columns))).collect()
        assert dict(zip(cases, (row[0] for row in results))) == cases

    return assert_expression_results


def test_generation_boundary_years(check):
    cases = {1945: "Silent Generation", 1946: "Baby-boomers", 1964: "Baby-boomers"}
    cases |= {1965: "Generation X", 1980: "Generation X", 1981: "Generation Y"}
    cases |= {1996: "Generation Y", 1997: "Generation Z", 2010: "Generation Z"}
    check(bands.generation, "year long", cases | {2011: "Generation Alpha", None: None})


def test_plan_tier_requires_exact_name_match(check):
    cases = {
        "STANDARD": 1,
        "PREMIUM": 2,
        "PREMIUM_OFFER": 2,
        "PREMIUM_FREE": 2,
        "METAL": 3,
    }
    cases |= {"METAL_FREE": 3, "standard": None, "METAL ": None, None: None}
    check(bands.plan_tier, "plan string", cases)


def test_fatigue_scores(check):
    check(bands.fatigue_score, "pairs long", {0: 5, 1: 1, 2: 0, 3: -2, 4: -5, 9: -5})


def test_receptiveness_boundaries_fall_in_band_closer_to_zero(check):
    cases = {
        -169: -5,
        -168: -3,
        -25: -3,
        -24: 1,
        24: 1,
        25: 3,
        168: 3,
        169: 5,
        None: None,
    }
    check(bands.receptiveness_band, "hours long", cases)


def test_hour_boundaries_and_elapsed_hours(check, as_if_huge):
    intervals = [
        (at("2019-01-31 10:59"), at("2019-01-31 11:01")),
        (at("2019-01-31 23:00"), at("2019-02-01 00:59:59.999999")),
        (at("1969-12-31 23:30"), at("1970-01-01 00:30")),
        # 02:30 falls in the daylight saving gap of the session time zone.
        (at("2019-03-10 01:30"), at("2019-03-10 02:30")),
        (None, at("2019-01-01 00:00")),
    ]
    schema = "start timestamp_ntz, stop timestamp_ntz"
    check(dates.hour_boundaries, schema, dict(zip(intervals, [1, 1, 1, 1, None])))
    check(dates.elapsed_hours, schema, dict(zip(intervals, [0, 1, 1, 1, None])))
    check(
        dates.hour_start,
        "time timestamp_ntz",
        {at("2019-03-10 02:30"): at("2019-03-10 02:00")},
    )


def test_month_boundaries_counts_calendar_months(check):
    cases = {
        (date(2019, 1, 31), date(2019, 2, 1)): 1,
        (date(2019, 1, 1), date(2018, 11, 30)): -2,
    }
    check(dates.month_boundaries, "start date, stop date", cases)


def test_hours_between_rejects_unknown_mode():
    with pytest.raises(ValueError, match="hour mode"):
        dates.hours_between("a", "b", "rounded")


def test_month_starts_span_year_boundary():
    days = dates.month_starts(date(2018, 11, 20), date(2019, 1, 5))
    assert days == [date(2018, 11, 1), date(2018, 12, 1), date(2019, 1, 1)]


def test_rounded_quotient_matches_decimal_half_up_rounding(check):
    def compute_expected(count: int, days: int) -> float | None:
        if days == 0:
            return None
        return float((Decimal(count) / days).quantize(Decimal("0.01"), ROUND_HALF_UP))

    cases = {
        (n, days): compute_expected(n, days)
        for n in range(60)
        for days in (-200, -3, 0, 7, 40, 200)
    }
    assert cases[29, 200] == 0.15
    check(numbers.rounded_quotient, "count long, days long", cases)


def test_ratio_returns_null_on_division_by_zero(check):
    check(
        numbers.ratio,
        "part long, whole long",
        {(1, 4): 0.25, (1, 0): None, (None, 2): None},
    )
