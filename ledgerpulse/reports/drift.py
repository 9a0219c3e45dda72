"""Drift monitoring for engagement features, whose shifts are masked by score standardisation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerpulse.functions.dates import month_starts
from ledgerpulse.operators.drift import compute_distribution_drift
from ledgerpulse.plans.models import KPI_FEATURES
from ledgerpulse.sources.bank import Bank, Source
from ledgerpulse.upkeep.backfill import SNAPSHOT_COLUMN, Snapshots


def feature_drift(
    spark: SparkSession,
    source: Source,
    *,
    baseline: date = date(2019, 1, 1),
    end_date: date = date(2019, 6, 1),
) -> DataFrame:
    """Measure each engagement feature's drift from a baseline month at each later month start.

    All monthly snapshots are computed from a single sort of the user histories.
    """
    snapshot_dates = month_starts(baseline, end_date)
    if len(snapshot_dates) < 2:
        raise ValueError(
            f"the last month must come after that of the baseline, {baseline}"
        )
    features = Snapshots(Bank.open(spark, source), snapshot_dates).kpis()
    return compute_distribution_drift(
        features, SNAPSHOT_COLUMN, snapshot_dates[0], snapshot_dates[1:], KPI_FEATURES
    )
