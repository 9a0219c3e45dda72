"""Expose the five models as non-materialized views that reflect changes to their sources."""

from pyspark.sql import DataFrame

from ledgerpulse.plans import models
from ledgerpulse.plans.customers import Customers
from ledgerpulse.plans.run import RAW_TABLES
from ledgerpulse.settings import DEFAULT_DATES, ReportingDates
from ledgerpulse.sources.bank import SPEND_TABLES, Bank
from ledgerpulse.sources.publish import publish


class LiveModels:
    """Temporary views named `<prefix><model>`, evaluated on read, including population statistics.

    Spark caches each table's file listing. After a source changes, call `refresh` or run
    `REFRESH TABLE <prefix><raw table>`; the views themselves are never recreated.
    """

    def __init__(
        self, bank: Bank, prefix: str = "live_", dates: ReportingDates = DEFAULT_DATES
    ):
        self._spark, self._prefix = bank.spark, prefix
        customers = Customers(bank.spark, bank, dates)
        kpis = customers.kpis()
        user_dash = customers.user_dash
        # Scoring reads the features twice, and a query may also join them. Rebalancing the per-user
        # rows on all columns gives every consumer the same exchange, so Spark computes it once.
        kpis = kpis.hint("rebalance", *kpis.columns)
        views = {
            **dict(zip(RAW_TABLES, bank.tables(*RAW_TABLES))),
            "ratio_amount": models.ratio_amount(*bank.tables(*SPEND_TABLES)),
            "user_dash": user_dash,
            "churners": customers.churners,
            "engagement_score_kpi": kpis,
            "engagement_score_by_user": models.engagement_score_by_user(
                kpis, user_dash, lazily=True
            ),
        }
        for name, df in views.items():
            publish(df, prefix + name)

    def read(self, model: str) -> DataFrame:
        """Return the view for `model` as a DataFrame."""
        return self._spark.table(self._prefix + model)

    def refresh(self) -> None:
        """Refresh the cached file listings of the source tables."""
        for name in RAW_TABLES:
            self._spark.catalog.refreshTable(self._prefix + name)
