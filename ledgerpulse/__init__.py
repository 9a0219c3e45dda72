"""Customer analytics for a digital bank, on Apache Spark."""

from ledgerpulse.plans.customers import Customers
from ledgerpulse.settings import ReportingDates
from ledgerpulse.sources.bank import Bank
from ledgerpulse.sources.schemas import SchemaError

__all__ = ["Bank", "Customers", "ReportingDates", "SchemaError"]
