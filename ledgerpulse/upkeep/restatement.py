"""Run the models on the corrected tables and compare with the original results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpulse.operators.joins import union_all
from ledgerpulse.plans.customers import Customers
from ledgerpulse.settings import DEFAULT_DATES, ReportingDates
from ledgerpulse.sources.bank import Bank, Source
from ledgerpulse.sources.workspace import resolve_output_folder, write_scratch
from ledgerpulse.upkeep.lines import LineLoader
from ledgerpulse.upkeep.merges import CorrectedTransactions, CurrentUsers

COMPARISON_COLUMNS = ("churned_date", "churned")


def apply_feeds(bank: Bank, folder: str) -> Bank:
    """Merge all three feeds into the tables under `folder` and return the restated bank.

    The result is a valid source for any job. It holds the current users and the deduplicated,
    corrected transactions. An export line adds a transaction only if its id is new, and is
    corrected like any other transaction.
    """
    users = CurrentUsers(bank.spark, f"{folder}/users")
    users.start_from(bank.users)
    users.merge(bank.table("user_updates"))

    line_loader = LineLoader(bank.spark, f"{folder}/lines")
    line_loader.load(bank.table("transaction_lines"))
    exported = line_loader.transactions.read().join(
        bank.transactions, "transaction_id", "left_anti"
    )
    exported = write_scratch(exported.drop("line_id", "file_name"))

    corrected = CorrectedTransactions(bank.spark, f"{folder}/corrected")
    updates = bank.table("transaction_updates")
    corrected.start_from(union_all([bank.transactions, exported]), updates=updates)
    corrected.merge(updates)
    return bank.replacing(
        bank_users=users.read(), bank_transactions=corrected.transactions.read()
    )


def churn_restatement(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    dates: ReportingDates = DEFAULT_DATES,
) -> DataFrame:
    """Return the old and new values for users whose churn date or flag is changed by the feeds.

    Old values are null for inserted users, and new values are null for deleted users.
    """
    bank = Bank.open(spark, source)
    restated = apply_feeds(bank, resolve_output_folder(spark, output, "restatement"))

    def get_churn_status(snapshot: Bank, alias: str) -> DataFrame:
        customers = Customers(spark, snapshot, dates)
        users = customers.with_churn(customers.tenure)
        return users.select("user_id", F.struct(*COMPARISON_COLUMNS).alias(alias))

    joined = get_churn_status(bank, "before").join(
        get_churn_status(restated, "after"), "user_id", "full"
    )
    before, after = F.col("before"), F.col("after")
    return joined.where(~before.eqNullSafe(after)).select(
        "user_id",
        *(after[name].alias(name) for name in COMPARISON_COLUMNS),
        *(before[name].alias(f"previous_{name}") for name in COMPARISON_COLUMNS),
    )
