"""Build the five models as tables bucketed by user, from identically bucketed raw tables."""

from pyspark.sql import DataFrame, SparkSession

from ledgerpulse.operators.joins import union_all
from ledgerpulse.operators.skew import get_shuffle_partitions
from ledgerpulse.plans.customers import Customers
from ledgerpulse.plans.run import MODELS, PER_USER_MODELS, RAW_TABLES, build_overview
from ledgerpulse.settings import DEFAULT_DATES, ReportingDates
from ledgerpulse.sources.bank import Bank, Source
from ledgerpulse.sources.files import Journal
from ledgerpulse.sources.layout import USER_TABLES, BucketedBank, store_table
from ledgerpulse.sources.publish import quote_identifier
from ledgerpulse.sources.workspace import resolve_output_folder


class BucketedCustomers(Customers):
    """Skips materialization between models, because checkpointing loses bucketing metadata."""

    @property
    def stored_payments(self) -> DataFrame:
        return self.payments_by_country()


def build_bucketed_models(
    bank: BucketedBank,
    schema: str,
    folder: str,
    buckets: int,
    dates: ReportingDates = DEFAULT_DATES,
) -> dict[str, DataFrame]:
    """Write each model to `<schema>.<model>` and return the tables keyed by model name.

    If `buckets` matches the source bucket count, events of non-skewed users are not shuffled.
    """
    customer_subsets = [
        BucketedCustomers(part.spark, part, dates) for part in bank.parts()
    ]
    tables = {}
    for name, model in MODELS.items():
        upstream_dfs = [tables[dep] for dep in model.reads]
        input_subsets = (
            customer_subsets if name in PER_USER_MODELS else customer_subsets[:1]
        )
        model_df = union_all(
            model.build(customers, *upstream_dfs) for customers in input_subsets
        )
        tables[name] = store_table(model_df, f"{schema}.{name}", folder, buckets)
    return tables


def bucketed_models(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    schema: str = "bucketed",
    buckets: int = 0,
    dates: ReportingDates = DEFAULT_DATES,
) -> DataFrame:
    """Bucket the raw tables and models by user, and return key metrics per non-null user ID.

    Joining these tables on `user_id` requires no shuffle. `buckets` defaults to the number of
    shuffle partitions. A rerun with the same `output` rewrites the raw tables only if they have
    changed.
    """
    bank = Bank.open(spark, source)
    folder = resolve_output_folder(spark, output, "bucketed")
    buckets = buckets or get_shuffle_partitions(bank.users)
    expected_layout = {
        "files": bank.fingerprint(*RAW_TABLES),
        "schema": schema,
        "buckets": buckets,
    }
    log = Journal(spark, f"{folder}/_layout")
    names = (f"{schema}.{name}" for name in USER_TABLES)
    if log.latest != expected_layout or not all(
        spark.catalog.tableExists(quote_identifier(name)) for name in names
    ):
        log.add({})
        BucketedBank.store(bank, schema, folder, buckets)
        log.add(expected_layout)
    tables = build_bucketed_models(
        BucketedBank(spark, schema), schema, folder, buckets, dates
    )
    return build_overview(tables.get, with_null_id=False)
