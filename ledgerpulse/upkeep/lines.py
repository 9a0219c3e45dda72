"""Load raw text lines from daily export files into a typed transaction table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpulse.operators.joins import union_all
from ledgerpulse.sources.bank import Bank, Source
from ledgerpulse.sources.schemas import EXPORTED_COLUMNS
from ledgerpulse.sources.tables import TableSet, open_table
from ledgerpulse.sources.workspace import materialize, resolve_output_folder

STATUS_LOADED = "loaded"

# Required formats for the typed fields; a cast alone would be too permissive.
_ID_PATTERN = "[0-9]{1,18}"
FIELD_PATTERNS = {
    "transaction_id": _ID_PATTERN,
    "user_id": _ID_PATTERN,
    "created_date": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
    "amount_usd": r"-?[0-9]{1,16}(\.[0-9]{1,2})?",
}


def extract_user_id(raw_line: Column) -> Column:
    """Extract the user id from a line's second field, even if the rest of the line is malformed."""
    field = F.trim(
        F.get(F.split(raw_line, ","), list(EXPORTED_COLUMNS).index("user_id"))
    )
    return F.when(field.rlike(rf"\A{_ID_PATTERN}\z"), field.try_cast("long"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse `raw_line` into typed columns and set `status` to the first validation error, if any.

    Lines are split on every comma, fields are trimmed and empty fields become null.
    """
    num_fields = len(EXPORTED_COLUMNS)
    fields = F.col("_fields")
    raw_fields = {
        name: F.nullif(F.trim(F.get(fields, position)), F.lit(""))
        for position, name in enumerate(EXPORTED_COLUMNS)
    }
    typed_fields = dict(raw_fields)
    for name, pattern in FIELD_PATTERNS.items():
        is_well_formed = raw_fields[name].rlike(rf"\A{pattern}\z")
        typed_fields[name] = F.when(
            is_well_formed, raw_fields[name].try_cast(EXPORTED_COLUMNS[name])
        )

    def is_malformed(name: str) -> Column:
        return raw_fields[name].isNotNull() & F.col(name).isNull()

    status = (
        F.when(~F.size(fields).eqNullSafe(num_fields), "bad_shape")
        .when(raw_fields["transaction_id"] == "transaction_id", "header")
        .when(F.col("transaction_id").isNull() | is_malformed("user_id"), "bad_id")
        .when(is_malformed("created_date"), "bad_time")
        .when(is_malformed("amount_usd"), "bad_amount")
    )
    split_lines = lines.withColumn("_fields", F.split("raw_line", ","))
    return (
        split_lines.withColumns(typed_fields)
        .withColumn("status", status)
        .drop("_fields")
    )


class LineLoader:
    """Routes each line to either the `transactions` or the `quarantine` table under one folder."""

    def __init__(
        self, spark: SparkSession, folder: str, within: TableSet | None = None
    ):
        self.transactions = open_table(spark, f"{folder}/transactions", within)
        self.quarantine = open_table(spark, f"{folder}/quarantine", within)

    def load(self, lines: DataFrame) -> DataFrame:
        """Ingest the lines not yet processed and return those loaded as transactions.

        Deduplicates by transaction id, keeping the smallest `line_id` regardless of arrival order.
        """
        new_lines = lines
        for table in (self.transactions, self.quarantine):
            if table.version:
                new_lines = new_lines.join(table.read(), "line_id", "left_anti")
        parsed = materialize(parse_lines(new_lines))
        valid = parsed.where(F.isnull("status")).select(
            "line_id", "file_name", *EXPORTED_COLUMNS
        )
        existing = self.transactions.read(or_like=valid)
        candidates = valid.union(existing)
        min_line_ids = candidates.groupBy("transaction_id").agg(
            F.min("line_id").alias("line_id")
        )

        # Join back on line id rather than transaction id to avoid skew from heavily duplicated ids.
        rejected = parsed.join(min_line_ids, "line_id", "left_anti")
        has_superseded = False
        if self.transactions.version:
            superseded = materialize(
                existing.join(min_line_ids, "line_id", "left_anti")
            )
            has_superseded = not superseded.isEmpty()
            to_quarantine = superseded.join(
                self.quarantine.read(), "line_id", "left_anti"
            )
            with_raw_line = to_quarantine.join(
                lines.select("line_id", "raw_line"), "line_id", "left"
            )
            rejected = union_all([rejected, with_raw_line])
        # Write the quarantine first, so that a failure between writes loses no superseded lines.
        rejected = rejected.select("line_id", "file_name", "raw_line", "status")
        self.quarantine.append(rejected.fillna({"status": "repeat"}))
        accepted = valid.join(min_line_ids, "line_id", "left_semi")
        if not has_superseded:
            return self.transactions.append(accepted)
        self.transactions.replace(candidates.join(min_line_ids, "line_id", "left_semi"))
        return accepted

    def outcomes(self) -> DataFrame:
        """Return every processed line with its status and, if it was loaded, its parsed values."""
        loaded = self.transactions.read().withColumn("status", F.lit(STATUS_LOADED))
        return loaded.unionByName(
            self.quarantine.read(), allowMissingColumns=True
        ).select("line_id", "status", *EXPORTED_COLUMNS)


def load_transaction_lines(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Load export lines idempotently, quarantine invalid ones, and return each line's outcome."""
    loader = LineLoader(spark, resolve_output_folder(spark, output, "lines"))
    loader.load(Bank.open(spark, source).table("transaction_lines"))
    return loader.outcomes()
