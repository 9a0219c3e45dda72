"""Start streaming queries and await their termination."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ledgerpulse.sources.bank import Bank
from ledgerpulse.sources.tables import StoredTable


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming job.

    Attributes:
        every: A trigger interval such as "1 minute", to run until stopped. By default the job
            processes the available files and returns.
        files_per_batch: Maximum files per table per batch, oldest first. Unlimited by default.
    """

    every: str | None = None
    files_per_batch: int | None = None

    def read(self, bank: Bank, table_name: str) -> DataFrame:
        """Read one of the bank's tables as a stream."""
        options = (
            {"maxFilesPerTrigger": str(self.files_per_batch)}
            if self.files_per_batch
            else {}
        )
        return bank.stream(table_name, options)

    def run(self, folder: str, **writers: DataStreamWriter) -> None:
        """Run the writers concurrently until all terminate, each checkpointed under its own name.

        If one fails, the others are stopped and its error is raised.
        """
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        active_queries = []
        try:
            for name, writer in writers.items():
                checkpoint = f"{folder}/_checkpoints/{name}"
                active_queries.append(
                    writer.trigger(**trigger).start(checkpointLocation=checkpoint)
                )
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in active_queries:
                query.stop()


AVAILABLE_NOW = TriggerConfig()


def build_upsert_writer(
    totals: DataFrame, table: StoredTable, key: Sequence[str]
) -> DataStreamWriter:
    """Build a writer that upserts a streaming aggregation into `table`.

    Each batch contains the full totals of the groups that changed, so the upsert is idempotent.
    """
    return totals.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: table.upsert(batch_df, key, batch=batch_id)
    )
