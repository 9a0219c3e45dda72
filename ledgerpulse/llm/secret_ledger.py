"""Incrementally scan versioned texts for secrets, once per distinct text and rule version.

Each version of each path is content-addressed by the SHA-256 of its text (`blob`). A ledger records
the rule versions applied to each blob and the offsets of their findings, never the secret values.
Each run scans only what is missing from the ledger, then joins all findings back to all paths.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpulse.llm.parking import StagedRows
from ledgerpulse.llm.runtime import (
    salted_join,
    apply_text_udf,
    checkpoint,
    checkpoint_and_count,
    unused_column_name,
)
from ledgerpulse.llm.secret_rules import RULES, Rule, apply_rules
from ledgerpulse.llm.spans import SPANS_SCHEMA, redact_spans
from ledgerpulse.operators.skew import HotKeys, join_lookup
from ledgerpulse.sources.tables import StoredTable
from ledgerpulse.sources.workspace import create_small_dataframe

_FINDINGS_SCHEMA = "array<struct<rule string, start long, end long>>"
_ENTRY_SCHEMA = f"blob string, rules array<string>, findings {_FINDINGS_SCHEMA}"


def _content_hash() -> Column:
    return F.sha2(F.coalesce("text", F.lit("")), 256)


class SecretLedger:
    """A secret scan ledger stored at `path`, with its active rules. Supports one writer at a time.

    Each run commits atomically, so an interrupted run leaves no entries and is safe to retry.

    Args:
        identity: The columns that identify a document version, such as a path and a commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: Sequence[Rule] = RULES,
        identity: Sequence[str] = ("doc_id",),
    ):
        self.spark = spark
        self.rules = tuple(dict.fromkeys(rules))
        self.identity = identity
        self._table = StoredTable(spark, path)
        self._versions = F.lit([rule.version for rule in self.rules]).cast(
            "array<string>"
        )

    def entries(self) -> DataFrame:
        """Return one row per scan of a `blob`, with the `rules` applied and their `findings`."""
        return self._table.read(
            or_like=create_small_dataframe(self.spark, [], _ENTRY_SCHEMA)
        )

    def scan(self, docs: DataFrame) -> DataFrame:
        """Add `blob` and `spans`, the secrets in each row's full `text`, sorted by start and rule.

        Null text is treated as empty and has no secrets. Every row gets the spans for its text,
        regardless of identity or duplicates. Findings from inactive rules are excluded. Existing
        columns with the same names are overwritten, and empty input produces empty output.
        """
        # The identity hash salts a blob's duplicates across tasks and selects the copy to scan.
        identity_hash = F.xxhash64(*self.identity).alias("holder")
        texts_df = docs.select(_content_hash().alias("blob"), identity_hash, "text")
        hashes_df = checkpoint(texts_df.drop("text"))
        pending_df, pending_count = self._unseen(hashes_df, "holder")
        if pending_count:
            self._record(texts_df.join(pending_df, ["blob", "holder"]))

        spans_col = unused_column_name(docs)
        blob_col = f"{spans_col}blob"
        hot_keys = HotKeys.of(hashes_df.withColumnRenamed("blob", blob_col), blob_col)
        spans_df = checkpoint(self._spans_by_blob()).toDF(blob_col, spans_col)
        joined_df = join_lookup(
            docs.withColumn(blob_col, _content_hash()), spans_df, hot_keys
        )
        output_cols = {
            "blob": F.col(blob_col),
            "spans": F.coalesce(spans_col, F.array().cast(SPANS_SCHEMA)),
        }
        return joined_df.withColumns(output_cols).drop(spans_col, blob_col)

    def redact(self, docs: DataFrame, length_column: str | None = None) -> DataFrame:
        """Replace secrets with placeholders such as `[HEX]`. Rows without secrets are unchanged.

        `length_column` names a character count column to recompute for redacted rows.
        Rows are staged once in shared storage, and no text is shuffled.
        """
        blob_col = unused_column_name(docs)
        blob = F.col(blob_col).alias("blob")
        staged = StagedRows(docs.withColumn(blob_col, _content_hash()))
        pending_df, pending_count = self._unseen(staged.select(blob), "ticket")
        if pending_count:
            with_rules_df, temp_col = staged.attach(pending_df, "rules")
            self._record(
                with_rules_df.dropna(subset=temp_col).select(
                    blob, "text", F.col(temp_col).alias("rules")
                )
            )

        spans_df = salted_join(
            staged.select(blob), checkpoint(self._spans_by_blob()), "blob"
        )
        joined_df, temp_col = staged.attach(spans_df, "spans")
        redacted_df = joined_df.withColumn(
            "text", F.when(F.col("text").isNotNull(), redact_spans("text", temp_col))
        )
        if length_column:
            length = F.length("text").cast(docs.schema[length_column].dataType)
            redacted_df = redacted_df.withColumn(
                length_column, F.nvl2(temp_col, length, length_column)
            )
        return redacted_df.drop(temp_col, blob_col)

    def _unseen(self, hashes_df: DataFrame, row_id_col: str) -> tuple[DataFrame, int]:
        """Return each `blob` with pending `rules` and its minimum row ID, plus the blob count."""
        scanned_df = (
            self.entries()
            .groupBy("blob")
            .agg(F.flatten(F.collect_list("rules")).alias("seen"))
        )
        pending_rules = F.array_except(self._versions, F.coalesce("seen", F.array()))
        return checkpoint_and_count(
            hashes_df.groupBy("blob")
            .agg(F.min(row_id_col).alias(row_id_col))
            .join(scanned_df, "blob", "left")
            .select("blob", row_id_col, pending_rules.alias("rules"))
            .where(F.size("rules") > 0)
        )

    def _record(self, pending_df: DataFrame) -> None:
        """Scan each `blob`'s `text` with its `rules` and append the findings to the ledger."""
        findings = apply_text_udf(
            partial(apply_rules, self.rules), _FINDINGS_SCHEMA, "text", "rules"
        )
        self._table.append(
            pending_df.select("blob", "rules", findings.alias("findings")).distinct()
        )

    def _spans_by_blob(self) -> DataFrame:
        rule_position = (
            F.array_position(self._versions, F.col("rule")).cast("int").alias("rule")
        )
        kinds = F.lit([rule.kind for rule in self.rules]).cast("array<string>")
        spans = F.transform(
            F.sort_array(F.collect_list(F.struct("start", "rule", "end"))),
            lambda finding: F.struct(
                F.element_at(kinds, finding.rule), finding.start, finding.end
            ),
        )
        return (
            self.entries()
            .select("blob", F.inline("findings"))
            .select("blob", "start", rule_position, "end")
            .where("rule > 0")
            .groupBy("blob")
            .agg(spans.cast(SPANS_SCHEMA).alias("spans"))
        )
