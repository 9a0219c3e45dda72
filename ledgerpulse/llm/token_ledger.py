"""Incrementally maintain token totals by source, language and tokenizer version from a changelog.

An insert appends an entry with sign +1, a delete retracts the old entry with sign -1, and an update
does both. Totals are additive, so each batch is applied as a delta: only new and changed texts are
tokenized, and a deleted document's counts can be subtracted without its text.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpulse.llm.runtime import apply_text_udf, checkpoint, checkpoint_and_count
from ledgerpulse.llm.vocabularies import Vocabulary
from ledgerpulse.operators.joins import union_all
from ledgerpulse.sources.tables import StoredTable
from ledgerpulse.sources.workspace import create_small_dataframe

GROUP_COLUMNS = ("source", "lang", "tokenizer")
MEASURE_COLUMNS = ("n_documents", "n_bytes", "n_tokens")

_DOCUMENT_SCHEMA = (
    "struct<doc_id long, source string, lang string, n_bytes long, content long>"
)
_ENTRY_SCHEMA = f"document {_DOCUMENT_SCHEMA}, tokenizer string, n_tokens long, sign int, batch long"
_TOTALS_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in GROUP_COLUMNS),
        *(f"{n} long" for n in MEASURE_COLUMNS),
    ]
)


def _count_tokens(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    return pa.array(np.diff(vocabulary.encode(texts).bounds))


def _build_document_struct() -> Column:
    text = F.coalesce("text", F.lit(""))
    fields = F.struct(
        "doc_id", "source", "lang", F.octet_length(text), F.xxhash64(text)
    )
    return fields.cast(_DOCUMENT_SCHEMA).alias("document")


class TokenizerMismatchError(ValueError):
    """Raised when a batch would leave a tokenizer version's totals incomplete."""


class TokenLedger:
    """Manages the `entries` and `totals` tables in `folder`. Supports one writer at a time.

    Batch ids must increase. Replaying a committed batch is idempotent, so a restarted job or a
    streaming `foreachBatch` can safely retry it.

    Every tokenizer version in the totals covers every document. A new version must be backfilled
    with `sync` before `apply` accepts it. A tracked version missing from `vocabularies` cannot be
    kept up to date, so both methods raise until it is removed with `retire`.

    Only the `doc_id`, `text`, `source` and `lang` columns are read. Null text is treated as empty,
    a null source or language forms its own group, and a null id is a valid key. Rows are
    deduplicated on all four columns; distinct rows that share an id are all counted, and are
    replaced or deleted together. An empty ledger has no totals.
    """

    def __init__(
        self, spark: SparkSession, folder: str, vocabularies: Sequence[Vocabulary]
    ):
        self.spark = spark
        self._vocabularies = {
            vocabulary.version: vocabulary for vocabulary in vocabularies
        }
        self._entries = StoredTable(spark, f"{folder}/entries")
        self._totals = StoredTable(spark, f"{folder}/totals")

    @property
    def next_batch(self) -> int:
        """The batch id following the last committed batch."""
        return self._entries.notes.get("batch", -1) + 1

    @property
    def versions(self) -> list[str]:
        """The tokenizer versions currently tracked."""
        if "versions" in self._entries.notes or not self._entries.version:
            return self._entries.notes.get("versions", [])
        return sorted(
            name for (name,) in self._live().select("tokenizer").distinct().collect()
        )

    @property
    def outdated(self) -> list[str]:
        """The tracked `versions` for which no vocabulary was provided."""
        return [
            version for version in self.versions if version not in self._vocabularies
        ]

    def entries(self) -> DataFrame:
        """Return the changelog: `document`, `tokenizer`, `n_tokens`, `sign` and `batch`."""
        return self._entries.read(
            or_like=create_small_dataframe(self.spark, [], _ENTRY_SCHEMA)
        )

    def totals(self) -> DataFrame:
        """Return `MEASURE_COLUMNS` aggregated by `GROUP_COLUMNS`, omitting empty groups."""
        return self._totals.read(
            or_like=create_small_dataframe(self.spark, [], _TOTALS_SCHEMA)
        )

    def apply(
        self, batch_id: int, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> None:
        """Delete the `doc_id`s in `deletes`, then upsert the documents in `upserts`."""
        new_versions = sorted(self._vocabularies.keys() - self.versions)
        if (
            new_versions
            and self._entries.version
            and not self._entries.has_batch(batch_id)
        ):
            raise TokenizerMismatchError(
                f"{new_versions} have not counted the corpus yet; sync it first"
            )
        affected_ids_df = union_all(
            df.select("doc_id") for df in (upserts, deletes) if df is not None
        )
        join_condition = F.col("document.doc_id").eqNullSafe(F.col("doc_id"))
        self._commit(
            batch_id,
            upserts,
            self._live().join(affected_ids_df.distinct(), join_condition, "left_semi"),
        )

    def sync(self, batch_id: int, docs: DataFrame) -> None:
        """Treat `docs` as a full corpus snapshot and commit its diff against the current state."""
        self._commit(batch_id, docs, self._live())

    def retire(self, batch_id: int, versions: Sequence[str]) -> None:
        """Stop tracking the given tokenizer versions and subtract their counts from the totals."""
        if not self._entries.has_batch(batch_id):
            retired_df = self._live().where(F.col("tokenizer").isin(*versions))
            remaining_versions = [
                version for version in self.versions if version not in versions
            ]
            self._log(
                batch_id, [retired_df.withColumn("sign", F.lit(-1))], remaining_versions
            )
        self._add_to_totals()

    def compact(self) -> None:
        """Rewrite the changelog, dropping entries that cancel out."""
        self._add_to_totals()
        batch_id = F.lit(self.next_batch - 1).cast("long")
        self._entries.replace(
            self._live().withColumns({"sign": F.lit(1), "batch": batch_id})
        )

    def _live(self) -> DataFrame:
        net_signs_df = (
            self.entries().groupBy("document", "tokenizer", "n_tokens").sum("sign")
        )
        return net_signs_df.where(F.col("sum(sign)") > 0).drop("sum(sign)")

    def _commit(self, batch_id: int, docs: DataFrame, existing_df: DataFrame) -> None:
        """Replace the entries in `existing_df` with `docs`, skipping unchanged documents."""
        if not self._entries.has_batch(batch_id):
            if self.outdated:
                raise TokenizerMismatchError(
                    f"{self.outdated} cannot be kept current; retire them"
                )
            changes = self._changes(
                docs.select(_build_document_struct(), "text"), existing_df
            )
            self._log(batch_id, list(changes), sorted(self._vocabularies))
        self._add_to_totals()

    def _changes(self, texts: DataFrame, existing_df: DataFrame) -> Iterator[DataFrame]:
        """Yield changelog entries by comparing documents on their metadata and content hash.

        For tracked versions, only new or changed texts are fetched, once for all versions.
        """
        tracked_versions = self.versions
        for version in sorted(self._vocabularies.keys() - tracked_versions):
            yield self._counted(texts, [version])
        incoming_df = (
            checkpoint(texts.select("document"))
            if tracked_versions
            else texts.select("document")
        )
        yield existing_df.join(incoming_df, "document", "left_anti").withColumn(
            "sign", F.lit(-1)
        )
        if tracked_versions:
            changed_df, n_changed = checkpoint_and_count(
                incoming_df.subtract(existing_df.select("document"))
            )
            if n_changed:
                yield self._counted(
                    texts.join(changed_df, "document", "left_semi"), tracked_versions
                )

    def _counted(self, texts: DataFrame, versions: Sequence[str]) -> DataFrame:
        counters = {
            version: partial(_count_tokens, self._vocabularies[version])
            for version in versions
        }
        count_cols = (
            apply_text_udf(counter, "long", "text").alias(name)
            for name, counter in counters.items()
        )
        wide_df = texts.select("document", *count_cols)
        entries_df = wide_df.unpivot("document", None, "tokenizer", "n_tokens")
        return entries_df.distinct().withColumn("sign", F.lit(1))

    def _log(
        self, batch_id: int, changes: Sequence[DataFrame], versions: Sequence[str]
    ) -> None:
        entries_df = union_all(changes).withColumn(
            "batch", F.lit(batch_id).cast("long")
        )
        self._entries.append(entries_df, batch=batch_id, versions=versions)

    def _add_to_totals(self) -> None:
        """Apply all pending batches to the totals, including any logged by an interrupted job."""
        last_applied = self._totals.notes.get("batch", -1)
        last_committed = self.next_batch - 1
        if last_applied == last_committed:
            return
        sign = F.col("sign").cast("long")
        pending_df = self.entries().where(F.col("batch") > last_applied)
        deltas_df = pending_df.select(
            "document.source",
            "document.lang",
            "tokenizer",
            sign,
            sign * F.col("document.n_bytes"),
            sign * F.col("n_tokens"),
        )
        sums = [F.sum(name).alias(name) for name in MEASURE_COLUMNS]
        totals_df = self.totals().union(deltas_df).groupBy(*GROUP_COLUMNS).agg(*sums)
        self._totals.replace(totals_df.where("n_documents > 0"), batch=last_committed)
