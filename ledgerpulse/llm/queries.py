"""Jobs that apply each corpus operator to a full table in the `source` directory.

The tables are `documents.parquet` (doc_id, text, lang, source, n_chars), `benchmark.parquet`
(item_id, text), `pages.parquet` (page_id, url, html) and `embeddings.parquet` (vec_id, embedding).
Texts and token IDs are returned as digests to keep results small.
"""

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpulse.llm.centroids import cluster_embeddings
from ledgerpulse.llm.decontamination import flag_contamination
from ledgerpulse.llm.katz import KatzModel
from ledgerpulse.llm.lexicon import TokenBlocks
from ledgerpulse.llm.main_text import extract_main_text
from ledgerpulse.llm.manifest import Manifest
from ledgerpulse.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from ledgerpulse.llm.packing import pack_documents
from ledgerpulse.llm.personal_data import find_personal_data
from ledgerpulse.llm.quality import evaluate_quality
from ledgerpulse.llm.secret_ledger import SecretLedger
from ledgerpulse.llm.sharding import assign_shards
from ledgerpulse.llm.substrings import remove_repeated_passages
from ledgerpulse.llm.token_ledger import TokenLedger
from ledgerpulse.llm.vocabularies import Vocabulary
from ledgerpulse.llm.words import WHITESPACE_PATTERN
from ledgerpulse.sources.workspace import resolve_output_folder

PACKING_VOCABULARY = "word_bpe_49k.json"
COUNTING_VOCABULARIES = ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")
# Storage overhead per document, excluding its text.
RECORD_BYTES = 16
# Documents are assigned to folds by ID. One fold is held out from language model training.
FOLDS, HELD_OUT_FOLD = 7, 2


def read_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{source}/{table_name}.parquet")


def quality_rules(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's counts, token fertility metrics and quality filter result."""
    docs = read_table(spark, source, "documents").select("doc_id", "text", "lang")
    return evaluate_quality(docs).drop("text", "lang")


def near_duplicates(
    spark: SparkSession, source: str, shingle_words: int = 2, similarity: float = 0.8
) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication retains it."""
    docs = read_table(spark, source, "documents")
    return group_near_duplicates(docs, SimilarityConfig(shingle_words, similarity))


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and degree of overlap."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    return flag_contamination(docs, read_table(spark, source, "benchmark")).drop("text")


def packed_sequences(
    spark: SparkSession,
    source: str,
    capacity: int = 2048,
    vocabulary: str = PACKING_VOCABULARY,
) -> DataFrame:
    """Return each document chunk's position in the training sequences and its token IDs' CRC-32."""
    docs = read_table(spark, source, "documents")
    chunks_df = pack_documents(docs, Vocabulary.named(vocabulary), capacity)
    return chunks_df.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's PII spans and counts for the four most common types."""
    spans_df = find_personal_data(read_table(spark, source, "documents"))
    return _build_span_report(spans_df, ("email", "ip", "card", "phone"))


def secret_scan(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return each document's secret spans and counts for the three most common types.

    Reruns with the same `output` are incremental and process only new texts and new rules.
    """
    ledger = SecretLedger(spark, resolve_output_folder(spark, output, "secret_scan"))
    spans_df = ledger.scan(read_table(spark, source, "documents"))
    return _build_span_report(spans_df, ("assign", "access", "hex"))


def token_counts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return document, byte and token counts by source, language and tokenizer version.

    Reruns with the same `output` apply only the inserts, deletes and updates since the last run. If
    a tokenizer's file has changed, its counts are recomputed and its old version is retired.
    """
    vocabularies = [Vocabulary.named(filename) for filename in COUNTING_VOCABULARIES]
    ledger = TokenLedger(
        spark, resolve_output_folder(spark, output, "token_counts"), vocabularies
    )
    if ledger.outdated:
        ledger.retire(ledger.next_batch, ledger.outdated)
    ledger.sync(ledger.next_batch, read_table(spark, source, "documents"))
    return ledger.totals()


def shuffled_shards(
    spark: SparkSession, source: str, num_shards: int = 40, seed: int = 0
) -> DataFrame:
    """Return each document's shard and slot in a deterministic shuffle, with its size and CRC-32.

    Shards are balanced by row count, so `law` is always `rows`. Changing the shard count
    redistributes all rows, so `grown_shard` is always null.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return assign_shards(
        read_table(spark, source, "documents"), num_shards, seed
    ).select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + RECORD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def substring_dedup(
    spark: SparkSession, source: str, window_words: int = 20
) -> DataFrame:
    """Count the words in each document that duplicate earlier text, and hash the remaining words."""
    deduplicated_df = remove_repeated_passages(
        read_table(spark, source, "documents"), window_words
    )
    normalized_text = F.trim(
        F.regexp_replace("text", rf"{WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", digest)


def page_text(spark: SparkSession, source: str) -> DataFrame:
    """Return the main text of each web page and its length."""
    pages_df = extract_main_text(read_table(spark, source, "pages"))
    return pages_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def manifest_audit(
    originals: DataFrame, copies: DataFrame, output: str | None = None
) -> DataFrame:
    """Build a manifest from the originals and verify each copy against it."""
    audit_df = Manifest.build(originals, output=output).verify(copies)
    sibling_hashes = F.array_join(
        F.transform("proof", lambda step: F.concat(step.left, step.right)), ""
    )
    hashed_df = audit_df.withColumn("proof", F.sha2(sibling_hashes, 256))
    return hashed_df.withColumnRenamed("proof", "proof_sha256")


def language_model_scores(
    spark: SparkSession, source: str, order: int = 2, output: str | None = None
) -> DataFrame:
    """Train a Katz model excluding the held-out fold and return every document's log10 probability.

    The model is saved to `output` and can be loaded with `KatzModel` to score other documents.
    """
    fold = F.crc32(F.col("doc_id").cast("string")) % FOLDS
    corpus = TokenBlocks(
        read_table(spark, source, "documents"), learned=fold != HELD_OUT_FOLD
    )
    return KatzModel.train(corpus, order, output).score(corpus)


def embedding_clusters(
    spark: SparkSession, source: str, num_clusters: int = 16, num_iterations: int = 3
) -> DataFrame:
    """Return each valid vector's cluster, squared distance, inertia totals and centroid digest."""
    clustering = cluster_embeddings(
        read_table(spark, source, "embeddings"), num_clusters, num_iterations
    )
    inertia = clustering.inertia()
    serialized_centroids = (
        ",".join(map(str, centroid)).encode() for centroid in clustering.centroids
    )
    digests = [
        hashlib.sha256(centroid_bytes).hexdigest()
        for centroid_bytes in serialized_centroids
    ]
    return clustering.members.withColumns(
        {
            "cluster_inertia": F.get(F.lit(inertia).cast("array<long>"), "cluster"),
            "inertia": F.lit(sum(inertia)).cast("long"),
            "centroid_sha256": F.get(F.lit(digests).cast("array<string>"), "cluster"),
        }
    )


def _build_span_report(spans_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Count and hash the spans in `base_kinds`, and serialize all spans as `kind:start:end,...`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return spans_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )
