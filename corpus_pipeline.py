"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the corpus directory. Stage
outputs are checkpointed to Parquet, so executor loss recomputes at most one stage and an
interrupted run can resume from the last completed stage.

The first four stages preserve their input columns, whatever their names. See each operator for how
it handles null and empty texts, null ids, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpulse.llm.decontamination import drop_contaminated
from ledgerpulse.llm.near_duplicates import drop_near_duplicates
from ledgerpulse.llm.packing import pack_documents
from ledgerpulse.llm.quality import drop_low_quality
from ledgerpulse.llm.queries import PACKING_VOCABULARY, read_table
from ledgerpulse.llm.secret_ledger import SecretLedger
from ledgerpulse.llm.vocabularies import Vocabulary
from ledgerpulse.sources.files import fingerprint_files
from ledgerpulse.sources.tables import StoredTable
from ledgerpulse.sources.workspace import resolve_output_folder

INPUTS = ("documents", "benchmark")


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty ones."""
    return drop_low_quality(docs)


def keep_originals(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents sharing 80% of their five-word shingles, keeping the smallest id.

    Exact duplicate rows are reduced to one. Rows with no words or no id are kept ungrouped.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote or paraphrase the benchmark. Null and empty ones are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(
    spark: SparkSession, docs: DataFrame, sf_dir: str, ledger_folder: str | None = None
) -> DataFrame:
    """Replace secrets with markers and recompute `n_chars` for changed texts. All rows are kept."""
    ledger = SecretLedger(
        spark, resolve_output_folder(spark, ledger_folder, "secret_scan")
    )
    return ledger.redact(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, returning one row per document piece.

    Each row holds the piece's token `ids`, their CRC-32, and its position in the sequence. Every
    input row is packed; a null or empty text yields only the end token.
    """
    pieces = pack_documents(docs, Vocabulary.named(PACKING_VOCABULARY))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("quality_rules", keep_prose),
    ("near_duplicates", keep_originals),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the corpus and return the packed pieces.

    Each stage's table is stored under its name in `output`. A rerun with the same `output` skips
    stages already built from the current input files. If the inputs change, every stage is rebuilt,
    but only new texts are scanned for secrets.
    """
    output_dir = resolve_output_folder(spark, output, "corpus_pipeline")
    fingerprint = fingerprint_files(
        spark, [f"{sf_dir}/{name}.parquet" for name in INPUTS]
    )
    stage_options = {"secret_scan": {"ledger_folder": f"{output_dir}/secret_ledger"}}
    docs = read_table(spark, sf_dir, "documents")
    version = 0
    for name, stage in STAGES:
        table = StoredTable(spark, f"{output_dir}/{name}")
        lineage = [fingerprint, version]
        if table.notes.get("built_from") != lineage:
            table.replace(
                stage(spark, docs, sf_dir, **stage_options.get(name, {})),
                built_from=lineage,
            )
        docs, version = table.read(), table.version
    return docs
