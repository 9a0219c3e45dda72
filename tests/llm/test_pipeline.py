from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerpulse.llm import decontamination
from ledgerpulse.llm.latent import Passages
from ledgerpulse.llm.queries import PACKING_VOCABULARY
from ledgerpulse.sources.tables import StoredTable
from ledgerpulse.sources.workspace import create_small_dataframe
from tests.llm.corpora import TextGenerator, documents, with_clashing_columns
from tests.llm.test_words import load_reference_encoder
from tests.support import SimulatedCrash, collect_by_key, collect_records


def write_corpus(
    spark, folder, rows: list[tuple], benchmark_rows: list[tuple]
) -> list[str]:
    null_string = F.lit(None).cast("string")
    docs = documents(spark, rows).withColumns(
        {
            "lang": null_string,
            "source": null_string,
            "n_chars": F.length("text").cast("long"),
        }
    )
    docs = with_clashing_columns(docs, "kept", "contaminated", "spans", "length")
    docs.write.parquet(f"{folder}/documents.parquet", "append")
    benchmark_df = create_small_dataframe(
        spark, benchmark_rows, "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet", "append")
    return docs.columns


def test_pipeline_applies_all_stages_and_resumes_after_crash(
    spark, tmp_path, crash_before_commit
):
    generator = TextGenerator(12)
    clean_text, contaminated_prefix, secret_prefix, benchmark_text = (
        generator.prose(size) for size in (300, 300, 300, 30)
    )
    rows = [
        *[(1, clean_text)] * 2,
        (2, "spam " * 200),
        (3, generator.edited(clean_text, 1)),
        (4, f"{contaminated_prefix} {benchmark_text}"),
        # This is a fake password for testing.
        (5, f"{secret_prefix} password=correct-horse end"),
        (6, None),
        (7, ""),
        (None, generator.prose(30_000)),
    ]
    columns = write_corpus(spark, tmp_path, rows, [(1, benchmark_text)])
    output_dir = f"{tmp_path}/stages"
    crash_before_commit("secret_scan")
    with pytest.raises(SimulatedCrash):
        corpus_pipeline.run(spark, str(tmp_path), output_dir)
    packed_df = corpus_pipeline.run(spark, str(tmp_path), output_dir)

    tables = [
        StoredTable(spark, f"{output_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [(table.version, table.read().columns) for table in tables] == [
        (1, columns)
    ] * 4
    expected_ids_by_stage = [
        [1, 1, 3, 4, 5, None],
        [1, 4, 5, None],
        [1, 5, None],
        [1, 5, None],
    ]
    for table, ids in zip(tables, expected_ids_by_stage):
        assert Counter(
            row["doc_id"] for row in collect_records(table.read())
        ) == Counter(ids)
    redacted_text = f"{secret_prefix} [ASSIGN] end"
    assert collect_by_key(tables[-1].read(), "doc_id", "text", "n_chars")[5] == (
        redacted_text,
        len(redacted_text),
    )
    ids = np.frombuffer(collect_by_key(packed_df, "doc_id", "ids")[5], "<u4").tolist()
    assert ids == [*load_reference_encoder(PACKING_VOCABULARY)(redacted_text), 0]


def test_pipeline_processes_documents_appended_to_empty_corpus(spark, tmp_path):
    source_dir = str(tmp_path)
    output_dir = f"{tmp_path}/stages"
    write_corpus(spark, tmp_path, [], [])
    assert not collect_records(corpus_pipeline.run(spark, source_dir, output_dir))
    write_corpus(spark, tmp_path, [(1, TextGenerator(12).prose(300))], [])
    assert [
        row.doc_id
        for row in corpus_pipeline.run(spark, source_dir, output_dir).collect()
    ] == [1]
    assert StoredTable(spark, f"{output_dir}/secret_ledger").read().count() == 1


def test_decontamination_stage_fits_on_all_documents(spark, tmp_path, monkeypatch):
    fitted_spaces = []
    original_fit_space = decontamination.fit_space

    def spy_fit_space(*args):
        fitted_spaces.append(original_fit_space(*args))
        return fitted_spaces[-1]

    monkeypatch.setattr(decontamination, "fit_space", spy_fit_space)
    benchmark_text = TextGenerator(4).prose(30)
    texts = [benchmark_text, *(f"note number{n}" for n in range(2000))]
    write_corpus(spark, tmp_path, list(enumerate(texts)), [(1, benchmark_text)])
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    assert (
        corpus_pipeline.keep_uncontaminated(spark, docs, str(tmp_path)).count() == 2000
    )
    terms = Passages(pa.array(texts)).terms()
    assert fitted_spaces[0].row_of[terms[terms > 0]].all()
