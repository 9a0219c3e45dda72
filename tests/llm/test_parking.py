import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerpulse.llm import parking
from ledgerpulse.llm.parking import StagedRows
from ledgerpulse.llm.runtime import freeing_shuffles
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.support import collect_records


def shuffled_columns(df: DataFrame, capsys) -> set[str]:
    """Return the input column names of every Exchange node in the physical plan."""
    df.explain("formatted")
    inputs = re.findall(r"\) \w*Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert inputs
    return set(re.findall(r"(\w+)#", " ".join(inputs)))


@pytest.mark.parametrize("bay_bits", [2, parking.BAY_BITS])
def test_attach_joins_results_only_to_their_source_rows(spark, monkeypatch, bay_bits):
    monkeypatch.setattr(parking, "BAY_BITS", bay_bits)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS * 20, "long " * 10**6]),
        *[(None, "x"), (7, "copy")] * 30,
    ]
    docs = with_clashing_columns(
        documents(spark, rows), "ticket", "bay", "value", "given", "c0"
    )
    staged = StagedRows(docs)
    assert staged.select().distinct().count() == len(rows)
    assert not spark.catalog.listTables(pattern="parked_*")

    for step in (1, 7, 1000):
        subset_df = staged.select("doc_id").where(F.col("doc_id") % step == 0)
        result_df, result_col = staged.attach(subset_df, F.array("doc_id"))
        assert result_df.columns == [*docs.columns, result_col]
        assert Counter(
            (row["doc_id"], row["text"]) for row in collect_records(result_df)
        ) == Counter(rows)
        for doc_id, value in result_df.select("doc_id", result_col).collect():
            assert value == (None if doc_id is None or doc_id % step else [doc_id])


def test_attach_handles_empty_input_and_empty_results(spark):
    for rows in ([], [(1, "one")]):
        staged = StagedRows(documents(spark, rows))
        result_df, _ = staged.attach(
            staged.select("doc_id").where("doc_id < 0"), "doc_id"
        )
        assert result_df.collect() == [(*row, None) for row in rows]


def test_attach_does_not_shuffle_text(spark, as_if_huge, capsys):
    staged = StagedRows(documents(spark, enumerate(EDGE_CASE_TEXTS)))
    result_df, _ = staged.attach(staged.select(F.length("text").alias("size")), "size")
    assert "text" not in shuffled_columns(result_df, capsys)
    assert "text" in shuffled_columns(result_df.repartition("doc_id"), capsys)


def test_overlapping_shuffle_cleanup_contexts_restore_session_config(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    first = freeing_shuffles(spark)
    second = freeing_shuffles(spark)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(config_key) == "true"
    assert spark.conf.get(config_key) == "false"
