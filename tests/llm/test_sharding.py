import re
import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerpulse.llm.queries import read_table, shuffled_shards
from ledgerpulse.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.llm.test_parking import shuffled_columns
from tests.support import (
    assert_tables_equal,
    collect_by_key,
    physical_plan,
    collect_records,
    sample_folder,
)


@pytest.mark.parametrize("size", [1, 2, 3, 64, 65, 10_001])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = FeistelPermutation(size, seed=5)
    permuted_df = spark.range(size, numPartitions=1).withColumn(
        "place", permutation.place(F.col("id"))
    )
    actual = (
        permuted_df.withColumn("back", permutation.number(F.col("place")))
        .toArrow()
        .to_pydict()
    )
    assert sorted(actual["place"]) == actual["back"] == actual["id"]
    if size > 1000:
        positions = actual["place"]
        assert abs(np.corrcoef(positions, actual["id"])[0, 1]) < 0.05
        assert abs(np.corrcoef(positions[1:], positions[:-1])[0, 1]) < 0.05


def reference_shuffle_index(index: int, size: int, width: int, seed: int) -> int:
    def compute_round_hash(half: int, round_number: int) -> int:
        state = 42
        for part in map(struct.pack, ("<i", "<i", "<q"), (seed, round_number, half)):
            state = xxhash.xxh64_intdigest(part, state)
        return state - (state >> 63 << 64)

    row, column = divmod(index, width)
    for step in range(3):
        row = (row + compute_round_hash(column, 2 * step)) % -(-size // width)
        column = (column + compute_round_hash(row, 2 * step + 1)) % width
    position = row * width + column
    return (
        position
        if position < size
        else reference_shuffle_index(position, size, width, seed)
    )


def test_permutation_matches_reference_feistel_network(spark):
    permuted_df = spark.range(1000, numPartitions=1).select(
        FeistelPermutation(1000, 5).place(F.col("id"))
    )
    assert [position for (position,) in permuted_df.collect()] == [
        reference_shuffle_index(index, 1000, 32, 5) for index in range(1000)
    ]


def test_null_text_is_treated_as_empty(spark, tmp_path):
    documents(spark, [(1, None), (2, ""), (3, "é")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = collect_by_key(
        shuffled_shards(spark, str(tmp_path)), "doc_id", "size", "text_crc32"
    )
    assert actual == {1: (16, 0), 2: (16, 0), 3: (18, zlib.crc32("é".encode()))}


def test_permutation_supports_indices_beyond_32_bits(spark):
    permutation = FeistelPermutation(40_000_000_001)
    tail_df = spark.range(permutation.size - 100, permutation.size, numPartitions=1)
    permuted_df = tail_df.withColumn("place", permutation.place(F.col("id")))
    for row in permuted_df.withColumn(
        "back", permutation.number(F.col("place"))
    ).collect():
        assert 0 <= row.place < permutation.size and row.back == row.id


def test_edge_case_rows_get_unique_slots_deterministic_per_seed(spark, tmp_path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "long " * 10**6] + ["copy"] * 30),
        *[(None, "x"), (3, "y")] * 3,
    ]
    docs = with_clashing_columns(documents(spark, rows), "slot", "number")
    sharded_df = assign_shards(docs, 4)
    records = collect_records(sharded_df)
    assert Counter((row["doc_id"], row["text"]) for row in records) == Counter(rows)
    assert sorted(row["slot"] * 4 + row["shard"] for row in records) == list(
        range(len(rows))
    )
    ids = [row["doc_id"] for row in sorted(records, key=lambda row: row["row_number"])]
    assert ids == sorted(ids[:-3]) + [None] * 3
    assert_tables_equal(assign_shards(docs.repartition(5), 4), sharded_df)
    assert collect_by_key(
        assign_shards(docs, 4, 1), "row_number", "slot"
    ) != collect_by_key(sharded_df, "row_number", "slot")
    assert not collect_records(assign_shards(documents(spark, []), 4))

    write_shards(sharded_df, f"{tmp_path}/shards", rows_per_file=6)
    assert pq.read_table(tmp_path / "shards/shard=1/part=1")["slot"].to_pylist() == [
        6,
        7,
        8,
        9,
        10,
    ]


def test_sample_corpus_is_sharded_evenly_without_python_udfs(spark):
    texts = collect_by_key(
        read_table(spark, sample_folder(), "documents"), "doc_id", "text"
    )
    sharded_df = shuffled_shards(spark, sample_folder())
    assert not re.search("Python|Pandas|Arrow", physical_plan(sharded_df))
    records = collect_records(sharded_df)
    assert sorted(row["slot"] * 40 + row["shard"] for row in records) == list(
        range(len(texts))
    )
    for row in records:
        text_bytes = texts[row["doc_id"]].encode()
        assert (row["size"], row["text_crc32"]) == (
            len(text_bytes) + 16,
            zlib.crc32(text_bytes),
        )


def test_sharding_avoids_text_shuffle_and_skew_from_duplicate_rows(
    spark, as_if_huge, capsys
):
    sharded_df = assign_shards(documents(spark, [(1, "copy")] * 400, partitions=16), 4)
    assert "text" not in shuffled_columns(sharded_df, capsys)
    records = collect_records(sharded_df.withColumn("task", F.spark_partition_id()))
    assert sorted(row["row_number"] for row in records) == list(range(400))
    assert max(Counter(row["task"] for row in records).values()) < 200
