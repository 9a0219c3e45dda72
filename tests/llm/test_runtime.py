import numpy as np
from pyspark.sql import functions as F

from ledgerpulse.llm.decontamination import RetrievalConfig, fit_retrieval_space
from ledgerpulse.llm.runtime import SLICE_BYTES, apply_text_udf
from tests.llm.corpora import TextGenerator, documents
from tests.support import settings

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def measure_worker_text_sizes(
    spark, n_rows: int, text_bytes: int
) -> tuple[list[int], int]:
    """Return each text's length inside the UDF and the largest Arrow data buffer size in bytes."""

    def measure_sizes(texts):
        return [(len(text), texts.buffers()[2].size) for text in texts.to_pylist()]

    text = F.rpad(F.col("id").cast("string"), text_bytes, " word")
    sizes_col = apply_text_udf(measure_sizes, "own long, held long", text).alias("seen")
    text_sizes, buffer_sizes = zip(
        *spark.range(n_rows, numPartitions=1)
        .select(sizes_col)
        .select("seen.*")
        .collect()
    )
    return list(text_sizes), max(buffer_sizes)


def test_worker_buffer_stays_within_slice_limit_for_large_partition(spark):
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    text_sizes, max_buffer_size = measure_worker_text_sizes(spark, 3000, 10_000)
    assert text_sizes == [10_000] * 3000
    assert max_buffer_size <= SLICE_BYTES


def test_oversized_texts_are_batched_individually_without_splitting(spark):
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    assert measure_worker_text_sizes(spark, 3, 3 * SLICE_BYTES) == (
        [3 * SLICE_BYTES] * 3,
        3 * SLICE_BYTES,
    )


def test_respects_session_batch_size(spark):
    with settings(spark, {MAX_BATCH_BYTES_KEY: "1"}):
        assert measure_worker_text_sizes(spark, 5, 8000) == ([8000] * 5, 8000)


def test_latent_space_is_independent_of_batch_size(spark):
    texts = [" ".join(f"w{(n + i * i) % 997}" for i in range(1600)) for n in range(200)]
    docs = documents(spark, list(enumerate(texts))).coalesce(1)
    benchmark_df = documents(spark, [(1, TextGenerator(4).prose(30))])
    fitted_spaces = []
    for batch_size in ("64m", "50k"):
        with settings(spark, {MAX_BATCH_BYTES_KEY: batch_size}):
            fitted_spaces.append(
                fit_retrieval_space(docs, benchmark_df, RetrievalConfig(rank=8))
            )
    assert np.array_equal(fitted_spaces[0].vectors, fitted_spaces[1].vectors)
    assert [space.max_idf for space in fitted_spaces] == [
        np.float32(np.log(200 * 100 + 2))
    ] * 2
