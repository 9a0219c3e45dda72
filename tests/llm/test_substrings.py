import heapq
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerpulse.llm import substrings
from ledgerpulse.llm.fm_index import (
    FmIndex,
    RangeMinimumIndex,
    WaveletTree,
    code_lengths,
)
from ledgerpulse.llm.queries import substring_dedup
from ledgerpulse.llm.substrings import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    with_clashing_columns,
    words_of,
)
from tests.llm.test_near_duplicates import run_reference_sql
from tests.support import (
    assert_tables_equal,
    collect_by_key,
    collect_records,
    sample_folder,
)


def reference_deduplicate_substrings(texts: list, window_size: int) -> list[list[str]]:
    seen, deduplicated = set(), []
    for words in map(words_of, texts):
        removed_positions = set()
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            if window in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(window)
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in removed_positions]
        )
    return deduplicated


@given(
    st.text("0112235", max_size=80),
    st.text("011223489", max_size=30),
    st.integers(0, 90),
)
@settings(deadline=None, max_examples=200)
def test_matching_statistics_match_brute_force_search(
    indexed_text, query_text, query_offset
):
    indexed_text, query_text = f"{indexed_text}0", f"{query_text}0"
    symbols, query_symbols = (
        np.array(list(map(int, text))) for text in (indexed_text, query_text)
    )

    def get_longest_match_length(end: int) -> int:
        suffixes = (query_text[end - size : end] for size in range(1, end + 1))
        earlier_matches = [
            s
            for s in suffixes
            if "0" not in s and 0 <= indexed_text.find(s) < query_offset + end - len(s)
        ]
        return max(map(len, earlier_matches), default=0)

    index = FmIndex(symbols, np.arange(len(symbols)))
    ends = np.arange(len(query_symbols))
    assert index.matching_statistics(
        query_symbols, ends, ends + query_offset
    ).tolist() == list(map(get_longest_match_length, ends))


@given(st.lists(st.integers(0, 40) | st.integers(0, 10**6), min_size=1, max_size=60))
@settings(deadline=None)
def test_code_lengths_match_reference_huffman_cost(counts):
    heap, total_bits = sorted(filter(None, counts)), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        total_bits += merged
    assert code_lengths(np.array(counts)) @ np.array(counts) == total_bits


@pytest.mark.parametrize("skew", [1.2, 2, 5])
def test_wavelet_tree_matches_stable_sort_with_size_near_entropy(skew):
    symbols = np.random.default_rng(0).zipf(skew, 200_000) % 1000
    counts = np.bincount(symbols)
    lengths = code_lengths(counts)
    tree = WaveletTree(symbols, lengths)
    [positions] = tree.sorted_place(
        *tree.encode(symbols), np.arange(len(symbols))[None]
    )
    assert np.array_equal(
        np.argsort(positions), np.lexsort((symbols, -lengths[symbols]))
    )
    entropy = np.log2(len(symbols) / counts[symbols]).sum()
    # The rank directory adds 25% space overhead.
    assert 8 * tree.nbytes < 1.25 * (entropy + len(symbols))


def test_full_shard_index_is_smaller_than_source_text():
    texts = pq.read_table(f"{sample_folder()}/documents.parquet")["text"].to_pylist()
    words = words_of(" ".join(texts))[: 32 * substrings.PASSAGES_PER_SHARD]
    word_ids = (
        pa.array(words).dictionary_encode().indices.to_numpy().reshape(-1, 32) + 1
    )
    symbols = np.pad(word_ids, [(0, 0), (0, 1)])
    corpus_positions = (np.arange(len(symbols))[:, None] << 32) + np.arange(33)
    index_bytes = FmIndex(symbols.ravel(), corpus_positions.ravel()).nbytes
    assert index_bytes < len(" ".join(words).encode())


@given(st.lists(st.integers(0, 999), min_size=1, max_size=50), st.integers(1, 9))
@settings(deadline=None, max_examples=30)
def test_range_minimum_matches_reference_for_all_intervals(values, repeats):
    values = np.repeat(values, repeats)
    low, high = np.triu_indices(len(values) + 1)
    running_minima = [
        np.minimum.accumulate([1000, *values[start:]])
        for start in range(len(values) + 1)
    ]
    index = RangeMinimumIndex(values, 1000)
    expected = np.concatenate(running_minima)
    assert np.array_equal(index.smallest(low, high), expected)
    assert np.array_equal(index.smallest(low, high, 300) < 300, expected < 300)


@pytest.mark.parametrize("size", [3, 20])
def test_deduplication_matches_reference_with_skewed_anchors(
    spark, as_if_huge, monkeypatch, size
):
    monkeypatch.setattr(substrings, "CROWD", 12)
    generator = TextGenerator(size)
    passage = generator.words(70)
    long_text = generator.prose(60_000)

    def make_text_with_excerpt() -> str:
        start = generator.randrange(50)
        excerpt = generator.choice([" ", "\n", " \t"]).join(
            passage[start:][: generator.randint(17, 40)]
        )
        return f"{generator.prose(generator.randrange(30))} {excerpt} {generator.prose(generator.randrange(30))}"

    texts = [
        *EDGE_CASE_TEXTS,
        *(make_text_with_excerpt() for _ in range(150)),
        *[" ".join(passage)] * 40,
        " ".join(passage).upper(),
        *("la " * count for count in (19, 20, 21, 500)),
        "tick tock tack " * 9,
        *(" ".join(generator.choices("aaaaaaaab", k=200)) for _ in range(10)),
        *(long_text, generator.edited(long_text, 2000)),
    ]
    generator.shuffle(texts)
    deduplicated_df = remove_repeated_passages(documents(spark, enumerate(texts)), size)
    actual = collect_by_key(deduplicated_df, "doc_id", "text", "n_words", "n_removed")
    for doc_id, expected_words in enumerate(
        reference_deduplicate_substrings(texts, size)
    ):
        text, n_words, n_removed = actual[doc_id]
        assert (words_of(text), n_words - n_removed) == (
            expected_words,
            len(expected_words),
        )
        assert n_words == len(words_of(texts[doc_id]))


def test_preserves_whitespace_with_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        *[(-5, "a b c")] * 2,
        (2, " é\n\na b  c\td\na b c "),
        (None, "a b c"),
        (3, None),
    ]
    docs = with_clashing_columns(documents(spark, rows), "removed", "first", "wanted")
    actual = Counter(
        (row["doc_id"], row["text"], *(tuple(span.values()) for span in row["removed"]))
        for row in collect_records(remove_repeated_passages(docs, 3))
    )
    modified_rows = [(2, " é\n\nd\n", (1, 4), (5, 8)), (None, "", (0, 3)), (3, "")]
    assert actual == Counter([*rows[:2], *modified_rows])
    assert not collect_records(remove_repeated_passages(documents(spark, [])))


def test_sample_corpus_matches_reference_sql(spark):
    folder = sample_folder()
    assert_tables_equal(
        substring_dedup(spark, folder), run_reference_sql("substring_dedup", folder)
    )
