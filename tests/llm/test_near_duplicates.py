from collections import Counter
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerpulse.definitions import render_sql
from ledgerpulse.llm import near_duplicates, queries
from ledgerpulse.llm.arrays import sizes_to_offsets
from ledgerpulse.llm.components import connected_components
from ledgerpulse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from ledgerpulse.llm.set_blocks import SetBlock, intersection_sizes
from ledgerpulse.llm.signatures import match_threshold, sign
from ledgerpulse.sources.workspace import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    with_clashing_columns,
    words_of,
)
from tests.support import (
    assert_tables_equal,
    collect_by_key,
    collect_records,
    sample_folder,
)


def reference_duplicate_groups(texts: list, shingle_size: int) -> dict:
    shingle_sets = []
    for text in texts:
        words = [word.encode().lower() for word in words_of(text)]
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    labels = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= 80 * len(left | right):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return {
        n: (len(shingle_sets[n]), label, n == label) for n, label in enumerate(labels)
    }


def run_reference_sql(name: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").to_view("documents")
        return connection.sql(render_sql(name)).to_arrow_table()


@pytest.mark.parametrize("broadcast_seats", [0, near_duplicates.BROADCAST_SEATS])
def test_groups_match_brute_force_with_skew_chains_and_borderline_pairs(
    spark, as_if_huge, monkeypatch, broadcast_seats
):
    monkeypatch.setattr(near_duplicates, "BROADCAST_SEATS", broadcast_seats)
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 16)
    generator = TextGenerator(3)
    frequent_text, borderline_text, shared_prefix, chain_text = (
        generator.prose(100) for _ in range(4)
    )
    numbered_words = [f"n{number}" for number in range(11)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("ONE", "É", "é", "a b", "b a"),
        *(" ".join(numbered_words[:count]) for count in (11, 9, 7)),
        *[frequent_text] * 60,
        *(generator.edited(frequent_text, 1) for _ in range(80)),
        *(
            generator.edited(borderline_text, generator.randint(2, 6))
            for _ in range(60)
        ),
        *(
            f"{shared_prefix} {generator.prose(generator.randint(8, 60))}"
            for _ in range(60)
        ),
        *(chain_text := generator.edited(chain_text, 5) for _ in range(25)),
        *(generator.prose(80) for _ in range(30)),
        *(
            generator.edited(TextGenerator(4).prose(50_000), n_edits)
            for n_edits in (0, 500)
        ),
    ]
    generator.shuffle(texts)
    groups = group_near_duplicates(
        documents(spark, enumerate(texts)), SimilarityConfig(2)
    )
    assert collect_by_key(
        groups, "doc_id", "n_shingles", "component_id", "kept"
    ) == reference_duplicate_groups(texts, 2)


@given(
    *[
        st.lists(
            st.sets(st.integers(0, 3) | st.integers(0, 300)), min_size=1, max_size=40
        )
    ]
    * 2
)
@settings(deadline=None)
def test_packed_block_intersection_sizes_match_python_sets(left, right):
    def to_ragged_array(sets: list[set]) -> tuple:
        sets = [*sets, *[{999}] * 20]
        values = np.array([value for members in sets for value in members], np.uint64)
        block = SetBlock(
            np.arange(len(sets)) - 2, values, sizes_to_offsets(list(map(len, sets)))
        )
        return SetBlock.unpack(block.pack())[1:]

    actual = intersection_sizes(to_ragged_array(left), to_ragged_array(right))[
        : len(left), : len(right)
    ]
    assert actual.tolist() == [[len(a & b) for b in right] for a in left]


def test_empty_block_pack_unpack_round_trip():
    docs = pa.schema({"component_id": pa.int64(), "text": pa.string()}).empty_table()
    assert not len(SetBlock.unpack(SetBlock.of_texts(docs, 2).pack()).components)


def test_text_fetches_scale_linearly_with_templated_pages(spark, monkeypatch):
    fetch_counts = []
    original_fetch = near_duplicates._fetch

    def spy_fetch(texts, assignments):
        fetch_counts.append((fetched_df := original_fetch(texts, assignments)).count())
        return fetched_df

    monkeypatch.setattr(near_duplicates, "_fetch", spy_fetch)
    rng = np.random.default_rng(0)
    edit_mask = rng.permuted(np.tile(np.arange(200) < 9, (8000, 1)), axis=1)
    pages = [
        " ".join(
            f"own{page}x{i}" if is_edited else f"w{i}"
            for i, is_edited in enumerate(row)
        )
        for page, row in enumerate(edit_mask)
    ]
    for count in (8000, 4000):
        groups = group_near_duplicates(
            documents(spark, enumerate(pages[:count])), SimilarityConfig(2)
        )
    assert sum(fetch_counts[:2]) <= 2.05 * sum(fetch_counts[2:]) <= 2.05 * 2.05 * 4000

    template_shingles = (~edit_mask[:4000, 1:] & ~edit_mask[:4000, :-1]).astype(
        np.float32
    )
    overlaps = template_shingles @ template_shingles.T
    labels = np.arange(4000)
    for pair in np.argwhere(np.triu(5 * overlaps >= 4 * (2 * 199 - overlaps), 1)):
        labels[labels == labels[pair].max()] = labels[pair].min()
    assert collect_by_key(groups, "doc_id", "component_id") == dict(
        enumerate(labels.tolist())
    )
    assert len(set(labels)) < 4000


def test_sample_corpus_matches_reference_sql(spark):
    folder = sample_folder()
    assert_tables_equal(
        queries.near_duplicates(spark, folder),
        run_reference_sql("near_duplicates", folder),
    )


def test_minhash_collisions_follow_binomial_distribution_assumed_by_threshold():
    texts = [
        " ".join(f"w{pair}x{n}" for n in range(start, start + 90))
        for pair in range(2000)
        for start in (0, 10)
    ]
    signatures = (
        sign(pa.array(texts), 1)
        .field("signature")
        .flatten()
        .to_numpy()
        .reshape(-1, 128)
    )
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert abs(collisions.mean() - 102.4) < 0.4
    assert abs(collisions.std() - np.sqrt(128 * 0.16)) < 0.3
    assert 75 <= match_threshold(0.8, 1e-6) <= collisions.min()
    assert match_threshold(1.0, 1e-6) == 128


def test_keeps_one_row_per_group_with_edge_case_rows_and_clashing_columns(spark):
    generator = TextGenerator(5)
    text_a, text_b, text_c = (generator.prose(300) for _ in range(3))
    rows = [
        (1, text_a),
        (1, text_a),
        (2, generator.edited(text_a, 2)),
        (3, generator.edited(text_a, 12)),
    ]
    rows += [
        (None, text_a),
        (4, text_b),
        (4, text_c),
        (5, text_c),
        (6, None),
        (7, None),
    ]
    docs = with_clashing_columns(documents(spark, rows), "kept", "component_id")
    docs = docs.select(
        "kept", *(f"`{name}`" for name in docs.columns if name != "kept")
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    id_counts = Counter(row["doc_id"] for row in collect_records(deduplicated))
    assert id_counts == {1: 1, 3: 1, None: 1, 4: 2, 6: 1, 7: 1}


def test_prefix_postings_include_only_documents_at_or_above_match_threshold(spark):
    def make_signature_row(row_id: int, partner_id: int, n_shared: int) -> tuple:
        values = [min(row_id, partner_id)] * n_shared + [10 + row_id] * (128 - n_shared)
        return (
            row_id,
            row_id,
            1,
            [128 * value + n for n, value in enumerate(values)],
            [0] * 8,
        )

    rows = [
        make_signature_row(0, 1, 79),
        make_signature_row(1, 0, 79),
        make_signature_row(2, 3, 78),
        make_signature_row(3, 2, 78),
    ]
    rows += [make_signature_row(4, 5, 128), make_signature_row(5, 4, 128)]
    schema = "row long, doc_id long, n_shingles long, signature array<long>, sketch array<long>"
    postings = near_duplicates._prefix_postings(
        create_small_dataframe(spark, rows, schema), 79
    )
    assert Counter(row["doc_id"] for row in collect_records(postings)) == {
        0: 1,
        1: 1,
        4: 50,
        5: 50,
    }


def test_empty_input(spark):
    assert not collect_records(drop_near_duplicates(documents(spark, [])))


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = TextGenerator(6).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((150, n) for n in range(100, 200)),
        (300, 300),
        (None, 1),
    ]
    actual = connected_components(
        create_small_dataframe(spark, edges, "a long, b long")
    )
    expected = dict.fromkeys(range(1, 40), 0) | dict.fromkeys(range(101, 200), 100)
    assert collect_by_key(actual, "doc_id", "component_id") == expected
