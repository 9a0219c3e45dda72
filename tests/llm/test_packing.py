import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerpulse.llm.packing import PackingPlan, assemble_sequences, pack_documents
from ledgerpulse.llm.queries import PACKING_VOCABULARY, packed_sequences, read_table
from ledgerpulse.llm.vocabularies import Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    with_clashing_columns,
)
from tests.llm.test_parking import shuffled_columns
from tests.llm.test_words import load_reference_encoder
from tests.support import (
    assert_tables_equal,
    collect_by_key,
    collect_records,
    sample_folder,
)


def reference_sequence_lengths(lengths: list[int], capacity: int) -> list[int]:
    """Return sorted sequence lengths from sequential bin packing.

    Large pieces are paired greedily, then the rest are placed by best-fit decreasing.
    """
    sorted_lengths = sorted(lengths, reverse=True)
    large = [length for length in sorted_lengths if 3 * length > capacity]
    bin_loads = []
    small = sorted_lengths[len(large) :]
    while large:
        bin_loads.append(large.pop(0))
        if partner := next(
            (other for other in large if bin_loads[-1] + other <= capacity), None
        ):
            large.remove(partner)
            bin_loads[-1] += partner
    for length in small:
        candidates = [load for load in bin_loads if load + length <= capacity]
        if candidates:
            bin_loads.remove(max(candidates))
        bin_loads.append(max(candidates, default=0) + length)
    return sorted(bin_loads)


def get_sequence_lengths(placements: list[tuple[int, int, int]]) -> list[int]:
    """Return sorted sequence lengths from (sequence, offset, length) tuples, asserting no gaps."""
    sequence_lengths = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence]
        sequence_lengths[sequence] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


def get_placements(pieces: list[dict]) -> list[tuple[int, int, int]]:
    return [
        (piece["sequence_id"], piece["offset"], piece["length"]) for piece in pieces
    ]


@given(st.lists(st.integers(1, 30), max_size=80))
@settings(deadline=None, max_examples=300)
def test_packing_plan_matches_sequential_reference(lengths):
    placements = [
        (sequence + n // per_sequence, offset + n % per_sequence * length, length)
        for length, _, n_pieces, per_sequence, sequence, offset in PackingPlan(
            Counter(lengths), 30
        ).runs
        for n in range(n_pieces)
    ]
    assert get_sequence_lengths(placements) == reference_sequence_lengths(lengths, 30)


def test_packing_plan_stays_compact_for_large_corpus():
    counts = {length: 10**11 // (length + 300) for length in range(1, 2049)}
    plan = PackingPlan(counts, 2048)
    assert len(plan.runs) < 20_000
    assert plan.sequences * 2048 < 1.001 * sum(
        length * n for length, n in counts.items()
    )


def test_packing_preserves_edge_case_rows_regardless_of_partitioning(spark):
    generator = TextGenerator(10)
    encode = load_reference_encoder(PACKING_VOCABULARY)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generator.prose(20_000),
        *["same text"] * 100,
    ]
    rows = [
        *enumerate(texts),
        *((200 + n, generator.prose(n)) for n in range(60)),
        (None, "no id"),
    ]
    docs = with_clashing_columns(
        documents(spark, rows + rows[-2:]), "length", "ids", "piece"
    )
    vocabulary = Vocabulary.named(PACKING_VOCABULARY)
    packed = pack_documents(docs, vocabulary, capacity=64)
    pieces = collect_records(packed)

    expected = Counter(
        (doc_id, start // 64, start, np.array(ids[start : start + 64], "<u4").tobytes())
        for doc_id, text in rows + rows[-2:]
        for ids in [[*encode(text or ""), 0]]
        for start in range(0, len(ids), 64)
    )
    assert (
        Counter((p["doc_id"], p["piece"], p["start"], p["ids"]) for p in pieces)
        == expected
    )
    assert get_sequence_lengths(get_placements(pieces)) == reference_sequence_lengths(
        [len(p["ids"]) // 4 for p in pieces], 64
    )
    sequences = collect_by_key(assemble_sequences(packed), "sequence_id", "ids")
    assert all(
        sequences[p["sequence_id"]][4 * p["offset"] :].startswith(p["ids"])
        for p in pieces
    )
    assert_tables_equal(
        pack_documents(docs.coalesce(1), vocabulary, capacity=64), packed
    )
    assert not collect_records(pack_documents(documents(spark, []), vocabulary))


def test_sample_corpus_is_packed_efficiently(spark):
    folder = sample_folder("sf0.001")
    encode = load_reference_encoder(PACKING_VOCABULARY)
    texts = collect_by_key(read_table(spark, folder, "documents"), "doc_id", "text")
    pieces = collect_records(packed_sequences(spark, folder))
    for piece in pieces:
        ids = np.array([*encode(texts[piece["doc_id"]]), 0], "<u4")[piece["start"] :][
            :2048
        ]
        assert (piece["length"], piece["ids_crc32"]) == (len(ids), zlib.crc32(ids))
    sequence_lengths = get_sequence_lengths(get_placements(pieces))
    assert (
        max(sequence_lengths) <= 2048
        and len(sequence_lengths) <= 1.02 * sum(sequence_lengths) / 2048 + 1
    )


def test_packing_does_not_shuffle_token_ids(spark, as_if_huge, capsys):
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS))
    packed = pack_documents(docs, Vocabulary.named(PACKING_VOCABULARY))
    assert "ids" not in shuffled_columns(packed, capsys)
