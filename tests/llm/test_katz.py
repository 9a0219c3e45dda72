"""Test the sharded Katz backoff model against an in-memory reference. All texts are synthetic."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pytest import approx

from ledgerpulse.llm import cells, queries
from ledgerpulse.llm.arrays import sizes_to_offsets
from ledgerpulse.llm.katz import RESERVED_PROBABILITY, KatzModel, good_turing_discounts
from ledgerpulse.llm.lexicon import TokenBlocks
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    with_clashing_columns,
    words_of,
)
from tests.support import collect_by_key, sample_folder

END = b" "


def tokenize(text: str | None) -> list[bytes]:
    return [word.encode().lower() for word in words_of(text)] + [END]


class ReferenceKatz:
    """Textbook recursive Katz model that computes backoff weights by summing probabilities."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.after = defaultdict(Counter)
        for text in texts:
            for context, word in self.steps(text):
                for start in range(len(context) + 1):
                    self.after[context[start:]][word] += 1
        count_of_counts = Counter(
            (len(h), n) for h, counts in self.after.items() for n in counts.values()
        )
        self.unknown_words = max(count_of_counts[0, 1], 1)
        self.shares = [
            good_turing_discounts([count_of_counts[size, n] for n in range(1, 7)])
            for size in range(order)
        ]
        self.weight = cache(self.weight)

    def steps(self, text: str | None) -> list[tuple]:
        tokens = [END, *tokenize(text)]
        return [
            (tuple(tokens[max(0, n - self.order + 1) : n]), tokens[n])
            for n in range(1, len(tokens))
        ]

    def probability(self, context: tuple, word: bytes) -> float:
        count = self.after[context][word]
        discounts = self.shares[len(context)]
        if count:
            discount = (
                discounts[count - 1]
                if count <= len(discounts)
                else 1 - RESERVED_PROBABILITY
            )
            return discount * count / self.after[context].total()
        lower_order_prob = (
            self.probability(context[1:], word) if context else 1 / self.unknown_words
        )
        return self.weight(context) * lower_order_prob

    def weight(self, context: tuple) -> float:
        seen = list(self.after[context])
        leftover_mass = 1 - math.fsum(self.probability(context, word) for word in seen)
        lower_order_mass = (
            math.fsum(self.probability(context[1:], word) for word in seen)
            if context
            else 0
        )
        return leftover_mass / (1 - lower_order_mass)

    def row(self, text: str | None) -> tuple:
        unigrams, tokens = self.after[()], tokenize(text)
        total = unigrams.total()
        return (
            len(tokens),
            sum(token in unigrams for token in tokens),
            total,
            sum(
                math.log10((unigrams[token] + 1) / (total + len(unigrams) + 1))
                for token in tokens
            ),
            sum(math.log10(self.probability(*ngram)) for ngram in self.steps(text)),
        )


def assert_scores_match(
    scores, reference: ReferenceKatz, texts: list[str | None]
) -> None:
    actual = collect_by_key(
        scores, "doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
    assert actual == {
        n: approx(reference.row(text), rel=1e-9) for n, text in enumerate(texts)
    }


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_across_many_shards(spark, order):
    generator = TextGenerator(order)
    texts = [generator.prose(generator.randrange(1, 60)) for _ in range(150)]
    texts += [
        "of the " * 500,
        "OF The É é",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *texts[:8],
        *[texts[9]] * 9,
    ]
    docs = with_clashing_columns(
        documents(spark, enumerate(texts), 5), "learned", "block", "score"
    )
    corpus = TokenBlocks(docs, F.col("doc_id") % 4 != 0, block_tokens=300)
    model = KatzModel.train(corpus, order)

    reference = ReferenceKatz([text for n, text in enumerate(texts) if n % 4], order)
    assert_scores_match(model.score(corpus), reference, texts)
    assert model.discounts == reference.shares
    assert model.ngrams.select("shard").distinct().count() > 10


def test_reloaded_model_probabilities_sum_to_one_per_context(spark, tmp_path):
    generator = TextGenerator(0)
    words = [*"abcdef", "once", "unknown"]
    texts = [
        " ".join(generator.choices(words[:6], range(1, 7), k=n % 9)) for n in range(60)
    ] + ["once"]
    KatzModel.train(
        TokenBlocks(documents(spark, enumerate(texts)), True, 40), 3, str(tmp_path)
    )

    eval_texts = [f"{u} {v} {w}" for u in words for v in words for w in ["", *words]]
    reference = ReferenceKatz(texts, 3)
    score_fn = KatzModel(spark, str(tmp_path)).score
    assert_scores_match(
        score_fn(documents(spark, enumerate(eval_texts))), reference, eval_texts
    )
    tokens = tokenize(" ".join(words))
    for context in [
        (),
        *((v,) for v in tokens),
        *((u, v) for u in tokens for v in tokens),
    ]:
        assert sum(reference.probability(context, word) for word in tokens) == approx(
            1, abs=1e-12
        )


def test_good_turing_discounted_mass_equals_singleton_count():
    count_of_counts = [138_741, 25_413, 10_531, 5_997, 3_565, 2_486]
    discounts = good_turing_discounts(count_of_counts)
    assert discounts[:2] == approx([0.29, 0.576], abs=0.001) and len(discounts) == 5
    discounted_mass = sum(
        count_of_counts[r] * (r + 1) * (1 - discount)
        for r, discount in enumerate(discounts)
    )
    assert discounted_mass == approx(count_of_counts[0])
    assert len(good_turing_discounts([*count_of_counts[:5], 90_000])) == 4
    assert (
        good_turing_discounts([0, 9, 0, 9, 0, 0]) == good_turing_discounts([]) == [0.5]
    )


def test_handles_null_and_duplicate_ids_with_empty_training_set(spark):
    docs = documents(spark, [(None, "a b"), (1, "word " * 400_000), (1, None)])
    corpus = TokenBlocks(docs, F.col("doc_id") > 1)
    model = KatzModel.train(corpus)
    scores = model.score(corpus).select(
        "n_tokens", "doc_id", "held_out", "n_known", "score"
    )
    assert sorted(scores.collect()) == [
        (1, 1, True, 0, 0.0),
        (3, None, True, 0, 0.0),
        (400_001, 1, True, 0, 0.0),
    ]
    empty_corpus = TokenBlocks(documents(spark, []))
    assert KatzModel.train(empty_corpus).score(empty_corpus).collect() == []


def test_outperforms_unigram_baseline_on_held_out_sample_documents(spark):
    rows = queries.language_model_scores(spark, sample_folder()).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 7 == 2) for row in rows
    )
    assert rows[0].train_tokens == sum(row.n_tokens for row in rows if not row.held_out)
    held_out = [row for row in rows if row.held_out]
    assert (
        0 > sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
    )


@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1), min_size=1)))
def test_cells_pack_unpack_round_trip(rows):
    values = np.array([value for row in rows for value in row], np.int64)
    offsets = sizes_to_offsets(np.array(list(map(len, rows)), np.int64))
    actual_values, actual_offsets = cells.unpack(cells.pack(values, offsets))
    assert (
        actual_values.tolist() == values.tolist()
        and actual_offsets.tolist() == offsets.tolist()
    )
    keys, _ = cells.unpack_keys(cells.pack_keys([values, values[::-1]], offsets), 2)
    assert [key.tolist() for key in keys] == [values.tolist(), values[::-1].tolist()]


@given(*[st.lists(st.tuples(*[st.sampled_from([0, 1, 2**40])] * 3))] * 2)
def test_distinct_and_find_support_keys_wider_than_int64(indexed_rows, lookup_rows):
    def to_columns(rows: list[tuple]) -> list[np.ndarray]:
        return list(np.array(rows, np.int64).reshape(-1, 3).T)

    keys, inverse = cells.distinct(to_columns(indexed_rows))
    sorted_keys = sorted(set(indexed_rows))
    assert (
        list(zip(*keys)) == sorted_keys
        and [sorted_keys[n] for n in inverse] == indexed_rows
    )
    expected_indices = [
        sorted_keys.index(row) if row in sorted_keys else -1 for row in lookup_rows
    ]
    assert cells.find(to_columns(lookup_rows), keys).tolist() == expected_indices
