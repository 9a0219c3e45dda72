"""Detection of quoted or paraphrased benchmark items in a corpus using latent semantic retrieval.

Every document passage is projected into a latent space and looked up by cosine similarity in an
inverted file (IVF) index of benchmark passages. A candidate is a leak if the longest common
subsequence (LCS) covers most of the benchmark passage, or covers less but the item's answer appears
nearby. A vectorised prefilter first drops candidates with too little word overlap. The corpus text
is never shuffled: the benchmark is broadcast in blocks of bounded size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerpulse.llm.arrays import row_sums
from ledgerpulse.llm.inverted_file import InvertedFile
from ledgerpulse.llm.latent import (
    PASSAGE_WORDS,
    STRIDE_WORDS,
    LatentSpace,
    Passages,
    fit_space,
    compute_idf,
    passage_count,
    extract_terms,
)
from ledgerpulse.llm.runtime import (
    attach,
    document_key,
    apply_text_udf,
    checkpoint,
    checkpoint_and_count,
)
from ledgerpulse.llm.words import Words
from ledgerpulse.operators.joins import union_all

# If an item has no answer, this many trailing words of its text are used as the answer.
CLOSING_WORDS = 5
# A short item is ignored if its expected number of chance matches in the corpus exceeds this.
MAX_CHANCE_MATCHES = 0.01

_LEAKS_SCHEMA = (
    "array<struct<item_id long, cosine double, lcs_share double, answer_found boolean>>"
)
# Each fitting task returns a terms-by-rank matrix, so tasks should be large to amortise that cost.
_PASSAGES_PER_TASK = 1_000_000
_PASSAGE_BATCH_SIZE = 8192
_PAIR_BATCH_SIZE = 4096
_MAX_PENDING_PAIRS = 16 * _PAIR_BATCH_SIZE


@dataclass(frozen=True)
class RetrievalConfig:
    """Settings for benchmark leak detection.

    Attributes:
        rank, max_terms: The latent space's dimension and row counts. Terms may share a row.
        min_cosine: The minimum similarity for a candidate passage. It is scaled down for items
            shorter than half a passage.
        min_lcs_share: The minimum fraction of a benchmark passage's words that the LCS must cover.
        min_lcs_share_answered: The same threshold when the item's answer follows the match.
        min_lcs_words: The minimum LCS length, to exclude chance matches. A shorter item leaks only
            if it and its answer are found in full, and its words are too rare to match by chance.
        block_bytes: The approximate bytes of items and answers per block, one corpus scan each.
    """

    rank: int = 128
    max_terms: int = 16_384
    min_cosine: float = 0.35
    min_lcs_share: float = 0.7
    min_lcs_share_answered: float = 0.5
    min_lcs_words: int = 8
    block_bytes: int = 4 * 1024 * 1024


def lcs_lengths(patterns: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Compute the LCS length of each pair of columns using the bit-parallel algorithm.

    A pattern has at most 32 words. Short columns are zero-padded, and padding never matches.
    """
    match_masks = np.zeros(texts.shape, np.uint32)
    for word in patterns[::-1]:
        match_masks <<= 1
        match_masks |= texts == word
    unmatched = ~np.zeros(texts.shape[1], np.uint32)
    for mask in np.where(texts == 0, 0, match_masks):
        matched = unmatched & mask
        unmatched = (unmatched + matched) | (unmatched - matched)
    return np.bitwise_count(~unmatched)


def _padded_word_columns(
    words: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Return one column per [start, end) range of words, truncated or zero-padded to `size`."""
    indices = starts + np.arange(size)[:, None]
    return np.where(indices < ends, words.take(indices, mode="clip"), 0)


class _Sketches(NamedTuple):
    """Term bitsets per passage: a `coarse` column for bulk prefiltering, and a `fine` row."""

    coarse: np.ndarray
    fine: np.ndarray

    @classmethod
    def of(cls, passages: Passages, margin: int = 0) -> "_Sketches":
        return cls(
            passages.sketches(256, margin).T.copy(), passages.sketches(1024, margin)
        )

    def lacking_at_most(
        self,
        max_missing: np.ndarray,
        indices: np.ndarray,
        other: "_Sketches",
        other_indices: np.ndarray,
    ) -> np.ndarray:
        """Return the indices of pairs where `other` lacks at most `max_missing` of the term bits."""
        limits = max_missing.take(indices)
        bit_pairs = zip(self.coarse, other.coarse)
        num_missing = sum(
            np.bitwise_count(left.take(indices) & ~right.take(other_indices))
            for left, right in bit_pairs
        )
        pairs = np.flatnonzero(num_missing <= limits)
        missing_bits = self.fine.take(indices[pairs], axis=0) & ~other.fine.take(
            other_indices[pairs], axis=0
        )
        return pairs[
            np.bitwise_count(missing_bits).sum(axis=1, dtype=np.int8) <= limits[pairs]
        ]


class BenchmarkBlock:
    """A block of benchmark items, indexed in the latent space for matching against text batches."""

    def __init__(self, items: pa.Table, space: LatentSpace, config: RetrievalConfig):
        self.space, self.retrieval = space, config
        self.item_ids = items["item_id"].to_pylist()
        texts, answers = (
            items[name].combine_chunks().cast(pa.string()).fill_null("")
            for name in ("text", "answer")
        )
        passages = Passages(texts)
        answer_passages = Passages(answers)
        self.words = passages.words.hashes
        self.item_bounds = passages.words.bounds
        self.item_of = passages.text_of
        self.first_word = passages.first_word
        self.answers = [
            (answer if len(answer) else item[-CLOSING_WORDS:]).tobytes()
            for item, answer in zip(
                np.split(self.words, self.item_bounds[1:-1]),
                np.split(
                    answer_passages.words.hashes, answer_passages.words.bounds[1:-1]
                ),
            )
        ]
        self.terms = passages.terms()
        self.sketches = _Sketches.of(passages)
        self.sizes, self.least_losses = (self.terms > 0).sum(axis=1), _min_word_losses(
            self.terms
        )
        is_common = (
            _expected_chance_matches(space, passages, answer_passages)[self.item_of]
            > MAX_CHANCE_MATCHES
        )
        self.needed = self._needed_words(
            config.min_lcs_share, np.full_like(is_common, True)
        )
        self.needed_if_answered = self._needed_words(
            config.min_lcs_share_answered, is_common
        )
        self.openings = _index_answer_prefixes(passages.words, answer_passages.words)

        vectors = space.project(passages)
        norms = np.maximum(np.linalg.norm(vectors, axis=1), 1e-6)
        self.kept_shares = norms / space.lengths(self.terms)
        self.min_cosines = config.min_cosine * np.sqrt(
            np.minimum(self.sizes / STRIDE_WORDS, 1)
        )
        scales = (norms * self.kept_shares * self.min_cosines).astype(np.float32)
        self.index = InvertedFile(vectors / scales[:, None])

    def candidates(
        self, passages: Passages, min_overlap: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of similar pairs as (passage indices, benchmark passage indices, cosines).

        If projection retains little of a passage's norm, a single word can dominate its direction.
        The retained fraction is therefore floored at that of the benchmark passage.
        If given, `min_overlap` is the number of shared words each benchmark passage requires.
        """
        vectors = self.space.project(passages)
        min_norms = self.space.least_lengths(passages)
        vectors /= min_norms[:, None]
        max_missing = (self.sizes - (0 if min_overlap is None else min_overlap)).astype(
            np.int8
        )
        for rows, queries, scores in self._neighbours(passages, vectors, max_missing):
            meets_overlap = (
                self._missing(passages, rows, queries) <= max_missing[queries]
            )
            rows = rows[meets_overlap]
            queries = queries[meets_overlap]
            full_norms = self.space.lengths(passages.terms(rows)) / min_norms[rows]
            norms = np.linalg.norm(vectors.take(rows, axis=0), axis=1)
            threshold_ratios = scores[meets_overlap] / np.maximum(
                norms / self.kept_shares[queries], full_norms
            )
            columns = rows, queries, threshold_ratios * self.min_cosines[queries]
            yield tuple(column[threshold_ratios >= 1] for column in columns)

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the items leaked by each text, with the best match metrics for each item."""
        passages = Passages(texts)
        words = passages.words
        hash_bytes = passages.words.hashes.tobytes()
        has_answer_prefix = np.zeros(len(self.item_ids), bool)
        for size, (items, prefix_hashes) in self.openings.items():
            ngrams = words.gram_hashes(size)
            matched_ngrams = ngrams[
                pc.is_in(ngrams, pa.array(prefix_hashes)).to_numpy(zero_copy_only=False)
            ]
            has_answer_prefix[items] = np.isin(prefix_hashes, matched_ngrams)
        min_overlap = np.where(
            has_answer_prefix[self.item_of], self.needed_if_answered, self.needed
        )

        best_matches: list[dict] = [{} for _ in range(len(texts))]
        for rows, queries, cosines in self.candidates(passages, min_overlap):
            text_indices, item_indices = passages.text_of[rows], self.item_of[queries]
            passage_starts, text_ends = (
                passages.first_word[rows],
                words.bounds[text_indices + 1],
            )
            starts = np.maximum(
                words.bounds[text_indices], passage_starts - STRIDE_WORDS
            )
            ends = np.minimum(text_ends, passage_starts + 3 * STRIDE_WORDS)
            query_starts = self.first_word[queries]
            item_ends = self.item_bounds[item_indices + 1]
            lcs = lcs_lengths(
                _padded_word_columns(
                    self.words, query_starts, item_ends, PASSAGE_WORDS
                ),
                _padded_word_columns(words.hashes, starts, ends, 2 * PASSAGE_WORDS),
            )
            max_answer_starts = starts + 2 * (item_ends - query_starts + PASSAGE_WORDS)
            has_answer = has_answer_prefix[item_indices] & (lcs >= min_overlap[queries])
            windows = (
                column[has_answer]
                for column in (item_indices, starts, max_answer_starts, text_ends)
            )
            has_answer[has_answer] = self._answers_within(hash_bytes, *windows)
            min_lcs = np.where(
                has_answer, self.needed_if_answered[queries], self.needed[queries]
            )
            columns = (
                text_indices,
                item_indices,
                cosines,
                lcs / self.sizes[queries],
                has_answer,
            )
            for text, item, *metrics in zip(
                *(column[lcs >= min_lcs].tolist() for column in columns)
            ):
                best_matches[text][item] = tuple(
                    map(max, metrics, best_matches[text].get(item, metrics))
                )
        return [
            [(self.item_ids[item], *metrics) for item, metrics in matches.items()]
            for matches in best_matches
        ]

    def _neighbours(
        self, passages: Passages, vectors: np.ndarray, max_missing: np.ndarray
    ) -> Iterator[list[np.ndarray]]:
        """Yield batches of pairs and scores from the IVF index that pass the sketch prefilter."""
        context_sketches = _Sketches.of(passages, margin=1)
        max_missing_terms = (self.least_losses <= max_missing[:, None]).sum(
            axis=1, dtype=np.int8
        ) - 1
        pending, num_pending = [], 0
        for start in range(0, len(passages), _PASSAGE_BATCH_SIZE):
            for rows, queries, scores in self.index.search(
                vectors[start:][:_PASSAGE_BATCH_SIZE], 1
            ):
                rows += start
                selected = self.sketches.lacking_at_most(
                    max_missing_terms, queries, context_sketches, rows
                )
                pending.append((rows[selected], queries[selected], scores[selected]))
                if (num_pending := num_pending + len(selected)) >= _MAX_PENDING_PAIRS:
                    yield from _rebatch(pending)
                    pending, num_pending = [], 0
        yield from _rebatch(pending)

    def _answers_within(
        self, hash_bytes: bytes, items: np.ndarray, *word_offsets: np.ndarray
    ) -> list[bool]:
        """Check whether each answer starts between the first two offsets and ends by the third."""
        byte_offsets = (
            (offsets * self.words.itemsize).tolist() for offsets in word_offsets
        )
        answers = (self.answers[item] for item in items.tolist())
        return [
            hash_bytes.find(answer, start, min(max_start + len(answer), end)) >= 0
            for answer, start, max_start, end in zip(answers, *byte_offsets)
        ]

    def _needed_words(
        self, min_share: float, exclude_if_short: np.ndarray
    ) -> np.ndarray:
        """Return the minimum LCS length that counts as a leak of each benchmark passage."""
        min_words = self.retrieval.min_lcs_words
        lower_bound = np.where(
            exclude_if_short, min_words, np.minimum(min_words, self.sizes)
        )
        return np.clip(
            np.ceil(min_share * self.sizes - 1e-9), lower_bound, PASSAGE_WORDS + 1
        ).astype(int)

    def _missing(
        self, passages: Passages, rows: np.ndarray, queries: np.ndarray
    ) -> np.ndarray:
        """Count each pair's benchmark words missing from the passage and its adjacent strides."""
        stride_indices = passages.first_stride[rows, None] + np.arange(-1, 3)
        context_terms = passages.strides.take(
            stride_indices, axis=0, mode="clip"
        ).reshape(len(rows), -1)
        query_terms = self.terms[queries].T.copy()
        is_missing = query_terms > 0
        for term in context_terms.T.copy():
            is_missing &= query_terms != term
        return is_missing.sum(axis=0, dtype=np.int8)


def _rebatch(chunks: list[tuple[np.ndarray, ...]]) -> Iterator[list[np.ndarray]]:
    """Concatenate the chunks' arrays and split them into batches that fit the CPU cache."""
    columns = [np.concatenate(arrays) for arrays in zip(*chunks)]
    for start in range(0, sum(len(chunk[0]) for chunk in chunks), _PAIR_BATCH_SIZE):
        yield [column[start : start + _PAIR_BATCH_SIZE] for column in columns]


def _min_word_losses(terms: np.ndarray) -> np.ndarray:
    """Return the minimum words lost per passage when 0, 1, 2, ... distinct terms are missing."""
    sorted_terms = np.sort(terms, axis=1)
    term_counts = sum(
        (sorted_terms == column[:, None]).view(np.uint8) for column in sorted_terms.T
    )
    losses = np.where(
        np.diff(sorted_terms, prepend=0) > 0, term_counts, PASSAGE_WORDS + 1
    )
    return np.pad(
        np.sort(losses, axis=1).cumsum(axis=1, dtype=np.int16), [(0, 0), (1, 0)]
    )


def _expected_chance_matches(
    space: LatentSpace, items: Passages, answers: Passages
) -> np.ndarray:
    """Estimate how often each item and its answer occur in the corpus under a unigram model."""

    def compute_surprisal(texts: Passages) -> np.ndarray:
        word_surprisals = space.idf[texts.strides[texts.strides > 0]] + np.log(
            STRIDE_WORDS
        )
        return row_sums(word_surprisals, texts.words.bounds, np.float64)

    return STRIDE_WORDS * np.exp(
        space.max_idf - compute_surprisal(items) - compute_surprisal(answers)
    )


def _index_answer_prefixes(
    items: Words, answers: Words
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each answer prefix length, in words, to the item indices and their prefix hashes."""
    has_answer = answers.counts > 0
    sizes = np.minimum(
        np.where(has_answer, answers.counts, items.counts), CLOSING_WORDS
    )
    prefixes = {}
    for size in np.unique(sizes[sizes > 0]).tolist():
        with_answer, without_answer = (
            np.flatnonzero((sizes == size) & mask) for mask in (has_answer, ~has_answer)
        )
        hashes = (
            answers.gram_hashes(size)[answers.bounds[with_answer]],
            items.gram_hashes(size)[items.bounds[without_answer + 1] - size],
        )
        prefixes[size] = np.append(with_answer, without_answer), np.concatenate(hashes)
    return prefixes


def deduplicate_benchmark(benchmark: DataFrame) -> DataFrame:
    """Deduplicate non-empty benchmark items by text and answer, keeping the smallest `item_id`."""
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    return (
        benchmark.where(F.col("text") != "")
        .groupBy("text", answer.cast("string").alias("answer"))
        .agg(F.min("item_id").cast("long").alias("item_id"))
    )


def fit_retrieval_space(
    docs: DataFrame, items: DataFrame, config: RetrievalConfig
) -> LatentSpace:
    """Fit a latent space on all benchmark and document passages.

    The total weight of the document passages is capped at that of the benchmark passages, so a
    large corpus does not dominate the fit. Texts are tokenised once and reused across all passes.
    """
    corpus_terms, num_corpus_passages = checkpoint_and_count(
        extract_terms(docs), passage_count()
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    corpus_terms = corpus_terms.coalesce(
        max(parallelism, num_corpus_passages // _PASSAGES_PER_TASK)
    )
    item_terms, num_item_passages = checkpoint_and_count(
        extract_terms(items), passage_count()
    )
    weighted_terms = item_terms.withColumn("weight", F.lit(1.0)).union(
        corpus_terms.withColumn(
            "weight", F.lit(min(1.0, num_item_passages / max(num_corpus_passages, 1)))
        )
    )
    return fit_space(
        weighted_terms, compute_idf(corpus_terms), config.rank, config.max_terms
    )


def _search_block(block: Broadcast, texts: pa.Array) -> list:
    return block.value.leaks(texts)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: RetrievalConfig = RetrievalConfig()
) -> DataFrame:
    """Return one row per (document, leaked benchmark item) pair.

    `benchmark` has `item_id`, `text` and optionally `answer`. The result has the document's `key`
    and `doc_id`, the `item_id`, the best `cosine` and `lcs_share`, and `answer_found`. Matching
    ignores case and punctuation.
    """
    item_bytes = F.octet_length(F.concat_ws("", "text", "answer"))
    items, total_bytes = checkpoint_and_count(
        deduplicate_benchmark(benchmark), item_bytes
    )
    space = fit_retrieval_space(docs, items, config)
    num_blocks = max(1, -(-total_bytes // config.block_bytes))

    def find_block_leaks(block_index: int) -> DataFrame:
        block_items = items.where(
            F.pmod(F.xxhash64("text", "answer"), F.lit(num_blocks)) == block_index
        ).toArrow()
        block = docs.sparkSession.sparkContext.broadcast(
            BenchmarkBlock(block_items, space, config)
        )
        leaks = apply_text_udf(
            partial(_search_block, block), _LEAKS_SCHEMA, "text"
        ).alias("leaks")
        doc_leaks = docs.select(document_key().alias("key"), "doc_id", leaks)
        try:
            return checkpoint(doc_leaks.select("key", "doc_id", F.inline("leaks")))
        finally:
            block.destroy()

    return union_all(map(find_block_leaks, range(num_blocks)))


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: RetrievalConfig = RetrievalConfig()
) -> DataFrame:
    """Add `contaminated`, the sorted leaked `item_ids`, and their best `cosine` and `lcs_share`.

    Null or empty documents and items never match. Duplicate items are reported under the smallest
    id; an item with a null id is detected but not listed. Each row is evaluated on its own text,
    regardless of its id or any duplicates. The new columns overwrite any of the same name. An
    empty benchmark flags no rows, and empty input produces empty output.
    """
    summary = F.struct(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("cosine").alias("cosine"),
        F.max("lcs_share").alias("lcs_share"),
    )
    leaks = (
        find_leaks(docs, benchmark, config).groupBy("key").agg(summary.alias("summary"))
    )
    joined, summary_col = attach(docs, checkpoint(leaks), "summary")
    doc_summary = F.col(summary_col)
    return joined.withColumns(
        {
            "contaminated": doc_summary.isNotNull(),
            "item_ids": F.coalesce(doc_summary.item_ids, F.array()),
            "cosine": doc_summary.cosine,
            "lcs_share": doc_summary.lcs_share,
        }
    ).drop(summary_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: RetrievalConfig = RetrievalConfig()
) -> DataFrame:
    """Drop the rows that `flag_contamination` would flag, preserving the input schema."""
    contaminated_keys = find_leaks(docs, benchmark, config).select("key").distinct()
    joined, flag_col = attach(
        docs, checkpoint(contaminated_keys).withColumn("leaks", F.lit(True)), "leaks"
    )
    return joined.where(F.col(flag_col).isNull()).drop(flag_col)
