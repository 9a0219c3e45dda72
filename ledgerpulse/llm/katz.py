"""An n-gram language model with Good-Turing discounting and Katz backoff.

    P(w | h) = discounted count(h w) / count(h)     if h w was seen,
             = backoff(h) * P(w | h without its first word)     otherwise.

`backoff(h)` redistributes the probability mass freed by discounting to the words not seen after h,
so that every context's probabilities sum to 1. No n-gram is pruned.

N-grams are sharded by their last two words, which co-locates each with its lower-order suffixes. A
word spans a number of shards proportional to its frequency, and its n-grams are hash-partitioned
across them by the following word. Each document block emits each distinct n-gram once, which limits
skew: even a bigram that makes up a third of the corpus contributes at most one entry per block.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpulse.llm import cells
from ledgerpulse.llm.arrays import mix64, concat_ranges, row_sums
from ledgerpulse.llm.cells import ShardedKeys, Keys, cell_table
from ledgerpulse.llm.lexicon import (
    UNKNOWN_TOKEN_ID,
    Frequencies,
    TokenBlocks,
    iter_blocks,
    listed,
    unpack_tokens,
)
from ledgerpulse.llm.runtime import checkpoint, ship_library
from ledgerpulse.sources.tables import TableSet
from ledgerpulse.sources.workspace import resolve_output_folder

# Counts above this threshold are considered reliable and get no Good-Turing discount.
DISCOUNT_THRESHOLD = 5
# Fraction reserved from reliable counts, so a context with only such counts still has backoff mass.
RESERVED_PROBABILITY = 1e-4

_SHARD_KEY_SCHEMA = "shard long, length long"
_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


def good_turing_discounts(count_freqs: Sequence[int]) -> list[float]:
    """Return the discount ratios (fraction retained) for counts of 1, 2 and so on.

    `count_freqs[r - 1]` is the number of n-grams seen exactly r times. Small or heavily duplicated
    corpora give ratios outside (0, 1). The threshold is then lowered, and the final fallback is a
    ratio of 0.5 for a count of 1.
    """
    for limit in range(len(count_freqs) - 1, 1, -1):
        if (
            min(count_freqs[: limit + 1]) == 0
            or (limit + 1) * count_freqs[limit] >= count_freqs[0]
        ):
            continue
        correction = (limit + 1) * count_freqs[limit] / count_freqs[0]
        estimates = (
            (r + 1) * count_freqs[r] / (r * count_freqs[r - 1])
            for r in range(1, limit + 1)
        )
        ratios = [(estimate - correction) / (1 - correction) for estimate in estimates]
        if all(0 < ratio < 1 for ratio in ratios):
            return ratios
    return [0.5]


class KatzModel:
    """A Katz backoff model persisted in a folder.

    The `vocabulary` table maps words to IDs. `ngrams` is partitioned by `length` and has a row per
    shard, with its n-grams, counts and log10 backoff weights packed into binary cells.
    """

    def __init__(self, spark: SparkSession, folder: str):
        ship_library(spark)
        tables = TableSet(spark, folder)
        self.vocabulary = tables.read("vocabulary")
        self.ngrams = tables.read("ngrams")
        self.frequencies = Frequencies.of(self.vocabulary)
        self.order = tables.notes["order"]
        self.discounts = tables.notes["discounts"]
        self._shards = _Shards(self.frequencies, **tables.notes)
        self._numbered: dict[TokenBlocks, DataFrame] = {}

    @classmethod
    def train(
        cls, corpus: TokenBlocks, order: int = 2, output: str | None = None
    ) -> "KatzModel":
        """Train on n-grams of up to `order` tokens and save the model to `output`.

        The end token is the context for a document's first word, and no n-gram extends further
        back. Rows are not deduplicated. An existing model in `output` stays available until the
        new one is committed.
        """
        if order < 1:
            raise ValueError(f"order must be at least 1, not {order}")
        spark = corpus.blocks.sparkSession
        tables = TableSet(spark, resolve_output_folder(spark, output, "katz"))
        tables.table("vocabulary").replace(corpus.vocabulary())
        frequencies = Frequencies.of(tables.read("vocabulary"))
        blocks = corpus.numbered(tables.read("vocabulary"), frequencies.n_words)

        params = {"order": order, "shard_tokens": corpus.block_tokens}
        ngram_counts = _count_ngrams(blocks, _Shards(frequencies, **params))
        params["discounts"] = _compute_discounts(ngram_counts, order)
        weighted = _add_backoff_weights(ngram_counts, _Shards(frequencies, **params))
        tables.table("ngrams").replace_partitions(
            weighted, "length", range(1, max(order, tables.notes.get("order", 0)) + 1)
        )
        tables.commit(**params)
        model = cls(spark, tables.path)
        model._numbered[corpus] = blocks
        return model

    def score(self, docs: DataFrame | TokenBlocks) -> DataFrame:
        """Return one row per document with `score`, the log10 probability of its tokens.

        The output also has `doc_id`; `held_out`, false if the document is in the training split of
        its `TokenBlocks`; `n_tokens` and the in-vocabulary count `n_known`; the model's
        `train_tokens`; `base_score`, an add-one smoothed unigram baseline; and `perplexity`.

        Extra input columns are ignored. Null and empty texts are scored as a single end token. The
        probability of an unknown word is the mass freed by unigram discounting divided by the
        number of words seen once. A model trained on an empty corpus scores everything 0.
        """
        corpus = (
            docs if isinstance(docs, TokenBlocks) else TokenBlocks(docs, learned=False)
        )
        blocks = self._numbered.get(corpus)
        if blocks is None:
            blocks = corpus.numbered(self.vocabulary, self.frequencies.n_words)
        shards_bc = blocks.sparkSession.sparkContext.broadcast(self._shards)

        # Replicate shards to spread lookups when the corpus is much larger than the training set.
        tokens_per_replica = max(self.frequencies.n_tokens, corpus.block_tokens)
        n_replicas = max(1, round(corpus.n_tokens / tokens_per_replica))
        requests = blocks.mapInArrow(
            lambda batches: shards_bc.value.ask(batches),
            f"{_SHARD_KEY_SCHEMA}, block long, words array<binary>",
        ).withColumn("copy", F.pmod(F.hash("block"), F.lit(n_replicas)))
        replicas = self.ngrams.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        lookup_results = (
            requests.groupBy("shard", "length", "copy")
            .cogroup(replicas.groupBy("shard", "length", "copy"))
            .applyInArrow(
                _lookup_ngrams,
                f"{_SHARD_KEY_SCHEMA}, block long, counts binary, backoffs binary",
            )
        )
        scores = (
            blocks.groupBy("block")
            .cogroup(lookup_results.groupBy("block"))
            .applyInArrow(
                lambda block, results: shards_bc.value.evaluate(block, results),
                _SCORES_SCHEMA,
            )
        )
        return scores.withColumn(
            "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
        )


def _count_ngrams(blocks: DataFrame, shards: "_Shards") -> DataFrame:
    shards_bc = blocks.sparkSession.sparkContext.broadcast(shards)
    schema = f"{_SHARD_KEY_SCHEMA}, words array<binary>, counts binary"
    partial = blocks.mapInArrow(lambda batches: shards_bc.value.count(batches), schema)
    merged = partial.groupBy("shard", "length").applyInArrow(
        _merge_counts, f"{schema}, seen array<long>"
    )
    return checkpoint(merged, "zstd")


def _compute_discounts(ngram_counts: DataFrame, order: int) -> list[list[float]]:
    totals = (F.sum(F.col("seen")[i]) for i in range(DISCOUNT_THRESHOLD + 1))
    count_freqs = {
        length: freqs
        for length, *freqs in ngram_counts.groupBy("length").agg(*totals).collect()
    }
    return [
        good_turing_discounts(count_freqs.get(length, ()))
        for length in range(1, order + 1)
    ]


def _add_backoff_weights(ngram_counts: DataFrame, shards: "_Shards") -> DataFrame:
    """Add backoff weights. Highest-order n-grams are never contexts, so their weights are null."""
    shards_bc = ngram_counts.sparkSession.sparkContext.broadcast(shards)
    context_sums = ngram_counts.groupBy("shard").applyInArrow(
        lambda shard: shards_bc.value.context_sums(shard),
        f"{_SHARD_KEY_SCHEMA}, sender long, words array<binary>, freed binary, shadowed binary",
    )
    is_context = F.col("length") < shards.order
    contexts = ngram_counts.where(is_context).toDF(*ngram_counts.columns)
    weighted = (
        contexts.groupBy("shard")
        .cogroup(context_sums.groupBy("shard"))
        .applyInArrow(
            lambda shard, partial_sums: shards_bc.value.backoffs(shard, partial_sums),
            f"{_SHARD_KEY_SCHEMA}, words array<binary>, counts binary, backoffs binary",
        )
    )
    highest_order = ngram_counts.where(~is_context).drop("seen")
    return checkpoint(weighted).unionByName(highest_order, allowMissingColumns=True)


def _filter_by_length(table: pa.Table, length: int) -> pa.Table:
    return table.filter(pc.equal(table["length"], length))


def _unpack_ngrams(table: pa.Table, length: int) -> tuple[Keys, np.ndarray]:
    table = _filter_by_length(table, length)
    return (
        cells.unpack_keys(table["words"], length)[0],
        cells.unpack(table["counts"])[0],
    )


def _merge_counts(key: tuple, partial: pa.Table) -> pa.Table:
    shard, length = (part.as_py() for part in key)
    ngrams, partial_counts = _unpack_ngrams(partial, length)
    ngrams, inverse = cells.distinct(ngrams)
    counts = np.zeros(len(ngrams[0]), np.int64)
    np.add.at(counts, inverse, partial_counts)
    count_freqs = [
        int((counts == count).sum()) for count in range(1, DISCOUNT_THRESHOLD + 2)
    ]
    return cell_table(
        shard=shard,
        length=length,
        words=cells.pack_keys(ngrams, np.array([0, len(counts)])),
        counts=cells.pack(counts),
        seen=pa.array([count_freqs]),
    )


def _lookup_ngrams(key: tuple, asked: pa.Table, shard: pa.Table) -> pa.Table:
    length = key[1].as_py()
    lookup_keys, offsets = cells.unpack_keys(asked["words"], length)
    ngrams, counts = _unpack_ngrams(shard, length)
    indices = cells.find(lookup_keys, ngrams)
    weights = np.zeros(len(counts) + 1)
    if not shard["backoffs"].null_count:
        weights[:-1] = cells.unpack_floats(shard["backoffs"])
    return (
        asked.select(["shard", "length", "block"])
        .append_column("counts", cells.pack(np.append(counts, 0)[indices], offsets))
        .append_column("backoffs", cells.pack(weights[indices], offsets))
    )


@dataclass
class _Shards:
    """Broadcast state that tasks use to partition, discount and score n-grams."""

    frequencies: Frequencies
    order: int
    shard_tokens: int
    discounts: Sequence[Sequence[float]] = ()

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield partial n-gram counts for each block's training documents, grouped by shard."""
        for block in iter_blocks(batches):
            tokens, offsets = unpack_tokens(block)
            train_mask = listed(block, "learned").to_numpy(zero_copy_only=False)
            for _, sharded in self._ngrams_in(tokens, offsets, train_mask):
                counts = cells.pack(np.bincount(sharded.which), sharded.bounds)
                yield from self._addressed(sharded, counts=counts).to_batches()

    def context_sums(self, shard: pa.Table) -> pa.Table:
        """Compute this shard's two partial sums over the words seen after each context.

        `freed` is the count mass removed by discounting. `shadowed` is the discounted count of the
        same words in the lower-order context, which is excluded because they never back off.
        """
        parts = []
        source_shard = shard["shard"][0].as_py()
        for length in range(2, max(self.order, 2) + 1):
            ngrams, counts = _unpack_ngrams(shard, length)
            freed_mass = counts - self._discounted(length, counts)
            excluded_mass = self._discounted(
                length - 1, self._shorter_counts(shard, ngrams)
            )
            sharded = self._deal(ngrams[:-1])
            sums = {
                name: cells.pack(np.bincount(sharded.which, values), sharded.bounds)
                for name, values in {
                    "freed": freed_mass,
                    "shadowed": excluded_mass,
                }.items()
            }
            parts.append(self._addressed(sharded, sender=source_shard, **sums))
        return pa.concat_tables(parts)

    def backoffs(self, shard: pa.Table, partial_sums: pa.Table) -> pa.Table:
        """Return the shard with the log10 backoff weights that normalise each of its contexts."""
        packed = []
        for length in shard["length"].to_pylist():
            ngrams, counts = _unpack_ngrams(shard, length)
            # Sum in a fixed order so that task retries give identical floating-point results.
            parts = _filter_by_length(partial_sums, length).sort_by("sender")
            indices = cells.find(cells.unpack_keys(parts["words"], length)[0], ngrams)
            freed_mass, excluded_mass = (
                np.bincount(indices, cells.unpack_floats(parts[name]), len(counts))
                for name in ("freed", "shadowed")
            )
            weights = (freed_mass / counts) / (
                1 - excluded_mass / self._shorter_counts(shard, ngrams)
            )
            packed.append(cells.pack(np.log10(np.where(freed_mass > 0, weights, 1.0))))
        return shard.drop_columns("seen").append_column(
            "backoffs", pa.concat_arrays(packed)
        )

    def ask(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield per-shard lookup requests for each block's distinct in-vocabulary n-grams."""
        for block in iter_blocks(batches):
            for _, sharded in self._ngrams_in(*unpack_tokens(block)):
                requests = self._addressed(sharded, block=block["block"][0].as_py())
                yield from requests.select(
                    ["shard", "length", "block", "words"]
                ).to_batches()

    def evaluate(self, block: pa.Table, lookup_results: pa.Table) -> pa.Table:
        """Score a block's documents using the n-gram lookup results from the shards."""
        tokens, offsets = unpack_tokens(block)
        train_tokens = self.frequencies.n_tokens
        vocab_size = self.frequencies.n_words
        # Indexed by n-gram length, then end position. The empty n-gram precedes every token.
        counts = [np.full(len(tokens), train_tokens)]
        backoffs = [np.zeros(len(tokens))]
        for ends, sharded in self._ngrams_in(tokens, offsets):
            results = _filter_by_length(lookup_results, len(sharded.keys)).sort_by(
                "shard"
            )
            counts.append(np.zeros(len(tokens), np.int64))
            backoffs.append(np.zeros(len(tokens)))
            counts[-1][ends] = cells.unpack(results["counts"])[0][sharded.which]
            backoffs[-1][ends] = cells.unpack_floats(results["backoffs"])[sharded.which]

        def compute_log_probs(length: int, positions: np.ndarray) -> np.ndarray:
            if length == 0:
                return np.full(len(positions), np.log10(self._unknown_word()))
            seen = counts[length][positions] > 0
            log_probs = np.empty(len(positions))
            hits, misses = positions[seen], positions[~seen]
            discounted_counts = self._discounted(length, counts[length][hits])
            log_probs[seen] = np.log10(discounted_counts / counts[length - 1][hits - 1])
            log_probs[~seen] = backoffs[length - 1][misses - 1] + compute_log_probs(
                length - 1, misses
            )
            return log_probs

        baseline_log_probs = np.log10((counts[1] + 1) / (train_tokens + vocab_size + 1))
        return cell_table(
            doc_id=listed(block, "doc_ids"),
            held_out=pc.invert(listed(block, "learned")),
            n_tokens=np.diff(offsets),
            n_known=row_sums(tokens != UNKNOWN_TOKEN_ID, offsets),
            train_tokens=train_tokens,
            base_score=row_sums(baseline_log_probs, offsets, np.float64),
            score=row_sums(
                compute_log_probs(self.order, np.arange(len(tokens))),
                offsets,
                np.float64,
            ),
        )

    def _ngrams_in(
        self,
        tokens: np.ndarray,
        offsets: np.ndarray,
        doc_mask: np.ndarray | slice = slice(None),
    ) -> Iterator[tuple[np.ndarray, ShardedKeys]]:
        """Yield the end positions and sharded keys of in-vocabulary n-grams for each length.

        Indexing before a block's first token wraps around to its last, which is an end token, so
        the first document gets the same initial context as the others.
        """
        doc_positions = concat_ranges(
            np.zeros(len(offsets) - 1, np.int64), np.diff(offsets)
        )
        ends = concat_ranges(offsets[:-1][doc_mask], np.diff(offsets)[doc_mask])
        for context_length in range(self.order):
            ends = ends[doc_positions[ends] >= context_length - 1]
            ends = ends[tokens[ends - context_length] != UNKNOWN_TOKEN_ID]
            yield ends, self._deal(
                [tokens[ends - lag] for lag in range(context_length, -1, -1)]
            )

    def _deal(self, ngrams: Keys) -> ShardedKeys:
        starts, counts = self.frequencies.extents(ngrams[-2:][0])
        salt = (mix64(ngrams[-1].view(np.uint64)) >> np.uint64(1)).view(
            np.int64
        ) % counts
        return cells.partition_keys(ngrams, (starts + salt) // self.shard_tokens)

    @staticmethod
    def _addressed(sharded: ShardedKeys, **extra_cols: pa.Array | int) -> pa.Table:
        words = cells.pack_keys(sharded.keys, sharded.bounds)
        return cell_table(
            shard=sharded.shards, length=len(sharded.keys), words=words, **extra_cols
        )

    def _shorter_counts(self, shard: pa.Table, ngrams: Keys) -> np.ndarray | int:
        """Return the count of each n-gram's lower-order suffix (without its first word)."""
        if len(ngrams) == 1:
            return self.frequencies.n_tokens
        if len(ngrams) == 2:
            return self.frequencies.extents(ngrams[1])[1]
        lower_order, counts = _unpack_ngrams(shard, len(ngrams) - 1)
        return counts[cells.find(ngrams[1:], lower_order)]

    def _discounted(self, length: int, counts: np.ndarray) -> np.ndarray:
        ratios = np.array(
            [
                0.0,
                *self.discounts[min(length, self.order) - 1],
                1 - RESERVED_PROBABILITY,
            ]
        )
        return counts * ratios[np.minimum(counts, len(ratios) - 1)]

    def _unknown_word(self) -> float:
        counts = self.frequencies.counts
        count_freqs = np.diff(self.frequencies.first_words)
        if not len(counts):
            return 1.0
        freed_mass = ((counts - self._discounted(1, counts)) * count_freqs).sum()
        return (
            freed_mass
            / self.frequencies.n_tokens
            / max(count_freqs[counts == 1].sum(), 1)
        )
