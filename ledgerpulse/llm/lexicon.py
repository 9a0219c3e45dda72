"""Encode a corpus as blocks of token IDs, with a vocabulary that need not fit on one machine."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerpulse.llm.arrays import (
    as_binary,
    as_lists,
    sizes_to_offsets,
    run_start_mask,
    string_bytes,
)
from ledgerpulse.llm.cells import cell_table, pack, unpack
from ledgerpulse.llm.runtime import checkpoint, ship_library, iter_text_slices
from ledgerpulse.llm.words import Words
from ledgerpulse.operators.ranking import number_rows

# Approximate number of tokens, words or n-grams a task holds in memory at once.
BLOCK_TOKENS = 1_500_000
UNKNOWN_TOKEN_ID = -1

_END_OF_TEXT = 0
_DOCUMENT_COLUMNS = ("doc_ids", "learned", "sizes")
_DOCUMENTS_SCHEMA = "doc_ids array<long>, learned array<boolean>, sizes array<long>"


class Frequencies(NamedTuple):
    """Run-length encoded word counts, ordered by word ID. Word 0 is the most frequent.

    For N tokens the distinct counts sum to at most N, so there are fewer than sqrt(2N) runs.
    """

    counts: np.ndarray
    first_words: np.ndarray
    tokens_before: np.ndarray

    @classmethod
    def of(cls, vocabulary: DataFrame) -> "Frequencies":
        runs = vocabulary.groupBy("count").agg(F.count("*").alias("words")).toArrow()
        counts, run_lengths = (
            column.to_numpy() for column in runs.sort_by([("count", "descending")])
        )
        return cls(
            counts,
            sizes_to_offsets(run_lengths),
            sizes_to_offsets(counts * run_lengths),
        )

    @property
    def n_tokens(self) -> int:
        return int(self.tokens_before[-1])

    @property
    def n_words(self) -> int:
        return int(self.first_words[-1])

    def extents(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's start offset and count when all tokens are sorted by word ID."""
        runs = np.searchsorted(self.first_words, word_ids, "right") - 1
        counts = self.counts[runs]
        return (
            self.tokens_before[runs] + (word_ids - self.first_words[runs]) * counts,
            counts,
        )


class TokenBlocks:
    """Tokenised documents, stored in blocks of about `block_tokens` tokens.

    Each text becomes its ASCII-lowercased words followed by an end-of-text token, so a null or
    empty text yields only that token. Words are identified by a 64-bit hash. Every row is treated
    as a document, even with a null or duplicate `doc_id`, and is used for training where the
    `learned` condition is true.
    """

    def __init__(
        self,
        docs: DataFrame,
        learned: Column | bool = True,
        block_tokens: int = BLOCK_TOKENS,
    ):
        ship_library(docs.sparkSession)
        self.block_tokens = block_tokens
        is_training = F.lit(learned).eqNullSafe(True).alias("learned")
        blocks = docs.select(
            F.col("doc_id").cast("long"), is_training, "text"
        ).mapInArrow(
            lambda batches: _split_into_blocks(batches, block_tokens),
            f"{_DOCUMENTS_SCHEMA}, words array<long>, counts array<long>, tokens binary, "
            "n_words long, n_tokens long",
        )
        self.blocks = checkpoint(
            blocks.withColumn("block", F.monotonically_increasing_id()), "zstd"
        )
        totals = self.blocks.agg(F.sum("n_words"), F.sum("n_tokens")).first()
        self._listed_words, self.n_tokens = (total or 0 for total in totals)

    def vocabulary(self) -> DataFrame:
        """Return each training `word` with its `count` and ID (`number`); 0 is the most frequent."""
        block_counts = self.blocks.select(
            F.inline(F.arrays_zip("words", "counts"))
        ).where("counts > 0")
        counts = block_counts.groupBy(F.col("words").alias("word")).agg(
            F.sum("counts").alias("count")
        )
        ranked = number_rows(checkpoint(counts), [F.desc("count"), "word"], "number")
        return ranked.withColumn("number", F.col("number") - 1)

    def numbered(self, vocabulary: DataFrame, vocab_size: int) -> DataFrame:
        """Return the blocks with tokens mapped to vocabulary IDs; see `unpack_tokens`.

        Each block looks up each distinct word once, so frequent words do not become hot keys.
        """
        n_partitions = 1 + (self._listed_words + vocab_size) // self.block_tokens
        requests = self.blocks.select("block", "words").mapInArrow(
            lambda batches: _build_id_requests(batches, n_partitions),
            "part long, block long, words binary",
        )
        lookup = vocabulary.select(
            F.pmod("word", F.lit(n_partitions)).alias("part"), "word", "number"
        )
        responses = (
            requests.groupBy("part")
            .cogroup(lookup.groupBy("part"))
            .applyInArrow(_lookup_token_ids, "part long, block long, numbers binary")
        )
        remapped = (
            self.blocks.drop("counts")
            .groupBy("block")
            .cogroup(responses.groupBy("block"))
            .applyInArrow(
                lambda block, block_responses: _remap_token_ids(
                    block, block_responses, n_partitions
                ),
                f"block long, {_DOCUMENTS_SCHEMA}, tokens binary",
            )
        )
        return checkpoint(remapped, "zstd")


def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield each row as a single-row table."""
    for batch in batches:
        for row in range(batch.num_rows):
            yield pa.Table.from_batches([batch.slice(row, 1)])


def listed(block: pa.Table, column: str) -> pa.Array:
    """Return the elements of a block's array column."""
    return block[column][0].values


def unpack_tokens(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a `numbered` block's token IDs (may include `UNKNOWN_TOKEN_ID`) and document offsets."""
    return unpack(block["tokens"])[0] + UNKNOWN_TOKEN_ID, sizes_to_offsets(
        listed(block, "sizes").to_numpy()
    )


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], block_tokens: int
) -> Iterator[pa.RecordBatch]:
    documents, tokens = [], []
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"]):
            words = Words(pc.ascii_lower(texts))
            tokens.append(
                np.insert(words.hashes.view(np.int64), words.bounds[1:], _END_OF_TEXT)
            )
            metadata = [batch["doc_id"][rows], batch["learned"][rows], words.counts + 1]
            documents.append(pa.table(metadata, _DOCUMENT_COLUMNS))
            if sum(map(len, tokens)) >= block_tokens:
                yield _encode_block(pa.concat_tables(documents), np.concatenate(tokens))
                documents, tokens = [], []
    if tokens:
        yield _encode_block(pa.concat_tables(documents), np.concatenate(tokens))


def _encode_block(documents: pa.Table, tokens: np.ndarray) -> pa.RecordBatch:
    """Dictionary-encode tokens against a block-local vocabulary sorted by descending frequency."""
    encoded = pa.array(tokens).dictionary_encode()
    words = encoded.dictionary.to_numpy()
    indices = encoded.indices.to_numpy()
    is_training = np.repeat(
        documents["learned"].to_numpy(), documents["sizes"].to_numpy()
    )
    by_frequency = np.argsort(-np.bincount(indices))
    ranks = np.empty(len(words), np.int64)
    ranks[by_frequency] = np.arange(len(words))
    arrays = {name: documents[name].combine_chunks() for name in _DOCUMENT_COLUMNS} | {
        "words": words[by_frequency],
        "counts": np.bincount(indices[is_training], minlength=len(words))[by_frequency],
    }
    columns = {
        name: as_lists(values, [0, len(values)]) for name, values in arrays.items()
    }
    sizes = {"n_words": [len(words)], "n_tokens": [len(tokens)]}
    return pa.record_batch(columns | {"tokens": pack(ranks[indices])} | sizes)


def _sort_words_by_partition(
    block: pa.Table, n_partitions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's words sorted by vocabulary partition, and their original indices."""
    words = listed(block, "words").to_numpy()
    order = np.argsort(words % n_partitions, kind="stable")
    return words[order], order


def _build_id_requests(
    batches: Iterator[pa.RecordBatch], n_partitions: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        words, _ = _sort_words_by_partition(block, n_partitions)
        starts = np.flatnonzero(run_start_mask(words % n_partitions))
        yield from cell_table(
            part=words[starts] % n_partitions,
            block=block["block"][0].as_py(),
            words=as_binary(words, np.append(starts, len(words))),
        ).to_batches()


def _lookup_token_ids(asked: pa.Table, known: pa.Table) -> pa.Table:
    data, offsets = string_bytes(asked["words"].combine_chunks().cast(pa.binary()))
    words = np.frombuffer(data.tobytes(), np.int64)
    indices = pc.index_in(words, known["word"].combine_chunks())
    token_ids = known["number"].take(indices).fill_null(UNKNOWN_TOKEN_ID).to_numpy()
    packed = pack(token_ids - UNKNOWN_TOKEN_ID, offsets // words.itemsize)
    return asked.select(["part", "block"]).append_column("numbers", packed)


def _remap_token_ids(
    block: pa.Table, responses: pa.Table, n_partitions: int
) -> pa.Table:
    _, order = _sort_words_by_partition(block, n_partitions)
    local_to_global = np.empty(len(order), np.int64)
    local_to_global[order] = unpack(responses.sort_by("part")["numbers"])[0]
    tokens = pack(local_to_global[unpack(block["tokens"])[0]])
    return block.select(["block", *_DOCUMENT_COLUMNS]).append_column("tokens", tokens)
