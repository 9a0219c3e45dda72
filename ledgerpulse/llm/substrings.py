"""Exact substring deduplication: remove repeats of earlier passages using an FM-index per shard.

Querying every shard with every document would take quadratic time, so passages are partitioned by
content. Each word window has an anchor, the minimum hash of its short n-grams, so identical windows
have the same anchor. Consecutive windows with the same anchor form a passage, which is routed to
that anchor's shard unless the anchor occurs only once. Each shard indexes its passages, queries all
of them by backward search, and reports the intervals whose earlier matches reach the threshold.

Hot (skewed) anchors are salted across multiple shards. Their windows with no earlier match in the
same shard are repartitioned by full window text and compared in a second pass. Hashes are used only
for routing; words are compared exactly.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerpulse.llm.arrays import (
    as_binary,
    as_lists,
    as_structs,
    sizes_to_offsets,
    interval_mask,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    run_start_mask,
)
from ledgerpulse.llm.fm_index import SEPARATOR, FmIndex
from ledgerpulse.llm.runtime import (
    attach,
    document_key,
    salted_join,
    apply_text_udf,
    checkpoint,
    checkpoint_and_count,
    flatten_struct,
)
from ledgerpulse.llm.words import Words
from ledgerpulse.operators.skew import get_shuffle_partitions

PASSAGES_PER_SHARD = 8192
# An anchor with more passages than this is treated as a hot key and salted.
CROWD = 512
# Longer runs of windows with the same anchor (e.g. one repeated word) become multiple passages.
WINDOWS_PER_PASSAGE = 64

_ANCHORED_PASSAGES_SCHEMA = (
    "array<struct<anchor long, first int, size short, weight byte>>"
)
_EXTRACTED_PASSAGES_SCHEMA = (
    "array<struct<route long, crowded boolean, first int, passage binary>>"
)
_SEARCH_RESULT_SCHEMA = (
    "key struct<id long, variant int>, first int, size int, passage binary"
)
_CLEANED_TEXT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start long, end long>>"


def remove_repeated_passages(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """Remove from `text` every window of `window_words` words that has an earlier occurrence.

    An earlier occurrence starts in a document with a smaller `doc_id`, or earlier in the same
    document. Windows are matched against the original input. Each span is removed along with its
    trailing whitespace; all other text is unchanged. Adds `n_words`, `n_removed` and `removed`,
    which lists the removed spans as zero-based `[start, end)` word ranges.

    Null text becomes an empty string, and null ids sort last. Ties on id are broken by a hash of
    the text. Duplicate rows are treated as one document, so all get the same result. Existing
    columns with the same names are overwritten. Empty input produces empty output.
    """
    repeats_df = find_repeated_intervals(docs, window_words)
    intervals_df = repeats_df.groupBy("key").agg(
        F.collect_set(F.struct("first", "size")).alias("all")
    )
    joined_df, intervals_col = attach(docs, intervals_df, "all")
    return flatten_struct(
        joined_df,
        apply_text_udf(_remove_intervals, _CLEANED_TEXT_SCHEMA, "text", intervals_col),
    ).drop(intervals_col)


def find_repeated_intervals(docs: DataFrame, window_words: int) -> DataFrame:
    """Return intervals that repeat earlier text, as document `key`, `first` word index and `size`.

    Intervals may overlap.
    """
    if not 1 <= window_words <= 10_000:
        raise ValueError("a window must have from 1 to 10,000 words")
    texts = docs.select(document_key().alias("key"), "text")
    candidates_df, n_candidates = checkpoint_and_count(
        _find_candidate_passages(texts, window_words), F.size("wanted")
    )
    extracted_df = texts.join(candidates_df, "key").withColumn(
        "all",
        apply_text_udf(_extract_passages, _EXTRACTED_PASSAGES_SCHEMA, "text", "wanted"),
    )
    results_df, n_unresolved = _search_shards(
        extracted_df.select("key", F.inline("all")), n_candidates, window_words
    )

    repeats_df = results_df.where(F.col("passage").isNull())
    if n_unresolved:
        unresolved_df = results_df.where(F.col("passage").isNotNull()).drop("size")
        rerouted_df = unresolved_df.withColumns(
            {"route": F.xxhash64("passage"), "crowded": F.lit(False)}
        )
        repeats_df = repeats_df.union(
            _search_shards(rerouted_df, n_unresolved, window_words)[0]
        )
    return repeats_df.drop("passage")


def _find_candidate_passages(texts: DataFrame, window_words: int) -> DataFrame:
    """Collect each document's passages with a non-unique anchor, along with their shard `route`."""
    anchored = apply_text_udf(
        partial(_compute_anchors, window_words), _ANCHORED_PASSAGES_SCHEMA, "text"
    ).alias("all")
    passages_df = checkpoint(
        texts.select("key", anchored).select("key", F.inline("all"))
    )
    counts_df = (
        passages_df.groupBy("anchor")
        .agg(F.sum("weight").alias("count"))
        .where("count > 1")
    )

    is_hot = F.col("count") > CROWD
    # Using sqrt(count) salts limits a hot anchor to about sqrt(count) per shard in both passes.
    salt = F.when(is_hot, F.pmod(F.xxhash64("key", "first"), F.ceil(F.sqrt("count"))))
    route = F.hash("anchor", salt).alias("route")
    candidate = F.struct(route, is_hot.alias("crowded"), "first", "size")
    candidates_df = salted_join(passages_df, checkpoint(counts_df), "anchor")
    return candidates_df.groupBy("key").agg(F.collect_set(candidate).alias("wanted"))


def _search_shards(
    passages_df: DataFrame, size: int, window_words: int
) -> tuple[DataFrame, int]:
    """Search every shard and return the results with the number of unresolved windows."""
    n_shards = max(4 * get_shuffle_partitions(passages_df), size // PASSAGES_PER_SHARD)
    by_shard = passages_df.withColumn(
        "route", F.pmod("route", F.lit(n_shards))
    ).groupBy("route")
    results_df = by_shard.applyInArrow(
        lambda shard: search_shard(shard, window_words), _SEARCH_RESULT_SCHEMA
    )
    return checkpoint_and_count(results_df, F.col("passage").isNotNull())


def _compute_anchors(window_words: int, texts: pa.Array) -> pa.Array:
    words = Words(texts)
    ngram_words = max(1, 2 * window_words // 5)
    ngram_hashes = words.gram_hashes(ngram_words).view(np.int64)
    # Find each window's leftmost minimum hash with a sliding minimum that doubles in width.
    minima = ngram_hashes >> 32 << 32 | np.arange(len(words))
    width = 1
    while step := min(width, window_words - ngram_words + 1 - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    window_starts, offsets = words.windows(window_words)
    anchor_positions = minima[window_starts] & 0xFFFFFFFF

    is_start = run_start_mask(
        ngram_hashes[anchor_positions], words.text_of[window_starts]
    )
    run_starts = np.flatnonzero(is_start)
    n_splits = (
        np.diff(run_starts, append=len(window_starts)) - 1
    ) // WINDOWS_PER_PASSAGE
    split_offsets = (
        concat_ranges(np.ones_like(n_splits), n_splits) * WINDOWS_PER_PASSAGE
    )
    is_start[np.repeat(run_starts, n_splits) + split_offsets] = True
    starts = np.flatnonzero(is_start)
    n_windows = np.diff(starts, append=len(window_starts))
    passages = as_structs(
        anchor=ngram_hashes[anchor_positions[starts]],
        first=window_starts[starts]
        - words.bounds[words.text_of[window_starts[starts]]],
        size=n_windows + (window_words - 1),
        # Count a passage twice if it contains its anchor twice, since it may repeat itself.
        weight=1
        + (anchor_positions[starts] != anchor_positions[starts + n_windows - 1]),
    )
    return as_lists(passages, np.searchsorted(starts, offsets))


def _to_batch_intervals(
    words: Words, interval_lists: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Convert per-text intervals to `[start, end)` word indices within the batch."""
    intervals = interval_lists.flatten()
    text_indices = offsets_to_row_indices(
        sizes_to_offsets(pc.list_value_length(interval_lists).fill_null(0).to_numpy())
    )
    starts = words.bounds[text_indices] + intervals.field("first").to_numpy()
    return starts, starts + intervals.field("size").to_numpy()


def _extract_span_bytes(
    words: Words, starts: np.ndarray, ends: np.ndarray
) -> list[bytes]:
    data = words.data.tobytes()
    spans = zip(words.starts[starts].tolist(), words.ends[ends - 1].tolist())
    return [data[start:end] for start, end in spans]


def _extract_passages(texts: pa.Array, wanted: pa.Array) -> pa.Array:
    words, passages = Words(texts), wanted.flatten()
    extracted = as_structs(
        **{name: passages.field(name) for name in ("route", "crowded", "first")},
        passage=pa.array(
            _extract_span_bytes(words, *_to_batch_intervals(words, wanted)), pa.binary()
        ),
    )
    return as_lists(
        extracted, sizes_to_offsets(pc.list_value_length(wanted).to_numpy())
    )


def search_shard(shard: pa.Table, window_words: int) -> pa.Table:
    """Return a shard's repeated intervals, plus unresolved windows with their text in `passage`."""
    keys = shard["key"].combine_chunks()
    word_offsets = shard["first"].to_numpy()
    ids = keys.field("id").to_numpy()
    variants = keys.field("variant").to_numpy()
    order = np.lexsort((variants, ids))
    positions = word_offsets.astype(np.int64)
    positions[order] += np.cumsum(run_start_mask(ids[order], variants[order])) << 32

    # Deduplicate passages before indexing, keeping the earliest position of each.
    passages = shard["passage"].combine_chunks().cast(pa.binary()).dictionary_encode()
    words = Words(passages.dictionary)
    passage_ids = passages.indices.to_numpy()
    earliest_positions = np.full(len(passages.dictionary), positions.max())
    np.minimum.at(earliest_positions, passage_ids, positions)
    word_ids = words.spellings().dictionary_encode().indices.to_numpy() + 1
    symbols = np.insert(word_ids, words.bounds[1:], SEPARATOR)
    index = FmIndex(symbols, concat_ranges(earliest_positions, words.counts + 1))

    # One backward search from a passage's end resolves every window inside the matched suffix.
    # The remaining windows are searched individually.
    starts = words.bounds[passage_ids] + passage_ids
    sizes = words.counts[passage_ids]
    suffix_matches = index.matching_statistics(
        symbols, starts + sizes, positions + sizes
    )
    n_remaining = sizes - np.maximum(suffix_matches, window_words)
    rows, ends = offsets_to_row_indices(sizes_to_offsets(n_remaining)), concat_ranges(
        np.full_like(sizes, window_words), n_remaining
    )
    window_matches = index.matching_statistics(
        symbols, starts[rows] + ends, positions[rows] + ends
    )
    rows, ends = np.append(np.arange(len(sizes)), rows), np.append(sizes, ends)
    match_lengths = np.append(suffix_matches, window_matches)

    def build_result(
        selected: np.ndarray, size: np.ndarray, passage_texts: list
    ) -> pa.Table:
        columns = {
            "key": as_structs(id=ids[rows[selected]], variant=variants[rows[selected]]),
            "first": pa.array(
                word_offsets[rows[selected]] + ends[selected] - size, pa.int32()
            ),
            "size": pa.array(size, pa.int32()),
            "passage": pa.array(passage_texts, shard["passage"].type),
        }
        return pa.table(columns)

    repeated = np.flatnonzero(match_lengths >= window_words)
    unresolved = np.flatnonzero(
        (match_lengths < window_words) & shard["crowded"].to_numpy()[rows]
    )
    window_ends = words.bounds[passage_ids[rows[unresolved]]] + ends[unresolved]
    window_texts = [
        b" ".join(text.split())
        for text in _extract_span_bytes(words, window_ends - window_words, window_ends)
    ]
    return pa.concat_tables(
        [
            build_result(repeated, match_lengths[repeated], [None] * len(repeated)),
            build_result(
                unresolved, np.full(len(unresolved), window_words), window_texts
            ),
        ]
    )


def _remove_intervals(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    words = Words(texts)
    is_removed = interval_mask(len(words), *_to_batch_intervals(words, repeats))
    run_offsets = np.append(
        np.flatnonzero(run_start_mask(is_removed, words.text_of)), len(words)
    )
    starts = run_offsets[:-1][is_removed[run_offsets[:-1]]]
    ends = run_offsets[1:][is_removed[run_offsets[:-1]]]
    text_indices = words.text_of[starts]
    offsets = np.searchsorted(starts, words.bounds)

    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends],
        words.text_bounds[text_indices + 1],
    )
    segment_sizes = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(),
        prepend=0,
        append=len(words.data),
    )
    cleaned_bytes = words.data[
        np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)
    ]
    cleaned_offsets = words.text_bounds - sizes_to_offsets(
        row_sums(byte_ends - byte_starts, offsets)
    )
    removed_spans = as_structs(
        start=starts - words.bounds[text_indices], end=ends - words.bounds[text_indices]
    )
    return as_structs(
        text=as_binary(cleaned_bytes, cleaned_offsets).view(pa.string()),
        n_words=words.counts,
        n_removed=row_sums(ends - starts, offsets),
        removed=as_lists(removed_spans, offsets),
    )
