"""Batch text metrics used by the quality rules: repetition, script and token fertility."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerpulse.llm.arrays import sizes_to_offsets, byte_lookup_table, interval_mask, offsets_to_row_indices, row_sums, run_start_mask
from ledgerpulse.llm.vocabularies import Tokens, Vocabulary
from ledgerpulse.llm.words import Words

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 3
# Entropy is computed per block of this many tokens, so it does not grow with text length.
ENTROPY_BLOCK_TOKENS = 128

NO_SCRIPT = "Common"
# Maps the first code point of each range of Unicode blocks to the script of its letters.
SCRIPT_BY_RANGE_START = {
    0x0080: NO_SCRIPT,
    0x00C0: "Latin",
    0x02B0: NO_SCRIPT,
    0x0370: "Greek",
    0x0400: "Cyrillic",
    0x0530: "Armenian",
    0x0590: "Hebrew",
    0x0600: "Arabic",
    0x0700: "Other",
    0x0900: "Devanagari",
    0x0980: "Bengali",
    0x0A00: "Indic",
    0x0B80: "Tamil",
    0x0C00: "Indic",
    0x0E00: "Thai",
    0x0E80: "Other",
    0x1E00: "Latin",
    0x1F00: "Greek",
    0x2000: NO_SCRIPT,
    0x3040: "Kana",
    0x3100: "Han",
    0xA000: "Other",
    0xAC00: "Hangul",
    0xD800: NO_SCRIPT,
}

_SCRIPTS = list(dict.fromkeys(SCRIPT_BY_RANGE_START.values()))
_SCRIPT_INDEX_BY_RANGE = np.array([_SCRIPTS.index(script) for script in SCRIPT_BY_RANGE_START.values()])
_IS_SYMBOL = byte_lookup_table(SYMBOLS)


def _count_bytes(words: Words, mask: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), words.text_bounds))


def word_chars(words: Words) -> np.ndarray:
    """Count the code points in each text's words."""
    n_continuation_bytes = _count_bytes(words, words.data & 0xC0 == 0x80)
    return row_sums(words.ends - words.starts, words.bounds) - n_continuation_bytes


def count_symbols(words: Words) -> np.ndarray:
    """Count the `SYMBOLS` characters in each text."""
    return _count_bytes(words, _IS_SYMBOL.take(words.data))


def count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines that duplicate an earlier line in the same text."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    is_non_blank = pc.not_equal(pc.ascii_ltrim_whitespace(lines), "").to_numpy(zero_copy_only=False)
    line_ids = lines.dictionary_encode().indices.to_numpy()
    keys = np.sort((pc.list_parent_indices(lines_by_text).to_numpy() << 32 | line_ids)[is_non_blank])
    return np.bincount(keys[~run_start_mask(keys)] >> 32, minlength=len(texts))


def count_repeated_words(words: Words) -> np.ndarray:
    """Count the words covered by a word trigram that occurs more than once in the same text."""
    starts = words.windows(REPEAT_WINDOW_WORDS)[0]
    keys = (words.gram_hashes(REPEAT_WINDOW_WORDS) + words.text_of.view(np.uint64))[starts]
    order = np.argsort(keys)
    is_duplicate = ~run_start_mask(keys[order])
    starts = starts[order[is_duplicate | np.roll(is_duplicate, -1)]]
    return row_sums(interval_mask(len(words), starts, starts + REPEAT_WINDOW_WORDS), words.bounds)


def detect_dominant_script(words: Words) -> pa.Array:
    """Return the most common script among each text's letters, or `NO_SCRIPT` if it has none."""
    lead_positions = np.flatnonzero(words.data >= 0xC0)
    byte1, byte2, byte3 = (words.data.take(lead_positions + n, mode="clip").astype(int) for n in range(3))
    two_byte_values = (byte1 & 0x1F) << 6 | byte2 & 0x3F
    # Four-byte UTF-8 characters (mostly emoji) decode to values in the final, open-ended range.
    code_points = np.where(byte1 < 0xE0, two_byte_values, two_byte_values << 6 | byte3 & 0x3F)
    script_indices = _SCRIPT_INDEX_BY_RANGE[np.searchsorted(list(SCRIPT_BY_RANGE_START), code_points, "right") - 1]
    text_indices = np.searchsorted(words.text_bounds, lead_positions, "right") - 1
    shape = len(words.counts), len(_SCRIPTS)
    letter_counts = np.bincount(text_indices * shape[1] + script_indices, minlength=np.prod(shape)).reshape(shape)
    is_ascii_letter = (words.data | 0x20) - np.uint8(ord("a")) < 26
    letter_counts[:, _SCRIPTS.index("Latin")] += row_sums(is_ascii_letter, words.text_bounds)
    letter_counts[:, _SCRIPTS.index(NO_SCRIPT)] = 0
    return pa.array(_SCRIPTS).take(letter_counts.argmax(axis=1))


def _compute_entropy_bits(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's total empirical and maximum token entropy in bits, summed over blocks."""
    counts = np.diff(tokens.bounds)
    block_offsets = sizes_to_offsets(-(-counts // ENTROPY_BLOCK_TOKENS))
    block_sizes = np.full(block_offsets[-1], ENTROPY_BLOCK_TOKENS)
    block_sizes[block_offsets[1:][counts > 0] - 1] = (counts[counts > 0] - 1) % ENTROPY_BLOCK_TOKENS + 1
    keys = np.sort(offsets_to_row_indices(sizes_to_offsets(block_sizes)) << 32 | tokens.ids)
    run_starts = np.flatnonzero(run_start_mask(keys))
    frequencies = np.diff(run_starts, append=len(keys))
    possible_counts = np.arange(ENTROPY_BLOCK_TOKENS + 1)
    n_log_n = possible_counts * np.log2(np.maximum(possible_counts, 1))
    max_bits = row_sums(n_log_n[block_sizes], block_offsets, float)
    return max_bits - row_sums(n_log_n[frequencies], np.searchsorted(run_starts, tokens.bounds), float), max_bits


def compute_token_totals(texts: pa.Array, vocabularies: Sequence[Vocabulary]) -> dict[str, np.ndarray]:
    """Sum each text's `tokens`, `fallbacks`, entropy `bits` and `most_bits` across vocabularies."""
    totals = np.zeros((4, len(texts)))
    for vocabulary in vocabularies:
        tokens = vocabulary.encode(texts)
        is_fallback = np.isin(np.arange(tokens.ids.max(initial=0) + 1), vocabulary.fallback_ids())
        fallback_counts = row_sums(is_fallback.take(tokens.ids), tokens.bounds)
        totals += np.diff(tokens.bounds), fallback_counts, *_compute_entropy_bits(tokens)
    return dict(zip(("tokens", "fallbacks", "bits", "most_bits"), totals))
