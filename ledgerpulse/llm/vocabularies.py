"""Load public tokenizer files and encode text efficiently at corpus scale.

These tokenizers never merge across the start of a word or a trailing punctuation mark. Texts are
split into chunks at those boundaries, and only chunks missing from the worker's cache are sent to
the tokenizer. The resulting ids match those from encoding the whole text.
"""

import base64
import hashlib
import os
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers

from ledgerpulse.llm.arrays import (
    as_binary,
    sizes_to_offsets,
    byte_lookup_table,
    string_bytes,
)

# Pre-tokenization regex for `.tiktoken` vocabularies, whose files contain only merge ranks.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Cache limits per worker and vocabulary: approximate chunk count and maximum bytes per chunk.
REMEMBERED_CHUNKS = 500_000
MAX_CACHED_CHUNK_BYTES = 40

_CHUNKS_PER_CALL = 512
_IS_LETTER = byte_lookup_table(string.ascii_letters.encode())
_IS_SPACE_OR_NEWLINE = byte_lookup_table(b" \n")
_IS_TRAILING_PUNCTUATION = byte_lookup_table(b".,!#$%&*)")
# Control characters, the space, and the leading bytes of all other Unicode whitespace.
_MAY_START_SPACE = byte_lookup_table(bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]))
# The space, and the last byte of SentencePiece's space marker.
_MAY_END_SPACE = byte_lookup_table(b" \x81")
# Covers every kind of chunk boundary, to check that chunked and whole-text encoding agree.
_PROBE_TEXT = "It's one of the words,  isn't it!\n\nNew York (e.g. No.1) in the  café… a*b 1 2 .\n"


class Tokens(NamedTuple):
    """Concatenated token ids for a batch of texts, with each text's offsets."""

    ids: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """A `.json` (tokenizers), `.tiktoken` or `.model` (SentencePiece) file.

    Every executor must be able to read it at `path`.
    """

    path: str

    @classmethod
    def named(cls, filename: str, folder: str | None = None) -> "Vocabulary":
        """Return the vocabulary for `filename` in `folder`, which defaults to TOKENIZER_DIR."""
        return cls(os.path.join(folder or os.environ["TOKENIZER_DIR"], filename))

    @property
    def version(self) -> str:
        """The file name and a content hash, which changes whenever the token ids could."""
        file = Path(self.path)
        return f"{file.name}@{hashlib.sha256(file.read_bytes()).hexdigest()[:12]}"

    def encode(self, texts: pa.Array) -> Tokens:
        """Encode non-null texts without adding start or end tokens."""
        return _get_encoder(self.path).encode(texts)

    def fallback_ids(self) -> Sequence[int]:
        """Return the byte-fallback token ids used for non-ASCII characters."""
        return _get_encoder(self.path).backend.fallback_ids


class _Backend(NamedTuple):
    encode: Callable[[list[str]], list[list[int]]]
    fallback_ids: Sequence[int]
    # Whether the tokenizer prepends a space to every text, and its reserved single-token strings.
    adds_space: bool = False
    reserved: Sequence[str] = ()


def _load_tokenizers(path: str) -> _Backend:
    # Spark gives each task one core, but the library would start a thread per machine core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    model = tokenizers.Tokenizer.from_file(path)
    model.no_truncation()
    model.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in model.encode_batch_fast(texts, add_special_tokens=False)
        ]

    # Byte-level vocabularies map bytes 0x80 and above to characters in these two ranges.
    high_bytes = [*map(chr, range(0xA1, 0x100)), *map(chr, range(0x122, 0x144))]
    hex_tokens = [f"<0x{byte:02X}>" for byte in range(0x80, 0x100)]
    suffix = getattr(model.model, "end_of_word_suffix", None) or ""
    byte_tokens = (
        hex_tokens if getattr(model.model, "byte_fallback", False) else high_bytes
    )
    ids = {
        model.token_to_id(token + end) for token in byte_tokens for end in ("", suffix)
    } - {None}
    reserved = [token.content for token in model.get_added_tokens_decoder().values()]
    return _Backend(encode, sorted(ids), reserved=reserved)


def _load_tiktoken(path: str) -> _Backend:
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    model = tiktoken.Encoding(
        path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    ids = [ranks[bytes([byte])] for byte in range(0x80, 0x100)]
    return _Backend(lambda texts: list(map(model.encode_ordinary, texts)), ids)


def _load_sentencepiece(path: str) -> _Backend:
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(0x80, 0x100)]
    return _Backend(
        lambda texts: model.encode(texts, num_threads=1), ids, adds_space=True
    )


_LOADERS = {
    ".json": _load_tokenizers,
    ".tiktoken": _load_tiktoken,
    ".model": _load_sentencepiece,
}


@lru_cache(maxsize=2)
def _get_encoder(path: str) -> "_Encoder":
    return _Encoder(_LOADERS[Path(path).suffix](path))


def _find_chunk_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return offsets that split before a word's leading space or newline and trailing punctuation."""
    candidates = 1 + np.flatnonzero(data[1:-1] < ord("0"))
    before = data[candidates - 1]
    current = data[candidates]
    after = data[candidates + 1]
    starts_word = (
        _IS_SPACE_OR_NEWLINE[current]
        & ~_MAY_END_SPACE[before]
        & ~_MAY_START_SPACE[after]
    )
    ends_word = _IS_TRAILING_PUNCTUATION[current] & _IS_LETTER[before]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_bounds] = True
    # A text's trailing whitespace never starts a word, regardless of how the next text begins.
    is_boundary[candidates] |= starts_word & ~is_boundary[candidates + 1] | ends_word
    return np.flatnonzero(is_boundary)


def _pack_tokens(encoded: list[list[int]]) -> Tokens:
    ids = np.fromiter(chain.from_iterable(encoded), "<u4")
    return Tokens(ids, sizes_to_offsets(np.fromiter(map(len, encoded), np.int64)))


class _Encoder:
    """A per-worker caching tokenizer. Encodes whole texts if chunking would change the ids."""

    def __init__(self, backend: _Backend):
        self.backend = backend
        self._chunks = self._ids = pa.array([], pa.binary())
        # A newline prefix on each chunk absorbs the prepended space; its tokens are then dropped.
        self._lead = "\n" if backend.adds_space else ""
        probe = " ".join([_PROBE_TEXT, *backend.reserved])
        prefix_ids, expected_ids = backend.encode([self._lead, probe])
        self._lead_tokens = len(prefix_ids)
        self._may_cut = (
            self._encode_chunks(pa.array([probe])).ids.tolist() == expected_ids
        )

    def encode(self, texts: pa.Array) -> Tokens:
        if self._may_cut:
            return self._encode_chunks(texts)
        return _pack_tokens(self.backend.encode(texts.to_pylist()))

    def _encode_chunks(self, texts: pa.Array) -> Tokens:
        if self.backend.adds_space:
            prefixed = pc.binary_join_element_wise(" ", texts, "")
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        data, text_bounds = string_bytes(texts)
        chunk_bounds = _find_chunk_bounds(data, text_bounds)
        chunks = as_binary(data, chunk_bounds).dictionary_encode()
        ids, id_bounds = string_bytes(
            self._packed_ids(chunks.dictionary).take(chunks.indices)
        )
        return Tokens(
            ids.view("<u4"), id_bounds[np.searchsorted(chunk_bounds, text_bounds)] // 4
        )

    def _packed_ids(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of distinct chunks as bytes, caching new ones for later batches."""
        positions = pc.index_in(self._chunks, chunks)
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(chunks)), hit_indices)
        new_chunks = chunks.take(miss_indices)
        new_ids = self._tokenize(new_chunks)
        all_ids = pa.concat_arrays([self._ids.filter(positions.is_valid()), new_ids])

        # Frequent chunks tend to appear early, so keep the oldest entries when evicting.
        is_full = len(self._chunks) + len(new_chunks) > REMEMBERED_CHUNKS
        retained = slice(REMEMBERED_CHUNKS * 3 // 4 if is_full else None)
        is_cacheable = pc.less_equal(
            pc.binary_length(new_chunks), MAX_CACHED_CHUNK_BYTES
        )
        self._chunks = pa.concat_arrays(
            [self._chunks[retained], new_chunks.filter(is_cacheable)]
        )
        self._ids = pa.concat_arrays(
            [self._ids[retained], new_ids.filter(is_cacheable)]
        )
        return all_ids.take(np.argsort(np.append(hit_indices, miss_indices)))

    def _tokenize(self, chunks: pa.Array) -> pa.Array:
        texts = (
            self._lead + chunk.decode()
            for chunk in chunks.to_numpy(zero_copy_only=False)
        )
        packed = [pa.array([], pa.binary())]
        while batch := list(islice(texts, _CHUNKS_PER_CALL)):
            encoded = [ids[self._lead_tokens :] for ids in self.backend.encode(batch)]
            packed.append(as_binary(*_pack_tokens(encoded)))
        return pa.concat_arrays(packed)
