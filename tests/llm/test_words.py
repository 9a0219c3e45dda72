import os

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerpulse.llm import runtime, vocabularies
from ledgerpulse.llm.vocabularies import Vocabulary
from ledgerpulse.llm.words import Words
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, words_of

FRAGMENTS = [
    *"  \n\n\t\r\x0b\x1c.,!#)(*'1_éİΣ́̌ \u0085 　中😀▁",
    *(
        "the",
        "The",
        "J",
        "'s",
        "'ll",
        "ing",
        "<|endoftext|>",
        "<s>",
        "long" * 12,
        "eightchr",
    ),
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=6
)
TOKENIZER_FILES = [
    "word_bpe_49k.json",
    "byte_bpe_50k.json",
    "byte_bpe_50k.tiktoken",
    "piece_bpe_32k.model",
]


@given(TEXTS)
@settings(deadline=None)
def test_words_are_split_and_hashed_by_content(texts):
    words = Words(pa.array(["sliced off", *texts])[1:])
    expected = [word.encode() for text in texts for word in words_of(text)]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert words.spellings().to_pylist() == expected
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


def load_reference_encoder(file: str):
    """Return an encode function that calls the tokenizer library directly.

    For a .tiktoken ranks file, load the JSON file of the same name, which has the same vocabulary.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    if file.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path.replace(".tiktoken", ".json"))
    tokenizer.encode_special_tokens = file.endswith(".tiktoken")
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def encode_texts(vocabulary: Vocabulary, texts: list[str]) -> list[list[int]]:
    ids, offsets = vocabulary.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_chunked_encoding_matches_full_text_encoding(file, monkeypatch):
    monkeypatch.setattr(vocabularies, "REMEMBERED_CHUNKS", 600)
    vocabulary = Vocabulary.named(file)
    reference_encode = load_reference_encoder(file)

    @given(TEXTS)
    @settings(deadline=None, max_examples=300)
    def assert_matches_reference(texts):
        assert encode_texts(vocabulary, texts) == list(map(reference_encode, texts))

    assert_matches_reference()
    texts = [*EDGE_CASE_TEXTS[1:], "\n\n", ".", TextGenerator(1).prose(5000)]
    assert encode_texts(vocabulary, texts) == list(map(reference_encode, texts))


def test_skips_chunking_when_tokenizer_merges_across_words(tmp_path):
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0, "of the": 1}, unk_token="?")
    )
    tokenizer.save(str(tmp_path / "phrases.json"))
    assert encode_texts(
        Vocabulary.named("phrases.json", str(tmp_path)), ["of the", "of"]
    ) == [[1], [0]]


def test_slices_include_each_text_once_regardless_of_length(monkeypatch):
    monkeypatch.setattr(runtime, "SLICE_BYTES", 10)
    slices = [
        text_slice.to_pylist()
        for _, text_slice in runtime.iter_text_slices(pa.array(EDGE_CASE_TEXTS))
    ]
    assert sum(slices, []) == [text or "" for text in EDGE_CASE_TEXTS]
    assert list(map(len, slices)) == [4, 1, 1]
