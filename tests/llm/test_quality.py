import base64
import math
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerpulse.llm.quality import (
    QualityThresholds,
    drop_low_quality,
    evaluate_quality,
)
from ledgerpulse.llm.queries import quality_rules, read_table
from ledgerpulse.llm.vocabularies import Vocabulary
from ledgerpulse.sources.workspace import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    with_clashing_columns,
    words_of,
)
from tests.llm.paragraphs import PARAGRAPHS
from tests.llm.test_words import load_reference_encoder
from tests.support import collect_by_key, physical_plan, collect_records, sample_folder

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)

# Sample prose written for these tests.
ENGLISH_TEXT = """The harbour was quiet when the first boats came in, and only a few gulls followed them.
An old woman who had sold coffee there for thirty years opened her stall, wiped the counter and
looked at the sky. Rain would come by noon, she thought, so the fishermen would want to unload
quickly and be home before the roads turned to mud."""
RUSSIAN_TEXT = """Утром в порту было тихо, и только несколько чаек летели за первыми лодками. Старая
женщина, которая тридцать лет продавала здесь кофе, открыла свой киоск, вытерла прилавок и
посмотрела на небо. К полудню пойдёт дождь, подумала она, поэтому рыбаки захотят быстро разгрузить
улов и вернуться домой, пока дороги не превратились в грязь и лужи."""


def plain_counts(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def test_counts_match_reference(spark):
    generator = TextGenerator(1)
    distinct_words = [f"w{i}" for i in range(50)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c\na b c\n \n \na b c\r\n<#>",
        "a a a a",
        *(" ".join(distinct_words[:count]) for count in (49, 50)),
        *(" ".join(distinct_words[:30] + ["x"] * count) for count in (30, 31)),
        *("".join(generator.choices("aab  \n\n|é", k=300)) for _ in range(20)),
        generator.prose(400_000),
    ]
    actual = collect_by_key(
        evaluate_quality(documents(spark, enumerate(texts))), "doc_id", *COUNT_COLUMNS
    )
    assert actual == dict(enumerate(map(plain_counts, texts)))


def test_token_metrics_match_reference_tokenizer(spark):
    text = f"{ENGLISH_TEXT} ꙮꙮ {RUSSIAN_TEXT}"
    tokenizer_file = "piece_bpe_32k.model"
    ids = load_reference_encoder(tokenizer_file)(text)
    blocks = [ids[start : start + 128] for start in range(0, len(ids), 128)]
    entropy_bits = sum(
        n * math.log2(len(block) / n)
        for block in blocks
        for n in Counter(block).values()
    )
    [row] = collect_records(
        evaluate_quality(
            documents(spark, [(1, text)], 1), [Vocabulary.named(tokenizer_file)]
        )
    )
    assert row["chars_per_token"] == pytest.approx(
        len("".join(text.split())) / len(ids)
    )
    assert row["fallback_share"] == pytest.approx(6 / len(ids))
    max_entropy_bits = sum(len(block) * math.log2(len(block)) for block in blocks)
    assert row["token_entropy"] == pytest.approx(entropy_bits / max_entropy_bits)


def test_thresholds_accept_prose_and_reject_low_quality_text(spark):
    generator = TextGenerator(2)
    # The low-quality samples are deliberately corrupted or random.
    cases = [
        (ENGLISH_TEXT, "en", "Latin", None),
        (ENGLISH_TEXT, None, "Latin", None),
        (RUSSIAN_TEXT, "ru", "Cyrillic", None),
        (RUSSIAN_TEXT, "en", "Cyrillic", None),
        (" | | ".join(ENGLISH_TEXT.split()), "en", "Latin", "token_entropy"),
        (
            base64.encodebytes(generator.randbytes(4000)).decode(),
            "en",
            "Latin",
            "chars_per_token",
        ),
        (ENGLISH_TEXT.replace(",", " ꙮ"), "en", "Latin", "fallback_share"),
        ("spam " * 99, "en", "Latin", "n_repeat_words"),
        (None, "en", "Common", "n_words"),
    ]
    rows = [(doc_id, *case[:2]) for doc_id, case in enumerate(cases)]
    docs = create_small_dataframe(
        spark, rows, "doc_id long, text string, lang string"
    ).coalesce(1)
    actual = collect_by_key(evaluate_quality(docs), "doc_id", "script", "rejected_for")
    assert actual == {doc_id: case[2:] for doc_id, case in enumerate(cases)}
    strict_results = collect_by_key(
        evaluate_quality(docs, bands={"en-Latin": QualityThresholds(6, 7, 1, 0)}),
        "doc_id",
        "kept",
    )
    assert (strict_results[0], strict_results[1]) == (False, True)


def test_per_script_thresholds_separate_prose_from_noise(spark):
    generator, cases = TextGenerator(3), []
    for language, (script, unicode_block, prose) in PARAGRAPHS.items():
        letters = [
            letter
            for letter in map(chr, unicode_block)
            if unicodedata.category(letter)[0] in "LM"
        ]
        sample_letters = [letter for letter in prose if letter in letters][:4]
        # Deliberately generate noise: random letters, repeated characters and mojibake.
        noise_texts = [
            " ".join(
                "".join(generator.choices(letters, k=generator.randint(2, 8)))
                for _ in range(80)
            ),
            " ".join(
                generator.choice(sample_letters) * generator.randint(6, 20)
                for _ in range(80)
            ),
        ]
        cases += [
            (text, language, script, True) for text in (prose, *prose.split("\n"))
        ]
        cases += [(text, language, script, False) for text in noise_texts]
        cases.append((prose.encode().decode("latin-1"), language, "Latin", False))
    rows = [(doc_id, *case[:2]) for doc_id, case in enumerate(cases)]
    docs = create_small_dataframe(
        spark, rows, "doc_id long, text string, lang string"
    ).coalesce(1)
    actual = collect_by_key(
        evaluate_quality(docs, min_words=1), "doc_id", "script", "kept", "base_failed"
    )
    assert actual == {doc_id: (*case[2:], False) for doc_id, case in enumerate(cases)}


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (1, ENGLISH_TEXT),
        (1, ENGLISH_TEXT),
        (1, "short"),
        (None, ENGLISH_TEXT),
        (2, None),
    ]
    docs = with_clashing_columns(documents(spark, rows, 1), "kept", "n_words")
    assert Counter(row["kept"] for row in collect_records(evaluate_quality(docs))) == {
        True: 3,
        False: 2,
    }
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert [row["kept"] for row in collect_records(filtered_df)] == ["kept"] * 3
    assert not collect_records(evaluate_quality(documents(spark, [])))


def test_quality_rules_match_labels_in_single_pass(spark):
    quality_df = quality_rules(spark, sample_folder())
    assert "Exchange" not in physical_plan(quality_df)
    assert physical_plan(quality_df).count("ArrowEvalPython") == 1
    labels_df = read_table(spark, sample_folder(), "labels")
    labelled_df = quality_df.where("n_words >= 50").join(labels_df, "doc_id")
    pass_rates_df = labelled_df.groupBy("quality").agg(
        F.avg(F.col("kept").cast("int")).alias("kept")
    )
    pass_rates = collect_by_key(pass_rates_df, "quality", "kept")
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.1
