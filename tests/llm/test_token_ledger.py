from collections import defaultdict

import numpy as np
import pytest

from ledgerpulse.llm.queries import COUNTING_VOCABULARIES, read_table, token_counts
from ledgerpulse.llm.token_ledger import TokenizerMismatchError, TokenLedger
from ledgerpulse.llm.vocabularies import Vocabulary
from ledgerpulse.sources.workspace import create_small_dataframe
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, with_clashing_columns
from tests.llm.test_words import load_reference_encoder
from tests.support import SimulatedCrash, sample_folder

SCHEMA = "doc_id long, text string, lang string, source string"


def reference_totals(rows: list[tuple], tokenizer_files: tuple[str, ...]) -> dict:
    totals = defaultdict(lambda: np.zeros(3, int))
    for file in tokenizer_files:
        encode = load_reference_encoder(file)
        version = Vocabulary.named(file).version
        for _, text, lang, source in set(rows):
            text = text or ""
            totals[source, lang, version] += 1, len(text.encode()), len(encode(text))
    return {group: tuple(sums) for group, sums in totals.items()}


def collect_totals_by_group(totals_df) -> dict:
    return {tuple(row[:3]): tuple(row[3:]) for row in totals_df.collect()}


def test_totals_match_full_recount_after_changes_replays_and_crash(
    spark, tmp_path, crash_before_commit
):
    def open_ledger(
        tokenizer_files: tuple[str, ...] = COUNTING_VOCABULARIES[:1],
    ) -> TokenLedger:
        return TokenLedger(
            spark, str(tmp_path), [Vocabulary.named(file) for file in tokenizer_files]
        )

    def make_docs(rows: list[tuple]):
        docs = create_small_dataframe(spark, rows, SCHEMA).coalesce(2)
        return with_clashing_columns(docs, "sign", "batch", "document", "n_tokens")

    open_ledger().sync(0, make_docs([]))
    assert not collect_totals_by_group(open_ledger().totals())

    edge_case_rows = [
        (doc_id, text, "en", "web") for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    retained_rows = [
        *edge_case_rows,
        *edge_case_rows[3:],
        (8, TextGenerator(11).prose(400_000), None, None),
    ]
    deletes = [
        (None, "no id", "fr", "web"),
        (9, "one of", "de", "web"),
        (9, "two", "de", "web"),
    ]
    initial_rows = [*retained_rows, *deletes, (7, "a draft", "en", "books")]
    open_ledger().apply(1, make_docs(initial_rows))
    assert collect_totals_by_group(open_ledger().totals()) == reference_totals(
        initial_rows, COUNTING_VOCABULARIES[:1]
    )

    upserts = [
        (7, "the final text", "en", "web"),
        (10, "new", "es", None),
        edge_case_rows[3],
    ]
    crash_before_commit("totals")
    with pytest.raises(SimulatedCrash):
        open_ledger().apply(2, make_docs(upserts), make_docs(deletes))
    for batch_id in (2, 2, 1):
        open_ledger().apply(batch_id, make_docs(upserts), make_docs(deletes))
    assert collect_totals_by_group(open_ledger().totals()) == reference_totals(
        retained_rows + upserts, COUNTING_VOCABULARIES[:1]
    )
    sign_counts_df = open_ledger().entries().where("batch = 2").groupBy("sign").count()
    assert dict(sign_counts_df.collect()) == {1: 2, -1: 4}

    open_ledger().compact()
    final_rows = [*retained_rows[:-1], (10, "newer", "es", None)]
    open_ledger(COUNTING_VOCABULARIES).sync(3, make_docs(final_rows))
    assert collect_totals_by_group(open_ledger().totals()) == reference_totals(
        final_rows, COUNTING_VOCABULARIES
    )


def test_totals_stay_complete_after_tokenizer_backfill_and_retirement(
    spark, tmp_path, monkeypatch
):
    def open_ledger(*tokenizer_files: str) -> TokenLedger:
        return TokenLedger(
            spark, str(tmp_path), [Vocabulary.named(file) for file in tokenizer_files]
        )

    old_vocab, new_vocab = COUNTING_VOCABULARIES
    rows = [(n, TextGenerator(n).prose(20), "en", "web") for n in range(10)]
    updates = [(n, "revised", "en", "web") for n in range(3)]
    corpus_df, updates_df = (
        create_small_dataframe(spark, data, SCHEMA).coalesce(1)
        for data in (rows, updates)
    )
    open_ledger(old_vocab).sync(0, corpus_df)
    with pytest.raises(TokenizerMismatchError, match="sync it first"):
        open_ledger(old_vocab, new_vocab).apply(1, updates_df)
    with pytest.raises(TokenizerMismatchError, match="retire"):
        open_ledger(new_vocab).sync(1, corpus_df)

    open_ledger(old_vocab, new_vocab).sync(1, corpus_df)
    open_ledger(old_vocab, new_vocab).apply(2, updates_df)
    assert collect_totals_by_group(open_ledger().totals()) == reference_totals(
        updates + rows[3:], (old_vocab, new_vocab)
    )
    for _ in range(2):
        open_ledger(new_vocab).retire(3, [Vocabulary.named(old_vocab).version])

    monkeypatch.setattr(
        TokenLedger, "_counted", lambda *_: pytest.fail("a text was fetched")
    )
    open_ledger(new_vocab).sync(
        4, create_small_dataframe(spark, updates + rows[3:], SCHEMA)
    )
    assert collect_totals_by_group(open_ledger().totals()) == reference_totals(
        updates + rows[3:], (new_vocab,)
    )


def test_sample_corpus_sync_is_idempotent(spark, tmp_path):
    folder = sample_folder("sf0.001")
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", "source"
    )
    expected = reference_totals(docs.collect(), COUNTING_VOCABULARIES)
    for _ in range(2):
        assert (
            collect_totals_by_group(token_counts(spark, folder, str(tmp_path)))
            == expected
        )
