import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerpulse.llm.decontamination import (
    BenchmarkBlock,
    RetrievalConfig,
    deduplicate_benchmark,
    lcs_lengths,
    drop_contaminated,
    fit_retrieval_space,
    flag_contamination,
)
from ledgerpulse.llm.latent import NUM_TERMS, Passages, fit_space, compute_idf
from ledgerpulse.llm.queries import benchmark_contamination, read_table
from ledgerpulse.sources.workspace import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    with_clashing_columns,
)
from tests.support import collect_by_key, collect_records, sample_folder

ITEMS_SCHEMA = "item_id long, text string, answer string"


def tf_idf(terms: np.ndarray, idf: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Return dense, L2-normalised TF-IDF rows over the sorted term IDs in `vocabulary`."""
    rows = np.zeros((len(terms), len(vocabulary)), np.float32)
    np.add.at(
        rows,
        (np.arange(len(terms))[:, None], np.searchsorted(vocabulary, terms)),
        idf[terms],
    )
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def lcs_length(pattern, text) -> int:
    row = [0] * (len(text) + 1)
    for word in pattern:
        prev_row, row = row, [0]
        for i, text_word in enumerate(text):
            row.append(
                prev_row[i] + 1 if word == text_word else max(prev_row[i + 1], row[i])
            )
    return row[-1]


def candidate_pairs(block: BenchmarkBlock, *args) -> list[tuple[int, int]]:
    batches = block.candidates(*args)
    return [pair for rows, queries, _ in batches for pair in zip(rows, queries)]


@given(
    st.lists(
        st.tuples(st.text("123", max_size=32), st.text("1234", max_size=64)), max_size=5
    )
)
@settings(deadline=None)
def test_lcs_lengths_match_dynamic_programming_reference(pairs):
    pairs = [*pairs, ("12" * 16, "21" * 32), ("1" * 32, "1" * 31)]
    patterns, texts = (
        np.array([list(map(int, digits.ljust(width, "0"))) for digits in sequences]).T
        for sequences, width in zip(zip(*pairs), (32, 64))
    )
    assert lcs_lengths(patterns, texts).tolist() == [lcs_length(*p) for p in pairs]


def test_randomised_svd_approximates_exact_svd(spark):
    texts = [TextGenerator(seed).prose(32) for seed in range(300)]
    terms = Passages(pa.array(texts)).terms()
    idf = compute_idf(documents(spark, enumerate(texts)))
    stride_counts = np.bincount(
        [t for row in terms.reshape(-1, 16) for t in set(row)], minlength=NUM_TERMS
    )
    assert np.allclose(idf[1:], np.log(602 / (stride_counts[1:] + 1)))

    passages = create_small_dataframe(
        spark, [(row, 1.0) for row in terms], "terms array<int>, weight double"
    )
    space = fit_space(passages, idf, rank=20, max_terms=NUM_TERMS)
    vocabulary = np.unique(terms)
    matrix = tf_idf(terms, idf, vocabulary)
    basis = space.vectors[space.row_of[vocabulary]]
    basis = basis / idf[vocabulary, None]
    assert np.allclose(basis.T @ basis, np.eye(20), atol=1e-3)
    optimal_energy = (np.linalg.svd(matrix, compute_uv=False)[:20] ** 2).sum()
    assert ((matrix @ basis) ** 2).sum() > 0.9 * optimal_energy


def test_retrieval_space_is_fitted_on_all_passages(spark):
    # A small synthetic vocabulary keeps the exact SVD cheap. One word appears only at the very
    # end of a long document.
    generator = TextGenerator(5)
    texts = [
        " ".join(f"w{n % 4}x{generator.randrange(10)}" for _ in range(1 + n % 150))
        for n in range(3000)
    ]
    texts.append("w0x0 w1x1 " * 5000 + "closing")
    benchmark = deduplicate_benchmark(
        create_small_dataframe(spark, [(1, texts[31])], ITEMS_SCHEMA)
    )
    docs = documents(spark, enumerate(texts)).coalesce(1)
    space = fit_retrieval_space(docs, benchmark, RetrievalConfig(rank=32))

    terms = Passages(pa.array([texts[31], *texts])).terms()
    vocabulary = np.unique(terms)
    assert space.row_of[vocabulary[1:]].all()
    matrix = tf_idf(terms, space.idf, vocabulary)[:, 1:].astype(float)
    matrix[1:] /= np.sqrt(len(matrix) - 1)
    basis = (
        space.vectors[space.row_of[vocabulary[1:]]] / space.idf[vocabulary[1:], None]
    )
    singular_values = np.linalg.svd(matrix, compute_uv=False)[:32]
    assert np.allclose(
        np.linalg.norm(matrix @ basis, axis=0), singular_values, rtol=1e-3
    )


def test_recall_against_brute_force_with_far_more_items_than_dimensions(spark):
    generator = TextGenerator(7)
    items = [generator.prose(generator.randint(15, 60)) for _ in range(1000)]
    texts = [
        f"{generator.prose(n % 50)} {items[n]} {generator.prose(40)}"
        for n in range(300)
    ]
    benchmark = deduplicate_benchmark(
        create_small_dataframe(spark, list(enumerate(items)), ITEMS_SCHEMA)
    )
    space = fit_retrieval_space(
        documents(spark, enumerate(texts)), benchmark, RetrievalConfig()
    )
    table = benchmark.orderBy("item_id").toArrow()
    block = BenchmarkBlock(table, space, RetrievalConfig())
    passages = Passages(pa.array(texts))

    doc_terms = passages.terms()
    item_terms = Passages(pa.array(items)).terms()
    vocabulary = np.unique(np.vstack([doc_terms, item_terms]))
    similarities = (
        tf_idf(doc_terms, space.idf, vocabulary)
        @ tf_idf(item_terms, space.idf, vocabulary).T
    )
    expected = set(zip(*np.nonzero(similarities >= 0.5)))
    candidates = set(candidate_pairs(block, passages))
    assert len(expected & candidates) >= 0.95 * len(expected) > 300
    assert len(candidates) < 0.01 * similarities.size
    leaks = block.leaks(pa.array(texts))
    assert [[leak[0] for leak in doc_leaks] for doc_leaks in leaks] == [
        [n] for n in range(300)
    ]


def test_flags_quotes_paraphrases_and_answers_with_edge_case_rows(spark):
    generator = TextGenerator(8)
    quoted = generator.prose(20)
    paraphrased = generator.prose(50)
    question = generator.words(30)
    noisy_question = " ".join(
        f"x{i}" if i % 5 in (1, 3) else word for i, word in enumerate(question)
    )
    items = [
        (1, quoted),
        (9, quoted),
        (2, paraphrased),
        (3, " ".join(question), "Forty two!"),
    ]
    items += [
        (4, None),
        (5, ""),
        (6, "of the"),
        (7, "?!"),
        (None, null_id_text := generator.prose(30)),
    ]
    contaminated = {
        f"{generator.prose(400_000)} {quoted}": [1],
        f"«{quoted.upper().replace(' ', ', ')}»": [1],
        f"{generator.prose(77)} {generator.edited(paraphrased, 8)} {generator.prose(9)} {quoted}": [
            1,
            2,
        ],
        f"{noisy_question} forty-two": [3],
        null_id_text: [],
    }
    clean = [
        *EDGE_CASE_TEXTS,
        noisy_question,
        " ".join(reversed(quoted.split())),
        generator.prose(3000),
    ]
    rows = [
        *enumerate([*contaminated, *clean]),
        (None, null_id_text),
        *[(0, "same id")] * 2,
    ]
    docs = with_clashing_columns(documents(spark, rows), "contaminated", "leaks")
    flagged = flag_contamination(
        docs,
        create_small_dataframe(spark, items, ITEMS_SCHEMA),
        RetrievalConfig(block_bytes=400),
    )
    actual = collect_records(flagged.select("text", "contaminated", "item_ids"))
    assert len(actual) == len(rows)
    assert [
        row for row in actual if row["contaminated"] != (row["text"] in contaminated)
    ] == []
    assert all(row["item_ids"] == contaminated.get(row["text"], []) for row in actual)


def test_short_item_requires_full_match_including_answer(spark):
    generator = TextGenerator(3)
    question = "Which river flows through old Varnholm?"
    items = [
        (1, question, "The Oske"),
        (2, "seven purple herons dance", None),
        (3, "of", "the"),
    ]
    item_ids_by_text = {
        f"{question} The Oske.": [1],
        f"{generator.prose(205)} {question} It is the Oske. {generator.prose(99)}": [1],
        f"{generator.prose(70)} seven purple herons dance {generator.prose(70)}": [2],
        f"{question} Nobody knows.": [],
        "Which river flows past old Varnholm? The Oske.": [],
        f"of the {generator.prose(5000)}": [],
    }
    docs = documents(spark, enumerate(item_ids_by_text))
    flagged = flag_contamination(
        docs, create_small_dataframe(spark, items, ITEMS_SCHEMA)
    )
    assert collect_by_key(flagged, "doc_id", "item_ids") == dict(
        enumerate(item_ids_by_text.values())
    )


def test_paraphrase_recall_on_large_benchmark_exceeding_max_terms(spark):
    generator = TextGenerator(13)

    def generate_words(count: int) -> list[str]:
        words = generator.words(count)
        return [
            word if generator.randrange(5) else f"r{generator.randrange(60_000)}"
            for word in words
        ]

    items = [generate_words(32) for _ in range(10_000)]
    doc_words = [
        [
            *generate_words(n % 40),
            *generator.edited(" ".join(items[n]), n % 13).split(),
            *generate_words(40),
        ]
        for n in range(500)
    ]
    rows = [(n, " ".join(item), "never given") for n, item in enumerate(items)]
    benchmark = deduplicate_benchmark(create_small_dataframe(spark, rows, ITEMS_SCHEMA))
    texts = list(map(" ".join, doc_words))
    space = fit_retrieval_space(
        documents(spark, enumerate(texts)), benchmark, RetrievalConfig()
    )
    assert np.count_nonzero(space.row_of) > 2 * RetrievalConfig().max_terms
    block = BenchmarkBlock(benchmark.toArrow(), space, RetrievalConfig())

    expected = {
        (n, n) for n, words in enumerate(doc_words) if lcs_length(items[n], words) >= 23
    }
    actual = {
        (n, leak[0])
        for n, doc_leaks in enumerate(block.leaks(pa.array(texts)))
        for leak in doc_leaks
    }
    assert actual <= expected and len(actual) >= 0.9 * len(expected) > 300
    assert len(
        candidate_pairs(block, Passages(pa.array(texts)), block.needed)
    ) < 4 * len(doc_words)


def test_empty_tables(spark):
    docs = with_clashing_columns(
        documents(spark, enumerate(EDGE_CASE_TEXTS)), "contaminated"
    )
    clean_docs = drop_contaminated(
        docs, create_small_dataframe(spark, [], ITEMS_SCHEMA)
    )
    assert (clean_docs.columns, clean_docs.count()) == (
        docs.columns,
        len(EDGE_CASE_TEXTS),
    )
    benchmark = create_small_dataframe(
        spark, [(1, TextGenerator(9).prose(20))], ITEMS_SCHEMA
    )
    assert not collect_records(flag_contamination(documents(spark, []), benchmark))


def test_sample_corpus_flags_match_substring_search(spark):
    folder = sample_folder()
    items = [
        row["text"].lower()
        for row in collect_records(read_table(spark, folder, "benchmark"))
    ]
    texts = collect_by_key(read_table(spark, folder, "documents"), "doc_id", "text")
    expected = {
        doc_id: any(item in text.lower() for item in items)
        for doc_id, text in texts.items()
    }
    assert (
        collect_by_key(benchmark_contamination(spark, folder), "doc_id", "contaminated")
        == expected
    )
    assert any(expected.values())


def test_long_answers_to_same_question_are_split_across_blocks(spark, monkeypatch):
    block_sizes = []
    original_init = BenchmarkBlock.__init__

    def spy_init(block, items, *args):
        block_sizes.append(len(items))
        original_init(block, items, *args)

    monkeypatch.setattr(BenchmarkBlock, "__init__", spy_init)
    generator = TextGenerator(11)
    question = generator.prose(30)
    rows = [(item_id, question, generator.prose(400)[:1000]) for item_id in range(30)]
    benchmark = create_small_dataframe(spark, rows, ITEMS_SCHEMA)
    docs = documents(
        spark, enumerate([question, *(generator.prose(100) for _ in range(20))])
    )
    flagged = flag_contamination(docs, benchmark, RetrievalConfig(block_bytes=15_000))
    assert collect_by_key(flagged.where("contaminated"), "doc_id", "item_ids") == {
        0: list(range(30))
    }
    assert sum(block_sizes) == 30 and max(block_sizes) < 20
