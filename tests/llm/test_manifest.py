"""Test the Merkle manifest against trees built from sorted lists. All texts are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerpulse.llm.id_bitmaps import rank_by_id
from ledgerpulse.llm.manifest import Manifest, compute_root_from_proof
from ledgerpulse.llm.queries import manifest_audit
from ledgerpulse.sources.workspace import create_small_dataframe
from tests.llm.corpora import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import SimulatedCrash

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha256_hex(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return sha256_hex(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)
    )


def reference_merkle_tree(
    nodes: list[str], fanout: int
) -> tuple[str, list[list[tuple]]]:
    """Return the Merkle root and each leaf's proof as (left, right) sibling hashes per level."""
    proofs = [[] for _ in nodes]
    positions = list(range(len(nodes)))
    while len(nodes) > 1:
        chunks = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for leaf, proof in enumerate(proofs):
            positions[leaf], offset = divmod(positions[leaf], fanout)
            chunk = chunks[positions[leaf]]
            proof.append(("".join(chunk[:offset]), "".join(chunk[offset + 1 :])))
        nodes = [sha256_hex(*chunk) for chunk in chunks]
    return nodes[0], proofs


def reference_proofs(rows: list[tuple], fanout: int = 8) -> list[tuple]:
    """Return the expected (doc_id, leaf, subroot, root, proof) for each row."""
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0, leaf_of(row))
    ):
        groups[row[2]].append(row)
    langs = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    subtrees = [
        reference_merkle_tree(list(map(leaf_of, groups[lang])), fanout)
        for lang in langs
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    return [
        (row[0], leaf_of(row), subroot, root, tuple(proof + subroot_proof))
        for lang, (subroot, proofs), subroot_proof in zip(
            langs, subtrees, subroot_proofs
        )
        for row, proof in zip(groups[lang], proofs)
    ]


def collect_proofs(manifest: Manifest) -> Counter:
    return Counter(
        (*row[:4], tuple(map(tuple, row.proof))) for row in manifest.proofs().collect()
    )


def generate_boundary_rows() -> list[tuple]:
    """Generate groups sized at or near powers of the fanout, with dense, sparse and extreme IDs."""
    rng = random.Random(1)
    sizes = {
        None: 9,
        "": 1,
        "en": 513,
        "de": 64,
        "é": 65,
        "z": 8,
        "😀": 2,
        "￮": 7,
        "-": 1,
    }
    ids = {-(2**63), 2**63 - 1, *range(-70, 300), *range(65_500, 65_600)}
    while len(ids) < sum(sizes.values()):
        ids.add(
            rng.randrange(-(2 ** rng.randrange(10, 63)), 2 ** rng.randrange(10, 63))
        )
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    choice = rng.choice
    return [
        (
            doc_id,
            choice(["web", "", None]),
            lang,
            choice([3, None]),
            choice(EDGE_CASE_TEXTS),
        )
        for doc_id, lang in zip(rng.sample(sorted(ids), len(ids)), langs)
    ]


def test_proofs_match_reference(spark, tmp_path):
    rows = generate_boundary_rows()
    docs = create_small_dataframe(spark, rows, SCHEMA).repartition(5)
    Manifest.build(
        with_clashing_columns(docs, "group", "digest", "position"), output=str(tmp_path)
    )
    manifest = Manifest(spark, str(tmp_path))
    assert collect_proofs(manifest) == Counter(reference_proofs(rows))
    assert (
        manifest.proofs()
        .where(compute_root_from_proof("leaf", "proof") != manifest.root)
        .isEmpty()
    )


def test_duplicate_and_null_ids_get_separate_leaves(spark, as_if_huge):
    rows = [(5, "web", "en", 1, "copy")] * 40
    rows += [(None, "web", "en", 1, f"{n % 30}") for n in range(40)]
    rows += [(n % 70, "web", "en", 1, f"text {n}") for n in range(80)] + [
        (None,) * 5
    ] * 2
    rows += [(5, "web", "fr", 1, "x" * 3_000_000), (1000, "web", "en", 1, "")]
    docs = create_small_dataframe(spark, rows, SCHEMA).repartition(4)
    manifest = Manifest.build(docs, fanout=5)
    assert collect_proofs(manifest) == Counter(reference_proofs(rows, fanout=5))
    assert [row.verified for row in manifest.verify(docs).collect()] == [True] * len(
        rows
    )


def test_audit_detects_tampered_fields(spark):
    rows = [(n, "web", ["en", "fr"][n % 2], 4, "Text") for n in range(20)]
    tampered = [
        (0, "web", "en", 4, "text"),
        (1, "web", "de", 4, "Text"),
        (2, None, "en", 4, "Text"),
        (3, "we", "bfr", 4, "Text"),
    ]
    copies = create_small_dataframe(
        spark, [*tampered, *rows[4:], (99, "web", "en", 4, "Text")], SCHEMA
    )
    audit = manifest_audit(create_small_dataframe(spark, rows, SCHEMA), copies)
    actual = {row.doc_id: tuple(row) for row in audit.collect()}
    leaf_hashes = {row[0]: leaf_of(row) for row in rows + tampered}
    for doc_id, leaf, subroot, root, proof in reference_proofs(rows):
        computed_root = leaf_hashes[doc_id]
        for left, right in proof:
            computed_root = sha256_hex(left, computed_root, right)
        proof_hash = sha256_hex(*(left + right for left, right in proof))
        assert actual.pop(doc_id) == (
            doc_id,
            leaf,
            subroot,
            root,
            proof_hash,
            computed_root,
            doc_id >= 4,
        )
    assert actual == {99: (99, None, None, root, None, None, False)}


def test_handles_empty_input_single_row_and_interrupted_rebuild(
    spark, tmp_path, crash_before_commit
):
    output = f"{tmp_path}/manifest"
    row = (1, "web", "en", 0, "")
    single_row_df = create_small_dataframe(spark, [row], SCHEMA)
    empty_manifest = Manifest.build(single_row_df.where(F.lit(False)), output=output)
    assert empty_manifest.root is None and empty_manifest.proofs().isEmpty()
    assert empty_manifest.verify(single_row_df).first().verified is False

    crash_before_commit("manifest")
    with pytest.raises(SimulatedCrash):
        Manifest.build(single_row_df, output=output)
    assert Manifest(spark, output).root is None
    assert collect_proofs(Manifest.build(single_row_df, output=output)) == {
        (1, *[leaf_of(row)] * 3, ()): 1
    }


def test_rank_by_id_counts_smaller_ids_within_group(spark):
    squares = spark.range(-20_000, 20_000).selectExpr(
        "string(pmod(id, 2)) AS group", "id * abs(id) AS doc_id", "string(id) AS digest"
    )
    ranked = rank_by_id(squares, "digest")
    assert ranked.where("position = (bigint(digest) + 20000) div 2").count() == 40_000
