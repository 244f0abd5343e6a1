import re
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql.functions import col, expr, lit

from flatledger.llm.merkle import (
    RootMismatchError,
    build_manifest,
    departures,
    compute_root_from_proof,
    leaf_digest,
)
from flatledger.llm.queries import MANIFEST_COLUMNS, manifest_audit
from flatledger.llm.tables import with_group_rank
from tests.llm.corpus import EDGE_CASE_TEXTS, sort_rows, table, collect_sorted_tuples

DOCUMENT_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
SIZES = {"en": 37, "pl": 16, "zz": 1, "é": 3, "": 2, None: 5}
ROWS = [
    ((-1) ** i * i * 10**15 + lang_idx, "web", lang, i, f"text {i}")
    for lang_idx, (lang, size) in enumerate(SIZES.items())
    for i in range(size)
]
ROWS += [
    (100 + i, None, "de", None, text)
    for i, text in enumerate([*EDGE_CASE_TEXTS, "x" * 10**6])
]
ROWS += [ROWS[3]] * 9 + [
    (None, None, None, None, None),
    (ROWS[5][0], "other", "en", 1, "tie"),
]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes, fan_out):
    """Return the Merkle root and each leaf's proof: its ``(before, after)`` siblings per level."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [nodes[pos : pos + fan_out] for pos in range(0, len(nodes), fan_out)]
        for leaf_idx, proof in enumerate(proofs):
            group_idx, pos = divmod(leaf_idx // leaves_per_node, fan_out)
            proof.append(
                (
                    "".join(groups[group_idx][:pos]),
                    "".join(groups[group_idx][pos + 1 :]),
                )
            )
        nodes, leaves_per_node = [
            digest(*group) for group in groups
        ], leaves_per_node * fan_out
    return nodes[0], proofs


def brute_force(rows, fan_out=2):
    """Compute the expected ``(row, leaf, subroot, root, proof)`` for each row in memory."""

    def sort_key(row):
        lang_key = row[2] is not None, (row[2] or "").encode()
        return lang_key, row[0] is not None, row[0] or 0, leaf_of(row)

    groups = [
        list(lang_rows)
        for _, lang_rows in groupby(sorted(rows, key=sort_key), lambda row: row[2])
    ]
    subtrees = [tree(list(map(leaf_of, group)), fan_out) for group in groups]
    root, subroot_proofs = tree([subroot for subroot, _ in subtrees], fan_out)
    return [
        (row, leaf_of(row), subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


def make_docs_with_leaf_hashes(spark, rows):
    docs = table(spark, rows, DOCUMENT_SCHEMA)
    leaf = leaf_digest([col(name) for name in MANIFEST_COLUMNS])
    conflicting_columns = dict.fromkeys(
        ["root", "proof", "tree", "node", "rank", "width"], lit("x")
    )
    return docs.withColumns({"leaf": leaf, **conflicting_columns}).drop("text")


@pytest.mark.parametrize(("fan_out", "block_leaves"), [(2, 4), (3, 10)])
def test_proofs_match_in_memory_tree(spark, as_if_huge, fan_out, block_leaves):
    manifest = build_manifest(
        make_docs_with_leaf_hashes(spark, ROWS),
        fan_out=fan_out,
        block_leaves=block_leaves,
    )
    computed_root = compute_root_from_proof(col("leaf"), col("proof"))
    actual = collect_sorted_tuples(
        manifest, "doc_id", "leaf", "subroot", "root", computed_root, "rank", "proof"
    )
    assert sort_rows(
        (*row, list(map(tuple, proof))) for *row, proof in actual
    ) == sort_rows(
        (row[0], leaf, subroot, root, root, "x", proof)
        for row, leaf, subroot, root, proof in brute_force(ROWS, fan_out)
    )


def test_audit_flags_only_modified_documents_without_join(spark, capsys):
    overrides = {"text": expr("IF(n_chars = 2, text || ' ', text)")}
    audit = manifest_audit(table(spark, ROWS, DOCUMENT_SCHEMA), overrides)
    assert collect_sorted_tuples(
        audit, "doc_id", "proof_sha256", "verified"
    ) == sort_rows(
        (row[0], digest(*map("".join, proof)), row[3] != 2)
        for row, *_, proof in brute_force(ROWS)
    )
    audit.explain()
    assert not re.search("Join|Python|Arrow", capsys.readouterr().out)


def test_reconciles_copy_against_stored_manifest_with_trusted_root(spark, tmp_path):
    build_manifest(make_docs_with_leaf_hashes(spark, ROWS)).write.parquet(
        str(tmp_path / "manifest")
    )
    manifest = spark.read.parquet(str(tmp_path / "manifest"))
    root = brute_force(ROWS)[0][3]
    # Corrupt the copy: modify one row, duplicate one, drop one, and drop one of ten duplicates.
    modified_row = (*ROWS[0][:-1], "other text")
    copy_df = make_docs_with_leaf_hashes(
        spark, [modified_row, ROWS[1], ROWS[1], *ROWS[4:]]
    )
    expected_counts = {
        ROWS[0]: (1, 0),
        modified_row: (0, 1),
        ROWS[1]: (1, 2),
        ROWS[2]: (1, 0),
        ROWS[3]: (10, 9),
    }
    assert collect_sorted_tuples(departures(copy_df, manifest, root), "*") == sort_rows(
        (row[0], leaf_of(row), *counts) for row, counts in expected_counts.items()
    )

    # A missing manifest row must be detected even though the remaining proofs are still valid.
    incomplete_manifest = manifest.filter(col("leaf") != leaf_of(ROWS[2]))
    with pytest.raises(RootMismatchError):
        departures(copy_df, incomplete_manifest, root)
    assert departures(copy_df.limit(0), manifest.limit(0), None).isEmpty()


def test_single_leaf_is_root_and_empty_input_gives_empty_manifest(spark):
    manifest = build_manifest(make_docs_with_leaf_hashes(spark, ROWS[:1]))
    assert collect_sorted_tuples(manifest, "subroot", "root", "proof") == [
        (leaf_of(ROWS[0]), leaf_of(ROWS[0]), [])
    ]
    assert build_manifest(make_docs_with_leaf_hashes(spark, [])).isEmpty()


def test_ranks_are_contiguous_across_duplicate_rows(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = spark.range(900).selectExpr(
        "int(id % 9 = 0) AS kind", "greatest(id, 600) AS place"
    )
    actual = sorted(
        collect_sorted_tuples(
            with_group_rank(df, "kind", ["place"]), "kind", "place", "rank", "width"
        )
    )
    assert [row[2:] for row in actual] == [
        (rank, size) for size in (800, 100) for rank in range(size)
    ]
