"""Build a Merkle manifest of a dataset, with an inclusion proof for every row, in Spark SQL.

Each group of rows has its own tree, and the groups' subroots form a top-level tree. A leaf's rank,
written in base ``fan_out``, encodes its path from the subroot. Nodes are aggregated one digit at a
time from the least significant, each parent nesting its children, until a block of bounded size is
a single nested struct. The block digests become the leaves of the next tier. Proofs are then
propagated top-down: each block is combined with the proof of its digest through a union, and
expanded with ``transform`` and ``inline``.

Proofs require no joins, task memory is bounded by the block size, and texts are never shuffled.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    expr,
    first,
    lit,
    octet_length,
    sha2,
    struct,
)

from flatledger.llm.tables import with_group_rank
from flatledger.sources.scratch import materialize

BLOCK_LEAVES = 1024

# Each element is one level of a proof: the concatenated digests of the left and right siblings.
_PROOF_SCHEMA = "array<struct<before:string,after:string>>"


class RootMismatchError(ValueError):
    """The root computed from a manifest's leaves does not match the trusted root."""


class _Tier(NamedTuple):
    """Materialised ``(tree, rank, width, node)`` rows, with each node nested ``levels`` deep."""

    blocks: DataFrame
    levels: int


def leaf_digest(values: Sequence[Column]) -> Column:
    """Return the SHA-256 of the values, each encoded as ``<bytes>:<value>``, or ``-`` if null."""
    texts = (value.cast("string") for value in values)
    length_prefixed = (
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in length_prefixed)), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof. Only the original leaf yields the true root."""
    return aggregate(
        proof,
        leaf,
        lambda acc, step: sha2(concat(step["before"], acc, step["after"]), 256),
    )


def build_manifest(
    df: DataFrame,
    group_by: str = "lang",
    order_by: str = "doc_id",
    fan_out: int = 2,
    block_leaves: int = BLOCK_LEAVES,
) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows with a hex digest in ``leaf``.

    Until one node remains, every ``fan_out`` consecutive nodes are replaced by the SHA-256 of their
    digests. This also applies to a shorter final run, even of one node. A tree's only leaf is its
    own subroot. ``proof`` lists the siblings ``before`` and ``after`` at every level from the leaf
    to the root.

    Leaves are sorted by ``order_by`` and subroots by ``group_by``, ascending, with nulls first and
    strings compared bytewise. Null is a valid group key. Ties are broken by ``leaf``, and duplicate
    rows become separate leaves. Other columns are shuffled with their leaf, so they should be
    narrow. Existing ``subroot``, ``root`` and ``proof`` columns are replaced. Empty input returns
    an empty result.
    """
    if not 2 <= fan_out <= block_leaves:
        raise ValueError(
            "a node needs two children or more, and a block must hold one node's"
        )
    forest = _MerkleForest(fan_out, block_leaves)
    leaves = df.drop("subroot", "root", "proof").select(
        struct(col(group_by).alias("key")).alias("tree"),
        col(order_by).alias("place"),
        struct(col("leaf").alias("digest"), struct("*").alias("row")).alias("node"),
    )
    group_tiers = forest.roll_up(materialize(leaves))
    subroots = group_tiers[-1].blocks.selectExpr(
        "0 AS tree", "tree AS place", "struct(node.digest, tree AS row) AS node"
    )
    top_tiers = forest.roll_up(subroots)

    root = top_tiers[-1].blocks.selectExpr(
        "tree",
        "rank",
        "node.digest AS tops",
        f"CAST(array() AS {_PROOF_SCHEMA}) AS proof",
    )
    group_proofs = forest.unfold(top_tiers, root).selectExpr(
        "node.row AS tree",
        "0L AS rank",
        "(node.digest AS subroot, tops AS root) AS tops",
        "proof",
    )
    return forest.unfold(group_tiers, group_proofs).select(
        "node.row.*", "tops.*", "proof"
    )


def departures(
    df: DataFrame,
    manifest: DataFrame,
    trusted_root: str | None,
    group_by: str = "lang",
    order_by: str = "doc_id",
    fan_out: int = 2,
) -> DataFrame:
    """Reconcile a copy of a dataset with a stored manifest, trusting only ``trusted_root``.

    An inclusion proof shows that a row was in the dataset, but cannot detect dropped rows. The root
    is therefore first recomputed from the manifest's leaves, and ``RootMismatchError`` is raised if
    it differs. The root of an empty manifest is None.

    Returns ``order_by``, ``leaf``, ``n_sealed`` and ``n_found`` for each leaf whose count differs
    between the manifest and the copy. A modified row thus produces two rows, and an identical copy
    none. Duplicates are pre-aggregated before the shuffle, nulls are treated as ordinary values,
    and other columns are ignored.
    """
    leaves = manifest.select(
        col(group_by).alias("key"), col(order_by).alias("place"), "leaf"
    )
    root_row = build_manifest(leaves, "key", "place", fan_out).select("root").first()
    if (root_row and root_row.root) != trusted_root:
        raise RootMismatchError(
            f"the leaves of the manifest do not give the root {trusted_root}"
        )

    expected, actual = (
        side.select(order_by, "leaf", lit(is_manifest).alias("is_sealed"))
        for side, is_manifest in ((manifest, True), (df, False))
    )
    counts = expr("count_if(is_sealed) AS n_sealed"), expr(
        "count_if(NOT is_sealed) AS n_found"
    )
    leaf_counts = (
        expected.union(actual)
        .groupBy("leaf")
        .agg(F.min(order_by).alias(order_by), *counts)
    )
    return leaf_counts.filter("n_sealed != n_found").select(
        order_by, "leaf", "n_sealed", "n_found"
    )


class _MerkleForest:
    def __init__(self, fan_out: int, block_leaves: int):
        self._fan_out = fan_out
        self._block_levels = self._height(block_leaves + 1) - 1

    def roll_up(self, leaves: DataFrame) -> list[_Tier]:
        """Build tiers bottom-up from materialised ``(tree, place, node)`` leaves.

        The last tier has one row per tree.
        """
        nodes = with_group_rank(leaves, "tree", ["place", "node.digest"])
        height = max(self._height(nodes.select(F.max("width")).first()[0] or 0), 1)
        tiers = []
        for start_level in range(0, height, self._block_levels):
            levels = min(self._block_levels, height - start_level)
            tiers.append(_Tier(materialize(self._nested(nodes, levels)), levels))
            nodes = tiers[-1].blocks.withColumn("node", struct("node.digest"))
        return tiers

    def unfold(self, tiers: Sequence[_Tier], proofs: DataFrame) -> DataFrame:
        """Propagate each tree's ``proof`` and ``tops`` down to one row per leaf ``node``."""
        first_non_null = [
            first(name, True).alias(name) for name in ("node", "tops", "proof")
        ]
        proof_step = """struct(array_join(slice(digests, 1, at), '') AS before,
                         array_join(slice(digests, at + 2, size(digests)), '') AS after)"""
        children = f"""inline(transform(node.children, (child, at) -> struct(
            rank * {self._fan_out} + at AS rank,
            child AS node,
            IF(node.digest = child.digest, proof, concat(array({proof_step}), proof)) AS proof)))"""
        for blocks, levels in reversed(tiers):
            combined = blocks.drop("width").unionByName(
                proofs.drop("node"), allowMissingColumns=True
            )
            proofs = combined.groupBy("tree", "rank").agg(*first_non_null)
            for _ in range(levels):
                proofs = proofs.withColumn("digests", col("node.children.digest"))
                proofs = proofs.selectExpr("tree", "tops", children)
        return proofs

    def _nested(self, nodes: DataFrame, levels: int) -> DataFrame:
        """Aggregate over the lowest ``levels`` digits of ``rank`` in a single shuffle.

        A tree already reduced to its root keeps its digest.
        """
        subtree_sizes = [self._fan_out**level for level in range(levels + 1)]
        digits = [f"digit_{level}" for level in range(levels)]
        nested = nodes.selectExpr(
            "tree",
            "width",
            "node",
            f"rank DIV {subtree_sizes[-1]} AS block",
            *(
                f"rank DIV {size} % {self._fan_out} AS {name}"
                for name, size in zip(digits, subtree_sizes)
            ),
        ).repartition("tree", "block")
        for level, digit in enumerate(digits):
            children = (
                f"sort_array(collect_list(struct({digit}, node))).node AS children"
            )
            child_digests = "array_join(children.digest, '')"
            digest = f"IF(width > {subtree_sizes[level]}, sha2({child_digests}, 256), {child_digests}) AS digest"
            nested = (
                nested.groupBy("tree", "width", "block", *digits[level + 1 :])
                .agg(expr(children))
                .withColumn("node", expr(f"struct({digest}, children)"))
            )
        width = f"(width + {subtree_sizes[-1] - 1}) DIV {subtree_sizes[-1]} AS width"
        return nested.selectExpr("tree", "block AS rank", width, "node")

    def _height(self, leaf_count: int) -> int:
        return next(level for level in range(64) if self._fan_out**level >= leaf_count)
