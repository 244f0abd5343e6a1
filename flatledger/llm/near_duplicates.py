"""Exact Jaccard similarity join on word shingles, using R-trees over count vectors.

1. A count-min sketch ranks all shingles by frequency. Shingles unique to one document cannot
   overlap, so they are excluded from its count vector. Identical sets are deduplicated to one point.
2. Prefix filtering: similar sets share one of their rarest shingles (Chaudhuri et al., ICDE 2006).
   This assigns points to cells without missing any similar pair, and prevents boilerplate from
   creating cells.
3. Cells are split into tiles of bounded size. An R-tree over the tiles in a task bounds overlaps by
   the sum of element-wise minima. Shingles are loaded for verification only for candidate pairs.
4. A cell with several tiles is hash-partitioned in two different ways, which connects its near
   duplicates in linear time. Each point outside its largest component then probes the whole cell.

Tasks emit the points they connected rather than all pairs. Shingles are compared as 64-bit hashes.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
)

from flatledger.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets
from flatledger.llm.count_min import CountMinSketch
from flatledger.llm.count_tree import CountTree, count_vector
from flatledger.llm.tasks import (
    BLOCK_BYTES,
    group_count,
    id_and_bytes,
    group_into_blocks,
)
from flatledger.llm.words import Words, window_hashes
from flatledger.operators.graphs import connected_components
from flatledger.operators.skew import fits_broadcast, join_lookup, join_salted
from flatledger.sources.scratch import materialize, materialize_narrow

# Target shingle count per cell slice, including an overhead of ``_POINT_WEIGHT`` for each point.
TILE_WEIGHT = 2**20

_POINT_WEIGHT = 1024
_SHINGLE_SET_SCHEMA = "doc_id long, size long, digest binary, prefix array<long>, counts binary, shared binary"


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` per row.

    ``component_id`` is the smallest id in the document's connected component. Two documents are
    linked when the Jaccard similarity of their shingle sets is at least ``threshold``. Text is
    split on ASCII whitespace, with A-Z lower-cased. A text shorter than a shingle counts as one
    shingle, and there is no length limit.

    A text that is null or has no words matches nothing. Rows that share a ``doc_id`` are treated as
    one document and share its component, without being collected into one tile however many there
    are. A row with a null id has no component. Other columns are ignored, and empty input returns
    an empty result.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError("a shingle needs a word, and the threshold must lie in (0, 1]")
    threshold_ratio = Fraction(threshold).limit_denominator(10**6)
    shingle_sets = _build_shingle_sets(docs, shingle_words, threshold_ratio)

    candidates = shingle_sets.filter("digest IS NOT NULL")
    min_ids = F.min("doc_id").alias("first"), F.min("point").alias("point")
    representatives = materialize_narrow(candidates.groupBy("digest").agg(*min_ids))
    duplicate_links = join_lookup(
        candidates.select("doc_id", "digest"), representatives.drop("point"), ["digest"]
    )
    points = join_lookup(candidates, representatives.select("point"), ["point"])
    members = _assign_cells(points, tile_weight)

    search = _TileSearch(points, threshold_ratio)
    links = search.links(_build_intra_slice_tiles(members))
    components = _label_components(
        links.union(duplicate_links.select("doc_id", "first"))
    )
    split_cell_members = members.filter("slices > 1")
    if not split_cell_members.isEmpty():
        cross_slice_links = search.links(
            _build_cross_slice_tiles(split_cell_members, components, tile_weight)
        )
        if not cross_slice_links.isEmpty():
            components = _label_components(cross_slice_links.union(components))

    return (
        shingle_sets.select("doc_id", "size")
        .join(components, "doc_id", "left")
        .selectExpr(
            "doc_id", "size AS n_shingles", "coalesce(label, doc_id) AS component_id"
        )
    )


def _build_shingle_sets(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Materialise one ``_SHINGLE_SET_SCHEMA`` row per input row, with a unique ``point`` id."""
    blocks, block_count = group_into_blocks(docs.select(id_and_bytes()), BLOCK_BYTES)
    sketch = CountMinSketch(block_count)

    def extract_shingles(block: pa.Table) -> np.ndarray:
        return _hash_shingles(block["text"], shingle_words)[0]

    def build_signatures(block: pa.Table, estimates: pa.Table) -> pa.Table:
        shingles, offsets = _hash_shingles(block["text"], shingle_words)
        freq_levels = sketch.levels(shingles, estimates)
        signatures = [
            (
                (None,) * 4
                if doc_id is None
                else _build_set_signature(
                    shingles[start:end], freq_levels[start:end], threshold
                )
            )
            for doc_id, start, end in zip(
                block["doc_id"].to_pylist(), offsets, offsets[1:]
            )
        ]
        digests, prefixes, counts, shared = zip(*signatures)
        columns = {
            "doc_id": block["doc_id"],
            "size": np.diff(offsets),
            "digest": pa.array(digests, pa.binary()),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            "counts": pa.array(counts, pa.binary()),
            "shared": pa.array(shared, pa.binary()),
        }
        return pa.table(columns)

    shingle_sets = blocks.cogroup(
        sketch.estimates(blocks, extract_shingles)
    ).applyInArrow(build_signatures, _SHINGLE_SET_SCHEMA)
    return materialize(shingle_sets.withColumn("point", monotonically_increasing_id()))


def _hash_shingles(
    texts: pa.ChunkedArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in a flat array, plus per-text offsets."""
    words = Words(texts, lower=True)
    [word_hashes] = words.hashes()
    window_counts = words.window_counts(shingle_words)
    offsets = lengths_to_offsets(np.maximum(window_counts, words.counts > 0))
    shingles = np.empty(offsets[-1], np.uint64)
    full_window_hashes = window_hashes(word_hashes, shingle_words)
    shingles[concat_ranges(offsets[:-1], window_counts)] = full_window_hashes[
        words.window_starts(shingle_words)
    ]
    for length in range(1, shingle_words):
        short_docs = np.flatnonzero(words.counts == length)
        short_doc_hashes = word_hashes[
            concat_ranges(words.first[short_docs], words.counts[short_docs])
        ]
        shingles[offsets[short_docs]] = window_hashes(short_doc_hashes, length)[
            ::length
        ]

    for start, end in zip(offsets, offsets[1:]):
        shingles[start:end].sort()
    doc_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
    distinct_indices = run_offsets(doc_indices, shingles)[:-1]
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _build_set_signature(
    shingles: np.ndarray, freq_levels: np.ndarray, threshold: Fraction
) -> tuple:
    """Return a set's digest, prefix of rarest shingles, count vector and shared shingles.

    All four are None if the set is empty or cannot reach the threshold.
    """
    shared = shingles[freq_levels > 1]
    freq_levels = freq_levels[freq_levels > 1]
    slack = len(shared) - math.ceil(threshold * len(shingles))
    if slack < 0 or len(shingles) == 0:
        return (None,) * 4
    prefix = shared[np.argsort(freq_levels, kind="stable")[: slack + 1]].view(np.int64)
    return (
        xxhash.xxh3_128_digest(shingles),
        prefix,
        count_vector(shared),
        shared.tobytes(),
    )


def _assign_cells(points: DataFrame, tile_weight: int) -> DataFrame:
    """Return each member's ``cell``, ``point``, ``doc_id``, ``weight`` and its cell's ``slices``.

    Points that share a prefix shingle are assigned to the cell keyed by their smallest point id,
    so near duplicates are compared once rather than once per shingle.
    """
    prefix_shingles = points.selectExpr(
        "point",
        "doc_id",
        f"size + {_POINT_WEIGHT} AS weight",
        "explode(prefix) AS shingle",
    )
    shingle_cells = prefix_shingles.groupBy("shingle").agg(
        F.min("point").alias("cell"), expr("count(*) AS n")
    )
    members = materialize_narrow(
        join_salted(
            prefix_shingles,
            shingle_cells.filter("n > 1"),
            ["shingle"],
            spread_by="point",
        )
        .select("cell", "point", "doc_id", "weight")
        .distinct()
    )
    slice_counts = members.groupBy("cell").agg(
        expr(f"ceil(sum(weight) / {tile_weight:d}) AS slices")
    )
    split_cells = materialize_narrow(slice_counts.filter("slices > 1"))
    return join_lookup(members, split_cells, ["cell"], "left").fillna(1, "slices")


def _build_intra_slice_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per cell, or for split cells, one per slice of two hash partitionings."""
    return members.selectExpr(
        "*", "explode(sequence(0, int(slices > 1))) AS way"
    ).selectExpr(
        "xxhash64(cell, way, pmod(xxhash64(way, point), slices)) AS tile",
        "point",
        "weight",
        "doc_id AS label",
        "true AS is_probe",
    )


def _build_cross_slice_tiles(
    members: DataFrame, components: DataFrame, tile_weight: int
) -> DataFrame:
    """Build tiles pairing each slice of a cell with each slice outside its largest component."""
    labelled = materialize_narrow(
        members.join(components, "doc_id", "left").withColumn(
            "label", coalesce("label", "doc_id")
        )
    )
    cell_stats = (
        labelled.groupBy("cell", "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("cell")
        .agg(
            expr("max(struct(weight, label)).label AS largest"),
            expr(
                f"ceil((sum(weight) - max(weight)) / {tile_weight:d}) AS probe_slices"
            ),
        )
    )
    multi_component_members = join_lookup(
        labelled, materialize_narrow(cell_stats.filter("probe_slices > 0")), ["cell"]
    )
    targets = multi_component_members.selectExpr(
        "*",
        "false AS is_probe",
        "pmod(hash(point), slices) AS slice",
        "explode(sequence(0, probe_slices - 1)) AS probe_slice",
    )
    probes = multi_component_members.filter("label != largest").selectExpr(
        "*",
        "true AS is_probe",
        "explode(sequence(0, slices - 1)) AS slice",
        "pmod(hash(point), probe_slices) AS probe_slice",
    )
    return targets.unionByName(probes).selectExpr(
        "xxhash64(cell, slice, probe_slice) AS tile",
        "point",
        "weight",
        "label",
        "is_probe",
    )


def _label_components(links: DataFrame) -> DataFrame:
    """Return each linked ``doc_id`` with its connected component's smallest id as ``label``."""
    return connected_components(links.toDF("a", "b")).selectExpr(
        "node AS doc_id", "smallest AS label"
    )


class _TileSearch:
    """Finds links within tiles by filtering on count vectors, then verifying the candidate sets."""

    def __init__(self, points: DataFrame, threshold: Fraction):
        self._points = points
        self._threshold = threshold

    def links(self, tile_members: DataFrame) -> DataFrame:
        """Return materialised pairs of labels that belong to the same component."""
        candidates = self._connected(materialize_narrow(tile_members), "counts").drop(
            "joined"
        )
        verified = self._connected(candidates, "counts", "shared")
        return verified.filter("label != joined").select("label", "joined")

    def _connected(self, tile_members: DataFrame, *payload: str) -> DataFrame:
        threshold = self._threshold
        columns = tile_members.columns

        def connect_group(rows: pa.Table) -> pa.Table:
            return _connect(rows, threshold).select([*columns, "joined"])

        points = self._points.select("point", "size", *payload)
        point_ids = tile_members.select("point")
        if fits_broadcast(point_ids):
            points = points.join(broadcast(point_ids), "point", "left_semi")
        enriched = tile_members.join(points, "point")
        total_weight = tile_members.select(F.sum("weight")).first()[0]
        num_groups = group_count(tile_members.sparkSession, total_weight, TILE_WEIGHT)
        grouped = enriched.withColumn("group", pmod("tile", lit(num_groups))).groupBy(
            "group"
        )
        schema = tile_members.withColumn("joined", col("label")).schema
        return materialize_narrow(grouped.applyInArrow(connect_group, schema))


def _connect(rows: pa.Table, threshold: Fraction) -> pa.Table:
    """Return rows whose label links to another in their tile, with the smallest as ``joined``.

    If the ``shared`` column is absent, every pair that the tree cannot prune counts as linked.
    """
    rows = rows.sort_by(
        [(name, "ascending") for name in ("tile", "size", "label", "counts")]
    )
    tiles, sizes, input_labels = (
        rows[name].to_numpy() for name in ("tile", "size", "label")
    )
    tile_label_pairs, labels = np.unique(
        np.column_stack([tiles, input_labels]), axis=0, return_inverse=True
    )
    shared = rows["shared"] if "shared" in rows.column_names else []
    shingle_sets = [np.frombuffer(packed.as_buffer(), np.uint64) for packed in shared]

    def is_linked(a: int, b: int) -> bool:
        if not shingle_sets:
            return True
        combined = np.sort(
            np.concatenate([shingle_sets[a], shingle_sets[b]]), kind="stable"
        )
        overlap = np.count_nonzero(combined[1:] == combined[:-1])
        union_size = sizes[a] + sizes[b] - overlap
        return overlap * threshold.denominator >= union_size * threshold.numerator

    tree = CountTree(tiles, sizes, rows["counts"].to_pylist())
    merged_labels = tree.linked_labels(
        np.flatnonzero(rows["is_probe"]), threshold, labels, is_linked
    )
    has_match = np.isin(merged_labels, merged_labels[merged_labels != labels])
    return rows.append_column("joined", [tile_label_pairs[merged_labels, 1]]).filter(
        has_match
    )
