"""Mine training triplets: an anchor, a same-label positive and hard negatives from other labels.

The search is exact. Anchors are clustered by angle and broadcast in size-bounded batches (waves).
Candidates are never shuffled: each task scores its input split against the wave block by block,
using ``shared_lists``, and emits only the top matches per anchor. Each wave needs two scans, one
for positives and one for negatives whose scores fall in a band below a positive's score.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from flatledger.llm.arrays import lengths_to_offsets
from flatledger.llm.shared_lists import (
    HIGHEST,
    LOWEST,
    BandSearch,
    Points,
    cluster_by_angle,
)
from flatledger.llm.tasks import batch_by_weight
from flatledger.operators.skew import top_n_per_group
from flatledger.sources.scratch import materialize, create_scratch_folder

# Per-task memory budget for a wave's anchors and their results. Also caps the broadcast size.
WAVE_BYTES = 64 * 2**20
# Per-task memory budget for a block of candidates.
BLOCK_BYTES = 16 * 2**20
CLUSTER_SIZE = 128

_TRIPLET_SCHEMA = """anchor_id long, positive_id long, rank int,
    negative_id long, positive_score long, negative_score long"""
# Well above the float32 range, but small enough that squared vector norms stay finite.
_MAX_COMPONENT = 1e100


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    scale: int = 256,
    wave_bytes: int = WAVE_BYTES,
    block_bytes: int = BLOCK_BYTES,
    cluster_size: int = CLUSTER_SIZE,
) -> DataFrame:
    """Return rows of ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``embeddings`` is a materialised table of ``vec_id``, ``label`` and ``embedding``. Each
    component ``x`` is quantised to ``floor(scale * x)``. Candidates are scored by their integer
    inner product with the anchor and ranked by descending score, then ascending id. An anchor's
    positives are the top ``positives`` rows with the same label and a different id. Each positive
    is paired with the top ``negatives`` rows from other labels, ranked from 1, that score within
    the ``percent`` range of its score. If fewer rows qualify, all are used. The last three
    parameters do not affect the result.

    Rows with a null id, label, vector or component, or a non-finite component, are dropped. Large
    values saturate: scores that overflow a long are clamped to +/-(2 ** 63 - 1), and components
    are clamped to +/-1e100. Shorter or empty vectors are zero-padded. Duplicate rows are treated
    separately, other columns are ignored, and empty input returns no rows.
    """
    if min(positives, negatives, scale, cluster_size) < 1:
        raise ValueError("counts, scale and cluster size must be positive")
    if not 0 <= percent[0] <= percent[1] <= 100:
        raise ValueError("the band must lie between 0 and 100 percent")
    points = embeddings.select(
        expr("bigint(vec_id) AS vec_id"),
        "label",
        "embedding",
        is_anchor.alias("is_anchor"),
    ).filter("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL")
    anchors = points.filter("is_anchor").drop("is_anchor")
    candidates = points.drop("is_anchor")
    num_anchors, dim = anchors.selectExpr(
        "count(*)", "greatest(max(size(embedding)), 1)"
    ).first()
    bytes_per_anchor = 8 * (dim + 2 * positives * (negatives + 1))
    num_waves = max(math.ceil(num_anchors * bytes_per_anchor / wave_bytes), 1)
    anchors = _cluster_anchors(anchors, num_waves, scale, dim, cluster_size)
    search = _CandidateSearch(candidates, scale, dim, max(block_bytes // (8 * dim), 1))

    output_dir = create_scratch_folder(embeddings.sparkSession, "triplets")
    for wave in range(num_waves):
        wave_anchors = anchors.filter(col("wave") == wave)
        unbounded_anchors = wave_anchors.withColumns(
            {"lows": lit([LOWEST + 1]), "highs": lit([HIGHEST])}
        )
        top_positives = search.best(
            unbounded_anchors, bands=1, count=positives, alike=True
        )
        banded_anchors = wave_anchors.join(
            _compute_score_bands(top_positives, percent), "anchor"
        )
        hard_negatives = search.best(
            banded_anchors, bands=positives, count=negatives, alike=False
        )
        _build_triplets(top_positives, hard_negatives).write.parquet(
            f"{output_dir}/{wave}"
        )
    return embeddings.sparkSession.read.schema(_TRIPLET_SCHEMA).parquet(
        f"{output_dir}/*"
    )


def _quantise_embeddings(rows: pa.Table, scale: int) -> pa.Table:
    """Replace ``embedding`` with a quantised ``vector``, dropping rows with non-finite values."""
    offsets = lengths_to_offsets(pc.list_value_length(rows["embedding"]).to_numpy())
    components = (
        pc.list_flatten(rows["embedding"]).cast(pa.float64(), safe=False).to_numpy()
    )
    is_finite = np.ones(len(rows), bool)
    is_finite[
        np.searchsorted(offsets, np.flatnonzero(~np.isfinite(components)), "right") - 1
    ] = 0
    quantised = np.floor(scale * components.clip(-_MAX_COMPONENT, _MAX_COMPONENT))
    vectors = pa.ListArray.from_arrays(offsets.astype(np.int32), quantised)
    return (
        rows.drop_columns("embedding")
        .append_column("vector", vectors)
        .filter(is_finite)
    )


def _cluster_anchors(
    anchors: DataFrame, num_waves: int, scale: int, dim: int, size: int
) -> DataFrame:
    """Quantise and materialise anchors, assigning each a unique id, ``wave`` and ``cluster``."""

    def cluster_wave(wave_anchors: pa.Table) -> pa.Table:
        quantised = _quantise_embeddings(wave_anchors, scale)
        points = Points.of(quantised, quantised["label"].unique(), dim)
        return quantised.append_column("cluster", [cluster_by_angle(points, size)])

    with_ids = materialize(anchors.withColumn("anchor", monotonically_increasing_id()))
    with_waves = with_ids.withColumn("wave", pmod(xxhash64("anchor"), lit(num_waves)))
    added_fields = StructType.fromDDL("vector array<double>, cluster long")
    schema = StructType([*with_waves.drop("embedding").schema, *added_fields])
    return materialize(with_waves.groupBy("wave").applyInArrow(cluster_wave, schema))


def _compute_score_bands(
    top_positives: DataFrame, percent: tuple[int, int]
) -> DataFrame:
    """Compute per-anchor integer score bounds at the two percentages of each positive's score."""

    def build_bound_expr(percentage: int, rounding: str) -> str:
        scaled_score = f"CAST(score AS decimal(19)) * {percentage:d} * 0.01"
        return f"transform(scores, score -> bigint({rounding}({scaled_score})))"

    scores = expr("sort_array(collect_list(struct(position, score))).score AS scores")
    bounds = (
        f"{build_bound_expr(percent[0], 'ceil')} AS lows",
        f"{build_bound_expr(percent[1], 'floor')} AS highs",
    )
    return top_positives.groupBy("anchor").agg(scores).selectExpr("anchor", *bounds)


def _build_triplets(top_positives: DataFrame, hard_negatives: DataFrame) -> DataFrame:
    positive_pairs = top_positives.selectExpr(
        "anchor", "position - 1 band", "id positive_id", "score positive_score"
    )
    return hard_negatives.join(positive_pairs, ["anchor", "band"]).selectExpr(
        "anchor_id",
        "positive_id",
        "position AS rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


class _CandidateSearch:
    """Scans all candidates against one broadcast wave of anchors."""

    def __init__(self, candidates: DataFrame, scale: int, dim: int, block_rows: int):
        self._candidates = candidates
        self._scale = scale
        self._width = dim
        self._block_rows = block_rows

    def best(
        self, wave_anchors: DataFrame, bands: int, count: int, alike: bool
    ) -> DataFrame:
        """Materialise the top matches as ``anchor, anchor_id, band, position, id, score``."""
        scale = self._scale
        dim = self._width
        block_rows = self._block_rows
        broadcast_anchors = wave_anchors.sparkSession.sparkContext.broadcast(
            wave_anchors.toArrow()
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            anchors = broadcast_anchors.value
            if not len(anchors):
                return
            labels = anchors["label"].unique()
            band_search = BandSearch(
                Points.of(anchors, labels, dim),
                anchors["cluster"].to_numpy(),
                _pad_lists(anchors["lows"], bands, HIGHEST),
                _pad_lists(anchors["highs"], bands, LOWEST),
                count,
                alike,
            )
            slices = (
                b[pos : pos + block_rows]
                for b in batches
                for pos in range(0, len(b), block_rows)
            )
            for block in batch_by_weight(slices, len, block_rows):
                rows = _quantise_embeddings(pa.Table.from_batches(block), scale)
                band_search.visit(Points.of(rows, labels, dim))
            match_indices = anchor, band, _ = np.nonzero(band_search.scores > LOWEST)
            columns = {
                "anchor": anchors["anchor"].to_numpy()[anchor],
                "anchor_id": anchors["vec_id"].to_numpy()[anchor],
                "band": band,
                "id": band_search.ids[match_indices],
                "score": band_search.scores[match_indices],
            }
            yield pa.record_batch(columns)

        schema = "anchor long, anchor_id long, band long, id long, score long"
        local_matches = self._candidates.mapInArrow(search_partition, schema)
        try:
            return materialize(
                top_n_per_group(
                    local_matches, ["anchor", "band"], [desc("score"), "id"], count
                )
            )
        finally:
            broadcast_anchors.destroy()


def _pad_lists(lists: pa.ChunkedArray, length: int, fill_value: int) -> np.ndarray:
    padded = pc.list_slice(lists, 0, length, return_fixed_size_list=True)
    return pc.list_flatten(padded).fill_null(fill_value).to_numpy().reshape(-1, length)
