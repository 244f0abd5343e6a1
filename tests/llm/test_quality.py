from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from flatledger.llm import mcd, queries
from flatledger.llm.quality import STATISTICS, evaluate_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_rows,
    prose,
    split_on_whitespace,
    table,
    collect_sorted_tuples,
)
from tests.support import load_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"


def compute_quality_stats(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def written(seed, separator=" "):
    return separator.join(prose(seed, 60 + 5 * seed))


def test_computes_edge_case_stats_and_detects_outliers_per_group(spark):
    edge_cases = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b\n \n \na b\na b\r\n",
        "a b c d " * 40,
        written(9000),
    ]
    rows = [(doc_id, text, None, None) for doc_id, text in enumerate(edge_cases)]
    rows += [(100 + n, written(n), "en", "prose") for n in range(40)]
    rows += [(200 + n, written(n, " | "), "en", "prose") for n in range(8)]
    rows += [(300 + n, written(n, " | "), "en", "tables") for n in range(20)]
    rows += [(400, written(1), "de", "copies")] * 5 + [
        (None, written(2, "$$ "), "fr", "alone")
    ]

    result = evaluate_quality(table(spark, rows, DOCUMENT_SCHEMA))
    actual = collect_sorted_tuples(result, "doc_id", *STATISTICS, "base_failed", "kept")
    expected = sort_rows((row[0], *compute_quality_stats(row[1])) for row in rows)
    assert sort_rows(row[:-1] for row in actual) == expected
    rejected_ids = {row[0] for row in actual if not row[-1]}
    assert rejected_ids == {*range(len(edge_cases) - 1), *range(200, 208), None}


def test_outlier_distance_decreases_gradually_as_source_grows(spark):
    sizes = range(1, 26)
    rows = [(0, written(n % 50), "en", "prose") for n in range(1500)]
    rows += [
        (size, written(1, " | "), "en", f"t{size}")
        for size in sizes
        for _ in range(size)
    ]
    scored_df = evaluate_quality(table(spark, rows, DOCUMENT_SCHEMA)).filter(
        "doc_id > 0"
    )
    _, distances, kept = zip(
        *sorted(set(collect_sorted_tuples(scored_df, "doc_id", "distance", "kept")))
    )
    assert len(kept) == len(sizes) and not kept[0] and kept[18] and kept[19]
    assert -1 < min(np.diff(distances)) and max(np.diff(distances)) < 0


def test_correlated_fit_is_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.95], [0.95, 1]])
    inliers = rng.multivariate_normal([5, -2], covariance, 1600)
    # The outliers are in the normal range on each axis but violate the correlation.
    points = np.vstack([inliers, rng.normal([6.2, -3.2], 0.05, (400, 2))])
    rows = [(i, 1, *point) for i, point in enumerate(points.tolist())]
    rows = table(spark, rows, "id long, kind long, x double, y double").select(
        "id", "kind", *"xy"
    )

    fitted = (
        mcd.with_robust_distances(rows, ["kind"], {"x": 0.01, "y": 0.01})
        .orderBy("id")
        .collect()
    )
    actual = np.array([row.distance for row in fitted])
    centred = points - [5, -2]
    expected = np.sqrt(np.sum(centred @ np.linalg.inv(covariance) * centred, axis=1))
    assert np.corrcoef(actual, expected)[0, 1] > 0.995
    assert actual[1600:].min() > actual[:1600].max()


def test_small_group_fits_match_exhaustive_subset_search(spark):
    rng = np.random.default_rng(1)
    groups = rng.multivariate_normal([0, 0], [[1, 0.6], [0.6, 1]], (5, 12))
    groups[:, :3] += rng.choice([-9, 9], (5, 3, 2))
    rows = [
        (group_id, i, *groups[group_id, i].tolist())
        for group_id in range(5)
        for i in range(12)
    ]
    rows = table(spark, rows, "kind long, id long, x double, y double").select(
        "kind", "id", *"xy"
    )
    fitted = mcd.with_robust_distances(rows, ["kind"], {"x": 0.01, "y": 0.01}).orderBy(
        "kind", "id"
    )

    consistency_factor = mcd.chi_square_cdf(mcd.chi_square_quantile(0.75, 2), 4) / 0.75

    def estimate_covariance(subset):
        return np.cov(
            np.transpose(subset), bias=True
        ) / consistency_factor + 0.01**2 * np.eye(2)

    expected = []
    for points in groups:
        support = min(
            combinations(points, 9),
            key=lambda subset: np.linalg.det(estimate_covariance(subset)),
        )
        centred = points - np.mean(support, axis=0)
        expected += list(
            np.sqrt(
                np.sum(
                    centred @ np.linalg.inv(estimate_covariance(support)) * centred,
                    axis=1,
                )
            )
        )
    assert [row.distance for row in fitted.collect()] == pytest.approx(expected)


def test_chi_square_quantiles():
    assert mcd.chi_square_quantile(0.975, 4) == pytest.approx(11.1433, abs=1e-3)
    assert mcd.chi_square_quantile(0.95, 1) == pytest.approx(3.8415, abs=1e-3)


def test_empty_input(spark):
    assert evaluate_quality(table(spark, [], DOCUMENT_SCHEMA)).isEmpty()


@pytest.mark.parametrize("sample", ["sf0.01", "sf0.1"])
def test_query_matches_brute_force_and_held_out_labels(spark, data_root, sample):
    data_dir = f"{data_root}/{sample}"
    result = queries.quality_verdicts(spark, data_dir)
    actual = collect_sorted_tuples(result, "doc_id", *STATISTICS, "base_failed", "kept")
    expected = [
        (doc["doc_id"], *compute_quality_stats(doc["text"]))
        for doc in load_rows(data_dir, "documents")
    ]
    assert sort_rows(row[:-1] for row in actual) == sort_rows(expected)

    predictions = {row[0]: row[-1] for row in actual if not row[-2]}
    for quality in (0, 1):
        labelled_ids = [
            row["doc_id"]
            for row in load_rows(data_dir, "labels")
            if row["quality"] == quality
        ]
        assert (
            np.mean(
                [
                    predictions[doc_id] == quality
                    for doc_id in labelled_ids
                    if doc_id in predictions
                ]
            )
            > 0.99
        )
