from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest

from flatledger.llm import queries
from flatledger.llm.count_min import CountMinSketch
from flatledger.llm.parcels import FAN_OUT
from flatledger.llm.substrings import remove_repeated_passages
from flatledger.llm.tasks import group_into_blocks
from flatledger.llm.words import Words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_rows,
    prose,
    split_on_whitespace,
    table,
    collect_sorted_tuples,
)
from tests.support import load_rows, task_figures


def brute_force(rows, width):
    first_doc_by_ngram = {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        words, removed = split_on_whitespace(text), set()
        for start in range(len(words) - width + 1):
            if (
                first_doc_by_ngram.setdefault(
                    tuple(words[start : start + width]), doc_id
                )
                != doc_id
            ):
                removed.update(range(start, start + width))
        yield doc_id, len(words), len(removed), [
            w for n, w in enumerate(words) if n not in removed
        ]


@pytest.mark.parametrize(
    ("width", "counters", "fan_out"),
    [
        (1, 4, FAN_OUT),
        (4, 4, FAN_OUT),
        (5, 0.001, FAN_OUT),
        (13, 1, FAN_OUT),
        (4, 4, 3),
    ],
)
def test_matches_brute_force_regardless_of_sketch_collisions(
    spark, width, counters, fan_out
):
    passage = " ".join(prose(0, 20))
    long_text = " ".join(prose(1, 50_000))
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        *(" ".join(prose(seed, seed, 5)) for seed in range(60)),
    ]
    texts += [f"{' '.join(prose(seed, 9))}\n{passage}" for seed in range(40)] + [
        long_text[999:]
    ]
    rows = [
        *enumerate(texts),
        (70, texts[70]),
        (-1, passage),
        (-1, passage),
        (None, texts[30]),
    ]
    result = remove_repeated_passages(
        table(spark, rows), width, 20_000, counters, fan_out
    )
    actual = collect_sorted_tuples(result, "doc_id", "n_words", "n_removed", "text")
    actual = [(*row[:3], split_on_whitespace(row[3])) for row in actual]
    assert sort_rows(actual) == sort_rows(brute_force(rows, width))


def test_preserves_whitespace_and_other_columns(spark):
    texts = ["a b c a b c", " x\ty\na  b\nc z\n", "q\n\na b c ", "a b c", None, "A b c"]
    docs = table(spark, enumerate(texts))
    result = remove_repeated_passages(docs, 3)
    assert set(result.columns) == {*docs.columns, "removed"}
    assert collect_sorted_tuples(
        result, "doc_id", "text", "removed", "block", "`odd.name`"
    ) == [
        (0, texts[0], [], "x", "x"),
        (1, " x\ty\nz\n", [(2, 5)], "x", "x"),
        (2, "q", [(1, 4)], "x", "x"),
        (3, "", [(0, 3)], "x", "x"),
        (4, None, [], "x", "x"),
        (5, "A b c", [], "x", "x"),
    ]


@pytest.mark.parametrize("doc_id", [7, None])
def test_heavily_duplicated_row_is_distributed_across_blocks(spark, doc_id):
    texts = [" ".join(prose(seed, 30)) for seed in range(400)]
    rows = [*enumerate(texts), *[(doc_id, f"{texts[3]} {texts[9]}")] * 400]
    docs = table(spark, rows)
    blocks, _ = group_into_blocks(docs.select("doc_id", "text"), 20_000)
    assert max(collect_sorted_tuples(blocks.count(), "count")) < (100,)
    result = remove_repeated_passages(docs, 13, 20_000)
    actual = collect_sorted_tuples(result, "doc_id", "n_words", "n_removed", "text")
    actual = [(*row[:3], split_on_whitespace(row[3])) for row in actual]
    assert sort_rows(actual) == sort_rows(brute_force(rows, 13))


def test_empty_input(spark):
    assert remove_repeated_passages(table(spark, [])).isEmpty()


def test_sketch_never_underestimates_and_rarely_overestimates(spark):
    keys = prose(3, 6000, 20_000)
    blocks, block_count = group_into_blocks(
        table(spark, enumerate(keys)).select("doc_id", "text"), 100_000
    )
    sketch = CountMinSketch(block_count)

    def hash_words(block):
        return Words(block["text"]).hashes()[0]

    def lookup_levels(block, estimates):
        levels = sketch.levels(hash_words(block), estimates).astype("int32")
        return pa.table({"text": block["text"], "level": levels})

    cogrouped = blocks.cogroup(sketch.estimates(blocks, hash_words))
    levels = set(
        collect_sorted_tuples(
            cogrouped.applyInArrow(lookup_levels, "text string, level int"), "*"
        )
    )
    counts = Counter(keys)
    assert len(levels) == len(counts)
    assert all(level >= counts[key].bit_length() for key, level in levels)
    assert sum(level > counts[key].bit_length() for key, level in levels) < 0.03 * len(
        counts
    )


def test_shuffle_volume_grows_subquadratically_with_block_count(spark):
    def measure_shuffle(block_count):
        rows = (
            (block_id, " ".join(prose(block_id, 400, 10**9)))
            for block_id in range(block_count)
        )
        blocks_df = table(spark, rows, "block long, text string").select(
            "block", "text"
        )
        estimates = CountMinSketch(block_count, fan_out=8).estimates(
            blocks_df.groupBy("block"), lambda block: Words(block["text"]).hashes()[0]
        )
        with task_figures(spark) as metrics:
            assert len(estimates.count().collect()) == block_count
        return metrics["shuffled"]

    # Allow for 4x the blocks and three shuffle rounds instead of two.
    assert measure_shuffle(256) < 7 * measure_shuffle(64)


def test_query_matches_brute_force(spark, data_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in load_rows(data_dir, "documents")]
    expected = [
        (*row[:3], sha256(" ".join(row[3]).encode()).hexdigest())
        for row in brute_force(rows, 13)
    ]
    result = queries.repeated_passages(spark, data_dir)
    columns = ["doc_id", "n_words", "n_removed", "kept_sha256"]
    assert collect_sorted_tuples(result, *columns) == sort_rows(expected)
