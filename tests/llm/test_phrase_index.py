import re
from collections import defaultdict
from hashlib import sha256

import pytest

from flatledger.llm import queries
from flatledger.llm.phrase_index import build_index, measure_contamination, find_matches
from flatledger.operators.skew import BROADCAST_BYTES
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    sort_rows,
    prose,
    table,
    collect_sorted_tuples,
)
from tests.support import load_rows

ITEM_SCHEMA = "item_id long, text string"


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def contains_subsequence(span, ngram):
    remaining = iter(span)
    return all(word in remaining for word in ngram)


def is_shortest_match(span, ngram):
    has_shorter_match = contains_subsequence(span[1:], ngram) or contains_subsequence(
        span[:-1], ngram
    )
    return contains_subsequence(span, ngram) and not has_shorter_match


def brute_force(rows, items, width, slack=0):
    ngram_index = defaultdict(list)
    for item_id, text in items:
        words = terms(text)
        for start in range(max(len(words) - width + 1, bool(words))):
            ngram = words[start : start + width]
            for length in range(len(ngram), len(ngram) + slack + 1):
                ngram_index[ngram[0], ngram[-1], length].append((item_id, ngram))
    lengths = {key[2] for key in ngram_index}
    for doc_id, text in rows:
        words = terms(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                for item_id, ngram in ngram_index.get(
                    (words[start], words[start + length - 1], length), ()
                ):
                    if is_shortest_match(words[start : start + length], ngram):
                        matched_positions.update(range(start, start + length))
                        matched_ids.add(item_id)
        yield doc_id, len(words), len(matched_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize(
    ("width", "slack", "broadcast"), [(4, 0, 10**6), (5, 2, 10**6), (4, 1, 0)]
)
def test_matches_brute_force(spark, tmp_path, settings, width, slack, broadcast):
    settings({BROADCAST_BYTES: broadcast})
    texts = [*EDGE_CASE_TEXTS, "w1 " * 3000, " ".join(prose(1, 30_000, 30))]
    texts += [", ".join(prose(seed, seed, 6)).upper() for seed in range(60)]
    rows = [*enumerate(texts), (40, texts[40]), (40, texts[41]), (None, texts[50])]
    items = [
        (seed, " ".join(prose(-seed, 3 + seed % 9, 6))) for seed in range(100, 120)
    ]
    items += [
        *enumerate(EDGE_CASE_TEXTS),
        items[0],
        (None, texts[55]),
        (99, "w1 " * 12),
    ]

    index = build_index(table(spark, rows), str(tmp_path / "index"))
    matches = find_matches(
        index, table(spark, items, ITEM_SCHEMA), width, slack, query_bytes=600
    )
    actual = collect_sorted_tuples(
        measure_contamination(index, matches), "doc_id", "n_words", "n_hit", "item_ids"
    )
    assert actual == sort_rows(brute_force(rows, items, width, slack))


def test_index_is_not_shuffled_exploded_or_joined_for_large_benchmark(
    spark, tmp_path, as_if_huge, capsys
):
    index = build_index(table(spark, [(1, "a b c")]), str(tmp_path / "index"))
    find_matches(
        index, table(spark, enumerate("abc"), ITEM_SCHEMA), query_bytes=1
    ).explain()
    assert not re.search("Exchange|Generate|Join", capsys.readouterr().out)


def test_matches_report_word_offsets_and_do_not_cross_documents(spark, tmp_path):
    rows = [(1, "x a b c d y a b c"), (2, "z a b"), (3, "c z a q b c")]
    index = build_index(
        table(spark, rows).orderBy("doc_id").coalesce(1), str(tmp_path / "index")
    )
    items = table(spark, [("quiz", "A, b; c. d")], "item_id string, text string")
    exact_matches = [(1, "quiz", 1, 5), (1, "quiz", 6, 9)]
    for slack, expected in [
        (0, exact_matches),
        (1, [*exact_matches, (3, "quiz", 2, 6)]),
    ]:
        matches = find_matches(index, items, 3, slack)
        assert (
            collect_sorted_tuples(matches, "doc_id", "item_id", "start", "end")
            == expected
        )


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])]
)
def test_empty_or_null_input_has_no_matches(spark, tmp_path, rows, items):
    index = build_index(table(spark, rows), str(tmp_path / "index"))
    result = measure_contamination(
        index, find_matches(index, table(spark, items, ITEM_SCHEMA))
    )
    assert collect_sorted_tuples(result, "doc_id", "n_hit", "item_ids") == [
        (row[0], 0, []) for row in rows
    ]


def test_query_matches_brute_force(spark, data_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in load_rows(data_dir, "documents")]
    items = [
        (item["item_id"], item["text"]) for item in load_rows(data_dir, "benchmark")
    ]
    expected = []
    for doc_id, n_words, n_hit, matched_ids in brute_force(rows, items, 10):
        digest = sha256(",".join(sorted(map(str, matched_ids))).encode()).hexdigest()
        expected.append((doc_id, n_words, n_hit, len(matched_ids), digest, n_hit > 0))
    columns = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert any(row[-1] for row in expected)
    assert collect_sorted_tuples(
        queries.benchmark_overlap(spark, data_dir), *columns
    ) == sort_rows(expected)
