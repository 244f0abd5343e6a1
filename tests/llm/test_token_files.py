import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flatledger.llm import queries, simple8b
from flatledger.llm.text_encoders import TextEncoder, WordEncoder
from flatledger.llm.token_files import TokenFile, read_token_files, write_token_files
from flatledger.operators.skew import HOT_GROUP_ROWS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_rows,
    prose,
    table,
    collect_sorted_tuples,
)
from tests.support import load_rows

RUNS = st.lists(
    st.tuples(
        st.integers(0, 64), st.integers(0, 2), st.sampled_from([1, 2, 7, 61, 250, 1100])
    ),
    max_size=8,
)


@pytest.fixture(scope="module")
def word_tokenizer():
    return queries.vocabulary_file(queries.WORD_TOKENIZER)


def expected_documents(rows, tokenizer_file, end_id=2):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    rows = sorted(
        rows, key=lambda row: (row[0] is None, row[0], (row[1] or "").encode())
    )
    ids = [
        [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, end_id]
        for row in rows
    ]
    return list(
        zip((row[0] for row in rows), accumulate(map(len, ids), initial=0), ids)
    )


@search_settings(deadline=None)
@given(RUNS, st.data())
def test_simple8b_round_trips_arbitrary_values_and_ranges(runs, data):
    values = [
        max(2**bits - 1 - delta, 0) for bits, delta, count in runs for _ in range(count)
    ]
    values = np.array(values, np.uint64)
    start, middle, stop = sorted(
        data.draw(st.integers(0, len(values))) for _ in range(3)
    )
    packed = simple8b.concatenate(
        [simple8b.encode(part) for part in np.split(values, [middle])]
    )
    assert simple8b.decode(packed).tolist() == values.tolist()
    assert simple8b.decode(packed, start, stop).tolist() == values[start:stop].tolist()


@pytest.mark.parametrize("selector", range(15))
def test_simple8b_uses_densest_selector(selector):
    values = np.full(simple8b.COUNTS[selector], 2 ** simple8b.BITS[selector] - 1)
    assert (simple8b.encode(values).words >> np.uint64(60)).tolist() == [selector]


def test_only_oversized_values_are_escaped():
    packed = simple8b.encode(np.array([2**60 - 2, 2**60 - 1, 7, 2**64 - 1], np.uint64))
    assert packed.escapes.tolist() == [2**60 - 1, 2**64 - 1]


@pytest.mark.parametrize(
    ("name", "word_by_word", "end_id"),
    [(queries.WORD_TOKENIZER, True, 2), ("byte_bpe_50k.json", False, 2**62)],
)
def test_edge_case_rows_round_trip_in_order(
    spark, tmp_path, name, word_by_word, end_id
):
    long_text = " ".join(prose(1, 60_000))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (3, "a tie"),
        (None, "last"),
        (-5, long_text),
    ]
    path = str(tmp_path / "with space")
    tokenizer_file = queries.vocabulary_file(name)
    write_token_files(table(spark, rows), path, tokenizer_file, end_id, word_by_word)
    actual = collect_sorted_tuples(
        read_token_files(spark, path), "doc_id", "start", "ids"
    )
    assert actual == sort_rows(expected_documents(rows, tokenizer_file, end_id))


def test_offsets_are_contiguous_across_files_and_orphan_files_are_ignored(
    spark, settings, tmp_path, word_tokenizer
):
    settings({"spark.sql.adaptive.enabled": False})
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 3})
    rows = [(i * 7 % 101, " ".join(prose(i, i))) for i in range(101)]
    write_token_files(
        table(spark, rows), str(tmp_path), word_tokenizer, 2, file_tokens=500
    )
    files = sorted(tmp_path.glob("*.s8b"))
    doc_ids_per_file = [
        TokenFile.parse(np.memmap(file, mode="r")).doc_ids.to_pylist() for file in files
    ]
    assert len(files) > 8 and sum(doc_ids_per_file, []) == list(range(101))

    # Simulate a partially written file left by a lost executor.
    truncated_bytes = files[0].read_bytes()[:80]
    (tmp_path / "tokens-0000000-00000-lost.s8b").write_bytes(truncated_bytes)
    actual = collect_sorted_tuples(
        read_token_files(spark, str(tmp_path)), "doc_id", "start", "ids"
    )
    assert actual == sort_rows(expected_documents(rows, word_tokenizer))
    with pytest.raises(ValueError, match="header"):
        TokenFile.parse(truncated_bytes)
    with pytest.raises(FileExistsError):
        write_token_files(table(spark, rows), str(tmp_path), word_tokenizer, 2)


@pytest.mark.parametrize("hot_id", [5, None])
def test_hot_id_rows_are_distributed_across_files_in_order(
    spark, settings, tmp_path, word_tokenizer, hot_id
):
    settings(
        {"spark.sql.adaptive.coalescePartitions.enabled": False, HOT_GROUP_ROWS: 50}
    )
    rows = [(hot_id, " ".join(prose(0, 40)))] * 300 + [
        (hot_id, text) for text in EDGE_CASE_TEXTS
    ]
    rows += [(doc_id, f"text {doc_id}") for doc_id in range(93)]
    write_token_files(table(spark, rows), str(tmp_path), word_tokenizer, 2)

    files = [TokenFile.parse(file.read_bytes()) for file in tmp_path.glob("*.s8b")]
    assert max(len(file.doc_ids) for file in files) <= 60
    actual = collect_sorted_tuples(
        read_token_files(spark, str(tmp_path)), "doc_id", "start", "ids"
    )
    assert actual == sort_rows(expected_documents(rows, word_tokenizer))


def test_word_encoder_matches_text_encoder(word_tokenizer):
    rng = random.Random(0)
    latin = [chr(code) for code in range(0x180)]
    alphabet = [*latin, *"abAJ .,'s" * 30, "\u0301", "\u030c", "Σ", "<|endoftext|>"]
    texts = ["".join(rng.choices(alphabet, k=30)).encode() for _ in range(3000)]
    # The last text is synthetic invalid UTF-8 with a truncated multibyte character.
    texts = pa.array([*texts, " ".join(latin).encode(), None, b"caf\xc3 a\xff."])
    tokenizer_json = Path(word_tokenizer).read_bytes()
    by_text, by_word = (
        encoder_cls(tokenizer_json).encode(texts)
        for encoder_cls in (TextEncoder, WordEncoder)
    )
    assert all(map(np.array_equal, by_text, by_word))
    with pytest.raises(ValueError, match="whole texts"):
        WordEncoder(Path(queries.vocabulary_file("byte_bpe_50k.json")).read_bytes())


def test_empty_input(spark, tmp_path, word_tokenizer):
    write_token_files(table(spark, []), str(tmp_path), word_tokenizer, 2)
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_query_matches_reference_tokenizer(spark, data_dir, word_tokenizer):
    rows = [(doc["doc_id"], doc["text"]) for doc in load_rows(data_dir, "documents")]
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        for doc_id, start, ids in expected_documents(rows, word_tokenizer)
    ]
    result = queries.packed_token_ids(spark, data_dir)
    assert collect_sorted_tuples(
        result, "doc_id", "start", "n_tokens", "ids_crc32"
    ) == sort_rows(expected)
