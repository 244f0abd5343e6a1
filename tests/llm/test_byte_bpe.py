import base64
import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
import tiktoken

from flatledger.llm import byte_bpe, queries
from flatledger.llm.byte_bpe import SPLIT_PATTERN, ByteBpe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_rows,
    prose,
    table,
    collect_sorted_tuples,
)
from tests.support import load_rows

FRAGMENTS = [*"'''sltvre   \n\n\t19!é語🙂\x1c\x85 \U00010d4a", "'ll", "word", " the"]


@pytest.fixture(scope="module")
def codec(spark):
    return ByteBpe(spark, queries.vocabulary_file(queries.BYTE_RANKS))


@pytest.fixture(scope="module")
def encode_whole():
    lines = Path(queries.vocabulary_file(queries.BYTE_RANKS)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.mark.parametrize(
    ("chunk", "overlap"), [(3, 3), (16, 12), (50, 30), (32_768, 256)]
)
def test_chunked_encoding_matches_unchunked_encoding(
    spark, encode_whole, chunk, overlap
):
    codec = ByteBpe(spark, queries.vocabulary_file(queries.BYTE_RANKS), chunk, overlap)
    rng = random.Random(chunk)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(200))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a b " * 30 + "x" * 200 + " c d" * 30,
        "a" + " " * 300 + "b",
        "語" * 40,
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (1, texts[2]),
        (None, texts[3]),
        (None, texts[3]),
    ]
    encoded = codec.encode(table(spark, rows))
    expected = [
        (doc_id, encode_whole(text), (text or "").encode()) for doc_id, text in rows
    ]
    assert collect_sorted_tuples(
        encoded, "doc_id", "ids", codec.decode("ids")
    ) == sort_rows(expected)


def test_prose_chunks_align_at_every_overlap(spark):
    text = " ".join(prose(1, 2000))
    chunks = byte_bpe._split_into_chunks(
        table(spark, [(1, text)]).select("doc_id", "text"), 500, 50
    )
    pieces = [
        row.text
        for row in byte_bpe._merge_chunks(chunks, 500).orderBy("piece").collect()
    ]
    assert len(pieces) == chunks.count() > 20 and "".join(pieces) == text


def test_pre_token_spanning_overlap_merges_only_adjacent_chunks(
    spark, codec, encode_whole
):
    # Regex engines disagree on whether the recently added character U+0558 is a letter.
    suffix = " a\u0558's b"
    texts = [
        "word " * 6540 + "x" * 600 + " more text" * 12000 + suffix,
        "y" * 110_000 + suffix,
    ]
    docs = table(spark, enumerate(texts)).select("doc_id", "text")
    assert collect_sorted_tuples(codec.encode(docs), "*") == list(
        enumerate(map(encode_whole, texts))
    )
    chunks = byte_bpe._split_into_chunks(docs.filter("doc_id = 0"), 32_768, 256)
    assert byte_bpe._merge_chunks(chunks, 32_768).count() == chunks.count() - 1 == 4


def test_encodes_whitespace_runs_of_any_length(spark, codec, encode_whole):
    lengths = [1, 2, *range(1022, 1028), *range(2047, 2051)]
    texts = [
        f"a{whitespace * n}{suffix}"
        for n in lengths
        for whitespace in " \n"
        for suffix in ("", "b")
    ]
    encoded = codec.encode(table(spark, enumerate(texts)))
    assert dict(collect_sorted_tuples(encoded, "*")) == dict(
        enumerate(map(encode_whole, texts))
    )


def test_very_long_texts_round_trip(spark, codec, encode_whole):
    texts = [
        " ".join(prose(2, 200_000)),
        "ab" * 20_000 + " cd" * 40_000,
        " " * 1_100_000 + "x",
    ]
    encoded = codec.encode(table(spark, enumerate(texts)))
    rows = encoded.select("ids", codec.decode("ids")).orderBy("doc_id").collect()
    assert [row[1].decode() for row in rows] == texts
    assert [row[0] for row in rows[:2]] == list(map(encode_whole, texts[:2]))


def test_handles_invalid_and_empty_input(spark, codec):
    # Synthetic text truncated in the middle of a multi-byte UTF-8 character.
    encoded = codec.encode(spark.sql("SELECT 1 AS doc_id, string(x'61C5') AS text"))
    assert collect_sorted_tuples(encoded, codec.decode("ids")) == [("a�".encode(),)]
    invalid_ids = spark.createDataFrame(
        [(None,), ([None],), ([-1],), ([10**6],)], "ids array<int>"
    )
    assert collect_sorted_tuples(invalid_ids, codec.decode("ids")) == [(None,)] * 4
    assert codec.encode(table(spark, [])).isEmpty()


def test_query_matches_unchunked_encoding(spark, data_dir, encode_whole):
    expected = [
        (
            doc["doc_id"],
            len(ids := encode_whole(doc["text"])),
            sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
            sha256((doc["text"] or "").encode()).hexdigest(),
        )
        for doc in load_rows(data_dir, "documents")
    ]
    result = queries.byte_bpe_round_trip(spark, data_dir)
    columns = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert collect_sorted_tuples(result, *columns) == sort_rows(expected)
