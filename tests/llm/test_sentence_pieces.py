import random
import struct
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from flatledger.llm.prefix_table import PrefixTable
from flatledger.llm.queries import (
    PIECE_MODEL,
    sentence_piece_round_trip,
    vocabulary_file,
)
from flatledger.llm.sentence_pieces import SentencePieceTokenizer, UnsupportedModelError
from tests.llm.corpus import EDGE_CASE_TEXTS, sort_rows, table, collect_sorted_tuples
from tests.support import load_rows


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=vocabulary_file(PIECE_MODEL))


@pytest.fixture(scope="module")
def codec(spark):
    return SentencePieceTokenizer(spark, vocabulary_file(PIECE_MODEL))


def merged(text, scores):
    symbols = list(text)
    while True:
        pairs = enumerate(map("".join, pairwise(symbols)))
        if not (
            candidates := [
                (-scores[pair], pos, pair) for pos, pair in pairs if pair in scores
            ]
        ):
            return symbols
        _, pos, pair = min(candidates)
        symbols[pos : pos + 2] = [pair]


@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=4), st.integers(0, 3), min_size=4
    ),
    st.text("aab?", max_size=40),
)
def test_prefix_table_matches_bpe_merging_with_tied_scores(pieces, text):
    scores = {"a": 0, "b": 0} | pieces
    assert PrefixTable(scores).split(text) == merged(text, scores)


def test_round_trip_matches_sentencepiece(spark, codec, library):
    rng = random.Random(5)
    pieces = [library.id_to_piece(token_id) for token_id in range(library.vocab_size())]
    texts = [
        *EDGE_CASE_TEXTS,
        "<s> </s><unk><0x41>",
        "▁a▁▁b ▁",
        "e" * 200_000,
        "ab cd\n" * 50_000,
    ]
    texts += [f"{' ' * count}x{' ' * count}" for count in range(70)]
    texts += [
        "".join(rng.choices(pieces, k=200)).replace("▁", separator)
        for separator in ("", " ") * 50
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    encoded = [library.encode(text or "", add_eos=True) for _, text in rows]
    assert collect_sorted_tuples(
        codec.round_trip(table(spark, rows)), "*"
    ) == sort_rows(
        (doc_id, ids, library.decode(ids)) for (doc_id, _), ids in zip(rows, encoded)
    )


def test_handles_invalid_utf8_bos_token_and_empty_input(spark, codec, library):
    # Synthetic input with intentionally invalid UTF-8.
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62E282') AS text")
    expected = library.encode(b"a\xffb\xe2\x82", add_bos=True)
    assert collect_sorted_tuples(
        codec.encode(invalid_utf8_df, begin=True, end=False), "ids"
    ) == [(expected,)]
    assert collect_sorted_tuples(
        codec.encode(table(spark, [(1, None)]), begin=True), "ids"
    ) == [([1, 2],)]
    assert collect_sorted_tuples(
        codec.round_trip(table(spark, [(1, "")]), end=False), "*"
    ) == [(1, [], "")]
    assert codec.encode(table(spark, [])).isEmpty()


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, codec, library):
    rng = random.Random(6)
    edge_case_pieces = [
        "<unk>",
        "<s>",
        "</s>",
        "<0x20>",
        "<0xC3>",
        "<0xA9>",
        "<0xE2>",
        "▁",
        "▁▁",
        "▁a",
        "b",
    ]
    sequences = [
        library.piece_to_id(rng.choices(edge_case_pieces, k=1 + i % 6))
        for i in range(600)
    ]
    invalid_sequences = [None, [5, None], [-1], [library.vocab_size()]]
    ids_df = table(
        spark,
        enumerate([*sequences, [], *invalid_sequences]),
        "doc_id long, ids array<int>",
    )
    expected = [*map(library.decode, sequences), "", *[None] * len(invalid_sequences)]
    assert dict(collect_sorted_tuples(ids_df, "doc_id", codec.decode("ids"))) == dict(
        enumerate(expected)
    )


def field(field_number, payload):
    """Encode a length-delimited protobuf field. Appending it to a model overrides those settings."""
    length_bytes, size = [], len(payload)
    while size > 127:
        size, low_bits = divmod(size, 128)
        length_bytes.append(128 + low_bits)
    return bytes([8 * field_number + 2, *length_bytes, size]) + payload


def read_base_model():
    return Path(vocabulary_file(PIECE_MODEL)).read_bytes()


def model_without_bytes():
    """A tiny merge-type model with no byte fallback, made up for the test."""
    piece_types = {"<unk>": 2, "<s>": 3, "</s>": 3} | dict.fromkeys(
        ["ab", "▁a", "▁ab", *"▁ab"], 1
    )
    pieces = (
        field(1, piece.encode()) + struct.pack("<BfBB", 0x15, -rank, 0x18, piece_type)
        for rank, (piece, piece_type) in enumerate(piece_types.items())
    )
    return b"".join(field(1, piece) for piece in pieces) + field(2, b"\x18\x02")


def case_folding_rules():
    return SentencePieceNormalizer(rule_name="nmt_nfkc_cf").serialized_normalizer_spec()


# NormalizerSpec tags: 0x18 add_dummy_prefix, 0x20 remove_extra_whitespaces, 0x28 escape_whitespaces.
MODEL_VARIANTS = {
    "trimming": lambda: read_base_model() + field(3, b"\x20\x01"),
    "no leading space": lambda: read_base_model() + field(3, b"\x18\x00"),
    "both": lambda: read_base_model() + field(3, b"\x18\x00\x20\x01"),
    "case folding": lambda: read_base_model()
    + field(3, case_folding_rules() + b"\x18\x01\x28\x01"),
    "no byte fallback": model_without_bytes,
}


@pytest.mark.parametrize("name", MODEL_VARIANTS)
def test_model_variants_match_sentencepiece(spark, tmp_path, name):
    (path := tmp_path / "other.model").write_bytes(MODEL_VARIANTS[name]())
    reference = SentencePieceProcessor(model_file=str(path))
    tokenizer = SentencePieceTokenizer(spark, str(path))
    rng = random.Random(7)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices("aab  ▁\tÉ①ﬁ?😀", k=i % 9)) for i in range(400)),
    ]
    encoded = [reference.encode(text or "") for text in texts]
    result = tokenizer.round_trip(table(spark, enumerate(texts)), end=False)
    expected = (
        (doc_id, ids, reference.decode(ids) or "") for doc_id, ids in enumerate(encoded)
    )
    assert collect_sorted_tuples(result, "*") == sort_rows(expected)

    edge_case_pieces = ["<unk>", "</s>", "<0x20>", "<0xC3>", "▁", "▁", "▁▁", "▁a", "b"]
    sequences = [
        reference.piece_to_id(rng.choices(edge_case_pieces, k=1 + i % 5))
        for i in range(400)
    ]
    ids_df = table(spark, enumerate(sequences), "doc_id long, ids array<int>")
    decoded = dict(collect_sorted_tuples(ids_df, "doc_id", tokenizer.decode("ids")))
    assert decoded == dict(enumerate(map(reference.decode, sequences)))


def test_rejects_unigram_model(spark, tmp_path):
    (tmp_path / "unigram.model").write_bytes(read_base_model() + field(2, b"\x18\x01"))
    with pytest.raises(UnsupportedModelError):
        SentencePieceTokenizer(spark, str(tmp_path / "unigram.model"))


def test_query_digests_match_sentencepiece_on_full_sample(spark, data_dir, library):
    def build_expected_row(doc):
        ids = library.encode(doc["text"] or "", add_eos=True)
        texts = " ".join(map(str, ids)), library.decode(ids)
        return (
            doc["doc_id"],
            len(ids),
            *(sha256(text.encode()).hexdigest() for text in texts),
        )

    expected = sort_rows(map(build_expected_row, load_rows(data_dir, "documents")))
    assert (
        collect_sorted_tuples(sentence_piece_round_trip(spark, data_dir), "*")
        == expected
    )
