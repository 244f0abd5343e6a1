"""Query entry points that take ``(spark, data_dir)`` and run the operators on corpus tables.

Texts and ids are reported as counts and digests so that runs are easy to compare.
Vocabulary files are loaded from the directory set in ``TOKENIZER_DIR``.
"""

import hashlib
import os
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    expr,
    lit,
    regexp_replace,
    sha2,
    trim,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flatledger.llm.byte_bpe import ByteBpe
from flatledger.llm.chat import format_chats, parse_chat, split_by_length, unescape
from flatledger.llm.hard_negatives import mine_hard_negatives
from flatledger.llm.licenses import load_known_licenses, scan_licenses
from flatledger.llm.merkle import build_manifest, compute_root_from_proof, leaf_digest
from flatledger.llm.near_duplicates import cluster_near_duplicates
from flatledger.llm.phrase_index import build_index, measure_contamination, find_matches
from flatledger.llm.quality import evaluate_quality
from flatledger.llm.sentence_pieces import SentencePieceTokenizer
from flatledger.llm.sharding import assign_shards, link_duplicates
from flatledger.llm.substrings import remove_repeated_passages
from flatledger.llm.tables import create_literal_table
from flatledger.llm.tasks import rows_to_batches, batches_to_rows
from flatledger.llm.token_files import checksum_token_files, write_token_files
from flatledger.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from flatledger.sources.scratch import materialize, create_scratch_folder
from flatledger.sources.tables import table_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"
# Columns covered by the manifest, in hashing order.
MANIFEST_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
# Crawl policy rules as (verdict, host, path prefix).
URL_RULES = [
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
]

_CHAT_DIGEST_SCHEMA = """n_turns long, turns_sha256 string,
    loss_chars long, loss_sha256 string, formatted_chars long"""


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``documents``, ``benchmark``, ``pages``, ``conversations`` or ``embeddings``."""
    return spark.read.parquet(table_path(data_dir, name))


def vocabulary_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file. The directory defaults to ``TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as Simple-8b token files, then read back and checksum each document."""
    output_dir = create_scratch_folder(spark, "tokens")
    docs = read_corpus_table(spark, data_dir)
    write_token_files(
        docs, output_dir, vocabulary_file(WORD_TOKENIZER), end_id=2, word_by_word=True
    )
    return checksum_token_files(spark, output_dir)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard threshold of 0.85."""
    docs = read_corpus_table(spark, data_dir)
    return cluster_near_duplicates(docs, shingle_words=4, threshold=0.85)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows that occur in an earlier document and hash the remaining text."""
    deduplicated_df = remove_repeated_passages(
        read_corpus_table(spark, data_dir).select("doc_id", "text"), window_words=13
    )
    whitespace_pattern = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), whitespace_pattern, " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by row count, co-locating duplicate texts.

    Null texts are treated as empty, and texts are compared by digest regardless of length.
    """
    text_bytes_sql = "binary(coalesce(string(text), ''))"
    docs = materialize(
        read_corpus_table(spark, data_dir).selectExpr(
            "doc_id",
            f"bigint(length({text_bytes_sql})) + 1 AS size",
            f"crc32({text_bytes_sql}) AS text_crc32",
            f"unhex(md5({text_bytes_sql})) AS digest",
        )
    )
    return assign_shards(
        docs.drop("digest"), link_duplicates(docs, "digest"), 8
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def formatted_chat_digests(events: DataFrame) -> DataFrame:
    """Format a chat log, parse it back, and hash each conversation's turns and loss-span text.

    Single-part conversations are hashed in the task that formats them. Hashing is sequential, so
    a multi-part conversation is shuffled to one task, which streams its parts in order.
    """
    single_part_df, multi_part_df = map(format_chats, split_by_length(events))
    schema = StructType(
        [multi_part_df.schema["conv_id"], *StructType.fromDDL(_CHAT_DIGEST_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(batches_to_rows(batches), itemgetter(0))
        return rows_to_batches(
            (
                (conv_id, *_compute_chat_digest(parts))
                for conv_id, parts in conversations
            ),
            arrow_schema,
        )

    sort_keys = "conv_id", asc_nulls_last("part"), "piece"
    sorted_parts_df = multi_part_df.repartition("conv_id").sortWithinPartitions(
        *sort_keys
    )
    return single_part_df.mapInArrow(compute_digests, schema).union(
        sorted_parts_df.mapInArrow(compute_digests, schema)
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licenses in each document and report the most restrictive category."""
    return scan_licenses(read_corpus_table(spark, data_dir), load_known_licenses(spark))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words matched by 10-word benchmark windows, and the matching items."""
    path = f"{create_scratch_folder(spark, 'index')}/segments"
    index = build_index(read_corpus_table(spark, data_dir), path)
    matches = find_matches(
        index, read_corpus_table(spark, data_dir, "benchmark"), window_words=10
    )
    return measure_contamination(index, matches).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's statistics and flag outliers by language and source."""
    quality_df = evaluate_quality(read_corpus_table(spark, data_dir))
    return quality_df.withColumn("distance", F.round("distance", 4))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and return digests of both results."""
    tokenizer = ByteBpe(spark, vocabulary_file(BYTE_RANKS))
    return tokenizer.round_trip(read_corpus_table(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in ``URL_RULES`` and verdict."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    rules = create_literal_table(spark, URL_RULES, ["verdict", "host", "path"])
    return apply_url_rules(pages, rules).drop("url")


def manifest_audit(
    docs: DataFrame, overrides: Mapping[str, Column] | None = None
) -> DataFrame:
    """Build a Merkle manifest grouped by language and verify each document's inclusion proof.

    ``overrides`` maps column names to values to verify in place of the originals. A document is
    ``verified`` if the root computed from those values and its proof matches the manifest root.
    """
    manifest_cols = {name: col(name) for name in MANIFEST_COLUMNS}
    leaves = docs.select(
        "doc_id",
        "lang",
        leaf_digest(list(manifest_cols.values())).alias("leaf"),
        leaf_digest(list({**manifest_cols, **(overrides or {})}.values())).alias(
            "presented"
        ),
    )
    siblings = expr(
        "array_join(transform(proof, step -> step.before || step.after), '')"
    )
    computed_root = compute_root_from_proof(col("presented"), col("proof")).alias(
        "folded_root"
    )
    audit_df = build_manifest(leaves).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        sha2(siblings, 256).alias("proof_sha256"),
        computed_root,
    )
    return audit_df.withColumn("verified", expr("folded_root = root"))


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with SentencePiece plus an EOS id, decode it, and hash both results."""
    tokenizer = SentencePieceTokenizer(spark, vocabulary_file(PIECE_MODEL))
    return tokenizer.round_trip(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def training_triplets(embeddings: DataFrame) -> DataFrame:
    """Mine five positives with ten hard negatives each for every 100th id, searching all rows."""
    return mine_hard_negatives(embeddings, expr("vec_id % 100 = 0"))


def _compute_chat_digest(parts: Iterable[tuple]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for *_, text, spans in parts:
        messages = parse_chat(text)
        loss_text = "".join(
            unescape(text[span["start"] : span["end"]]) for span in spans
        )
        turns_hash.update(
            "".join(f"{role}\n{content}\n" for role, content in messages).encode()
        )
        loss_hash.update(loss_text.encode())
        n_turns += len(messages)
        loss_chars += len(loss_text)
        formatted_chars += len(text)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
