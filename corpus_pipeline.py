"""Preprocess raw documents into token ids: filter, deduplicate, decontaminate and tokenize.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage.
All but the last return ``DOCUMENT_COLUMNS``; other columns are dropped, regardless of name. Input
text is not truncated, and empty input produces empty output. Each row is treated as a separate
document, even if its id is duplicated or null. "First" means the smallest id, nulls last, with
ties between duplicate rows broken arbitrarily.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from flatledger.llm.byte_bpe import ByteBpe
from flatledger.llm.near_duplicates import cluster_near_duplicates
from flatledger.llm.phrase_index import build_index, find_matches
from flatledger.llm.quality import evaluate_quality
from flatledger.llm.queries import BYTE_RANKS, read_corpus_table, vocabulary_file
from flatledger.llm.substrings import remove_repeated_passages
from flatledger.llm.tables import apply_with_unique_ids, exclude_documents
from flatledger.session import build_session
from flatledger.sources.scratch import ScratchSpace, materialize, create_scratch_folder

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within each language and source."""
    return _drop_documents(docs, lambda df: evaluate_quality(df).filter("NOT kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first row of each near-duplicate cluster, and all documents with no words."""

    def find_duplicates(df: DataFrame) -> DataFrame:
        clusters = cluster_near_duplicates(df, shingle_words=5, threshold=0.8)
        return clusters.filter("doc_id != component_id")

    return _drop_documents(docs, find_duplicates)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping each only in its first document.

    Documents with all words removed are dropped. Documents with no words removed, including
    those with null or empty text, are unchanged.
    """

    def deduplicate_passages(df: DataFrame) -> DataFrame:
        deduplicated = remove_repeated_passages(df, window_words=50)
        n_chars = expr("IF(n_removed = 0, n_chars, length(text))")
        remaining_docs = deduplicated.filter("n_removed = 0 OR n_removed < n_words")
        return remaining_docs.withColumn("n_chars", n_chars).select(df.columns)

    return apply_with_unique_ids(docs.select(DOCUMENT_COLUMNS), deduplicate_passages)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents sharing a word 10-gram with a benchmark item; keep those with no words."""

    def find_contaminated(df: DataFrame) -> DataFrame:
        index = build_index(df, f"{create_scratch_folder(spark, 'index')}/segments")
        return find_matches(
            index, read_corpus_table(spark, data_dir, "benchmark"), window_words=10
        )

    return _drop_documents(docs, find_contaminated)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and byte-level BPE ``ids`` for each row.

    Rows without text have no tokens.
    """
    encoded = ByteBpe(spark, vocabulary_file(BYTE_RANKS)).encode(docs)
    return encoded.selectExpr("doc_id", "bigint(size(ids)) AS n_tokens", "ids")


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the checkpoint directory.

    After each checkpoint, the previous one and the stage's temporary tables are deleted.
    """
    docs = read_corpus_table(spark, data_dir)
    previous_checkpoint = ScratchSpace()
    for _, stage in STAGES:
        with ScratchSpace() as stage_scratch:
            result = stage(spark, docs, data_dir)
        with ScratchSpace() as checkpoint:
            docs = materialize(result)
        stage_scratch.release()
        previous_checkpoint.release()
        previous_checkpoint = checkpoint
    return docs


def _drop_documents(
    docs: DataFrame, find_rejected: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    documents = docs.select(DOCUMENT_COLUMNS)
    return apply_with_unique_ids(
        documents, lambda df: exclude_documents(df, find_rejected(df))
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
