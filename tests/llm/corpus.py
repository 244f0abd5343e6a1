"""Small synthetic corpora for the tests."""

import random
import re

from pyspark.sql.types import StructType

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "One two",
    "naïve café au lait 🙂 é İstanbul ΟΔΟΣ \x00 \x1c \x85 ￿",
    "it's we'll  they've\n\n\n12345 <|endoftext|> !!! ",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    """block rest ids start n_words n_removed kept size shard slot label cell row piece
    segment part digest component_id host path rule verdict""".split()
)


def prose(seed, num_words, vocab_size=5000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def table(spark, rows, schema=DOCUMENT_SCHEMA):
    """Create a three-partition DataFrame with extra columns to expose column name collisions."""
    schema = StructType.fromDDL(schema)
    df = create_df(
        spark, (dict(zip(schema.names, row)) for row in rows), schema
    ).repartition(3)
    extra_columns = [
        f"'x' AS `{name}`"
        for name in [*CONFLICTING_COLUMNS, "odd.name"]
        if name not in schema.names
    ]
    return df.selectExpr("*", *extra_columns)


def collect_sorted_tuples(df, *columns):
    """Collect the given columns as tuples in a deterministic order."""
    return sorted((tuple(row) for row in df.select(*columns).collect()), key=repr)


def sort_rows(rows):
    return sorted(rows, key=repr)
