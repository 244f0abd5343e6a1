"""Quality filtering of documents that are statistical outliers for their language and source.

Implemented entirely in Spark SQL. The text column is read once and never shuffled.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct

from flatledger.llm.mcd import chi_square_quantile, with_robust_distances
from flatledger.sources.scratch import materialize

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Feature name -> (SQL expression, ridge). The ridge is the variation tolerated even in a group
# with zero variance. Length is deliberately excluded: a long text is not lower quality.
FEATURES = {
    "word_length": ("ln(word_chars / n_words)", 0.1),
    "symbols": ("sqrt(n_symbols / word_chars)", 0.04),
    "repeated_lines": ("ln(n_lines / (n_lines - n_dup_lines))", 0.15),
    "repeated_words": ("ln((n_words + 1) / (n_words + 1 - n_repeat_words))", 0.15),
}

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_SYMBOL_PATTERN = "[#*$%&|<>]"


def evaluate_quality(
    docs: DataFrame,
    group_by: Sequence[str] = ("lang", "source"),
    min_words: int = 50,
    max_repeat_percent: int = 50,
    tail_probability: float = 1e-6,
    prior_weight: int = 4 * len(FEATURES),
) -> DataFrame:
    """Return ``doc_id``, the ``STATISTICS``, ``base_failed``, ``kept`` and ``distance`` per row.

    A document fails the base rules if it has too few words or too many repeated words; null and
    empty texts always fail. The rest are fitted per group and kept unless the tail probability of
    their robust distance, assuming normally distributed features, is below ``tail_probability``.

    Each source's estimate is shrunk toward its language's, and each language's toward the corpus
    estimate. The weights are equal at ``prior_weight`` documents and shrinkage decreases for larger
    groups, so an outlier that is alone in its group does not define its own baseline.
    A null language or source is a regular group key, and identical documents in a group get the
    same result. Duplicate rows and null ids are evaluated like any other row. There is no maximum
    text length, other columns are ignored, and empty input produces empty output.
    """
    group_key = struct(
        *(col(name).alias(f"key_{i}") for i, name in enumerate(group_by))
    )
    base_failed_sql = f"n_words < {max(min_words, 1):d}"
    base_failed_sql += f" OR 100 * n_repeat_words > {max_repeat_percent:d} * n_words"
    stats_df = materialize(
        compute_text_statistics(docs, "doc_id", group_key.alias("peers"))
    )
    stats_df = stats_df.withColumn("base_failed", expr(base_failed_sql))

    features = {name: expr(formula) for name, (formula, _) in FEATURES.items()}
    ridges = {name: ridge for name, (_, ridge) in FEATURES.items()}
    passed_df = stats_df.filter("NOT base_failed").withColumns(features)
    group_cols = [f"peers.key_{i}" for i in range(len(group_by))]
    scored_df = with_robust_distances(
        passed_df, group_cols, ridges, even_at=prior_weight
    ).unionByName(stats_df.filter("base_failed"), allowMissingColumns=True)
    cutoff = math.sqrt(chi_square_quantile(1 - tail_probability, len(FEATURES)))
    kept_sql = f"NOT base_failed AND distance <= {cutoff} AS kept"
    return scored_df.selectExpr(
        "doc_id", *STATISTICS, "base_failed", kept_sql, "distance"
    )


def compute_text_statistics(
    docs: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    """Return ``passthrough_cols`` followed by the ``STATISTICS`` and ``n_lines`` of each ``text``.

    Words are split on ASCII whitespace, and blank lines are ignored. A word counts as repeated if
    it is part of a word trigram that occurs more than once in the text. Duplicate trigrams are
    found by sorting their 64-bit hashes, so no step is quadratic in the text length.
    """
    text_df = docs.select(
        struct(*passthrough_cols).alias("beside"),
        expr("coalesce(string(text), '') AS text"),
    )
    tokenized_df = text_df.selectExpr(
        "beside",
        f"regexp_count(text, r'{_SYMBOL_PATTERN}') AS n_symbols",
        f"array_remove(split(text, r'[{_WHITESPACE_CHARS}]+'), '') AS words",
        f"filter(split(text, '\\n'), line -> line RLIKE r'[^{_WHITESPACE_CHARS}]') AS lines",
    )
    counts_df = tokenized_df.selectExpr(
        "beside",
        """struct(
            bigint(size(words)) AS n_words,
            bigint(length(concat_ws('', words))) AS word_chars,
            bigint(n_symbols) AS n_symbols,
            bigint(size(lines)) AS n_lines,
            bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines) AS counts""",
        """transform(slice(words, 3, size(words)),
            (word, i) -> xxhash64(words[i], words[i + 1], word)) AS triples""",
    )
    # Each step references the previous array more than once. This stops the optimizer from
    # inlining that array's expression into a lambda, where it would be evaluated per element.
    steps = [
        """IF(size(array_distinct(triples)) = size(triples), array(),
            sort_array(transform(triples, (it, n) -> struct(it AS triple, n AS i)))) AS sorted""",
        """filter(sorted, (it, n) ->
            it.triple IN (get(sorted, n - 1).triple, get(sorted, n + 1).triple)).i AS starts""",
        """bigint(size(array_union(starts, flatten(transform(starts, i -> array(i + 1, i + 2))))))
            AS n_repeat_words""",
    ]
    for step in steps:
        counts_df = counts_df.selectExpr("beside", "counts", step)
    return counts_df.select("beside.*", "counts.*", "n_repeat_words")
