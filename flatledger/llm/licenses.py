"""Detect licences by the digest of their canonical form, in Spark SQL.

Canonicalisation follows the SPDX matching guidelines: case, whitespace, punctuation, list numbers,
copyright statements, holder names and spelling variants are ignored. All other words are
significant, so a modified licence or a mere mention of one does not match. Only digests are
shuffled.

A short notice must match a whole text, paragraph or sentence. A longer licence text may span any
number of them: the catalogue stores its opening, length and closing, which locate the span to hash.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    struct,
    when,
    xxhash64,
)

from flatledger.functions.evaluation import with_optimizer_barrier, let
from flatledger.llm.license_texts import (
    CATEGORIES,
    RESERVED,
    iter_catalogue,
    read_long_license_digests,
)
from flatledger.llm.tables import create_literal_table
from flatledger.operators.skew import join_lookup
from flatledger.sources.scratch import materialize_narrow

DIGEST_COLUMNS = ["license", "category", "digest", "opening", "length", "closing"]

# Maps each spelling variant to its canonical spelling.
SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "merchantibility": "merchantability",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "utilis": "utiliz",
    "whilst": "while",
}
# Words that mark the start of licence terms. They are never treated as part of a holder's name.
TERM_WORDS = """all commercial confidential distributed do for licenced licensed may no non
    noncommercial not only permission proprietary redistribution released spdx this use""".split()

# A copyright statement starts a line, after any comment markers or a licence title. It ends with
# its sentence or line, or where the terms begin. Initials and company suffixes do not end a sentence.
_COPYRIGHT_PATTERN = rf"""(?mx) ( ^ [^\p{{L}}\p{{N}}©(\n]*+ | licen[cs]e \h (?: \( \w+ \) \h )? )
    (?: copyright \h* (?: \(c\) | [©\d<\[] ) | \(c\) \h* \d{{4}} | © ) .{{0,200}}?
    (?: $ | ; | (?<! \h \p{{L}} ) \. (?= \h+ \p{{L}} ) (?! \h+ (?: and | inc | ltd ) \b )
      | (?= \b (?: {"|".join(TERM_WORDS)} ) \b ) )"""
_LIST_NUMBER_PATTERN = r"(?m)(?:^[^\p{L}\p{N}(\n]*+|([.:;]\h++))\(?\d{1,2}[.)]\h"
_SENTENCE_END_PATTERN = r"[.!?]\h++(?=\p{L})"
# Matches the holder names in the canonical text of short licences.
_HOLDER_PATTERN = """(?x) (neitherthenameof | isprovidedby | providedasisand | innoeventshall) .{1,80}?
    (?= northenames | asisandany | disclaims | beliable)"""
_ALL_RIGHTS_RESERVED = "allrightsreserved"

# Minimum canonical length for span matching, and the length of the opening and closing anchors.
_FRAMED, _EDGE = 128, 24


def load_known_licenses(spark: SparkSession) -> DataFrame:
    """Load the built-in catalogue in the format returned by ``compute_license_digests``."""
    short_digests = compute_license_digests(
        create_literal_table(spark, iter_catalogue(), ["license", "category", "text"])
    )
    long_digests = create_literal_table(
        spark, read_long_license_digests(), DIGEST_COLUMNS
    )
    return short_digests.unionByName(
        long_digests.withColumn("length", col("length").cast("int"))
    )


def compute_license_digests(license_texts: DataFrame) -> DataFrame:
    """Build a ``DIGEST_COLUMNS`` catalogue from rows of ``license``, ``category`` and ``text``."""
    canonical_text = with_optimizer_barrier(
        _join_canonical_lines(_canonicalise_lines("text"))
    ).alias("form")
    return (
        license_texts.select("license", "category", canonical_text)
        .filter("form != ''")
        .selectExpr(
            "license",
            "category",
            "sha2(form, 256) AS digest",
            f"left(form, {_EDGE}) AS opening",
            "length(form) AS length",
            f"right(form, {_EDGE}) AS closing",
        )
    )


def scan_licenses(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Match each ``text`` and its parts against a catalogue from ``compute_license_digests``.

    Returns ``doc_id``, the text's ``canonical_sha256``, ``whole_license`` if the whole text is a
    licence, the sorted ``licenses`` that match the whole text or otherwise its parts, and the
    strictest ``category``. A category outside ``CATEGORIES`` ranks as the strictest. A text shared
    by several licences matches all of them, with the first by name as ``whole_license``. "All
    rights reserved" is treated as boilerplate and not reported when a full licence text or
    standard header is also present.

    Null and empty texts match nothing, and there is no length limit. Rows with the same id
    (including null) and text are deduplicated. Other columns are ignored, and empty input returns
    an empty result.
    """
    catalogue = materialize_narrow(catalogue)
    category_rank = nullif(
        array_position(lit(list(CATEGORIES)), col("category")), lit(0)
    )
    strictness = coalesce(category_rank, lit(len(CATEGORIES) + 1)).alias("strictness")
    entry = struct(strictness, "category", "license", "length")
    digest_lookup = materialize_narrow(
        catalogue.groupBy("digest").agg(collect_set(entry).alias("found"))
    )

    has_long_match = f"array_max(anywhere.length) >= {_FRAMED}"
    embedded_licenses = (
        f"filter(anywhere, it -> NOT (it.license = '{RESERVED}' AND {has_long_match}))"
    )
    return (
        join_lookup(
            _compute_part_digests(docs, catalogue), digest_lookup, ["digest"], "left"
        )
        .filter("is_whole OR found IS NOT NULL")
        .groupBy("doc_id", "variant")
        .agg(
            expr("max(digest) FILTER (WHERE is_whole) AS canonical_sha256"),
            expr("max(found) FILTER (WHERE is_whole) AS whole"),
            expr("flatten(collect_set(found)) AS anywhere"),
        )
        .withColumn("found", coalesce("whole", expr(embedded_licenses)))
        .selectExpr(
            "doc_id",
            "canonical_sha256",
            "array_min(whole.license) AS whole_license",
            "sort_array(array_distinct(found.license)) AS licenses",
            "array_max(found).category AS category",
        )
    )


def _compute_part_digests(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Hash each text, its paragraphs and sentences, and any candidate spans for long licences."""
    pattern = (
        f"opening || '.{{' || (length - {2 * _EDGE}) || '}}' || closing AS pattern"
    )
    span_patterns = catalogue.filter(f"length >= {_FRAMED}").selectExpr(
        f"collect_set((opening, {pattern}))"
    )
    # Extract a fixed-length prefix from each sentence start, reading across line breaks.
    sentence_prefixes = (
        rf"regexp_extract_all(lines, r'(?m)^(?=(.(?:\n*+.){{{_EDGE - 1}}}))')"
    )
    candidate_spans = """transform(filter(frames, frame -> array_contains(openings, frame.opening)),
        frame -> regexp_extract_all(entire, frame.pattern, 0))"""
    parts = rf"""array_distinct(concat(
        array(entire),
        transform(split(lines, r'\n\n+'), paragraph -> replace(paragraph, '\n')),
        split(lines, '\n'),
        IF(size(openings) = 0, array(), flatten({candidate_spans}))))"""
    text_hash = xxhash64("text").alias("variant")
    lines = _canonicalise_lines("text").alias("lines")
    return (
        docs.select("doc_id", text_hash, lines, span_patterns.scalar().alias("frames"))
        .withColumn("entire", _join_canonical_lines(col("lines")))
        .withColumn(
            "starts",
            expr(rf"transform({sentence_prefixes}, start -> replace(start, '\n'))"),
        )
        .withColumn("openings", array_intersect("starts", "frames.opening"))
        .selectExpr("doc_id", "variant", f"posexplode_outer({parts})")
        .selectExpr(
            "doc_id", "variant", "pos = 0 AS is_whole", "sha2(col, 256) AS digest"
        )
    )


def _canonicalise_lines(column: str) -> Column:
    """Normalise text to lower-case alphanumeric lines, starting a new line for each sentence."""
    text = lower(coalesce(col(column).cast("string"), lit("")))
    for pattern, replacement in (
        (_COPYRIGHT_PATTERN, "$1\n"),
        (_LIST_NUMBER_PATTERN, "$1"),
        (_SENTENCE_END_PATTERN, "\n"),
    ):
        text = regexp_replace(text, pattern, replacement)
    for variant, canonical in SPELLINGS.items():
        text = replace(text, lit(variant), lit(canonical))
    return regexp_replace(text, r"[^\p{L}\p{N}\n]+", "")


def _join_canonical_lines(lines: Column) -> Column:
    """Concatenate canonical lines, removing holder names and non-trailing "all rights reserved"."""

    def strip_holder_names(text: Column) -> Column:
        stripped = regexp_replace(text, _HOLDER_PATTERN, "$1")
        return when(text.contains("innoeventshall"), stripped).otherwise(text)

    joined = regexp_replace(
        replace(lines, lit("\n")), f"{_ALL_RIGHTS_RESERVED}(?=.)", ""
    )
    return let(joined, strip_holder_names)
