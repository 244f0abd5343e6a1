"""Allow or block pages by host and path, using a Bloom filter cascade in Spark SQL.

Each URL yields a few candidate keys that a rule could match. The candidate keys of the whole
corpus form the cascade's universe, so lookups are exact. Rules are evaluated during the scan,
with no join or shuffle, so host skew has no effect.
"""

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    greatest,
    length,
    lit,
    regexp_extract,
    struct,
    transform,
    translate,
)

from flatledger.llm.bloom_cascade import BYTES_PER_KEY, BloomCascade, build_cascade
from flatledger.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
# The size of one cascade, enough for two million rules. Larger rule sets are applied in shards.
CASCADE_BYTES = 16 * 2**20

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    cascade_bytes: int = CASCADE_BYTES,
) -> DataFrame:
    """Add or replace the ``host``, ``path``, ``rule`` and ``verdict`` columns for each ``url``.

    A rule ``(verdict, host, path)`` matches URLs on its host or any subdomain by path prefix.
    Host matching is ASCII case-insensitive. The longest matching rule applies, and block takes
    precedence on ties. If no rule matches, ``rule`` is null and the verdict is ``default``.

    A URL that is null or lacks ``://`` has an empty host and path. A rule without a host matches
    nothing, and one without a path matches every path. Duplicate rows get the same verdict, there
    is no length limit, and empty input returns no rows. ``pages`` must not change between scans.
    """
    rules = rules.filter("host != ''").select(
        "verdict",
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
    )
    rule_stats = rules.selectExpr(
        "count(*) AS rules",
        f"count_if(verdict IN ('{ALLOW}', '{BLOCK}')) AS valid",
        r"collect_set(size(split(host, r'\.'))) AS depths",
        "collect_set(length(path)) AS lengths",
    ).first()
    if rule_stats.valid < rule_stats.rules or default not in (ALLOW, BLOCK):
        raise ValueError(f"a verdict is either {ALLOW} or {BLOCK}")

    url = coalesce(col("url").cast("string"), lit(""))
    result = pages.drop("host", "path", "rule", "verdict").select(
        struct("*").alias("page"),
        _ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        lit(None)
        .cast("struct<length: int, verdict: string, rule: string>")
        .alias("best"),
    )
    candidates = _candidates(rule_stats.depths, rule_stats.lengths)
    universe = result.select(explode(transform(candidates, _key)).alias("key"))
    rule_keys = rules.select(_key(struct("verdict", "host", "path")).alias("key"))

    n_shards = math.ceil(rule_stats.rules * BYTES_PER_KEY / cascade_bytes)
    for shard in range(n_shards):
        cascade = build_cascade(
            rule_keys.filter(f"pmod(hash(key), {n_shards}) = {shard}"), universe
        )
        result = materialize(result) if shard else result
        result = result.withColumn(
            "best", greatest("best", _best_matching_rule(candidates, cascade))
        )
    verdict = coalesce("best.verdict", lit(default)).alias("verdict")
    return result.select("page.*", "host", "path", "best.rule", verdict)


def _candidates(depths: list[int], lengths: list[int]) -> Column:
    """Generate every rule matching a URL at the given host depths and path lengths."""

    def array_sql(values: list[int]) -> str:
        return f"CAST(array({', '.join(map(str, values))}) AS array<int>)"

    domains = f"array_distinct(transform({array_sql(depths)}, n -> substring_index(host, '.', -n)))"
    prefixes = (
        f"array_distinct(transform({array_sql(lengths)}, n -> substring(path, 1, n)))"
    )
    return expr(
        f"""flatten(flatten(
            transform({domains}, domain ->
                transform({prefixes}, prefix ->
                    transform(array('{ALLOW}', '{BLOCK}'), verdict ->
                        struct(verdict AS verdict, domain AS host, prefix AS path))))))"""
    )


def _best_matching_rule(candidates: Column, cascade: BloomCascade) -> Column:
    def to_sort_key(match: Column) -> Column:
        rule = concat(match["host"], match["path"])
        return struct(
            length(rule).alias("length"),
            match["verdict"].alias("verdict"),
            rule.alias("rule"),
        )

    matches = F.filter(candidates, lambda rule: cascade.contains(_key(rule)))
    return array_max(transform(matches, to_sort_key))


def _key(rule: Column) -> Column:
    """Build a rule's lookup key. The separator cannot occur in a URL's host or path."""
    return concat_ws("#", rule["verdict"], rule["host"], rule["path"])


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
