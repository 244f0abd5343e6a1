import random
import re

import pytest
from pyspark.sql.functions import col

from flatledger.llm import queries
from flatledger.llm.bloom_cascade import BYTES_PER_KEY, build_cascade
from flatledger.llm.url_filter import apply_url_rules
from tests.llm.corpus import ascii_lower, sort_rows, table, collect_sorted_tuples
from tests.support import load_rows

PAGES = "page_id long, url string"
RULES = "verdict string, host string, path string"
COLUMNS = ["page_id", "host", "path", "rule", "verdict"]
# Synthetic URLs.
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "https://example.org",
    "https://example.org?to=/es/",
    "HTTP://WWW.Example.ORG/es/x#top",
    "https://notexample.org/es/",
    "https://example.org/ES/",
    "https://example.org:80/es/",
    "https://É.example.org/en/1\n?next=http://com/de/",
    "https://" + "a." * 50_000 + "com/de/" + "x" * 100_000,
    "://org/",
]


def brute_force(pages, rules):
    for page_id, url in pages:
        _, _, rest = (url or "").partition("://")
        host, slash, path = re.split("[?#]", rest)[0].partition("/")
        host, path = ascii_lower(host), slash + path
        matches = [
            (len(domain + prefix), verdict, domain + prefix)
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        _, verdict, rule = max(matches, default=(0, "allow", None))
        yield page_id, host, path, rule, verdict


def test_cascade_eliminates_bloom_filter_false_positives(spark):
    universe = spark.range(50_000).selectExpr(
        "string(id) AS key", "id % 25 = 0 AS is_listed"
    )
    cascade = build_cascade(universe.filter("is_listed"), universe)
    key, is_listed = col("key"), col("is_listed")
    assert not universe.filter(cascade.levels[0].passes(key) != is_listed).isEmpty()
    assert universe.filter(cascade.contains(key) != is_listed).isEmpty()
    assert len(cascade.levels) > 3
    assert sum(len(level.bits) for level in cascade.levels) < 2000 * BYTES_PER_KEY / 4


def test_edge_case_urls_with_rules_split_across_two_cascades(spark):
    rng = random.Random(0)

    def random_host_and_path():
        host = ".".join(rng.choices("abc", k=rng.randint(1, 4)))
        return host, "/".join(["", *rng.choices("xyż", k=rng.randint(0, 3))])

    rules = [
        *queries.URL_RULES,
        *((rng.choice(["allow", "block"]), *random_host_and_path()) for _ in range(80)),
    ]
    pages = list(
        enumerate(
            [
                *EDGE_CASE_URLS,
                *("http://" + "".join(random_host_and_path()) for _ in range(500)),
            ]
        )
    )
    pages += [pages[5], (None, pages[5][1])]
    result = apply_url_rules(
        table(spark, pages, PAGES), table(spark, rules, RULES), cascade_bytes=400
    )
    assert collect_sorted_tuples(result, *COLUMNS) == sort_rows(
        brute_force(pages, rules)
    )


def test_empty_pages_unusable_rules_and_invalid_verdict(spark):
    pages = table(spark, [(1, "http://a/b")], PAGES)
    assert apply_url_rules(
        pages.limit(0), table(spark, queries.URL_RULES, RULES)
    ).isEmpty()
    unmatched_df = apply_url_rules(
        pages, table(spark, [("allow", None, "/")], RULES), default="block"
    )
    assert collect_sorted_tuples(unmatched_df, *COLUMNS) == [
        (1, "a", "/b", None, "block")
    ]
    with pytest.raises(ValueError, match="verdict"):
        apply_url_rules(pages, table(spark, [("maybe", "a", "/")], RULES))


def test_url_verdicts_matches_brute_force_without_join(spark, data_dir, capsys):
    pages = [(page["page_id"], page["url"]) for page in load_rows(data_dir, "pages")]
    result = queries.url_verdicts(spark, data_dir)
    assert result.columns == COLUMNS
    assert collect_sorted_tuples(result, *COLUMNS) == sort_rows(
        brute_force(pages, queries.URL_RULES)
    )
    result.explain()
    assert not re.search("Join|Exchange|Python|html", capsys.readouterr().out)
