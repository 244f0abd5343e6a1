"""Crawl planning: select the listings and pages to read each day."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_distinct, expr, isnotnull, struct

from flatledger.functions.listings import (
    extract_page_count,
    extract_listing_slug,
    extract_listing_type,
    request_url,
)
from flatledger.functions.text import strip
from flatledger.operators.extraction import parse_cards
from flatledger.operators.graphs import shortest_distances
from flatledger.operators.key_filter import bloom_filter_rows
from flatledger.operators.pages import location_links
from flatledger.operators.skew import fits_broadcast, join_lookup, top_n_per_group
from flatledger.schemas import OFFER
from flatledger.sites import POLISH_FLATS, Site
from flatledger.sources.scratch import materialize

LISTING_KEY = ["source", "ds", "listing_url"]
PAGE_KEY = [*LISTING_KEY, "page_idx"]
# Listings with more pages than this are exploded across multiple tasks.
_PAGES_PER_CHUNK = 10_000
# Salt buckets per source and day for the top-N pass that precedes page budget allocation.
_BUDGET_SALT_BUCKETS = 64


def clean_start_urls(lines: DataFrame) -> DataFrame:
    """Trim and deduplicate the URLs of a start file, dropping blank lines."""
    urls = lines.select(strip("listing_url").alias("listing_url"))
    return urls.filter("listing_url != ''").distinct()


def describe_listings(listings: DataFrame, site: Site = POLISH_FLATS) -> DataFrame:
    """Add ``slug`` and ``offer_type`` columns parsed from the listing URL."""
    url = col("listing_url")
    return listings.withColumns(
        {
            "slug": extract_listing_slug(url, site),
            "offer_type": extract_listing_type(url, site),
        }
    )


def filter_expandable_listings(
    start_urls: DataFrame, places: DataFrame, site: Site = POLISH_FLATS
) -> DataFrame:
    """Return the start URLs of places whose links to nearby listings should be followed."""
    listings = describe_listings(start_urls, site)
    expandable = places.filter("is_expandable")
    return join_lookup(listings, expandable, ["slug"], "left_semi").select(
        "listing_url"
    )


def select_listings(
    listings: DataFrame,
    places: DataFrame,
    site: Site = POLISH_FLATS,
    filter_cities: bool = True,
) -> DataFrame:
    """Apply ``describe_listings`` and mark flat listings that pass the city filter ``selected``."""
    city_filter = "is_selected IS TRUE" if filter_cities else "true"
    described = describe_listings(listings, site)
    return (
        join_lookup(described, places.select("slug", "is_selected"), ["slug"], "left")
        .withColumn("selected", expr(f"offer_type IS NOT NULL AND {city_filter}"))
        .drop("is_selected")
    )


def build_daily_listings(
    start_urls: DataFrame,
    places: DataFrame,
    pages: DataFrame,
    site: Site = POLISH_FLATS,
) -> DataFrame:
    """Return the start URLs and their first-page links (one hop) for each day in ``pages``."""
    days = pages.selectExpr("collect_set(ds)").scalar()
    daily_start_urls = start_urls.withColumn("days", days).selectExpr(
        "explode(days) AS ds", "listing_url", "true AS is_start"
    )
    expandable = materialize(filter_expandable_listings(start_urls, places, site))
    read = partial(location_links, site=site)
    links = _read_matching_pages(
        pages.filter("page_idx = 1"), expandable, ["listing_url"], read
    ).selectExpr("ds", "target AS listing_url", "false AS is_start")
    listings = daily_start_urls.unionByName(links).groupBy("ds", "listing_url")
    return listings.agg(bool_or("is_start").alias("is_start"))


def discover_listings(
    start_lines: DataFrame,
    places: DataFrame,
    pages: DataFrame,
    site: Site = POLISH_FLATS,
    filter_cities: bool = True,
) -> DataFrame:
    """Build daily listings from start file lines, classify them and add a ``selected`` flag."""
    listings = build_daily_listings(clean_start_urls(start_lines), places, pages, site)
    return select_listings(listings, places, site, filter_cities).select(
        "ds", "listing_url", "slug", "offer_type", "is_start", "selected"
    )


def get_page_counts(pages: DataFrame, site: Site = POLISH_FLATS) -> DataFrame:
    """Return each listing's latest non-null ``page_count``, parsed from its first page."""
    page_count = extract_page_count(col("html"), site).alias("announced")
    latest_count = (
        "max_by(announced, IF(announced IS NULL, NULL, struct(fetched_at, page_id)))"
    )
    return (
        pages.filter("page_idx = 1")
        .select(*LISTING_KEY, "fetched_at", "page_id", page_count)
        .groupBy(*LISTING_KEY)
        .agg(expr(latest_count).alias("page_count"))
        .filter("page_count IS NOT NULL")
    )


def fan_out(counts: DataFrame) -> DataFrame:
    """Explode each listing into one row per ``page_idx`` from 1 to ``page_count``."""
    chunk_end = f"int(least(page_count, bigint(chunk) + {_PAGES_PER_CHUNK - 1}))"
    # An explicit partition count stops AQE from coalescing the few chunk rows before the explode.
    num_partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        counts.filter("page_count >= 1")
        .withColumn(
            "chunk", expr(f"explode(sequence(1, page_count, {_PAGES_PER_CHUNK}))")
        )
        .repartition(num_partitions, *LISTING_KEY, "chunk")
        .withColumn("page_idx", expr(f"explode(sequence(chunk, {chunk_end}))"))
        .drop("chunk")
    )


def get_pages_to_fetch(pages: DataFrame, site: Site = POLISH_FLATS) -> DataFrame:
    """Return all expected pages of the stored listings, with ``request_url`` and ``is_stored``."""
    stored = (
        pages.filter("html IS NOT NULL")
        .selectExpr(*PAGE_KEY, "true AS found")
        .distinct()
    )
    return (
        fan_out(get_page_counts(pages, site))
        .join(stored, PAGE_KEY, "left")
        .select(
            *PAGE_KEY,
            "page_count",
            request_url(col("listing_url"), col("page_idx"), site).alias("request_url"),
            isnotnull("found").alias("is_stored"),
        )
    )


def get_selected_page_counts(
    listings: DataFrame, pages: DataFrame, site: Site = POLISH_FLATS
) -> DataFrame:
    """Filter ``get_page_counts`` to the listings selected by ``discover_listings``."""
    selected = listings.filter("selected")
    return get_page_counts(pages, site).join(
        selected, ["ds", "listing_url"], "left_semi"
    )


def apply_page_budget(counts: DataFrame, budget: int) -> DataFrame:
    """Keep the first ``budget`` pages per source and day by URL and index, adding ``position``."""
    salted = counts.filter("page_count >= 1").withColumn(
        "heat", expr(f"pmod(hash(listing_url), {_BUDGET_SALT_BUCKETS})")
    )
    page_offset = "sum(page_count) OVER (PARTITION BY source, ds ORDER BY listing_url) - page_count"
    capped_counts = (
        top_n_per_group(salted, ["source", "ds", "heat"], ["listing_url"], budget)
        .withColumn("before", expr(page_offset))
        .filter(f"before < {budget:d}")
        .withColumn("page_count", expr(f"int(least(page_count, {budget:d} - before))"))
    )
    return fan_out(capped_counts).selectExpr(
        "source", "ds", "int(before + page_idx) AS position", "listing_url", "page_idx"
    )


def parse_selected_cards(
    pages: DataFrame,
    counts: DataFrame,
    budget: int | None = None,
    site: Site = POLISH_FLATS,
) -> DataFrame:
    """Run ``parse_cards`` on the pages covered by ``counts``, optionally capped by ``budget``."""
    if budget is not None:
        budgeted = apply_page_budget(counts, budget).groupBy(*LISTING_KEY)
        counts = budgeted.agg(F.max("page_idx").alias("page_count"))
    read = partial(parse_cards, site=site)
    in_page_range = "page_idx BETWEEN 1 AND page_count"
    return _read_matching_pages(
        pages, materialize(counts), LISTING_KEY, read, in_page_range
    )


def run_trial_extraction(
    pages: DataFrame, counts: DataFrame, budget: int, site: Site = POLISH_FLATS
) -> DataFrame:
    """Count the distinct valid records extracted from each page within the budget."""
    budgeted_pages = materialize(apply_page_budget(counts, budget))
    record_counts = (
        _read_matching_pages(
            pages, budgeted_pages, PAGE_KEY, partial(parse_cards, site=site)
        )
        .filter("reason IS NULL")
        .groupBy(*PAGE_KEY)
        .agg(count_distinct(struct(*OFFER.names)).alias("n_records"))
    )
    return budgeted_pages.join(record_counts, PAGE_KEY, "left").selectExpr(
        *budgeted_pages.columns, "coalesce(n_records, 0) AS n_records"
    )


def listing_reach(
    start_lines: DataFrame, pages: DataFrame, site: Site = POLISH_FLATS
) -> DataFrame:
    """Return each known listing with its minimum ``hops`` from a start URL and ``is_stored``."""
    links = location_links(pages, site).selectExpr(
        "listing_url AS node", "target AS neighbour"
    )
    links = materialize(links.distinct())
    distances = shortest_distances(clean_start_urls(start_lines).toDF("node"), links)
    return (
        distances.selectExpr("node AS listing_url", "hops")
        .unionByName(links.selectExpr("neighbour AS listing_url"), True)
        .unionByName(pages.selectExpr("listing_url", "true AS is_stored"), True)
        .groupBy("listing_url")
        .agg(F.min("hops").alias("hops"), expr("any(is_stored IS TRUE) AS is_stored"))
    )


def _read_matching_pages(
    pages: DataFrame,
    lookup: DataFrame,
    join_keys: list[str],
    read: Callable[[DataFrame], DataFrame],
    condition: str = "true",
) -> DataFrame:
    """Apply ``read`` to pages matching the materialized ``lookup`` table, without shuffling HTML.

    A small lookup table is broadcast to filter pages during the scan. A larger one is applied as a
    Bloom filter on its keys, and rows from false positives are then dropped by ``page_id``.
    """

    def filter_pages(candidates: DataFrame) -> DataFrame:
        return (
            join_lookup(candidates, lookup, join_keys)
            .filter(condition)
            .select(candidates.columns)
        )

    if fits_broadcast(lookup):
        return read(filter_pages(pages))
    page_ids = filter_pages(pages.select("page_id", *PAGE_KEY)).select("page_id")
    # The optimizer would push a semi-join below the parsing step and shuffle the HTML.
    return read(bloom_filter_rows(pages, lookup, join_keys)).join(page_ids, "page_id")
