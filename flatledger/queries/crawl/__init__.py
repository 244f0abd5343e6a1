"""Queries that extract offer records from start URLs and stored pages."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from flatledger.functions.cards import LOCATION_FIELDS
from flatledger.functions.snapshots import snapshot_name
from flatledger.operators import extraction, listings, pages
from flatledger.operators.extraction import CARD_KEY
from flatledger.plans.snapshots import take_snapshots
from flatledger.queries import inputs
from flatledger.sources.tables import read_start_urls, read_table
from flatledger.sources.warehouse import REJECTED_CARDS


def listing_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover, classify and filter daily listings from the start URLs and their location links."""
    start_lines = read_start_urls(spark, inputs.restore_start_file(spark, data_dir))
    places = read_table(spark, data_dir, "crawl_places")
    return listings.discover_listings(
        start_lines, places, inputs.pages(spark, data_dir)
    )


def listing_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's link depth from the start URLs, to find unreachable listings."""
    start_lines = read_table(spark, data_dir, "start_urls")
    return listings.listing_reach(start_lines, inputs.pages(spark, data_dir))


def page_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each listing's pagination into pages and flag those still to be fetched."""
    return listings.get_pages_to_fetch(read_table(spark, data_dir, "listing_pages"))


def page_budget(spark: SparkSession, data_dir: str, budget: int = 3) -> DataFrame:
    """Run a trial extraction on the first ``budget`` pages of each source and day."""
    crawl = inputs.crawl(spark, data_dir)
    discovered_listings = listings.discover_listings(
        crawl.start_lines, crawl.places, crawl.pages
    )
    page_counts = listings.get_selected_page_counts(discovered_listings, crawl.pages)
    return listings.run_trial_extraction(crawl.pages, page_counts, budget)


def offer_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every offer card with its raw text fields, for diagnosing site changes."""
    return (
        inputs.read_cards(spark, data_dir)
        .select(*CARD_KEY, *pages.CARD_SCHEMA.names)
        .drop("repairs")
    )


def card_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's room count, price and area, or a status explaining why they are null."""
    cards = extraction.with_numbers(inputs.read_cards(spark, data_dir))
    numeric_columns = ("no_rooms", "price", "area")
    value_exprs = (
        f"IF(status = 'ok', {name}, NULL) AS {name}" for name in numeric_columns
    )
    return cards.selectExpr(*CARD_KEY, "status", *value_exprs)


def location_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each card's location into province, county, city, district and neighbourhood."""
    cards = extraction.with_location(inputs.read_cards(spark, data_dir))
    return cards.select(
        *CARD_KEY, "offer_type", "is_valid", "offer_location_raw", *LOCATION_FIELDS
    )


def extract_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a typed offer record for every accepted card."""
    return extraction.accepted_offers(
        extraction.parse_cards(inputs.pages(spark, data_dir))
    )


def extract_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every card that yields no record, and return the quarantine table."""
    rejects = extraction.rejected_cards(
        extraction.parse_cards(inputs.pages(spark, data_dir))
    )
    warehouse = inputs.create_scratch_warehouse(spark, data_dir)
    with warehouse.transaction() as txn:
        txn.replace_parts(REJECTED_CARDS, rejects, snapshot_name())
    return warehouse.read(REJECTED_CARDS)


def broken_markup_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all offers, even from truncated or misnested HTML, and report the repairs applied."""
    return extraction.recover_offers(inputs.pages(spark, data_dir))


def damaged_page_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover offers from truncated, corrupted or non-UTF-8 responses."""
    return extraction.recover_offers(inputs.damaged_pages(spark, data_dir))


def promoted_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offers that a site repeats across its result pages within a day."""
    return extraction.promoted_offers(inputs.read_cards(spark, data_dir))


def pages_to_snapshot(
    spark: SparkSession,
    data_dir: str,
    day: dt.date | None = None,
    page_limit: int | None = None,
    filter_cities: bool = True,
) -> DataFrame:
    """Extract one day or all days into CSV snapshots, and return the snapshot rows."""
    warehouse = inputs.create_scratch_warehouse(spark, data_dir)
    crawl = inputs.crawl(
        spark, data_dir, page_limit=page_limit, filter_cities=filter_cities
    )
    take_snapshots(warehouse, crawl, day)
    return warehouse.snapshot_rows(crawl.is_trial).drop("file_name")
