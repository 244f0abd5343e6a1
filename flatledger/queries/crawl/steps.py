"""Individual discovery and extraction steps, for debugging a crawl."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flatledger.operators import extraction, listings, pages
from flatledger.operators.extraction import CARD_KEY
from flatledger.queries import inputs
from flatledger.sources.tables import read_start_urls, read_table


def seed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trimmed, deduplicated URLs from the start file."""
    return listings.clean_start_urls(
        read_start_urls(spark, inputs.restore_start_file(spark, data_dir))
    )


def listing_slug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the location slug from each start URL."""
    return listings.describe_listings(_read_start_urls(spark, data_dir)).drop(
        "offer_type"
    )


def listing_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start URLs that list flats, with their offer type."""
    return (
        listings.describe_listings(_read_start_urls(spark, data_dir))
        .drop("slug")
        .dropna()
    )


def listing_city_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start URLs that list flats in a selected city."""
    places = read_table(spark, data_dir, "crawl_places")
    flagged_listings = listings.select_listings(
        _read_start_urls(spark, data_dir), places
    )
    return flagged_listings.filter("selected").select(
        "listing_url", "slug", "offer_type"
    )


def expandable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start URLs whose location links are followed."""
    places = read_table(spark, data_dir, "crawl_places")
    return listings.filter_expandable_listings(
        _read_start_urls(spark, data_dir), places
    )


def location_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct location links between listings."""
    links = pages.location_links(inputs.pages(spark, data_dir))
    return links.select("listing_url", "target").distinct()


def listing_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's start URLs and followed links, before the city filter is applied."""
    crawl = inputs.crawl(spark, data_dir)
    return listings.build_daily_listings(
        _read_start_urls(spark, data_dir), crawl.places, crawl.pages
    )


def page_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page count reported by each listing on each day."""
    return listings.get_page_counts(read_table(spark, data_dir, "listing_pages"))


def card_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out cards that have only one parameter or a price on request."""
    cards = extraction.with_numbers(inputs.read_cards(spark, data_dir))
    filtered_cards = cards.filter(~col("status").isin(*extraction.EXPECTED_REASONS))
    return filtered_cards.select(*CARD_KEY, "offer_source_id", "params")


def card_title_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's title and URL in their stored form."""
    cards = extraction.with_text_fields(inputs.read_cards(spark, data_dir))
    return cards.select(*CARD_KEY, "offer_title", "offer_url")


def card_advertiser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's raw footer and parsed advertiser."""
    cards = extraction.with_text_fields(inputs.read_cards(spark, data_dir))
    return cards.select(*CARD_KEY, "footer", "offer_source")


def card_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's raw location text and parsed location."""
    cards = extraction.with_location(inputs.read_cards(spark, data_dir))
    return cards.select(*CARD_KEY, "place_text", "offer_location_raw")


def parse_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's raw parameters and parsed room count."""
    return _extract_numeric_field(spark, data_dir, "no_rooms")


def parse_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's raw parameters and parsed price."""
    return _extract_numeric_field(spark, data_dir, "price")


def parse_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's raw parameters and parsed area."""
    return _extract_numeric_field(spark, data_dir, "area")


def _read_start_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.clean_start_urls(read_table(spark, data_dir, "start_urls"))


def _extract_numeric_field(
    spark: SparkSession, data_dir: str, column: str
) -> DataFrame:
    return extraction.with_numbers(inputs.read_cards(spark, data_dir)).select(
        *CARD_KEY, "params", column
    )
