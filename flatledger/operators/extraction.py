"""Parse advert cards into typed offer records or rejection reasons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    exists,
    expr,
    get,
    isnull,
    when,
)

from flatledger.functions import cards as card
from flatledger.functions.evaluation import with_optimizer_barrier, first_matching_case
from flatledger.functions.listings import extract_listing_type
from flatledger.functions.text import empty_to_null
from flatledger.operators.pages import offer_cards
from flatledger.schemas import OFFER_ID, STAGING
from flatledger.sites import POLISH_FLATS, Site

CARD_KEY = ("page_id", "card_no")

# The reason a card is rejected. The first matching condition takes precedence.
_REJECT_REASON_SQL = """CASE WHEN title IS NULL THEN 'no_title'
                  WHEN NOT has_link THEN 'no_link'
                  WHEN NOT is_valid THEN 'bad_location'
                  WHEN status != 'ok' THEN status
                  WHEN get(footer, 0) IS NULL THEN 'no_footer' END"""
# Rejections that occur on normal pages. Any other reason suggests that the markup has changed.
EXPECTED_REASONS = ("one_param", "on_request")


def with_numbers(cards: DataFrame, site: Site = POLISH_FLATS) -> DataFrame:
    """Parse ``no_rooms``, ``price`` and ``area`` where possible, and add a parse ``status``.

    The card's parameters appear in that order, shifted left by one if it has no room count.
    """
    cards = cards.withColumn("no_rooms", card.parse_rooms(get("params", 0), site))
    cards = cards.withColumns(
        {
            "price": card.parse_price(
                expr("get(params, IF(no_rooms IS NULL, 0, 1))"), site
            ),
            "area": card.parse_area(
                expr("get(params, IF(no_rooms IS NULL, 1, 2))"), site
            ),
        }
    )
    status = first_matching_case(
        [
            ("no_params", expr("get(params, 0) IS NULL")),
            ("one_param", expr("size(params) = 1")),
            ("on_request", get("params", 1).contains(site.price_on_request)),
            ("bad_price", isnull("price")),
            ("bad_area", isnull("area")),
        ]
    )
    if site.strict_numbers:
        price_area_params = expr("slice(params, IF(no_rooms IS NULL, 1, 2), 2)")
        is_split = exists(
            price_area_params, lambda text: card.has_split_number(text, site)
        )
        status = status.when(is_split, "split_number")
    return cards.withColumn("status", status.otherwise("ok"))


def with_location(cards: DataFrame, site: Site = POLISH_FLATS) -> DataFrame:
    """Add ``offer_type``, ``is_valid`` and the six location columns (null for invalid locations)."""
    raw_location = col("written")
    parts = col("pieces")
    is_valid = col("is_valid")
    return (
        cards.withColumn("offer_type", extract_listing_type(col("listing_url"), site))
        .withColumn(
            "written",
            card.extract_raw_location(col("place_text"), col("offer_type"), site),
        )
        .withColumn("pieces", card.split_location(raw_location))
        .withColumn("is_valid", card.is_parsable_location(parts))
        .withColumn("offer_location_raw", when(is_valid, empty_to_null(raw_location)))
        .withColumn("place", when(is_valid, card.parse_location_parts(parts)))
        .selectExpr("* EXCEPT (written, pieces, place)", "place.*")
    )


def with_text_fields(cards: DataFrame) -> DataFrame:
    """Add the offer's title, URL and advertiser. Empty strings in these and the id become null."""
    text_columns = {
        OFFER_ID: OFFER_ID,
        "offer_title": "title",
        "offer_url": "url",
        "offer_source": card.extract_advertiser(col("footer")),
    }
    return cards.withColumns(
        {name: empty_to_null(column) for name, column in text_columns.items()}
    )


def parse_cards(
    pages: DataFrame, site: Site = POLISH_FLATS, wary: bool = False
) -> DataFrame:
    """Return one row per card with all parsable fields, and a ``reason`` if it is rejected."""
    cards = with_text_fields(
        with_location(with_numbers(offer_cards(pages, site, wary), site), site)
    )
    return cards.withColumn(
        "reason", with_optimizer_barrier(expr(_REJECT_REASON_SQL))
    ).selectExpr(
        *CARD_KEY, "listing_url", "page_idx", "repairs", "reason", *STAGING.names
    )


def accepted_offers(parsed_cards: DataFrame) -> DataFrame:
    """Return the records of accepted cards, with their page and card keys for lineage."""
    return parsed_cards.filter("reason IS NULL").selectExpr(*CARD_KEY, *STAGING.names)


def rejected_cards(parsed_cards: DataFrame) -> DataFrame:
    """Return rejected cards with the rejection reason and whether it is expected."""
    rejected = parsed_cards.filter("reason IS NOT NULL")
    return rejected.selectExpr(
        *CARD_KEY, "source", "ds", OFFER_ID, "reason"
    ).withColumn("is_expected", col("reason").isin(*EXPECTED_REASONS))


def recover_offers(pages: DataFrame, site: Site = POLISH_FLATS) -> DataFrame:
    """Return all accepted offers, plus those recoverable from cards with malformed markup.

    ``repairs`` lists the defects handled in a card: ``cut_off``, ``missing_end_tag``,
    ``stray_end_tag`` or ``lost_text``. Text that is truncated, overruns its element or contains
    undecodable bytes is discarded: its fields are null, never partial. A repaired card with an
    offer id is still kept, with ``is_complete`` false. A card never takes values from later cards.
    """
    is_complete = "reason IS NULL AND NOT array_contains(repairs, 'lost_text')"
    return (
        parse_cards(pages, site, wary=True)
        .filter(f"({is_complete}) OR (size(repairs) > 0 AND {OFFER_ID} IS NOT NULL)")
        .selectExpr(
            *CARD_KEY, *STAGING.names, "repairs", f"{is_complete} AS is_complete"
        )
    )


def promoted_offers(cards: DataFrame) -> DataFrame:
    """Return offers that a source shows on multiple result pages in one day, with their counts."""
    return (
        cards.filter(f"{OFFER_ID} != ''")
        .groupBy("source", "ds", OFFER_ID, "listing_url")
        .agg(count_distinct("page_idx").alias("n_pages"), count("*").alias("n_cards"))
        .groupBy("source", "ds", OFFER_ID)
        .agg(
            count("*").alias("n_listings"),
            F.sum("n_pages").alias("n_pages"),
            F.sum("n_cards").alias("n_cards"),
        )
        .filter("n_pages >= 2")
    )
