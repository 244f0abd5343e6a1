"""Scraping configuration for a family of listing sites: URLs, HTML selectors and text patterns."""

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class Site:
    """Site-specific configuration for URL discovery and offer extraction."""

    # URL path segments between the host and the location.
    listing_paths: tuple[str, ...]
    # Maps URL fragments to offer types; the first match is used.
    type_markers: Mapping[str, str]
    # Query parameter that requests the maximum page size.
    page_size_parameter: str
    # Regex that captures the number of result pages.
    page_count_pattern: str
    # ID of the div that links to nearby listings.
    links_id: str
    # ID prefix of article elements that are offer cards; the remainder is the offer ID.
    card_id_prefix: str
    title_class: str
    params_class: str
    footer_class: str
    # Text that precedes the location, by offer type.
    place_phrases: Mapping[str, str]
    # A number is parsed as a room count if the next word starts with one of these characters.
    room_initials: str
    currency: str
    area_unit: str
    price_on_request: str
    # Reject cards containing "1.200 zł" or "1 200 m²" instead of parsing the value as 200.
    strict_numbers: bool = False


POLISH_FLATS = Site(
    listing_paths=(
        "wynajem/mieszkanie/",
        "sprzedaz/mieszkanie/",
        "sprzedaz/nowe-mieszkanie/",
    ),
    type_markers={
        "wynajem": "rent",
        "sprzedaz/mieszkanie": "sell",
        "sprzedaz/nowe-mieszkanie": "sell_new",
    },
    page_size_parameter="nrAdsPerPage=72",
    page_count_pattern='"page_count":"([0-9]+)"',
    links_id="locationLinks",
    card_id_prefix="offer-item-ad_id",
    title_class="offer-item-title",
    params_class="params",
    footer_class="offer-item-details-bottom",
    place_phrases={
        "rent": "Mieszkanie na wynajem: ",
        "sell": "Mieszkanie na sprzedaż: ",
        "sell_new": "Mieszkanie na sprzedaż: ",
    },
    room_initials="pokjeó|",
    currency="zł",
    area_unit=" m²",
    price_on_request="Zapytaj o cenę",
)
