"""Parse and build URLs for listings (the search results for one place and offer type)."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    when,
)

from flatledger.functions.evaluation import first_matching_case
from flatledger.functions.text import literal_pattern
from flatledger.sites import POLISH_FLATS, Site


def extract_listing_slug(url: Column, site: Site = POLISH_FLATS) -> Column:
    """Extract the place slug: the part of the URL after a known path, minus the last character.

    The last character is assumed to be a trailing slash and is always removed, so a URL
    without one will not match a known place.
    """
    path_pattern = "|".join(map(literal_pattern, site.listing_paths))
    raw_slug = regexp_replace(url, rf"\Ahttps://[^/]+/(?:{path_pattern})", "")
    return left(raw_slug, length(raw_slug) - 1)


def extract_listing_type(url: Column, site: Site = POLISH_FLATS) -> Column:
    """Extract the offer type from a listing URL; null if the listing is not for flats."""
    return first_matching_case(
        (offer_type, url.contains(marker))
        for marker, offer_type in site.type_markers.items()
    )


def extract_page_count(html: Column, site: Site = POLISH_FLATS) -> Column:
    """Extract the total number of result pages from the HTML; null if it is missing."""
    return regexp_extract(html, site.page_count_pattern, 1).try_cast("int")


def request_url(url: Column, page_idx: Column, site: Site = POLISH_FLATS) -> Column:
    """Build the request URL for a listing page. The first page omits the ``page`` parameter."""
    return concat(
        url,
        when(url.contains("?"), "&").otherwise("?"),
        lit(site.page_size_parameter),
        when(page_idx > 1, format_string("&page=%d", page_idx)).otherwise(""),
    )
