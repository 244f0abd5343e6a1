"""Parse values from the text fields of an advert card."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    get,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from flatledger.functions.evaluation import first_matching_case, let
from flatledger.functions.text import WHITE_SPACE, empty_to_null, literal_pattern, strip
from flatledger.schemas import MONEY
from flatledger.sites import POLISH_FLATS, Site

LOCATION_FIELDS = ("province", "county", "city", "district", "neighbourhood")


def _extract_before(text: Column, char_class: str, suffix_pattern: str) -> Column:
    """Extract the first run of ``char_class`` followed by ``suffix_pattern``, or ``""`` if none."""
    return regexp_extract(
        text, f"(?U)(?<![{char_class}])([{char_class}]++){suffix_pattern}", 1
    )


def parse_rooms(text: Column, site: Site = POLISH_FLATS) -> Column:
    """Parse the room count, e.g. 3 from ``3 pokoje``."""
    return _extract_before(text, "0-9", f" [{site.room_initials}]").try_cast("int")


def parse_price(text: Column, site: Site = POLISH_FLATS) -> Column:
    """Parse the price, e.g. 2500.50 from ``2 500,50 zł /mc``.

    Periods are not supported as separators: ``1.200 zł`` parses as 200.
    """
    raw_price = _extract_before(text, r"0-9,\s", literal_pattern(site.currency))
    return translate(raw_price, "," + WHITE_SPACE, ".").try_cast(MONEY)


def parse_area(text: Column, site: Site = POLISH_FLATS) -> Column:
    """Parse the area, e.g. 45.5 from ``45,5 m²``.

    Spaces are not supported as separators: ``1 200 m²`` parses as 200.
    """
    raw_area = _extract_before(text, "0-9,", literal_pattern(site.area_unit))
    return nullif(translate(raw_area, ",", ".").try_cast("float"), expr("float('inf')"))


def has_split_number(text: Column, site: Site = POLISH_FLATS) -> Column:
    """Check whether an unsupported separator makes a price or area lose its leading digits."""
    currency = literal_pattern(site.currency)
    area_unit = literal_pattern(site.area_unit)
    return text.rlike(
        rf"(?U)[0-9](?:\.[0-9][0-9,\s]*+{currency}|[.\s][0-9][0-9,]*+{area_unit})"
    )


def extract_advertiser(footer: Column) -> Column:
    """Extract the advertiser from the second footer item, falling back to the first."""
    return coalesce(get(footer, 1), get(footer, 0))


def extract_raw_location(
    place_text: Column, offer_type: Column, site: Site = POLISH_FLATS
) -> Column:
    """Extract the rest of the line after the offer type's phrase; null if the phrase is missing."""
    return first_matching_case(
        (
            regexp_extract(place_text, literal_pattern(phrase) + r"([^\n]*)", 1),
            (offer_type == phrase_type) & place_text.contains(phrase),
        )
        for phrase_type, phrase in site.place_phrases.items()
    )


def split_location(location: Column) -> Column:
    """Split a location on commas, trimming each part and keeping empty parts."""
    # Splitting directly on the regex would recompile it for every row.
    return split(
        regexp_replace(strip(location), r"(?U)(?:(?<!\s)\s++)?,\s*+", ","), ","
    )


def parse_location_parts(parts: Column) -> Column:
    """Map the output of ``split_location`` to a struct of lowercase location fields.

    The first part is the city. Districts are capitalized while counties and provinces are not,
    which distinguishes ``Kraków, Podgórze, Płaszów`` from ``Skawina, krakowski, małopolskie``.
    If there are more than three parts, only the city is populated.
    """
    part_count = size(parts)
    has_district = get(parts, 1).rlike(r"\A\p{Lu}")

    def assign_fields(names: Column) -> Column:
        city, second, third = (get(names, index) for index in range(3))
        return (
            when(~part_count.isin(2, 3), _place(city=city))
            .when(has_district, _place(city=city, district=second, neighbourhood=third))
            .when(part_count == 3, _place(city=city, county=second, province=third))
            .otherwise(_place(city=city, province=second))
        )

    return let(transform(parts, lambda part: empty_to_null(lower(part))), assign_fields)


def _place(**fields: Column) -> Column:
    null_string = expr("string(NULL)")
    return struct(
        *(fields.get(name, null_string).alias(name) for name in LOCATION_FIELDS)
    )


def is_parsable_location(parts: Column) -> Column:
    """Return false if the location is null, or its district-or-region (second) part is blank."""
    is_ambiguous = size(parts).isin(2, 3) & (get(parts, 1) == "")
    return parts.isNotNull() & ~is_ambiguous
