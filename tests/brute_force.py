"""Naive reference implementations of jobs not expressible in SQL, one page or day at a time."""

import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from functools import cache
from html.parser import HTMLParser
from itertools import groupby
from xml.etree.ElementTree import TreeBuilder

import numpy as np

from flatledger.schemas import OFFER, OPEN_END_DATE, STAGING
from tests.support import sort_key

LOCATION_COLUMNS = [
    "offer_location_raw",
    "province",
    "county",
    "city",
    "district",
    "neighbourhood",
]


class _HtmlTreeParser(HTMLParser):
    """Build an element tree using the standard library's HTML tokenizer."""

    def __init__(self):
        super().__init__()
        self.builder, self.open = TreeBuilder(), []
        self.handle_starttag("page", [])

    def handle_starttag(self, tag, attrs):
        if tag in ("ul", "div", "p", "article"):
            self.handle_endtag("p")
        if tag == "li" and self.open[-1] == "li":
            self.handle_endtag("li")
        self.builder.start(tag, {name: value or "" for name, value in reversed(attrs)})
        self.open.append(tag)
        if tag in ("br", "img", "meta"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        while tag in self.open:
            self.builder.end(self.open[-1])
            if self.open.pop() == tag:
                break

    def handle_data(self, data):
        self.builder.data(data)


@cache
def _parse_html(html):
    parser = _HtmlTreeParser()
    parser.feed(html or "")
    parser.close()
    parser.handle_endtag("page")
    return parser.builder.close()


def _find_first(root, tag="*", of_class=None):
    elements = root.iterfind(f".//{tag}")
    return next(
        (e for e in elements if not of_class or of_class in e.get("class", "").split()),
        None,
    )


def _get_text(element):
    return None if element is None else "".join(element.itertext())


def _get_list_items(element):
    return (
        None
        if element is None
        else [_get_text(item).strip() for item in element.iter("li")]
    )


def links(html):
    container = _parse_html(html).find(".//div[@id='locationLinks']")
    anchors = [] if container is None else container.iterfind(".//a[@href]")
    return {anchor.get("href") for anchor in anchors} - {"#"}


def extract_cards(pages):
    """Yield each card's raw text fields together with the columns of its page."""
    for page in pages:
        articles = _parse_html(page["html"]).iter("article")
        offer_articles = [
            a for a in articles if a.get("id", "").startswith("offer-item-ad_id")
        ]
        for card_no, article in enumerate(offer_articles, 1):
            anchor = _find_first(article, "a")
            yield page | {
                "card_no": card_no,
                "offer_source_id": article.get("id").removeprefix("offer-item-ad_id"),
                "title": _get_text(_find_first(article, of_class="offer-item-title")),
                "has_link": anchor is not None,
                "url": None if anchor is None else anchor.get("href"),
                "place_text": _get_text(_find_first(article, "p")),
                "params": _get_list_items(_find_first(article, "ul", "params")),
                "footer": _get_list_items(
                    _find_first(article, "div", "offer-item-details-bottom")
                ),
            }


def offer_type(url):
    markers = {
        "wynajem": "rent",
        "sprzedaz/mieszkanie": "sell",
        "sprzedaz/nowe-mieszkanie": "sell_new",
    }
    return next((name for marker, name in markers.items() if marker in url), None)


def slug(url):
    path_pattern = "wynajem/mieszkanie|sprzedaz/mieszkanie|sprzedaz/nowe-mieszkanie"
    return re.sub(f"^https://[^/]+/({path_pattern})/", "", url)[:-1]


def _parse_number(pattern, text):
    try:
        return Decimal("".join(re.search(pattern, text)[1].split()).replace(",", "."))
    except (TypeError, InvalidOperation):
        return None


def parse_numeric_params(params):
    """Return the room count, price, area and parse status for a card's parameters."""
    items = [*(params or []), "", "", ""]
    rooms = _parse_number("([0-9]+) [pokjeó|]", items[0])
    price_text, area_text = items[rooms is not None :][:2]
    price = _parse_number(r"([0-9,\s]+)zł", price_text)
    area = _parse_number("([0-9,]+) m²", area_text)
    price = None if price is None else price.quantize(Decimal("0.01"), ROUND_HALF_UP)
    price = None if price is None or price >= 10**8 else price
    rejection_checks = {
        "no_params": not params,
        "one_param": len(params or []) == 1,
        "on_request": "Zapytaj o cenę" in items[1],
        "bad_price": price is None,
        "bad_area": area is None,
    }
    return {
        "status": next(
            (reason for reason, failed in rejection_checks.items() if failed), "ok"
        ),
        "no_rooms": None if rooms is None else int(rooms),
        "price": price,
        "area": None if area is None else float(np.float32(area)),
    }


def parse_location(place_text, listing_type):
    """Return the six location columns, or None if the location cannot be parsed."""
    prefix = (
        "Mieszkanie na wynajem: "
        if listing_type == "rent"
        else "Mieszkanie na sprzedaż: "
    )
    _, matched_prefix, remainder = (place_text or "").partition(prefix)
    raw_location = remainder.split("\n")[0]
    parts = [part.strip() for part in raw_location.split(",")]
    if (
        not listing_type
        or not matched_prefix
        or (len(parts) in (2, 3) and not parts[1])
    ):
        return None
    layouts = {
        (2, True): ["city", "district"],
        (3, True): ["city", "district", "neighbourhood"],
        (2, False): ["city", "province"],
        (3, False): ["city", "county", "province"],
    }
    columns = layouts.get((len(parts), "".join(parts[1:2])[:1].isupper()), ["city"])
    location = {name: part.lower() for name, part in zip(columns, parts)}
    location["offer_location_raw"] = raw_location
    return {name: location.get(name) or None for name in LOCATION_COLUMNS}


def parse_cards(pages):
    """Yield each card with its parsed fields and its rejection reason, if any."""
    for card in extract_cards(pages):
        listing_type = offer_type(card["listing_url"])
        parsed_params = parse_numeric_params(card["params"])
        location = parse_location(card["place_text"], listing_type)
        rejection_checks = {
            "no_title": card["title"] is None,
            "no_link": not card["has_link"],
            "bad_location": location is None,
            parsed_params["status"]: parsed_params["status"] != "ok",
            "no_footer": not card["footer"],
        }
        yield {
            **card,
            **parsed_params,
            **(location or dict.fromkeys(LOCATION_COLUMNS)),
            "is_valid": location is not None,
            "reason": next(
                (reason for reason, failed in rejection_checks.items() if failed), None
            ),
            "offer_source_id": card["offer_source_id"] or None,
            "offer_type": listing_type,
            "offer_title": card["title"] or None,
            "offer_url": card["url"] or None,
            "offer_source": (card["footer"] or [None])[:2][-1] or None,
        }


def extract_distinct_offers(pages):
    accepted = (card for card in parse_cards(pages) if not card["reason"])
    records = {tuple(card[name] for name in STAGING.names) for card in accepted}
    return [dict(zip(STAGING.names, record)) for record in records]


def build_listings(start_url_rows, places, pages):
    start_urls = {row["listing_url"].strip() for row in start_url_rows} - {""}
    place_settings = defaultdict(
        lambda: defaultdict(bool), {row["slug"]: row for row in places}
    )
    urls_by_date = {page["ds"]: set(start_urls) for page in pages}
    for page in pages:
        url = page["listing_url"]
        if (
            page["page_idx"] == 1
            and url in start_urls
            and place_settings[slug(url)]["is_expandable"]
        ):
            urls_by_date[page["ds"]] |= links(page["html"])
    return [
        {
            "ds": ds,
            "listing_url": url,
            "slug": slug(url),
            "offer_type": offer_type(url),
            "is_start": url in start_urls,
            "selected": bool(offer_type(url))
            and place_settings[slug(url)]["is_selected"],
        }
        for ds, urls in urls_by_date.items()
        for url in urls
    ]


def page_key(page):
    return page["source"], page["ds"], page["listing_url"], page["page_idx"]


def expected_page_keys(start_url_rows, places, pages):
    """Return the page keys implied by each selected listing's page count, in crawl order."""
    listings = build_listings(start_url_rows, places, pages)
    selected = {(row["ds"], row["listing_url"]) for row in listings if row["selected"]}
    page_counts = {}
    for page in sorted(pages, key=lambda page: (page["fetched_at"], page["page_id"])):
        count = _parse_number('"page_count":"([0-9]+)"', page["html"])
        if page["page_idx"] == 1 and count is not None and count < 2**31:
            page_counts[page_key(page)[:3]] = int(count)
    return sorted(
        (*listing_key, index + 1)
        for listing_key, count in page_counts.items()
        if listing_key[1:] in selected
        for index in range(count)
    )


def crawl(start_url_rows, places, pages):
    expected_keys = set(expected_page_keys(start_url_rows, places, pages))
    return extract_distinct_offers(
        page for page in pages if page_key(page) in expected_keys
    )


def merge_day_by_day(history, sightings):
    """Return the SCD Type 2 history after merging sightings one day and one offer at a time."""
    history = [
        dict(version) for version in sorted(history, key=lambda row: row["sk_offer"])
    ]
    current_versions = {
        row["offer_source_id"]: row
        for row in history
        if row["row_actv_flg"] is not False
    }

    def precedence_key(row):
        return sort_key(
            row[name] for name in ["ds", "offer_source_id", "price", *STAGING.names]
        )

    sorted_sightings = sorted(
        (row for row in sightings if row["offer_source_id"] is not None),
        key=precedence_key,
    )
    for (ds, offer_id), rows in groupby(
        sorted_sightings, lambda row: (row["ds"], row["offer_source_id"])
    ):
        row, version = next(rows), current_versions.get(offer_id)
        if version and None in (row["price"], version["price"]):
            continue
        if not version or row["price"] != version["price"]:
            if version:
                version.update(row_actv_flg=False, price_end=version["offer_last_seen"])
            initial_version = {name: row[name] for name in OFFER.names} | {
                "offer_first_seen": ds
            }
            version = current_versions[offer_id] = (version or initial_version) | {
                "sk_offer": history[-1]["sk_offer"] + 1 if history else 1,
                "price": row["price"],
                "row_actv_flg": True,
                "price_start": ds,
                "price_end": OPEN_END_DATE,
            }
            history.append(version)
        version["offer_last_seen"] = ds
        version["offer_days_total"] = (ds - version["offer_first_seen"]).days + 1
    return history
