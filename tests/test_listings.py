import datetime as dt

import pytest

from flatledger.operators import listings
from flatledger.schemas import PAGES, PLACES
from flatledger.sources.tables import read_start_urls
from tests.support import RENT_LISTING, card_html, create_df, page, values

BASE_URL = "https://flats.example/"


@pytest.fixture
def places(spark):
    rows = [("krakow", True, True), ("poznan", True, False), ("sopot", False, True)]
    return create_df(spark, (dict(zip(PLACES.names, row)) for row in rows), PLACES)


@pytest.mark.parametrize("filter_cities", [True, False])
def test_discovers_listings_from_start_urls_file(
    spark, tmp_path, places, filter_cities
):
    poznan_url = f"{BASE_URL}sprzedaz/mieszkanie/poznan/"
    sopot_url = f"{BASE_URL}sprzedaz/nowe-mieszkanie/sopot/"
    lines = [
        RENT_LISTING,
        f" {RENT_LISTING}\xa0\r",
        "",
        poznan_url,
        RENT_LISTING[:-1],
        f"{BASE_URL}dom/",
    ]
    (tmp_path / "start.txt").write_bytes("\n".join(lines).encode())
    pages = [
        page(1, links=["#", sopot_url]),
        page(2, idx=2, links=["/not-on-the-first-page/"]),
        page(3, url=poznan_url, links=["/not-expandable/"]),
        page(4, url=sopot_url, links=["/second-hop/"]),
    ]
    start_urls_df = read_start_urls(spark, str(tmp_path / "start.txt"))
    discovered_df = listings.discover_listings(
        start_urls_df,
        places,
        create_df(spark, pages, PAGES),
        filter_cities=filter_cities,
    )
    assert values(discovered_df, "slug", "offer_type", "is_start", "selected") == [
        (f"{BASE_URL}dom", None, True, False),
        ("krako", "rent", True, not filter_cities),
        ("krakow", "rent", True, True),
        ("poznan", "sell", True, True),
        ("sopot", "sell_new", False, not filter_cities),
    ]


def test_uses_latest_non_null_page_count(spark):
    retry_fields = {"fetched_at": dt.datetime(2020, 11, 3)}
    pages = [
        page(9, count=5),
        page(1, count=2) | retry_fields,
        page(2, count=None) | retry_fields,
    ]
    to_fetch_df = listings.get_pages_to_fetch(create_df(spark, pages, PAGES))
    assert values(to_fetch_df, "request_url", "is_stored") == [
        (f"{RENT_LISTING}?nrAdsPerPage=72", True),
        (f"{RENT_LISTING}?nrAdsPerPage=72&page=2", False),
    ]


def test_fan_out_generates_every_page_of_a_large_listing(spark):
    pages_df = listings.fan_out(
        listings.get_page_counts(create_df(spark, [page(1, count=25_001)], PAGES))
    )
    assert values(pages_df, "page_idx") == [(index,) for index in range(1, 25_002)]


@pytest.mark.parametrize("budget", [0, 1, 3, 9])
def test_page_budget_is_shared_across_listings(spark, budget):
    expected_order = [("a", 1), ("a", 2), ("b", 1), ("b", 2)]
    stored_pages = [
        page(i, card_html(), url=url, idx=idx, count=2)
        for i, (url, idx) in enumerate([*expected_order, ("a", 3)])
    ]
    pages_df = create_df(spark, stored_pages, PAGES)
    cards_df = listings.parse_selected_cards(
        pages_df, listings.get_page_counts(pages_df), budget
    )
    assert values(cards_df, "listing_url", "page_idx") == expected_order[:budget]
