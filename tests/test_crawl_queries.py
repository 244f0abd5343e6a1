"""Test the crawl queries against a page-by-page reference implementation with a different HTML parser."""

from collections import Counter, defaultdict
from itertools import groupby, islice

import pytest
from pyspark.sql.types import StructType

from flatledger.queries import all_queries, load_sql
from flatledger.schemas import STAGING
from tests import brute_force
from tests.support import assert_same_rows, load_rows, collect_rows, run_sql, without

QUERIES = all_queries()

CARD_KEY_SCHEMA = "page_id long, card_no int"
LOCATION_SCHEMA = """offer_location_raw string, province string, county string, city string,
    district string, neighbourhood string"""
NUMERIC_SCHEMA = "no_rooms int, price decimal(10,2), area float"
SIGHTING_SCHEMA = f"""ds date, source string, offer_source_id string, offer_type string,
    offer_title string, offer_url string, {LOCATION_SCHEMA}, {NUMERIC_SCHEMA}, offer_source string"""
COLUMNS = {
    "offer_cards": f"""{CARD_KEY_SCHEMA}, offer_source_id string, title string, has_link boolean, url string,
        place_text string, params array<string>, footer array<string>""",
    "location_split": f"{CARD_KEY_SCHEMA}, offer_type string, is_valid boolean, {LOCATION_SCHEMA}",
    "card_title_url": f"{CARD_KEY_SCHEMA}, offer_title string, offer_url string",
    "card_advertiser": f"{CARD_KEY_SCHEMA}, footer array<string>, offer_source string",
    "card_location": f"{CARD_KEY_SCHEMA}, place_text string, offer_location_raw string",
    "parse_rooms": f"{CARD_KEY_SCHEMA}, params array<string>, no_rooms int",
    "parse_price": f"{CARD_KEY_SCHEMA}, params array<string>, price decimal(10,2)",
    "parse_area": f"{CARD_KEY_SCHEMA}, params array<string>, area float",
    "card_numbers": f"{CARD_KEY_SCHEMA}, status string, {NUMERIC_SCHEMA}",
    "card_filter": f"{CARD_KEY_SCHEMA}, offer_source_id string, params array<string>",
    "extract_offers": f"{CARD_KEY_SCHEMA}, {SIGHTING_SCHEMA}",
    "extract_rejects": f"""{CARD_KEY_SCHEMA}, source string, ds date, offer_source_id string, reason string,
        is_expected boolean""",
    "stream_extract_offers": SIGHTING_SCHEMA,
    "pages_to_snapshot": SIGHTING_SCHEMA,
    "promoted_offers": """source string, ds date, offer_source_id string,
        n_listings long, n_pages long, n_cards long""",
    "listing_discovery": """ds date, listing_url string, slug string, offer_type string,
        is_start boolean, selected boolean""",
    "listing_union": "ds date, listing_url string, is_start boolean",
    "location_links": "listing_url string, target string",
    "listing_reach": "listing_url string, hops int, is_stored boolean",
    "page_budget": """source string, ds date, position int, listing_url string, page_idx int,
        n_records long""",
}


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    if request.param == "sample":
        return request.getfixturevalue("data_dir")
    request.getfixturevalue("as_if_huge")
    return request.getfixturevalue("awkward_dir")


@pytest.fixture
def crawl(folder):
    return [
        load_rows(folder, name)
        for name in ("start_urls", "crawl_places", "listing_pages")
    ]


@pytest.fixture
def pages(crawl):
    return crawl[2]


@pytest.fixture
def check(spark, folder):
    """Check a query's schema against ``COLUMNS``, then compare its rows on those columns."""

    def assert_query_matches(name, expected):
        result = QUERIES[name](spark, folder)
        schema = StructType.fromDDL(COLUMNS[name])
        assert result.schema.simpleString() == schema.simpleString()
        expected = [
            {column: row[column] for column in schema.names} for row in expected
        ]
        assert expected
        assert_same_rows(result, expected)

    return assert_query_matches


def to_export_format(history):
    return without(
        (row | {"price_end": str(row["price_end"])} for row in history), "sk_offer"
    )


def test_offer_cards(check, pages):
    check("offer_cards", brute_force.extract_cards(pages))


@pytest.mark.parametrize(
    "name",
    "location_split card_title_url card_advertiser card_location "
    "parse_rooms parse_price parse_area".split(),
)
def test_parses_fields_from_every_card(check, pages, name):
    check(name, brute_force.parse_cards(pages))


def test_numeric_fields_are_null_unless_status_is_ok(check, pages):
    null_fields = dict.fromkeys(["no_rooms", "price", "area"])
    cards = brute_force.parse_cards(pages)
    check(
        "card_numbers",
        (card if card["status"] == "ok" else card | null_fields for card in cards),
    )


def test_filters_out_single_param_and_price_on_request_cards(check, pages):
    def passes_filter(card):
        return brute_force.parse_numeric_params(card["params"])["status"] not in (
            "one_param",
            "on_request",
        )

    check("card_filter", filter(passes_filter, brute_force.extract_cards(pages)))


def test_every_card_is_either_accepted_or_rejected(check, pages):
    cards = [
        card | {"is_expected": card["reason"] in ("one_param", "on_request")}
        for card in brute_force.parse_cards(pages)
    ]
    check("extract_offers", (card for card in cards if not card["reason"]))
    check("extract_rejects", (card for card in cards if card["reason"]))


def test_streaming_extraction(check, pages):
    check("stream_extract_offers", brute_force.extract_distinct_offers(pages))


def test_complete_recovered_offers_match_standard_extraction(spark, folder):
    recovered = QUERIES["broken_markup_extract"](spark, folder).filter("is_complete")
    assert_same_rows(
        recovered.drop("repairs", "is_complete"),
        QUERIES["extract_offers"](spark, folder),
    )


def test_promoted_offers(check, pages):
    pages_by_offer = defaultdict(list)
    for card in brute_force.extract_cards(pages):
        key = card["source"], card["ds"], card["offer_source_id"]
        pages_by_offer[key].append((card["listing_url"], card["page_idx"]))
    expected = (
        dict(zip(("source", "ds", "offer_source_id"), key))
        | {
            "n_listings": len(dict(page_keys)),
            "n_pages": len(set(page_keys)),
            "n_cards": len(page_keys),
        }
        for key, page_keys in pages_by_offer.items()
        if key[2] and len(set(page_keys)) > 1
    )
    check("promoted_offers", expected)


@pytest.mark.parametrize("name", ["listing_discovery", "listing_union"])
def test_listing_discovery(check, crawl, name):
    check(name, brute_force.build_listings(*crawl))


def test_location_links_and_listing_reachability(check, crawl, pages):
    links = {
        (p["listing_url"], target)
        for p in pages
        for target in brute_force.links(p["html"])
    }
    check(
        "location_links",
        ({"listing_url": url, "target": target} for url, target in links),
    )

    hops = dict.fromkeys({row["listing_url"].strip() for row in crawl[0]} - {""}, 0)
    while frontier := {
        target for url, target in links if url in hops and target not in hops
    }:
        hops |= dict.fromkeys(frontier, max(hops.values()) + 1)
    stored_urls = {page["listing_url"] for page in pages}
    expected = (
        {"listing_url": url, "hops": hops.get(url), "is_stored": url in stored_urls}
        for url in {*hops, *stored_urls, *(target for _, target in links)}
    )
    check("listing_reach", expected)


def test_page_budget(check, crawl, pages):
    expected = []
    for _, keys in groupby(brute_force.expected_page_keys(*crawl), lambda key: key[:2]):
        for position, key in enumerate(islice(keys, 3), 1):
            offers = brute_force.extract_distinct_offers(
                p for p in pages if brute_force.page_key(p) == key
            )
            key_fields = dict(zip(("source", "ds", "listing_url", "page_idx"), key))
            expected.append(
                key_fields | {"position": position, "n_records": len(offers)}
            )
    check("page_budget", expected)


def test_pages_to_snapshot(check, crawl):
    check("pages_to_snapshot", brute_force.crawl(*crawl))


def test_union_batches_combines_all_sources(spark, folder, crawl):
    def count_occurrences(rows):
        return Counter(tuple(row[name] for name in STAGING.names) for row in rows)

    expected_keys = set(brute_force.expected_page_keys(*crawl))
    cards = brute_force.parse_cards(
        [p for p in crawl[2] if brute_force.page_key(p) in expected_keys]
    )
    feed_rows = run_sql(folder, load_sql("accepted_records")).to_pylist()
    actual = collect_rows(QUERIES["union_batches"](spark, folder))
    assert count_occurrences(actual) == count_occurrences(
        [card for card in cards if not card["reason"]] + feed_rows
    )


def test_daily_run_from_empty_warehouse(spark, folder, crawl):
    expected = brute_force.merge_day_by_day([], brute_force.crawl(*crawl))
    assert_same_rows(
        QUERIES["daily_etl_run"](spark, folder).drop("sk_offer"),
        to_export_format(expected),
    )


def test_resumes_each_day_from_last_completed_step(spark, folder, crawl):
    def run_reference_query(name):
        return run_sql(folder, load_sql(name)).to_pylist()

    def source_day(row):
        return row["source"], row["ds"]

    status = run_reference_query("load_status")
    high_water_marks = {row["source"]: row["high_water_mark"] for row in status}
    staged_days = {source_day(row) for row in status if row["staged"]}
    extracted_days = staged_days | set(
        map(source_day, run_reference_query("snapshot_names"))
    )
    sightings = [
        *(
            row
            for row in load_rows(folder, "staged_offers")
            if source_day(row) in staged_days
        ),
        *run_reference_query("stage_load"),
        *(
            row
            for row in brute_force.crawl(*crawl)
            if source_day(row) not in extracted_days
        ),
    ]
    pending = [row for row in sightings if row["ds"] > high_water_marks[row["source"]]]
    expected = brute_force.merge_day_by_day(load_rows(folder, "offer_history"), pending)
    resumed = QUERIES["daily_etl_resume"](spark, folder)
    assert_same_rows(resumed.drop("sk_offer"), to_export_format(expected))

    counts = collect_rows(QUERIES["run_row_counts"](spark, folder))
    merged_counts = {
        source_day(row): row["n_merged"] for row in counts if row["n_merged"]
    }
    assert merged_counts == Counter(map(source_day, pending))
    for name, completed_days in (
        ("n_staged", staged_days),
        ("n_extracted", extracted_days),
    ):
        expected_counts = Counter(
            source_day(row)
            for row in sightings
            if source_day(row) not in completed_days
        )
        assert {
            source_day(row): row[name] for row in counts if row[name]
        } == expected_counts
    n_new_versions = sum(row["n_inserted"] + row["n_repriced"] for row in counts)
    assert n_new_versions == len(expected) - len(load_rows(folder, "offer_history"))
