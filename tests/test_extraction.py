from dataclasses import replace
from decimal import Decimal

from pyspark.sql.functions import expr

from flatledger.operators.extraction import parse_cards, recover_offers
from flatledger.operators.pages import location_links
from flatledger.queries.crawl import damaged_page_extract
from flatledger.schemas import OFFER, PAGES
from flatledger.sites import POLISH_FLATS
from tests.support import card_html, create_df, page, collect_rows, values

LOCATION_CASES = {
    "Skawina, krakowski, małopolskie": (
        "małopolskie",
        "krakowski",
        "skawina",
        None,
        None,
    ),
    "Kraków, Nowa Huta, Mogiła": (None, None, "kraków", "nowa huta", "mogiła"),
    "Łódź,\xa0Śródmieście\nnext line": (None, None, "łódź", "śródmieście", None),
    "Zabrze, śląskie": ("śląskie", None, "zabrze", None, None),
    "Opole, 1 Maja": ("1 maja", None, "opole", None, None),
    "Nysa, nyski, ": (None, "nyski", "nysa", None, None),
    "Lublin": (None, None, "lublin", None, None),
    "Warszawa, Wola, Mirów, Chłodna": (None, None, "warszawa", None, None),
    "": (None,) * 5,
}

NUMERIC_CASES = {
    ("1 pokój", "1 234,565 zł", "45,5 m²"): (None, 1, Decimal("1234.57"), 45.5),
    (">10 pokoi", "2\xa0500 zł /mc", "1 200 m²"): (None, 10, 2500, 200),
    ("2 piętro", "1.200 zł", "45.5 m²"): (None, 2, 200, 5),
    ("2 500 zł", "40 m²"): (None, None, 2500, 40),
    (): ("no_params", None, None, None),
    ("2 pokoje",): ("one_param", 2, None, None),
    ("2 pokoje", "Zapytaj o cenę", "40 m²"): ("on_request", 2, None, 40),
    ("Zapytaj o cenę", "40 m²"): ("bad_price", None, None, 40),
    ("2 pokoje", "900 €", "40 m²"): ("bad_price", 2, None, 40),
    ("2 pokoje", "99 999 999,995 zł", "40 m²"): ("bad_price", 2, None, 40),
    ("2 pokoje", "900 zł"): ("bad_area", 2, 900, None),
    ("2 pokoje", "900 zł", "9" * 40 + " m²"): ("bad_area", 2, 900, None),
}


def parse_card_columns(spark, cards, *columns, site=POLISH_FLATS):
    parsed_df = parse_cards(create_df(spark, [page(1, *cards)], PAGES), site)
    return [row[1:] for row in values(parsed_df, "card_no", *columns)]


def test_parses_locations(spark):
    cards = [
        card_html(place=f"Mieszkanie na wynajem: {text}") for text in LOCATION_CASES
    ]
    columns = ("province", "county", "city", "district", "neighbourhood")
    assert parse_card_columns(spark, cards, *columns) == list(LOCATION_CASES.values())


def test_parses_numeric_fields(spark):
    cards = [card_html(params=params) for params in NUMERIC_CASES]
    assert parse_card_columns(
        spark, cards, "reason", "no_rooms", "price", "area"
    ) == list(NUMERIC_CASES.values())


def test_strict_mode_rejects_numbers_that_would_be_misparsed(spark):
    cases = {
        ("2 pokoje", "1 200,50 zł", "45,5 m²", "1.200 zł/m²"): (None,),
        ("2 pokoje", "1.200 zł", "45 m²"): ("split_number",),
        ("900 zł", "1 200 m²"): ("split_number",),
        ("900 zł", "45.5 m²"): ("split_number",),
    }
    cards = [card_html(params=params) for params in cases]
    strict_site = replace(POLISH_FLATS, strict_numbers=True)
    assert parse_card_columns(spark, cards, "reason", site=strict_site) == list(
        cases.values()
    )


def test_rejection_reasons_and_advertisers(spark):
    cases = {
        card_html(footer=("Biuro", "Agencja", "Wyróżnione")): (None, "Agencja"),
        card_html(offer_id="", title="", footer=("",)): (None, None),
        card_html(footer=()): ("no_footer", None),
        card_html(place="Mieszkanie na sprzedaż: Lublin", footer=()): (
            "bad_location",
            None,
        ),
        card_html(place="Mieszkanie na wynajem: Lublin,", footer=()): (
            "bad_location",
            None,
        ),
        card_html(params=(), footer=()).replace("<a ", "<b "): ("no_link", None),
        card_html(footer=()).replace("offer-item-title", ""): ("no_title", None),
    }
    assert parse_card_columns(spark, cases, "reason", "offer_source") == list(
        cases.values()
    )


def test_recovers_fields_before_any_truncation_point(spark):
    # Truncate a valid page at every byte offset after the second card's opening tag.
    full_page = page(0, card_html("A"), card_html("B"), links=["/near"])
    html = full_page["html"].encode()
    offsets = range(html.index(b"ad_idB") + 8, len(html))
    pages = (
        create_df(spark, [full_page], PAGES)
        .withColumn("page_id", expr(f"explode(sequence({offsets[0]}, {offsets[-1]}))"))
        .withColumn("html", expr("string(substring(binary(html), 1, page_id))"))
    )
    assert location_links(pages).count() == len(offsets)
    assert parse_cards(pages).filter("card_no = 1 AND reason IS NULL").count() == len(
        offsets
    )

    [expected] = collect_rows(
        parse_cards(create_df(spark, [full_page], PAGES)).filter("card_no = 2")
    )
    recovered = collect_rows(recover_offers(pages))
    assert sum(row["card_no"] == 1 and row["is_complete"] for row in recovered) == len(
        offsets
    )
    truncated_cards = {row["page_id"]: row for row in recovered if row["card_no"] == 2}
    assert sorted(truncated_cards) == list(offsets)
    for offset, row in truncated_cards.items():
        assert all(row[name] in (None, expected[name]) for name in OFFER.names)
        assert "cut_off" in row["repairs"]
        assert (row["price"] is not None) == (offset >= html.rindex(b"/mc</li>") + 8)
        assert row["is_complete"] == (offset >= html.rindex(b"</div>") + 6)


def test_damaged_pages_yield_offers_without_replacement_characters(spark, data_dir):
    offers = collect_rows(damaged_page_extract(spark, data_dir))
    assert {row["is_complete"] for row in offers} == {True, False}
    assert not any("\ufffd" in str(row[name]) for row in offers for name in OFFER.names)


def test_parses_cards_with_custom_site_profile(spark):
    site = replace(
        POLISH_FLATS,
        type_markers={"/to-let/": "rent"},
        place_phrases={"rent": "Flat in "},
        room_initials="r",
        currency="$",
    )
    card = card_html(
        place="Flat in Leeds, Armley", params=("3 rooms", "950 $", "70 m²")
    )
    pages = create_df(
        spark, [page(1, card, url="https://lets.example/to-let/leeds/")], PAGES
    )
    offers = values(parse_cards(pages, site), "reason", "district", "no_rooms", "price")
    assert offers == [(None, "armley", 3, 950)]
