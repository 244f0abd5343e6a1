"""Tests for parsing a single HTML page. The malformed pages are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from flatledger.operators.markup import read_cards, read_links
from flatledger.sites import POLISH_FLATS
from tests.support import card_html

CARD_START_TAG = '<article id="offer-item-ad_idA">'
TITLE_START_TAG = '<i class="offer-item-title">'


def extract_cards(html, **options):
    return read_cards(html, POLISH_FLATS, **options)


def test_parses_well_formed_card():
    assert extract_cards(card_html()) == [
        {
            "offer_source_id": "A1",
            "title": "Jasne & ciche",
            "has_link": True,
            "url": "https://flats.example/oferta/A1",
            "place_text": "Mieszkanie na wynajem: Kraków, Podgórze",
            "params": ["2 pokoje", "2 500 zł /mc", "45,5 m²"],
            "footer": ["Oferta prywatna"],
            "repairs": [],
        }
    ]


@pytest.mark.parametrize(
    "html",
    [
        "<article><p>no id</p></article>",
        '<article id="banner"></article>',
        '<article id="Offer-Item-ad_idA"></article>',
        '<div id="offer-item-ad_idA"></div>',
        f"<!-- {CARD_START_TAG} -->",
        f"<!-- never closed {CARD_START_TAG}",
        f"<SCRIPT>var blank = '{CARD_START_TAG}';</SCRIPT >",
        f"<script>cut off {CARD_START_TAG}",
        f"<img alt='{CARD_START_TAG}'>",
        CARD_START_TAG[:-1],
    ],
)
def test_ignores_non_card_markup(html):
    assert extract_cards(html) == []


@pytest.mark.parametrize(
    ("body", "field", "expected"),
    [
        ("<H3 CLASS='big offer-item-title'> a<b>b</b><br>c </H3>", "title", " abc "),
        ("<i class=offer-item-title></i>x", "title", ""),
        ('<i class="offer-item-title-x">a</i>', "title", None),
        ('<i data-class="offer-item-title">a</i>', "title", None),
        (
            '<i class="offer-item-title">1 < 2 &lt;b&gt;&#322;<!--x--></i>',
            "title",
            "1 < 2 <b>ł",
        ),
        ('<i class="offer-item-title">&am<b>p;</b></i>', "title", "&amp;"),
        (
            f"{TITLE_START_TAG}a<textarea><b>&amp;</textarea><svg><title>Y</title></svg>b",
            "title",
            "a<b>&Yb",
        ),
        (f"{TITLE_START_TAG}<SVG><title>a<b>b</b></SVG>c</i>d", "title", "abc"),
        pytest.param(
            f"{TITLE_START_TAG}&#{'9' * 5000};&#{'0' * 5000}65;",
            "title",
            "\ufffdA",
            id="huge",
        ),
        pytest.param(
            f"<a href='/&#{'9' * 5000};'>", "url", "/\ufffd", id="huge in a link"
        ),
        ('<a name="x"><img alt="1 > 0"></a><a href="/second">', "url", None),
        ('<a href="/?a=1&amp;b=2&copy=3" href="/again">', "url", "/?a=1&b=2&copy=3"),
        ("<a href>", "url", ""),
        ("no anchor", "has_link", False),
        ("<p>one<ul><li>two</ul>three", "place_text", "one"),
        ("<p>one<span>two<p>three", "place_text", "onetwo"),
        ("<b><p>one</b>two</p>", "place_text", "onetwo"),
        ('<p>cut in a tag<a href="x', "place_text", "cut in a tag"),
        ('<ul class="params"><li>a<li>&nbsp;b\n</ul><li>c', "params", ["a", "b"]),
        (
            '<ul class="params"><li>a<ol><li>b</ol>c<li>d</ul>',
            "params",
            ["abc", "b", "d"],
        ),
        ('<ul class="params-extra"><li>a</ul><ul class="params"></ul>', "params", []),
        ('<ol class="params"><li>a</ol>', "params", None),
    ],
)
def test_html_parsing_rules(body, field, expected):
    (card,) = extract_cards(CARD_START_TAG + body)
    assert card[field] == expected


def test_repairs_are_reported_per_card():
    stray_tag_html = card_html().replace("</p>", "</b></p>")
    cards = extract_cards(
        card_html()
        + stray_tag_html
        + card_html().replace("</li>", "")
        + card_html()[:-30]
    )
    assert [card["repairs"] for card in cards] == [
        [],
        ["stray_end_tag"],
        ["missing_end_tag"],
        ["cut_off"],
    ]


def test_unclosed_card_reads_fields_from_next_card_except_in_wary_mode():
    html = CARD_START_TAG + card_html("B")
    assert [card["title"] for card in extract_cards(html)] == ["Jasne & ciche"] * 2
    assert [card["title"] for card in extract_cards(html, wary=True)] == [
        None,
        "Jasne & ciche",
    ]


def test_self_closing_svg_title_does_not_consume_following_markup():
    html = card_html(title="a<svg><title/><path d='M0'/></svg>b") * 3
    assert [(card["title"], card["repairs"]) for card in extract_cards(html)] == [
        ("ab", [])
    ] * 3


def test_wary_mode_never_returns_truncated_values():
    html = card_html(footer=("Biuro", "Agencja Żuraw")).encode()
    [full_card] = extract_cards(html.decode())
    for length in range(len(html)):
        for card in extract_cards(html[:length].decode(errors="replace"), wary=True):
            for field in ("offer_source_id", "title", "url", "place_text"):
                assert card[field] in (None, full_card[field])
            for field in ("params", "footer"):
                assert all(
                    actual in (None, expected)
                    for actual, expected in zip(card[field] or [], full_card[field])
                )
                assert (
                    card[field] in (None, full_card[field]) or card[field][-1] is None
                )


@pytest.mark.parametrize(
    "html", [card_html().replace("</span></a>", ""), card_html(title="Jasn\ufffd")]
)
def test_wary_mode_discards_unclosed_or_garbled_title(html):
    [card] = extract_cards(html, wary=True)
    assert card["title"] is None and "lost_text" in card["repairs"]
    assert card["footer"] == ["Oferta prywatna"]


def test_links_are_read_from_first_container_only():
    container = '<div id="locationLinks"><div><a href="#"></a><a>x</a></div><a href="/a?b&amp;c"></div>'
    html = (
        f'<a href="/before">{container}<div id="locationLinks"><a href="/after"></div>'
    )
    assert read_links(html, POLISH_FLATS) == ["#", "/a?b&c"]


@given(
    st.lists(
        st.sampled_from(
            [*"<>/=\"' &!-?ap", "li", "<!--", "<script>", "</ul>", CARD_START_TAG]
        )
    )
)
def test_trailing_garbage_does_not_affect_parsed_card(garbage):
    assert (
        extract_cards(card_html() + "".join(garbage))[0]
        == extract_cards(card_html())[0]
    )


@pytest.mark.parametrize("tags_before", [0, 60, 200])
def test_reads_all_links_from_long_unclosed_container_at_any_offset(tags_before):
    hrefs = [f"/{number}" for number in range(100)]
    container = '<div id="locationLinks">' + "".join(
        f'<a href="{href}"></a>' for href in hrefs
    )
    assert read_links("<br>" * tags_before + container, POLISH_FLATS) == hrefs
