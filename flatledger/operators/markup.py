"""Parse a single HTML page, the only step that column expressions cannot handle.

The parser only locates elements and returns their raw text. It implements the HTML rules that
result pages depend on: tags are case-insensitive, comment and script contents are skipped, omitted
end tags are implied, unmatched end tags are ignored, and open elements close at the end of input.
"""

import re
from bisect import bisect
from html import unescape
from itertools import pairwise

from flatledger.functions.text import WHITE_SPACE
from flatledger.sites import Site

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|(?!["'])[^\s>]*+))*+"""
_TOKEN = re.compile(
    rf"""<(?:
        (?i:(script|style|title|textarea)(?=[\s/>]){_ATTRIBUTES_PATTERN}>
            (.*?)(?:</\1(?=[\s/>])[^>]*+>?|\Z))  # an element that holds no other
      | (/?[a-zA-Z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>   # a tag and its attributes
      | !--(?:-?>|.*?(?:--!?>|\Z))              # a comment
      | /?[a-zA-Z].*                            # a tag cut off by the end of the page
      | [!?/][^>]*+>?                           # a declaration
    )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_SVG_ELEMENT = re.compile(r"<svg[\s>].*?(?:</svg|\Z)", re.IGNORECASE | re.DOTALL)
_TITLE_TAG = re.compile(r"(</?)title(?=[\s/>])", re.IGNORECASE)
# Eight digits already exceed the Unicode range, and int() rejects thousands of digits.
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Void elements, plus html, head and body, whose tags never close other elements.
_NON_NESTING_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta source track wbr".split()
)
_TABLE_SCOPE_TAGS = frozenset("caption table td th".split())
_LIST_SCOPE_TAGS = _TABLE_SCOPE_TAGS | {"menu", "ol", "ul"}
_BLOCK_TAGS = _LIST_SCOPE_TAGS | set(
    "address article aside blockquote dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main nav p pre section summary tr".split()
)
# Maps each tag to the open descendants that prevent it from being closed.
_SCOPE_BOUNDARIES = dict.fromkeys(_BLOCK_TAGS, _TABLE_SCOPE_TAGS) | {
    "li": _LIST_SCOPE_TAGS,
    "tr": {"table"},
    "table": (),
}
_ITEM_SCOPE_BOUNDARIES = _BLOCK_TAGS - {"address", "div", "p"}


class HtmlPage:
    """A page's tags in document order. Elements are identified by their start tag position."""

    def __init__(self, html: str, max_tags: int = 0):
        # An SVG <title> is a normal element rather than raw text, so parse it as <desc>.
        html = _SVG_ELEMENT.sub(
            lambda svg_match: _TITLE_TAG.sub(r"\1desc", svg_match[0]), html
        )
        tokens = _TOKEN.split(html, maxsplit=max_tags)
        self._tags = [tag.lower() if tag else "" for tag in tokens[3::5]]
        self._attributes = tokens[4::5]
        self._text_after = [
            _decode_entities(text) if "&" in text else text for text in tokens[5::5]
        ]
        for pos, name in enumerate(tokens[1::5]):
            if name and name.lower() in ("title", "textarea"):
                self._text_after[pos] = (
                    _decode_entities(tokens[5 * pos + 2]) + self._text_after[pos]
                )
        # The end position of each element, and the (position, kind) of each repair applied.
        self.ends = [len(self._tags)] * len(self._tags)
        self.repairs: list[tuple[int, str]] = []
        self._match_tags()

    def elements(self, tag: str) -> list[int]:
        """Return the elements with the given tag name."""
        return [pos for pos, name in enumerate(self._tags) if name == tag]

    def of_class(self, name: str, tag: str | None = None) -> list[int]:
        """Return the elements with the given CSS class, optionally filtered by tag name."""
        matching_attrs = {
            attrs
            for attrs in set(self._attributes)
            if attrs and (name in attrs or "&" in attrs)
            if name in (_get_attribute(attrs, "class") or "").split()
        }
        matches = (
            pos for pos, attrs in enumerate(self._attributes) if attrs in matching_attrs
        )
        return [
            pos
            for pos in matches
            if self._tags[pos] == (tag or self._tags[pos].lstrip("/"))
        ]

    def first_inside(self, element: int, candidates: list[int]) -> int | None:
        """Return the first candidate that is a descendant of ``element``, or None."""
        index = bisect(candidates, element)
        is_inside = index < len(candidates) and candidates[index] < self.ends[element]
        return candidates[index] if is_inside else None

    def attribute(self, element: int | None, name: str) -> str | None:
        """Return the decoded attribute value, or None if it is missing."""
        return (
            None if element is None else _get_attribute(self._attributes[element], name)
        )

    def text(self, element: int | None) -> str | None:
        """Return the decoded text of an element and its descendants."""
        return (
            None
            if element is None
            else "".join(self._text_after[element : self.ends[element]])
        )

    def items(self, element: int) -> list[int]:
        """Return the ``li`` descendants of an element."""
        return [
            pos
            for pos in range(element + 1, self.ends[element])
            if self._tags[pos] == "li"
        ]

    def _match_tags(self) -> None:
        ends, open_tags, starts = self.ends, [], []

        def close_element(name: str, pos: int, boundaries) -> bool:
            for depth in reversed(range(len(open_tags))):
                if open_tags[depth] == name:
                    for start in starts[depth:]:
                        ends[start] = pos
                        if self._tags[pos] != "/" + self._tags[start]:
                            self.repairs.append((start, "missing_end_tag"))
                    del open_tags[depth:], starts[depth:]
                    return True
                if open_tags[depth] in boundaries:
                    break
            return False

        for pos, tag in enumerate(self._tags):
            if not tag:
                continue
            if tag[0] == "/":
                name = tag[1:]
                if open_tags and open_tags[-1] == name:
                    open_tags.pop()
                    ends[starts.pop()] = pos
                elif name not in _NON_NESTING_TAGS:
                    if not (
                        name in open_tags
                        and close_element(
                            name, pos, _SCOPE_BOUNDARIES.get(name, _BLOCK_TAGS)
                        )
                    ):
                        self.repairs.append((pos, "stray_end_tag"))
                continue
            if tag in _BLOCK_TAGS:
                if tag == "li" and "li" in open_tags:
                    close_element("li", pos, _ITEM_SCOPE_BOUNDARIES)
                if "p" in open_tags:
                    close_element("p", pos, _TABLE_SCOPE_TAGS)
            is_self_closing = self._attributes[pos].endswith("/") and (
                tag == "svg" or "svg" in open_tags
            )
            if tag not in _NON_NESTING_TAGS and not is_self_closing:
                open_tags.append(tag)
                starts.append(pos)
        self.repairs += [(start, "cut_off") for start in starts]


def _decode_entities(text: str) -> str:
    return unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text))


def _get_attribute(attrs: str, name: str) -> str | None:
    for attr_name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(attrs):
        if attr_name.lower() == name:
            value = double_quoted or single_quoted or unquoted
            # In an attribute "&copy=1" is part of a URL, not an entity.
            return (
                _decode_entities(re.sub(r"&(?!#|\w+;)", "&amp;", value))
                if "&" in value
                else value
            )
    return None


def read_cards(html: str, site: Site, wary: bool = False) -> list[dict]:
    """Extract the raw text fields of each advert card on a page.

    Under HTML rules an unclosed element contains what follows it, including other cards. With
    ``wary`` set, a card is closed where the next one starts. Any field that is truncated, overlaps
    another field or contains undecodable bytes then becomes None and adds a ``lost_text`` repair.
    """
    page = HtmlPage(html)
    ids = {pos: page.attribute(pos, "id") or "" for pos in page.elements("article")}
    cards = [
        pos
        for pos, element_id in ids.items()
        if element_id.startswith(site.card_id_prefix)
    ]
    field_matches = [
        page.elements("a"),
        page.of_class(site.title_class),
        page.elements("p"),
        page.of_class(site.params_class, "ul"),
        page.of_class(site.footer_class, "div"),
    ]

    def read_card(card: int, next_card: int) -> dict:
        if wary and page.ends[card] > next_card:
            page.ends[card:next_card] = [
                min(pos, next_card) for pos in page.ends[card:next_card]
            ]
        link, title, place, params, footer = (
            page.first_inside(card, matches) for matches in field_matches
        )
        repairs = {kind for pos, kind in page.repairs if card <= pos < page.ends[card]}

        def validate_text(value: str | None, is_intact: bool = True) -> str | None:
            if wary and not (is_intact and "\ufffd" not in (value or "")):
                repairs.add("lost_text")
                return None
            return value

        def read_text(element: int | None) -> str | None:
            if not wary or element is None:
                return page.text(element)
            end = page.ends[element]
            overlaps = any(
                element < (pos or 0) < end for pos in (title, place, params, footer)
            )
            return validate_text(page.text(element), end < next_card and not overlaps)

        def read_items(element: int | None) -> list[str | None] | None:
            if element is None:
                return None
            items = [
                item and item.strip(WHITE_SPACE)
                for item in map(read_text, page.items(element))
            ]
            # Items are interpreted by position, and a truncated list may be missing some.
            is_truncated = wary and page.ends[element] == next_card
            return (
                [*items, validate_text(None, is_intact=False)]
                if is_truncated
                else items
            )

        return {
            "offer_source_id": validate_text(
                ids[card].removeprefix(site.card_id_prefix)
            ),
            "title": read_text(title),
            "has_link": link is not None,
            "url": validate_text(page.attribute(link, "href")),
            "place_text": read_text(place),
            "params": read_items(params),
            "footer": read_items(footer),
            "repairs": sorted(repairs),
        }

    return [
        read_card(card, next_card)
        for card, next_card in pairwise([*cards, len(page.ends)])
    ]


def read_links(html: str, site: Site) -> list[str]:
    """Extract the unresolved ``href`` values from a page's nearby listings container."""
    # Markup after the container cannot affect it. It usually closes within the first few tags,
    # so try those first and fall back to parsing the whole page.
    for max_tags in (64, 0):
        page = HtmlPage(html, max_tags)
        matches = (
            pos
            for pos in page.elements("div")
            if page.attribute(pos, "id") == site.links_id
        )
        container = next(matches, None)
        if container is not None and (container, "cut_off") not in page.repairs:
            break
    if container is None:
        return []
    targets = (
        page.attribute(pos, "href")
        for pos in page.elements("a")
        if container < pos < page.ends[container]
    )
    return [target for target in targets if target is not None]
