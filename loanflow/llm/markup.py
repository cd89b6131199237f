"""Event-driven HTML parser that splits a page into text lines at block elements and line breaks."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by role.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | set(
    "address blockquote caption dd details dl dt figcaption figure hgroup li ol p pre summary "
    "table tbody td tfoot th thead tr ul".split()
)
CONTAINER_TAGS = set("article body center div header html main section".split())
NON_TEXT_TAGS = set(
    "audio canvas iframe noscript object script style svg template title video".split()
)
BOILERPLATE_TAGS = set(
    "aside button dialog fieldset footer form menu nav select textarea".split()
)
# Open elements that each start tag implicitly closes, in addition to `<p>`.
IMPLIED_END_TAGS = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Keywords in a class, id or role that usually indicate boilerplate.
BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog aside banner "
    "breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie "
    "cookies copyright dialog disclaimer discussion foot footer gdpr masthead menu menubar modal "
    "nav navbar navigation newsletter notice pager pagination popup promo related replies reply "
    "respond share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
# Generic words for an element's position or contents, which do not weaken a boilerplate match.
LAYOUT_WORDS = set(
    "area article articles bar block body bottom box button buttons col column container content "
    "entry form global inline inner item items layer left link links list main outer overlay page "
    "panel post posts primary reader right row secondary section site slot stories text thread "
    "tools top unit user wrap wrapper zone".split()
)
# Multipliers for a line's ratio inside an element whose name is a strong or weak boilerplate match.
PLAINLY_NAMED, PARTLY_NAMED = 1 / 1000, 1 / 4
MAX_LINK_SHARE = 2 / 3
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Python rejects integer strings with thousands of digits, and such values are not code points.
OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    """A block element spanning the lines from `first` (inclusive) to `end` (exclusive).

    `furniture` flags boilerplate based on the tag. Class, id and role matches only down-weight the
    ratios of its lines, by the factor `credit`.
    """

    tag: str
    style: str
    parent: "Element | None"
    furniture: bool
    first: int
    credit: float = 1
    end: int = 0

    @property
    def size(self) -> int:
        return self.end - self.first


@dataclass
class Line:
    """A text line. `plain_chars` counts non-link characters, or is 0 if link density is high."""

    text: str
    plain_chars: int
    tags: int
    element: Element


class Page(HTMLParser):
    """Parse HTML into a `title`, `lines` and block `elements`, tolerating malformed markup."""

    def __init__(self, html: str):
        super().__init__()
        self.title = ""
        self.lines: list[Line] = []
        self.elements = [Element("html", "", None, False, 0)]
        self._block = self.elements[0]
        self._stack: list[tuple[str, Element | None, bool]] = []
        self._open = Counter()
        self._unseen = self._link_chars = self._tags = 0
        self._pieces: list[str] = []
        self._has_text = False
        self.feed(OVERLONG_REFERENCE.sub("\ufffd", html))
        self.close()
        self._end_line()
        while self._stack:
            self._pop()
        self.elements[0].end = len(self.lines)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr"):
            self._end_line()
        if tag not in VOID_TAGS:
            self._push(tag, {name: value or "" for name, value in attrs})
        self._tags += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if self._open[tag]:
            while self._pop()[0] != tag:
                pass
        elif tag in ("p", "br"):
            self._end_line()

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._pieces.append(data)
            self._has_text = self._has_text or not data.isspace()
            self._link_chars += len(" ".join(data.split())) if self._open["a"] else 0
        elif self._open["title"]:
            self.title = self.title or " ".join(data.split())

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip `<![...>` as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        is_invisible = (
            tag in NON_TEXT_TAGS
            or tag not in ("html", "body")
            and _is_hidden(attributes)
        )
        # Per the HTML standard, a nested `<article>` represents a comment on the outer article.
        is_comment = tag == "article" and self._open[tag] > 0
        is_boilerplate = tag in BOILERPLATE_TAGS or is_comment
        weight = self._credit(tag, attributes)
        is_block = tag in PROSE_TAGS or tag in CONTAINER_TAGS
        element = None
        in_sentence = self._block.tag in PROSE_TAGS or self._has_text
        is_standalone = weight == PLAINLY_NAMED and not in_sentence
        if tag == "a" and self._open["a"]:
            self.handle_endtag("a")
        if (is_block or is_boilerplate or is_standalone) and not self._unseen:
            self._end_line()
            while is_block and self._block.tag in (
                "p",
                *IMPLIED_END_TAGS.get(tag, "").split(),
            ):
                self._pop()
            element = Element(
                tag,
                attributes.get("class", ""),
                self._block,
                is_boilerplate,
                len(self.lines),
                weight,
            )
            self.elements.append(element)
            self._block = element
        self._stack.append((tag, element, is_invisible))
        self._open[tag] += 1
        self._unseen += is_invisible

    def _pop(self) -> tuple[str, Element | None, bool]:
        tag, element, is_invisible = entry = self._stack.pop()
        self._open[tag] -= 1
        self._unseen -= is_invisible
        if element:
            self._end_line()
            element.end, self._block = len(self.lines), element.parent
        return entry

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            mostly_links = self._link_chars > MAX_LINK_SHARE * len(text)
            plain_chars = 0 if mostly_links else len(text) - self._link_chars
            self.lines.append(Line(text, plain_chars, self._tags, self._block))
            self._tags = 0
        self._pieces, self._link_chars, self._has_text = [], 0, False

    def _credit(self, tag: str, attributes: dict[str, str]) -> float:
        """Return the element's content weight, which is lower for likely boilerplate.

        Names on headings and in code blocks describe content, so they are not penalized. Neither
        is a header inside `<article>` or `<main>`.
        """
        if tag in ("html", "body", "main") or tag in HEADING_TAGS or self._open["pre"]:
            return 1
        names = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role")
        ).split()
        header_words = (
            set() if self._open["article"] or self._open["main"] else {"header"}
        )
        weight = PLAINLY_NAMED if tag in header_words else 1
        for name in names:
            words = set(map(str.lower, NAME_WORD.findall(name)))
            if matches := words & BOILERPLATE_WORDS | words & header_words:
                is_strong_match = len(matches) > 1 or words - matches <= LAYOUT_WORDS
                weight = min(weight, PLAINLY_NAMED if is_strong_match else PARTLY_NAMED)
        return weight


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        HIDING_STYLE.search(attributes.get("style", ""))
    )
