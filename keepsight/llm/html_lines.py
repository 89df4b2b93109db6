"""Extract a page's visible text as one line per block element, labelling each line from its markup."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Line labels derived from the markup: unlabelled, main content or boilerplate.
UNMARKED, PROSE, FURNITURE = range(3)

# HTML elements grouped by how they affect text extraction.
_HIDDEN_TAGS = frozenset(
    "title script style template noscript svg iframe object canvas select textarea button".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset("nav aside footer form menu dialog".split())
_CONTENT_TAGS = frozenset(
    "article main h1 h2 h3 h4 h5 h6 p pre blockquote li dt dd td th caption figcaption".split()
)
_CONTAINER_TAGS = frozenset(
    "html body header div section ul ol dl table tr figure address details summary hr".split()
)
_BLOCK_TAGS = _BOILERPLATE_TAGS | _CONTENT_TAGS | _CONTAINER_TAGS

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?:^|\s)(?:(?:site|page|main|top|user|reader)[-_])?"
    r"(?:ads?|advert\w*|sponsor\w*|promo|banner|cookies?|consent|notice|newsletter|comments?|sidebar|related|share"
    r"|nav|navbar|navigation|menu|breadcrumbs?|footer|contentinfo|complementary)(?:$|[-_\s])",
    re.IGNORECASE,
)

_MARKUP_START_PATTERN = re.compile(r"<[A-Za-z/!?]")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")


class _Element(NamedTuple):
    tag: str
    block: str
    unseen: bool
    in_article: bool
    in_furniture: bool


class _LineReader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[str] = []
        self.marks: list[int] = []
        self._pieces: list[str] = []
        self._open = [_Element("", "", False, False, False)]
        self._open_tags: Counter[str] = Counter()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append(data)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].unseen:
            self.end_line()
            # A new block element implicitly closes any open paragraph.
            self._close("p")
        elif tag == "br":
            self.handle_data(" ")
        if tag not in _VOID_TAGS:
            self._open.append(self._element(tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        self._close(tag)

    def end_line(self) -> None:
        if line := " ".join("".join(self._pieces).split()):
            element = self._open[-1]
            is_prose = element.in_article and element.block in _CONTENT_TAGS
            self.lines.append(line)
            self.marks.append(
                FURNITURE if element.in_furniture else PROSE if is_prose else UNMARKED
            )
        self._pieces.clear()

    def _close(self, tag: str) -> None:
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def _element(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        parent = self._open[-1]
        is_hidden = parent.unseen or tag in _HIDDEN_TAGS or "hidden" in attributes
        if tag not in _BLOCK_TAGS:
            return _Element(
                tag, parent.block, is_hidden, parent.in_article, parent.in_furniture
            )
        if (
            tag == "main"
            or attributes.get("role") == "main"
            or attributes.get("itemprop") == "articleBody"
        ):
            return _Element(tag, "main", is_hidden, True, False)
        attr_text = (
            " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
            if attributes
            else ""
        )
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or (tag == "header" and not parent.in_article)
            or (
                tag not in ("html", "body")
                and _BOILERPLATE_NAME_PATTERN.search(attr_text) is not None
            )
        )
        return _Element(
            tag,
            tag,
            is_hidden,
            parent.in_article or tag == "article",
            parent.in_furniture or is_boilerplate,
        )


def extract_lines(html: str) -> tuple[list[str], list[int]]:
    """Return each block's text and label in document order, with entities decoded and whitespace normalised."""
    reader = _LineReader()
    # Browsers treat "<![" as the start of a comment, while Python's parser may raise an error on it.
    reader.feed(
        _OVERLONG_CHAR_REF_PATTERN.sub(
            "\N{REPLACEMENT CHARACTER}", html.replace("<![", "<!-[")
        )
    )
    # Browsers drop an unterminated tag or comment. Parsing it as text would take quadratic time.
    if not _MARKUP_START_PATTERN.match(reader.rawdata):
        reader.close()
    reader.end_line()
    return reader.lines, reader.marks
