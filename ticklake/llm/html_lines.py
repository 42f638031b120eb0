"""Split an HTML page into lines of visible text, each with flags derived from its markup."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Line bit flags, in order: inside boilerplate, the main region, an article, a text element of that article, or the
# element introduced by the top heading; is the top heading; consists mostly of links.
FURNITURE, MAIN, ARTICLE, ARTICLE_TEXT, STORY, TOP_HEADING, LINKS = (
    1 << bit for bit in range(7)
)
_HIDDEN = 1 << 7

_MIN_STORY_TEXT_FRACTION = 1 / 3

# HTML tags grouped by role.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TEXT_TAGS = _HEADING_TAGS | frozenset("blockquote dd dt li p pre td th".split())
_CONTAINER_TAGS = frozenset(
    "address article body br caption center details div dl fieldset figcaption figure hr main ol section summary "
    "table tr ul".split()
)
_BLOCK_TAGS = _BOILERPLATE_TAGS | _TEXT_TAGS | _CONTAINER_TAGS

# Heuristics for class, id and role values: boilerplate keywords, layout-only names and article body names.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies footer header masthead menu nav navbar navigation newsletter notice popup promo related share "
    "sidebar social sponsor sponsored subscribe".split()
)
_LAYOUT_NAME_PATTERN = re.compile(
    r"(?:^|[-_])(?:category|has|layout|no|tag|with)[-_]|[-_](?:closed|enabled|open)$"
    r"|content[-_]sidebar|(?:article|entry|post|story)[-_]+header"
)
_ARTICLE_NAME_PATTERN = re.compile(
    r"article|(?:article|entry|post|story)[-_]*(?:body|content|text)"
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Page(NamedTuple):
    """A parsed page: its title, its lines in document order, and each line's bit flags (`marks`)."""

    title: str
    lines: list[str]
    marks: list[int]


class _Element(NamedTuple):
    """An open element with its content flags (`marks`) and a hash of its container path's tags and classes (`boxes`)."""

    tag: str
    marks: int
    boxes: int


def parse_page(html: str) -> Page:
    """Parse HTML into text blocks, decoding entities and collapsing whitespace. Tolerates malformed markup."""
    parser = _PageParser()
    # The standard library parser fails on numeric entities with thousands of digits.
    parser.feed(
        re.sub(r"&#0*[1-9]\d{8,};?", "\ufffd", re.sub(r"&#0{9,}", "&#0", html))
        if "&#" in html
        else html
    )
    parser.close()
    parser.end_line()
    for index in _find_story_lines(parser):
        parser.marks[index] |= STORY
    return Page(" ".join("".join(parser.title).split()), parser.lines, parser.marks)


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.title = []
        self.lines = []
        self.marks = []
        self.boxes = []
        # For each line, the number of ancestor elements it shares with the previous line.
        self.shared_depths = []
        self._open = [_Element("", 0, 0)]
        self._n_open = Counter()
        self._least_depth = 0
        self._parts: list[tuple[str, _Element]] = []

    def handle_starttag(self, tag, attrs):
        if self._ends_line(tag) and tag != "br":
            self._close("p")
        if tag == "a" or (
            tag == self._open[-1].tag and tag in _TEXT_TAGS and tag != "blockquote"
        ):
            self._close(tag)
        if tag not in _VOID_TAGS:
            parent = self._open[-1]
            attrs_by_name = dict(attrs)
            path_hash = (
                hash((parent.boxes, tag, attrs_by_name.get("class")))
                if tag in _CONTAINER_TAGS or tag == "td"
                else parent.boxes
            )
            self._open.append(
                _Element(
                    tag, _get_content_flags(tag, attrs_by_name, parent.marks), path_hash
                )
            )
            self._n_open[tag] += 1

    def handle_endtag(self, tag):
        self._close(tag)
        self._ends_line(tag)

    def parse_marked_section(self, i, report=1):
        """Treat '<![' as the start of a comment, as browsers do. The base parser fails on most such sections."""
        return self.parse_bogus_comment(i, report)

    def handle_data(self, data):
        element = self._open[-1]
        if element.tag == "title":
            self.title.append(data)
        elif not element.marks & _HIDDEN and (self._parts or data.strip()):
            if not self._parts:
                self.shared_depths.append(self._least_depth)
                self._least_depth = len(self._open)
            self._parts.append((data, element))

    def end_line(self):
        if not self._parts:
            return
        content_parts = [
            (data, element)
            for data, element in self._parts
            if not element.marks & FURNITURE
        ]
        parts, self._parts = (
            content_parts
            if any(data.strip() for data, _ in content_parts)
            else self._parts
        ), []
        line = " ".join("".join(data for data, _ in parts).split())
        link_chars = sum(len(data) for data, element in parts if element.marks & LINKS)
        first_element = next(element for data, element in parts if data.strip())
        self.lines.append(line)
        self.marks.append(
            first_element.marks & ~LINKS | LINKS * (3 * link_chars >= 2 * len(line))
        )
        self.boxes.append(first_element.boxes)

    def _ends_line(self, tag: str) -> bool:
        if is_break := tag in _BLOCK_TAGS and not self._open[-1].marks & _HIDDEN:
            self.end_line()
        return is_break

    def _close(self, tag: str):
        """Close the innermost open `tag` element and any unclosed descendants."""
        closed_tag = None
        while self._n_open[tag] and closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1
            self._least_depth = min(self._least_depth, len(self._open))


def _find_story_lines(parser: _PageParser) -> list[int]:
    """Return the line indices of the smallest element containing the last top heading and enough of the body text.

    Lines with the same container path are also included, since a story may continue in a second container.
    """
    line_lengths = [
        0 if flags & (FURNITURE | LINKS | TOP_HEADING) else len(line)
        for line, flags in zip(parser.lines, parser.marks)
    ]
    heading_indices = [
        index
        for index, flags in enumerate(parser.marks)
        if flags & TOP_HEADING and not flags & FURNITURE
    ]
    if not heading_indices:
        return []
    start = heading_indices[-1]
    stop = heading_indices[-1] + 1
    n_chars = 0
    min_chars = _MIN_STORY_TEXT_FRACTION * sum(line_lengths)
    depths = [*parser.shared_depths, 0]
    while n_chars < min_chars:
        depth = max(depths[start], depths[stop])
        while depths[start] >= depth:
            start, n_chars = start - 1, n_chars + line_lengths[start - 1]
        while depths[stop] >= depth:
            stop, n_chars = stop + 1, n_chars + line_lengths[stop]
    story_path_hashes = set(parser.boxes[start:stop])
    return [
        index
        for index, path_hash in enumerate(parser.boxes)
        if path_hash in story_path_hashes
    ]


def _get_content_flags(tag: str, attrs: dict, flags: int) -> int:
    """Return an element's content flags, given the `flags` inherited from its parent."""
    if tag in ("html", "body"):
        return flags
    if (
        tag in _HIDDEN_TAGS
        or "hidden" in attrs
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style") or "")
    ):
        return flags | _HIDDEN
    if tag == "main" or attrs.get("role") == "main":
        return flags & ~FURNITURE | MAIN
    identifiers = _get_element_identifiers(tag, attrs)
    boilerplate_matches = (
        {word for name in identifiers for word in re.split(r"[^a-z]+", name)}
        & _BOILERPLATE_KEYWORDS
    ) | ({tag} & _BOILERPLATE_TAGS)
    is_content_header = boilerplate_matches == {"header"} and flags & (ARTICLE | MAIN)
    if boilerplate_matches and not is_content_header:
        return flags | FURNITURE
    if tag == "article" or any(map(_ARTICLE_NAME_PATTERN.fullmatch, identifiers)):
        flags |= ARTICLE
    if tag in _TEXT_TAGS and flags & ARTICLE:
        flags |= ARTICLE_TEXT
    return (
        flags | TOP_HEADING * (tag == "h1") | LINKS * (tag == "a" and "href" in attrs)
    )


def _get_element_identifiers(tag: str, attrs: dict) -> list[str]:
    """Return lowercased class, role, itemprop and id values. Heading ids are skipped as they only repeat the text."""
    keys = (
        ("class", "role", "itemprop")
        if tag in _HEADING_TAGS
        else ("class", "role", "itemprop", "id")
    )
    attr_values = (
        re.sub(r"\B(?=[A-Z][a-z])", "-", attrs[key]).lower()
        for key in keys
        if attrs.get(key)
    )
    return [
        name
        for value in attr_values
        for name in value.split()
        if not _LAYOUT_NAME_PATTERN.search(name)
    ]
