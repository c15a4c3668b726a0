"""Extract the title, credit and links from a songbook page, following browser rules for element nesting.

The standard library's HTML parser is not used: it raises on some malformed pages, which would fail a whole job,
and its handling of comments and of entities in links differs between Python versions.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import entities, unescape

from pyspark.sql import Column

from trackyard.functions.per_value import apply_elementwise

# The tags and classes that identify each part of a songbook page.
PAGE_PARTS = {
    "title": ({"h1"}, {"entry-title"}),
    "credit": ({"p", "div"}, {"has-text-align-right", "entry-content"}),
    "index": ({"div"}, {"letter-section"}),
}

# Optional output fields: all links on a page, and the subset inside its index.
LINK_LISTS = ("hrefs", "index_hrefs")

# Element categories from the HTML standard, which determine where an element without an end tag is closed.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
UNTRACKED_TAGS = _VOID_TAGS | {"html", "head", "body"}
RAW_TEXT_TAGS = {
    "iframe",
    "noembed",
    "noframes",
    "script",
    "style",
    "textarea",
    "title",
    "xmp",
}
_HIDDEN_TAGS = {"script", "style", "template"}
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
BLOCK_TAGS = _HEADING_TAGS | set(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup hr li main menu nav ol p pre section summary table ul".split()
)
CELL_TAGS = {"caption", "td", "th"}
_TABLE_TAGS = CELL_TAGS | {"table", "tbody", "tfoot", "thead", "tr"}
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": CELL_TAGS,
    "th": CELL_TAGS,
    "tr": {"tr"},
}

_MARKUP = re.compile(
    r"""<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+)
            (?P<complete>>?)
      | <!--(?:-?>|.*?(?:--!?>|\Z))
      | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""", re.ASCII
)
_ENTITY = re.compile(r"&(#?)[0-9A-Za-z]{1,32}[;=]?")
_PAGE_PART_PREFILTER = re.compile(
    "|".join(["&", *(name for _, classes in PAGE_PARTS.values() for name in classes)])
)


def extract_page_content(html: Column, *link_lists: str) -> Column:
    """Return a struct of the raw ``title`` and ``credit`` text, plus the requested ``LINK_LISTS`` fields."""
    fields = [
        "title string",
        "credit string",
        *(f"{name} array<string>" for name in link_lists),
    ]
    return apply_elementwise(html, read_page, ", ".join(fields))


def read_page(html: str | None) -> dict:
    """Parse one page into the fields of ``extract_page_content``. Accepts any string, including malformed HTML."""
    reader = _PageReader()
    parse_html(html, reader)
    texts = {part: "".join(fragments) for part, fragments in reader.texts.items()}
    return {**texts, "hrefs": reader.hrefs, "index_hrefs": reader.index_hrefs}


def parse_html(html: str | None, reader) -> None:
    """Tokenize a page and call the reader's ``start_tag``, ``end_tag`` or ``text`` per token, skipping comments."""
    html, pos = re.sub(r"\r\n?", "\n", html or ""), 0
    while match := _MARKUP.search(html, pos):
        reader.text(html[pos : match.start()])
        tag = match["complete"] and match["tag"].lower()
        pos = match.end()
        if tag and match["end"]:
            reader.end_tag(tag)
        elif tag:
            reader.start_tag(tag, match["attributes"])
            if tag in RAW_TEXT_TAGS:
                pos = re.compile(rf"(?ai)</{tag}[\s/>]|\Z").search(html, pos).start()
                reader.text(html[match.end() : pos])
    reader.text(html[pos:])


def decode_entities(text: str, in_attribute: bool = False) -> str:
    """Decode HTML entities. In attributes, entity names must match exactly, so ``?a&copy=1`` is left intact."""

    def decode(entity: re.Match) -> str:
        is_literal = (
            in_attribute and not entity[1] and entity[0][1:] not in entities.html5
        )
        return entity[0] if is_literal else unescape(entity[0])

    return _ENTITY.sub(decode, text)


def _get_attribute(attributes: str, attribute_name: str) -> str:
    """Return the first value of an attribute, or an empty string if it is missing."""
    values = (
        "".join(groups)
        for name, *groups in _ATTRIBUTE.findall(attributes)
        if name.lower() == attribute_name
    )
    return decode_entities(next(values, ""), in_attribute=True)


class _PageReader:
    """Collects text and links, tracking the stack of open elements and the page parts each belongs to."""

    def __init__(self):
        self.stack: list[tuple[str, frozenset]] = [("", frozenset())]
        self.open_count: dict[str, int] = defaultdict(int)
        self.texts: dict[str, list[str]] = {}
        self.hrefs: list[str] = []
        self.index_hrefs: list[str] = []

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in IMPLIED_END_TAGS:
            self._end(IMPLIED_END_TAGS[tag], stop_at={"dl", "ol", "table", "ul"})
        if tag in BLOCK_TAGS and self.open_count["p"]:
            self._end({"p"}, stop_at=BLOCK_TAGS)
        if tag in _HEADING_TAGS and self.stack[-1][0] in _HEADING_TAGS:
            self._close_innermost()
        if tag in UNTRACKED_TAGS:
            return
        active_parts = (
            frozenset({"unseen"}) if tag in _HIDDEN_TAGS else self.stack[-1][1]
        )
        if attributes and "unseen" not in active_parts:
            active_parts = self._note(tag, attributes, active_parts)
        self.stack.append((tag, active_parts))
        self.open_count[tag] += 1

    def end_tag(self, tag: str) -> None:
        if tag == self.stack[-1][0]:
            self._close_innermost()
        elif tag in _TABLE_TAGS or tag in _HIDDEN_TAGS:
            self._end({tag}, stop_at={"table"})
        else:
            self._end(
                _HEADING_TAGS if tag in _HEADING_TAGS else {tag},
                stop_at=CELL_TAGS if tag in BLOCK_TAGS else BLOCK_TAGS,
            )

    def text(self, text: str) -> None:
        for part in self.stack[-1][1]:
            if part in self.texts:
                self.texts[part].append(decode_entities(text))

    def _note(self, tag: str, attributes: str, active_parts: frozenset) -> frozenset:
        """Record the element's link, if any, and return the page parts the element belongs to."""
        if tag == "a" and (href := _get_attribute(attributes, "href")):
            self.hrefs.append(href)
            if "index" in active_parts:
                self.index_hrefs.append(href)
        if not _PAGE_PART_PREFILTER.search(attributes):
            return active_parts
        element_classes = re.split(r"[ \t\n\f]", _get_attribute(attributes, "class"))
        for part, (tags, classes) in PAGE_PARTS.items():
            if (
                tag in tags
                and part not in self.texts
                and classes.intersection(element_classes)
            ):
                active_parts |= {part}
                if part != "index":
                    self.texts[part] = []
        return active_parts

    def _end(self, tags: set, stop_at: set) -> None:
        """Close the innermost open element among ``tags``, unless one of ``stop_at`` was opened after it."""
        if any(map(self.open_count.get, tags)):
            innermost = next(
                tag for tag, _ in reversed(self.stack) if tag in tags or tag in stop_at
            )
            closed_tag = None
            while innermost in tags and closed_tag != innermost:
                closed_tag = self._close_innermost()

    def _close_innermost(self) -> str:
        tag, _ = self.stack.pop()
        self.open_count[tag] -= 1
        return tag
