"""Parse web pages into trees of block elements, with visible text blocks as the leaves."""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Callable, Iterable

import numpy as np

from trackyard.functions import markup

# Inline elements, which do not break a text block, and elements whose content is not rendered as page text.
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr picture q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var".split()
)
_NON_CONTENT_TAGS = markup.RAW_TEXT_TAGS | set(
    "audio button canvas datalist noscript object select svg template video".split()
)
_HIDDEN = re.compile(
    r"""(?i)^(?:[^"']|"[^"]*+"|'[^']*+')*?\s(?:hidden(?:[\s=]|$)|aria-hidden\s*=\s*["']?true)"""
    r"|display\s*:\s*none|(?<![\w-])visibility\s*:\s*hidden"
)

# Tags grouped by structural role. Order matters: prose elements first, then containers, then boilerplate.
_ROLES = {
    "text": "#text",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6 hgroup",
    "paragraph": "p",
    "quote": "blockquote pre figure figcaption",
    "list": "ul ol dl",
    "item": "li dd dt",
    "table": "table thead tbody tfoot tr th td caption",
    "box": "div",
    "section": "section",
    "article": "article",
    "main": "main",
    "header": "header",
    "menu": "nav menu",
    "footer": "footer address",
    "aside": "aside dialog",
    "form": "form fieldset label legend",
}
ROLE = {role: index for index, role in enumerate(_ROLES)}
_ROLE_OF_TAG = {
    tag: ROLE[role] for role, tags in _ROLES.items() for tag in tags.split()
}

# Keywords in a class, id or role attribute that indicate article content, a header or boilerplate, respectively.
_HINT_WORDS = (
    "article articlebody body content entry main post prose story text",
    "head header masthead top topbar",
    "ad ads adsbygoogle advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies copyright discussion foot footer gdpr legal login menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo recommended related replies reply respond share sharing side "
    "sidebar signup social sponsor sponsored subscribe tags teaser toolbar widget "
    "alertdialog complementary contentinfo dialog",
)
ARTICLE_HINT = 1
HEADER_HINT = 2
FURNITURE_HINT = 4
SLUG_HINT = 8
_HINT_OF_WORD = {
    word: 1 << bit for bit, words in enumerate(_HINT_WORDS) for word in words.split()
}
# Position and structure words that accompany a hint keyword in the id of a boilerplate element.
_LAYOUT_WORDS = set(
    "area articles bar block bottom box col column container div form global inner item left links list mobile outer "
    "page panel posts primary right secondary section site slot stories thread wrap wrapper".split()
)
_NAMES = re.compile(
    r"""(?i)(?<![\w-])(?:(id)|class|role|itemprop|aria-label)\s*=\s*("[^"]*+"|'[^']*+'|\S++)"""
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier and taxonomy qualifiers, which do not describe the element's own purpose: "has-ads", "tag-legal".
_NAME_QUALIFIER = re.compile(
    r"(?i)(?<![a-z])(?:has|no|with|without|and|tag|category)[-_][\w-]++|(?<=content-)sidebar"
)


def _parse_name(
    name: str, is_id: bool, on_heading: bool
) -> tuple[tuple[str, ...], int]:
    """Parse an attribute value into the words used to group similar siblings and a bitmask of hints.

    An id is often an anchor slug generated from a heading, such as ``side-effects``. If it is on a heading or has a
    word outside the hint and layout vocabularies, no words are returned and its header and boilerplate hints are
    downgraded to ``SLUG_HINT``.
    """
    words = tuple(
        word.lower() for word in _NAME_WORD.findall(_NAME_QUALIFIER.sub("", name))
    )
    hints = sum({_HINT_OF_WORD.get(word, 0) for word in words})
    if is_id and (
        on_heading
        or any(
            word not in _HINT_OF_WORD and word not in _LAYOUT_WORDS for word in words
        )
    ):
        return (), hints & ARTICLE_HINT | SLUG_HINT * (hints > ARTICLE_HINT)
    return words, hints


class _TreeParser:
    """Appends one page's nodes to a list as (parent, depth, role, hints, group id, link text length, text) tuples.

    Siblings with the same tag and attribute words share a group id, tracked in ``likenesses``.
    """

    def __init__(self, nodes: list[tuple], parse_name: Callable):
        self.read_name = parse_name
        self.nodes = nodes
        self.pieces = []
        self.linked = 0
        self.link_depth = 0
        self.stack: list[tuple[str, int | None]] = [("", len(nodes))]
        self.open_count, self.likenesses = Counter(), {}
        nodes.append((-1, 0, ROLE["box"], 0, len(nodes), 0, ""))

    def start_tag(self, tag: str, attributes: str) -> None:
        if self.open_count["p"] and (
            tag in markup.BLOCK_TAGS or tag in markup.IMPLIED_END_TAGS
        ):
            self.end_tag("p")
        while self.stack[-1][0] in (
            markup.CELL_TAGS | {tag}
            if tag == "tr"
            else markup.IMPLIED_END_TAGS.get(tag, ())
        ):
            self.end_tag(self.stack[-1][0])

        parent = self.stack[-1][1]
        if tag == "br":
            self.text(" ")
        elif tag == "hr":
            self.end_block()
        elif (
            tag in markup.UNTRACKED_TAGS
            or (tag == "svg" or parent is None)
            and attributes.endswith("/")
        ):
            return
        elif (
            parent is None
            or tag in _NON_CONTENT_TAGS
            or attributes
            and _HIDDEN.search(attributes)
        ):
            self._open(tag, None)
        elif tag == "a":
            self.link_depth = len(self.stack) if "href" in attributes.lower() else 0
        elif tag not in _INLINE_TAGS or self._is_loose_furniture(tag, attributes):
            self.end_block()
            words, hints = self._names_of(tag, attributes)
            group_id = self.likenesses.setdefault(
                (parent, tag, *words), len(self.nodes)
            )
            self._add(
                parent, _ROLE_OF_TAG.get(tag, ROLE["box"]), hints, group_id, 0, ""
            )
            self._open(tag, len(self.nodes) - 1)
        elif self.open_count[tag]:
            self._open(tag, parent)

    def end_tag(self, tag: str) -> None:
        target_count = self.open_count[tag] - 1
        while self.open_count[tag] > max(target_count, 0):
            # An inline element has no node of its own, so closing it does not end the block.
            if self.stack[-1][1] not in (None, self.stack[-2][1]):
                self.end_block()
            self.open_count[self.stack.pop()[0]] -= 1
        if tag == "a" or len(self.stack) < self.link_depth:
            self.link_depth = 0

    def text(self, text: str) -> None:
        if (
            text
            and self.stack[-1][1] is not None
            and (self.pieces or not text.isspace())
        ):
            self.pieces.append(markup.decode_entities(text))
            self.linked += len(self.pieces[-1].strip()) if self.link_depth else 0

    def end_block(self) -> None:
        if self.pieces and self.stack[-1][1] is not None:
            if text := " ".join("".join(self.pieces).split()):
                link_chars = min(self.linked, len(text))
                self._add(
                    self.stack[-1][1],
                    ROLE["text"],
                    0,
                    len(self.nodes),
                    link_chars,
                    text,
                )
            self.pieces, self.linked = [], 0

    def end_page(self) -> None:
        while len(self.stack) > 1:
            self.end_tag(self.stack[-1][0])
        self.end_block()

    def _is_loose_furniture(self, tag: str, attributes: str) -> bool:
        """Return whether an inline element has a boilerplate hint and appears between text blocks, not inside one."""
        in_prose = _ROLE_OF_TAG.get(self.stack[-1][0], ROLE["box"]) < ROLE["box"]
        return (
            not in_prose
            and not self.pieces
            and bool(self._names_of(tag, attributes)[1] & FURNITURE_HINT)
        )

    def _names_of(self, tag: str, attributes: str) -> tuple[tuple[str, ...], int]:
        words, hints = (), 0
        for id_match, name in _NAMES.findall(
            "" if tag in ("html", "body") else attributes
        ):
            on_heading = _ROLE_OF_TAG.get(tag, ROLE["box"]) <= ROLE["heading"]
            attr_words, attr_hints = self.read_name(name, bool(id_match), on_heading)
            words = words + attr_words
            hints = hints | attr_hints
        return words, hints

    def _add(self, parent: int, *fields: int | str) -> None:
        self.nodes.append((parent, self.nodes[parent][1] + 1, *fields))

    def _open(self, tag: str, node: int | None) -> None:
        self.stack.append((tag, node))
        self.open_count[tag] += 1


class PageTrees:
    """Node arrays for a batch of pages, in document order. ``levels`` groups node ids by depth, roots first."""

    def __init__(self, pages: Iterable[str | None]):
        nodes: list[tuple] = []
        parse_name = functools.cache(_parse_name)
        for html in pages:
            parser = _TreeParser(nodes, parse_name)
            markup.parse_html(html, parser)
            parser.end_page()
        *numeric_fields, self.texts = zip(*nodes)
        self.parents, depths, self.roles, self.hints, self.likenesses, self.linked = (
            map(np.array, numeric_fields)
        )
        self.lengths = np.fromiter(map(len, self.texts), np.int64)
        self.levels = np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
        )
        self.pages = np.cumsum(depths == 0) - 1
        self.roots = self.levels[0][self.pages]

        # Text statistics for each node's subtree. plain_chars excludes link text.
        self.blocks, self.chars = self.subtree_sums(
            self.lengths > 0
        ), self.subtree_sums(self.lengths)
        self.plain_chars = self.subtree_sums(self.lengths - self.linked)
        self.link_share = 1 - self.plain_chars / np.maximum(self.chars, 1)
        self.page_share = self.plain_chars / np.maximum(self.plain_chars[self.roots], 1)

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        sums = values.astype(float)
        for level in self.levels[:0:-1]:
            np.add.at(sums, self.parents[level], sums[level])
        return sums

    def path_sums(self, values: np.ndarray) -> np.ndarray:
        sums = values.astype(np.int64)
        for level in self.levels[1:]:
            sums[level] += sums[self.parents[level]]
        return sums

    def at_or_below(self, mask: np.ndarray) -> np.ndarray:
        return self.path_sums(mask) > 0

    def at_or_above(self, mask: np.ndarray) -> np.ndarray:
        return self.subtree_sums(mask) > 0

    def neighbours(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return consecutive pairs of selected nodes on the same page, as arrays of predecessors and successors."""
        nodes = np.flatnonzero(mask)
        same_page = np.diff(self.pages[nodes]) == 0
        return nodes[:-1][same_page], nodes[1:][same_page]

    def previous_siblings(self, mask: np.ndarray) -> np.ndarray:
        """Map each selected node to its previous selected sibling, if any. All other nodes map to themselves."""
        nodes = np.flatnonzero(mask & (self.parents >= 0))
        nodes = nodes[np.argsort(self.parents[nodes], kind="stable")]
        same_parent = np.diff(self.parents[nodes]) == 0
        previous = np.arange(len(mask))
        previous[nodes[1:][same_parent]] = nodes[:-1][same_parent]
        return previous
