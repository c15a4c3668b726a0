"""Generate labelled training pages from a bounded sample of an unlabelled crawl.

The text of each sampled page is rendered into several random site layouts, where the main text is known by
construction. A sampled page is also used unchanged when its markup identifies the article unambiguously.
"""

from __future__ import annotations

import functools
import html
import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from trackyard.llm.page_tree import PageTrees

_PLAIN_ARTICLE = re.compile(
    r"(?is)<article>\s*(<h1>(?:[^<]++|</?(?:h[1-6]|p|b|i|em|strong|br)>)*+)</article>"
)
# The semantic tag and common class names for each page section.
_PAGE_SECTIONS = {
    "wrapper": ("div", "page wrapper container site layout row col inner"),
    "main": ("main", "main content primary site-content column"),
    "article": ("article", "post entry story article content article-wrap"),
    "body": ("div", "entry-content post-body article-body story-text text"),
    "chapter": ("section", "section chapter part block"),
    "title": ("header", "entry-header post-header title headline"),
    "header": ("header", "header site-header masthead top brand"),
    "menu": ("nav", "nav menu navbar breadcrumbs links"),
    "notice": ("dialog", "cookie-banner notice consent alert gdpr"),
    "advert": ("aside", "ad advert sponsor promo ad-slot banner"),
    "sidebar": ("aside", "sidebar side widget-area rail secondary"),
    "related": ("aside", "related share tags more-stories related-posts"),
    "comments": ("section", "comments comment-list discussion replies responses"),
    "comment": ("article", "comment reply comment-body item"),
    "footer": ("footer", "footer site-footer foot legal bottom"),
}

# Unmarked text inside an article counts as main text, so boilerplate there uses one of these opening tags.
_BOILERPLATE_TAGS = {
    "advert": [
        "aside",
        'div class="ad"',
        'div class="promo"',
        'div id="ad-slot"',
        'section class="sponsor"',
    ],
    "comments": [
        'section id="comments"',
        'div class="comments"',
        'div id="comment-list"',
        'div class="replies"',
    ],
    "footer": ["footer", 'div class="footer"', 'div class="entry-footer"'],
}
# Heading and section ids. Some contain a boilerplate keyword even though they mark main text.
_SLUGS = "overview how-it-works results legal-status social-life market-share head-injuries main-findings tax-notice"

# Relative frequency of each block type in an article.
_BLOCK_TYPE_WEIGHTS = {
    "p": 30,
    "h2": 3,
    "ul": 2,
    "blockquote": 2,
    "pre": 1,
    "table": 1,
    "other": 3,
    "nested": 3,
}


def label_pages(
    pages_df: DataFrame, sample_size: int = 400, layouts_per_page: int = 4
) -> DataFrame:
    """Generate (``html``, ``main_text``) rows from at most ``sample_size`` pages, skipping pages without text."""
    sample_df = (
        pages_df.select("html").dropna().orderBy(xxhash64("html")).limit(sample_size)
    )
    return sample_df.mapInArrow(
        functools.partial(_label_batches, layouts_per_page),
        "html string, main_text string",
    )


def _label_batches(
    layouts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (page for batch in batches for page in batch["html"].to_pylist())
    for page_index, page in enumerate(pages):
        blocks = [text for text in PageTrees([page]).texts if text]
        rows = [
            _SyntheticPage(blocks, f"{page_index}/{variant}").page()
            for variant in range(layouts)
            if blocks
        ]
        if len(articles := _PLAIN_ARTICLE.findall(page)) == 1:
            rows.append((page, "\n".join(filter(None, PageTrees(articles).texts))))
        if rows:
            yield pa.record_batch(list(map(list, zip(*rows))), ["html", "main_text"])


class _SyntheticPage:
    """A random page whose sections use semantic tags, descriptive classes or ids, opaque classes, or plain divs."""

    def __init__(self, blocks: list[str], seed: str):
        self.chance = random.Random(seed)
        self.words = " ".join(blocks).split()
        self.styles = self.chance.sample(
            ["tag", "tag", "name", "id", "opaque", "bare"], self.chance.randint(1, 2)
        )
        self.paragraph_tag = self.chance.choice(["p"] * 10 + ["div", "div p"])
        self.openings: dict[str, tuple[str, str]] = {}
        self.main: list[str] = []
        self.in_article = False

    def page(self) -> tuple[str, str]:
        top = self._some(
            self._notice, self._header, self._menu, self._advert, chance=0.6
        )
        centre = (
            self._some(self._menu, self._advert, self._notice, chance=0.15)
            + self._article()
        )
        centre += self._some(
            self._related, self._advert, self._comments, self._form, chance=0.3
        )
        centre = self._part("main", centre) if self._sometimes(0.5) else centre
        left = self._some(self._sidebar, chance=0.25)
        right = self._some(self._sidebar, self._comments, chance=0.3)
        columns = [left, centre, right]
        centre = "".join(columns)
        if self._sometimes(0.1):
            centre = (
                f"<table><tr><td>{'<td>'.join(columns)}<td>{self._note(5, 40)}</table>"
            )
        centre = self._part("wrapper", centre) if self._sometimes(0.4) else centre
        body = (
            top
            + centre
            + self._some(self._form, self._notice, chance=0.2)
            + self._some(self._footer, chance=0.9)
        )
        body = self._part("wrapper", body) if self._sometimes(0.4) else body
        return (
            f"<html><head><title>{self._prose(3, 8)}</title></head><body>{body}</body></html>",
            "\n".join(self.main),
        )

    def _article(self) -> str:
        title = (
            self._kept(self.chance.choice(["h1"] * 6 + ["h2"]), 1, 12)
            if self._sometimes(0.9)
            else ""
        )
        if "<a " not in title and self._sometimes(0.08):
            title = re.sub("(?s)>(.*)</", r'><a href="/this">\1</a></', title)
        title = (
            self._nested(self._part("title", title)) if self._sometimes(0.25) else title
        )
        self.in_article = True
        lead = self._some(lambda: self._passages(1), chance=0.2)
        if self._sometimes(0.15):
            body = "".join(
                self._part("chapter", self._passages())
                for _ in range(self.chance.randint(2, 4))
            )
        else:
            body = self._passages()
        body = self._nested(self._part("body", body)) if self._sometimes(0.35) else body
        boilerplate = self._some(
            self._related, self._comments, self._footer, chance=0.12
        )
        self.in_article = False
        return self._part("article", title + lead + body + boilerplate)

    def _passages(self, mean_count: float = 6) -> str:
        passages = [self._kept(self.paragraph_tag, 1, 120)]
        for _ in range(int(self.chance.expovariate(1 / mean_count))):
            (block_type,) = self.chance.choices(
                list(_BLOCK_TYPE_WEIGHTS), _BLOCK_TYPE_WEIGHTS.values()
            )
            item_range = range(self.chance.randint(2, 5))
            if block_type == "ul":
                passages.append(
                    f"<ul>{''.join(self._kept('li', 1, 20) for _ in item_range)}</ul>"
                )
            elif block_type == "table":
                rows = (
                    f"<tr>{self._kept('td', 1, 4)}{self._kept('td', 1, 8)}</tr>"
                    for _ in item_range
                )
                passages.append(f"<table>{''.join(rows)}</table>")
            elif block_type == "nested":
                passages.append(self._subsection())
            elif block_type == "h2":
                passages.append(self._heading())
            elif block_type == "other":
                passages.append(
                    self.chance.choice(
                        [self._advert, self._advert, self._related, self._form]
                    )()
                )
            else:
                passages.append(
                    self._kept(
                        self.paragraph_tag if block_type == "p" else block_type, 1, 120
                    )
                )
        return "".join(passages)

    def _subsection(self) -> str:
        tag = self.chance.choice(["section", "div"])
        heading = self._some(self._heading, chance=0.35)
        return f"<{tag}{self._slug()}>{heading}{self._passages(1.5)}</{tag}>"

    def _heading(self) -> str:
        return self._kept("h2", 1, 8).replace("<h2", f"<h2{self._slug()}", 1)

    def _slug(self) -> str:
        return self._some(
            lambda: f' id="{self.chance.choice(_SLUGS.split())}"', chance=0.3
        )

    def _kept(self, tags: str, min_words: int, max_words: int) -> str:
        words = self._prose(min_words, max_words).split()
        self.main.append(html.unescape(" ".join(words)))
        if len(words) > 3 and self._sometimes(0.25):
            words[2] = f'<a href="/more">{words[2]}</a>'
        return functools.reduce(
            lambda acc, tag: f"<{tag}>{acc}</{tag}>",
            tags.split()[::-1],
            " ".join(words),
        )

    def _header(self) -> str:
        site_name = self.chance.choice(["<h1>{}</h1>", "<div>{}</div>", "{}"])
        site_name = site_name.format(
            self._link(3) if self._sometimes(0.5) else self._prose(1, 3)
        )
        return self._part(
            "header",
            site_name
            + self._some(lambda: self._note(3, 12), self._menu, self._form, chance=0.4),
        )

    def _menu(self) -> str:
        return self._part("menu", self._links(2))

    def _notice(self) -> str:
        return self._part(
            "notice", self._note(8, 60) + self._some(lambda: self._link(3), chance=0.5)
        )

    def _advert(self) -> str:
        return self._part(
            "advert", self._note(1, 40) if self._sometimes(0.7) else self._link(12)
        )

    def _related(self) -> str:
        return self._part(
            "related",
            self._some(lambda: f"<h3>{self._prose(1, 3)}</h3>", chance=0.6)
            + self._links(9),
        )

    def _sidebar(self) -> str:
        widgets = self._some(
            self._related,
            self._advert,
            self._form,
            lambda: self._note(10, 80),
            chance=0.6,
        )
        return self._part("sidebar", f"<h3>{self._prose(1, 3)}</h3>{widgets}")

    def _form(self) -> str:
        fields = f"<label>{self._prose(1, 6)}</label><input><button>{self._prose(1, 2)}</button>"
        return (
            f"<form>{self._some(lambda: self._note(4, 30), chance=0.5)}{fields}</form>"
        )

    def _comments(self) -> str:
        author_template = self.chance.choice(
            ["<div>{}</div>", "<b>{}</b>", '<a href="/user">{}</a>', "<h4>{}</h4>", ""]
        )
        count = 1 + int(self.chance.expovariate(1 / 4))
        comments = [
            author_template.format(self._prose(1, 3)) + f"<p>{self._prose(3, 100)}</p>"
            for _ in range(count)
        ]
        comments = (
            [self._part("comment", comment) for comment in comments]
            if self._sometimes(0.8)
            else comments
        )
        thread = (
            f"<ol><li>{'<li>'.join(comments)}</ol>"
            if self._sometimes(0.25)
            else "".join(comments)
        )
        return self._part(
            "comments",
            self._some(lambda: f"<h2>{self._prose(1, 3)}</h2>", chance=0.6) + thread,
        )

    def _footer(self) -> str:
        return self._part(
            "footer", self._note(3, 40) + self._some(lambda: self._links(2), chance=0.5)
        )

    def _part(self, section: str, inner_html: str) -> str:
        if self.in_article and section in _BOILERPLATE_TAGS:
            opening_tag = self.chance.choice(_BOILERPLATE_TAGS[section])
            return f"<{opening_tag}>{inner_html}</{opening_tag.split()[0]}>"
        if section not in self.openings:
            tag, names = _PAGE_SECTIONS[section]
            self.openings[section] = {
                "tag": (tag, ""),
                "name": ("div", f' class="{self.chance.choice(names.split())}"'),
                "id": (
                    "div",
                    f' id="{self.chance.choice(["", "acme-"])}{self.chance.choice(names.split())}"',
                ),
                "opaque": (
                    "div",
                    f' class="{"".join(self.chance.choices(string.ascii_lowercase, k=6))}"',
                ),
                "bare": ("div", ""),
            }[self.chance.choice(self.styles)]
        tag, attributes = self.openings[section]
        return f"<{tag}{attributes}>{inner_html}</{tag}>"

    def _nested(self, inner_html: str) -> str:
        while self._sometimes(0.25):
            inner_html = self._part("wrapper", inner_html)
        return inner_html

    def _links(self, max_words: int) -> str:
        links = [self._link(max_words) for _ in range(self.chance.randint(1, 8))]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._sometimes(0.7)
            else " | ".join(links)
        )

    def _link(self, max_words: int) -> str:
        return f'<a href="/page">{self._prose(1, max_words)}</a>'

    def _note(self, min_words: int, max_words: int) -> str:
        return self.chance.choice(["{}", "<p>{}</p>"]).format(
            self._prose(min_words, max_words)
        )

    def _prose(self, min_words: int, max_words: int) -> str:
        start = self.chance.randrange(len(self.words))
        count = round(self.chance.triangular(min_words, max_words, min_words))
        return html.escape(
            " ".join(
                self.words[(start + offset) % len(self.words)]
                for offset in range(count)
            )
        )

    def _some(self, *builders, chance: float) -> str:
        return "".join(build() for build in builders if self._sometimes(chance))

    def _sometimes(self, chance: float) -> bool:
        return self.chance.random() < chance
