"""Test the main-text extraction query on sample pages with original and modified markup."""

import html
import os
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.elsewhere import count_rows_in_subprocess
from trackyard.llm.queries import page_main_text

# A synthetic reader comment.
COMMENT = "<div class=c><p>" + "I beg to differ. " * 20 + "</p></div>"
PAGE_TRANSFORMS = {
    "as stored": lambda page: page,
    "bare boxes": lambda page: re.sub(
        r"<(/?)(nav|article|footer)>", r"<\1div>", page
    ).replace(' class="ad"', ""),
    "with comments": lambda page: page.replace(
        "</article>", f"</article><div id=comments>{COMMENT * 9}</div>"
    ),
}

# Synthetic page templates based on real-world layouts. TITLE and BODY (or its paragraphs ONE to FIVE) are
# placeholders for the article, and OTHER is a placeholder for long boilerplate text.
LAYOUTS = [
    "<h1>TITLE</h1><div class=content-sidebar-wrap><div class=entry-content>BODY</div><div class=sidebar>OTHER",
    "<form><nav><a href=/>Home</a></nav><div id=content><h2>TITLE</h2>BODY</div></form>",
    "<article><h1>TITLE</h1>BODY</article><section class=comments><h1>Comments</h1>OTHER OTHER</section>",
    "<article><h1>TITLE</h1>BODY</article><aside><h1>About us</h1>OTHER</aside>",
    "<article><h1>TITLE</h1><span class=sponsored>Buy now</span>BODY</article>",
    "<article><h1>TITLE</h1>BODY<div role=dialog>OTHER</div><div aria-label=Advertisement>OTHER</div></article>",
    "<header><h1>A site</h1><p>And its motto</p></header><div class=post><h2>TITLE</h2>BODY</div>",
    "<nav><a href=/>Home</a></nav><article><h1><a href=/this>TITLE</a></h1>BODY</article>",
    "<article><h1>TITLE</h1><div class='article-body has-ads'>BODY</div></article>",
    "<div><div><div><h1>TITLE</h1></div></div><div><div><div>BODY</div></div></div></div><footer>OTHER</footer>",
    "<article><h1>TITLE</h1>ONE TWO THREE<section>FOUR FIVE</section></article>",
    "<article><h1>TITLE</h1>ONE<div>TWO</div>THREE FOUR FIVE</article><div class=ad>OTHER</div>",
    "<article><h1>TITLE</h1>ONE<div class=article-body>TWO THREE FOUR FIVE</div></article>",
    "<article><h1>TITLE</h1>ONE TWO THREE<div class=article-body>FOUR FIVE</div></article>",
    "<article><h1>TITLE</h1>ONE TWO<section id=related-work>THREE FOUR FIVE</section><div id=comments>OTHER</article>",
    "<article><h1>TITLE</h1>ONE TWO<h2 id=side-effects>Made-up prose.</h2>FOUR FIVE<div id=related-posts>OTHER",
]


def extract_article_text(page: str) -> str:
    blocks = re.split("</?p>|</h1>", re.search("(?s)<article>(.*)</article>", page)[1])
    return "\n".join(
        filter(
            None,
            (
                " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                for block in blocks
            ),
        )
    )


@pytest.mark.parametrize("disguise", PAGE_TRANSFORMS)
def test_extracts_article_text(spark, tmp_path, disguise):
    pages = pq.read_table(
        os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "pages.parquet")
    ).to_pylist()
    transformed_pages = [
        page | {"html": PAGE_TRANSFORMS[disguise](page["html"])} for page in pages
    ]
    pq.write_table(pa.Table.from_pylist(transformed_pages), tmp_path / "pages.parquet")
    rows_by_id = {
        row.page_id: row for row in page_main_text(spark, str(tmp_path)).collect()
    }
    assert sum(
        rows_by_id[page["page_id"]].text == extract_article_text(page["html"])
        for page in pages
    ) >= 0.99 * len(pages)
    assert all(row.n_chars == len(row.text) for row in rows_by_id.values())


def test_handles_real_world_layouts(spark, tmp_path):
    title, *body = lines = [
        "A made-up title",
        *(" ".join(["Made-up prose."] * count) for count in (20, 25, 1, 30, 1)),
    ]
    paragraphs = {
        name: f"<p>{line}</p>"
        for name, line in zip("ONE TWO THREE FOUR FIVE".split(), body)
    }
    replacements = {
        "TITLE": title,
        "BODY": "".join(paragraphs.values()),
        "OTHER": COMMENT,
    } | paragraphs
    pages = pq.read_table(
        os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "pages.parquet")
    ).to_pylist()
    for i, layout in enumerate(LAYOUTS, 1):
        page = re.sub(
            "|".join(replacements),
            lambda match: replacements[match[0]],
            f"<html><body>{layout}",
        )
        pages.append({"page_id": -i, "url": layout, "html": page})
    pq.write_table(pa.Table.from_pylist(pages), tmp_path / "pages.parquet")
    rows = page_main_text(spark, str(tmp_path)).filter("page_id < 0").collect()
    assert {row.url: row.text.split("\n") for row in rows} == dict.fromkeys(
        LAYOUTS, lines
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, "u", "")]], ids=["no pages", "no text"]
)
def test_handles_empty_training_data(spark, tmp_path, rows):
    spark.createDataFrame(
        rows, "page_id bigint, url string, html string"
    ).write.parquet(f"{tmp_path}/pages.parquet")
    assert sorted(page_main_text(spark, str(tmp_path)).collect()) == [
        (*row[:2], "", 0) for row in rows
    ]


def test_runs_without_package_installed_on_executors(tmp_path, small_tables):
    assert all(count_rows_in_subprocess(tmp_path, small_tables, page_main_text))
