"""Test songbook page scraping. All sites, pages and songs are synthetic test data."""

import html
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import read_csv_rows, hits, make_records, write_tables
from tests.comparison import assert_rows_equal, rows_of
from trackyard.conventions import Status
from trackyard.functions.markup import read_page
from trackyard.jobs import catalogue as jobs
from trackyard.operators import match_quality, scraping
from trackyard.plans import scraping as queries

SITE = "https://book.example"
OTHER = "http://other.example"


def make_song_page(title, credit="", more=""):
    return f'<h1 class="entry-title">{title}</h1><p class="has-text-align-right">{credit}</p>{more}'


def anchors(*hrefs):
    return "".join(f'<a href="{href}">link</a>' for href in hrefs)


def make_index_page(*hrefs):
    return f'{anchors("/about")}<div class="letter-section">{anchors(*hrefs)}</div>'


PAGES = make_records(
    "url http_status html",
    (SITE, 200, make_index_page("/stale")),
    (
        SITE,
        200,
        make_index_page(
            "/a",
            f"{SITE}/a",
            "/b?x=1&amp;y",
            "/c",
            "/d",
            "/e",
            "/f",
            "//cdn",
            "#top",
            f"{OTHER}/z",
        ),
    ),
    (
        f"{SITE}/a",
        200,
        make_song_page(
            "Blue&nbsp;Bossa ", "1963 &ndash; Kay / Dee", anchors("/hidden", "/")
        ),
    ),
    (f"{SITE}/b?x=1&y", 399, make_song_page("Solo")),
    (f"{SITE}/c", 200, make_song_page("Older Copy")),
    (f"{SITE}/c", 404, make_song_page("Not Found", more=anchors("/orphan"))),
    (f"{SITE}/d", 200, make_song_page("&nbsp;", "Nobody")),
    (f"{SITE}/e", None, None),
    (f"{SITE}/f", 200, make_song_page("Solo", "in 1950")),
    (f"{SITE}/hidden", 200, make_song_page("Unlisted", "Cy", anchors("/deeper"))),
    (f"{SITE}/deeper", 200, None),
    (f"{SITE}/orphan", 200, ""),
    (OTHER, 200, make_index_page("/z")),
    (f"{OTHER}/z", 200, make_song_page("Zed", "1950 - Bo")),
    ("https://down.example", 200, make_index_page("/a")),
    ("https://down.example", 500, make_index_page("/a")),
)
SONGS = [
    (f"{SITE}/a", "Blue\u00a0Bossa", "Kay / Dee", "1963"),
    (f"{SITE}/b?x=1&y", "Solo", None, None),
    (f"{OTHER}/z", "Zed", "Bo", "1950"),
]


@pytest.fixture(scope="module")
def crawl(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("crawl"),
        site_pages=PAGES,
        song_catalogue=make_records(
            "titulo autor ano",
            ("Zed", "Bo", "1950.0"),
            ("Zed", "Bo", "1950"),
            ("Solo", None, "1900"),
            (None, None, None),
        ),
        video_searches=make_records(
            "search_text hits",
            ("Solo audio", hits(("fine", "Solo (Live)"))),
            ("Zed Bo", hits(("broken", "Bo: Zed"))),
        ),
        fetch_log=make_records("video_url size_bytes duration_s", ("fine", 10, 10.0)),
    )


@pytest.mark.parametrize(
    ("markup", "title", "credit"),
    [
        ("<H1 CLASS='a entry-title'>A <em>&amp;</em> B</H1>", "A & B", None),
        (
            "<h1 class=entry-title-small>x</h1><h1 class=entry-title>A</h2>B<h1 class=entry-title>C",
            "A",
            None,
        ),
        (
            "<!-- <h1 class=entry-title>x</h1> --><script>'<h1 class=entry-title>x'</script>",
            None,
            None,
        ),
        (
            "<title><h1 class=entry-title>x</h1></title><h1 class=a class=entry-title>y</h1>",
            None,
            None,
        ),
        (
            "<![odd]><h1 title='a>b' class=entry-title>A<!-->B<!-- c --!>C < D<!-- cut",
            "ABC < D",
            None,
        ),
        (
            "<script>x</SCRIPT more><h1 class=entry-title>&lt;b&gt; &amp;lt; &copy=<b class='cut",
            "<b> &lt; ©=",
            None,
        ),
        (
            "<div class=entry-content>a<div>b</div><!--x--><script>x</script><br>c</div>d",
            None,
            "abc",
        ),
        (
            "<div class=entry-content>a<p class=has-text-align-right>b</p>c</div>",
            None,
            "abc",
        ),
        ("<p class=has-text-align-right>a<b>b<div>c</div></p>", None, "ab"),
        ("<section><p class=entry-content>a</section>b", None, "a"),
        ("<span><div class=entry-content />a</span>b</p>c\r\nd", None, "abc\nd"),
        (
            "<ul><li><div class=entry-content>a<ul><li>b<li>c</ul><li>d</ul>",
            None,
            "abc",
        ),
        (
            "<div class=entry-content><table><tr><td>a</div><td>b</table>c</div>d",
            None,
            "abc",
        ),
    ],
)
def test_element_nesting_matches_browser_parsing(markup, title, credit):
    page = read_page(markup)
    assert (page.get("title"), page.get("credit")) == (title, credit)


def test_extracts_index_links_at_any_depth_in_letter_section():
    page = read_page(
        "<a href=/before></a><div class='x letter-section'><div><a name=n></a></div><ul><li><A HREF=/in>"
        "</div><div class=letter-section-footer><a href='/after'></div><template><a href=/inert></template>"
    )
    assert (page["hrefs"], page["index_hrefs"]) == (
        ["/before", "/in", "/after"],
        ["/in"],
    )


def test_query_parameters_are_not_decoded_as_html_entities():
    assert read_page('<a href="/s?a&copy=1&amp;b&#61;&eacute;&notes">')["hrefs"] == [
        "/s?a&copy=1&b=é&notes"
    ]


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/!?=\"' &#;[-",
                "a",
                "p",
                "td",
                "script",
                " class=entry-content",
                "9" * 5000,
            ]
        )
    )
)
@settings(deadline=None)
def test_parser_tolerates_malformed_html(fragments):
    assert read_page("".join(fragments))["hrefs"] == []


def test_index_links(spark, crawl):
    paths = ["//cdn", "/a", "/b?x=1&y", "/c", "/d", "/e", "/f"]
    expected = [(SITE, SITE + path, link_no) for link_no, path in enumerate(paths, 1)]
    assert_rows_equal(
        queries.index_links(spark, crawl), [*expected, (OTHER, f"{OTHER}/z", 1)]
    )


def test_page_details_include_every_parseable_fetch(spark, crawl):
    assert_rows_equal(
        queries.page_details(spark, crawl),
        [
            (3, "Blue\u00a0Bossa", "Kay / Dee", "1963"),
            (4, "Solo", None, None),
            (5, "Older Copy", None, None),
            (9, "Solo", None, None),
            (10, "Unlisted", "Cy", None),
            (14, "Zed", "Bo", "1950"),
        ],
    )


def test_scrape_totals_count_every_link(spark, crawl):
    assert_rows_equal(
        queries.scrape_totals(spark, crawl),
        [(SITE, 7, 1, 2, 1, 3, 2), (OTHER, 1, 0, 0, 0, 1, 1)],
    )


def test_link_depths(spark, crawl):
    expected = dict.fromkeys((page["url"] for page in PAGES), 1) | {
        SITE: 0,
        OTHER: 0,
        "https://down.example": 0,
    }
    expected |= {f"{SITE}/hidden": 2, f"{SITE}/deeper": 3, f"{SITE}/orphan": None}
    assert_rows_equal(queries.site_link_depth(spark, crawl), list(expected.items()))


def test_sample_crawl_links_totals_and_depths_match_python_reference(
    spark, medium_tables
):
    fetches = sorted(
        pq.read_table(f"{medium_tables}/site_pages.parquet").to_pylist(),
        key=lambda row: row["page_id"],
    )
    pages = {
        fetch["url"]: (
            re.sub(r"(?s)<!--.*?-->|<script.*?</script>", "", fetch["html"] or "")
            if fetch["http_status"] in range(200, 400)
            else None
        )
        for fetch in fetches
    }

    def extract_links(url, markup):
        site = "/".join(url.split("/")[:3])
        hrefs = map(
            html.unescape, re.findall(r"""<a [^>]*href=["']([^"']*)""", markup or "")
        )
        return {
            site + href.removeprefix(site)
            for href in hrefs
            if href.startswith((site, "/"))
        }

    sites = [url for url in pages if url.count("/") == 2]
    sections = {
        site: "".join(
            re.findall(r'(?s)letter-section">.*?</a></div>', pages[site] or "")
        )
        for site in sites
    }
    expected_links = [
        (site, link, n)
        for site in sites
        for n, link in enumerate(sorted(extract_links(site, sections[site])), 1)
    ]
    assert_rows_equal(queries.index_links(spark, medium_tables), expected_links)

    uncrawled_counts = Counter(
        site for site, link, _ in expected_links if link not in pages
    )
    totals = [
        (site, count, uncrawled_counts[site])
        for site, count in Counter(site for site, _, _ in expected_links).items()
    ]
    assert_rows_equal(
        queries.scrape_totals(spark, medium_tables).select(
            "site", "links", "not_crawled"
        ),
        totals,
    )

    depths = dict.fromkeys(sites, 0)
    queue = list(sites)
    for url in queue:
        for link in extract_links(url, pages[url]) & pages.keys() - depths.keys():
            depths[link] = depths[url] + 1
            queue.append(link)
    assert_rows_equal(
        queries.site_link_depth(spark, medium_tables),
        [(url, depths.get(url)) for url in pages],
    )


def test_scrape_saves_catalogue_and_reports_totals(spark, crawl, output):
    result = jobs.scrape_catalogue(
        spark, pages=f"{crawl}/site_pages.parquet", output=output
    )
    assert_rows_equal(result.rows, SONGS)
    assert (result.totals["saved_songs"], result.totals["failed_links"]) == (3, 4)
    assert {"Titulo": "Zed", "Autor": "Bo", "Ano": "1950"} in read_csv_rows(
        result.outputs["catalogue"]
    )


def test_scrape_without_songs_writes_nothing(spark, empty_tables, tmp_path):
    result = jobs.scrape_catalogue(
        spark, pages=f"{empty_tables}/site_pages.parquet", output=str(tmp_path)
    )
    assert result.totals["saved_songs"] == 0
    assert list(tmp_path.iterdir()) == []


def test_merge_crawled_songs_is_idempotent(spark, crawl, output):
    pages_path = f"{crawl}/site_pages.parquet"
    first_run = jobs.merge_crawled_songs(
        spark,
        catalogue=f"{crawl}/song_catalogue.parquet",
        pages=pages_path,
        output=output,
    )
    assert_rows_equal(
        first_run.rows,
        [
            ("Blue\u00a0Bossa", "Kay / Dee", "1963", None, "inserted"),
            ("Zed", "Bo", "1950", 1, "updated"),
            ("Solo", None, "1900", 3, "kept"),
            (None, None, None, 4, "kept"),
        ],
    )
    second_run = jobs.merge_crawled_songs(spark, pages=pages_path, output=output)
    assert second_run.totals == {"inserted": 0, "updated": 0, "kept": 4}
    assert rows_of(second_run.rows, *scraping.SONG) == rows_of(
        first_run.rows, *scraping.SONG
    )
    assert len(set(rows_of(second_run.rows.dropna(subset=["row_id"]), "row_id"))) == 4


def test_resumed_run_skips_completed_stages(spark, crawl, output, monkeypatch):
    def run_pipeline():
        table_names = {
            "pages": "site_pages",
            "searches": "video_searches",
            "fetches": "fetch_log",
        }
        inputs = {
            option: f"{crawl}/{name}.parquet" for option, name in table_names.items()
        }
        return jobs.build_scored_catalogue(spark, output=output, **inputs)

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(match_quality, "with_download_verdict", interrupt)
        run_pipeline()
    with monkeypatch.context() as patch:
        patch.setattr(scraping, "current_pages", interrupt)
        resumed_run = run_pipeline()
    assert_rows_equal(
        resumed_run.rows,
        [
            (*SONGS[0][:3], "Blue\u00a0Bossa Kay", None, Status.NOT_FOUND, None, False),
            (*SONGS[1][:3], "Solo", "Solo (Live)", Status.SUCCESS, 100, True),
            (*SONGS[2][:3], "Zed Bo", "Bo: Zed", Status.DOWNLOAD_ERROR, 100, False),
        ],
    )
    assert [
        row["titulo"] for row in read_csv_rows(resumed_run.outputs["good_matches"])
    ] == ["Solo"]

    uninterrupted_run = run_pipeline()
    assert {
        "catalogue",
        "download_report",
        "good_matches",
    } <= uninterrupted_run.outputs.keys()
    assert rows_of(uninterrupted_run.rows) == rows_of(resumed_run.rows)


def test_stage_checkpoint_is_invalidated_when_input_changes(
    spark, crawl, empty_tables, output, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    job_kwargs = {
        "searches": f"{crawl}/video_searches.parquet",
        "fetches": f"{crawl}/fetch_log.parquet",
        "output": output,
    }
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(match_quality, "with_download_verdict", interrupt)
        jobs.build_scored_catalogue(
            spark, pages=f"{empty_tables}/site_pages.parquet", **job_kwargs
        )
    assert jobs.build_scored_catalogue(
        spark, pages=f"{crawl}/site_pages.parquet", **job_kwargs
    ).rows.count() == len(SONGS)
