import os
from collections import Counter
from html import unescape
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from gigatlas.llm import boilerplate, jobs
from gigatlas.operators import lookups
from tests.support import column, make_df, collect_by_key, collect_records

PAGES_SCHEMA = "page_id bigint, url string, text string"


def remove_boilerplate_reference(pages, max_ratio=0.3, min_pages=3):
    parsed = [
        (page_id, urlsplit(url).hostname, text.split("\n"))
        for page_id, url, text in pages
    ]
    pages_per_host = Counter(host for _, host, _ in parsed)
    counts = Counter(
        (host, line) for _, host, lines in parsed for line in {*map(str.strip, lines)}
    )

    def should_keep(host, line):
        count = counts[host, line.strip()]
        return (
            not line.strip()
            or count < min_pages
            or count / pages_per_host[host] <= max_ratio
        )

    return {
        page_id: "\n".join(line for line in lines if should_keep(host, line))
        for page_id, host, lines in parsed
    }


def collect_page_texts(pages):
    return {
        page_id: row["text"]
        for page_id, row in collect_by_key(pages, "page_id").items()
    }


def test_job_matches_reference_and_preserves_unique_lines(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    pages = jobs.read_table(spark, data_dir, "pages")
    visible = pages.select(
        "page_id", "url", boilerplate.extract_visible_text(F.col("html"))
    ).collect()
    actual = jobs.pages_without_boilerplate(spark, data_dir).toArrow()
    assert collect_page_texts(actual) == remove_boilerplate_reference(
        visible, boilerplate.MAX_RATIO
    )
    n_dropped, n_lines = (
        sum(actual[name].to_pylist()) for name in ("n_dropped", "n_lines")
    )
    assert n_lines / 25 < n_dropped < n_lines / 2
    pages_per_line = Counter(
        line for *_, text in visible for line in {*map(str.strip, text.split("\n"))}
    )
    remaining_lines = {
        line.strip()
        for text in collect_page_texts(actual).values()
        for line in text.split("\n")
    }
    assert {
        line for line, n_pages in pages_per_line.items() if n_pages == 1
    } <= remaining_lines


@pytest.mark.parametrize(
    "broadcast_rows", [1_000, 0], ids=["broadcast", "salted shuffle"]
)
def test_line_frequency_is_computed_per_host(spark, broadcast_rows, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(lookups, "ROWS_PER_SALT", 20)

    def make_large_site_text(n):
        lines = [
            "Menu",
            *["At the ratio"] * (n < 30),
            *["Just over"] * (n < 31),
            f"Story {n}",
        ]
        return "\n".join(
            [*lines, *["Often on one page"] * 50 * (n == 0), *["Quote"] * (n < 9)]
        )

    small_site_page_ids = (200, 201, 202)
    pages = [
        *(
            (n, f"https://large.example/{n}", make_large_site_text(n))
            for n in range(100)
        ),
        *(
            (n, "http://u:p@SMALL.example:80", f" Quote\r\n\nText {n}\nQuote")
            for n in small_site_page_ids
        ),
        *((n, "http://tiny.example", "Menu\nAll there is") for n in (300, 301)),
    ]
    actual = collect_page_texts(
        boilerplate.remove_boilerplate(
            make_df(spark, pages, PAGES_SCHEMA), max_ratio=0.3
        )
    )
    assert actual == remove_boilerplate_reference(pages)
    assert (actual[1], actual[200]) == ("At the ratio\nStory 1\nQuote", "\nText 200")


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(map(str, range(60_000)))
    rows = [
        *((n, "http://a.example", f"{long_text}\nown {n}") for n in (1, 2, 3)),
        *((n, url, "Menu") for n, url in ((4, None), (5, ""), (6, "no url"))),
        (None, "http://b.example", "Menu"),
        *[(7, "http://b.example", "Menu")] * 3,
        (8, "http://b.example", None),
    ]
    pages = make_df(spark, rows, PAGES_SCHEMA).selectExpr(
        "*", "1 AS host", "1 AS keys", "1 AS dropped"
    )
    assert sorted(map(tuple, boilerplate.remove_boilerplate(pages).collect())) == [
        *((n, "a.example", f"own {n}", 60_001, 60_000) for n in (1, 2, 3)),
        *((n, None, "Menu", 1, 0) for n in (4, 5, 6)),
        (7, "b.example", "Menu", 1, 0),
        (8, "b.example", "", 0, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_records(
            boilerplate.remove_boilerplate(make_df(spark, [], PAGES_SCHEMA))
        )
        == []
    )


def test_extracts_visible_text(spark):
    entities = (
        "amp; caf&eacute;&#8217;s &#x1F600;&#X41;&lang;&bigstar; R&D &nosuch; &&amp; &"
    )
    expected_by_html = {
        entities: unescape(entities),
        "&#0;&#xD800;&#9999999;": "&#0;&#xD800;&#9999999;",
        """<a title="a>b">x</a><p id = '<'>it's<b class="open>y""": "x\nit'sy",
        '<title>T</title><script>"</p>"</script><P>a <b>b</b><br>c<!-- <p>d -->': "a b\nc",
        "<ul><li>1 < 2</li><li>&amp;lt; &lt;p&gt;</li></ul>": "1 < 2\n&lt; <p>",
        "text<style>never closed" + " <" * 50_000: "text",
    }
    pages = make_df(spark, enumerate(expected_by_html), "seq bigint, html string")
    texts = pages.withColumn("text", boilerplate.extract_visible_text(F.col("html")))
    assert column(texts, "text") == list(expected_by_html.values())
