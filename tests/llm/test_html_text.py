"""Main text of pages: whole articles, and nothing of what stands beside them."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from tabflow.llm.html_text import extract_main_text, main_text

PARAGRAPHS = [f"Paragraph {i} tells in a few plain words what happened next." for i in range(11)]


@pytest.mark.parametrize("tag", ["article", "main"])
def test_linked_blocks_of_an_article_stay(tag):
    links = [f"Reference {i}" for i in range(4)]
    listed = "".join(f'<li><a href="/{i}">{x}</a></li>' for i, x in enumerate(links))
    page = (f'<body><nav><a href="/">Home</a></nav><{tag}><h2><a href="/t">Title</a></h2><p>{PARAGRAPHS[0]}</p>'
            f'<ul>{listed}</ul><p>{PARAGRAPHS[1]}</p><div class="share">Share this</div>'
            f'<p><a href="/next">Read on</a></p></{tag}><footer>Imprint</footer></body>')
    assert main_text(page).split("\n") == ["Title", PARAGRAPHS[0], *links, PARAGRAPHS[1], "Read on"]


@pytest.mark.parametrize("block", ["<p>{}</p>", "<div>{}</div>", "<ul><li>{}</li></ul>", "{}<br>"])
@pytest.mark.parametrize("beside", ['<div class="ad">Buy now</div>', "<form>Your name</form><aside>More</aside>"])
def test_text_goes_on_after_an_advert(block, beside):
    parts = [block.format(x) for x in PARAGRAPHS]
    page = (f'<body><div id="page"><nav>Menu</nav><div class="text">{"".join(parts[:9])}{beside}{"".join(parts[9:])}'
            '</div><aside>Other pages</aside><div>All rights reserved</div></div></body>')
    assert " ".join(main_text(page).split()) == " ".join(PARAGRAPHS)


ARTICLE = "<h1>Title</h1>" + "".join(f"<p>{x}</p>" for x in PARAGRAPHS)


@pytest.mark.parametrize("wrapper", [
    'div class="has-sidebar"', 'div class="no-comments"', 'div class="page-form"', 'div class="social-science"',
    'form id="page"', 'div class="cookie-bar"><div class="related-wide"'])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_wrappers_of_the_article_are_read(wrapper, tag):
    if tag == "div" and wrapper.startswith("form"):
        return  # a form without an article in it is a form
    page = (f'<body><ul class="menu"><li>Home</li></ul><{wrapper}><{tag}>{ARTICLE}</{tag}><div class="share-buttons">Share</div>'
            '</div></div></form><div class="cookie-notice">We use cookies</div><footer>Imprint</footer></body>')
    assert main_text(page).split("\n") == ["Title", *PARAGRAPHS]


def test_comments_longer_than_the_article_stay_out():
    said = "".join(f"<article><p>{x} I don't think so.</p></article>" for x in PARAGRAPHS * 3)
    page = f'<body><div class="text">{ARTICLE}</div><div id="comments" class="list">{said}</div></body>'
    assert main_text(page).split("\n") == ["Title", *PARAGRAPHS]


@pytest.mark.parametrize("piece", ['<a href="x ', "<i>a<br>", "<div class='x'", "<a ' >", "<ul><li>x", "<", "<!--", "<div>",
                                   "<div class='ad'>x"])
def test_broken_pages_take_no_longer(piece):
    began = time.process_time()
    main_text(piece * (1_000_000 // len(piece)))
    assert time.process_time() - began < 10


def test_odd_pages(spark):
    long = "".join(f"<p>{x}</p>" for x in PARAGRAPHS * 3000)
    rows = [(1, None), (2, ""), (3, "<p></p>"), (4, "plain &amp; simple"), (5, f"<article>{long}</article>"), (6, ARTICLE), (6, ARTICLE)]
    pages = spark.createDataFrame(rows, "page_id long, html string").withColumn("text", F.lit("clash"))
    found = extract_main_text(pages).collect()
    assert [r.text for r in found[:4]] == ["", "", "", "plain & simple"]
    assert found[4].text == "\n".join(PARAGRAPHS * 3000)
    assert found[5] == found[6] and found[5].text == "\n".join(["Title", *PARAGRAPHS])
    assert extract_main_text(pages.limit(0)).count() == 0
