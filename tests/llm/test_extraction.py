"""Test main-text extraction on pages with known article text. The pages and their comments are synthetic."""

import html
import random
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import collect_by_id, random_text, split_words
from tillhouse.llm import queries
from tillhouse.llm.corpus import read_table
from tillhouse.llm.extraction import Extractor, minimum_cut
from tillhouse.sources.frames import create_small_dataframe

ONE, TWO, NOISE = (f"{random_text(random.Random(seed), 45)}." for seed in range(3))
LINKS = (
    "<ul>"
    + "".join(
        f'<li><a href="/{word}">{word}</a>'
        for word in ("Home", "News", "About us", "Shop")
    )
    + "</ul>"
)
STORY = f"<h1>Title</h1><p>{ONE}</p><p>Yes</p><p>{TWO}</p>"
TOLD = f"Title {ONE} Yes {TWO}"

LAYOUTS = {
    "landmarks": f"<header><h1>Site</h1>{LINKS}</header>"
    f"<main><article>{STORY}</article><aside><p>{NOISE}</aside></main>",
    "class names": f'<div id="topNav">{LINKS}</div><div class="cookie-bar">{NOISE}</div>'
    f'<div class="post">{STORY}</div>',
    "no hints": f'<div class="a1">{LINKS}</div><div class="b2">{STORY}</div>'
    "<div><p>Buy now!</div><div>© 2024 Site</div>",
    "tables": f"<table><tr><td>{LINKS}<td>{STORY}<tr><td>&copy; Site</table>",
    "bare": STORY,
    "boxes as paragraphs": f"<div>{LINKS}</div><div><h1>Title</h1><div class=p>{ONE}</div><div class=p>Yes</div>"
    f"<div class=p>{TWO}</div></div><div class=q>{NOISE}</div>",
    "title apart": f'<div>{LINKS}</div><div><h1>Title</h1><div class="entry"><p>{ONE}<p>Yes<p>{TWO}</div></div>',
    "linked title": f'<article><h1><a href="/">Title</a></h1><p>{ONE}<p>Yes<p>{TWO}</article>',
    "two halves": f"<div class=k><h1>Title</h1><p>{ONE}</div><div class=z>{LINKS}</div><div class=k><p>Yes<p>{TWO}",
    "long unmarked thread": f"<div>{STORY}</div><div>{f'<div class=c><p>{NOISE}</div>' * 6}</div>",
    "long comments": f'<article>{STORY}<section id="comments">'
    f'{f"<article><p>{NOISE}</article>" * 9}</section></article>',
    "unmarked comments": f"<div>{STORY}</div><div><h3>3 voices</h3>{f'<div><b>Kim</b><p>{NOISE}</div>' * 3}</div>",
    "advert inside": f'<article><h1>Title</h1><p>{ONE}<div class="ad-slot"><p>{NOISE}</div><p>Yes<p>{TWO}</article>',
    "links inside": f"<article>{STORY}<div>{LINKS}</div></article>",
    "own header": f"<article><header><h1>Title</h1></header><p>{ONE}<p>Yes<p>{TWO}"
    "<footer>Filed under</footer></article>",
    "sections": f"<article><h1>Title</h1><section><p>{ONE}</section><section><h2>Yes</h2><p>{TWO}</section></article>",
    "form around all": f'<form><div class="sidebar-layout"><nav>{LINKS}</nav><div>{STORY}</div></div></form>',
    "form inside": f"<main>{STORY}<form><label>Mail</label>"
    f"<textarea>{NOISE}</textarea><button>Go</button></form></main>",
    "teasers": f'<div class="has-sidebar">{STORY}</div><div><article><a href="/x">Next story</a> today</article></div>',
    "hidden": f'<article>{STORY}<p hidden>{NOISE}<div style="display: none"><p>{NOISE}</div>'
    "<svg><text>x</svg></article>",
}


@pytest.fixture(scope="module", params=["prior", "trained"])
def extractor(request, spark, sample_dir):
    return (
        Extractor()
        if request.param == "prior"
        else Extractor.fit(read_table(spark, sample_dir, "pages"))
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(extractor, layout):
    page = f'<!DOCTYPE html><html><head><title>{NOISE}</title><script>a = "<p>x"</script><body>{LAYOUTS[layout]}'
    assert extractor.main_text(page) == TOLD


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p>a &amp;lt; b&#33; &#x1F642; &eacute;&nbsp;x",
            "a &lt; b! 🙂 é\N{NO-BREAK SPACE}x",
        ),
        (
            "<p>\n one \t <b>t</b>wo<br>three <i> four </i></p>five",
            "one two three four five",
        ),
        (
            '<P title="a > b">1 < 2 <!-- <p>no --> and <a href=x>a link</a> too</P>',
            "1 < 2 and a link too",
        ),
        (
            "<p><b>open<p>still</b> here</i></div><ul><li>x<li>y</ul>",
            "open still here x y",
        ),
        ("<p>kept<script>never closed", "kept"),
        ('<p>kept <a href="never closed', "kept"),
    ],
)
def test_decodes_entities_and_joins_text_nodes(markup, text):
    assert Extractor().main_text(f"<article>{markup}") == text


@pytest.mark.parametrize("seed", range(20))
def test_minimum_cut_finds_lowest_cost_labelling(seed):
    rng = random.Random(seed)
    log_odds = np.array([rng.randint(-5, 5) for _ in range(9)])
    edges = [(*rng.sample(range(9), 2), rng.randint(0, 4)) for _ in range(12)]

    def cost(labels):
        return sum(
            weight for u, v, weight in edges if labels[u] != labels[v]
        ) - log_odds @ labels, sum(labels)

    assert cost(minimum_cut(log_odds, edges)) == min(
        map(cost, product([0, 1], repeat=9))
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS}</nav><footer>{NOISE}", ""),
        (STORY, TOLD),
        (STORY, TOLD),
    ]
    cases += [
        ("<div>" * 30_000 + STORY, TOLD),
        (f"<p>{ONE}" * 20_000, " ".join([ONE] * 20_000)),
        ("<a " * 50_000, ""),
    ]
    pages = create_small_dataframe(
        spark,
        [(None, None, page) for page, _ in cases],
        "page_id long, url string, html string",
    )
    pages = pages.withColumn("text", F.lit(1))
    assert [row.text for row in Extractor.fit(pages).extract(pages).collect()] == [
        text for _, text in cases
    ]
    assert Extractor.fit(pages.limit(0)).extract(pages.limit(0)).count() == 0


def test_query_extracts_articles_from_sample_data(spark, sample_dir):
    extracted = collect_by_id(queries.page_main_text(spark, sample_dir), "page_id")
    for page in read_table(spark, sample_dir, "pages").collect():
        article = re.sub(
            "</?b>", "", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        text = " ".join(split_words(html.unescape(re.sub("<[^>]*>", " ", article))))
        assert extracted[page.page_id] == (page.page_id, page.url, text, len(text))
