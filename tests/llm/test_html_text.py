"""Main texts of made-up pages whose articles are known."""

import html
import random

import pytest

from fareline.llm.html_text import main_text, with_main_text

PARAGRAPHS = ["The first paragraph, as made up for this test, says little, but says it at some length.",
              "Short.",
              "A second one follows, with a few commas, and with enough words to look like prose to anybody.",
              "The last paragraph ends the article, which nobody wrote and nobody will miss, on a calm note."]
COMMENT = "I disagree with all of this, and I say so at great length, with commas, dots, and strong words."
NAV = "<nav><ul><li><a href=/a>News</a><li><a href=/b>Sport</a><li><a href=/c>Weather</a></ul></nav>"
ARTICLE = "".join(f"<p>{p}</p>" for p in PARAGRAPHS)


@pytest.mark.parametrize("page", [
    f"<body>{NAV}<article>{ARTICLE}</article><footer>All rights reserved</footer></body>",
    f"<body><div class='top-menu'>Home | About</div><div id=main><div class=story>{ARTICLE}</div></div>"
    f"<div class='sidebar'><p>{COMMENT}</p><p>{COMMENT}</p></div>",
    f"<div class=cookie-notice><p>We use cookies, many of them, and ask you to agree.</p></div><main>{ARTICLE}</main>",
    f"<article>{ARTICLE}<section class=comments><h2>Comments</h2>" + f"<article class=comment><p>{COMMENT}</p></article>" * 9
    + "</section></article>",
    f"<div><div>{ARTICLE}</div><ul><li><a href=1>Other story</a></li><li><a href=2>Next story</a></li><li><a href=3>Third</a></ul></div>",
    f"<article>{ARTICLE}<form><label>Mail</label><input><button>Send</button></form><script>if (a < b) {{ p = '<p>x</p>' }}</script>"
    "<style>p { margin: 0 }</style><p hidden>not shown</p><div style='display: none'>nor this</div></article>",
    f"<article><div class=adBox>Buy now, pay later, regret for ever</div>{ARTICLE.replace('</p>', '')}</article>",
    f"<body>{NAV}<div>{PARAGRAPHS[0]}<br><p>{PARAGRAPHS[1]}</p><b><p>{PARAGRAPHS[2]}</b><p>{PARAGRAPHS[3]}</div><footer>F</footer>",
    f"<form action=/page><h1></h1>{NAV}<div>{ARTICLE}</div></form>",
    f"<![if IE]><![x]><article>{ARTICLE}</article><!-- <p>never closed",
    f"<article>{ARTICLE}</article><a href='cut off",
])
def test_articles_without_what_surrounds_them(page):
    assert main_text(page) == "\n\n".join(PARAGRAPHS)


def test_headline_white_space_and_references():
    page = "<article><h1>A &amp; B</h1><p>\n one\t<i>t</i>wo&nbsp;&#233;&hellip;<br>three &lt;p&gt; </p><ul><li>x<li>y</ul></article>"
    assert main_text(page) == "A & B\n\none two é… three <p>\n\nx\n\ny"


@pytest.mark.parametrize("page", ["", " ", "<p></p>", "<nav>a</nav>", "<script>x", "<", "<a", "<!--", "<![", "</p>", "\x00", NAV])
def test_pages_without_an_article(page):
    assert main_text(page) in ("", "<", "\x00")


def test_any_tags_in_any_order_keep_the_text():
    rng = random.Random(2)
    tags = [f"<{s}{t}>" for t in ("p", "b", "div", "li", "ul", "td", "table", "a", "h2", "br", "dd") for s in ("", "/")]
    for _ in range(300):
        words = [f"w{i}" for i in range(30)]
        page = "<article>" + "".join(rng.choice(tags) + w + " " for w in words) + "</article>"
        found = main_text(page).split()
        assert found == [w for w in words if w in set(found)]
    assert main_text("<div>" * 50000 + "deep") == "deep"


def test_table_of_pages(spark):
    texts = [f"<article><p>{html.escape(p)}</p></article>" for p in PARAGRAPHS]
    rows = [(i, t, "old", None) for i, t in enumerate([*texts, None, "", texts[0]])] + [(0, texts[0], None, "u")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string, url string").repartition(3)
    found = with_main_text(pages)
    assert found.columns == ["page_id", "html", "url", "text", "n_chars"]
    want = [*PARAGRAPHS, "", "", PARAGRAPHS[0], PARAGRAPHS[0]]
    assert sorted((r.page_id, r.text, r.n_chars) for r in found.collect()) == sorted(
        (r[0], t, len(t)) for r, t in zip(rows, want))
    assert with_main_text(pages.limit(0)).collect() == []
