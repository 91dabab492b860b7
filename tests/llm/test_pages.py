"""Main text of made-up pages, and of the pages table against its plain structure."""

import re
import time
from html import unescape

from claimsight.llm import jobs, pages
from claimsight.llm.pages import main_text

# An invented page with everything that surrounds an article. No element is marked as the article.
SURROUNDED = """<!DOCTYPE html><html><head><title>Rivers - The Daily</title><style>p{color:red}</style></head>
<body class="has-sidebar"><div id="cookie-notice"><p>We use cookies, tools, and pixels, as most sites do. Accept?</p></div>
<div class="site-header"><h1>The Daily</h1><ul class="menu"><li><a href="/a">News</a></li><li><a href="/b">Sport</a></li></ul></div>
<div class="columns"><div class="story-text"><h2>Rivers &amp; lakes</h2>
<p>The river rose by two metres overnight, flooding fields,
   roads and cellars, and <a href="/x">the mayor</a> asked for help.</p>
<div class="adsbox ad-slot"><p>Buy boots, coats, hats, and gloves, all half price, today only, at the shop!</p></div>
<p>Water is <b>falling<p>since noon<br>today.</p>
<form><label>Mail</label><input name=q><button>Go</button></form>
<table><tr><td>Monday</td><td>3&nbsp;m</td></tr><tr><td>Tuesday<td>2 m</table>
<script>document.write("<p>not text, at all, ever</p>")</script></div>
<div class="sidebar"><p>Most read: a long teaser about cats, dogs, birds, and fish, with commas, many of them.</p></div></div>
<section id="comments"><article class="comment"><p>I think, if I may say so, that this is long, wrong, and badly written,
in every way, and I shall say so here, there, and everywhere, at length, again.</p></article></section>
<div class="footer">&copy; The Daily, all rights reserved, everywhere</div></body></html>"""
WANTED = """Rivers & lakes
The river rose by two metres overnight, flooding fields, roads and cellars, and the mayor asked for help.
Water is falling
since noon today.
Monday 3 m
Tuesday 2 m"""


def test_article_without_its_surroundings():
    assert main_text(SURROUNDED) == WANTED
    marked = SURROUNDED.replace('<div class="story-text">', "<article><header>").replace("</h2>", "</h2></header>", 1)
    assert main_text(marked) == WANTED


def test_containers_without_names_are_found_by_points():
    prose = "".join(f"<p>Sentence {i}, which goes on, has commas, and says something of its own.</p>" for i in range(6))
    menu = "<div><ul>" + "".join(f'<li><a href="/{i}">Section {i}, and more of it, with commas</a></li>' for i in range(40)) + "</ul></div>"
    page = f"<body>{menu}<div>{prose}</div><div>{prose.replace('Sentence', 'Second')}</div>{menu}</body>"
    text = main_text(page)
    assert text.count("\n") == 11 and "Section" not in text and "Second 5" in text


def test_sections_of_an_article_stay_together():
    page = "<main>" + "".join(f"<section><h2>Part {i}</h2><p>{'word, ' * 3 ** i}</p></section>" for i in range(6)) + "</main>"
    assert re.findall("Part .", main_text(page)) == [f"Part {i}" for i in range(6)]


def test_odd_markup():
    assert main_text(None) == main_text("") == main_text("<nav>menu</nav>") == main_text("<!-- no end") == ""
    assert main_text("plain  text\n&amp; more &#233; &lt;b&gt; &am") == "plain text & more é <b> &am"
    assert main_text("<p>a < b </p></p></div><p title='x > y'>c<!-- > --> d") == "a < b\nc d"
    assert main_text('<div hidden>x</div><P>One<span style="display: none">not this</span> two') == "One two"


def test_long_and_broken_pages_take_linear_time():
    began = time.time()
    for piece in ("<div>", "<a ", "<!--", '<a href="', "<li>x", "<b><p>", "</div ", "<a =", "<textarea>"):
        main_text(piece * 30_000)
    assert time.time() - began < 60
    assert main_text("<article>" + "<p>a b</p>" * 50_000).count("a b") == 50_000


def test_rows_and_columns_stay(spark):
    rows = [(1, "<p>one</p>", "x"), (1, "<p>one</p>", "x"), (None, None, None), (2, "", "y")]
    table = spark.createDataFrame(rows, "page_id long, html string, text string")
    assert sorted((str(r.page_id), r.text) for r in pages.extract(table).collect()) == [("1", "one"), ("1", "one"), ("2", ""), ("None", "")]
    assert pages.extract(table.limit(0)).count() == 0


def test_tables(spark, medium_dir):
    """The pages of the table hold their text in one marked article of headings and paragraphs."""
    source = {r.page_id: r for r in spark.read.parquet(f"{medium_dir}/pages.parquet").collect()}
    rows = jobs.page_texts(spark, medium_dir).collect()
    assert len(rows) == len(source)
    for r in rows:
        article = re.search("<article>(.*)</article>", source[r.page_id].html, re.S)[1]
        blocks = (" ".join(unescape(re.sub("<[^>]*>", " ", b)).split()) for b in re.split("</?(?:p|h1)>", article))
        assert (r.url, r.text, r.n_chars) == (source[r.page_id].url, "\n".join(b for b in blocks if b), len(r.text))
