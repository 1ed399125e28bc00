"""Main text of web pages made up for the test, and of the given ones against their article element."""

import html
import re

from skyrow.llm.pages import extract_pages, main_text, main_text_report

PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header><a href=/>Home</a></header>
<nav><ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul></nav><div class="cookie-notice">We use cookies here.</div>
%s<aside>Read also <a href=/c>this</a></aside><form>Name <input> send</form><footer>&copy; 2020 somebody</footer></body></html>"""
LONG = "The first of many words that make up a long paragraph of the story told here in full, " * 3


def test_article_without_its_surroundings():
    body = f"""<article><header><h1>Head &amp; line</h1></header><p>{LONG}<p>Short.<br>Second\n line</p><div class="ad">Buy <b>now</b></div>
    <script>var a = "</p>";</script><p>Caf&eacute;&nbsp;x</p><section id="comments"><p>{LONG}</p></section></article>"""
    assert main_text(PAGE % body) == f"Head & line\n{LONG.strip()}\nShort. Second line\nCafé x"


def test_page_without_article_element():
    body = f"<div><h2>Title of it all</h2><p>{LONG}</p><p>{LONG}</p></div><div><a href=/1>More</a> <a href=/2>links</a></div>"
    assert main_text(PAGE % body) == f"Title of it all\n{LONG.strip()}\n{LONG.strip()}"


def test_elements_without_end_tags():
    options, cells = "<option>Country" * 99, "<tr><td>Cell<td>Other" * 99
    story = f"<article><p>{LONG}</p></article>"
    for before in (f"<select>{options}</select>", f"<nav><table>{cells}</table></nav>", f"<form><table>{cells}</form>", f"<aside><dl>{'<dt>A<dd>B' * 99}</dl></aside>",
                   f"<nav>{'<div>' * 99}</nav>", "<table><tr><td class=menu>One<td><article>Cell</article></table>", "<p class=share>Share"):
        assert main_text(f"<body>{before}{story}").endswith(LONG.strip()), before
    assert main_text(f"<article><ul><li>One<ul><li class=ad>Two</ul><li>Three</ul><p>{LONG}</article>") == f"One\nThree\n{LONG.strip()}"


def test_head_without_end_tag():
    for start in ("<body>", "", "<div>", "Some text<p>"):
        page = f"<html><head><title>T</title><meta charset=utf-8><noscript><img src=x></noscript><style>p{{}}</style>{start}<article><p>{LONG}</p></article>"
        assert main_text(page).endswith(LONG.strip()) and "T\n" not in main_text(page), start


def test_article_in_a_wrapper_named_after_its_surroundings():
    story = f"<article><p>{LONG}</p><div class=share>Share it</div></article>"
    beside = f"<div class=sidebar><article><p>{LONG}</p></article></div><div id=comments><article><p>{LONG}</p></article></div>"
    assert main_text(f'<body><div class="content with-sidebar">{story}{beside}</div>') == LONG.strip()
    assert main_text(f"<body>{story}{beside}") == LONG.strip()
    assert main_text(f"<body><div><p>{LONG}</p></div>{beside.split('</div>')[1]}</div>") == LONG.strip()


def test_short_articles_are_whole():
    """Pages of templates that the labelled blocks were not taken from."""
    menus = ("<ul class=menu><li><a href=/>Home page</a></ul>", "<nav><a href=/>All</a> <a href=/x>News today</a></nav>",
             "<div id=top><a href=/>Home</a></div><div><a href=/y>Contact us</a></div>", "")
    stories = (["A short headline", "Only a few words.", "And some more."], ["One", "Two"], ["Title of this", "<a href=/s>The whole report</a>", "Short end."],
               ["Head", "<a href=/s>Source</a>", "<a href=/t>Second source</a>", "Tiny.", "x"], [f"Head {LONG}", "Yes.", LONG, "No."])
    for menu in menus:
        for story in stories:
            for wrap in ("<article><h1>{}</article>", "<main><section><h1>{}</section></main>", "<div><article><header><h1>{}</article></div>"):
                page = f"<body>{menu}{wrap.format('</h1><p>'.join(story[:2]) + ''.join(f'<p>{t}' for t in story[2:]))}<footer><a href=/i>Imprint</a></footer>"
                want = [" ".join(re.sub("<[^>]*>", "", t).split()) for t in story]
                assert main_text(page).splitlines()[-len(want):] == want, page


def test_headline_without_article_element():
    page = "<body><div><a href=/>Home</a></div><div><a href=/n>News today</a></div><h1>A short headline</h1><p>Twelve words follow here, which is not much for a whole story.</p>"
    assert main_text(page) == "A short headline\nTwelve words follow here, which is not much for a whole story."


def test_formulas_are_text():
    formula = "<math><mi>x</mi><mo>=</mo><mn>2</mn><annotation encoding=tex>x=2</annotation></math>"
    assert main_text(f"<article><p>So {formula} holds.</p></article>") == "So x=2 holds."


def test_odd_pages(spark):
    pages = spark.createDataFrame([(1, None, None, 1), (1, "u", "", 2), (2, "v", "<article><p>cut off <b", 3), (None, "w", "<nav>x</nav>", 4)],
                                  "page_id long, url string, html string, text int")
    assert sorted((r.url or "", r.text, r.n_chars) for r in extract_pages(pages).collect()) == [
        ("", "", 0), ("u", "", 0), ("v", "cut off", 7), ("w", "", 0)]
    assert extract_pages(pages.limit(0)).count() == 0


def test_given_pages_match_their_article_element(spark, data_root):
    folder = f"{data_root}/sf0.01"
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    for r in main_text_report(spark, folder).collect():
        inner = re.search("<article>(.*?)</article>", pages[r.page_id], re.S)[1]
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", "", b)).split()) for b in re.split("</?(?:p|h1)>", re.sub("<br>", " ", inner))]
        assert r.text == "\n".join(b for b in blocks if b) and r.n_chars == len(r.text)
