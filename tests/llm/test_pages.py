import re
from html import unescape

from tests.conftest import tables
from waterline.llm import pages

# An invented page with everything that does not belong to an article.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="<p>no</p>";</script></head><body>
<header>Site name</header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies on this site</div>
<div class="content"><h1>The  &lt;big&gt;
 story</h1><p>First <b>bold</b> words &amp; more,<br>next line.</p><div class="ad">Buy this now</div>
<form>Your mail <input name=x> <button>Send</button></form><ul><li>one point<li>another point</ul><p>Last words of it.</p></div>
<div id="comments"><p>Great read, thank you so much</p></div><aside>Other stories</aside><footer>&copy; us</footer></body></html>"""


def test_page_without_article_element(spark):
    weights = pages.learn_weights(spark.read.parquet(f"{tables('sf0.01')}/pages.parquet"))
    expected = "The <big> story\nFirst bold words & more, next line.\none point\nanother point\nLast words of it."
    assert pages.main_text(PAGE, weights) == expected
    assert pages.main_text(PAGE.replace('div class="content"', "article"), weights) == expected


def test_long_adverts_between_paragraphs(spark):
    weights = pages.learn_weights(spark.read.parquet(f"{tables('sf0.01')}/pages.parquet"))
    advert = f'<div class="ad">{"<p>Buy <b>this</b> now</p>" * 40}</div>'
    middle = " ".join(["word"] * 60)
    page = f"<body><nav>Home</nav><article><p>Five words open this story.</p>{advert}<p>{middle}</p>{advert}<p>Five words close it too.</p></article></body>"
    expected = f"Five words open this story.\n{middle}\nFive words close it too."
    assert pages.main_text(page, weights) == expected


def test_subjects_named_like_furniture_stay(spark):
    weights = pages.learn_weights(spark.read.parquet(f"{tables('sf0.01')}/pages.parquet"))
    page = """<body><article><h1>A long title of the story</h1><p>First words of the story, quite a few.</p><h2 id="related-work">Related work</h2>
<section id="social-history"><p>Some social history.</p></section><p class="notice-period">A month of notice.</p>
<div class="wide ad-container">Buy this</div><div id="comments">Great read</div><p>Last words of the story, also a few.</p></article></body>"""
    expected = (
        "A long title of the story\nFirst words of the story, quite a few.\nRelated work\nSome social history.\nA month of notice.\n"
        "Last words of the story, also a few."
    )
    assert pages.main_text(page, weights) == expected
    assert pages.main_text(page.replace("article>", "div>"), weights) == expected


def test_attributes_with_odd_quotes_and_slashes(spark):
    weights = pages.learn_weights(spark.read.parquet(f"{tables('sf0.01')}/pages.parquet"))
    expected = "First words of the story, quite a few.\nThe middle of the story.\nIt doesn't end here.\nLast words of the story, also a few."
    for middle in (
        "<p title=don't>The middle of the story.</p><p>It doesn't end here.</p>",
        """<p class="a"">The middle of the story.</p><p title='a > b'>It doesn't end here.</p>""",
        '<div data-id="comments"><p>The middle of the story.</p></div><p id = >It doesn\'t end here.</p>',
        "<p>The middle of the story.</p><div class=ad data-u=/x/>Buy this now</div><p>It doesn't end here.</p>",
        "<p>The middle of the story.</p><svg width=1 /><div CLASS = 'ad'>Buy this now</div><p>It doesn't end here.</p>",
    ):
        page = f"<body><nav>Home</nav><article><p>First words of the story, quite a few.</p>{middle}<p>Last words of the story, also a few.</p></article></body>"
        assert pages.main_text(page, weights) == expected


def test_stored_pages_give_their_whole_article(spark):
    folder = tables("sf0.01")
    html = {r.page_id: r.html for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    for r in pages.page_texts(spark, folder).collect():
        article = re.search(r"<article>(.*?)(</article>|<footer>|$)", html[r.page_id], re.S)[1]
        blocks = (" ".join(unescape(re.sub(r"<[^>]*>?", " ", b)).split()) for b in re.split(r"</?(?:p|h1)>", article))
        assert r.text == "\n".join(b for b in blocks if b)
        assert r.n_chars == len(r.text)


def test_odd_pages(spark):
    rows = [(1, None, "t"), (2, "", "t"), (None, "plain words only", None), (4, "<p>cut off <a hre", "t"), (5, "<script>x", "t")]
    docs = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = {r.page_id: r.text for r in pages.extract(docs, pages.learn_weights(docs)).collect()}
    assert got == {1: "", 2: "", None: "plain words only", 4: "cut off", 5: ""}
    assert pages.extract(docs.limit(0), {}).collect() == []
    assert [r.text for r in pages.extract(docs.union(docs).filter("page_id = 4"), {}).collect()] == ["cut off"] * 2
