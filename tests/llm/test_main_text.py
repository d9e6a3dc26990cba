"""Article extraction against an HTML parser on marked pages, and on made-up pages of other layouts."""

from html.parser import HTMLParser

import pytest

from eventflow.llm import main_text

WORDS = "the river runs under a stone bridge and past the old garden wall".split()


def paragraph(n, first=0):
    return " ".join(WORDS[(first + i * 5) % len(WORDS)] for i in range(n))


class MarkedArticle(HTMLParser):
    """Text blocks inside ``article``, for pages whose article has no other parts in it."""

    def __init__(self, html):
        super().__init__()
        self.inside, self.blocks = False, [""]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.inside |= tag == "article"
        self.blocks += [] if tag in ("a", "b") else [""]

    def handle_endtag(self, tag):
        self.inside &= tag != "article"
        self.blocks += [] if tag in ("a", "b") else [""]

    def handle_data(self, data):
        if self.inside:
            self.blocks[-1] += data

    def text(self):
        return "\n\n".join(t for t in (" ".join(b.split()) for b in self.blocks) if t)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_marked_articles_match_a_parser(spark, folder):
    import os
    pages = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/{folder}/pages.parquet")
    weights = main_text.learn_weights(pages)
    got = sorted((r.page_id or -1, r.text, r.n_chars) for r in main_text.extract_articles(pages, weights).collect())
    texts = [(r.page_id or -1, MarkedArticle(r.html or "").text()) for r in pages.collect()]
    assert got == sorted((i, t, len(t)) for i, t in texts)


# Made-up layouts: the wanted blocks stand in [[ ]].
LAYOUTS = [
    """<div id="top-menu"><a href="/">Home</a> <a href="/x">News</a></div><div class="post-body"><h1>[[A title]]</h1>
       <p>[[{0}]]</p><div class="advert"><p>{1}</p></div><p>[[Short.]]</p></div><section id="comments"><p>{1}</p><p>{2}</p></section>
       <div class="footer">{1}</div>""",
    """<header><h1>Site name</h1></header><main><h2>[[Title &amp; more]]</h2><ul><li>[[one <i>two</i>]]<li>[[three]]</ul><p>[[{0}]]
       <form>Your name <input> <button>Send</button></form><p>[[last <a href="#">link</a>]]</main><aside>{1}</aside>""",
    """<body class="has-sidebar"><div class="cookie-notice">{1}</div><table><tr><td><p>[[{0}]]<br>[[{2}]]</p></table>
       <div role="complementary">{1}</div><script>if (a < b) "<p>{1}"</script>""",
    """<article><header><h1>[[Title]]</h1></header><p title="a > b">[[{0}]]</p><article class="comment">{1}</article></article><div>{1} {2}</div>""",
]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_other_layouts(spark, layout):
    import re
    html = layout.format(paragraph(60), paragraph(25, 1), paragraph(40, 2))
    weights = main_text.learn_weights(spark.createDataFrame([], "page_id long, html string"))
    blocks = re.findall(r"\[\[(.*?)\]\]", re.sub(r"\]\]<br>\[\[", " ", html), re.DOTALL)
    want = [" ".join(re.sub("<[^>]*>", "", b).replace("&amp;", "&").split()) for b in blocks]
    assert main_text.article_text(re.sub(r"\[\[|\]\]", "", html), weights).split("\n\n") == want


def test_odd_pages(spark):
    weights = main_text.learn_weights(spark.createDataFrame([], "page_id long, html string"))
    for html in ["", "<p", "<a href='", "<!--", "<script>", "</article>", "<nav>Home</nav>"]:
        assert main_text.article_text(html, weights) == ""
    assert main_text.article_text("just some words &lt;b&gt; 1 < 2", weights) == "just some words <b> 1 < 2"
    deep = "<i><div>" + "<b>" * 100000 + "</i>" * 100000 + "word"
    assert main_text.article_text(deep, weights) == "word"
    rows = spark.createDataFrame([(1, None, None, "x"), (None, "u", "<p>some text</p>", "y")], "page_id long, url string, html string, text string")
    assert sorted(map(tuple, main_text.extract_articles(rows, weights).collect()), key=str) == [(1, None, "", 0), (None, "u", "some text", 9)]
