"""Main text of small made-up pages: markup, layouts that a site repeats, and odd rows."""

import pytest
from pyspark.sql import functions as F

from modelwright.llm.page_tree import page_tree
from modelwright.llm.site_styles import host_of, main_texts, repeated_nodes

COLUMNS = "page_id long, url string, html string, nodes string, __note string"


def blocks(html):
    return page_tree(html)[1]


@pytest.mark.parametrize("html, found", [
    ("", []),
    ("plain &lt;b&gt; text", ["plain <b> text"]),
    ("<p>one<p>t&nbsp;w\n o<br>x</p><p> </p>three", ["one", "t w o x", "three"]),
    ("<script>var t='</p><p>no';</script><style>p{}</style><!-- <p>no --><p>yes", ["yes"]),
    ("<script>never closed <p>no", []),
    ("<h1>T<em>i</em>tle</h1><ul><li>a<li>b</ul>", ["Title", "a", "b"]),
    ("<table><tr><td>a<td>b<tr><td>c</table>", ["a b", "c"]),
    ("<a title='x>y' href=z>link</a> a < b", ["link a < b"]),
    ("<header>site</header><nav>menu</nav><article><header><h1>Head</h1></header><p>text</article><footer>f</footer>",
     ["Head", "text"]),
    ("<body class='has-sidebar'><p>text<div class='side-bar ad'>buy</div><div id=cookieNotice>ok</div><p>more",
     ["text", "more"]),
    ("<article><p>text<section id='comments'><article>mine</article></section></article>", ["text"]),
    ("<form><p>name</form><p>in <span class=share>share</span>line", ["in line"]),
    ("</div></p>x</b><div><div>y", ["x", "y"]),
])
def test_blocks_of_a_page(html, found):
    assert blocks(html) == found


def test_parts_that_a_site_repeats_are_removed(spark):
    def page(k, body):
        # Made-up pages: the box, its slogan and one of two notes are the same on many pages.
        return (f"<body><div class=box><h3>About us</h3><p>We write about {('towns', 'rivers')[k % 2]}.</p></div>"
                f"<div class=main>{body}</div><div>Slogan</div></body>")

    bodies = [f"<p>Text {k} of page {k}.</p>" * (1 + k % 4) for k in range(12)] + ["<p>Copied.</p>"] * 6
    rows = [(k, f"http://www.Site.example:80/{k}", page(k, body), "own", None) for k, body in enumerate(bodies)]
    small = [(100 + k, f"https://small.example/{k}", page(k, "<p>Few.</p>"), None, None) for k in range(3)]
    same = [(200 + k, f"https://same.example/{k}", "<div>All the same</div>", None, None) for k in range(8)]
    odd = [(300, None, "<p>No address</p>", None, None), (301, "nothing", "", None, None),
           (302, "http://site.example/null", None, None, None), (None, None, None, None, None), rows[0]]
    pages = spark.createDataFrame(rows + small + same + odd, COLUMNS).repartition(3)
    found = main_texts(pages)
    assert found.columns == [*pages.columns, "text"]
    texts = [(r.page_id, r.text) for r in found.collect()]
    assert len(texts) == len(rows + small + same + odd)
    expected = {k: "\n".join(blocks(body)) for k, body in enumerate(bodies)}
    expected |= {100 + k: f"About us\nWe write about {('towns', 'rivers')[k % 2]}.\nFew.\nSlogan" for k in range(3)}
    expected |= {200 + k: "All the same" for k in range(8)} | {300: "No address", 301: "", 302: "", None: ""}
    assert all(text == expected[page_id] for page_id, text in texts)
    assert main_texts(pages.limit(0)).count() == 0
    sites = pages.select(host_of(F.col("url")).alias("host"), "html").dropna()
    assert repeated_nodes(sites, min_pages=100).count() == 0


def test_hosts(spark):
    urls = {"http://www.A.org/x": "a.org", "//u:p@b.org:8?q": "b.org", "mailto:x": None, "": None, None: None}
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select("url", host_of(F.col("url")))
    assert dict(map(tuple, rows.collect())) == urls
