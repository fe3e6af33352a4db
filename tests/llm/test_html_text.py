import itertools
import random
import time

from spanforest.llm.html_text import Block, extract_text, label_costs, main_text, minimum_cut

LONG = "A made up sentence that is long enough to be read as part of an article. " * 4
PAGE = f"""<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<header><h2>Site name</h2></header><nav><ul><li><a href="/a>b">Home</a></li><li><a href='/b'>News</a></ul></nav>
<!-- <p>no</p> --><div class="ad">Buy this now. It is cheap.</div>
<article><header><h1>Title &amp;&nbsp;more</h1></header><p><b>First</b>
 line.<br><p>{LONG}</p><p>Short.</p><div class="share-buttons"><a>Share</a></div><p>x &lt; y<script>no()</script> z</p>
<aside>See also</aside><section id="comments"><p>{LONG}</p></section></article>
<div class="sidebar"><p>Sidebar text. {LONG}</p></div><form><p>Your mail</p></form><div class="cookie-notice">We use cookies.</div>
<footer>&copy; Somebody &middot; {LONG}</footer></body></html>"""


def test_article_without_furniture():
    assert main_text(PAGE) == f"Title & more\nFirst line.\n{LONG.strip()}\nShort.\nx < y z"


def test_page_without_semantic_elements():
    page = f"<div><a>One</a> <a>Two</a> <a>Three</a></div><div class=content><div>{LONG}</div><div>End</div><div>{LONG}</div></div>"
    assert main_text(page) == f"{LONG.strip()}\nEnd\n{LONG.strip()}"


def test_wrappers_round_the_page_do_not_hide_its_article():
    side = f'<div class="sidebar"><p>{LONG}</p></div><div id="comments"><article><p>A made up reply.</p></article></div>'
    for start, end in [
        ('<div class="content-sidebar-wrap"><main>', f"</main>{side}</div>"),
        ('<div class="site has-sidebar"><article>', f"</article>{side}</div>"),
        ('<form id="aspnetForm"><div>', f"</div>{side}</form>"),
        ('<div class="site has-sidebar"><form><div class="entry-content">', f"</div></form>{side}</div>"),
    ]:
        assert main_text(f"<body>{start}<p>{LONG}</p><p>{LONG}</p>{end}</body>") == f"{LONG.strip()}\n{LONG.strip()}", start


def test_place_and_neighbours_decide_where_no_name_helps():
    # A made-up page without classes, ids or roles.
    promo, remark = "<div>Buy this now. It is cheap.</div>", "<p>No stop here</p>"
    page = f"<body><nav><a>Home</a></nav>{promo}<article><h1>Title</h1><p>{LONG}</p></article>{promo}<footer>Somebody</footer></body>"
    assert main_text(page) == f"Title\n{LONG.strip()}"
    beside = f"<div><section><p>{LONG}</p></section><section><a>{remark}</a></section><section><p>{LONG}</p></section></div>"
    linked = [Block("No stop here", 12, (), False, False, False, (), (), 0)]
    assert label_costs(linked)[0] < label_costs(linked)[1]  # boilerplate by itself
    assert main_text(beside) == f"{LONG.strip()}\nNo stop here\n{LONG.strip()}"


def test_long_pages_take_seconds():
    rows = "".join(f'<div><p><a href="/{i}">link {i} words</a></p><p>Made up text {i}, with a stop.</p></div>' for i in range(20_000))
    started = time.perf_counter()
    assert main_text(f"<body><article>{rows}</article></body>").count("Made up text") == 20_000
    assert time.perf_counter() - started < 30


def test_cut_is_the_cheapest_labelling():
    rng = random.Random(3)
    for _ in range(200):
        n = rng.randrange(1, 7)
        costs = [(rng.uniform(0, 5), rng.uniform(0, 5)) for _ in range(n)]
        edges = [(i, j, rng.uniform(0, 2)) for i in range(n) for j in range(i) if rng.random() < 0.5]

        def cost(labels):
            own = sum(c[1] if keep else c[0] for c, keep in zip(costs, labels))
            return own + sum(w for i, j, w in edges if labels[i] != labels[j])

        best = min(map(cost, itertools.product([False, True], repeat=n)))
        assert abs(cost(minimum_cut(costs, edges)) - best) < 1e-6


def test_odd_pages(spark):
    pages = [None, "", "<", "plain text only, but long enough. " * 3, "<p>" * 2000, "<article><p>cut off <b", '<article><p title="open>text', PAGE * 20]
    rows = [(i, None if i == 0 else "u", html, "x", 1) for i, html in enumerate(pages)]
    data = spark.createDataFrame(rows, "page_id long, url string, html string, text string, n_chars int")
    got = {r.page_id: r for r in extract_text(data).collect()}
    assert len(got) == len(pages) and all(r.n_chars == len(r.text) for r in got.values())
    assert [got[i].text for i in (0, 1, 4, 5)] == ["", "", "", "cut off"]
    assert got[3].text == pages[3].strip()
    assert extract_text(data.limit(0)).count() == 0
