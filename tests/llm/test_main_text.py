"""Main text of pages with and without a marked article."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from demandlens.llm.main_text import common_lines, extract_main_text

LINES = st.lists(st.integers(0, 5), max_size=25)


def _longest(a, b):
    table = np.zeros((len(a) + 1, len(b) + 1), dtype=int)
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
    return table[-1, -1]


@given(LINES, LINES)
@settings(max_examples=300, deadline=None)
def test_common_lines_are_a_longest_common_subsequence(a, b):
    found = common_lines(np.array(a, dtype=np.int64), np.array(b, dtype=np.int64)).tolist()
    assert found == sorted(set(found)) and len(found) == _longest(a, b)
    rest = iter(b)
    assert all(any(x == y for y in rest) for x in (a[i] for i in found))


def _texts(spark, pages):
    rows = [(i, url, html, "x") for i, (url, html) in enumerate(pages)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r.page_id: r for r in extract_main_text(table).collect()}
    assert len(got) == len(pages) and all(r.n_chars == len(r.text) for r in got.values())
    return [got[i].text for i in range(len(pages))]


def _plain(body):
    # A made-up page whose markup names no parts.
    return f"<body><div>Shop</div><div>About us</div><div>{body}</div><div>Write to us</div></body>"


def test_shared_lines_go_where_no_article_is_marked(spark):
    pages = [(f"https://a.example/news/{i}", _plain(f"<h1>Title {i}</h1><p>Body\n of <b>{i}</b>")) for i in range(6)]
    pages += [("http://A.example/news/3?print=1", pages[3][1]), ("https://b.example/only", _plain("<p>Alone"))]
    got = _texts(spark, pages)
    assert got[:7] == [f"Title {i}\nBody of {i}" for i in (0, 1, 2, 3, 4, 5, 3)]
    assert got[7] == "Shop\nAbout us\nAlone\nWrite to us"


def test_copies_at_other_paths_are_no_template(spark):
    article = "<p>" + "A long made-up report about the weather. " * 9
    pages = [("//c.example/a/1", _plain(article)), ("//c.example/a/2", _plain(article)),
             ("//c.example/b/9", _plain("<p>Something else"))]
    assert _texts(spark, pages) == [article[3:].strip()] * 2 + ["Something else"]


def test_parts_beside_the_article_go_and_shared_quotes_stay(spark):
    html = """<!DOCTYPE html><html class="no-nav"><head><title>T</title><script>var a = "</p>"</script></head><body>
      <header>Site</header><nav><ul><li>One<li>Two</ul></nav><div class="cookie-banner">Accept?</div>
      <article class="post with-sidebar"><header><h1>Fox &amp; hen &lt;3</h1></header><p>Both &eacute;at  corn.<br>Always.
      <p>Quoted everywhere.</p><aside>See also</aside><form><p>Your mail</p></form><ul><li>first<li>second</ul>
      <div id="comments"><article class="comment"><p>Nice!</p></article></div><span class="ad">Buy</span> end</article>
      <!-- x --><div class="ad">Buy now</div><footer>&copy; us</footer>"""
    want = "Fox & hen <3\nBoth éat corn. Always.\nQuoted everywhere.\nfirst\nsecond\nend"
    other = "<article><p>Quoted everywhere.</p></article><p>Site</p>"
    assert _texts(spark, [("http://d.example/1", html), ("http://d.example/2", other)]) == [want, "Quoted everywhere."]


def test_odd_pages(spark):
    long = "<p>" + "word " * 200_000
    pages = [(None, None), ("", ""), ("http://e.example/1", "<p>a</p"), ("http://e.example/1", "<p>a</p>"), (None, "<b>x"),
             ("http://e.example/2", long), ("not a url", "&amp &am <"), ("http://e.example/3", "</div></p><p>b")]
    assert _texts(spark, pages) == ["", "", "a", "a", "x", long[3:].strip(), "& &am <", "b"]
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
