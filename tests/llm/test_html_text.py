"""Main texts of pages that the tests write themselves."""

import random
from itertools import product

import pytest

from nimbus.llm.html_outline import match_shapes, read_page
from nimbus.llm.html_text import LEAST_PAGES, main_texts


def text_of(page):
    return "\n".join(text for _, text, around in read_page(page).blocks if not around)


@pytest.mark.parametrize("page,text", [
    ("", ""), ("no markup at all", "no markup at all"), ("a < b &amp; c &lt;p&gt; d&nbsp;e", "a < b & c <p> d e"),
    ("<p>one\n two<p><b>three<i>four</b></i> five<br>six", "one two\nthreefour five six"),
    ("<ul><li>a<li>b<ul><li>c</ul><li>d</ul>e", "a\nb\nc\nd\ne"),
    ("<!-- <p>x --><script>var t='</p>';</script><style>p{}</style><p title='a>b'>y</p><p cut", "y"),
    ("<title>t</title><nav>menu</nav><header>h</header><main><header><h1>Head</h1></header><p>body</main><p>after", "Head\nbody"),
    ("<article><p>one</p><aside>s</aside><div class='cookie-notice'>n</div><form>f</form><article>a reader</article><p>two</article>", "one\ntwo"),
    ("<div id=comments><p>c</div><div role='navigation'>m</div><p>kept</div></p><footer>f", "kept"),
    ("<table><tr><td>1<td>2<tr><td>3</table>", "1\n2\n3"), ("<p title=\"open>text</p>more", "text\nmore"),
    ("<div>" * 3000 + "deep", "deep"), ("<p>a</p>" * 2000, "\n".join("a" * 2000)), ("<!-- never closed <p>x", "")])
def test_markup_is_read_as_browsers_read_it(page, text):
    assert text_of(page) == text


def trees(depth):
    """Small trees as nested tuples."""
    if not depth:
        return [("a", ()), ("b", ())]
    below = trees(depth - 1)
    return [(name, kids) for name in "ab" for n in range(3) for kids in product(below[:5], repeat=n)]


def largest_matching(a, b):
    """Simple tree matching by its recursive definition."""
    def forests(x, y):
        if not x or not y:
            return 0
        return max(forests(x[1:], y), forests(x, y[1:]), largest_matching(x[0], y[0]) + forests(x[1:], y[1:]))
    return 1 + forests(a[1], b[1]) if a[0] == b[0] else 0


def test_trees_are_matched_as_defined():
    write = lambda t: t[0] + (f"({' '.join(map(write, t[1]))})" if t[1] else "")
    pick = random.Random(4)
    every = trees(2)
    for _ in range(400):
        a, b = pick.choice(every), pick.choice(every)
        pairs = match_shapes(write(a), write(b))
        assert len(pairs) == len(set(pairs.values())) == largest_matching(a, b)


def test_a_template_is_told_from_content_by_what_changes(spark):
    # Nothing in this markup says which part is the article.
    def page(n, extra=""):
        return f"<div>Site name</div>{extra}<div><p>story {n}</p><p>shared line</p><p>more {n}</p></div><div>Part {n % 3}</div>"

    rows = [(n, f"http://Site.example/{n}", page(n, "<div><ul><li>offer</ul></div>" if n % 7 == 0 else "")) for n in range(4 * LEAST_PAGES)]
    rows += [(1000 + n, f"https://few.example/{n}", page(n)) for n in range(3)]
    # Copies of one page say nothing about its template.
    rows += [(2000 + n, f"https://copies.example/{n}", page(5)) for n in range(3 * LEAST_PAGES)]
    rows += [(3000, None, page(1)), (3001, "not an address", None), (3001, "not an address", None), (None, "http://site.example/x", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' AS host", "0 AS text").repartition(7)
    found = {}
    for row in main_texts(pages).collect():
        found.setdefault(row.page_id, []).append((row.url, row.text))
    assert len(found) == len(rows) - 1 and found[3001] == [("not an address", "")] * 2 and found[None] == [("http://site.example/x", "")]
    story = lambda n: f"story {n}\nshared line\nmore {n}"
    whole = lambda n: f"Site name\n{story(n)}\nPart {n % 3}"
    for n in range(4 * LEAST_PAGES):
        assert found[n][0][1] == ("offer\n" if n % 7 == 0 else "") + story(n)
    assert [found[k][0][1] for k in (1001, 2007, 3000)] == [whole(1), whole(5), whole(1)]


def test_no_pages_give_no_texts(spark):
    assert main_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
