import pytest

from edupulse.llm import pages


@pytest.mark.parametrize(
    "page, text",
    [
        ("", ""),
        ("plain &amp; simple", "plain & simple"),
        ("<article><h1>A&#233;</h1><p>one\n  <b>two</b><br>three<p>four</article><footer>f</footer>", "Aé\none two three\nfour"),
        ("<body><nav><a>menu</a></nav><div class='post'>text<div class=\"ad box\">buy</div>more</div></body>", "text\nmore"),
        ("<article>a < b and 1<2 <script>if (a<b) '</p>'</script>c</article>", "a < b and 1<2\nc"),
        ("<article><p>kept</p><section id=comments><p>reader</p></section></article>", "kept"),
        ("<article><p>cut off <a href=\"/x", "cut off"),
        ("<article><p>x &am", "x &am"),
        ("<style>p{}</style><!-- <p>no</p> --><p>yes</p><form><p>no</p></form>", "yes"),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d</table>", "a\nb\nc\nd"),
        ("<article><header><h1>T</h1></header>t</article><header>site</header>", "T\nt"),
        ('<div class="has-sidebar content"><article><p>story</article></div><div class="sidebar left">x</div>', "story"),
        ('<div class="post no-sidebar"><p>story</div><div class="site-footer">x</div>', "story"),
        ('<article><h2 id="how-to-search">How to</h2><section id="sharing-data"><p>data</section><div id="share-buttons">x</div></article>', "How to\ndata"),
    ],
)
def test_text_of_one_page(page, text):
    assert pages.main_text(*pages.parse(page), frozenset()) == text


def test_subtrees_on_many_pages_of_a_site_go(spark):
    # made-up pages: the same box on every page of one site, and one page copied many times on another
    rows = [(k, f"http://One.example/{k}", f"<div><p>Follow us!</p></div><div><p>story {k}</p></div>", "x") for k in range(12)]
    rows += [(100 + k, "http://two.example/", "<div><p>Follow us!</p></div><p>same story</p>", "x") for k in range(15)]
    rows += [(200 + k, f"https://three.example/{k}", f"<article><p>shared words</p><p>{k}</p></article>", "x") for k in range(12)]
    rows += [(300, None, None, None), (301, "no address", "<p>t</p>", None), (302, "http://one.example/", "<p>" + "long " * 50_000, None)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = {r.page_id: (r.url, r.text) for r in pages.extract_articles(frame).collect()}
    assert len(found) == len(rows)
    assert all(found[k][1] == f"story {k}" for k in range(12))
    assert all(found[100 + k][1] == "Follow us!\nsame story" for k in range(15))
    assert all(found[200 + k][1] == f"shared words\n{k}" for k in range(12))
    assert found[300] == (None, "") and found[301] == ("no address", "t") and len(found[302][1]) == 249_999
    assert pages.extract_articles(frame.limit(0)).count() == 0


def test_copied_articles_stay_in_their_wrappers(spark):
    # made-up pages: one article in a wrapper, copied to pages with different menus
    rows = [(k, f"http://one.example/{k}", f"<p>menu {k}</p><div id=content><article><p>copied story</p></article></div>") for k in range(12)]
    found = pages.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.text for r in found] == ["copied story"] * 12


def test_paragraphs_on_a_small_share_of_a_large_site_stay(spark):
    # made-up pages: a box on all 60 pages of a site, and a paragraph on 12 of them
    rows = [(k, f"http://one.example/{k}", "<div><p>Follow us!</p></div>" + "<p>quoted words</p>" * (k < 12) + f"<p>story {k}</p>") for k in range(60)]
    found = {r.page_id: r.text for r in pages.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {k: "quoted words\n" * (k < 12) + f"story {k}" for k in range(60)}


def test_site_notices_inside_marked_articles_go_and_copies_stay(spark):
    # made-up pages: a notice without a telling class in every article of one site; copies and near copies on others
    notice = "<div><p>Read us daily</p></div>"
    rows = [(k, f"http://one.example/{k}", f"<main>{notice}<article><p>a long story of its own, number {k}</p>{notice}</article></main>") for k in range(12)]
    rows += [(100 + k, f"http://two.example/{k}", f"<p>menu {k}</p><main><article><p>copied story</p><p>its end</p></article></main>") for k in range(12)]
    rows += [(200 + k, f"http://three.example/{k}", f"<article><p>a story with a changed end</p><p>end {k}</p></article>") for k in range(12)]
    found = {r.page_id: r.text for r in pages.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[k] == f"a long story of its own, number {k}" for k in range(12))
    assert all(found[100 + k] == "copied story\nits end" for k in range(12))
    assert all(found[200 + k] == f"a story with a changed end\nend {k}" for k in range(12))


def test_headings_that_recur_in_the_articles_of_a_site_stay(spark):
    # made-up pages: recipes with the same headings
    rows = [(k, f"http://one.example/{k}", f"<article><h1>Dish {k}</h1><h2>Ingredients</h2><p>{k} eggs, flour and milk</p><h2>Method</h2><p>Stir for {k} minutes and bake</p></article>") for k in range(12)]
    found = {r.page_id: r.text for r in pages.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {k: f"Dish {k}\nIngredients\n{k} eggs, flour and milk\nMethod\nStir for {k} minutes and bake" for k in range(12)}
