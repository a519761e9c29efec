"""Main text of web pages. The pages are made up for the test."""

import time
from collections import Counter

from cadence.llm import pages
from cadence.llm.pages import Weights, main_text

PAGE = ("<html><head><title>T</title><style>p</style></head><body><nav><ul><li><a href='/'>Home page of this site</a></li></ul></nav>"
        "<div class='ad'>Buy these now, cheap and good and new</div><article><h1>News&amp;views</h1><p>One <b>bo</b>ld &eacute; word.<br>"
        "<script>var x = '</p>';</script><p>More{}</p><form>Subscribe to the list</form><p>Last words.</p></article>"
        "<div class='comments'><p>First! I liked this one very much indeed</p></div><footer>&copy; all of us, now and then</footer></body></html>")


def test_articles(spark):
    rows = [(i, f"u{i}", PAGE.format(" and more" * i)) for i in range(20)]
    odd = [(20, None, None), (21, "u", ""), (22, "u", "<p>"), (None, "u", "no tags, 1 < 2"), (1, "u1", rows[1][2]), (23, "u", PAGE.format(" long" * 100_000))]
    table = spark.createDataFrame(rows + odd, "page_id long, url string, html string")
    found = pages.extracted(table, pages.learned_weights(table)).collect()
    text = lambda more: f"News&views One bold é word. More{more} Last words."
    assert [r.text for r in found[:20]] == [text(" and more" * i) for i in range(20)]
    assert [r.text for r in found[20:25]] == ["", "", "", "no tags, 1 < 2", text(" and more")]
    assert found[25].text == text(" long" * 100_000) and all(r.n_chars == len(r.text) for r in found)
    assert pages.extracted(table.limit(0), pages.learned_weights(table.limit(0))).count() == 0


def test_pages_without_a_marked_article():
    stray = "<body>Skip to content<div>Some words of the site that stand in every page</div><article><p>The text.</p></article></body>"
    weights = pages.weights_from(sum((pages.count_labelled(stray) for _ in range(50)), Counter()))
    assert pages.main_text(stray, weights) == "The text."
    assert pages.main_text("<body><nav>Home</nav><p>One more text.</p><p>Its end.</p></body>", weights) == "One more text. Its end."
    assert pages.main_text("<body><div><p>One more text.</p></div><div><p>Its end.</p></div><footer>Us</footer></body>", weights) == "One more text. Its end."
    assert pages.main_text("<body><article><div>One more text.</div><div>End.</div></article></body>", weights) == "One more text. End."


def test_articles_go_on_behind_long_unwanted_parts():
    weights = pages.weights_from(sum((pages.count_labelled(PAGE) for _ in range(50)), Counter()))
    for part in ("<aside>{}</aside>", "<form><p>{}</p></form>", "<div class='ad'>{}</div>", "<div class='notice'><div>{}</div></div>"):
        page = f"<body><article><p>One text.</p>{part.format('buy this ' * 1000)}<p>End.</p></article></body>"
        assert pages.main_text(page, weights) == "One text. End."


def test_names_of_outer_elements_do_not_drop_the_article():
    """Blog software writes such class names on every page. Pages are made up."""
    text = "<p>" + "The text of this article goes on for a while. " * 5 + "</p>"
    expected = " ".join(text[3:-4].split())
    for page in (f"<body class='has-sidebar'><article>{text}</article></body>", f"<body class='page widget'><article>{text}</article></body>",
                 f"<body><div class='notice-board'>{text}</div></body>", f"<body><div class='widget'><article>{text}</article></div></body>",
                 f"<body><div class='content-ad'>{text}</div></body>"):
        assert main_text(page, Weights()) == expected, page


def test_unwanted_lists_and_paragraphs_are_left_out():
    """Menus, adverts and comments that are no elements of their own. Pages are made up."""
    text = "<p>" + "The text of this article goes on for a while. " * 5
    for part in ("<ul class='menu'><li>Home<ul><li>News</ul></ul>", "<p class='ad'>Buy now!", "<ol class='comments'><li>First!</ol>",
                 "<div class='site-footer'>Imprint</div>"):
        page = f"<body><article>{text}{part}<p>Last words.</article></body>"
        assert main_text(page, Weights()) == " ".join(text[3:].split()) + " Last words.", part


def test_broken_markup_takes_time_in_proportion():
    for broken in ("<a ", "<a '", "<!", "<a \"x", "<script", "< ", "<p class='ad'>", "<div class='menu'>"):
        start = time.perf_counter()
        main_text(broken * (400_000 // len(broken)), Weights())
        assert time.perf_counter() - start < 10, broken
    assert main_text("<body><article>Some words here.</article><script>var x = 1", Weights()) == "Some words here."
