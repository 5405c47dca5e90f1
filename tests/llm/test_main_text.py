"""Main texts of made-up pages with the structures that real articles have."""

from __future__ import annotations

import time

import pytest

from promoscope.llm.main_text import RegionModel

# Weights as pages give them whose links, lists and blocks stand in menus and footers only.
MODEL = RegionModel({"a": -3.0, "ul": -3.0, "li": -3.0, "box": -2.0, "p": 2.0})
PAGE = "<html><body><nav><ul><li><a href='/'>Home page</a></li></ul></nav><article>{}</article><footer><div>All rights</div></footer></body></html>"


@pytest.mark.parametrize(("inner", "text"), [
    ("<p>See <a href='/x'>this linked page</a> for more</p>", "See this linked page for more"),
    ("<p>Steps:</p><ul><li>one<li>two</ul><div>and a block</div>", "Steps: one two and a block"),
    ("<ul><li class='promo'>Buy now<li>first real item<li>second</ul>", "first real item second"),
    ("<table><tr><td class=ad>Buy<td>cell<tr><td>next</table>", "cell next"),
    ("<h1>Short title</h1><table>" + "<tr><td></td><td></td><td></td><td>x</td></tr>" * 4 + "</table><p>A paragraph</p>", "Short title x x x x A paragraph"),
    ("<section id='search-algorithms'><p>Binary search</p></section>", "Binary search"),
    ("<section class='comment-analysis'>On comments</section><p class='legal'>By law</p>", "On comments By law"),
    ("<p title=it's>Quoted</p><p title=\"a > b\">twice</p>", "Quoted twice"),
    ("<div class='related-posts'><a href='/1'>Read this</a></div><p>end</p><div id='comments'>So nice</div>", "end"),
    ("<header><h1>Title</h1></header><p>lo<b>ng</b> wo<img src=x>rd", "Title long word"),
    ("<p><b>never closed<br><p>second</p><p>third</b> part", "never closed second third part"),
])
def test_articles_keep_their_text(inner, text):
    assert MODEL.extract(PAGE.format(inner)) == text


def test_pages_without_a_main_element_lose_their_menus():
    page = PAGE.replace("article", "div").format("<h1>Some title</h1><p>" + "word " * 30 + "and <a href='/'>a link</a> too</p>")
    assert MODEL.extract(page) == "Some title " + "word " * 30 + "and a link too"


@pytest.mark.parametrize("piece", ["<li>item", "<b>bold ", "<div>deep ", "<p title=\"x>y ", "<td>cell", "</b>text"])
def test_time_grows_with_the_length_only(piece):
    def seconds(n):
        begun = time.process_time()
        MODEL.extract(PAGE.format(piece * n))
        return time.process_time() - begun

    seconds(100)
    assert seconds(40_000) < 12 * max(seconds(8_000), 0.02)
