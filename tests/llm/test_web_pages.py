"""Furniture marks and host templates. All pages are made up."""

import json

import pytest

from meteolake.llm import web_pages


@pytest.mark.parametrize("attributes", [
    'style="overflow:hidden"', 'data-hidden="false"', 'title="hidden gem"', 'data-id="search"', 'data-role=menu', 'aria-hidden="false"',
])
def test_only_whole_attributes_mark_furniture(attributes):
    assert web_pages.main_text(f"<body {attributes}><p>Text</p></body>", None) == "Text"


@pytest.mark.parametrize("attributes", ["hidden", 'class="x"hidden', "HIDDEN=''", 'aria-hidden="true"', "id = search", "class='a menu'", "role=form"])
def test_marked_elements_are_left_out(attributes):
    assert web_pages.main_text(f"<p>Text</p><div {attributes}><p>Furniture</p></div>", None) == "Text"


def test_all_varying_text_stays_and_repeated_text_goes(spark):
    page = """<div class="page"><p>Lead {0}</p><div class="body"><p>Long {0} {1}<p>Join our club<p>More {0}{2}</div><p>Last {0}</p></div>"""
    rows = [(k, "http://a.example/", page.format(k, "word " * 200, "<h2>Part</h2><p>Rest" * (k % 3))) for k in range(9)]
    rows += [(9, "http://a.example/empty", None), (10, "http://b.example/", page), (11, "http://b.example/copy", page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    got = {r.page_id: r.text.split("\n") for r in web_pages.extract_main_text(pages).collect()}
    for k in range(9):
        assert got[k] == [f"Lead {k}", f"Long {k} {'word ' * 200}".strip(), f"More {k}", *["Part", "Rest"] * (k % 3), f"Last {k}"]
    assert "Join our club" in got[10] and got[10] == got[11]


def test_headings_that_all_pages_share_stay_and_an_error_page_changes_nothing(spark):
    recipe = "<div><h1>Dish {0}</h1><p>Try our shop</p><h2>Ingredients</h2><p>Flour {0}</p><h2>Method</h2><p>Bake {0}</p><h2>Club</h2><p>Join us</p></div>"
    rows = [(k, "http://a.example/", recipe.format(k)) for k in range(20)] + [(20, "http://a.example/", "<p>Not found</p>")]
    got = {r.page_id: r.text for r in web_pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for k in range(20):
        assert got[k] == f"Dish {k}\nIngredients\nFlour {k}\nMethod\nBake {k}"
    assert got[20] == "Not found"


def test_long_pages_in_another_order_are_matched_quickly():
    texts = [f"<p>Text {k}</p>" for k in range(20_000)]
    a, b = (web_pages.tree(web_pages.blocks("".join(order)))[1] for order in (texts, texts[10_000:] + texts[:10_000]))
    assert len(web_pages.leaves(web_pages.common(a, b))) == 10_000


@pytest.mark.parametrize("parts", [3, 300])
def test_parts_that_share_only_some_texts_in_order_are_matched_on_short_and_long_pages(parts):
    page = "".join(f"<h2>Title {k}</h2><p>Price {k}<p>Terms {k}" for k in range(parts))
    other = "".join(f"<h2>Title {k}</h2><p>Terms {k}<p>Price {k}" for k in range(parts))
    template = json.dumps(web_pages.tree(web_pages.blocks(other))[1])
    assert web_pages.main_text(page, template).split("\n") == [f"Terms {k}" for k in range(parts)]


def test_no_pages(spark):
    assert web_pages.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
