"""Main text of made-up pages: named parts, unnamed parts, broken markup and odd rows."""

import pytest

from quotelake.llm.main_text import extract_main_text, fit_node_trees, parse

PROSE = "The river rose in the night and the old bridge held, as it had for a hundred years, while people watched."
MENU = "<ul>" + "".join(f'<li><a href="/{i}">Item {i}</a></li>' for i in range(8)) + "</ul>"


def named(i):
    return (f"<html><head><title>T</title><script>var a='</p>';</script></head><body><nav>{MENU}</nav><div class=ad>Buy {i} now</div>"
            f"<article><h1>Title {i}</h1><p><b>{PROSE} &amp;  more\n{i}<br><p>{PROSE}<div class='share'>Share this</div></article>"
            f"<footer>&copy; {i}</footer></body></html>")


@pytest.fixture(scope="module")
def trees(spark):
    return fit_node_trees(spark.createDataFrame([(named(i),) for i in range(60)], "html string"))


def test_named_parts(spark, trees):
    pages = spark.createDataFrame([(named(7), "old"), (named(7), "old"), (None, None), ("", ""), ("<!-- x", "")], "html string, text string")
    got = [r["text"] for r in extract_main_text(pages, trees).collect()]
    assert got == [f"Title 7\n{PROSE} & more 7\n{PROSE}"] * 2 + [""] * 3
    assert extract_main_text(pages.limit(0), trees).count() == 0


def test_unnamed_parts(spark, trees):
    page = f"<body><div>{MENU}</div><div><p>{PROSE}</p><p>{PROSE}</p><p>{PROSE}</p></div><div>{MENU}</div></body>"
    assert extract_main_text(spark.createDataFrame([(page,)], "html string"), trees).first()["text"] == "\n".join([PROSE] * 3)


def test_parsing_keeps_blocks_in_order():
    _, blocks = parse("a<p>b <i>c</i>d<li>e<li>f<table><td>h<td>i")
    assert [text for _, text in blocks] == ["a", "b cd", "e", "f", "h", "i"]


@pytest.mark.parametrize("page", [
    "<html><head><title>T</title><meta charset=utf-8><style>p {}</style><body><p>a</p><p>b</p></body></html>",
    "<head><title>T</title><script>'<p>x</p>'</script><p>a<p>b",
    '<head><title>T</title></head><body><p>a <svg class="icon" viewBox="0 0 1 1"/></p><p>b</p>',
    '<body><p>a<svg><path d="M0"/><text>x</text></svg></p><svg/><p>b</p><svg><title>x</title></svg>',
])
def test_open_heads_and_empty_drawings_hide_no_text(page):
    assert [text for _, text in parse(page)[1]] == ["a", "b"]


@pytest.mark.parametrize("page", ["<p>a<svg-icon></svg-icon></p><p>b", "<title-bar>a</title-bar><p>b", "<p>a<select-box name=x /><p>b"])
def test_elements_of_a_site_s_own_hide_no_text(page):
    assert [text for _, text in parse(page)[1]] == ["a", "b"]


def test_training_takes_empty_plain_and_copied_pages(spark):
    """Without named parts there is nothing to learn, and 500 copies of one page are one page."""
    odd = [("",), ("plain text",), ("<p>plain",), (None,), ("<div></div>",)]
    assert fit_node_trees(spark.createDataFrame(odd, "html string")) is None
    copies = [(f"<p>{PROSE}</p>",)] * 500
    trees = fit_node_trees(spark.createDataFrame(odd + copies + [(named(i),) for i in range(40)], "html string"), sample=60)
    assert extract_main_text(spark.createDataFrame([(named(99),)], "html string"), trees).first()["text"].startswith("Title 99")
