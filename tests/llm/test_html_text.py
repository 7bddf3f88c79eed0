"""Visible text of small invented pages."""

from __future__ import annotations

import pytest

from starforge.llm.html_text import extract_text, on_screen, page_text

PAGES = {
    "blocks": ("<h1>Title</h1><p>One<p>two <b>bold</b>\n text<br>next<div>block</div>tail",
               "Title\n\nOne\n\ntwo bold text\nnext\n\nblock\ntail"),
    "lists": ("<ul><li>a<li>b<ol start=3><li>c<li>d</ol></ul>", "- a\n- b\n  3. c\n  4. d"),
    "table": ("<table><tr><th>Name<th>Size<tr><td>apple<td>5<tr><td>fig<td>12</table>",
              "Name   Size\napple  5\nfig    12"),
    "hidden": ("<head><title>t</title><style>.ad, #x {display:none}</style></head><script>var a='</p>'</script>"
               "<p class='big ad'>no</p><p id=x>no</p><p hidden>no</p><p style='color:red; display: none'>no</p>yes"
               "<details><summary>more</summary>no</details><input type=hidden value=no>", "yes\nmore"),
    "pre": ("<pre>a  b\n  c</pre>&amp; &eacute;", "a  b\n  c\n\n& é"),
    "stray": ("</div></p>a<b>b</i>c<unknown>d</unknown> < e", "abcd < e"),
    "head left open": ("<html><head><title>t</title><noscript><img alt=no></noscript>\n<p>text <b>bold</b><div>more</div>",
                       "text bold\n\nmore"),
    "text ends head": ("<head><meta charset=utf-8>\n text<p>more", "text\n\nmore"),
    "no head tag": ("<!doctype html><title>t</title><p>text", "text"),
    "formula": ("<p>If <math><semantics><mi>x</mi><mo>=</mo><mn>1</mn><annotation>x=1</annotation></semantics></math> then", "If x=1 then"),
    "drawing": ("<p>a<svg><title>no</title><defs><text>no</text></defs><path d=''/><text>North</text><text>South</text></svg>b",
                "a\nNorth\nSouth\nb"),
    "self-closed": ("a<svg class=icon /> b<math/> c<svg><defs/><title/><text>d</text></svg><div/>e", "a b c\nd\ne"),
    "text area": ("<p>Note<textarea>one\n  two</textarea>", "Note\none\n  two"),
    "drop-down": ("Size<select><option disabled>Pick<option>S<option>M</select>, "
                  "colour<select><optgroup><option>red<optgroup><option selected>blue</select>.", "Size S , colour blue ."),
    "list box": ("<select multiple><option>S<option>M</select>", "S\nM"),
    "empty": ("", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_layout(name):
    html, text = PAGES[name]
    assert page_text(html) == text


@pytest.mark.parametrize("css, shown", [
    ("@media print { .a { display: none } }", True),
    ("@media screen and (max-width: 600px) { p {color: red} .a { display: none } }", True),
    ("@media (min-width: 600px) { .a { display: none } }", False),
    ("@media print { p {color: red} } .a { display: none }", False),
    ("@keyframes k { from { color: red } } .a { content: '}'; visibility: hidden }", False),
    (".a {display: none} .a {display: block}", True),
    (".a {display: block} .a {display: none}", False),
    (".a {display: none !important} .a {display: block}", False),
    (".a {display: none} .b {visibility: visible}", False),
    ("p.a.b {display: block} .a {display: none}", True),
    (".a {display: none} @media (width >= 40em) { .md\\:block {display: block} }", True),
    ("/* .a {display: none} */ .a:hover {display: none}", True),
])
def test_the_deciding_style_rule_on_a_screen(css, shown):
    assert page_text(f"<style>{css}</style><p class='a b md:block'>text") == ("text" if shown else "")


def test_styles_for_other_media_and_inline_styles():
    assert page_text("<style media=print>p {display: none}</style><noscript><style>p {display: none}</style></noscript><p>a") == "a"
    assert page_text("<style>p {display: none}</style><p>no<p style='display: block'>a") == "a"


def test_media_queries():
    for media in ("", "all", "only screen", "print, screen", "not print", "not screen and (max-width: 600px)",
                  "(400px <= width < 2000px)", "(min-width: 30em) and (orientation: landscape)", "(not (hover: none))",
                  "(max-width: 9px) or (hover)", "screen and (-webkit-min-device-pixel-ratio: 1)"):
        assert on_screen(media), media
    for media in ("print", "not all", "(max-width: 37.5em)", "screen and (max-width: 600px)", "(prefers-color-scheme: dark)",
                  "(width < 600px)", "(unknown: 1)", "((min-width: 600px) and (max-width: 900px))", "(max-width: 0\\0)"):
        assert not on_screen(media), media


def test_very_deep_pages_lose_no_text():
    text = page_text("<div>" * 3000 + "deep" + "</div>" * 3000 + "<p>after")
    assert text.split() == ["deep", "after"]


def test_null_and_repeated_pages(spark):
    pages = spark.createDataFrame([(1, None, "x"), (2, "<p>a", "y"), (2, "<p>a", "y")], "page_id long, html string, text string")
    assert sorted((r.page_id, r.text) for r in extract_text(pages).collect()) == [(1, ""), (2, "a"), (2, "a")]
