"""Tests for HTML-to-text rendering on synthetic pages, many of them deliberately malformed."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rostersync.llm.html_text import extract_text, render
from rostersync.llm.tables import SCHEMAS
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, create_df

TAGS = "p div b a li ul ol dd h1 br pre table tr td tbody caption".split()
HTML_CASES = {
    "inline": (
        "a <b> b</b><i>c </i>\n\t d&nbsp;&amp;&copy; &#x41;&#000000066;&#99999999999;",
        "a bc d\xa0&© AB\ufffd",
    ),
    "blocks": (
        "<h1>T</h1>a<div>b</div><div><div>c</div></div><p>d<br>e<br><br>f</p>g",
        "T\n\na\nb\nc\n\nd\ne\n\nf\n\ng",
    ),
    "implied ends": (
        "<p><b>a<br><p>b<div>c</div>d</p>e<h1>f<h2>g</h1>h",
        "a\n\nb\n\nc\nd\n\ne\n\nf\n\ng\n\nh",
    ),
    "implied body": (
        "<head><title>t</title><meta a=b><style>p{}</style>a</body></html> b",
        "a b",
    ),
    "not text": (
        '<!DOCTYPE x><?x?><!-- <p>a --><script>"</p><!--"</script><a title="x>y">b</a> 1 < 2<!-- c',
        "b 1 < 2",
    ),
    "hidden": (
        "<p hidden>a<p>b<span style='DISPLAY: none'>c<b>d</b></span><template><p>e</template>f",
        "bf",
    ),
    "invisible": (
        "<div style='visibility:hidden'>a<b style='visibility:visible'>b</b></div><i aria-hidden=true>c",
        "b\nc",
    ),
    "closed": (
        "<details><summary>a</summary>b</details><details open>c</details><dialog>d</dialog>",
        "a\nc",
    ),
    "hidden item": (
        "<ul><li hidden>a<li>b</ul><svg><path hidden /><text>c</text></svg>",
        "- b\n\nc",
    ),
    "display": (
        "<div style='display:inline'>a</div>b<span style='display:block'>c</span>",
        "ab\nc",
    ),
    "style sheet": (
        "<style>/* i{display:none} */ .x, #Y {DISPLAY: none} b.k.l{display:block}</style>"
        "<i>a</i><i class='w x'>b</i><i id=Y>c</i><b class=k>d</b><b class='l k'>e</b>",
        "ad\ne",
    ),
    "cascade": (
        "<style>#s{display:inline} .x{display:none} .x.on{display:inline} .y{display:none!important} .z{display:none}"
        ".z{display:inline}</style><i class=x id=s>a</i><i class='x on'>b</i><i class=x style='display:inline'>c</i>"
        "<i class=y style='display:inline'>no</i><i class=z>d</i><i class=X>e</i>",
        "abcde",
    ),
    "late style sheet": (
        "<p class=x>a<p>b</p><style>@import 'c'; .x{visibility:hidden}</style>",
        "b",
    ),
    "idle style sheets": (
        "<!--<style>i{display:none}</style>--><template><style>i{display:none}</style></template>"
        "<noscript><style>i{display:none}</style></noscript><style media=print>i{display:none}</style><i>a",
        "a",
    ),
    "conditional rules": (
        "<style>@media print{i{display:none}} nav i, i:hover, i[lang]{display:none} nav i{display:block}"
        ".x, .y{display:none} @media (min-width:9em){.x{display:inline}} .y::after{display:block} body{display:none}"
        "</style><body><i>a</i><i class=x>b</i><i class=y>no</i>",
        "ab",
    ),
    "preformatted": (
        "a<pre>\n  b  <b>c</b>\r\n\n d</pre><textarea><p>&lt;</textarea>",
        "a\n\n  b  c\n\n d\n\n<p><",
    ),
    "lists": (
        "<ol start=9><li>a<br>b<ul><li>c<li><p>d</ul><li>e<li></ol>f",
        "9. a\n   b\n   - c\n   - d\n\n10. e\n\nf",
    ),
    "definitions": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote>d<br>e</blockquote>",
        "a\n  b\nc\n\n  d\n  e",
    ),
    "table": (
        "<table><caption>c<tr><th>Name<th>N<tr><td>Al<td>1<tr><td><td>22</table>",
        "c\nName  N\nAl    1\n      22",
    ),
    "implied row": (
        "<table>stray<td>名前<td>b<tr><td>e\u0301<td>d</table><td>e",
        "stray\n名前  b\ne\u0301     d\n\ne",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td colspan=2>long one<td>z<tr><td>b<td>c<td>d",
        "a  long one  z\n   b  c      d",
    ),
    "nested table": (
        "<table><td>a<td><table><td>b<td>c<tr><td>dd<td>e</table><td>f</table>",
        "a  b   c  f\n   dd  e",
    ),
    "layout table": (
        f"<table><td>menu<td>{'word ' * 20}</table>",
        f"menu\n\n{' '.join(['word'] * 20)}",
    ),
    "cut off": ("a<a href='b", "a"),
}


@pytest.mark.parametrize("case", HTML_CASES)
def test_renders_expected_text(case):
    html, expected_text = HTML_CASES[case]
    assert render(html) == expected_text


@settings(deadline=None, max_examples=300)
@given(st.lists(st.tuples(st.sampled_from(["", "/"]), st.sampled_from(TAGS))))
def test_arbitrary_tag_sequences_do_not_drop_or_duplicate_words(tags):
    html = "".join(f"<{closing}{tag}>w{n};" for n, (closing, tag) in enumerate(tags))
    assert sorted(map(int, re.findall(r"w(\d+);", render(html)))) == list(
        range(len(tags))
    )


@pytest.mark.parametrize(
    "opening",
    ["<div>", "<b>", "<ul><li>", "<table><td>", "<blockquote>", "<p>", "</p></i>"],
)
def test_deep_nesting_preserves_visible_text_with_bounded_output_size(opening):
    text = render(f"{opening}x " * 5000 + "<i hidden>y")
    assert text.count("x") == 5000 and "y" not in text and len(text) < 5000 * 50


@pytest.mark.parametrize(
    "rule",
    [".a.b{n}{{display:none}}", "{{", "}}", "/*", "a ", "[", ":not(", "display "],
)
def test_large_stylesheets_preserve_all_text(rule):
    stylesheet = "".join(rule.format(n=n) for n in range(20_000))
    assert (
        render(
            f"<style>{stylesheet}{{display:inline}}</style>"
            + "<i class=a>x</i>" * 20_000
        )
        == "x" * 20_000
    )


def test_extracts_text_for_every_input_row(spark):
    rows = [
        (1, "u", "<p>a"),
        (1, "u", "<p>a"),
        (None, None, "b"),
        (2, "u", None),
        (3, "u", ""),
        (4, "u", "<script>c"),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, rows, SCHEMAS["pages"]).coalesce(2)
    )
    assert_same_rows(
        extract_text(pages_df),
        [(1, "a"), (1, "a"), (None, "b"), (2, None), (3, ""), (4, "")],
    )
    assert extract_text(pages_df.limit(0)).isEmpty()
