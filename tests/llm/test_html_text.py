import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.html_layout import render
from forecourt.llm.html_text import extract_text
from forecourt.llm.html_tree import parse
from tests.llm.corpus import CLASHING_COLUMNS, sort_rows, with_clashing_columns

LAYOUT_CASES = {
    "<h1>Title</h1><p>one\n  <b>bo</b>ld <p>two<br>three<div>four</div><div>five": (
        "Title\n\none bold\n\ntwo\nthree\n\nfour\nfive"
    ),
    "<div>a<br></div><div>b<br><br>c</div>": "a\nb\n\nc",
    "<ul><li>one<li>two<br>more<ol start=9><li>nine<li>ten<li value='3'>three</ol><li>last</ul>after": (
        "* one\n* two\n  more\n  9. nine\n  10. ten\n  3. three\n* last\n\nafter"
    ),
    "<dl><dt>term<dd>meaning<dt>other</dl><blockquote>quoted</blockquote>": "term\n  meaning\nother\n\n  quoted",
    "<pre>\n  keep   this\n\n<b>and</b> this</pre>not   this": "  keep   this\n\nand this\n\nnot this",
    "<table><caption>Cars<tr><th>model<th>n<tr><td>轿车<td>12<tr><td><td>7</table>": "Cars\nmodel  n\n轿车   12\n       7",
    "<table><td rowspan=2>a<td colspan=2>wide cell<tr><td>b<td>c<br>d</table>": "a  wide cell\n   b  c\n      d",
    "<table><tr><td>out<td><table><tr><td>x<td>y<tr><td>zz<td>w</table></table>": "out  x   y\n     zz  w",
    "<table>stray<tr hidden><td>no<tr><td>yes</table>": "stray\nyes",
    "<head><title>t</title><style>p{}</style><script>x='</p><p>no'</script></head><!-- <p>no -->yes": "yes",
    "<p hidden>no<p style='color:red; DISPLAY: none'>no<p>yes<template><p>no</template><noscript>no</noscript>": "yes",
    "<div style='visibility:hidden'>no <b style='visibility:visible'>yes</b></div><dialog>no</dialog>": "yes",
    "<span style='display:block'>a</span><div style='display:inline'>b</div>c": "a\nbc",
    "<a title='1 > 0' href=x/>link</a> 1 < 2 &amp; &lt;p&gt;&nbsp;&#x41;&copy;": "link 1 < 2 & <p> A©",
    "<svg><title/><path/></svg>seen<b><p>one</b> two</p></i></div><td>end": "seen\n\none two\n\nend",
    "<ruby>a<rp>(<rt>b<rp>)</ruby>": "ab",
    "<a hidden><p>x</a><p>rest of page": "rest of page",
    "<b hidden><div>no<p>no</b>yes</div>too": "yes\n\ntoo",
    "before<body style='display:none'>after": "",
    "<details>no<summary>shut</summary><p>no</details><details open><summary>open</summary>yes": "shut\nopen\nyes",
    "text<!-- never closed": "text",
    "text<a href='never closed": "text",
}
TAGS = "p div b li ul ol table tr td th tbody caption pre br h1 dd span a select option button".split()


@pytest.mark.parametrize(("html", "text"), LAYOUT_CASES.items())
def test_layout(html, text):
    assert render(parse(html)) == text


@settings(max_examples=500)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["<{}>", "</{}>", "<{} style='display:inline'>"]),
            st.sampled_from(TAGS),
        )
    )
)
def test_arbitrary_visible_tags_render_each_word_once(tags):
    html = "".join(
        f"{template.format(tag)} w{index} "
        for index, (template, tag) in enumerate(tags)
    )
    rendered_words = [
        word for word in render(parse(html)).split() if word.startswith("w")
    ]
    assert sorted(rendered_words) == sorted(f"w{index}" for index in range(len(tags)))


@pytest.mark.parametrize(
    "unit",
    [
        "<div>",
        "<b>",
        "<ul><li>",
        "<table><td>",
        "</p>",
        "<a b='c'>",
        "&#" + "9" * 20 + ";",
    ],
)
def test_renders_deeply_nested_and_long_pages(unit):
    assert render(parse(unit * 20_000 + "end")).endswith("end")


@pytest.mark.parametrize("cell", ["x" * 200, "word " * 40])
def test_long_cell_preserves_column_alignment(cell):
    lines = render(
        parse(f"<table><tr><td>{cell}<td>A<tr><td>short<td>B</table>")
    ).split("\n")
    assert (
        lines[0].index("A")
        == lines[-1].index("B")
        > max(map(len, lines[1:-1]), default=0)
    )
    assert sorted(" ".join(lines).split()) == sorted([*cell.split(), "short", "A", "B"])


@pytest.mark.parametrize(
    ("across", "down"),
    [
        ("<td>x", "<br>x"),
        ("<td rowspan=99999>x", "<tr><td>x"),
        ("<td>x", "<tr><td colspan=99999><td>x"),
        ("<td>x<td><table>", "<td>x<tr>"),
    ],
)
def test_wide_and_nested_tables_preserve_text_with_bounded_output_size(across, down):
    html = "<table>" + across * 5000 + down * 5000
    text = render(parse(html))
    assert text.count("x") == 10_000 and len(text) < len(html)


def test_handles_edge_case_rows(spark):
    page = "<title> A &amp;\n B </title><title>second</title><p>body"
    pages_df = spark.createDataFrame(
        [(1, None), (2, ""), (None, page), (None, page)], "page_id long, html string"
    )
    assert sort_rows(extract_text(with_clashing_columns(pages_df))) == [
        (1, *CLASHING_COLUMNS, None, ""),
        (2, *CLASHING_COLUMNS, None, ""),
        (None, *CLASHING_COLUMNS, "A & B", "body"),
        (None, *CLASHING_COLUMNS, "A & B", "body"),
    ]
    assert extract_text(pages_df.limit(0)).count() == 0
