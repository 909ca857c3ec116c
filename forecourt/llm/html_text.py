"""Extract the visible text of web pages, preserving its layout.

Paragraphs and headings are separated by blank lines, list items get markers and indents, preformatted
text keeps its spacing, and table cells are aligned in columns. Boilerplate such as menus and footers is
retained; use `line_dedup` to remove lines shared by many pages. Scripts, styles, templates, comments
and content hidden by an attribute or inline style are dropped. Stylesheets are not evaluated.
Rendering is a per-row operation and needs no shuffle.

Layout never drops text, and output size is linear in page size. To guarantee this, indents are capped at
80 columns, and a table's cells are stacked vertically if it contains three more levels of nested tables
or if alignment would need more than 64 padding spaces per character.

Edge cases: a null or empty page yields empty text and a null title. Malformed markup is repaired, never
rejected. Pages are not truncated, regardless of length or nesting depth. If there are multiple titles,
the first is used. Every row produces a result, including duplicates and rows with a null id. Empty input
produces empty output. Other columns pass through; existing `title` and `text` columns are overwritten.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.frames import repartition_if_small, text_or_empty
from forecourt.llm.html_layout import collapse_whitespace, render
from forecourt.llm.html_tree import Element, parse


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace the `html` column with the extracted `title` and `text`."""

    @F.arrow_udf("title string, text string")
    def extract_title_and_text(html_batch: pa.Array) -> pa.Array:
        trees = (parse(html.as_py()) for html in html_batch)
        result_type = pa.struct([("title", pa.string()), ("text", pa.string())])
        return pa.array(
            [(_extract_title(tree), render(tree)) for tree in trees], result_type
        )

    extracted = repartition_if_small(pages).select(
        F.struct("*").alias("row"),
        extract_title_and_text(text_or_empty("html")).alias("page"),
    )
    row = (
        F.col("row")
        .withField("title", F.col("page.title"))
        .withField("text", F.col("page.text"))
    )
    return extracted.select(row.dropFields("html").alias("row")).select("row.*")


def _extract_title(root: Element) -> str | None:
    titles = (
        child
        for child in root.children
        if isinstance(child, Element) and child.tag == "title"
    )
    return next(
        (collapse_whitespace("".join(title.children)).strip(" ") for title in titles),
        None,
    )
