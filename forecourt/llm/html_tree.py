"""A lenient HTML parser that infers omitted tags, as browsers do."""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset({"td", "th"})
# Spaced blocks are surrounded by blank lines; other blocks only start a new line.
SPACED_BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | frozenset("blockquote dl figure hr listing p pre table xmp".split())
)
BLOCK_TAGS = SPACED_BLOCK_TAGS | frozenset(
    "address article aside center dd details dialog div dt fieldset figcaption footer form header hgroup legend li "
    "main nav search section summary".split()
)

_VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title xmp".split()
}
# These tags do not affect rendering: elements that belong in <head> are already invisible.
_IGNORED_TAGS = frozenset({"head", "colgroup"})
_FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
_RUBY_TAGS = ("rb", "rp", "rt")
# As in browsers, misnested tags are only repaired across a limited number of open elements.
_MAX_MISNESTING_DEPTH = 32
# A table containing this many levels of nested tables is treated as a layout table, not a data table.
_FRAME_LEVELS = 3
_ROW_GROUP_TAGS = frozenset({"thead", "tbody", "tfoot", "caption"})
_TABLE_PART_TAGS = _ROW_GROUP_TAGS | CELL_TAGS | {"tr"}
# Tags inside these elements cannot close elements outside them.
_SCOPE_BOUNDARY_TAGS = ("table", "td", "th", "caption", "template", "object")
_ANY_BLOCK = "block element"

_MARKUP_PATTERN = re.compile(
    r"""<(?:(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#\d{9,};?")


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    markup: str = ""
    children: list["Element | str"] = field(default_factory=list)
    parsed: dict[str, str] | None = None
    is_frame: bool = False

    def attributes(self) -> dict[str, str]:
        """Return attributes keyed by lowercase name, keeping the first of any duplicates."""
        if self.parsed is None:
            self.parsed = {
                name.lower(): "".join(value)
                for name, *value in reversed(_ATTRIBUTE_PATTERN.findall(self.markup))
            }
        return self.parsed


def parse(html: str) -> Element:
    """Parse any string into an element tree in linear time, dropping comments and declarations."""
    html = html.replace("\r\n", "\n").replace("\r", "\n").replace("\0", "")
    html = html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
    builder, position = _TreeBuilder(), 0
    while token := _MARKUP_PATTERN.search(html, position):
        builder.add_text(_decode_entities(html[position : token.start()]))
        position = token.end()
        tag = (token["tag"] or "").lower()
        if token["end"] and tag != "br":
            builder.end(tag)
        elif tag:
            is_open = builder.start(Element(tag, token["attributes"]))
            if is_open and tag in _RAW_TEXT_END_PATTERNS:
                content = html[
                    position : _RAW_TEXT_END_PATTERNS[tag]
                    .search(html, position)
                    .start()
                ]
                builder.add_text(
                    _decode_entities(content)
                    if tag in ("textarea", "title")
                    else content
                )
                position += len(content)
    builder.add_text(_decode_entities(html[position:]))
    return builder.finished()


def _decode_entities(text: str) -> str:
    return (
        unescape(_OVERSIZED_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


class _TreeBuilder:
    """Build a tree using a stack of open elements. Depths are indexed by tag to avoid scanning the stack."""

    def __init__(self):
        self.open = [Element("")]
        self._depths: dict[str, list[int]] = defaultdict(lambda: [0])
        self._shells = {"body": "", "html": ""}

    def finished(self) -> Element:
        """Return the root: the titles, then all content wrapped in <html> and <body>, wherever those tags appeared."""
        content = self.open[0].children
        titles = [
            child
            for child in content
            if isinstance(child, Element) and child.tag == "title"
        ]
        for tag, markup in self._shells.items():
            content = [Element(tag, markup, content)]
        return Element("", "", [*titles, *content])

    def add_text(self, text: str) -> None:
        if text:
            self.open[-1].children.append(text)

    def start(self, element: Element) -> bool:
        """Apply any implied end tags, add the element, and return whether it remains open."""
        tag = element.tag
        if tag in self._shells:
            self._shells[tag] = self._shells[tag] or element.markup
            return False
        if tag in _IGNORED_TAGS or (
            tag in _TABLE_PART_TAGS and not self._innermost(["table"])
        ):
            return False
        if tag in _TABLE_PART_TAGS:
            self._make_room_in_table(tag)
        elif tag in BLOCK_TAGS:
            self._close(["p"], [*_SCOPE_BOUNDARY_TAGS, "button"])
            if tag == "li":
                self._close(["li"], [*_SCOPE_BOUNDARY_TAGS, *LIST_TAGS])
            elif tag in ("dd", "dt"):
                self._close(["dd", "dt"], [*_SCOPE_BOUNDARY_TAGS, "dl"])
            elif tag in HEADING_TAGS and self.open[-1].tag in HEADING_TAGS:
                self._close(HEADING_TAGS, [])
            elif tag == "table":
                self._close(["table"], [*CELL_TAGS, "caption"])
        elif tag in ("a", "button", "option", "optgroup"):
            self._close([tag], [*_SCOPE_BOUNDARY_TAGS, _ANY_BLOCK])
        elif tag in _RUBY_TAGS:
            self._close(_RUBY_TAGS, [*_SCOPE_BOUNDARY_TAGS, "ruby"])

        self.open[-1].children.append(element)
        is_self_closing = element.markup.endswith("/") and (
            tag in ("svg", "math") or self._innermost(["svg", "math"])
        )
        if tag in _VOID_TAGS or is_self_closing:
            return False
        if tag == "table" and len(self._depths[tag]) > _FRAME_LEVELS:
            self.open[self._depths[tag][-_FRAME_LEVELS]].is_frame = True
        self._push(element)
        return True

    def end(self, tag: str) -> None:
        """Close the innermost matching element. Unmatched end tags close nothing; inline ones never close a block."""
        if tag == "template":
            self._close([tag], [])
        elif tag == "table" or tag in _TABLE_PART_TAGS:
            self._close([tag], ["table", "template"])
        elif tag in BLOCK_TAGS or tag in (
            "audio",
            "button",
            "canvas",
            "object",
            "select",
            "svg",
            "video",
        ):
            if (
                not self._close(
                    HEADING_TAGS if tag in HEADING_TAGS else [tag], _SCOPE_BOUNDARY_TAGS
                )
                and tag == "p"
            ):
                self.open[-1].children.append(Element("p"))
        elif (
            not self._close([tag], [*_SCOPE_BOUNDARY_TAGS, _ANY_BLOCK])
            and tag in _FORMATTING_TAGS
        ):
            self._untangle(self._innermost([tag]))

    def _push(self, element: Element) -> None:
        for key in _tag_index_keys(element.tag):
            self._depths[key].append(len(self.open))
        self.open.append(element)

    def _untangle(self, depth: int) -> None:
        """Close a misnested formatting element and reparent its open descendants.

        The descendants stay open, with their existing content wrapped in copies of the formatting element.
        """
        if (
            depth <= self._innermost(_SCOPE_BOUNDARY_TAGS)
            or len(self.open) - depth > _MAX_MISNESTING_DEPTH
        ):
            return
        misnested = self.open[depth:]
        self._close([misnested[0].tag], [])
        for parent in misnested[:-1]:
            parent.children.pop()
        for element in misnested[1:]:
            element.children = [
                Element(
                    misnested[0].tag,
                    misnested[0].markup,
                    element.children,
                    misnested[0].attributes(),
                )
            ]
            self.open[-1].children.append(element)
            self._push(element)

    def _make_room_in_table(self, tag: str) -> None:
        self._close([*CELL_TAGS, "caption"], ["table"])
        if tag not in CELL_TAGS:
            self._close(["tr"], ["table"])
        elif self._innermost(["tr"]) < self._innermost(["table"]):
            self.start(Element("tr"))
        if tag in _ROW_GROUP_TAGS:
            self._close(_ROW_GROUP_TAGS, ["table"])

    def _innermost(self, tags: Iterable[str]) -> int:
        return max([self._depths[tag][-1] for tag in tags], default=0)

    def _close(self, tags: Iterable[str], boundary_tags: Iterable[str]) -> bool:
        depth = self._innermost(tags)
        if not depth or depth < self._innermost(boundary_tags):
            return False
        while len(self.open) > depth:
            for key in _tag_index_keys(self.open.pop().tag):
                self._depths[key].pop()
        return True


def _tag_index_keys(tag: str) -> tuple[str, ...]:
    return (tag, _ANY_BLOCK) if tag in BLOCK_TAGS else (tag,)
