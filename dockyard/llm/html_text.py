"""Visible text of HTML pages, laid out as a browser would show it.

A tree builder closes the elements whose end tags HTML lets authors leave out,
and a renderer walks the tree: hidden elements are skipped, blocks stand on
lines of their own, lists carry markers, and table cells line up in columns.
All visible text is kept, menus and footers included.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Set
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from dockyard.llm.common import table

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
#: Elements that never show text.
HIDDEN = frozenset("head script style template noscript iframe noembed noframes object audio video canvas datalist "
                   "title".split())
#: Elements of drawings and formulas that describe or define things and are not displayed.
UNDRAWN = {"svg": frozenset("title desc defs metadata symbol clippath mask marker pattern".split()),
           "math": frozenset("annotation annotation-xml mphantom".split())}
#: HTML elements that end a drawing or formula left open before them.
_ENDS_DRAWING = frozenset("b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li "
                          "listing menu meta nobr ol p pre ruby s small span strong strike sub sup table tt u ul var".split())
#: Parts of a formula that may hold HTML.
_FORMULA_TEXT = frozenset("mi mo mn ms mtext annotation-xml".split())
#: Elements that start and end lines.
BLOCK = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure "
                  "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre "
                  "search section summary table ul tr caption".split())
#: Blocks with an empty line before and after.
SPACED = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul menu".split())
#: An opening tag closes these elements if they are open, up to the listed limits.
_CELLS, _ROWS = frozenset(("td", "th")), frozenset(("thead", "tbody", "tfoot"))
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}), "optgroup": ({"option", "optgroup"}, {"select"}),
    "td": (_CELLS, {"table", "tr"}), "th": (_CELLS, {"table", "tr"}), "tr": ({"tr"}, {"table"}),
    **{t: (_ROWS | {"caption", "colgroup"}, {"table"}) for t in _ROWS}, "body": ({"head"}, {"html"}),
}
#: A paragraph ends where one of these begins.
_ENDS_PARAGRAPH = BLOCK - {"body", "html", "dd", "dt", "li", "option", "optgroup", "caption", "tr", "legend", "summary"}
#: Scopes that an end tag or a paragraph's implied end does not cross.
_SCOPE = frozenset(("table", "td", "th", "caption", "button", "object", "template"))

#: End tags that cross scopes.
_CROSSES_SCOPES = _ROWS | {"table", "tr", "body", "html"}
_PARAGRAPH = frozenset("p")

#: Elements that hold rows or cells and no text of their own.
_TABLE_PARTS = _ROWS | {"table", "tr"}

#: Tables nested deeper than this are plain blocks.
ALIGNED_DEPTH = 20

#: Quotes enclose a value only after "="; elsewhere in a tag they are ordinary characters.
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*(?:\"[^\"]*\"|'[^']*'|[^\s>\"'][^\s>]*)?)*+)>|<[!?/][^>]*>", re.S)
#: All that can follow the last ">" of a page.
_OPEN_COMMENT = re.compile(r"<!--()().*", re.S)
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")
_CONCEALED = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
_SPACE = re.compile(r"[ \t\n\r\f]+")


class Node:
    #: ``inside`` tells what the content belongs to: "svg", whose own text does
    #: not show, "text" within it, "math", or "" for HTML.
    __slots__ = ("tag", "attributes", "children", "inside", "undrawn")

    def __init__(self, tag: str, attributes: dict[str, str], around: str = ""):
        self.tag, self.attributes, self.children = tag, attributes, []
        self.undrawn = tag in UNDRAWN.get(around, ())
        self.inside = tag if tag in UNDRAWN else around
        if around == "svg" and tag in ("text", "foreignobject"):
            self.inside = "text" if tag == "text" else ""

    @property
    def hidden(self) -> bool:
        a = self.attributes
        # KaTeX's style sheet hides this copy of a formula; the copy beside it shows.
        return (self.tag in HIDDEN or self.undrawn or "hidden" in a or self.tag == "input"
                or bool(a) and (bool(_CONCEALED.search(a.get("style", ""))) or "katex-mathml" in a.get("class", "").split()))


def _attributes(text: str) -> dict[str, str]:
    if not text or text.isspace():
        return {}
    return {k.lower(): unescape(v.strip("\"'")) for k, v in _ATTRIBUTE.findall(text)}


class _Open:
    """The open elements, outermost first, and where those of each tag stand."""

    def __init__(self, root: Node):
        self.nodes = [root]
        self.places: dict[str, list[int]] = {}

    def push(self, node: Node) -> None:
        self.places.setdefault(node.tag, []).append(len(self.nodes))
        self.nodes.append(node)

    def cut(self, place: int) -> None:
        """Ends the element at ``place`` and all within it."""
        while len(self.nodes) > place:
            self.places[self.nodes.pop().tag].pop()

    def last(self, tags: Iterable[str]) -> int:
        """Place of the innermost element of ``tags``, or 0."""
        return max((self.places[t][-1] for t in tags if self.places.get(t)), default=0)

    def close(self, tags: Set[str], limits: Set[str]) -> None:
        """Ends the outermost element of ``tags`` within the nearest limit."""
        limit = self.last(limits - tags)
        found = [places[i] for t in tags if (places := self.places.get(t)) and (i := bisect_right(places, limit)) < len(places)]
        if found:
            self.cut(min(found))

    def back_to_table(self, tag: str) -> None:
        """Ends misplaced elements between a table and its next part, and opens the row that a cell lacks."""
        part = self.last(_TABLE_PARTS)
        if part > self.last(_SCOPE - _TABLE_PARTS):
            self.cut(part + 1)
            if tag in _CELLS and self.nodes[part].tag != "tr":
                row = Node("tr", {})
                self.nodes[part].children.append(row)
                self.push(row)


def parse(html: str) -> Node:
    """The page's elements as a tree; unknown and misplaced tags never fail."""
    root = Node("", {})
    opened, at, n = _Open(root), 0, len(html)
    stack, last_end = opened.nodes, html.rfind(">")
    while at < n:
        found = (_TOKEN if at <= last_end else _OPEN_COMMENT).search(html, at)
        end = found.start() if found else n
        if end > at and stack[-1].inside != "svg":
            stack[-1].children.append(unescape(html[at:end]))
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            place = opened.last((tag,))
            if place and (tag in _CROSSES_SCOPES or place >= opened.last(_SCOPE)):
                opened.cut(place)
            continue
        if stack[-1].inside and tag in _ENDS_DRAWING and stack[-1].tag not in _FORMULA_TEXT:
            while stack[-1].inside:
                opened.cut(len(stack) - 1)
        closes, limits = IMPLIED_END.get(tag, ((), ()))
        if tag in _ENDS_PARAGRAPH:
            opened.close(_PARAGRAPH, _SCOPE)
        if tag == "tr":
            opened.close(_CELLS, {"table"})
        elif tag in _ROWS:
            opened.close(_CELLS | {"tr"}, {"table"})
        if closes:
            opened.close(closes, limits)
        if tag in _CELLS or tag in _ROWS or tag == "tr":
            opened.back_to_table(tag)
        node = Node(tag, _attributes(found[3]), stack[-1].inside)
        stack[-1].children.append(node)
        if found[3].endswith("/") and (stack[-1].inside or node.inside):
            continue
        if tag in RAW:
            close = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            text = html[at:close.start() if close else n]
            node.children.append(unescape(text) if tag in ("textarea", "title") else text)
            at = close.end() if close else n
        elif tag not in VOID and not (tag == "form" and stack[-1].tag in _TABLE_PARTS):
            opened.push(node)
    return root


class _Lines:
    """Text in lines: white space collapses, blocks break, gaps never double."""

    def __init__(self):
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = False

    def text(self, text: str) -> None:
        text = _SPACE.sub(" ", text)
        if not self.line or self.line[-1].endswith(" "):
            text = text.removeprefix(" ")
        if text:
            self.line.append(text)

    def end(self, spaced: bool = False) -> None:
        line = "".join(self.line).rstrip(" ")
        if line:
            self.put([line])
        self.line = []
        self.gap |= spaced

    def put(self, lines: list[str]) -> None:
        if self.gap and self.lines and self.lines[-1]:
            self.lines.append("")
        self.gap = False
        self.lines += lines


def _cells(node: Node) -> Iterator[list[Node]]:
    """Visible rows of a table, without those of tables inside it."""
    for child in node.children:
        if isinstance(child, Node) and not child.hidden:
            if child.tag == "tr":
                yield [c for c in child.children if isinstance(c, Node) and c.tag in _CELLS and not c.hidden]
            elif child.tag in _ROWS:
                yield from _cells(child)


def _loose(node: Node) -> Iterator[Node | str]:
    """Visible content of a table, its row groups and rows that stands in no cell."""
    for child in node.children:
        if isinstance(child, str):
            if child.strip():
                yield child
        elif not child.hidden:
            if child.tag in _TABLE_PARTS and child.tag != "table":
                yield from _loose(child)
            elif child.tag not in _CELLS and child.tag != "colgroup":
                yield child


def _table(node: Node, depth: int) -> list[str]:
    """Cells padded to the widest of their column; a cell with several lines takes several."""
    rows = [[render(c, depth + 1) for c in row] for row in _cells(node)]
    widths: dict[int, int] = {}
    for row in rows:
        for i, cell in enumerate(row):
            widths[i] = max(widths.get(i, 0), *map(len, cell or [""]))
    return [" | ".join((cell[k] if k < len(cell) else "").ljust(widths[i]) for i, cell in enumerate(row)).rstrip(" ")
            for row in rows for k in range(max(map(len, row), default=0))]


def render(root: Node, depth: int = 0) -> list[str]:
    """Lines of the visible text below a node, which lies in ``depth`` tables."""
    out = _Lines()
    work: list[tuple[object, bool]] = [(c, True) for c in reversed(root.children)]
    numbers: list[int | None] = []
    while work:
        node, opening = work.pop()
        if isinstance(node, str):
            out.text(node)
            continue
        tag = node.tag
        if not opening:
            if tag in ("ul", "ol", "menu"):
                numbers.pop()
            out.end(tag in SPACED and not (numbers and tag in ("ul", "ol", "menu")))
            continue
        if node.hidden:
            continue
        if tag == "br":
            out.end()
        elif tag == "img":
            out.text(node.attributes.get("alt", ""))
        elif tag == "pre":
            out.end(True)
            text = "".join(_strings(node)).removeprefix("\n").rstrip("\n ")
            out.put(text.split("\n") if text else [])
            out.gap = True
        elif tag == "table" and depth < ALIGNED_DEPTH:
            out.end(True)
            for child in _loose(node):
                holder = Node("", {})
                holder.children = [child]
                out.put(render(holder, depth + 1))
            out.put(_table(node, depth))
            out.gap = True
        else:
            if tag in BLOCK:
                out.end(tag in SPACED and not (numbers and tag in ("ul", "ol", "menu")))
                if tag == "li":
                    if numbers and numbers[-1] is not None:
                        numbers[-1] += 1
                    mark = f"{numbers[-1]}." if numbers and numbers[-1] is not None else "-"
                    out.line = ["  " * (len(numbers) - 1) + mark + " "]
                elif tag in ("ul", "menu"):
                    numbers.append(None)
                elif tag == "ol":
                    start = node.attributes.get("start", "1")
                    numbers.append(int(start) - 1 if re.fullmatch(r"-?[0-9]{1,9}", start) else 0)
                work.append((node, False))
            elif tag in _CELLS:
                out.text(" ")
            elif tag == "text" and node.inside == "text":
                out.text(" ")
                work.append((" ", True))
            work += [(c, True) for c in reversed(node.children)]
    out.end()
    return out.lines


def _strings(node: Node) -> Iterator[str]:
    work = [node]
    while work:
        item = work.pop()
        if isinstance(item, str):
            yield item
        elif item is node or not item.hidden:
            if item.tag == "br":
                yield "\n"
            work += reversed(item.children)


def visible_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text of ``pages`` (page_id, url, html). A null page has
    null text; one that shows nothing has an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if h is None else "\n".join(render(parse(h))) for h in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {id_type}, url string, text string")


def text_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All visible text of every page."""
    return visible_text(table(spark, tables_dir, "pages"))
