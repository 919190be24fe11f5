"""The visible text of web pages, laid out as a browser would show it.

A page becomes a tree first, with the end tags that authors leave out. The tree is
then rendered: blocks on lines of their own, paragraphs apart, lists with
markers, and table cells in aligned columns.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from csvstitch.llm.storage import prepare
from csvstitch.llm.style_sheets import Styles, declarations, on_screen

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([A-Za-z][^\s/>]*)([^>]*)>|[^<]+|<""", re.S)
# What follows the last ">" of a page, where no tag ends; with the groups of TOKEN, all empty.
TAIL = re.compile(r"(?:<[!?].*|(?:[^<]|<(?![!?]))+)()()()()()()", re.S)
ATTRIBUTE = re.compile(r"""([^\s"'=<>/]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
NO_CONTENT = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
INVISIBLE = frozenset("script style title head template noscript iframe noembed noframes datalist audio video canvas object annotation annotation-xml".split())
BLOCKS = frozenset("address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table ul #stray".split())
# Start tags that may stand in a head; any other one, and any text, begins the body.
HEAD_PARTS = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
# Blocks with an empty line before and after them.
SPACED_BLOCKS = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 hr ol p pre table ul menu".split())
# A start tag ends these open elements, unless one of the second group lies in between.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table", "template", "noscript"}),
    "th": ({"td", "th"}, {"table", "template", "noscript"}),
    "tr": ({"tr"}, {"table", "template", "noscript"}),
    "table": ({"table"}, {"td", "th", "caption", "template", "noscript"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot", "caption", "colgroup"}, {"table", "template", "noscript"})),
    "option": ({"option"}, {"select"}),
}
# The elements that a part of a table may stand in.
SECTIONS = frozenset(("thead", "tbody", "tfoot"))
TABLE_PARTS = {
    **dict.fromkeys(("caption", "colgroup", *SECTIONS), {"table"}),
    "col": {"table", "colgroup"},
    "tr": {"table", *SECTIONS},
    **dict.fromkeys(("td", "th"), {"table", "tr", *SECTIONS}),
}
# Within drawings and formulas, these hold ordinary page content; the tags below them end a drawing that was left open.
PAGE_WITHIN = frozenset("foreignobject desc title mi mo mn ms mtext annotation-xml".split())
ENDS_DRAWING = frozenset("b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta nobr ol p pre ruby s small span strong strike sub sup table tt u ul var".split())
# Parts of a drawing that are not drawn where they stand.
UNDRAWN = frozenset("defs symbol desc metadata marker mask pattern clippath".split())
# Nested tables beyond this depth are laid out as plain blocks.
TABLE_DEPTH = 8


class Node:
    __slots__ = ("tag", "attributes", "children", "drawn", "styled")

    def __init__(self, tag: str, attributes: dict[str, str] | None = None, drawn: bool = False):
        """``drawn`` marks svg, math and the elements of their own kind."""
        self.tag, self.attributes, self.children, self.drawn = tag, attributes or {}, [], drawn
        self.styled: dict[str, tuple] = {}

    def style(self, name: str) -> str:
        """The value of ``display`` or ``visibility`` that the element or a style sheet gives, or nothing."""
        found = self.styled.get(name, ((), ""))
        if "style" in self.attributes:
            for order, (which, value, important) in enumerate(declarations(self.attributes["style"])):
                if which == name:
                    found = max(found, ((important, True, (), order), value))
        return found[1]


class Open(list):
    """The open elements from the root to the innermost, and how many there are of each tag."""

    def __init__(self, root: Node):
        super().__init__([root])
        self.tags = Counter([root.tag])

    def append(self, node: Node) -> None:
        super().append(node)
        self.tags[node.tag] += 1

    def pop(self) -> Node:
        node = super().pop()
        self.tags[node.tag] -= 1
        return node

    def __delitem__(self, which: slice) -> None:
        self.tags.subtract(node.tag for node in self[which])
        super().__delitem__(which)


def parse(html: str) -> Node:
    """The page as a tree of nodes and strings. Unclosed and stray tags are mended."""
    root = Node("html")
    open_, at, last_end, sheets = Open(root), 0, html.rfind(">"), []
    while at < len(html):
        token = (TOKEN if at <= last_end else TAIL).match(html, at)
        at = token.end()
        tag = (token[2] or token[5] or "").lower()
        closing, markup = token[1] or token[4], not tag and token[0].startswith(("<!", "<?"))
        if open_[-1].tag == "head" and not closing and not markup and tag not in HEAD_PARTS and token[0].strip():
            open_.pop()
        if not tag:
            if not markup:
                _add(open_, unescape(token[0]))
            continue
        if closing:
            _close(open_, {tag}, {"table"} - {tag} if tag != "body" else set())
            continue
        while tag in ENDS_DRAWING and _within_drawing(open_[-1]):
            open_.pop()
        drawn = tag in ("svg", "math") or _within_drawing(open_[-1])
        ends, scope = IMPLIED_ENDS.get(tag, (set(), set()))
        if tag in BLOCKS:
            _close(open_, {"p"}, {"td", "th", "li", "div", "table"})
        _close(open_, ends, scope)
        if tag in TABLE_PARTS:
            _back_to_table(open_, tag)
        node = Node(tag, {k.lower(): unescape(v.strip("\"'")) for k, v in ATTRIBUTE.findall(token[3] or token[6] or "")}, drawn)
        _add(open_, node)
        if drawn and (token[3] or token[6] or "").endswith("/"):
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}[^>]*>", re.I).search(html, at)
            inside = html[at : end.start() if end else len(html)]
            node.children.append(unescape(inside) if tag == "textarea" else inside)
            if tag == "style" and on_screen(node.attributes.get("media", "")):
                sheets.append(inside)
            at = end.end() if end else len(html)
        elif tag not in NO_CONTENT:
            open_.append(node)
    _apply(Styles(sheets), root)
    return root


def _apply(styles: Styles, root: Node) -> None:
    """Note at each element what the style sheets say about it."""
    if not styles.steps:
        return
    todo: list[Node | list[int]] = [root]
    while todo:
        node = todo.pop()
        if isinstance(node, list):
            styles.leave(node)
            continue
        node.styled, further = styles.enter(node.tag, node.attributes)
        todo.append(further)
        todo += [child for child in reversed(node.children) if isinstance(child, Node)]


def _within_drawing(node: Node) -> bool:
    """Whether a child of this node belongs to a drawing or formula, where ``<x/>`` is a whole element."""
    return node.drawn and node.tag not in PAGE_WITHIN


def _close(open_: Open, tags: set[str], scope: set[str]) -> None:
    """End the innermost open element of these tags, and all within it, unless the scope ends first."""
    if not any(open_.tags[tag] for tag in tags):
        return
    for k in range(len(open_) - 1, 0, -1):
        if open_[k].tag in tags:
            del open_[k:]
            return
        if open_[k].tag in scope:
            return


def _back_to_table(open_: Open, tag: str) -> None:
    """End what lies between a part of a table and its place there; a cell outside a row gets one."""
    if not open_.tags["table"]:
        return
    place = None
    for k in range(len(open_) - 1, 0, -1):
        if place is None and open_[k].tag in TABLE_PARTS[tag]:
            place = k
        if open_[k].tag == "table":
            del open_[place + 1 :]
            if (before := open_[k - 1].children[-2:-1]) and isinstance(before[0], Node) and before[0].tag == "#stray":
                before[0].tag = "div"
            if tag in ("td", "th") and open_[-1].tag != "tr":
                open_.append(Node("tr"))
                open_[-2].children.append(open_[-1])
            return
        if open_[k].tag in ("template", "noscript"):
            return


def _add(open_: list[Node], child: Node | str) -> None:
    """Put a child into the innermost open element. What a table cannot hold goes into a block before the table."""
    k = len(open_) - 1
    if isinstance(child, str) or child.tag not in TABLE_PARTS:
        while k and (open_[k].tag in SECTIONS or open_[k].tag in ("tr", "colgroup")):
            k -= 1
        if open_[k].tag == "table":
            # An open table is the last child of the element around it.
            siblings = open_[k - 1].children
            started = len(siblings) > 1 and isinstance(siblings[-2], Node) and siblings[-2].tag == "#stray"
            if not started and isinstance(child, str) and not child.strip():
                return
            if not started:
                siblings.insert(-1, Node("#stray"))
            siblings[-2].children.append(child)
            return
    open_[-1].children.append(child)


def removed(node: Node) -> bool:
    """Whether an element takes no part in the layout. Style sheets can show what is hidden by an attribute."""
    if node.tag in INVISIBLE or (node.tag == "input" and node.attributes.get("type", "").lower() == "hidden"):
        return True
    if display := node.style("display"):
        return display == "none"
    return "hidden" in node.attributes or (node.tag == "dialog" and "open" not in node.attributes)


class Page:
    """Collects lines of text; ``gap`` is the number of line ends due before the next word."""

    def __init__(self):
        self.parts: list[str] = []
        self.gap, self.space, self.indent = 0, False, ""

    def lines(self, n: int) -> None:
        self.gap, self.space = max(self.gap, n), False

    def put(self, text: str) -> None:
        if self.parts and self.gap:
            self.parts.append("\n" * self.gap)
        if self.gap or not self.parts:
            self.parts.append(self.indent)
        elif self.space:
            self.parts.append(" ")
        self.parts.append(text)
        self.gap, self.space = 0, False

    def flow(self, text: str) -> None:
        words = text.split()
        if words:
            self.space |= text[0].isspace()
            self.put(" ".join(words))
        self.space = bool(text) and text[-1].isspace() and not self.gap or self.space and not words

    def text(self) -> str:
        return "".join(self.parts)


def render(root: Node, depth: int = 0) -> str:
    """Lay out everything below ``root``, with an own stack, as pages can be nested very deeply."""
    page = Page()
    # Entries: a child to show, or a step to take once the children before it are done.
    todo: list = [(child, True, False) for child in reversed(root.children)]
    counters: list[int | None] = []
    while todo:
        item = todo.pop()
        if callable(item):
            item()
            continue
        node, visible, literal = item
        if isinstance(node, str):
            if visible and literal:
                for k, line in enumerate(node.split("\n")):
                    if k:
                        page.gap += 1
                    if line.strip():
                        page.put(line.rstrip())
            elif visible:
                page.flow(node)
            continue
        if removed(node):
            continue
        visibility = node.style("visibility")
        visible = visibility == "visible" or (visible and visibility not in ("hidden", "collapse"))
        tag, children = node.tag, node.children
        if tag == "details" and "open" not in node.attributes:
            children = [c for c in children if isinstance(c, Node) and c.tag == "summary"][:1]
        if node.drawn:
            if tag in UNDRAWN or node.attributes.get("display") == "none":
                continue
            visible = visible and node.attributes.get("visibility") != "hidden"
            if tag in ("svg", "g", "switch"):
                children = [c for c in children if isinstance(c, Node)]
            elif tag == "mfrac":
                children = [x for c in children if isinstance(c, Node) for x in (" ", c)]
            if tag in ("text", "mtd") or (tag == "tspan" and not node.attributes.keys().isdisjoint(("x", "y", "dy"))):
                page.space = True
        if tag == "br":
            page.gap, page.space = page.gap + 1, False
            continue
        if tag == "img" and visible and node.attributes.get("alt", "").strip():
            page.flow(node.attributes["alt"])
        if tag == "table" and visible and depth < TABLE_DEPTH:
            page.lines(2)
            for line in table_lines(node, depth):
                page.put(line)
                page.lines(1)
            page.lines(2)
            continue
        spacing = 1 if counters and tag in ("ul", "ol", "menu") else 2 if tag in SPACED_BLOCKS else 1 if tag in BLOCKS or tag in ("tr", "caption") else 0
        page.lines(spacing) if spacing else None
        steps = [lambda n=spacing: page.lines(n)] if spacing else []
        if tag in ("ul", "ol", "menu"):
            start = node.attributes.get("start", "1")
            counters.append((int(start) if re.fullmatch(r"-?[0-9]{1,9}", start) else 1) if tag == "ol" else None)
            steps.append(counters.pop)
        elif tag == "li" and visible:
            number = counters[-1] if counters else None
            page.indent, before = "  " * min(len(counters) - 1, 20), page.indent
            page.put("-" if number is None else f"{number}.")
            page.space = True
            if number is not None:
                counters[-1] += 1
            steps.append(lambda x=before: setattr(page, "indent", x))
            page_gap_free(page, node)
        elif tag in ("td", "th", "option"):
            page.space = True
        elif tag == "svg":
            steps.append(lambda: setattr(page, "space", True))
        todo += steps
        todo += [(child, visible, literal or tag == "pre") for child in reversed(children)]
    return page.text()


def page_gap_free(page: Page, item: Node) -> None:
    """Keep the first block of a list item on the line of its marker."""
    first = next((c for c in item.children if isinstance(c, Node) or c.strip()), None)
    if isinstance(first, Node) and first.tag in ("p", "div"):
        first.tag = "span"


def table_lines(table: Node, depth: int) -> list[str]:
    """The rows of a table, cells padded to the width of their column."""
    rows, lines, todo = [], [], list(reversed(table.children))
    while todo:
        node = todo.pop()
        if isinstance(node, str) or removed(node):
            continue
        if node.tag == "tr":
            cells = [c for c in node.children if isinstance(c, Node) and c.tag in ("td", "th") and not removed(c)]
            row = []
            for cell in cells:
                row.append(" ".join(render(cell, depth + 1).split()))
                span = cell.attributes.get("colspan", "1")
                row += [""] * (min(int(span), 100) - 1 if re.fullmatch("[0-9]{1,4}", span) else 0)
            rows.append(row)
        elif node.tag == "caption":
            lines.append(" ".join(render(node, depth + 1).split()))
        else:
            todo += reversed(node.children)
    widths: list[int] = []
    for row in rows:
        widths += [0] * (len(row) - len(widths))
        widths[: len(row)] = [max(w, len(cell)) for w, cell in zip(widths, row, strict=False)]
    # A very wide cell would pad all others in its column.
    lines += ["  ".join(cell.ljust(min(w, 40)) for cell, w in zip(row, widths, strict=False)).rstrip() for row in rows]
    return [line for line in lines if line.strip()]


@F.arrow_udf(T.StringType())
def visible_text(pages: pa.Array) -> pa.Array:
    return pa.array([None if html is None else render(parse(html)) for html in pages.to_pylist()], pa.string())


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``id_col`` and the visible ``text`` of each page, a row per input row; null stays null and empty stays empty."""
    prepare(pages.sparkSession)
    text: Column = visible_text(F.col(html_col))
    return pages.select(id_col, text.alias("text"))
