"""Visible text of HTML pages, laid out as a reader sees it.

A small tree builder closes elements that HTML lets authors leave open, drops
what is not shown, and a renderer writes the rest: one line per block, blank
lines around paragraphs, markers before list items, table cells in columns.
"""

from __future__ import annotations

import math
import operator
import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Quotes enclose a value only right behind an equals sign; elsewhere they are ordinary characters.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*'|[^\s"'>][^\s>]*+)?+)*+)>|<[!?/][^>]*+>""", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>][^\s>]*)))?""")
STYLE_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.S)
STYLE_TOKEN = re.compile(r""""[^"\n]*"|'[^'\n]*'|[{};]""")
MEDIA_FEATURE = re.compile(r"\(([^()]*)\)")
MEDIA_SIZE = re.compile(r"(min|max)-(?:device-)?(width|height)\s*:\s*([\d.]+)\s*(px|r?em)")
MEDIA_RANGE = re.compile(r"(?:([\d.]+)(px|r?em)\s*([<>]=?)\s*)?(width|height)(?:\s*([<>]=?)\s*([\d.]+)(px|r?em))?")
HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)

COMPARE = {"<": operator.lt, "<=": operator.le, ">": operator.gt, ">=": operator.ge}
# The screen that pages are read on: a desktop window.
SCREEN = {"width": 1280, "height": 800}
SCREEN_FEATURES = {"orientation:landscape", "hover", "hover:hover", "any-hover:hover", "pointer", "pointer:fine", "any-pointer:fine",
                   "color", "width", "height", "prefers-color-scheme:light", "prefers-reduced-motion:no-preference", "scripting:enabled"}

# Element names by their part in the layout.
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style title textarea noscript iframe noembed noframes xmp".split())
NOT_SHOWN = frozenset("head script style title template noscript iframe noembed noframes datalist audio video canvas object".split())
# What may stand in a page's head; anything else begins the body, with or without a tag.
HEAD = frozenset("base link meta title style script noscript template basefont bgsound noframes".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure".split())
BLOCKS = SPACED | frozenset("""menu address article aside body caption center dd details dialog div dt fieldset figcaption footer form
    header hgroup hr html legend li main nav option optgroup search section summary tr""".split())
# What a start tag closes first, and the elements that this doesn't reach out of.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr", "caption"}, {"table"}),
    "tbody": ({"tr", "caption", "thead", "tbody", "tfoot"}, {"table"}), "thead": ({"tr", "caption"}, {"table"}),
    "tfoot": ({"tr", "thead", "tbody"}, {"table"}), "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select"}), "body": ({"head"}, set()),
} | {name: ({"p"}, {"td", "th", "table", "button", "li"}) for name in BLOCKS - {"li", "dt", "dd", "tr", "option", "optgroup", "body", "html", "caption"}}


class Node:
    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: dict[str, str]) -> None:
        self.tag, self.attributes, self.children = tag, attributes, []


def _has_feature(feature: str) -> bool:
    """Whether the screen has a feature that a media query asks for."""
    pixels = lambda number, unit: float(number) * (1 if unit == "px" else 16) if number.count(".") < 2 and number != "." else math.nan
    if size := MEDIA_SIZE.fullmatch(feature):
        wanted = pixels(size[3], size[4])
        return SCREEN[size[2]] >= wanted if size[1] == "min" else SCREEN[size[2]] <= wanted
    if (span := MEDIA_RANGE.fullmatch(feature)) and (span[3] or span[5]):
        own = SCREEN[span[4]]
        return (not span[3] or COMPARE[span[3]](pixels(span[1], span[2]), own)) and (
            not span[5] or COMPARE[span[5]](own, pixels(span[6], span[7])))
    return re.sub(r"\s", "", feature) in SCREEN_FEATURES


def on_screen(media: str) -> bool:
    """Whether a list of media queries holds for an ordinary screen. Unknown features don't."""
    for query in media.lower().split(","):
        words = MEDIA_FEATURE.sub(" ", query).split()
        features = [_has_feature(feature.strip()) for feature in MEDIA_FEATURE.findall(query)]
        kinds = [word for word in words if word not in ("not", "only", "and", "or")]
        holds = all(kind in ("all", "screen") for kind in kinds) and (any(features) if "or" in words else all(features))
        if holds != ("not" in words):
            return True
    return False


def read_styles(css: str, hides: dict[str, dict[str, bool]]) -> None:
    """Note in ``hides`` which properties hide each simple selector on a screen; later rules replace earlier ones."""
    css, at = STYLE_COMMENT.sub(" ", css), 0
    # For each open block: whether it applies, and the selectors of its rule.
    blocks: list[tuple[bool, str]] = [(True, "")]
    for token in STYLE_TOKEN.finditer(css):
        if token[0] not in "{};":
            continue
        head, at = css[at:token.start()].strip(), token.end()
        applies, selectors = blocks[-1]
        if token[0] == "{":
            if head[:6].lower() == "@media":
                blocks.append((applies and on_screen(head[6:]), selectors))
            elif head.startswith("@"):
                blocks.append((applies, selectors))
            else:
                # A rule inside another is about descendants, which no simple selector names.
                blocks.append((applies and not selectors, head))
            continue
        name, _, value = head.lower().partition(":")
        name, value = name.strip(), value.replace("!important", "").strip()
        if applies and selectors and name in ("display", "visibility"):
            for selector in selectors.lower().split(","):
                hides.setdefault(selector.strip(), {})[name] = value in ("none", "hidden")
        if token[0] == "}" and len(blocks) > 1:
            blocks.pop()


def build_tree(html: str) -> tuple[Node, set[str]]:
    """The page's elements and texts, and the simple selectors its style sheets hide."""
    root = Node("html", {})
    open_, hides, at = [root], {}, 0
    while match := TOKEN.search(html, at):
        if match.start() > at:
            _add_text(open_, html[at:match.start()])
        at = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if match[1]:
            _close(open_, {tag}, {"table"} - {tag} if tag not in BLOCKS else {"td", "th"} - {tag})
            continue
        if tag in CLOSES:
            _close(open_, *CLOSES[tag])
        if open_[-1].tag == "head" and tag not in HEAD:
            open_.pop()
        node = Node(tag, {m[1].lower(): unescape(m[2] or m[3] or m[4] or "") for m in ATTRIBUTE.finditer(match[3])})
        open_[-1].children.append(node)
        if tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            inside = html[at:end.start() if end else len(html)]
            at = end.end() if end else len(html)
            if tag == "style":
                if on_screen(node.attributes.get("media") or "all"):
                    read_styles(inside + "}", hides)
            node.children.append(unescape(inside))
        elif tag not in EMPTY:
            open_.append(node)
    if at < len(html):
        _add_text(open_, html[at:])
    return root, {selector for selector, by in hides.items() if any(by.values())}


def _add_text(open_: list[Node], text: str) -> None:
    if open_[-1].tag == "head" and not text.isspace():
        open_.pop()
    open_[-1].children.append(unescape(text))


def _close(open_: list[Node], tags: set[str], within: set[str]) -> None:
    """Close the innermost open element named in ``tags`` and all inside it, unless one of ``within`` lies between."""
    for place in range(len(open_) - 1, 0, -1):
        if open_[place].tag in tags:
            del open_[place:]
            # A section of a table closes over its rows.
            if not tags & {"tbody", "thead", "tfoot"}:
                return
        elif open_[place].tag in within:
            return


def shown(node: Node, hidden: set[str]) -> bool:
    attributes = node.attributes
    if node.tag in NOT_SHOWN or "hidden" in attributes or HIDING_STYLE.search(attributes.get("style", "")):
        return False
    if node.tag == "dialog" and "open" not in attributes:
        return False
    return not hidden or hidden.isdisjoint(
        {node.tag, "#" + attributes.get("id", "").lower(), *("." + name.lower() for name in attributes.get("class", "").split())})


class Box:
    """Text of the page or of one table cell, with white space as browsers treat it."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks, self.space, self.indent, self.marker = 0, False, 0, ""

    def separate(self, lines: int) -> None:
        self.breaks, self.space = max(self.breaks, lines), False

    def _start(self) -> None:
        if self.parts:
            self.parts.append("\n" * self.breaks)
        if self.breaks or not self.parts:
            self.parts.append(" " * (self.indent - len(self.marker)) + self.marker)
            self.marker = ""
        self.breaks = 0

    def write(self, text: str) -> None:
        words = text.split()
        if not words:
            self.space |= bool(text)
            return
        if self.breaks or not self.parts:
            self._start()
        elif self.space or text[0].isspace():
            self.parts.append(" ")
        self.parts.append(" ".join(words))
        self.space = text[-1].isspace()

    def keep(self, text: str) -> None:
        """Write lines as they are."""
        for number, line in enumerate(text.split("\n")):
            if number:
                self.breaks += 1
            if line:
                if self.breaks or not self.parts:
                    self._start()
                self.parts.append(line)

    def text(self) -> str:
        return "".join(self.parts)


def aligned(rows: list[list[tuple[str, int, int]]]) -> str:
    """Rows of ``(text, columns spanned, rows spanned)`` with each column as wide as its widest cell."""
    widths: dict[int, int] = {}
    # Columns that cells of earlier rows reach down into, and for how many more rows.
    taken: dict[int, int] = {}
    starts = []
    for row in rows:
        place, begun, own = 0, {}, []
        for text, span, down in row:
            while place in taken:
                place += 1
            own.append(place)
            if span == 1:
                widths[place] = max(widths.get(place, 0), *map(len, text.split("\n")))
            if down > 1:
                begun |= dict.fromkeys(range(place, place + span), down - 1)
            place += span
        starts.append(own)
        taken = {column: left - 1 for column, left in taken.items() if left > 1} | begun
    lines = []
    for row, own in zip(rows, starts):
        cells = [text.split("\n") for text, _, _ in row]
        for number in range(max(map(len, cells), default=0)):
            line, place = "", 0
            for cell, start, (_, span, _) in zip(cells, own, row):
                line += " " * sum(widths.get(k, 0) + 2 for k in range(place, start))
                width = sum(widths.get(k, 0) for k in range(start, start + span)) + 2 * (span - 1)
                line += (cell[number] if number < len(cell) else "").ljust(width) + "  "
                place = start + span
            lines.append(line.rstrip())
    return "\n".join(lines)


def spanned(cell: Node, name: str, most: int) -> int:
    """How many columns or rows a table cell covers."""
    number = cell.attributes.get(name, "")
    return min(max(int(number), 1), most) if number.isdecimal() else 1


def visible_text(html: str | None) -> str:
    """The text a reader of the page sees; empty for null."""
    root, hidden = build_tree(html or "")
    boxes, tables, lists, kept = [Box()], [], [], 0
    work: list[tuple[Node | str, bool]] = [(root, True)]
    while work:
        node, entering = work.pop()
        box = boxes[-1]
        if isinstance(node, str):
            box.keep(node) if kept else box.write(node)
            continue
        tag = node.tag
        if entering and (not shown(node, hidden)):
            continue
        if tag == "br":
            box.breaks, box.space = box.breaks + 1, False
            continue
        if not entering and tag in ("ul", "ol", "menu"):
            box.indent -= 3 if lists.pop() is not None else 2
        if tag in BLOCKS:
            box.separate(2 if tag in SPACED and not lists and not tables else 1)
        if entering:
            work.append((node, False))
            children = node.children
            if tag == "details" and "open" not in node.attributes:
                children = [child for child in children if isinstance(child, Node) and child.tag == "summary"]
            work += [(child, True) for child in reversed(children)]
            if tag in ("ul", "ol", "menu"):
                lists.append(0 if tag == "ol" else None)
                box.indent += 3 if tag == "ol" else 2
            elif tag == "li":
                if lists and lists[-1] is not None:
                    lists[-1] += 1
                box.marker = f"{lists[-1]}. " if lists and lists[-1] is not None else "- "
            elif tag == "pre":
                kept += 1
            elif tag == "table":
                tables.append([])
            elif tag == "tr" and tables:
                tables[-1].append([])
            elif tag in ("td", "th") and tables:
                boxes.append(Box())
        elif tag == "li":
            box.marker = ""
        elif tag == "pre":
            kept -= 1
        elif tag in ("td", "th") and tables:
            if not tables[-1]:
                tables[-1].append([])
            tables[-1][-1].append((boxes.pop().text(), spanned(node, "colspan", 1000), spanned(node, "rowspan", 65534)))
        elif tag == "table":
            box.keep(aligned(tables.pop()))
            box.separate(2 if not lists and not tables else 1)
    return boxes[0].text()


@F.pandas_udf(StringType())
def _visible(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in pages:
        yield batch.map(visible_text, na_action=None)


def page_text(html: Column) -> Column:
    """Visible text of a column of HTML pages. Null and empty pages give an empty text, other input what can be read."""
    return _visible(html.cast("string"))
