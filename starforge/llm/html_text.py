"""Visible text of HTML pages, laid out as a reader sees it.

A tree builder closes the elements that HTML lets authors leave open, visibility rules drop what a
browser doesn't show, and a renderer puts blocks on lines of their own, marks list items and sets
table cells in columns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import zip_longest
from operator import eq, ge, gt, le, lt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.wordhash import slices

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol optgroup option p pre search section summary
table tbody text textarea tfoot thead tr ul caption""".split())
#: Blocks with an empty line before and after them.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure".split())
HIDDEN = frozenset("head title script style template noscript iframe object audio video canvas datalist".split())
#: Drawings and formulas, with the elements in them that are not drawn; their elements may close themselves.
FOREIGN = {"svg": frozenset("title desc metadata defs symbol".split()), "math": frozenset(["annotation", "annotation-xml"])}
UNDRAWN = frozenset().union(*FOREIGN.values())
#: Elements that may stand in a head; any other ends it, as its end tag and the body's tag may be left out.
IN_HEAD = frozenset("title meta link base style script noscript noframes template".split())
#: An opening tag closes the open element on the left side, unless one on the right lies between them.
_ITEMS, _CELLS = ({"ul", "ol", "menu"}, {"table"})
CLOSED_BY = {
    "li": ({"li"}, _ITEMS), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption"}, _CELLS), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr", "caption"}, _CELLS), "thead": ({"caption", "tr"}, _CELLS),
    "tfoot": ({"thead", "tbody", "tr"}, _CELLS), "body": ({"head"}, set()), "option": ({"option"}, {"select"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
}
#: Elements that end an open paragraph when they begin.
ENDS_PARAGRAPH = BLOCKS - {"html", "body", "li", "dt", "dd", "tr", "tbody", "thead", "tfoot", "caption", "option",
                           "optgroup", "legend", "summary", "text", "textarea"}
#: As browsers do, elements nested deeper than this become siblings.
DEPTH = 200
_SPACE = re.compile(r"[ \t\n\r\f]+")
#: Values of the style properties that take an element off the page.
INVISIBLE = {"display": ("none",), "visibility": ("hidden", "collapse")}
_CSS_IGNORED = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.S)
_CSS_MARK = re.compile(r"""[{};]|"(?:[^"\\\n]|\\.)*+"?|'(?:[^'\\\n]|\\.)*+'?""", re.S)
_CSS_NAME = r"(?:[\w-]|\\[^\w\s])+"
_SELECTOR = re.compile(rf"(?:{_CSS_NAME})?(?:[.#]{_CSS_NAME})*+")
#: What media queries find on a desktop screen: sizes in pixels, and the values of other features.
SCREEN_SIZES = {"width": 1280, "height": 800, "device-width": 1280, "device-height": 800, "aspect-ratio": 1.6,
                "device-aspect-ratio": 1.6, "resolution": 1, "device-pixel-ratio": 1, "color": 8, "monochrome": 0}
SCREEN_FEATURES = {"orientation": "landscape", "hover": "hover", "any-hover": "hover", "pointer": "fine",
                   "any-pointer": "fine", "scripting": "enabled", "update": "fast", "display-mode": "browser",
                   "prefers-color-scheme": "light", "prefers-reduced-motion": "no-preference",
                   "prefers-contrast": "no-preference", "forced-colors": "none"}
_UNITS = {"": 1, "px": 1, "em": 16, "rem": 16, "pt": 4 / 3, "in": 96, "cm": 96 / 2.54, "mm": 9.6 / 2.54,
          "x": 1, "dppx": 1, "dpi": 1 / 96, "dpcm": 2.54 / 96}
_COMPARE = {"<": lt, "<=": le, ">": gt, ">=": ge, "=": eq}


class Element:
    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: dict[str, str]):
        self.tag, self.attributes, self.children = tag, attributes, []


class TreeBuilder(HTMLParser):
    """Builds elements from tags, with implied end tags; stray end tags are ignored."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html", {})
        self.open = [self.root]
        self.styles: list[str] = []

    def _close(self, tags: set[str], barriers: set[str]) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag in barriers:
                return
            if self.open[k].tag in tags:
                # Go on, as a row closes an open cell and the row around it.
                del self.open[k:]

    def _foreign(self) -> str | None:
        """The drawing or formula that the next element stands in."""
        for e in reversed(self.open):
            if e.tag in FOREIGN or e.tag == "foreignobject":
                return e.tag if e.tag in FOREIGN else None
        return None

    def handle_starttag(self, tag, attrs, closed=False):
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self.open.pop()
        if tag in ENDS_PARAGRAPH:
            self._close({"p"}, {"table", "td", "th", "button", "object"})
        if tag in CLOSED_BY:
            self._close(*CLOSED_BY[tag])
        element = Element(tag, {k: v or "" for k, v in attrs})
        if tag in UNDRAWN and tag in FOREIGN.get(self._foreign(), ()):
            element.attributes["hidden"] = ""
        self.open[-1].children.append(element)
        if tag not in VOID and not closed and len(self.open) < DEPTH:
            self.open.append(element)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs, tag in FOREIGN or tag not in VOID and self._foreign() is not None)

    def handle_endtag(self, tag):
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag == tag:
                del self.open[k:]
                return
            if self.open[k].tag == "table" and tag != "table":
                return

    def handle_data(self, data):
        if self.open[-1].tag == "style":
            # Browsers that run scripts take no styles from these two.
            if on_screen(self.open[-1].attributes.get("media", "")) and not any(
                    e.tag in ("noscript", "template") for e in self.open):
                self.styles.append(data)
        elif self.open[-1].tag == "head" and data.strip(" \t\n\r\f"):
            self.open.pop()
        self.open[-1].children.append(data)


def _size(text: str) -> float | None:
    """A number, ratio or length of a media query, lengths in pixels."""
    found = re.fullmatch(r"(\d+\.?\d*|\.\d+)\s*(?:/\s*(\d+)|([a-z]*))", text.strip())
    if not found or (found[3] or "") not in _UNITS:
        return None
    return float(found[1]) * _UNITS[found[3] or ""] / (float(found[2] or 1) or 1)


def _has_feature(feature: str) -> bool:
    """Whether a desktop screen fits one feature of a media query, such as ``min-width: 600px``."""
    feature = re.sub(r"-(?:webkit|moz|o|ms)-", "", feature)
    name, colon, value = (part.strip() for part in feature.partition(":"))
    if colon:
        bound, _, rest = name.partition("-")
        if bound in ("min", "max"):
            name, compare = rest, ge if bound == "min" else le
        else:
            compare = eq
        size = _size(value)
        return SCREEN_FEATURES.get(name) == value or name in SCREEN_SIZES and size is not None and compare(SCREEN_SIZES[name], size)
    terms = re.split(r"([<>]=?|=)", feature)
    if len(terms) == 1:
        return bool(SCREEN_SIZES.get(name)) or SCREEN_FEATURES.get(name, "none") not in ("none", "no-preference")
    sizes = [SCREEN_SIZES.get(t.strip(), _size(t)) for t in terms[::2]]
    return None not in sizes and all(_COMPARE[c](a, b) for a, c, b in zip(sizes, terms[1::2], sizes[1:]))


def on_screen(media: str) -> bool:
    """Whether a list of media queries applies to a desktop screen; an empty one always does."""
    def holds(condition: str) -> bool:
        words = condition.split()
        if words[:1] == ["not"]:
            return not holds(" ".join(words[1:]))
        return any(all(w.strip() in ("true", "screen", "all", "only screen", "only all") for w in re.split(r"\band\b", part))
                   for part in re.split(r"\bor\b", " ".join(words)))

    def inner(found: re.Match) -> str:
        words = found[1].strip()
        nested = re.match(r"(?:not\s+)?(?:true|false)\b", words)
        return f" {holds(words) if nested else _has_feature(words)} ".lower()

    media = media.lower()
    for _ in range(8):
        media, found = re.subn(r"\(([^()]*)\)", inner, media)
        if not found:
            break
    return not media.strip() or any(holds(query) for query in media.split(","))


def _applies(rule: str) -> bool:
    """Whether the rules inside an at-rule count on a desktop screen."""
    kind, condition = re.match(r"@([\w-]*)(.*)", rule, re.S).groups()
    return (kind.lower() == "layer" or kind.lower() == "media" and on_screen(condition)
            or kind.lower() == "supports" and not condition.strip().lower().startswith("not"))


def declarations(css: str) -> Iterator[tuple[str, str]]:
    """Selectors and one declaration each, in order, of the style rules that apply on a screen."""
    css = _CSS_IGNORED.sub(" ", css)
    # The selectors of each open block; "@" for a group of rules that apply, nothing for what is left out.
    blocks, begin = ["@"], 0
    for found in _CSS_MARK.finditer(css):
        mark = found[0]
        if mark not in "{};":
            continue
        before, begin = css[begin:found.start()].strip(), found.end()
        if mark == "{":
            if blocks[-1] != "@":
                blocks.append("")
            elif before.startswith("@"):
                blocks.append("@" if _applies(before) else "")
            else:
                blocks.append(before)
            continue
        if blocks[-1] not in ("", "@"):
            yield blocks[-1], before
        if mark == "}" and len(blocks) > 1:
            blocks.pop()
    if blocks[-1] not in ("", "@"):
        yield blocks[-1], css[begin:]


def _shows(declaration: str) -> tuple[str, bool, bool] | None:
    """Property, importance and whether it shows the element, if a declaration is about that."""
    name, _, value = declaration.partition(":")
    name = name.strip().lower()
    if name not in INVISIBLE or "\\" in value:
        return None
    value, _, important = value.lower().partition("!")
    return name, important.strip() == "important", value.strip() not in INVISIBLE[name]


class Visibility:
    """Which elements a page's own styles show.

    Rules count whose selectors are made of a tag, classes and an id of the element itself. Of
    those that fit, the most specific one decides, and the last of equals, as in browsers.
    """

    def __init__(self, styles: list[str]):
        #: By one name of its selector: all names, property, weight and whether the rule shows the element.
        self.rules: dict[str, list[tuple[set[str], str, tuple, bool]]] = {}
        for place, (selectors, declaration) in enumerate(d for css in styles for d in declarations(css)):
            if not (found := _shows(declaration)):
                continue
            kind, important, shown = found
            for selector in map(str.strip, selectors.split(",")):
                if selector and _SELECTOR.fullmatch(selector):
                    names = [re.sub(r"\\(.)", r"\1", n) for n in re.findall(rf"[.#]?{_CSS_NAME}", selector)]
                    if selector[0] not in ".#":
                        names[0] = names[0].lower()
                    ids, classes = (sum(n[0] == sign for n in names) for sign in "#.")
                    self.rules.setdefault(names[-1], []).append(
                        (set(names), kind, (important, False, ids, classes, len(names), place), shown))

    def __call__(self, e: Element) -> bool:
        style = e.attributes.get("style")
        if not self.rules and not style:
            return True
        decided: dict[str, tuple[tuple, bool]] = {}
        found = [(kind, (important, True, place), shown) for place, d in enumerate((style or "").split(";"))
                 if (about := _shows(d)) for kind, important, shown in [about]]
        if self.rules:
            names = {e.tag, *("." + c for c in e.attributes.get("class", "").split()), "#" + e.attributes.get("id", "")}
            found += [rule[1:] for n in names for rule in self.rules.get(n, ()) if rule[0] <= names]
        for kind, weight, shown in found:
            if kind not in decided or weight > decided[kind][0]:
                decided[kind] = weight, shown
        return all(shown for _, shown in decided.values())


def shown_option(select: Element) -> Element | None:
    """The option that a closed drop-down list shows: the last selected one, or else the first that can be chosen."""
    options = [(o, "disabled" in group.attributes) for group in [select, *select.children]
               if isinstance(group, Element) and group.tag in ("select", "optgroup")
               for o in group.children if isinstance(o, Element) and o.tag == "option"]
    selected = [o for o, _ in options if "selected" in o.attributes]
    free = [o for o, disabled in options if not disabled and "disabled" not in o.attributes]
    return selected[-1] if selected else free[0] if free else None


class Renderer:
    def __init__(self, styled_visible: Visibility):
        self.styled_visible = styled_visible

    def visible(self, e: Element) -> bool:
        a = e.attributes
        return not (e.tag in HIDDEN or "hidden" in a or e.tag == "dialog" and "open" not in a) and self.styled_visible(e)

    def lines(self, e: Element, keep_space: bool = False) -> list[str]:
        """The lines of a block; an empty line separates spaced blocks."""
        out: list[str] = []
        run: list[str] = []

        def end_run() -> None:
            text = "".join(run)
            run.clear()
            if keep_space:
                out.extend(text.strip("\n").split("\n") if text.strip() else [])
            else:
                out.extend(line for part in text.split("\v") if (line := _SPACE.sub(" ", part).strip(" ")))

        def add(block: list[str], spaced: bool) -> None:
            if block:
                if out and out[-1] and spaced:
                    out.append("")
                out.extend(block)
                if spaced:
                    out.append("")

        def walk(parent: Element) -> None:
            number = int(parent.attributes["start"]) if parent.attributes.get("start", "").isascii() and \
                parent.attributes.get("start", "").isdigit() and len(parent.attributes["start"]) < 9 else 1
            closed = parent.tag == "details" and "open" not in parent.attributes
            for child in parent.children:
                if isinstance(child, str):
                    if not closed:
                        run.append(child if keep_space else child.replace("\v", " "))
                elif not self.visible(child) or closed and child.tag != "summary":
                    continue
                elif child.tag == "br":
                    run.append("\n" if keep_space else "\v")
                elif child.tag == "img":
                    run.append(child.attributes.get("alt", ""))
                elif child.tag == "select" and "multiple" not in child.attributes and \
                        child.attributes.get("size", "").strip() in ("", "0", "1"):
                    run.append(" ")
                    if option := shown_option(child):
                        walk(option)
                    run.append(" ")
                elif child.tag == "table":
                    end_run()
                    add(self.table(child), True)
                elif child.tag in BLOCKS:
                    end_run()
                    block = self.lines(child, keep_space or child.tag in ("pre", "textarea"))
                    while block and not block[-1]:
                        block.pop()
                    if child.tag == "li":
                        mark = f"{number}. " if parent.tag == "ol" else "- "
                        number += 1
                        block = [mark + block[0], *(" " * len(mark) + x if x else x for x in block[1:])] if block else []
                    elif child.tag in ("dd", "blockquote"):
                        block = ["  " + x if x else x for x in block]
                    add(block, child.tag in SPACED and not (parent.tag == "li" and child.tag in ("ul", "ol")))
                else:
                    walk(child)

        walk(e)
        end_run()
        return out

    def table(self, table: Element) -> list[str]:
        """Rows with their cells in aligned columns; text outside of cells stays in its place."""
        rows: list[list[list[str]] | list[str]] = []
        loose = Element("div", {})

        def end_loose() -> None:
            text = self.lines(loose)
            loose.children = []
            if text:
                rows.append([text])

        def collect(parent: Element) -> None:
            for child in parent.children:
                if isinstance(child, str) or child.tag not in ("thead", "tbody", "tfoot", "tr", "td", "th"):
                    loose.children.append(child)
                elif not self.visible(child):
                    continue
                elif child.tag == "tr" or child.tag in ("td", "th"):
                    end_loose()
                    cells = child.children if child.tag == "tr" else [child]
                    own = [self.lines(c) for c in cells if isinstance(c, Element) and c.tag in ("td", "th") and self.visible(c)]
                    loose.children = [c for c in cells if isinstance(c, str) or c.tag not in ("td", "th")]
                    end_loose()
                    if any(own):
                        rows.append(own)
                else:
                    collect(child)

        collect(table)
        end_loose()
        widths = [max((len(line) for cell in column for line in cell), default=0)
                  for column in zip_longest(*(r for r in rows if len(r) > 1), fillvalue=[])]
        out = []
        for row in rows:
            for parts in zip_longest(*row, fillvalue=""):
                cells = [p.ljust(w) for p, w in zip(parts, widths)] if len(row) > 1 else list(parts)
                out.append("  ".join(cells).rstrip())
        return out


def page_text(html: str | None) -> str:
    """All visible text of a page; a null or empty page has none."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    lines = Renderer(Visibility(builder.styles)).lines(builder.root)
    return re.sub(r"\n{3,}", "\n\n", "\n".join(lines)).strip("\n")


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``id_col`` and ``text``, the visible text of each whole page; never null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html", 4 << 20):
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([page_text(p) for p in part.column(1).to_pylist()], pa.string())],
                    names=["id", "text"])

    kind = pages.schema[id_col].dataType.simpleString()
    return (pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("html"))
            .mapInArrow(run, f"id {kind}, text string").withColumnRenamed("id", id_col))
