"""Parse HTML into a tree of visible elements, with browser-style error recovery."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape

from starmart.llm.html_style import Matches, StyleSheets

# Element categories from the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset(("ul", "ol", "menu"))
CELLS = frozenset(("td", "th"))
ROW_GROUPS = frozenset(("thead", "tbody", "tfoot"))
BLOCKS = HEADINGS.union(
    LISTS,
    """address article aside blockquote center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr legend li main nav p pre section summary table""".split(),
)
_TABLE_PARTS = CELLS | ROW_GROUPS | {"tr", "caption"}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_NON_RENDERED_TAGS = (_RAW_TEXT_TAGS - {"textarea"}).union(
    ("audio", "canvas", "datalist", "desc", "rp", "template", "video")
)
_HIDDEN_VISIBILITY_VALUES = ("hidden", "collapse")
_SCOPE_TAGS = ("table", "td", "th", "caption", "template")

# Maps a start tag to (open tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": (("li",), (*LISTS, *_SCOPE_TAGS)),
    "a": (("a",), (*BLOCKS, *_SCOPE_TAGS)),
    "tr": (("tr", "caption"), ("table", "template")),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl", *_SCOPE_TAGS))),
    **dict.fromkeys(("option", "optgroup"), (("option",), ("select", *_SCOPE_TAGS))),
    **dict.fromkeys(("rt", "rp"), (("rt", "rp"), ("ruby", *_SCOPE_TAGS))),
    **dict.fromkeys(HEADINGS, (HEADINGS, ("div", *_SCOPE_TAGS))),
    **dict.fromkeys(CELLS, (CELLS, ("table", "template"))),
    **dict.fromkeys(
        ROW_GROUPS, ((*ROW_GROUPS, "tr", "caption"), ("table", "template"))
    ),
}

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_LONG_CHAR_REF_PATTERN = re.compile(r"(?<=&#)0*+(\d{8})\d*|(?<=&#)0+(?=\d)")


@dataclass(slots=True)
class Element:
    """An HTML element.

    `style` holds the inherited `visibility` and `white-space`, and the element's own `display`.
    """

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    style: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)

    def shows(self, tag: str) -> bool:
        """Return whether a child with this tag is shown; a closed `details` shows only `summary`."""
        return tag == "summary" or self.tag != "details" or "open" in self.attributes


def parse_visible_tree(html: str) -> Element:
    """Parse HTML into a tree and drop hidden content. Accepts any string and any nesting depth."""
    builder, pos = _TreeBuilder(), 0
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    while markup := _MARKUP_PATTERN.search(html, pos):
        builder.text(html[pos : markup.start()])
        pos, tag = markup.end(), (markup[2] or "").lower()
        if markup[1]:
            builder.end(tag)
        elif tag:
            builder.start(tag, markup[3])
            if tag in _RAW_TEXT_TAGS and builder.open[-1].tag == tag:
                end_tag = re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE).search(
                    html, pos
                )
                builder.text(html[pos : end_tag.start()])
                pos = end_tag.start()
    builder.text(html[pos:])
    _apply_styles(builder.open[0], builder.sheets)
    return builder.open[0]


def _apply_styles(root: Element, sheets: StyleSheets) -> None:
    """Compute styles top-down and prune hidden nodes. All style sheets must already be loaded."""
    no_matches: Matches = frozenset()
    stack = [(root, no_matches, no_matches)]
    while stack:
        parent, parent_matches, ancestor_matches = stack.pop()
        context = {
            "": ancestor_matches,
            ">": parent_matches,
            "+": no_matches,
            "~": no_matches,
        }
        is_text_visible = (
            parent.shows("")
            and parent.style.get("visibility") not in _HIDDEN_VISIBILITY_VALUES
        )
        children, parent.children = parent.children, []
        for child in children:
            if isinstance(child, str):
                if is_text_visible:
                    parent.children.append(child)
                continue
            matches = sheets.match(child.tag, child.attributes, context)
            context["+"], context["~"] = matches, context["~"] | matches
            declarations = sheets.cascade(matches, child.attributes.get("style", ""))
            child.style = _computed_style(child, parent, declarations)
            is_hidden = (
                child.tag in _NON_RENDERED_TAGS or child.style.get("display") == "none"
            )
            if parent.shows(child.tag) and not is_hidden:
                parent.children.append(child)
                stack.append((child, matches, ancestor_matches | matches))


def _computed_style(
    element: Element, parent: Element, declarations: dict[str, str]
) -> dict[str, str]:
    style = {name: value for name, value in parent.style.items() if name != "display"}
    if element.tag in ("pre", "textarea"):
        style["white-space"] = "pre"
    is_closed_dialog = element.tag == "dialog" and "open" not in element.attributes
    if "hidden" in element.attributes or is_closed_dialog:
        style["display"] = "none"
    return style | {
        name: value
        for name, value in declarations.items()
        if value not in ("inherit", "unset")
    }


class _TreeBuilder:
    def __init__(self) -> None:
        self.open = [Element("")]
        self.sheets = StyleSheets()
        self._depths: dict[str, list[int]] = defaultdict(list)

    def text(self, text: str) -> None:
        parent = self.open[-1]
        if parent.tag == "style" and not self._depths["template"]:
            self.sheets.read(text, parent.attributes.get("media", ""))
        elif text and parent.tag not in _NON_RENDERED_TAGS:
            normalized = (
                _LONG_CHAR_REF_PATTERN.sub(r"\1", text) if "&#" in text else text
            )
            parent.children.append(unescape(normalized))

    def start(self, tag: str, raw_attrs: str = "") -> None:
        if tag in ("html", "head") or tag in _TABLE_PARTS and not self._depths["table"]:
            return
        if tag in BLOCKS:
            self._close(("p",), _SCOPE_TAGS)
        while tag in _IMPLIED_END_TAGS and self._close(*_IMPLIED_END_TAGS[tag]):
            pass
        if tag in CELLS and self._innermost(("tr",)) < self._innermost(("table",)):
            self.start("tr")
        attr_matches = reversed(_ATTRIBUTE_PATTERN.findall(raw_attrs))
        element = Element(
            tag, {name.lower(): "".join(values) for name, *values in attr_matches}
        )
        self.open[-1].children.append(element)
        is_self_closing = raw_attrs.endswith("/") and (
            tag == "svg" or self._innermost(("svg", "math"))
        )
        if tag not in _VOID_TAGS and not is_self_closing:
            self._depths[tag].append(len(self.open))
            self.open.append(element)

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start(tag)
        elif tag in ("template", self.open[-1].tag):
            self._close((tag,), ())
        elif tag == "table" or tag in _TABLE_PARTS:
            self._close((tag,), ("table",))
        elif tag not in BLOCKS:
            self._close((tag,), (*BLOCKS, *_SCOPE_TAGS))
        elif (
            not self._close(HEADINGS if tag in HEADINGS else (tag,), _SCOPE_TAGS)
            and tag == "p"
        ):
            self.start("hr")

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            [depths[-1] for tag in tags if (depths := self._depths[tag])], default=0
        )

    def _close(self, tags: Iterable[str], scope_tags: Iterable[str]) -> bool:
        """Close the innermost open element in `tags`, along with its open descendants.

        Return False if there is none, or if an element in `scope_tags` is still open inside it.
        """
        depth = self._innermost(tags)
        if (
            not depth
            or depth < len(self.open) - 1
            and depth < self._innermost(scope_tags)
        ):
            return False
        while len(self.open) > depth:
            self._depths[self.open.pop().tag].pop()
        return True
