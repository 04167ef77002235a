"""Resolve the CSS cascade for the properties that control text visibility and layout."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

_DECLARATION_PATTERN = re.compile(
    r"(?<![\w-])(display|visibility|white-space)\s*+:\s*+([\w-]+)[^;!]*+(!\s*+important)?"
)
_SIMPLE_SELECTOR_PATTERN = (
    r"""[.#]?[\w-]++|\*|\[[\w-]++(?:=(?:"[^"]*+"|'[^']*+'|[\w-]++))?\]"""
)
_COMPOUND_SELECTOR_PATTERN = re.compile(
    rf"\s*+([>+~]?)\s*+((?:{_SIMPLE_SELECTOR_PATTERN})++)"
)
_SCREEN_MEDIA_PATTERN = re.compile(
    r"(?:\A|,)\s*+(?:only\s++)?(?:all|screen)\s*+(?:,|\Z)", re.IGNORECASE
)

# Indices of the compound selectors matched by an element, or by any element in a group.
Matches = frozenset[int]


class _CompoundSelector(NamedTuple):
    """A compound selector and the `combinator` that relates it to the preceding one."""

    combinator: str | None
    traits: frozenset[str]


class StyleSheets:
    """A page's CSS rules. Supports tag, class, ID and attribute selectors and all four combinators.

    Selectors with a pseudo-class, and rules that do not apply to every screen, never match.
    """

    def __init__(self) -> None:
        self._steps: list[_CompoundSelector] = []
        self._by_trait: dict[str, list[int]] = defaultdict(list)
        self._declared: dict[int, list[tuple[tuple, str, str]]] = {}

    def read(self, css: str, media: str) -> None:
        if media and not _SCREEN_MEDIA_PATTERN.search(media):
            return
        for selectors, block in _parse_rules(css):
            if declarations := _DECLARATION_PATTERN.findall(block.lower()):
                for selector in selectors.split(","):
                    self._add(selector.strip(), declarations)

    def match(
        self, tag: str, attributes: dict[str, str], context: Mapping[str, Matches]
    ) -> Matches:
        """Return the indices of the compound selectors that an element matches.

        `context` maps each combinator to the matches of the related ancestors or siblings.
        """
        if not self._steps:
            return frozenset()
        selectors = {
            "*",
            tag,
            *(f".{name}" for name in attributes.get("class", "").split()),
        }
        for name, value in attributes.items():
            selectors |= {
                f"[{name}]",
                f"[{name}={value}]",
                f"#{value}" if name == "id" else "*",
            }
        candidates = (
            (i, self._steps[i]) for s in selectors for i in self._by_trait.get(s, ())
        )
        return frozenset(
            index
            for index, (combinator, required) in candidates
            if required <= selectors
            and (combinator is None or index - 1 in context[combinator])
        )

    def cascade(self, matches: Matches, inline_style: str) -> dict[str, str]:
        """Resolve each property by importance, then inline style, specificity and source order."""
        entries = [
            entry for index in matches for entry in self._declared.get(index, ())
        ]
        for name, value, important in _DECLARATION_PATTERN.findall(
            inline_style.lower()
        ):
            entries.append(((bool(important), True), name, value))
        return {
            name: value
            for _, name, value in sorted(entries, key=lambda entry: entry[0])
        }

    def _add(self, selector: str, declarations: list[tuple[str, str, str]]) -> None:
        if not selector or _COMPOUND_SELECTOR_PATTERN.sub("", selector):
            return
        prefixes = ""
        for index, (combinator, compound) in enumerate(
            _COMPOUND_SELECTOR_PATTERN.findall(selector)
        ):
            simple_selectors = list(
                map(
                    _normalize_simple_selector,
                    re.findall(_SIMPLE_SELECTOR_PATTERN, compound),
                )
            )
            self._by_trait[simple_selectors[-1]].append(len(self._steps))
            self._steps.append(
                _CompoundSelector(
                    combinator if index else None, frozenset(simple_selectors)
                )
            )
            prefixes += "".join(
                simple[0] for simple in simple_selectors if simple != "*"
            )
        specificity = (
            prefixes.count("#"),
            prefixes.count(".") + prefixes.count("["),
            len(prefixes),
        )
        last_index = len(self._steps) - 1
        self._declared[last_index] = [
            ((bool(important), False, specificity, last_index), name, value)
            for name, value, important in declarations
        ]


def _parse_rules(css: str) -> Iterator[tuple[str, str]]:
    """Yield the selectors and declaration block of each rule that applies to every screen."""
    block_stack, n_conditions = [], 0
    css = re.sub(r"/\*.*?(?:\*/|\Z)", "", css, flags=re.DOTALL)
    for text, brace in re.findall(r"([^{}]*+)([{}]?)", css):
        if brace == "{":
            prelude = text.rpartition(";")[2].strip()
            is_conditional = not (
                prelude.startswith("@media")
                and _SCREEN_MEDIA_PATTERN.search(prelude[6:])
            )
            block_stack.append((prelude, is_conditional))
            n_conditions += is_conditional
        elif block_stack:
            prelude, is_conditional = block_stack.pop()
            n_conditions -= is_conditional
            if not n_conditions:
                yield prelude, text


def _normalize_simple_selector(simple: str) -> str:
    """Lowercase tag and attribute names and unquote values. Classes, IDs and values keep their case."""
    name, equals, value = simple.partition("=")
    if equals:
        return f"""{name.lower()}={value[:-1].strip("'" + '"')}]"""
    return simple if simple[0] in ".#" else simple.lower()
