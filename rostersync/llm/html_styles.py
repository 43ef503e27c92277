"""Resolve the CSS properties that control whether and how an element renders, from inline styles and style sheets.

A rule is fully applied if its selector contains only a tag, an id and classes. Any other rule is
*conditional*: it depends on ancestors, element state or media queries. A conditional rule can reveal
an element but never hide it, so text is retained when visibility is uncertain.
"""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import count, product

_DECLARATION = re.compile(
    r"(?<![\w-])(display|visibility|white-space)\s*+:\s*+([\w-]++)\s*+(!\s*+important)?"
)
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_SIMPLE_SELECTOR = re.compile(r"[.#]?(?:[\w-]|\\.)++")
_COMPOUND_SELECTOR = re.compile(rf"(?:{_SIMPLE_SELECTOR.pattern})*+")
_GENERATED_CONTENT = re.compile("::|:before|:after")
_UNIVERSAL_SELECTOR = "*"
_INLINE_SPECIFICITY = (float("inf"),)


class StyleSheet:
    """The CSS rules of a page, each indexed by one of its simple selectors."""

    def __init__(self) -> None:
        self._rules: dict[str, dict[tuple[frozenset[str], str], tuple]] = defaultdict(
            dict
        )
        self._order = count()

    def add(self, css: str, media: str = "") -> None:
        """Parse the contents of a ``style`` element and add its rules."""
        parts = re.split("([{}])", _COMMENT.sub("", css))
        prelude_stack = []
        for text, brace in zip(parts[::2], parts[1::2], strict=False):
            if brace == "{":
                prelude_stack.append(text.rpartition(";")[2])
            elif prelude_stack:
                selectors = prelude_stack.pop().split(",")
                conditional = bool(prelude_stack) or media.strip().lower() not in (
                    "",
                    "all",
                    "screen",
                )
                for selector, ((prop, important), value) in product(
                    selectors, _parse_declarations(text).items()
                ):
                    self._add_rule(
                        selector.strip(), prop, important, value, conditional
                    )

    def styles_of(self, tag: str, attributes: dict[str, str]) -> dict[str, str]:
        """Return the cascaded value of each property, resolved by importance, then specificity, then source order."""
        inline_styles = (
            _parse_declarations(attributes["style"]) if "style" in attributes else {}
        )
        candidates = [
            (important, _INLINE_SPECIFICITY, 0, value, prop)
            for (prop, important), value in inline_styles.items()
        ]
        # Skip rules for html and body: pages only hide these until their scripts have run.
        if self._rules and tag not in ("html", "body"):
            classes = (f".{name}" for name in attributes.get("class", "").split())
            element_selectors = {
                _UNIVERSAL_SELECTOR,
                tag,
                "#" + attributes.get("id", ""),
                *classes,
            }
            indexed_rules = (
                rule
                for name in element_selectors
                for rule in self._rules.get(name, {}).items()
            )
            candidates += [
                (*candidate, prop)
                for (required, prop), candidate in indexed_rules
                if required <= element_selectors
            ]
        return {prop: value for *_, value, prop in sorted(candidates)}

    def _add_rule(
        self, selector: str, prop: str, important: bool, value: str, conditional: bool
    ) -> None:
        if not selector or _GENERATED_CONTENT.search(selector):
            return
        subject = _COMPOUND_SELECTOR.match(re.split(r"[\s>+~]", selector)[-1])[0]
        if conditional or subject != selector:
            if prop == "white-space" or value in ("none", "hidden", "collapse"):
                return
            value = "revert" if prop == "display" else value
        names = [
            name.replace("\\", "") if name[0] in ".#" else name.lower()
            for name in _SIMPLE_SELECTOR.findall(subject)
        ]
        specificity = (
            selector.count("#"),
            len(re.findall(r"(?<!\\)[.:\[]", selector)),
            len(_SIMPLE_SELECTOR.findall(selector)),
        )
        # Index the rule in the smallest bucket, so a common class does not force every element to check every rule.
        bucket = min(
            (self._rules[name] for name in names or [_UNIVERSAL_SELECTOR]), key=len
        )
        key = (frozenset(names), prop)
        bucket[key] = max(
            bucket.get(key, ()), (important, specificity, next(self._order), value)
        )


def _parse_declarations(css: str) -> dict[tuple[str, bool], str]:
    return {
        (prop, bool(important)): value
        for prop, value, important in _DECLARATION.findall(css.lower())
    }
