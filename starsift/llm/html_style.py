"""Resolve the CSS cascade for the properties that control element visibility and layout."""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

from starsift.llm.html_media import ternary_all, media_applies
from starsift.llm.html_selectors import PageIndex
from starsift.llm.html_tree import BLOCK_TAGS, Element, tag_set

# Default browser styles, assuming scripting and media playback are enabled.
_NOT_RENDERED = tag_set(
    """audio canvas datalist defs desc head iframe metadata noembed noframes noscript rp script
    style template title video"""
)
_PREFORMATTED = tag_set("listing plaintext pre textarea xmp")
_DEFAULT_STYLES = {
    **dict.fromkeys(
        BLOCK_TAGS | tag_set("caption legend option"), {"display": "block"}
    ),
    **dict.fromkeys(_NOT_RENDERED, {"display": "none"}),
    **dict.fromkeys(_PREFORMATTED, {"display": "block", "white-space": "pre"}),
    **dict.fromkeys(tag_set("button input"), {"display": "inline-block"}),
    "li": {"display": "list-item"},
}

_DECLARATION_PATTERN = re.compile(
    r"(?:^|;)\s*(display|visibility|opacity|animation|white-space|text-align)(?:-name)?"
    r"\s*:\s*([\w.%-]+)[^;!]*(!)?"
)
_CSS_TOKEN_PATTERN = re.compile(
    r"""/\*.*?(?:\*/|\Z)|"(?:[^"\\\n]|\\.)*"?|'(?:[^'\\\n]|\\.)*'?|<!--|\\.|[^{};/"'<\\]+|.""",
    re.DOTALL,
)

# Nested selectors that expand past the length limit are replaced with an unsupported placeholder.
_UNREAD, _LONGEST_NESTED = ":unread", 1024


class StyleResolver:
    """Resolve element styles from defaults, then style sheets, then inline ``style`` attributes.

    A rule with an unsupported selector or condition can show elements but never hide them, so
    unsupported CSS does not cause text to be dropped.
    """

    def __init__(self, root: Element, sheets: Iterable[Element]):
        # Highest-priority declaration per element and property, as a tuple of (*sort key, value).
        self._winners: dict[Element, dict[str, tuple]] = defaultdict(dict)
        declarations = [
            declaration
            for sheet in sheets
            for declaration in _parse_declarations(sheet)
        ]
        page_index = PageIndex(root) if declarations else None
        for order, (selectors, is_certain, layer, name, value, important) in enumerate(
            declarations
        ):
            makes_visible = name in (
                "display",
                "visibility",
                "opacity",
            ) and not _is_hiding_declaration(name, value)
            if not makes_visible and not is_certain:
                continue
            for specificity, elements in page_index.select(
                selectors, in_doubt=makes_visible
            ):
                priority = (
                    bool(important),
                    -layer if important else layer,
                    specificity,
                    order,
                    value,
                )
                for element in elements:
                    cascaded = self._winners[element]
                    cascaded[name] = max(cascaded.get(name, priority), priority)

    def of(self, element: Element) -> dict[str, str]:
        """Return the properties set directly on the element, excluding inherited ones."""
        tag, attributes = element.tag, element.attributes
        style = _DEFAULT_STYLES.get(tag, {})
        if tag in _NOT_RENDERED:
            return style
        if "hidden" in attributes or (tag == "dialog" and "open" not in attributes):
            style = {**style, "display": "none"}
        cascaded = self._winners.get(element, {})
        if "style" in attributes:
            inline_declarations = enumerate(
                _DECLARATION_PATTERN.findall(attributes["style"].lower())
            )
            for order, (name, value, important) in inline_declarations:
                priority = bool(important), math.inf, (math.inf,), order, value
                cascaded = {
                    **cascaded,
                    name: max(cascaded.get(name, priority), priority),
                }
        return (
            style | {name: priority[-1] for name, priority in cascaded.items()}
            if cascaded
            else style
        )


def is_subtree_hidden(style: dict[str, str]) -> bool:
    """Return whether the style hides an element and all its descendants.

    A transparent element with an animation is not considered hidden, since it may fade in.
    """
    is_transparent = _is_hiding_declaration("opacity", style.get("opacity", "1"))
    return style.get("display") == "none" or (
        is_transparent and style.get("animation", "none") == "none"
    )


def _is_hiding_declaration(name: str, value: str) -> bool:
    return (
        not value.strip("0.%")
        if name == "opacity"
        else value in ("none", "hidden", "collapse")
    )


def _parse_declarations(sheet: Element) -> Iterator[tuple]:
    """Yield ``(selectors, is_certain, layer, property, value, important)`` for each declaration.

    Declarations under a condition known to be false are skipped.
    """
    block_stack = [("", media_applies(sheet.attributes.get("media", "")), math.inf)]
    buffer = []
    layers: dict[str, int] = {}
    for token in *_CSS_TOKEN_PATTERN.findall("".join(sheet.children)), ";":
        if token not in ("{", ";", "}"):
            buffer += [] if token.startswith(("/*", "<!--")) else [token]
            continue
        text, buffer = "".join(buffer).strip(), []
        selectors, applies, layer = block_stack[-1]
        if text.lower().startswith("@layer"):
            for name in text[len("@layer") :].split(","):
                layer = layers.setdefault(name.strip(), len(layers))
        if token == "{":
            block_stack.append(
                (*_resolve_nested_block(text, selectors, applies), layer)
            )
        elif (
            selectors
            and applies is not False
            and (match := _DECLARATION_PATTERN.match(text.lower()))
        ):
            yield selectors, applies, layer, *match.groups()
        if token == "}" and len(block_stack) > 1:
            block_stack.pop()


def _resolve_nested_block(
    prelude: str, selectors: str, applies: bool | None
) -> tuple[str, bool | None]:
    """Return a block's selectors and whether it applies, given those of its parent block."""
    if prelude.startswith("@"):
        keyword, condition = re.match(
            r"@([-\w]*)(.*)", prelude.lower(), re.DOTALL
        ).groups()
        if keyword == "media":
            return selectors, ternary_all([applies, media_applies(condition)])
        at_rule_applies = {
            "layer": True,
            "container": None,
            "scope": None,
            "supports": None,
        }
        return selectors, ternary_all([applies, at_rule_applies.get(keyword, False)])
    if not selectors:
        return prelude, applies
    relative = ",".join(
        part if "&" in part else f"& {part}" for part in prelude.split(",")
    )
    can_expand = (
        selectors != _UNREAD and relative.count("&") * len(selectors) <= _LONGEST_NESTED
    )
    return (
        relative.replace("&", f":is({selectors})") if can_expand else _UNREAD
    ), applies
