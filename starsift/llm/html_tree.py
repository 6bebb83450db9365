"""Parse HTML into an element tree, inferring omitted start and end tags."""

import re
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass, field
from html import unescape


def tag_set(names: str) -> frozenset[str]:
    """Build a set of tag names from a whitespace-separated string."""
    return frozenset(names.split())


# Element categories from the HTML standard's parsing rules.
HEADING_TAGS = tag_set("h1 h2 h3 h4 h5 h6")
BLOCK_TAGS = HEADING_TAGS | tag_set(
    """address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption
    figure footer form header hgroup hr li listing main menu nav ol p plaintext pre search section
    summary table ul xmp"""
)
CELL_TAGS = tag_set("td th")
ROW_GROUP_TAGS = tag_set("thead tbody tfoot")
_VOID_TAGS = tag_set(
    "area base br col embed frame hr img input keygen link meta param source track wbr"
)
_RAW_TEXT_TAGS = tag_set("iframe noembed noframes noscript plaintext script style xmp")
_RCDATA_TAGS = tag_set("textarea title")
_FOREIGN_TAGS = tag_set("math svg")
_FORMATTING_TAGS = tag_set("a b big code em font i nobr s small strike strong tt u")
_TABLE_STRUCTURE_TAGS = ROW_GROUP_TAGS | tag_set("table tr")
_TABLE_PART_TAGS = ROW_GROUP_TAGS | CELL_TAGS | tag_set("caption tr")
_IGNORED_TAGS = tag_set("col colgroup frameset head")
_METADATA_TAGS = tag_set("base link meta noframes noscript script style template title")
_SCOPES = CELL_TAGS | tag_set("applet caption marquee object table template")
_TABLE_SCOPES = tag_set("table template")
_PARAGRAPH_SCOPES = _SCOPES | tag_set("button")
_LIST_SCOPES = _SCOPES | tag_set("ol ul")
_STRUCTURAL_TAGS = BLOCK_TAGS | _PARAGRAPH_SCOPES
_ITEM_SCOPES = _STRUCTURAL_TAGS - tag_set("address div p")

# Maps a start tag to (tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "a": (tag_set("a"), _STRUCTURAL_TAGS),
    "button": (tag_set("button"), _SCOPES),
    "li": (tag_set("li"), _ITEM_SCOPES),
    **dict.fromkeys(("dd", "dt"), (tag_set("dd dt"), _ITEM_SCOPES)),
    **dict.fromkeys(("optgroup", "option"), (tag_set("option"), _STRUCTURAL_TAGS)),
    **dict.fromkeys(
        ("rp", "rt"), (tag_set("rp rt"), _STRUCTURAL_TAGS | tag_set("ruby"))
    ),
}

# As in the HTML standard, limit how many unclosed inner elements a misnested end tag can cross.
_MAX_MISNESTED_TAGS = 16

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
    |<!--(?:-?>|.*?(?:--!?>|\Z))
    |<[!?/][^>]*(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.I) for tag in _RAW_TEXT_TAGS | _RCDATA_TAGS
}
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*", re.ASCII)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element whose children are elements or text nodes."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)


def parse_html(html: str) -> tuple[Element, list[Element]]:
    """Parse possibly malformed HTML and return the root and the active ``style`` elements."""
    builder, sheets, position = _TreeBuilder(), [], 0
    html = (
        html.lstrip("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    while match := _MARKUP_PATTERN.search(html, position):
        if match.start() > position:
            builder.text(_decode_char_refs(html[position : match.start()]))
        position = match.end()
        closing, tag, attribute_text = match.groups()
        if tag is None or (tag := tag.lower()) in _IGNORED_TAGS:
            continue
        if closing:
            builder.end(tag)
            continue
        builder.start(
            tag,
            _parse_attributes(attribute_text) if attribute_text else {},
            attribute_text.endswith("/"),
        )
        if tag in _RAW_TEXT_END_PATTERNS and builder.open[-1].tag == tag:
            end = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
            content, position = html[position:end], end
            builder.text(_decode_char_refs(content) if tag in _RCDATA_TAGS else content)
            mime_type = builder.open[-1].attributes.get("type", "").strip().lower()
            if (
                tag == "style"
                and mime_type in ("", "text/css")
                and not builder.is_in_template()
            ):
                sheets.append(builder.open[-1])
    builder.text(_decode_char_refs(html[position:]))
    return builder.root, sheets


def _decode_char_refs(text: str) -> str:
    """Decode character references, first truncating numbers too long to be code points."""
    return unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text)) if "&" in text else text


def _parse_attributes(attribute_text: str) -> dict[str, str]:
    """Parse attributes into a dict, keeping the first value of any duplicate name."""
    matches = reversed(_ATTRIBUTE_PATTERN.findall(attribute_text))
    return {name.lower(): _decode_char_refs("".join(value)) for name, *value in matches}


class _TreeBuilder:
    """Build the tree using a stack of open elements, handling implied start and end tags."""

    def __init__(self) -> None:
        self._head = Element("head")
        self._body = Element("body")
        self._is_in_head = True
        self.root = Element("html", children=[self._head, self._body])
        self.open = [self._body]
        # Stack positions of open elements by tag, so lookup time is independent of stack depth.
        self._depths: dict[str, list[int]] = defaultdict(list)

    def is_in_template(self) -> bool:
        return bool(self._depths["template"])

    def text(self, text: str) -> None:
        if self.open[-1].tag not in _TABLE_STRUCTURE_TAGS or text.strip():
            self._attach(text)

    def start(
        self, tag: str, attributes: dict[str, str], self_closing: bool = False
    ) -> None:
        if tag in ("html", "body"):
            if not self.is_in_template():
                implied_element = self.root if tag == "html" else self._body
                for name, value in attributes.items():
                    implied_element.attributes.setdefault(name, value)
                self._is_in_head &= tag == "html"
            return
        element = Element(tag, attributes)
        if tag in _TABLE_PART_TAGS:
            self._start_table_part(element)
            return
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close(("p",), _PARAGRAPH_SCOPES)
            current_tag = self.open[-1].tag
            if tag in HEADING_TAGS and current_tag in HEADING_TAGS:
                self._pop()
            elif tag == "table" and current_tag in _TABLE_STRUCTURE_TAGS:
                self.end("table")
        self._attach(element)
        is_foreign_leaf = self_closing and (
            tag in _FOREIGN_TAGS or self._depth_of(_FOREIGN_TAGS, _STRUCTURAL_TAGS)
        )
        if tag not in _VOID_TAGS and not is_foreign_leaf:
            self._push(element)

    def end(self, tag: str) -> None:
        if tag in ("html", "body"):
            return
        if self.open[-1].tag == tag:
            self._pop()
        elif tag == "br":
            self.start("br", {})
        elif tag == "p":
            if not self._close(("p",), _PARAGRAPH_SCOPES):
                self._attach(Element("p"))
        elif tag == "template":
            self._close((tag,), ())
        elif tag == "table" or tag in _TABLE_PART_TAGS:
            self._close((tag,), _TABLE_SCOPES)
        elif tag in _STRUCTURAL_TAGS:
            target_tags = HEADING_TAGS if tag in HEADING_TAGS else (tag,)
            self._close(target_tags, _LIST_SCOPES if tag == "li" else _SCOPES)
        elif not self._close((tag,), _STRUCTURAL_TAGS) and tag in _FORMATTING_TAGS:
            depth = self._depth_of((tag,), _SCOPES)
            if depth and len(self.open) - depth - 1 <= _MAX_MISNESTED_TAGS:
                self._untangle(depth)

    def _start_table_part(self, element: Element) -> None:
        """Open a caption, row group, row or cell, inserting any missing parent elements."""
        depth = self._depth_of(("table",), _TABLE_SCOPES)
        if not depth:
            return
        n_parents = 2 if element.tag in CELL_TAGS else int(element.tag == "tr")
        for allowed_tags, implied_tag in ((ROW_GROUP_TAGS, "tbody"), (("tr",), "tr"))[
            :n_parents
        ]:
            depth += 1
            if depth == len(self.open) or self.open[depth].tag not in allowed_tags:
                self._open_at(depth, Element(implied_tag))
        self._open_at(depth + 1, element)

    def _open_at(self, depth: int, element: Element) -> None:
        self.open[depth - 1].children.append(element)
        self._pop_to(depth)
        self._push(element)

    def _push(self, element: Element) -> None:
        self._depths[element.tag].append(len(self.open))
        self.open.append(element)

    def _pop(self) -> None:
        self._depths[self.open.pop().tag].pop()

    def _pop_to(self, depth: int) -> None:
        while len(self.open) > depth:
            self._pop()

    def _untangle(self, depth: int) -> None:
        """Close a misnested formatting element that still contains an open block.

        The formatting applies only to the content parsed so far.
        """
        formatting, *descendants = self.open[depth:]
        self._pop_to(depth)
        self._attach(formatting.children.pop())
        for element in descendants:
            n_complete = len(element.children) - (element is not descendants[-1])
            wrapper = Element(
                formatting.tag, formatting.attributes, element.children[:n_complete]
            )
            element.children[:n_complete] = [wrapper]
            self._push(element)

    def _attach(self, node: Element | str) -> None:
        """Append a node to the current element.

        Content misplaced between table cells is inserted before the table (foster parenting).
        """
        is_before_body = self._is_in_head and len(self.open) == 1
        if is_before_body:
            self._is_in_head = (
                not node.strip()
                if isinstance(node, str)
                else node.tag in _METADATA_TAGS
            )
        if is_before_body and self._is_in_head:
            self._head.children.append(node)
        elif self.open[-1].tag in _TABLE_STRUCTURE_TAGS:
            self.open[self._depth_of(("table",), ()) - 1].children.insert(-1, node)
        else:
            self.open[-1].children.append(node)

    def _close(self, target_tags: Collection[str], scope_tags: Collection[str]) -> bool:
        if depth := self._depth_of(target_tags, scope_tags):
            self._pop_to(depth)
        return bool(depth)

    def _depth_of(
        self, target_tags: Collection[str], scope_tags: Collection[str]
    ) -> int:
        """Return the stack depth of the innermost open target tag, or 0 if none is in scope."""
        depth = self._innermost(target_tags)
        is_out_of_scope = (
            0 < depth < len(self.open) - 1 and self._innermost(scope_tags) > depth
        )
        return 0 if is_out_of_scope else depth

    def _innermost(self, tags: Collection[str]) -> int:
        depth = 0
        for depths in filter(None, map(self._depths.get, tags)):
            depth = max(depth, depths[-1])
        return depth
