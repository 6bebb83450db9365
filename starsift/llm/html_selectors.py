"""Match CSS selectors against a static page, with no pointer, focus or scripts.

Each selector is evaluated left to right against all elements at once, which avoids backtracking.
The caller chooses whether unsupported parts of a selector match every element or none.
"""

import operator
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping

from starsift.llm.html_tree import Element

_NAME_PATTERN = r"(?:[-\w]|[^\x00-\x7f]|\\[0-9a-fA-F]{1,6}\s?|\\.)+"
_STRING_PATTERN = r""""(?:[^"\\\n]|\\.)*"?|'(?:[^'\\\n]|\\.)*'?"""
_SELECTOR_TOKEN_PATTERN = re.compile(
    rf"\s*([>+~,])\s*|\s+|(\*|[.#]|::?|(?={_NAME_PATTERN}))({_NAME_PATTERN})?|(?=\[)",
    re.DOTALL,
)
_BRACKET_PATTERN = re.compile(rf"{_STRING_PATTERN}|\\.|([(\[])|([)\]])", re.DOTALL)
_ESCAPE_PATTERN = re.compile(r"\\(?:([0-9a-fA-F]{1,5})\s?|(.))", re.DOTALL)
_ATTRIBUTE_PATTERN = re.compile(
    rf"([-\w]+)(?:\s*([~|^$*]?)=\s*({_STRING_PATTERN}|[^\s'\"]+)(\s*[iIsS])?)?"
)
_NTH_PATTERN = re.compile(r"(?:([+-]?)(\d{0,9})n)?([+-]?\d{1,9})?", re.ASCII)
_POSITION_PATTERN = re.compile(r"(first|last|only|nth|nth-last)-(child|of-type)")

_ATTRIBUTE_OPERATORS = {
    "": operator.eq,
    "~": lambda actual, expected: expected in actual.split(),
    "|": lambda actual, expected: f"{actual}-".startswith(f"{expected}-"),
    "^": lambda actual, expected: expected != "" and actual.startswith(expected),
    "$": lambda actual, expected: expected != "" and actual.endswith(expected),
    "*": lambda actual, expected: expected != "" and expected in actual,
}

# Pseudo-classes that require user interaction, and pseudo-elements, which aren't in the DOM.
_NEVER_MATCHING_PSEUDOS = frozenset(
    """active focus focus-visible focus-within hover target visited
    after before first-letter first-line""".split()
)
# Pseudo-classes determined by the presence of an attribute.
_PSEUDO_CLASS_ATTRIBUTES = {
    "checked": {"checked", "selected"},
    "disabled": {"disabled"},
    "link": {"href"},
}

# Selectors nested deeper than this are treated as unsupported.
_MAX_NESTING_DEPTH = 8


class PageIndex:
    """An index of a page's elements for selector matching."""

    def __init__(self, root: Element):
        self._root = root
        self._having: dict[str, set[Element]] = defaultdict(set)
        self._parents: dict[Element, Element] = {}
        self._previous: dict[Element, Element] = {}
        # Each element's 1-based position from both ends, among all siblings and same-tag siblings.
        self._places = {"child": {root: (1, 1)}, "of-type": {root: (1, 1)}}
        stack = [root]
        while stack:
            stack += self._add(stack.pop())

    def select(
        self, selectors: str, in_doubt: bool, depth: int = 0
    ) -> Iterator[tuple[tuple[int, int, int], set[Element]]]:
        """Yield the specificity and matching elements of each selector in a selector list.

        If ``in_doubt`` is true, unsupported parts match every element. Otherwise they match none,
        and a malformed selector invalidates the whole list, as it does in a browser.
        """
        parsed = list(_parse_selector_list(selectors))
        for compounds in filter(None, parsed) if in_doubt or all(parsed) else ():
            specificity, matches = (0, 0, 0), None
            for combinator, parts in compounds:
                specificities, match_sets = zip(
                    *(self._simple(*part, in_doubt, depth) for part in parts)
                )
                specificity = tuple(map(sum, zip(specificity, *specificities)))
                candidates = set.intersection(*sorted(match_sets, key=len))
                matches = (
                    candidates
                    if matches is None
                    else self._related(matches, combinator, candidates)
                )
                if not matches:
                    break
            yield specificity, matches

    def _add(self, parent: Element) -> list[Element]:
        classes = (f".{name}" for name in parent.attributes.get("class", "").split())
        attributes = (f"[{name}" for name in parent.attributes)
        for key in (
            "*",
            parent.tag,
            f"#{parent.attributes.get('id', '')}",
            *classes,
            *attributes,
        ):
            self._having[key].add(parent)
        children = [child for child in parent.children if not isinstance(child, str)]
        self._previous.update(zip(children[1:], children))
        tag_counts = Counter(child.tag for child in children)
        seen = Counter()
        for position, child in enumerate(children, 1):
            seen[child.tag] += 1
            n_after = tag_counts[child.tag] - seen[child.tag]
            self._parents[child] = parent
            self._places["child"][child] = position, len(children) - position + 1
            self._places["of-type"][child] = seen[child.tag], n_after + 1
        return children

    def _simple(
        self, prefix: str, name: str, argument: str, in_doubt: bool, depth: int
    ) -> tuple[tuple[int, int, int], set[Element]]:
        """Return the specificity and matching elements of a simple selector."""
        all_elements = self._having["*"]
        if prefix in ("#", "."):
            return (int(prefix == "#"), int(prefix == "."), 0), self._having[
                prefix + name
            ]
        name = name.lower()
        if prefix in ("", "*"):
            return (0, 0, int(not prefix)), self._having[prefix or name]
        if (
            prefix == ":"
            and name in ("is", "where", "not")
            and depth < _MAX_NESTING_DEPTH
        ):
            nested = list(self.select(argument, in_doubt != (name == "not"), depth + 1))
            specificities = [
                specificity for specificity, _ in nested if name != "where"
            ]
            matches = set().union(*(elements for _, elements in nested))
            return max(specificities, default=(0, 0, 0)), (
                all_elements - matches if name == "not" else matches
            )
        matches = (
            self._with_attribute(argument)
            if prefix == "["
            else self._in_state(name, argument)
        )
        if prefix == "::" or matches is None:
            matches = all_elements if in_doubt and prefix != "::" else set()
        return (0, 1, 0), matches

    def _with_attribute(self, expression: str) -> set[Element] | None:
        if not (parsed := _ATTRIBUTE_PATTERN.fullmatch(expression.strip())):
            return None
        name, comparison, value, flag = parsed.groups()
        candidates = self._having[f"[{name.lower()}"]
        if value is None:
            return candidates
        fold_case = (
            str.lower if "i" in (flag or "").lower() or name.lower() == "type" else str
        )
        value = fold_case(_unescape_name(value[1:-1] if value[0] in "'\"" else value))
        predicate = _ATTRIBUTE_OPERATORS[comparison]
        return {
            element
            for element in candidates
            if predicate(fold_case(element.attributes[name.lower()]), value)
        }

    def _in_state(self, name: str, argument: str) -> set[Element] | None:
        if name in _NEVER_MATCHING_PSEUDOS:
            return set()
        if name in _PSEUDO_CLASS_ATTRIBUTES:
            return set().union(
                *(
                    self._having[f"[{attribute}"]
                    for attribute in _PSEUDO_CLASS_ATTRIBUTES[name]
                )
            )
        if name == "root":
            return {self._root}
        if name == "empty":
            return {
                element for element in self._having["*"] if not any(element.children)
            }
        if not (parsed := _POSITION_PATTERN.fullmatch(name)):
            return None
        kind = parsed[1]
        positions = self._places[parsed[2]].items()
        if kind == "only":
            return {element for element, position in positions if position == (1, 1)}
        nth_range = _parse_nth(argument if kind.startswith("nth") else "1")
        from_end = kind.endswith("last")
        return (
            None
            if nth_range is None
            else {
                element
                for element, position in positions
                if position[from_end] in nth_range
            }
        )

    def _related(
        self, left_matches: set[Element], combinator: str, candidates: set[Element]
    ) -> set[Element]:
        """Return the candidates related to an element of ``left_matches`` by the combinator."""
        links = self._previous if combinator in "+~" else self._parents
        if combinator in ">+":
            return {
                element for element in candidates if links.get(element) in left_matches
            }
        return set(_filter_reaching_targets(left_matches, links, candidates))


def _filter_reaching_targets(
    targets: set[Element], links: Mapping[Element, Element], sources: Iterable[Element]
) -> Iterator[Element]:
    """Yield the sources that reach a target via ``links``, memoising to avoid repeat traversal."""
    reaches_target: dict[Element | None, bool] = {
        None: False,
        **dict.fromkeys(targets, True),
    }
    for source in sources:
        path = [links.get(source)]
        while path[-1] not in reaches_target:
            path.append(links.get(path[-1]))
        reaches_target.update(dict.fromkeys(path, reaches_target[path[-1]]))
        if reaches_target[path[0]]:
            yield source


def _parse_nth(formula: str) -> range | None:
    """Parse an An+B expression such as ``2n+1`` into a range of positions, or None if invalid."""
    formula = "".join(formula.lower().split())
    if not (
        parsed := _NTH_PATTERN.fullmatch(
            {"odd": "2n+1", "even": "2n"}.get(formula, formula)
        )
    ):
        return None
    sign, coefficient, offset = parsed.groups()
    offset = int(offset or 0)
    step = 0 if sign is None else int(sign + (coefficient or "1"))
    return range(offset, (1 << 40) * step, step) if step else range(offset, offset + 1)


def _parse_selector_list(
    text: str,
) -> Iterator[list[tuple[str, list[tuple[str, str, str]]]]]:
    """Yield each selector as a list of compound selectors, or an empty list if it is malformed.

    Each compound is a combinator and a list of ``(prefix, name, argument)`` simple selectors.
    """
    text, position, compounds = text.strip() + ",", 0, [("", [])]
    while token := _SELECTOR_TOKEN_PATTERN.match(text, position):
        (combinator, prefix, name), position = token.groups(), token.end()
        if combinator == ",":
            yield (
                compounds
                if all(simple_selectors for _, simple_selectors in compounds)
                else []
            )
            compounds = [("", [])]
        elif token[0] and prefix is None:
            compounds.append((combinator or " ", []))
        else:
            start = position
            if text.startswith("[" if prefix is None else "(", position):
                position = _find_bracket_end(text, position)
            simple_selector = "[" if prefix is None else prefix, _unescape_name(
                name or ""
            )
            compounds[-1][1].append((*simple_selector, text[start:position][1:-1]))
    if position < len(text):
        yield []


def _find_bracket_end(text: str, start: int) -> int:
    depth = 0
    for match in _BRACKET_PATTERN.finditer(text, start):
        depth += bool(match[1]) - bool(match[2])
        if not depth:
            return match.end()
    return len(text)


def _unescape_name(name: str) -> str:
    return _ESCAPE_PATTERN.sub(lambda match: match[2] or chr(int(match[1], 16)), name)
