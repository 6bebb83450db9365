"""Normalize chat records with different layouts into a single table of turns.

A record's schema fingerprint is a hash of its nested field paths. The layout that covers the most
of those fields is selected once per fingerprint and cached. Layouts are declarative, so supporting
another dataset only requires another ``Layout``.
"""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode
from xxhash import xxh3_64_hexdigest

from starsift.llm.tasks import map_rows, to_valid_utf8

_FINGERPRINT_CACHE_SIZE = 1 << 16


@dataclass(frozen=True)
class TurnRule:
    """Builds one turn by joining the non-empty fields in ``text`` with blank lines.

    An ``optional`` turn is omitted when it has no text.
    """

    role: str
    text: tuple[str, ...]
    optional: bool = False

    def paths(self) -> list[str]:
        """Return the field paths that this rule reads."""
        return list(self.text)

    def fits(self, paths: set[str]) -> bool:
        """Return whether ``paths`` includes the fields this rule requires."""
        return self.optional or self.text[0] in paths

    def apply(self, record: object) -> Iterator[tuple[str, str]]:
        """Yield the role and text of the turn."""
        text = "\n\n".join(
            filter(
                None, (_field_to_text(_get_by_path(record, path)) for path in self.text)
            )
        )
        if text or not self.optional:
            yield self.role, text


@dataclass(frozen=True)
class MessagesRule:
    """Builds one turn per message in the list at ``items``, or from the record itself if None.

    ``roles`` maps role aliases case-insensitively. Unmapped roles pass through unchanged.
    """

    items: str | None
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> list[str]:
        """Return the field paths that this rule reads."""
        prefix = "" if self.items is None else f"{self.items}[]."
        return [prefix + self.role, prefix + self.text]

    def fits(self, paths: set[str]) -> bool:
        """Return whether ``paths`` includes the fields this rule requires."""
        return paths.issuperset(self.paths())

    def apply(self, record: object) -> Iterator[tuple[str, str]]:
        """Yield the role and text of each message."""
        messages = [record] if self.items is None else _get_by_path(record, self.items)
        for message in messages if isinstance(messages, list) else []:
            if message is not None:
                role = _field_to_text(_get_by_path(message, self.role))
                text = (
                    _get_by_path(message, self.text)
                    if isinstance(message, dict)
                    else message
                )
                yield self.roles.get(role.lower(), role), _field_to_text(text)


@dataclass(frozen=True)
class Layout:
    """Ordered rules that convert one record format into turns."""

    name: str
    rules: tuple[TurnRule | MessagesRule, ...]


# Aliases that public chat datasets use for the three canonical roles.
ROLE_ALIASES = {
    **dict.fromkeys(("system", "developer"), "system"),
    **dict.fromkeys(("user", "human", "prompter"), "user"),
    **dict.fromkeys(("assistant", "bot", "gpt", "model"), "assistant"),
}

_SYSTEM_TURN = TurnRule("system", ("system", "system_prompt"), optional=True)


def _single_turn_layout(
    name: str, prompt_fields: tuple[str, ...], response_field: str
) -> Layout:
    return Layout(
        name,
        (
            _SYSTEM_TURN,
            TurnRule("user", prompt_fields),
            TurnRule("assistant", (response_field,)),
        ),
    )


LAYOUTS = (
    Layout(
        "messages",
        (_SYSTEM_TURN, MessagesRule("messages", "role", "content", ROLE_ALIASES)),
    ),
    Layout(
        "conversations",
        (_SYSTEM_TURN, MessagesRule("conversations", "from", "value", ROLE_ALIASES)),
    ),
    Layout(
        "contents",
        (_SYSTEM_TURN, MessagesRule("contents", "role", "parts", ROLE_ALIASES)),
    ),
    Layout(
        "dialog",
        (
            _SYSTEM_TURN,
            MessagesRule("dialog.turns", "speaker", "utterance", ROLE_ALIASES),
        ),
    ),
    Layout("message_list", (MessagesRule("", "role", "content", ROLE_ALIASES),)),
    Layout("single_turn", (MessagesRule(None, "role", "text"),)),
    _single_turn_layout("instruction_output", ("instruction", "input"), "output"),
    _single_turn_layout("instruction_response", ("instruction", "context"), "response"),
    _single_turn_layout("prompt_completion", ("prompt",), "completion"),
    _single_turn_layout("prompt_response", ("prompt",), "response"),
    _single_turn_layout("question_answer", ("question",), "answer"),
    _single_turn_layout("question_response", ("question",), "response"),
    Layout(
        "prompt_messages",
        tuple(
            MessagesRule(items, "role", "content", ROLE_ALIASES)
            for items in ("prompt", "completion")
        ),
    ),
)


def convert_records(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Convert ``conv_id, part, record`` rows to ``conv_id, part, fingerprint, layout, turns``.

    ``record`` is JSON, and ``part`` orders the records of a multi-record conversation. Null roles
    and texts become empty strings, and non-string values are serialized as JSON. A record that
    matches no layout has a null ``layout`` and no turns; count those by ``fingerprint`` to find
    unsupported schemas. Null or malformed records also have a null fingerprint. Other columns are
    ignored.
    """

    def convert_rows(rows: Iterable[tuple]) -> Iterator[tuple]:
        layout_cache: dict[str, Layout | None] = {}
        for conv_id, part, raw_json in rows:
            try:
                record = json.loads(raw_json, strict=False)
                paths = set(field_paths(record))
            except (ValueError, RecursionError):
                yield conv_id, part, None, None, []
                continue
            fingerprint = xxh3_64_hexdigest(json.dumps(sorted(paths)).encode())
            if fingerprint not in layout_cache:
                if len(layout_cache) == _FINGERPRINT_CACHE_SIZE:
                    layout_cache.clear()
                layout_cache[fingerprint] = _select_layout(paths, layouts)
            layout = layout_cache[fingerprint]
            turns = (
                [turn for rule in layout.rules for turn in rule.apply(record)]
                if layout
                else []
            )
            yield conv_id, part, fingerprint, layout and layout.name, turns

    id_cols = [col(name).cast("long") for name in ("conv_id", "part")]
    return map_rows(
        records.select(*id_cols, to_valid_utf8("record").alias("record")),
        convert_rows,
        "conv_id long, part long, fingerprint string, layout string, "
        "turns array<struct<role: string, text: string>>",
    )


def explode_turns(converted: DataFrame) -> DataFrame:
    """Explode ``convert_records`` output to a ``conv_id, part, place, role, text`` row per turn."""
    turns = converted.select(
        "conv_id", "part", posexplode("turns").alias("place", "turn")
    )
    return turns.select("conv_id", "part", "place", "turn.*")


def field_paths(value: object, path: str = "") -> Iterator[str]:
    """Yield every field path, such as ``messages[].role``, omitting values and list indices."""
    if isinstance(value, dict):
        for name, child in value.items():
            yield (child_path := f"{path}.{name}" if path else name)
            yield from field_paths(child, child_path)
    elif isinstance(value, list):
        for child in value:
            yield from field_paths(child, f"{path}[]")


def _select_layout(paths: set[str], layouts: Sequence[Layout]) -> Layout | None:
    def count_matched_paths(layout: Layout) -> int:
        return sum(path in paths for rule in layout.rules for path in rule.paths())

    candidates = [
        layout for layout in layouts if all(rule.fits(paths) for rule in layout.rules)
    ]
    return max(candidates, key=count_matched_paths, default=None)


def _get_by_path(value: object, path: str) -> object:
    for name in filter(None, path.split(".")):
        value = value.get(name) if isinstance(value, dict) else None
    return value


def _field_to_text(value: object) -> str:
    """Convert a field to text, concatenating the texts of a list of content parts."""
    parts = value if isinstance(value, list) else [value]
    parts = [
        part.get("text", part) if isinstance(part, dict) else part for part in parts
    ]
    texts = (
        part if isinstance(part, str) else json.dumps(part, ensure_ascii=False)
        for part in parts
        if part is not None
    )
    # JSON can contain unpaired surrogates, which can't be encoded as UTF-8.
    return "".join(texts).encode(errors="replace").decode()
