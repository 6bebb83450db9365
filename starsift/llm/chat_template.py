"""Render chat turns as training text with a loss mask, in a format that round-trips losslessly.

A conversation's text is the ordered concatenation of its turns' segments. Each segment stays in its
own row, so no task has to hold a full conversation in memory.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring,
    when,
)

from starsift.llm.tasks import to_valid_utf8


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters used to render chat turns.

    ``marks`` maps each role to its opening and closing delimiters. Any other role is rendered as
    ``other[0] role other[1] text other[2]``. Every delimiter must contain one of the control tokens
    in ``controls``, which must have at least two characters and no backslash. No opening delimiter
    may be a prefix of another.
    """

    marks: Mapping[str, tuple[str, str]]
    other: tuple[str, str, str]
    controls: tuple[str, ...]
    trained_roles: tuple[str, ...] = ("assistant",)

    def escape(self, text: Column) -> Column:
        """Double every backslash, and insert one after the first character of a control token."""
        escaped = replace(text, lit("\\"), lit("\\\\"))
        patterns = [
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.controls
        ]
        first_chars = re.escape("".join(sorted({token[0] for token in self.controls})))
        return regexp_replace(
            escaped, f"(?=[{first_chars}])(?:{'|'.join(patterns)})", r"$0\\"
        )

    @staticmethod
    def unescape(text: Column) -> Column:
        """Reverse ``escape``."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")


INSTRUCT_TEMPLATE = ChatTemplate(
    marks={
        "system": ("<<SYS>>\n", "\n<</SYS>>\n"),
        "user": ("[INST] ", " [/INST]\n"),
        "assistant": ("<s>", "</s>\n"),
    },
    other=("[ROLE]", "[/ROLE]", "</s>\n"),
    controls=(
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "[ROLE]",
        "[/ROLE]",
    ),
)


def turn_order() -> list[Column]:
    """Return the sort keys within a conversation: null parts last, ties broken by segment text."""
    return [asc_nulls_last("part"), asc("place"), asc("segment")]


def format_turns(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Render each canonical turn as ``conv_id, part, place, segment, loss_start, loss_chars``.

    The loss mask covers ``loss_chars`` code points of the segment from the zero-based offset
    ``loss_start``. It spans the escaped text for trained roles and is empty otherwise. Null roles
    and texts become empty strings, null IDs and duplicate rows are kept, and other columns are
    ignored.
    """
    role, body = col("role"), col("body")
    role_prefix, role_suffix, turn_suffix = map(lit, template.other)
    opening = concat(role_prefix, template.escape(role), role_suffix)
    closing = turn_suffix
    for role_name, (prefix, suffix) in template.marks.items():
        opening = when(role == role_name, prefix).otherwise(opening)
        closing = when(role == role_name, suffix).otherwise(closing)
    key_cols = ("conv_id", "part", "place")
    escaped = turns.select(
        *key_cols,
        to_valid_utf8("role").alias("role"),
        template.escape(to_valid_utf8()).alias("body"),
    )
    return escaped.select(
        *key_cols,
        concat(opening, body, closing).alias("segment"),
        length(opening).alias("loss_start"),
        when(role.isin(*template.trained_roles), length(body))
        .otherwise(0)
        .alias("loss_chars"),
    )


def parse_segments(
    segments: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Parse each segment, adding unescaped ``role``, ``text`` and ``loss_text`` columns."""
    segment = col("segment")
    fallback_pattern = "(?s)^{}(.*?){}(.*){}\\z".format(*map(re.escape, template.other))
    role, body = (regexp_extract(segment, fallback_pattern, group) for group in (1, 2))
    role = template.unescape(role)
    for role_name, (prefix, suffix) in template.marks.items():
        content = substring(
            segment, len(prefix) + 1, length(segment) - len(prefix + suffix)
        )
        role = when(segment.startswith(prefix), role_name).otherwise(role)
        body = when(segment.startswith(prefix), content).otherwise(body)
    loss_text = substring(segment, col("loss_start") + 1, col("loss_chars"))
    return segments.withColumns(
        {
            "role": role,
            "text": template.unescape(body),
            "loss_text": template.unescape(loss_text),
        }
    )
