"""Reconstruct conversations from event logs and render them as training text with a loss mask.

Only built-in Spark expressions are used. Event text is shuffled once.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from logweir.functions.syntax import is_in, literal
from logweir.operators.frames import extend, summarise

EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")

_PART_KEYS = ["conv_id", "part"]
_MESSAGE_KEYS = [*_PART_KEYS, "turn", "message_id"]
_LAST_PART = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``begin``, role, ``separator``, text, ``end``.

    Text is escaped by doubling backslashes and inserting one after the first character of each
    marker. Escaping is reversible and prevents text from being parsed as a turn boundary.
    """

    begin: str = "### "
    separator: str = ": "
    end: str = "</turn>\n"

    def __post_init__(self):
        if any(
            len(marker) < 2 or "\\" in marker
            for marker in (*self._markers, self.separator)
        ):
            raise ValueError("markers need two characters or more, and no backslash")
        for marker in (self.separator, self.end):
            if any(marker.endswith(marker[:size]) for size in range(1, len(marker))):
                raise ValueError(
                    f"{marker!r} ends as it begins, so its place would be ambiguous"
                )

    @property
    def _markers(self) -> tuple[str, str]:
        return self.begin.strip(), self.end.strip()

    def head(self, role: str) -> str:
        """Return a SQL expression for the header that precedes a turn's text."""
        escaped = self.escape(role, self.separator)
        return f"concat({literal(self.begin)}, {escaped}, {literal(self.separator)})"

    def escape(self, text: str, *extra_markers: str) -> str:
        """Return a SQL expression that escapes the template markers and ``extra_markers``."""
        marker_patterns = [
            f"{re.escape(m[0])}(?={re.escape(m[1:])})"
            for m in (*self._markers, *extra_markers)
        ]
        pattern = literal("|".join([r"\\", *marker_patterns]))
        replacement = literal(r"$0\\")
        return f"regexp_replace({text}, {pattern}, {replacement})"

    def unescape(self, text: str) -> str:
        """Return a SQL expression that reverses ``escape``."""
        pattern = literal(r"(?s)\\(.)")
        return f"regexp_replace({text}, {pattern}, {literal('$1')})"

    def turns(self, formatted: str) -> str:
        """Return a SQL expression parsing rendered text into an array of (``role``, ``text``)."""
        raw_turns = (
            f"array_remove(split({formatted}, {literal(re.escape(self.end))}), '')"
        )
        fields = f"split(substr(t, {len(self.begin) + 1}), {literal(re.escape(self.separator))}, 2)"
        turn = f"named_struct('role', {self.unescape('h[0]')}, 'text', {self.unescape('h[1]')})"
        return f"transform(transform({raw_turns}, t -> {fields}), h -> {turn})"

    def masked(self, formatted: str, spans: str) -> str:
        """Return a SQL expression for the array of unescaped texts covered by the loss mask."""
        text = self.unescape(f"substr({formatted}, s.start + 1, s.length)")
        return f"transform({spans}, s -> {text})"


def reconstruct_messages(events: DataFrame, turns_per_part: int = 128) -> DataFrame:
    """Aggregate events into messages: ``conv_id``, ``part``, ``turn``, ``message_id``, role, text.

    Events have ``conv_id``, ``turn``, ``message_id``, ``seq``, ``kind``, ``role`` and ``text``;
    other columns are ignored. Each message's events are applied in ``seq`` order. A ``delta``
    appends text. A ``message``, ``edit`` or ``regenerate`` overwrites all earlier text, and a
    ``delete`` removes the message until one of those three follows. The latest non-null role is
    used.

    Null text and a missing role default to the empty string. A null kind defaults to ``message``,
    and a null ``seq`` sorts first. Ties on ``seq`` put deltas last, then sort by kind and text.
    Repeated events are deduplicated. Events with an unknown kind or null ``conv_id`` are dropped.
    """
    valid_events = events.selectExpr(
        "conv_id",
        f"{_part_index(turns_per_part)} AS part",
        "turn",
        "message_id",
        "seq",
        "coalesce(kind, 'message') AS kind",
        "role",
        "coalesce(text, '') AS text",
    ).filter(f"conv_id IS NOT NULL AND {is_in('kind', EVENT_KINDS)}")
    flagged_events = extend(
        valid_events.repartition(*_PART_KEYS),
        stands=f"""count_if(kind <> 'delta') OVER (
            PARTITION BY {", ".join(_MESSAGE_KEYS)}
            ORDER BY seq DESC, kind = 'delta' DESC, kind DESC, text DESC
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0""",
    )
    # Superseded events are never collected, so memory per message is bounded by its final text.
    active_chunks = (
        "collect_set(struct(seq, kind = 'delta' AS late, text)) FILTER (WHERE stands)"
    )
    messages = summarise(
        flagged_events,
        _MESSAGE_KEYS,
        role="coalesce(max_by(role, struct(seq, role)) FILTER (WHERE role IS NOT NULL), '')",
        text=f"array_join(sort_array({active_chunks}).text, '')",
        deleted="bool_or(stands AND kind = 'delete')",
    )
    return messages.filter("NOT deleted").drop("deleted")


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    train_on: Sequence[str] = ("assistant",),
    turns_per_part: int = 128,
) -> DataFrame:
    """Render the output of ``reconstruct_messages`` with a loss mask for the ``train_on`` roles.

    Output columns are ``conv_id``, ``part``, ``is_whole``, ``n_turns``, ``formatted`` and
    ``loss_spans``. A span's zero-based ``start`` and ``length`` count code points of ``formatted``.

    Each row covers ``turns_per_part`` turn numbers, so very long conversations are split across
    tasks. Concatenating the rows in ``part`` order gives the full conversation. Messages with a
    null turn sort last, and messages within a turn sort by role and text. A conversation with no
    messages produces no rows.
    """
    escaped_messages = extend(
        reconstruct_messages(events, turns_per_part),
        head=template.head("role"),
        body=template.escape("text"),
    )
    with_offsets = extend(
        escaped_messages,
        start=f"""length(head) + coalesce(sum(length(head) + length(body) + {len(template.end)})
            OVER (PARTITION BY conv_id, part ORDER BY turn, role, text
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)""",
    )
    turns = f"collect_list(struct(start, concat(head, body, {literal(template.end)}) AS text))"
    spans = "collect_list(struct(int(start) AS start, length(body) AS length))"
    rendered = summarise(
        with_offsets,
        _PART_KEYS,
        n_turns="count(*)",
        formatted=f"array_join(sort_array({turns}).text, '')",
        loss_spans=f"sort_array({spans} FILTER (WHERE {is_in('role', train_on)}))",
    )
    parts = events.selectExpr(
        "conv_id", f"{_part_index(turns_per_part)} AS part"
    ).distinct()
    flagged_parts = extend(parts, is_whole="count(*) OVER (PARTITION BY conv_id) = 1")
    return flagged_parts.join(rendered, _PART_KEYS)


def _part_index(turns_per_part: int) -> str:
    return f"coalesce(turn DIV {turns_per_part}, {_LAST_PART})"
