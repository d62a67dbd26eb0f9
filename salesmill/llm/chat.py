"""Format chat turns as training text with a loss mask, using only DataFrame expressions."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    floor,
    lag,
    lit,
    max_by,
    posexplode,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    transform,
)

_ESCAPE = "\\u"
_TURNS_PER_BLOCK = 1024
_LAST_BLOCK = 2**63 - 1


def _default_transitions() -> dict[str | None, tuple[str, ...]]:
    return {
        None: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``opening``, role, ``separator``, text, ``closing``.

    ``transitions`` is a state machine that maps the previous role (None at the start) to the roles allowed next.
    A conversation must end in one of ``final_states``. The loss mask includes the texts of ``trained_roles`` and,
    if ``train_closing`` is set, their closing markers.

    When a marker or a ``reserved`` string occurs in a text, its first character is escaped as ``\\uXXXX``, as is
    the backslash of any existing ``\\u``. This prevents a text from injecting a turn and keeps escaping reversible.
    """

    opening: str = "<turn>"
    separator: str = "\n"
    closing: str = "</turn>\n"
    reserved: Sequence[str] = ()
    trained_roles: Sequence[str] = ("assistant",)
    train_closing: bool = False
    transitions: Mapping[str | None, Sequence[str]] = field(
        default_factory=_default_transitions
    )
    final_states: Sequence[str] = ("assistant",)

    def __post_init__(self):
        for token in self._controls(in_role=True):
            if (
                not token
                or token[0].isalnum()
                or "\\" in token
                or ord(token[0]) > 0xFFFF
            ):
                raise ValueError(
                    f"{token!r} must start with punctuation or white space and hold no backslash"
                )
        for marker in (self.separator, self.closing):
            if marker[0] in marker[1:]:
                raise ValueError(
                    f"{marker!r} repeats its first character, so its start would be ambiguous"
                )

    def escape(self, text: Column, in_role: bool = False) -> Column:
        for token in (_ESCAPE, *self._controls(in_role)):
            pattern = f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            text = regexp_replace(text, pattern, "\\" + _escape_character(token[0]))
        return text

    def unescape(self, text: Column) -> Column:
        for character in dict.fromkeys(
            token[0] for token in (*self._controls(in_role=True), _ESCAPE)
        ):
            text = replace(text, lit(_escape_character(character)), lit(character))
        return text

    def allows(self, state: Column, role: Column) -> Column:
        is_allowed = lit(False)
        for from_state, next_roles in self.transitions.items():
            is_allowed |= state.eqNullSafe(from_state) & role.isin(*next_roles)
        return is_allowed

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation back into an array of ``(role, text)`` structs."""

        def parse_turn(raw_turn: Column) -> Column:
            parts = split(
                substr(raw_turn, lit(len(self.opening) + 1)),
                re.escape(self.separator),
                2,
            )
            return struct(
                self.unescape(parts[0]).alias("role"),
                self.unescape(parts[1]).alias("text"),
            )

        return transform(
            array_remove(split(formatted, re.escape(self.closing)), ""), parse_turn
        )

    def trained_text(self, segments: Column) -> Column:
        """Unescape the segments included in the loss mask and concatenate them in order."""
        loss_segments = F.filter(segments, lambda segment: segment["loss"])
        return array_join(
            transform(loss_segments, lambda segment: self.unescape(segment["text"])), ""
        )

    def _controls(self, in_role: bool) -> list[str]:
        markers = [self.opening.rstrip(), self.closing.rstrip(), *self.reserved]
        return [*markers, self.separator] if in_role else markers


def build_chat_segments(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Explode each ``(conv_id, turn, role, text)`` row into three segments: header, escaped text and closing marker.

    The result has ``conv_id``, ``position`` (a struct sort key within the conversation), ``role``, ``text``,
    ``loss`` and ``allowed``, which is false for an invalid role transition. No turn is dropped, and other columns
    are ignored. A null role or text is treated as empty, and null ids form one conversation. Positions are ordered
    by turn (nulls last), then by role and text. Duplicate rows become separate turns.

    Conversations are partitioned into blocks of 1,024 turn numbers so that very long ones are spread across tasks.
    Each block is seeded with the final state of the previous block.
    """
    block = floor(col("turn") / _TURNS_PER_BLOCK)
    normalized_turns = turns.select(
        "conv_id",
        coalesce(block, lit(_LAST_BLOCK)).alias("block"),
        "turn",
        coalesce("role", lit("")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    end_states = normalized_turns.groupBy("conv_id", "block").agg(
        F.max(struct("turn", "role"))["role"].alias("role")
    )
    start_states = end_states.withColumn(
        "role", lag("role").over(Window.partitionBy("conv_id").orderBy("block"))
    )
    is_turn = col("text").isNotNull()
    block_window = Window.partitionBy("conv_id", "block").orderBy(
        is_turn, "turn", "role", "text"
    )
    turns_with_state = (
        normalized_turns.unionByName(
            start_states.where(col("role").isNotNull()), allowMissingColumns=True
        )
        .withColumns(
            {
                "state": lag("role").over(block_window),
                "number": row_number().over(block_window),
            }
        )
        .where(is_turn)
    )

    role = col("role")
    is_trained = role.isin(*template.trained_roles)
    header = concat(
        lit(template.opening),
        template.escape(role, in_role=True),
        lit(template.separator),
    )
    layout = [
        (header, lit(False)),
        (template.escape(col("text")), is_trained),
        (lit(template.closing), is_trained & lit(template.train_closing)),
    ]
    parts = array(
        *(struct(text.alias("text"), loss.alias("loss")) for text, loss in layout)
    )
    is_allowed = template.allows(col("state"), role).alias("allowed")
    segments = turns_with_state.select(
        "conv_id", "block", "number", "role", is_allowed, posexplode(parts)
    )
    position = struct("block", "number", col("pos").alias("part")).alias("position")
    return segments.select(
        "conv_id", position, "role", "col.text", "col.loss", "allowed"
    )


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Build one training example per conversation.

    The result has ``conv_id``, ``text``, ``segments`` of ``(text, loss)``, ``n_out_of_order`` (the number of invalid
    role transitions) and ``well_formed`` (true if there are none and the conversation ends in a final state).

    Each example is one row and must fit in a task's memory. Use :func:`build_chat_segments` for longer conversations.
    """
    chats = build_chat_segments(turns, template).groupBy("conv_id")
    aggregated = chats.agg(
        sort_array(collect_list(struct("position", "text", "loss"))).alias("segments"),
        count_if(~col("allowed") & (col("position.part") == 0)).alias("n_out_of_order"),
        max_by("role", "position").alias("last_state"),
    )
    return aggregated.select(
        "conv_id",
        array_join("segments.text", "").alias("text"),
        transform("segments", lambda segment: segment.dropFields("position")).alias(
            "segments"
        ),
        "n_out_of_order",
        (
            (col("n_out_of_order") == 0)
            & col("last_state").isin(*template.final_states)
        ).alias("well_formed"),
    )


def _escape_character(character: str) -> str:
    return f"{_ESCAPE}{ord(character):04x}"
