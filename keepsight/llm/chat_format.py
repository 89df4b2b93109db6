"""Format conversations for training from a declarative chat template, using only DataFrame operations.

The template defines each role's markers, which turns contribute to the training loss, and a
finite-state machine for the allowed role order. The input has the columns `conv_id`, `turn`,
`role` and `text`.

All functions order turns by `turn` with nulls last, breaking ties by role and then text. Duplicate
rows are kept. Null text is treated as empty, and a null role as the unknown role "". Rows with a null
`conv_id` form one conversation. A conversation that fails validation is flagged but still fully formatted.
Nothing is truncated, empty input returns an empty result, and other columns are ignored.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    floor,
    isnull,
    lit,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from keepsight.core.skew import lookup_join
from keepsight.llm.rows import compound_key
from keepsight.llm.texts import whole_text

ESCAPE = "\\"
REJECT_STATE = "refused"

_TURNS_PER_PIECE = 4096
_VALIDATION_COLUMNS = ("end_state", "valid", "complete")


class Role(NamedTuple):
    """A role's opening and closing markers, and whether its text and closing marker contribute to the loss."""

    opening: str
    closing: str
    loss: bool = False
    closing_loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Role markers and turn order rules. `transitions` maps each state to its allowed roles and their next states.

    The first state is the initial state, and a conversation is complete if it ends in one of `final_states`.
    A turn with an unknown role is rendered as its role and text, delimited by the three `unknown_markers`.
    """

    roles: Mapping[str, Role]
    transitions: Mapping[str, Mapping[str, str]]
    final_states: tuple[str, ...]
    unknown_markers: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")

    def __post_init__(self) -> None:
        edges = [
            edge
            for state_edges in self.transitions.values()
            for edge in state_edges.items()
        ]
        referenced_states = {state for _, state in edges} | set(self.final_states)
        if not referenced_states <= set(self.transitions) - {REJECT_STATE} or not {
            role for role, _ in edges
        } <= set(self.roles):
            raise ValueError(
                "The machine names a role or a state that the template lacks."
            )
        if len(
            {role.opening for role in self.roles.values()} - set(self.closings)
        ) < len(self.roles):
            raise ValueError("Each role needs an opening marker of its own.")
        for first, second in product(self.markers, repeat=2):
            overlap = any(
                second.startswith(first[offset:]) for offset in range(1, len(first))
            )
            if (
                len(first) < 2
                or ESCAPE in first
                or overlap
                or (first != second and first in second)
            ):
                raise ValueError(
                    f"The markers {first!r} and {second!r} couldn't be told apart from escaped text."
                )

    @property
    def closings(self) -> list[str]:
        """The markers that end a turn."""
        return [
            *(role.closing for role in self.roles.values()),
            self.unknown_markers[-1],
        ]

    @property
    def markers(self) -> list[str]:
        """All distinct markers, sorted."""
        return sorted(
            {
                *(role.opening for role in self.roles.values()),
                *self.closings,
                *self.unknown_markers,
            }
        )


INSTRUCTION_TEMPLATE = ChatTemplate(
    roles={
        "system": Role("<<SYS>>", "<</SYS>>"),
        "user": Role("[INST]", "[/INST]"),
        "assistant": Role("<s>", "</s>", loss=True),
        "tool": Role("[TOOL_RESULTS]", "[/TOOL_RESULTS]"),
    },
    transitions={
        "start": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "informed"},
        "informed": {"tool": "informed", "assistant": "answered"},
    },
    final_states=("answered",),
)


def check_turn_order(
    turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Validate turn order, returning `end_state`, `valid` and `complete` for each conversation.

    Long conversations are never collected in one task. Each chunk is evaluated from every start state,
    and the resulting state transitions are composed in order.
    """
    return _run_state_machine(turns, template).select(_conv_id(), *_VALIDATION_COLUMNS)


def format_turns(
    turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Return each turn's (`text`, `loss`) `segments` and validation columns, for conversations of any size."""
    segments = _build_segments(template, col("role"), col("text")).alias("segments")
    validated_df = lookup_join(
        _normalize_turns(turns), _run_state_machine(turns, template), "key"
    )
    return validated_df.select(
        _conv_id(), "turn", "role", segments, *_VALIDATION_COLUMNS
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Return one training example per conversation: `segments`, their concatenated `text`, and validation columns.

    Each example is a single row, so it must fit in a task's memory. `format_turns` has no such limit.
    """
    grouped_df = (
        _normalize_turns(turns)
        .groupBy("key")
        .agg(_collect_sorted("unnumbered", "turn", "role", "text").alias("turns"))
    )
    segments = flatten(
        transform(
            "turns", lambda turn: _build_segments(template, turn["role"], turn["text"])
        )
    )
    validated_df = grouped_df.join(
        _run_state_machine(turns, template).hint("shuffle_hash"), "key"
    )
    examples_df = validated_df.select(
        _conv_id(), segments.alias("segments"), *_VALIDATION_COLUMNS
    )
    return examples_df.withColumn("text", concat_ws("", "segments.text"))


def escape(text: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> Column:
    """Double every backslash, and escape every marker by inserting a backslash after its first character."""
    text = replace(text, lit(ESCAPE), lit(2 * ESCAPE))
    for marker in template.markers:
        text = replace(text, lit(marker), lit(marker[0] + ESCAPE + marker[1:]))
    return text


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by `escape`."""
    return regexp_replace(text, f"(?s){re.escape(ESCAPE)}(.)", "$1")


def extract_loss_text(segments: Column) -> Column:
    """Concatenate the segments that contribute to the loss, without separators, and unescape the result."""
    return unescape(
        concat_ws("", F.filter(segments, lambda segment: segment["loss"])["text"])
    )


def parse_turns(
    formatted: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> Column:
    """Parse formatted text back into an array of (`role`, `text`) turns."""

    def build_turn(role: Column, text: Column) -> Column:
        return struct(role.alias("role"), unescape(text).alias("text"))

    def strip_prefix(marker: str, raw_turn: Column) -> Column:
        return substr(raw_turn, lit(len(marker) + 1))

    def parse_turn(raw_turn: Column) -> Column:
        opening, separator, _ = template.unknown_markers
        name, text = (
            substring_index(strip_prefix(opening, raw_turn), separator, side)
            for side in (1, -1)
        )
        known_role_cases = (
            when(
                raw_turn.startswith(role.opening),
                build_turn(lit(role_name), strip_prefix(role.opening, raw_turn)),
            )
            for role_name, role in template.roles.items()
        )
        return coalesce(*known_role_cases, build_turn(unescape(name), text))

    raw_turns = split(formatted, "|".join(map(re.escape, template.closings)))
    return transform(array_remove(raw_turns, ""), parse_turn)


def _normalize_turns(turns: DataFrame) -> DataFrame:
    text_columns = (whole_text(name).alias(name) for name in ("role", "text"))
    return turns.select(
        compound_key("conv_id").alias("key"),
        isnull("turn").alias("unnumbered"),
        "turn",
        *text_columns,
    )


def _conv_id() -> Column:
    return col("key.part_0").alias("conv_id")


def _run_state_machine(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    states = [*template.transitions, REJECT_STATE]
    roles = list(template.roles)
    transitions = [template.transitions.get(state, {}) for state in states]
    transition_table = lit(
        [
            [states.index(allowed.get(role, REJECT_STATE)) for role in (None, *roles)]
            for allowed in transitions
        ]
    )

    def run_from_state(start: Column) -> Column:
        return aggregate(
            "roles",
            start,
            lambda state, role: transition_table[state][
                array_position(lit(roles), role)
            ],
        )

    chunk_key = struct("unnumbered", floor(col("turn") / _TURNS_PER_PIECE)).alias(
        "piece"
    )
    chunks_df = (
        _normalize_turns(turns)
        .groupBy("key", chunk_key)
        .agg(_collect_sorted("turn", "role")["role"].alias("roles"))
    )
    chunk_states_df = chunks_df.withColumn(
        "outcome", transform(lit(list(range(len(states)))), run_from_state)
    )
    end_index = aggregate(
        _collect_sorted("piece", "outcome")["outcome"],
        lit(0),
        lambda state, next_states: next_states[state],
    )
    end_state = col("end_state")
    validation_flags = {
        "valid": end_state != REJECT_STATE,
        "complete": end_state.isin(*template.final_states),
    }
    return (
        chunk_states_df.groupBy("key")
        .agg(lit(states)[end_index].alias("end_state"))
        .withColumns(validation_flags)
    )


def _collect_sorted(*columns: str) -> Column:
    return sort_array(collect_list(struct(*columns)))


def _build_segments(template: ChatTemplate, role: Column, text: Column) -> Column:
    """Build a turn's three segments: opening marker, escaped text and closing marker."""

    def build_role_format(*values: Column) -> Column:
        return struct(
            *(
                value.alias(field)
                for field, value in zip(Role._fields, values, strict=True)
            )
        )

    def build_segment(content: Column, loss: Column) -> Column:
        return struct(content.alias("text"), loss.alias("loss"))

    opening, separator, closing = map(lit, template.unknown_markers)
    fallback_format = build_role_format(
        concat(opening, escape(role, template), separator),
        closing,
        lit(False),
        lit(False),
    )
    known_role_cases = (
        when(role == name, build_role_format(*map(lit, values)))
        for name, values in template.roles.items()
    )
    role_format = coalesce(*known_role_cases, fallback_format)
    return array(
        build_segment(role_format["opening"], lit(False)),
        build_segment(escape(text, template), role_format["loss"]),
        build_segment(role_format["closing"], role_format["closing_loss"]),
    )
