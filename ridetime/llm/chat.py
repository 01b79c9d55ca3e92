"""Format conversations for training from a declarative template, using only the DataFrame API.

The template is a finite-state machine whose states are the roles. It defines the allowed role
transitions, each role's turn delimiters, and which text is included in the loss.
"""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridetime.llm.expressions import null_to_empty

PART_TURNS = 1024

# Special states. Role states are numbered from 1.
_START, _REJECTED = 0, -1


@dataclass(frozen=True)
class Role:
    opens: str
    closes: str
    followed_by: tuple[str, ...]
    may_begin: bool = False
    may_end: bool = False
    loss_on_text: bool = False
    loss_on_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    begin: str
    roles: Mapping[str, Role]
    # Delimiters for unknown roles: before the name, between name and text, and after the text.
    other: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[END]")

    @property
    def controls(self) -> list[str]:
        delimiters = [
            delim for role in self.roles.values() for delim in (role.opens, role.closes)
        ]
        return list(dict.fromkeys([self.begin, *delimiters, *self.other]))

    def __post_init__(self):
        """Reject delimiters that are ambiguous next to text, an escape sequence or each other."""
        for delim, other in product(self.controls, repeat=2):
            overlaps = any(
                other.startswith(delim[pos:]) for pos in range(1, len(delim))
            )
            if (
                overlaps
                or delim != other
                and delim in other
                or re.search(r"^[#\d;]|&", delim)
            ):
                raise ValueError(
                    f"The mark {delim!r} can't be told from its surroundings."
                )
        if len({role.opens for role in self.roles.values()}) < len(self.roles):
            raise ValueError("Each role needs an opening mark of its own.")


INSTRUCT = ChatTemplate(
    begin="<s>",
    roles={
        "system": Role("[SYS]", "[/SYS]", followed_by=("user",), may_begin=True),
        "user": Role("[INST]", "[/INST]", followed_by=("assistant",), may_begin=True),
        "assistant": Role(
            "[REPLY]", "</s>", followed_by=("user",), may_end=True, loss_on_text=True
        ),
    },
)


def format_conversations(
    turns: DataFrame, template: ChatTemplate = INSTRUCT, part_turns: int = PART_TURNS
) -> DataFrame:
    """Convert ``(conv_id, turn, role, text)`` rows into formatted text with a loss mask.

    Each output row is one ``part`` of a conversation, covering ``part_turns`` consecutive turn
    numbers. A typical conversation fits in one part, while a very long one is split across tasks.
    A row has ``segments`` of ``(text, loss)``, their concatenation ``text``, and ``loss_spans`` of
    ``(start, length)`` in zero-based code points. ``parts``, ``in_order`` (all role transitions are
    valid) and ``complete`` (in order, and the last role may end) describe the whole conversation.

    Out-of-order conversations are still formatted. Every row is a turn, including duplicates, and
    turns are sorted by turn number (nulls last), role and text. Null texts and roles are treated
    as empty, and rows with a null ``conv_id`` form one conversation.
    """
    turn = F.col("turn").cast("long")
    turns_df = turns.select(
        "conv_id",
        F.call_function("div", turn, F.lit(part_turns)).alias("part"),
        F.struct(
            turn.isNull().alias("is_unnumbered"),
            turn.alias("turn"),
            null_to_empty("role").alias("role"),
            null_to_empty("text").alias("text"),
        ).alias("turn"),
    )
    # Union the validation results in as extra rows so that the text is shuffled only once.
    parts_df = (
        turns_df.unionByName(_validate_turn_order(turns_df, template), True)
        .groupBy("conv_id", "part")
        .agg(
            F.sort_array(F.collect_list("turn")).alias("turns"),
            F.max("verdict").alias("verdict"),
        )
    )
    prefix = F.array_repeat(
        _segment(F.lit(template.begin)), F.col("verdict.is_first").cast("int")
    )
    body = F.flatten(F.transform("turns", lambda turn: _turn_segments(turn, template)))
    segmented_df = parts_df.select(
        "*", "verdict.*", F.concat(prefix, body).alias("segments")
    )
    return segmented_df.select(
        "conv_id",
        "part",
        "parts",
        "in_order",
        "complete",
        "segments",
        F.array_join("segments.text", "").alias("text"),
        _loss_spans(F.col("segments")).alias("loss_spans"),
    )


def parse_turns(formatted: Column | str, template: ChatTemplate = INSTRUCT) -> Column:
    """Parse formatted text back into an array of ``(role, text)`` structs."""
    before, between, after = template.other
    openings = [re.escape(role.opens) for role in template.roles.values()]
    openings.append(f"{re.escape(before)}.*?{re.escape(between)}")
    closings = [after, *(role.closes for role in template.roles.values())]
    pattern = F.lit(
        f"(?s)({'|'.join(openings)})(.*?)(?:{'|'.join(map(re.escape, closings))})"
    )

    def parse_turn(opening: Column, text: Column) -> Column:
        name = F.substring(
            opening, len(before) + 1, F.length(opening) - len(before + between)
        )
        role = unescape(name, template)
        for role_name, role_spec in template.roles.items():
            role = F.when(opening == role_spec.opens, role_name).otherwise(role)
        return F.struct(role.alias("role"), unescape(text, template).alias("text"))

    return F.zip_with(
        *(F.regexp_extract_all(formatted, pattern, group) for group in (1, 2)),
        parse_turn,
    )


def escape(text: Column, template: ChatTemplate = INSTRUCT) -> Column:
    """Escape ``&`` and the first character of each control string as ``&#<code point>;``."""
    for plain, escaped in _build_escape_pairs(template):
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column, template: ChatTemplate = INSTRUCT) -> Column:
    for plain, escaped in reversed(_build_escape_pairs(template)):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def _build_escape_pairs(template: ChatTemplate) -> list[tuple[str, str]]:
    return [
        (plain, f"&#{ord(plain[0])};{plain[1:]}") for plain in ["&", *template.controls]
    ]


def _validate_turn_order(turns_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Validate role transitions within each part, then across parts, without reading the text."""
    states = {name: state_id for state_id, name in enumerate(template.roles, 1)}
    transition = _build_transition_fn(template, states)
    sorted_turns = F.sort_array(F.collect_list(F.col("turn").dropFields("text")))
    path = F.transform(
        sorted_turns, lambda turn: F.array_position(F.lit(list(states)), turn["role"])
    )
    paths_df = turns_df.groupBy("conv_id", "part").agg(path.alias("path"))
    path = F.col("path")
    summaries_df = paths_df.select(
        "conv_id",
        "part",
        path[0].alias("first"),
        F.element_at(path, -1).alias("last"),
        F.aggregate(F.slice(path, 2, F.size(path)), path[0], transition).alias(
            "reached"
        ),
    )

    ordered_window = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("part"))
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lagged_df = summaries_df.withColumn("previous", F.lag("last").over(ordered_window))
    entry_state = transition(F.coalesce("previous", F.lit(_START)), F.col("first"))
    in_order = F.min(F.least(entry_state, "reached")).over(full_window) != _REJECTED
    accepting_states = [
        states[name] for name, role in template.roles.items() if role.may_end
    ]
    validation = F.struct(
        F.isnull("previous").alias("is_first"),
        F.count("*").over(full_window).alias("parts"),
        in_order.alias("in_order"),
        (in_order & F.last("last").over(full_window).isin(accepting_states)).alias(
            "complete"
        ),
    )
    return lagged_df.select("conv_id", "part", validation.alias("verdict"))


def _build_transition_fn(
    template: ChatTemplate, states: dict[str, int]
) -> Callable[[Column, Column], Column]:
    allowed = {
        _START: [
            states[name] for name, role in template.roles.items() if role.may_begin
        ]
    }
    for name, role in template.roles.items():
        allowed[states[name]] = [states[next_role] for next_role in role.followed_by]

    def transition(state: Column, role: Column) -> Column:
        matches = F.array(
            *(
                (state == source) & role.isin(targets)
                for source, targets in allowed.items()
            )
        )
        return F.when(F.array_contains(matches, True), role).otherwise(_REJECTED)

    return transition


def _segment(text: Column, loss: bool = False) -> Column:
    return F.struct(text.alias("text"), F.lit(loss).alias("loss"))


def _turn_segments(turn: Column, template: ChatTemplate) -> Column:
    text = escape(turn["text"], template)
    before, between, after = map(F.lit, template.other)
    opening = F.concat(before, escape(turn["role"], template), between)
    segments = F.array(_segment(opening), _segment(text), _segment(after))
    for name, role in template.roles.items():
        role_segments = F.array(
            _segment(F.lit(role.opens)),
            _segment(text, role.loss_on_text),
            _segment(F.lit(role.closes), role.loss_on_closing),
        )
        segments = F.when(turn["role"] == name, role_segments).otherwise(segments)
    return segments


def _loss_spans(segments: Column) -> Column:
    def add_segment(acc: Column, segment: Column) -> Column:
        length = F.length(segment["text"])
        span = F.struct(acc["end"].alias("start"), length.alias("length"))
        spans = F.concat(
            acc["spans"], F.array_repeat(span, segment["loss"].cast("int"))
        )
        return F.struct((acc["end"] + length).alias("end"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, length: int>>")
    initial = F.struct(F.lit(0).alias("end"), empty_spans.alias("spans"))
    return F.aggregate(segments, initial, add_segment)["spans"]
