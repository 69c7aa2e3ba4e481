"""Format conversations as training text with a loss mask, using a declarative chat template.

A finite-state machine over the roles validates turn order and emits each turn's segments. Control strings in the
text are escaped, so content cannot inject a turn and the output can be parsed back losslessly.
Only built-in Spark functions are used.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.columns import sanitize_text
from tillbook.operators.joins import HotKeys
from tillbook.operators.sliced_windows import (
    next_row,
    with_sliced_windows,
    previous_row,
    running_sum,
)
from tillbook.storage.scratch import materialize

# The state is the role of the most recent turn, or one of these sentinels.
START, UNKNOWN = "(start)", "(unknown)"


@dataclass(frozen=True)
class RoleFormat:
    """A role's prefix and suffix, and whether its text and suffix are included in the loss mask."""

    prefix: str
    suffix: str
    loss: bool = False
    suffix_loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Formatting and turn-order validation rules for conversations.

    :param controls: reserved strings that are escaped in text. Every prefix and suffix must begin with one.
    :param follows: the roles allowed next in each state.
    :param final: the states in which a conversation may end.
    :param other: the fallback format for roles not in ``roles``. ``{role}`` in its prefix is replaced by the role name.
    """

    controls: Sequence[str]
    roles: Mapping[str, RoleFormat]
    follows: Mapping[str, Sequence[str]]
    final: Sequence[str]
    other: RoleFormat
    opening: str = ""

    def __post_init__(self):
        formats = [*self.roles.values(), self.other]
        markers = [
            self.other.prefix.partition("{role}")[2],
            *(m for f in formats for m in (f.prefix, f.suffix)),
        ]
        if not all(marker.startswith(tuple(self.controls)) for marker in markers):
            raise ValueError(
                "every prefix and suffix, and what follows {role}, must begin with a control string"
            )
        for control in self.controls:
            suffixes = [control[start:] for start in range(1, len(control))]
            has_overlap = any(
                other.startswith(tuple(suffixes)) or other in control != other
                for other in self.controls
            )
            if has_overlap or re.search("[&;]|^[0-9]*$", control):
                raise ValueError(
                    f"{control!r} could be pieced together from a text and a marker or an escape"
                )

    @property
    def _escapes(self) -> list[tuple[Column, Column]]:
        return [
            (F.lit(token), F.lit(f"&{index};"))
            for index, token in enumerate(["&", *self.controls])
        ]

    def escape(self, text: Column) -> Column:
        """Escape ``&`` as ``&0;`` and the n-th control string as ``&n;``."""
        return reduce(
            lambda acc, pair: F.replace(acc, pair[0], pair[1]), self._escapes, text
        )

    def unescape(self, text: Column) -> Column:
        return reduce(
            lambda acc, pair: F.replace(acc, pair[1], pair[0]),
            reversed(self._escapes),
            text,
        )


INSTRUCT_TEMPLATE = ChatTemplate(
    controls=(
        "<s>",
        "</s>",
        "[SYS]",
        "[/SYS]",
        "[INST]",
        "[/INST]",
        "[REPLY]",
        "[ROLE]",
        "[SAYS]",
        "[/ROLE]",
    ),
    roles={
        "system": RoleFormat("[SYS] ", "[/SYS]"),
        "user": RoleFormat("[INST] ", "[/INST]"),
        "assistant": RoleFormat("[REPLY] ", "</s>", loss=True),
    },
    follows={
        START: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    },
    final=("assistant",),
    other=RoleFormat("[ROLE]{role}[SAYS] ", "[/ROLE]"),
    opening="<s>",
)


def _build_segment(kind: str, text: Column, loss: bool = False) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"), text.alias("text"), F.lit(loss).alias("loss")
    )


def _build_role_segments(role_format: RoleFormat) -> Column:
    prefix = F.replace(
        F.lit(role_format.prefix), F.lit("{role}"), F.col("escaped_role")
    )
    return F.array(
        _build_segment("prefix", prefix),
        _build_segment("content", F.col("escaped_text"), role_format.loss),
        _build_segment("suffix", F.lit(role_format.suffix), role_format.suffix_loss),
    )


def _turn_sort_keys() -> list[Column]:
    return [F.col("turn").isNull(), F.col("turn"), F.col("role"), F.col("text")]


def _steps(turns_df: DataFrame) -> DataFrame:
    """Add each turn's ``position``, its previous state (``before``) and an ``is_last`` flag."""
    turn_window = Window.partitionBy("conv_id").orderBy(*_turn_sort_keys())
    return turns_df.withColumns(
        {
            "position": F.row_number().over(turn_window).cast("long") - 1,
            "before": F.lag("after", default=START).over(turn_window),
            "is_last": F.lead("after").over(turn_window).isNull(),
        }
    )


def _build_sliced_steps(turns_df: DataFrame) -> DataFrame:
    """Compute ``_steps`` for conversations too large for one task, using sliced windows over distinct rows and counts."""
    distinct_df = materialize(
        turns_df.groupBy(*turns_df.columns).agg(F.count("*").alias("copies"))
    )
    measures = {
        "through": running_sum(F.col("copies")),
        "earlier": previous_row("after"),
        "later": next_row("after"),
    }
    windowed_df = with_sliced_windows(
        distinct_df, measures, by=["conv_id"], order=_turn_sort_keys(), row_id="turn"
    )
    copy_number = F.col("copy")
    return windowed_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    ).withColumns(
        {
            "position": F.col("through") - F.col("copies") + copy_number - 1,
            "before": F.when(copy_number > 1, F.col("after")).otherwise(
                F.coalesce("earlier.after", F.lit(START))
            ),
            "is_last": F.col("later").isNull() & (copy_number == F.col("copies")),
        }
    )


def _apply_transitions(steps_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Emit each step's segments, with an error if its transition or the conversation's final state is invalid."""
    segments = _build_role_segments(template.other)
    is_allowed = F.lit(False)
    for role, role_format in template.roles.items():
        segments = F.when(
            F.col("after") == role, _build_role_segments(role_format)
        ).otherwise(segments)
    for state, next_roles in template.follows.items():
        is_allowed |= (F.col("before") == state) & F.col("after").isin(*next_roles)
    ends_early = F.col("is_last") & ~F.col("after").isin(*template.final)
    error = F.when(~is_allowed, F.format_string("%s after %s", "after", "before"))
    first_turn_segments = F.array_prepend(
        segments, _build_segment("opening", F.lit(template.opening))
    )
    return steps_df.withColumns(
        {f"escaped_{name}": template.escape(F.col(name)) for name in ("role", "text")}
    ).select(
        "conv_id",
        "position",
        F.when(F.col("before") == START, first_turn_segments)
        .otherwise(segments)
        .alias("segments"),
        error.when(ends_early, F.format_string("ends with %s", "after")).alias("error"),
    )


def _run_state_machine(turns_df: DataFrame, template: ChatTemplate) -> list[DataFrame]:
    """Return one DataFrame for regular conversations, which need a single shuffle, and one for hot keys, if any."""
    hot_keys = HotKeys(turns_df, ["conv_id"])
    next_state = (
        F.when(F.col("role").isin(*template.roles), F.col("role"))
        .otherwise(UNKNOWN)
        .alias("after")
    )
    sanitized_df = turns_df.select(
        "conv_id",
        "turn",
        *[sanitize_text(name).alias(name) for name in ("role", "text")],
        next_state,
    )
    step_dfs = [
        _steps(sanitized_df.filter(~hot_keys.is_hot)),
        *(
            [_build_sliced_steps(sanitized_df.filter(hot_keys.is_hot))]
            if hot_keys
            else []
        ),
    ]
    return [_apply_transitions(steps_df, template) for steps_df in step_dfs]


def build_turn_segments(
    turns_df: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Return ``position``, ``segments`` and ``error`` for each row of ``conv_id``, ``turn``, ``role`` and ``text``.

    A segment has a ``kind``, a ``text`` and a ``loss`` flag. ``error`` is null for a valid turn. Out-of-order turns
    are flagged but still formatted, so no data is lost. Null texts and roles become empty strings, null turns sort
    last, and ties are broken by role and text. Duplicate rows are kept as separate turns, rows with a null ``conv_id``
    form one conversation, other columns are ignored, and empty input gives empty output. Text length is unlimited.
    """
    return reduce(DataFrame.unionByName, _run_state_machine(turns_df, template))


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Return one row per conversation: ``conv_id``, the full ``text``, its ``segments`` and its first ``error``, if any.

    This aggregates the rows of ``build_turn_segments``. Use that directly for conversations too long for one value.
    """
    segments = F.flatten(
        F.sort_array(F.collect_list(F.struct("position", "segments")))["segments"]
    ).alias("segments")
    first_error = F.min_by(
        "error", F.when(F.col("error").isNotNull(), F.col("position"))
    ).alias("error")
    aggregated_dfs = [
        df.groupBy("conv_id").agg(segments, first_error)
        for df in _run_state_machine(turns_df, template)
    ]
    conversations_df = reduce(DataFrame.unionByName, aggregated_dfs)
    return conversations_df.select(
        "conv_id", F.array_join("segments.text", "").alias("text"), "segments", "error"
    )


def parse_turns(
    formatted_text: Column | str, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> Column:
    """Parse formatted text back into an array of ``role`` and ``text`` structs."""
    before_role, _, after_role = map(
        re.escape, template.other.prefix.partition("{role}")
    )
    known_roles = sorted(template.roles.items(), key=lambda item: -len(item[1].prefix))
    prefixes = "|".join(
        [
            *(re.escape(f.prefix) for _, f in known_roles),
            f"{before_role}(.*?){after_role}",
        ]
    )
    suffixes = "|".join(
        re.escape(f.suffix) for f in [*template.roles.values(), template.other]
    )
    pattern = f"(?s)({prefixes})(.*?)(?:{suffixes})"
    role_by_prefix = F.create_map(
        *[F.lit(part) for role, f in known_roles for part in (f.prefix, role)]
    )

    def parse_turn(turn: Column) -> Column:
        prefix, role_name, text = (
            F.regexp_extract(turn, pattern, group) for group in (1, 2, 3)
        )
        role = F.coalesce(
            F.try_element_at(role_by_prefix, prefix), template.unescape(role_name)
        )
        return F.struct(role.alias("role"), template.unescape(text).alias("text"))

    return F.transform(
        F.regexp_extract_all(formatted_text, F.lit(pattern), 0), parse_turn
    )


def extract_loss_text(
    segments: Column | str, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated without a separator."""
    return template.unescape(
        F.array_join(F.filter(segments, lambda segment: segment["loss"])["text"], "")
    )
