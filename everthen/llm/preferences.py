"""Format chosen and rejected conversations for preference training, using only DataFrame operations."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    greatest,
    isnotnull,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from everthen.session import stored

_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as `opening`, role, `separator`, text and `closing`.

    The loss covers the text and closing of turns whose role is in `trained_roles`. Everything else is masked.
    """

    opening: str = "<|"
    separator: str = "|>\n"
    closing: str = "<|end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    unknown_role: str = "unknown"

    def render(self, turns: Column) -> Column:
        return array_join(
            transform(turns, lambda turn: concat(self._head(turn), self._body(turn))),
            "",
        )

    def loss_spans(self, turns: Column) -> Column:
        """Return the unmasked character spans of the rendered turns, with zero-based `start` and exclusive `end`."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc.length + length(self._head(turn))
            end = start + length(self._body(turn))
            extended_spans = array_append(
                acc.spans, struct(start.alias("start"), end.alias("end"))
            )
            spans = when(turn.role.isin(*self.trained_roles), extended_spans).otherwise(
                acc.spans
            )
            return struct(end.alias("length"), spans.alias("spans"))

        empty_spans = array().cast("array<struct<start: int, end: int>>")
        return aggregate(
            turns,
            struct(lit(0).alias("length"), empty_spans.alias("spans")),
            accumulate_spans,
        ).spans

    def _head(self, turn: Column) -> Column:
        return concat(lit(self.opening), turn.role, lit(self.separator))

    def _body(self, turn: Column) -> Column:
        return concat(turn.text, lit(self.closing))


def format_preferences(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Split each conversation pair into a prompt (the common prefix) and chosen and rejected completions.

    The result has `conv_id`, `part`, `prompt_turns`, the rendered `prompt`, the completions `chosen` and `rejected`,
    and their loss masks `chosen_loss` and `rejected_loss` (see `ChatTemplate.loss_spans`). Concatenating the prompt
    and a completion gives the full conversation. `trainable` is true if both completions have a loss span.

    Each row covers `turns_per_part` turn numbers, so a typical pair fits in part 0. Arbitrarily long conversations
    are never collected into one row; concatenate their parts in order to get the full prompt and completions.

    Turns are ordered by number and compared by role and text. A null number defaults to 0, and ties are broken by
    role and text. Duplicate rows are dropped, null text becomes an empty string, and a null role becomes
    `template.unknown_role`. Rows with a null `conv_id` or an invalid side are filtered out. Identical conversations
    have empty completions, and an unpaired conversation has an empty prompt. Text is never truncated, extra columns
    are ignored, and empty input produces empty output.

    Args:
        turns: a DataFrame with `conv_id`, `side` ('chosen' or 'rejected'), `turn`, `role` and `text`.
    """
    turn = struct(
        coalesce("turn", lit(0)).alias("number"),
        coalesce("role", lit(template.unknown_role)).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    part = expr(f"greatest(turn, 0) div {turns_per_part}").alias("part")
    side_columns = (when(col("side") == side, turn).alias(side) for side in _SIDES)
    turns = turns.filter(isnotnull("conv_id") & col("side").isin(*_SIDES)).select(
        "conv_id", part, *side_columns
    )
    parts = _with_common_prefix(turns)
    # Exclude parts after the first divergence from the prompt. This only affects multi-part conversations.
    multipart_ids = stored(
        turns.filter("part > 0").select("conv_id").distinct(), "long-conversations"
    )
    if not multipart_ids.isEmpty():
        divergent_parts = _with_common_prefix(turns.join(multipart_ids, "conv_id"))
        divergent_parts = divergent_parts.filter(
            col("prompt_turns") < greatest(*map(size, _SIDES))
        )
        first_divergences = stored(
            divergent_parts.groupBy("conv_id").agg(F.min("part").alias("fork")), "forks"
        )
        adjusted_prompt_turns = when(col("fork") < col("part"), 0).otherwise(
            col("prompt_turns")
        )
        parts = parts.join(first_divergences, "conv_id", "left").withColumn(
            "prompt_turns", adjusted_prompt_turns
        )

    prefix_length = col("prompt_turns")
    completions = {
        side: F.slice(side, prefix_length + 1, size(side)) for side in _SIDES
    }
    formatted = parts.select(
        "conv_id",
        "part",
        "prompt_turns",
        template.render(F.slice("chosen", 1, prefix_length)).alias("prompt"),
        *(
            template.render(completion).alias(side)
            for side, completion in completions.items()
        ),
        *(
            template.loss_spans(completion).alias(f"{side}_loss")
            for side, completion in completions.items()
        ),
    )
    return formatted.withColumn(
        "trainable", (size("chosen_loss") > 0) & (size("rejected_loss") > 0)
    )


def _with_common_prefix(turns: DataFrame) -> DataFrame:
    """Collect each side's sorted turns per conversation and part, with the common prefix length as `prompt_turns`."""
    parts = turns.groupBy("conv_id", "part").agg(
        *(sort_array(collect_set(side)).alias(side) for side in _SIDES)
    )
    matches = zip_with(
        *_SIDES,
        lambda left, right: left.role.eqNullSafe(right.role)
        & (left.text == right.text),
    )
    return parts.withColumn(
        "prompt_turns",
        array_position(array_append(matches, False), False).cast("int") - 1,
    )
