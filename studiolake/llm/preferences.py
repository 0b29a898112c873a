"""Formatting chosen and rejected conversations for preference training, with built-ins only."""

import operator
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    floor,
    greatest,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from studiolake.llm.expressions import (
    broadcast_if_small,
    let,
    aggregate_by_key,
    prefix_scan,
)
from studiolake.sources.folders import checkpoint

SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is rendered as ``start``, role, line break, text, ``end``, line break.

    The loss covers the text and the end mark of the turns of ``trained_roles``.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def defuse(self, text: Column) -> Column:
        """Put a blank into marks that a text quotes, so that it cannot forge a turn."""
        inside_mark = "|".join(
            f"{re.escape(mark[0])}(?={re.escape(mark[1:])})"
            for mark in (self.start, self.end)
        )
        return regexp_replace(text, inside_mark, "$0 ")

    def header(self, turn: Column) -> Column:
        """The part of a rendered turn before its text."""
        return concat(lit(self.start), self.defuse(turn["role"]), lit("\n"))

    def render(self, turn: Column) -> Column:
        """One whole turn."""
        return concat(
            self.header(turn), self.defuse(turn["text"]), lit(f"{self.end}\n")
        )


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    key: str = "conv_id",
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 1024,
) -> DataFrame:
    """Render the turns that two conversations start with once, and the rest of each with a mask.

    Both inputs have one row of (key, turn, role, text) per turn, and number their turns alike
    from 0 or 1. Other columns are ignored. The result has:

    - ``key`` and ``part``. A pair is one row, part 0, unless its turn numbers reach
      ``turns_per_row``. Then it continues in further parts, whose texts follow on from each
      other, so that no conversation has to fit into one task.
    - ``prompt`` and ``prompt_turns``: the longest run of first turns equal in role and text.
    - ``chosen``, ``chosen_turns`` and ``chosen_mask``, and the same for ``rejected``: the other
      turns, and the (start, end) code point ranges of that text that the loss covers.
    - ``trainable``: whether both masks cover something. It is false for equal conversations,
      for one that only continues the other, and for one that has no counterpart.

    Repeated rows count once. Turns with one number are ordered by role and text, and a null number
    comes first. A null text is empty, a null role is ``unknown``, and a null key is a key.
    Empty tables give no rows.
    """
    turns = _select_turns(chosen, key, "chosen").unionByName(
        _select_turns(rejected, key, "rejected")
    )
    part = greatest(floor(col("message.turn") / turns_per_row), lit(0))
    turns = turns.withColumn("part", part)
    first_parts = _compare_turns(turns.filter(col("part") == 0)).withColumn(
        "past_fork", lit(False)
    )
    shared = (
        when(col("past_fork"), 0)
        .when(col("first_difference") > 0, col("first_difference") - 1)
        .otherwise(size("chosen"))
    )
    columns = {
        "prompt": _render_turns(F.slice("chosen", 1, shared), template),
        "prompt_turns": shared,
    }
    for side in SIDES:
        completion = F.slice(side, shared + 1, size(side))
        columns[side] = _render_turns(completion, template)
        columns[f"{side}_turns"] = size(side) - shared
        columns[f"{side}_mask"] = let(completion, lambda own: _loss_mask(own, template))
    return (
        first_parts.unionByName(_flag_later_parts(turns))
        .select(
            col("pair").alias(key),
            "part",
            *[c.alias(name) for name, c in columns.items()],
        )
        .withColumn(
            "trainable", (size("chosen_mask") > 0) & (size("rejected_mask") > 0)
        )
    )


def _select_turns(conversations: DataFrame, key: str, side: str) -> DataFrame:
    message = struct(
        col("turn").cast("long").alias("turn"),
        coalesce("role", lit("unknown")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    return conversations.select(
        col(key).alias("pair"), lit(side).alias("side"), message.alias("message")
    )


def _compare_turns(turns: DataFrame) -> DataFrame:
    """Per pair and part, both sides' turns in order and the place, from 1, where they differ."""
    messages = [when(col("side") == side, col("message")) for side in SIDES]
    parts = turns.groupBy("pair", "part").agg(
        *[sort_array(collect_set(m)) for m in messages]
    )
    agreement = zip_with(
        *SIDES,
        lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]),
    )
    first_difference = array_position(agreement, False).cast("int")
    return parts.toDF("pair", "part", *SIDES).withColumn(
        "first_difference", first_difference
    )


def _flag_later_parts(turns: DataFrame) -> DataFrame:
    """The parts after the first, and whether an earlier one differs. Only they need a join."""
    pair, is_later = col("pair"), col("part") > 0
    long_pairs = checkpoint(
        turns.filter(is_later).select(pair.alias("other")).distinct()
    )
    same_pair = pair.eqNullSafe(col("other"))
    parts = _compare_turns(
        turns.join(broadcast_if_small(long_pairs), same_pair, "left_semi")
    )
    fork = F.min(when(col("first_difference") > 0, col("part")))
    forks = aggregate_by_key(parts, "pair", fork).toDF("other", "fork")
    later = parts.filter(is_later).join(forks, same_pair)
    return later.withColumn("past_fork", col("part") > col("fork")).drop(
        "other", "fork"
    )


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    return array_join(transform(turns, lambda turn: template.render(turn)), "")


def _loss_mask(turns: Column, template: ChatTemplate) -> Column:
    def covered(end: Column, i: Column) -> Column:
        turn = turns[i]
        start = end - length(template.render(turn)) + length(template.header(turn))
        span = struct(start.alias("start"), (end - 1).alias("end"))
        return when(turn["role"].isin(*template.trained_roles), span)

    lengths = transform(turns, lambda turn: length(template.render(turn)))
    spans = transform(prefix_scan(lengths, operator.add), covered)
    return F.filter(spans, lambda span: span.isNotNull())
