"""Format chosen and rejected conversations for preference training, using only built-in Spark functions.

The common prefix of the two conversations is rendered once, as the prompt. The remaining turns on each side form a
completion, with a loss mask so that only assistant turns contribute to the loss.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIDES = ("chosen", "rejected")


@dataclasses.dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``before_role``, role, ``after_role``, text, ``end_of_turn``, ``separator``."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def _head(self, turn: Column) -> Column:
        return F.concat(F.lit(self.before_role), turn["role"], F.lit(self.after_role))

    def render(self, turns: Column) -> Column:
        """Render an array of (role, text) turns as a single string."""
        suffix = F.lit(self.end_of_turn + self.separator)
        return F.array_join(
            F.transform(
                turns, lambda turn: F.concat(self._head(turn), turn["text"], suffix)
            ),
            "",
        )

    def loss_mask(self, turns: Column) -> Column:
        """Return the spans of the rendered text to train on: each ``trained_role`` text and its end-of-turn marker.

        Spans are zero-based character offsets from ``start`` (inclusive) to ``end`` (exclusive).
        """

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["length"] + F.length(self._head(turn))
            end = start + F.length(turn["text"]) + len(self.end_of_turn)
            extended_spans = F.array_append(
                acc["spans"], F.struct(start.alias("start"), end.alias("end"))
            )
            spans = F.when(turn["role"] == self.trained_role, extended_spans).otherwise(
                acc["spans"]
            )
            return F.struct(
                (end + len(self.separator)).alias("length"), spans.alias("spans")
            )

        empty_spans = F.array().cast("array<struct<start: int, end: int>>")
        return F.aggregate(
            turns,
            F.struct(F.lit(0).alias("length"), empty_spans.alias("spans")),
            accumulate_spans,
        )["spans"]


def format_preference_turns(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    id_column: str = "conv_id",
    side_column: str = "side",
    turns_per_part: int = 1024,
) -> DataFrame:
    """Format preference pairs from a table of turns (id, side, turn, role, text), where side is "chosen" or "rejected".

    When both sides of a pair are co-located, they are shuffled as one row and their shared content is compressed.

    Returns the id, ``part``, ``prompt_turns``, the ``prompt``, the completions ``chosen`` and ``rejected``, and their
    loss masks ``chosen_mask`` and ``rejected_mask``. Turns are compared by role and text, in turn-number order.

    Each pair produces one row per ``turns_per_part`` turn numbers, which bounds how much of a conversation a task
    holds. All but extremely long conversations fit in one row with part 0. The sides are compared part by part;
    concatenating a pair's parts in order gives the full prompt and completions. Mask offsets are relative to each row.

    Null texts are treated as empty, and null roles default to the template's ``missing_role``. Rows are deduplicated,
    and ties on turn number are broken by hash. Rows with a null id, null turn number or unknown side are dropped.
    Identical conversations produce only a prompt, and an unpaired conversation produces only a completion. In both
    cases an empty mask indicates that there is nothing to compare. Other columns are ignored. Empty input returns an
    empty DataFrame.
    """
    role = F.coalesce("role", F.lit(template.missing_role))
    text = F.coalesce("text", F.lit(""))
    turn_number = F.col("turn").cast("long")
    digest = F.xxhash64(role, text)
    valid_turns = turns.filter(F.col(side_column).isin(*SIDES))

    def group_turns(content: Column) -> DataFrame:
        """Group by id and part, aggregating ``content`` into one array per side in turn order."""
        group_keys = (
            F.col(id_column).alias("id"),
            F.call_function("div", turn_number, F.lit(turns_per_part)).alias("part"),
        )
        turn = F.struct(
            turn_number.alias("number"),
            digest.alias("digest"),
            content.alias("content"),
        )
        keyed_turns = valid_turns.select(
            *group_keys,
            *(F.when(F.col(side_column) == side, turn).alias(side) for side in SIDES),
        )
        groups = keyed_turns.dropna(subset=["id", "part"]).groupBy("id", "part")
        return groups.agg(
            *(
                F.sort_array(F.collect_set(side))["content"].alias(side)
                for side in SIDES
            )
        )

    parts = group_turns(F.struct(role.alias("role"), text.alias("text")))
    turn_matches = F.concat(
        F.zip_with(*SIDES, lambda chosen, rejected: chosen.eqNullSafe(rejected)),
        F.array(F.lit(False)),
    )
    parts = parts.withColumn(
        "alike", F.array_position(turn_matches, False).cast("int") - 1
    )

    # Use digests to find the first part where the sides diverge, so the texts are shuffled only once.
    part_digests = group_turns(digest)
    first_divergence = (
        part_digests.filter("chosen != rejected")
        .groupBy("id")
        .agg(F.min("part").alias("fork"))
    )
    after_divergence = (
        part_digests.select("id", "part")
        .join(first_divergence, "id")
        .filter("part > fork")
        .drop("fork")
    )
    parts = parts.join(
        after_divergence.withColumn("none_alike", F.lit(0)), ["id", "part"], "left"
    )
    parts = parts.withColumn("prompt_turns", F.coalesce("none_alike", "alike"))

    completions = {
        side: F.slice(side, F.col("prompt_turns") + 1, F.size(side)) for side in SIDES
    }
    return parts.select(
        F.col("id").alias(id_column),
        "part",
        "prompt_turns",
        template.render(F.slice("chosen", 1, F.col("prompt_turns"))).alias("prompt"),
        *(
            template.render(completion).alias(side)
            for side, completion in completions.items()
        ),
        *(
            template.loss_mask(completion).alias(f"{side}_mask")
            for side, completion in completions.items()
        ),
    )


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    id_column: str = "conv_id",
    turns_per_part: int = 1024,
) -> DataFrame:
    """Apply :func:`format_preference_turns` to two tables of turns (id, turn, role, text), paired by id."""
    side_column = f"{id_column}_side"
    chosen_turns, rejected_turns = (
        turns.select(id_column, "turn", "role", "text", F.lit(side).alias(side_column))
        for side, turns in zip(SIDES, (chosen, rejected), strict=True)
    )
    return format_preference_turns(
        chosen_turns.unionByName(rejected_turns),
        template,
        id_column,
        side_column,
        turns_per_part,
    )
