"""Format preference pairs: a shared prompt and two completions with loss masks.

A chosen and a rejected conversation usually begin with the same turns. Those are rendered
once, as the prompt. What follows in each is its completion; of that, only the answers
are trained on, which a mask of character spans says.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Text around each turn. ``opening`` comes before the role, ``between`` after it."""

    opening: str = "<|im_start|>"
    between: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def _same_turn(a: Column, b: Column) -> Column:
    return a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"])


def common_turns(chosen: Column, rejected: Column) -> Column:
    """How many turns both conversations begin with."""
    pairs = F.zip_with(chosen, rejected, lambda a, b: ~F.coalesce(_same_turn(a, b), F.lit(False)))
    first_different = F.array_position(pairs, F.lit(True))
    shorter = F.least(F.size(chosen), F.size(rejected))
    return F.when(first_different == 0, shorter).otherwise(F.least(first_different - 1, shorter)).cast("int")


def _head(turn: Column, template: Template) -> Column:
    return F.concat(F.lit(template.opening), F.coalesce(turn["role"], F.lit("")), F.lit(template.between))


def _tail(turn: Column, template: Template) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(template.closing))


def render(turns: Column, template: Template) -> Column:
    """The turns as one text. A NULL role or text is empty."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t, template), _tail(t, template))), "")


def trained_spans(turns: Column, template: Template) -> Column:
    """Start and end, in code points of the rendered turns, of what the trained role says,
    each with the closing mark that ends the answer."""
    sizes = F.transform(turns, lambda t: F.struct(
        F.char_length(_head(t, template)).alias("head"), F.char_length(_tail(t, template)).alias("tail"),
        t["role"].eqNullSafe(F.lit(template.trained_role)).alias("trained")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(so_far: Column, turn: Column) -> Column:
        begin = so_far["at"] + turn["head"]
        end = begin + turn["tail"]
        own = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn["trained"], F.concat(so_far["spans"], own))
                        .otherwise(so_far["spans"]).alias("spans"))

    return F.aggregate(sizes, start, step, lambda done: done["spans"])


def format_preferences(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected",
                       template: Template = Template()) -> DataFrame:
    """Replace two conversations by ``prompt`` and two masked completions.

    ``chosen`` and ``rejected`` are arrays of turns (``role``, ``text``) in order. Added:
    ``prompt_turns``, ``prompt``, ``chosen_text``, ``chosen_mask``, ``rejected_text`` and
    ``rejected_mask``. All other columns stay, unless they have one of these names.

    NULL and empty conversations have no turns. If one conversation is the start of the
    other, or both are equal, the completion of the shorter is empty, with an empty mask; a
    trainer can leave such pairs out. Work is done row by row, without a shuffle.
    """
    empty = F.array().cast("array<struct<role:string,text:string>>")
    a, b = F.coalesce(F.col(chosen), empty), F.coalesce(F.col(rejected), empty)
    made = ("prompt_turns", "prompt", "chosen_text", "chosen_mask", "rejected_text", "rejected_mask")
    rest = [c for c in pairs.columns if c not in (*made, chosen, rejected)]
    split = pairs.select(*rest, a.alias("_a"), b.alias("_b"), common_turns(a, b).alias("_n"))
    after = lambda c: F.slice(F.col(c), F.col("_n") + 1, F.greatest(F.size(c) - F.col("_n"), F.lit(0)))
    return split.select(
        *rest, F.col("_n").alias("prompt_turns"),
        render(F.slice("_a", F.lit(1), F.col("_n")), template).alias("prompt"),
        render(after("_a"), template).alias("chosen_text"), trained_spans(after("_a"), template).alias("chosen_mask"),
        render(after("_b"), template).alias("rejected_text"), trained_spans(after("_b"), template).alias("rejected_mask"))
