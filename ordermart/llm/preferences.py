"""Formatting of preference pairs for training on chosen and rejected conversations.

The turns that both conversations begin with are rendered once as the prompt. What follows is
rendered for each as a completion, with the places of the assistant's words, which alone count in
training. All of it is DataFrame work on one row for each pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"


def _shown(turn: Column) -> tuple[Column, Column, Column]:
    """A turn's opening, words and ending. Markers inside the words are broken up."""
    words = F.replace(F.coalesce(turn["text"], F.lit("")), F.lit("<|"), F.lit("< |"))
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("")), F.lit("|>\n")), words, F.lit("<|end|>\n")


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda turn: F.concat(*_shown(turn))), "")


def _learned(turns: Column) -> Column:
    """Start and end, in the rendered turns, of what the assistant says with its end marker."""
    sizes = F.transform(
        turns,
        lambda turn: F.struct(
            F.length(_shown(turn)[0]).alias("opening"),
            F.length(F.concat(*_shown(turn)[1:])).alias("rest"),
            turn["role"].eqNullSafe(LEARNED_ROLE).alias("learned"),
        ),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(done: Column, size: Column) -> Column:
        begin = done["at"] + size["opening"]
        span = F.array(F.struct(begin.alias("start"), (begin + size["rest"]).alias("end")))
        spans = F.when(size["learned"], F.concat(done["spans"], span)).otherwise(done["spans"])
        return F.struct((begin + size["rest"]).alias("at"), spans.alias("spans"))

    return F.aggregate(sizes, start, add, lambda done: done["spans"])


def preference_pairs(turns: DataFrame) -> DataFrame:
    """Render chosen and rejected conversations as prompt and completions.

    turns: pair_id, chosen (boolean: which conversation of the pair), turn, role, text; other
    columns are ignored. Returns for each pair_id: prompt_turns, prompt, chosen, rejected, and
    chosen_learned and rejected_learned, the spans (start, end in code points of the completion)
    that a loss should cover. A turn that repeats exactly counts once; others with the same number
    follow each other by role and text. A null role or text reads as empty, and a null turn comes
    first. Where one side is missing or ends first, its completion is empty. Rows with a null
    pair_id or chosen are left out.
    """
    said = F.struct("turn", "role", "text")
    sides = {name: F.sort_array(F.collect_set(F.when(F.col("chosen") == side, said))) for name, side in (("c", True), ("r", False))}
    pairs = turns.where("pair_id is not null and chosen is not null").groupBy("pair_id").agg(*(x.alias(k) for k, x in sides.items()))
    same = F.zip_with("c", "r", lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]) & a.isNotNull() & b.isNotNull())
    differ = F.array_position(same, False)
    pairs = pairs.withColumn("n", F.when(differ > 0, differ - 1).otherwise(F.size("c")).cast("int"))
    rest = {name: F.slice(name, F.col("n") + 1, F.greatest(F.size(name), F.lit(1))) for name in ("c", "r")}
    return pairs.select(
        "pair_id",
        F.col("n").alias("prompt_turns"),
        _rendered(F.slice("c", F.lit(1), F.col("n"))).alias("prompt"),
        _rendered(rest["c"]).alias("chosen"),
        _learned(rest["c"]).alias("chosen_learned"),
        _rendered(rest["r"]).alias("rejected"),
        _learned(rest["r"]).alias("rejected_learned"),
    )
