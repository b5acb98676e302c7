"""Preference pairs as one prompt with two masked completions, in Spark SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How a turn is written, before and after its text.
OPEN, CLOSE = "<|{role}|>\n", "<|end|>\n"


def gather_turns(turns: DataFrame, key: str = "conv_id", order: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """One row per conversation with its turns in order, as an array of (role, text).

    Repeated rows count once; turns sharing a number are ordered by role and
    text.  Rows with a null key or number belong to no conversation.
    """
    kept = turns.where(F.col(key).isNotNull() & F.col(order).isNotNull())
    items = F.array_sort(F.collect_set(F.struct(F.col(order).alias("n"), F.coalesce(role, F.lit("")).alias("role"),
                                                F.coalesce(text, F.lit("")).alias("text"))))
    return kept.groupBy(key).agg(F.transform(items, lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def _heading(turn: Column) -> Column:
    before, after = OPEN.split("{role}")
    return F.concat(F.lit(before), turn["role"], F.lit(after))


def _written(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_heading(t), t["text"], F.lit(CLOSE))), "")


def _learned(turns: Column, role: str) -> Column:
    """Spans of the texts by ``role`` and their closing marks in the written turns, as (start, end)."""
    none = F.array().cast("array<struct<start:int,end:int>>")

    def step(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(_heading(turn))
        end = start + F.length(turn["text"]) + len(CLOSE)
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(turn["role"] == role, F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"])


def format_preferences(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected",
                       learned_role: str = "assistant") -> DataFrame:
    """Write each pair's common first turns once as ``prompt`` and the rest as two completions.

    ``chosen`` and ``rejected`` are arrays of (role, text); other columns stay.
    The arrays are replaced by their written completions, and the columns
    ``<name>_learned`` hold the spans to learn from, in code points of the
    completion: texts of ``learned_role`` with their closing marks.
    Everything outside them, and the prompt, is masked.  Equal conversations
    give two empty completions; a null conversation counts as one without
    turns, and null roles and texts as empty ones.
    """
    none = F.array().cast("array<struct<role:string,text:string>>")

    def turns(name: str) -> Column:
        return F.transform(F.coalesce(F.col(name), none), lambda t: F.struct(
            F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))

    others = [F.col(c) for c in pairs.columns
              if c not in (chosen, rejected, "prompt", f"{chosen}_learned", f"{rejected}_learned")]
    both = pairs.select(*others, turns(chosen).alias(chosen), turns(rejected).alias(rejected))
    differ = F.array_position(F.zip_with(chosen, rejected, lambda a, b: ~a.eqNullSafe(b)), True)
    shared = F.when(differ > 0, differ - 1).otherwise(F.size(chosen)).cast("int")
    rest = {c: F.slice(F.col(c), shared + 1, F.greatest(F.size(c), F.lit(1))) for c in (chosen, rejected)}
    return both.select(*others, _written(F.slice(F.col(chosen), F.lit(1), shared)).alias("prompt"),
                       *(_written(rest[c]).alias(c) for c in rest),
                       *(_learned(rest[c], learned_role).alias(f"{c}_learned") for c in rest))
