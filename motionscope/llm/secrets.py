"""Secrets in texts: known forms, and strings whose characters look random.

Everything runs as Spark SQL expressions.  Three forms are matched by pattern:
a value assigned to a secret's name, an access key, and a long run of hex
digits.  Other candidates are long strings mixing letters and digits.  A
window slides over each; its Shannon entropy is kept up to date from the count
of the character that enters and of the one that leaves.  A candidate is a
secret if some window reaches the entropy asked for its character class and no
allow-list pattern matches it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}()"
HEX = r"[0-9a-f]{32,}()"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}+()"

WINDOW = 20
# Least bits of entropy in a window, by character class of the candidate.
HEX_BITS, MIXED_BITS = 3.0, 3.8

# Strings that look random and are no secrets.
ALLOWED = (
    r"(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$",  # UUID
    r"(?i)example|placeholder|changeme|abcdefghij|0123456789",
    r"(?i)^(?:[a-z]+[-_/])+[0-9]+$",  # words joined by signs, with a number
    r"^[0-9]+(?:[-_/][0-9]+)*[A-Za-z]{0,3}$",  # dates, times and measures
)


def _matches(text: Column, pattern: str, kind: str, rank: int, least: int = 0) -> Column:
    """All matches left to right as (start, rank, end, kind, hit); the pattern's group must have ``least`` characters."""
    # Each part is the text before a match and the match; the last part runs to the end of the text.
    parts = rf"(?s)(.*?)(?:({pattern})|\z)"
    found = F.arrays_zip(F.regexp_extract_all(text, F.lit(parts), F.lit(1)).alias("gap"),
                         F.regexp_extract_all(text, F.lit(parts), F.lit(2)).alias("hit"),
                         F.regexp_extract_all(text, F.lit(parts), F.lit(3)).alias("value"))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,hit:string>>")

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["hit"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
                        part["hit"].alias("hit"))
        kept = (end > start) & (F.length(part["value"]) >= least)
        return F.struct(end.alias("at"), F.when(kept, F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    spans = F.aggregate(found, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(none)


def _n_log_n(n: Column) -> Column:
    return F.when(n > 1, n * F.log(n.cast("double"))).otherwise(F.lit(0.0))


def _count(text: Column, char: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, char, F.lit("")))


def window_entropy(text: Column, window: int = WINDOW) -> Column:
    """Greatest Shannon entropy in bits of any ``window`` characters in a row; null for shorter texts."""

    def slide(piece: Column) -> Column:
        # total: the sum of n * ln(n) over the counts n in the window; the entropy is greatest where it is least
        def step(state: Column, i: Column) -> Column:
            held = F.substring(piece, F.greatest(i - window, F.lit(1)), F.least(i - 1, F.lit(window)))
            gone, come = F.substring(held, F.lit(1), F.lit(1)), F.substring(piece, i, F.lit(1))
            full = i > window
            rest = F.when(full, F.substring(held, F.lit(2), F.lit(window))).otherwise(held)
            n_gone, n_come = _count(held, gone), _count(rest, come)
            total = state["total"] + _n_log_n(n_come + 1) - _n_log_n(n_come) \
                + F.when(full, _n_log_n(n_gone - 1) - _n_log_n(n_gone)).otherwise(F.lit(0.0))
            return F.struct(total.alias("total"), F.when(i >= window, F.least(state["least"], total))
                            .otherwise(state["least"]).alias("least"))

        start = F.struct(F.lit(0.0).alias("total"), F.lit(None).cast("double").alias("least"))
        return F.aggregate(F.sequence(F.lit(1), F.length(piece)), start, step, lambda s: s["least"])

    # Long strings go in overlapping pieces, so that the work grows in line with their length.
    size = 256
    pieces = F.transform(F.sequence(F.lit(0), F.greatest(F.length(text) - window, F.lit(0)), F.lit(size)),
                         lambda at: F.substring(text, at + 1, F.lit(size + window - 1)))
    least = F.array_min(F.transform(pieces, slide))
    return F.when(F.length(text) >= window, (math.log(window) - least / window) / math.log(2))


def _random_strings(text: Column, base: Column, allowed: tuple[str, ...]) -> Column:
    def is_secret(span: Column) -> Column:
        hit = span["hit"]
        bits = F.when(hit.rlike("^[0-9a-fA-F]+$"), F.lit(HEX_BITS)).otherwise(F.lit(MIXED_BITS))
        apart = ~F.exists(base, lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))
        return apart & ~hit.rlike("|".join(f"(?:{p})" for p in allowed) if allowed else r"(?!)") \
            & (window_entropy(hit) >= bits)

    return F.filter(_matches(text, CANDIDATE, "entropy", 3), is_secret)


def find_secrets(docs: DataFrame, text: str = "text", spans: str = "secrets",
                 allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``docs`` with an array of secrets (start, rank, end, kind, hit), in order of start.

    Kinds are ``assign``, ``access``, ``hex`` and ``entropy``; positions are
    code points, the end excluded.  Spans of the first three may overlap one
    another; a random-looking string counts only apart from them.  Null and
    empty texts have an empty array.  A column already named ``spans`` is
    replaced.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    known = F.concat(_matches(value, ASSIGN, "assign", 0, 8), _matches(value, ACCESS, "access", 1),
                     _matches(value, HEX, "hex", 2))
    out = docs.withColumn(spans, F.array_sort(known))
    return out.withColumn(spans, F.array_sort(F.concat(spans, _random_strings(value, F.col(spans), allowed))))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
