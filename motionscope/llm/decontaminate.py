"""Passages of benchmark items inside documents, found despite small edits.

An item may differ from a passage by ``max_errors`` of its length, k edits.
Cut into k + 1 pieces, at least one piece must then stand unchanged in the
passage.  One automaton finds all pieces of all items in a text; around each
hit, Myers' bit-parallel distance decides whether the whole item is there.

Texts are compared in lower case with white space runs as one space; the spans
returned are code points of the original text.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motionscope.llm.words import return_memory

# Characters of items searched in one pass over the documents; larger benchmarks take several passes.
BLOCK_CHARS = 1_000_000

MATCH = T.StructType([T.StructField("item_id", T.LongType()), T.StructField("start", T.LongType()),
                      T.StructField("end", T.LongType()), T.StructField("distance", T.IntegerType())])
_ARROW_MATCH = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()),
                                   ("distance", pa.int32())]))


def normalised(text: str) -> str:
    return " ".join(text.lower().split())


def pieces(item: str, errors: int) -> list[tuple[int, str]]:
    """``item`` in ``errors`` + 1 pieces of nearly equal length, with their offsets."""
    n = min(errors + 1, len(item))
    cuts = [len(item) * k // n for k in range(n + 1)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def best_end(pattern: str, text: str) -> tuple[int, int]:
    """Least edit distance of ``pattern`` to any stretch of ``text``, and where the first such stretch ends."""
    masks: dict[str, int] = {}
    for i, ch in enumerate(pattern):
        masks[ch] = masks.get(ch, 0) | 1 << i
    full, last = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    plus, minus, score = full, 0, len(pattern)
    best = (score, 0)
    for at, ch in enumerate(text, 1):
        equal = masks.get(ch, 0)
        vertical = equal | minus
        horizontal = (((equal & plus) + plus) ^ plus) | equal
        up = minus | ~(horizontal | plus) & full
        down = plus & horizontal
        if up & last:
            score += 1
        elif down & last:
            score -= 1
            if score < best[0]:
                best = (score, at)
        up, down = up << 1 & full, down << 1 & full
        plus = down | ~(vertical | up) & full
        minus = up & vertical
    return best


class Searcher:
    """Finds passages of a block of items in texts."""

    def __init__(self, items: list[tuple[int, str]], max_errors: float):
        self.items = [(i, t, int(len(t) * max_errors)) for i, t in items]
        found: dict[str, list[tuple[int, int]]] = {}
        for n, (_, item, errors) in enumerate(self.items):
            for offset, piece in pieces(item, errors):
                found.setdefault(piece, []).append((n, offset))
        self.automaton = ahocorasick.Automaton()
        for piece, places in found.items():
            self.automaton.add_word(piece, (len(piece), places))
        if found:
            self.automaton.make_automaton()
        self.empty = not found

    def __call__(self, text: str) -> list[dict]:
        if self.empty or not text:
            return []
        plain = normalised(text)
        found, tried, over = [], set(), {}
        for last, (size, places) in self.automaton.iter(plain):
            for n, offset in places:
                begin = last + 1 - size - offset
                if (n, begin) in tried or begin + offset < over.get(n, 0):
                    continue
                tried.add((n, begin))
                item_id, item, errors = self.items[n]
                low = max(0, begin - errors)
                distance, end = best_end(item, plain[low:begin + len(item) + errors])
                if distance <= errors:
                    end += low
                    back = best_end(item[::-1], plain[max(0, end - len(item) - distance):end][::-1])[1]
                    over[n] = end
                    found.append((end - back, end, distance, item_id))
        if not found:
            return []
        words = [m.span() for m in re.finditer(r"\S+", text)]
        starts = [0]
        for word in plain.split(" "):
            starts.append(starts[-1] + len(word) + 1)

        def original(at: int) -> int:
            w = min(bisect_right(starts, at) - 1, len(words) - 1)
            return min(words[w][0] + at - starts[w], words[w][1])

        return [{"item_id": i, "start": original(a), "end": original(b - 1) + 1, "distance": d}
                for a, b, d, i in sorted(found)]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_key: str = "item_id",
                      item_text: str = "text", max_errors: float = 0.05, keep: list[str] | None = None,
                      matches: str = "matches") -> DataFrame:
    """``docs`` with an array of the benchmark passages in each text.

    A match names its item, its span in the text and its edit distance.
    Several passages of one item are all found unless they overlap.  Items
    with equal texts count as one under their lowest id; null and blank items
    match nothing, null texts hold no match.  ``keep`` names the columns to
    return (all by default); a column already named ``matches`` is replaced.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c != matches]
    out = docs.select(*dict.fromkeys([*keep, text])).withColumn(matches, F.array().cast(T.ArrayType(MATCH)))

    def normal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([normalised(t) for t in batch.column(1).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), texts], ["i", "t"])

    items = benchmark.where(F.col(item_text).isNotNull()).select(F.col(item_key).cast("long").alias("i"), F.col(item_text).alias("t")) \
        .mapInArrow(normal, "i long, t string").where("t <> ''").groupBy("t").agg(F.min("i").alias("i"))
    block: list[tuple[int, str]] = []
    size = 0
    for row in items.orderBy("i", "t").toLocalIterator():
        block.append((row["i"], row["t"]))
        size += len(row["t"])
        if size >= BLOCK_CHARS:
            out, block, size = _search(out, block, text, matches, max_errors), [], 0
    if block:
        out = _search(out, block, text, matches, max_errors)
    return out.select(*keep, matches)


def _search(docs: DataFrame, items: list[tuple[int, str]], text: str, matches: str, max_errors: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)
    at, to = docs.columns.index(text), docs.columns.index(matches)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_memory()
        search = Searcher(shared.value, max_errors)
        for batch in batches:
            columns = list(batch.columns)
            rows = [old + search(t.as_py() or "") for old, t in zip(columns[to].to_pylist(), columns[at])]
            columns[to] = pa.array(rows, _ARROW_MATCH)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return docs.mapInArrow(run, docs.schema)
