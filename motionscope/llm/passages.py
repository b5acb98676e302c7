"""Passages repeated across documents, found by hashing their units.

Units are sentences within lines, compared by their words in lower case.  Each
unit's earliest occurrence stays; later ones are removed where enough of them
stand in a row.  So a shared passage is found wherever it stands in a line,
and short sentences that happen to recur stay in place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motionscope.llm.words import text_blocks, text_units

# Least words in a row of repeated units, counting units of at least UNIT_WORDS words.
RUN_WORDS, UNIT_WORDS = 10, 4

_UNITS = "rank long, version long, unit int, start int, end int, words int, digest long, again boolean"


def ranked(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Key (a null one ranks last), version and text of each document; rows with one key may hold several texts."""
    last = F.lit(2 ** 63 - 1)
    return docs.select(F.coalesce(F.col(key).cast("long"), last).alias("rank"), F.xxhash64(text).alias("version"),
                       F.col(text).alias("text"))


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, block in text_blocks(batch.column(2)):
            u = text_units(block, sentences=True)
            order = np.lexsort((u.digest, u.row))
            again = np.zeros(len(order), bool)
            same = (u.digest[order][1:] == u.digest[order][:-1]) & (u.row[order][1:] == u.row[order][:-1])
            again[order[1:]] = same
            number = np.arange(len(u.row)) - np.searchsorted(u.row, u.row)
            rows = pa.array(u.row + begin)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows),
                 *(pa.array(a.astype(np.int32)) for a in (number, u.start, u.end, u.words)),
                 pa.array(u.digest.view(np.int64)), pa.array(again)],
                ["rank", "version", "unit", "start", "end", "words", "digest", "again"])


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", run_words: int = RUN_WORDS) -> DataFrame:
    """Stretches of documents that repeat earlier ones: key, version, start, end and the key where it stands first.

    A run of repeated units gives one stretch for each document it repeats.
    Documents rank by ``key``, null keys last; rows sharing a key count as one
    document, and ``version`` (the text's xxhash64) tells them apart.  Spans
    are code points of the text, the end excluded.  Null and empty texts have
    none.
    """
    units = ranked(docs, key, text).mapInArrow(_units, _UNITS)
    repeated = (units.groupBy("digest").agg(F.min("rank").alias("first"), F.max("rank").alias("last"),
                                            F.max("again").alias("twice"))
                .where((F.col("first") < F.col("last")) | F.col("twice")).select("digest", "first"))
    later = units.join(repeated, "digest").where((F.col("rank") > F.col("first")) | F.col("again"))
    in_order = Window.partitionBy("rank", "version").orderBy("unit")
    source = F.coalesce(F.col("first") != F.lag("first").over(in_order), F.lit(False)).cast("int")
    runs = later.dropDuplicates(["rank", "version", "unit"]).withColumns(
        {"run": F.col("unit") - F.row_number().over(in_order), "source": source}) \
        .withColumn("source", F.sum("source").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    counted = F.sum(F.when(F.col("words") >= UNIT_WORDS, F.col("words")).otherwise(0))
    stretches = runs.groupBy("rank", "version", "run", "source").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min("first").alias("first"), counted.alias("words"))
    return (stretches.withColumn("words", F.sum("words").over(Window.partitionBy("rank", "version", "run")))
            .where(F.col("words") >= run_words)
            .select(original_key("rank").alias(key), "version", "start", "end", original_key("first").alias("first_key")))


def original_key(rank: str) -> Column:
    return F.when(F.col(rank) < 2 ** 63 - 1, F.col(rank))


def cut_spans(docs: DataFrame, spans: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the stretches in ``spans`` (key, version, start, end), which must not overlap."""
    gaps = (spans.groupBy(F.col(key).alias("_key"), F.col("version").alias("_version"))
            .agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("_spans")))
    joined = docs.join(gaps, F.col(key).eqNullSafe(F.col("_key")) & (F.xxhash64(text) == F.col("_version")), "left")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    kept = F.aggregate("_spans", start, lambda s, x: F.struct(
        x["end"].alias("at"), F.concat(s["text"], F.substring(F.col(text), s["at"] + 1, x["start"] - s["at"])).alias("text")),
        lambda s: F.concat(s["text"], F.substring(F.col(text), s["at"] + 1, F.length(text))))
    return joined.select(*(F.when(F.col("_spans").isNull(), F.col(text)).otherwise(kept).alias(text) if c == text
                           else F.col(c) for c in docs.columns))
