"""Blocks of several lines repeated across documents.

Every two neighbouring lines are looked up among those of all documents, and
compared byte by byte where their hashes agree.  Pairs found earlier join to
the longest blocks they cover, so a block of two lines or more is found
wherever it begins and ends, and a later copy of a document goes whole.  The
first occurrence of every line stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motionscope.llm.passages import original_key, ranked
from motionscope.llm.tables import stored
from motionscope.llm.words import mix, return_memory, text_blocks, text_units

_PLACE = "rank long, digest long, again boolean"
_PAIR = "rank long, version long, line int, start int, end int, digest long, again boolean, piece string"


def line_pairs(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Row, start, end and digest of every two neighbouring lines in a block from ``text_blocks``.

    Blank lines don't count.
    """
    u = text_units(texts)
    at = np.flatnonzero(u.row[1:] == u.row[:-1])
    return u.row[at], u.start[at], u.end[at + 1], mix(u.digest[at] * np.uint64(3) + u.digest[at + 1])


def repeated_line_chunks(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Blocks of lines that repeat earlier ones: key, version, start, end and the lowest key that holds a part first.

    Documents rank by ``key``, null keys last; rows sharing a key count as one
    document, and ``version`` (the text's xxhash64) tells them apart.  Spans
    are code points of the text, the end excluded, and don't overlap.  Null
    and empty texts have none.
    """

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_memory()
        for batch in batches:
            for begin, block in text_blocks(batch.column(1)):
                row, _, _, digest = line_pairs(block)
                order = np.lexsort((digest, row))
                again = np.zeros(len(order), bool)
                again[order[1:]] = (digest[order][1:] == digest[order][:-1]) & (row[order][1:] == row[order][:-1])
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row + begin)),
                                                  pa.array(digest.view(np.int64)), pa.array(again)],
                                                 ["rank", "digest", "again"])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_memory()
        for batch in batches:
            for begin, block in text_blocks(batch.column(2)):
                row, start, end, digest = line_pairs(block)
                texts = block.to_pylist()
                found = [texts[r][a:b] for r, a, b in zip(row.tolist(), start.tolist(), end.tolist())]
                seen: dict[tuple[int, str], int] = {}
                # In a run of one line, a pair that overlaps its first occurrence is no repeat.
                again = [i - seen.setdefault(pair, i) > 1 for i, pair in enumerate(zip(row.tolist(), found))]
                line = np.arange(len(row)) - np.searchsorted(row, row)
                rows = pa.array(row + begin)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows),
                     *(pa.array(a.astype(np.int32)) for a in (line, start, end)),
                     pa.array(digest.view(np.int64)), pa.array(again, pa.bool_()), pa.array(found, pa.string())],
                    ["rank", "version", "line", "start", "end", "digest", "again", "piece"])

    ranks = ranked(docs, key, text)
    repeated = (ranks.select("rank", "text").mapInArrow(places, _PLACE).groupBy("digest")
                .agg(F.min("rank").alias("low"), F.max("rank").alias("high"), F.max("again").alias("twice"))
                .where((F.col("low") < F.col("high")) | F.col("twice")).select("digest"))
    found = stored(ranks.mapInArrow(pieces, _PAIR).join(repeated, "digest", "left_semi"), "line-pairs")
    first = found.groupBy("digest", "piece").agg(F.min("rank").alias("first"))
    later = (found.join(first, ["digest", "piece"]).where((F.col("rank") > F.col("first")) | F.col("again"))
             .select("rank", "version", "line", "start", "end", "first"))
    in_order = Window.partitionBy("rank", "version").orderBy("line")
    return (later.withColumn("block", F.col("line") - F.dense_rank().over(in_order))
            .groupBy("rank", "version", "block")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("first").alias("first"))
            .select(original_key("rank").alias(key), "version", "start", "end", original_key("first").alias("first_key")))
