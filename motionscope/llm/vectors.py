"""Near-duplicate embeddings, found by counting collisions on many projections.

Every vector is projected on random directions.  Two vectors collide on one if
their values there lie within a window of each other; near-duplicates collide
on nearly all.  Pairs with enough collisions are checked by their cosine.  The
window and the least count are set so that a pair just at the threshold
passes with a chance of ``RECALL``.

Vectors are sorted into cells by their values on the first two directions, and
cells into chunks of bounded size, so only chunks of neighbouring cells meet.
A chunk pair returns link counts and one link per vector, never its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionscope.llm.links import components
from motionscope.llm.tables import stored

DIRECTIONS = 24
WINDOW = 2.0  # in standard deviations of the difference on a direction, at the threshold
CELL = 4.5
RECALL = 0.999
CHUNK_ROWS = 1024

# Neighbours that a cell meets; the others meet it from their side.
_AHEAD = ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))


def least_collisions(directions: int = DIRECTIONS, window: float = WINDOW, recall: float = RECALL) -> int:
    """The highest count that a pair at the threshold reaches with a chance of at least ``recall``."""
    p = math.erf(window / math.sqrt(2))
    chance, least = 0.0, directions
    while least and (chance := chance + math.comb(directions, least) * p ** least * (1 - p) ** (directions - least)) < recall:
        least -= 1
    return least


@cache
def _directions(width: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(width)).standard_normal((width, DIRECTIONS))


def _linked(a: np.ndarray, b: np.ndarray, cosine: float, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs of two unit-vector chunks with enough collisions and a high enough cosine."""
    spread = math.sqrt(2 - 2 * cosine)
    r = _directions(a.shape[1])
    pa_, pb = ((x @ r).astype(np.float32).T.copy() for x in (a, b))
    count = np.zeros((len(a), len(b)), np.uint8)
    for u, v in zip(pa_, pb):
        count += np.abs(u[:, None] - v[None, :]) <= np.float32(WINDOW * spread + 1e-6)
    i, j = np.nonzero(np.triu(count >= least_collisions(), 1) if same else count >= least_collisions())
    good = np.concatenate([np.einsum("ij,ij->i", a[i[k:k + 65536]], b[j[k:k + 65536]]) >= cosine
                           for k in range(0, len(i), 65536)] or [np.zeros(0, bool)])
    return i[good], j[good]


def vector_groups(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                  cosine: float = 0.98) -> DataFrame:
    """Vectors linked to others of the same label: key, n_links, component.

    Two vectors link if their cosine reaches ``cosine``; ``n_links`` counts
    all of them and ``component`` is the lowest key reachable by links, itself
    included.  Vectors that are null, zero, empty or not finite throughout,
    those without a label, and pairs of different widths never link.  There is
    one row per row of ``vectors``.
    """
    v = F.col(vector).cast("array<double>")
    length = F.aggregate(v, F.lit(0.0), lambda s, x: s + x * x)
    fits = (F.col(label).isNotNull() & (length > 0) & (length < float("inf")))
    rows = vectors.select(F.col(key).alias("key"), F.when(F.coalesce(fits, F.lit(False)), F.xxhash64(label, vector)).alias("node"),
                          v.alias("vector"), F.col(label).alias("label"))
    copies = rows.where("node is not null").groupBy("node").agg(F.count("*").alias("copies"))
    distinct = rows.where("node is not null").dropDuplicates(["node"]).join(copies, "node")
    width = CELL * math.sqrt(2 - 2 * cosine)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed, cells = [], []
            for x in batch.column(2):
                x = x.values.to_numpy(zero_copy_only=False)
                x = x / np.sqrt(x @ x)
                packed.append(x.tobytes())
                cells.append(np.floor(x @ _directions(len(x))[:, :2] / width))
            cells = np.array(cells).reshape(-1, 2).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(packed, pa.binary()),
                                              batch.column(3), pa.array(cells[:, 0]), pa.array(cells[:, 1])],
                                             ["node", "copies", "unit", "group", "x", "y"])

    placed = stored(distinct.select("node", "copies", "vector", F.xxhash64("label", F.size("vector")).alias("group"))
                    .mapInArrow(place, "node long, copies long, unit binary, group long, x long, y long"), "vectors")
    cell = ["group", "x", "y"]
    chunks = placed.groupBy(*cell).agg(F.ceil(F.count("*") / CHUNK_ROWS).alias("chunks"))
    chunked = (placed.join(chunks, cell).withColumn("chunk", F.pmod(F.xxhash64("node"), "chunks"))
               .groupBy(*cell, "chunk").agg(F.collect_list(F.struct("node", "copies", "unit")).alias("rows")))
    chunked = stored(chunked, "vector-chunks")
    ahead = F.explode(F.array(*(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x, y in _AHEAD)))
    first = chunked.select("group", "x", "y", F.col("chunk").alias("chunk_a"), F.col("rows").alias("a"), ahead.alias("to")) \
        .select("group", (F.col("x") + F.col("to.x")).alias("x"), (F.col("y") + F.col("to.y")).alias("y"), "chunk_a", "a",
                ((F.col("to.x") == 0) & (F.col("to.y") == 0)).alias("own"))
    met = first.join(chunked.withColumnRenamed("chunk", "chunk_b").withColumnRenamed("rows", "b"), cell) \
        .where(~F.col("own") | (F.col("chunk_a") <= F.col("chunk_b"))) \
        .select("a", "b", (F.col("own") & (F.col("chunk_a") == F.col("chunk_b"))).alias("same"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, same in zip(*batch.columns):
                (ids_a, n_a, u_a), (ids_b, n_b, u_b) = (_unpacked(x.values) for x in (a, b))
                i, j = _linked(u_a, u_b, cosine, same.as_py())
                ids, n = np.concatenate((ids_a, ids_b)), np.concatenate((n_a, n_b))
                j = j + len(ids_a)
                links = np.bincount(i, n[j], len(ids)) + np.bincount(j, n[i], len(ids))
                least = ids.copy()
                np.minimum.at(least, i, ids[j])
                np.minimum.at(least, j, least[i])
                np.minimum.at(least, i, least[j])
                # One link per vector must join what the pairs join: spread the lowest id until it stays.
                while (least[i] != least[j]).any():
                    np.minimum.at(least, i, least[j])
                    np.minimum.at(least, j, least[i])
                found = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(least[found]),
                                                  pa.array(links[found].astype(np.int64))], ["a", "b", "n"])

    links = stored(met.mapInArrow(compare, "a long, b long, n long"), "vector-links")
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    named = (rows.select("key", "node").join(copies, "node", "left").join(counts, "node", "left")
             .join(components(links.select("a", "b")), "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    lowest = named.where("node is not null").groupBy("component").agg(F.min("key").alias("lowest"))
    return named.join(lowest, "component", "left").select(
        F.col("key").alias(key), (F.coalesce("n", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        F.coalesce("lowest", "key").alias("component"))


def _unpacked(rows: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, copies, units = rows.flatten()
    return ids.to_numpy(), copies.to_numpy(), np.frombuffer(b"".join(units.to_pylist())).reshape(len(ids), -1)
