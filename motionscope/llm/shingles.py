"""Documents whose word shingles are nearly the same set: an exact Jaccard join.

Two sets can only be similar enough if they share several of their rarest
shingles.  Those are counted over all sets, each set leaves out as many of the
most frequent ones as it can spare, and the others are listed, by shingle.
Two relations between sets save most of the comparing:

* Within a list, entries stand in blocks by set size, with their position in
  their own set.  Blocks too far apart in size are skipped, and so are entries
  whose positions leave too few shingles to share.
* Each set is first compared with one leader, the set with most copies among
  those that share a list with it.  Sets linked to one leader are in one group
  without comparing them with each other.  For the rest, the distance to the
  leader bounds the distance to every set around it, and only pairs within the
  bound are compared.

Equal sets are handled as one throughout.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motionscope.llm.links import components
from motionscope.llm.tables import stored
from motionscope.llm.words import mix, return_memory, shingle_hashes, text_blocks, word_hashes

# Shingles known to be frequent; they only settle the order in which a set's shingles are listed.
FREQUENT = 200_000
FILTER_BITS = 1 << 25


def _sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row and sorted distinct shingles of each text."""
    for begin, block in text_blocks(texts):
        words, rows = word_hashes(block)
        for row, (a, b) in enumerate(zip(rows[:-1], rows[1:])):
            yield begin + row, np.unique(shingle_hashes(words[a:b], size))


def _set_id(shingles: np.ndarray) -> int:
    return int(mix(shingles + np.uint64(1)).sum(dtype=np.uint64).view(np.int64)) if len(shingles) else 0


def frequent_shingles(docs: DataFrame, text: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``FREQUENT`` most frequent of those shingles that are frequent in some block, sorted, and their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_memory()
        for batch in batches:
            for _, block in text_blocks(batch.column(0)):
                sets = [s for _, s in _sets(block, size)]
                found, n = np.unique(np.concatenate(sets), return_counts=True)
                often = n >= 3
                yield pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(n[often])],
                                                 ["shingle", "n"])

    top = (docs.select(text).mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "shingle").limit(FREQUENT).toPandas())
    shingles = top["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], top["n"].to_numpy(np.uint64)[order]


def counted(n: int, percent: int) -> int:
    """How many of its rarest shingles a set of ``n`` has counted.

    Similar sets of ``a`` and ``b`` shingles share more than
    ``(100 - percent) * min(a, b) // 100`` of them.
    """
    return min(n, n - -(-percent * n // 100) + 1 + (100 - percent) * n // 100)


def spared(n: Column, percent: int) -> Column:
    """How many counted shingles a set of ``n`` can leave out and still meet every similar set, however small."""
    return F.floor(F.ceil(n * percent / 100) * (100 - percent) / 100)


def shingle_sets(docs: DataFrame, key: str, text: str, size: int, percent: int) -> DataFrame:
    """One row per document: rank, set_id, size, profile and the tokens to count, rarest first.

    The profile counts the shingles by their lowest byte.  What two profiles
    have in common is never less than what the sets share.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs, text, size))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_memory()
        frequent, counts = shared.value
        frequent, counts = np.append(frequent, np.uint64(2 ** 64 - 1)), np.append(counts, np.uint64(0))
        for batch in batches:
            ids, sizes, profiles, tokens = [], [], [], []
            for _, s in _sets(batch.column(1), size):
                at = np.searchsorted(frequent, s)
                often = np.where(frequent[at] == s, np.minimum(counts[at], np.uint64(2 ** 20 - 1)), np.uint64(0))
                token = np.sort((often << np.uint64(43)) | (s >> np.uint64(21)))
                ids.append(_set_id(s))
                sizes.append(len(s))
                profiles.append(np.bincount(s.astype(np.uint8), minlength=256).astype(np.uint32).tobytes())
                tokens.append(token[:counted(len(s), percent)].view(np.int64))
            bounds = np.concatenate(([0], np.cumsum([len(t) for t in tokens]))).astype(np.int32)
            flat = np.concatenate(tokens) if tokens else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(profiles, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat))], ["rank", "set_id", "n", "profile", "tokens"])

    return docs.select(F.col(key).alias("rank"), text).mapInArrow(
        run, f"rank {docs.select(key).schema[0].dataType.simpleString()}, set_id long, n long, profile binary, tokens array<long>")


def _can_link(n_a: Column, after_a: Column, n_b: Column, after_b: Column, percent: int) -> Column:
    """Whether two sets may link if this is the rarest counted shingle that they share.

    ``after`` says how many more frequent ones each set has counted.
    """
    uncounted = F.greatest(*(F.greatest(F.lit(0), F.ceil(n * percent / 100) - 1 - F.floor(n * (100 - percent) / 100))
                             for n in (n_a, n_b)))
    return (F.least(n_a, n_b) * 100 >= F.greatest(n_a, n_b) * percent) \
        & ((F.least(after_a, after_b) + 1 + uncounted) * (100 + percent) >= (n_a + n_b) * percent)


def plausible(pairs: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) of set ids whose profiles have enough in common for a link."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_memory()
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint32).reshape(-1, 256) for i in (2, 3))
            common = np.minimum(a, b).sum(1)
            yield batch.select([0, 1]).filter(pa.array(common * (100 + percent) >= (a.sum(1) + b.sum(1)) * percent))

    first, second = (profiles.select("set_id", "profile").toDF(c, f"profile_{c}") for c in "ab")
    return pairs.join(first, "a").join(second, "b").select("a", "b", "profile_a", "profile_b") \
        .mapInArrow(run, "a long, b long")


def compared(docs: DataFrame, text: str, size: int, pairs: DataFrame) -> DataFrame:
    """``pairs`` of set ids (a, b) with the sets' sizes and the number of shingles that they share."""
    involved = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    # A bit map of fixed size leaves out most other sets before anything is shuffled.
    bit = F.pmod("set_id", F.lit(FILTER_BITS))
    marks = (involved.select(F.floor(bit / 32).alias("word"),
                             F.expr("shiftleft(1L, cast(pmod(set_id, 32) as int))").alias("marks"))
             .groupBy("word").agg(F.bit_or("marks").alias("marks")).toPandas())
    bits = np.zeros(FILTER_BITS // 32, np.uint32)
    bits[marks["word"].to_numpy(np.int64)] = marks["marks"].to_numpy(np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_memory()
        for batch in batches:
            found = {}
            for _, s in _sets(batch.column(0), size):
                i = _set_id(s)
                place = i % FILTER_BITS
                if len(s) and i not in found and shared.value[place >> 5] >> np.uint32(place & 31) & np.uint32(1):
                    found[i] = s.tobytes()
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.binary())],
                                             ["set_id", "shingles"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_memory()
        for batch in batches:
            sizes = []
            for a, b in zip(batch.column(2), batch.column(3)):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                both = np.sort(np.concatenate((a, b)), kind="stable")
                sizes.append((len(a), len(b), int((both[1:] == both[:-1]).sum())))
            columns = np.array(sizes, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, columns)],
                                             ["a", "b", "n_a", "n_b", "shared"])

    sets = docs.select(text).mapInArrow(collect, "set_id long, shingles binary")
    sets = stored(sets.join(involved, "set_id", "left_semi").dropDuplicates(["set_id"]), "shingle-sets")
    first, second = (sets.toDF(c, f"set_{c}") for c in "ab")
    return pairs.join(first, "a").join(second, "b").select("a", "b", "set_a", "set_b") \
        .mapInArrow(count, "a long, b long, n_a long, n_b long, shared long")


def shingle_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5,
                   percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar shingle sets: key, n_shingles, component.

    A set holds the distinct runs of ``size`` words in lower case; a text with
    fewer words counts as one run.  Two documents link if they share at least
    ``percent`` of the union of their sets.  ``component`` is the lowest key
    reachable by links, itself included.  Null, empty and blank texts have an
    empty set and no links.  There is one row per row of ``docs``.
    """
    sets = stored(shingle_sets(docs, key, text, size, percent), "shingles")
    distinct = stored(sets.where("n > 0").groupBy("set_id").agg(
        F.count("*").alias("copies"), F.first("n").alias("n"), F.first("profile").alias("profile"),
        F.first("tokens").alias("tokens")), "distinct-sets")
    tokens = distinct.select("set_id", "n", "copies", F.explode("tokens").alias("token"))
    often = tokens.groupBy("token").agg(F.count("*").alias("sets")).where("sets > 1")
    frequent_first = Window.partitionBy("set_id").orderBy(F.desc("sets"), F.desc("token"))
    listed = stored(tokens.join(often, "token").withColumn("after", F.row_number().over(frequent_first) - 1)
                    .where(F.col("after") >= spared(F.col("n"), percent)).drop("sets"), "listed-shingles")
    lists = (listed.groupBy("token").agg(F.count("*").alias("entries"),
                                         F.max(F.struct("copies", "set_id", "n", "after")).alias("leader"))
             .where("entries > 1").select("token", "leader"))
    entries = stored(listed.drop("copies").join(lists, "token"), "shingle-lists")
    lead = F.col("leader")
    meetings = (entries.where((F.col("set_id") != lead["set_id"])
                              & _can_link(F.col("n"), F.col("after"), lead["n"], lead["after"], percent))
                .groupBy("set_id", lead["set_id"].alias("leader")).agg(F.count("*").alias("n")))
    chosen = meetings.groupBy("set_id").agg(F.max(F.struct("n", "leader")).alias("m"))
    to_leader = stored(plausible(chosen.select(F.col("set_id").alias("a"), F.col("m.leader").alias("b")), distinct,
                                 percent), "leader-pairs")
    led = stored(compared(docs, text, size, to_leader), "leaders")
    union = F.col("n_a") + F.col("n_b") - F.col("shared")
    linked = F.col("shared") * 100 >= union * percent
    groups = components(led.where(linked).select("a", "b"))

    near = led.select(F.col("a").alias("set_id"), F.col("b").alias("near"), (1 - F.col("shared") / union).alias("far"))
    near = near.union(led.select(F.col("b"), F.col("b"), F.lit(0.0)).distinct())
    block = F.floor(F.log(F.col("n").cast("double")) / -math.log(percent / 100) + 1e-9)
    rest = (entries.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
            .withColumn("component", F.coalesce("component", "set_id")).withColumn("block", block))
    open_lists = rest.groupBy("token").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    rest = stored(rest.join(open_lists.select("token"), "token", "left_semi").drop("leader"), "open-lists")
    a = rest.select("token", "block", *(F.col(c).alias(f"{c}_a") for c in ("set_id", "n", "after", "component")))
    b = rest.withColumn("block", F.explode(F.array(F.col("block"), F.col("block") + 1))) \
        .select("token", "block", *(F.col(c).alias(f"{c}_b") for c in ("set_id", "n", "after", "component")))
    pairs = a.join(b, ["token", "block"]).where(
        (F.col("component_a") != F.col("component_b"))
        & ((F.col("n_a") > F.col("n_b")) | ((F.col("n_a") == F.col("n_b")) & (F.col("set_id_a") > F.col("set_id_b"))))
        & _can_link(F.col("n_a"), F.col("after_a"), F.col("n_b"), F.col("after_b"), percent))
    pairs = pairs.select(F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b")).distinct()
    # Distances obey the triangle inequality.
    bounded = (pairs.join(near.toDF("a", "near_a", "far_a"), "a", "left").join(near.toDF("b", "near_b", "far_b"), "b", "left")
               .where(~F.coalesce((F.col("near_a") == F.col("near_b"))
                                  & (F.abs(F.col("far_a") - F.col("far_b")) > 1 - percent / 100 + 1e-9), F.lit(False))))
    bounded = stored(plausible(bounded.select("a", "b").distinct(), distinct, percent), "open-pairs")
    if bounded.take(1):
        more = compared(docs, text, size, bounded).where(linked).select("a", "b")
        groups = components(led.where(linked).select("a", "b").union(more))

    named = sets.select("rank", "set_id", "n").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left") \
        .withColumn("group", F.when(F.col("n") > 0, F.coalesce("component", "set_id")))
    lowest = named.where("n > 0").groupBy("group").agg(F.min("rank").alias("lowest"))
    return named.join(lowest, "group", "left").select(
        F.col("rank").alias(key), F.col("n").alias("n_shingles"), F.coalesce("lowest", "rank").alias("component"))
